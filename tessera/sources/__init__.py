"""Readers and writers."""

from tessera.sources.files import (scan_text, scan_csv, scan_parquet, scan_partition,
                                   scan_log_tree, scan_symbol_files, read_table, write_parquet,
                                   overwrite_partitions, append_by_date, stage_table,
                                   write_text_report, write_symbol_csv, read_symbol_csv,
                                   tidy_names)
from tessera.sources.jdbc import write_sql_table, read_sql_table

__all__ = [
    "scan_text", "scan_csv", "scan_parquet", "scan_partition", "scan_log_tree", "scan_symbol_files", "read_table",
    "write_parquet", "overwrite_partitions", "append_by_date", "stage_table",
    "write_text_report", "write_symbol_csv", "read_symbol_csv", "tidy_names",
    "write_sql_table", "read_sql_table",
]
