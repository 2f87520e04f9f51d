"""Task log scanning: error lines and error counts per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import STRIP_PATTERN, strip_space

ERROR_TOKEN = "ERROR"


def error_lines(lines: DataFrame, token: str = ERROR_TOKEN, line_col: str = "line") -> DataFrame:
    """Lines containing ``token`` (case-sensitive), stripped of surrounding white space."""
    return (lines.where(F.col(line_col).contains(token))
            .withColumn(line_col, strip_space(line_col)))


def error_pattern(line: str | Column) -> Column:
    """The line without surrounding white space and with ``#`` for every number, equal for one failure at any time."""
    return F.regexp_replace(strip_space(line), "[0-9]+", "#")


def error_counts(lines: DataFrame, token: str = ERROR_TOKEN, file_col: str = "file_path",
                 line_col: str = "line") -> DataFrame:
    """Error lines per file (zero included), plus a ``total`` row with a NULL file.

    The total is summed from the per-file counts, so both come from one scan and
    the total exists even for an empty input.
    """
    per_file = lines.groupBy(file_col).agg(
        F.count_if(F.col(line_col).contains(token)).alias("error_lines"))
    total = per_file.agg(F.coalesce(F.sum("error_lines"), F.lit(0)).cast("long").alias("error_lines"))
    return (per_file.select(F.lit("file").alias("scope"), F.col(file_col).alias("file_path"), "error_lines")
            .unionByName(total.select(F.lit("total").alias("scope"),
                                      F.lit(None).cast("string").alias("file_path"), "error_lines")))


ERROR_LINES_SQL = f"""
SELECT line_id, file_path, line_no, regexp_replace(line, '{STRIP_PATTERN}', '', 'g') AS line
FROM log_lines WHERE contains(line, 'ERROR')
"""

LOG_ERROR_REPORT_SQL = """
SELECT 'file' AS scope, file_path, count(*) FILTER (WHERE contains(line, 'ERROR')) AS error_lines
FROM log_lines GROUP BY file_path
UNION ALL
SELECT 'total', NULL, count(*) FILTER (WHERE contains(line, 'ERROR')) FROM log_lines
"""

WATCH_TASK_ERRORS_SQL = f"""
SELECT CASE WHEN contains(file_path, 'task_id=') THEN regexp_extract(file_path, 'task_id=([^/]*)', 1) END AS task_id,
       regexp_replace(regexp_replace(line, '{STRIP_PATTERN}', '', 'g'), '[0-9]+', '#', 'g') AS error,
       count(*) AS error_lines, count(DISTINCT file_path) AS log_files
FROM log_lines WHERE contains(line, 'ERROR') GROUP BY 1, 2
"""
