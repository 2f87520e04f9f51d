"""File sources and sinks: text, CSV and Parquet, with partition-aware writes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import table_path

# Wall-clock times in CSV files keep all six fraction digits.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_text(spark: SparkSession, paths: str | Sequence[str], with_path: bool = False) -> DataFrame:
    """One row per line of one or more text files (``value``), optionally with its file path."""
    df = spark.read.text(paths if isinstance(paths, str) else list(paths))
    if with_path:
        df = df.select(F.col("_metadata.file_path").alias("file_path"), "value")
    return df


def tidy_names(df: DataFrame) -> DataFrame:
    """Rename columns to snake_case: trim, lower-case, runs of other characters to '_'."""
    def tidy(name: str) -> str:
        return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")
    return df.toDF(*[tidy(c) for c in df.columns])


def scan_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             tidy: bool = False, header: bool = True) -> DataFrame:
    """CSV file, folder or wildcard with a header.

    With no schema the types are inferred, which costs an extra pass over the
    files; production loads should pass a schema.
    """
    reader = spark.read.option("header", header)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    return tidy_names(df) if tidy else df


def scan_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A Parquet dataset root; ``key=value`` folders become partition columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_partition(spark: SparkSession, root: str, column: str, value: str,
                   schema: StructType | str | None = None) -> DataFrame:
    """One partition of a dataset, without the partition column (pruned by folder)."""
    return scan_parquet(spark, root, schema).where(F.col(column) == F.lit(value)).drop(column)


def scan_symbol_files(spark: SparkSession, path: str, schema: StructType | str | None = None,
                      symbol_col: str = "symbol") -> DataFrame:
    """CSV files with one symbol each, the file name (without extension) giving the symbol.

    One read of all files; the symbol comes from each row's file metadata, so no
    per-file loop runs on the driver.
    """
    df = scan_csv(spark, path, schema)
    name = F.col("_metadata.file_name")
    return df.withColumn(symbol_col, F.regexp_extract(name, r"^(.*?)(\.[^.]*)?$", 1))


def scan_log_tree(spark: SparkSession, root: str, glob: str = "*.log") -> DataFrame:
    """Lines of every matching file at any depth below ``root``: ``file_path``, ``value``.

    Unreadable files are skipped.  Like all Spark file sources, names starting
    with ``_`` or ``.`` are ignored.
    """
    return (spark.read
            .option("recursiveFileLookup", True)
            .option("pathGlobFilter", glob)
            .option("ignoreCorruptFiles", True)
            .text(root)
            .select(F.col("_metadata.file_path").alias("file_path"), "value"))


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                  mode: str = "errorifexists") -> None:
    """Write a Parquet dataset, optionally split into partition folders.

    By default an existing dataset is an error; pass ``mode="overwrite"`` to
    replace it or ``"append"`` to add to it.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; all other partitions stay as they were.

    Dynamic partition overwrite: rerunning a load for the same days changes nothing.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def append_by_date(df: DataFrame, path: str, dates: Iterable, date_col: str = "trade_dt") -> None:
    """Append the chosen days to date folders (a rerun appends them again)."""
    (df.where(F.col(date_col).isin(list(dates)))
     .write.mode("append").partitionBy(date_col).parquet(path))


def stage_table(df: DataFrame, name: str, temporary: bool = True, path: str | None = None) -> DataFrame:
    """Name an intermediate result so SQL can query it.

    Temporary: a view in this session.  Otherwise a catalog table (stored at
    ``path`` when given); an existing table of that name is an error.
    """
    if temporary:
        df.createOrReplaceTempView(name)
    else:
        writer = df.write.mode("errorifexists")
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(name)
    return df.sparkSession.table(name)


def write_text_report(df: DataFrame, path: str, columns: Sequence[str], sep: str = ",",
                      mode: str = "errorifexists") -> None:
    """Write one text line per row, the columns joined by ``sep`` (for example ``label,count``)."""
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_symbol_csv(bars: DataFrame, root: str, partition_by: Sequence[str] = ("bar_date", "symbol"),
                     mode: str = "errorifexists") -> None:
    """Store bars as CSV with a header, one folder per date and symbol.

    Doubles are written in full precision and NaN as the text ``NaN`` so that a
    read with :func:`read_symbol_csv` returns the same values; NULL is an empty field.
    """
    (bars.write.mode(mode)
     .option("header", True)
     .option("nullValue", "")
     .option("nanValue", "NaN")
     .option("timestampNTZFormat", CSV_TIME_FORMAT)
     .partitionBy(*partition_by)
     .csv(root))


def read_symbol_csv(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """Read folders written by :func:`write_symbol_csv`; partition values come from the paths.

    ``schema`` names the file columns and the partition columns with their types.
    """
    return (spark.read
            .option("header", True)
            .option("nullValue", "")
            .option("nanValue", "NaN")
            .option("timestampNTZFormat", CSV_TIME_FORMAT)
            .schema(schema)
            .csv(root))
