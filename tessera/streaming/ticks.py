"""Continuous tick ingest: feed lines to typed T, Q and B records as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.ticks import TICK_COLUMNS, parse_tick_lines

# Schema of landed feed lines.
FEED_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line STRING"


def read_feed_stream(spark: SparkSession, path: str, glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed feed lines (``line_id, file_name, line``) from Parquet files under ``path``."""
    reader = spark.readStream.schema(FEED_LINES_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_tick_ingest(lines: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Parse a stream of feed lines and append the records to Parquet partitioned by ``partition``.

    Progress lives in ``checkpoint`` and the file sink commits each micro-batch
    in its own log, so a stop and restart neither repeats nor loses a line.
    Parsing is row-local: the stream and the batch ingest give the same rows.
    """
    parsed = parse_tick_lines(lines, keep=["file_name", "line"])
    stored = parsed.select(*TICK_COLUMNS[:-1], "file_name",
                           F.when(F.col("partition") == "B", F.col("line")).alias("raw_line"),
                           "partition")
    writer = (stored.writeStream.format("parquet")
              .option("path", out)
              .option("checkpointLocation", checkpoint)
              .partitionBy("partition")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
