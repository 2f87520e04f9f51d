"""Recurring errors in a folder tree of task logs that keeps growing.

A run reads only lines that no run before it has read, and adds its counts to the stored ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.logs import ERROR_TOKEN, error_pattern

LINES_SCHEMA = "file_path STRING, line STRING"
# Lines of each file by error; a NULL error counts the lines without one.
COUNTS_SCHEMA = "file_path STRING, error STRING, lines BIGINT, batch_id BIGINT"


def follow_log_files(spark: SparkSession, root: str, glob: str = "*.log") -> DataFrame:
    """Stream of ``file_path, line`` from the matching files at any depth below ``root``.

    A file that can't be read is passed over; :func:`unread_files` names it.
    """
    lines = (spark.readStream.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
             .option("ignoreCorruptFiles", True).text(root))
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def start_error_counts(lines: DataFrame, sink: str, checkpoint: str, token: str = ERROR_TOKEN,
                       available_now: bool = True) -> StreamingQuery:
    """Count the new lines by file and error, each batch in a folder of its own below ``sink``.

    A batch that is repeated after a failure replaces its own folder, so no line counts twice and none is lost.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        error = F.when(F.col("line").contains(token), error_pattern("line"))
        (batch.groupBy("file_path", error.alias("error")).agg(F.count("*").alias("lines"))
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _counts(spark: SparkSession, sink: str) -> DataFrame:
    try:
        return spark.read.schema(COUNTS_SCHEMA).parquet(sink)
    except AnalysisException as error:  # no batch has been written yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COUNTS_SCHEMA)


def read_task_errors(spark: SparkSession, sink: str) -> DataFrame:
    """``task_id, error, error_lines, log_files`` over everything counted so far.

    The task is named by the folder ``task_id=...`` in the path of the file, NULL without one.
    """
    task = F.when(F.col("file_path").contains("task_id="), F.regexp_extract("file_path", "^.*?task_id=([^/]*)", 1))
    of_files = (_counts(spark, sink).where("error IS NOT NULL")
                .groupBy(task.alias("task_id"), "error", "file_path").agg(F.sum("lines").alias("lines")))
    return of_files.groupBy("task_id", "error").agg(F.sum("lines").alias("error_lines"), F.count("file_path").alias("log_files"))


def unread_files(spark: SparkSession, root: str, sink: str, glob: str = "*.log") -> DataFrame:
    """``file_path`` of the files below ``root`` that hold data but of which no line was counted."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", glob).load(root)
             .where("length > 0").select(F.col("_metadata.file_path").alias("file_path")))
    return files.join(_counts(spark, sink).select("file_path").distinct(), "file_path", "left_anti")
