"""What all executors share: intermediate tables and the library's own code."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tessera
from tessera.session import run_dir

_shipped: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    The result no longer depends on the steps before it, so a lost executor costs a read
    and not a recomputation, and later jobs see the very same rows.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_limit(wanted: int, total: int) -> int:
    """The 64-bit hash below which about ``wanted`` of ``total`` evenly spread ones lie, for any ``total``."""
    return min(2**63 - 1, 2**64 * wanted // max(1, total) - 2**63)


def in_sample(column: str, wanted: int, total: int) -> Column:
    """Whether a row belongs to a sample of about ``wanted`` of ``total`` rows, the same in every run."""
    return F.xxhash64(column) <= F.lit(hash_limit(wanted, total))


#: Rows that a Python worker gets at a time; texts are long, and a worker holds a batch and its results.
BATCH_ROWS = 1000


def prepare_workers(spark: SparkSession) -> None:
    """Send this package to the executors, once for each application, and keep batches small.

    Functions that run in Python workers import the package there; installed copies are not needed.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    app = spark.sparkContext.applicationId
    if app not in _shipped:
        root = os.path.dirname(os.path.dirname(os.path.abspath(tessera.__file__)))
        to = os.path.join(tempfile.mkdtemp(prefix="tessera-code-"), "tessera")
        spark.sparkContext.addPyFile(shutil.make_archive(to, "zip", root, "tessera"))
        _shipped.add(app)
