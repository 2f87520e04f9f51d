"""Session helpers: building a session and finding shared working storage."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
#: Rows that one task of a shuffle is to sort, on average.
ROWS_A_TASK = 250_000


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are written for.

    Adaptive execution stays on: it coalesces small shuffle partitions, splits
    skewed ones and turns a sort-merge join into a broadcast join only after the
    build side has been measured at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  Only
    a local-mode session with neither set gets a fresh temporary folder, which is
    then registered as its checkpoint folder; a cluster must name one.
    """
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tessera/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step of a job to the shared folder and read it back, which cuts its lineage."""
    out = run_dir(df.sparkSession, name)
    df.write.parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Deal shuffles that run in this block to as many partitions as ``rows`` need, or as the session has if that is more.

    The memory of a task then stays the same however large the input is.
    """
    before = spark.conf.get(_PARTITIONS_KEY)
    spark.conf.set(_PARTITIONS_KEY, str(max(int(before), -(-rows // ROWS_A_TASK))))
    try:
        yield
    finally:
        spark.conf.set(_PARTITIONS_KEY, before)


def stream_path(data_dir: str, name: str) -> str:
    """The table's location for a file stream, which takes a folder or a pattern but no single file.

    The pattern matches just this table, whether it is one file or a folder of part files.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")


def table_path(data_dir: str, name: str) -> str:
    """Location of an input table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")
