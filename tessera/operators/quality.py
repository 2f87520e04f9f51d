"""Data-quality operators: latest-version filters, duplicate audits, bag differences, profiles."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _all_not_null(columns: Sequence[str]):
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def latest_wins(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Keep the rows whose ``version`` is the greatest of their key.

    Rows with a NULL key field or a NULL version are dropped; rows tied on the
    greatest version all stay, repeats included.  The greatest version per key
    is an aggregate (combined map-side, so a key with a huge group of copies
    shrinks to one row before the shuffle), and the rows are then kept by a
    semi join on ``(key, version)``, which adaptive execution splits when one
    key is skewed.
    """
    kept = df.where(_all_not_null([*key, version]))
    newest = kept.groupBy(*key).agg(F.max(version).alias(version))
    return kept.join(newest, on=[*key, version], how="left_semi")


def latest_wins_keep_null_keys(df: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Like :func:`latest_wins`, but NULL key fields form groups of their own (NULLs equal).

    A row stays when its version is non-NULL and equals its group's greatest.
    """
    kept = df.where(F.col(version).isNotNull())
    newest = (kept.groupBy(*key).agg(F.max(version).alias("_newest"))
              .select(*[F.col(k).alias(f"_k_{k}") for k in key], "_newest"))
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in key])
    return kept.join(newest, on=cond & (F.col(version) == F.col("_newest")), how="left_semi")


def duplicate_audit(df: DataFrame, key: Sequence[str], version: str,
                    count_as: str = "versions") -> DataFrame:
    """Every row of a key that has more than one non-NULL version, with that count.

    Rows with a NULL key field are ignored; a key's rows with a NULL version are
    still listed when the key qualifies.  The counts are an aggregate joined
    back to the rows on the key.
    """
    keyed = df.where(_all_not_null(key))
    counts = (keyed.groupBy(*key).agg(F.count(version).alias(count_as))
              .where(F.col(count_as) > 1))
    return keyed.join(counts, on=list(key), how="inner")


def bag_diff(a: DataFrame, b: DataFrame, a_only: str = "a_only", b_only: str = "b_only",
             side: str = "side") -> DataFrame:
    """Rows one frame has more often than the other, tagged with ``side``.

    A row seen ``x`` times in ``a`` and ``y`` times in ``b`` appears
    ``max(x - y, 0)`` times as ``a_only`` and ``max(y - x, 0)`` times as
    ``b_only``; NULLs compare equal.  Empty output means the bags are equal.
    Both directions come from one count, so each frame is computed and shuffled once.
    """
    counted = a.withColumn("_n", F.lit(1)).union(b.withColumn("_n", F.lit(-1))).groupBy(*a.columns).agg(F.sum("_n").alias("_n"))
    sides = F.array_repeat(F.when(F.col("_n") > 0, a_only).otherwise(b_only), F.abs("_n").cast("int"))
    return counted.where("_n != 0").select(F.explode(sides).alias(side), *a.columns)


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns in the declared order and types, bound by name (a missing column is an error)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def union_tagged(frames: dict[str, DataFrame], tag_col: str = "rec_type") -> DataFrame:
    """``UNION ALL`` of frames with unlike columns: missing columns are NULL, each row tagged by its frame."""
    tagged = [df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each repeated row (NULLs and NaNs compare equal)."""
    return df.dropDuplicates()


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop every row with a NULL (or a NaN in a floating column) anywhere."""
    return df.dropna(how="any")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column (NULL is one value)."""
    return df.select(column).distinct()


def distinct_row_count(df: DataFrame) -> DataFrame:
    """Exact number of distinct rows, NULLs equal (``count(DISTINCT ...)`` would skip rows with a NULL)."""
    return df.distinct().agg(F.count(F.lit(1)).alias("distinct_row_count"))


def union_feeds(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union of two feeds with the same columns, matched by name."""
    return a.unionByName(b)


def table_shape(df: DataFrame) -> DataFrame:
    """Row and column count in one row."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.lit(len(df.columns)).cast("int").alias("column_count"))


def profile(df: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name``, ``row_count``, ``column_count``, ``distinct_row_count``.

    A single aggregation over all columns gives both counts; repeats of a row are
    combined map-side, so even a row repeated millions of times is cheap.
    NULLs and NaNs compare equal.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.count(F.lit(1)).cast("long").alias("distinct_row_count"))


def profile_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """:func:`profile` of several tables as one frame, one row per table."""
    parts = [profile(df, name) for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


METRICS_SCHEMA = StructType([
    StructField("job", StringType()),
    StructField("stage", StringType()),
    StructField("recorded_at", TimestampNTZType()),
    StructField("row_count", LongType()),
    StructField("column_count", IntegerType()),
])


class StageMetrics:
    """Row and column counts of named stages, gathered while the job's own action runs.

    ``track`` attaches an :class:`Observation` to a frame, so counting needs no
    extra pass over the data; ``rows`` gives the results after the action.
    """

    def __init__(self, job: str):
        self.job = job
        self._stages: list[tuple[str, Observation, int]] = []
        self._rows: list[tuple] = []

    def track(self, df: DataFrame, stage: str) -> DataFrame:
        obs = Observation(f"{self.job}_{stage}_{len(self._stages)}")
        self._stages.append((stage, obs, len(df.columns)))
        passed = F.java_method(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("long")  # when a row passes the stage
        return df.observe(obs, F.count(F.lit(1)).alias("row_count"), F.max(passed).alias("passed"))

    def rows(self) -> list[tuple]:
        """The stages' counts, each with the time at which its last row passed, or the current one if none did."""
        for stage, obs, ncols in self._stages[len(self._rows):]:
            passed = obs.get["passed"]
            recorded = datetime.now(timezone.utc) if passed is None else datetime.fromtimestamp(passed / 1000, timezone.utc)
            self._rows.append((self.job, stage, recorded.replace(tzinfo=None), int(obs.get["row_count"]), ncols))
        return list(self._rows)

    def append_to(self, spark: SparkSession, log_path: str) -> DataFrame:
        """Append this run's stage metrics to the job's metrics log (Parquet) and return them."""
        frame = spark.createDataFrame(self.rows(), METRICS_SCHEMA)
        frame.write.mode("append").parquet(log_path)
        return frame
