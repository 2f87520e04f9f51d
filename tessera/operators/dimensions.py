"""Dimension maintenance: presence lookup, row actions and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class DimensionKeyError(ValueError):
    """The incoming rows break the key rule of an upsert."""


def lookup_existing(source: DataFrame, target: DataFrame, key: Sequence[str],
                    flag: str = "matched") -> DataFrame:
    """Source rows with a boolean ``flag``: is the key already in the target?"""
    present = target.select(*key).distinct().withColumn(flag, F.lit(True))
    return (source.join(present, on=list(key), how="left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def tag_row_action(looked_up: DataFrame, flag: str = "matched", out: str = "action") -> DataFrame:
    """``'upsert'`` for a key that exists, ``'insert'`` for a new one."""
    return looked_up.withColumn(out, F.when(F.col(flag), "upsert").otherwise("insert")).drop(flag)


def check_unique_keys(source: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`DimensionKeyError` when a key field is NULL or a key repeats.

    One aggregation with a one-row result, so it is safe on any input size.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    stats = (source.groupBy(*key)
             .agg(F.count(F.lit(1)).alias("_n"), F.max(null_key.cast("int")).alias("_null"))
             .agg(F.max("_n").alias("max_n"), F.max("_null").alias("has_null"))
             .first())
    if stats is None or stats["max_n"] is None:
        return
    if stats["has_null"] == 1:
        raise DimensionKeyError(f"NULL in key {list(key)}")
    if stats["max_n"] > 1:
        raise DimensionKeyError(f"repeated key {list(key)} in the incoming rows")


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str], validate: bool = True,
           version: str | None = None) -> DataFrame:
    """Insert new keys, replace matched rows with the source row, keep the rest.

    The source must have non-NULL, unique keys (checked unless ``validate`` is
    False).  The result must be written somewhere other than the target's own
    location, since it is computed from it.  With ``version``, a source row whose
    value in that column is lower than the target row's is skipped, so an old
    batch applied again changes nothing.
    """
    if validate:
        check_unique_keys(source, key)
    if version:
        known = target.select(*key, F.col(version).alias("_known"))
        source = (source.join(known, on=list(key), how="left")
                  .where(F.col("_known").isNull() | (F.col(version) >= F.col("_known"))).drop("_known"))
    kept = target.join(source.select(*key), on=list(key), how="left_anti")
    return kept.unionByName(source.select(*target.columns))


def newest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the one greatest by ``order`` (which must be unique per key)."""
    newest = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in order])
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])
    return (df.where(has_key)
            .withColumn("_rank", F.row_number().over(newest))
            .where(F.col("_rank") == 1).drop("_rank"))
