"""Sorting, top-k, medians and pattern search."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Global sort; pass ``F.col(c).desc_nulls_first()`` and the like for direction and NULL placement."""
    return df.orderBy(*keys)


def top_k(df: DataFrame, keys: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows by ``keys``.

    Planned as a per-partition top-k followed by one merge of at most
    ``k * partitions`` rows, never a full sort.
    """
    return df.orderBy(*keys).limit(k)


def head_rows(df: DataFrame, n: int, keys: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows in a stated order (a bare ``limit`` would return arbitrary rows)."""
    return df.orderBy(*keys).limit(n)


def tail_rows(df: DataFrame, keys: Sequence[str], n: int = 30,
              nulls_lowest: Sequence[str] = ()) -> DataFrame:
    """The last ``n`` rows by ``keys`` ascending (NULL lowest), returned in ascending order."""
    desc = [F.col(c).desc_nulls_last() for c in keys]
    asc = [F.col(c).asc_nulls_first() for c in keys]
    return df.orderBy(*desc).limit(n).orderBy(*asc)


def exact_median(df: DataFrame, by: Sequence[str], value: str, width: int) -> DataFrame:
    """The exact ``median`` of the whole numbers ``value`` in each group, for groups of any size.

    Values are first counted in ranges of ``width``, which finds the ranges that hold the middle one or two;
    only the values in these are then put in order.  NULLs don't count; a group without values gives no row.
    """
    known = df.where(F.col(value).isNotNull()).select(*by, value, F.floor(F.col(value) / width).alias("_range"))
    in_group = Window.partitionBy(*by)
    up_to = in_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = (known.groupBy(*by, "_range").agg(F.count("*").alias("_n"))
              .select(*by, "_range", (F.sum("_n").over(up_to) - F.col("_n")).alias("_before"), "_n", F.sum("_n").over(in_group).alias("_all"))
              .withColumn("_low", F.floor((F.col("_all") - 1) / 2)).withColumn("_high", F.floor(F.col("_all") / 2))
              .where("_before <= _high AND _before + _n > _low"))
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"r.{c}")) for c in [*by, "_range"]]
    counted = known.groupBy(*by, "_range", value).agg(F.count("*").alias("_copies"))
    middle = counted.alias("v").join(ranges.alias("r"), same).select("v.*", "_before", "_low", "_high")
    in_order = Window.partitionBy(*by, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = middle.withColumn("_end", F.col("_before") + F.sum("_copies").over(in_order)).withColumn("_start", F.col("_end") - F.col("_copies"))
    holds = lambda place: F.max(F.when((F.col("_start") <= F.col(place)) & (F.col(place) < F.col("_end")), F.col(value)))
    return placed.groupBy(*by).agg(((holds("_low") + holds("_high")) / 2).alias("median"))


def latest_row(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The single greatest row by ``keys`` (NULL lowest)."""
    return df.orderBy(*[F.col(c).desc_nulls_last() for c in keys]).limit(1)


def search_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose ``column`` matches a SQL LIKE pattern (case-sensitive; pushed to the scan)."""
    return df.where(F.col(column).like(pattern))
