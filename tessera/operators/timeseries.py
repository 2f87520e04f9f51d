"""Time-series operators on irregular event series.

Two ideas keep a very busy series (a hot symbol on a busy day) from landing in
one task:

* Rows are first reduced to one per group and instant with an aggregate that
  Spark combines map-side, so repeated rows and crowded instants shrink before
  any shuffle; results are joined back to the rows on ``(group, instant)``.
* Windows are partitioned by the group plus a fixed-width time bucket.
  :func:`windowed_mean` copies the instants near a bucket's end into the next
  bucket as well (a "halo"), so every trailing frame is complete inside one
  (group, bucket) partition; :func:`forward_fill` fills inside each bucket and
  carries the last value of earlier buckets in through a small per-bucket
  summary table joined back on the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_micros(on: str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, with no time zone applied."""
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, CAST(`{on}` AS TIMESTAMP_NTZ))")


def time_bucket(micros: Column, width_us: int) -> Column:
    """Floor division of a microsecond count into buckets of ``width_us``."""
    return ((micros - F.pmod(micros, F.lit(width_us))) / F.lit(width_us)).cast("long")


def with_lead_in(df: DataFrame, on: str, span_us: int, width_us: int) -> DataFrame:
    """Deal rows to time buckets so that each finds all rows of the ``span_us`` before it in its own bucket.

    Adds ``_us``, the time, and ``_part``, the bucket.  A row near the end of its bucket comes again in the next
    one, with ``_own`` false.  Rows without a time go.
    """
    timed = df.withColumn("_us", epoch_micros(on)).withColumn("_home", time_bucket(F.col("_us"), width_us))
    parts = F.sequence("_home", time_bucket(F.col("_us") + F.lit(span_us), width_us))
    return timed.withColumn("_part", F.explode(parts)).withColumn("_own", F.col("_part") == F.col("_home")).drop("_home")


def windowed_mean(instants: DataFrame, by: Sequence[str], on: str, sum_col: str, count_col: str,
                  span_minutes: int, out: str, avg_type, sum_type,
                  bucket_minutes: int | None = None) -> DataFrame:
    """Trailing-frame mean over rows already reduced to one per ``(by, on)`` with a sum and a count.

    ``out`` is the frame's total divided by its count (NULL when the count is
    0), computed like Spark's ``avg`` from one running total, so the cost does not
    grow with the number of instants in a frame.  A frame with a NaN or infinite
    value gives NaN.  The window is partitioned by ``by`` plus
    a time bucket of ``bucket_minutes`` (default four spans); instants in the
    last ``span`` of a bucket are also copied into the next bucket, so every
    frame is complete inside one partition.
    """
    bucket_minutes = max(bucket_minutes or 4 * span_minutes, span_minutes)
    span = span_minutes * 60 * 1_000_000
    width = bucket_minutes * 60 * 1_000_000
    rows = (instants.withColumn("_us", epoch_micros(on))
            .withColumn("_home", time_bucket(F.col("_us"), width)))
    near_end = F.col("_us") >= (F.col("_home") + F.lit(1)) * F.lit(width) - F.lit(span)
    copies = F.when(near_end, F.array(F.col("_home"), F.col("_home") + F.lit(1))).otherwise(F.array(F.col("_home")))
    rows = rows.withColumn("_part", F.explode(copies))
    # Each instant enters the frame at its time and leaves it one microsecond after the span.
    finite = F.lit(True) if isinstance(sum_type, DecimalType) else F.coalesce(
        ~F.isnan(sum_col) & (F.abs(sum_col) != float("inf")), F.lit(True))
    amount = F.coalesce(F.when(finite, F.col(sum_col)), F.lit(0)).cast(sum_type)

    def step(sign: int, at: Column, kept: Column) -> Column:
        return F.struct(at.alias("at"), kept.alias("kept"), (amount * F.lit(sign)).cast(sum_type).alias("amount"),
                        (F.col(count_col) * F.lit(sign)).alias("count"), ((~finite).cast("int") * F.lit(sign)).alias("odd"))

    steps = rows.select(*instants.columns, "_part", F.inline(F.array(
        step(1, F.col("_us"), F.col("_part") == F.col("_home")), step(-1, F.col("_us") + F.lit(span + 1), F.lit(False)))).alias(
            "_at", "_kept", "_amount", "_count", "_odd"))
    so_far = (Window.partitionBy(*by, "_part").orderBy("_at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    total, count, odd = F.sum("_amount").over(so_far).cast(sum_type), F.sum("_count").over(so_far), F.sum("_odd").over(so_far)
    if isinstance(avg_type, DecimalType):
        mean = (total / count.cast(DecimalType(20, 0))).cast(avg_type)
    else:
        mean = F.when(odd > 0, F.lit(float("nan"))).otherwise(total / count).cast(avg_type)
    return steps.withColumn(out, F.when(count > 0, mean)).where("_kept").select(*instants.columns, out)


def average_types(df: DataFrame, value: str):
    """The type ``avg(value)`` returns and the type its running sum is kept in."""
    dtype = df.schema[value].dataType
    if isinstance(dtype, DecimalType):
        return (DecimalType(min(38, dtype.precision + 4), min(38, dtype.scale + 4)),
                DecimalType(min(38, dtype.precision + 10), dtype.scale))
    return DoubleType(), DoubleType()


def moving_average(df: DataFrame, by: Sequence[str], on: str, value: str,
                   span_minutes: int = 30, out: str = "mov_avg",
                   bucket_minutes: int | None = None) -> DataFrame:
    """Unweighted mean of ``value`` over the trailing frame ``[t - span, t]`` of each row.

    Both ends are included, as are other rows at the same time and repeated rows;
    NULL values are skipped and a frame with none gives NULL.  The frame never
    leaves the row's ``by`` group; a row with a NULL time or group field gets
    NULL.  The mean has the type and rounding of Spark's ``avg`` (for
    ``decimal(10,2)`` that is ``decimal(14,6)``, rounded half up).

    Rows are first reduced to one per group and instant (sum and count, combined
    map-side), so repeated rows and busy instants cost nothing extra; the
    bucketed window of :func:`windowed_mean` runs over those instants, and the
    means are joined back to the rows on ``(by, on)`` (adaptive execution
    splits a skewed join partition).
    """
    avg_type, sum_type = average_types(df, value)
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*by, on]])
    instants = (df.where(present).groupBy(*by, on)
                .agg(F.sum(value).alias("_sum"), F.count(value).alias("_n")))
    averaged = windowed_mean(instants, by, on, "_sum", "_n", span_minutes, out, avg_type, sum_type,
                             bucket_minutes).select(*by, on, out)
    return df.join(averaged, on=[*by, on], how="left").select(*df.columns, out)


def forward_fill(df: DataFrame, by: Sequence[str], on: str, order: Sequence[str],
                 columns: Sequence[str], bucket_minutes: int = 30,
                 suffix: str = "_filled") -> DataFrame:
    """Give each row, per column, the last non-NULL value at or before it within its group.

    Rows are ordered by ``on`` and then by ``order`` (ascending, NULL first);
    each column is filled on its own, so a NULL in one never erases the last
    value of another.  Without ``order`` all rows of an instant get the value that
    one of them has.  Adds ``<column><suffix>`` for every column.
    """
    width = bucket_minutes * 60 * 1_000_000
    keys = [*by, "_b"]
    rows = (df.withColumn("_us", epoch_micros(on))
            .withColumn("_b", time_bucket(F.col("_us"), width)))
    ordering = [F.col("_us"), *[F.col(c).asc_nulls_first() for c in order]]
    upto = Window.partitionBy(*keys).orderBy(*ordering)
    upto = (upto.rowsBetween if order else upto.rangeBetween)(Window.unboundedPreceding, Window.currentRow)
    local = rows
    for c in columns:
        local = local.withColumn(f"_loc_{c}", F.last(c, ignorenulls=True).over(upto))

    # Each bucket's last non-NULL value, aggregated map-side before its (small) shuffle.
    rank = F.struct("_us", *order) if order else F.col("_us")
    summary = rows.groupBy(*keys).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(f"_last_{c}") for c in columns])
    before = (Window.partitionBy(*by).orderBy("_b")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(
        *keys, *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carry_{c}") for c in columns])

    joined = local.join(carry, on=keys, how="left")
    for c in columns:
        joined = joined.withColumn(f"{c}{suffix}", F.coalesce(F.col(f"_loc_{c}"), F.col(f"_carry_{c}")))
    return joined.drop("_us", "_b", *[f"_loc_{c}" for c in columns], *[f"_carry_{c}" for c in columns])


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], on: str, values: Sequence[str],
              order: Sequence[str] = (), bucket_minutes: int = 30,
              right_unique: bool = False) -> DataFrame:
    """Backward as-of join: each left row gets, per value column, the last non-NULL value of a right
    row of the same ``by`` group at or before its ``on`` time (NULL before any).

    Right rows come first at equal times, then ``order`` decides among them
    (ascending, NULL first).  Left rows are kept one for one; a left row with a
    NULL time or group field gets NULL values.  The right side is reduced to one
    row per group and instant (combined map-side; pass ``right_unique`` when it
    is already), and a bucketed :func:`forward_fill` runs over these and the left
    rows, which are shuffled only once.
    """
    for c in values:
        if c in left.columns:
            raise ValueError(f"left already has a column named {c}")
    keys = [*by, on]
    found = right.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in keys]))
    if not right_unique:
        rank = F.struct(*order) if order else F.lit(0)
        found = found.groupBy(*keys).agg(*[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), rank)).alias(c) for c in values])
    events = left.withColumn("_asof_left", F.lit(True)).unionByName(found.select(*keys, *values), allowMissingColumns=True)
    filled = forward_fill(events, by=by, on=on, order=[], columns=values, bucket_minutes=bucket_minutes)
    return filled.where("_asof_left").select(*left.columns, *[F.col(f"{c}_filled").alias(c) for c in values])


def running_last(df: DataFrame, by: Sequence[str], on: str, order: Sequence[str], value: str,
                 out: str = "last_value") -> DataFrame:
    """``LAST(value)`` over the default frame of a window ordered by ``on``.

    The default frame ends at the current row's last peer, so the result is the
    value of the last row sharing this row's ``on`` (last by ``order``, NULL
    lowest), or NULL if that value is NULL; earlier times never matter.
    Computed as one aggregate per group and instant (combined map-side) joined
    back on ``(by, on)``; rows with a NULL group or time field match each other.
    """
    keys = [*by, on]
    last = (df.groupBy(*keys).agg(F.max_by(F.col(value), F.struct(*order)).alias(out))
            .select(*[F.col(k).alias(f"_k_{k}") for k in keys], out))
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    return df.join(last, on=cond, how="left").select(*df.columns, out)


def last_by(df: DataFrame, by: Sequence[str], order: Sequence[str], values: dict[str, str],
            count_as: str | None = None) -> DataFrame:
    """Per group, the named values of the last row by ``order`` (ascending, NULL lowest).

    ``values`` maps output names to input columns.  An aggregation, so hot
    groups are combined map-side before the shuffle.
    """
    rank = F.struct(*order)
    aggs = [F.max_by(F.col(src), rank).alias(name) for name, src in values.items()]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*by).agg(*aggs)
