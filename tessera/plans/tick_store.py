"""Corrected ticks and enriched quotes kept up to date load by load.

The feed comes in loads, one for each date of arrival.  A load brings the day's trades and quotes, late
ones of earlier days, and corrections.  It is merged into the days that it has rows for, and enriched
quotes are computed anew only for the series that it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.quality import latest_wins
from tessera.operators.timeseries import epoch_micros
from tessera.plans import ticks
from tessera.session import stored
from tessera.sources.days import DayTable

LOAD_REPORT = "load_date DATE, trade_dt DATE, received BIGINT, added BIGINT, corrected BIGINT"
REFRESH_REPORT = "load_date DATE, trade_dt DATE, added BIGINT, removed BIGINT"
#: Packed files are of this size or larger.
PACKED_BYTES = 128 * 1024 * 1024
# Before and after all loads.
_EARLIEST, _NEVER = "DATE'0001-01-01'", "DATE'9999-12-31'"


def tick_table(spark: SparkSession, root: str) -> DayTable:
    """The lasting table of corrected trades and quotes below ``root``."""
    return DayTable(spark, root, ticks.CORRECTED_SCHEMA)


def enriched_table(spark: SparkSession, root: str) -> DayTable:
    """The lasting table of enriched quotes below ``root``."""
    return DayTable(spark, root, ticks.ENRICHED_SCHEMA)


def load_rows(records: DataFrame) -> DataFrame:
    """Trades and quotes with a whole identity and an arrival time, with ``load_date``, the date of arrival."""
    whole = ticks.good_records(records).dropna(subset=[*ticks.IDENTITY, "arrival_tm"])
    return whole.select(*ticks.CORRECTED_COLUMNS, F.to_date("arrival_tm").alias("load_date"))


def pending_loads(rows: DataFrame, table: DayTable) -> dict[dt.date, set[dt.date]]:
    """The loads that the table does not contain, in order, each with the trade dates that it has rows for."""
    found: dict[dt.date, set[dt.date]] = {}
    for r in rows.select("load_date", "trade_dt").distinct().orderBy("load_date").collect():  # a row for each day of a load
        if r["load_date"].isoformat() not in table.loads:
            found.setdefault(r["load_date"], set()).add(r["trade_dt"])
    return found


def merge_loads(table: DayTable, rows: DataFrame, loads: dict[dt.date, set[dt.date]]) -> None:
    """Merge the rows of ``loads`` into their trade dates: an identity's latest-arriving rows stay."""
    days, columns = set().union(*loads.values()), ticks.CORRECTED_COLUMNS
    new = rows.where(F.col("load_date").isin(list(loads)))
    merged = latest_wins(table.read(days).select(*columns).unionByName(new.select(*columns)), ticks.IDENTITY, "arrival_tm")
    table.replace(merged, days, F.to_date("arrival_tm"), [d.isoformat() for d in loads])


def apply_loads(table: DayTable, records: DataFrame) -> DataFrame:
    """Bring the table up to date with all loads in ``records``, a stored ingest, that it does not contain yet.

    Returns, for each load and trade date, the rows ``received`` and how many identities they ``added`` or
    ``corrected``.  Loads that wait together are merged in one pass, which gives the same as one after the other.
    A load counts as complete once it is applied: its rows are passed over from then on.
    """
    rows = load_rows(records)
    loads = pending_loads(rows, table)
    if not loads:
        return table.spark.createDataFrame([], LOAD_REPORT)
    of_loads = rows.where(F.col("load_date").isin(list(loads))).groupBy(*ticks.IDENTITY, "load_date").agg(F.count("*").alias("n"))
    first = of_loads.withColumn("first", F.min("load_date").over(Window.partitionBy(*ticks.IDENTITY)))  # a row for each load
    known = table.read(set().union(*loads.values())).select(*ticks.IDENTITY).distinct().withColumn("known", F.lit(True))
    is_new = F.col("known").isNull() & (F.col("load_date") == F.col("first"))
    # read from the files of the version before the merge
    report = first.join(known, ticks.IDENTITY, "left").groupBy("load_date", "trade_dt").agg(
        F.sum("n").alias("received"), F.count_if(is_new).alias("added"), F.count_if(~is_new).alias("corrected"))
    merge_loads(table, rows, loads)
    return report


def _history(known: DataFrame, waiting: DataFrame) -> DataFrame:
    """Ticks with the loads between which each is in force: from ``since`` until before ``until``, if that is not NULL.

    A tick ends with the first load that has a later arrival of its identity.  ``known`` ones were there before all loads.
    """
    ticks_of = known.withColumn("since", F.expr(_EARLIEST)).unionByName(waiting.withColumnRenamed("load_date", "since"))
    later = Window.partitionBy(*ticks.IDENTITY).orderBy(F.col("_us").desc()).rangeBetween(Window.unboundedPreceding, -1)
    ended = ticks_of.withColumn("_us", epoch_micros("arrival_tm")).withColumn("until", F.min("since").over(later)).drop("_us")
    return ended.where("until IS NULL OR since < until")


def _in_force(history: DataFrame, states: DataFrame) -> DataFrame:
    """The ticks of each series as they stood after the loads ``as_of`` of ``states``."""
    return history.join(states, ticks.SERIES).where("since <= as_of AND (until IS NULL OR as_of < until)")


def refresh_enriched(corrected: DayTable, enriched: DayTable, records: DataFrame) -> DataFrame:
    """Apply all waiting loads to both tables and report, for each load, the days whose enriched quotes it changed.

    A load touches the series (symbol and exchange) of the days that it has rows for, and of the next calendar
    days, whose prior close it may change.  Only those are enriched again, and only days with a row that differs are
    written.  The states of a series after each of several waiting loads that touch it are computed side by side.
    """
    spark, series, columns, state = enriched.spark, ticks.SERIES, ticks.ENRICHED_COLUMNS, ["as_of", "next", "alone"]
    rows = load_rows(records)
    loads = pending_loads(rows, enriched)
    if not loads:
        return spark.createDataFrame([], REFRESH_REPORT)
    waiting = rows.where(F.col("load_date").isin(list(loads)))
    touched = waiting.select(*series, F.col("load_date").alias("as_of")).distinct()
    touched = touched.union(touched.withColumn("trade_dt", F.date_add("trade_dt", 1))).distinct()
    # a state lasts until the next load that touches the series; one alone has no other rows to be compared with
    whole = Window.partitionBy(*series)
    steps = stored(touched.select(
        *series, "as_of", F.coalesce(F.lead("as_of").over(whole.orderBy("as_of")), F.expr(_NEVER)).alias("next"),
        ((F.count("*").over(whole) == 1) & ~F.col("trade_dt").isin(enriched.days)).alias("alone")), "touched_series")

    days = set().union(*loads.values())
    near = days | {d + dt.timedelta(days=n) for d in days for n in (-1, 1)}
    known = corrected.read(near).where(~F.to_date("arrival_tm").isin(list(loads)))
    history = stored(_history(known.select(*ticks.CORRECTED_COLUMNS), waiting), "tick_history")
    versions = stored(_in_force(history.drop("arrival_tm"), steps).drop("since", "until"), "tick_versions")
    # closes are read from the day before, as they stood after the same loads
    before = _in_force(ticks.trades_of(history, "since", "until"), steps.withColumn("trade_dt", F.date_sub("trade_dt", 1)))
    fresh = stored(ticks.enrich_quotes(versions.where("rec_type = 'T'"), versions.where("rec_type = 'Q'"), apart=state,
                                       closes_from=before), "enriched_versions")

    # every row counts for the load that brings it and against the one after which it is there no more
    old = enriched.read(near).join(steps.groupBy(*series).agg(F.min("as_of").alias("load_date")), series)
    several = fresh.where("NOT alone")
    signed = (several.select(*columns, F.col("as_of").alias("load_date"), F.lit(1).alias("n"))
              .unionByName(several.where(F.col("next") < F.expr(_NEVER)).select(*columns, F.col("next").alias("load_date"), F.lit(-1).alias("n")))
              .unionByName(old.select(*columns, "load_date", F.lit(-1).alias("n"))))
    changes = signed.groupBy("load_date", *columns).agg(F.sum("n").alias("n")).where("n != 0").select("load_date", "trade_dt", "n")
    first = fresh.where("alone").groupBy(F.col("as_of").alias("load_date"), "trade_dt").agg(F.count("*").alias("n"))
    report = changes.unionByName(first).groupBy("load_date", "trade_dt").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("added"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed"))
    report = stored(report, "enriched_changes")
    changed = {r["trade_dt"] for r in report.select("trade_dt").distinct().collect()}  # a row for each day

    missing = {load: of for load, of in loads.items() if load.isoformat() not in corrected.loads}
    if missing:
        renewed = set().union(*missing.values())
        latest = history.where(F.col("until").isNull() & F.col("trade_dt").isin(list(renewed)))
        corrected.replace(latest, renewed, F.to_date("arrival_tm"), [d.isoformat() for d in missing])
    last = fresh.where((F.col("next") == F.expr(_NEVER)) & F.col("trade_dt").isin(list(changed)))
    kept = enriched.read(changed).join(steps, series, "left_anti")
    enriched.replace(kept.select(*columns).unionByName(last.select(*columns)), changed, loads=[d.isoformat() for d in loads])
    return report


def pack(table: DayTable, packed_bytes: int = PACKED_BYTES) -> DataFrame:
    """Put the many files of each day into few of about ``packed_bytes``, without changing a row.

    Returns ``trade_dt, row_count, files_before, files_after, bytes_after``.  Days that have as few files as they
    need are left alone, so packing twice changes nothing.  Rows are sorted, so that a reader can skip parts of a file.
    """
    day, totals = table.day, [F.count("*").alias("files"), F.sum("length").alias("bytes")]
    before = {r[day]: r for r in table.files().groupBy(day).agg(*totals).collect()}  # a row for each day
    wanted = {d: max(1, r["bytes"] // packed_bytes) for d, r in before.items()}
    many = [d for d, r in before.items() if r["files"] > wanted[d]]
    if many:
        size = F.element_at(F.create_map(*[F.lit(x) for d in many for x in (d, wanted[d])]), F.col(day))
        rows = table.read(many).withColumn("_file", F.pmod(F.xxhash64("symbol", "exchange", "event_tm", "event_seq_nb"), size))
        dealt = rows.repartition(sum(wanted[d] for d in many), day, "_file")
        table.replace(dealt.sortWithinPartitions(day, "rec_type", "symbol", "exchange", "event_tm"), many)
    after = table.files().groupBy(day).agg(*totals)
    counts = table.read().groupBy(day).agg(F.count("*").alias("row_count"))
    files = table.spark.createDataFrame([(d, r["files"]) for d, r in before.items()], f"{day} DATE, files_before BIGINT")
    return counts.join(files, day).join(after, day).select(day, "row_count", "files_before", F.col("files").alias("files_after"),
                                                           F.col("bytes").alias("bytes_after"))
