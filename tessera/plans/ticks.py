"""Trade and quote feed: ingest, end-of-day correction and quote enrichment.

The jobs form a chain, each a single lazy Spark plan:

1. :func:`parse_tick_lines` turns raw CSV and JSON feed lines into typed trade
   (``T``), quote (``Q``) and bad (``B``) records in one projection, with no
   Python worker involved.  :func:`ingest_ticks` stores them by record type.
2. :func:`correct_ticks` keeps the latest-arriving version of every trade and
   quote (late corrections win); :func:`load_end_of_day` publishes it by day.
3. :func:`enrich_quotes` gives every corrected quote the latest trade price,
   the trailing 30-minute moving average of trade prices, and the bid and ask
   moves against the prior day's closing trade.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import (COUNT_PATTERN, parse_count, parse_date, parse_json_object, parse_price,
                                       parse_time)
from tessera.operators.quality import (duplicate_audit, latest_wins, latest_wins_keep_null_keys,
                                       bag_diff)
from tessera.operators.timeseries import (asof_join, average_types, last_by, moving_average, running_last,
                                          windowed_mean)
from tessera.sources.files import overwrite_partitions

# Columns of a parsed feed record, in storage order.
TICK_COLUMNS = ["line_id", "trade_dt", "rec_type", "symbol", "exchange", "event_tm",
                "event_seq_nb", "arrival_tm", "trade_pr", "bid_pr", "bid_size", "ask_pr",
                "ask_size", "partition"]
# Identity of a trade or quote version; arrival_tm tells versions apart.
IDENTITY = ["rec_type", "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]
# Columns of a corrected record.
CORRECTED_COLUMNS = ["rec_type", "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb",
                     "arrival_tm", "trade_pr", "bid_pr", "bid_size", "ask_pr", "ask_size"]
# Grouping of a symbol's trading on one exchange and day.
SERIES = ["trade_dt", "symbol", "exchange"]
# Columns of an enriched quote, in output order.
ENRICHED_COLUMNS = ["trade_dt", "symbol", "event_tm", "event_seq_nb", "exchange", "bid_pr",
                    "bid_size", "ask_pr", "ask_size", "latest_trade_pr", "latest_mov_avg_pr",
                    "bid_pr_mv", "ask_pr_mv"]

# Keys of a JSON feed object; event_type carries the record type.
_JSON_SCHEMA = ("trade_dt STRING, arrival_tm STRING, event_type STRING, symbol STRING, "
                "event_tm STRING, event_seq_nb STRING, exchange STRING, trade_pr STRING, "
                "bid_pr STRING, bid_size STRING, ask_pr STRING, ask_size STRING")


def _empty_to_null(c):
    return F.when(c != F.lit(""), c)


def parse_tick_lines(lines: DataFrame, line_col: str = "line", file_col: str = "file_name",
                     id_col: str = "line_id", keep: Sequence[str] = (), fmt: str = "auto") -> DataFrame:
    """Parse feed lines into typed records tagged ``T``, ``Q`` or ``B`` in ``partition``.

    Lines of files ending ``.json`` are JSON objects (``event_type`` is the record
    type; a missing key is an empty field; a number and its numeric string read
    alike).  Other lines split on every comma into ``trade_dt, arrival_tm,
    rec_type, symbol, event_tm, event_seq_nb, exchange`` followed by
    ``trade_pr`` for a trade (8 fields at least) or ``bid_pr, bid_size, ask_pr,
    ask_size`` for a quote (11 at least).

    Empty fields become NULL, except that CSV symbol and exchange stay ``''``.
    A sequence number or size that is not all digits becomes NULL.  A record is
    bad (``B``, every parsed column NULL) when its type is not exactly ``T`` or
    ``Q``, it has too few fields, a present date, time or price is malformed, or
    a number overflows its column type.  Prices round half up to cents.
    ``keep`` names input columns to carry along unchanged.  ``fmt`` is
    ``"auto"`` (JSON for files ending ``.json``), ``"csv"`` or ``"json"``; with
    a fixed format no file column is needed.

    The work is one pass of column expressions.  Each line is split or decoded
    once, in its own projection, and later steps only read fields of that result.
    """
    if fmt == "auto":
        is_json = F.col(file_col).endswith(".json")
    elif fmt in ("csv", "json"):
        is_json = F.lit(fmt == "json")
    else:
        raise ValueError(f"unknown feed format {fmt!r}")
    line = F.col(line_col)
    decoded = lines.select(
        F.col(id_col).alias("line_id"), *[F.col(c) for c in keep],
        is_json.alias("_is_json"),
        F.when(~is_json, F.split(line, ",", -1)).alias("_parts"),
        F.when(is_json, parse_json_object(line, _JSON_SCHEMA)).alias("_json"))

    parts, j, js = F.col("_parts"), F.col("_json"), F.col("_is_json")

    def pick(name, index, empty_is_null=True):
        csv_value = F.get(parts, index)
        if empty_is_null:
            csv_value = _empty_to_null(csv_value)
        return F.when(js, _empty_to_null(j[name])).otherwise(csv_value)

    fields = decoded.select(
        "line_id", *keep,
        F.when(js, j["event_type"]).otherwise(F.get(parts, 2)).alias("_s_rec_type"),
        F.when(js, F.lit(100)).otherwise(F.size(parts)).alias("_s_size"),
        pick("trade_dt", 0).alias("_s_trade_dt"),
        pick("arrival_tm", 1).alias("_s_arrival_tm"),
        pick("symbol", 3, empty_is_null=False).alias("_s_symbol"),
        pick("event_tm", 4).alias("_s_event_tm"),
        pick("event_seq_nb", 5).alias("_s_event_seq_nb"),
        pick("exchange", 6, empty_is_null=False).alias("_s_exchange"),
        pick("trade_pr", 7).alias("_s_trade_pr"),
        pick("bid_pr", 7).alias("_s_bid_pr"),
        pick("bid_size", 8).alias("_s_bid_size"),
        pick("ask_pr", 9).alias("_s_ask_pr"),
        pick("ask_size", 10).alias("_s_ask_size"))

    rec = F.col("_s_rec_type")
    is_t = F.coalesce(rec == F.lit("T"), F.lit(False))
    is_q = F.coalesce(rec == F.lit("Q"), F.lit(False))
    shaped = fields.select(
        "line_id", *keep, "_s_rec_type", "_s_symbol", "_s_exchange",
        "_s_trade_dt", "_s_arrival_tm", "_s_event_tm", "_s_event_seq_nb",
        F.when(is_t, F.col("_s_trade_pr")).alias("_s_trade_pr"),
        F.when(is_q, F.col("_s_bid_pr")).alias("_s_bid_pr"),
        F.when(is_q, F.col("_s_bid_size")).alias("_s_bid_size"),
        F.when(is_q, F.col("_s_ask_pr")).alias("_s_ask_pr"),
        F.when(is_q, F.col("_s_ask_size")).alias("_s_ask_size"),
        ((is_t & (F.col("_s_size") >= 8)) | (is_q & (F.col("_s_size") >= 11))).alias("_s_shape_ok"))

    typed = shaped.select(
        "*",
        parse_date("_s_trade_dt").alias("trade_dt"),
        parse_time("_s_arrival_tm").alias("arrival_tm"),
        parse_time("_s_event_tm").alias("event_tm"),
        parse_count("_s_event_seq_nb").alias("event_seq_nb"),
        parse_price("_s_trade_pr").alias("trade_pr"),
        parse_price("_s_bid_pr").alias("bid_pr"),
        parse_count("_s_bid_size").alias("bid_size"),
        parse_price("_s_ask_pr").alias("ask_pr"),
        parse_count("_s_ask_size").alias("ask_size"),
    )

    def malformed(field):
        return F.col(f"_s_{field}").isNotNull() & F.col(field).isNull()

    def overflow(field):
        return F.coalesce(F.col(f"_s_{field}").rlike(COUNT_PATTERN), F.lit(False)) & F.col(field).isNull()

    bad_value = (malformed("trade_dt") | malformed("arrival_tm") | malformed("event_tm")
                 | malformed("trade_pr") | malformed("bid_pr") | malformed("ask_pr")
                 | overflow("event_seq_nb") | overflow("bid_size") | overflow("ask_size"))
    good = F.col("_s_shape_ok") & ~bad_value
    flagged = typed.withColumn("_good", good)

    def if_good(source, name):
        return F.when(F.col("_good"), F.col(source)).alias(name)

    return flagged.select(
        "line_id",
        if_good("trade_dt", "trade_dt"),
        if_good("_s_rec_type", "rec_type"),
        if_good("_s_symbol", "symbol"),
        if_good("_s_exchange", "exchange"),
        if_good("event_tm", "event_tm"),
        if_good("event_seq_nb", "event_seq_nb"),
        if_good("arrival_tm", "arrival_tm"),
        if_good("trade_pr", "trade_pr"),
        if_good("bid_pr", "bid_pr"),
        if_good("bid_size", "bid_size"),
        if_good("ask_pr", "ask_pr"),
        if_good("ask_size", "ask_size"),
        F.when(F.col("_good"), F.col("_s_rec_type")).otherwise(F.lit("B")).alias("partition"),
        *keep,
    )


def lines_of_type(lines: DataFrame, rec_type: str, line_col: str = "line", file_col: str = "file_name") -> DataFrame:
    """The lines that may hold records of one type: CSV lines with it as third field, JSON lines with it as a string.

    Reports on trades or quotes alone parse and store only these.  A JSON string may also be written as an escape.
    """
    line = F.col(line_col)
    in_json = line.contains(f'"{rec_type}"') | line.contains(f"\\u{ord(rec_type):04x}")
    return lines.where(F.when(F.col(file_col).endswith(".json"), in_json).otherwise(line.rlike(f"^[^,]*,[^,]*,{rec_type},")))


def parse_ticks_csv(lines: DataFrame, **options) -> DataFrame:
    """:func:`parse_tick_lines` for lines that are all CSV."""
    return parse_tick_lines(lines, fmt="csv", **options)


def parse_ticks_json(lines: DataFrame, **options) -> DataFrame:
    """:func:`parse_tick_lines` for lines that are all JSON objects."""
    return parse_tick_lines(lines, fmt="json", **options)


def ingest_ticks(lines: DataFrame, out: str, mode: str = "errorifexists") -> dict[str, int]:
    """Parse feed lines and store them as Parquet partitioned by ``partition`` (T, Q, B).

    Each record keeps the ``file_name`` it came from, and bad rows keep their raw
    text in ``raw_line`` so they can be corrected and resent.  The
    per-partition row counts are gathered while writing (no second pass) and
    returned; they always add up to the number of input lines.  An existing
    dataset at ``out`` is an error unless ``mode`` says otherwise.

    Storing the parsed records is also what keeps later stages cheap: filters
    of the correction and enrichment jobs then reach the Parquet scan (and the
    ``partition`` folders) instead of being folded into the parsing expressions.
    """
    parsed = parse_tick_lines(lines, keep=["file_name", "line"])
    stored = parsed.select(*TICK_COLUMNS[:-1], "file_name",
                           F.when(F.col("partition") == "B", F.col("line")).alias("raw_line"),
                           "partition")
    obs = Observation("ingest_ticks")
    observed = stored.observe(
        obs,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("partition") == "T").alias("T"),
        F.count_if(F.col("partition") == "Q").alias("Q"),
        F.count_if(F.col("partition") == "B").alias("B"))
    observed.write.mode(mode).partitionBy("partition").parquet(out)
    return {k: int(v) for k, v in obs.get.items()}


# Schema of the stored ingest output, partition column last.
INGEST_SCHEMA = ("line_id BIGINT, trade_dt DATE, rec_type STRING, symbol STRING, exchange STRING, "
                 "event_tm TIMESTAMP_NTZ, event_seq_nb INT, arrival_tm TIMESTAMP_NTZ, "
                 "trade_pr DECIMAL(10,2), bid_pr DECIMAL(10,2), bid_size INT, ask_pr DECIMAL(10,2), "
                 "ask_size INT, file_name STRING, raw_line STRING, partition STRING")
# Schema of the stored corrected records, partition columns last.
CORRECTED_SCHEMA = ("symbol STRING, exchange STRING, event_tm TIMESTAMP_NTZ, event_seq_nb INT, "
                    "arrival_tm TIMESTAMP_NTZ, trade_pr DECIMAL(10,2), bid_pr DECIMAL(10,2), "
                    "bid_size INT, ask_pr DECIMAL(10,2), ask_size INT, rec_type STRING, trade_dt DATE")
# Schema of the stored enriched quotes, partition column last.
ENRICHED_SCHEMA = ("symbol STRING, event_tm TIMESTAMP_NTZ, event_seq_nb INT, exchange STRING, "
                   "bid_pr DECIMAL(10,2), bid_size INT, ask_pr DECIMAL(10,2), ask_size INT, "
                   "latest_trade_pr DECIMAL(10,2), latest_mov_avg_pr DECIMAL(14,6), "
                   "bid_pr_mv DECIMAL(11,2), ask_pr_mv DECIMAL(11,2), trade_dt DATE")


def record_type_counts(parsed: DataFrame) -> DataFrame:
    """Rows per ``rec_type``; bad rows form the NULL group."""
    return parsed.groupBy("rec_type").agg(F.count(F.lit(1)).alias("row_count"))


def counts_by_file(parsed: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Per feed file: lines, trades, quotes and bad records (lines = trades + quotes + bad)."""
    p = F.col("partition")
    return parsed.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(p == "T").alias("trades"),
        F.count_if(p == "Q").alias("quotes"),
        F.count_if(p == "B").alias("bad"))


def bad_lines(records: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """The quarantined lines, exactly as received, with their file."""
    return records.where(F.col("partition") == "B").select(
        "line_id", "file_name", F.col(line_col).alias("line"))


def good_records(parsed: DataFrame) -> DataFrame:
    """Trades and quotes, without the bad records."""
    return parsed.where(F.col("partition").isin("T", "Q"))


def correct_ticks(records: DataFrame, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Keep the latest-arriving version of each trade and quote.

    A version's identity is ``(rec_type, trade_dt, symbol, exchange, event_tm,
    event_seq_nb)``.  Rows with a NULL identity field or NULL ``arrival_tm`` are
    dropped; all rows tied on the greatest arrival stay (a line delivered twice
    gives two equal rows).  ``dates`` limits the result to those trade dates.
    """
    good = good_records(records)
    if dates is not None:
        good = good.where(F.col("trade_dt").isin(list(dates)))
    return latest_wins(good, IDENTITY, "arrival_tm").select(*CORRECTED_COLUMNS)


def correct_ticks_keep_null_keys(records: DataFrame) -> DataFrame:
    """Latest-version filter in which NULL identity fields group together instead of dropping out."""
    return latest_wins_keep_null_keys(good_records(records), IDENTITY, "arrival_tm").select(
        *CORRECTED_COLUMNS)


def latest_wins_method_diff(records: DataFrame) -> DataFrame:
    """Rows only one latest-version method returns: ``window_only`` or ``join_only``."""
    return bag_diff(correct_ticks_keep_null_keys(records), correct_ticks(records),
                    a_only="window_only", b_only="join_only")


def load_end_of_day(records: DataFrame, out: str, dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Publish corrected trades and quotes, partitioned by record type and trade date.

    Only the days present in the result are overwritten; other days stay as they
    were, and a rerun for the same days changes nothing.  A day that may lose all its
    rows belongs in a :class:`~tessera.sources.days.DayTable`.
    """
    corrected = correct_ticks(records, dates)
    overwrite_partitions(corrected, out, ["rec_type", "trade_dt"])
    return corrected


def audit_duplicates(records: DataFrame) -> DataFrame:
    """Every version of an identity that arrived more than once, with the number of versions."""
    audited = duplicate_audit(good_records(records), IDENTITY, "arrival_tm")
    return audited.select(*IDENTITY, "arrival_tm", "trade_pr", "bid_pr", "ask_pr", "versions")


def arrival_times(records: DataFrame) -> DataFrame:
    """Distinct ``(rec_type, arrival_tm)`` with the rows carrying them."""
    return (good_records(records).groupBy("rec_type", "arrival_tm")
            .agg(F.count(F.lit(1)).alias("row_count")))


def correction_summary(records: DataFrame) -> DataFrame:
    """Per day, symbol and exchange: trades, corrected trades and superseded versions.

    ``trades`` counts distinct identities, ``corrected`` those with two or more
    rows, ``superseded`` rows older than their identity's latest arrival.
    """
    ident = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]
    rows = records.where((F.col("partition") == "T")
                         & F.col("trade_dt").isNotNull() & F.col("symbol").isNotNull()
                         & F.col("exchange").isNotNull() & F.col("event_tm").isNotNull()
                         & F.col("event_seq_nb").isNotNull() & F.col("arrival_tm").isNotNull())
    per_id = rows.groupBy(*ident, "arrival_tm").agg(F.count(F.lit(1)).alias("_n"))
    per_identity = per_id.groupBy(*ident).agg(
        F.sum("_n").alias("_rows"),
        F.max_by("_n", "arrival_tm").alias("_at_latest"))
    return per_identity.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("_rows") >= 2).alias("corrected"),
        F.sum(F.col("_rows") - F.col("_at_latest")).cast("long").alias("superseded"))


def trades_of(corrected: DataFrame, *more: str) -> DataFrame:
    """The trade rows of corrected records, with the columns named in ``more``."""
    return (corrected.where(F.col("rec_type") == "T")
            .select(*SERIES, "event_tm", "event_seq_nb", "arrival_tm", "trade_pr", *more))


def quotes_of(corrected: DataFrame) -> DataFrame:
    """The quote rows of corrected records."""
    return (corrected.where(F.col("rec_type") == "Q")
            .select(*SERIES, "event_tm", "event_seq_nb", "arrival_tm", "bid_pr", "bid_size",
                    "ask_pr", "ask_size"))


def trades_on(trades: DataFrame, date: dt.date) -> DataFrame:
    """One day's trades (the date is a typed literal, so it prunes ``trade_dt`` folders)."""
    return trades.where(F.col("trade_dt") == F.lit(date))


def quotes_on_traded_dates(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Quotes of the dates that have at least one trade (a semi join on the date alone)."""
    return quotes.join(trades.select("trade_dt").distinct(), on="trade_dt", how="left_semi")


# Width of the time buckets that split a series' work across tasks.
BUCKET_MINUTES = 120
# Earlier than any time with a year of four digits.
_BEFORE_ALL = "-0001-01-01 00:00:00"


def trade_moving_average(trades: DataFrame, span_minutes: int = 30,
                         bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Each trade with ``mov_avg_pr``: mean trade price of its series over ``[t - span, t]``."""
    return moving_average(trades.select(*SERIES, "event_tm", "event_seq_nb", "trade_pr"),
                          by=SERIES, on="event_tm", value="trade_pr",
                          span_minutes=span_minutes, out="mov_avg_pr", bucket_minutes=bucket_minutes)


# Order of trades in a series: time, then sequence number, then price (NULL lowest).
TRADE_ORDER = ["event_tm", "event_seq_nb", "trade_pr"]


def closing_prices(trades: DataFrame) -> DataFrame:
    """Per day, symbol and exchange: the last trade's price and time, and the number of trades."""
    return last_by(trades, SERIES, TRADE_ORDER,
                   {"close_pr": "trade_pr", "close_tm": "event_tm"}, count_as="trades")


def daily_returns(closes: DataFrame) -> DataFrame:
    """Each close beside the last one before it, ``prior_close_pr`` of ``prior_dt``, and the return between them.

    The calendar is the data's own: days without a priced close are passed over, so Monday finds Friday.
    A series has one row for each day.
    """
    before = Window.partitionBy("symbol", "exchange").orderBy("trade_dt").rowsBetween(Window.unboundedPreceding, -1)
    found = closes.withColumn("_prior", F.last(F.when(F.col("close_pr").isNotNull(), F.struct("trade_dt", "close_pr")), ignorenulls=True).over(before))
    close, prior = F.col("close_pr").cast("double"), F.col("_prior.close_pr").cast("double")
    return found.select(*SERIES, "close_pr", F.col("_prior.trade_dt").alias("prior_dt"), F.col("_prior.close_pr").alias("prior_close_pr"),
                        F.when(prior != 0, (close - prior) / prior).alias("daily_return"))


def running_last_price(trades: DataFrame) -> DataFrame:
    """Each trade with ``last_pr``, the price of the last trade at the same instant."""
    return running_last(trades.select(*SERIES, "event_tm", "event_seq_nb", "trade_pr"),
                        by=SERIES, on="event_tm", order=["event_seq_nb", "trade_pr"],
                        value="trade_pr", out="last_pr")


def trade_price_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile price per day and symbol, with exact counts.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot symbol is
    combined map-side; rank error is about ``n / accuracy``.
    """
    priced = trades.where(F.col("trade_pr").isNotNull())
    q = F.percentile_approx(F.col("trade_pr").cast("double"), [0.5, 0.95], accuracy)
    return (priced.groupBy("trade_dt", "symbol")
            .agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
            .select("trade_dt", "symbol", "trades",
                    F.col("_q")[0].alias("p50_pr"), F.col("_q")[1].alias("p95_pr")))


def enrich_quotes(trades: DataFrame, quotes: DataFrame, span_minutes: int = 30,
                  date: dt.date | None = None, bucket_minutes: int = BUCKET_MINUTES,
                  apart: Sequence[str] = (), closes_from: DataFrame | None = None) -> DataFrame:
    """Quotes with the latest trade price, moving average and moves against the prior close.

    For each quote, among trades of the same day, symbol and exchange at or
    before its time (trades first at equal times, then by sequence number and
    price), ``latest_trade_pr`` is the last non-NULL price and
    ``latest_mov_avg_pr`` the last non-NULL moving average.  ``bid_pr_mv`` and
    ``ask_pr_mv`` subtract the closing trade price of the same symbol and
    exchange on the previous calendar day (NULL when there is none).

    With ``date`` only that day's quotes are enriched and only that day and the
    day before are read from ``trades``.  ``apart`` names columns of all inputs, such
    as a version, whose values are enriched apart from each other.  ``closes_from`` has
    the trades of the days before, if they are not among ``trades``.
    """
    series = [*apart, *SERIES]
    if date is not None:
        prior = date - dt.timedelta(days=1)
        quotes = quotes.where(F.col("trade_dt") == F.lit(date))
        closes_from = trades.where(F.col("trade_dt") == F.lit(prior))
        trades = trades.where(F.col("trade_dt") == F.lit(date))
    elif closes_from is None:
        closes_from = trades

    # One row per series and instant: price total and count for the moving average, and the
    # instant's last priced trade (by sequence number, then price).
    present = (F.col("trade_dt").isNotNull() & F.col("symbol").isNotNull()
               & F.col("exchange").isNotNull() & F.col("event_tm").isNotNull())
    avg_type, sum_type = average_types(trades, "trade_pr")
    priced = F.col("trade_pr").isNotNull()
    instants = trades.where(present).groupBy(*series, "event_tm").agg(
        F.sum("trade_pr").alias("_sum"), F.count("trade_pr").alias("_n"),
        F.max_by("trade_pr", F.when(priced, F.struct("event_seq_nb", "trade_pr"))).alias("trade_pr"))
    averaged = windowed_mean(instants, series, "event_tm", "_sum", "_n", span_minutes, "mov_avg_pr",
                             avg_type, sum_type, bucket_minutes)
    # The prior close is in force from before the day's first event, so it is filled in with the trades.
    closes = last_by(closes_from, series, TRADE_ORDER, {"close_pr": "trade_pr"}).select(
        *apart, F.date_add("trade_dt", 1).alias("trade_dt"), "symbol", "exchange", F.lit(_BEFORE_ALL).cast("timestamp_ntz").alias("event_tm"), "close_pr")
    in_force = averaged.select(*series, "event_tm", F.col("trade_pr").alias("latest_trade_pr"), F.col("mov_avg_pr").alias("latest_mov_avg_pr"))
    joined = asof_join(quotes.select(*series, "event_tm", "event_seq_nb", "bid_pr", "bid_size", "ask_pr", "ask_size"),
                       in_force.unionByName(closes, allowMissingColumns=True), by=series, on="event_tm",
                       values=["latest_trade_pr", "latest_mov_avg_pr", "close_pr"], bucket_minutes=bucket_minutes, right_unique=True)
    return joined.select(
        *apart, *ENRICHED_COLUMNS[:11],
        (F.col("bid_pr") - F.col("close_pr")).alias("bid_pr_mv"),
        (F.col("ask_pr") - F.col("close_pr")).alias("ask_pr_mv"))


def save_enriched(enriched: DataFrame, out: str) -> None:
    """Store enriched quotes partitioned by ``trade_dt``, replacing only the days computed."""
    overwrite_partitions(enriched, out, ["trade_dt"])


# DuckDB formulations of the feed jobs, used as independent checks.  They restate
# the parsing rules with DuckDB's own JSON, regex and cast functions, and the
# enrichment with plain (unbucketed) windows over each whole series.
_DATE_RE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TIME_RE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}"
_PRICE_RE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

PARSED_TICKS_SQL = f"""
WITH src AS (
  SELECT line_id, file_name, line, suffix(file_name, '.json') AS is_json,
         CASE WHEN NOT suffix(file_name, '.json') THEN string_split(line, ',') END AS parts,
         CASE WHEN suffix(file_name, '.json') AND json_valid(line) AND json_type(line) = 'OBJECT'
              THEN line END AS j
  FROM tick_lines
), f AS (
  SELECT line_id, file_name, line,
    CASE WHEN is_json THEN json_extract_string(j, '$.event_type') ELSE parts[3] END AS rec,
    CASE WHEN is_json THEN 100 ELSE len(parts) END AS n,
    nullif(CASE WHEN is_json THEN json_extract_string(j, '$.trade_dt') ELSE parts[1] END, '') AS s_dt,
    nullif(CASE WHEN is_json THEN json_extract_string(j, '$.arrival_tm') ELSE parts[2] END, '') AS s_arr,
    CASE WHEN is_json THEN nullif(json_extract_string(j, '$.symbol'), '') ELSE parts[4] END AS s_sym,
    nullif(CASE WHEN is_json THEN json_extract_string(j, '$.event_tm') ELSE parts[5] END, '') AS s_evt,
    nullif(CASE WHEN is_json THEN json_extract_string(j, '$.event_seq_nb') ELSE parts[6] END, '') AS s_seq,
    CASE WHEN is_json THEN nullif(json_extract_string(j, '$.exchange'), '') ELSE parts[7] END AS s_exch,
    nullif(CASE WHEN is_json THEN json_extract_string(j, '$.trade_pr') ELSE parts[8] END, '') AS s_tp,
    nullif(CASE WHEN is_json THEN json_extract_string(j, '$.bid_pr') ELSE parts[8] END, '') AS s_bp,
    nullif(CASE WHEN is_json THEN json_extract_string(j, '$.bid_size') ELSE parts[9] END, '') AS s_bs,
    nullif(CASE WHEN is_json THEN json_extract_string(j, '$.ask_pr') ELSE parts[10] END, '') AS s_ap,
    nullif(CASE WHEN is_json THEN json_extract_string(j, '$.ask_size') ELSE parts[11] END, '') AS s_as
  FROM src
), g AS (
  SELECT line_id, file_name, line, rec, s_dt, s_arr, s_sym, s_evt, s_seq, s_exch,
    CASE WHEN rec = 'T' THEN s_tp END AS s_tp,
    CASE WHEN rec = 'Q' THEN s_bp END AS s_bp,
    CASE WHEN rec = 'Q' THEN s_bs END AS s_bs,
    CASE WHEN rec = 'Q' THEN s_ap END AS s_ap,
    CASE WHEN rec = 'Q' THEN s_as END AS s_as,
    coalesce((rec = 'T' AND n >= 8) OR (rec = 'Q' AND n >= 11), false) AS shape_ok
  FROM f
), ty AS (
  SELECT *,
    CASE WHEN regexp_full_match(s_dt, '{_DATE_RE}') THEN TRY_CAST(s_dt AS DATE) END AS dt,
    CASE WHEN regexp_full_match(s_arr, '{_TIME_RE}') THEN TRY_CAST(s_arr AS TIMESTAMP) END AS arr,
    CASE WHEN regexp_full_match(s_evt, '{_TIME_RE}') THEN TRY_CAST(s_evt AS TIMESTAMP) END AS evt,
    CASE WHEN regexp_full_match(s_seq, '[0-9]+') THEN TRY_CAST(s_seq AS INTEGER) END AS seq,
    CASE WHEN regexp_full_match(s_tp, '{_PRICE_RE}') THEN TRY_CAST(s_tp AS DECIMAL(10,2)) END AS tp,
    CASE WHEN regexp_full_match(s_bp, '{_PRICE_RE}') THEN TRY_CAST(s_bp AS DECIMAL(10,2)) END AS bp,
    CASE WHEN regexp_full_match(s_bs, '[0-9]+') THEN TRY_CAST(s_bs AS INTEGER) END AS bs,
    CASE WHEN regexp_full_match(s_ap, '{_PRICE_RE}') THEN TRY_CAST(s_ap AS DECIMAL(10,2)) END AS ap,
    CASE WHEN regexp_full_match(s_as, '[0-9]+') THEN TRY_CAST(s_as AS INTEGER) END AS asz
  FROM g
), ok AS (
  SELECT *, shape_ok AND NOT (
      (s_dt IS NOT NULL AND dt IS NULL) OR (s_arr IS NOT NULL AND arr IS NULL)
      OR (s_evt IS NOT NULL AND evt IS NULL) OR (s_tp IS NOT NULL AND tp IS NULL)
      OR (s_bp IS NOT NULL AND bp IS NULL) OR (s_ap IS NOT NULL AND ap IS NULL)
      OR (coalesce(regexp_full_match(s_seq, '[0-9]+'), false) AND seq IS NULL)
      OR (coalesce(regexp_full_match(s_bs, '[0-9]+'), false) AND bs IS NULL)
      OR (coalesce(regexp_full_match(s_as, '[0-9]+'), false) AND asz IS NULL)) AS good
  FROM ty
), parsed AS (
  SELECT line_id, file_name, line,
    CASE WHEN good THEN dt END AS trade_dt, CASE WHEN good THEN rec END AS rec_type,
    CASE WHEN good THEN s_sym END AS symbol, CASE WHEN good THEN s_exch END AS exchange,
    CASE WHEN good THEN evt END AS event_tm, CASE WHEN good THEN seq END AS event_seq_nb,
    CASE WHEN good THEN arr END AS arrival_tm, CASE WHEN good THEN tp END AS trade_pr,
    CASE WHEN good THEN bp END AS bid_pr, CASE WHEN good THEN bs END AS bid_size,
    CASE WHEN good THEN ap END AS ask_pr, CASE WHEN good THEN asz END AS ask_size,
    CASE WHEN good THEN rec ELSE 'B' END AS partition
  FROM ok
), corrected AS (
  SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, bid_pr,
         bid_size, ask_pr, ask_size
  FROM parsed
  WHERE partition IN ('T', 'Q') AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND arrival_tm IS NOT NULL
  QUALIFY arrival_tm = max(arrival_tm) OVER (
    PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb)
), trades AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr
  FROM corrected WHERE rec_type = 'T'
), averaged AS (
  SELECT *, CASE WHEN c > 0 THEN CAST(CAST(sign(cents) * ((abs(cents) * 20000 + c) // (2 * c))
                                           AS DECIMAL(20,0)) * 0.000001 AS DECIMAL(14,6)) END AS mov_avg_pr
  FROM (SELECT *, CAST(sum(trade_pr) OVER w * 100 AS HUGEINT) AS cents, count(trade_pr) OVER w AS c
        FROM trades
        WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm
                     RANGE BETWEEN INTERVAL 30 MINUTES PRECEDING AND CURRENT ROW))
)
"""

INGEST_TICKS_SQL = PARSED_TICKS_SQL + """
SELECT line_id, trade_dt, rec_type, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr,
       bid_pr, bid_size, ask_pr, ask_size, partition FROM parsed
"""

TICK_RECORD_TYPE_COUNTS_SQL = PARSED_TICKS_SQL + "SELECT rec_type, count(*) AS row_count FROM parsed GROUP BY 1"

TICK_COUNTS_BY_FILE_SQL = PARSED_TICKS_SQL + """
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE partition = 'T') AS trades,
       count(*) FILTER (WHERE partition = 'Q') AS quotes, count(*) FILTER (WHERE partition = 'B') AS bad
FROM parsed GROUP BY 1
"""

BAD_TICK_LINES_SQL = PARSED_TICKS_SQL + "SELECT line_id, file_name, line FROM parsed WHERE partition = 'B'"

CORRECTED_TICKS_SQL = PARSED_TICKS_SQL + "SELECT * FROM corrected"

_KEEP_NULL_KEYS = """
  SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, bid_pr,
         bid_size, ask_pr, ask_size
  FROM parsed WHERE partition IN ('T', 'Q')
  QUALIFY arrival_tm IS NOT NULL AND arrival_tm = max(arrival_tm) OVER (
    PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb)
"""

CORRECTED_TICKS_KEEP_NULL_KEYS_SQL = PARSED_TICKS_SQL + _KEEP_NULL_KEYS

LATEST_WINS_METHOD_DIFF_SQL = PARSED_TICKS_SQL + f"""
, a AS ({_KEEP_NULL_KEYS})
SELECT 'window_only' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM corrected)
UNION ALL
SELECT 'join_only' AS side, * FROM (SELECT * FROM corrected EXCEPT ALL SELECT * FROM a)
"""

TRADE_DUPLICATE_AUDIT_SQL = PARSED_TICKS_SQL + """
SELECT rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr, bid_pr, ask_pr,
       count(arrival_tm) OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb)
         AS versions
FROM parsed
WHERE partition IN ('T', 'Q') AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
  AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL
QUALIFY versions > 1
"""

ARRIVAL_TIME_VALUES_SQL = PARSED_TICKS_SQL + """
SELECT rec_type, arrival_tm, count(*) AS row_count FROM parsed WHERE partition IN ('T', 'Q') GROUP BY 1, 2
"""

CORRECTION_SUMMARY_SQL = PARSED_TICKS_SQL + """
, ids AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, count(*) AS n,
         count(*) FILTER (WHERE arrival_tm < mx) AS sup
  FROM (SELECT *, max(arrival_tm) OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb) AS mx
        FROM parsed
        WHERE partition = 'T' AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
          AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND arrival_tm IS NOT NULL)
  GROUP BY 1, 2, 3, 4, 5
)
SELECT trade_dt, symbol, exchange, count(*) AS trades, count(*) FILTER (WHERE n >= 2) AS corrected,
       CAST(sum(sup) AS BIGINT) AS superseded
FROM ids GROUP BY 1, 2, 3
"""

TRADE_MOVING_AVERAGE_SQL = PARSED_TICKS_SQL + """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, mov_avg_pr FROM averaged
"""

CLOSING_PRICES_SQL = PARSED_TICKS_SQL + """
SELECT trade_dt, symbol, exchange, trade_pr AS close_pr, event_tm AS close_tm, trades
FROM (SELECT *, count(*) OVER (PARTITION BY trade_dt, symbol, exchange) AS trades FROM trades)
QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                           ORDER BY event_tm DESC, event_seq_nb DESC, trade_pr DESC NULLS LAST) = 1
"""

DAILY_RETURNS_SQL = f"""
WITH closes AS ({CLOSING_PRICES_SQL})
SELECT c.trade_dt, c.symbol, c.exchange, c.close_pr, p.trade_dt AS prior_dt, p.close_pr AS prior_close_pr,
       CASE WHEN p.close_pr <> 0 THEN (c.close_pr::DOUBLE - p.close_pr::DOUBLE) / p.close_pr::DOUBLE END AS daily_return
FROM closes c LEFT JOIN closes p ON p.symbol = c.symbol AND p.exchange = c.exchange AND p.trade_dt = (
  SELECT max(b.trade_dt) FROM closes b
  WHERE b.symbol = c.symbol AND b.exchange = c.exchange AND b.trade_dt < c.trade_dt AND b.close_pr IS NOT NULL)
"""

INCREMENTAL_TICK_LOAD_SQL = PARSED_TICKS_SQL + """
, loads AS (
  SELECT CAST(arrival_tm AS DATE) AS load_date, rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb, count(*) AS n
  FROM parsed
  WHERE partition IN ('T', 'Q') AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND arrival_tm IS NOT NULL
  GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY rec_type, trade_dt, symbol, exchange, event_tm, event_seq_nb
                               ORDER BY load_date) AS nth
  FROM loads
)
SELECT load_date, trade_dt, CAST(sum(n) AS BIGINT) AS received, count(*) FILTER (WHERE nth = 1) AS added,
       count(*) FILTER (WHERE nth > 1) AS corrected
FROM numbered GROUP BY load_date, trade_dt
"""

LATEST_TRADE_SQL = PARSED_TICKS_SQL + """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr, mov_avg_pr FROM averaged
ORDER BY event_tm DESC, event_seq_nb DESC, trade_pr DESC NULLS LAST, symbol DESC, exchange DESC LIMIT 1
"""

LAST_TRADES_SQL = PARSED_TICKS_SQL + """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, arrival_tm, trade_pr FROM trades
ORDER BY event_tm DESC, event_seq_nb DESC, trade_pr DESC NULLS LAST, symbol DESC, exchange DESC,
         arrival_tm DESC LIMIT 30
"""

RUNNING_LAST_PRICE_SQL = PARSED_TICKS_SQL + """
SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, trade_pr,
       last_value(trade_pr) OVER (PARTITION BY trade_dt, symbol, exchange, event_tm
                                  ORDER BY event_seq_nb, trade_pr NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_pr
FROM trades
"""

ENRICH_QUOTES_SQL = PARSED_TICKS_SQL + """
, quotes AS (SELECT * FROM corrected WHERE rec_type = 'Q'),
events AS (
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, 0 AS kind, trade_pr, mov_avg_pr,
         NULL::DECIMAL(10,2) AS bid_pr, NULL::INTEGER AS bid_size, NULL::DECIMAL(10,2) AS ask_pr,
         NULL::INTEGER AS ask_size
  FROM averaged
  UNION ALL
  SELECT trade_dt, symbol, exchange, event_tm, event_seq_nb, 1, NULL, NULL, bid_pr, bid_size, ask_pr, ask_size
  FROM quotes
), filled AS (
  SELECT *,
    last_value(trade_pr IGNORE NULLS) OVER w AS latest_trade_pr,
    last_value(mov_avg_pr IGNORE NULLS) OVER w AS latest_mov_avg_pr
  FROM events
  WINDOW w AS (PARTITION BY trade_dt, symbol, exchange
               ORDER BY event_tm, kind, event_seq_nb, trade_pr NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), closes AS (
  SELECT trade_dt, symbol, exchange, trade_pr AS close_pr FROM trades
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                             ORDER BY event_tm DESC, event_seq_nb DESC, trade_pr DESC NULLS LAST) = 1
)
SELECT f.trade_dt, f.symbol, f.event_tm, f.event_seq_nb, f.exchange, f.bid_pr, f.bid_size, f.ask_pr,
       f.ask_size, f.latest_trade_pr, f.latest_mov_avg_pr,
       CAST(f.bid_pr - c.close_pr AS DECIMAL(11,2)) AS bid_pr_mv,
       CAST(f.ask_pr - c.close_pr AS DECIMAL(11,2)) AS ask_pr_mv
FROM filled f
LEFT JOIN closes c ON c.trade_dt = f.trade_dt - INTERVAL 1 DAY AND c.symbol = f.symbol AND c.exchange = f.exchange
WHERE f.kind = 1
"""

TRADE_PRICE_QUANTILE_COUNTS_SQL = PARSED_TICKS_SQL + """
SELECT trade_dt, symbol, count(*) AS trades FROM trades WHERE trade_pr IS NOT NULL GROUP BY 1, 2
"""

DAILY_MARKET_REFRESH_SQL = (
    "SELECT * FROM (" + ENRICH_QUOTES_SQL + ") e WHERE e.trade_dt = (SELECT max(p.trade_dt) FROM ("
    + INGEST_TICKS_SQL + ") p WHERE p.partition = 'T')")


def quote_spread_summary(quotes: DataFrame) -> DataFrame:
    """Per day, symbol and exchange: quotes, mean and widest ask-bid spread, and crossed quotes.

    ``crossed`` counts quotes whose ask is below the bid, a feed-quality signal.
    Spreads use quotes with both prices; the counts use every quote row.
    """
    spread = F.col("ask_pr") - F.col("bid_pr")
    return quotes.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg(spread).alias("mean_spread"),
        F.max(spread).alias("max_spread"),
        F.count_if(F.col("ask_pr") < F.col("bid_pr")).alias("crossed"))


def daily_price_bars(trades: DataFrame) -> DataFrame:
    """Per day, symbol and exchange: open, high, low and close trade price and the priced trades.

    Open and close are the first and last priced trades by time, sequence
    number and price.  One aggregation, combined map-side.
    """
    priced = trades.where(F.col("trade_pr").isNotNull())
    order = F.struct(*TRADE_ORDER)
    return priced.groupBy(*SERIES).agg(
        F.min_by("trade_pr", order).alias("open_pr"),
        F.max("trade_pr").alias("high_pr"),
        F.min("trade_pr").alias("low_pr"),
        F.max_by("trade_pr", order).alias("close_pr"),
        F.count(F.lit(1)).alias("trades"))


QUOTE_SPREAD_SUMMARY_SQL = PARSED_TICKS_SQL + """
SELECT trade_dt, symbol, exchange, count(*) AS quotes, avg(ask_pr - bid_pr) AS mean_spread,
       max(ask_pr - bid_pr) AS max_spread, count(*) FILTER (WHERE ask_pr < bid_pr) AS crossed
FROM corrected WHERE rec_type = 'Q' GROUP BY 1, 2, 3
"""

DAILY_PRICE_BARS_SQL = PARSED_TICKS_SQL + """
SELECT trade_dt, symbol, exchange,
       max(trade_pr) FILTER (WHERE first_rank = 1) AS open_pr, max(trade_pr) AS high_pr, min(trade_pr) AS low_pr,
       max(trade_pr) FILTER (WHERE last_rank = 1) AS close_pr, count(*) AS trades
FROM (SELECT *,
        row_number() OVER (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm, event_seq_nb, trade_pr) AS first_rank,
        row_number() OVER (PARTITION BY trade_dt, symbol, exchange
                           ORDER BY event_tm DESC, event_seq_nb DESC, trade_pr DESC) AS last_rank
      FROM trades WHERE trade_pr IS NOT NULL)
GROUP BY 1, 2, 3
"""

DAILY_MARKET_REFRESH_DATE_SQL = f"SELECT * FROM ({ENRICH_QUOTES_SQL}) WHERE trade_dt = DATE '2026-03-12'"
