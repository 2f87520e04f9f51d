"""Reports that set trades and quotes of several exchanges against each other.

All take corrected trades and quotes (see :mod:`tessera.plans.ticks`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_count
from tessera.operators.quality import latest_wins
from tessera.operators.timeseries import asof_join, epoch_micros, time_bucket
from tessera.plans import ticks


def trades_at_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each trade with the last two-sided quote before it and its effective spread.

    A quote at the very instant of the trade comes after it.  Trades without an earlier quote
    keep NULL quote columns.
    """
    # a quote counts from the microsecond after it, which turns "before" into "at or before"
    in_force = quotes.where(F.col("bid_pr").isNotNull() & F.col("ask_pr").isNotNull()).select(
        *ticks.SERIES, (F.col("event_tm") + F.expr("INTERVAL '0.000001' SECOND")).alias("event_tm"),
        "event_seq_nb", "bid_pr", "ask_pr",
        F.struct(F.col("event_tm").alias("quote_tm"), "bid_pr", "ask_pr").alias("quote"))
    found = asof_join(trades.select(*ticks.SERIES, "event_tm", "event_seq_nb", "trade_pr"), in_force, by=ticks.SERIES,
                      on="event_tm", values=["quote"], order=["event_seq_nb", "bid_pr", "ask_pr"],
                      bucket_minutes=ticks.BUCKET_MINUTES)
    spread = F.abs(F.col("trade_pr") * 2 - F.col("quote.bid_pr") - F.col("quote.ask_pr"))
    return found.select(*ticks.SERIES, "event_tm", "event_seq_nb", "trade_pr", "quote.quote_tm", "quote.bid_pr",
                        "quote.ask_pr", spread.cast("decimal(11,2)").alias("effective_spread"))


_BEST = "trade_dt DATE, symbol STRING, us BIGINT, bid BIGINT, ask BIGINT"


def _price_follower() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that gives the best bid and ask at each moment of rows ordered by day, symbol, stretch and time.

    It keeps the last prices of each exchange within a stretch; rows without a time bring those from before it.
    As an inner function it is sent to the workers whole, which then need not have this package.
    """
    types = {"trade_dt": pa.date32(), "symbol": pa.string(), "us": pa.int64(), "bid": pa.int64(), "ask": pa.int64()}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, moment, bids, asks = None, None, {}, {}

        def best() -> tuple:
            return (*stretch[:2], moment, max(bids.values(), default=None), min(asks.values(), default=None))

        for batch in batches:
            found = []
            for *place, us, exchange, bid, ask in zip(*batch.to_pydict().values()):
                if moment is not None and (us != moment or place != stretch):
                    found.append(best())
                if place != stretch:
                    stretch, bids, asks = place, {}, {}
                moment = us
                if bid is not None:
                    bids[exchange] = bid
                if ask is not None:
                    asks[exchange] = ask
            yield batch_of(found)
        if moment is not None:
            yield batch_of([best()])

    return follow


def best_quotes(quotes: DataFrame, bucket_minutes: int = ticks.BUCKET_MINUTES) -> DataFrame:
    """The market's best bid and ask of each symbol at every moment at which a quote comes in.

    An exchange's price stays in force until its next one or the end of the day.  One pass over the prices in the
    order of time keeps the last ones of each exchange.  It runs in stretches of ``bucket_minutes``, each of which
    starts with the prices then in force, so a busy symbol is spread over many tasks.
    """
    def last(price: str) -> Column:
        return F.max_by(price, F.when(F.col(price).isNotNull(), F.struct("event_seq_nb", price)))

    def cents(price: Column) -> Column:
        return (price * 100).cast("long")

    us, market, columns = epoch_micros("event_tm"), ["trade_dt", "symbol"], ["us", "exchange", "bid", "ask"]
    prices = (quotes.groupBy(*ticks.SERIES, "event_tm").agg(cents(last("bid_pr")).alias("bid"), cents(last("ask_pr")).alias("ask"))
              .withColumn("us", us).withColumn("stretch", time_bucket(F.col("us"), bucket_minutes * 60_000_000)))
    ends = prices.groupBy(*ticks.SERIES, "stretch").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("us"))).alias(c) for c in ("bid", "ask")])
    before = Window.partitionBy(*ticks.SERIES).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    # a row for each stretch and exchange of a day
    starts = (ends.select(*market, "stretch").distinct().join(ends.select(*ticks.SERIES).distinct(), market)
              .join(ends, [*ticks.SERIES, "stretch"], "left")
              .select(*market, "stretch", F.lit(None).cast("long").alias("us"), "exchange",
                      *[F.last(c, ignorenulls=True).over(before).alias(c) for c in ("bid", "ask")]))
    ordered = (prices.select(*market, "stretch", *columns).unionByName(starts.where("bid IS NOT NULL OR ask IS NOT NULL"))
               .repartition(*market, "stretch").sortWithinPartitions(*market, "stretch", "us"))
    return ordered.mapInArrow(_price_follower(), _BEST).select(
        *market, F.expr("timestampadd(MICROSECOND, us, TIMESTAMP_NTZ'1970-01-01 00:00:00')").alias("event_tm"),
        (F.col("bid") / F.lit(100)).cast("decimal(10,2)").alias("best_bid_pr"),
        (F.col("ask") / F.lit(100)).cast("decimal(10,2)").alias("best_ask_pr"))


def sized_trades(lines: DataFrame) -> DataFrame:
    """Trades of the raw feed with ``trade_size``: the ninth CSV field or the JSON key of that name.

    Other records of JSON lines are among them, with their own ``rec_type``; store the rows before choosing by it.
    A filter on parsed columns would parse every line again for each column that it looks at.
    """
    parsed = ticks.parse_tick_lines(ticks.lines_of_type(lines, "T"), keep=["file_name", "line"])
    size = F.when(F.col("file_name").endswith(".json"), F.get_json_object("line", "$.trade_size")).otherwise(
        F.get(F.split("line", ",", -1), 8))
    return (parsed.select(*ticks.IDENTITY, "arrival_tm", "trade_pr", size.alias("size_text"))
            .select(*ticks.IDENTITY, "arrival_tm", "trade_pr", parse_count("size_text").alias("trade_size")))


def daily_vwap(sized: DataFrame) -> DataFrame:
    """Trades, volume and volume-weighted average price per day, symbol and exchange.

    ``sized`` has the rows of :func:`sized_trades`, stored.  Late corrections win, and a trade that was
    delivered more than once counts once.
    """
    identity = [*ticks.SERIES, "event_tm", "event_seq_nb"]
    once = (latest_wins(sized.where("rec_type = 'T'"), ticks.IDENTITY, "arrival_tm").groupBy(*identity)
            .agg(F.max(F.struct("trade_pr", "trade_size")).alias("t")))
    size, price = F.col("t.trade_size").cast("long"), F.col("t.trade_pr")
    weight = F.sum(F.when(price.isNotNull(), size))
    return once.groupBy(*ticks.SERIES).agg(
        F.count("*").alias("trades"), F.sum(size).alias("volume"),
        F.when(weight > 0, F.sum(price * size).cast("double") / weight).alias("vwap"))


TRADES_AT_QUOTES_SQL = ticks.PARSED_TICKS_SQL + """
, q AS (
  SELECT * FROM corrected WHERE rec_type = 'Q' AND bid_pr IS NOT NULL AND ask_pr IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm
                             ORDER BY event_seq_nb DESC, bid_pr DESC, ask_pr DESC) = 1
)
SELECT t.trade_dt, t.symbol, t.exchange, t.event_tm, t.event_seq_nb, t.trade_pr, q.event_tm AS quote_tm,
       q.bid_pr, q.ask_pr, abs(2 * t.trade_pr - q.bid_pr - q.ask_pr) AS effective_spread
FROM trades t ASOF LEFT JOIN q
  ON t.trade_dt = q.trade_dt AND t.symbol = q.symbol AND t.exchange = q.exchange AND t.event_tm > q.event_tm
"""

CONSOLIDATED_BEST_QUOTES_SQL = ticks.PARSED_TICKS_SQL + """
, p AS (
  SELECT trade_dt, symbol, exchange, event_tm,
         first(bid_pr ORDER BY event_seq_nb DESC, bid_pr DESC) FILTER (WHERE bid_pr IS NOT NULL) AS bid_pr,
         first(ask_pr ORDER BY event_seq_nb DESC, ask_pr DESC) FILTER (WHERE ask_pr IS NOT NULL) AS ask_pr
  FROM corrected WHERE rec_type = 'Q' GROUP BY ALL
), m AS (
  SELECT * FROM (SELECT DISTINCT trade_dt, symbol, event_tm FROM p)
  JOIN (SELECT DISTINCT trade_dt, symbol, exchange FROM p) USING (trade_dt, symbol)
), in_force AS (
  SELECT trade_dt, symbol, event_tm, last_value(bid_pr IGNORE NULLS) OVER w AS bid_pr,
         last_value(ask_pr IGNORE NULLS) OVER w AS ask_pr
  FROM m LEFT JOIN p USING (trade_dt, symbol, exchange, event_tm)
  WINDOW w AS (PARTITION BY trade_dt, symbol, exchange ORDER BY event_tm
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT trade_dt, symbol, event_tm, max(bid_pr) AS best_bid_pr, min(ask_pr) AS best_ask_pr FROM in_force GROUP BY ALL
"""

DAILY_VWAP_SQL = ticks.PARSED_TICKS_SQL + """
, s AS (
  SELECT *, CASE WHEN suffix(file_name, '.json') THEN json_extract_string(CASE WHEN suffix(file_name, '.json') THEN line END,
                                                                             '$.trade_size')
              ELSE string_split(line, ',')[9] END AS size_text
  FROM parsed WHERE partition = 'T' AND trade_dt IS NOT NULL AND symbol IS NOT NULL AND exchange IS NOT NULL
    AND event_tm IS NOT NULL AND event_seq_nb IS NOT NULL AND arrival_tm IS NOT NULL
  QUALIFY arrival_tm = max(arrival_tm) OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb)
), n AS (
  SELECT *, CASE WHEN regexp_full_match(size_text, '[0-9]+') THEN TRY_CAST(size_text AS INTEGER) END AS size FROM s
  QUALIFY row_number() OVER (PARTITION BY trade_dt, symbol, exchange, event_tm, event_seq_nb
                             ORDER BY trade_pr DESC NULLS LAST, size DESC NULLS LAST) = 1
)
SELECT trade_dt, symbol, exchange, count(*) AS trades, CAST(sum(size) AS BIGINT) AS volume,
       CAST(sum(trade_pr * size) AS DOUBLE) / nullif(sum(size) FILTER (WHERE trade_pr IS NOT NULL), 0) AS vwap
FROM n GROUP BY ALL
"""
