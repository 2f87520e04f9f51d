"""Minute price bars: per-day, per-symbol CSV storage and mean close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import read_symbol_csv, write_symbol_csv

BAR_FILE_COLUMNS = ["bar_ts", "open", "high", "low", "close", "adj_close", "volume"]
# Schema of stored bar folders: file columns, then the folder columns.
STORED_BARS_SCHEMA = ("bar_ts TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                      "adj_close DOUBLE, volume BIGINT, bar_date DATE, symbol STRING")


def with_bar_date(bars: DataFrame) -> DataFrame:
    """Bars with ``bar_date``, the date of ``bar_ts``."""
    return bars.withColumn("bar_date", F.to_date("bar_ts"))


def store_daily_bars(bars: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Write bars as CSV with a header, one folder (and one file) per date and symbol.

    Rows are first grouped by date and symbol so each folder gets one file; a
    folder holds at most a day of one symbol's minutes, so no task grows with
    the size of the whole table.
    """
    dated = with_bar_date(bars)
    grouped = dated.repartition("bar_date", "symbol").select(*BAR_FILE_COLUMNS, "bar_date", "symbol")
    write_symbol_csv(grouped, root, partition_by=("bar_date", "symbol"), mode=mode)


def read_daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Read stored bar folders back; ``symbol`` and ``bar_date`` come from the folder names.

    Bars always have a symbol; the folder without a name holds those of the symbol ``''``.
    """
    stored = read_symbol_csv(spark, root, STORED_BARS_SCHEMA).fillna("", ["symbol"])
    return stored.select("symbol", "bar_date", *BAR_FILE_COLUMNS)


def mean_close(bars: DataFrame) -> DataFrame:
    """Mean close per symbol and day over bars whose close is neither NULL nor NaN, with the bar count."""
    dated = with_bar_date(bars)
    usable = F.when(~F.isnan("close"), F.col("close"))
    return dated.groupBy("symbol", "bar_date").agg(
        F.avg(usable).alias("mean_close"), F.count(F.lit(1)).alias("bars"))


LOAD_DAILY_BARS_SQL = """
SELECT symbol, CAST(bar_ts AS DATE) AS bar_date, bar_ts, open, high, low, close, adj_close, volume
FROM minute_bars
"""

MEAN_CLOSE_SQL = """
SELECT symbol, CAST(bar_ts AS DATE) AS bar_date,
       avg(close) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS mean_close,
       count(*) AS bars
FROM minute_bars GROUP BY 1, 2
"""
