"""Small operators: symbol files, schema conforming, tagged unions, ordered heads, semi joins."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tessera.operators.explore import head_rows
from tessera.operators.quality import StageMetrics, conform_schema, union_tagged
from tessera.plans.ticks import quotes_on_traded_dates
from tessera.sources.files import scan_symbol_files


def test_symbol_comes_from_file_name(spark, scratch):
    for sym, closes in (("QRX", [1.5, 2.5]), ("AB", [3.0])):
        with open(f"{scratch}/{sym}.csv", "w") as fh:
            fh.write("close\n" + "\n".join(str(c) for c in closes) + "\n")
    rows = sorted((r["symbol"], r["close"]) for r in scan_symbol_files(spark, f"{scratch}/*.csv", "close double").collect())
    assert rows == [("AB", 3.0), ("QRX", 1.5), ("QRX", 2.5)]


def test_conform_and_union(spark):
    df = spark.createDataFrame([("7", "x")], "b string, a string")
    schema = StructType([StructField("a", StringType()), StructField("b", IntegerType())])
    out = conform_schema(df, schema)
    assert out.columns == ["a", "b"] and out.collect()[0]["b"] == 7
    t = spark.createDataFrame([(1.5,)], "trade_pr double")
    q = spark.createDataFrame([(1.0, 2.0)], "bid_pr double, ask_pr double")
    rows = {r["rec_type"]: r for r in union_tagged({"T": t, "Q": q}).collect()}
    assert rows["T"]["bid_pr"] is None and rows["Q"]["trade_pr"] is None


def test_head_rows_and_semi_join(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "x int")
    assert [r["x"] for r in head_rows(df, 2, ["x"]).collect()] == [1, 2]
    d1, d2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    quotes = spark.createDataFrame([(d1, 1), (d2, 2), (d2, 3)], "trade_dt date, q int")
    trades = spark.createDataFrame([(d2, 9), (d2, 8)], "trade_dt date, t int")
    assert sorted(r["q"] for r in quotes_on_traded_dates(quotes, trades).collect()) == [2, 3]


def test_csv_text_and_partition_sources(spark, scratch):
    from tessera.sources.files import scan_csv, scan_partition, scan_text, write_parquet
    with open(f"{scratch}/loans.csv", "w") as fh:
        fh.write('Loan Category, Returned Cheque ,Income\nHOUSING,2,45000.5\nEDUCATION,0,\n')
    loans = scan_csv(spark, f"{scratch}/loans.csv", tidy=True)
    assert loans.columns == ["loan_category", "returned_cheque", "income"]
    assert sorted((r[0], r[1]) for r in loans.collect()) == [("EDUCATION", 0), ("HOUSING", 2)]
    lines = scan_text(spark, f"{scratch}/loans.csv", with_path=True).collect()
    assert len(lines) == 3 and lines[0]["file_path"].endswith("loans.csv")
    df = spark.createDataFrame([(1, "T"), (2, "Q"), (3, "T")], "v int, kind string")
    write_parquet(df, f"{scratch}/kinds", partition_by=["kind"])
    trades = scan_partition(spark, f"{scratch}/kinds", "kind", "T")
    assert trades.columns == ["v"] and sorted(r["v"] for r in trades.collect()) == [1, 3]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_small_operators(spark, scratch):
    from tessera.operators import dimensions, explore, quality
    from tessera.plans.ticks import trades_on
    from tessera.sources.files import append_by_date
    df = spark.createDataFrame([(2, "b%"), (None, "a"), (1, "B"), (2, "b%")], "n int, s string")
    assert _rows(explore.sort_rows(df, [F.col("n").desc_nulls_first(), "s"])) == [(None, "a"), (2, "b%"), (2, "b%"), (1, "B")]
    assert _rows(explore.top_k(df, ["s"], 2)) == [(1, "B"), (None, "a")]
    assert _rows(explore.search_like(df, "s", "b_")) == [(2, "b%")] * 2
    assert _rows(quality.table_shape(df)) == [(4, 2)] and _rows(quality.table_shape(df.where("false"))) == [(0, 2)]
    assert sorted(_rows(quality.distinct_values(df, "s"))) == [("B",), ("a",), ("b%",)]
    assert quality.union_feeds(df, df.select("s", "n")).count() == 8
    looked_up = dimensions.lookup_existing(df, spark.createDataFrame([(2,), (2,), (None,)], "n int"), ["n"])
    assert sorted(_rows(dimensions.tag_row_action(looked_up).select("s", "action"))) == [("B", "insert"), ("a", "insert"), ("b%", "upsert"), ("b%", "upsert")]
    days = spark.sql("SELECT DATE'2026-03-02' AS trade_dt, 1 AS n UNION ALL SELECT DATE'2026-03-03', 2")
    monday = days.first()["trade_dt"]
    append_by_date(days, scratch, [monday])
    append_by_date(days, scratch, [monday])
    assert _rows(spark.read.parquet(scratch).select("n")) == [(1,), (1,)] == 2 * _rows(trades_on(days, monday).select("n"))


def test_a_stage_is_timed_when_its_rows_pass(spark, scratch):
    metrics, begin = StageMetrics("job"), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    first = metrics.track(spark.range(100), "first")
    metrics.track(first.groupBy("id").count(), "second").write.parquet(f"{scratch}/out")
    written = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    (_, _, start, *_), (_, _, end, *_) = metrics.rows()
    assert begin - dt.timedelta(milliseconds=1) <= start < end < written
