"""Correction and enrichment rules on small hand-built series (made up for the test)."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.operators.quality import (bag_diff, duplicate_audit, latest_wins,
                                       latest_wins_keep_null_keys)
from tessera.plans import ticks

D = dt.date(2026, 3, 6)   # a Friday
TRADES = "trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb int, arrival_tm timestamp_ntz, trade_pr decimal(10,2)"
QUOTES = ("trade_dt date, symbol string, exchange string, event_tm timestamp_ntz, event_seq_nb int, "
          "arrival_tm timestamp_ntz, bid_pr decimal(10,2), bid_size int, ask_pr decimal(10,2), ask_size int")


def at(day, h, m, s=0, us=0):
    return dt.datetime(day.year, day.month, day.day, h, m, s, us)


def test_latest_wins_keeps_ties_and_drops_null_keys(spark):
    rows = [("k1", 1, "a"), ("k1", 2, "b"), ("k1", 2, "c"), (None, 5, "d"), ("k2", None, "e")]
    df = spark.createDataFrame(rows, "k string, v int, x string")
    assert sorted(r["x"] for r in latest_wins(df, ["k"], "v").collect()) == ["b", "c"]
    kept = sorted(r["x"] for r in latest_wins_keep_null_keys(df, ["k"], "v").collect())
    assert kept == ["b", "c", "d"]
    audit = duplicate_audit(df, ["k"], "v").collect()
    assert sorted(r["x"] for r in audit) == ["a", "b", "c"] and {r["versions"] for r in audit} == {3}


def test_bag_diff_counts_repeats(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(1,), (3,), (None,)], "x int")
    got = sorted((r["side"], r["x"]) for r in bag_diff(a, b, "a", "b").collect())
    assert got == [("a", 1), ("a", 2), ("b", 3)]


def test_bag_diff_shuffles_each_frame_once(spark):
    a = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "y"), (None, None)], "k int, x string")
    b = spark.createDataFrame([(1, None), (2, "y"), (2, "y"), (2, "y"), (None, None)], "k int, x string")
    diff = bag_diff(a, b, "a", "b")
    assert Counter(tuple(r) for r in diff.collect()) == {("a", 1, None): 2, ("b", 2, "y"): 2}
    assert diff.columns == ["side", "k", "x"] and bag_diff(a, a).count() == 0
    assert bag_diff(a, b)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def _enrich(spark, trades, quotes, **kw):
    t = spark.createDataFrame(trades, TRADES)
    q = spark.createDataFrame(quotes, QUOTES)
    return sorted(ticks.enrich_quotes(t, q, **kw).collect(), key=lambda r: (r["trade_dt"], r["event_tm"]))


def test_latest_trade_rules(spark):
    arr = at(D, 17, 0)
    trades = [(D, "A", "X", at(D, 10, 0), 1, arr, Decimal("10")),
              (D, "A", "X", at(D, 10, 5), 2, arr, Decimal("20")),
              (D, "A", "X", at(D, 10, 10), 3, arr, None)]
    quotes = [(D, "A", "X", at(D, 9, 59), 1, arr, Decimal("1"), 1, Decimal("2"), 1),
              (D, "A", "X", at(D, 10, 5), 2, arr, Decimal("1"), 1, Decimal("2"), 1),
              (D, "A", "X", at(D, 10, 20), 3, arr, Decimal("1"), 1, Decimal("2"), 1)]
    rows = _enrich(spark, trades, quotes)
    assert [r["latest_trade_pr"] for r in rows] == [None, Decimal("20"), Decimal("20")]
    assert [r["latest_mov_avg_pr"] for r in rows] == [None, Decimal("15"), Decimal("15")]
    assert all(r["bid_pr_mv"] is None for r in rows)


def test_prior_close_is_last_trade_of_previous_calendar_day(spark):
    prior = D - dt.timedelta(days=1)
    arr = at(prior, 17, 0)
    trades = [(prior, "A", "X", at(prior, 15, 0), 1, arr, Decimal("10")),
              (prior, "A", "X", at(prior, 15, 59), 2, arr, Decimal("11")),
              (prior, "A", "X", at(prior, 15, 59), 3, arr, Decimal("12"))]
    quotes = [(D, "A", "X", at(D, 9, 30), 1, arr, Decimal("13"), 1, Decimal("14"), 1)]
    rows = _enrich(spark, trades, quotes)
    assert len(rows) == 1
    assert rows[0]["bid_pr_mv"] == Decimal("1") and rows[0]["ask_pr_mv"] == Decimal("2")
    monday = D + dt.timedelta(days=3)
    trades_fri = [(D, "A", "X", at(D, 15, 0), 1, arr, Decimal("10"))]
    quotes_mon = [(monday, "A", "X", at(monday, 9, 30), 1, arr, Decimal("13"), 1, Decimal("14"), 1)]
    assert _enrich(spark, trades_fri, quotes_mon)[0]["bid_pr_mv"] is None


def test_one_date_matches_all_dates(spark):
    prior = D - dt.timedelta(days=1)
    arr = at(D, 17, 0)
    trades = [(day, "A", "X", at(day, 10, m), m, arr, Decimal(m + 1)) for day in (prior, D) for m in range(0, 60, 7)]
    quotes = [(day, "A", "X", at(day, 10, m, 30), m, arr, Decimal("5"), 1, Decimal("6"), 1)
              for day in (prior, D) for m in range(0, 60, 11)]
    every = [r for r in _enrich(spark, trades, quotes) if r["trade_dt"] == D]
    one = _enrich(spark, trades, quotes, date=D)
    assert every == one


def test_end_of_day_rerun_changes_nothing(spark, scratch):
    rows = [(1, D, "T", "A", "X", at(D, 10, 0), 1, at(D, 17, 0), Decimal("1"), None, None, None, None, "T"),
            (2, D, "T", "A", "X", at(D, 10, 0), 1, at(D, 18, 0), Decimal("2"), None, None, None, None, "T"),
            (3, D + dt.timedelta(days=3), "T", "A", "X", at(D, 10, 0), 1, at(D, 17, 0), Decimal("3"),
             None, None, None, None, "T")]
    schema = ("line_id bigint, trade_dt date, rec_type string, symbol string, exchange string, "
              "event_tm timestamp_ntz, event_seq_nb int, arrival_tm timestamp_ntz, trade_pr decimal(10,2), "
              "bid_pr decimal(10,2), bid_size int, ask_pr decimal(10,2), ask_size int, partition string")
    records = spark.createDataFrame(rows, schema)
    out = f"{scratch}/eod"
    ticks.load_end_of_day(records, out)
    first = sorted(spark.read.parquet(out).collect())
    ticks.load_end_of_day(records, out, dates=[D])
    again = sorted(spark.read.parquet(out).collect())
    assert first == again and len(first) == 2
    assert {r["trade_pr"] for r in first} == {Decimal("2"), Decimal("3")}


def test_quantiles_within_tolerance(spark, data_root):
    from tessera import jobs
    approx = {(r["trade_dt"], r["symbol"]): r for r in jobs.trade_price_quantiles(spark, f"{data_root}/sf0.001").collect()}
    trades = jobs._trades(spark, f"{data_root}/sf0.001").where(F.col("trade_pr").isNotNull())
    groups = {}
    for r in trades.collect():
        groups.setdefault((r["trade_dt"], r["symbol"]), []).append(float(r["trade_pr"]))
    assert set(groups) == set(approx)
    import math
    for key, prices in groups.items():
        prices.sort()
        n = len(prices)
        assert approx[key]["trades"] == n
        for q, col in ((0.5, "p50_pr"), (0.95, "p95_pr")):
            rank = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            allowed = prices[max(0, rank - 1 - slack): rank + slack]
            assert approx[key][col] in allowed


def test_hot_group_of_copies_is_kept_whole(spark):
    arr_old, arr_new = at(D, 17, 0), at(D, 18, 0)
    hot = [(D, "QRX", "X", at(D, 10, 0), 1, arr_new, Decimal("10"))] * 3000
    rows = hot + [(D, "QRX", "X", at(D, 10, 0), 1, arr_old, Decimal("9")),
                  (D, "QRX", "X", at(D, 10, 10), 2, arr_old, Decimal("20"))]
    trades = spark.createDataFrame(rows, TRADES).withColumn("rec_type", F.lit("T"))
    kept = latest_wins(trades, ["rec_type", "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"],
                       "arrival_tm")
    counts = {r["trade_pr"]: r["count"] for r in kept.groupBy("trade_pr").count().collect()}
    assert counts == {Decimal("10"): 3000, Decimal("20"): 1}
    averaged = {(r["event_tm"], r["mov_avg_pr"]) for r in ticks.trade_moving_average(kept).collect()}
    assert averaged == {(at(D, 10, 0), Decimal("10")),
                        (at(D, 10, 10), Decimal((10 * 3000 + 20) / 3001).quantize(Decimal("0.000001")))}


def test_refreshing_one_day_leaves_other_days_untouched(spark, scratch):
    import os
    prior = D - dt.timedelta(days=1)
    arr = at(D, 17, 0)
    trades = [(day, "A", "X", at(day, 10, m), m, arr, Decimal(m + 1)) for day in (prior, D) for m in range(0, 60, 7)]
    quotes = [(day, "A", "X", at(day, 10, m, 30), m, arr, Decimal("5"), 1, Decimal("6"), 1)
              for day in (prior, D) for m in range(0, 60, 11)]
    t = spark.createDataFrame(trades, TRADES)
    q = spark.createDataFrame(quotes, QUOTES)
    out = f"{scratch}/enriched"
    ticks.save_enriched(ticks.enrich_quotes(t, q), out)
    prior_dir = f"{out}/trade_dt={prior}"
    before = {f: os.path.getmtime(os.path.join(prior_dir, f)) for f in os.listdir(prior_dir)}
    first = sorted(spark.read.parquet(out).collect())
    ticks.save_enriched(ticks.enrich_quotes(t, q, date=D), out)
    after = {f: os.path.getmtime(os.path.join(prior_dir, f)) for f in os.listdir(prior_dir)}
    assert before == after
    assert sorted(spark.read.parquet(out).collect()) == first


def test_refresh_into_a_dataset_that_lives_on(spark, data_root, scratch):
    from tessera import jobs
    from tessera.plans.tick_store import enriched_table
    feed, out = f"{data_root}/sf0.001", f"{scratch}/market"
    latest = jobs.daily_market_refresh(spark, feed, out=out).collect()
    day = latest[0]["event_tm"].date()
    other = jobs._trades(spark, feed).where(F.col("trade_dt") < F.lit(day)).agg(F.max("trade_dt")).first()[0]
    added = jobs.daily_market_refresh(spark, feed, date=other, out=out).count()
    stored = lambda: enriched_table(spark, f"{out}/enriched").read()
    assert stored().count() == len(latest) + added > len(latest)
    jobs.daily_market_refresh(spark, feed, date=other, out=out)
    assert stored().count() == len(latest) + added
    # a feed in which nothing is left for the day
    spark.read.parquet(f"{feed}/tick_lines.parquet").where(~F.col("line").contains(str(other))).write.parquet(f"{scratch}/tick_lines.parquet")
    assert jobs.daily_market_refresh_date(spark, scratch, other, out).count() == 0
    assert stored().count() == len(latest)


def test_scorer_model_beats_majority_class(spark, data_root):
    from tessera import jobs
    scored = jobs.next_scorer_model(spark, f"{data_root}/sf0.1").collect()
    assert scored and all(0 <= r["predicted_player"] <= 5 and 0.0 <= r["p_predicted"] <= 1.0 for r in scored)
    labels = [r["player_scoring_next"] for r in scored]
    majority = max(labels.count(p) for p in set(labels)) / len(labels)
    accuracy = sum(r["predicted_player"] == r["player_scoring_next"] for r in scored) / len(scored)
    assert accuracy > majority


def test_shuffles_grow_with_the_feed(spark, scratch, monkeypatch):
    from tessera import jobs, session
    from tessera.plans import ticks
    # made-up feed lines: a quote a second
    lines = [(i, "a.csv", f"2026-03-02,2026-03-02 18:00:00.5,Q,A,2026-03-02 10:00:{i:02d}.5,{i},X,10,1,11,1") for i in range(60)]
    spark.createDataFrame(lines, "line_id long, file_name string, line string").write.parquet(f"{scratch}/tick_lines.parquet")
    key, seen, write = "spark.sql.shuffle.partitions", [], ticks.overwrite_partitions
    before = spark.conf.get(key)

    def noted(*args):
        seen.append(int(spark.conf.get(key)))
        write(*args)

    monkeypatch.setattr(ticks, "overwrite_partitions", noted)
    monkeypatch.setattr(session, "ROWS_A_TASK", 5, raising=False)
    assert jobs.enrich_quotes(spark, scratch).count() == 60
    assert seen == [12, 12] and spark.conf.get(key) == before
