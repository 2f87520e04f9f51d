"""Upserts, telemetry cleaning and storage round trips (rows made up for the test)."""

import datetime as dt
import math

import pytest

from tessera.operators.dimensions import DimensionKeyError, upsert
from tessera.operators.quality import profile
from tessera.plans import bars, products, telemetry
from tessera.sources.files import overwrite_partitions, scan_log_tree, write_text_report


def test_upsert_rules(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], "id bigint, v string")
    source = spark.createDataFrame([(1, "new"), (3, "added")], "id bigint, v string")
    got = sorted(tuple(r) for r in upsert(target, source, ["id"]).collect())
    assert got == [(1, "new"), (2, "keep"), (3, "added")]
    again = sorted(tuple(r) for r in upsert(spark.createDataFrame(got, "id bigint, v string"), source, ["id"]).collect())
    assert again == got
    with pytest.raises(DimensionKeyError):
        upsert(target, spark.createDataFrame([(1, "a"), (1, "b")], "id bigint, v string"), ["id"])
    with pytest.raises(DimensionKeyError):
        upsert(target, spark.createDataFrame([(None, "a")], "id bigint, v string"), ["id"])


def test_batches_in_order_equal_latest_version(spark, data_root, scratch):
    feed = spark.read.parquet(f"{data_root}/odd/product_feed.parquet")
    final = products.apply_batches(spark, feed, f"{scratch}/dim")
    got = sorted(tuple(r) for r in spark.read.parquet(final).collect())
    assert got == sorted(tuple(r) for r in products.latest_versions(feed).collect())


def test_profile_counts_nan_and_null_as_equal(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), None), (float("nan"), None), (1.0, "a")],
                               "x double, y string")
    r = profile(df, "t").collect()[0]
    assert (r["row_count"], r["column_count"], r["distinct_row_count"]) == (4, 2, 3)


def test_telemetry_cleaning_rules(spark, scratch):
    cols = telemetry.FEATURES
    base = {c: 1.0 for c in cols}
    rows = []
    for i, (time_text, tweak) in enumerate([("2026-02-01 10:00:00.500", {}),
                                             ("2026-02-01 10:00:00.500", {}),
                                             ("1767225600", {}),
                                             ("2026-02-01 10:00:01", {"ball_pos_x": float("nan")}),
                                             ("2026-02-01 10:00:02", {"p1_boost": None})]):
        values = {**base, **tweak}
        rows.append((1, 1 if i < 2 else i, time_text, *[values[c] for c in cols], 0, 1))
    schema = ", ".join(["game_num bigint", "event_id bigint", "event_time string",
                        *[f"{c} double" for c in cols], "player_scoring_next int", "team_scoring_next int"])
    frames = spark.createDataFrame(rows, schema)
    cleaned = sorted(telemetry.clean_frames(frames).collect(), key=lambda r: r["event_id"])
    assert [(r["event_id"], r["event_time"]) for r in cleaned] == [
        (1, dt.datetime(2026, 2, 1, 10, 0, 0, 500000)), (2, None)]
    metrics = telemetry.clean_telemetry(frames, f"{scratch}/frames", metrics_log=f"{scratch}/metrics")
    assert [(m[1], m[3], m[4]) for m in metrics] == [("load", 5, 53), ("clean", 2, 53)]
    no_time = frames.drop("event_time")
    assert telemetry.clean_frames(no_time).count() == 2
    speed = telemetry.mean_player_speed(telemetry.clean_frames(frames)).collect()
    assert len(speed) == 6 and all(abs(r["mean_speed"] - math.sqrt(3)) < 1e-12 for r in speed)


def test_bar_csv_round_trip_keeps_values(spark, scratch):
    rows = [("QRX", dt.datetime(2026, 3, 2, 9, 30, 0, 123456), 1.0, 2.0, 0.5, float("nan"), 1.1, 10),
            ("QRX", dt.datetime(2026, 3, 2, 9, 30, 0, 123456), 1.0, 2.0, 0.5, float("nan"), 1.1, 10),
            ("AB", dt.datetime(2026, 3, 3, 9, 31), 0.1 + 0.2, 2.0, 0.5, None, 1.1, 0)]
    df = spark.createDataFrame(rows, "symbol string, bar_ts timestamp_ntz, open double, high double, low double, "
                                     "close double, adj_close double, volume bigint")
    bars.store_daily_bars(df, f"{scratch}/bars")
    back = bars.read_daily_bars(spark, f"{scratch}/bars").collect()
    want = [(r[0], r[1].date(), *r[1:]) for r in rows]

    def key(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
    assert sorted(map(key, back), key=str) == sorted(map(key, want), key=str)


def test_overwrite_only_loaded_days_and_text_report(spark, scratch):
    path = f"{scratch}/days"
    first = spark.createDataFrame([(1, dt.date(2026, 3, 2)), (2, dt.date(2026, 3, 3))], "v int, d date")
    overwrite_partitions(first, path, ["d"])
    overwrite_partitions(spark.createDataFrame([(9, dt.date(2026, 3, 3))], "v int, d date"), path, ["d"])
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, dt.date(2026, 3, 2)), (9, dt.date(2026, 3, 3))]
    report = spark.createDataFrame([("Make-2003", 1), ("-", 2)], "label string, accidents bigint")
    write_text_report(report, f"{scratch}/report", ["label", "accidents"])
    lines = sorted(r[0] for r in spark.read.text(f"{scratch}/report").collect())
    assert lines == ["-,2", "Make-2003,1"]
    logs = scan_log_tree(spark, f"{scratch}/report", glob="*.txt").collect()
    assert len(logs) == 2


def test_team_model_quality(spark, data_root):
    from tessera import jobs
    scored = jobs.next_goal_team_model(spark, f"{data_root}/sf0.1").cache()
    counts = {r["team_scoring_next"]: r["count"] for r in scored.groupBy("team_scoring_next").count().collect()}
    probs = [r["p_team1"] for r in scored.select("p_team1").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    if min(counts.get(0, 0), counts.get(1, 0)) >= 30:
        assert telemetry.roc_auc(scored, "team_scoring_next", "p_team1") >= 0.80


def test_metrics_log_is_appended(spark, data_root, scratch):
    frames = spark.read.parquet(f"{data_root}/odd/telemetry_frames.parquet")
    for run in range(2):
        telemetry.clean_telemetry(frames, f"{scratch}/frames{run}", metrics_log=f"{scratch}/metrics")
    log = spark.read.parquet(f"{scratch}/metrics").collect()
    assert sorted(r["stage"] for r in log) == ["clean", "clean", "load", "load"]
    loads = {r["row_count"] for r in log if r["stage"] == "load"}
    assert loads == {frames.count()} and {r["column_count"] for r in log} == {53}
