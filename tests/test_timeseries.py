"""Moving average, forward fill and last-by against brute-force versions."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tessera.operators.timeseries import forward_fill, last_by, moving_average

BASE = dt.datetime(2026, 3, 2, 9, 30)


def test_frame_includes_both_ends_and_equal_times(spark):
    rows = [("A", dt.datetime(2026, 3, 2, 10, 0), Decimal("10")),
            ("A", dt.datetime(2026, 3, 2, 10, 30), Decimal("20")),
            ("A", dt.datetime(2026, 3, 2, 10, 30, 0, 1), Decimal("60"))]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v decimal(10,2)")
    got = sorted((r["t"], r["avg"]) for r in moving_average(df, ["k"], "t", "v", 30, "avg").collect())
    assert [g[1] for g in got] == [Decimal("10.000000"), Decimal("15.000000"), Decimal("40.000000")]


def _brute_average(rows, span):
    out = []
    for k, t, v in rows:
        vals = [w for k2, t2, w in rows if k2 == k and t - span <= t2 <= t and w is not None]
        out.append((k, t, v, sum(vals) / len(vals) if vals else None))
    return out


@pytest.mark.parametrize("bucket_minutes", [30, 45, 120])
def test_moving_average_matches_brute_force_across_bucket_edges(spark, bucket_minutes):
    rnd = random.Random(3)
    rows = []
    for _ in range(400):
        k = rnd.choice(["A", "B"])
        t = BASE + dt.timedelta(seconds=rnd.choice([0, 1799, 1800, 1801, 3600]) + rnd.randint(0, 7200))
        v = None if rnd.random() < 0.1 else float(rnd.randint(1, 100))
        rows.append((k, t, v))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v double")
    got = sorted((r["k"], r["t"], r["v"] or -1.0, r["avg"]) for r in
                 moving_average(df, ["k"], "t", "v", 30, "avg", bucket_minutes=bucket_minutes).collect())
    want = sorted((k, t, v or -1.0, a) for k, t, v, a in _brute_average(rows, dt.timedelta(minutes=30)))
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert (g[3] is None and w[3] is None) or abs(g[3] - w[3]) < 1e-9


def test_forward_fill_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(500):
        t = BASE + dt.timedelta(minutes=rnd.randint(0, 300))
        kind = rnd.choice([0, 1])
        v = None if kind == 1 or rnd.random() < 0.2 else rnd.randint(1, 50)
        rows.append((rnd.choice(["A", "B"]), t, kind, i, v))
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, kind int, seq int, v int")
    got = {r["seq"]: r["v_filled"] for r in
           forward_fill(df, ["k"], "t", ["kind", "seq"], ["v"], bucket_minutes=30).collect()}
    for k, t, kind, seq, _ in rows:
        earlier = [r for r in rows if r[0] == k and (r[1], r[2], r[3]) <= (t, kind, seq) and r[4] is not None]
        want = max(earlier, key=lambda r: (r[1], r[2], r[3]))[4] if earlier else None
        assert got[seq] == want


def test_last_by_puts_null_lowest(spark):
    rows = [("A", BASE, 1, None), ("A", BASE, 1, Decimal("5")), ("A", BASE, 0, Decimal("9"))]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, s int, p decimal(10,2)")
    got = last_by(df, ["k"], ["t", "s", "p"], {"close": "p"}, count_as="n").collect()[0]
    assert got["close"] == Decimal("5") and got["n"] == 3


def test_asof_join_matches_brute_force(spark):
    from tessera.operators.timeseries import asof_join
    rnd = random.Random(11)
    right = [(rnd.choice(["A", "B"]), BASE + dt.timedelta(minutes=rnd.randint(0, 240)), i,
              None if rnd.random() < 0.2 else rnd.randint(1, 99)) for i in range(300)]
    left = [(j, rnd.choice(["A", "B", "C"]), BASE + dt.timedelta(minutes=rnd.randint(-10, 250))) for j in range(200)]
    r = spark.createDataFrame(right, "k string, t timestamp_ntz, seq int, price int")
    lf = spark.createDataFrame(left, "qid int, k string, t timestamp_ntz")
    got = {row["qid"]: row["price"] for row in asof_join(lf, r, ["k"], "t", ["price"], order=["seq"]).collect()}
    assert len(got) == len(left)
    for qid, k, t in left:
        cands = [x for x in right if x[0] == k and x[1] <= t and x[3] is not None]
        want = max(cands, key=lambda x: (x[1], x[2]))[3] if cands else None
        assert got[qid] == want
