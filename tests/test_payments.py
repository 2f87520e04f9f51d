"""Payment routing in batch and as a stream (messages made up for the test)."""

from tessera.plans.payments import classify_payments, route_totals
from tessera.streaming import payments as stream

MESSAGES = [
    (0, 0, "2026-03-02 10:00:00", '{"source": "a", "amount": 899.99, "currency": "USD"}'),
    (1, 0, "2026-03-02 10:00:01", '{"source": "a", "amount": 900, "currency": "EUR", "memo": "x"}'),
    (2, 1, "2026-03-02 10:00:02", '{"source": "b", "currency": "USD"}'),
    (3, 1, "2026-03-02 10:00:03", '{"source": "b", "amount": "950"}'),
    (4, 2, "2026-03-03 10:00:04", '{"source": "c", "amount": 12'),
    (5, 2, "2026-03-03 10:00:05", None),
    (6, 2, "2026-03-03 10:00:06", '{"source": "c", "amount": null}'),
]


def frame(spark):
    rows = [(o, p, ts, pay) for o, p, ts, pay in MESSAGES]
    df = spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, ts string, payload string")
    return df.selectExpr("msg_offset", "msg_partition", "CAST(ts AS TIMESTAMP_NTZ) AS msg_ts", "payload")


def test_routes(spark):
    got = {r["msg_offset"]: r["route"] for r in classify_payments(frame(spark)).collect()}
    assert got == {0: "legit", 1: "fraud", 2: "invalid", 3: "invalid", 4: "invalid", 5: "invalid", 6: "invalid"}
    totals = {(str(r["msg_date"]), r["route"]): (r["messages"], r["total_amount"])
              for r in route_totals(classify_payments(frame(spark))).collect()}
    assert totals[("2026-03-02", "invalid")] == (2, None) and totals[("2026-03-02", "fraud")] == (1, 900.0)


def test_stream_equals_batch_and_restart_adds_nothing(spark, scratch):
    src = f"{scratch}/in"
    frame(spark).write.parquet(src)
    batch = sorted((r["msg_offset"], r["route"], r["payload"]) for r in classify_payments(frame(spark)).collect())
    for _ in range(2):
        q = stream.start_fraud_routing(stream.read_payments(spark, src), f"{scratch}/out", f"{scratch}/cp")
        q.awaitTermination()
    streamed = sorted((r["msg_offset"], r["route"], r["payload"]) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert streamed == batch
    for _ in range(2):
        q = stream.start_route_totals(stream.read_payments(spark, src), f"{scratch}/totals", f"{scratch}/cp2")
        q.awaitTermination()
    totals = {(str(r["msg_date"]), r["route"]): r["messages"] for r in stream.read_route_totals(spark, f"{scratch}/totals").collect()}
    assert sum(totals.values()) == len(MESSAGES)


def test_approx_payers_close_to_exact(spark, data_root):
    from tessera import jobs
    from tessera.sources.files import read_table
    from pyspark.sql import functions as F
    data_dir = f"{data_root}/sf0.01"
    approx = {(r["msg_date"], r["route"]): r for r in jobs.approx_distinct_payers(spark, data_dir).collect()}
    exact = (classify_payments(read_table(spark, data_dir, "payment_msgs"))
             .where(F.col("route").isin("legit", "fraud"))
             .groupBy(F.to_date("msg_ts").alias("d"), "route")
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("source").alias("p")).collect())
    assert len(exact) == len(approx)
    for r in exact:
        got = approx[(r["d"], r["route"])]
        assert got["messages"] == r["n"]
        assert abs(got["payers"] - r["p"]) <= (1 if r["p"] < 20 else 0.05 * r["p"])


def test_restart_picks_up_only_new_files(spark, scratch):
    src = f"{scratch}/in"
    first = frame(spark).where("msg_offset < 4")
    first.write.parquet(src)
    q = stream.start_fraud_routing(stream.read_payments(spark, src), f"{scratch}/out", f"{scratch}/cp")
    q.awaitTermination()
    frame(spark).where("msg_offset >= 4").write.mode("append").parquet(src)
    q = stream.start_fraud_routing(stream.read_payments(spark, src), f"{scratch}/out", f"{scratch}/cp")
    q.awaitTermination()
    offsets = sorted(r["msg_offset"] for r in spark.read.parquet(f"{scratch}/out").collect())
    assert offsets == list(range(len(MESSAGES)))


def test_split_payments_by_brute_force(spark):
    """Made-up payments of a few payers: copies within two minutes, equal times, windows of exactly 24 hours."""
    import datetime as dt
    import random
    from decimal import Decimal
    from tessera.plans.payments import split_payments
    rng, start, rows = random.Random(5), dt.datetime(2026, 3, 2), []
    for n in range(400):
        at = start + dt.timedelta(hours=6 * rng.randrange(40), minutes=rng.choice([0, 0, 1, 2, 3]))
        rows.append((n, 0, at, f'{{"source": "{rng.choice("abc")}", "amount": {rng.choice([100.005, 250, 899.99, 0.004, 950])}}}'))
    rows += [(400, 0, start, '{"source": 7, "amount": 899}'), (401, 0, start, None)]
    import json
    sent, last = [], {}
    for offset, _, at, text in sorted(rows, key=lambda r: (r[2], r[0])):
        copy, last[text] = text in last and at - last[text] <= dt.timedelta(minutes=2), at
        doc = json.loads(text or "{}")
        cents = Decimal(str(doc.get("amount", 0))).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        if not copy and isinstance(doc.get("source"), str) and 0 < cents and doc["amount"] < 900:
            sent.append((offset, at, doc["source"], cents))
    expected = set()
    for offset, at, source, _ in sent:
        near = [c for _, t, s, c in sent if s == source and at - dt.timedelta(hours=24) <= t <= at]
        if sum(near) >= 900:
            expected.add((offset, at, source, len(near), sum(near)))
    got = split_payments(spark.createDataFrame(rows, "msg_offset bigint, msg_partition int, msg_ts timestamp_ntz, payload string"))
    assert {tuple(r) for r in got.collect()} == expected and expected
