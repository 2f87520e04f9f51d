"""Inputs that arrive as folders of part files, malformed text, and long histories in one series."""

import datetime as dt
import time
from decimal import Decimal

from pyspark.sql import functions as F

from tessera import jobs
from tessera.functions.parsing import is_json_object, parse_count, parse_price
from tessera.operators.dimensions import upsert
from tessera.operators.timeseries import moving_average
from tessera.plans.payments import classify_payments
from tessera.session import stream_path
from tessera.sources.files import read_table
from tessera.streaming.ticks import read_feed_stream, start_tick_ingest


def test_streams_read_folders_and_go_on_after_a_restart(spark, data_root, scratch):
    small = f"{data_root}/sf0.001"
    for table, job in (("tick_lines", jobs.ingest_ticks), ("payment_msgs", None)):
        read_table(spark, small, table).repartition(3).write.parquet(f"{scratch}/{table}.parquet")
        if job:
            assert jobs.stream_tick_ingest(spark, scratch).exceptAll(job(spark, scratch)).count() == 0
            assert jobs.stream_tick_ingest(spark, scratch).count() == job(spark, scratch).count() > 0
    assert jobs.detect_fraud(spark, scratch).exceptAll(jobs.detect_fraud(spark, small)).count() == 0
    assert jobs.detect_fraud(spark, scratch).count() == read_table(spark, small, "payment_msgs").count()

    def run():
        lines = read_feed_stream(spark, stream_path(scratch, "tick_lines"))
        start_tick_ingest(lines, f"{scratch}/out", f"{scratch}/progress").awaitTermination()
        return spark.read.parquet(f"{scratch}/out").count()
    first = run()
    assert run() == first
    read_table(spark, small, "tick_lines").limit(7).coalesce(1).write.mode("append").parquet(f"{scratch}/tick_lines.parquet")
    assert run() == first + 7


def test_text_around_a_value_is_not_ignored(spark):
    cases = {'{"a":1}': True, ' {"a":1} ': True, '{"a":1} junk': False, '{"a":1}{"a":2}': False, '{"a":1},{"a":2}': False,
             "{'a':1}": False, '{"a":1}],[{}': False, "[1]": False, "": False, None: False, "{}": True, '{"a":1,"a":2}': True, '{"a":1},"b":2': False, '{"a":{b}}': False}
    rows = spark.createDataFrame([(k, v) for k, v in cases.items()], "s string, want boolean")
    assert rows.where(is_json_object("s") != F.col("want")).collect() == []
    got = spark.createDataFrame([("200\r", "10.5\n")], "n string, p string").select(parse_count("n"), parse_price("p")).first()
    assert tuple(got) == (None, None)
    pays = [('{"amount":5} junk', "invalid"), ('{"amount":1e400}', "fraud"), ('{"amount":5,"x":1,"x":2}', "legit"), ('{"amount":NaN}', "invalid"), ('{"amount":"5"}', "invalid"), ('{"amount":901}', "fraud"), ('{"amount":5}', "legit")]
    found = classify_payments(spark.createDataFrame(pays, "payload string, want string"))
    assert found.where("route <> want").collect() == []


def test_moving_average_stays_fast_in_a_busy_half_hour(spark):
    start = dt.datetime(2026, 3, 2, 10)
    rows = spark.range(16_000).select(F.lit("A").alias("k"), (F.lit(start) + F.make_dt_interval(
        secs=(F.col("id") * 0.1).cast("decimal(18,6)"))).cast("timestamp_ntz").alias("t"),
        (F.col("id") % 7).cast("decimal(10,2)").alias("v"))
    began = time.time()
    last = moving_average(rows, ["k"], "t", "v").orderBy(F.desc("t")).first()
    assert time.time() - began < 30
    assert abs(last["mov_avg"] - Decimal(sum(i % 7 for i in range(16_000))) / 16_000) < Decimal("0.00001")


def test_an_old_batch_does_not_undo_a_newer_one(spark):
    now = spark.createDataFrame([(1, "c", 2), (2, "x", 0)], "id int, name string, batch int")
    old = spark.createDataFrame([(1, "b", 1), (2, "y", 1), (3, "z", 1)], "id int, name string, batch int")
    got = {tuple(r) for r in upsert(now, old, ["id"], version="batch").collect()}
    assert got == {(1, "c", 2), (2, "y", 1), (3, "z", 1)}
