"""Parsing rules of the feed ingest, on hand-written lines (made up for the test)."""

import datetime as dt
from decimal import Decimal

from tessera.plans.ticks import parse_tick_lines

T = "2026-03-02,2026-03-02 17:00:00.5,T,ABC,2026-03-02 10:00:00.123456,7,XNY,{price},500"
Q = "2026-03-02,2026-03-02 17:00:00.5,Q,ABC,2026-03-02 10:00:00.1,8,XNY,{bid},100,{ask},200"


def parse(spark, lines, file_name="feed.csv"):
    rows = [(i, file_name, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line string")
    return {r["line_id"]: r for r in parse_tick_lines(df).collect()}


def test_record_shapes(spark):
    out = parse(spark, [
        T.format(price="10.5"),
        "2026-03-02,2026-03-02 17:00:00.5,T,ABC,2026-03-02 10:00:00.1,7,XNY",
        "2026-03-02,2026-03-02 17:00:00.5,Q,ABC,2026-03-02 10:00:00.1,8,XNY,1,2,3",
        T.format(price="10.5").replace(",T,", ",X,"),
        "",
        T.format(price="10.5").replace(",T,", ",t,"),
        Q.format(bid="1.5", ask="1.6"),
    ])
    assert [out[i]["partition"] for i in range(7)] == ["T", "B", "B", "B", "B", "B", "Q"]
    assert out[0]["trade_pr"] == Decimal("10.50") and out[0]["bid_pr"] is None
    assert out[6]["bid_pr"] == Decimal("1.50") and out[6]["ask_size"] == 200 and out[6]["trade_pr"] is None
    bad = out[1]
    assert all(bad[c] is None for c in bad.asDict() if c not in ("line_id", "partition"))


def test_malformed_values_make_bad_rows(spark):
    out = parse(spark, [
        T.format(price="10.5").replace("10:00:00.123456", "10:00:00"),
        T.format(price="abc"),
        T.format(price="123456789.1"),
        T.format(price="1").replace("2026-03-02,", "2026/03/02,", 1),
        T.format(price="1").replace("17:00:00.5", "25:61:00.000"),
        Q.format(bid="1", ask="2").replace(",100,", ",99999999999,"),
    ])
    assert all(out[i]["partition"] == "B" for i in range(6))


def test_empty_and_odd_values_are_kept(spark):
    out = parse(spark, [
        T.format(price=""),
        T.format(price="1.005").replace(",7,", ",-1,"),
        T.format(price="43.50237041417554").replace(",ABC,", ",,"),
        T.format(price="2").replace("10:00:00.123456", "9:05:03.5"),
    ])
    assert out[0]["partition"] == "T" and out[0]["trade_pr"] is None
    assert out[1]["event_seq_nb"] is None and out[1]["trade_pr"] == Decimal("1.01")
    assert out[2]["symbol"] == "" and out[2]["trade_pr"] == Decimal("43.50")
    assert out[3]["event_tm"] == dt.datetime(2026, 3, 2, 9, 5, 3, 500000)


def test_json_lines(spark):
    lines = [
        '{"trade_dt":"2026-03-02","arrival_tm":"2026-03-02 17:00:00.1","event_type":"T","symbol":"A",'
        '"event_tm":"2026-03-02 10:00:00.1","event_seq_nb":7,"exchange":"X","trade_pr":12.345}',
        '{"trade_dt":"2026-03-02","arrival_tm":"2026-03-02 17:00:00.1","event_type":"T","symbol":"A",'
        '"event_tm":"2026-03-02 10:00:00.1","event_seq_nb":"7","exchange":"X","trade_pr":"12.345"}',
        '{"trade_dt":"2026-03-02","arrival_tm":"2026-03-02 17:00:00.1","event_type":"Q","symbol":"A"',
        '{"trade_dt":"2026-03-02","arrival_tm":"2026-03-02 17:00:00.1","event_type":"Q","symbol":"A",'
        '"event_tm":"2026-03-02 10:00:00.1","exchange":"X","bid_pr":1,"ask_pr":2}',
        '[1, 2]',
    ]
    out = parse(spark, lines, file_name="ticks/2026-03-02/X/feed-000001.json")
    assert out[0]["event_seq_nb"] == 7 and out[1]["event_seq_nb"] == 7
    assert out[0]["trade_pr"] == Decimal("12.35") == out[1]["trade_pr"]
    assert out[2]["partition"] == "B" and out[4]["partition"] == "B"
    assert out[3]["partition"] == "Q" and out[3]["event_seq_nb"] is None and out[3]["bid_size"] is None


def test_counts_add_up(spark, data_root):
    from tessera.sources.files import read_table
    lines = read_table(spark, f"{data_root}/odd", "tick_lines")
    parsed = parse_tick_lines(lines)
    counts = {r["partition"]: r["count"] for r in parsed.groupBy("partition").count().collect()}
    assert sum(counts.values()) == lines.count()
    assert set(counts) <= {"T", "Q", "B"}


def test_fixed_formats_need_no_file_column(spark):
    from tessera.plans.ticks import parse_ticks_csv, parse_ticks_json
    csv = spark.createDataFrame([(1, T.format(price="2.5"))], "line_id bigint, line string")
    assert parse_ticks_csv(csv).collect()[0]["trade_pr"] == Decimal("2.50")
    js = spark.createDataFrame([(1, '{"trade_dt":"2026-03-02","arrival_tm":"2026-03-02 17:00:00.1",'
                                   '"event_type":"T","symbol":"A","event_tm":"2026-03-02 10:00:00.1",'
                                   '"event_seq_nb":7,"exchange":"X","trade_pr":3}')], "line_id bigint, line string")
    assert parse_ticks_json(js).collect()[0]["trade_pr"] == Decimal("3.00")


def test_sized_trades_are_parsed_once(spark):
    from tessera.plans import executions
    # made-up feed lines: a trade in each format, one of them with its type as an escape, and two quotes
    fields = '"trade_dt":"2026-03-02","arrival_tm":"2026-03-02 18:00:00.5","symbol":"A","event_tm":"2026-03-02 10:00:00.5","exchange":"X"'
    rows = [("a.csv", "2026-03-02,2026-03-02 18:00:00.5,T,A,2026-03-02 10:00:00.5,1,X,10,4"),
            ("a.csv", "2026-03-02,2026-03-02 18:00:00.5,Q,A,2026-03-02 10:00:00.5,1,X,10,4,11,5"),
            ("b.json", "{" + fields + ',"event_type":"T","event_seq_nb":2,"trade_pr":20,"trade_size":"6"}'),
            ("b.json", "{" + fields + ',"event_type":"\\u0054","event_seq_nb":3,"trade_pr":30,"trade_size":10}'),
            ("b.json", "{" + fields + ',"event_type":"Q","event_seq_nb":4,"bid_pr":1}')]
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id long, file_name string, line string")
    sized = executions.sized_trades(lines)
    plan = sized._jdf.queryExecution().optimizedPlan().toString()
    assert not [x for x in plan.splitlines() if "Filter" in x and "from_json" in x]
    found = executions.daily_vwap(sized).collect()
    assert [(r["trades"], r["volume"], r["vwap"]) for r in found] == [(3, 20, 23.0)]
