"""Lasting tables of ticks: loads one by one and together, days that become empty, packing."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.plans import tick_store, ticks
from tessera.sources.days import DayTable

DAY = [dt.date(2026, 3, d) for d in range(2, 8)]
T = "2026-03-{:02d} 1{}:00:00.5"


def _trade(load, day, symbol, hour, price, seq=1):
    return f"2026-03-{day:02d},{T.format(load, 8)},T,{symbol},{T.format(day, hour)},{seq},X,{price},10"


def _quote(load, day, symbol, hour, bid, seq=1):
    return f"2026-03-{day:02d},{T.format(load, 8)},Q,{symbol},{T.format(day, hour)},{seq},X,{bid},1,{bid + 1},1"


# made-up feed lines in three loads: the second corrects a close, the third repeats a line and brings a late quote
LINES = [_trade(2, 2, "A", 0, 10), _trade(2, 2, "A", 1, 11), _quote(2, 2, "A", 2, 9), _quote(2, 2, "B", 2, 5),
         _trade(3, 3, "A", 0, 12), _quote(3, 3, "A", 1, 12), _trade(3, 2, "A", 1, 15),
         _quote(4, 3, "B", 3, 6), _quote(4, 3, "B", 3, 6), _trade(4, 4, "A", 0, 13), "2026-03-04,,T,A,2026-03-04 10:00:00.5,1,X,1,1", "bad"]


def _records(spark, lines):
    rows, out = [(i, "f.csv", line) for i, line in enumerate(lines)], tempfile.mkdtemp(prefix="tessera-test-") + "/ticks"
    ticks.ingest_ticks(spark.createDataFrame(rows, "line_id long, file_name string, line string"), out)
    return spark.read.schema(ticks.INGEST_SCHEMA).parquet(out)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _tables(spark, root):
    return tick_store.tick_table(spark, f"{root}/corrected"), tick_store.enriched_table(spark, f"{root}/enriched")


def _enriched(spark, lines):
    corrected = ticks.correct_ticks(_records(spark, lines))
    return _bag(ticks.enrich_quotes(ticks.trades_of(corrected), ticks.quotes_of(corrected)))


def test_loads_one_by_one_or_together(spark, scratch):
    known, one, report, bags = set(), _tables(spark, f"{scratch}/one"), Counter(), [Counter()]
    for load in (2, 3, 4):
        lines = [x for x in LINES if x == "bad" or f",{T.format(load, 8)}," in x or ",," in x]
        known.update(lines)
        before = {d: one[0].folders[d] for d in one[0].days}
        report += _bag(tick_store.apply_loads(one[0], _records(spark, lines)))
        assert _bag(one[0].read().select(*ticks.CORRECTED_COLUMNS)) == _bag(ticks.correct_ticks(_records(spark, [x for x in LINES if x in known])))
        assert {d for d in before if one[0].folders[d] == before[d]} == {d for d in before if d.day not in {int(x[8:10]) for x in lines if x[:4] == "2026" and ",," not in x}}
    assert report == {(DAY[0], DAY[0], 4, 4, 0): 1, (DAY[1], DAY[0], 1, 0, 1): 1, (DAY[1], DAY[1], 2, 2, 0): 1, (DAY[2], DAY[1], 2, 1, 0): 1, (DAY[2], DAY[2], 1, 1, 0): 1}
    together = _tables(spark, f"{scratch}/all")[0]
    assert _bag(tick_store.apply_loads(together, _records(spark, LINES[::-1]))) == report
    assert _bag(together.read()) == _bag(one[0].read())
    version = together.version
    again = tick_store.tick_table(spark, together.root)
    assert tick_store.apply_loads(again, _records(spark, LINES)).count() == 0 and again.version == version


@pytest.mark.parametrize("steps", [[(2, 3), (4,)]])
def test_enriched_quotes_follow_the_loads(spark, scratch, steps):
    def up_to(load):
        return [x for x in LINES if any(f",{T.format(n, 8)}," in x for n in range(2, load + 1))]

    report = Counter()
    for loads in steps:
        corrected, enriched = _tables(spark, scratch)
        report += _bag(tick_store.refresh_enriched(corrected, enriched, _records(spark, up_to(loads[-1]))))
        assert _bag(enriched.read().select(*ticks.ENRICHED_COLUMNS)) == _enriched(spark, up_to(loads[-1]))
    states, expected = [Counter(), *(_enriched(spark, up_to(load)) for load in (2, 3, 4))], Counter()
    for load, old, new in zip(DAY, states, states[1:]):
        for day in {r[0] for r in (new - old) + (old - new)}:
            count = lambda bag: sum(n for r, n in bag.items() if r[0] == day)
            expected[load, day, count(new - old), count(old - new)] += 1
    assert report == expected and (DAY[1], DAY[0], 1, 1) in report
    version = enriched.version
    assert tick_store.refresh_enriched(*_tables(spark, scratch), _records(spark, LINES)).count() == 0
    assert _tables(spark, scratch)[1].version == version


def test_a_late_line_renews_its_own_series_only(spark, scratch, monkeypatch):
    made, store = {}, tick_store.stored

    def counted(df, name):
        out = store(df, name)
        made[name] = out.count()
        return out

    monkeypatch.setattr(tick_store, "stored", counted)
    # made-up feed lines: eight symbols in the first load, a late trade of one of them in the second
    lines = [_quote(2, 2, symbol, 3, 9) for symbol in "ABCDEFGH"] + [_trade(3, 2, "A", 0, 10)]
    report = tick_store.refresh_enriched(*_tables(spark, scratch), _records(spark, lines))
    assert _bag(report) == {(DAY[0], DAY[0], 8, 0): 1, (DAY[1], DAY[0], 1, 1): 1}
    assert made["enriched_versions"] == 9
    assert _bag(_tables(spark, scratch)[1].read().select(*ticks.ENRICHED_COLUMNS)) == _enriched(spark, lines)


def test_packing_keeps_every_row(spark, scratch):
    table = tick_store.tick_table(spark, scratch)
    tick_store.apply_loads(table, _records(spark, LINES))
    rows = _bag(table.read())
    packed = {r["trade_dt"]: tuple(r)[1:4] for r in tick_store.pack(table).collect()}
    assert packed == {DAY[0]: (4, 2, 1), DAY[1]: (4, 2, 1), DAY[2]: (1, 1, 1)} and _bag(table.read()) == rows
    version = table.version
    assert all(r["files_before"] == r["files_after"] == 1 for r in tick_store.pack(table).collect()) and table.version == version
    small = tick_store.pack(table, packed_bytes=1500).collect()
    assert _bag(table.read()) == rows and all(r["row_count"] == packed[r["trade_dt"]][0] for r in small)


def test_a_day_can_become_empty_and_old_versions_stay_readable(spark, scratch):
    rows = spark.createDataFrame([(1, DAY[0]), (2, DAY[1])], "n int, trade_dt date")
    table = DayTable(spark, scratch, rows.schema)
    assert table.read().count() == 0 and table.days == []
    table.replace(rows)
    reader = DayTable(spark, scratch, rows.schema)
    table.replace(table.read([DAY[0]]).where(F.lit(False)), [DAY[0]])
    assert table.days == DayTable(spark, scratch, rows.schema).days == [DAY[1]]
    assert reader.read().count() == 2 and table.read().count() == 1
    with pytest.raises(ValueError):
        table.replace(rows, [DAY[0]])
    assert DayTable(spark, scratch, rows.schema).read().count() == 1
