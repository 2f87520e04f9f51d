"""Report rules on small hand-built inputs (made up for the test)."""

from tessera.functions.parsing import decade
from tessera.functions.text import digits_to_int, strip_space
from tessera.plans import banking, logs, publications, vehicles


def test_digits_to_int(spark):
    df = spark.createDataFrame([(" 1,00,000 ",), ("-12.50",), ("n/a",), ("",), (None,), ("99999999999",),
                                ("Rs 2,50,000.00",), ("0002147483647",)], "s string")
    got = [r[0] for r in df.select(digits_to_int("s")).collect()]
    assert got == [100000, 1250, None, None, None, None, 25000000, 2147483647]


def test_min_max_sort_puts_empty_accounts_first(spark):
    rows = [("a", 5.0, None), ("a", 3.0, 10.0), ("b", None, None), ("c", 1.0, 2.0)]
    txns = spark.createDataFrame(rows, "account_no string, withdrawal_amt double, deposit_amt double")
    assert banking.min_withdrawal(txns).collect()[0]["account_no"] == "b"
    assert banking.min_withdrawal(txns, skip_nulls=True).collect()[0]["account_no"] == "c"
    assert banking.max_deposit(txns, skip_nulls=True).collect()[0]["max_deposit"] == 2.0
    assert banking.max_deposit(txns, descending=True).collect()[0]["account_no"] == "a"


def test_venue_patterns_and_decades(spark):
    rows = [("k1", "inproceedings", "x", "t", "PVLDB", None, "1969"),
            ("k2", "inproceedings", "x", "t", "PhD@VLDB", None, "2019"),
            ("k3", "inproceedings", "x", "t", "SIGMOD Conference", None, " 2020 "),
            ("k4", "inproceedings", "x", "t", "KDD", None, "19xx")]
    recs = spark.createDataFrame(rows, "pub_key string, pub_type string, author string, title string, "
                                       "booktitle string, journal string, year string")
    hits = {(r["pattern"], r["pub_key"]) for r in publications.venue_search(recs).collect()}
    assert hits == {("%P___VLDB%", "k2"), ("%SIGMOD%", "k3")}
    direct = {r["decade"]: r["total_publications"] for r in publications.papers_per_decade(recs).collect()}
    between = {r["decade"]: r["total_publications"] for r in publications.papers_per_decade_between(recs).collect()}
    assert direct == {1960: 1, 2010: 1} and between == {2010: 1}
    assert [r[0] for r in recs.select(decade("year")).collect()] == [1960, 2010, 2020, None]


def test_large_conferences_counts_pairs(spark):
    rows = [("p", "inproceedings", "BIG")] * 51 + [("q", "proceedings", "BIG")] * 2 + [("r", "inproceedings", None)]
    recs = spark.createDataFrame(rows, "pub_key string, pub_type string, booktitle string")
    got = publications.large_conferences(recs).collect()
    assert [(r["conference"], r["paper_count"]) for r in got] == [("BIG", 102)]


def test_accidents_take_make_from_sale_in_any_order(spark):
    lines = ["5,A,V1,,,,2022-01-01,crash",   # accident listed before its sale
             "2,I,V1,Make,Model,2019,2019-01-01,sale",
             "9,I,V1,Make,Model,2021,2021-01-01,resale",
             "3,A,V2,,,,2022-01-01,crash",   # no sale for V2
             "4,R,V1,,,,2022-01-01,repair",
             "7,a,V1",
             ""]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")
    incidents = vehicles.parse_incidents(df)
    with_make = {r["incident_id"]: (r["make"], r["year"]) for r in vehicles.accidents_with_make(incidents).collect()}
    assert with_make == {5: ("Make", "2021"), 3: (None, None)}
    report = {r["label"]: r["accidents"] for r in vehicles.accident_report(incidents).collect()}
    assert report == {"Make-2021": 1, "-": 1}


def test_error_lines_and_counts(spark):
    rows = [(1, "f1", 1, "\t ERROR x 　"), (2, "f1", 2, "NOERRORS"), (3, "f1", 3, "error"),
            (4, "f2", 1, "fine")]
    df = spark.createDataFrame(rows, "line_id bigint, file_path string, line_no int, line string")
    assert [r["line"] for r in logs.error_lines(df).orderBy("line_id").collect()] == ["ERROR x", "NOERRORS"]
    counts = {(r["scope"], r["file_path"]): r["error_lines"] for r in logs.error_counts(df).collect()}
    assert counts == {("file", "f1"): 2, ("file", "f2"): 0, ("total", None): 2}
    empty = spark.createDataFrame([], "file_path string, line string")
    assert [(r["scope"], r["error_lines"]) for r in logs.error_counts(empty).collect()] == [("total", 0)]


def test_strip_space_keeps_inner_text(spark):
    df = spark.createDataFrame([("\n a  b \t ",)], "s string")
    assert df.select(strip_space("s")).collect()[0][0] == "a  b"
