"""Secret, personal-data and licence scans.  All credentials and contacts are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from tessera.llm import licenses, pii, secrets
from tessera.llm.spans import joined, located, matches, running_totals
from tessera.llm.storage import prepare_workers

KEY = "9f8a7c6b5d4e3f2a1b0c9d8e7f6a5b4c3d2e1f0a"  # made up
SCHEMA = "doc_id int, text string, secrets string"


def test_positions_match_a_plain_search(spark):
    random.seed(3)
    texts = ["", "ab", "é😀ab1 ab22", *("".join(random.choice("ab1 é😀") for _ in range(n)) for n in (30, 900, 5000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", "t", matches(F.col("t"), "[ab]+1*").alias("m"))
    got = {r["i"]: [tuple(s) for s in r["s"]] for r in rows.select("i", located(F.col("t"), "[ab]+1*", F.col("m")).alias("s")).collect()}
    assert got == {i: [(m.start(), m.end(), m[0]) for m in re.finditer("[ab]+1*", t)] for i, t in enumerate(texts)}
    totals = spark.range(1).select(running_totals(F.sequence(F.lit(1), F.lit(600))).alias("t")).first()["t"]
    assert totals == [i * (i + 1) // 2 for i in range(1, 601)]


def test_secrets(spark):
    random.seed(7)
    keys = ["".join(random.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(48)) for _ in range(5)]
    texts = [None, "", f'token = "{KEY}" end', "Password: abc", "password: abcdef", "AKIA" + "Z" * 15, "AKIA" + "Q7" * 8,
             "a" * 30, "id abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOP", "someLongCamelCaseNameForAThing", *(f"x {k} y" for k in keys)]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r["s"] for r in secrets.scan_secrets(docs, ["doc_id"]).select("doc_id", joined(F.col("secrets")).alias("s")).collect()}
    assert len(got) == len(texts)
    assert got[0] == got[1] == got[3] == got[5] == got[8] == got[9] == ""
    assert {"assign:0:49", "hex:9:49"} <= set(got[2].split(","))
    assert got[4] == "assign:0:16" and got[6].startswith("access:0:20") and got[7] == "hex:0:30"
    assert all(got[10 + i] == "random:2:50" for i in range(5))
    assert secrets.scan_secrets(docs.limit(0), ["doc_id"]).count() == 0


def test_discovery_limit_depends_on_the_class(spark):
    counts = [("long", 60, 5), ("long", 0, 10), ("short", 26, 1), ("short", 2, 999)]
    assert secrets.discovery_limits(counts) == {"long": 60}


def test_personal_data_and_the_words_that_reveal_it(spark):
    mail = "ann@mail.example"
    texts = [None, "", "no data", "x" * 50_000, "a.b" * 20_000, "card 4111 1111 1111 1111, ip 10.0.0.256 or 010.1.2.3",
             "call +1 (555) 010-0199 now", *(f"{w} Quillfeather wrote {mail} again" for w in ("Then", "Later", "Soon"))]
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id int, text string, terms string")
    found = pii.scan_pii(docs)
    rows = {r["doc_id"]: r for r in found.select("doc_id", "terms", joined(F.col("pii")).alias("s"), pii.masked(F.col("text"), F.col("pii")).alias("m")).collect()}
    assert len(rows) == len(texts) and all(r["terms"] == "other" for r in rows.values())
    assert [rows[i]["s"] for i in range(5)] == [""] * 5 and rows[0]["m"] is None and rows[3]["m"] == texts[3]
    assert rows[5]["m"] == "card [CARD], ip 10.0.0.256 or [IP]" and rows[6]["m"] == "call [PHONE] now"
    assert rows[7]["m"].startswith("Then  ") and "[EMAIL]" in rows[7]["m"] and "Quillfeather" not in rows[7]["m"]
    assert pii.scan_pii(docs.limit(0)).count() == 0


def test_revealing_words_are_masked_far_from_the_value_too(spark):
    # names and addresses are made up; the name stands near the address once in three times
    far = " and so on" * 20
    texts = [f"Dear Quillfeather{far} {w} Quillfeather has ann@mail.example{far} Quillfeather" for w in ("then", "later", "soon")]
    docs = spark.createDataFrame([(t,) for t in [*texts, *["and so on has dear"] * 20]], "text string")
    found = [r["m"] for r in pii.scan_pii(docs).select(pii.masked(F.col("text"), F.col("pii")).alias("m")).collect()]
    assert sum("[EMAIL]" in m for m in found) == 3 and not any("Quillfeather" in m for m in found)
    assert all(m.startswith("Dear ") for m in found if "[EMAIL]" in m)


def test_values_in_one_text_only_have_revealing_words(spark):
    # names and addresses are made up
    far = " and so on" * 20
    text = f"Dear Quillfeather{far} uncommon{far} write to Quillfeather at ann@mail.example or call Thistlewood{far}"
    docs = spark.createDataFrame([(t,) for t in [text, text, *["dear all write and call so on"] * 300]], "text string")
    found = pii.scan_pii(docs).select(pii.masked(F.col("text"), F.col("pii")).alias("m")).distinct().collect()
    masked = next(r["m"] for r in found if "[EMAIL]" in r["m"])
    assert len(found) == 2 and "Quillfeather" not in masked and "Thistlewood" not in masked
    assert masked.startswith("Dear ") and " uncommon " in masked and " write to " in masked and " or call " in masked


def test_words_that_cannot_reveal_a_value_are_not_kept(spark, monkeypatch):
    kept, store = {}, pii.stored

    def noted(df, name):
        kept[name] = store(df, name)
        return kept[name]

    monkeypatch.setattr(pii, "stored", noted)
    # addresses are made up; the words far from them stand in their text one to five times
    far = " " * 60 + " ".join(" ".join([word] * n) for n, word in enumerate(("once", "twice", "thrice", "four", "five"), 1))
    texts = [f"write bob@mail.example {far}", f"see eve@mail.example {far}", f"ask eve@mail.example {far} now", None, "once twice"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    emails = F.size(F.filter("pii", lambda s: s["kind"] == "email")).alias("emails")
    assert sorted(r["emails"] for r in pii.scan_pii(docs).select(emails).collect()) == [0, 0, 1, 1, 1]
    words = kept["personal-data-words"].groupBy("texts_held").agg(F.collect_set("term").alias("terms"))
    assert {r["texts_held"]: set(r["terms"]) for r in words.collect()} == {
        1: {"four", "five"}, 2: {"see", "ask", "once", "twice", "thrice", "four", "five", "now"}}


def test_licences(spark):
    prepare_workers(spark)
    text, _ = licenses.TEMPLATES["isc"]
    changed = "intro words " + text.replace("for any purpose", "for any good purpose").upper()
    texts = [None, "", "Under the MIT\n-- License; under the mit license", "mit license", changed, "the software is free to use and copy", "CC-BY-NC"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", licenses.scan(F.col("t")).alias("f"))
    got = {r["i"]: r["f"] for r in rows.collect()}
    assert [len(got[i]["places"]) for i in range(7)] == [0, 0, 2, 0, 0, 0, 1]
    assert [p["word"] for p in got[2]["places"]] == [0, 4]
    assert [t["label"] for t in got[4]["templates"]] == ["isc"] and not got[5]["templates"] and got[0]["n_words"] == 0
