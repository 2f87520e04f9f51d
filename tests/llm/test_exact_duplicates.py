"""Exact duplicates in a folder that grows, against groups formed by brute force."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm.exact_duplicates import exact_duplicates, follow_digests

SCHEMA = "doc_id long, text string, digest string, file string"


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    return {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}


def _write(spark, rows, path):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.mode("append").parquet(path)


@pytest.mark.parametrize("digest", [None, lambda text: F.length(text) % 5])  # the second gives unequal texts one digest
def test_groups_of_equal_texts(spark, scratch, digest):
    texts = [None, "", " ", "a", "A", "a ", "é", "é", "x" * 300_000, "x" * 299_999 + "y", *"abcab" * 9]
    rows = [(i * 7 % 1000, t, "x", "y") for i, t in enumerate(texts)]
    options = {"digest": digest} if digest else {}
    first, later = rows[:30], rows[30:]
    _write(spark, first, f"{scratch}/docs")
    read = lambda: {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"])
                    for r in exact_duplicates(spark, f"{scratch}/docs", f"{scratch}/store", **options).collect()}
    assert read() == _expected(first)
    _write(spark, later, f"{scratch}/docs")
    assert read() == _expected(rows) == read()  # a run without new files changes nothing
    assert sum(r["texts"] for r in follow_digests(spark, f"{scratch}/docs", f"{scratch}/store", **options).collect()) == len(rows)


def test_repeated_rows_missing_keys_and_empty_tables(spark, scratch):
    rows = [(4, "a", None, None), (4, "a", None, None), (None, "a", None, None), (None, "b", None, None), (1, "b", None, None), (None, "c", None, None)]
    _write(spark, rows, f"{scratch}/docs")
    found = exact_duplicates(spark, f"{scratch}/docs").collect()
    assert len(found) == 6 and sum(r["kept"] for r in found) == 3
    assert sorted((r["keep_id"] or 0, r["group_size"]) for r in found if r["kept"]) == [(0, 1), (1, 2), (4, 3)]
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none")
    assert exact_duplicates(spark, f"{scratch}/none").count() == 0


def test_registered_query(spark, data_root):
    from tessera.llm.queries import exact_duplicate_groups
    rows = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()
    found = {r["doc_id"]: tuple(r)[1:] for r in exact_duplicate_groups(spark, f"{data_root}/sf0.001").collect()}
    expected = _expected(rows)
    assert found == {i: (*expected[i], hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}
