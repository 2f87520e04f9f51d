"""Web archives and nearest neighbours."""

import base64
import hashlib
import os
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.llm import neighbours, warc
from tessera.llm.storage import prepare_workers


@pytest.fixture(autouse=True)
def workers(spark):
    prepare_workers(spark)


def test_archives_with_records_inside_payloads(spark, scratch):
    # a made-up page that quotes a whole record, and one that only quotes its start
    fake = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = {5: "<p>é😀</p>", 3: "<p>é😀</p>", 9: "<p>é😀</p>", 1: None, 2: "", 4: f"a{fake}b{fake}", 6: "x WARC/1.0\r\n", 7: "\r\n\r\nWARC/1.0\r\nContent-Length: 99999\r\n\r\n", 8: "\r\n\r\n"}
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nWARC-Type: y", h, "z") for i, h in html.items()], "page_id long, url string, html string, digest string")
    warc.write_archives(pages.coalesce(1), f"{scratch}/a")
    got = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    first = {5: 3, 9: 3, 2: 1}
    assert got.keys() == html.keys()
    for i, text in html.items():
        data = (text or "").encode()
        assert got[i]["payload_bytes"] == len(data), i
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", first[i]) if i in first else ("response", None))
    warc.write_archives(pages.limit(0), f"{scratch}/b")
    assert warc.read_archives(spark, f"{scratch}/b").count() == 0


def test_archives_of_any_encoding(spark, scratch):
    # made-up payloads: Latin-1 text, all byte values, and invalid bytes around a version line
    payloads = [b"caf\xe9", bytes(range(256)), b"\xff\xfe" + b"WARC/1.0\r\nContent-Length: 3\r\n\r\n\xe9\r\n\r\n" * 2 + b"\x80", b""]
    data = b""
    for i, payload in enumerate(payloads):
        block = b"HTTP/1.1 200 OK\r\nX: \xe9\r\n\r\n" + payload
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {len(block)}\r\n\r\n"
        data += head.encode() + block + b"\r\n\r\n"
    os.makedirs(f"{scratch}/a")
    with open(f"{scratch}/a/1.warc", "wb") as f:
        f.write(data)
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"]) for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert got == {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode()) for i, p in enumerate(payloads)}


def test_nearest_neighbours_find_most_of_the_true_ones(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 12))
    vectors[700:760] = vectors[50]  # copies tie; the smaller ids come first
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(2000, None, "x"), (2050, [0.0] * 12, "x"), (2001, [float("nan")] * 12, "x"), (2002, [None] * 12, "x"), (2003, [1.0], "x"), (None, [1.0] * 12, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id string")
    found = neighbours.nearest(table, F.col("vec_id") % 50 == 0, block=40).collect()
    unit, hits = vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0
    assert {r["query_id"] for r in found} == set(range(0, 1500, 50))
    for q in range(0, 1500, 50):
        scores = (unit @ unit[q]).round(12)
        scores[q] = -9
        got = [r["vec_id"] for r in sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])]
        hits += len(set(got) & set(np.lexsort((np.arange(1500), -scores))[:5].tolist()))
        assert len(got) == 5 and q not in got
    assert hits >= 0.9 * 150
    assert [r["vec_id"] for r in found if r["query_id"] == 50] == [700, 701, 702, 703, 704]
    few = neighbours.nearest(table.where("vec_id < 3"), F.col("vec_id") == 0)
    assert few.count() == 2 and neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_small_tables_give_all_neighbours_asked_for(spark):
    rng = np.random.default_rng(5)
    for n in (5, 7, 12, 30):
        table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(n, 3)))], "vec_id long, embedding array<double>")
        found = neighbours.nearest(table, F.lit(True), trees=1, recall=0.1)
        assert found.count() == n * min(5, n - 1)


def test_many_queries_are_compared_in_blocks(spark, monkeypatch):
    whole, rng = neighbours.best_of, np.random.default_rng(2)

    def small(queries, found, k):
        assert len(queries) <= 150 and len(found) <= 150
        return whole(queries, found, k, at_once=7)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 6)))], "vec_id long, embedding array<double>")
    ask = lambda **sizes: {tuple(r) for r in neighbours.nearest(table, F.lit(True), leaves=4, **sizes).collect()}
    expected = ask()
    monkeypatch.setattr(neighbours, "best_of", small)
    assert ask(block=100, query_block=100) == expected and len(expected) == 3000


def test_multiplying_takes_bounded_memory():
    rng = np.random.default_rng(3)
    frame = lambda n: pd.DataFrame({"id": range(n), "v": list(rng.normal(size=(n, 4)))})
    tracemalloc.start()
    found = neighbours.best_of(frame(5000), frame(4000), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 25_000 and peak < 60e6
