"""Importance draws against plain Python over all features."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm.importance import checksums, draw_like, features
from tessera.llm.storage import prepare_workers


@pytest.fixture(autouse=True)
def workers(spark):
    prepare_workers(spark)


def _runs(text):
    small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _expected(docs, target):
    found = {i: _runs(t) for i, t in docs}
    corpus, aimed = (Counter(b for _, buckets in of for b in buckets) for of in (found.values(), map(_runs, target)))
    s, t = corpus.total() + 10_000, aimed.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((aimed[b] + 1) * s / ((corpus[b] + 1) * t)))
    rows = {}
    for i, (words, buckets) in found.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((i for i in rows if found[i][0] >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(fit[:5 * len(fit) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


def test_checksums_equal_the_standard_ones():
    data, rng = np.frombuffer(random.Random(1).randbytes(9000), "u1"), random.Random(2)
    slices = [sorted(rng.choices(range(9000), k=2)) for _ in range(300)] + [[i, i + 7] for i in range(300)] + [[5, 5]]
    starts, ends = np.array(slices).T
    assert checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in slices]


def test_features_of_odd_texts():
    texts = ["", "a", " a", "A-b", "..", "é漢 字\x7fZ{z", "one two three four", "x" * 5000 + " y " + "z" * 3000 + " x", "a a a a a a", "\0a\0\0b\0", ""]
    for some in (texts, texts[::-1], [""], ["a b"], ["..", ""]):
        buckets, owner, words = features([t.encode() for t in some], 10_000)
        assert [(words[i], sorted(buckets[owner == i])) for i in range(len(some))] == [(n, sorted(b)) for n, b in map(_runs, some)]


def test_draw_matches_plain_python(spark):
    rng = random.Random(4)
    text = lambda: " ".join(rng.choice("oak Elm fir ash yew été larch".split()) for _ in range(rng.randint(0, 60)))
    docs = [(i * 11 % 1009, text()) for i in range(400)] + [(2000, None), (2001, ""), (2002, "word " * 40_000)]
    target = ["elm fir ash", None, "", "yew yew yew yew"]
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, rank int, id int").repartition(6)
    aimed = spark.createDataFrame([(t,) for t in target], "text string")
    read = lambda found: {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    expected = _expected(docs, target)
    assert read(draw_like(table, aimed)) == expected and sum(e[3] is not None for e in expected.values()) > 10
    assert read(draw_like(table, aimed.limit(0))) == _expected(docs, [])
    assert draw_like(table.limit(0), aimed).count() == 0
    twice = draw_like(spark.createDataFrame([(None, "a " * 30), (1, "a"), (1, "a")], "doc_id long, text string"), aimed, percent=100, least_words=1).collect()
    assert sorted((r["rank"] or 0, r["doc_id"] or 0) for r in twice) == [(0, 0), (1, 1), (2, 1)]


def test_registered_query(spark, data_root):
    from tessera.llm.queries import benchmark_like_documents
    folder = f"{data_root}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert {r["doc_id"]: tuple(r)[1:] for r in benchmark_like_documents(spark, folder).collect()} == _expected(docs, target)
