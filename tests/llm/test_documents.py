"""Fingerprints, near duplicates, mixing, language identification and byte-pair coding."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import bpe, fingerprints, language, mixing, near_duplicates
from tessera.llm.storage import prepare_workers

SCHEMA = "doc_id long, text string, size string"


@pytest.fixture(autouse=True)
def workers(spark):
    prepare_workers(spark)


def _words(n, seed):
    rng = random.Random(seed)
    return [rng.choice("ash birch cedar elm fir hazel larch maple oak pine rowan yew".split()) + str(rng.randint(0, 99)) for _ in range(n)]


def test_near_duplicates_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL_BAND", 5)
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    texts, rng = [None, "", " \t ", "one two", "ONE  two", "one two three"], random.Random(1)
    for group in range(6):
        base = _words(80, group)
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(80)] = "changed" + str(rng.random())
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)] + [(None, "one two", "x")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    sets = [frozenset(near_duplicates.shingles(t).tolist()) for t in texts]
    parent = list(range(len(texts)))
    root = lambda i: i if parent[i] == i else root(parent[i])
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found}
    assert got.pop(None) == (1, None, True)
    assert got == {i * 3: (len(sets[i]), root(i) * 3, root(i) == i) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similarity_estimate_is_close():
    rng = np.random.default_rng(0)
    for shared in (0, 300, 600):
        both, a, b = (rng.integers(0, 2 ** 63, n, dtype="u8") for n in (shared, 700 - shared, 700 - shared))
        estimate = near_duplicates.similarity_estimate(
            *(near_duplicates.sketch(np.union1d(both, x)) for x in (a, b)), 700, 700)
        assert abs(estimate - shared / (1400 - shared)) < 0.12


def test_fingerprints(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "LEAST_BLOCK", 3)
    texts = [None, "", "???", "the oak and the elm", *(" the ".join(_words(9, i)) for i in range(9)), "the oak and the elm"]
    rows = {r["doc_id"]: r for r in fingerprints.compare_edited(
        spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()}
    assert len(rows) == len(texts) and rows[3]["fingerprint"] == rows[13]["fingerprint"] != rows[4]["fingerprint"]
    for i, text in enumerate(texts):
        own, following = text or "", texts[i - 1] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        signed = fingerprints.signatures(own)
        assert rows[i]["edited_fingerprint"] == fingerprints.fingerprint(fingerprints.signatures(edited))
        assert rows[i]["near_next"] == fingerprints.similarity(signed, fingerprints.signatures(following))
    a, b = frozenset("abcdefgh"), frozenset("abcdefxy")
    assert fingerprints.similarity(a, b) == fingerprints.similarity(a, b, 0.6) == 0.6 and fingerprints.similarity(a, b, 0.61) == 0.0
    assert fingerprints.compare_edited(spark.createDataFrame([], SCHEMA)).count() == 0


def test_similar_fingerprints_match_brute_force(spark):
    rng, texts = random.Random(6), [None, "", "???", "the oak", "the oak"]
    for group in range(5):
        base = _words(60, group)
        for _ in range(12):
            copy = base[:rng.randint(30, 60)]
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "changed" + str(rng.randint(0, 99))
            texts.append(" the ".join(copy))
    sets = {fingerprints.fingerprint(s): s for s in (fingerprints.signatures(t or "") for t in texts)}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for least in (0.5, 0.8):
        found = fingerprints.similar_fingerprints(docs, least).collect()
        got = {frozenset([r["fingerprint"], r["other"]]): r["similarity"] for r in found}
        assert len(got) == len(found) > 0
        assert got == {frozenset([a, b]): s for a in sets for b in sets if a < b and (s := fingerprints.similarity(sets[a], sets[b])) >= least}


def test_fingerprints_cover_texts_without_common_words():
    words = [f"sana{i}" for i in range(40)]
    near = lambda a, b: fingerprints.similarity(*(fingerprints.signatures(" ".join(t)) for t in (a, b)))
    for text in (words, [*words[:20], "the", *words[20:]]):
        assert near(text, [*text[:2], *(f"muu{i}" for i in range(40))]) < 0.1
        assert all(0.8 < near(text, [*text[:i], "muu", *text[i + 1:]]) < 1 for i in range(40) if text[i] != "the")


def test_mixing_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 4)
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 40)), None if i % 5 == 0 else f"s{i % 5}") for i in range(200)] + [(900, None, "s1"), (901, "", "s9")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for cut in (True, False):
        mixed = mixing.mix(docs, cut_last=cut).collect()
        assert len(mixed) == len(rows) and all(r["taken"] <= 2 * r["size"] for r in mixed)
        taken, target = Counter(), {}
        for r in mixed:
            taken[r["source"]] += r["taken"]
            target[r["source"]] = r["target"]
            assert cut or r["taken"] == r["copies"] * r["size"]
        assert all(abs(taken[s] - t) <= (1 if cut else 40) for s, t in target.items())
        assert {(r["doc_id"], r["taken"]) for r in mixing.mix(docs.repartition(7), cut_last=cut).collect()} == {(r["doc_id"], r["taken"]) for r in mixed}
    assert mixing.share_out({"a": 10, "b": 100, None: 100}, share=1.0) == {"a": 20.0, "b": 190 * 2 / 3, None: 190 / 3}
    assert mixing.mix(docs.limit(0)).count() == 0
    other = mixing.mix(docs.withColumn("draw", F.lit("kept")).withColumn("size", F.lit("replaced")))
    assert {r["draw"] for r in other.collect()} == {"kept"} and {(r["doc_id"], r["taken"]) for r in other.collect()} == {
        (r["doc_id"], r["taken"]) for r in mixing.mix(docs, keep=["doc_id"]).collect()}


def test_language(spark):
    samples = {"xx": "ka lo mi ka ru", "yy": "the of and to the"}
    docs = spark.createDataFrame([(i, samples[k], k) for i in range(20) for k in samples] + [(99, None, "xx"), (98, "ka", None)], "doc_id long, text string, lang string")
    model = language.fit(docs)
    texts = {"ka mi": "xx", "THE of": "yy", "kalomi": "xx", "thend": "yy", "": "und", "12 ²!": "und", None: "und"}
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", language.identify(F.col("t"), model).alias("f")).collect()
    assert {r["t"]: r["f"]["language"] for r in got} == texts and all(0 <= r["f"]["score"] <= 1 for r in got)
    nothing = language.fit(docs.limit(0))
    assert docs.select(language.identify(F.col("text"), nothing)["language"].alias("l")).distinct().collect()[0]["l"] == "und"


def test_documents_without_labels_keep_their_texts(spark):
    from corpus_pipeline import keep_known_languages
    docs = spark.createDataFrame(list(enumerate(["ka lo", "été", None, "", "12 ²!", "漢字"])), "doc_id long, text string")
    kept = keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r["doc_id"] for r in kept.collect()} == {0, 1, 5}


def test_held_out_languages(spark, data_root):
    from tessera.llm.queries import language_id
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    held = language_id(spark, f"{data_root}/sf0.01").where("held_out").join(docs, "doc_id").where("lang is not null")
    assert held.where("lang = lang_pred").count() >= 0.97 * held.count() > 0


def test_byte_pair_coding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, vocabulary, rng = Tokenizer.from_file(path), bpe.read_vocabulary(path), random.Random(5)
    pool = "abc the ing's 12³½ \n\t\r\x1c\x85\xa0  éß漢字かな한글😀👩‍👧_-!?<|endoftext|>"
    texts = ["", "a" * 3000, " " * 500, "<|endoftext|>x", *("".join(rng.choice(pool) for _ in range(rng.randint(1, 80))) for _ in range(400))]
    coded = spark.createDataFrame(list(enumerate([*texts, None])), "i int, t string").select("i", "t", bpe.encode(F.col("t"), vocabulary).alias("ids"))
    rows = {r["i"]: r for r in coded.select("*", bpe.decode(F.col("ids"), vocabulary).alias("back"), bpe.round_trip(F.col("t"), vocabulary).alias("both")).collect()}
    for i, text in enumerate(texts):
        assert rows[i]["ids"] == known.encode(text, add_special_tokens=False).ids == rows[i]["both"]["ids"]
        assert rows[i]["back"] == text == rows[i]["both"]["decoded"]
    assert rows[len(texts)]["ids"] is None and rows[len(texts)]["back"] is None
