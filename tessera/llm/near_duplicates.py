"""Near duplicates by SetSketch.

A document is the set of its distinct five-word shingles.  A SetSketch keeps, for each of its
registers, the smallest of the set's exponentially distributed hash values, truncated to an
exponentially spaced scale.  Registers of a union are the larger ones of both sets, and two sets
agree in a register about as often as their Jaccard similarity.

Documents that agree in a band of registers become candidates.  The counts of larger, smaller
and equal registers and the set sizes give the likeliest similarity; pairs that may be near
enough are confirmed on their full sets.  Documents with equal sets are one candidate.

In a band shared by more than a few sets each one is first compared with the band's leader only.  Sets
that turn out not to belong to the leader's component are then compared with all others that
have this leader, block by block, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.storage import stored

SHINGLE = 5
#: Pairs at a similarity of 0.75 miss all bands about once in 80,000.
BANDS, ROWS = 42, 5
BASE, RATE = 1.001, 20.0
#: How far the estimate may fall below the threshold, over four standard deviations.
MARGIN = 0.14
#: Sets in a band that are compared pair by pair.  Pairs grow with the square of this number; results do not depend on it.
SMALL_BAND = 8
#: Documents on either side of a comparison in blocks.
BLOCK = 512

_random = np.random.default_rng(5)
_ODD = _random.integers(0, 2 ** 63, SHINGLE, dtype="u8") * np.uint64(2) + np.uint64(1)
_FLIP = _random.integers(0, 2 ** 63, BANDS * ROWS, dtype="u8") * np.uint64(2) + np.uint64(1)
_STRETCH = _random.integers(0, 2 ** 63, BANDS * ROWS, dtype="u8") * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; words are lower-cased (A-Z) and split at ASCII space."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.array([], "u8")
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    width = min(SHINGLE, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, "u8")
    for i in range(width):
        total += hashes[i:i + n] * _ODD[i]
    return np.unique(_mixed(total))


def sketch(found: np.ndarray) -> np.ndarray:
    """The registers of a set that is not empty."""
    least = np.full(len(_FLIP), 2 ** 64 - 1, "u8")
    for at in range(0, len(found), 1024):
        least = np.minimum(least, ((found[at:at + 1024, None] ^ _FLIP) * _STRETCH).min(0))
    value = -np.log1p(-(least.astype("f8") + 0.5) / 2.0 ** 64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, 65535).astype("u2")


def similarity_estimate(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> float:
    """The likeliest Jaccard similarity given two sketches and the sizes of their sets."""
    more, less = int((a > b).sum()), int((a < b).sum())
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    likeness = np.linspace(0, min(u / v, v / u), 101)
    chance = lambda x: np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)
    above, below = chance(u - v * likeness), chance(v - u * likeness)
    equal = np.maximum(1 - above - below, 1e-12)
    return float(likeness[(more * np.log(above) + less * np.log(below) + (len(a) - more - less) * np.log(equal)).argmax()])


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    number = np.arange(BANDS, dtype="u8")
    for batch in batches:
        rows = []
        for id_, text in zip(batch["id"], batch["body"], strict=True):
            found = shingles(text)
            if not len(found):
                rows.append((id_, 0, None, None, None))
                continue
            registers = sketch(found)
            bands = registers.reshape(BANDS, ROWS).astype("u8") @ _ODD[:ROWS] + number
            key = (int(found.sum(dtype="u8")) << 64 | int(_mixed(found).sum(dtype="u8"))).to_bytes(16, "little")
            rows.append((id_, len(found), key, registers.tobytes(), _mixed(bands).view("i8")))
        yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_key", "sketch", "bands"])


def _near_enough(threshold: float) -> Column:
    @F.arrow_udf("boolean")
    def check(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        read = lambda column: [np.frombuffer(x, "u2") for x in column.to_pylist()]
        return pa.array([similarity_estimate(*x) >= threshold - MARGIN for x in zip(
            read(a), read(b), size_a.to_pylist(), size_b.to_pylist(), strict=True)], pa.bool_())
    return check("sketch_a", "sketch_b", "size_a", "size_b")


def _are_linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _linked(percent: int) -> Column:
    @F.arrow_udf("boolean")
    def check(a: pa.Array, b: pa.Array) -> pa.Array:
        result, last, known = [], None, None
        for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
            if last is None or y != last:
                last, known = y, shingles(y)
            result.append(_are_linked(shingles(x), known, percent))
        return pa.array(result, pa.bool_())
    return check("text_a", "text_b")


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``a, b``, those that are linked."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("n_shingles").alias(f"size_{x}"))
    likely = stored(pairs.distinct().join(side("a"), "a").join(side("b"), "b").where(_near_enough(percent / 100))
                    .select("a", "b"), "near-duplicate-pairs")
    body = lambda x: texts.select(F.col("id").alias(x), F.col("body").alias(f"text_{x}"))
    return stored(likely.join(body("a"), "a").join(body("b"), "b").where(_linked(percent)).select("a", "b"),
                  "near-duplicate-links")


def _with_leaders(members: DataFrame) -> DataFrame:
    """``leader, leader_size, id, n_shingles`` for the members of large bands.

    A band is led by the member found in the most large bands: it is the most typical one and
    has the most links.  Bands of one group mostly share their leader and become one.
    """
    found_in = members.groupBy("id").agg(F.count("*").alias("bands"))
    order = F.struct("bands", (-F.col("id")).alias("back"), F.col("n_shingles").alias("size"))
    leaders = members.join(found_in, "id").groupBy("band").agg(F.max(order).alias("top"))
    return members.join(leaders, "band").select(
        (-F.col("top.back")).alias("leader"), F.col("top.size").alias("leader_size"), "id", "n_shingles").distinct()


def _links_of_the_rest(led: DataFrame, found: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between members outside their leader's component and all other members.

    Both sides are cut into blocks and every pair of blocks meets in a task of its own, which
    returns one link for each document and component at most.
    """
    component = lambda c: found.select(F.col("id").alias(c), F.col("component").alias(f"{c}_component"))
    placed = (led.select("leader", "id").join(component("id"), "id", "left").join(component("leader"), "leader", "left")
              .select("leader", "id", F.coalesce("id_component", "id").alias("component"),
                      F.coalesce("leader_component", "leader").alias("main")))
    apart = F.col("component") != F.col("main")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = (placed.groupBy("leader").agg(blocks(F.count_if(apart)).alias("rows"), blocks(F.count("*")).alias("columns"))
             .where("rows > 0"))
    placed = placed.join(sizes, "leader").join(texts, "id")
    mine = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = placed.where(apart).select("leader", "id", "component", "body", mine("rows").alias("row"), every("columns").alias("column"))
    others = placed.select("leader", "id", "component", "body", mine("columns").alias("column"), every("rows").alias("row"))
    others = others.toDF(*others.columns)  # new names for the planner, which would confuse both sides

    def compare(x: pd.DataFrame, y: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(x) and len(y):
            sets = [shingles(t) for t in y["body"]]
            sketches, ids, components = np.array([sketch(s) for s in sets]), y["id"].to_numpy(), y["component"].to_numpy()
            for id_, own, text in zip(x["id"], x["component"], x["body"], strict=True):
                found, linked = shingles(text), {own}
                agree = (sketches == sketch(found)).mean(1)
                for j in np.flatnonzero(agree >= percent / 100 - MARGIN):
                    if components[j] not in linked and _are_linked(found, sets[j], percent):
                        linked.add(components[j])
                        out.append((min(id_, ids[j]), max(id_, ids[j])))
        return pd.DataFrame(out, columns=["a", "b"], dtype="i8")

    keys = ["leader", "row", "column"]
    return asking.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """``key, n_shingles, component_id, kept`` of every row.

    Documents are linked if their sets share ``percent`` percent of their union; a component is
    named by its smallest key, and that document is kept.  A text that is NULL or has no word is
    linked with nothing.  A text of fewer than five words is one shingle.  Rows without key are
    kept and linked with nothing; rows that repeat a key should repeat its text.
    """
    source = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    rows = stored(source.mapInPandas(_sketched, "id long, n_shingles long, set_key binary, sketch binary, bands array<long>"),
                  "near-duplicate-sketches")
    filled = rows.where(F.col("set_key").isNotNull() & F.col("id").isNotNull())
    sets = stored(filled.groupBy("set_key").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                                                F.first("sketch").alias("sketch"), F.first("bands").alias("bands")),
                  "near-duplicate-sets")
    in_band = sets.select(F.explode("bands").alias("band"), "id", "n_shingles")
    shared = in_band.groupBy("band").agg(F.count("*").alias("sets")).where("sets > 1")
    members = stored(in_band.join(shared, "band"), "near-duplicate-bands")
    alike = lambda x, y: 100 * F.least(x, y) >= percent * F.greatest(x, y)  # sizes that allow a link
    listed = (members.where(F.col("sets") <= SMALL_BAND).groupBy("band")
              .agg(F.sort_array(F.collect_list(F.struct("id", "n_shingles"))).alias("all")))
    of_small = listed.select(F.explode("all").alias("x"), "all").select("x", F.explode(F.filter(
        "all", lambda y: (y["id"] > F.col("x.id")) & alike(y["n_shingles"], F.col("x.n_shingles")))).alias("y"))
    led = stored(_with_leaders(members.where(F.col("sets") > SMALL_BAND)), "near-duplicate-leaders")
    of_large = led.where((F.col("id") != F.col("leader")) & alike(F.col("n_shingles"), F.col("leader_size")))
    texts = source.where(F.col("id").isNotNull()).join(sets.select("id"), "id", "left_semi")
    links = _confirmed(of_small.select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
                       .union(of_large.select(F.least("leader", "id"), F.greatest("leader", "id"))), sets, texts, percent)
    found = connected_components(links)
    more = stored(_links_of_the_rest(led, found, texts, percent), "near-duplicate-links")
    if more.limit(1).count():
        found = connected_components(links.union(more))

    groups = (sets.select("set_key", F.col("id").alias("first")).join(found.withColumnRenamed("id", "first"), "first", "left")
              .select("set_key", F.coalesce("component", "first").alias("component")))
    result = rows.select("id", "n_shingles", "set_key").join(groups, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return result.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
