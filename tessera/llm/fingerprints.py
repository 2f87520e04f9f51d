"""Document fingerprints from the words that follow common words.

Common words ("the", "und", "les" ...) are spread evenly over running text and rare in menus,
headers and advertisements.  Each of them anchors a signature: the chain of content words that
follow it.  Where common words are missing (other languages, code, lists), every word is an
anchor, so that each part of a text counts.  The set of a document's signatures is its fingerprint.  Sets are partitioned by
length so that only sets of similar length are compared, and a comparison stops as soon as the
Jaccard similarity cannot reach the least value of interest.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

WORD = re.compile(r"[^\W_]+")
#: Common words of English, German, French and Spanish.
ANCHORS = frozenset("""
a an and are as at be by for from has he in is it its of on or that the this to was were which will with
als auf aus bei das dem den der des die ein eine einer es für im in ist mit nicht sich sie und von war zu zum zur
au aux avec ce cette dans de des du elle en est et il la le les mais ne ou par pas plus pour que qui se sur un une
al como con del el ella en es esta este la las lo los más no o para pero por que se sin su sus un una y
""".split())
CHAIN = 2
#: Content words in a row beyond which each of them is an anchor.
LONGEST_RUN = 6
LEAST_BLOCK = 4096
MOST_BLOCKS = 10_000
LOWEST = -(2 ** 63)


def signatures(text: str) -> frozenset[str]:
    """Chains of ``CHAIN`` content words after each common word and after the start of the text.

    In runs of more than ``LONGEST_RUN`` content words, and in texts without common words, a chain
    starts at every word.  A text without any content word has itself as its only signature, an
    empty text has none.
    """
    content, anchors = [], [0]
    for word in WORD.findall(text.lower()):
        if word in ANCHORS:
            anchors.append(len(content))
        else:
            content.append(word)
    if not content:
        return frozenset([text.lower()] if text else [])
    longest = LONGEST_RUN if len(anchors) > 1 else 0
    starts = dict.fromkeys(anchors)
    for start, end in pairwise([*anchors, len(content)]):
        if end - start > longest:
            starts.update(dict.fromkeys(range(start, end)))
    return frozenset([" ".join(content[i:i + CHAIN]) for i in starts if i < len(content)])


def fingerprint(found: frozenset[str]) -> str:
    """The number of signatures and a digest of them: equal for equal sets."""
    return f"{len(found)}-{blake2b('\n'.join(sorted(found)).encode(), digest_size=16).hexdigest()}"


def partition(size: int, least: float) -> int:
    """Sets whose partitions are not the same or neighbours cannot reach a similarity of ``least``."""
    return int(math.log(size) / -math.log(least) + 1e-9) if size else -2


def similarity(a: frozenset[str], b: frozenset[str], least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints, or 0 where it is below ``least``; 1 for two empty ones."""
    if not a and not b:
        return 1.0
    if least and abs(partition(len(a), least) - partition(len(b), least)) > 1:
        return 0.0
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if least:
        # so many signatures of the smaller set may be missing from the larger one
        spare = len(small) - least / (1 + least) * (len(a) + len(b))
        for signature in small:
            spare -= signature not in large
            if spare < -1e-9:
                return 0.0
    common = len(small & large)
    return common / (len(a) + len(b) - common)


def similar_fingerprints(docs: DataFrame, least: float, text: str = "text") -> DataFrame:
    """All pairs of different fingerprints with a similarity of ``least`` (between 0 and 1) or more.

    Returns ``fingerprint, other, similarity``, each pair once.  Texts with equal fingerprints count
    as one.  Sets meet only those of their own partition and the next, and only if they share one of their
    rarest signatures: two similar sets cannot differ in all of those.
    """
    @F.arrow_udf("struct<fingerprint:string,part:int,signatures:array<string>>")
    def signed(texts: pa.Array) -> pa.Array:
        found = [signatures(t or "") for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([fingerprint(s) for s in found], pa.string()), pa.array([partition(len(s), least) for s in found], pa.int32()),
             pa.array([sorted(s) for s in found], pa.list_(pa.string()))], ["fingerprint", "part", "signatures"])

    @F.arrow_udf("double")
    def alike(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([similarity(frozenset(x), frozenset(y), least) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)],
                        pa.float64())

    sets = stored(docs.select(signed(F.col(text)).alias("s")).select("s.*").dropDuplicates(["fingerprint"]), "fingerprints")
    each = sets.select("fingerprint", "part", F.explode("signatures").alias("signature"))
    ranked = (each.join(each.groupBy("signature").count(), "signature").groupBy("fingerprint", "part")
              .agg(F.array_sort(F.collect_list(F.struct("count", "signature"))).alias("rarest")))
    n = F.size("rarest")
    marks = ranked.select("fingerprint", "part", F.explode(
        F.slice("rarest", F.lit(1), n - F.ceil(n * least - 1e-9).cast("int") + 1)).alias("r")).select("fingerprint", "part", "r.signature")
    others = marks.select(F.col("fingerprint").alias("other"), F.col("part").alias("other_part"), "signature")
    met = (marks.select("fingerprint", "part", "signature", F.explode(F.array("part", F.col("part") + 1)).alias("other_part"))
           .join(others, ["other_part", "signature"])
           .where((F.col("part") < F.col("other_part")) | (F.col("fingerprint") < F.col("other")))
           .select("fingerprint", "other").distinct())
    full = (met.join(sets.select("fingerprint", F.col("signatures").alias("a")), "fingerprint")
            .join(sets.select(F.col("fingerprint").alias("other"), F.col("signatures").alias("b")), "other"))
    return (full.select("fingerprint", "other", alike("a", "b").alias("similarity"))
            .where(F.col("similarity") >= least - 1e-9))


def _blocks(docs: DataFrame) -> tuple[np.ndarray, dict[int, int]]:
    """Upper ends of ranges of ``key`` with about equal numbers of rows, and the blocks that need a row besides their own.

    Both have at most ``MOST_BLOCKS`` entries.  The second maps the largest key of a block to the
    block of the next larger keys, whose last row it follows; the largest of all goes to the last block.
    """
    n = docs.count()
    blocks = min(MOST_BLOCKS, max(1, n // LEAST_BLOCK))
    ends = np.array([], "i8")
    if blocks > 1:
        steps = F.array(*[F.lit(i / blocks) for i in range(1, blocks)])
        ends = np.unique(np.array(docs.agg(F.percentile_approx("key", steps, 10 * blocks)).first()[0], "i8"))
    number = _block_of(ends)
    tops = dict(docs.groupBy(number(F.col("key")).alias("block")).agg(F.max("key")).collect())
    order = sorted(tops)
    return ends, {tops[b]: order[(i + 1) % len(order)] for i, b in enumerate(order)}


def _block_of(ends: np.ndarray):
    @F.arrow_udf("int")
    def number(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(ends, keys.to_numpy(zero_copy_only=False)).astype("i4"))
    return number


def compare_edited(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, whose second half comes from the next document.

    The next document is the one with the next smaller key (after the smallest: the largest);
    equal keys follow each other by text.  A NULL text counts as empty, a NULL key as the smallest.
    Documents travel to blocks of neighbouring keys once; each task reads its block in order and
    holds two texts at a time.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(key).cast("long"), F.lit(LOWEST)).alias("key"),
                       F.coalesce(F.col(text), F.lit("")).alias("body"))
    ends, extra = _blocks(rows.select("key"))

    @F.arrow_udf("array<struct<block:int,guest:boolean>>")
    def places(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False)
        kind = pa.list_(pa.struct([("block", pa.int32()), ("guest", pa.bool_())]))
        guests = {k: [{"block": b, "guest": True}] for k, b in extra.items()}
        blocks = np.searchsorted(ends, keys)
        return pa.array([[{"block": b, "guest": False}, *guests.get(k, [])]
                         for k, b in zip(keys.tolist(), blocks.tolist(), strict=True)], kind)

    placed = rows.select("id", "key", "body", F.explode(places("key")).alias("at")).select("id", "key", "body", "at.*")
    ordered = (placed.repartitionById(len(ends) + 1, "block")
               .sortWithinPartitions("block", "guest", F.desc("key"), "body"))
    kind = docs.schema[key].dataType.simpleString()
    return ordered.mapInPandas(_compared, f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
                                          "edited_fingerprint string, near_edited double, near_next double"
                               ).withColumnRenamed("id", key)


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    before = None  # (id, text, signatures) of the row that waits for its next one
    for batch in batches:
        done = []
        for id_, body, guest in zip(batch["id"], batch["body"], batch["guest"], strict=True):
            found = signatures(body)
            if before is not None:
                own, old, signed = before
                half = len(old) // 2
                edited = old[:len(old) - half] + body[:half]
                changed = signatures(edited)
                done.append((own, len(old), sha256(edited.encode()).hexdigest(), fingerprint(signed),
                             fingerprint(changed), similarity(signed, changed), similarity(signed, found)))
            before = None if guest else (id_, body, found)
        yield pd.DataFrame(done, columns=columns)
