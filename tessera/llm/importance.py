"""Draw documents that resemble a target collection, by importance weights over hashed word runs.

Features are runs of one to three words, hashed into buckets by CRC-32.  The share of a bucket in the
target against its share in the corpus is its gain; the gains of a document's features add up to its
weight.  Documents are drawn without replacement by weight plus random noise (the Gumbel top-k trick).

Checksums are computed for many features at once: those of equal length form a matrix of bytes, and
one step over a column moves the checksums of all its rows on by a byte.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

#: What a byte becomes in a word: capital ASCII letters turn small; 0 parts words.
_IN_WORD = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], "u1")
#: CRC-32 of each single byte, for the step from one column to the next.
_CRC = reduce(lambda crc, _: np.where(crc & 1, (crc >> 1) ^ 0xEDB88320, crc >> 1).astype("u4"), range(8), np.arange(256, dtype="u4"))
#: Longer features are rare; their matrices would have a row or two, where a column costs as much as the whole row.
LONG = 1024
#: Most bytes of one matrix, and of the texts whose features are held at once (one text may be longer).
MATRIX, TEXTS = 1 << 24, 1 << 22


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each slice of ``data``."""
    # all that are too long for a matrix count as equally long; short integers sort fastest
    found, lengths = np.empty(len(starts), "u4"), np.minimum(ends - starts, LONG + 1).astype("u2")
    order = np.argsort(lengths, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        length = int(lengths[rows[0]]) if len(rows) else 0
        if length > LONG:
            found[rows] = [zlib.crc32(data[a:b]) for a, b in zip(starts[rows], ends[rows])]
            continue
        at_once = MATRIX // max(1, length)
        for part in (rows[i:i + at_once] for i in range(0, len(rows), at_once)):
            columns = np.lib.stride_tricks.sliding_window_view(data, length)[starts[part]].T.copy()
            crc = np.full(len(part), 0xFFFFFFFF, "u4")
            for column in columns:
                crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
            found[part] = ~crc
    return found


def features(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the number of its text, and how many words each text has."""
    raw = _IN_WORD[np.frombuffer(b"\0".join(texts) + b"\0", "u1")]
    inside = raw != 0
    after_word = np.append(False, inside[:-1])
    begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    words = np.add.reduceat((inside & ~after_word).astype("i8"), begins)
    text = np.repeat(np.arange(len(texts), dtype="i4"), words)
    if not len(text):
        return text, text, words
    # every word with one byte behind it, which becomes the space of the longer features
    data = raw[inside | after_word]
    ends = np.flatnonzero(data == 0)
    starts = np.append(0, ends[:-1] + 1)
    data[ends] = 32
    spelled = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)])
    word = spelled.dictionary_encode().indices.to_numpy().astype("i8")

    found, owners, run = [], [], word
    for n in (1, 2, 3):
        if n > 1:
            # equal runs get equal numbers, in the order in which they come first
            run = pd.factorize(run[:-1] * len(word) + word[n - 1:])[0]
        first = np.flatnonzero(np.diff(np.maximum.accumulate(run), prepend=-1))
        bucket = (checksums(data, starts[first], ends[first + n - 1]) % np.uint32(buckets)).astype("i4")
        whole = text[:len(run)] == text[n - 1:]
        found.append(bucket[run][whole])
        owners.append(text[:len(run)][whole])
        if len(run) == 1:
            break
    return np.concatenate(found), np.concatenate(owners), words


def _parts(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a batch as UTF-8, in parts of bounded size."""
    part, size = [], 0
    for text in column.cast(pa.large_binary()):
        data = text.as_py() or b""
        if part and size + len(data) > TEXTS:
            yield part
            part, size = [], 0
        part.append(data)
        size += len(data)
    if part:
        yield part


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = 10_000) -> np.ndarray:
    """How many features of all texts fall into each bucket.  Tasks add up their own before they send anything."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, "i8")
        for batch in batches:
            for part in _parts(batch.column(0)):
                counts += np.bincount(features(part, buckets)[0], minlength=buckets)
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(counts[met])], ["bucket", "n"])

    counts = np.zeros(buckets, "i8")
    # one row for each bucket
    for row in texts.select(text).mapInArrow(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of each bucket's share in the target over that in the corpus, rounded down."""
    of_corpus, of_target = (float(counts.sum() + len(counts)) for counts in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], "i8")


def weigh(text: Column, gains: np.ndarray) -> Column:
    """``n_features``, ``n_words`` and ``weight`` (the sum of the gains) of a text; all 0 if it is NULL or has no words."""
    kind = pa.struct([("n_features", pa.int64()), ("n_words", pa.int64()), ("weight", pa.int64())])

    @F.arrow_udf("struct<n_features: long, n_words: long, weight: long>")
    def weighed(column: pa.Array) -> pa.Array:
        parts = []
        for part in _parts(column):
            bucket, owner, words = features(part, len(gains))
            weight = np.bincount(owner, weights=gains[bucket], minlength=len(part)).astype("i8")  # whole numbers below 2**53
            parts.append((np.bincount(owner, minlength=len(part)), words, weight))
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.empty(0, "i8")] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(kind))

    return weighed(F.coalesce(text, F.lit("")))


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, that depends on the key and seed alone."""
    part = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((part + 0.5) / 2.0 ** 32)))


def places(rows: DataFrame, order: list[Column], name: str = "place") -> DataFrame:
    """Number all rows from 1 in the given order, without bringing them together in one task.

    The rows are dealt out by ranges of the order; each range starts where those before it end.
    """
    dealt = stored(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each range
    starts = dealt.groupBy("_range").agg(F.count("*").alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (dealt.join(starts, "_range")
            .withColumn(name, F.col("_before") + F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
            .select(*rows.columns, name))


def draw_like(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
              buckets: int = 10_000, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``<key>, n_features, weight, score, rank`` of every document; ``rank`` is NULL unless it is drawn.

    ``percent`` per cent of the documents with at least ``least_words`` words are drawn: those with the
    highest scores (weight plus noise), ties going to the smaller key.  Words are runs of ASCII letters and
    digits and of all other characters beyond ASCII; capital ASCII letters count as small ones.  A NULL or
    empty text has no features and weight 0.  A document without key has no score and is never drawn; rows
    with one key are drawn by themselves.  An empty corpus gives no rows, and an empty target gains that
    favour rare features.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, target_text, buckets))
    found = docs.select(F.col(key).alias("id"), weigh(F.col(text), gains).alias("f"))
    score = F.col("f.weight") + noise(F.col("id"), seed)
    scored = stored(found.select("id", "f.*", score.alias("score"), ((F.col("f.n_words") >= least_words) & score.isNotNull()).alias("fits")), "scored-documents")
    drawn = scored.where("fits").count() * percent // 100
    ordered = places(scored, [F.desc("fits"), F.desc("score"), F.asc("id")])
    return ordered.select(F.col("id").alias(key), "n_features", "weight", "score",
                          F.when(F.col("fits") & (F.col("place") <= drawn), F.col("place")).cast("long").alias("rank"))
