"""The operators of this subpackage applied to stored tables: functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, clusters, exact_duplicates, fingerprints, importance, language, licenses, mixing, near_duplicates, neighbours, pii,
                         secrets, warc)
from tessera.llm.spans import joined
from tessera.llm.storage import prepare_workers
from tessera.session import run_dir, stream_path
from tessera.sources.files import read_table


def _count(spans: str, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _digest(spans: str, extra: str):
    return F.sha2(joined(F.filter(spans, lambda s: s["kind"] != extra)), 256).alias("base_sha256")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"), ["doc_id"])
    return found.select("doc_id", *[_count("secrets", k) for k in secrets.KINDS],
                        _digest("secrets", "random"), joined(F.col("secrets")).alias("spans"))


def pii_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern spans, and all spans."""
    found = pii.scan_pii(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[_count("pii", k) for k in pii.KINDS],
                        _digest("pii", "term"), joined(F.col("pii")).alias("spans"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text decoded from them."""
    prepare_workers(spark)
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = read_table(spark, data_dir, "documents").select("doc_id", bpe.round_trip(F.col("text"), vocabulary).alias("c"))
    return coded.select("doc_id", F.size("c.ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("c.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("c.decoded", 256).alias("decoded_sha256"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document, with the places of the short notices."""
    prepare_workers(spark)
    found = read_table(spark, data_dir, "documents").select("doc_id", licenses.scan(F.col("text")).alias("f"))
    places, templates = F.col("f.places"), F.col("f.templates")
    labels = lambda *of: F.array_join(F.array_sort(F.array_distinct(F.concat(*of))), ",")
    return found.select(
        "doc_id", F.col("f.n_words").alias("n_words"), F.size(places).cast("long").alias("n_base"),
        F.array_min(places["word"]).alias("first_word"), F.array_max(places["word"]).alias("last_word"),
        labels(places["label"]).alias("base_labels"), labels(places["label"], templates["label"]).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max(templates["share"]), F.lit(0.0))).alias("score"))


def is_held_out(doc_id: str = "doc_id"):
    """The quarter of the documents that no model learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(4)) == 2


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled documents that are not held out."""
    prepare_workers(spark)
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(is_held_out(), F.lit(False))
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    prepare_workers(spark)
    return fingerprints.compare_edited(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    prepare_workers(spark)
    return mixing.mix(read_table(spark, data_dir, "documents"), keep=["doc_id"]).select("doc_id", "size", "source_size", "target", "taken")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    prepare_workers(spark)
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document and whether the document is kept."""
    prepare_workers(spark)
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and list the records."""
    prepare_workers(spark)
    path = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with equal texts: which one stays, how many there are, and the digest of their text."""
    found = exact_duplicates.exact_duplicates(spark, stream_path(data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with its distance, the inertias and a digest of its centroid."""
    prepare_workers(spark)
    found = clusters.cluster_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight of every document by its likeness to the benchmark texts, and the rank of those drawn."""
    prepare_workers(spark)
    return importance.draw_like(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
