"""Prepare a text corpus for training: from raw documents to token ids.

Each stage is a function of ``(spark, docs, data_dir)``.  All but the last return the columns of
``documents`` (doc_id, text, lang, source, n_chars).  ``run`` writes the result of each stage as
Parquet in the folder that all executors share and hands it to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, language, mixing, near_duplicates, pii
from tessera.llm.queries import is_held_out
from tessera.llm.storage import prepare_workers, stored
from tessera.sources.files import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no text, or none with a letter.

    A corpus without any labelled document teaches no language; the same documents stay.
    """
    prepare_workers(spark)
    model = language.fit(docs.where(~F.coalesce(is_held_out(), F.lit(False))))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.identify(F.col("text"), model)["language"] != language.UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one row of each id.  Rows without id stay."""
    prepare_workers(spark)
    found = near_duplicates.near_duplicates(docs)
    kept = found.where(F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id")
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
            .unionByName(docs.where(F.col("doc_id").isNull())))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and the words that reveal it; every document stays."""
    found = pii.scan_pii(docs, out="_pii")
    text = found.withColumn("text", pii.masked(F.col("text"), F.col("_pii")))
    return text.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its target share of the words."""
    prepare_workers(spark)
    mixed = mixing.mix(docs, cut_last=False)
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    prepare_workers(spark)
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coded = docs.select("doc_id", "source", "text", bpe.round_trip(F.col("text"), vocabulary).alias("c"))
    return coded.select("doc_id", "source", "c.ids", F.size("c.ids").cast("long").alias("n_tokens"),
                        (F.col("c.decoded") == F.coalesce("text", F.lit(""))).alias("decodes_exactly"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
