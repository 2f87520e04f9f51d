"""Exact duplicates in a growing folder of documents, found by a stream with lasting state.

The stream keeps one entry for each digest it has met, for good: how many texts had it, the identifier
of the text that stays, and where that text lies (file and row).  The entries are on the executors'
disks (RocksDB) and in the checkpoint folder, so a later run reads only the files that are new.

A digest is no proof.  Texts that share one are fetched from where they lie and compared in full; if
they differ after all, their groups are formed anew from the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.storage import stored
from tessera.session import run_dir

#: State on disk, of which a checkpoint stores only the changes, and which takes no more disk than it fills.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_PLACE = ["file", "row"]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within a ``with`` block only."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _rows(docs: DataFrame, key: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.col(key).alias("id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"),
                       digest(whole).alias("digest"), whole.alias("text"))


def follow_digests(spark: SparkSession, path: str, store: str, key: str = "doc_id", text: str = "text",
                   digest: Callable[[Column], Column] = sha256, files_at_once: int = 10_000) -> DataFrame:
    """Read the Parquet files of ``path`` that earlier runs with this ``store`` have not read.

    Returns all digests met so far: ``digest, texts`` (their number) and ``held``, a struct of the largest
    ``id`` and its ``file`` and ``row``.  ``path`` is a folder, or a pattern that matches folders or files.
    """
    def keep(changed: DataFrame, batch: int) -> None:
        # a batch that is run again after a failure replaces what it wrote before
        changed.write.mode("overwrite").parquet(f"{store}/digests/batch={batch}")

    columns = spark.read.parquet(path).select(key, text).schema
    files = spark.readStream.schema(columns).option("maxFilesPerTrigger", files_at_once).parquet(path)
    known = _rows(files, key, text, digest).groupBy("digest").agg(
        F.count("*").alias("texts"), F.max(F.struct("id", *_PLACE)).alias("held"))
    with settings(spark, STATE_SETTINGS):
        query = (known.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", f"{store}/state")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    changes = spark.read.schema(known.schema).parquet(f"{store}/digests")
    newest = changes.groupBy("digest").agg(F.max(F.struct("texts", "held")).alias("newest"))
    return newest.select("digest", "newest.texts", "newest.held")


def exact_duplicates(spark: SparkSession, path: str, store: str | None = None, key: str = "doc_id", text: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The group of every row below ``path``: ``<key>, keep_id, group_size, kept, digest``.

    Texts are equal if all their bytes are; a NULL text counts as empty, so both are in one group.  Of
    equal texts the row with the largest key stays; of rows that share this key too, the last one by
    file and place, so that one row of each group is kept.  A NULL key is lower than any other.  An
    empty table gives no rows, and columns beside the two named are not read.

    ``store`` keeps the state for later runs over the same, grown folder; by default it is a new folder.
    """
    store = store or run_dir(spark, "exact-duplicates")
    # stored, so that the join below may split a digest that many rows share
    known = stored(follow_digests(spark, path, store, key, text, digest), "known-digests")
    docs = _rows(spark.read.parquet(path), key, text, digest)
    grouped = stored(docs.select("id", *_PLACE, "digest").join(known, "digest"), "digest-groups")

    # the bytes of all texts that share a digest: they are equal if the least and the greatest are
    hits = grouped.where("texts > 1").select(*_PLACE, "digest")
    fetched = docs.select(*_PLACE, "text").join(hits, _PLACE)
    differing = stored(fetched.groupBy("digest").agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
                       .where("least != greatest").select("digest"), "differing-texts")
    result = lambda rows: rows.select(
        F.col("id").alias(key), F.col("held.id").alias("keep_id"), F.col("texts").alias("group_size"),
        ((F.col("file") == F.col("held.file")) & (F.col("row") == F.col("held.row"))).alias("kept"), "digest")
    if differing.isEmpty():
        return result(grouped)
    apart = docs.join(differing, "digest")
    exact = apart.groupBy("digest", "text").agg(F.count("*").alias("texts"), F.max(F.struct("id", *_PLACE)).alias("held"))
    return result(grouped.join(differing, "digest", "left_anti")).unionByName(result(apart.join(exact, ["digest", "text"])))
