"""Growing log folders, co-author distances, exact medians and game stats by brute force."""

import gzip
import os
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.operators.explore import exact_median
from tessera.plans import telemetry
from tessera.plans.publications import collaboration_distances
from tessera.streaming import logs


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_later_runs_read_only_new_log_files(spark, scratch):
    root, sink, checkpoint = f"{scratch}/tree", f"{scratch}/counts", f"{scratch}/checkpoint"

    def run():
        logs.start_error_counts(logs.follow_log_files(spark, root), sink, checkpoint).awaitTermination()
        return {tuple(r) for r in logs.read_task_errors(spark, sink).collect()}

    # made-up logs
    _write(f"{root}/task_id=a/1.log", "ERROR late by 12 s\n ERROR late by 7 s\t\nfine\n")
    _write(f"{root}/deep/er/task_id=b/x/1.log", "no\n")
    _write(f"{root}/other.txt", "ERROR not a log\n")
    assert run() == {("a", "ERROR late by # s", 2, 1)} == run()
    assert logs.unread_files(spark, root, sink).count() == 0
    _write(f"{root}/task_id=a/2.log", "ERROR late by 1 s\n")
    _write(f"{root}/top.log", "an ERROR\n")
    _write(f"{root}/empty.log", "")
    assert run() == {("a", "ERROR late by # s", 3, 2), (None, "an ERROR", 1, 1)}
    batches = spark.read.schema(logs.COUNTS_SCHEMA).parquet(sink).groupBy("file_path").agg(F.countDistinct("batch_id").alias("n"))
    assert {r["n"] for r in batches.collect()} == {1}


def test_a_broken_log_file_is_named_and_skipped(spark, scratch):
    root, sink = f"{scratch}/tree", f"{scratch}/counts"
    _write(f"{root}/good.log", "ERROR 1\n")
    with open(f"{root}/bad.log.gz", "wb") as f:  # deliberately corrupted: the start of a compressed file
        f.write(gzip.compress(b"ERROR 2\n" * 1000)[:12])
    logs.start_error_counts(logs.follow_log_files(spark, root, "*.log*"), sink, f"{scratch}/checkpoint").awaitTermination()
    assert [tuple(r) for r in logs.read_task_errors(spark, sink).collect()] == [(None, "ERROR #", 1, 1)]
    assert [os.path.basename(r[0]) for r in logs.unread_files(spark, root, sink, "*.log*").collect()] == ["bad.log.gz"]


def test_errors_of_no_logs(spark, scratch):
    assert logs.read_task_errors(spark, f"{scratch}/counts").collect() == []


def _steps(rows, start=None):
    papers, authors = defaultdict(set), defaultdict(set)
    for author, paper in rows:
        if author is not None:
            papers[author].add(paper)
            authors[paper].add(author)
    start = start or min(papers, key=lambda a: (-len(papers[a]), a.encode()))
    found, last = {start: 0}, [start]
    while last:
        last = sorted({b for a in last for p in papers[a] for b in authors[p]} - found.keys())
        found |= dict.fromkeys(last, max(found.values()) + 1)
    return {a: found.get(a) for a in papers}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distances_of_a_whole_bibliography(spark, data_root, folder):
    records = spark.read.parquet(f"{data_root}/{folder}/bib_records.parquet")
    expected = _steps([tuple(r) for r in records.select("author", "pub_key").collect()])
    assert dict(jobs.collaboration_distances(spark, f"{data_root}/{folder}").collect()) == expected


def test_distances_along_a_chain(spark):
    rows = [("a", "1"), ("b", "1"), ("b", "2"), ("b", "2"), ("c", "2"), ("c", "3"), ("d", "3"), ("e", "4"), ("B", "4"), (None, "4")]
    records = spark.createDataFrame(rows, "author string, pub_key string")
    assert dict(collaboration_distances(records, "a").collect()) == _steps(rows, "a") == {"a": 0, "b": 1, "c": 2, "d": 3, "e": None, "B": None}
    assert collaboration_distances(records.where("false")).collect() == []


def test_exact_median(spark):
    rng, rows = random.Random(3), []
    for group in ["one", "few", None, "", "many"]:
        size = {"one": 1, "few": 6}.get(group, 300)
        rows += [(group, rng.choice([None, 5, rng.randrange(1000)]) if size > 6 else rng.randrange(40)) for _ in range(size)]
    values = defaultdict(list)
    for group, value in rows + [("none", None)]:
        values[group] += [] if value is None else [value]
    expected = {g: statistics.median(v) for g, v in values.items() if v}
    df = spark.createDataFrame(rows + [("none", None)], "g string, v long")
    for width in (1, 10, 5000):
        assert dict(exact_median(df, ["g"], "v", width).collect()) == expected


def test_game_stats_do_not_depend_on_the_ranges(spark, data_root):
    frames = telemetry.clean_frames(spark.read.parquet(f"{data_root}/sf0.001/telemetry_frames.parquet"))
    bags = [Counter((*r[:5], round(r[5], 6)) for r in telemetry.player_game_stats(frames, bucket).collect()) for bucket in (1, 7, 10_000)]
    assert bags[0] == bags[1] == bags[2]
    held = sum(r[2] * n for r, n in bags[0].items())
    assert held == frames.count()
