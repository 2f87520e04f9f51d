"""Mix sources to target weights by pivotal dependent rounding.

Each source has a target in words.  Its documents start with the same fractional number of
copies, target by size.  Rounding each on its own would miss the target; instead, documents are
taken in pairs, and words are moved at random from one to the other until one of the two has a
whole number of copies.  The total stays as it is, and so does every document's expected number
of copies.  Groups of documents do this in parallel; each leaves at most one open document,
and these are paired in groups again, level by level, until a source has one left.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

#: Documents in a group, and groups whose open documents meet on the next level.
GROUP = 512
WORDS = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Number of words of a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def share_out(sizes: dict[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
              most: float = 2.0) -> dict[str | None, float]:
    """Targets of the sources: ``share`` of all words, by weight, none above ``most`` times its size.

    Sources in code point order, NULL last, take the weights in turn.  What a full source cannot
    take goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in order if s in open_ and left * weight[s] / total >= most * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        for s in full:
            targets[s] = most * sizes[s]
            open_.remove(s)
        left -= sum(targets[s] for s in full)
    return targets


def _pair_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Round ``part`` (the fraction of a copy) to 0 or 1, but for one row at most."""
    rows = rows.sort_values(["_draw", "size"], ignore_index=True)
    parts, sizes, draws = rows["part"].tolist(), rows["size"].tolist(), rows["_draw"].tolist()
    waiting = None
    for i, (part, size) in enumerate(zip(parts, sizes, strict=True)):
        if part <= 0 or part >= 1 or not size:
            continue
        if waiting is None:
            waiting = i
            continue
        j = waiting
        up = min((1 - parts[j]) * sizes[j], part * size)  # words that can move from i to j, and back
        down = min(parts[j] * sizes[j], (1 - part) * size)
        chance = ((draws[i] ^ (draws[j] * 0x9E3779B97F4A7C15)) >> 7 & 0xFFFFFFFF) / 2 ** 32
        moved = up if chance < down / (up + down) else -down
        parts[j] = _settled(parts[j] + moved / sizes[j])
        parts[i] = _settled(part - moved / size)
        waiting = next((k for k in (j, i) if 0 < parts[k] < 1), None)
    return rows.assign(part=parts)


def _settled(part: float) -> float:
    return 0.0 if part < 1e-9 else 1.0 if part > 1 - 1e-9 else part


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0,
        cut_last: bool = True, keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``size, source_size, target, copies, part, taken`` (in place of columns of those names).

    ``copies`` counts whole copies.  One document of each source can remain open at the end;
    with ``cut_last`` its ``part`` says which share of it is taken besides the copies, so the
    source meets its target to the word, else it is rounded.  Documents without words take no
    part.  ``keep`` names the columns to return besides, by default all; without the texts only keys, sources and
    sizes are shuffled.  The outcome depends on keys, sizes and ``seed`` alone, not on how rows are distributed.
    The number of sources must be small enough for the driver.
    """
    own = [c for c in (docs.columns if keep is None else keep) if c not in ("size", "source_size", "target", "copies", "part", "taken")]
    rows = docs.select(*dict.fromkeys([*own, key, source]), words(F.col(text)).alias("size"))
    totals = rows.groupBy(F.col(source).alias("name")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    targets = share_out({r["name"]: r["size"] for r in totals}, weights, share, most)
    table = docs.sparkSession.createDataFrame(
        [(r["name"], r["size"], float(targets[r["name"]]), math.ceil(r["n"] / GROUP)) for r in totals],
        "_name string, source_size long, target double, _groups long")
    copies = F.col("target") / F.greatest("source_size", F.lit(1))
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col("size"))
    rows = (rows.join(table, F.col(source).eqNullSafe(F.col("_name")))
            .withColumn("copies", F.when(F.col("size") > 0, F.floor(copies)).otherwise(0))
            .withColumn("part", F.when(F.col("size") > 0, copies - F.floor(copies)).otherwise(0.0))
            .withColumn("_draw", draw).withColumn("_group", F.pmod("_draw", "_groups")).drop("_groups"))
    rows = stored(rows.groupBy("_name", "_group").applyInPandas(_pair_up, rows.schema), "mixing")
    is_open = (F.col("part") > 0) & (F.col("part") < 1)
    open_ = rows.where(is_open).select("_name", "_group", "size", "part", "_draw", F.col("_group").alias("_node"))
    closed, widest = [], max((math.ceil(r["n"] / GROUP) for r in totals), default=0)
    while widest > 1:
        widest = math.ceil(widest / GROUP)
        open_ = open_.withColumn("_node", F.floor(F.col("_node") / GROUP))
        open_ = stored(open_.groupBy("_name", "_node").applyInPandas(_pair_up, open_.schema), "mixing")
        closed.append(open_.where(~is_open))
        open_ = open_.where(is_open)
    if not cut_last:
        open_ = open_.withColumn("part", F.round("part"))
    for level in closed:
        open_ = open_.unionByName(level)
    decided = open_.select(F.col("_name").alias("_of"), F.col("_group").alias("_in"), F.col("part").alias("_part"))
    joined = rows.where(is_open).join(decided, F.col("_name").eqNullSafe(F.col("_of")) & (F.col("_group") == F.col("_in")))
    rows = rows.where(~is_open).unionByName(joined.withColumn("part", F.col("_part")).drop("_of", "_in", "_part"))
    whole = F.col("copies") + F.floor("part")
    part = F.col("part") - F.floor("part")
    return rows.select(*own, "size", "source_size", "target", whole.cast("int").alias("copies"), part.alias("part"),
                       (whole * F.col("size") + F.round(part * F.col("size"))).cast("long").alias("taken"))
