"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

Each tree halves the space again and again by the plane between two random points.  A query
goes down all trees at once: one priority queue holds the subtrees of the whole forest by their
distance from the query, and the nearest leaves come out first.  All vectors in those leaves are
then compared exactly.

The trees are fitted on a bounded sample, every vector is filed in them, and the number of
leaves to open is measured: the fewest that find ``recall`` of the true neighbours within the sample.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import in_sample


@dataclass
class Tree:
    """Split nodes by number; negative children are leaves (``-1 - leaf``)."""
    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray


class Forest:
    def __init__(self, sample: np.ndarray, trees: int, leaves: int, seed: int = 0):
        self.random, self.n_leaves = np.random.default_rng(seed), 0
        self.trees = [self._grown(sample, max(4, len(sample) // leaves)) for _ in range(trees)]

    def _grown(self, sample: np.ndarray, leaf_rows: int) -> Tree:
        planes, offsets, children = [], [], []

        def grow(rows: np.ndarray) -> int:
            if len(rows) > leaf_rows:
                a, b = sample[self.random.choice(rows, 2, replace=False)]
                plane = (a - b) / max(np.linalg.norm(a - b), 1e-12)
                at = sample[rows] @ plane
                middle = np.median(at)
                left, right = rows[at < middle], rows[at >= middle]
                if len(left) and len(right):
                    node = len(planes)
                    planes.append(plane)
                    offsets.append(middle)
                    children.append([0, 0])
                    children[node] = [grow(left), grow(right)]
                    return node
            self.n_leaves += 1
            return -self.n_leaves

        root = grow(np.arange(len(sample)))
        if root < 0:
            return Tree(np.zeros((1, sample.shape[1])), np.zeros(1), np.array([[root, root]]))
        return Tree(np.array(planes), np.array(offsets), np.array(children))

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.empty((len(vectors), len(self.trees)), "i4")
        for t, tree in enumerate(self.trees):
            todo = [(0, np.arange(len(vectors)))]
            while todo:
                node, rows = todo.pop()
                right = vectors[rows] @ tree.planes[node] >= tree.offsets[node]
                for child, part in zip(tree.children[node], (rows[~right], rows[right])):
                    if child < 0:
                        found[part, t] = -1 - child
                    elif len(part):
                        todo.append((child, part))
        return found

    def search(self, vector: np.ndarray, n: int, held: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The ``n`` leaves nearest to the vector, over all trees.

        More are opened until those of one tree hold ``least`` rows, or all are open; ``held`` has the rows of each leaf.
        """
        margins = [tree.planes @ vector - tree.offsets for tree in self.trees]
        queue, found, rows = [(0.0, t, 0) for t in range(len(self.trees))], {}, [0] * len(self.trees)
        while queue and (len(found) < n or max(rows) < least):
            away, t, node = heapq.heappop(queue)
            if node < 0:
                if -1 - node not in found:
                    found[-1 - node] = None
                    rows[t] += held.get(-1 - node, 0) if held else 0
                continue
            margin = margins[t][node]
            left, right = self.trees[t].children[node]
            near, far = (right, left) if margin >= 0 else (left, right)
            heapq.heappush(queue, (away, t, int(near)))
            heapq.heappush(queue, (max(away, abs(margin)), t, int(far)))
        return list(found)


def leaves_to_open(forest: Forest, sample: np.ndarray, k: int, recall: float, queries: int = 200) -> int:
    """The fewest leaves that find ``recall`` of the ``k`` nearest sample vectors of some sample vectors."""
    leaves = forest.file(sample)
    needed = []
    for q in range(0, len(sample), max(1, len(sample) // queries)):
        scores = sample @ sample[q]
        scores[q] = -np.inf
        opened = {leaf: i for i, leaf in enumerate(forest.search(sample[q], forest.n_leaves))}
        for row in np.argsort(-scores)[:min(k, len(sample) - 1)]:
            needed.append(min(opened[leaf] for leaf in leaves[row]) + 1)
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    return np.array([np.asarray(v, "f8") for v in (column.to_pylist() if isinstance(column, pa.Array) else column)])


def _cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Row by row, so that equal vectors have equal scores wherever they stand."""
    return (vectors * query).sum(1) / np.sqrt((vectors * vectors).sum(1) * (query * query).sum())


def best_of(queries: pd.DataFrame, found: pd.DataFrame, k: int, at_once: int = 256) -> pd.DataFrame:
    """The ``k`` best rows of ``found`` for each query, ``at_once`` queries being multiplied at a time."""
    if not len(queries) or not len(found):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    table, ids, asking, asked = _matrix(found["v"]), found["id"].to_numpy(), queries["id"].to_numpy(), _matrix(queries["v"])
    unit, hits, scores, sizes = _unit(table).T, [], [], []
    for start in range(0, len(asked), at_once):
        part = slice(start, start + at_once)
        for query, vector, rough in zip(asking[part], asked[part], _unit(asked[part]) @ unit, strict=True):
            rough[ids == query] = -np.inf
            least = np.partition(rough, -k)[-k] if len(rough) > k else -2.0
            near = np.flatnonzero(rough >= max(least - 1e-9, -2.0))
            exact = _cosines(vector, table[near])
            order = np.lexsort((ids[near], -exact))[:k]
            hits.append(ids[near][order])
            scores.append(exact[order])
            sizes.append(len(order))
    return pd.DataFrame({"query_id": np.repeat(asking, sizes), "vec_id": np.concatenate(hits), "score": np.concatenate(scores)})


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5,
            recall: float = 0.96, trees: int = 8, leaves: int = 64, most_sampled: int = 20_000,
            block: int = 8192, query_block: int = 32_768) -> DataFrame:
    """The ``k`` nearest other rows of each query row: ``query_id, rank, vec_id, score``.

    Ties go to the smaller key.  Vectors that are NULL or zero, hold NULL, NaN or infinite
    components, or whose length differs from the commonest one take no part, nor do rows without key.
    ``most_sampled`` bounds the rows on which the forest is fitted; all rows are filed and searched.
    Leaves with more than ``block`` rows, such as many copies of one vector, are split over tasks.
    So are the queries if there are more than ``query_block``; each block of them meets all parts of its leaves.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = (vectors.where(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
                    F.coalesce(is_query, F.lit(False)).alias("asks")))
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    result = "query_id long, vec_id long, score double"
    if not lengths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, total = rows.where(F.size("v") == lengths[0]["n"]), lengths[0]["count"]
    some = rows.where(in_sample("id", most_sampled, total))
    sample = _unit(_matrix(some.orderBy("id").limit(2 * most_sampled).toPandas()["v"])) if total else None
    forest = Forest(sample, trees, leaves)
    opened = leaves_to_open(forest, sample, k, recall)

    @F.arrow_udf("array<int>")
    def filed(column: pa.Array) -> pa.Array:
        return pa.array(list(forest.file(_unit(_matrix(column)))), pa.list_(pa.int32()))

    index = rows.select("id", "v", F.explode(filed("v")).alias("leaf"))
    # as many rows as the forest has leaves
    held = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}
    blocks = {leaf: -(-n // block) for leaf, n in held.items()}

    @F.arrow_udf("array<int>")
    def searched(column: pa.Array) -> pa.Array:
        # the query is one of the rows itself
        return pa.array([forest.search(v, opened, held, k + 1) for v in _unit(_matrix(column))], pa.list_(pa.int32()))

    parts = F.element_at(F.create_map(*[F.lit(x) for item in blocks.items() for x in item]), F.col("leaf"))
    query_blocks = -(-rows.where("asks").count() // query_block)
    index = index.select("id", "v", "leaf", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"),
                         F.explode(F.array(*[F.lit(i) for i in range(query_blocks)]).cast("array<int>")).alias("ask"))
    asked = (rows.where("asks").select("id", "v", F.explode(searched("v")).alias("leaf")).where(parts.isNotNull())
             .select("id", "v", "leaf", F.pmod(F.xxhash64("id", F.lit("ask")), F.lit(max(1, query_blocks))).cast("int").alias("ask"),
                     F.explode(F.sequence(F.lit(0), parts.cast("int") - 1)).alias("part")))

    def best(queries: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        return best_of(queries, found, k)

    by = ["leaf", "part", "ask"]
    pairs = asked.groupBy(*by).cogroup(index.groupBy(*by)).applyInPandas(best, result)
    order = F.struct((-F.col("score")).alias("away"), F.col("vec_id"), F.col("score"))
    top = (pairs.distinct().groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(order)), 1, k).alias("top")))
    return top.select("query_id", F.posexplode("top").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score")
