"""Clusters of integer vectors against a search over all centroids."""

import hashlib
import math

import numpy as np
import pytest

from tessera.llm.clusters import VantageTree, cluster_vectors
from tessera.llm.storage import prepare_workers


@pytest.fixture(autouse=True)
def workers(spark):
    prepare_workers(spark)


def _clustered(rows, size, clusters, rounds=3):
    """Every vector against every centroid, in Python's own integers."""
    points = {i: [math.floor(64 * x) for x in v] for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [points[i] for i in order[:clusters]]
    nearest = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for p in points.values():
            groups.setdefault(nearest(p)[1], []).append(p)
        for n, members in groups.items():
            centroids[n] = [sum(m[i] for m in members) // len(members) for i in range(size)]
    found = {i: nearest(p) for i, p in points.items()}
    inertia = lambda c=None: sum(d for d, n in found.values() if c is None or n == c)
    return {i: (n, d, inertia(n), inertia(), centroids[n]) for i, (d, n) in found.items()}


@pytest.mark.parametrize("spread", [0.01, 1.0])  # small components give many ties and repeated centroids
def test_tree_finds_the_nearest_centroid(spread):
    rng = np.random.default_rng(3)
    for k in (1, 4, 5, 16, 77):
        centroids, vectors = (np.floor(64 * spread * rng.normal(size=(n, 6))).astype("i8") for n in (k, 500))
        number, distance = VantageTree(centroids).nearest(vectors)
        away = ((vectors[:, None] - centroids) ** 2).sum(2)
        assert (number == away.argmin(1)).all() and (distance == away.min(1)).all()


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(8)
    rows = [(i * 3, (rng.normal(size=5) * 0.1).tolist()) for i in range(300)] + [(2000 + i, [0.25] * 5) for i in range(60)]
    odd = [(3000, None), (3001, [0.1] * 4), (3002, [None] * 5), (3003, [float("nan")] * 5), (3004, [float("inf")] * 5), (3005, [-1e300] * 5), (3006, [])]
    table = lambda of: spark.createDataFrame([(i, v, 1) for i, v in of], "vec_id long, embedding array<double>, cluster int").repartition(5)
    options = {"size": 5, "clusters": 7}
    read = lambda found: {r["vec_id"]: tuple(r)[1:] for r in found.collect()}
    assert read(cluster_vectors(table(rows + odd), **options)) == _clustered(rows, 5, 7)
    assert read(cluster_vectors(table(rows[:3]), **options)) == _clustered(rows[:3], 5, 7)
    assert cluster_vectors(table(odd), **options).count() == cluster_vectors(table([]), **options).count() == 0
    assert cluster_vectors(table([*rows[:9], (None, [0.1] * 5), (0, [0.1] * 5)]), **options).count() == 11


def test_registered_query(spark, data_root):
    from tessera.llm.queries import embedding_clusters
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.01/embeddings.parquet").select("vec_id", "embedding").collect()]
    expected = _clustered([r for r in rows if r[1] is not None], 64, 16)
    found = {r["vec_id"]: tuple(r)[1:] for r in embedding_clusters(spark, f"{data_root}/sf0.01").collect()}
    assert found == {i: (*e[:4], hashlib.sha256(",".join(map(str, e[4])).encode()).hexdigest()) for i, e in expected.items()}
