"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of ``links`` (``a, b``); the component is its smallest id.

    In every round each node takes the smallest component of itself and its neighbours, and then
    that component's own component, so long chains shrink quickly.  Rounds go on until nothing changes.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "component-links")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.col("a"), F.min("b")).alias("component")),
                    "components")
    while True:
        near = (edges.join(labels, edges["b"] == labels["id"]).groupBy(F.col("a").alias("id"))
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("next"), "component")
        root = labels.select(F.col("id").alias("next"), F.col("component").alias("root"))
        found = stored(lower.join(root, "next").select("id", F.col("root").alias("component"),
                                                       (F.col("root") < F.col("component")).alias("changed")), "components")
        labels = found.select("id", "component")
        if not found.where("changed").limit(1).count():
            return labels
