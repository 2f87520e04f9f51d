"""Product dimension: batch upserts of a product feed and the action each row implies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.dimensions import newest_per_key, upsert

DIMENSION_COLUMNS = ["product_id", "product_number", "name", "color", "size", "weight",
                     "standard_cost", "list_price", "category", "modified_at", "load_batch"]


def quarantined(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot be applied: those with a NULL ``product_id``."""
    return feed.where(F.col("product_id").isNull())


def batch_rows(feed: DataFrame, batch: int) -> DataFrame:
    """The rows one batch applies: non-NULL keys, the greatest ``feed_row_id`` per product."""
    rows = feed.where((F.col("load_batch") == batch) & F.col("product_id").isNotNull())
    return newest_per_key(rows, ["product_id"], ["feed_row_id"]).select(*DIMENSION_COLUMNS)


def apply_batches(spark: SparkSession, feed: DataFrame, root: str,
                  batches: list[int] | None = None, start: DataFrame | None = None) -> str:
    """Apply feed batches in ascending order, each an upsert into the dimension.

    Batch 0 (or ``start``) is the initial load.  Every new dimension version is
    written to its own folder ``<root>/v<batch>`` and read back before the next
    batch, which keeps lineage short and never overwrites an input.  Returns
    the folder of the final version, which is empty if the feed is.  The loop runs over batch numbers only;
    the rows stay in Spark.
    """
    if batches is None:
        batches = sorted(r["load_batch"] for r in
                         feed.select("load_batch").distinct().collect())
    current = start
    path = None
    for b in batches:
        rows = batch_rows(feed, b)
        nxt = rows if current is None else upsert(
            current, rows, ["product_id"], validate=False, version="load_batch")
        path = f"{root}/v{b}"
        nxt.write.mode("errorifexists").parquet(path)
        current = spark.read.parquet(path)
    if path is None:
        path = f"{root}/v"
        (feed if start is None else start).select(*DIMENSION_COLUMNS).write.parquet(path)
    return path


def latest_versions(feed: DataFrame) -> DataFrame:
    """The dimension all batches lead to: per product the row greatest by ``(load_batch, feed_row_id)``."""
    return newest_per_key(feed, ["product_id"], ["load_batch", "feed_row_id"]).select(*DIMENSION_COLUMNS)


def version_history(feed: DataFrame) -> DataFrame:
    """Every version of each product with the batches it was valid for.

    A version starts where any value differs from the batch before (``from_batch``) and ends where
    the next one starts (``to_batch``, NULL for the current one).
    """
    values = DIMENSION_COLUMNS[1:-1]
    rows = newest_per_key(feed, ["product_id", "load_batch"], ["feed_row_id"]).withColumn("_state", F.struct(*values))
    by_batch = Window.partitionBy("product_id").orderBy("load_batch")
    starts = rows.withColumn("_before", F.lag("_state").over(by_batch)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    return starts.select("product_id", *values, F.col("load_batch").alias("from_batch"),
                         F.lead("load_batch").over(by_batch).alias("to_batch"))


def change_actions(feed: DataFrame) -> DataFrame:
    """Per ``(load_batch >= 1, product_id)``: ``'upsert'`` if the product came in an earlier batch, else ``'insert'``."""
    keyed = feed.where(F.col("product_id").isNotNull()).select("load_batch", "product_id").distinct()
    first = Window.partitionBy("product_id")
    return (keyed.withColumn("_first", F.min("load_batch").over(first))
            .where(F.col("load_batch") >= 1)
            .select("load_batch", "product_id",
                    F.when(F.col("load_batch") > F.col("_first"), "upsert").otherwise("insert").alias("action")))


LOAD_PRODUCT_DIMENSION_SQL = """
SELECT product_id, product_number, name, color, size, weight, standard_cost, list_price, category,
       modified_at, load_batch
FROM product_feed WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_batch DESC, feed_row_id DESC) = 1
"""

PRODUCT_DIMENSION_HISTORY_SQL = """
WITH r AS (
  SELECT *, struct_pack(a := product_number, b := name, c := color, d := size, e := weight, f := standard_cost,
                        g := list_price, h := category, i := modified_at) AS state
  FROM product_feed WHERE product_id IS NOT NULL AND load_batch IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, load_batch ORDER BY feed_row_id DESC) = 1
), v AS (
  SELECT * FROM r WINDOW w AS (PARTITION BY product_id ORDER BY load_batch)
  QUALIFY lag(state) OVER w IS DISTINCT FROM state OR row_number() OVER w = 1
)
SELECT product_id, product_number, name, color, size, weight, standard_cost, list_price, category, modified_at,
       load_batch AS from_batch, lead(load_batch) OVER (PARTITION BY product_id ORDER BY load_batch) AS to_batch
FROM v
"""

QUARANTINED_PRODUCTS_SQL = """
SELECT feed_row_id, load_batch, product_number, name, color, size, weight, standard_cost, list_price, category,
       modified_at
FROM product_feed WHERE product_id IS NULL
"""

PRODUCT_CHANGE_ACTIONS_SQL = """
WITH k AS (SELECT DISTINCT load_batch, product_id FROM product_feed WHERE product_id IS NOT NULL)
SELECT load_batch, product_id,
       CASE WHEN load_batch > min(load_batch) OVER (PARTITION BY product_id) THEN 'upsert' ELSE 'insert' END AS action
FROM k QUALIFY load_batch >= 1
"""
