"""Payment message routing: legit, fraud or invalid, the same rules for batch and stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_json_object
from tessera.operators.timeseries import with_lead_in

FRAUD_THRESHOLD = 900
ROUTES = ("legit", "fraud", "invalid")
# Variant type names of JSON numbers (integers, decimals and floating point).
_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _decoded(payload: str) -> Column:
    return parse_json_object(payload, "amount VARIANT, source VARIANT")


def _route(decoded: Column, threshold: float) -> Column:
    is_number = F.coalesce(F.schema_of_variant(decoded["amount"]).rlike(_NUMERIC_TYPE), F.lit(False))
    return (F.when(~is_number, F.lit("invalid"))
            .when(F.variant_get(decoded["amount"], "$", "double") >= threshold, F.lit("fraud"))
            .otherwise(F.lit("legit")))


def route_column(payload: str = "payload", threshold: float = FRAUD_THRESHOLD) -> Column:
    """``'invalid'`` unless the payload is a JSON object whose ``amount`` is a JSON number;
    then ``'fraud'`` when the amount is at least ``threshold`` (any currency), else ``'legit'``.

    A numeric string such as ``"900"`` is invalid, as are NULL, malformed and non-object payloads and
    text after the object.  An amount too large for a double counts as infinite.
    """
    return _route(_decoded(payload), threshold)


def classify_payments(messages: DataFrame, payload: str = "payload",
                      threshold: float = FRAUD_THRESHOLD) -> DataFrame:
    """Messages with ``route``, ``amount`` (NULL when invalid) and ``source``; the payload is unchanged.

    Stateless and row-local, so batch and streaming runs give the same routes.
    """
    decoded = messages.withColumn("_decoded", _decoded(payload))
    routed = decoded.withColumn("route", _route(F.col("_decoded"), threshold))
    return routed.select(
        *messages.columns, "route",
        F.when(F.col("route") != "invalid", F.variant_get("_decoded.amount", "$", "double")).alias("amount"),
        F.try_variant_get("_decoded.source", "$", "string").alias("source"))


def split_payments(messages: DataFrame, limit: float = FRAUD_THRESHOLD, hours: int = 24, copy_minutes: int = 2) -> DataFrame:
    """Payments below ``limit`` whose payer's payments within the last ``hours`` reach it together.

    Only legit payments with a text ``source`` and an amount of at least a cent, rounded, count.  A message that
    repeats the one with the same payload before it within ``copy_minutes`` was delivered twice and is no payment.
    Windows run inside time buckets, so a payer with a large share of all payments is spread over many tasks.
    """
    doc, span, copy_span = F.col("_doc"), hours * 3_600_000_000, copy_minutes * 60_000_000
    cents = F.round(F.variant_get(doc["amount"], "$", "double").cast("string").try_cast("decimal(38,30)"), 2)
    sent = (messages.select("msg_offset", "msg_ts", "payload", _decoded("payload").alias("_doc"))
            .select("msg_offset", "msg_ts", "payload", _route(doc, limit).alias("route"), cents.cast("decimal(12,2)").alias("cents"),
                    F.when(F.schema_of_variant(doc["source"]) == "STRING", F.variant_get(doc["source"], "$", "string")).alias("source"))
            .where("route = 'legit' AND source IS NOT NULL AND cents > 0"))
    before = F.lag("_us").over(Window.partitionBy("payload", "_part").orderBy("_us", "msg_offset"))
    once = (with_lead_in(sent, "msg_ts", copy_span, max(span, copy_span)).withColumn("_before", before)
            .where(F.col("_own") & (F.col("_before").isNull() | (F.col("_us") - F.col("_before") > copy_span)))
            .select("msg_offset", "msg_ts", "source", "cents"))
    since = Window.partitionBy("source", "_part").orderBy("_us").rangeBetween(-span, Window.currentRow)
    return (with_lead_in(once, "msg_ts", span, span)
            .select("_own", "msg_offset", "msg_ts", "source", F.count("*").over(since).alias("payments"),
                    F.sum("cents").over(since).cast("decimal(20,2)").alias("total_amount"))
            .where(F.col("_own") & (F.col("total_amount") >= limit)).drop("_own"))


def route_totals(classified: DataFrame, ts: str = "msg_ts") -> DataFrame:
    """Messages and amount per day and route (amount NULL for invalid)."""
    return classified.groupBy(F.to_date(ts).alias("msg_date"), "route").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("amount").alias("total_amount"))


def approx_distinct_payers(classified: DataFrame, ts: str = "msg_ts", rsd: float = 0.01) -> DataFrame:
    """Per day and route (legit and fraud only): exact message count and approximate distinct sources.

    HyperLogLog++ sketches merge map-side, so a source that sends a large share
    of all messages costs no more than any other.
    """
    valid = classified.where(F.col("route").isin("legit", "fraud"))
    return valid.groupBy(F.to_date(ts).alias("msg_date"), "route").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("source", rsd).alias("payers"))


_ROUTED_SQL = """
WITH p AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM payment_msgs
), r AS (
  SELECT *,
    CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT'
              OR coalesce(json_type(j, '$.amount'), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN 'invalid'
         WHEN CAST(json_extract(j, '$.amount') AS DOUBLE) >= 900 THEN 'fraud' ELSE 'legit' END AS route
  FROM p
), routed AS (
  SELECT *, CASE WHEN route <> 'invalid' THEN CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount,
         json_extract_string(j, '$.source') AS source
  FROM r
)
"""

DETECT_FRAUD_SQL = _ROUTED_SQL + "SELECT msg_offset, route, payload FROM routed"

FRAUD_ROUTE_TOTALS_SQL = _ROUTED_SQL + """
SELECT CAST(msg_ts AS DATE) AS msg_date, route, count(*) AS messages, sum(amount) AS total_amount
FROM routed GROUP BY 1, 2
"""

APPROX_DISTINCT_PAYERS_SQL = _ROUTED_SQL + """
SELECT CAST(msg_ts AS DATE) AS msg_date, route, count(*) AS messages, count(DISTINCT source) AS payers
FROM routed WHERE route IN ('legit', 'fraud') GROUP BY 1, 2
"""

SPLIT_PAYMENTS_SQL = _ROUTED_SQL + """
, sent AS (
  SELECT msg_offset, msg_ts, source, round(CAST(amount AS DECIMAL(20,6)), 2) AS cents,
         lag(msg_ts) OVER (PARTITION BY payload ORDER BY msg_ts, msg_offset) AS before
  FROM routed WHERE route = 'legit' AND json_type(j, '$.source') = 'VARCHAR'
), windows AS (
  SELECT msg_offset, msg_ts, source, count(*) OVER w AS payments, CAST(sum(cents) OVER w AS DECIMAL(20,2)) AS total_amount
  FROM sent WHERE cents > 0 AND (before IS NULL OR msg_ts - before > INTERVAL 2 MINUTES)
  WINDOW w AS (PARTITION BY source ORDER BY msg_ts RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW)
)
SELECT * FROM windows WHERE total_amount >= 900
"""
