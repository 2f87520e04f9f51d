"""Continuous payment routing and running route totals.

Sources and sinks are files by default.  A Kafka source or sink is available
through ``fmt="kafka"`` when the Kafka connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.payments import classify_payments, route_totals

# Schema of landed payment messages.
PAYMENT_SCHEMA = "msg_offset BIGINT, msg_partition INT, msg_ts TIMESTAMP_NTZ, payload STRING"
# Schema of the routed messages, partition column last.
ROUTED_SCHEMA = f"{PAYMENT_SCHEMA}, route STRING"
# Schema of the running totals, partition column last.
TOTALS_SCHEMA = "msg_date DATE, route STRING, messages BIGINT, total_amount DOUBLE, batch_id BIGINT"


def read_payments(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                  glob: str | None = None, options: dict | None = None) -> DataFrame:
    """Stream of payment messages: ``msg_offset, msg_partition, msg_ts, payload``.

    For ``fmt="kafka"`` pass the connector options (servers, topic); the record
    offset, partition, timestamp and value map to the four columns.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(F.col("offset").alias("msg_offset"), F.col("partition").alias("msg_partition"),
                          F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"),
                          F.col("value").cast("string").alias("payload"))
    reader = reader.schema(PAYMENT_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def start_fraud_routing(messages: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
                        topics: dict[str, str] | None = None, options: dict | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Route every message whole to exactly one of ``legit``, ``fraud`` or ``invalid``.

    One stateless query, no shuffle.  With files the routes are folders
    ``route=<name>`` under ``sink`` and delivery is exactly once; with Kafka
    each route is a topic (``topics`` maps route to topic) and delivery is at
    least once.  The raw payload is forwarded unchanged.
    """
    routed = classify_payments(messages).select("msg_offset", "msg_partition", "msg_ts", "route", "payload")
    if fmt == "kafka":
        names = topics or {r: r for r in ("legit", "fraud", "invalid")}
        topic = F.coalesce(*[F.when(F.col("route") == r, F.lit(t)) for r, t in names.items()])
        writer = (routed.select(topic.alias("topic"), F.col("payload").alias("value"))
                  .writeStream.format("kafka").options(**(options or {})))
    else:
        writer = (routed.writeStream.format(fmt).option("path", sink).partitionBy("route"))
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_route_totals(messages: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep running per-day, per-route message counts and amounts.

    The totals are streaming state (checkpointed), emitted in update mode.
    Each micro-batch's changed rows go to ``<sink>/batch_id=<n>``, overwritten
    if the batch is replayed after a failure, so a restart never double counts;
    :func:`read_route_totals` takes the newest row per key.  State is one row
    per day and route.
    """
    totals = route_totals(classify_payments(messages))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch replaces only the folder this query wrote for the same batch id.
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_route_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Current totals: for each day and route, the row of the newest batch that changed it."""
    updates = spark.read.schema(TOTALS_SCHEMA).parquet(sink)
    newest = F.max_by(F.struct("messages", "total_amount"), "batch_id")
    return (updates.groupBy("msg_date", "route").agg(newest.alias("_t"))
            .select("msg_date", "route", F.col("_t.messages").alias("messages"),
                    F.col("_t.total_amount").alias("total_amount")))
