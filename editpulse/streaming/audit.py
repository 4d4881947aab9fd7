"""Per micro-batch audit of a topic stream, in place of a per-record log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions import json as J
from editpulse.functions import metrics as M
from editpulse.functions import time as TM
from editpulse.operators.changes import usable
from editpulse.schema import METRIC_JSON_SCHEMA
from editpulse.sources.store import write_partitioned

AUDIT_SCHEMA = (
    "rows_read bigint, tombstones bigint, rejected bigint, canaries bigint, kept bigint, "
    "min_event_time timestamp, max_event_time timestamp, min_broker_time timestamp, max_broker_time timestamp, "
    "batch_id bigint"
)


def audit_rows(batch: DataFrame) -> DataFrame:
    """One row summarising a batch of topic records.

    Counts rows read, tombstones, undecodable values, canaries (any case)
    and kept changes, with the event-time and broker-time bounds of the kept
    changes.  A single global aggregate: each task sends one partial row.
    """
    d = batch.select(
        "value", "broker_time", J.decode_once(F.col("value").cast("string"), METRIC_JSON_SCHEMA).alias("c")
    )
    ok = usable(F.col("c"), F.col("value"))
    canary = ok & M.is_canary(F.col("c.meta.domain"))
    kept = ok & ~M.is_canary(F.col("c.meta.domain"))
    t = TM.seconds_to_time(F.coalesce(F.col("c.timestamp"), F.lit(0).cast("long")))
    return d.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.count_if(F.col("value").isNotNull() & ~ok).alias("rejected"),
        F.count_if(canary).alias("canaries"),
        F.count_if(kept).alias("kept"),
        F.min(F.when(kept, t)).alias("min_event_time"),
        F.max(F.when(kept, t)).alias("max_event_time"),
        F.min("broker_time").alias("min_broker_time"),
        F.max("broker_time").alias("max_broker_time"),
    )


def run_batch_audit(spark: SparkSession, topic_stream: DataFrame, audit_path: str, checkpoint: str) -> DataFrame:
    """Write one audit row per micro-batch, partitioned by batch id.

    A re-executed micro-batch replaces its own partition, so the audit table
    holds each batch once.
    """
    def audit(batch: DataFrame, epoch: int) -> None:
        write_partitioned(audit_rows(batch).withColumn("batch_id", F.lit(epoch).cast("long")), audit_path, "batch_id")

    q = topic_stream.writeStream.foreachBatch(audit).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)
