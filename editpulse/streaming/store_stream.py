"""Streams that maintain the minute store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from editpulse.operators import metrics as MX
from editpulse.plans import store as ST
from editpulse.session import Staging
from editpulse.streaming.ingest_stream import publish_feed, published_stream
from editpulse.streaming.metrics_stream import start_with_state_partitions, window_partials_stream


def merge_name(spark: SparkSession, checkpoint: str, epoch: int) -> str:
    """Names a micro-batch by the stream's id, which its checkpoint keeps over restarts, and its epoch."""
    stream = spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]
    return f"stream-{stream}@{epoch}"


def minute_rollup_stream(spark: SparkSession, partial_stream: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None):
    """Roll appended window partials into the minute table as they arrive.

    Each micro-batch adds the partials that no earlier one holds, and commits
    their keys with them, so replayed partials and re-executed micro-batches
    add nothing.  No partial is dropped for lateness: partials of closed windows
    are final.  By default the stream ends once it has read what is there, and
    the minutes are returned; with another ``trigger``, such as
    ``{"processingTime": "10 seconds"}``, the running query is.
    """
    def apply(batch: DataFrame, epoch: int) -> None:
        ST.apply_partials(spark, table_path, batch, merge_name(spark, checkpoint, epoch))

    writer = partial_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    query = writer.trigger(**trigger or {"availableNow": True}).start()
    if trigger:
        return query
    query.awaitTermination()
    return ST.read_minutes(spark, table_path)


def stream_metric_upsert(spark: SparkSession, topic_stream: DataFrame, store_path: str, checkpoint: str, docs: DataFrame,
                         state_partitions: int | None = None, trigger: dict | None = None, strict: bool = False):
    """The live path: each micro-batch's closed windows added into the stored minutes.

    The store is seeded from exported documents.  Each micro-batch is merged
    under a name of its own, so a restart that executes it again adds nothing
    twice.  ``trigger`` is as in :func:`minute_rollup_stream`; with ``strict`` an
    undecodable topic value stops the stream.
    """
    ST.seed_store(spark, store_path, docs)

    def apply(batch: DataFrame, epoch: int) -> None:
        with Staging(spark) as stage:
            # Read even if its merge is known already: the stream's state is updated on the way.
            windows = stage.table(batch)
            minutes = MX.rollup_metrics(windows, ["dt"], sanitize=False)
            ST.merge_minutes(spark, store_path, minutes, merge_name(spark, checkpoint, epoch))

    writer = (
        window_partials_stream(topic_stream, strict=strict)
        .writeStream.outputMode("append")
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger or {"availableNow": True})
    )
    query = start_with_state_partitions(writer, spark, state_partitions)
    if trigger:
        return query
    query.awaitTermination()
    return ST.read_minutes(spark, store_path)


def live_feed_to_store(spark: SparkSession, frames: DataFrame, docs: DataFrame, home: str, trigger: dict | None = None,
                       state_partitions: int | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """The whole live system: frames are published to a topic, and its closed windows added to the stored minutes.

    Both streams run until stopped, and go on where they were when started again
    over the same ``home``, which holds the topic, the store and both checkpoints.  A
    value in the topic that can't be decoded stops the second one.
    """
    trigger = trigger or {"processingTime": "10 seconds"}
    publishing = publish_feed(frames, f"{home}/topic", f"{home}/publishing", trigger=trigger)
    storing = stream_metric_upsert(spark, published_stream(spark, f"{home}/topic"), f"{home}/store", f"{home}/storing", docs,
                                   state_partitions, trigger, strict=True)
    return publishing, storing
