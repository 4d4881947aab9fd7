"""Feed ingestion as a stream: captured frames become topic messages, rejects are quarantined."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editpulse.functions import json as J
from editpulse.functions import metrics as M
from editpulse.plans.ingest import decode_payloads, message_value
from editpulse.session import Staging
from editpulse.sources.feed import feed_payloads
from editpulse.sources.store import write_partitioned
from editpulse.sources.topic import write_topic

PUBLISHED_SCHEMA = (
    "topic string, partition int, offset bigint, broker_time timestamp, key binary, value binary, reason string, outcome string"
)
MESSAGE, REJECT = "message", "reject"


def outcomes(frames: DataFrame, message: Callable[[Column], Column] = message_value, topic: str = "changes") -> DataFrame:
    """What becomes of each frame with a payload: a keyless topic message, or its raw payload and why it is rejected.

    ``message`` turns a decoded change into the text to publish.  A record's offset
    is its frame's id.  Exact canaries are dropped.
    """
    decoded = decode_payloads(feed_payloads(frames)).where(~F.col("ok") | ~M.is_exact_canary(F.col("c.meta.domain")))
    ok = F.col("ok")
    return decoded.select(
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("frame_id").alias("offset"),
        F.col("received_at").alias("broker_time"),
        F.lit(None).cast("binary").alias("key"),
        F.when(ok, message(F.col("c"))).otherwise(F.col("payload")).cast("binary").alias("value"),
        F.when(~ok, J.reject_reason(F.col("payload"))).alias("reason"),
        F.when(ok, MESSAGE).otherwise(REJECT).alias("outcome"),
    )


def publish_feed(frames: DataFrame, topic_path: str, checkpoint: str, message: Callable[[Column], Column] = message_value,
                 trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of frames to a topic of files, until stopped.

    Each micro-batch decodes its frames once and commits messages and rejects
    together in the sink's log.  A stop or crash at any point neither loses nor
    repeats one.  ``trigger`` defaults to a micro-batch every 10 seconds.
    """
    return (
        outcomes(frames, message).writeStream.format("parquet").partitionBy("outcome")
        .option("path", topic_path).option("checkpointLocation", checkpoint)
        .trigger(**trigger or {"processingTime": "10 seconds"}).start()
    )


def publish_feed_to_kafka(frames: DataFrame, quarantine_path: str, checkpoint: str, message: Callable[[Column], Column] = message_value,
                          trigger: dict | None = None, fmt: str = "kafka", **options) -> StreamingQuery:
    """Publish a stream of frames to a Kafka topic, named with its servers in ``options``, until stopped.

    Rejects go to ``quarantine_path`` in a partition per micro-batch.  Kafka has no
    commit that spans a micro-batch: one that is executed again after a crash sends its
    messages twice, as a producer's retry does.
    """
    def publish(batch: DataFrame, epoch: int) -> None:
        with Staging(batch.sparkSession) as stage:
            staged = stage.table(outcomes(batch, message))
            rejects = staged.where(F.col("outcome") == REJECT).withColumn("batch_id", F.lit(epoch).cast("long"))
            write_partitioned(rejects, quarantine_path, "batch_id")
            write_topic(staged.where(F.col("outcome") == MESSAGE), fmt=fmt, **options)

    writer = frames.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer.trigger(**trigger or {"processingTime": "10 seconds"}).start()


def published(spark: SparkSession, topic_path: str, outcome: str = MESSAGE) -> DataFrame:
    """Messages, or rejects, that a topic of files holds."""
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(topic_path).where(F.col("outcome") == outcome)


def published_stream(spark: SparkSession, topic_path: str) -> DataFrame:
    """Messages of a topic of files as a stream, in the order of their publication.

    All that is new is read at once: parts of one published micro-batch must not follow each other.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(topic_path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)  # a reader may start before the first message
    return spark.readStream.schema(PUBLISHED_SCHEMA).parquet(topic_path).where(F.col("outcome") == MESSAGE)


def ingest_feed_stream(frames: DataFrame, topic_path: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Publish what there is of a stream of frames and return all messages: ``frame_id, value``."""
    publish_feed(frames, topic_path, checkpoint, trigger=trigger or {"availableNow": True}).awaitTermination()
    messages = published(frames.sparkSession, topic_path)
    return messages.select(F.col("offset").alias("frame_id"), F.col("value").cast("string").alias("value"))
