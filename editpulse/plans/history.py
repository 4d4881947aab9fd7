"""One history of all change events, merged from the topic, feed captures and the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editpulse.functions import metrics as M
from editpulse.functions import time as TM
from editpulse.operators import changes as C
from editpulse.plans.ingest import decode_payloads
from editpulse.schema import LENGTH_TYPE
from editpulse.session import Staging, dataset_path
from editpulse.sources.feed import feed_payloads
from editpulse.sources.store import replace_table
from editpulse.sources.tables import read_table
from editpulse.sources.topic import RECORD_KEY

SOURCES = ["topic", "feed", "archive"]
FIELDS = ["seconds", "server_name", "user", "bot", "bytes"]
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField("length", LENGTH_TYPE),
        T.StructField("meta", T.StructType([T.StructField("id", T.StringType()), T.StructField("domain", T.StringType())])),
    ]
)


def event_columns(c: Column, source: str) -> list[Column]:
    """The id and compared fields of a change struct, defaults filled in."""
    return [
        F.lit(source).alias("source"),
        c["meta"]["id"].alias("event_id"),
        c["meta"]["domain"].alias("meta_domain"),
        F.coalesce(c["timestamp"], F.lit(0).cast("long")).alias("seconds"),
        F.coalesce(c["server_name"], F.lit("")).alias("server_name"),
        F.coalesce(c["user"], F.lit("")).alias("user"),
        F.coalesce(c["bot"], F.lit(False)).alias("bot"),
        M.byte_delta(c["length"]).alias("bytes"),
    ]


def topic_events(topic: DataFrame) -> DataFrame:
    """Decodable topic records, each position once."""
    decoded = C.decoded_topic(topic, EVENT_SCHEMA).where("ok")
    return decoded.select(*RECORD_KEY, *event_columns(F.col("c"), "topic")).distinct().drop(*RECORD_KEY)


def feed_events(frames: DataFrame) -> DataFrame:
    """Accepted payloads of captured frames, one per frame."""
    return decode_payloads(feed_payloads(frames)).where("ok").select(*event_columns(F.col("c"), "feed"))


def archive_events(archive: DataFrame) -> DataFrame:
    """All rows of a typed archive."""
    return archive.select(F.struct(*[f.name for f in EVENT_SCHEMA.fields]).alias("c")).select(*event_columns(F.col("c"), "archive"))


def merge_events(events: DataFrame) -> DataFrame:
    """One row per event id: the greatest value of each field, so that a known one beats a missing one.

    Neither the order of the events nor repeats change anything but the counts.
    """
    counts = [F.count_if(F.col("source") == s).alias(f"{s}_copies") for s in SOURCES]
    merged = events.groupBy("event_id").agg(*[F.max(c).alias(c) for c in FIELDS], *counts)
    return merged.select("event_id", TM.seconds_to_time(F.col("seconds")).alias("event_time"), *FIELDS[1:], *[f"{s}_copies" for s in SOURCES])


def write_history(events: DataFrame, history_path: str, unnamed_path: str) -> DataFrame:
    """Merge ``events`` into a day-partitioned history, with events that have no id in a table of their own.

    Canaries and events without a possible time are left out.  Both tables are replaced as a whole.
    """
    kept = C.drop_canaries(events.where(TM.representable(F.col("seconds")))).drop("meta_domain")
    named = F.coalesce(F.col("event_id") != "", F.lit(False))
    with Staging(events.sparkSession) as stage:
        kept = stage.table(kept)
        kept.where(~named).drop("event_id").write.mode("overwrite").parquet(unnamed_path)
        merged = merge_events(kept.where(named))
        history = replace_table(merged.withColumn("date", TM.ts_day(F.col("event_time"))), history_path)
    return history.drop("date")


def change_history(spark: SparkSession, base_dir: str, history_path: str | None = None, unnamed_path: str | None = None) -> DataFrame:
    """The merged history of the topic, the captured frames and the change archive."""
    events = topic_events(read_table(spark, base_dir, "topic_records"))
    events = events.union(feed_events(read_table(spark, base_dir, "feed_frames")))
    events = events.union(archive_events(read_table(spark, base_dir, "change_archive")))
    home = lambda part: dataset_path(spark, "change_history", base_dir, part)
    return write_history(events, history_path or home("history"), unnamed_path or home("unnamed"))
