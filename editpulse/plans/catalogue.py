"""A current catalogue of all pages, kept up to date from new topic records alone.

What is stored is one row per page revision, and one per page with its last
deletion and restoration.  All their columns are greatest values, so rows of
different runs add up in any order and repeats change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editpulse.functions import time as TM
from editpulse.operators import changes as C
from editpulse.plans import store as ST
from editpulse.schema import LENGTH_TYPE, METRIC_JSON_SCHEMA, REVISION_TYPE
from editpulse.session import fresh_path
from editpulse.sources.layers import LayeredTable
from editpulse.sources.tables import read_table

PAGE = ["server_name", "title"]
PAGE_JSON_SCHEMA = T.StructType(
    [f for f in METRIC_JSON_SCHEMA.fields if f.name != "length"]
    + [T.StructField(name, T.StringType()) for name in ("title", "user", "log_action")]
    + [T.StructField("length", LENGTH_TYPE), T.StructField("revision", REVISION_TYPE)]
)
GREATEST = ["seconds", "user", "size", "deleted", "restored"]
REVISIONS_SCHEMA = (
    "server_name string, title string, revision bigint, seconds bigint, user string, size bigint, deleted bigint, restored bigint"
)


def add_up_revisions(rows: DataFrame) -> DataFrame:
    """One row per page and revision, which is null for changes without one."""
    return rows.groupBy(*PAGE, "revision").agg(*[F.max(c).alias(c) for c in GREATEST])


def page_revisions(topic: DataFrame) -> DataFrame:
    """Revisions, deletions and restorations of pages in topic records."""
    c = F.col("c")
    kept = C.drop_canaries(C.decoded_topic(topic, PAGE_JSON_SCHEMA).where("ok"), c["meta"]["domain"])
    text = lambda field: F.coalesce(c[field], F.lit("")).alias(field)
    seconds = F.coalesce(c["timestamp"], F.lit(0).cast("long"))
    acted = lambda action: F.when(c["log_action"] == action, seconds)
    return add_up_revisions(kept.select(
        text("server_name"), text("title"), c["revision"]["new"].alias("revision"), seconds.alias("seconds"), text("user"),
        F.coalesce(c["length"]["new"], F.lit(0).cast("long")).alias("size"),
        acted("delete").alias("deleted"), acted("restore").alias("restored"),
    ))


def catalogue(revisions: DataFrame) -> DataFrame:
    """One row per page that has a revision: the latest one, how many there were, and whether the page is deleted now."""
    latest = F.max(F.when(F.col("revision").isNotNull(), F.struct("revision", "seconds", "user", "size")))
    pages = revisions.groupBy(*PAGE).agg(
        latest.alias("latest"), F.count("revision").alias("revisions"), F.max("deleted").alias("deleted"), F.max("restored").alias("restored")
    )
    deleted = F.col("deleted") > F.greatest("latest.seconds", "restored")  # greatest() passes over nulls
    return pages.where("latest IS NOT NULL").select(
        *PAGE, "latest.revision", TM.seconds_to_time(F.col("latest.seconds")).alias("changed_at"), "latest.user", "latest.size",
        "revisions", F.coalesce(deleted, F.lit(False)).alias("deleted"),
    )


def update_catalogue(spark: SparkSession, topic: DataFrame, path: str) -> DataFrame:
    """Add the topic records that no earlier run has read to the catalogue at ``path``, and return it.

    Revisions and end offsets are committed together: a run that fails before is
    repeated as a whole.
    """
    table = LayeredTable(spark, path)
    new = topic.where(ST.beyond(ST.committed_offsets(spark, path)))
    ends = new.groupBy("topic", "partition").agg(F.max("offset").alias("end_offset")).collect()  # one row per topic partition
    if ends:
        offsets = spark.createDataFrame(ends, ST.OFFSETS_SCHEMA)
        table.add(table.next_name("run"), revisions=page_revisions(new.where(~ST.beyond(ends))), offsets=offsets)
    if len(table.snapshot().layers) >= ST.MOST_LAYERS:
        table.compact({"revisions": (REVISIONS_SCHEMA, add_up_revisions), "offsets": (ST.OFFSETS_SCHEMA, ST.last_offsets)})
    return catalogue(add_up_revisions(table.read("revisions", REVISIONS_SCHEMA)))


def page_catalogue(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The catalogue of the topic's pages; with the ``path`` of an earlier run only new records are read."""
    return update_catalogue(spark, read_table(spark, base_dir, "topic_records"), path or fresh_path(spark, "page_catalogue"))
