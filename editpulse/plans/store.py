"""Maintaining the minute table: rollups, additive merges, compaction, reconciliation.

The minute table is kept as layers (:mod:`editpulse.sources.layers`): each merge
adds its minutes as a layer of its own, together with the partial keys or topic
offsets it covers, and one commit makes them visible.  A retry after a crash
therefore neither loses nor repeats a change.  Readers add up the layers, which
are compacted each time ``MOST_LAYERS`` have gathered.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from editpulse.functions import time as TM
from editpulse.operators import changes as C
from editpulse.operators import metrics as MX
from editpulse.plans.panels import metric_scan_docs
from editpulse.schema import COUNTER_COLUMNS, METRIC_COLUMNS
from editpulse.session import Staging, dataset_path, fresh_path
from editpulse.sources.layers import LayeredTable
from editpulse.sources.store import metrics_as_docs, replace_table
from editpulse.sources.tables import read_table

MINUTES_SCHEMA = (
    "dt timestamp, change_count bigint, human_count bigint, bot_count bigint, bytes_changed bigint, "
    "domain_count map<string,bigint>"
)
PARTIAL_KEY = ["writer_id", "batch_id", "window_start"]
PARTIAL_KEY_SCHEMA = "writer_id string, batch_id bigint, window_start timestamp"
OFFSETS_SCHEMA = "topic string, partition int, end_offset bigint"
REJECTS_SCHEMA = "topic string, partition int, offset bigint, reason string"
# Layers after which a merge compacts the table, so that no merge reads more of them.
MOST_LAYERS = 50


def with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date", TM.ts_day(F.col("dt")))


def add_layer(table: LayeredTable, name: str, **parts: DataFrame) -> bool:
    """Add a layer to a minute table, and compact the table when many have gathered."""
    added = table.add(name, **parts)
    if len(table.snapshot().layers) >= MOST_LAYERS:
        compact(table)
    return added


def merge_minutes(spark: SparkSession, table_path: str, delta: DataFrame, name: str | None = None) -> bool:
    """Add minute rows ``delta`` to the table at ``table_path``.

    ``name`` says what is added; a second merge of the same name adds nothing
    and returns False.  Without a name every call adds its rows.  Names that end in
    ``@`` and a number (``stream@7``) must count up.
    """
    table = LayeredTable(spark, table_path)
    return add_layer(table, name or table.next_name("merge"), minutes=delta.select(*METRIC_COLUMNS))


def add_up_minutes(layers: DataFrame) -> DataFrame:
    return MX.rollup_metrics(layers, ["dt"], sanitize=False).select(*METRIC_COLUMNS)


def read_minutes(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per minute: the sum of all merges."""
    return add_up_minutes(LayeredTable(spark, table_path).read("minutes", MINUTES_SCHEMA))


def last_offsets(offsets: DataFrame) -> DataFrame:
    return offsets.groupBy("topic", "partition").agg(F.max("end_offset").alias("end_offset"))


def compact(table: LayeredTable) -> None:
    """Add up the layers of a minute table; merges may go on meanwhile.

    Keys of merged partials are kept in order of their window, so that a merge
    reads only those near its own.
    """
    table.compact({
        "minutes": (MINUTES_SCHEMA, add_up_minutes),
        "partials": (PARTIAL_KEY_SCHEMA, lambda keys: keys.repartitionByRange("window_start").sortWithinPartitions("window_start")),
        "offsets": (OFFSETS_SCHEMA, last_offsets),
        "rejects": (REJECTS_SCHEMA, lambda rejects: rejects),
    })


def compact_minutes(spark: SparkSession, table_path: str) -> None:
    """Compact the minute table at ``table_path`` now."""
    compact(LayeredTable(spark, table_path))


# ------------------------------------------------------------ window partials

def minute_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window partials to one minute row per dt, replayed partials once."""
    return MX.rollup_partials(read_table(spark, base_dir, "window_partials"))


def compact_partials(partials: DataFrame, table_path: str) -> DataFrame:
    """Write the closed days of window partials as one minute row per dt, a partition per day.

    A day is closed when it is earlier than the day of the latest window.
    The table is replaced as a whole, so running again with no new partials
    gives the same rows.  Works on any partials: an appended
    table or a streaming sink read through its commit log.
    """
    last_day = partials.agg(F.max(TM.ts_day(F.col("window_start"))).alias("d")).first()["d"]
    closed = partials.where(TM.ts_day(F.col("window_start")) < F.lit(last_day).cast("date"))
    return replace_table(with_date(MX.rollup_partials(closed)), table_path).select("date", *METRIC_COLUMNS)


def compact_closed_days(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Closed days of the appended window partials compacted into their own day-partitioned table."""
    partials = read_table(spark, base_dir, "window_partials")
    return compact_partials(partials, table_path or dataset_path(spark, "compact_closed_days", base_dir))


def reconcile_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored minute totals against the rollup of window partials, per dt."""
    docs = read_table(spark, base_dir, "metric_docs")
    stored = docs.groupBy("dt").agg(F.coalesce(F.sum("count"), F.lit(0).cast("long")).alias("stored"))
    rolled = MX.rollup_partials(read_table(spark, base_dir, "window_partials")).select(
        "dt", F.col("change_count").alias("rolled")
    )
    j = stored.join(rolled, "dt", "full_outer")
    zero = F.lit(0).cast("long")
    return j.select(
        "dt",
        F.coalesce("stored", zero).alias("stored"),
        F.coalesce("rolled", zero).alias("rolled"),
        (F.coalesce("stored", zero) - F.coalesce("rolled", zero)).alias("difference"),
    )


# ------------------------------------------------------------ document store

def store_from_docs(docs: DataFrame) -> DataFrame:
    """Stored documents as minute rows: fields summed per dt, nulls 0, null maps empty."""
    scan = metric_scan_docs(docs)
    zero = F.lit(0).cast("long")
    empty = F.create_map().cast("map<string,bigint>")
    return scan.select(
        "dt",
        *[F.coalesce(F.col(c), zero).alias(c) for c in COUNTER_COLUMNS],
        F.coalesce(F.col("domain_count"), empty).alias("domain_count"),
    )


def apply_partials(spark: SparkSession, store_path: str, partials: DataFrame, name: str | None = None) -> None:
    """Merge window partials into the store, each partial at most once.

    Partials that earlier merges hold (by writer, batch and window) are skipped;
    the keys of the others are committed together with their minutes.
    """
    store = LayeredTable(spark, store_path)
    with Staging(spark) as stage:
        partials = stage.table(partials)
        first, last = partials.agg(F.min("window_start"), F.max("window_start")).first()
        # Staged, the keys near these windows have a known size: if it is small, they are broadcast and partials stay in place.
        applied = stage.table(store.read("partials", PARTIAL_KEY_SCHEMA).where(F.col("window_start").between(first, last)))
        fresh = stage.table(partials.join(applied, PARTIAL_KEY, "left_anti"))
        minutes = MX.rollup_partials(fresh).select(*METRIC_COLUMNS)  # leaves out copies
        keys = MX.dedupe_partials(fresh.select(*PARTIAL_KEY))
        add_layer(store, name or store.next_name("partials"), minutes=minutes, partials=keys)


def seed_store(spark: SparkSession, store_path: str, docs: DataFrame) -> None:
    """Initialise a store from exported documents (a no-op once seeded)."""
    merge_minutes(spark, store_path, store_from_docs(docs), "seed")


def metric_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stored documents plus window partials, merged additively and replay-safe.

    ``state_dir`` holds the store between runs; without it each run starts a new one.
    """
    store = state_dir or fresh_path(spark, "metric-store")
    seed_store(spark, store, read_table(spark, base_dir, "metric_docs"))
    apply_partials(spark, store, read_table(spark, base_dir, "window_partials"))
    return metrics_as_docs(read_minutes(spark, store))


def archive_upsert(spark: SparkSession, base_dir: str, state_dir: str | None = None, source: str = "archive") -> DataFrame:
    """Stored documents plus minutes backfilled from the change archive.

    ``source`` names the archive: merging it again changes nothing, and another
    archive needs another name.  ``state_dir`` is as in :func:`metric_upsert`.
    """
    store = state_dir or fresh_path(spark, "metric-store")
    seed_store(spark, store, read_table(spark, base_dir, "metric_docs"))
    archive = read_table(spark, base_dir, "change_archive")
    merge_minutes(spark, store, MX.minute_metrics_from_facts(C.archive_facts(archive)), source)
    return metrics_as_docs(read_minutes(spark, store))


# ------------------------------------------------------------ incremental runs

def committed_offsets(spark: SparkSession, state_dir: str) -> list[Row]:
    """``topic, partition, end_offset`` that committed runs have read up to, one row per topic partition."""
    return last_offsets(LayeredTable(spark, state_dir).read("offsets", OFFSETS_SCHEMA)).collect()


def beyond(offsets: list[Row]) -> Column:
    """True for records after ``offsets``, in literals that a scan can skip files by."""
    later = [(F.col("topic") != o.topic) | (F.col("partition") != o.partition) | (F.col("offset") > o.end_offset) for o in offsets]
    return reduce(Column.__and__, later, F.lit(True))


def run_incremental(spark: SparkSession, topic: DataFrame, state_dir: str) -> bool:
    """One scheduled run: read records beyond the committed offsets and add their minutes.

    Minutes, rejected values and end offsets are committed together.  A run
    that fails before is repeated as a whole, with what the topic holds by then.
    Returns False if there was nothing new.
    """
    table = LayeredTable(spark, state_dir)
    new = topic.where(beyond(committed_offsets(spark, state_dir)))
    ends = new.groupBy("topic", "partition").agg(F.max("offset").alias("end_offset")).collect()
    if not ends:
        return False
    new = new.where(~beyond(ends))  # what arrives from now on is left to the next run
    return add_layer(
        table,
        table.next_name("run"),
        minutes=MX.minute_metrics_from_facts(C.topic_facts(new)).select(*METRIC_COLUMNS),
        rejects=C.topic_rejects(new),
        offsets=spark.createDataFrame(ends, OFFSETS_SCHEMA),
    )


# ------------------------------------------------------------ late repair

def late_backfill_table(
    spark: SparkSession, topic: DataFrame, table_path: str, changes: DataFrame | None = None
) -> DataFrame:
    """Add to a streamed minute table the kept changes the stream did not count.

    The missing part per minute is the batch metric table of the whole topic
    minus the streamed table (counters and per-domain counts).  It is added
    as a layer of its own; rerunning finds nothing missing.  Given the
    facts landed by ``land_changes`` as ``changes``, the repair reads those
    narrow columns instead of parsing every message again.
    """
    facts = C.topic_facts(topic) if changes is None else changes.where(~F.col("canary"))
    full = MX.minute_metrics_from_facts(facts).select(*METRIC_COLUMNS)
    # The difference adds up layers itself, and needs no further shuffle if they lie by minute like the full table.
    streamed = LayeredTable(spark, table_path).read("minutes", MINUTES_SCHEMA).repartition("dt")
    negated = streamed.select(
        "dt",
        *[(-F.col(c)).alias(c) for c in COUNTER_COLUMNS],
        F.transform_values("domain_count", lambda _k, v: -v).alias("domain_count"),
    )
    diff = MX.add_metrics(full, negated)
    missing = diff.select(
        "dt", *COUNTER_COLUMNS,
        F.map_filter("domain_count", lambda _k, v: v != 0).alias("domain_count"),
    ).where((F.col("change_count") != 0) | (F.size("domain_count") > 0) | (F.col("bytes_changed") != 0))
    merge_minutes(spark, table_path, missing, LayeredTable(spark, table_path).next_name("repair"))
    return read_minutes(spark, table_path)


def partial_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window partials whose counters disagree: change count against humans + bots or the histogram sum."""
    from editpulse.functions.metrics import map_value_sum

    p = MX.dedupe_partials(read_table(spark, base_dir, "window_partials"))
    out = p.select(
        "writer_id", "batch_id", "window_start", "change_count",
        (F.col("human_count") + F.col("bot_count")).alias("human_plus_bot"),
        map_value_sum(F.col("domain_count")).alias("domain_sum"),
    )
    return out.where((F.col("change_count") != F.col("human_plus_bot")) | (F.col("change_count") != F.col("domain_sum")))
