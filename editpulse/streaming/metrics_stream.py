"""The metric job as a stream: 10-second event-time windows rolled into minutes.

Topic records are decoded with the narrow metric schema, canaries are dropped
*before* the watermark (so they never advance event time), records repeated
at one (topic, partition, offset) are dropped within the watermark, and two
chained aggregations in append mode build the window partials: first per
(window, domain), then per window with the domain count map.  Windows are
epoch-aligned and keyed by their end, on which the watermark is declared.  State is
bounded by the open windows times their domains.  Closed partials are
appended once to a day-partitioned Parquet sink; the checkpoint and the
sink's own commit log make a restart add nothing twice.  Minutes are the
rollup of the sink, so they can be read at any time.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from editpulse.functions import json as J
from editpulse.functions import metrics as M
from editpulse.functions import time as TM
from editpulse.operators import changes as C
from editpulse.operators import metrics as MX
from editpulse.schema import COUNTER_COLUMNS, METRIC_COLUMNS, METRIC_JSON_SCHEMA
from editpulse.sources.topic import RECORD_KEY

WINDOW_SECONDS = 10
DELAY_SECONDS = 10
PARTIAL_COLUMNS = ["window_start", "dt", "date", *COUNTER_COLUMNS, "domain_count"]
PARTIAL_SCHEMA = (
    "window_start timestamp, dt timestamp, change_count bigint, human_count bigint, bot_count bigint, "
    "bytes_changed bigint, domain_count map<string,bigint>, date date"
)


def stream_facts(topic_stream: DataFrame, window_seconds: int = WINDOW_SECONDS, delay_seconds: int = DELAY_SECONDS,
                 strict: bool = False) -> DataFrame:
    """Kept changes of a topic stream keyed by their window end, with a watermark.

    The watermark is declared on the end of each change's window with a
    delay of window + tolerated disorder.  A window [s, s + w) then closes,
    and its late changes are dropped, exactly when the largest event time
    seen reaches s + w + delay -- for the de-duplication and for both
    aggregations alike.  Canaries are filtered before the watermark, so a
    canary's time never closes a window.  With ``strict`` an undecodable value
    stops the stream; otherwise it is skipped.
    """
    if delay_seconds % window_seconds:
        raise ValueError("the tolerated disorder must be a multiple of the window size")
    decoded = J.decode_once(F.col("value").cast("string"), METRIC_JSON_SCHEMA)
    d = topic_stream.select(*RECORD_KEY, "value", decoded.alias("c"))
    d = d.withColumn("ok", (C.usable_or_fail if strict else C.usable)(F.col("c"), F.col("value")))
    c = F.col("c")
    facts = d.where("ok").select(
        *RECORD_KEY,
        *C.fact_columns(c["timestamp"], c["bot"], c["server_name"], c["length"], c["meta"]["domain"]),
    )
    start = TM.floor_seconds(F.col("seconds"), window_seconds)
    facts = C.drop_canaries(facts).withColumn("window_end", F.timestamp_seconds(start + F.lit(window_seconds)))
    # per micro-batch audit of the changes read, reported in the query progress
    facts = facts.observe(
        "changes_read",
        F.count(F.lit(1)).alias("changes"),
        F.min("window_end").alias("min_window_end"),
        F.max("window_end").alias("max_window_end"),
    )
    watermarked = facts.withWatermark("window_end", f"{window_seconds + delay_seconds} seconds")
    return watermarked.dropDuplicatesWithinWatermark(RECORD_KEY)


def window_partials_stream(topic_stream: DataFrame, window_seconds: int = WINDOW_SECONDS, delay_seconds: int = DELAY_SECONDS,
                           strict: bool = False) -> DataFrame:
    """Closed window partials of a topic stream (append mode)."""
    facts = stream_facts(topic_stream, window_seconds, delay_seconds, strict)
    per_domain = facts.groupBy("window_end", "domain").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("bot").alias("bots"), F.sum("bytes").alias("bytes")
    )
    windows = per_domain.groupBy("window_end").agg(
        F.sum("n").alias("n"),
        F.sum("bots").alias("bots"),
        F.sum("bytes").alias("bytes"),
        M.sorted_count_map(F.col("domain"), F.col("n")).alias("domain_count"),
    )
    start = TM.epoch_seconds(F.col("window_end")) - F.lit(window_seconds)
    windows = windows.observe(
        "windows_emitted",
        F.count(F.lit(1)).alias("windows"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("changes"),
        F.max("window_end").alias("max_window_end"),
    )
    return windows.select(
        F.timestamp_seconds(start).alias("window_start"),
        TM.minute_of(start).alias("dt"),
        TM.day_of(start).alias("date"),
        F.col("n").cast("long").alias("change_count"),
        (F.col("n") - F.col("bots")).cast("long").alias("human_count"),
        F.col("bots").cast("long").alias("bot_count"),
        F.col("bytes").cast("long").alias("bytes_changed"),
        "domain_count",
    )


@dataclass
class StreamReport:
    """What a run of a stream has done so far."""

    batches: int = 0
    rows_read: int = 0
    rows_dropped_late: int = 0
    changes_kept: int = 0
    windows_emitted: int = 0


class StreamCounts(StreamingQueryListener):
    """Adds up every micro-batch of every stream as it ends; Spark itself keeps only the last ones."""

    def __init__(self):
        self.reports: defaultdict[str, StreamReport] = defaultdict(StreamReport)
        self.ended: defaultdict[str, Event] = defaultdict(Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress, total = event.progress, self.reports[str(event.progress.runId)]
        observed = lambda name, field: getattr(progress.observedMetrics.get(name), field, None) or 0
        total.batches += 1
        total.rows_read += progress.numInputRows
        total.rows_dropped_late += sum(operator.numRowsDroppedByWatermark for operator in progress.stateOperators)
        total.changes_kept += observed("changes_read", "changes")
        total.windows_emitted += observed("windows_emitted", "windows")

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


@cache
def stream_counts(spark: SparkSession) -> StreamCounts:
    """The counts of a session's streams, kept from the first call on."""
    counts = StreamCounts()
    spark.streams.addListener(counts)
    return counts


def report(query) -> StreamReport:
    """Totals over all micro-batches of a run that :func:`run_window_sink` started: rows read, late drops, observed counts."""
    counts, run = stream_counts(SparkSession.active()), str(query.runId)
    if not query.isActive:
        counts.ended[run].wait(60)  # the last counts arrive shortly after the end
    return counts.reports[run]


def start_with_state_partitions(writer, spark: SparkSession, state_partitions: int | None):
    """Start a streaming query with ``state_partitions`` shuffle partitions.

    A stateful query keeps one state store per shuffle partition and fixes
    their number in its checkpoint at the first start, so size it to the
    expected state (windows open x domains), not to the batch jobs.
    """
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def run_window_sink(partials: DataFrame, sink_path: str, checkpoint: str, available_now: bool = True,
                    state_partitions: int | None = None):
    """Append closed partials to a day-partitioned Parquet sink with a checkpoint.

    With ``available_now`` the query drains what is available and stops;
    otherwise it runs on a 10-second trigger until stopped.
    """
    writer = (
        partials.writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("date")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    stream_counts(partials.sparkSession)
    query = start_with_state_partitions(writer, partials.sparkSession, state_partitions)
    if available_now:
        query.awaitTermination()
    return query


def read_partials(spark: SparkSession, sink_path: str) -> DataFrame:
    return spark.read.schema(PARTIAL_SCHEMA).parquet(sink_path).select(*PARTIAL_COLUMNS)


def minutes_from_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """Minute table of the partial sink: partials of each minute added up."""
    partials = read_partials(spark, sink_path)
    return MX.rollup_metrics(partials, ["dt"], sanitize=False).select(*METRIC_COLUMNS)


def minute_metrics_stream(spark: SparkSession, topic_stream: DataFrame, sink_path: str, checkpoint: str,
                          state_partitions: int | None = None):
    """Run the streaming metric job to the sink; return (minute table, report)."""
    query = run_window_sink(window_partials_stream(topic_stream), sink_path, checkpoint, state_partitions=state_partitions)
    return minutes_from_sink(spark, sink_path), report(query)
