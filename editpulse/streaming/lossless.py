"""Minute metrics of a live topic without loss.

A window closes once the slowest topic partition is past it, so a partition that
lags behind the others loses nothing.  Partitions that have fallen silent are not
waited for.  Changes that still come too late go to a table of their own, and the
minutes add up both.

Spark's watermark follows the fastest partition of a source and drops late rows.
Here each micro-batch therefore carries the open windows and every partition's
progress to the next one in small tables.  A micro-batch counts from its commit on:
one that is stopped before is executed again and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from editpulse.functions import metrics as M
from editpulse.functions import time as TM
from editpulse.operators import changes as C
from editpulse.operators import metrics as MX
from editpulse.plans import store as ST
from editpulse.schema import COUNTER_COLUMNS, METRIC_COLUMNS
from editpulse.session import Staging
from editpulse.sources.layers import LayeredTable
from editpulse.sources.store import path_exists
from editpulse.sources.topic import RECORD_KEY
from editpulse.streaming.metrics_stream import DELAY_SECONDS, PARTIAL_COLUMNS, PARTIAL_SCHEMA, WINDOW_SECONDS
from editpulse.streaming.store_stream import merge_name

IDLE_SECONDS = 65
# Before any event time: the progress of a partition without kept changes.
NEVER = -(2**62)

# Per topic partition: last offset read, time of its last record at the broker, and largest event time.
MARKS_SCHEMA = "topic string, partition int, end_offset bigint, heard_micros bigint, event_seconds bigint"
CLOSED_SCHEMA = "until bigint"
LATE_SCHEMA = (
    "topic string, partition int, offset bigint, broker_time timestamp, seconds bigint, bot boolean, domain string, "
    "bytes bigint, value binary"
)


def slowest(marks: list[tuple], idle_seconds: int = IDLE_SECONDS) -> int:
    """The lowest event time among the partitions heard within ``idle_seconds`` of the last record."""
    last = max((heard for *_, heard, _ in marks), default=0)
    return min((seconds for *_, heard, seconds in marks if last - heard <= idle_seconds * 1_000_000), default=NEVER)


class LosslessMinutes:
    """The tables that the stream keeps below ``home``."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home = spark, home
        self.progress = LayeredTable(spark, f"{home}/progress")

    def absorb(self, batch: DataFrame, name: str) -> None:
        """Add a micro-batch of topic records; one whose ``name`` is committed already adds nothing.

        A partition's records must come in order of their offsets, as topics
        deliver them: those up to the last offset read are repeats.
        """
        if self.progress.holds(name):
            return
        before = self.progress.read_last("marks", MARKS_SCHEMA).collect()  # one row per topic partition
        closed = self._closed_until()
        with Staging(self.spark) as stage:
            changes = stage.table(self._changes(batch.where(ST.beyond(before)), closed))
            event_seconds = F.coalesce(F.max(F.when(F.col("kept"), F.col("seconds"))), F.lit(NEVER))
            read = changes.groupBy("topic", "partition").agg(F.max("offset"), F.max(F.unix_micros("broker_time")), event_seconds).collect()
            marks = {(topic, partition): tuple(progress) for topic, partition, *progress in before}
            for topic, partition, *progress in read:
                marks[topic, partition] = tuple(map(max, progress, marks.get((topic, partition), progress)))
            marks = [(*key, *progress) for key, progress in marks.items()]
            on_time = MX.window_metrics_from_facts(changes.where("kept AND NOT late"), WINDOW_SECONDS)
            windows = MX.rollup_metrics(self._open().unionByName(on_time), ["window_start"], sanitize=False)
            late = changes.where("late").drop("kept", "late")
            self._commit(name, stage.table(MX.stamp_windows(windows)), late, marks, max(closed, slowest(marks)))

    def close(self) -> None:
        """Emit the windows still open, at a final stop.  Should the stream go on later, their changes are late."""
        last = self._open().agg(F.max(TM.epoch_seconds(F.col("window_start")))).first()[0]
        if last is not None:
            marks = [tuple(mark) for mark in self.progress.read_last("marks", MARKS_SCHEMA).collect()]
            nothing = self.spark.createDataFrame([], LATE_SCHEMA)
            self._commit(self.progress.next_name("close"), self._open(), nothing, marks, last + WINDOW_SECONDS + DELAY_SECONDS)

    def windows(self) -> DataFrame:
        """Closed windows, each emitted once."""
        return self._output("windows", PARTIAL_SCHEMA).select(*PARTIAL_COLUMNS)

    def late(self) -> DataFrame:
        """All changes whose window had closed before they came, with their message."""
        return self._output("late", LATE_SCHEMA)

    def minutes(self) -> DataFrame:
        """One row per minute of closed windows and late changes; ``late_count`` counts the latter."""
        late = MX.minute_metrics_from_facts(self.late()).withColumn("late_count", F.col("change_count"))
        both = self.windows().select(*METRIC_COLUMNS, F.lit(0).cast("long").alias("late_count")).unionByName(late)
        counters = {c: F.col(c) for c in [*COUNTER_COLUMNS, "late_count"]}
        return MX.rollup_metrics(both, ["dt"], counters, sanitize=False).select(*METRIC_COLUMNS, "late_count")

    def _changes(self, records: DataFrame, closed: int) -> DataFrame:
        """Each record once, whether it is a kept change, and whether its window has closed; late ones keep their message."""
        facts = C.flat_topic_facts(records.withColumn("message", F.col("value")), extra=["broker_time", "message"])
        kept = F.col("ok") & ~M.is_canary(F.col("meta_domain"))
        late = kept & (TM.floor_seconds(F.col("seconds"), WINDOW_SECONDS) + WINDOW_SECONDS + DELAY_SECONDS <= closed)
        message = F.when(late, F.col("message")).alias("value")
        return facts.select(*RECORD_KEY, "broker_time", "seconds", "bot", "domain", "bytes", message, kept.alias("kept"), late.alias("late")).distinct()

    def _open(self) -> DataFrame:
        return self.progress.read_last("open", PARTIAL_SCHEMA).select(*PARTIAL_COLUMNS)

    def _closed_until(self) -> int:
        row = self.progress.read_last("closed", CLOSED_SCHEMA).first()
        return row.until if row else NEVER

    def _commit(self, name: str, windows: DataFrame, late: DataFrame, marks: list[tuple], closed: int) -> None:
        now = self.progress.snapshot()
        is_closed = TM.epoch_seconds(F.col("window_start")) + WINDOW_SECONDS + DELAY_SECONDS <= closed
        for output, rows in {"windows": windows.where(is_closed), "late": late}.items():
            rows.write.mode("overwrite").parquet(f"{self.home}/{output}/step={now.last + 1}")
        self.progress.add(
            name,
            open=windows.where(~is_closed).coalesce(1),
            marks=self.spark.createDataFrame(marks, MARKS_SCHEMA).coalesce(1),
            closed=self.spark.createDataFrame([(closed,)], CLOSED_SCHEMA).coalesce(1),
        )
        if len(now.layers) >= ST.MOST_LAYERS:
            state = {"open": PARTIAL_SCHEMA, "marks": MARKS_SCHEMA, "closed": CLOSED_SCHEMA}
            self.progress.compact({part: (schema, lambda _, part=part, schema=schema: self.progress.read_last(part, schema)) for part, schema in state.items()})

    def _output(self, name: str, schema: str) -> DataFrame:
        """Rows of the committed micro-batches."""
        path = f"{self.home}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, step bigint").parquet(path)
        return rows.where(F.col("step") <= self.progress.snapshot().last).drop("step")


def lossless_minutes_stream(topic_stream: DataFrame, home: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the tables of :class:`LosslessMinutes` up to date with a topic, until stopped.

    Started again over the same ``home``, the stream goes on where it was.
    ``trigger`` defaults to a micro-batch every 10 seconds; with
    ``{"availableNow": True}`` the stream ends once it has read what is there.
    """
    spark, checkpoint = topic_stream.sparkSession, f"{home}/checkpoint"
    tables = LosslessMinutes(spark, home)
    writer = topic_stream.writeStream.foreachBatch(lambda batch, epoch: tables.absorb(batch, merge_name(spark, checkpoint, epoch)))
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger or {"processingTime": "10 seconds"}).start()
