"""Window closing, late rows, canaries, restart and the store streams."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from editpulse.sources.topic import read_topic_stream
from editpulse.streaming import metrics_stream as MS
from editpulse.streaming import store_stream as SS
from tests.builders import GOLDEN, T0, TOPIC_SCHEMA, topic_df, utc


class FileTopic:
    """A folder that receives one Parquet file per micro-batch, in order."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.src = os.path.join(root, "source")
        self.count = 0
        self.offset = 0

    def add(self, values):
        df = topic_df(self.spark, values, start_offset=self.offset)
        self.offset += len(values)
        tmp = os.path.join(self.root, f"tmp-{uuid.uuid4().hex}")
        df.coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.makedirs(self.src, exist_ok=True)
        target = os.path.join(self.src, f"batch-{self.count:04d}.parquet")
        os.rename(os.path.join(tmp, part), target)
        t = 1_700_000_000 + self.count * 10
        os.utime(target, (t, t))
        self.count += 1

    def stream(self):
        return read_topic_stream(self.spark, fmt="parquet", path=self.src, schema=TOPIC_SCHEMA)

    def run(self):
        q = MS.run_window_sink(MS.window_partials_stream(self.stream()), f"{self.root}/sink", f"{self.root}/ckpt")
        return q

    def windows(self):
        if not os.path.isdir(f"{self.root}/sink"):
            return {}
        return {(r.window_start - utc(T0)).total_seconds(): r.change_count
                for r in MS.read_partials(self.spark, f"{self.root}/sink").collect()}


def ev(t, domain="en.example.org", **kw):
    return {"timestamp": T0 + t, "server_name": domain, "bot": False, **kw}


@pytest.fixture()
def ft(spark, scratch):
    return FileTopic(spark, scratch)


def test_window_stays_open(ft):
    ft.add([ev(1), ev(19)])
    ft.run()
    assert ft.windows() == {}


def test_window_closes_at_end_plus_delay(ft):
    ft.add([ev(1), ev(20)])
    ft.run()
    assert ft.windows() == {0: 1}


def test_late_rows(ft):
    for batch in ([ev(1), ev(9)], [ev(25)], [ev(3)], [ev(4), ev(5), ev(12)], [ev(100)]):
        ft.add(batch)
    q = ft.run()
    assert ft.windows() == {0: 3, 10: 1, 20: 1}
    assert MS.report(q).rows_dropped_late >= 1


def test_canary_does_not_advance_event_time(ft):
    ft.add([ev(1), ev(100, meta={"domain": "Canary"})])
    ft.run()
    assert ft.windows() == {}


def test_restart_adds_nothing_twice(spark, ft):
    ft.add(GOLDEN[:7])
    ft.run()
    ft.add(GOLDEN[7:] + [ev(1000)])
    ft.run()
    first = MS.minutes_from_sink(spark, f"{ft.root}/sink").collect()
    ft.run()
    again = MS.minutes_from_sink(spark, f"{ft.root}/sink").collect()
    got = {r.dt: (r.change_count, r.human_count, r.bot_count, r.bytes_changed) for r in again}
    assert got == {utc(T0): (5, 3, 2, 170), utc(T0 + 60): (3, 2, 1, 1007), utc(T0 + 180): (1, 1, 0, 7)}
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))


def test_repeated_offsets_count_once(spark, ft):
    df_vals = [ev(1), ev(2)]
    ft.add(df_vals)
    ft.offset -= 2  # the same two records read again
    ft.add(df_vals + [ev(40)])
    ft.run()
    assert ft.windows() == {0: 2}


def test_rollup_stream_ignores_replayed_partials(spark, scratch):
    rows = [
        ("w1", 1, utc(T0), utc(T0), 2, 1, 1, 10, {"a.b": 2}),
        ("w1", 2, utc(T0 + 10), utc(T0), 1, 1, 0, 5, {"a_b": 1}),
        ("w2", 1, utc(T0), utc(T0), 3, 3, 0, 1, {"c": 3}),
    ]
    schema = ("writer_id string, batch_id bigint, window_start timestamp, dt timestamp, change_count bigint, "
              "human_count bigint, bot_count bigint, bytes_changed bigint, domain_count map<string,bigint>")
    src = f"{scratch}/partials"
    df = spark.createDataFrame(rows, schema).withColumn("date", F.to_date("dt"))
    df.write.parquet(f"{src}/a")
    df.limit(1).write.parquet(f"{src}/b")  # a replayed batch, arriving later
    stream = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true").parquet(src)
    out = SS.minute_rollup_stream(spark, stream, f"{scratch}/table", f"{scratch}/ckpt").collect()
    assert len(out) == 1
    r = out[0]
    assert (r.change_count, r.human_count, r.bot_count, r.bytes_changed) == (6, 5, 1, 16)
    assert dict(r.domain_count) == {"a_b": 3, "c": 3}


def test_report_is_complete_when_spark_keeps_two_progress_entries(spark, ft):
    key = "spark.sql.streaming.numRecentProgressUpdates"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        for start in range(6):
            ft.add([ev(100 * start), ev(1)])  # from the second file on, the last one is late
        r = MS.report(ft.run())
    finally:
        spark.conf.set(key, before)
    assert (r.rows_read, r.changes_kept) == (12, 12)
    still_open = 1
    assert r.rows_dropped_late == 12 - still_open - sum(ft.windows().values()) == 3


def test_report_counts_kept_changes_and_windows(ft):
    ft.add([ev(1), ev(2, meta={"domain": "canary"}), ev(15)])
    ft.add([ev(40)])
    r = MS.report(ft.run())
    assert r.rows_read == 4
    assert r.changes_kept == 3
    assert r.windows_emitted == 2


def test_rollup_stream_restart_counts_once(spark, scratch):
    rows = [
        ("w1", 1, utc(T0), utc(T0), 2, 1, 1, 10, {"a.b": 2}),
        ("w1", 2, utc(T0 + 70), utc(T0 + 60), 1, 1, 0, 5, {"c": 1}),
    ]
    schema = ("writer_id string, batch_id bigint, window_start timestamp, dt timestamp, change_count bigint, "
              "human_count bigint, bot_count bigint, bytes_changed bigint, domain_count map<string,bigint>")
    df = spark.createDataFrame(rows, schema).withColumn("date", F.to_date("dt"))
    src = f"{scratch}/partials"
    stream = lambda: spark.readStream.schema(df.schema).option("recursiveFileLookup", "true").parquet(src)
    args = (f"{scratch}/table", f"{scratch}/ckpt")
    df.limit(1).write.parquet(f"{src}/a")
    SS.minute_rollup_stream(spark, stream(), *args)
    df.write.parquet(f"{src}/b")  # the first partial again (a replay) plus a new one
    SS.minute_rollup_stream(spark, stream(), *args)
    out = {r.dt: r.change_count for r in SS.minute_rollup_stream(spark, stream(), *args).collect()}
    assert out == {utc(T0): 2, utc(T0 + 60): 1}


def test_new_checkpoint_over_an_old_store_adds_its_partials(spark, scratch):
    schema = ("writer_id string, batch_id bigint, window_start timestamp, dt timestamp, change_count bigint, "
              "human_count bigint, bot_count bigint, bytes_changed bigint, domain_count map<string,bigint>")
    for n in (1, 2):
        df = spark.createDataFrame([("w", n, utc(T0), utc(T0), 1, 1, 0, 1, {"a": 1})], schema)
        df.write.parquet(f"{scratch}/partials-{n}")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/partials-{n}")
        out = SS.minute_rollup_stream(spark, stream, f"{scratch}/table", f"{scratch}/checkpoint-{n}")
        assert [r.change_count for r in out.collect()] == [n]


def test_compact_the_stream_sink(spark, ft):
    from editpulse.plans.store import compact_partials

    ft.add([ev(1), ev(15), ev(86400 + 5)])
    ft.add([ev(86400 + 100)])
    ft.run()
    sink = MS.read_partials(spark, f"{ft.root}/sink").withColumn("writer_id", F.lit("s")).withColumn("batch_id", F.lit(0))
    out = compact_partials(sink, f"{ft.root}/compact").collect()
    assert [(r.dt, r.change_count) for r in out] == [(utc(T0), 2)]
