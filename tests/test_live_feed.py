"""Frames published to a topic and added to the store by two streams that are stopped and crash."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from editpulse.plans import store
from editpulse.streaming import ingest_stream as IS
from editpulse.streaming import store_stream as SS
from editpulse.streaming.metrics_stream import run_window_sink, window_partials_stream
from tests.builders import T0, frames_df, topic_df, utc

NOW = {"availableNow": True}


def frame(t, **more):
    return "data: " + json.dumps({"timestamp": T0 + t, "server_name": "a.x", **more})


# Made-up frames: changes, a reject, a canary and a keep-alive.
FRAMES = [frame(1), "data: {bad", frame(5, meta={"domain": "canary"}), ":ok", frame(12), frame(40), frame(45), frame(70), frame(200)]


class Feed:
    def __init__(self, spark, folder):
        self.spark, self.folder, self.frames, self.landed = spark, folder, frames_df(spark, FRAMES), 0

    def land(self, n):
        """The next ``n`` frames arrive."""
        arrived = self.frames.where(F.col("frame_id").between(self.landed + 1, self.landed + n))
        arrived.coalesce(1).write.parquet(f"{self.folder}/frames/{self.landed}")
        self.landed += n

    def stream(self):
        return self.spark.readStream.schema(self.frames.schema).option("recursiveFileLookup", "true").parquet(f"{self.folder}/frames")


def forget_last_commit(checkpoint):
    """Leave the state of a stream that crashed after a micro-batch's work and before its end was noted."""
    last = max(Path(checkpoint, "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    Path(checkpoint, "commits", f".{last.name}.crc").unlink(missing_ok=True)


def test_both_stages_resume(spark, scratch):
    feed = Feed(spark, scratch)
    docs = spark.createDataFrame([("d", utc(T0), 10, {"a_x": 10}, 0, 10, 0)], "doc_id string, dt timestamp, count bigint, domainCount map<string,bigint>, bytesChangedCount bigint, changeCountByHumans bigint, changeCountByBots bigint")
    for n in (5, 2, 2):
        feed.land(n)
        stages = SS.live_feed_to_store(spark, feed.stream(), docs, scratch, {"processingTime": "0 seconds"}, state_partitions=2)
        for stage in stages:
            stage.processAllAvailable()
        for stage in stages:
            stage.stop()
        forget_last_commit(f"{scratch}/storing")
        forget_last_commit(f"{scratch}/publishing")
    stored = {r.dt: r.change_count for r in store.read_minutes(spark, f"{scratch}/store").collect()}
    assert stored == {utc(T0): 14, utc(T0 + 60): 1}  # the window at 200 s is still open


def test_message_format_of_the_caller(spark, scratch):
    feed = Feed(spark, scratch)
    feed.land(9)
    short = lambda c: F.concat_ws("|", c["server_name"], c["timestamp"])
    IS.publish_feed(feed.stream(), f"{scratch}/topic", f"{scratch}/a", short, NOW).awaitTermination()
    want = sorted(f"a.x|{T0 + t}" for t in (1, 12, 40, 45, 70, 200))
    assert sorted(r.value.decode() for r in IS.published(spark, f"{scratch}/topic").collect()) == want
    other = IS.publish_feed_to_kafka(feed.stream(), f"{scratch}/rejects", f"{scratch}/b", short, NOW, fmt="text", path=f"{scratch}/other")
    other.awaitTermination()
    assert sorted(r.value for r in spark.read.text(f"{scratch}/other").collect()) == want
    assert spark.read.parquet(f"{scratch}/rejects").count() == 1


def test_undecodable_topic_value_stops_a_strict_stream(spark, scratch):
    topic_df(spark, [{"timestamp": T0}, None, "{bad"]).write.parquet(f"{scratch}/topic")
    stream = lambda: spark.readStream.schema(topic_df(spark, []).schema).parquet(f"{scratch}/topic")
    run_window_sink(window_partials_stream(stream()), f"{scratch}/sink", f"{scratch}/lenient")
    with pytest.raises(StreamingQueryException, match="undecodable value at changes 0 2"):
        run_window_sink(window_partials_stream(stream(), strict=True), f"{scratch}/strict-sink", f"{scratch}/strict")
