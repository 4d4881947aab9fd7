"""The lossless minute stream against plain Python, on invented changes of three partitions."""

import random

import pytest

from editpulse.operators import changes as C
from editpulse.operators import metrics as MX
from editpulse.streaming.lossless import LosslessMinutes, lossless_minutes_stream
from tests.builders import T0, topic_df, utc
from tests.compare import spark_rows
from tests.test_streaming import FileTopic, ev


def records(spark, rows):
    """Topic records from ``(partition, offset, broker second, change)``."""
    parts = [topic_df(spark, [change], partition, offset, [T0 + at]) for partition, offset, at, change in rows]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.coalesce(1)


def starts(tables):
    return sorted((r.window_start - utc(T0)).total_seconds() for r in tables.windows().collect())


def batch_minutes(topic):
    return spark_rows(MX.minute_metrics_from_facts(C.topic_facts(topic)))


def expected_late(batches):
    """Offsets of late changes by the rule, one micro-batch after the other."""
    marks, closed, late = {}, -(10**9), set()
    for batch in batches:
        for partition, offset, _, change in batch:
            if isinstance(change, dict) and (change["timestamp"] - T0) // 10 * 10 + 20 <= closed and not change.get("meta"):
                late.add((partition, offset))
        for partition, _, at, change in batch:
            heard, seconds = marks.get(partition, (-1, -(10**9)))
            if isinstance(change, dict) and not change.get("meta"):
                seconds = max(seconds, change["timestamp"] - T0)
            marks[partition] = (max(heard, at), seconds)
        last = max(heard for heard, _ in marks.values())
        closed = max(closed, min(seconds for heard, seconds in marks.values() if last - heard <= 65))
    return late


def test_random_batches(spark, scratch):
    rng, offsets, rows = random.Random(4), [0, 0, 0], []
    for at in range(0, 400, 5):
        partition = rng.choice([0, 0, 1, 2] if at < 150 else [0, 1])  # the third falls silent
        change = rng.choice([ev(at - rng.choice([0, 1, 9, 70, 200]), f"{partition}.x")] * 8 + [None, "{bad", ev(at + 900, meta={"domain": "Canary"})])
        rows.append((partition, offsets[partition], at, change))
        offsets[partition] += 1
    batches = [rows[i : i + 16] for i in range(0, len(rows), 16)]
    tables = LosslessMinutes(spark, scratch)
    for i, batch in enumerate(batches):
        again = batches[i - 1][-3:] if i else []  # read twice
        tables.absorb(records(spark, again + batch + batch[:2]), f"run@{i}")
        tables.absorb(records(spark, batch), f"run@{i}")  # executed twice
    tables.close()
    want = expected_late(batches)
    assert want and {(r.partition, r.offset) for r in tables.late().collect()} == want
    assert len(starts(tables)) == len(set(starts(tables)))
    minutes = tables.minutes()
    assert spark_rows(minutes.drop("late_count")) == batch_minutes(records(spark, rows))
    assert sum(r.late_count for r in minutes.collect()) == len(want)


def test_slow_partition_is_waited_for(spark, scratch):
    tables = LosslessMinutes(spark, scratch)
    tables.absorb(records(spark, [(0, 0, 60, ev(60)), (1, 0, 60, ev(0))]), "run@0")
    assert starts(tables) == []
    tables.absorb(records(spark, [(0, 1, 70, ev(70)), (1, 1, 70, ev(9)), (1, 2, 71, ev(20))]), "run@1")
    assert starts(tables) == [0] and tables.late().count() == 0


@pytest.mark.parametrize("silence, closed", [(65, []), (66, [0])])
def test_silent_partition_holds_nothing_back(spark, scratch, silence, closed):
    tables = LosslessMinutes(spark, scratch)
    tables.absorb(records(spark, [(0, 0, 0, ev(1)), (1, 0, 0, ev(1)), (0, 1, silence, ev(29))]), "run@0")
    assert starts(tables) == closed


def test_stop_before_commit_and_restart(spark, scratch, monkeypatch):
    """A micro-batch that fails after its outputs are written counts once; a stream closed for good may go on."""
    topic = FileTopic(spark, scratch)
    run = lambda: lossless_minutes_stream(topic.stream(), f"{scratch}/home", {"availableNow": True}).awaitTermination()
    topic.add([ev(1), ev(2), ev(45)])
    run()
    topic.add([ev(3), ev(90)])
    tables = LosslessMinutes(spark, f"{scratch}/home")
    with monkeypatch.context() as patch:
        def fail(*args, **parts):
            raise RuntimeError("stopped")

        patch.setattr("editpulse.sources.layers.LayeredTable.add", fail)
        with pytest.raises(Exception):
            run()
    assert starts(tables) == [0] and tables.late().count() == 0
    tables.close()
    run()
    tables.close()
    topic.add([ev(91), ev(300)])
    run()
    tables.close()
    assert starts(tables) == [0, 40, 90, 300]
    assert sorted(r.seconds - T0 for r in tables.late().collect()) == [3, 91]
    values = [ev(1), ev(2), ev(45), ev(3), ev(90), ev(91), ev(300)]
    assert spark_rows(tables.minutes().drop("late_count")) == batch_minutes(topic_df(spark, values))
