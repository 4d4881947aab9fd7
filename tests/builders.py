"""Small inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt
import json

T0 = 1704067200  # 2024-01-01 00:00:00 UTC

TOPIC_SCHEMA = "topic string, partition int, offset bigint, broker_time timestamp, key binary, value binary"


def utc(seconds: int) -> dt.datetime:
    """Naive UTC datetime, as collected rows hold them."""
    return dt.datetime.fromtimestamp(seconds, tz=dt.timezone.utc).replace(tzinfo=None)


def topic_df(spark, values, partition=0, start_offset=0, broker_times=None):
    """Topic records holding ``values`` (str, dict or None) at consecutive offsets."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v)
        t = broker_times[i] if broker_times else T0 + i
        rows.append(("changes", partition, start_offset + i, utc(t), None, None if v is None else v.encode()))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def frames_df(spark, frames):
    rows = [(i + 1, "capture-test.sse", utc(T0 + i), f) for i, f in enumerate(frames)]
    return spark.createDataFrame(rows, "frame_id bigint, capture string, received_at timestamp, frame string")


# The eleven invented change events of the golden pipeline.
GOLDEN = [
    {"id": 1, "timestamp": T0 + 1, "server_name": "en.example.org", "bot": False, "length": {"old": 100, "new": 150},
     "meta": {"domain": "en.example.org", "dt": "2024-01-01T00:00:01Z"}},
    {"id": 2, "timestamp": T0 + 9, "server_name": "en.example.org", "bot": True, "length": {"old": 200, "new": 120}},
    {"id": 3, "timestamp": T0 + 10, "server_name": "fr.example.org", "bot": False, "length": {"new": 40}},
    {"id": 4, "timestamp": T0 + 15, "server_name": "en.example.org", "type": "log", "log_params": {"a": [1]}},
    {"id": 5, "timestamp": T0 + 20, "server_name": "en.example.org", "length": {"new": 999}, "meta": {"domain": "canary"}},
    {"id": 6, "timestamp": T0 + 21, "server_name": "en.example.org", "length": {"new": 999}, "meta": {"domain": "CANARY"}},
    {"id": 7, "timestamp": T0 + 59, "server_name": "de.example.org", "bot": True, "length": {"old": 10, "new": 10}},
    {"id": 8, "timestamp": T0 + 60, "server_name": "en.example.org", "bot": False, "length": {"old": 0, "new": 1000}},
    {"id": 9, "timestamp": T0 + 61, "server_name": "a.b_c", "bot": False, "length": {"old": 5, "new": None}},
    {"id": 10, "timestamp": T0 + 62, "server_name": "a_b.c", "bot": True, "length": {"old": 1, "new": 3}},
    {"id": 11, "timestamp": T0 + 185, "server_name": "fr.example.org", "bot": False, "length": {"old": 7, "new": 0}},
]


def as_dicts(df, key):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[d[key]] = d
    return out
