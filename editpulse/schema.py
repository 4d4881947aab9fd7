"""Schemas of change records, minute metrics and stored metric documents."""

from __future__ import annotations

from pyspark.sql import types as T

LENGTH_TYPE = T.StructType(
    [T.StructField("old", T.LongType()), T.StructField("new", T.LongType())]
)
REVISION_TYPE = LENGTH_TYPE

META_FIELDS = ["uri", "request_id", "id", "dt", "domain", "stream", "topic"]
META_TYPE = T.StructType(
    [T.StructField(name, T.StringType()) for name in META_FIELDS]
    + [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)

# The 23 top-level fields of a change record, in their declared order.
CHANGE_FIELDS = [
    ("id", T.LongType()),
    ("type", T.StringType()),
    ("title", T.StringType()),
    ("namespace", T.IntegerType()),
    ("comment", T.StringType()),
    ("parsedcomment", T.StringType()),
    ("timestamp", T.LongType()),
    ("user", T.StringType()),
    ("bot", T.BooleanType()),
    ("server_url", T.StringType()),
    ("server_name", T.StringType()),
    ("server_script_path", T.StringType()),
    ("wiki", T.StringType()),
    ("minor", T.BooleanType()),
    ("patrolled", T.BooleanType()),
    ("length", LENGTH_TYPE),
    ("revision", REVISION_TYPE),
    ("log_id", T.LongType()),
    ("log_type", T.StringType()),
    ("log_action", T.StringType()),
    ("log_params", T.StringType()),
    ("log_action_comment", T.StringType()),
    ("meta", META_TYPE),
]
CHANGE_COLUMNS = [name for name, _ in CHANGE_FIELDS]

# Typed change rows as landed in an archive: log_params holds JSON text.
CHANGE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in CHANGE_FIELDS])

# Decoding schema for JSON payloads: log_params may hold any JSON value, so it
# is read as a VARIANT and rendered back to JSON text where needed.
CHANGE_JSON_SCHEMA = T.StructType(
    [
        T.StructField(n, T.VariantType() if n == "log_params" else t)
        for n, t in CHANGE_FIELDS
    ]
)

# The six leaves the metric jobs need; decoding only these keeps the parse and
# every shuffle narrow.
METRIC_JSON_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("length", LENGTH_TYPE),
        T.StructField("meta", T.StructType([T.StructField("domain", T.StringType())])),
    ]
)

# Column names of a minute metric row (and of a window partial without its
# window_start/date columns).
METRIC_COLUMNS = [
    "dt",
    "change_count",
    "human_count",
    "bot_count",
    "bytes_changed",
    "domain_count",
]
COUNTER_COLUMNS = ["change_count", "human_count", "bot_count", "bytes_changed"]

# Stored metric documents use the document store's field names.
DOC_COLUMNS = [
    "doc_id",
    "dt",
    "count",
    "domainCount",
    "bytesChangedCount",
    "changeCountByHumans",
    "changeCountByBots",
]
DOC_COUNTERS = {
    "count": "change_count",
    "changeCountByHumans": "human_count",
    "changeCountByBots": "bot_count",
    "bytesChangedCount": "bytes_changed",
}
