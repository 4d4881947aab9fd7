"""Change records: decoding, defaults, canary filters and metric facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editpulse.functions import json as J
from editpulse.functions import metrics as M
from editpulse.functions import time as TM
from editpulse.schema import CHANGE_FIELDS, META_FIELDS, METRIC_JSON_SCHEMA
from editpulse.sources.topic import RECORD_KEY

# Fields that keep a null: ids, optional log fields and log_params.
NULLABLE_FIELDS = {"id", "log_id", "log_type", "log_action_comment", "log_params"}


def _default(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    return F.lit(0).cast(dtype)


def normalized_columns(src: Column | None = None) -> list[Column]:
    """The 23 change columns with the gateway's defaults filled in.

    ``src`` is a struct column holding the fields; when omitted the fields are
    top-level columns.  Strings default to '', numbers to 0 and booleans to
    false; id, log_id, log_type, log_action_comment and log_params stay null;
    a null length or revision becomes a struct of null sides; a null meta (or
    meta field) takes the same defaults field by field.
    """
    def get(name: str) -> Column:
        return src[name] if src is not None else F.col(name)

    out = []
    for name, dtype in CHANGE_FIELDS:
        c = get(name)
        if name in NULLABLE_FIELDS:
            out.append(c.alias(name))
        elif name in ("length", "revision"):
            out.append(
                F.struct(c["old"].alias("old"), c["new"].alias("new")).alias(name)
            )
        elif name == "meta":
            fields = [F.coalesce(c[f], F.lit("")).alias(f) for f in META_FIELDS]
            fields += [
                F.coalesce(c["partition"], F.lit(0)).cast("int").alias("partition"),
                F.coalesce(c["offset"], F.lit(0).cast("long")).alias("offset"),
            ]
            out.append(F.struct(*fields).alias("meta"))
        else:
            out.append(F.coalesce(c, _default(dtype)).alias(name))
    return out


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Fill defaults into typed change rows (one output row per input row)."""
    return changes.select(*normalized_columns())


def drop_canaries(df: DataFrame, domain: Column | str = "meta_domain") -> DataFrame:
    """Drop synthetic monitoring events, ignoring case (the metric job's rule)."""
    d = F.col(domain) if isinstance(domain, str) else domain
    return df.where(~M.is_canary(d))


def drop_exact_canaries(df: DataFrame, domain: Column | str = "meta_domain") -> DataFrame:
    """Drop events whose domain is exactly 'canary' (the gateway's rule)."""
    d = F.col(domain) if isinstance(domain, str) else domain
    return df.where(~M.is_exact_canary(d))


def fact_columns(seconds: Column, bot: Column, server_name: Column, length: Column, meta_domain: Column) -> list[Column]:
    """Per-change inputs of the metrics, with the job's defaults applied."""
    secs = F.coalesce(seconds, F.lit(0).cast("long"))
    return [
        secs.alias("seconds"),
        F.coalesce(bot, F.lit(False)).alias("bot"),
        F.coalesce(server_name, F.lit("")).alias("server_name"),
        M.domain_key(server_name).alias("domain"),
        M.byte_delta(length).alias("bytes"),
        meta_domain.alias("meta_domain"),
    ]


def usable(c: Column, value: Column) -> Column:
    """True for a decoded topic value that the metrics can count: one JSON object with a possible timestamp."""
    return J.accepted(c, value) & TM.representable(c["timestamp"])


def usable_or_fail(c: Column, value: Column) -> Column:
    """:func:`usable`, but a value that isn't ends the job with an error that names its record; tombstones are just skipped."""
    place = F.concat_ws(" ", F.lit("undecodable value at"), *RECORD_KEY)
    return F.when(usable(c, value), True).when(value.isNull(), False).otherwise(F.raise_error(place))


def decoded_topic(topic: DataFrame, schema: T.StructType = METRIC_JSON_SCHEMA, extra: list[str] | None = None) -> DataFrame:
    """Topic records with their value decoded into ``c`` and an ``ok`` flag (no de-duplication).

    The decoded struct is projected once and the flag is derived from it in
    a second projection, so the JSON parser runs once per value.  ``text`` is
    the value of records that are not ok.
    """
    extra = extra or []
    text = F.col("value").cast("string")
    source = topic.select(*RECORD_KEY, *extra, "value")
    decoded = source.select(*RECORD_KEY, *extra, "value", J.decode_once(text, schema).alias("c"))
    ok = usable(F.col("c"), F.col("value"))
    return decoded.select(*RECORD_KEY, *extra, "c", ok.alias("ok"), F.when(~ok, text).alias("text"))


def flat_topic_facts(topic: DataFrame, extra: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Decoded facts of every topic row, flattened to primitive columns, with ``ok``.

    ``fields`` names further top-level string fields of the change to decode
    (as text, '' when missing), e.g. ``type`` or ``user``.
    """
    extra, fields = extra or [], fields or []
    schema = T.StructType(list(METRIC_JSON_SCHEMA.fields) + [T.StructField(f, T.StringType()) for f in fields])
    c = F.col("c")
    return decoded_topic(topic, schema, extra=extra).select(
        *RECORD_KEY,
        *extra,
        "ok",
        *fact_columns(c["timestamp"], c["bot"], c["server_name"], c["length"], c["meta"]["domain"]),
        *[F.coalesce(c[f], F.lit("")).alias(f) for f in fields],
    )


def topic_facts(
    topic: DataFrame, extra: list[str] | None = None, keep_canaries: bool = False, fields: list[str] | None = None
) -> DataFrame:
    """Kept changes of a topic as metric facts, one row per distinct record.

    Records whose value is one complete JSON object, with defaults (timestamp
    0, bot false, lengths 0, server_name ''), minus canaries in any letter
    case unless ``keep_canaries``.  Rows repeated at one (topic, partition,
    offset) are exact copies, so filtering before de-duplication is safe and
    the de-duplication is a hash aggregate over narrow primitive columns,
    pre-aggregated map-side.  Columns: topic, partition, offset, ``extra``,
    seconds, bot, server_name, domain, bytes, meta_domain, ``fields``.
    """
    facts = flat_topic_facts(topic, extra, fields).where("ok").drop("ok")
    if not keep_canaries:
        facts = drop_canaries(facts)
    return facts.distinct()


def topic_rejects(topic: DataFrame) -> DataFrame:
    """Distinct topic records whose value cannot be decoded (quarantine rows)."""
    d = decoded_topic(topic).where(~F.col("ok"))
    reason = F.when(~TM.representable(F.col("c.timestamp")), "timestamp out of range").otherwise(J.reject_reason(F.col("text")))
    return d.select(*RECORD_KEY, reason.alias("reason")).distinct()


def archive_facts(archive: DataFrame) -> DataFrame:
    """Kept changes of a typed archive as metric facts: every row counts, unless its timestamp is no possible time."""
    facts = archive.where(TM.representable(F.col("timestamp"))).select(
        *fact_columns(F.col("timestamp"), F.col("bot"), F.col("server_name"), F.col("length"), F.col("meta.domain"))
    )
    return drop_canaries(facts)


def with_time_buckets(facts: DataFrame) -> DataFrame:
    """Add event_time, window_start (10 s), dt (minute), hour and day columns."""
    s = F.col("seconds")
    return facts.select(
        "*",
        TM.seconds_to_time(s).alias("event_time"),
        TM.bucket(s, 10).alias("window_start"),
        TM.minute_of(s).alias("dt"),
        TM.hour_of(s).alias("hour"),
        TM.day_of(s).alias("day"),
    )
