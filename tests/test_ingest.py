"""Gateway rules: framing, acceptance, defaults, canaries and encoding."""

import json

from pyspark.sql import functions as F

# Payloads made up for the test, with whether the gateway accepts them.
CASES = [
    ("{bad", False),
    ("[]", False),
    ("{'id':1}", False),
    ('{"id":"x","title":"a"}', False),
    ('{"id":1.5}', False),
    ('{"id":1,"bot":"yes"}', False),
    ("{}", True),
    ('{"id":1,"log_params":{"a":[1]},"zz":1}', True),
    ('{"id":1,"log_params":[]}', True),
    ('{"log_id":3000000000}', True),
    ("null", False),
    ('{"ID":1}', True),
    ('{"id":1,"title":5}', True),
    ('{"id":1} x', True),
    ('{"id":1,"length":{"old":"x"}}', False),
    ('{"id":1,"title":', False),
]


def payload_df(spark, payloads):
    return spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)], "frame_id bigint, received_at timestamp, payload string")


def test_normalize_changes_defaults(spark):
    from editpulse.operators.changes import normalize_changes
    from editpulse.schema import CHANGE_SCHEMA

    row = {f.name: None for f in CHANGE_SCHEMA.fields}
    df = spark.createDataFrame([row], CHANGE_SCHEMA)
    r = normalize_changes(df).first()
    assert r.type == "" and r.namespace == 0 and r.timestamp == 0 and r.bot is False and r.minor is False
    assert r.id is None and r.log_id is None and r.log_params is None and r.log_type is None
    assert r.length.old is None and r.length.new is None
    assert r.meta.uri == "" and r.meta.partition == 0 and r.meta.offset == 0
