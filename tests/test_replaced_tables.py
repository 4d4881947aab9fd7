"""Jobs that compute a whole table return only the rows of their present input."""

import pytest

from editpulse.functions import time as TM
from editpulse.plans import  panels, store
from pyspark.sql import functions as F

from tests.builders import T0


def test_partials_are_replaced(spark, scratch, sf001):
    partials = spark.read.parquet(f"{sf001}/window_partials.parquet")
    assert store.compact_partials(partials, f"{scratch}/minutes").count() > 0
    assert store.compact_partials(partials.limit(0), f"{scratch}/minutes").collect() == []


def test_time_without_date_is_unparseable(spark):
    texts = ["12:30:00", "2026", "T12:30", "", None, "2026-03-01T00:00:01Z", "2026-03-01T00:00:01.5+00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(TM.parse_iso(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in rows] == [False] * 5 + [True] * 2


def test_fractional_lower_bound_excludes_its_minute(spark, scratch):
    docs = spark.createDataFrame([("a", 0)], "doc_id string, s bigint").select("doc_id", F.timestamp_seconds(F.lit(T0)).alias("dt"))
    docs.write.parquet(f"{scratch}/metric_docs.parquet")
    got = panels.missing_minutes(spark, scratch, "2024-01-01 00:05:00.5", "2024-01-01 00:07:00")
    assert [str(r.time)[11:] for r in got.orderBy("time").collect()] == ["00:06:00", "00:07:00"]
