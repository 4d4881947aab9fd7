"""Approximate summaries against brute force, and the learned views."""

from pyspark.sql import functions as F
from editpulse.operators import changes as C
from editpulse.plans import models
from editpulse.sources.tables import read_table


def exact_domain_counts(spark, base):
    facts = C.topic_facts(read_table(spark, base, "topic_records"))
    return {r.domain: r.n for r in facts.groupBy("domain").agg(F.count(F.lit(1)).alias("n")).collect()}


def test_bot_classifier_beats_majority_on_held_out_changes(spark, sf001):
    scored = models.bot_flag_classifier(spark, sf001).where(F.col("split") == "test").cache()
    n = scored.count()
    assert n > 100
    acc = scored.where(F.col("bot") == F.col("predicted_bot")).count() / n
    bots = scored.where("bot").count() / n
    assert acc > max(bots, 1 - bots)


def test_forecast_covers_the_next_hour(spark, sf001):
    f = models.activity_forecast(spark, sf001).orderBy("time").collect()
    assert len(f) == 60
    assert all(r.lower <= r.forecast <= r.upper and r.forecast >= 0 for r in f)
    gaps = {(b.time - a.time).total_seconds() for a, b in zip(f, f[1:])}
    assert gaps == {60.0}


def test_anomalies_flag_an_injected_burst(spark, sf001, scratch):
    from editpulse.plans.panels import minute_series

    docs = read_table(spark, sf001, "metric_docs")
    series = minute_series(docs).orderBy("dt").collect()
    burst_at = series[len(series) // 2].dt
    # one made-up document adding a burst of 500 changes to an existing minute
    extra = spark.createDataFrame(
        [("ffffffffffffffffffffffff", burst_at, 500, None, 0, 0, 500)],
        "doc_id string, dt timestamp, count bigint, domainCount map<string,bigint>, bytesChangedCount bigint, "
        "changeCountByHumans bigint, changeCountByBots bigint",
    )
    docs.unionByName(extra).write.parquet(f"{scratch}/metric_docs.parquet")
    flagged = models.activity_anomalies(spark, scratch).collect()
    assert any(r.time == burst_at and r.kind in ("burst", "bot_burst") for r in flagged)


def test_forecast_band_covers_the_held_out_hour(spark, sf001):
    from editpulse.plans.panels import minute_series

    series = minute_series(read_table(spark, sf001, "metric_docs"))
    busiest_day = series.groupBy(F.to_date("dt").alias("d")).count().orderBy(F.desc("count")).first().d
    cut = f"{busiest_day} 12:00:00"
    f = models.activity_forecast(spark, sf001, as_of=cut).collect()
    actual = {r.dt: r.total for r in series.collect()}
    inside = sum(1 for r in f if r.lower <= actual.get(r.time, 0) <= r.upper)
    assert inside >= 0.8 * len(f)


def test_anomalies_flag_a_missing_hour(spark, scratch):
    import datetime as dt

    # made-up store: one document per minute for three days, except one silent hour
    start = dt.datetime(2026, 3, 1)
    gap = dt.datetime(2026, 3, 2, 5)
    rows = []
    for i in range(3 * 1440):
        t = start + dt.timedelta(minutes=i)
        if gap <= t < gap + dt.timedelta(hours=1):
            continue
        rows.append((f"{i:024x}", t, 3, {"a_b": 3}, 10, 2, 1))
    schema = ("doc_id string, dt timestamp, count bigint, domainCount map<string,bigint>, bytesChangedCount bigint, "
              "changeCountByHumans bigint, changeCountByBots bigint")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/metric_docs.parquet")
    flagged = models.activity_anomalies(spark, scratch).collect()
    assert [(r.time, r.kind) for r in flagged] == [(gap, "outage")]
