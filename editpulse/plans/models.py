"""Learned views of the feed: bot-flag classifier, activity forecast, anomalies.

All three train and score with Spark: the classifier is a Spark ML pipeline,
the forecast and the anomaly scores come from an hour-of-day profile of the
minute series computed with aggregations over the whole series.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from editpulse.functions import metrics as M
from editpulse.functions import time as TM
from editpulse.operators import changes as C
from editpulse.operators import timeseries as TS
from editpulse.plans.panels import minute_series
from editpulse.schema import LENGTH_TYPE
from editpulse.sources.tables import read_table
from editpulse.sources.topic import RECORD_KEY

# ------------------------------------------------------------ bot classifier

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("namespace", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("bot", T.BooleanType()),
        T.StructField("minor", T.BooleanType()),
        T.StructField("patrolled", T.BooleanType()),
        T.StructField("server_name", T.StringType()),
        T.StructField("length", LENGTH_TYPE),
        T.StructField("log_type", T.StringType()),
        T.StructField("meta", T.StructType([T.StructField("domain", T.StringType())])),
    ]
)

NUMERIC_FEATURES = [
    "user_says_bot", "user_has_digits", "user_len", "minor_f", "patrolled_f", "log_bytes",
    "comment_len", "comment_empty", "title_len", "is_log", "hour_sin", "hour_cos",
]


def change_features(topic: DataFrame) -> DataFrame:
    """Kept changes with the label (bot flag) and features from their other fields."""
    d = C.decoded_topic(topic, FEATURE_SCHEMA).where("ok").where(~M.is_canary(F.col("c.meta.domain")))
    c = F.col("c")
    user = F.coalesce(c["user"], F.lit(""))
    comment = F.coalesce(c["comment"], F.lit(""))
    secs = F.coalesce(c["timestamp"], F.lit(0).cast("long"))
    hour = F.pmod(secs, F.lit(86400)) / F.lit(3600.0)
    angle = hour * F.lit(2 * 3.141592653589793 / 24)
    return d.select(
        *RECORD_KEY,
        user.alias("user"),
        F.coalesce(c["bot"], F.lit(False)).cast("double").alias("label"),
        F.coalesce(c["type"], F.lit("")).alias("type"),
        F.coalesce(c["namespace"], F.lit(0)).cast("string").alias("namespace_s"),
        F.lower(user).contains("bot").cast("double").alias("user_says_bot"),
        user.rlike("[0-9]").cast("double").alias("user_has_digits"),
        F.length(user).cast("double").alias("user_len"),
        F.coalesce(c["minor"], F.lit(False)).cast("double").alias("minor_f"),
        F.coalesce(c["patrolled"], F.lit(False)).cast("double").alias("patrolled_f"),
        F.log1p(M.byte_delta(c["length"]).cast("double")).alias("log_bytes"),
        F.length(comment).cast("double").alias("comment_len"),
        (comment == F.lit("")).cast("double").alias("comment_empty"),
        F.length(F.coalesce(c["title"], F.lit(""))).cast("double").alias("title_len"),
        c["log_type"].isNotNull().cast("double").alias("is_log"),
        F.sin(angle).alias("hour_sin"),
        F.cos(angle).alias("hour_cos"),
    ).distinct()


def bot_pipeline() -> Pipeline:
    idx_type = StringIndexer(inputCol="type", outputCol="type_i", handleInvalid="keep")
    idx_ns = StringIndexer(inputCol="namespace_s", outputCol="ns_i", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["type_i", "ns_i"], outputCols=["type_v", "ns_v"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "type_v", "ns_v"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx_type, idx_ns, onehot, assemble, lr])


def split_column(holdout_fraction: float = 0.2):
    """Deterministic train/test split by a hash of the record position."""
    h = F.pmod(F.xxhash64(*RECORD_KEY), F.lit(1000))
    return F.when(h < F.lit(int(holdout_fraction * 1000)), F.lit("test")).otherwise(F.lit("train"))


def bot_flag_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on 80 % of the kept changes and score every change.

    Output per change: its position, user, bot flag, the model's bot
    probability and prediction, its split, and ``unmarked`` -- predicted bot
    though not flagged, the candidates for unmarked automated edits.
    """
    feats = change_features(read_table(spark, base_dir, "topic_records")).withColumn("split", split_column())
    model = bot_pipeline().fit(feats.where(F.col("split") == "train"))
    scored = model.transform(feats)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *RECORD_KEY,
        "user",
        (F.col("label") > 0).alias("bot"),
        prob.alias("bot_probability"),
        (F.col("prediction") > 0).alias("predicted_bot"),
        "split",
        ((F.col("prediction") > 0) & (F.col("label") == 0)).alias("unmarked"),
    )


# ------------------------------------------------------------ hourly profile

def hourly_counts(series: DataFrame) -> DataFrame:
    """Changes per UTC hour over every hour of the series' span (empty hours 0).

    The hours are generated with ``spark.range`` between the first and last
    stored hour and left-joined with the hourly sums.
    """
    spark = series.sparkSession
    per_hour = series.groupBy(TM.ts_hour(F.col("dt")).alias("hour")).agg(
        F.sum("total").alias("total"), F.sum("total_bot").alias("bots")
    )
    b = per_hour.agg(F.min(TM.epoch_seconds(F.col("hour"))).alias("lo"), F.max(TM.epoch_seconds(F.col("hour"))).alias("hi")).first()
    if b["lo"] is None:
        return spark.createDataFrame([], "hour timestamp, total long, bots long")
    hours = spark.range(int(b["lo"]) // 3600, int(b["hi"]) // 3600 + 1).select(
        F.timestamp_seconds(F.col("id") * F.lit(3600)).alias("hour")
    )
    j = hours.join(per_hour, "hour", "left")
    zero = F.lit(0).cast("long")
    return j.select("hour", F.coalesce("total", zero).alias("total"), F.coalesce("bots", zero).alias("bots"))


def hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    """Mean and spread of changes per minute for each hour of the day (24 rows)."""
    hod = F.hour(F.col("hour"))
    return hourly.groupBy(hod.alias("hod")).agg(
        (F.avg("total") / F.lit(60.0)).alias("rate"),
        (F.coalesce(F.stddev_samp("total"), F.lit(0.0)) / F.lit(60.0)).alias("rate_sd"),
        (F.avg("bots") / F.lit(60.0)).alias("bot_rate"),
    )


def activity_forecast(spark: SparkSession, base_dir: str, horizon_minutes: int = 60, as_of=None) -> DataFrame:
    """Forecast per-minute change counts for the hour after the last stored minute.

    With ``as_of`` only minutes up to that time are used, so a forecast can
    be checked against the minutes that follow.

    forecast = mean of (the last hour's observed rate, the hour-of-day rate);
    the band is the forecast +/- 2 hour-of-day standard deviations (Poisson
    spread when larger), floored at 0.
    """
    docs = read_table(spark, base_dir, "metric_docs")
    if as_of is not None:
        docs = TS.in_range(docs, None, as_of)
    series = minute_series(docs)
    profile = hour_of_day_profile(hourly_counts(series))
    last = series.agg(F.max(TM.epoch_seconds(F.col("dt"))).alias("t")).first()["t"]
    if last is None:
        return spark.createDataFrame([], "time timestamp, forecast double, lower double, upper double")
    last = int(last)
    recent = series.where(TM.epoch_seconds(F.col("dt")) > F.lit(last - 3600)).agg(
        (F.coalesce(F.sum("total"), F.lit(0)) / F.lit(60.0)).alias("recent")
    ).first()["recent"]
    future = spark.range(1, horizon_minutes + 1).select(
        F.timestamp_seconds(F.lit(last) + F.col("id") * F.lit(60)).alias("time")
    ).withColumn("hod", F.hour("time"))
    # the profile has one row per hour of the day
    f = future.join(F.broadcast(profile), "hod", "left")
    rate = F.coalesce(F.col("rate"), F.lit(0.0))
    fc = (rate + F.lit(float(recent))) / F.lit(2.0)
    spread = F.greatest(F.coalesce(F.col("rate_sd"), F.lit(0.0)), F.sqrt(fc))
    return f.select(
        "time",
        fc.alias("forecast"),
        F.greatest(F.lit(0.0), fc - F.lit(2.0) * spread).alias("lower"),
        (fc + F.lit(2.0) * spread).alias("upper"),
    )


def robust_profile(series: DataFrame, value: str) -> DataFrame:
    """Per hour of the day: median and median absolute deviation of ``value`` over present minutes.

    Medians are not pulled up by the bursts the scores look for.  Two
    grouped approximate-quantile passes over a 24-key grouping.
    """
    hod = F.hour("dt").alias("hod")
    med = series.groupBy(hod).agg(F.percentile_approx(value, 0.5, 1000).alias(f"{value}_med"))
    dev = series.withColumn("hod", F.hour("dt")).join(F.broadcast(med), "hod")  # 24 rows
    mad = dev.groupBy("hod").agg(
        F.first(f"{value}_med").alias(f"{value}_med"),
        F.percentile_approx(F.abs(F.col(value) - F.col(f"{value}_med")), 0.5, 1000).alias(f"{value}_mad"),
    )
    return mad


def activity_anomalies(spark: SparkSession, base_dir: str, z_threshold: float = 5.0, min_usual_minutes: int = 10) -> DataFrame:
    """Minutes and hours whose activity departs from the normal pattern of the series.

    * ``burst``: a stored minute whose change count lies more than
      ``z_threshold`` robust deviations (1.4826 x MAD + 1) above the median
      of stored minutes at the same hour of the day;
    * ``bot_burst``: the same test on the bot count;
    * ``outage``: an hour with no stored minute where that hour of the day
      usually holds at least ``min_usual_minutes`` (the feed or the store
      missed it).
    """
    series = minute_series(read_table(spark, base_dir, "metric_docs"))
    totals = robust_profile(series, "total")
    bots = robust_profile(series, "total_bot")
    s = series.withColumn("hod", F.hour("dt")).join(F.broadcast(totals), "hod").join(F.broadcast(bots), "hod")
    z = (F.col("total") - F.col("total_med")) / (F.lit(1.4826) * F.col("total_mad") + F.lit(1.0))
    zb = (F.col("total_bot") - F.col("total_bot_med")) / (F.lit(1.4826) * F.col("total_bot_mad") + F.lit(1.0))
    minutes = s.select(
        F.col("dt").alias("time"),
        F.col("total").cast("double").alias("observed"),
        F.col("total_med").cast("double").alias("expected"),
        F.greatest(z, zb).alias("score"),
        F.when(z > z_threshold, F.lit("burst")).when(zb > z_threshold, F.lit("bot_burst")).alias("kind"),
    ).where(F.col("kind").isNotNull())

    present = series.withColumn("total", F.lit(1).cast("long")).withColumn("total_bot", F.lit(0).cast("long"))
    per_hour = hourly_counts(present).withColumn("hod", F.hour("hour"))  # every hour of the span, stored minutes
    usual = per_hour.groupBy("hod").agg(F.percentile_approx("total", 0.5, 1000).alias("usual"))
    h = per_hour.join(F.broadcast(usual), "hod")  # 24 rows
    outages = h.where((F.col("total") == 0) & (F.col("usual") >= min_usual_minutes)).select(
        F.col("hour").alias("time"),
        F.lit(0.0).alias("observed"),
        F.col("usual").cast("double").alias("expected"),
        (-F.col("usual")).cast("double").alias("score"),
        F.lit("outage").alias("kind"),
    )
    return minutes.unionByName(outages)
