"""Answering dashboard panel requests in bulk.

Every request names a panel and an inclusive time range.  Requests are
joined to the minute series on UTC day buckets (each request expands to the
days its range covers) and then filtered to their exact range, so the join is
an equi-join that Spark can shuffle or broadcast by size, never a cross join.
All panels are answered in one job and returned as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions import metrics as M
from editpulse.functions import time as TM
from editpulse.plans.panels import DEFAULT_TOP_K, minute_series
from editpulse.sources.tables import read_table

OUTPUT = [
    ("request_id", "bigint"), ("panel", "string"), ("time", "timestamp"), ("rank", "int"),
    ("domain", "string"), ("total", "bigint"), ("total_human", "bigint"), ("total_bot", "bigint"),
    ("total_pct", "double"), ("human_pct", "double"), ("bot_pct", "double"), ("average", "double"),
    ("band", "int"),
]


def resolve_ranges(requests: DataFrame) -> DataFrame:
    """Each valid request with its range lo, hi.

    Both ends null: the hour before requested_at.  One end null or
    lo > hi: no range (the request is answered with no rows).
    """
    both_null = F.col("range_from").isNull() & F.col("range_to").isNull()
    lo = F.when(both_null, F.col("requested_at") - F.expr("INTERVAL 1 HOUR")).otherwise(F.col("range_from"))
    hi = F.when(both_null, F.col("requested_at")).otherwise(F.col("range_to"))
    r = requests.select("request_id", "panel", "top_k", lo.alias("lo"), hi.alias("hi"))
    return r.where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & (F.col("lo") <= F.col("hi")))


def expand_days(ranges: DataFrame) -> DataFrame:
    """One row per request and UTC day its range touches."""
    return ranges.withColumn(
        "day", F.explode(F.sequence(TM.ts_day(F.col("lo")), TM.ts_day(F.col("hi")), F.expr("INTERVAL 1 DAY")))
    )


def range_join(ranges: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows (with ``dt``) inside each request's range."""
    keyed = rows.withColumn("day", TM.ts_day(F.col("dt")))
    j = expand_days(ranges).join(keyed, "day")
    return j.where((F.col("dt") >= F.col("lo")) & (F.col("dt") <= F.col("hi"))).drop("day")


def domain_totals_per_request(ranges: DataFrame, docs: DataFrame) -> DataFrame:
    """Summed domain counts over each request's range.

    A range is split into its first and last day, read at minute grain and
    filtered to the exact range, and the whole days between them, read from
    per-day domain totals.  Long ranges and many requests over the same busy
    days then join one row per (day, domain) instead of one per minute.
    """
    entries = docs.select("dt", F.explode("domainCount").alias("domain", "n"))
    per_minute = entries.groupBy("dt", "domain").agg(F.sum("n").alias("n"))
    per_day = per_minute.groupBy(TM.ts_day(F.col("dt")).alias("day"), "domain").agg(F.sum("n").alias("n"))

    first, last = TM.ts_day(F.col("lo")), TM.ts_day(F.col("hi"))
    edges = ranges.withColumn("day", F.explode(F.array_distinct(F.array(first, last))))
    edge_rows = edges.join(per_minute.withColumn("day", TM.ts_day(F.col("dt"))), "day").where(
        (F.col("dt") >= F.col("lo")) & (F.col("dt") <= F.col("hi"))
    )
    inner_days = F.when(
        F.datediff(last, first) >= 2,
        F.sequence(F.date_add(first, 1), F.date_sub(last, 1), F.expr("INTERVAL 1 DAY")),
    ).otherwise(F.array().cast("array<date>"))
    inner = ranges.withColumn("day", F.explode(inner_days)).join(per_day, "day")
    cols = ["request_id", "panel", "top_k", "domain", "n"]
    both = edge_rows.select(*cols).unionByName(inner.select(*cols))
    return both.groupBy("request_id", "panel", "top_k", "domain").agg(F.sum("n").cast("long").alias("total"))


def _shape(df: DataFrame) -> DataFrame:
    cols = []
    for name, dtype in OUTPUT:
        cols.append((F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


def answer_requests(requests: DataFrame, docs: DataFrame) -> DataFrame:
    ranges = resolve_ranges(requests)
    series = minute_series(docs)

    # bots_vs_humans: one row per minute in range
    bvh = range_join(ranges.where(F.col("panel") == "bots_vs_humans"), series).select(
        "request_id", "panel", F.col("dt").alias("time"), "total", "total_human", "total_bot"
    )

    # total_changes: latest minute and percent change across the range
    tc_rows = range_join(ranges.where(F.col("panel") == "total_changes"), series)
    vals = F.struct("total", "total_human", "total_bot")
    tc = tc_rows.groupBy("request_id", "panel").agg(
        F.max("dt").alias("time"), F.max_by(vals, "dt").alias("l"), F.min_by(vals, "dt").alias("f")
    ).select(
        "request_id", "panel", "time",
        F.col("l.total").alias("total"), F.col("l.total_human").alias("total_human"), F.col("l.total_bot").alias("total_bot"),
        M.percent_change(F.col("f.total"), F.col("l.total")).alias("total_pct"),
        M.percent_change(F.col("f.total_human"), F.col("l.total_human")).alias("human_pct"),
        M.percent_change(F.col("f.total_bot"), F.col("l.total_bot")).alias("bot_pct"),
    )

    # byte_gauge: latest minute with a byte value, and its band
    bg_rows = range_join(ranges.where(F.col("panel") == "byte_gauge"), series.where(F.col("bytes").isNotNull()))
    bg = bg_rows.groupBy("request_id", "panel").agg(
        F.max("dt").alias("time"), F.max_by("bytes", "dt").cast("double").alias("average")
    ).withColumn("band", M.threshold_band(F.col("average")))

    # most_edited_domains: per-request domain totals, top k
    totals = domain_totals_per_request(ranges.where(F.col("panel") == "most_edited_domains"), docs)
    w = Window.partitionBy("request_id").orderBy(F.col("total").desc(), F.col("domain").asc())
    med = totals.withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= F.coalesce(F.col("top_k"), F.lit(DEFAULT_TOP_K))
    )

    return _shape(bvh).unionByName(_shape(tc)).unionByName(_shape(bg)).unionByName(_shape(med))


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer every panel request from the stored minute documents."""
    requests = read_table(spark, base_dir, "panel_requests")
    docs = read_table(spark, base_dir, "metric_docs")
    return answer_requests(requests, docs)
