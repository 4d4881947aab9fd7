"""Dashboard and store queries over the stored minute documents.

Each query takes an inclusive range ``lo <= dt <= hi`` on the minute start;
a missing end leaves that side open, so by default a query covers the whole
store.  Documents of one minute are always added up first (racing upserts
and several stores may hold a minute more than once).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.functions import metrics as M
from editpulse.functions import time as TM
from editpulse.operators import metrics as MX
from editpulse.operators import ranking as R
from editpulse.operators import timeseries as TS
from editpulse.schema import DOC_COLUMNS
from editpulse.session import dataset_path
from editpulse.sources.store import docs_as_metrics, replace_table
from editpulse.sources.tables import read_table

def _zero():
    return F.lit(0).cast("long")
DEFAULT_TOP_K = 10


def read_docs(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    return TS.in_range(read_table(spark, base_dir, "metric_docs"), lo, hi)


def minute_series(docs: DataFrame) -> DataFrame:
    """Per dt: totals with nulls as 0, the byte value (null if every one is null), doc count."""
    return docs.groupBy("dt").agg(
        F.coalesce(F.sum("count"), _zero()).alias("total"),
        F.coalesce(F.sum("changeCountByHumans"), _zero()).alias("total_human"),
        F.coalesce(F.sum("changeCountByBots"), _zero()).alias("total_bot"),
        F.sum("bytesChangedCount").alias("bytes"),
        F.count(F.lit(1)).alias("docs"),
    )


def domain_entries(docs: DataFrame) -> DataFrame:
    """(dt, domain, n) for every entry of every stored histogram; keys as stored."""
    return docs.select("dt", F.explode("domainCount").alias("domain", "n"))


def domain_totals(docs: DataFrame) -> DataFrame:
    """Summed count per domain key over the documents."""
    return domain_entries(docs).groupBy("domain").agg(F.sum("n").cast("long").alias("total"))


def rank_order():
    return [F.col("total").desc(), F.col("domain").asc()]


# ---------------------------------------------------------------- store reads

def metric_scan_docs(docs: DataFrame) -> DataFrame:
    """One clean row per minute: document count, sums of non-null fields, added maps."""
    m = docs_as_metrics(docs)
    out = MX.rollup_metrics(m, ["dt"], sanitize=False, null_if_all_null=True, count_rows="doc_count")
    return out.select("dt", "doc_count", "change_count", "human_count", "bot_count", "bytes_changed", "domain_count")


def metric_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return metric_scan_docs(read_docs(spark, base_dir))


def time_range(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """Stored documents with lo <= dt <= hi, unchanged."""
    return read_docs(spark, base_dir, lo, hi).select(*DOC_COLUMNS)


# ---------------------------------------------------------------- panels

def total_changes_docs(docs: DataFrame) -> DataFrame:
    s = minute_series(docs)
    one = TS.latest_and_first(s, "dt", ["total", "total_human", "total_bot"])
    return one.select(
        "time",
        F.col("_last.total").alias("total"),
        F.col("_last.total_human").alias("total_human"),
        F.col("_last.total_bot").alias("total_bot"),
        M.percent_change(F.col("_first.total"), F.col("_last.total")).alias("total_pct"),
        M.percent_change(F.col("_first.total_human"), F.col("_last.total_human")).alias("human_pct"),
        M.percent_change(F.col("_first.total_bot"), F.col("_last.total_bot")).alias("bot_pct"),
    )


def total_changes(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """Stat panel: latest minute's totals and their percent change across the range."""
    return total_changes_docs(read_docs(spark, base_dir, lo, hi))


def bots_vs_humans_docs(docs: DataFrame) -> DataFrame:
    return minute_series(docs).select(F.col("dt").alias("time"), "total", "total_human", "total_bot")


def bots_vs_humans(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """Time-series panel: per-minute total, human and bot counts."""
    return bots_vs_humans_docs(read_docs(spark, base_dir, lo, hi))


def byte_series_docs(docs: DataFrame) -> DataFrame:
    return minute_series(docs).select(F.col("dt").alias("time"), F.col("bytes").cast("double").alias("average"))


def byte_series(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """Per-minute byte volume (minute totals, never a mean of documents)."""
    return byte_series_docs(read_docs(spark, base_dir, lo, hi))


def byte_gauge_docs(docs: DataFrame) -> DataFrame:
    s = byte_series_docs(docs).where(F.col("average").isNotNull())
    one = s.agg(F.max("time").alias("time"), F.max_by("average", "time").alias("average")).where(
        F.col("time").isNotNull()
    )
    return one.select("time", "average", M.threshold_band(F.col("average")).alias("band"))


def byte_gauge(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """Gauge panel: latest minute's byte volume and its band."""
    return byte_gauge_docs(read_docs(spark, base_dir, lo, hi))


def most_edited_domains_docs(docs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    ranked = R.top_k(domain_totals(docs), rank_order(), k)
    return ranked.select(F.col("rank").cast("int"), "domain", "total")


def most_edited_domains(spark: SparkSession, base_dir: str, lo=None, hi=None, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Bar-gauge panel: the k most edited domains by summed minute counts."""
    return most_edited_domains_docs(read_docs(spark, base_dir, lo, hi), k)


def rank_domains(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """Every domain with its total and a gap-free rank (no limit)."""
    totals = domain_totals(read_docs(spark, base_dir, lo, hi))
    return R.rank_all(totals, rank_order()).select("rank", "domain", "total")


def collect_ranking(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """The ranking as one sorted array of (domain, total); no row when empty.

    The array holds one element per distinct domain key of the range, which
    is what the dashboard query returns.
    """
    totals = domain_totals(read_docs(spark, base_dir, lo, hi))
    agg = totals.agg(F.sort_array(F.collect_list(F.struct((-F.col("total")).alias("neg"), "domain", "total"))).alias("s"))
    return agg.where(F.size("s") > 0).select(
        F.transform("s", lambda e: F.struct(e["domain"].alias("domain"), e["total"].alias("total"))).alias("ranking")
    )


def pivot_domains(spark: SparkSession, base_dir: str, lo=None, hi=None, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The top-k domain totals as one row with a column per domain.

    The k domain names become the pivot values (at most k strings reach the
    driver), so the pivot needs no extra pass to discover them.
    """
    top = most_edited_domains_docs(read_docs(spark, base_dir, lo, hi), k)
    names = [r["domain"] for r in top.select("domain").orderBy("rank").collect()]
    return top.groupBy().pivot("domain", names).agg(F.first("total"))


# ---------------------------------------------------------------- series views

def top_domain_share(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """Per minute, the busiest domain (ties by name) and its share of the minute."""
    per = domain_entries(read_docs(spark, base_dir, lo, hi)).groupBy("dt", "domain").agg(F.sum("n").alias("n"))
    best = F.struct((-F.col("n")).alias("neg"), F.col("domain"), F.col("n"))
    agg = per.groupBy("dt").agg(F.min(best).alias("b"), F.sum("n").alias("all"))
    return agg.select(
        F.col("dt").alias("time"),
        F.col("b.domain").alias("domain"),
        F.col("b.n").cast("long").alias("changes"),
        F.try_divide(F.col("b.n").cast("double"), F.col("all").cast("double")).alias("share"),
    )


def domain_minute_series(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """(dt, domain, changes) flattened from the stored histograms."""
    e = domain_entries(read_docs(spark, base_dir, lo, hi))
    return e.groupBy("dt", "domain").agg(F.sum("n").cast("long").alias("changes"))


def hourly_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The minute series re-grained to UTC hours."""
    s = minute_series(read_docs(spark, base_dir))
    return s.groupBy(TM.ts_hour(F.col("dt")).alias("hour")).agg(
        F.count(F.lit(1)).alias("minutes"),
        F.sum("total").cast("long").alias("total"),
        F.sum("total_human").cast("long").alias("total_human"),
        F.sum("total_bot").cast("long").alias("total_bot"),
        F.coalesce(F.sum("bytes"), _zero()).cast("long").alias("bytes"),
    )


def bot_share_series(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """Per minute: humans, bots and the bots' share."""
    s = minute_series(read_docs(spark, base_dir, lo, hi))
    return s.select(
        F.col("dt").alias("time"),
        F.col("total_human").alias("human"),
        F.col("total_bot").alias("bot"),
        F.try_divide(F.col("total_bot").cast("double"), (F.col("total_human") + F.col("total_bot")).cast("double")).alias("bot_share"),
    )


def range_totals(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """One row of totals over the range (zeros for an empty range)."""
    d = read_docs(spark, base_dir, lo, hi)
    return d.agg(
        F.count_distinct("dt").alias("minutes"),
        F.coalesce(F.sum("count"), _zero()).alias("total"),
        F.coalesce(F.sum("changeCountByHumans"), _zero()).alias("total_human"),
        F.coalesce(F.sum("changeCountByBots"), _zero()).alias("total_bot"),
        F.coalesce(F.sum("bytesChangedCount"), _zero()).alias("bytes"),
    )


def busiest_minutes(spark: SparkSession, base_dir: str, lo=None, hi=None, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k minutes with most changes, ties by earlier minute."""
    s = minute_series(read_docs(spark, base_dir, lo, hi)).select(F.col("dt").alias("time"), "total")
    ranked = R.top_k(s, [F.col("total").desc(), F.col("time").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "time", "total")


def missing_minutes(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """Minute starts in [lo, hi] without any stored document.

    Open ends default to the first and last stored minute.  Candidates come
    from ``spark.range`` (split across tasks) and are anti-joined with the
    distinct stored minutes.
    """
    docs = read_table(spark, base_dir, "metric_docs")
    present = read_docs(spark, base_dir, lo, hi).select(TM.epoch_seconds(F.col("dt")).alias("s")).distinct()
    # A bound with a fraction excludes the second it lies in.
    lo_s = F.ceil(F.unix_micros(TS._lit_ts(lo)) / 1_000_000) if lo is not None else F.min(TM.epoch_seconds(F.col("dt")))
    hi_s = TM.epoch_seconds(TS._lit_ts(hi)) if hi is not None else F.max(TM.epoch_seconds(F.col("dt")))
    bounds = docs.agg(lo_s.alias("lo"), hi_s.alias("hi")).first()
    if bounds["lo"] is None or bounds["hi"] is None:
        return spark.createDataFrame([], "time timestamp")
    first_min = -(-int(bounds["lo"]) // 60)
    last_min = int(bounds["hi"]) // 60
    if first_min > last_min:
        return spark.createDataFrame([], "time timestamp")
    cand = spark.range(first_min, last_min + 1).select((F.col("id") * F.lit(60)).cast("long").alias("s"))
    return cand.join(present, "s", "left_anti").select(F.timestamp_seconds("s").alias("time"))


def interpolate_gaps(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """Per-minute series with gaps bridged linearly and bridged points flagged."""
    s = bots_vs_humans_docs(read_docs(spark, base_dir, lo, hi))
    return TS.interpolate(s, "time", ["total", "total_human", "total_bot"]).select(
        "time", "total", "total_human", "total_bot", "filled"
    )


def byte_band_minutes(spark: SparkSession, base_dir: str, lo=None, hi=None) -> DataFrame:
    """Minutes per gauge band, minutes without a byte value skipped."""
    s = byte_series_docs(read_docs(spark, base_dir, lo, hi)).where(F.col("average").isNotNull())
    return s.groupBy(M.threshold_band(F.col("average")).alias("band")).agg(F.count(F.lit(1)).alias("minutes"))


# ---------------------------------------------------------------- store health

def duplicate_store_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes held by two or more documents."""
    d = read_docs(spark, base_dir)
    return (
        d.groupBy("dt")
        .agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("count"), _zero()).alias("total"))
        .where(F.col("docs") >= 2)
    )


def with_sums(docs: DataFrame) -> DataFrame:
    """Documents with the two sums that should equal their count, null where a part is missing."""
    hb = F.col("changeCountByHumans") + F.col("changeCountByBots")
    ds = F.when(F.col("domainCount").isNotNull(), M.map_value_sum(F.col("domainCount")))
    return docs.withColumns({"human_plus_bot": hb, "domain_sum": ds})


def disagrees() -> Column:
    """True for documents of :func:`with_sums` whose count differs from one of the sums."""
    c = F.col("count")
    return F.coalesce(c != F.col("human_plus_bot"), F.lit(False)) | F.coalesce(c != F.col("domain_sum"), F.lit(False))


def invariant_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents whose count disagrees with humans + bots or with the histogram sum."""
    docs = with_sums(read_docs(spark, base_dir)).where(disagrees())
    return docs.select("doc_id", "dt", "count", "human_plus_bot", "domain_sum")


def compact_docs(docs: DataFrame) -> DataFrame:
    """One document per minute: non-null fields summed, maps added, one of the ids kept."""
    scan = metric_scan_docs(docs)
    ids = docs.groupBy("dt").agg(F.min("doc_id").alias("doc_id"))
    return scan.join(ids, "dt").select(
        "doc_id",
        "dt",
        F.col("change_count").alias("count"),
        F.col("domain_count").alias("domainCount"),
        F.col("bytes_changed").alias("bytesChangedCount"),
        F.col("human_count").alias("changeCountByHumans"),
        F.col("bot_count").alias("changeCountByBots"),
    )


def compact_store_docs(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Rewrite the store with one document per minute, in one partition per UTC day.

    The table is replaced as a whole: minutes that the store no longer has don't stay behind.
    """
    out = compact_docs(read_docs(spark, base_dir))
    path = store_path or dataset_path(spark, "compact_store_docs", base_dir)
    return replace_table(out.withColumn("date", TM.ts_day(F.col("dt"))), path).select(*DOC_COLUMNS)
