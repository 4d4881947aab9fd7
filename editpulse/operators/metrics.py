"""Metric aggregation: changes to window or minute rows, and merging of partials.

All aggregations are two-level: first by (key, domain), which Spark
pre-aggregates map-side so a hot domain or a hot minute is reduced to one row
per task before the shuffle, then by key to build the domain count map.  Raw
events are never collected into a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editpulse.functions import metrics as M
from editpulse.functions import time as TM
from editpulse.schema import COUNTER_COLUMNS

def _zero():
    return F.lit(0).cast("long")


def aggregate_changes(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Metric rows per ``keys`` from fact rows (seconds, bot, domain, bytes).

    change_count counts changes, bot_count those with bot true, human_count
    the rest, bytes_changed sums byte deltas and domain_count maps each domain
    key to its count (keys sorted).
    """
    per_domain = facts.groupBy(*keys, "domain").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("bot")).alias("bots"),
        F.sum("bytes").alias("bytes"),
    )
    out = per_domain.groupBy(*keys).agg(
        F.sum("n").alias("change_count"),
        F.sum("bots").alias("bot_count"),
        F.sum("bytes").alias("bytes_changed"),
        M.sorted_count_map(F.col("domain"), F.col("n")).alias("domain_count"),
    )
    return out.select(
        *keys,
        F.col("change_count").cast("long").alias("change_count"),
        (F.col("change_count") - F.col("bot_count")).cast("long").alias("human_count"),
        F.col("bot_count").cast("long").alias("bot_count"),
        F.col("bytes_changed").cast("long").alias("bytes_changed"),
        "domain_count",
    )


def minute_metrics_from_facts(facts: DataFrame) -> DataFrame:
    """One row per UTC minute of kept changes."""
    keyed = facts.select(TM.minute_of(F.col("seconds")).alias("dt"), "bot", "domain", "bytes")
    return aggregate_changes(keyed, ["dt"])


def window_metrics_from_facts(facts: DataFrame, window_seconds: int = 10) -> DataFrame:
    """One row per epoch-aligned window, stamped with its minute and day."""
    keyed = facts.select(TM.bucket(F.col("seconds"), window_seconds).alias("window_start"), "bot", "domain", "bytes")
    agg = aggregate_changes(keyed, ["window_start"])
    return stamp_windows(agg)


def stamp_windows(windows: DataFrame) -> DataFrame:
    """Add the minute (dt) and UTC day (date) of each window_start."""
    s = TM.epoch_seconds(F.col("window_start"))
    return windows.select(
        "window_start",
        TM.minute_of(s).alias("dt"),
        TM.day_of(s).alias("date"),
        *COUNTER_COLUMNS,
        "domain_count",
    )


def rollup_metrics(
    df: DataFrame,
    keys: list[str],
    counters: dict[str, Column] | None = None,
    map_col: str = "domain_count",
    sanitize: bool = True,
    null_if_all_null: bool = False,
    count_rows: str | None = None,
) -> DataFrame:
    """Add metric rows (partials, documents) per ``keys``.

    Counters are summed; count maps are added key by key over the union of
    their keys, after replacing '.' by '_' in keys when ``sanitize``.  With
    ``null_if_all_null`` a counter or map stays null when every input is
    null (sum semantics); otherwise nulls count 0 and null maps as empty.
    ``count_rows`` names an optional column counting the input rows.

    The map is unnested with posexplode_outer and each row's counters ride on
    its first entry only, so counters and domains are added in one two-level
    aggregation without a join.
    """
    counters = counters or {c: F.col(c) for c in COUNTER_COLUMNS}
    names = list(counters)
    first = (F.col("_pos").isNull()) | (F.col("_pos") == 0)
    exploded = df.select(
        *keys,
        *[v.alias(k) for k, v in counters.items()],
        F.col(map_col).isNotNull().alias("_has_map"),
        F.posexplode_outer(map_col).alias("_pos", "_key", "_n"),
    )
    key_expr = M.domain_key(F.col("_key")) if sanitize else F.col("_key")
    exploded = exploded.select(
        *keys,
        *[F.when(first, F.col(k)).alias(k) for k in names],
        F.when(first, F.lit(1)).otherwise(F.lit(0)).alias("_rows"),
        "_has_map",
        F.when(F.col("_key").isNotNull(), key_expr).alias("_key"),
        F.col("_n"),
    )
    level1 = exploded.groupBy(*keys, "_key").agg(
        *[F.sum(k).alias(k) for k in names],
        F.sum("_rows").alias("_rows"),
        F.max("_has_map").alias("_has_map"),
        F.sum("_n").alias("_n"),
    )
    entry = F.when(F.col("_key").isNotNull(), F.struct(F.col("_key").alias("key"), F.coalesce(F.col("_n"), _zero()).alias("value")))
    level2 = level1.groupBy(*keys).agg(
        *[F.sum(k).alias(k) for k in names],
        F.sum("_rows").alias("_rows"),
        F.max("_has_map").alias("_has_map"),
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias(map_col),
    )
    cols = [*keys]
    if count_rows:
        cols.append(F.col("_rows").cast("long").alias(count_rows))
    for k in names:
        c = F.col(k).cast("long")
        cols.append((c if null_if_all_null else F.coalesce(c, _zero())).alias(k))
    m = F.col(map_col)
    cols.append((F.when(F.col("_has_map"), m) if null_if_all_null else m).alias(map_col))
    return level2.select(*cols)


def dedupe_partials(partials: DataFrame) -> DataFrame:
    """Partials written twice (same writer, batch and window) count once."""
    return partials.dropDuplicates(["writer_id", "batch_id", "window_start"])


def rollup_partials(partials: DataFrame) -> DataFrame:
    """Window partials to one minute row per dt, replays counted once, keys sanitised."""
    rolled = rollup_metrics(dedupe_partials(partials), ["dt"])
    return rolled.select("dt", *COUNTER_COLUMNS, "domain_count")


def add_metrics(*tables: DataFrame) -> DataFrame:
    """Additive merge of minute tables keyed by dt.

    The tables are stacked and rolled up again: counters add (a missing side
    counts 0) and maps add over the union of their keys.  Stacking instead of
    a full outer join keeps the merge a map-side-combined aggregation.
    """
    cols = ["dt", *COUNTER_COLUMNS, "domain_count"]
    stacked = tables[0].select(*cols)
    for t in tables[1:]:
        stacked = stacked.unionByName(t.select(*cols))
    return rollup_metrics(stacked, ["dt"], sanitize=False).select(*cols)
