"""Who comes back and who works where: retention of new editors, and editors that domains share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editpulse.functions import time as TM
from editpulse.operators import changes as C
from editpulse.sources.tables import read_table


def human_edits(topic: DataFrame) -> DataFrame:
    """``user, seconds, domain`` of kept changes by people who are named; repeated records stay repeated."""
    facts = C.flat_topic_facts(topic, fields=["user"]).where("ok AND NOT bot AND user != ''")
    return C.drop_canaries(facts).select("user", "seconds", "domain")


def retention(topic: DataFrame) -> DataFrame:
    """Per day of first edit, how many of its people edit on each later day.

    A user has one row per active day before the first is looked up, so the
    busiest one weighs no more than the days covered.  Changes without a time don't count.
    """
    active = human_edits(topic).where("seconds > 0").select("user", TM.day_of(F.col("seconds")).alias("active")).distinct()
    days = active.select("active", F.min("active").over(Window.partitionBy("user")).alias("cohort"))
    editors = days.groupBy("cohort", F.date_diff("active", "cohort").alias("day")).agg(F.count(F.lit(1)).alias("editors"))
    everyone = F.max(F.when(F.col("day") == 0, F.col("editors"))).over(Window.partitionBy("cohort"))
    return editors.select("cohort", "day", "editors", (F.col("editors") / everyone).alias("share"))


def editor_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention of the topic's new editors."""
    return retention(read_table(spark, base_dir, "topic_records"))


def shared(topic: DataFrame) -> DataFrame:
    """For each two domains with an editor in common, how many they share and their Jaccard similarity.

    Most people edit the same few combinations of domains.  Users are counted per
    combination first, and only the combinations are spread into pairs.  A
    combination is no longer than the list of domains.
    """
    combinations = (
        human_edits(topic).groupBy("user").agg(F.array_sort(F.collect_set("domain")).alias("domains"))
        .groupBy("domains").agg(F.count(F.lit(1)).alias("users"))
    )
    sizes = combinations.select(F.explode("domains").alias("domain"), "users").groupBy("domain").agg(F.sum("users").alias("size"))
    first = combinations.where(F.size("domains") > 1).select("domains", "users", F.posexplode("domains").alias("at", "domain_a"))
    pairs = first.select("domain_a", F.explode(F.expr("slice(domains, at + 2, size(domains))")).alias("domain_b"), "users")
    pairs = pairs.groupBy("domain_a", "domain_b").agg(F.sum("users").alias("shared"))
    for side in "ab":
        pairs = pairs.join(sizes.select(F.col("domain").alias(f"domain_{side}"), F.col("size").alias(f"size_{side}")), f"domain_{side}")
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return pairs.select("domain_a", "domain_b", "shared", similarity.alias("similarity"))


def shared_editors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Domains of the topic that share editors."""
    return shared(read_table(spark, base_dir, "topic_records"))
