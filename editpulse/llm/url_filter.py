"""URL filter: allow and block rules, and a classifier for what no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from editpulse.sources.tables import read_table

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
NGRAMS = (3, 4, 5)
FEATURES = 1 << 14

# Words that name unwanted and ordinary sites; the default labelled URLs are built from them.
UNWANTED = """
    cheap-pills pills-online discount-pharmacy viagra-shop casino-win best-casino online-casino poker-bonus jackpot-slots
    free-bets bet-now sports-betting spam-farm link-farm seo-links ads-track ad-server click-tracker popup-ads banner-ads
    payday-loans fast-cash get-rich xxx-videos adult-cams hot-singles fake-watches cracked-games warez-download win-prize
""".split()
ORDINARY = """
    library university city-news weather gardening recipes history-museum chess-club physics-notes open-source railway
    hospital school theatre orchestra mountain-guide bird-watching language-course travel-diary science-journal bookshop
    translation mathematics painting woodwork cycling astronomy local-council farm-market kitchen philosophy archive
    thread another nation thering interest weather-station leather brother theory northern therapist station rational
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), "(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(after, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the URL's path: ``rule, verdict``."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def with_ngrams(urls: DataFrame) -> DataFrame:
    """Add ``_ngrams``: the character n-grams of host and path."""
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumn("_address", F.when(host != "", F.concat(F.lit("."), host, path)).otherwise(""))
    grams = [F.filter(F.transform(F.split("_address", ""), lambda c, i: F.substring(F.col("_address"), i + 1, F.lit(n))), lambda g: F.length(g) == n) for n in NGRAMS]
    return urls.withColumn("_ngrams", F.concat(*grams)).drop("_address")


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier to ``labelled(url, blocked)``; rows without a label are left out."""
    hashing = HashingTF(inputCol="_ngrams", outputCol="_features", numFeatures=FEATURES, binary=True)
    samples = hashing.transform(with_ngrams(labelled.where("blocked IS NOT NULL"))).withColumn("_label", F.col("blocked").cast("double"))
    regression = LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_blocked", probabilityCol="_chance", rawPredictionCol="_raw", regParam=0.01, maxIter=30)
    return PipelineModel([hashing, regression.fit(samples)])


def default_labels(spark: SparkSession) -> DataFrame:
    """Labelled URLs: every site name under a few forms of address."""
    forms = ["https://www.{}.com/en/12", "http://{}.net/de/345.html", "https://{}.org/fr/67?page=2", "https://blog.{}.com/es/890/"]
    rows = [(form.format(name), blocked) for names, blocked in ((UNWANTED, 1), (ORDINARY, 0)) for name in names for form in forms]
    return spark.createDataFrame(rows, "url string, blocked int").coalesce(1)


def judge_urls(urls: DataFrame, model: PipelineModel, rules: list[tuple[str, str]]) -> DataFrame:
    """Add ``_judged`` to ``urls``: ``host``, ``path``, the ``rule`` that fits or null, and the ``verdict``.

    Without a rule the model decides.  A URL that is null or has no ``://`` has
    an empty host and path and is allowed.  All rows and columns are kept.
    """
    columns = urls.columns
    host, path = host_and_path(F.col("url"))
    scored = model.transform(with_ngrams(urls))
    rule = matching_rule(host, path, rules)
    verdict = F.coalesce(rule["verdict"], F.when((F.col("_blocked") == 1) & (host != ""), "block").otherwise("allow"))
    judged = F.struct(host.alias("host"), path.alias("path"), rule["rule"].alias("rule"), verdict.alias("verdict"))
    return scored.select(*[F.col(f"`{c}`") for c in columns], judged.alias("_judged"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, train(default_labels(spark)), RULES).select("page_id", "_judged.*")
