"""Topic-shaped sources and sinks (a Kafka topic or files with a ``value`` column)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_KEY = ["topic", "partition", "offset"]


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows repeated at one position are exact copies (overlapping reads), so any
    of them may stand for the record.  Call this after projecting to the
    columns a job needs, so the shuffle carries narrow rows.
    """
    return df.dropDuplicates(RECORD_KEY)


def value_text(df: DataFrame) -> DataFrame:
    """Topic values as UTF-8 text in column ``text``."""
    return df.withColumn("text", F.col("value").cast("string"))


def read_topic(spark: SparkSession, fmt: str = "kafka", path: str | None = None, **options) -> DataFrame:
    """Batch read of a topic.

    ``fmt='kafka'`` takes broker, subscription and security settings from
    ``options`` (e.g. ``kafka.bootstrap.servers``, ``subscribe``) and reads
    from the earliest offsets; any other format reads topic-shaped files.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **options}
        return spark.read.format("kafka").options(**opts).load()
    return spark.read.format(fmt).options(**options).load(path)


def read_topic_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None, schema=None, **options) -> DataFrame:
    """Streaming read of a topic; files are read in name order, one per trigger by default."""
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", **options}
        return spark.readStream.format("kafka").options(**opts).load()
    opts = {"maxFilesPerTrigger": "1", **options}
    reader = spark.readStream.format(fmt).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_topic(df: DataFrame, fmt: str = "kafka", path: str | None = None, mode: str = "append",
                mapper=None, **options) -> None:
    """Publish each row's ``value`` (string or binary) as a keyless message.

    ``mapper`` is an optional ``DataFrame -> DataFrame`` applied first that
    must return a ``value`` column -- the hook for publishing records in
    another message shape.  With ``fmt='kafka'`` the topic and connection
    come from ``options``; otherwise the values are written as a folder of
    records (JSON lines for ``fmt='text'``).
    """
    if mapper is not None:
        df = df.transform(mapper)
    out = df.select(F.col("value").cast("string").alias("value"))
    if fmt == "kafka":
        out.write.format("kafka").options(**options).save()
    else:
        out.write.mode(mode).format(fmt).options(**options).save(path)
