"""Session helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC buckets, adaptive query execution with
# partition coalescing and skew-join splitting, and JSON objects that may repeat
# a key (the last one counts).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume (all are session-scoped)."""
    for key, value in JOB_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # some settings are static on shared clusters
            pass
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    All intermediate tables, stream checkpoints and job outputs without an
    explicit path go under it.  A checkpoint folder set on the context is used
    as well.  When neither is set (a local test session) a fresh folder is
    created and registered as the checkpoint folder; on a cluster the setting
    is required, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="editpulse-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below :func:`work_root`."""
    return os.path.join(work_root(spark), "editpulse", *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below :func:`work_root` for one run's output."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the shared folder.

    Used where one parse feeds several outputs, so the input is read and
    decoded once, and where a job rewrites folders it reads from.  The table
    is written once (unlike an unpersisted RDD checkpoint, which computes its
    input twice) and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.parquet(path)


# Layout version of job state kept between runs; a new layout starts fresh state.
STATE_VERSION = 3


def dataset_path(spark: SparkSession, name: str, base_dir: str, *parts: str) -> str:
    """A stable path for job ``name`` over the data in ``base_dir``.

    Reruns over the same input find their earlier state (and stay
    idempotent), while different inputs never share a table or a store.
    """
    import hashlib

    digest = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
    return work_path(spark, f"{name}-v{STATE_VERSION}", digest, *parts)


class Staging:
    """Staged tables that live only as long as one job step.

    ``with Staging(spark) as stage: df = stage.table(df)`` writes ``df`` to
    a fresh folder under the shared work folder and reads it back; on exit
    the folders this scope created are deleted.  Use it only where nothing
    returned from the scope still reads the staged data.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def __enter__(self) -> "Staging":
        return self

    def table(self, df: DataFrame) -> DataFrame:
        path = fresh_path(self.spark, "stage")
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.parquet(path)

    def __exit__(self, *exc) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self.paths:
            hpath = jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(conf).delete(hpath, True)
        self.paths = []
