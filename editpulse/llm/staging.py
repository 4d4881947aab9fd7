"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import atexit

from pyspark.sql import DataFrame, SparkSession

from editpulse.session import fresh_path


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written, through the file system that holds it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


class Stage:
    """A table written once under the shared folder and read back as ``df``.

    Cuts lineage in a way that survives lost executors.  :meth:`delete` frees
    the disk as soon as nothing reads the table any more; what a returned
    DataFrame still reads is deleted when the Python process ends.
    """

    def __init__(self, df: DataFrame, name: str):
        self.spark = df.sparkSession
        self.path = fresh_path(self.spark, name)
        df.write.option("compression", "zstd").parquet(self.path)
        self.df = self.spark.read.schema(df.schema).parquet(self.path)
        atexit.register(self._delete_at_exit)

    def delete(self) -> None:
        atexit.unregister(self._delete_at_exit)
        delete_folder(self.spark, self.path)

    def _delete_at_exit(self) -> None:
        if self.spark.sparkContext._jsc is not None:
            delete_folder(self.spark, self.path)
