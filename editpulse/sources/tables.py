"""Reading the Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from editpulse.session import prepare


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in ``base_dir`` (``name.parquet`` file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; columns a job does not select are pruned at the scan."""
    prepare(spark)
    return spark.read.parquet(table_path(base_dir, name))
