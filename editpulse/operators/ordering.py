"""Order-dependent computations over a whole table without a single-task step.

Both helpers range-partition the rows on a total order (balanced by
sampling, whatever the skew of any one key), work within each partition and
then carry a value across partitions through a table of one row per
partition.  The range-partitioned rows are staged once, so every later step
sees the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editpulse.session import materialize


def range_partitioned(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rows range-partitioned and sorted by ``order``, tagged with their partition ``_part``."""
    return materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id()))


def max_before(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order (unique per row).  Within a partition a
    running window gives the maximum of earlier rows; the maximum of all
    earlier partitions comes from the per-partition maxima.
    """
    parts = range_partitioned(df, order)
    w = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = parts.withColumn("_local", F.max(value).over(w))
    maxima = parts.groupBy("_part").agg(F.max(value).alias("_pmax"))
    carried = maxima.select(
        "_part", F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    # one row per partition: a fixed, small table
    j = local.join(F.broadcast(carried), "_part", "left")
    return j.withColumn(out, F.greatest(F.col("_local"), F.col("_carry"))).drop("_part", "_local", "_carry")
