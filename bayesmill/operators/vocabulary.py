"""Vocabulary with a dense feature index in binary term order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def index_in_order(values: DataFrame, column: str = "term", index: str = "idx") -> DataFrame:
    """Give each distinct value its 0-based rank in ascending binary order.

    The values are range-partitioned and sorted, so no single task sees them
    all.  The sorted rows are checkpointed to fix their placement; each row's
    rank is then its partition's offset (a running count over one row per
    partition) plus its position within the partition.
    """
    ordered = (values.select(column).distinct()
               .repartitionByRange(F.col(column)).sortWithinPartitions(column)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint())
    per_part = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_base", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    # One row per partition: its size is bounded by the partition count.
    return (ordered.join(F.broadcast(offsets), "_pid")
            .select(column, (F.col("_base") + F.col("_mid") - F.col("_m0")).cast("long").alias(index)))


def build_vocabulary(counts: DataFrame, test_fold: str) -> DataFrame:
    """Distinct terms of the training documents (fold other than ``test_fold``) with ``idx``."""
    return index_in_order(counts.where(F.col("fold") != test_fold).select("term"))
