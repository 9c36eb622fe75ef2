"""Dense 1, 2, 3, ... ranks over a whole table without a single-task window.

A window with no partition key sends every row to one task. Instead the rows
are range-partitioned on the order key and sorted within partitions; the
result is checkpointed so its partitions are fixed, each row takes its index
within its partition, and a per-partition offset (one row per partition, a
proven size bound) turns that into the global position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so ranks have
    no ties and do not depend on partitioning. Requires a checkpoint folder
    (``spark.checkpoint.dir``).
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frozen = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = frozen.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = tagged.join(F.broadcast(offsets), "_pid")
    position = F.col("_offset") + F.col("_mid") - F.col("_first") + 1
    return ranked.withColumn(rank_col, position.cast("bigint")).drop("_pid", "_mid", "_first", "_offset")
