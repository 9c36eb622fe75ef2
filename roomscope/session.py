"""Session settings and the shared scratch folder.

Jobs expect adaptive query execution, which re-plans joins and shuffle
partitioning at runtime from real sizes: it turns a join into a broadcast
once a side proves small, coalesces tiny shuffle partitions and splits
skewed ones. Outputs of catalog runs and checkpoints go under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # Streams keep every de-duplication key; RocksDB holds that state off-heap
    # and on local disk instead of in executor memory, and changelog
    # checkpointing uploads only what changed in each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on the adaptive execution features the jobs rely on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is configured."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run's output under the checkpoint root."""
    return f"{checkpoint_root(spark)}/roomscope-runs/{name}-{uuid.uuid4().hex}"


def written_out(table: DataFrame, name: str) -> DataFrame:
    """``table``, written to the shared scratch folder and read back.

    Whatever uses the result several times reads it instead of computing it again.
    """
    path = fresh_output_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def dealt_anew(table: DataFrame) -> DataFrame:
    """``table`` spread evenly over tasks, for joins on the key it was grouped by.

    Adaptive execution splits a hot key only where both sides of a join come
    from a shuffle of their own, which a side just grouped by the key doesn't.
    """
    return table.hint("rebalance")
