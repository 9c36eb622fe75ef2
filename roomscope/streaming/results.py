"""A small versioned result table maintained by a streaming query.

Each micro-batch writes the complete, merged result as a new folder
``batch_id=<n>`` under the result path. A batch reads only the previous
version and its own changes, and a re-run of the same batch after a failure
overwrites its own folder, so the table is exactly-once together with the
query's checkpoint. Readers take the highest version whose write has ended,
which its ``_SUCCESS`` file shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def version_path(result_path: str, batch_id: int) -> str:
    return f"{result_path.rstrip('/')}/batch_id={batch_id}"


def read_version(spark: SparkSession, result_path: str, batch_id: int, schema: StructType) -> DataFrame:
    """The result as of ``batch_id``; empty before the first batch."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(result_path, batch_id))


def write_version(df: DataFrame, result_path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(result_path, batch_id))


def read_latest_result(spark: SparkSession, result_path: str, schema: StructType | None = None) -> DataFrame:
    """The newest version of a result table written by a streaming query.

    Before the first micro-batch there is no result folder yet; with
    ``schema`` given, that reads as an empty table instead of an error.
    """
    root = spark._jvm.org.apache.hadoop.fs.Path(result_path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    folders = files.listStatus(root) if files.exists(root) else []
    names = [f.getPath().getName() for f in folders]
    batches = sorted((int(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")), reverse=True)
    for batch_id in batches:
        path = version_path(result_path, batch_id)
        if files.exists(spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            return spark.read.parquet(path)
    if schema is None:
        raise FileNotFoundError(f"no finished result in {result_path}")
    return spark.createDataFrame([], schema)
