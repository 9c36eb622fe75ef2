"""Reading the corpus tables and working on their rows by Arrow batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roomscope.session import fresh_output_dir
from roomscope.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables: ``documents``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, name))


class Workspace:
    """A folder shared by the cluster for the intermediate tables of one run.

    A table that is written and read again needs no recomputing when an
    executor is lost, and its rows can be split over tasks in a skewed join.
    Spark drops the shuffle files behind it as soon as it is written.
    """

    def __init__(self, spark: SparkSession, name: str):
        spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
        self._spark, self._folder = spark, fresh_output_dir(spark, name)

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{self._folder}/{name}")
        return self._spark.read.parquet(f"{self._folder}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables of this run that no later one is made from."""
        for name in names:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


# Python works on so many rows at a time, which bounds the memory of a task
# by a few long texts instead of by Arrow's default batch of 10,000 rows.
ROWS_AT_A_TIME = 256


def in_small_batches(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """A ``mapInArrow`` function that applies ``work`` to a few rows at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                yield work(batch.slice(at, ROWS_AT_A_TIME))

    return run


def lists(values: list, dtype: pa.DataType) -> pa.ListArray:
    """A list column from one numpy array per row."""
    import numpy as np

    offsets = np.zeros(len(values) + 1, dtype=np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=dtype))
