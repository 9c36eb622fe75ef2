"""Keep the number of listings free on each date up to date as calendar rows arrive.

Rows may arrive late and out of order; none is dropped, so there is no
watermark. A listing counts once per date however many rows (repeats or
units of a multi-unit listing) say it is free: the query de-duplicates
``(date, listing_id)`` in its state store and counts per date. In update
mode each batch emits the new totals of the dates it touched, which are
merged into the versioned result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roomscope.streaming.results import read_version, write_version

RESULT_SCHEMA = StructType([StructField("date", StringType()), StructField("n_free", LongType())])


def free_counts(calendar_stream: DataFrame) -> DataFrame:
    """Running ``(date, n_free)`` over a stream of calendar rows."""
    free = calendar_stream.where(F.col("available") == "t").select("date", "listing_id")
    return free.dropDuplicates(["date", "listing_id"]).groupBy("date").agg(F.count("*").alias("n_free"))


def _merger(result_path: str):
    def merge(changed: DataFrame, batch_id: int) -> None:
        # The batch is read twice below; caching it keeps the stateful
        # operators from running again for the second read.
        changed = changed.select("date", "n_free").persist()
        try:
            spark = changed.sparkSession
            previous = read_version(spark, result_path, batch_id - 1, RESULT_SCHEMA)
            kept = previous.join(changed.select("date"), "date", "left_anti")
            write_version(kept.unionByName(changed), result_path, batch_id)
        finally:
            changed.unpersist()

    return merge


def start_free_listings_by_date(
    calendar_stream: DataFrame, result_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start the query; with ``available_now`` it processes what has arrived, then stops."""
    writer = (
        free_counts(calendar_stream)
        .writeStream.outputMode("update")
        .foreachBatch(_merger(result_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
