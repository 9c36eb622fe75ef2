"""Keep the three guests with most stays per city current as reviews arrive.

Each review id is one stay and counts once even when a copy arrives much
later: the query de-duplicates review ids in its state store, joins each new
review to the fixed listings table for its city and keeps running stay
counts per ``(city, reviewer_id)``. Counts only grow, so a new top list is
the top of the previous top list together with the counts changed in the
batch: a guest outside both cannot overtake anyone. The merge therefore
touches only a few rows per city per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roomscope.operators.market import top_k_per_group
from roomscope.session import written_out
from roomscope.streaming.results import read_version, write_version

RESULT_SCHEMA = StructType(
    [
        StructField("city", StringType()),
        StructField("rank", LongType()),
        StructField("reviewer_id", LongType()),
        StructField("n", LongType()),
    ]
)


def stay_counts(reviews_stream: DataFrame, listings_clean: DataFrame) -> DataFrame:
    """Running ``(city, reviewer_id, n)`` over a stream of reviews."""
    stays = reviews_stream.select("id", "listing_id", "reviewer_id").dropDuplicates(["id"])
    cities = listings_clean.select(F.col("id").alias("lid"), "city")
    located = stays.join(cities, stays["listing_id"] == cities["lid"])
    return located.groupBy("city", "reviewer_id").agg(F.count("*").alias("n"))


def _merger(result_path: str, k: int):
    def merge(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        previous = read_version(spark, result_path, batch_id - 1, RESULT_SCHEMA)
        pool = previous.select("city", "reviewer_id", "n").unionByName(changed.select("city", "reviewer_id", "n"))
        latest = pool.groupBy("city", "reviewer_id").agg(F.max("n").alias("n"))
        write_version(top_k_per_group(latest, "city", "reviewer_id", k), result_path, batch_id)

    return merge


def start_top_guests_by_city(
    reviews_stream: DataFrame,
    listings_clean: DataFrame,
    result_path: str,
    checkpoint_path: str,
    k: int = 3,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query; with ``available_now`` it processes what has arrived, then stops."""
    # Every batch joins the listings, so they are cleaned once and not in each batch.
    listings_clean = written_out(listings_clean.select("id", "city"), "stream-cities")
    writer = (
        stay_counts(reviews_stream, listings_clean)
        .writeStream.outputMode("update")
        .foreachBatch(_merger(result_path, k))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
