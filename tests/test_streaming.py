"""Streams over files that arrive in batches, stopped and resumed from their checkpoint."""

import os

import pytest
from pyspark.sql import functions as F

from roomscope.operators import availability, cleaning, market
from roomscope.sources.tables import read_table, stream_table
from roomscope.streaming import read_latest_result, start_free_listings_by_date, start_top_guests_by_city


def split_into_files(df, folder, chunks):
    """Write ``df`` as ``chunks`` single Parquet files in row order."""
    n = df.count()
    indexed = df.withColumn("_i", F.monotonically_increasing_id())
    ordered = indexed.orderBy("_i").collect()
    size = -(-n // chunks)
    spark = df.sparkSession
    paths = []
    for c in range(chunks):
        part = ordered[c * size:(c + 1) * size]
        out = os.path.join(folder, f"chunk-{c:03d}")
        spark.createDataFrame([tuple(r)[:-1] for r in part], df.schema).coalesce(1).write.parquet(out)
        (written,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        path = os.path.join(folder, f"part-{c:03d}.parquet")
        os.rename(os.path.join(out, written), path)
        paths.append(path)
    return paths


def move_in(paths, table_dir):
    os.makedirs(table_dir, exist_ok=True)
    for p in paths:
        os.rename(p, os.path.join(table_dir, os.path.basename(p)))


@pytest.fixture()
def smallest(data_root):
    return os.path.join(data_root, "sf0.001")


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@pytest.fixture(params=["default", "rocksdb"])
def state_store(spark, request):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    if request.param == "rocksdb":
        spark.conf.set(key, ROCKSDB)
    yield request.param
    if before is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, before)


def test_free_listings_stream_resumes(spark, smallest, scratch, state_store):
    calendar = read_table(spark, smallest, "calendar_days")
    staging = os.path.join(scratch, "staging")
    late = calendar.where(F.col("available") == "t").limit(500)  # repeats arriving late
    paths = split_into_files(calendar.unionByName(late), staging, 4)
    data_dir = os.path.join(scratch, "data")
    table_dir = os.path.join(data_dir, "calendar_days.parquet")
    result, checkpoint = os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint")

    move_in(paths[:2], table_dir)
    start_free_listings_by_date(stream_table(spark, data_dir, "calendar_days", 1), result, checkpoint).awaitTermination()
    partial = read_latest_result(spark, result).count()
    assert partial > 0

    move_in(paths[2:], table_dir)
    start_free_listings_by_date(stream_table(spark, data_dir, "calendar_days", 1), result, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in read_latest_result(spark, result).collect())
    want = sorted(tuple(r) for r in availability.free_listings_by_date(calendar).collect())
    assert got == want

    # A restart with nothing new leaves the result as it is.
    start_free_listings_by_date(stream_table(spark, data_dir, "calendar_days", 1), result, checkpoint).awaitTermination()
    assert sorted(tuple(r) for r in read_latest_result(spark, result).collect()) == want


def test_top_guests_stream_counts_each_review_once(spark, smallest, scratch):
    reviews = read_table(spark, smallest, "reviews")
    listings = cleaning.clean_listings(read_table(spark, smallest, "listings"))
    copies = reviews.limit(60)  # copies of early reviews arriving much later
    paths = split_into_files(reviews.unionByName(copies), os.path.join(scratch, "staging"), 3)
    data_dir = os.path.join(scratch, "data")
    table_dir = os.path.join(data_dir, "reviews.parquet")
    result, checkpoint = os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint")

    move_in(paths[:1], table_dir)
    start_top_guests_by_city(stream_table(spark, data_dir, "reviews", 1), listings, result, checkpoint).awaitTermination()
    move_in(paths[1:], table_dir)
    start_top_guests_by_city(stream_table(spark, data_dir, "reviews", 1), listings, result, checkpoint).awaitTermination()

    got = sorted(tuple(r) for r in read_latest_result(spark, result).collect())
    want = sorted(tuple(r) for r in market.top_guests_by_city(listings, reviews, 3).collect())
    assert got == want


def test_result_before_the_first_batch_is_empty(spark, scratch):
    from roomscope.streaming.availability_stream import RESULT_SCHEMA

    missing = os.path.join(scratch, "never-written")
    assert read_latest_result(spark, missing, RESULT_SCHEMA).count() == 0
    with pytest.raises(Exception):
        read_latest_result(spark, missing)
