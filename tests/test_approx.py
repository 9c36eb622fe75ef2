"""Approximate distinct counts stay within 5% and are exact up to 100."""

import os

import pytest
from pyspark.sql import functions as F

from roomscope.operators import cardinality, cleaning
from roomscope.plans import catalog
from roomscope.sources.tables import read_table


def within_bound(approx, exact):
    if exact <= 100:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_column_cardinality(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = {r[0]: r[1] for r in catalog.column_cardinality(spark, folder).collect()}
    approx = {r[0]: r[1] for r in catalog.approx_column_cardinality(spark, folder).collect()}
    assert set(exact) == set(approx) and len(exact) == 14
    for column, n in exact.items():
        assert within_bound(approx[column], n), (column, approx[column], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_distinct_hosts_and_guests(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    listings = read_table(spark, folder, "listings")
    exact = {r[0]: r[1] for r in listings.groupBy("city").agg(F.count_distinct("host_id")).collect()}
    approx = {r[0]: r[1] for r in catalog.approx_distinct_hosts_by_city(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(within_bound(approx[c], n) for c, n in exact.items())

    clean = cleaning.clean_listings(listings).select(F.col("id").alias("lid"), "city")
    reviews = read_table(spark, folder, "reviews")
    located = reviews.join(clean, reviews["listing_id"] == clean["lid"])
    exact = {r[0]: r[1] for r in located.groupBy("city").agg(F.count_distinct("reviewer_id")).collect()}
    approx = {r[0]: r[1] for r in catalog.approx_distinct_guests_by_city(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(within_bound(approx[c], n) for c, n in exact.items())


def test_large_and_small_groups(spark):
    df = spark.range(0, 300_000).select((F.col("id") % 3).alias("g"), F.when(F.col("id") % 3 == 0, F.floor(F.col("id") / 3) % 57).otherwise(F.col("id")).alias("v"))
    approx = {r[0]: r[1] for r in cardinality.approx_distinct_by_group(df, "g", "v", "n").collect()}
    assert approx[0] == 57
    assert within_bound(approx[1], 100_000) and within_bound(approx[2], 100_000)


def test_null_counts_as_a_value(spark):
    df = spark.createDataFrame([(1,), (None,), (1,)], "v bigint")
    assert cardinality.column_cardinality(df).first()["n_distinct"] == 2
    assert cardinality.approx_column_cardinality(df).first()["n_distinct_approx"] == 2
