"""Joins split a hot key over tasks, and texts are tokenized once (made-up data)."""

import pytest

from roomscope.operators import keywords, market

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
}


@pytest.fixture()
def small_partitions(spark):
    before = {key: spark.conf.get(key, None) for key in SETTINGS}
    for key, value in SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def final_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reviews_of_a_hot_listing_are_split(spark, small_partitions):
    listings = spark.range(200).selectExpr("id", "concat('c', id % 3) AS city").groupBy("id").agg({"city": "min"})
    listings = listings.toDF("id", "city")
    reviews = spark.range(0, 60_000, 1, 8).selectExpr("id", "if(id % 3 < 2, 7, id % 200) AS listing_id", "id * 7919 AS reviewer_id")
    stays = market.stays_by_city(listings, reviews)
    assert len(stays.collect()) == 60_000
    assert "skew=true" in final_plan(stays)


def test_a_hot_term_is_split_and_texts_are_tokenized_once(spark, small_partitions):
    docs = spark.range(0, 30_000, 1, 8).selectExpr("id", "array('the', concat('w', id)) AS tokens")
    best = keywords.keywords_for_all_listings(docs, 1)
    rows = best.collect()
    assert len(rows) == 30_000
    assert all(r.term == f"w{r.id}" and r.score == 15_000 for r in rows)
    plan = final_plan(best)
    assert "skew=true" in plan
    assert "Generate" not in plan
