"""Properties that hold on the sample tables whatever the exact values."""

import os

import pytest
from pyspark.sql import functions as F

from roomscope.operators import cleaning, keywords, market
from roomscope.plans import catalog
from roomscope.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_term_frequencies_sum_to_one(spark, folder):
    docs = keywords.documents(cleaning.clean_listings(read_table(spark, folder, "listings")))
    sums = keywords.term_frequency(docs).groupBy("id").agg(F.sum("tf").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    counts = keywords.term_counts(docs).groupBy("id").agg(F.sum("n").alias("n"))
    words = keywords.description_word_counts(docs)
    assert counts.join(words, "id").where(F.col("n") != F.col("n_words")).count() == 0


def test_document_frequency_bounds(spark, folder):
    docs = keywords.documents(cleaning.clean_listings(read_table(spark, folder, "listings")))
    n = docs.count()
    df = keywords.document_frequency(docs)
    assert df.where((F.col("df") < 1) | (F.col("df") > n)).count() == 0


def test_nights_add_up(spark, folder):
    clean = cleaning.clean_listings(read_table(spark, folder, "listings"))
    by_city = sum(r["nights"] or 0 for r in market.nights_booked_by_city(clean).collect())
    assert by_city == pytest.approx(market.nights_booked_total(clean).first()["nights"], rel=1e-12)


def test_global_rank_is_dense_and_ordered(spark, folder):
    ranked = sorted(catalog.hosts_by_listing_count(spark, folder).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    keys = [(-r["n_listings"], r["host_id"]) for r in ranked]
    assert keys == sorted(keys)


@pytest.mark.parametrize("name", ["keywords_for_all_listings", "top_guests_by_city", "occupancy_by_listing",
                                  "alternatives_for_all_listings", "hosts_by_listing_count"])
def test_results_do_not_depend_on_partitioning(spark, folder, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in getattr(catalog, name)(spark, folder).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(r) for r in getattr(catalog, name)(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_text_order_ranking_matches_brute_force(spark, folder):
    from roomscope.sources.listing_lines import parse_listing_lines

    docs = keywords.documents(parse_listing_lines(read_table(spark, folder, "listing_lines")))
    for target in [r["id"] for r in docs.orderBy("id").limit(3).collect()]:
        scores = keywords.listing_term_scores(docs, target)
        every = [(r["term"], r["score"], r["text"]) for r in scores.select(
            "term", "score", F.col("score").cast("string").alias("text")).collect()]
        # Descending text, ties by ascending term: sort by term, then stably by text descending.
        want = sorted(sorted(every, key=lambda r: r[0]), key=lambda r: r[2].encode(), reverse=True)[:100]
        got = [(r["term"], r["score"]) for r in keywords.listing_keywords_text_order(docs, target, 100).collect()]
        assert got == [(t, s) for t, s, _ in want]
