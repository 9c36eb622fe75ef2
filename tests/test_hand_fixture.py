"""Report, keyword and recommendation values worked out by hand on a tiny market."""

import pytest
from pyspark.sql import functions as F

from roomscope.operators import availability, cleaning, keywords, market, neighborhoods, recommend
from tests import fixtures as fx
from tests.helpers import as_dict, rows


@pytest.fixture(scope="module")
def clean(spark):
    return cleaning.clean_listings(fx.listings(spark)).cache()


@pytest.fixture(scope="module")
def nmap(spark):
    return cleaning.clean_neighborhood_map(fx.neighborhood_map(spark))


@pytest.fixture(scope="module")
def docs(clean):
    return keywords.documents(clean)


def test_price_reports(clean):
    assert as_dict(market.avg_price_by_city(clean), "city", "avg_price") == {"Alpha": 116.0, "Beta": 650.0}
    by_type = rows(market.avg_price_by_city_room_type(clean))
    assert ("Alpha", "Entire home/apt", 99.0) in by_type and ("Beta", "Private room", 50.0) in by_type


def test_review_reports(clean):
    assert as_dict(market.avg_reviews_by_city(clean), "city", "avg_reviews_per_month") == pytest.approx(
        {"Alpha": 1.05, "Beta": 1.4}
    )
    nights = as_dict(market.nights_booked_by_city(clean), "city", "nights")
    assert nights == pytest.approx({"Alpha": 108.0, "Beta": 144.0}, abs=1e-6)
    assert market.nights_booked_total(clean).first()["nights"] == pytest.approx(252.0, abs=1e-6)
    assert as_dict(market.revenue_by_city(clean), "city", "revenue") == pytest.approx(
        {"Alpha": 14400.0, "Beta": 50400.0}, abs=1e-6
    )


def test_host_concentration(clean):
    row = market.host_concentration(clean).first()
    assert (row["n_hosts"], row["avg_listings_per_host"], row["multi_listing_host_pct"]) == (5, 1.4, 40.0)


def test_top_hosts_wide(clean):
    wide = {r["city"]: tuple(r)[1:] for r in market.top_hosts_wide(clean).collect()}
    assert wide["Alpha"] == (2, 10, 1, 11, 1, 12)
    assert wide["Beta"] == (2, 13, None, None, None, None)


def test_top_guests(spark, clean):
    top = rows(market.top_guests_by_city(clean, fx.reviews(spark), 3))
    # Review 3 is repeated and counts once; review 5's listing is unknown.
    assert top == [("Alpha", 1, 500, 2), ("Alpha", 2, 501, 1), ("Beta", 1, 500, 1)]


def test_recommendation(spark):
    clean = cleaning.clean_listings(fx.listings(spark))
    out = recommend.alternative_listings(clean, fx.calendar(spark), 1, fx.DAY, 50, 2, 5).collect()
    assert [(r["id"], r["common_amenities"]) for r in out] == [(2, 4), (1, 3)]
    assert out[0]["distance_km"] == pytest.approx(1.111949, abs=1e-6)
    assert out[1]["distance_km"] == 0.0


def test_recommendation_radius_zero(spark):
    clean = cleaning.clean_listings(fx.listings(spark))
    assert recommend.alternative_candidates(clean, fx.calendar(spark), 1, fx.DAY, 50, 0).count() == 0


def test_price_ceiling_in_double_arithmetic(spark):
    # 100 * (1 + 15 / 100) is 114.99999999999999, so a price of 115 is rejected.
    rows_ = [(1, 1, "h", "a", "C", "Private room", "$100.00", "{}", "x", "0", "0", None, 1, 1),
             (2, 1, "h", "b", "C", "Private room", "$115.00", "{}", "x", "0", "0", None, 1, 1),
             (3, 1, "h", "c", "C", "Private room", "$114.99", "{}", "x", "0", "0", None, 1, 1)]
    from roomscope.sources.tables import SCHEMAS

    clean = cleaning.clean_listings(spark.createDataFrame(rows_, SCHEMAS["listings"]))
    cal = spark.createDataFrame([(i, fx.DAY, "t", None) for i in (1, 2, 3)], SCHEMAS["calendar_days"])
    ids = {r["id"] for r in recommend.alternative_candidates(clean, cal, 1, fx.DAY, 15, 1).collect()}
    assert ids == {1, 3}


def test_unknown_target_fails(spark, clean):
    with pytest.raises(ValueError):
        recommend.alternative_candidates(clean, fx.calendar(spark), 999, fx.DAY, 50, 2)
    with pytest.raises(ValueError):
        keywords.listing_keywords(keywords.documents(clean), 999)


def test_amenity_overlap_is_not_symmetric(clean):
    assert as_dict(recommend.amenity_overlap(clean, 1), "id", "common_amenities")[2] == 4
    assert as_dict(recommend.amenity_overlap(clean, 2), "id", "common_amenities")[1] == 3
    # Two listings with '{}' share the empty item.
    assert as_dict(recommend.amenity_overlap(clean, 4), "id", "common_amenities")[7] == 1


def test_listing_keywords(docs):
    got = {r["term"]: r["score"] for r in keywords.listing_keywords(docs, 1).collect()}
    assert got == pytest.approx({"cozy": 3.5, "bed": 0.875, "room": 7 / 12})


def test_keywords_for_all_listings_agree_with_one(docs):
    all_ = keywords.keywords_for_all_listings(docs, 10).where(F.col("id") == 1)
    one = keywords.listing_keywords(docs, 1, 10)
    assert [(r["term"], r["score"]) for r in all_.orderBy("rank").collect()] == [
        (r["term"], r["score"]) for r in one.collect()
    ]


def test_neighborhoods(docs, nmap):
    assert neighborhoods.neighborhood_count(nmap).first()[0] == 3
    vocab = {r["neighborhood"]: r["terms"] for r in neighborhoods.neighborhood_vocabulary(docs, nmap).collect()}
    assert vocab == {"North": ["bed", "cozy", "quiet", "room"], "South": ["", "bed", "big", "room", "you"],
                     "": ["loft", "quiet"]}
    got = {r["term"]: r["score"] for r in neighborhoods.neighborhood_keywords(docs, nmap, "North").collect()}
    assert got == pytest.approx({"cozy": 1.0, "room": 0.5, "bed": 0.25, "quiet": 0.25})


def test_all_neighborhoods_agree_with_one(docs, nmap):
    all_ = neighborhoods.keywords_for_all_neighborhoods(docs, nmap, 100).where(F.col("neighborhood") == "North")
    assert {r["term"]: r["score"] for r in all_.collect()} == pytest.approx({"cozy": 1.0, "room": 0.5, "bed": 0.25, "quiet": 0.25})


def test_neighborhood_document_and_totals(clean, docs, nmap):
    normalized = cleaning.normalize_descriptions(clean)
    assert neighborhoods.neighborhood_document(normalized, nmap, "North").first()["document"] == "cozy room cozy bed quiet room"
    assert neighborhoods.neighborhood_document(normalized, nmap, "North", "").first()["document"] == "cozy room cozy bedquiet room"
    assert neighborhoods.neighborhood_word_total(docs, nmap, "North").first()["n_words"] == 6
    tf = neighborhoods.neighborhood_term_frequency(docs, nmap, "South")
    assert sum(r["tf"] for r in tf.collect()) == pytest.approx(1.0)
    with pytest.raises(ValueError):
        neighborhoods.neighborhood_word_total(docs, nmap, "Nowhere")


def test_availability(spark, clean):
    free = rows(availability.listings_free_on_date(fx.calendar(spark), fx.DAY))
    assert free == [(1,), (2,), (3,), (4,), (5,), (7,)]
    avail = availability.available_listings(clean, fx.calendar(spark), fx.DAY)
    assert avail.count() == 6


def test_text_order_ranks_by_decimal_text(spark):
    # Scores 100.0, 80.0 and 0.00095 sort as text: '9.5E-4' > '80.0' > '100.0'.
    df = spark.createDataFrame([("a", 100.0), ("b", 80.0), ("c", 0.00095)], "term string, score double")
    order = [r["term"] for r in keywords.top_by_score_text(df, 3).collect()]
    assert order == ["c", "b", "a"]


def test_exclude_self(spark, clean):
    out = recommend.alternative_listings(clean, fx.calendar(spark), 1, fx.DAY, 50, 2, 5, exclude_self=True)
    assert [r["id"] for r in out.collect()] == [2]
    every = recommend.alternatives_for_all_listings(clean, fx.calendar(spark), fx.DAY, 50, 2, 5, exclude_self=True)
    assert every.where(F.col("id") == F.col("target_id")).count() == 0
    assert every.count() > 0


def test_drop_empty_tokens(clean):
    tokens = {r["id"]: r["tokens"] for r in cleaning.tokenize_descriptions(clean, drop_empty=True).collect()}
    assert tokens[3] == ["room", "you"] and tokens[4] == []


def test_review_mean_with_missing_as_zero(clean):
    got = as_dict(market.avg_reviews_by_city(clean, nulls="zero"), "city", "avg_reviews_per_month")
    assert got == pytest.approx({"Alpha": 2.1 / 5, "Beta": 1.4})


def test_keyword_order_option(docs):
    # Scores 3.5, 0.875 and 0.583... rank the same as text and as numbers.
    assert [r["term"] for r in keywords.listing_keywords(docs, 1, order="text").collect()] == ["cozy", "bed", "room"]
    with pytest.raises(ValueError):
        keywords.listing_keywords(docs, 1, order="sideways")


def test_document_frequency_for_some_terms(spark, docs):
    some = spark.createDataFrame([("bed",), ("room",), ("absent",)], "term string")
    assert rows(keywords.document_frequency(docs, some)) == [("bed", 2), ("room", 3)]
    assert rows(keywords.inverse_document_frequency(docs, some)) == [("bed", 3.5), ("room", 7 / 3)]
