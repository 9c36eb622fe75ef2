"""Physical plan shapes that keep the jobs scalable."""

import contextlib
import io
import os

import pytest

from roomscope.operators import availability, cleaning, keywords, market, recommend
from roomscope.sources.tables import read_table


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return {t: read_table(spark, folder, t) for t in ("listings", "calendar_days", "reviews", "listing_lines")}


def test_top_k_limits_before_the_shuffle(tables):
    text = plan(market.top_hosts_by_city(cleaning.clean_listings(tables["listings"]), 3))
    lines = text.splitlines()
    final = next(i for i, l in enumerate(lines) if "WindowGroupLimit" in l and "Final" in l)
    shuffle = next(i for i, l in enumerate(lines) if "Exchange hashpartitioning(city" in l)
    partial = next(i for i, l in enumerate(lines) if "WindowGroupLimit" in l and "Partial" in l)
    # The tree prints parents first: the partial limit runs below (before) the city shuffle.
    assert final < shuffle < partial


def test_calendar_sets_combine_map_side_with_one_shuffle(tables):
    text = plan(availability.occupancy_by_listing(tables["calendar_days"]))
    assert "partial_collect_set" in text
    assert text.count("Exchange") == 1


def test_calendar_filters_reach_the_scan(tables):
    text = plan(availability.listings_free_on_date(tables["calendar_days"], "2017-04-03"))
    assert "PushedFilters: [IsNotNull(date), IsNotNull(available), EqualTo(date,2017-04-03), EqualTo(available,t)]" in text


def test_scan_reads_only_needed_columns(tables):
    text = plan(market.avg_price_by_city(cleaning.clean_listings(tables["listings"])))
    assert "ReadSchema: struct<id:bigint,city:string,price:string>" in text


def test_every_listing_recommender_uses_an_equi_join(tables):
    text = plan(recommend.alternatives_for_all_listings(
        cleaning.clean_listings(tables["listings"]), tables["calendar_days"], "2017-04-03", 10, 2, 5))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text


def test_single_target_needs_no_join_with_the_target(tables):
    listings = cleaning.clean_listings(tables["listings"])
    target = listings.agg({"id": "min"}).first()[0]
    text = plan(recommend.amenity_overlap(listings, target))
    assert "Join" not in text


def test_only_one_row_tables_are_cross_joined(tables):
    docs = keywords.documents(cleaning.clean_listings(tables["listings"]))
    text = plan(keywords.keywords_for_all_listings(docs, 10))
    assert "CartesianProduct" not in text
    # The one nested-loop join attaches the corpus size, a single aggregated row.
    assert text.count("BroadcastNestedLoopJoin") <= 1
