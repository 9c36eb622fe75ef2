"""Scrape changes, price estimates and free periods on cases small enough to check by hand."""

import math
import os

from roomscope.operators import availability, pricing, scrapes
from roomscope.plans import catalog, jobs
from roomscope.sources.tables import SCHEMAS, read_table

FIELDS = "id long, host_id long, name string, city string, room_type string, price double, latitude double, longitude double, amenities string, description string"


def _listing(listing_id, name="Loft", price=90.0):
    return (listing_id, 1, name, "Seattle", "Private room", price, 47.6, -122.3, "{TV}", None)


def test_a_scrape_compared_with_itself_is_unchanged(spark, data_root):
    listings = catalog.clean_listings(spark, os.path.join(data_root, "sf0.001"))
    changes = scrapes.scrape_changes(listings, listings)
    assert {r["status"] for r in changes.select("status").distinct().collect()} == {"unchanged"}


def test_merging_a_scrape_again_changes_nothing(spark):
    earlier = spark.createDataFrame([_listing(1), _listing(2), _listing(3, name="")], FIELDS)
    later = spark.createDataFrame([_listing(2, price=None), _listing(3, name=None), _listing(4)], FIELDS)
    changes = {r["id"]: (r["status"], r["changed_fields"]) for r in scrapes.scrape_changes(earlier, later).collect()}
    assert changes == {1: ("gone", []), 2: ("changed", ["price"]), 3: ("unchanged", []), 4: ("new", [])}
    once = scrapes.merged_listings(earlier, later)
    assert sorted(once.collect(), key=lambda r: r["id"]) == sorted(scrapes.merged_listings(once, later).collect(), key=lambda r: r["id"])
    assert {r["id"]: r["price"] for r in once.collect()} == {1: 90.0, 2: None, 3: 90.0, 4: 90.0}


def test_a_scrape_can_be_applied_to_its_own_merged_listings(spark, data_root, scratch):
    tables = [read_table(spark, os.path.join(data_root, "sf0.001"), name) for name in ("listings", "listing_lines")]
    jobs.scrape_changes_job(*tables, f"{scratch}/1")
    merged = spark.read.parquet(f"{scratch}/1/listings")
    changes = jobs.scrape_changes_job(merged, tables[1], f"{scratch}/2")
    assert {r["status"] for r in changes.collect()} == {"unchanged", "gone"}
    again = spark.read.parquet(f"{scratch}/2/listings").select(merged.columns)
    assert merged.exceptAll(again).isEmpty() and again.exceptAll(merged).isEmpty()


def test_price_estimates_beat_the_median(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = catalog.price_estimate_job(spark, folder).collect()
    assert all(r["estimated_price"] > 0 and math.isfinite(r["estimated_price"]) for r in rows)
    learned = sorted(r["price"] for r in rows if not r["held_out"] and r["price"])
    median = learned[len(learned) // 2]
    tested = [r for r in rows if r["held_out"] and r["price"]]
    error = sum(abs(math.log(r["estimated_price"] / r["price"])) for r in tested)
    assert error <= 0.9 * sum(abs(math.log(median / r["price"])) for r in tested)


def test_price_estimates_without_anything_to_learn_from(spark, scratch):
    row = {name: None for name in SCHEMAS["listings"].names} | {"id": 5, "price": "$80.00"}
    listings = spark.createDataFrame([row, row, row | {"id": 6, "price": None}], SCHEMAS["listings"])
    rows = jobs.price_estimate_job(listings, f"{scratch}/prices").collect()
    assert sorted((r["id"], r["held_out"], r["estimated_price"]) for r in rows) == [(5, True, None), (6, False, None)]


def test_held_out_prices_do_not_change_estimates(spark, data_root):
    priced = pricing.priced_listings(read_table(spark, os.path.join(data_root, "sf0.001"), "listings"))
    dearer = priced.selectExpr("id", "IF(held_out, price * 100, price) AS price", "held_out", *pricing.GROUPS)
    first, second = (
        {r["id"]: round(r["estimated_price"], 6) for r in pricing.estimate_prices(p, pricing.learn_prices(p)).collect()}
        for p in (priced, dearer)
    )
    assert first == second


def test_free_periods_join_units_and_end_at_missing_days(spark):
    days = spark.sql("""SELECT * FROM VALUES
        (1L, DATE'2017-12-31', true, 50D), (1L, DATE'2017-12-31', false, NULL), (1L, DATE'2018-01-01', true, 70D),
        (1L, DATE'2018-01-01', true, 60D), (1L, DATE'2018-01-03', true, NULL), (1L, NULL, true, 9D)
        AS t(listing_id, day, available, price)""")
    found = sorted((str(r["first_day"]), r["nights"], r["total_price"]) for r in availability.free_periods_by_listing(days).collect())
    assert found == [("2017-12-31", 2, 110.0), ("2018-01-03", 1, None)]
