"""The grid join for every-listing recommendations against a brute-force cross join."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roomscope.functions.geo import haversine_km
from roomscope.functions.text import amenity_list
from roomscope.operators import cleaning, recommend
from roomscope.sources.tables import SCHEMAS

DAY = "2017-04-03"
AMENITIES = ["{TV}", "{TV,Kitchen}", "{Kitchen,Heating,TV}", "{}", "{extra_1,extra_2,TV}"]
ROOMS = ["Private room", "Entire home/apt", "Shared room"]


def made_up_listings(spark, n=400, seed=3):
    # Invented points: dense city clusters, the poles, the antimeridian and a few missing values.
    rnd = random.Random(seed)
    centres = [(40.75, -73.98), (37.77, -122.42), (89.99, 10.0), (-89.99, -170.0), (0.0, 179.999), (0.0, -179.999)]
    rows = []
    for i in range(1, n + 1):
        lat0, lon0 = centres[i % len(centres)]
        lat = max(-90.0, min(90.0, lat0 + rnd.uniform(-0.05, 0.05)))
        lon = lon0 + rnd.uniform(-0.05, 0.05)
        lon = (lon + 180) % 360 - 180
        price = None if i % 97 == 0 else f"${rnd.randint(20, 400)}.00"
        lat_text = None if i % 89 == 0 else repr(lat)
        rows.append((i, i % 17, "h", f"L{i}", "C", ROOMS[i % 3], price, AMENITIES[i % 5], "d",
                     lat_text, repr(lon), None, 0, 1))
    listings = spark.createDataFrame(rows, SCHEMAS["listings"])
    calendar = spark.createDataFrame([(i, DAY, "t" if i % 4 else "f", None) for i in range(1, n + 1)],
                                     SCHEMAS["calendar_days"])
    return cleaning.clean_listings(listings), calendar


def brute_force(listings, calendar, pct, km, top_n):
    free = calendar.where((F.col("date") == DAY) & (F.col("available") == "t")).select("listing_id").distinct()
    cands = listings.join(free, listings["id"] == free["listing_id"], "left_semi").select(
        "id", "room_type", "price", "latitude", "longitude", amenity_list("amenities").alias("amen"))
    targets = listings.select(F.col("id").alias("target_id"), F.col("room_type").alias("t_room"),
                              F.col("price").alias("t_price"), F.col("latitude").alias("t_lat"),
                              F.col("longitude").alias("t_lon"), amenity_list("amenities").alias("t_amen"))
    pairs = targets.crossJoin(cands).where(
        (F.col("room_type") == F.col("t_room")) & F.col("price").isNotNull()
        & (F.col("price") <= F.col("t_price") * F.lit(1 + pct / 100)))
    pairs = pairs.withColumn("distance_km", haversine_km(F.col("t_lat"), F.col("t_lon"), F.col("latitude"),
                                                         F.col("longitude"))).where(F.col("distance_km") < km)
    pairs = pairs.withColumn("common_amenities", F.size(F.filter("amen", lambda a: F.array_contains("t_amen", a))).cast("bigint"))
    w = Window.partitionBy("target_id").orderBy(F.desc("common_amenities"), F.asc("id"))
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= top_n)
    return ranked.select("target_id", "rank", "id", "common_amenities", "distance_km", "price")


@pytest.mark.parametrize("km", [0.0, 0.3, 2.0, 8.0, 150.0, 3000.0, 25000.0])
def test_grid_join_matches_brute_force(spark, km):
    listings, calendar = made_up_listings(spark)
    listings = listings.cache()
    got = sorted(tuple(r) for r in recommend.alternatives_for_all_listings(listings, calendar, DAY, 25.0, km, 4).collect())
    want = sorted(tuple(r) for r in brute_force(listings, calendar, 25.0, km, 4).collect())
    assert got == want
    if km >= 2.0:
        assert len(got) > 0


def crowded_place(spark, n):
    # Invented listings that all lie within a few hundred metres of each other.
    rows = [(i, i, "h", f"L{i}", "C", ROOMS[0], f"${50 + i % 7}.00", AMENITIES[i % 5], "d",
             repr(40.7 + i % 31 * 1e-5), repr(-74.0 + i % 37 * 1e-5), None, 0, 1) for i in range(1, n + 1)]
    listings = spark.createDataFrame(rows, SCHEMAS["listings"])
    calendar = spark.createDataFrame([(i, DAY, "t", None) for i in range(1, n + 1)], SCHEMAS["calendar_days"])
    return cleaning.clean_listings(listings), calendar


def most_rows(node):
    """The largest number of rows that a step of an executed plan put out."""
    metric = node.metrics().get("numOutputRows")
    children = node.children()
    return max([metric.get().value() if metric.isDefined() else 0]
               + [most_rows(children.apply(i)) for i in range(children.size())])


def test_rows_do_not_grow_with_the_pairs_of_a_crowded_place(spark):
    n, top_n = 600, 3
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the plan then shows what each step did
    try:
        result = recommend.alternatives_for_all_listings(*crowded_place(spark, n), DAY, 25.0, 2.0, top_n)
        assert len(result.collect()) == n * top_n
        assert most_rows(result._jdf.queryExecution().executedPlan()) <= n * 8
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


@pytest.mark.parametrize("exclude_self", [False, True])
def test_places_split_into_blocks_match_brute_force(spark, monkeypatch, exclude_self):
    for name, size in (("TARGETS_PER_BLOCK", 40), ("CANDIDATES_PER_BLOCK", 30), ("_TARGETS_AT_ONCE", 16),
                       ("_CANDIDATES_AT_ONCE", 16), ("_AMENITIES_AT_ONCE", 2)):
        monkeypatch.setattr(recommend, name, size)
    listings, calendar = crowded_place(spark, 300)
    got = recommend.alternatives_for_all_listings(listings, calendar, DAY, 2.0, 0.05, 4, exclude_self).collect()
    want = brute_force(listings, calendar, 2.0, 0.05, 5 if exclude_self else 4).collect()
    if exclude_self:
        others = sorted(tuple(r) for r in want if r["target_id"] != r["id"])
        want = []
        for row in others:
            rank = 1 + sum(w[0] == row[0] for w in want)
            want += [(row[0], rank, *row[2:])] if rank <= 4 else []
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
