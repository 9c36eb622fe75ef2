"""One wide row per listing, gathered from all tables, as a basis for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope import checksql as q
from roomscope.operators import availability, market
from roomscope.operators.cleaning import ISO_DATE_PATTERN
from roomscope.session import dealt_anew


def stays_by_listing(reviews: DataFrame) -> DataFrame:
    """``(listing_id, stays, last_stay)``: distinct reviews and the latest valid date among them."""
    day = F.when(F.col("date").rlike(ISO_DATE_PATTERN), F.col("date").try_cast("date"))
    return reviews.groupBy("listing_id").agg(F.count_distinct("id").alias("stays"), F.max(day).alias("last_stay"))


def listing_profile(
    listings_clean: DataFrame, calendar: DataFrame, neighborhood_map_clean: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Place, price level, occupancy and stays of every listing.

    Every other table is reduced to one row per listing before it is joined,
    so the wide rows are never multiplied. Rows of unknown listings drop out.
    """
    names = neighborhood_map_clean.groupBy("listing_id").agg(F.sort_array(F.collect_set("neighborhood")).alias("neighborhoods"))
    occupancy = availability.occupancy_by_listing(calendar).select("listing_id", "days", "occupancy")
    known = listings_clean.select("id", "host_id", "city", "room_type", "price", "reviews_per_month")
    for part in (names, occupancy, stays_by_listing(reviews)):
        known = known.join(part, known["id"] == part["listing_id"], "left").drop("listing_id")

    # A city or a host can hold a large share of all listings.
    hosts = dealt_anew(market.listings_per_host(listings_clean).select(F.col("host_id").alias("host"), F.col("n_listings").alias("host_listings")))
    means = dealt_anew(market.avg_price_by_city_room_type(listings_clean).toDF("mean_city", "mean_type", "mean_price"))
    known = known.join(hosts, F.col("host_id") == F.col("host"), "left")
    known = known.join(means, F.col("city").eqNullSafe(F.col("mean_city")) & F.col("room_type").eqNullSafe(F.col("mean_type")), "left")
    return known.select(
        "id", "city", "room_type", "price",
        F.coalesce("neighborhoods", F.array().cast("array<string>")).alias("neighborhoods"),
        "host_listings",
        F.try_divide("price", "mean_price").alias("price_ratio"),
        "days", "occupancy",
        F.coalesce("stays", F.lit(0).cast("bigint")).alias("stays"),
        "last_stay",
        market.nights_a_year(F.col("reviews_per_month")).alias("yearly_nights"),
    )


LISTING_PROFILE_SQL = q.with_ctes(
    f"""
SELECT l.id, l.city, l.room_type, l.price, coalesce(m.names, []) AS neighborhoods, h.n AS host_listings,
       l.price / nullif(p.mean, 0) AS price_ratio, o.days, o.occupancy, coalesce(r.stays, 0) AS stays, r.last_stay,
       l.reviews_per_month / 7 * 10 * 3 * 12 AS yearly_nights
FROM clean_listings l
LEFT JOIN (SELECT listing_id, list_sort(list(DISTINCT neighborhood)) AS names FROM clean_map GROUP BY 1) m ON m.listing_id = l.id
LEFT JOIN (SELECT host_id, count(*) AS n FROM clean_listings GROUP BY 1) h ON h.host_id = l.host_id
LEFT JOIN (SELECT city, room_type, avg(price) AS mean FROM clean_listings GROUP BY 1, 2) p
       ON p.city IS NOT DISTINCT FROM l.city AND p.room_type IS NOT DISTINCT FROM l.room_type
LEFT JOIN ({availability.OCCUPANCY_BY_LISTING_SQL}) o ON o.listing_id = l.id
LEFT JOIN (SELECT listing_id, count(DISTINCT id) AS stays,
                  max(CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END) AS last_stay
           FROM reviews GROUP BY 1) r ON r.listing_id = l.id
""",
    clean_listings=q.CLEAN_LISTINGS,
    clean_map=q.CLEAN_MAP,
)
