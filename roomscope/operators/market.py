"""Market reports over the cleaned listings: prices, nights, revenue, hosts.

Cities, room types and hosts are grouping keys compared as exact text; a
NULL key forms its own group, as ``groupBy`` does. All aggregates are
algebraic, so Spark combines them map-side and a dominant city or a large
management company never funnels its rows into one task. Sums and means of
money and rates are sums of doubles, so their last digits may change with
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomscope import checksql as q
from roomscope.functions.text import amenity_list
from roomscope.operators.availability import month_of
from roomscope.session import dealt_anew

# The booked-nights estimate turns monthly review rates into nights per year:
# rate / 7 * 10 is reviews at a 70% review rate, * 3 nights per stay, * 12 months.
REVIEW_SHARE_NUM, REVIEW_SHARE_DEN, NIGHTS_PER_STAY, MONTHS = 10, 7, 3, 12


def nights_a_year(total: F.Column) -> F.Column:
    """Booked nights a year behind a (total of) monthly review rates."""
    return total / REVIEW_SHARE_DEN * REVIEW_SHARE_NUM * NIGHTS_PER_STAY * MONTHS


def distinct_cities(listings: DataFrame) -> DataFrame:
    """The distinct city values; NULL is one of them."""
    return listings.select("city").distinct()


def city_count(listings: DataFrame) -> DataFrame:
    """Number of distinct city values, NULL counting as one."""
    return distinct_cities(listings).agg(F.count("*").alias("n_cities"))


def avg_price_by_city(listings_clean: DataFrame) -> DataFrame:
    """Mean of the non-NULL prices per city."""
    return listings_clean.groupBy("city").agg(F.avg(F.col("price")).alias("avg_price"))


def avg_price_by_city_room_type(listings_clean: DataFrame) -> DataFrame:
    """Mean of the non-NULL prices per city and room type."""
    return listings_clean.groupBy("city", "room_type").agg(F.avg(F.col("price")).alias("avg_price"))


def avg_reviews_by_city(listings_clean: DataFrame, nulls: str = "skip") -> DataFrame:
    """Mean monthly review rate per city.

    ``nulls="skip"`` averages over listings that have a rate; ``"zero"``
    counts listings without one as zero.
    """
    rate = F.col("reviews_per_month")
    if nulls == "zero":
        rate = F.coalesce(rate, F.lit(0.0))
    elif nulls != "skip":
        raise ValueError(f"nulls must be 'skip' or 'zero', got {nulls!r}")
    return listings_clean.groupBy("city").agg(F.avg(rate).alias("avg_reviews_per_month"))


def nights_booked_total(listings_clean: DataFrame) -> DataFrame:
    """Estimated nights booked per year over all listings."""
    return listings_clean.agg(nights_a_year(F.sum(F.col("reviews_per_month"))).alias("nights"))


def nights_booked_by_city(listings_clean: DataFrame) -> DataFrame:
    """Estimated nights booked per year in each city."""
    return listings_clean.groupBy("city").agg(nights_a_year(F.sum(F.col("reviews_per_month"))).alias("nights"))


def revenue_by_city(listings_clean: DataFrame) -> DataFrame:
    """Estimated yearly guest spend per city: each listing's nights times its price, summed."""
    spend = F.col("reviews_per_month") * F.col("price")
    return listings_clean.groupBy("city").agg(nights_a_year(F.sum(spend)).alias("revenue"))


def listings_per_host(listings_clean: DataFrame) -> DataFrame:
    """``(host_id, n_listings)``."""
    return listings_clean.groupBy("host_id").agg(F.count("*").alias("n_listings"))


def hosts_by_listing_count(listings_clean: DataFrame) -> DataFrame:
    """``(host_id, n_listings, rank)``: rank 1, 2, ... by count descending, then host id."""
    from roomscope.operators.ranking import with_global_rank

    return with_global_rank(listings_per_host(listings_clean), [F.desc("n_listings"), F.asc("host_id")])


def _concentration(per_host: DataFrame, *keys: str) -> DataFrame:
    n_hosts = F.count("*")
    return per_host.groupBy(*keys).agg(
        n_hosts.alias("n_hosts"),
        F.try_divide(F.sum("n_listings"), n_hosts).alias("avg_listings_per_host"),
        F.try_divide(F.count_if(F.col("n_listings") > 1) * 100, n_hosts).alias("multi_listing_host_pct"),
    )


def host_concentration(listings_clean: DataFrame) -> DataFrame:
    """One row: hosts, mean listings per host and the share of multi-listing hosts."""
    return _concentration(listings_per_host(listings_clean))


def host_concentration_by_city(listings_clean: DataFrame) -> DataFrame:
    """Host concentration per city; a host active in two cities counts in each."""
    per_host = listings_clean.groupBy("city", "host_id").agg(F.count("*").alias("n_listings"))
    return _concentration(per_host, "city")


def top_k_per_group(counts: DataFrame, group: str, entity: str, k: int) -> DataFrame:
    """Keep the ``k`` largest ``n`` per ``group``, ties by ``entity`` ascending.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per group however large
    the group is.
    """
    w = Window.partitionBy(group).orderBy(F.desc("n"), F.asc(entity))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", entity, "n")


def top_hosts_by_city(listings_clean: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hosts with most listings in each city: ``(city, rank, host_id, n)``."""
    counts = listings_clean.groupBy("city", "host_id").agg(F.count("*").alias("n"))
    return top_k_per_group(counts, "city", "host_id", k)


def stays_by_city(listings_clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """``(city, reviewer_id)`` per distinct review; reviews of unknown listings drop out."""
    stays = reviews.select("id", "listing_id", "reviewer_id").dropDuplicates(["id"])
    cities = dealt_anew(listings_clean.select(F.col("id").alias("lid"), "city"))
    return stays.join(cities, stays["listing_id"] == cities["lid"]).select("city", "reviewer_id")


def top_guests_by_city(listings_clean: DataFrame, reviews: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` guests with most stays in each city: ``(city, rank, reviewer_id, n)``."""
    counts = stays_by_city(listings_clean, reviews).groupBy("city", "reviewer_id").agg(F.count("*").alias("n"))
    return top_k_per_group(counts, "city", "reviewer_id", k)


def widen_top3(ranked: DataFrame, group: str, entity: str) -> DataFrame:
    """One row per group with ``n_i, id_i`` for ranks 1 to 3; NULL where missing."""
    cols = []
    for i in (1, 2, 3):
        hit = F.col("rank") == i
        cols += [F.max(F.when(hit, F.col("n"))).alias(f"n_{i}"), F.max(F.when(hit, F.col(entity))).alias(f"id_{i}")]
    return ranked.groupBy(group).agg(*cols)


def top_hosts_wide(listings_clean: DataFrame) -> DataFrame:
    return widen_top3(top_hosts_by_city(listings_clean, 3), "city", "host_id")


def top_guests_wide(listings_clean: DataFrame, reviews: DataFrame) -> DataFrame:
    return widen_top3(top_guests_by_city(listings_clean, reviews, 3), "city", "reviewer_id")


def avg_price_by_neighborhood(pairs: DataFrame) -> DataFrame:
    """Listing count and mean price per neighborhood.

    ``pairs`` holds one row per distinct ``(id, neighborhood)`` with the
    listing's ``price``; a listing with two names counts in both.
    """
    return pairs.groupBy("neighborhood").agg(F.count("*").alias("n_listings"), F.avg(F.col("price")).alias("avg_price"))


# What each query returns, restated in DuckDB SQL over the raw tables.

_CL = {"clean_listings": q.CLEAN_LISTINGS}
_NIGHTS = "/ 7 * 10 * 3 * 12"

DISTINCT_CITIES_SQL = "SELECT DISTINCT city FROM listings"

CITY_COUNT_SQL = "SELECT count(*) AS n_cities FROM (SELECT DISTINCT city FROM listings)"

CITY_PRICE_REPORT_SQL = q.with_ctes(f"SELECT city, {q.mean('price')} AS avg_price FROM clean_listings GROUP BY city", **_CL)

CITY_ROOM_TYPE_PRICE_REPORT_SQL = q.with_ctes(
    f"SELECT city, room_type, {q.mean('price')} AS avg_price FROM clean_listings GROUP BY city, room_type", **_CL
)

AVG_REVIEWS_BY_CITY_SQL = q.with_ctes(
    f"SELECT city, {q.mean('reviews_per_month')} AS avg_reviews_per_month FROM clean_listings GROUP BY city", **_CL
)

NIGHTS_BOOKED_TOTAL_SQL = q.with_ctes(
    f"SELECT {q.total('reviews_per_month')} {_NIGHTS} AS nights FROM clean_listings", **_CL
)

CITY_NIGHTS_REPORT_SQL = q.with_ctes(
    f"SELECT city, {q.total('reviews_per_month')} {_NIGHTS} AS nights FROM clean_listings GROUP BY city", **_CL
)

CITY_REVENUE_REPORT_SQL = q.with_ctes(
    f"SELECT city, {q.total('reviews_per_month * price')} {_NIGHTS} AS revenue FROM clean_listings GROUP BY city", **_CL
)

LISTINGS_PER_HOST_SQL = q.with_ctes(
    "SELECT host_id, count(*) AS n_listings FROM clean_listings GROUP BY host_id", **_CL
)

HOSTS_BY_LISTING_COUNT_SQL = q.with_ctes(
    """
SELECT host_id, n_listings, row_number() OVER (ORDER BY n_listings DESC, host_id ASC) AS rank
FROM (SELECT host_id, count(*) AS n_listings FROM clean_listings GROUP BY host_id)
""",
    **_CL,
)

HOST_CONCENTRATION_REPORT_SQL = q.with_ctes(
    """
SELECT count(*) AS n_hosts, sum(n) / count(*) AS avg_listings_per_host,
       count_if(n > 1) * 100 / count(*) AS multi_listing_host_pct
FROM (SELECT host_id, count(*) AS n FROM clean_listings GROUP BY host_id)
""",
    **_CL,
)

HOST_CONCENTRATION_BY_CITY_SQL = q.with_ctes(
    """
SELECT city, count(*) AS n_hosts, sum(n) / count(*) AS avg_listings_per_host,
       count_if(n > 1) * 100 / count(*) AS multi_listing_host_pct
FROM (SELECT city, host_id, count(*) AS n FROM clean_listings GROUP BY city, host_id)
GROUP BY city
""",
    **_CL,
)

_TOP_HOSTS = """
SELECT city, rank, host_id, n FROM (
  SELECT city, host_id, n, row_number() OVER (PARTITION BY city ORDER BY n DESC, host_id) AS rank
  FROM (SELECT city, host_id, count(*) AS n FROM clean_listings GROUP BY city, host_id)
) WHERE rank <= {k}
"""

TOP_HOSTS_BY_CITY_SQL = q.with_ctes(_TOP_HOSTS.replace("{k}", "3"), **_CL)

_STAYS = """
SELECT l.city, r.reviewer_id
FROM (SELECT DISTINCT ON (id) id, listing_id, reviewer_id FROM reviews) r
JOIN clean_listings l ON l.id = r.listing_id
"""

_TOP_GUESTS = """
SELECT city, rank, reviewer_id, n FROM (
  SELECT city, reviewer_id, n, row_number() OVER (PARTITION BY city ORDER BY n DESC, reviewer_id) AS rank
  FROM (SELECT city, reviewer_id, count(*) AS n FROM stays GROUP BY city, reviewer_id)
) WHERE rank <= 3
"""

TOP_GUESTS_BY_CITY_SQL = q.with_ctes("SELECT * FROM top", clean_listings=q.CLEAN_LISTINGS, stays=_STAYS, top=_TOP_GUESTS)


def _wide(entity: str) -> str:
    cols = ", ".join(
        f"max(CASE WHEN rank = {i} THEN n END) AS n_{i}, max(CASE WHEN rank = {i} THEN {entity} END) AS id_{i}"
        for i in (1, 2, 3)
    )
    return f"SELECT city, {cols} FROM top GROUP BY city"


TOP_HOSTS_BY_CITY_REPORT_SQL = q.with_ctes(
    _wide("host_id"), clean_listings=q.CLEAN_LISTINGS, top=_TOP_HOSTS.replace("{k}", "3")
)

TOP_GUESTS_BY_CITY_REPORT_SQL = q.with_ctes(
    _wide("reviewer_id"), clean_listings=q.CLEAN_LISTINGS, stays=_STAYS, top=_TOP_GUESTS
)

AVG_PRICE_BY_NEIGHBORHOOD_SQL = q.with_ctes(
    f"""
SELECT p.neighborhood, count(*) AS n_listings, {q.mean("l.price")} AS avg_price
FROM (SELECT DISTINCT listing_id, neighborhood FROM clean_map) p
JOIN clean_listings l ON l.id = p.listing_id
GROUP BY p.neighborhood
""",
    clean_listings=q.CLEAN_LISTINGS,
    clean_map=q.CLEAN_MAP,
)


def amenity_counts_by_city(listings_clean: DataFrame) -> DataFrame:
    """Listings per city offering each amenity; repeats within a listing count once."""
    items = listings_clean.select("city", F.explode(F.array_distinct(amenity_list("amenities"))).alias("amenity"))
    return items.groupBy("city", "amenity").agg(F.count("*").alias("n_listings"))


AMENITY_COUNTS_BY_CITY_SQL = q.with_ctes(
    f"SELECT city, amenity, count(*) AS n_listings FROM "
    f"(SELECT city, unnest(list_distinct({q.amenities('amenities')})) AS amenity FROM clean_listings) "
    "GROUP BY city, amenity",
    **_CL,
)


def stays_by_city_month(listings_clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed stays (distinct review ids) per city and month of the review date.

    Reviews whose date text is not a valid ISO date are left out.
    """
    stays = reviews.select("id", "listing_id", "date").dropDuplicates(["id"])
    cities = dealt_anew(listings_clean.select(F.col("id").alias("lid"), "city"))
    month = month_of(F.col("date"))
    located = stays.join(cities, stays["listing_id"] == cities["lid"]).select("city", month.alias("month"))
    return located.where(F.col("month").isNotNull()).groupBy("city", "month").agg(F.count("*").alias("n_stays"))


STAYS_BY_CITY_MONTH_SQL = q.with_ctes(
    """
SELECT l.city, strftime(TRY_CAST(r.date AS DATE), '%Y-%m') AS month, count(*) AS n_stays
FROM (SELECT DISTINCT ON (id) id, listing_id, date FROM reviews
      WHERE regexp_full_match(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')) r
JOIN clean_listings l ON l.id = r.listing_id
WHERE TRY_CAST(r.date AS DATE) IS NOT NULL
GROUP BY 1, 2
""",
    **_CL,
)


def revenue_by_neighborhood(pairs: DataFrame) -> DataFrame:
    """Estimated yearly guest spend per neighborhood.

    ``pairs`` holds one row per distinct ``(id, neighborhood)`` with the
    listing's ``reviews_per_month`` and ``price``. As for cities: each
    listing's rate times its price, summed over listings with both, then
    scaled to nights per year. A listing mapped to two names counts in both.
    """
    spend = F.col("reviews_per_month") * F.col("price")
    return pairs.groupBy("neighborhood").agg(nights_a_year(F.sum(spend)).alias("revenue"))


REVENUE_BY_NEIGHBORHOOD_SQL = q.with_ctes(
    f"""
SELECT p.neighborhood, {q.total("l.reviews_per_month * l.price")} {_NIGHTS} AS revenue
FROM (SELECT DISTINCT listing_id, neighborhood FROM clean_map) p
JOIN clean_listings l ON l.id = p.listing_id
GROUP BY p.neighborhood
""",
    clean_listings=q.CLEAN_LISTINGS,
    clean_map=q.CLEAN_MAP,
)
