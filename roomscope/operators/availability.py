"""Calendar availability: who is free on a date, occupancy per listing.

The calendar is the largest table and one multi-unit listing can hold a
large share of its rows, with disagreeing flags for the same day. Every
operator here combines rows map-side before the shuffle: per listing it
gathers the set of distinct date texts (all of them, and the free ones), so
a hot listing shrinks to at most one entry per calendar day in each task,
and a single shuffle on the listing id does the rest. A set is bounded by
the number of days the calendar spans, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomscope import checksql as q
from roomscope.functions.parsing import parse_price


def _is_free() -> F.Column:
    return F.col("available") == "t"


def listings_free_on_date(calendar: DataFrame, date: str) -> DataFrame:
    """Distinct ids with at least one row for ``date`` whose flag is exactly 't'.

    Both predicates are plain comparisons with literals, so they are pushed
    into the Parquet scan.
    """
    return calendar.where((F.col("date") == date) & _is_free()).select("listing_id").distinct()


def available_listings(listings_clean: DataFrame, calendar: DataFrame, date: str) -> DataFrame:
    """Listings free on ``date``, each once: a semi-join, so repeats never multiply rows."""
    free = listings_free_on_date(calendar, date)
    return listings_clean.join(free, listings_clean["id"] == free["listing_id"], "left_semi").select(
        "id", "name", "room_type", "price"
    )


def date_sets(calendar: DataFrame) -> DataFrame:
    """``(listing_id, dates, free_dates)``: distinct date texts per listing, and those free.

    A date is free when any of its rows (any unit) says 't'.
    """
    return calendar.groupBy("listing_id").agg(
        F.collect_set("date").alias("dates"),
        F.collect_set(F.when(_is_free(), F.col("date"))).alias("free_dates"),
    )


def occupancy_by_listing(calendar: DataFrame) -> DataFrame:
    """Days, free days, booked days and the booked share per calendar listing."""
    out = date_sets(calendar).select(
        "listing_id",
        F.size("dates").cast("bigint").alias("days"),
        F.size("free_dates").cast("bigint").alias("free_days"),
    )
    booked = F.col("days") - F.col("free_days")
    return out.select(
        "listing_id", "days", "free_days", booked.alias("booked_days"), (booked / F.col("days")).alias("occupancy")
    )


def free_periods_by_listing(calendar_clean: DataFrame) -> DataFrame:
    """Every unbroken run of free days per listing, with its nights and total asking price.

    A day costs what the listing's cheapest free unit asks; a run with a day
    that has no price has no total. Units are combined before the shuffle, so
    the window sees one row per listing and free day at most.
    """
    free = calendar_clean.where("available AND day IS NOT NULL").groupBy("listing_id", "day").agg(F.min("price").alias("price"))
    # Within a run, days and their row numbers grow alike.
    number = F.row_number().over(Window.partitionBy("listing_id").orderBy("day"))
    runs = free.withColumn("run", F.date_sub("day", number)).groupBy("listing_id", "run")
    total = F.when(F.count("price") == F.count("*"), F.sum("price"))
    return runs.agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("nights"), total.alias("total_price")
    ).drop("run")


def free_listings_by_city_date(listings_clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Number of listings free on each date in each city; unknown calendar ids drop out.

    Free dates are gathered per listing first, so the join to the listings
    sees one row per listing and inherits the calendar's partitioning.
    """
    free = calendar.where(_is_free()).groupBy("listing_id").agg(F.collect_set("date").alias("dates"))
    cities = listings_clean.select("id", "city")
    joined = free.join(cities, free["listing_id"] == cities["id"])
    per_day = joined.select("city", F.explode("dates").alias("date"))
    return per_day.groupBy("city", "date").agg(F.count("*").alias("n_free"))


def free_listings_by_date(calendar: DataFrame) -> DataFrame:
    """Number of distinct listings free on each date (batch form of the stream)."""
    free = calendar.where(_is_free()).select("listing_id", "date").distinct()
    return free.groupBy("date").agg(F.count("*").alias("n_free"))


# What each query returns, restated in DuckDB SQL over the raw tables.

LISTINGS_FREE_ON_DATE_SQL = (
    "SELECT DISTINCT listing_id FROM calendar_days WHERE date = '{date}' AND available = 't'"
)

AVAILABLE_LISTINGS_SQL = q.with_ctes(
    "SELECT id, name, room_type, price FROM clean_listings "
    "WHERE id IN (SELECT listing_id FROM calendar_days WHERE date = '{date}' AND available = 't')",
    clean_listings=q.CLEAN_LISTINGS,
)

OCCUPANCY_BY_LISTING_SQL = """
SELECT listing_id, count(*) AS days, count_if(free) AS free_days,
       count(*) - count_if(free) AS booked_days,
       (count(*) - count_if(free)) / count(*) AS occupancy
FROM (SELECT listing_id, date, bool_or(available = 't') AS free FROM calendar_days GROUP BY 1, 2)
GROUP BY listing_id
"""

FREE_PERIODS_BY_LISTING_SQL = f"""
WITH free AS (
  SELECT listing_id, CAST(day AS DATE) AS day, min(price) AS price
  FROM (SELECT listing_id, {q.price('price')} AS price, available,
               CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS day FROM calendar_days)
  WHERE available = 't' AND day IS NOT NULL GROUP BY 1, 2
), starts AS (
  SELECT *, coalesce(day - lag(day) OVER (PARTITION BY listing_id ORDER BY day) > 1, true) AS new_run FROM free
), runs AS (
  SELECT *, count_if(new_run) OVER (PARTITION BY listing_id ORDER BY day) AS run FROM starts
)
SELECT listing_id, min(day) AS first_day, max(day) AS last_day, count(*) AS nights,
       CASE WHEN count(price) = count(*) THEN sum(price) END AS total_price
FROM runs GROUP BY listing_id, run
"""

FREE_LISTINGS_BY_CITY_DATE_SQL = q.with_ctes(
    """
SELECT l.city, f.date, count(*) AS n_free
FROM (SELECT DISTINCT listing_id, date FROM calendar_days WHERE available = 't') f
JOIN clean_listings l ON l.id = f.listing_id
GROUP BY l.city, f.date
""",
    clean_listings=q.CLEAN_LISTINGS,
)

FREE_LISTINGS_BY_DATE_SQL = """
SELECT date, count(DISTINCT listing_id) AS n_free FROM calendar_days WHERE available = 't' GROUP BY date
"""


def month_of(date_text: F.Column) -> F.Column:
    """``YYYY-MM`` of an ISO date text; NULL when the text is not a valid date.

    For a valid ``yyyy-MM-dd`` text the month is its first seven characters,
    which avoids formatting a date per row.
    """
    valid = date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & date_text.try_cast("date").isNotNull()
    return F.when(valid, F.substring(date_text, 1, 7))


def occupancy_by_city_month(listings_clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar days, booked days and the booked share per city and month.

    A listing's day is booked when none of its rows for that date is free.
    Per listing, the booked dates are its dates minus its free dates (a hash
    set difference), so each listing-day is tagged once without pairwise
    comparisons; days whose text is not a valid ISO date are left out.
    """
    sets = date_sets(calendar).select(
        "listing_id", "free_dates", F.array_except("dates", "free_dates").alias("booked_dates")
    )
    cities = listings_clean.select("id", "city")
    joined = sets.join(cities, sets["listing_id"] == cities["id"])
    tagged = F.concat(
        F.transform("free_dates", lambda d: F.struct(d.alias("date"), F.lit(0).alias("booked"))),
        F.transform("booked_dates", lambda d: F.struct(d.alias("date"), F.lit(1).alias("booked"))),
    )
    days = joined.select("city", F.explode(tagged).alias("d")).select(
        "city", month_of(F.col("d.date")).alias("month"), F.col("d.booked").alias("booked")
    )
    out = days.where(F.col("month").isNotNull()).groupBy("city", "month").agg(
        F.count("*").alias("days"), F.sum("booked").cast("bigint").alias("booked_days")
    )
    return out.withColumn("occupancy", F.col("booked_days") / F.col("days"))


def asking_price_by_city_date(listings_clean: DataFrame, calendar: DataFrame) -> DataFrame:
    """Free listings with an asking price and their mean price, per city and date.

    A listing's price on a date is the lowest price among its free rows for
    that date (the cheapest free unit of a multi-unit listing).
    """
    priced = calendar.where(_is_free()).select("listing_id", "date", parse_price("price").alias("price"))
    # min skips missing prices, so they can go after the aggregate, when there are fewer rows.
    per_listing = priced.groupBy("listing_id", "date").agg(F.min("price").alias("price")).where(F.col("price").isNotNull())
    cities = listings_clean.select("id", "city")
    joined = per_listing.join(cities, per_listing["listing_id"] == cities["id"])
    return joined.groupBy("city", "date").agg(F.count("*").alias("n_listings"), F.avg(F.col("price")).alias("avg_price"))


_SQL_MONTH = "strftime(TRY_CAST(CASE WHEN regexp_full_match({d}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN {d} END AS DATE), '%Y-%m')"

OCCUPANCY_BY_CITY_MONTH_SQL = q.with_ctes(
    f"""
SELECT l.city, month, count(*) AS days, CAST(sum(booked) AS BIGINT) AS booked_days,
       sum(booked) / count(*) AS occupancy
FROM (SELECT listing_id, {_SQL_MONTH.format(d='date')} AS month,
             CASE WHEN bool_or(available = 't') THEN 0 ELSE 1 END AS booked
      FROM calendar_days GROUP BY listing_id, date) c
JOIN clean_listings l ON l.id = c.listing_id
WHERE month IS NOT NULL
GROUP BY l.city, month
""",
    clean_listings=q.CLEAN_LISTINGS,
)

ASKING_PRICE_BY_CITY_DATE_SQL = q.with_ctes(
    f"""
SELECT l.city, c.date, count(*) AS n_listings, {q.mean("c.price")} AS avg_price
FROM (SELECT listing_id, date, min({q.price('price')}) AS price FROM calendar_days
      WHERE available = 't' AND {q.price('price')} IS NOT NULL GROUP BY listing_id, date) c
JOIN clean_listings l ON l.id = c.listing_id
GROUP BY l.city, c.date
""",
    clean_listings=q.CLEAN_LISTINGS,
)
