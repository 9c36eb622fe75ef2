"""Typing and cleaning of the raw exports.

Each function takes raw DataFrames and returns a typed one built only from
Spark's built-in expressions, so the work stays inside whole-stage codegen
and Parquet column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope import checksql as q
from roomscope.functions.parsing import parse_decimal, parse_int64, parse_price, with_sentinel
from roomscope.functions.text import amenity_list, normalize_text, tokenize

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def clean_listings(listings: DataFrame) -> DataFrame:
    """One typed row per listing id of the by-name export.

    Repeated ids are identical copies, so de-duplicating on the id alone is
    exact; it shuffles only on the id and combines copies map-side.
    """
    return listings.dropDuplicates(["id"]).select(
        "id",
        "host_id",
        "name",
        "city",
        "room_type",
        parse_price("price").alias("price"),
        parse_decimal("latitude").alias("latitude"),
        parse_decimal("longitude").alias("longitude"),
        parse_decimal("reviews_per_month").alias("reviews_per_month"),
        "amenities",
        "description",
    )


def clean_prices(listings: DataFrame) -> DataFrame:
    """``(id, price_value)`` for every row, repeats kept."""
    return listings.select("id", parse_price("price").alias("price_value"))


def coerce_coordinates(listings: DataFrame, sentinel: float | None = None) -> DataFrame:
    """Latitude and longitude in degrees; invalid text becomes NULL or ``sentinel``."""
    return listings.select(
        "id",
        with_sentinel(parse_decimal("latitude"), sentinel).alias("latitude"),
        with_sentinel(parse_decimal("longitude"), sentinel).alias("longitude"),
    )


def coerce_numeric(df: DataFrame, types: dict[str, str], sentinel: float | None = None) -> DataFrame:
    """Type text columns as ``"bigint"`` or ``"double"`` without failing on bad values.

    Invalid text becomes NULL, or ``sentinel`` when one is given; other
    columns pass through unchanged.
    """
    parsers = {"bigint": parse_int64, "double": parse_decimal}
    unknown = set(types.values()) - set(parsers)
    if unknown:
        raise ValueError(f"unsupported types {sorted(unknown)}; use 'bigint' or 'double'")
    cols = []
    for name in df.columns:
        if name in types:
            typed = parsers[types[name]](F.col(name).cast("string"))
            if sentinel is not None:
                typed = F.coalesce(typed, F.lit(sentinel).cast(types[name]))
            cols.append(typed.alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def valid_day(name: str) -> Column:
    """An ISO date as a date, NULL for any other text."""
    # The pattern fixes the shape; the cast rejects impossible days such as 2017-02-30.
    return F.when(F.col(name).rlike(ISO_DATE_PATTERN), F.col(name).try_cast("date"))


def clean_calendar(calendar: DataFrame) -> DataFrame:
    """Typed calendar rows: the day as a date, availability as a flag, price as a number."""
    return calendar.select(
        "listing_id",
        valid_day("date").alias("day"),
        F.col("available").eqNullSafe("t").alias("available"),
        parse_price("price").alias("price"),
    )


def clean_neighborhood_map(neighborhood_map: DataFrame) -> DataFrame:
    """The map with an absent name read as ''; names otherwise kept exactly."""
    return neighborhood_map.select("listing_id", F.coalesce("neighborhood", F.lit("")).alias("neighborhood"))


def clean_amenities(listings_clean: DataFrame) -> DataFrame:
    """``(id, amenity_list)``: lower-case amenity names in text order."""
    return listings_clean.select("id", amenity_list("amenities").alias("amenity_list"))


def normalize_descriptions(listings_clean: DataFrame) -> DataFrame:
    """``(id, normalized)``: lower-case letters and spaces of each description."""
    return listings_clean.select("id", normalize_text("description").alias("normalized"))


def tokenize_descriptions(listings_clean: DataFrame, drop_empty: bool = False) -> DataFrame:
    """``(id, tokens)``: each normalised description split on single spaces."""
    return listings_clean.select("id", tokenize(normalize_text("description"), drop_empty).alias("tokens"))


def reviewed_listings(listings_clean: DataFrame) -> DataFrame:
    """Listings with a monthly review rate."""
    return listings_clean.where(F.col("reviews_per_month").isNotNull()).select("id", "city", "reviews_per_month")


def sample_listings(listings: DataFrame, fraction: float = 1.0, seed: int = 7) -> DataFrame:
    """Seeded Bernoulli sample without replacement; 1.0 keeps every row."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    return listings.sample(withReplacement=False, fraction=fraction, seed=seed)


# What each query returns, restated in DuckDB SQL over the raw tables.

CLEAN_LISTINGS_SQL = q.CLEAN_LISTINGS

CLEAN_PRICES_SQL = f"SELECT id, {q.price('price')} AS price_value FROM listings"

COERCE_COORDINATES_SQL = f"SELECT id, {q.dec('latitude')} AS latitude, {q.dec('longitude')} AS longitude FROM listings"

CLEAN_CALENDAR_SQL = f"""
SELECT listing_id,
       CASE WHEN regexp_full_match(date, '{ISO_DATE_PATTERN}') THEN TRY_CAST(date AS DATE) END AS day,
       coalesce(available = 't', false) AS available, {q.price('price')} AS price
FROM calendar_days
"""

CLEAN_NEIGHBORHOOD_MAP_SQL = q.CLEAN_MAP

CLEAN_AMENITIES_SQL = q.with_ctes(
    f"SELECT id, {q.amenities('amenities')} AS amenity_list FROM clean_listings", clean_listings=q.CLEAN_LISTINGS
)

NORMALIZE_DESCRIPTIONS_SQL = q.with_ctes(
    f"SELECT id, {q.normalize('description')} AS normalized FROM clean_listings", clean_listings=q.CLEAN_LISTINGS
)

TOKENIZE_DESCRIPTIONS_SQL = q.with_ctes(q.TOKENS, clean_listings=q.CLEAN_LISTINGS)

REVIEWED_LISTINGS_SQL = q.with_ctes(
    "SELECT id, city, reviews_per_month FROM clean_listings WHERE reviews_per_month IS NOT NULL",
    clean_listings=q.CLEAN_LISTINGS,
)

SAMPLE_LISTINGS_SQL = "SELECT * FROM listings"

PARSE_LISTING_LINES_SQL = q.PARSED_LINES

DROP_HEADER_LINES_SQL = f"SELECT line_no, line FROM listing_lines WHERE NOT {q.HEADER_TEST}"

QUARANTINED_LISTING_LINES_SQL = (
    f"SELECT line_no, line FROM listing_lines WHERE {q.int64(q.field(43))} IS NULL AND NOT {q.HEADER_TEST}"
)
