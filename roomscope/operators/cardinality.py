"""Distinct counts per column and per group, exact and approximate.

NULL counts as one value when present. The exact count unpivots every
column into ``(column_name, value)`` rows and counts distinct pairs, one
shuffle for all columns. The approximate counts merge HyperLogLog sketches
map-side (no value is shuffled) and are exact at small cardinalities, where
the sketch still stores its hashed values as a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope import checksql as q

# log2 of the sketch's bucket count: relative standard error ~1.04 / 2^(12/2)
# would be 1.6%; 2^14 buckets give ~0.8%, comfortably inside a 5% bound.
HLL_LG_K = 14


def column_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, n_distinct)`` with exact counts for every column."""
    columns = list(columns or df.columns)
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.value")
    distinct = long.distinct()
    return distinct.groupBy("column_name").agg(F.count("*").alias("n_distinct"))


def _approx_distinct(c: Column) -> Column:
    # hll_sketch_agg skips NULL; add one when the column holds a NULL.
    has_null = (F.count("*") > F.count(c)).cast("bigint")
    hll = F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K))
    return F.coalesce(hll, F.lit(0)).cast("bigint") + has_null


def _countable(df: DataFrame, column: str) -> Column:
    # Sketches ignore empty strings; a fixed character before each text makes them count.
    is_text = df.schema[column].dataType.typeName() == "string"
    return F.concat(F.lit("="), F.col(column)) if is_text else F.col(column)


def approx_column_cardinality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, n_distinct_approx)`` from one pass of sketches."""
    columns = list(columns or df.columns)
    wide = df.agg(*[_approx_distinct(_countable(df, c)).alias(c) for c in columns])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_distinct_approx")) for c in columns]
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.n_distinct_approx")


def approx_distinct_by_group(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """``(group, out)``: approximate distinct non-NULL ``value`` per ``group``."""
    hll = F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K))
    return df.groupBy(group).agg(F.coalesce(hll, F.lit(0)).cast("bigint").alias(out))


# What each query returns, restated in DuckDB SQL over the raw tables.

LISTINGS_COLUMNS = [
    "id", "host_id", "host_name", "name", "city", "room_type", "price", "amenities",
    "description", "latitude", "longitude", "reviews_per_month", "number_of_reviews", "accommodates",
]

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) "
    f"AS n_distinct FROM listings"
    for c in LISTINGS_COLUMNS
)

APPROX_DISTINCT_HOSTS_BY_CITY_SQL = "SELECT city, count(DISTINCT host_id) AS n_hosts_approx FROM listings GROUP BY city"

APPROX_DISTINCT_GUESTS_BY_CITY_SQL = q.with_ctes(
    "SELECT l.city, count(DISTINCT r.reviewer_id) AS n_guests_approx FROM reviews r "
    "JOIN clean_listings l ON l.id = r.listing_id GROUP BY l.city",
    clean_listings=q.CLEAN_LISTINGS,
)
