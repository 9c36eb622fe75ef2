"""DuckDB SQL fragments that restate the cleaning rules independently.

Each query module keeps, next to its Spark code, a SQL statement of what the
query returns, written for DuckDB over the raw tables registered as views
under their table names. The tests run both and compare. The fragments here
spell out the shared parsing and cleaning rules once.
"""

from __future__ import annotations

DECIMAL_RE = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *$"
INT64_RE = r"^ *[+-]?[0-9]+ *$"


def dec(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{DECIMAL_RE}') THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def int64(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{INT64_RE}') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def price(x: str) -> str:
    return dec(f"translate({x}, '$,', '')")


def normalize(x: str) -> str:
    return f"lower(regexp_replace(coalesce({x}, ''), '[^\\p{{L}} ]', '', 'g'))"


def split_keep_inner(s: str, sep: str, trailing: str) -> str:
    return (
        f"(CASE WHEN {s} = '' THEN [''] WHEN {trailing} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({trailing}, '{sep}') END)"
    )


def tokens(x: str) -> str:
    n = normalize(x)
    return split_keep_inner(n, " ", f"rtrim({n})")


def amenities(x: str) -> str:
    s = f"lower(regexp_replace(coalesce({x}, ''), '[^\\p{{L}} ,]', '', 'g'))"
    return split_keep_inner(s, ",", f"regexp_replace({s}, ',+$', '')")


def total(x: str) -> str:
    return f"sum({x})"


def mean(x: str) -> str:
    return f"avg({x})"


def field(i: int) -> str:
    """Field ``i`` (from 0) of a tab-separated ``line``; NULL past the end."""
    return f"string_split(line, chr(9))[{i + 1}]"


CLEAN_LISTINGS = f"""
SELECT id, host_id, name, city, room_type, {price('price')} AS price,
       {dec('latitude')} AS latitude, {dec('longitude')} AS longitude,
       {dec('reviews_per_month')} AS reviews_per_month, amenities, description
FROM (SELECT DISTINCT ON (id) * FROM listings)
"""

HEADER_TEST = f"({int64(field(43))} IS NULL AND {normalize(field(19))} = 'description')"

PARSED_LINES = f"""
SELECT DISTINCT ON (id) id, line_no, host_id, name, city, room_type, price, latitude, longitude,
       amenities, description
FROM (
  SELECT {int64(field(43))} AS id, line_no, {int64(field(8))} AS host_id, {field(60)} AS name,
         {field(38)} AS city, {field(81)} AS room_type, {price(field(65))} AS price,
         {dec(field(51))} AS latitude, {dec(field(54))} AS longitude, {field(2)} AS amenities,
         {field(19)} AS description
  FROM listing_lines
) WHERE id IS NOT NULL
ORDER BY id, line_no
"""

CLEAN_MAP = "SELECT listing_id, coalesce(neighborhood, '') AS neighborhood FROM neighborhood_map"

TOKENS = f"SELECT id, {tokens('description')} AS tokens FROM clean_listings"


def with_ctes(body: str, **ctes: str) -> str:
    """Prefix ``body`` with ``WITH name AS (...)`` for each CTE in order."""
    if not ctes:
        return body
    return "WITH " + ",\n".join(f"{k} AS ({v})" for k, v in ctes.items()) + "\n" + body
