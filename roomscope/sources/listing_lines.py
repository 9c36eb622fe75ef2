"""Parse the positional, tab-separated listings export.

The export is several city files concatenated, so header lines recur inside
it; some lines are cut short, some carry ids that are not integers, and some
appear twice. Parsing keeps one typed row per listing id, drops the header
lines and sets aside lines without an integer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope.functions.parsing import parse_decimal, parse_int64, parse_price
from roomscope.functions.text import normalize_text

# Field positions (from 0) of the columns read from a tab-separated line.
FIELD_POSITIONS = {
    "amenities": 2,
    "host_id": 8,
    "description": 19,
    "city": 38,
    "id": 43,
    "latitude": 51,
    "longitude": 54,
    "name": 60,
    "price": 65,
    "room_type": 81,
}

PARSED_COLUMNS = [
    "id", "line_no", "host_id", "name", "city", "room_type", "price",
    "latitude", "longitude", "amenities", "description",
]


def _fields(line: Column) -> Column:
    return F.split(line, "\t", -1)


def _field(fields: Column, name: str) -> Column:
    # get() yields NULL past the end of a short line instead of failing.
    return F.get(fields, FIELD_POSITIONS[name])


def _is_header(fields: Column) -> Column:
    """A header line has no integer id and a description that reads 'description'."""
    return parse_int64(_field(fields, "id")).isNull() & (
        normalize_text(_field(fields, "description")) == "description"
    )


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Remove header lines wherever they occur; data lines, repeats included, stay."""
    return lines.where(~_is_header(_fields(F.col("line"))))


def _typed(lines: DataFrame) -> DataFrame:
    f = _fields(F.col("line"))
    return lines.select(
        parse_int64(_field(f, "id")).alias("id"),
        "line_no",
        parse_int64(_field(f, "host_id")).alias("host_id"),
        _field(f, "name").alias("name"),
        _field(f, "city").alias("city"),
        _field(f, "room_type").alias("room_type"),
        parse_price(_field(f, "price")).alias("price"),
        parse_decimal(_field(f, "latitude")).alias("latitude"),
        parse_decimal(_field(f, "longitude")).alias("longitude"),
        _field(f, "amenities").alias("amenities"),
        _field(f, "description").alias("description"),
        _is_header(f).alias("is_header"),
        "line",
    )


def quarantined_listing_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither headers nor carry an integer id: ``(line_no, line)``."""
    typed = _typed(lines)
    return typed.where(F.col("id").isNull() & ~F.col("is_header")).select("line_no", "line")


def count_listing_lines(lines: DataFrame) -> DataFrame:
    """One row: all lines, header lines, and lines that are set aside."""
    rejected = F.col("id").isNull() & ~F.col("is_header")
    return _typed(lines).agg(
        F.count("*").alias("n_lines"), F.count_if("is_header").alias("n_headers"), F.count_if(rejected).alias("n_rejected")
    )


def parse_listing_lines(lines: DataFrame) -> DataFrame:
    """Typed listings from the positional export, one row per id.

    Of lines sharing an id the lowest ``line_no`` wins. The choice is an
    aggregate (``min`` of a struct led by ``line_no``), so it combines
    map-side and never gathers a repeated id's lines in one place.
    """
    typed = _typed(lines).where(F.col("id").isNotNull())
    rest = [c for c in PARSED_COLUMNS if c != "id"]
    first = typed.groupBy("id").agg(F.min(F.struct(*rest)).alias("row"))
    return first.select("id", *[F.col(f"row.{c}").alias(c) for c in rest])


def lookup_listing(parsed: DataFrame, listing_id: int) -> DataFrame:
    """The one parsed row with ``listing_id``; an unknown id is an error.

    The id filter is pushed below the de-duplicating aggregate, so the check
    and the result each cost one filtered pass over the export.
    """
    row = parsed.where(F.col("id") == listing_id)
    if not row.take(1):
        raise ValueError(f"unknown listing id {listing_id}")
    return row
