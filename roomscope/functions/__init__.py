"""Column expressions shared by the operators: parsing, text and geometry."""

from roomscope.functions.geo import haversine_km
from roomscope.functions.parsing import parse_decimal, parse_int64, parse_price
from roomscope.functions.text import amenity_list, normalize_text, tokenize

__all__ = [
    "amenity_list",
    "haversine_km",
    "normalize_text",
    "parse_decimal",
    "parse_int64",
    "parse_price",
    "tokenize",
]
