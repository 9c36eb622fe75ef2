"""Structured Streaming versions of the availability and top-guest reports."""

from roomscope.streaming.results import read_latest_result
from roomscope.streaming.availability_stream import start_free_listings_by_date
from roomscope.streaming.guest_stream import start_top_guests_by_city

__all__ = ["read_latest_result", "start_free_listings_by_date", "start_top_guests_by_city"]
