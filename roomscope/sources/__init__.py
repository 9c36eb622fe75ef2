"""Readers for the raw exports and writers for job outputs."""

from roomscope.sources.listing_lines import (
    drop_header_lines,
    parse_listing_lines,
    quarantined_listing_lines,
)
from roomscope.sources.tables import SCHEMAS, read_table, stream_table
from roomscope.sources.writers import (
    read_ranked_tsv,
    write_ranked_tsv,
    write_report_csv,
    write_tuple_text,
)

__all__ = [
    "SCHEMAS",
    "drop_header_lines",
    "parse_listing_lines",
    "quarantined_listing_lines",
    "read_ranked_tsv",
    "read_table",
    "stream_table",
    "write_ranked_tsv",
    "write_report_csv",
    "write_tuple_text",
]
