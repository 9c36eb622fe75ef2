"""The user-facing jobs: validate arguments, compute, write the output.

Each job fails before writing anything when its arguments are invalid or
its target (a listing id or a neighborhood name) is unknown. Writers use
overwrite mode, so rerunning after a stop replaces a broken output folder.
"""

from __future__ import annotations

import datetime
import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.operators import (
    cleaning,
    costays,
    keywords,
    market,
    neighborhoods,
    places,
    price_spread,
    pricing,
    profile,
    recommend,
    relisted,
    scrapes,
    search,
)
from roomscope.session import written_out
from roomscope.sources import exports
from roomscope.sources.listing_lines import parse_listing_lines, quarantined_listing_lines
from roomscope.sources.writers import write_ranked_tsv, write_report_csv, write_tuple_text

_INT_TEXT = re.compile(r"^[+-]?[0-9]+$")
_ISO_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _as_int(value: object, name: str) -> int:
    if isinstance(value, bool):
        raise ValueError(f"{name} must be an integer, got {value!r}")
    if isinstance(value, int):
        return value
    if isinstance(value, str) and _INT_TEXT.match(value.strip()):
        return int(value.strip())
    raise ValueError(f"{name} must be an integer, got {value!r}")


def _as_number(value: object, name: str) -> float:
    if isinstance(value, bool):
        raise ValueError(f"{name} must be a number, got {value!r}")
    try:
        number = float(value) if isinstance(value, (int, float, str)) else math.nan
    except ValueError:
        number = math.nan
    if not math.isfinite(number):
        raise ValueError(f"{name} must be a finite number, got {value!r}")
    return number


def _as_iso_date(value: object, name: str) -> str:
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, str) and _ISO_DATE.match(value):
        try:
            datetime.date.fromisoformat(value)
            return value
        except ValueError:
            pass
    raise ValueError(f"{name} must be an ISO date (YYYY-MM-DD), got {value!r}")


def validate_alternative_args(listing_id, date, pct, km, top_n) -> tuple[int, str, float, float, int]:
    """Check and convert the recommender's five arguments (text or numbers)."""
    top = _as_int(top_n, "top_n")
    if top < 0:
        raise ValueError(f"top_n must not be negative, got {top}")
    return _as_int(listing_id, "listing_id"), _as_iso_date(date, "date"), _as_number(pct, "pct"), _as_number(km, "km"), top


def _listings(table: DataFrame) -> DataFrame:
    """Typed listings of an import as they are, or parsed from the lines of an export."""
    return table if "id" in table.columns else parse_listing_lines(table)


def _ranked_alternatives():
    return [F.desc("common_amenities"), F.asc("id")]


def _ranked_terms():
    return [F.desc("score"), F.asc("term")]


def alternative_listings_job(
    listing_lines: DataFrame, calendar_days: DataFrame, listing_id, date, pct, km, top_n, output_path: str
) -> DataFrame:
    """Rank the alternatives to one listing on a date and write them as TSV."""
    listing_id, date, pct, km, top_n = validate_alternative_args(listing_id, date, pct, km, top_n)
    listings = _listings(listing_lines)
    result = recommend.alternative_listings(listings, calendar_days, listing_id, date, pct, km, top_n)
    write_ranked_tsv(result, output_path, _ranked_alternatives(), single_file=True)
    return result


def listing_keywords_job(listing_lines: DataFrame, listing_id, output_path: str, k: int = 100) -> DataFrame:
    """Score one listing's terms by TF-IDF against all listings; write the best ``k``."""
    listing_id = _as_int(listing_id, "listing_id")
    docs = keywords.documents(_listings(listing_lines))
    result = keywords.listing_keywords(docs, listing_id, _as_int(k, "k"))
    write_ranked_tsv(result, output_path, _ranked_terms(), single_file=True)
    return result


def _kept(result: DataFrame, keep: bool) -> DataFrame:
    # Tuple text cannot be read back exactly (a list holding only '' prints
    # as []), so callers that want the rows too get them from a table of their own.
    return written_out(result, "report-rows") if keep else result


def neighborhood_vocabulary_job(
    listing_lines: DataFrame, neighborhood_map: DataFrame, output_path: str, keep: bool = False
) -> DataFrame:
    """Write every neighborhood's sorted vocabulary as ``(name,[t1, t2, ...])`` lines."""
    docs = keywords.documents(_listings(listing_lines))
    result = neighborhoods.neighborhood_vocabulary(docs, cleaning.clean_neighborhood_map(neighborhood_map))
    result = _kept(result, keep)
    write_tuple_text(result, output_path, ["neighborhood"])
    return result


def neighborhood_keywords_job(
    listing_lines: DataFrame, neighborhood_map: DataFrame, name: str, output_path: str, k: int = 100
) -> DataFrame:
    """Score one neighborhood's terms by TF-IDF across neighborhoods; write the best ``k``."""
    docs = keywords.documents(_listings(listing_lines))
    nmap = cleaning.clean_neighborhood_map(neighborhood_map)
    result = neighborhoods.neighborhood_keywords(docs, nmap, name, _as_int(k, "k"))
    write_ranked_tsv(result, output_path, _ranked_terms(), single_file=True)
    return result


def _report(result: DataFrame, output_path: str, order) -> DataFrame:
    write_report_csv(result, output_path, order)
    return result


def city_price_report(listings: DataFrame, output_path: str) -> DataFrame:
    return _report(market.avg_price_by_city(cleaning.clean_listings(listings)), output_path, ["city"])


def city_room_type_price_report(listings: DataFrame, output_path: str) -> DataFrame:
    result = market.avg_price_by_city_room_type(cleaning.clean_listings(listings))
    return _report(result, output_path, ["city", "room_type"])


def city_nights_report(listings: DataFrame, output_path: str) -> DataFrame:
    return _report(market.nights_booked_by_city(cleaning.clean_listings(listings)), output_path, ["city"])


def city_revenue_report(listings: DataFrame, output_path: str) -> DataFrame:
    return _report(market.revenue_by_city(cleaning.clean_listings(listings)), output_path, ["city"])


def host_concentration_report(listings: DataFrame, output_path: str) -> DataFrame:
    return _report(market.host_concentration(cleaning.clean_listings(listings)), output_path, [])


def top_hosts_by_city_report(listings: DataFrame, output_path: str, keep: bool = False) -> DataFrame:
    result = _kept(market.top_hosts_wide(cleaning.clean_listings(listings)), keep)
    write_tuple_text(result, output_path, ["city"], single_file=True)
    return result


def top_guests_by_city_report(listings: DataFrame, reviews: DataFrame, output_path: str, keep: bool = False) -> DataFrame:
    result = _kept(market.top_guests_wide(cleaning.clean_listings(listings), reviews), keep)
    write_tuple_text(result, output_path, ["city"], single_file=True)
    return result


def _table(result: DataFrame, path: str) -> DataFrame:
    """``result`` written as a table, replacing what an earlier run left there, and read back."""
    result.write.mode("overwrite").parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path)


def parse_listing_lines_job(listing_lines: DataFrame, output_path: str) -> DataFrame:
    """The typed listings of an export; lines without an integer id are written to ``rejected`` with their number."""
    quarantined_listing_lines(listing_lines).write.mode("overwrite").parquet(f"{output_path}/rejected")
    return parse_listing_lines(listing_lines)


def scrape_changes_job(listings: DataFrame, listing_lines: DataFrame, output_path: str) -> DataFrame:
    """Write the listings brought up to date with a later scrape, and return what changed."""
    earlier, later = cleaning.clean_listings(listings), parse_listing_lines(listing_lines)
    _table(scrapes.merged_listings(earlier, later), f"{output_path}/listings")
    return _table(scrapes.scrape_changes(earlier, later), f"{output_path}/changes")


def listing_profile_job(
    listings: DataFrame, calendar_days: DataFrame, neighborhood_map: DataFrame, reviews: DataFrame, output_path: str
) -> DataFrame:
    """Write one wide row per listing as a table for dashboards."""
    names = cleaning.clean_neighborhood_map(neighborhood_map)
    return _table(profile.listing_profile(cleaning.clean_listings(listings), calendar_days, names, reviews), output_path)


def price_estimate_job(listings: DataFrame, output_path: str) -> DataFrame:
    """Write the learned price model, an estimate for every listing and the error on held-out ones."""
    priced = pricing.priced_listings(listings)
    model = _table(pricing.learn_prices(priced), f"{output_path}/model")
    estimates = _table(pricing.estimate_prices(priced, model), f"{output_path}/estimates")
    _table(pricing.estimate_error(estimates), f"{output_path}/error")
    return estimates


def fill_neighborhoods_job(listings: DataFrame, neighborhood_map: DataFrame, output_path: str) -> DataFrame:
    """Name listings without a neighborhood after the nearest named one, and write the completed map.

    ``map`` holds all rows with a name as given, plus the names found;
    ``filled`` says for each of these where the name comes from.
    """
    names = cleaning.clean_neighborhood_map(neighborhood_map)
    filled = _table(places.filled_neighborhoods(cleaning.clean_listings(listings), names), f"{output_path}/filled")
    found = filled.where("neighborhood IS NOT NULL").select(F.col("id").alias("listing_id"), "neighborhood")
    _table(names.where("neighborhood <> ''").unionByName(found), f"{output_path}/map")
    return filled


def relisted_homes_job(listing_lines: DataFrame, output_path: str, km=0.2, share=0.8) -> DataFrame:
    """Write the listings that advertise a home with other listings, grouped by home."""
    km, share = _as_number(km, "km"), _as_number(share, "share")
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    return _table(relisted.relisted_homes(parse_listing_lines(listing_lines), km, share), output_path)


def import_exports_job(listing_lines: DataFrame, calendar_days: DataFrame, neighborhood_map: DataFrame, output_path: str) -> DataFrame:
    """Write the tables as raw text exports, import them again and return what became of every line.

    The recommender and keyword jobs take the tables ``listings``, ``calendar``
    and ``neighborhoods`` under ``tables`` in place of those of an export.
    """
    exports.write_exports(listing_lines, calendar_days, neighborhood_map, f"{output_path}/text")
    return exports.import_exports(listing_lines.sparkSession, f"{output_path}/text", f"{output_path}/tables")


def also_stayed_job(listings: DataFrame, reviews: DataFrame, output_path: str, k=10, min_guests=2) -> DataFrame:
    """Write, for every listing, the listings that its guests also stayed at."""
    k, min_guests = _as_int(k, "k"), _as_int(min_guests, "min_guests")
    return _table(costays.also_stayed(cleaning.clean_listings(listings), reviews, k, min_guests), output_path)


def price_quantiles_job(listings: DataFrame, calendar_days: DataFrame, output_path: str) -> DataFrame:
    """Save a summary of asking prices per city and month, and write the quantiles of all saved months.

    Months in ``calendar_days`` replace their saved summaries; other saved months
    stay and are not computed again.
    """
    prices = price_spread.asking_prices(cleaning.clean_listings(listings), calendar_days)
    new, saved = price_spread.summaries(prices), f"{output_path}/summaries"
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(saved)
    # Declared, as Spark would else read the months of the folder names as dates.
    summaries = new.sparkSession.read.schema(new.schema).parquet(saved)
    return _table(price_spread.price_quantiles(summaries), f"{output_path}/quantiles")


def search_listings_job(listings: DataFrame, query: str, output_path: str, k=100) -> DataFrame:
    """Save a word index of all descriptions under ``index`` and answer a first search from it.

    Later searches need only the index: ``search.search(spark, index, query)``.
    """
    k, spark = _as_int(k, "k"), listings.sparkSession
    search.parse_query(spark, query)  # fails before anything is written
    search.save_index(cleaning.clean_listings(listings), f"{output_path}/index")
    return _table(search.search(spark, f"{output_path}/index", query, k), f"{output_path}/found")
