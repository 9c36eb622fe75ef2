"""The named queries, each a function of ``(spark, data_dir)``.

A data folder holds the raw tables as ``<table>.parquet``. Each function
reads the tables it needs, runs one operator or job with the default
parameters below and returns the result DataFrame. Jobs also write their
output to a fresh folder under the session's checkpoint root.

Targets that must exist are taken from the data itself: the listing with
the smallest id and the neighborhood with the most listings. Next to each
function, ``<NAME>_SQL`` states the same result in DuckDB SQL over the raw
tables registered as views, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.operators import (
    availability,
    cardinality,
    cleaning,
    costays,
    keywords,
    market,
    neighborhoods,
    places,
    profile,
    recommend,
    relisted,
    scrapes,
    search,
)
from roomscope.plans import jobs
from roomscope.session import dealt_anew, fresh_output_dir
from roomscope.sources import exports
from roomscope.sources import listing_lines as lines_src
from roomscope.sources.tables import read_table, stream_table
from roomscope.sources.writers import read_ranked_tsv, read_report_csv
from roomscope.streaming import availability_stream, guest_stream
from roomscope.streaming.results import read_latest_result

# Default parameters of the catalog runs.
DATE = "2017-04-03"  # first day of the scraped calendar year
PCT, KM, TOP_N = 10.0, 8.0, 10  # one target: at most 10% dearer, within 8 km, best 10
ALL_PCT, ALL_KM, ALL_TOP_N = 10.0, 2.0, 5  # every listing as target: within 2 km, best 5
KEYWORDS_K = 100
ALL_LISTINGS_K = 10
ALL_NEIGHBORHOODS_K = 100
TERM = "quiet"
SAMPLE_FRACTION, SAMPLE_SEED = 1.0, 7
SEARCH, SEARCH_K = 'home "the subway"', 100
ALSO_K, ALSO_MIN_GUESTS = 10, 2
HOME_KM, HOME_SHARE = 0.2, 0.8  # listings of one home: within 200 m, four fifths of their words in common


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_listings(_t(spark, data_dir, "listings"))


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_src.parse_listing_lines(_t(spark, data_dir, "listing_lines"))


def _map(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_neighborhood_map(_t(spark, data_dir, "neighborhood_map"))


def smallest_id(listings: DataFrame) -> int:
    """The default target listing: the smallest id."""
    value = listings.agg(F.min("id")).first()[0]
    if value is None:
        raise ValueError("no listings to choose a target from")
    return int(value)


def largest_neighborhood(neighborhood_map_clean: DataFrame) -> str:
    """The default neighborhood: most distinct listings, ties by name."""
    sizes = neighborhood_map_clean.groupBy("neighborhood").agg(F.count_distinct("listing_id").alias("n"))
    row = sizes.orderBy(F.desc("n"), F.asc("neighborhood")).first()
    if row is None:
        raise ValueError("no neighborhoods to choose from")
    return row["neighborhood"]


_MIN_PARSED_ID = "(SELECT min(id) FROM parsed)"
_MIN_CLEAN_ID = "(SELECT min(id) FROM clean_listings)"
_LARGEST_NAME = (
    "(SELECT neighborhood FROM clean_map GROUP BY neighborhood "
    "ORDER BY count(DISTINCT listing_id) DESC, neighborhood LIMIT 1)"
)


# Distances are reported to 1e-9 km: finer digits only reflect which math
# library computed the sines, and rounding keeps results reproducible.
DISTANCE_DIGITS = 9


def _reported_distance(df: DataFrame) -> DataFrame:
    return df.withColumn("distance_km", F.round("distance_km", DISTANCE_DIGITS))


def _reported_distance_sql(sql: str, columns: list[str]) -> str:
    cols = ", ".join(f"round(distance_km, {DISTANCE_DIGITS}) AS distance_km" if c == "distance_km" else c for c in columns)
    return f"SELECT {cols} FROM ({sql})"


# Sums of fractions are reported to 12 significant digits: later ones only reflect
# the order in which rows were added, which differs between runs.
def _reported_sum(df: DataFrame, name: str) -> DataFrame:
    return df.withColumn(name, F.when(F.col(name).isNotNull(), F.format_string("%.11e", name).cast("double")))


def _reported_sum_sql(sql: str, name: str) -> str:
    return f"SELECT * REPLACE (CAST(printf('%.11e', {name}) AS DOUBLE) AS {name}) FROM ({sql})"


def _fill(sql: str, **params: object) -> str:
    for key, value in params.items():
        sql = sql.replace("{" + key + "}", str(value))
    return sql


# Sources and cleaning -------------------------------------------------------

def drop_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines_src.drop_header_lines(_t(spark, data_dir, "listing_lines"))


DROP_HEADER_LINES_SQL = cleaning.DROP_HEADER_LINES_SQL


def parse_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.parse_listing_lines_job(_t(spark, data_dir, "listing_lines"), _job_output(spark, "parse_listing_lines"))


PARSE_LISTING_LINES_SQL = cleaning.PARSE_LISTING_LINES_SQL


def quarantined_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines set aside by the parser: no integer id and not a header."""
    return lines_src.quarantined_listing_lines(_t(spark, data_dir, "listing_lines"))


QUARANTINED_LISTING_LINES_SQL = cleaning.QUARANTINED_LISTING_LINES_SQL


def lookup_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _parsed(spark, data_dir)
    return lines_src.lookup_listing(parsed, smallest_id(parsed))


LOOKUP_LISTING_SQL = _fill(
    "WITH parsed AS ({p}) SELECT * FROM parsed WHERE id = {listing_id}".replace("{p}", cleaning.PARSE_LISTING_LINES_SQL),
    listing_id=_MIN_PARSED_ID,
)


def sample_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.sample_listings(_t(spark, data_dir, "listings"), SAMPLE_FRACTION, SAMPLE_SEED)


SAMPLE_LISTINGS_SQL = cleaning.SAMPLE_LISTINGS_SQL


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


CLEAN_LISTINGS_SQL = cleaning.CLEAN_LISTINGS_SQL


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_prices(_t(spark, data_dir, "listings"))


CLEAN_PRICES_SQL = cleaning.CLEAN_PRICES_SQL


def coerce_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.coerce_coordinates(_t(spark, data_dir, "listings"))


COERCE_COORDINATES_SQL = cleaning.COERCE_COORDINATES_SQL


def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_calendar(_t(spark, data_dir, "calendar_days"))


CLEAN_CALENDAR_SQL = cleaning.CLEAN_CALENDAR_SQL


def clean_neighborhood_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return _map(spark, data_dir)


CLEAN_NEIGHBORHOOD_MAP_SQL = cleaning.CLEAN_NEIGHBORHOOD_MAP_SQL


def clean_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_amenities(_clean(spark, data_dir))


CLEAN_AMENITIES_SQL = cleaning.CLEAN_AMENITIES_SQL


def normalize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_descriptions(_clean(spark, data_dir))


NORMALIZE_DESCRIPTIONS_SQL = cleaning.NORMALIZE_DESCRIPTIONS_SQL


def tokenize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.tokenize_descriptions(_clean(spark, data_dir))


TOKENIZE_DESCRIPTIONS_SQL = cleaning.TOKENIZE_DESCRIPTIONS_SQL


def reviewed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reviewed_listings(_clean(spark, data_dir))


REVIEWED_LISTINGS_SQL = cleaning.REVIEWED_LISTINGS_SQL


# Availability ---------------------------------------------------------------

def listings_free_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.listings_free_on_date(_t(spark, data_dir, "calendar_days"), DATE)


LISTINGS_FREE_ON_DATE_SQL = _fill(availability.LISTINGS_FREE_ON_DATE_SQL, date=DATE)


def available_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.available_listings(_clean(spark, data_dir), _t(spark, data_dir, "calendar_days"), DATE)


AVAILABLE_LISTINGS_SQL = _fill(availability.AVAILABLE_LISTINGS_SQL, date=DATE)


def occupancy_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.occupancy_by_listing(_t(spark, data_dir, "calendar_days"))


OCCUPANCY_BY_LISTING_SQL = availability.OCCUPANCY_BY_LISTING_SQL


def free_listings_by_city_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.free_listings_by_city_date(_clean(spark, data_dir), _t(spark, data_dir, "calendar_days"))


FREE_LISTINGS_BY_CITY_DATE_SQL = availability.FREE_LISTINGS_BY_CITY_DATE_SQL


# Market reports -------------------------------------------------------------

def _job_output(spark: SparkSession, name: str) -> str:
    return fresh_output_dir(spark, name)


def _report(spark: SparkSession, name: str, job, *tables: DataFrame) -> DataFrame:
    """Run a CSV report job into a fresh folder and read the written report back."""
    out = _job_output(spark, name)
    result = job(*tables, out)
    return read_report_csv(spark, out, result.schema)


def city_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, "city_price_report", jobs.city_price_report, _t(spark, data_dir, "listings"))


CITY_PRICE_REPORT_SQL = market.CITY_PRICE_REPORT_SQL


def city_room_type_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, "city_room_type_price_report", jobs.city_room_type_price_report, _t(spark, data_dir, "listings"))


CITY_ROOM_TYPE_PRICE_REPORT_SQL = market.CITY_ROOM_TYPE_PRICE_REPORT_SQL


def city_nights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = _report(spark, "city_nights_report", jobs.city_nights_report, _t(spark, data_dir, "listings"))
    return _reported_sum(report, "nights")


CITY_NIGHTS_REPORT_SQL = _reported_sum_sql(market.CITY_NIGHTS_REPORT_SQL, "nights")


def city_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = _report(spark, "city_revenue_report", jobs.city_revenue_report, _t(spark, data_dir, "listings"))
    return _reported_sum(report, "revenue")


CITY_REVENUE_REPORT_SQL = _reported_sum_sql(market.CITY_REVENUE_REPORT_SQL, "revenue")


def host_concentration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, "host_concentration_report", jobs.host_concentration_report, _t(spark, data_dir, "listings"))


HOST_CONCENTRATION_REPORT_SQL = market.HOST_CONCENTRATION_REPORT_SQL


def top_hosts_by_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _job_output(spark, "top_hosts_by_city_report")
    return jobs.top_hosts_by_city_report(_t(spark, data_dir, "listings"), out, keep=True)


TOP_HOSTS_BY_CITY_REPORT_SQL = market.TOP_HOSTS_BY_CITY_REPORT_SQL


def top_guests_by_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _job_output(spark, "top_guests_by_city_report")
    return jobs.top_guests_by_city_report(_t(spark, data_dir, "listings"), _t(spark, data_dir, "reviews"), out, keep=True)


TOP_GUESTS_BY_CITY_REPORT_SQL = market.TOP_GUESTS_BY_CITY_REPORT_SQL


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.distinct_cities(_t(spark, data_dir, "listings"))


DISTINCT_CITIES_SQL = market.DISTINCT_CITIES_SQL


def city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.city_count(_t(spark, data_dir, "listings"))


CITY_COUNT_SQL = market.CITY_COUNT_SQL


def avg_reviews_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported_sum(market.avg_reviews_by_city(_clean(spark, data_dir)), "avg_reviews_per_month")


AVG_REVIEWS_BY_CITY_SQL = _reported_sum_sql(market.AVG_REVIEWS_BY_CITY_SQL, "avg_reviews_per_month")


def nights_booked_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported_sum(market.nights_booked_total(_clean(spark, data_dir)), "nights")


NIGHTS_BOOKED_TOTAL_SQL = _reported_sum_sql(market.NIGHTS_BOOKED_TOTAL_SQL, "nights")


def listings_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.listings_per_host(_clean(spark, data_dir))


LISTINGS_PER_HOST_SQL = market.LISTINGS_PER_HOST_SQL


def hosts_by_listing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.hosts_by_listing_count(_clean(spark, data_dir))


HOSTS_BY_LISTING_COUNT_SQL = market.HOSTS_BY_LISTING_COUNT_SQL


def host_concentration_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.host_concentration_by_city(_clean(spark, data_dir))


HOST_CONCENTRATION_BY_CITY_SQL = market.HOST_CONCENTRATION_BY_CITY_SQL


def top_hosts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_hosts_by_city(_clean(spark, data_dir), 3)


TOP_HOSTS_BY_CITY_SQL = market.TOP_HOSTS_BY_CITY_SQL


def top_guests_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_guests_by_city(_clean(spark, data_dir), _t(spark, data_dir, "reviews"), 3)


TOP_GUESTS_BY_CITY_SQL = market.TOP_GUESTS_BY_CITY_SQL


def avg_price_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = neighborhoods.listings_with_neighborhood(_clean(spark, data_dir), _map(spark, data_dir), ("price",))
    return market.avg_price_by_neighborhood(pairs)


AVG_PRICE_BY_NEIGHBORHOOD_SQL = market.AVG_PRICE_BY_NEIGHBORHOOD_SQL


def amenity_counts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.amenity_counts_by_city(_clean(spark, data_dir))


AMENITY_COUNTS_BY_CITY_SQL = market.AMENITY_COUNTS_BY_CITY_SQL


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return cardinality.column_cardinality(_t(spark, data_dir, "listings"))


COLUMN_CARDINALITY_SQL = cardinality.COLUMN_CARDINALITY_SQL


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return cardinality.approx_column_cardinality(_t(spark, data_dir, "listings"))


def approx_distinct_hosts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = _t(spark, data_dir, "listings")
    return cardinality.approx_distinct_by_group(listings, "city", "host_id", "n_hosts_approx")


def approx_distinct_guests_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = dealt_anew(_clean(spark, data_dir).select(F.col("id").alias("lid"), "city"))
    reviews = _t(spark, data_dir, "reviews")
    located = reviews.join(clean, reviews["listing_id"] == clean["lid"])
    return cardinality.approx_distinct_by_group(located, "city", "reviewer_id", "n_guests_approx")


# Keywords -------------------------------------------------------------------

def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.documents(_clean(spark, data_dir))


def description_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.description_word_counts(_docs(spark, data_dir))


DESCRIPTION_WORD_COUNTS_SQL = keywords.DESCRIPTION_WORD_COUNTS_SQL


def description_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.description_term_sets(_docs(spark, data_dir))


DESCRIPTION_TERM_SETS_SQL = keywords.DESCRIPTION_TERM_SETS_SQL


def listings_containing_term(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.listings_containing_term(_docs(spark, data_dir), TERM)


LISTINGS_CONTAINING_TERM_SQL = _fill(keywords.LISTINGS_CONTAINING_TERM_SQL, term=TERM)


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.corpus_size(keywords.documents(_parsed(spark, data_dir)))


CORPUS_SIZE_SQL = keywords.CORPUS_SIZE_SQL


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.term_counts(_docs(spark, data_dir))


TERM_COUNTS_SQL = keywords.TERM_COUNTS_SQL


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.term_frequency(_docs(spark, data_dir))


TERM_FREQUENCY_SQL = keywords.TERM_FREQUENCY_SQL


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.document_frequency(_docs(spark, data_dir))


DOCUMENT_FREQUENCY_SQL = keywords.DOCUMENT_FREQUENCY_SQL


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.inverse_document_frequency(_docs(spark, data_dir))


INVERSE_DOCUMENT_FREQUENCY_SQL = keywords.INVERSE_DOCUMENT_FREQUENCY_SQL


def listing_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    return keywords.listing_term_matches(keywords.documents(clean), smallest_id(clean))


LISTING_TERM_MATCHES_SQL = _fill(keywords.LISTING_TERM_MATCHES_SQL, listing_id=_MIN_CLEAN_ID)


def keywords_for_all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.keywords_for_all_listings(_docs(spark, data_dir), ALL_LISTINGS_K)


KEYWORDS_FOR_ALL_LISTINGS_SQL = _fill(keywords.KEYWORDS_FOR_ALL_LISTINGS_SQL, k=ALL_LISTINGS_K)


def listing_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _t(spark, data_dir, "listing_lines")
    target = smallest_id(lines_src.parse_listing_lines(lines))
    out = _job_output(spark, "listing_keywords_job")
    result = jobs.listing_keywords_job(lines, target, out, KEYWORDS_K)
    return read_ranked_tsv(spark, out, result.schema)


LISTING_KEYWORDS_JOB_SQL = _fill(keywords.LISTING_KEYWORDS_JOB_SQL, listing_id=_MIN_PARSED_ID, k=KEYWORDS_K)


def listing_keywords_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _parsed(spark, data_dir)
    return keywords.listing_keywords_text_order(keywords.documents(parsed), smallest_id(parsed), KEYWORDS_K)


# Neighborhoods --------------------------------------------------------------

def neighborhood_members(spark: SparkSession, data_dir: str) -> DataFrame:
    nmap = _map(spark, data_dir)
    return neighborhoods.neighborhood_members(nmap, largest_neighborhood(nmap))


NEIGHBORHOOD_MEMBERS_SQL = _fill(neighborhoods.NEIGHBORHOOD_MEMBERS_SQL, name=_LARGEST_NAME)


def listings_in_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    nmap = _map(spark, data_dir)
    return neighborhoods.listings_in_neighborhood(_clean(spark, data_dir), nmap, largest_neighborhood(nmap))


LISTINGS_IN_NEIGHBORHOOD_SQL = _fill(neighborhoods.LISTINGS_IN_NEIGHBORHOOD_SQL, name=_LARGEST_NAME)


def listings_with_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighborhoods.listings_with_neighborhood(_clean(spark, data_dir), _map(spark, data_dir))


LISTINGS_WITH_NEIGHBORHOOD_SQL = neighborhoods.LISTINGS_WITH_NEIGHBORHOOD_SQL


def neighborhood_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighborhoods.neighborhood_count(_map(spark, data_dir))


NEIGHBORHOOD_COUNT_SQL = neighborhoods.NEIGHBORHOOD_COUNT_SQL


def neighborhood_document(spark: SparkSession, data_dir: str) -> DataFrame:
    nmap = _map(spark, data_dir)
    normalized = cleaning.normalize_descriptions(_clean(spark, data_dir))
    return neighborhoods.neighborhood_document(normalized, nmap, largest_neighborhood(nmap), " ")


NEIGHBORHOOD_DOCUMENT_SQL = _fill(neighborhoods.NEIGHBORHOOD_DOCUMENT_SQL, name=_LARGEST_NAME)


def neighborhood_word_total(spark: SparkSession, data_dir: str) -> DataFrame:
    nmap = _map(spark, data_dir)
    return neighborhoods.neighborhood_word_total(_docs(spark, data_dir), nmap, largest_neighborhood(nmap))


NEIGHBORHOOD_WORD_TOTAL_SQL = _fill(neighborhoods.NEIGHBORHOOD_WORD_TOTAL_SQL, name=_LARGEST_NAME)


def neighborhood_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    nmap = _map(spark, data_dir)
    return neighborhoods.neighborhood_term_frequency(_docs(spark, data_dir), nmap, largest_neighborhood(nmap))


NEIGHBORHOOD_TERM_FREQUENCY_SQL = _fill(neighborhoods.NEIGHBORHOOD_TERM_FREQUENCY_SQL, name=_LARGEST_NAME)


def keywords_for_all_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return neighborhoods.keywords_for_all_neighborhoods(_docs(spark, data_dir), _map(spark, data_dir), ALL_NEIGHBORHOODS_K)


KEYWORDS_FOR_ALL_NEIGHBORHOODS_SQL = _fill(neighborhoods.KEYWORDS_FOR_ALL_NEIGHBORHOODS_SQL, k=ALL_NEIGHBORHOODS_K)


def neighborhood_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _job_output(spark, "neighborhood_vocabulary_job")
    lines, nmap = _t(spark, data_dir, "listing_lines"), _t(spark, data_dir, "neighborhood_map")
    return jobs.neighborhood_vocabulary_job(lines, nmap, out, keep=True)


NEIGHBORHOOD_VOCABULARY_JOB_SQL = neighborhoods.NEIGHBORHOOD_VOCABULARY_JOB_SQL


def neighborhood_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_map = _t(spark, data_dir, "neighborhood_map")
    name = largest_neighborhood(cleaning.clean_neighborhood_map(raw_map))
    out = _job_output(spark, "neighborhood_keywords_job")
    result = jobs.neighborhood_keywords_job(_t(spark, data_dir, "listing_lines"), raw_map, name, out, KEYWORDS_K)
    return read_ranked_tsv(spark, out, result.schema)


NEIGHBORHOOD_KEYWORDS_JOB_SQL = _fill(neighborhoods.NEIGHBORHOOD_KEYWORDS_JOB_SQL, name=_LARGEST_NAME, k=KEYWORDS_K)


# Recommendations ------------------------------------------------------------

def distance_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    return _reported_distance(recommend.distance_to_target(clean, smallest_id(clean)))


DISTANCE_TO_TARGET_SQL = _reported_distance_sql(
    _fill(recommend.DISTANCE_TO_TARGET_SQL, listing_id=_MIN_CLEAN_ID), ["id", "distance_km"]
)


def amenity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    return recommend.amenity_overlap(clean, smallest_id(clean))


AMENITY_OVERLAP_SQL = _fill(recommend.AMENITY_OVERLAP_SQL, listing_id=_MIN_CLEAN_ID)


def alternative_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = _parsed(spark, data_dir)
    calendar = _t(spark, data_dir, "calendar_days")
    return _reported_distance(recommend.alternative_candidates(parsed, calendar, smallest_id(parsed), DATE, PCT, KM))


_ALT = dict(listing_id=_MIN_PARSED_ID, date=DATE, pct=PCT, km=KM, top_n=TOP_N)
_ALT_COLUMNS = ["id", "name", "common_amenities", "distance_km", "price"]
ALTERNATIVE_CANDIDATES_SQL = _reported_distance_sql(_fill(recommend.ALTERNATIVE_CANDIDATES_SQL, **_ALT), _ALT_COLUMNS)


def alternative_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _t(spark, data_dir, "listing_lines")
    target = smallest_id(lines_src.parse_listing_lines(lines))
    out = _job_output(spark, "alternative_listings_job")
    result = jobs.alternative_listings_job(lines, _t(spark, data_dir, "calendar_days"), target, DATE, PCT, KM, TOP_N, out)
    return _reported_distance(read_ranked_tsv(spark, out, result.schema))


ALTERNATIVE_LISTINGS_JOB_SQL = _reported_distance_sql(_fill(recommend.ALTERNATIVE_LISTINGS_JOB_SQL, **_ALT), _ALT_COLUMNS)


def alternatives_for_all_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    calendar = _t(spark, data_dir, "calendar_days")
    every = recommend.alternatives_for_all_listings(_clean(spark, data_dir), calendar, DATE, ALL_PCT, ALL_KM, ALL_TOP_N)
    return _reported_distance(every)


ALTERNATIVES_FOR_ALL_LISTINGS_SQL = _reported_distance_sql(
    _fill(recommend.ALTERNATIVES_FOR_ALL_LISTINGS_SQL, date=DATE, pct=ALL_PCT, km=ALL_KM, top_n=ALL_TOP_N),
    ["target_id", "rank", "id", "common_amenities", "distance_km", "price"],
)


# Streams --------------------------------------------------------------------

def free_listings_by_date_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the availability stream over everything that has arrived; return its result table."""
    base = _job_output(spark, "free_listings_by_date_stream")
    stream = stream_table(spark, data_dir, "calendar_days")
    query = availability_stream.start_free_listings_by_date(stream, f"{base}/result", f"{base}/checkpoint")
    query.awaitTermination()
    return read_latest_result(spark, f"{base}/result", availability_stream.RESULT_SCHEMA)


FREE_LISTINGS_BY_DATE_STREAM_SQL = availability.FREE_LISTINGS_BY_DATE_SQL


def top_guests_by_city_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the top-guest stream over everything that has arrived; return its result table."""
    base = _job_output(spark, "top_guests_by_city_stream")
    stream = stream_table(spark, data_dir, "reviews")
    query = guest_stream.start_top_guests_by_city(stream, _clean(spark, data_dir), f"{base}/result", f"{base}/checkpoint")
    query.awaitTermination()
    return read_latest_result(spark, f"{base}/result", guest_stream.RESULT_SCHEMA)


TOP_GUESTS_BY_CITY_STREAM_SQL = market.TOP_GUESTS_BY_CITY_SQL


# Further market reports ------------------------------------------------------

def occupancy_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.occupancy_by_city_month(_clean(spark, data_dir), _t(spark, data_dir, "calendar_days"))


OCCUPANCY_BY_CITY_MONTH_SQL = availability.OCCUPANCY_BY_CITY_MONTH_SQL


def asking_price_by_city_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.asking_price_by_city_date(_clean(spark, data_dir), _t(spark, data_dir, "calendar_days"))


ASKING_PRICE_BY_CITY_DATE_SQL = availability.ASKING_PRICE_BY_CITY_DATE_SQL


def stays_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.stays_by_city_month(_clean(spark, data_dir), _t(spark, data_dir, "reviews"))


STAYS_BY_CITY_MONTH_SQL = market.STAYS_BY_CITY_MONTH_SQL


def revenue_by_neighborhood(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("reviews_per_month", "price")
    pairs = neighborhoods.listings_with_neighborhood(_clean(spark, data_dir), _map(spark, data_dir), columns)
    return market.revenue_by_neighborhood(pairs)


REVENUE_BY_NEIGHBORHOOD_SQL = market.REVENUE_BY_NEIGHBORHOOD_SQL


def free_periods_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.free_periods_by_listing(cleaning.clean_calendar(_t(spark, data_dir, "calendar_days")))


FREE_PERIODS_BY_LISTING_SQL = availability.FREE_PERIODS_BY_LISTING_SQL


# Tables derived from several exports ------------------------------------------

def scrape_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [_t(spark, data_dir, name) for name in ("listings", "listing_lines")]
    return jobs.scrape_changes_job(*tables, _job_output(spark, "scrape_changes"))


SCRAPE_CHANGES_JOB_SQL = scrapes.SCRAPE_CHANGES_SQL


def listing_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [_t(spark, data_dir, name) for name in ("listings", "calendar_days", "neighborhood_map", "reviews")]
    return jobs.listing_profile_job(*tables, _job_output(spark, "listing_profile"))


LISTING_PROFILE_JOB_SQL = profile.LISTING_PROFILE_SQL


def price_estimate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.price_estimate_job(_t(spark, data_dir, "listings"), _job_output(spark, "price_estimate"))


# Listings by where they lie ---------------------------------------------------

def fill_neighborhoods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [_t(spark, data_dir, name) for name in ("listings", "neighborhood_map")]
    return _reported_distance(jobs.fill_neighborhoods_job(*tables, _job_output(spark, "fill_neighborhoods")))


FILL_NEIGHBORHOODS_JOB_SQL = places.FILLED_NEIGHBORHOODS_SQL


def relisted_homes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.relisted_homes_job(_t(spark, data_dir, "listing_lines"), _job_output(spark, "relisted_homes"), HOME_KM, HOME_SHARE)


RELISTED_HOMES_JOB_SQL = _fill(relisted.RELISTED_HOMES_SQL, km=HOME_KM, share=HOME_SHARE)


def import_exports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [_t(spark, data_dir, name) for name in ("listing_lines", "calendar_days", "neighborhood_map")]
    return jobs.import_exports_job(*tables, _job_output(spark, "import_exports"))


IMPORT_EXPORTS_JOB_SQL = exports.IMPORT_EXPORTS_SQL


# Guests and prices ------------------------------------------------------------

def also_stayed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [_t(spark, data_dir, name) for name in ("listings", "reviews")]
    return jobs.also_stayed_job(*tables, _job_output(spark, "also_stayed"), ALSO_K, ALSO_MIN_GUESTS)


ALSO_STAYED_JOB_SQL = _fill(costays.ALSO_STAYED_SQL, k=ALSO_K, min_guests=ALSO_MIN_GUESTS)


def price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [_t(spark, data_dir, name) for name in ("listings", "calendar_days")]
    return jobs.price_quantiles_job(*tables, _job_output(spark, "price_quantiles"))


def search_listings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.search_listings_job(_t(spark, data_dir, "listings"), SEARCH, _job_output(spark, "search_listings"), SEARCH_K)


SEARCH_LISTINGS_JOB_SQL = _fill(search.search_sql(["home", "the", "subway"], [["the", "subway"]]), k=SEARCH_K)
