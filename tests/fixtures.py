"""A hand-sized market whose report values can be worked out on paper.

All listings, hosts and places are made up for the tests.
"""

from pyspark.sql import DataFrame, SparkSession

from roomscope.sources.tables import SCHEMAS

# id, host_id, city, room_type, price, reviews_per_month, latitude, amenities, description
LISTINGS = [
    (1, 10, "Alpha", "Private room", "$100.00", "0.7", "0", "{TV,Kitchen,extra_1}", "Cozy room, cozy bed"),
    (2, 10, "Alpha", "Private room", "$150.00", "1.4", "0.01", "{TV,Kitchen,extra_1,extra_2}", "Quiet room"),
    (3, 11, "Alpha", "Private room", "$151.00", None, "0.01", "{TV}", "Room 4 you"),
    (4, 12, "Alpha", "Entire home/apt", "$99.00", None, "0", "{}", ""),
    (5, 13, "Beta", "Private room", "$50.00", "2.1", "1", "{TV}", "Big bed"),
    (6, 14, "Alpha", "Private room", "$80.00", None, "0", "{TV}", "Quiet loft"),
    (7, 13, "Beta", "Entire home/apt", "$1,250.00", "0.7", "1", "{}", "1 2"),
]

# Availability on 2017-04-01; listing 2 appears twice.
CALENDAR = [(1, "t"), (2, "t"), (2, "t"), (3, "t"), (4, "t"), (5, "t"), (6, "f"), (7, "t")]

# Listings 4 and 7 have no map row; listing 6's name is absent.
NEIGHBORHOODS = [(1, "North"), (2, "North"), (3, "South"), (5, "South"), (6, None)]

DAY = "2017-04-01"


def listings(spark: SparkSession) -> DataFrame:
    rows = [
        (i, h, f"Host {h}", f"Listing {i}", city, room, price, amen, desc, lat, "0", rpm, 3, 2)
        for i, h, city, room, price, rpm, lat, amen, desc in LISTINGS
    ]
    return spark.createDataFrame(rows, SCHEMAS["listings"])


def calendar(spark: SparkSession) -> DataFrame:
    rows = [(i, DAY, a, None) for i, a in CALENDAR]
    return spark.createDataFrame(rows, SCHEMAS["calendar_days"])


def neighborhood_map(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(NEIGHBORHOODS, SCHEMAS["neighborhood_map"])


def reviews(spark: SparkSession) -> DataFrame:
    # listing_id, review id, date, reviewer_id, reviewer_name, comments; review 3 is repeated.
    rows = [
        (1, 1, "2017-01-01", 500, "Guest A", "ok"),
        (2, 2, "2017-01-02", 500, "Guest A", "ok"),
        (3, 3, "2017-01-03", 501, "Guest B", "ok"),
        (3, 3, "2017-01-03", 501, "Guest B", "ok"),
        (5, 4, "2017-01-04", 500, "Guest A", "ok"),
        (99, 5, "2017-01-05", 502, "Guest C", "unknown listing"),
    ]
    return spark.createDataFrame(rows, SCHEMAS["reviews"])


def field_line(values: dict[int, str], width: int = 84) -> str:
    """A tab-separated line with ``values`` at their positions and filler elsewhere."""
    return "\t".join(values.get(i, "") for i in range(width))
