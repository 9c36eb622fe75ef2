"""Edge cases of the column expressions."""

import pytest
from pyspark.sql import functions as F

from roomscope.functions.geo import haversine_km
from roomscope.functions.parsing import parse_decimal, parse_int64, parse_price, with_sentinel
from roomscope.functions.text import amenity_list, normalize_text, tokenize


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Cozy 2-bed, near park!", ["cozy", "bed", "near", "park"]),
        ("Café WI-FI", ["café", "wifi"]),
        (" a  b  ", ["", "a", "", "b"]),
        ("", [""]),
        (None, [""]),
        ("1 2", []),
        ("Привет мир 😀", ["привет", "мир"]),
        ("zero​width", ["zerowidth"]),
    ],
)
def test_tokenize(spark, text, expected):
    assert one(spark, lambda c: tokenize(normalize_text(c)), text) == expected


def test_normalize_keeps_spaces(spark):
    assert one(spark, normalize_text, "Cozy 2-bed, near park!") == "cozy bed near park"
    assert one(spark, normalize_text, "a  b") == "a  b"


@pytest.mark.parametrize(
    "text, expected",
    [
        ('{TV,"Cable TV","24-Hour Check-in"}', ["tv", "cable tv", "hour checkin"]),
        ("{TV, Pool,}", ["tv", " pool"]),
        ("{}", [""]),
        ("{1,2}", []),
        ("{extra_1,extra_2}", ["extra", "extra"]),
        ("{,TV}", ["", "tv"]),
    ],
)
def test_amenity_list(spark, text, expected):
    assert one(spark, amenity_list, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("$1,250.00", 1250.0),
        ("n/a", None),
        ("", None),
        (None, None),
        ("$99", 99.0),
        (" $7.5 ", 7.5),
    ],
)
def test_parse_price(spark, text, expected):
    assert one(spark, parse_price, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1.40", 1.4),
        ("-73.99", -73.99),
        ("+2", 2.0),
        ("1e3", 1000.0),
        (" 3.5 ", 3.5),
        (".5", 0.5),
        ("Infinity", None),
        ("NaN", None),
        ("1d", None),
        ("0x10", None),
        ("1,5", None),
        ("", None),
        ("junk", None),
    ],
)
def test_parse_decimal(spark, text, expected):
    assert one(spark, parse_decimal, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("32", 32), (" 7 ", 7), ("+7", 7), ("-3", -3), ("7.0", None), ("123.0", None), ("n/a", None), ("", None),
     ("x", None), ("99999999999999999999", None)],
)
def test_parse_int64(spark, text, expected):
    assert one(spark, parse_int64, text) == expected


def test_sentinel(spark):
    assert one(spark, lambda c: with_sentinel(parse_decimal(c), -1), "x") == -1.0
    assert one(spark, lambda c: with_sentinel(parse_decimal(c), None), "x") is None


def test_haversine(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 1.0, 0.0), (0.0, 0.0, None, 0.0), (10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0)],
        "a double, b double, c double, d double",
    )
    out = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert out[0] == pytest.approx(111.194927, abs=1e-6)
    assert out[1] is None
    assert out[2] == 0.0
    assert out[3] == pytest.approx(6371 * 3.141592653589793, rel=1e-12)


def test_haversine_symmetric(spark):
    df = spark.createDataFrame([(40.7, -73.9, 37.7, -122.4)], "a double, b double, c double, d double")
    fwd = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    back = df.select(haversine_km(F.col("c"), F.col("d"), F.col("a"), F.col("b"))).first()[0]
    assert fwd == back


def test_means_hold_very_large_and_very_small_prices(spark):
    from roomscope.operators.market import avg_price_by_city

    df = spark.createDataFrame([("a", 1e30), ("a", 3e30), ("b", 1e-10), ("b", None)], "city string, price double")
    assert {r[0]: r[1] for r in avg_price_by_city(df).collect()} == {"a": 2e30, "b": 1e-10}


def test_numbers_and_dates_end_with_the_text(spark):
    from roomscope.functions.parsing import parse_decimal, parse_int64

    row = spark.createDataFrame([("40.7\n", "7\n")], "a string, b string").select(parse_decimal("a"), parse_int64("b")).first()
    assert tuple(row) == (None, None)


def test_approximate_cardinality_counts_empty_text(spark):
    from roomscope.operators.cardinality import approx_column_cardinality

    df = spark.createDataFrame([("",), ("x",), (None,), ("x",)], "c string")
    assert approx_column_cardinality(df).first()["n_distinct_approx"] == 3


def test_host_shares_of_an_empty_table(spark):
    from roomscope.operators.market import host_concentration

    empty = spark.createDataFrame([], "id long, host_id long")
    assert [r["avg_listings_per_host"] for r in host_concentration(empty).collect()] == [None]
