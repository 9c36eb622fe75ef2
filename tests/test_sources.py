"""Parsing of the positional export and round trips through the writers."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from roomscope.sources import listing_lines as ll
from roomscope.sources.tables import SCHEMAS, read_tsv
from roomscope.sources.writers import read_ranked_tsv, write_ranked_tsv, write_report_csv, write_tuple_text
from tests.fixtures import field_line


def line(listing_id, description="Nice place", price="$10.00", lat="1.0", lon="2.0", room="Private room", **extra):
    values = {0: "https://rentals.example/rooms/x", 2: "{TV}", 8: "77", 19: description, 38: "Alpha",
              43: listing_id, 51: lat, 54: lon, 60: "Listing", 65: price, 81: room}
    values.update(extra)
    return field_line(values)


HEADER = field_line({0: "listing_url", 2: "amenities", 8: "host_id", 19: "description", 43: "id", 81: "room_type"})


@pytest.fixture()
def lines(spark):
    # Made-up export lines: headers in two places, a repeat, bad ids, a short line and a stray quote.
    data = [
        (1, HEADER),
        (2, line("10")),
        (3, line("10", description="Second copy")),
        (4, HEADER),
        (5, line("n/a")),
        (6, line("123.0")),
        (7, line("11", description="Description")),
        (8, "\t".join(line("12").split("\t")[:70])),
        (9, line("13", description='"Unclosed quote start')),
        (10, line("", description="no id at all")),
    ]
    return spark.createDataFrame(data, SCHEMAS["listing_lines"])


def test_drop_header_lines(lines):
    kept = sorted(r["line_no"] for r in ll.drop_header_lines(lines).collect())
    assert kept == [2, 3, 5, 6, 7, 8, 9, 10]


def test_parse_listing_lines(lines):
    parsed = {r["id"]: r for r in ll.parse_listing_lines(lines).collect()}
    assert sorted(parsed) == [10, 11, 12, 13]
    assert parsed[10]["line_no"] == 2 and parsed[10]["description"] == "Nice place"
    # A real listing described as 'Description' keeps its line.
    assert parsed[11]["description"] == "Description"
    # A short line has NULL for missing fields and keeps the ones it has.
    assert parsed[12]["room_type"] is None and parsed[12]["name"] == "Listing" and parsed[12]["price"] == 10.0
    # A stray quote is an ordinary character and later fields stay intact.
    assert parsed[13]["description"].startswith('"') and parsed[13]["room_type"] == "Private room"
    assert parsed[10]["price"] == 10.0 and parsed[10]["latitude"] == 1.0 and parsed[10]["host_id"] == 77


def test_quarantine(lines):
    assert sorted(r["line_no"] for r in ll.quarantined_listing_lines(lines).collect()) == [5, 6, 10]


def test_ranked_tsv_round_trip(spark, scratch):
    schema = StructType([StructField("id", LongType()), StructField("name", StringType()),
                         StructField("score", DoubleType())])
    df = spark.createDataFrame([(3, "c", 0.00095), (1, "a", 6.578947368421052), (2, "", 1e-20)], schema)
    path = os.path.join(scratch, "out")
    write_ranked_tsv(df, path, [F.desc("score")])
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text.splitlines() == ["1\ta\t6.578947368421052", "3\tc\t9.5E-4", "2\t\t1.0E-20"]
    back = read_ranked_tsv(spark, path, schema).collect()
    assert sorted(tuple(r) for r in back) == sorted(tuple(r) for r in df.collect())
    # Rerunning replaces the folder instead of failing or appending.
    write_ranked_tsv(df.limit(1), path, [F.desc("score")])
    assert read_ranked_tsv(spark, path, schema).count() == 1


def test_tuple_text(spark, scratch):
    df = spark.createDataFrame([("North", ["bed", "cozy"]), ("", [""]), ("South", [])], "n string, terms array<string>")
    path = os.path.join(scratch, "tuples")
    write_tuple_text(df, path, ["n"])
    got = sorted(r["value"] for r in spark.read.text(path).collect())
    assert got == ["(,[])", "(North,[bed, cozy])", "(South,[])"]


def test_report_csv(spark, scratch):
    df = spark.createDataFrame([("Beta", 650.0), ("Alpha", 116.0)], "city string, avg_price double")
    path = os.path.join(scratch, "report")
    write_report_csv(df, path, ["city"])
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    assert open(os.path.join(path, parts[0])).read().splitlines() == ["city,avg_price", "Alpha,116.0", "Beta,650.0"]
    back = spark.read.option("header", True).option("inferSchema", True).csv(path)
    assert sorted(tuple(r) for r in back.collect()) == [("Alpha", 116.0), ("Beta", 650.0)]


def test_read_tsv_ignores_quotes(spark, scratch):
    path = os.path.join(scratch, "in.tsv")
    with open(path, "w") as f:
        f.write('id\tdescription\tprice\n1\t"open quote\t$5.00\n2\tplain\t$6.00\n')
    got = sorted(tuple(r) for r in read_tsv(spark, path).collect())
    assert got == [("1", '"open quote', "$5.00"), ("2", "plain", "$6.00")]


def test_report_csv_round_trip_keeps_null_and_empty_apart(spark, scratch):
    from roomscope.sources.writers import read_report_csv

    df = spark.createDataFrame([(None, 1.5), ("", 2.0), ('Odd, "quoted"', 1e-7), ("Nowhere", None),
                                ("Seattle ", 3.0), (" Seattle", 4.0)],
                               "city string, avg_price double")
    path = os.path.join(scratch, "report2")
    write_report_csv(df, path, ["city"])
    back = read_report_csv(spark, path, df.schema).collect()
    assert sorted(back, key=str) == sorted(df.collect(), key=str)


def test_tuple_text_single_file(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", None)], "city string, n bigint")
    path = os.path.join(scratch, "single")
    write_tuple_text(df, path, ["city"], single_file=True)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    assert open(os.path.join(path, parts[0])).read().splitlines() == ["(a,1)", "(b,2)", "(c,)"]


def test_coerce_numeric(spark):
    from roomscope.operators.cleaning import coerce_numeric

    df = spark.createDataFrame([("7", "1.5", "x"), ("7.0", "n/a", "y")], "a string, b string, c string")
    assert [tuple(r) for r in coerce_numeric(df, {"a": "bigint", "b": "double"}).collect()] == [(7, 1.5, "x"), (None, None, "y")]
    assert [tuple(r) for r in coerce_numeric(df, {"a": "bigint", "b": "double"}, -1).collect()][1] == (-1, -1.0, "y")


def test_ranked_tsv_single_file(spark, scratch):
    df = spark.createDataFrame([(i, f"t{i}") for i in range(50)], "n bigint, term string")
    path = os.path.join(scratch, "one")
    write_ranked_tsv(df, path, [F.desc("n")], single_file=True)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    assert [l.split("\t")[0] for l in open(os.path.join(path, parts[0])).read().splitlines()] == [
        str(i) for i in range(49, -1, -1)]
