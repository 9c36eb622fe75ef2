"""Tables written as text exports and imported again."""

import os

import pytest

from roomscope.plans import jobs
from roomscope.sources import exports
from roomscope.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return {name: read_table(spark, folder, name) for name in ("listing_lines", "calendar_days", "neighborhood_map")}


def test_jobs_run_alike_on_imported_tables(spark, tables, scratch):
    for _ in range(2):  # a rerun replaces what is there
        jobs.import_exports_job(*tables.values(), scratch)
    listings, calendar, names = (spark.read.parquet(f"{scratch}/tables/{n}") for n in ("listings", "calendar", "neighborhoods"))
    target = listings.agg({"id": "min"}).first()[0]
    given, imported = (
        [
            jobs.alternative_listings_job(lines, days, target, "2017-04-03", 50, 30, 10, f"{scratch}/a").collect(),
            jobs.listing_keywords_job(lines, target, f"{scratch}/k").collect(),
            jobs.neighborhood_keywords_job(lines, nmap, nmap.agg({"neighborhood": "max"}).first()[0], f"{scratch}/n").collect(),
        ]
        for lines, days, nmap in (tables.values(), (listings, calendar, names))
    )
    assert given == imported and all(given)


def test_rejected_lines_keep_their_number(spark, scratch):
    def line(listing_id, price="$10.00", text="quiet room"):
        fields = [""] * 84
        fields[43], fields[65], fields[19] = listing_id, price, text
        return "\t".join(fields)

    lines = [line("1"), line("id", text="description"), line("1", ""), line("n/a\r\nx"), line("2", "")]
    days = [(1, "2017-04-03", "t", "$1,0\t5"), (1, "2017-02-30", "t", None), (2, "2017-04\n03", "f", None), (2, "2017-04-04", "f", None)]
    tables = [
        spark.createDataFrame(list(enumerate(lines, 5)), SCHEMAS["listing_lines"]),
        spark.createDataFrame(days, SCHEMAS["calendar_days"]).coalesce(1),
        spark.createDataFrame([(1, None), (2, ""), (2, "a\tb\n")], SCHEMAS["neighborhood_map"]).coalesce(1),
    ]
    found = {r["export"]: tuple(r)[1:] for r in jobs.import_exports_job(*tables, scratch).collect()}
    assert found == {"listings": (5, 1, 1, 1, 2, 1), "calendar": (4, 0, 2, 0, 2, 0), "neighborhoods": (3, 0, 0, 0, 3, 1)}
    rejected = spark.read.parquet(f"{scratch}/tables/rejected").collect()
    assert sorted((r["export"], r["line_no"]) for r in rejected) == [("calendar", 2), ("calendar", 3), ("listings", 4)]
    assert [r["neighborhood"] for r in spark.read.parquet(f"{scratch}/tables/neighborhoods").collect()] == [None, "", "a b "]


def test_lines_are_joined_without_regular_expressions(spark):
    days = spark.createDataFrame([(1, "a\r\nb", "c\rd\n\re", "\t$1"), (2, "", None, None)], SCHEMAS["calendar_days"])
    lines = exports._joined(days, *days.columns)
    assert [r["line"] for r in lines.collect()] == ["1\ta b\tc d  e\t $1", "2\t"]
    assert "regexp" not in lines._jdf.queryExecution().analyzed().toString()
