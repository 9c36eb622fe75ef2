"""Raw text exports read into the same tables as the Parquet datasets."""

import os

import pytest
from pyspark.sql import functions as F

from roomscope.plans import cli
from roomscope.sources.listing_lines import parse_listing_lines
from roomscope.sources.tables import read_calendar_tsv, read_neighborhoods_tsv, read_table, read_text_lines


@pytest.fixture()
def smallest(data_root):
    return os.path.join(data_root, "sf0.001")


def test_text_lines_keep_file_order(spark, smallest, scratch):
    lines = [r["line"] for r in read_table(spark, smallest, "listing_lines").orderBy("line_no").collect()]
    folder = os.path.join(scratch, "export")
    os.makedirs(folder)
    half = len(lines) // 2
    for name, chunk in (("a.tsv", lines[:half]), ("b.tsv", lines[half:])):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(chunk) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(16 * 1024))  # several splits per file
    try:
        got = read_text_lines(spark, folder).orderBy("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["line_no"] for r in got] == list(range(1, len(lines) + 1))
    assert [r["line"] for r in got] == lines


def test_calendar_and_map_tsv(spark, scratch):
    cal = os.path.join(scratch, "calendar.tsv")
    with open(cal, "w") as f:
        f.write("listing_id\tdate\tavailable\n1\t2017-04-01\tt\n2\t2017-04-01\tf\n")
    got = sorted(tuple(r) for r in read_calendar_tsv(spark, cal).collect())
    assert got == [(1, "2017-04-01", "t", None), (2, "2017-04-01", "f", None)]
    nmap = os.path.join(scratch, "map.tsv")
    with open(nmap, "w") as f:
        f.write("1\tNorth\n2\n3\tSouth \n")
    got = sorted(tuple(r) for r in read_neighborhoods_tsv(spark, nmap).collect())
    assert got == [(1, "North"), (2, None), (3, "South ")]


def test_cli(spark, smallest, scratch):
    first = read_table(spark, smallest, "listing_lines")
    from roomscope.sources.listing_lines import parse_listing_lines

    target = parse_listing_lines(first).agg(F.min("id")).first()[0]
    out = os.path.join(scratch, "alt")
    assert cli.main(["alternatives", smallest, out, "not-an-id", "2017-04-03", "10", "8", "10"]) == 2
    assert not os.path.exists(out)
    assert cli.main(["alternatives", smallest, out, "999999999", "2017-04-03", "10", "8", "10"]) == 1
    assert not os.path.exists(out)
    assert cli.main(["alternatives", smallest, out, str(target), "2017-04-03", "10", "8", "10"]) == 0
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    report = os.path.join(scratch, "report")
    assert cli.main(["report", "city_price_report", smallest, report]) == 0
    assert spark.read.option("header", True).csv(report).count() >= 1


def test_cli_keyword_and_vocabulary_jobs(spark, smallest, scratch):
    from roomscope.sources.listing_lines import parse_listing_lines

    target = parse_listing_lines(read_table(spark, smallest, "listing_lines")).agg(F.min("id")).first()[0]
    kw = os.path.join(scratch, "kw")
    assert cli.main(["listing-keywords", smallest, kw, str(target), "--k", "5"]) == 0
    lines = [r["value"] for r in spark.read.text(kw).collect()]
    assert 0 < len(lines) <= 5 and all(len(l.split("\t")) == 2 for l in lines)
    vocab = os.path.join(scratch, "vocab")
    assert cli.main(["vocabulary", smallest, vocab]) == 0
    assert all(r["value"].startswith("(") and r["value"].endswith("])") for r in spark.read.text(vocab).collect())
    nk = os.path.join(scratch, "nk")
    assert cli.main(["neighborhood-keywords", smallest, nk, "No Such Place"]) == 1
    assert not os.path.exists(nk)


def test_keywords_run_on_a_raw_export_and_set_rejected_lines_aside(spark, smallest, scratch):
    lines = [r["line"] for r in read_table(spark, smallest, "listing_lines").orderBy("line_no").collect()]
    lines.insert(1, "no integer id here")  # made up for the test
    with open(os.path.join(scratch, "listing_lines.tsv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    target = str(parse_listing_lines(read_table(spark, smallest, "listing_lines")).agg(F.min("id")).first()[0])
    out, rejected = os.path.join(scratch, "out"), os.path.join(scratch, "rejected")
    cli.run(cli.parser().parse_args(["--text", "--rejected", rejected, "listing-keywords", scratch, out, target]), spark)
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert (2, "no integer id here") in [tuple(r) for r in spark.read.parquet(rejected).collect()]
