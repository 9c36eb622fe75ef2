"""Job arguments, failures before writing, and reruns."""

import os

import pytest

from roomscope.plans import jobs
from roomscope.sources.tables import SCHEMAS
from tests import fixtures as fx
from tests.fixtures import field_line


def export(spark):
    lines = [(0, field_line({0: "listing_url", 19: "description", 43: "id"}))]
    for n, (i, h, city, room, price, rpm, lat, amen, desc) in enumerate(fx.LISTINGS, start=1):
        values = {2: amen, 8: str(h), 19: desc, 38: city, 43: str(i), 51: lat, 54: "0", 60: f"Listing {i}",
                  65: price, 75: rpm or "", 81: room}
        lines.append((n, field_line(values)))
    return spark.createDataFrame(lines, SCHEMAS["listing_lines"])


@pytest.mark.parametrize(
    "args",
    [("x", fx.DAY, 10, 2, 5), (1, "2017-13-01", 10, 2, 5), (1, "01/04/2017", 10, 2, 5), (1, fx.DAY, "ten", 2, 5),
     (1, fx.DAY, 10, float("nan"), 5), (1, fx.DAY, 10, 2, 2.5), (True, fx.DAY, 10, 2, 5)],
)
def test_invalid_arguments(args):
    with pytest.raises(ValueError):
        jobs.validate_alternative_args(*args)


def test_text_arguments_are_accepted():
    assert jobs.validate_alternative_args("1", fx.DAY, "10", "2.5", "5") == (1, fx.DAY, 10.0, 2.5, 5)


def test_alternative_job_writes_ranked_tsv(spark, scratch):
    out = os.path.join(scratch, "alt")
    jobs.alternative_listings_job(export(spark), fx.calendar(spark), 1, fx.DAY, 50, 2, 5, out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    ids = [line.split("\t")[0] for line in text.splitlines()]
    assert ids == ["2", "1"]


def test_unknown_id_writes_nothing(spark, scratch):
    out = os.path.join(scratch, "none")
    with pytest.raises(ValueError):
        jobs.alternative_listings_job(export(spark), fx.calendar(spark), 999, fx.DAY, 50, 2, 5, out)
    with pytest.raises(ValueError):
        jobs.listing_keywords_job(export(spark), 999, out)
    with pytest.raises(ValueError):
        jobs.neighborhood_keywords_job(export(spark), fx.neighborhood_map(spark), "Nowhere", out)
    assert not os.path.exists(out)


def test_rerun_replaces_output(spark, scratch):
    out = os.path.join(scratch, "kw")
    os.makedirs(out)
    with open(os.path.join(out, "part-99999-left-by-a-stopped-run.txt"), "w") as f:
        f.write("stale\n")
    jobs.listing_keywords_job(export(spark), 1, out)
    lines = [l for f in sorted(os.listdir(out)) if f.startswith("part-") for l in open(os.path.join(out, f))]
    assert [l.split("\t")[0] for l in lines] == ["cozy", "bed", "room"]


def test_vocabulary_job_text(spark, scratch):
    out = os.path.join(scratch, "vocab")
    jobs.neighborhood_vocabulary_job(export(spark), fx.neighborhood_map(spark), out)
    got = sorted(r["value"] for r in spark.read.text(out).collect())
    assert got == ["(,[loft, quiet])", "(North,[bed, cozy, quiet, room])", "(South,[, bed, big, room, you])"]


def test_top_hosts_report_text(spark, scratch):
    out = os.path.join(scratch, "hosts")
    jobs.top_hosts_by_city_report(fx.listings(spark), out)
    got = sorted(r["value"] for r in spark.read.text(out).collect())
    assert got == ["(Alpha,2,10,1,11,1,12)", "(Beta,2,13,,,,)"]
