"""Command-line runner for the jobs, for use with ``spark-submit``.

Run it with ``python -m roomscope.plans.cli`` or pass the file to
``spark-submit`` with the package on the Python path. Examples::

    python -m roomscope.plans.cli alternatives DATA OUT 2678 2017-04-03 10 8 10
    python -m roomscope.plans.cli listing-keywords DATA OUT 2678
    python -m roomscope.plans.cli neighborhood-keywords DATA OUT "Tefen Crossing"
    python -m roomscope.plans.cli vocabulary DATA OUT
    python -m roomscope.plans.cli report city_price_report DATA OUT

``DATA`` is a folder of ``<table>.parquet`` datasets, or with ``--text`` of raw
``<table>.tsv`` exports, and ``OUT`` the output folder, replaced when it exists.
``--rejected FOLDER`` writes the export lines without an integer id there as
``(line_no, line)``. Both options stand before the job's name, and ``--text``
needs ``spark.checkpoint.dir``. Arguments are validated before any work.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roomscope.plans import jobs
from roomscope.session import apply_recommended_conf
from roomscope.sources.listing_lines import quarantined_listing_lines
from roomscope.sources.tables import read_export, read_table

REPORTS = {
    "city_price_report": (jobs.city_price_report, ["listings"]),
    "city_room_type_price_report": (jobs.city_room_type_price_report, ["listings"]),
    "city_nights_report": (jobs.city_nights_report, ["listings"]),
    "city_revenue_report": (jobs.city_revenue_report, ["listings"]),
    "host_concentration_report": (jobs.host_concentration_report, ["listings"]),
    "top_hosts_by_city_report": (jobs.top_hosts_by_city_report, ["listings"]),
    "top_guests_by_city_report": (jobs.top_guests_by_city_report, ["listings", "reviews"]),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="roomscope", description="Run a rental-market job.")
    p.add_argument("--text", action="store_true", help="read raw .tsv exports instead of Parquet tables")
    p.add_argument("--rejected", metavar="FOLDER", help="where to write listing lines without an integer id")
    sub = p.add_subparsers(dest="job", required=True)
    alt = sub.add_parser("alternatives", help="rank alternatives to a listing on a date")
    for name in ("data", "out", "listing_id", "date", "pct", "km", "top_n"):
        alt.add_argument(name)
    kw = sub.add_parser("listing-keywords", help="TF-IDF keywords of one listing")
    for name in ("data", "out", "listing_id"):
        kw.add_argument(name)
    kw.add_argument("--k", default="100")
    nk = sub.add_parser("neighborhood-keywords", help="TF-IDF keywords of one neighborhood")
    for name in ("data", "out", "name"):
        nk.add_argument(name)
    nk.add_argument("--k", default="100")
    vocab = sub.add_parser("vocabulary", help="vocabulary of every neighborhood")
    for name in ("data", "out"):
        vocab.add_argument(name)
    rep = sub.add_parser("report", help="a market report")
    rep.add_argument("name", choices=sorted(REPORTS))
    for name in ("data", "out"):
        rep.add_argument(name)
    return p


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    def t(name: str):
        table = (read_export if args.text else read_table)(spark, args.data, name)
        if name == "listing_lines" and args.rejected:
            quarantined_listing_lines(table).write.mode("overwrite").parquet(args.rejected)
        return table

    if args.job == "alternatives":
        jobs.validate_alternative_args(args.listing_id, args.date, args.pct, args.km, args.top_n)
        jobs.alternative_listings_job(
            t("listing_lines"), t("calendar_days"), args.listing_id, args.date, args.pct, args.km, args.top_n, args.out
        )
    elif args.job == "listing-keywords":
        jobs.listing_keywords_job(t("listing_lines"), args.listing_id, args.out, int(args.k))
    elif args.job == "neighborhood-keywords":
        jobs.neighborhood_keywords_job(t("listing_lines"), t("neighborhood_map"), args.name, args.out, int(args.k))
    elif args.job == "vocabulary":
        jobs.neighborhood_vocabulary_job(t("listing_lines"), t("neighborhood_map"), args.out)
    else:
        job, tables = REPORTS[args.name]
        job(*[t(name) for name in tables], args.out)


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if args.job == "alternatives":
        try:
            jobs.validate_alternative_args(args.listing_id, args.date, args.pct, args.km, args.top_n)
        except ValueError as e:
            print(f"roomscope: {e}", file=sys.stderr)
            return 2
    # Batch jobs run without a web UI.
    spark = SparkSession.builder.appName(f"roomscope-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    apply_recommended_conf(spark)
    try:
        run(args, spark)
    except ValueError as e:
        print(f"roomscope: {e}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
