"""Raw text exports of the tables, and their import with an account of every line.

An export is headerless, unquoted UTF-8 text with tabs between fields. The import
reads nothing else. It writes the typed tables ``listings``, ``calendar`` and
``neighborhoods``, which the recommender and keyword jobs take as they are, and the
rejected lines with their export and line number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope import checksql as q
from roomscope.functions.parsing import parse_int64, parse_price
from roomscope.operators.cleaning import valid_day
from roomscope.session import written_out
from roomscope.sources.listing_lines import count_listing_lines, parse_listing_lines, quarantined_listing_lines
from roomscope.sources.tables import read_text_lines

EXPORTS = ("listings", "calendar", "neighborhoods")
COUNTS = ("n_lines", "n_headers", "n_rejected", "n_repeated", "n_loaded", "n_valued")


def _spaced(value: Column, *breaks: str) -> Column:
    # Plain searches: a regular expression for each value would take most of an export's time.
    for text in breaks:
        value = F.replace(value, F.lit(text), F.lit(" "))
    return value


def _one_line(value: Column) -> Column:
    return _spaced(value, "\r\n", "\r", "\n")


def _joined(table: DataFrame, *columns: str) -> DataFrame:
    """One line per row; a missing last field is left out with its tab."""
    texts = [_spaced(_one_line(F.col(name)), "\t") if kind == "string" else F.col(name).cast("string") for name, kind in table.select(*columns).dtypes]
    return table.select(F.concat_ws("\t", *texts).alias("line"))


def write_exports(listing_lines: DataFrame, calendar_days: DataFrame, neighborhood_map: DataFrame, path: str) -> None:
    """Write the three exports under ``path``, replacing earlier ones; listing lines keep their order."""
    lines = {
        "listings": listing_lines.orderBy("line_no").select(_one_line(F.col("line"))),
        "calendar": _joined(calendar_days, "listing_id", "date", "available", "price"),
        "neighborhoods": _joined(neighborhood_map, "listing_id", "neighborhood"),
    }
    for name in EXPORTS:
        lines[name].write.mode("overwrite").text(f"{path}/{name}")


def _fields(lines: DataFrame, *names: str) -> DataFrame:
    fields = F.split("line", "\t", -1)
    return lines.select("line_no", "line", *[F.get(fields, i).alias(name) for i, name in enumerate(names)]).withColumn(
        "listing_id", parse_int64("listing_id")
    )


def _written(table: DataFrame, path: str) -> DataFrame:
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def import_exports(spark: SparkSession, path: str, output_path: str) -> DataFrame:
    """Import the exports under ``path`` and return what became of their lines, one row per export.

    Of listing lines with the same id, the first is loaded. Lines without an
    integer id are rejected, and calendar lines without a valid date, too.
    """
    listing_lines, calendar_lines, map_lines = (read_text_lines(spark, f"{path}/{name}") for name in EXPORTS)

    days = _fields(calendar_lines, "listing_id", "date", "available", "price").withColumns(
        {"date": valid_day("date"), "available": F.col("available").eqNullSafe("t"), "price": parse_price("price")}
    )
    names = _fields(map_lines, "listing_id", "neighborhood")
    fits = {"calendar": F.col("listing_id").isNotNull() & F.col("date").isNotNull(), "neighborhoods": F.col("listing_id").isNotNull()}
    parts = {"calendar": days, "neighborhoods": names}
    valued = {"listings": F.col("price").isNotNull(), "calendar": F.col("price").isNotNull(), "neighborhoods": F.col("neighborhood") != ""}

    rejected = [quarantined_listing_lines(listing_lines).select(F.lit("listings").alias("export"), "line_no", "line")]
    counts = {"listings": count_listing_lines(listing_lines)}
    tables = {"listings": parse_listing_lines(listing_lines)}
    for name, part in parts.items():
        # Parsed once. Only rejected lines keep their text.
        part = written_out(part.withColumn("line", F.when(~fits[name], F.col("line"))), f"parsed-{name}")
        rejected.append(part.where("line IS NOT NULL").select(F.lit(name).alias("export"), "line_no", "line"))
        counts[name] = part.agg(F.count("*").alias("n_lines"), F.lit(0).alias("n_headers"), F.count("line").alias("n_rejected"))
        tables[name] = part.where("line IS NULL").drop("line_no", "line")
    _written(reduce(DataFrame.unionByName, rejected), f"{output_path}/rejected")

    report = []
    for name in EXPORTS:
        loaded = _written(tables[name], f"{output_path}/{name}")
        loaded = loaded.agg(F.count("*").alias("n_loaded"), F.count_if(valued[name]).alias("n_valued"))
        row = counts[name].crossJoin(loaded)  # one row each
        repeated = F.col("n_lines") - F.col("n_headers") - F.col("n_rejected") - F.col("n_loaded")
        row = row.withColumn("n_repeated", repeated)
        report.append(row.select(F.lit(name).alias("export"), *[F.col(c).cast("long").alias(c) for c in COUNTS]))
    return _written(reduce(DataFrame.unionByName, report), f"{output_path}/report")


IMPORT_EXPORTS_SQL = q.with_ctes(
    """
SELECT 'listings' AS export, n_lines, n_headers, n_lines - n_headers - n_with_id AS n_rejected,
       n_with_id - n_loaded AS n_repeated, n_loaded, n_valued
FROM lines, (SELECT count(*) AS n_loaded, count(price) AS n_valued FROM parsed)
UNION ALL
SELECT 'calendar', count(*), 0, count(*) FILTER (day IS NULL), 0, count(day), count(value) FILTER (day IS NOT NULL) FROM days
UNION ALL
SELECT 'neighborhoods', count(*), 0, 0, 0, count(*), count(*) FILTER (neighborhood <> '') FROM neighborhood_map
""",
    parsed=q.PARSED_LINES,
    lines=f"""
SELECT count(*) AS n_lines, count(*) FILTER ({q.HEADER_TEST}) AS n_headers,
       count({q.int64(q.field(43))}) AS n_with_id
FROM listing_lines""",
    days=f"""
SELECT CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(date AS DATE) END AS day,
       {q.price('price')} AS value
FROM calendar_days""",
)
