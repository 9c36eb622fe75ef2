"""Declared schemas and readers for the raw rental tables.

Tables are Parquet datasets named ``<table>.parquet`` inside a data folder.
Reading with a declared schema keeps batch and streaming reads identical and
lets the Parquet reader prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype(), True) for name, dtype in fields])


S, L = StringType, LongType

SCHEMAS: dict[str, StructType] = {
    # The by-name listings export: one row per scraped listing, mostly text.
    "listings": _schema(
        ("id", L), ("host_id", L), ("host_name", S), ("name", S), ("city", S),
        ("room_type", S), ("price", S), ("amenities", S), ("description", S),
        ("latitude", S), ("longitude", S), ("reviews_per_month", S),
        ("number_of_reviews", L), ("accommodates", L),
    ),
    # The positional, tab-separated export, one row per text line.
    "listing_lines": _schema(("line_no", L), ("line", S)),
    # Availability per listing and day; the date is ISO text.
    "calendar_days": _schema(("listing_id", L), ("date", S), ("available", S), ("price", S)),
    # Listing id to neighborhood name, as given.
    "neighborhood_map": _schema(("listing_id", L), ("neighborhood", S)),
    # Guest reviews, one per stay.
    "reviews": _schema(
        ("listing_id", L), ("id", L), ("date", S), ("reviewer_id", L),
        ("reviewer_name", S), ("comments", S),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from its tab-separated text export ``<table>.tsv``.

    The calendar and the neighborhood map have no header line; listings and
    reviews have one that names their columns.
    """
    from roomscope.functions.parsing import parse_int64

    path = f"{data_dir.rstrip('/')}/{name}.tsv"
    plain = {"listing_lines": read_text_lines, "calendar_days": read_calendar_tsv, "neighborhood_map": read_neighborhoods_tsv}
    if name in plain:
        return plain[name](spark, path)
    rows = read_tsv(spark, path)
    return rows.select([(parse_int64(f.name) if f.dataType == L() else F.col(f.name)).alias(f.name) for f in SCHEMAS[name]])


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a stream of newly arriving Parquet files.

    The glob matches both a single ``<table>.parquet`` file and a folder of
    part files that keeps growing as new data lands.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name) + "*")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text files as ``(line_no, line)`` with 1-based numbers in file order.

    Files are ordered by path and lines by their position in the file. A line's
    number is its place in its split plus the lines of all splits before, so
    counting takes one more pass over the files, but no sort.
    """
    block = {"_file": F.col("_metadata.file_path"), "_start": F.col("_metadata.file_block_start")}
    raw = spark.read.text(path).select(
        *[c.alias(name) for name, c in block.items()], F.monotonically_increasing_id().alias("_seq"), F.col("value").alias("line")
    )
    # One row for each split of the files.
    splits = raw.groupBy(*block).agg(F.count("*").alias("n"), F.min("_seq").alias("first"))
    before = F.coalesce(F.sum("n").over(Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = splits.select(*block, (before - F.col("first") + 1).alias("_offset"))
    return raw.join(F.broadcast(offsets), list(block)).select((F.col("_seq") + F.col("_offset")).alias("line_no"), "line")


def read_calendar_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated calendar export (id, date, availability, optional price) as ``calendar_days``.

    Rows whose id is not an integer, such as a header line, are dropped.
    """
    from roomscope.functions.parsing import parse_int64

    # Declared, as Spark would else take the number of fields from the first line.
    raw = spark.read.schema("id string, date string, available string, price string").option("sep", "\t").option("quote", "").csv(path)
    out = raw.select(parse_int64("id").alias("listing_id"), "date", "available", "price")
    return out.where(F.col("listing_id").isNotNull())


def read_neighborhoods_tsv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless tab-separated id-to-name map as ``neighborhood_map``; a missing name is NULL."""
    from roomscope.functions.parsing import parse_int64

    raw = spark.read.schema("id string, name string").option("sep", "\t").option("quote", "").csv(path)
    out = raw.select(parse_int64("id").alias("listing_id"), F.col("name").alias("neighborhood"))
    return out.where(F.col("listing_id").isNotNull())


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read a tab-separated file with a header; every column stays text.

    Quoting is off, so a field that starts with an unclosed quote cannot
    swallow the fields after it.
    """
    return spark.read.option("sep", "\t").option("header", True).option("quote", "").csv(path)
