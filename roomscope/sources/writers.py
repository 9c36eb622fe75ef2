"""Sinks for job outputs: ranked TSV, tuple text and CSV reports.

All writers use Spark's overwrite save mode, so rerunning a job after a stop
replaces whatever a broken run left in its output folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _text(c: str) -> Column:
    # concat_ws skips NULLs, which would shift later fields; write '' instead.
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def write_ranked_tsv(df: DataFrame, path: str, order: Sequence[Column | str], single_file: bool = False) -> None:
    """Write headerless, unquoted tab-separated lines in ``order``.

    A global sort range-partitions the rows, so part files concatenated in
    name order hold the lines in rank order. For bounded results such as a
    top-k list, ``single_file`` writes one ordered file instead and skips the
    sampling job a range partition needs.
    """
    ordered = df.repartition(1).sortWithinPartitions(*order) if single_file else df.orderBy(*order)
    lines = ordered.select(F.concat_ws("\t", *[_text(c) for c in df.columns]).alias("value"))
    lines.write.mode("overwrite").text(path)


def read_ranked_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a file written by :func:`write_ranked_tsv` with typed columns."""
    parts = F.split(F.col("value"), "\t", -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if field.dataType.typeName() != "string":
            raw = F.when(raw != "", raw.try_cast(field.dataType))
        cols.append(raw.alias(field.name))
    return spark.read.text(path).select(*cols)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a report written by :func:`write_report_csv`.

    The writer leaves NULL unquoted-empty and writes '' as ``""``. A null
    marker that never occurs in text keeps the reader from folding both
    into NULL: only an unquoted empty field maps to it.
    """
    reader = spark.read.schema(schema).option("header", True).option("nullValue", "\u0001")
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    return reader.option("multiLine", True).csv(path)  # a city's text may hold a line break


def tuple_text(df: DataFrame) -> Column:
    """One ``(a,b,...)`` line per row; arrays print as ``[x, y]``."""
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "array":
            parts.append(F.concat(F.lit("["), F.array_join(c, ", "), F.lit("]")))
        else:
            parts.append(F.coalesce(c.cast("string"), F.lit("")))
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def write_tuple_text(
    df: DataFrame, path: str, order: Sequence[Column | str] = (), single_file: bool = False
) -> None:
    """Write one ``(a,b,...)`` text line per row.

    ``single_file`` gathers the lines into one part file; use it only for
    small results such as per-city reports.
    """
    lines = df.select(*df.columns, tuple_text(df).alias("value"))
    if single_file:
        lines = lines.repartition(1)
        lines = lines.sortWithinPartitions(*order) if order else lines
    elif order:
        lines = lines.orderBy(*order)
    lines.select("value").write.mode("overwrite").text(path)


def write_report_csv(df: DataFrame, path: str, order: Sequence[Column | str] = ()) -> None:
    """Write a small aggregated report as one comma-separated file with a header.

    Reports hold one row per group of a low-cardinality key, so a single
    output partition is cheap; ``repartition`` keeps the upstream work parallel.
    """
    out = df.repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    # The CSV writer trims values by default, which would merge 'Seattle '
    # into 'Seattle'; keep text exact.
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
