"""What changed in the market between two scrapes of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope import checksql as q

TEXT_FIELDS = ("amenities", "city", "description", "name", "room_type")
NUMBER_FIELDS = ("host_id", "latitude", "longitude", "price")
COMPARED_FIELDS = tuple(sorted(TEXT_FIELDS + NUMBER_FIELDS))


def _both(earlier: DataFrame, later: DataFrame) -> DataFrame:
    return earlier.alias("old").join(later.alias("new"), F.col("old.id") == F.col("new.id"), "full")


def _differs(name: str) -> Column:
    old, new = F.col(f"old.{name}"), F.col(f"new.{name}")
    if name in TEXT_FIELDS:  # an empty field of a text export may stand for a missing value
        old, new = F.coalesce(old, F.lit("")), F.coalesce(new, F.lit(""))
    return ~old.eqNullSafe(new)


def scrape_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Each listing of either scrape as new, gone, changed (and in which fields) or unchanged.

    Both are typed listings with one row per id. Text is compared exactly,
    NULL being the same as ''; numbers are compared by value.
    """
    fields = F.array_compact(F.array(*[F.when(_differs(name), F.lit(name)) for name in COMPARED_FIELDS]))
    compared = _both(earlier, later).select(
        F.coalesce("new.id", "old.id").alias("id"),
        F.when(F.col("old.id").isNull(), "new").when(F.col("new.id").isNull(), "gone").alias("one_sided"),
        fields.alias("fields"),
        F.col("old.price").alias("old_price"),
        F.col("new.price").alias("new_price"),
    )
    status = F.coalesce("one_sided", F.when(F.size("fields") > 0, "changed").otherwise("unchanged"))
    changed = F.when(F.col("one_sided").isNull(), F.col("fields")).otherwise(F.array().cast("array<string>"))
    return compared.select("id", status.alias("status"), changed.alias("changed_fields"), "old_price", "new_price")


def merged_listings(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Each listing as the later scrape has it, or as the earlier one does where it is gone.

    Merging the same scrape again changes nothing. Columns that only the earlier
    table has, such as review rates, are kept for the next run.
    """
    rows = [F.when(F.col("new.id").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in COMPARED_FIELDS]
    kept = [F.col(f"old.{c}").alias(c) for c in earlier.columns if c not in later.columns]
    return _both(earlier, later).select(F.coalesce("new.id", "old.id").alias("id"), *rows, *kept)


def _sql_differs(name: str) -> str:
    old, new = (f"coalesce({t}.{name}, '')" if name in TEXT_FIELDS else f"{t}.{name}" for t in ("o", "n"))
    return f"CASE WHEN {old} IS DISTINCT FROM {new} THEN '{name}' END"


SCRAPE_CHANGES_SQL = q.with_ctes(
    f"""
SELECT id, CASE WHEN NOT before THEN 'new' WHEN NOT after THEN 'gone' WHEN len(fields) > 0 THEN 'changed' ELSE 'unchanged' END AS status,
       CASE WHEN before AND after THEN fields ELSE [] END AS changed_fields, old_price, new_price
FROM (SELECT coalesce(n.id, o.id) AS id, o.id IS NOT NULL AS before, n.id IS NOT NULL AS after,
             list_filter([{", ".join(map(_sql_differs, COMPARED_FIELDS))}], lambda x: x IS NOT NULL) AS fields,
             o.price AS old_price, n.price AS new_price
      FROM clean_listings o FULL JOIN parsed_lines n ON o.id = n.id)
""",
    clean_listings=q.CLEAN_LISTINGS,
    parsed_lines=q.PARSED_LINES,
)
