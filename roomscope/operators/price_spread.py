"""Quantiles of nightly asking prices from summaries that merge.

Each city and month has a summary of fixed size, a quantile sketch. Months are
saved apart, so a later one is added without reading the earlier ones, and
any months together are answered by merging their summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.operators.cleaning import clean_calendar

SHARES = (0.1, 0.25, 0.5, 0.75, 0.9)
# Sketches of this size are off by less than half a percent of the prices.
SKETCH_SIZE = 1000


def asking_prices(listings_clean: DataFrame, calendar_days: DataFrame) -> DataFrame:
    """``(city, month, price)`` of every known listing and day with a free unit, at its lowest price."""
    days = clean_calendar(calendar_days).where("available AND price IS NOT NULL AND day IS NOT NULL")
    lowest = days.groupBy(F.col("listing_id").alias("id"), "day").agg(F.min("price").alias("price"))
    return lowest.join(listings_clean.select("id", "city"), "id").select("city", F.date_format("day", "yyyy-MM").alias("month"), "price")


def summaries(prices: DataFrame) -> DataFrame:
    """``(city, month, n_days, sketch)``."""
    sketch = F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE))
    return prices.groupBy("city", "month").agg(F.count("*").alias("n_days"), sketch.alias("sketch"))


def all_months(saved: DataFrame) -> DataFrame:
    """The months of each city merged into one summary without a month."""
    merged = F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    months = saved.groupBy("city").agg(F.sum("n_days").alias("n_days"), merged)
    return months.select("city", F.lit(None).cast("string").alias("month"), "n_days", "sketch")


def price_quantiles(saved: DataFrame, shares: tuple[float, ...] = SHARES) -> DataFrame:
    """``(city, month, share, n_days, price)`` of saved summaries, also for all months together."""
    rows = saved.unionByName(all_months(saved))
    quantiles = [F.struct(F.lit(s).alias("share"), F.kll_sketch_get_quantile_double("sketch", F.lit(s)).alias("price")) for s in shares]
    rows = rows.select("city", "month", "n_days", F.explode(F.array(*quantiles)).alias("q"))
    return rows.select("city", "month", "q.share", "n_days", "q.price")
