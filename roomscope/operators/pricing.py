"""Estimate nightly prices from what similar listings cost.

The model is a table of mean logarithmic prices by room type, number of
guests and city, from the whole market down to the finest group. An estimate
starts from the market's mean and is drawn towards each finer group's, the
more so the more listings that group has. Small or unseen groups therefore
fall back to what is known about the wider one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.functions.parsing import parse_price

GROUPS = ("room_type", "accommodates", "city")  # from wide to fine
WEIGHT_OF_WIDER = 5.0  # a wider group's mean counts as much as so many listings


def priced_listings(listings: DataFrame) -> DataFrame:
    """``(id, price, held_out)`` and the fields prices are learned from, one row per id of the raw listings."""
    held_out = (F.col("id") % 5 == 0).alias("held_out")
    return listings.dropDuplicates(["id"]).select("id", parse_price("price").alias("price"), held_out, *GROUPS)


def learn_prices(priced: DataFrame) -> DataFrame:
    """``(depth, room_type, accommodates, city, total, n)``: sum of log prices and listings of every group.

    ``depth`` is the number of fields that define the group. Held-out listings
    and those without a finite price above 0 are not learned from.
    """
    usable = priced.where(~F.col("held_out") & (F.col("price") > 0) & (F.col("price") < float("inf")))
    depth = sum((1 - F.grouping(name).cast("int") for name in GROUPS), F.lit(0))
    groups = usable.rollup(*GROUPS).agg(depth.alias("depth"), F.sum(F.ln("price")).alias("total"), F.count("*").alias("n"))
    return groups.select("depth", *GROUPS, "total", "n")


def estimate_prices(priced: DataFrame, model: DataFrame) -> DataFrame:
    """``(id, price, held_out, estimated_price)``; the estimates are NULL if the model is empty."""
    market = model.where("depth = 0").agg((F.sum("total") / F.sum("n")).alias("estimate"))  # one row, also without a model
    out = priced.crossJoin(F.broadcast(market))
    for depth in range(1, len(GROUPS) + 1):
        keys = GROUPS[:depth]
        group = model.where(F.col("depth") == depth).select(*[F.col(k).alias(f"group_{k}") for k in keys], "total", "n")
        same = [F.col(k).eqNullSafe(F.col(f"group_{k}")) for k in keys]
        drawn = (F.coalesce("total", F.lit(0.0)) + WEIGHT_OF_WIDER * F.col("estimate")) / (F.coalesce("n", F.lit(0)) + WEIGHT_OF_WIDER)
        out = out.join(group, same, "left").select("id", "price", "held_out", *GROUPS, drawn.alias("estimate"))
    return out.select("id", "price", "held_out", F.exp("estimate").alias("estimated_price"))


def estimate_error(estimates: DataFrame) -> DataFrame:
    """One row ``(n_listings, mean_log_error)`` over the held-out listings with a price."""
    tested = estimates.where(F.col("held_out") & (F.col("price") > 0) & (F.col("price") < float("inf")))
    return tested.agg(F.count("*").alias("n_listings"), F.avg(F.abs(F.ln(F.col("estimated_price") / F.col("price")))).alias("mean_log_error"))
