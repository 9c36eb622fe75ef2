"""Listings whose guests also stayed at each other, learned from reviews."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope import checksql as q
from roomscope.session import dealt_anew, written_out

# Listings are dealt to blocks with about so many stays, and a task takes a block at a time.
STAYS_PER_BLOCK = 100_000

_SHARED = "listing_id long, rank long, also_id long, n_guests long, share double"


def guest_stays(listings_clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct ``(guest, listing_id)`` of known listings."""
    stays = reviews.select(F.col("reviewer_id").alias("guest"), "listing_id").distinct()
    return stays.join(listings_clean.select("id"), F.col("listing_id") == F.col("id"), "left_semi")


def _ranked(min_guests: int, k: int | None):
    """Counts the common guests of a block's listings, one listing after the other, and keeps each one's best."""

    def rank(block: pa.Table) -> pa.Table:
        def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
            lists = pa.concat_arrays(block.column(name).chunks)
            return lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])

        (own, own_cuts), (visited, cuts), (n_guests, _) = map(flat, ("own", "listings", "sizes"))
        known, first = np.unique(visited, return_index=True)
        guest = np.repeat(np.arange(block.num_rows), np.diff(own_cuts))
        order = np.argsort(own, kind="stable")
        own, guest = own[order], guest[order]
        starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        found = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(own)], strict=True):
            listing = own[start]
            others = np.concatenate([visited[cuts[g] : cuts[g + 1]] for g in guest[start:end].tolist()])
            others, common = np.unique(others, return_counts=True)
            kept = (common >= min_guests) & (others != listing)
            others, common = others[kept], common[kept]
            if not len(others):
                continue
            either = n_guests[first[np.searchsorted(known, others)]] + n_guests[first[np.searchsorted(known, listing)]] - common
            share = common / either
            best = np.lexsort((others, -common, -share))[:k]
            found.append((np.full(len(best), listing), np.arange(1, len(best) + 1), others[best], common[best], share[best]))
        names = ("listing_id", "rank", "also_id", "n_guests", "share")
        empty = [np.empty(0, dtype=np.int64)] * 4 + [np.empty(0)]
        return pa.table(dict(zip(names, map(np.concatenate, zip(empty, *found)), strict=True)))

    return rank


def _sharing(stays: DataFrame, min_guests: int, k: int | None = None) -> DataFrame:
    """Every listing's ``k`` best others, or all of them, that share at least ``min_guests`` guests with it.

    A guest's whole list of listings goes once to each block with one of them. Pairs
    are counted there and never leave the task unless they are among the best, so
    what is sent doesn't grow with the square of a very active guest's stays.
    """
    blocks = max(1, -(-stays.count() // STAYS_PER_BLOCK))
    sizes = stays.groupBy("listing_id").agg(F.count("*").alias("size"))
    sized = stays.where("guest IS NOT NULL").join(dealt_anew(sizes), "listing_id")
    stay = F.collect_list(F.struct("listing_id", "size")).alias("stays")
    # A guest with a single stay has no pairs.
    lists = sized.groupBy("guest").agg(stay).where(F.size("stays") > 1)
    lists = lists.select("guest", F.col("stays.listing_id").alias("listings"), F.col("stays.size").alias("sizes"))
    placed = stays.withColumn("block", F.pmod(F.xxhash64("listing_id"), F.lit(blocks)).cast("int"))
    own = placed.groupBy("guest", "block").agg(F.collect_list("listing_id").alias("own"))
    # Spark takes lists for short and would broadcast them.
    visits = own.hint("merge").join(lists, "guest").select("block", "own", "listings", "sizes")
    return visits.groupBy("block").applyInArrow(_ranked(min_guests, k), _SHARED)


def shared_guests(stays: DataFrame, min_guests: int = 2) -> DataFrame:
    """``(a, b, n_guests)`` of all pairs ``a < b`` with at least ``min_guests`` guests in common."""
    return _sharing(stays, min_guests).where("listing_id < also_id").select(F.col("listing_id").alias("a"), F.col("also_id").alias("b"), "n_guests")


def also_stayed(listings_clean: DataFrame, reviews: DataFrame, k: int = 10, min_guests: int = 2) -> DataFrame:
    """``(listing_id, rank, also_id, n_guests, share)``: the ``k`` listings that most share their guests.

    ``share`` is the guests of both over the guests of either. Ties go to more common
    guests, then to the lower id.
    """
    return _sharing(written_out(guest_stays(listings_clean, reviews), "stays"), min_guests, max(k, 0))


ALSO_STAYED_SQL = q.with_ctes(
    """
SELECT listing_id, rank, also_id, n_guests, share
FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY share DESC, n_guests DESC, also_id) AS rank
      FROM (SELECT p.listing_id, p.also_id, p.n_guests, p.n_guests / (a.n + b.n - p.n_guests) AS share
            FROM (SELECT x.listing_id, y.listing_id AS also_id, count(*) AS n_guests FROM stays x JOIN stays y USING (reviewer_id)
                  WHERE x.listing_id <> y.listing_id GROUP BY ALL HAVING count(*) >= {min_guests}) p
            JOIN guests a ON a.listing_id = p.listing_id JOIN guests b ON b.listing_id = p.also_id))
WHERE rank <= {k}
""",
    stays="SELECT DISTINCT reviewer_id, listing_id FROM reviews WHERE listing_id IN (SELECT id FROM listings)",
    guests="SELECT listing_id, count(*) AS n FROM stays GROUP BY 1",
)
