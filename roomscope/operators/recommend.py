"""Alternative-listing recommendations.

A listing qualifies as an alternative to a target on a date when it is free
that day, has the target's room type exactly, costs at most ``pct`` percent
more (``price <= target_price * (1 + pct / 100)`` in double arithmetic, so
100 at 15% rejects 115) and lies strictly within ``km`` kilometres. The
target itself may qualify. Alternatives rank by how many of their amenities
the target also has, then by id.

For one target, the target's row is fetched once and its values become
literals in the candidate filter, so no join is needed. For every
listing as target at once, pairs come from an equi-join on a 3-D grid over
unit vectors rather than from a cross join: two points closer than ``km``
along the sphere are closer than a chord ``c`` in space, so each candidate is
copied into the at most eight grid cells of side ``2c`` that its ``±c`` box
touches, and each target looks only in its own cell. In a dense city the pairs
of a cell grow with the square of its listings, so they are never rows: a task
takes a block of a cell's targets and one of its candidates, counts the shared
amenities there, and hands on only each target's best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from roomscope import checksql as q
from roomscope.functions.geo import chord_threshold, haversine_km, unit_vector
from roomscope.functions.text import amenity_list
from roomscope.operators.availability import listings_free_on_date
from roomscope.session import dealt_anew, written_out

# Relative and absolute slack on the grid's chord bound so rounding can never
# hide a qualifying pair; the exact distance test is applied afterwards.
_GRID_SLACK_REL, _GRID_SLACK_ABS = 1e-9, 1e-12

# A cell's listings of one room type are dealt to blocks of about so many.
TARGETS_PER_BLOCK, CANDIDATES_PER_BLOCK = 16_384, 65_536

# Within a block so many targets, candidates and amenities are multiplied at once.
_TARGETS_AT_ONCE, _CANDIDATES_AT_ONCE, _AMENITIES_AT_ONCE = 512, 2048, 512

_CELL = ["room_type", "cx", "cy", "cz"]
_BLOCK = [*_CELL, "t_part", "c_part"]
_FOUND = (
    "target_id long, t_latitude double, t_longitude double, "
    "id long, latitude double, longitude double, price double, common_amenities long"
)


def _common_amenities(candidate: Column, target: Column) -> Column:
    """Items of the candidate's list, repeats included, found in the target's list."""
    return F.size(F.filter(candidate, lambda a: F.array_contains(target, a))).cast("bigint")


def _price_ceiling(target_price: Column, pct: float) -> Column:
    return target_price * F.lit(1 + float(pct) / 100)


def target_row(listings: DataFrame, listing_id: int) -> Row:
    """The target's attributes, fetched once; fails for an unknown id.

    The id filter is pushed below the de-duplicating aggregate of the
    source, so the lookup is one pass over the data and returns one row.
    """
    rows = (
        listings.where(F.col("id") == listing_id)
        .select("room_type", "price", "latitude", "longitude", amenity_list("amenities").alias("amenity_list"))
        .take(1)
    )
    if not rows:
        raise ValueError(f"unknown listing id {listing_id}")
    return rows[0]


def _double(value: float | None) -> Column:
    return F.lit(value).cast("double")


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _distance_from(target: Row) -> Column:
    return haversine_km(_double(target["latitude"]), _double(target["longitude"]), F.col("latitude"), F.col("longitude"))


def distance_to_target(listings: DataFrame, listing_id: int) -> DataFrame:
    """``(id, distance_km)`` from the target to every listing, itself at 0 km."""
    target = target_row(listings, listing_id)
    return listings.select("id", _distance_from(target).alias("distance_km"))


def amenity_overlap(listings: DataFrame, listing_id: int) -> DataFrame:
    """``(id, common_amenities)`` of every listing against the target's amenities."""
    target = target_row(listings, listing_id)
    common = _common_amenities(amenity_list("amenities"), _strings(target["amenity_list"]))
    return listings.select("id", common.alias("common_amenities"))


def alternative_candidates(
    listings: DataFrame,
    calendar: DataFrame,
    listing_id: int,
    date: str,
    pct: float,
    km: float,
    exclude_self: bool = False,
) -> DataFrame:
    """Every qualifying alternative, unranked: ``(id, name, common_amenities, distance_km, price)``.

    The target's values enter as literals, so the room-type and price tests
    are plain comparisons that a columnar source can push into its scan.
    """
    target = target_row(listings, listing_id)
    ceiling = None if target["price"] is None else target["price"] * (1 + float(pct) / 100)
    free = listings_free_on_date(calendar, date)
    keep = (F.col("room_type") == F.lit(target["room_type"])) & (F.col("price") <= _double(ceiling))
    if exclude_self:
        keep = keep & (F.col("id") != listing_id)
    candidates = listings.where(keep).join(free, listings["id"] == free["listing_id"], "left_semi")
    scored = candidates.withColumn("distance_km", _distance_from(target)).where(F.col("distance_km") < km)
    common = _common_amenities(amenity_list("amenities"), _strings(target["amenity_list"]))
    return scored.select("id", "name", common.alias("common_amenities"), "distance_km", "price")


def alternative_listings(
    listings: DataFrame,
    calendar: DataFrame,
    listing_id: int,
    date: str,
    pct: float,
    km: float,
    top_n: int,
    exclude_self: bool = False,
) -> DataFrame:
    """The ``top_n`` alternatives by shared amenities, then id; the target may be one unless excluded."""
    candidates = alternative_candidates(listings, calendar, listing_id, date, pct, km, exclude_self)
    return candidates.orderBy(F.desc("common_amenities"), F.asc("id")).limit(top_n)


def _distance() -> Column:
    return haversine_km(F.col("t_latitude"), F.col("t_longitude"), F.col("latitude"), F.col("longitude"))


def _cell(v: Column, side: float) -> Column:
    return F.floor(v / side)


def _reach(km: float) -> tuple[float, float]:
    """The chord of ``km`` and the slack that covers rounding."""
    chord = chord_threshold(km)
    return chord, abs(chord) * _GRID_SLACK_REL + _GRID_SLACK_ABS


class _Amenities:
    """Amenity counts of a block's rows, for the amenities that both sides of the block know."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray, known: np.ndarray):
        self._cuts = np.concatenate([[0], np.cumsum(sizes)])
        self._rows = np.repeat(np.arange(len(sizes)), sizes)
        self._columns = known[codes]

    def counts(self, start: int, stop: int, first: int, width: int) -> np.ndarray:
        """How often each of the rows from ``start`` has each of ``width`` amenities from ``first``."""
        items = slice(self._cuts[start], self._cuts[stop])
        rows, columns = self._rows[items] - start, self._columns[items] - first
        used = (columns >= 0) & (columns < width)
        flat = np.bincount(rows[used] * width + columns[used], minlength=(stop - start) * width)
        return flat.reshape(stop - start, width).astype(np.float32)


def _encoded(targets: pa.Table, candidates: pa.Table) -> tuple[_Amenities, _Amenities, int]:
    """The amenities of both sides under common numbers, and how many numbers there are."""
    lists = [pa.concat_arrays(side.column("amenities").chunks) for side in (targets, candidates)]
    names = pa.chunked_array([x.flatten() for x in lists]).combine_chunks().dictionary_encode()
    codes = np.split(names.indices.to_numpy(), [len(lists[0].flatten())])
    common = np.intersect1d(*codes)
    known = np.full(len(names.dictionary), -1)
    known[common] = np.arange(len(common))
    sides = [_Amenities(c, x.value_lengths().to_numpy(), known) for c, x in zip(codes, lists, strict=True)]
    return *sides, len(common)


def _places(side: pa.Table, prefix: str = "") -> np.ndarray:
    """Unit vectors of the rows' coordinates."""
    lat, lon = (np.radians(side.column(prefix + name).to_numpy()) for name in ("latitude", "longitude"))
    with np.errstate(invalid="ignore"):  # an infinite coordinate is near nothing
        return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _best_of_block(km: float, top_n: int, exclude_self: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Selects the pairs of a block that can be among a target's ``top_n``.

    Pairs whose distance is ``km`` but for rounding are handed on besides the best, for the exact test.
    """
    chord, slack = _reach(km)
    surely, maybe = max(chord - slack, 0.0) ** 2, (chord + slack) ** 2
    none = np.empty((3, 0), dtype=np.int64)

    def search(targets: pa.Table, candidates: pa.Table) -> Iterator[np.ndarray]:
        """Row of the target, row of the candidate and number of shared amenities."""
        if not targets.num_rows or not candidates.num_rows:
            return
        wanted, offered, n_amenities = _encoded(targets, candidates)
        ceiling, price = targets.column("ceiling").to_numpy(), candidates.column("price").to_numpy()
        t_places, places = _places(targets, "t_"), _places(candidates)
        if exclude_self:
            target_ids, ids = targets.column("target_id").to_numpy(), candidates.column("id").to_numpy()
        for low in range(0, targets.num_rows, _TARGETS_AT_ONCE):
            high = min(low + _TARGETS_AT_ONCE, targets.num_rows)
            best = none
            least = np.full(high - low, -1, dtype=np.float32)  # a candidate must share more to enter a full list
            start, step = 0, 128
            while start < candidates.num_rows:
                stop = min(start + step, candidates.num_rows)
                shared = np.zeros((high - low, stop - start), dtype=np.float32)
                for first in range(0, n_amenities, _AMENITIES_AT_ONCE):
                    columns = first, min(_AMENITIES_AT_ONCE, n_amenities - first)
                    shared += np.minimum(wanted.counts(low, high, *columns), 1) @ offered.counts(start, stop, *columns).T
                t, c = np.nonzero((shared > least[:, None]) & (price[start:stop] <= ceiling[low:high, None]))
                pairs = np.stack([t + low, c + start, shared[t, c].astype(np.int64)])
                if exclude_self:
                    pairs = pairs[:, target_ids[pairs[0]] != ids[pairs[1]]]
                gap = ((t_places[pairs[0]] - places[pairs[1]]) ** 2).sum(axis=1)
                yield pairs[:, (gap >= surely) & (gap <= maybe)]
                best = np.concatenate([best, pairs[:, gap < surely]], axis=1)
                best = best[:, np.lexsort((best[1], -best[2], best[0]))]
                place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                best, place = best[:, place < top_n], place[place < top_n]
                last = best[:, place == top_n - 1]
                least[last[0] - low] = last[2]
                start, step = stop, min(2 * step, _CANDIDATES_AT_ONCE)
            yield best

    def select(targets: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")  # equal counts rank by id, so the earlier row wins
        t, c, common = np.concatenate([none, *search(targets, candidates)], axis=1)
        left = targets.select(["target_id", "t_latitude", "t_longitude"]).take(pa.array(t))
        right = candidates.select(["id", "latitude", "longitude", "price"]).take(pa.array(c))
        columns = [*left.columns, *right.columns, pa.array(common)]
        return pa.table(columns, names=[*left.column_names, *right.column_names, "common_amenities"])

    return select


def alternatives_for_all_listings(
    listings_clean: DataFrame,
    calendar: DataFrame,
    date: str,
    pct: float,
    km: float,
    top_n: int,
    exclude_self: bool = False,
) -> DataFrame:
    """Ranked alternatives for every listing as target: ``(target_id, rank, id, ...)``.

    Targets or candidates without a price or coordinates can never qualify
    and are dropped first. The others are written to the session's scratch
    folder once, as they are read several times.
    """
    reach = sum(_reach(km))
    side = 2 * reach
    free = listings_free_on_date(calendar, date).withColumn("free", F.lit(True))
    located = listings_clean.where(
        F.col("room_type").isNotNull()
        & F.col("price").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).join(free, F.col("id") == F.col("listing_id"), "left")
    located = written_out(
        located.select(
            "id", "room_type", "price", "latitude", "longitude", amenity_list("amenities").alias("amenities"), "free"
        ),
        "located-listings",
    )
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))

    # Columns that both sides keep get a new identity here, so that Spark can tell the sides apart.
    targets = located.select(
        F.col("room_type").alias("room_type"),
        _cell(x, side).alias("cx"),
        _cell(y, side).alias("cy"),
        _cell(z, side).alias("cz"),
        F.col("id").alias("target_id"),
        _price_ceiling(F.col("price"), pct).alias("ceiling"),
        F.col("latitude").alias("t_latitude"),
        F.col("longitude").alias("t_longitude"),
        F.col("amenities").alias("amenities"),
    )
    if exclude_self:
        targets = targets.where(F.col("target_id").isNotNull())

    def cells(v: Column) -> Column:
        return F.explode(F.sequence(_cell(v - reach, side), _cell(v + reach, side)))

    candidates = (
        located.where("free").drop("free").withColumn("cx", cells(x)).withColumn("cy", cells(y)).withColumn("cz", cells(z))
    )

    def parts(rows: DataFrame, per_block: int, name: str) -> DataFrame:
        return rows.groupBy(*_CELL).agg(F.ceil(F.count("*") / per_block).alias(name))

    # Cells without a target or a candidate drop out here.
    sizes = dealt_anew(
        parts(targets, TARGETS_PER_BLOCK, "t_parts").join(parts(candidates, CANDIDATES_PER_BLOCK, "c_parts"), _CELL)
    )

    def blocks(rows: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side, once for every part of the other."""
        placed = rows.join(sizes, _CELL).withColumn(f"{own}_part", F.pmod(F.xxhash64(key), f"{own}_parts"))
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_parts") - 1))
        return placed.withColumn(f"{other}_part", every).drop("t_parts", "c_parts")

    pairs = blocks(targets, "target_id", "t", "c").groupBy(*_BLOCK).cogroup(
        blocks(candidates, "id", "c", "t").groupBy(*_BLOCK)
    )
    found = pairs.applyInArrow(_best_of_block(km, top_n, exclude_self), _FOUND)
    scored = found.withColumn("distance_km", _distance()).where(F.col("distance_km") < km)
    w = Window.partitionBy("target_id").orderBy(F.desc("common_amenities"), F.asc("id"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= top_n).select(
        "target_id", "rank", "id", "common_amenities", "distance_km", "price"
    )


# What each query returns, restated in DuckDB SQL over the raw tables.
# Placeholders: {listing_id}, {date}, {pct}, {km}, {top_n}.



def _distance_sql(t: str, c: str) -> str:
    a = (
        f"pow(sin((radians({c}.latitude) - radians({t}.latitude)) / 2), 2) + "
        f"cos(radians({t}.latitude)) * cos(radians({c}.latitude)) * "
        f"pow(sin((radians({c}.longitude) - radians({t}.longitude)) / 2), 2)"
    )
    return f"(asin(sqrt(CASE WHEN ({a}) > 1 THEN 1.0 ELSE ({a}) END)) * 2 * 6371)"


def _overlap_sql(c: str, t: str) -> str:
    return f"CAST(len(list_filter({q.amenities(c)}, lambda a: list_contains({q.amenities(t)}, a))) AS BIGINT)"


_CL = {"clean_listings": q.CLEAN_LISTINGS}

DISTANCE_TO_TARGET_SQL = q.with_ctes(
    f"SELECT c.id, {_distance_sql('t', 'c')} AS distance_km FROM clean_listings c, "
    "(SELECT * FROM clean_listings WHERE id = {listing_id}) t",
    **_CL,
)

AMENITY_OVERLAP_SQL = q.with_ctes(
    f"SELECT c.id, {_overlap_sql('c.amenities', 't.amenities')} AS common_amenities FROM clean_listings c, "
    "(SELECT * FROM clean_listings WHERE id = {listing_id}) t",
    **_CL,
)

_CANDIDATES = f"""
SELECT c.id, c.name, {_overlap_sql('c.amenities', 't.amenities')} AS common_amenities,
       {_distance_sql('t', 'c')} AS distance_km, c.price
FROM parsed c, (SELECT * FROM parsed WHERE id = {{listing_id}}) t
WHERE c.id IN (SELECT listing_id FROM calendar_days WHERE date = '{{date}}' AND available = 't')
  AND c.room_type = t.room_type AND c.price IS NOT NULL
  AND c.price <= t.price * (1 + CAST({{pct}} AS DOUBLE) / 100)
  AND {_distance_sql('t', 'c')} < {{km}}
"""

ALTERNATIVE_CANDIDATES_SQL = q.with_ctes("SELECT * FROM candidates", parsed=q.PARSED_LINES, candidates=_CANDIDATES)

ALTERNATIVE_LISTINGS_JOB_SQL = q.with_ctes(
    "SELECT * FROM candidates ORDER BY common_amenities DESC, id LIMIT {top_n}",
    parsed=q.PARSED_LINES,
    candidates=_CANDIDATES,
)

ALTERNATIVES_FOR_ALL_LISTINGS_SQL = q.with_ctes(
    f"""
SELECT target_id, rank, id, common_amenities, distance_km, price FROM (
  SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY common_amenities DESC, id) AS rank
  FROM (
    SELECT t.id AS target_id, c.id, {_overlap_sql('c.amenities', 't.amenities')} AS common_amenities,
           {_distance_sql('t', 'c')} AS distance_km, c.price
    FROM clean_listings t JOIN clean_listings c ON c.room_type = t.room_type
    WHERE c.id IN (SELECT listing_id FROM calendar_days WHERE date = '{{date}}' AND available = 't')
      AND c.price IS NOT NULL AND c.price <= t.price * (1 + CAST({{pct}} AS DOUBLE) / 100)
      AND {_distance_sql('t', 'c')} < {{km}}
  )
) WHERE rank <= {{top_n}}
""",
    **_CL,
)
