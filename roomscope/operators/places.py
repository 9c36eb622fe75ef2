"""Joins of listings by where they lie: the nearest one, and all within a distance.

Points are compared on the unit sphere in space, where a grid of cubes works
alike at the poles and at the date line. The grid only chooses which pairs to
look at; distances are haversine distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope import checksql as q
from roomscope.functions.geo import chord_threshold, haversine_km, unit_vector
from roomscope.session import dealt_anew, written_out

# Room for rounding in cell numbers and distances: about 6 mm on the ground.
SLACK = 1e-9
AXES = ("x", "y", "z")

# The nearest-point search halves its cells so often from one level to the next,
# down to cells of about 100 m.
HALVINGS, LEVELS = 4, 4


def located(listings: DataFrame, *columns: str) -> DataFrame:
    """``(id, latitude, longitude, *columns)`` of listings with both coordinates."""
    known = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return listings.where(known).select("id", "latitude", "longitude", *columns)


def _in_space(points: DataFrame) -> DataFrame:
    place = unit_vector(F.col("latitude"), F.col("longitude"))
    return points.select("*", *[v.alias(axis) for axis, v in zip(AXES, place, strict=True)])


def _distance() -> Column:
    return haversine_km(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))


def _as_other(points: DataFrame) -> DataFrame:
    return points.select([F.col(c).alias(f"other_{c}") for c in points.columns])


def pairs_within(points: DataFrame, others: DataFrame, km: float, on: tuple[str, ...] = ()) -> DataFrame:
    """Every pair strictly less than ``km`` apart and equal in the columns ``on``.

    ``others``' columns come back with the prefix ``other_``, and ``distance_km`` with
    them. Each of ``others`` is entered in the up to eight cells that it can be
    reached from, so that a point looks in its own cell only.
    """
    reach = chord_threshold(km) + SLACK
    side = 2 * reach
    own = [F.floor(F.col(axis) / side).alias(f"cell_{axis}") for axis in AXES]
    left = _in_space(points).select(*points.columns, *own)
    right = _in_space(others)
    for axis in AXES:
        reached = F.sequence(F.floor((F.col(axis) - reach) / side), F.floor((F.col(axis) + reach) / side))
        right = right.withColumn(f"cell_{axis}", F.explode(reached))
    right = _as_other(right.drop(*AXES))
    same = [F.col(c) == F.col(f"other_{c}") for c in (*on, *(f"cell_{axis}" for axis in AXES))]
    cells = [f"{prefix}cell_{axis}" for prefix in ("", "other_") for axis in AXES]
    return left.join(right, same).withColumn("distance_km", _distance()).where(F.col("distance_km") < km).drop(*cells)


def nearest(points: DataFrame, others: DataFrame) -> DataFrame:
    """``(id, nearest_id, distance_km)``: the nearest of ``others`` for each point, however far; ties by id.

    Both sides have ``id, latitude, longitude``. The search starts with the few
    large cells that cover the globe and goes on in smaller and smaller ones. At
    each level it keeps, for each point, the cells that may hold its nearest
    neighbour: those not farther away than the closest cell, give or take a
    cell's diagonal. So it takes as many steps for a point on a distant
    island as for one in a city.
    """
    # Of others at the same place, the one with the lowest id is the nearest.
    places = written_out(_in_space(others.groupBy("latitude", "longitude").agg(F.min("id").alias("id"))), "places")

    def cells(side: float) -> list[Column]:
        return [F.floor(F.col(axis) / side).alias(f"cell_{axis}") for axis in AXES]

    cell_names = [f"cell_{axis}" for axis in AXES]
    # Coordinates run from -1 to 1, and the poles have a cell of their own.
    whole = F.sequence(F.lit(-1), F.lit(1)).cast("array<bigint>")
    searched = _in_space(points.select("id", "latitude", "longitude"))
    for name in cell_names:
        searched = searched.withColumn(name, F.explode(whole))
    for level in range(1, LEVELS + 1):
        side = 2.0 ** (-HALVINGS * level)
        filled = places.select(cells(side)).distinct()
        inner = filled.select(
            *[F.shiftright(c, HALVINGS).alias(c) for c in cell_names], *[F.col(c).alias(f"inner_{c}") for c in cell_names]
        )
        offsets = [F.pow((F.col(f"inner_cell_{axis}") + 0.5) * side - F.col(axis), 2) for axis in AXES]
        away = F.sqrt(offsets[0] + offsets[1] + offsets[2])
        cell = F.struct(away.alias("away"), *[F.col(f"inner_{c}").alias(c) for c in cell_names])
        # A point has some thousand such cells at most, as filled cells lie on a surface.
        found = searched.join(dealt_anew(inner), cell_names).groupBy("id", "latitude", "longitude", *AXES)
        # The least is a column of its own: inside the filter it would be sought anew for every cell.
        found = found.agg(F.collect_list(cell).alias("found"), F.min(away).alias("closest"))
        kept = F.filter("found", lambda c: c["away"] <= F.col("closest") + side * 3**0.5 + SLACK)
        searched = found.select("id", "latitude", "longitude", *AXES, F.explode(kept).alias("cell"))
        searched = searched.select("id", "latitude", "longitude", *AXES, *[F.col(f"cell.{c}").alias(c) for c in cell_names])
    here = places.select("id", "latitude", "longitude", *cells(side))
    here = here.select([F.col(c).alias(c if c in cell_names else f"other_{c}") for c in here.columns])
    pairs = searched.join(here, cell_names).select("id", F.struct(_distance().alias("distance_km"), "other_id").alias("best"))
    best = pairs.groupBy("id").agg(F.min("best").alias("best"))
    return best.select("id", F.col("best.other_id").alias("nearest_id"), F.col("best.distance_km").alias("distance_km"))


def filled_neighborhoods(listings_clean: DataFrame, neighborhood_map_clean: DataFrame) -> DataFrame:
    """``(id, nearest_id, distance_km, neighborhood)`` of every listing without a neighborhood name.

    The name is that of the nearest listing with one, the first in code point
    order if it has several. A listing without coordinates gets none.
    """
    names = neighborhood_map_clean.where("neighborhood <> ''").groupBy(F.col("listing_id").alias("id")).agg(F.min("neighborhood").alias("neighborhood"))
    unnamed = listings_clean.select("id", "latitude", "longitude").join(names, "id", "left_anti")
    named = located(listings_clean.join(names, "id", "left_semi"))
    found = nearest(located(unnamed), named).join(names.withColumnRenamed("id", "nearest_id"), "nearest_id")
    return unnamed.select("id").join(found, "id", "left").select("id", "nearest_id", "distance_km", "neighborhood")


def distance_sql(a: str, b: str) -> str:
    """The haversine distance of two DuckDB rows with coordinates."""
    term = (
        f"pow(sin((radians({b}.latitude) - radians({a}.latitude)) / 2), 2) + cos(radians({a}.latitude))"
        f" * cos(radians({b}.latitude)) * pow(sin((radians({b}.longitude) - radians({a}.longitude)) / 2), 2)"
    )
    return f"(asin(sqrt(least({term}, 1.0))) * 2 * 6371)"


FILLED_NEIGHBORHOODS_SQL = q.with_ctes(
    f"""
SELECT u.id, n.nearest_id, round(n.distance_km, 9) AS distance_km, n.neighborhood
FROM (SELECT * FROM clean_listings WHERE id NOT IN (SELECT id FROM names)) u LEFT JOIN (
  SELECT p.id, c.id AS nearest_id, {distance_sql('p', 'c')} AS distance_km, c.neighborhood
  FROM clean_listings p, (SELECT l.*, neighborhood FROM clean_listings l JOIN names USING (id)) c
  WHERE p.id NOT IN (SELECT id FROM names) AND p.latitude + p.longitude + c.latitude + c.longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY distance_km, c.id) = 1
) n USING (id)
""",
    clean_listings=q.CLEAN_LISTINGS,
    names="SELECT listing_id AS id, min(neighborhood) AS neighborhood FROM neighborhood_map WHERE neighborhood <> '' GROUP BY 1",
)
