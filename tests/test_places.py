"""Joins by place against brute force, on points that are made up for these tests."""

import math
import random

import pytest

from roomscope.operators import places, relisted

LISTING = "id long, latitude double, longitude double, description string"


def km(a, b):
    (p, l), (r, m) = (map(math.radians, x) for x in (a, b))
    term = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((m - l) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(term, 1)))


def points(seed, n):
    chance = random.Random(seed)
    spots = [(90, 0), (-90, 0), (89.999, 10), (89.999, -170), (0, 180), (0.0, -180), (10, 179.9999), (10, -179.9999)]
    for _ in range(n):
        center = chance.choice([(47.6, -122.3), (40.7, -74.0), (-33.9, 151.2)])
        spread = chance.choice([0.0001, 0.01, 1, 40])
        spots.append(tuple(round(c + chance.gauss(0, spread), 4) for c in center))
    return [(float(lat), float(lon)) for lat, lon in spots if abs(lat) <= 90]


@pytest.mark.parametrize("n", [1, 300])
def test_nearest_listing_however_far(spark, n):
    left, right = points(1, 120), points(2, 300)[-n:] * 2
    tables = [spark.createDataFrame([(i, *p) for i, p in enumerate(t)], "id long, latitude double, longitude double") for t in (left, right)]
    found = {r["id"]: (r["nearest_id"], r["distance_km"]) for r in places.nearest(*tables).collect()}
    assert len(found) == len(left)
    for i, p in enumerate(left):
        distances = [km(p, other) for other in right]
        assert found[i][1] == pytest.approx(min(distances), abs=1e-9)
        near = [j for j, d in enumerate(distances) if d <= min(distances) + 1e-12]
        assert found[i][0] in near and right.index(right[found[i][0]]) == found[i][0]  # the first of its place


def test_the_closest_cell_is_sought_once_for_each_point(spark):
    spots = [(i, 47.0 + i % 40 * 0.001, -122.0 + i // 40 * 0.001) for i in range(1600)]
    table = spark.createDataFrame(spots, "id long, latitude double, longitude double")
    found = places.nearest(table, table)
    # A search for the least inside the filter would run through all cells again for each cell.
    assert "array_min" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert all(r["id"] == r["nearest_id"] for r in found.collect())


@pytest.mark.parametrize("radius", [0.05, 30, 9000])
def test_all_pairs_within_a_distance(spark, radius):
    spots = points(3, 90)
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(spots)], "id long, latitude double, longitude double")
    found = places.pairs_within(table, table, radius).select("id", "other_id").collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == {(i, j) for i, a in enumerate(spots) for j, b in enumerate(spots) if km(a, b) < radius}


def test_listings_without_names_or_coordinates(spark):
    rows = [(1, 47.0, -122.0), (2, 47.001, -122.0), (3, 47.5, None), (4, 47.2, -122.0), (5, None, None)]
    listings = spark.createDataFrame(rows, "id long, latitude double, longitude double")
    names = spark.createDataFrame([(2, "b"), (2, "B"), (2, ""), (4, ""), (3, "far"), (9, "unknown")], "listing_id long, neighborhood string")
    found = {r["id"]: (r["nearest_id"], r["neighborhood"]) for r in places.filled_neighborhoods(listings, names).collect()}
    assert found == {1: (2, "B"), 4: (2, "B"), 5: (None, None)}
    nobody = places.filled_neighborhoods(listings, names.limit(0)).collect()
    assert {r["id"]: r["nearest_id"] for r in nobody} == dict.fromkeys(range(1, 6))


@pytest.mark.parametrize("share", [0.5, 0.8, 1.0])
def test_relisted_homes_equal_brute_force(spark, share):
    chance = random.Random(7)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(30)]
    rows = [(1000, 47.0, -122.0, None), (1001, None, -122.0, "a b c"), (1002, 47.0, -122.0, " 7 ")]
    for i in range(200):
        text = words[: chance.randint(4, 12)] if i % 3 else chance.sample(words, 5)
        rows.append((i, 47 + chance.randint(0, 5) * 0.001, -122.0, " ".join(text).upper()))
    sets = {i: set(t.lower().split()) for i, _, _, t in rows[3:]}
    at = {r[0]: r[1:3] for r in rows}
    group = {i: i for i in sets}
    for _ in range(20):
        for a in sets:
            for b in sets:
                if km(at[a], at[b]) < 0.2 and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= share:
                    group[a] = group[b] = min(group[a], group[b])
    sizes = [list(group.values()).count(g) for g in group.values()]
    expected = {(i, g, n) for (i, g), n in zip(group.items(), sizes) if n > 1}
    found = relisted.relisted_homes(spark.createDataFrame(rows, LISTING), 0.2, share).collect()
    assert len(expected) > 20 and sorted(map(tuple, found)) == sorted(expected)


def test_a_thousand_listings_in_a_chain_are_one_home(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [a + b + c for a in letters for b in letters for c in letters]
    rows = [(i, 47 + i * 0.001, -122.0, " ".join(names[i : i + 20])) for i in range(1000)]
    found = relisted.relisted_homes(spark.createDataFrame(rows, LISTING), 0.2, 0.8).collect()
    assert len(found) == 1000 and {(r["home_id"], r["n_listings"]) for r in found} == {(0, 1000)}
