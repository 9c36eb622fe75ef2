"""Shared guests with one very active guest, and price quantiles against exact ranks."""

import itertools
import os
import random
from collections import Counter, defaultdict

import pytest

from roomscope.operators import costays, price_spread
from roomscope.plans import jobs
from roomscope.sources.tables import read_table


@pytest.mark.parametrize("block", [7, 500])
def test_stays_of_a_very_active_guest_are_all_paired(spark, monkeypatch, block):
    monkeypatch.setattr(costays, "STAYS_PER_BLOCK", block)
    chance = random.Random(1)
    stays = {(0, i) for i in range(120)} | {(g, chance.randrange(120)) for g in range(1, 60) for _ in range(8)}
    expected, by_guest = Counter(), defaultdict(list)
    for guest, listing in sorted(stays):
        by_guest[guest].append(listing)
    for listings in by_guest.values():
        expected.update(itertools.combinations(listings, 2))
    found = costays.shared_guests(spark.createDataFrame(list(stays), "guest long, listing_id long"), 2).collect()
    assert {(r["a"], r["b"]): r["n_guests"] for r in found} == {pair: n for pair, n in expected.items() if n >= 2}
    assert len(found) > 100


def test_pairs_of_listings_stay_in_the_task_that_counts_them(spark):
    stays = spark.createDataFrame([(g, i) for g in range(3) for i in range(200)], "guest long, listing_id long")
    shared = costays.shared_guests(stays, 3)
    assert shared.count() == 200 * 199 / 2
    after_counting, counting, _ = shared._jdf.queryExecution().executedPlan().toString().partition("FlatMapGroupsInArrow")
    assert counting and "Exchange" not in after_counting


def test_quantiles_are_within_their_error_and_months_add_up(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.01")
    listings, calendar = (read_table(spark, folder, name) for name in ("listings", "calendar_days"))
    jobs.price_quantiles_job(listings, calendar.where("date < '2017-09'"), scratch)
    rows = jobs.price_quantiles_job(listings, calendar.where("date >= '2017-09'"), scratch).collect()
    exact = defaultdict(list)
    for r in price_spread.asking_prices(listings.dropDuplicates(["id"]), calendar).collect():
        exact[r["city"], r["month"]].append(r["price"])
        exact[r["city"], None].append(r["price"])
    assert {(r["city"], r["month"], r["share"]) for r in rows} == {(*key, s) for key in exact for s in price_spread.SHARES}
    for r in rows:
        prices = exact[r["city"], r["month"]]
        assert r["n_days"] == len(prices)
        assert sum(p < r["price"] for p in prices) <= (r["share"] + 0.01) * len(prices)
        assert sum(p <= r["price"] for p in prices) >= (r["share"] - 0.01) * len(prices)
