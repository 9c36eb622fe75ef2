"""Results stay exact when one key holds a third of all rows (made-up data)."""

import random

import pandas as pd

from roomscope.operators import availability, cleaning, market
from roomscope.sources.tables import SCHEMAS


def made_up_calendar(spark):
    rnd = random.Random(5)
    dates = [f"2017-{m:02d}-{d:02d}" for m in (4, 5) for d in range(1, 29)]
    rows = []
    for unit in range(40):  # listing 1: a block of units whose flags disagree
        for date in dates:
            rows.append((1, date, "t" if rnd.random() < 0.2 else "f", "$99.00"))
    for listing in range(2, 60):
        for date in dates:
            rows.append((listing, date, "t" if rnd.random() < 0.5 else "f", None))
    rows += rows[:50]  # exact repeats arriving late
    return spark.createDataFrame(rows, SCHEMAS["calendar_days"]), pd.DataFrame(
        rows, columns=["listing_id", "date", "available", "price"])


def test_occupancy_with_a_hot_listing(spark):
    calendar, pdf = made_up_calendar(spark)
    assert (pdf["listing_id"] == 1).mean() > 0.3
    got = {r["listing_id"]: (r["days"], r["free_days"]) for r in availability.occupancy_by_listing(calendar).collect()}
    per_day = pdf.assign(free=pdf["available"] == "t").groupby(["listing_id", "date"])["free"].any().reset_index()
    want = per_day.groupby("listing_id").agg(days=("free", "size"), free_days=("free", "sum"))
    assert got == {i: (int(r.days), int(r.free_days)) for i, r in want.iterrows()}


def test_top_guests_with_a_hot_guest(spark):
    rnd = random.Random(9)
    listings = spark.createDataFrame(
        [(i, 1, "h", "n", "A" if i % 2 else "B", "Private room", "$1.00", "{}", "d", "0", "0", None, 0, 1)
         for i in range(1, 21)], SCHEMAS["listings"])
    rows = [(rnd.randint(1, 20), rid, "2017-01-01", 7 if rid % 3 == 0 else rnd.randint(100, 400), "g", "c")
            for rid in range(1, 3001)]
    reviews = spark.createDataFrame(rows + rows[:100], SCHEMAS["reviews"])
    got = sorted(tuple(r) for r in market.top_guests_by_city(cleaning.clean_listings(listings), reviews, 3).collect())
    pdf = pd.DataFrame(rows, columns=["listing_id", "id", "date", "reviewer_id", "name", "comments"])
    pdf["city"] = pdf["listing_id"].map(lambda i: "A" if i % 2 else "B")
    counts = pdf.groupby(["city", "reviewer_id"]).size().reset_index(name="n")
    counts = counts.sort_values(["city", "n", "reviewer_id"], ascending=[True, False, True])
    counts["rank"] = counts.groupby("city").cumcount() + 1
    want = sorted((r.city, r.rank, r.reviewer_id, r.n) for r in counts[counts["rank"] <= 3].itertuples())
    assert got == want
    assert got[0][2] == 7
