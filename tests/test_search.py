"""Searches of a small index whose descriptions are made up for these tests."""

import pytest

from roomscope.operators import search

TEXTS = {
    1: "Quiet room, close to the park!",
    2: "The park is close; to the room 12 quiet steps",
    3: "close  close to 7 THE  park quiet",
    4: None,
    5: "to the to the park",
}


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index"))
    rows = [(i, f"n{i}", text) for i, text in TEXTS.items()]
    search.save_index(spark.createDataFrame(rows, "id long, name string, description string"), path)
    return path


@pytest.mark.parametrize(("query", "ids"), [
    ("QUIET park", {1, 2, 3}),
    ('"close to the park"', {1, 3}),
    ('quiet "close to" room', {1, 2}),
    ('"to the park"', {1, 3, 5}),
    ('"to the to the park"', {5}),
    ('"park to', {1, 2, 3, 5}),
    ('"the park" "close to', {1, 2, 3}),
    ('"quiet" "room"', {1, 2}),
    ("castle park", set()),
])
def test_words_and_phrases(spark, index, query, ids):
    assert {r["id"] for r in search.search(spark, index, query).collect()} == ids


def test_score_order_and_limit(spark, index):
    rows = search.search(spark, index, "the park", 2).orderBy("id").collect()
    # tf * idf: listings 1 to 3 and 5 have both words, 5 has "the" twice among five tokens.
    assert [(r["id"], r["name"]) for r in rows] == [(1, "n1"), (5, "n5")]
    assert rows[1]["score"] == 2 / 5 * (5 / 4) + 1 / 5 * (5 / 4)


@pytest.mark.parametrize("query", ["", ' 12 "!" '])
def test_queries_without_words_fail(spark, index, query):
    with pytest.raises(ValueError, match="no words"):
        search.search(spark, index, query)
