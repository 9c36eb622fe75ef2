"""Tokenising and amenity parsing against a plain-Python model, on random text."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roomscope.functions.text import amenity_list, normalize_text, tokenize

# Letters of several scripts, digits, punctuation, an emoji and a zero-width space.
ALPHABET = "aBzé Жж中1 2-,!_’😀​  "


def split_keep_inner(text, sep):
    """Java-style split: '' gives [''], trailing empty items are dropped."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def keep(text, extra):
    return "".join(c for c in text if unicodedata.category(c).startswith("L") or c in extra).lower()


texts = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_tokenize_matches_model(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(tokenize(normalize_text(F.col("v")))).collect()]
    assert got == [split_keep_inner(keep(v, " "), " ") for v in values]


@settings(max_examples=15, deadline=None)
@given(texts)
def test_amenity_list_matches_model(spark, values):
    df = spark.createDataFrame([("{" + v + "}",) for v in values], "v string")
    got = [r[0] for r in df.select(amenity_list(F.col("v"))).collect()]
    assert got == [split_keep_inner(keep(v, " ,"), ",") for v in values]
