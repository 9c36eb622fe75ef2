"""Stages of the corpus pipeline on small documents that are made up for these tests."""

import os
from collections import Counter

import numpy as np
from roomscope.llm import source_mix

SCHEMA = "doc_id long, text string, lang string, source string"


def test_repeated_rows_are_taken_as_often_as_planned(spark):
    rows = [(i if i else None, f"text number {i}", "en", "a") for i in range(20)] + [(5, "another text of one id", "en", "a")]
    docs = spark.createDataFrame(rows * 3, SCHEMA)
    mix = source_mix.mix_sources(docs).cache()
    planned = Counter()
    for r in mix.collect():
        planned[r["doc_id"], r["text_hash"]] += len(r["positions"])
    taken = source_mix.in_training_order(docs, mix).selectExpr("doc_id", "xxhash64(text)").collect()
    assert Counter(map(tuple, taken)) == +planned
