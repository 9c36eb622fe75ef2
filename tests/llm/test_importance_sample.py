"""Importance sampling against a plain computation on texts that are made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from roomscope.llm import importance_sample, word_runs

TEXTS = [None, "", " .,- ", "One", "ÀÉ word_2 WORD-2", "x" * 200 + " " + "y" * 64 + " z" * 30, "a\x00b\x7fc\n" * 20]


def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    return words, words + [b" ".join(pair) for pair in zip(words, words[1:])]


def plain(documents, target, percent):
    s, t = (Counter(zlib.crc32(f) % 10000 for text in texts for f in features(text)[1]) for texts in (documents.values(), target))
    gain = {
        b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s
    }
    rows = {}
    for key, text in documents.items():
        words, found = features(text)
        weight = sum(gain[zlib.crc32(f) % 10000] for f in found) // max(len(found), 1)
        h = int(hashlib.sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = [len(found), weight, score, None, len(words)]
    eligible = sorted((k for k in rows if rows[k][4] >= 20), key=lambda k: (-rows[k][2], k))
    for rank, key in enumerate(eligible[: len(eligible) * percent // 100], 1):
        rows[key][3] = rank
    return {(key, *row[:4]) for key, row in rows.items()}


@pytest.mark.parametrize("percent", [25, 100])
def test_equals_plain_computation(spark, percent):
    chance = random.Random(2)
    vocabulary = [f"w{i}é" for i in range(50)]
    texts = TEXTS + [" ".join(chance.choices(vocabulary[: chance.choice([9, 50])], k=chance.randint(10, 80))) for _ in range(300)]
    documents, target = dict(enumerate(texts)), [" ".join(vocabulary[:9]), None]
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in documents.items()], "doc_id long, text string, rank int, score string")
    found = importance_sample.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert set(found.select("doc_id", "n_features", "weight", "score", "rank").toLocalIterator()) == plain(documents, target, percent)


@pytest.mark.parametrize("size", [1, 2, 3])
def test_runs_are_whole_whatever_the_block(monkeypatch, size):
    chance = random.Random(size)
    texts = ["".join(chance.choices("ab.  \n", k=chance.randint(0, 400))).encode() for _ in range(60)]
    expected = Counter()
    for number, text in enumerate(texts):
        for piece in re.split(rb"[.\n]", text):
            words = piece.split()
            expected.update((number, b" ".join(words[i : i + size])) for i in range(len(words) - size + 1))
    for block_bytes in (4, 50, 1 << 20):
        monkeypatch.setattr(word_runs, "BLOCK_BYTES", block_bytes)
        found = Counter()
        for block in word_runs.word_blocks(texts, word_runs.folding_table(b"", b".\n"), 3):
            for run in block.runs(size):
                stretch = block.codes[block.starts[run] : block.ends[run + size - 1]].tobytes()
                found[int(block.text[run]), stretch] += 1
        assert found == expected


def test_cutoff_with_many_ties_and_a_poor_sketch(spark):
    scores = [5] * 300 + [7] * 20 + list(range(-50, 50)) * 3
    table = spark.createDataFrame([(s,) for s in scores], "score long")
    for n in (1, 20, 200, 400, len(scores)):
        for error in (0.0001, 0.2):
            assert importance_sample.find_cutoff(table, n, error) == sorted(scores, reverse=True)[n - 1]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "some words " * 15
    rows = spark.createDataFrame([(1, text)] * 3 + [(None, text), (2, None)], "doc_id long, text string")
    found = importance_sample.resample(rows, rows.limit(0), 50).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2] and len(found) == 5
    assert {r["n_features"] for r in found if r["doc_id"] == 1} == {59}
    assert importance_sample.resample(rows.limit(0), rows).collect() == []
    assert np.all(importance_sample.bucket_counts(rows.limit(0)) == 0)
