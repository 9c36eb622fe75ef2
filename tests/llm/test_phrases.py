"""Phrases against a plain count over texts that are made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from roomscope.llm import phrases


def plain(rows, longest, min_count, inside_percent):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", folded):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        for p, a in candidates.items():
            longer = (f" {' '.join(q)} " for q, b in candidates.items() if len(q) > len(p) and 100 * b >= inside_percent * a)
            if any(f" {' '.join(p)} " in q for q in longer):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            out.add((lang, " ".join(p), a, f[p[:k]], f[p[k:]], totals[lang], score))
    return out


@pytest.mark.parametrize(("longest", "inside_percent"), [(2, 50), (3, 50), (4, 80)])
def test_equals_plain_count(spark, longest, inside_percent):
    chance = random.Random(longest)
    words = ["the", "Old", "old", "mill", "É", "x\x01y", "7", "brook"]
    rows = [(None, "en"), ("", None), (" \t", "en"), ("old  mill\told mill " * 30, None)]
    for _ in range(150):
        text = "".join(chance.choice(words) + chance.choice([" ", " ", "  ", "\t", ", ", "\x0b"]) for _ in range(40))
        rows.append((text.replace("the É", "the old mill brook"), chance.choice(["en", "de", None])))
    documents = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, n int, phrase int")
    found = phrases.mine_phrases(documents, longest, 10, inside_percent).collect()
    assert len(found) > 20 and {tuple(r) for r in found} == plain(rows, longest, 10, inside_percent)


def test_runs_that_share_a_fingerprint_are_told_apart():
    text = b"ab cd ab ef cd ab"
    codes, starts = np.frombuffer(text, dtype=np.uint8), np.arange(0, 18, 3)
    for fingerprints in (np.zeros(6, dtype=np.uint64), np.array([1, 2, 1, 1, 2, 1], dtype=np.uint64)):
        pointers, n = phrases.distinct_runs(codes, starts, np.full(6, 2), fingerprints)
        assert {text[starts[p] : starts[p] + 2]: c for p, c in zip(pointers, n.tolist(), strict=True)} == {b"ab": 3, b"cd": 2, b"ef": 1}


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_scores_of_very_frequent_phrases_are_exact(spark):
    a, l, r = 3 * 10**11 + 1, 10**12 + 7, 5 * 10**11 + 3
    table = spark.createDataFrame([("en", "of the", a), ("en", "of", l), ("en", "the", r)], "lang string, phrase string, n long")
    assert [tuple(x) for x in phrases._scored(table).collect()] == [("en", "of the", a, l, r, 10**6 * a * a // (l * r))]
