"""Sketches must never part sets that reach the similarity threshold."""

import numpy as np

from roomscope.llm.near_duplicates import Sketches, sketch


def test_similar_sets_of_any_size_pass_and_unrelated_ones_do_not():
    random = np.random.default_rng(5)
    sets = []
    for size in (1, 10, 2000, 2048, 2300, 4096, 9000):
        base = random.integers(0, 1 << 63, size, dtype=np.uint64)
        extra = random.integers(0, 1 << 63, size // 4, dtype=np.uint64)
        sets += [base, np.concatenate([base, extra]), random.integers(0, 1 << 63, size, dtype=np.uint64)]
    sketches = Sketches(np.array([len(s) for s in sets]), [sketch(s) for s in sets], 80)
    first = np.arange(0, len(sets), 3)
    assert sketches.may_be_similar(first, first + 1).all()  # exactly 80% similar, or a little more
    assert sketches.may_be_similar(first + 1, first).all()
    assert not sketches.may_be_similar(first, first + 2).any()
    assert sketches.links(np.arange(18, 21)) == [(18, 19)]
