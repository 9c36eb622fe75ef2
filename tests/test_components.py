import random

import pytest

from roomscope.operators import components


def plain(edges):
    group = {n: n for e in edges for n in e if e[0] != e[1]}
    while True:
        before = dict(group)
        for a, b in edges:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def chain(n):
    return [(i, i + 1) for i in range(n)]


CASES = {
    "none": [],
    "only loops": [(1, 1)],
    "star with leaves on both sides": [(50, i) for i in range(100)],
    "random": [(random.Random(i).randrange(300), random.Random(-i).randrange(300)) for i in range(1, 260)],
    "two chains": chain(40) + [(i + 90, i + 89) for i in range(9)] + [(5, 5), (3, 4)],
}


@pytest.mark.parametrize("case", CASES)
def test_equals_plain_search(spark, case):
    edges = spark.createDataFrame(CASES[case], "a long, b long")
    found = components.connected_components(edges).collect()
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["component"] for r in found} == plain(CASES[case])


def test_long_chain_ends_in_few_rounds(spark, monkeypatch):
    written = []
    keep = components.written_out
    monkeypatch.setattr(components, "written_out", lambda table, name: written.append(name) or keep(table, name))
    found = components.connected_components(spark.createDataFrame(chain(1000), "a long, b long"))
    assert {r["component"] for r in found.collect()} == {0} and found.count() == 1001
    assert written.count("merged") <= 20
