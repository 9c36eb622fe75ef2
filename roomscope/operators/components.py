"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope.session import dealt_anew, written_out

# Rounds that share one order of the nodes. A node with very many neighbours
# needs two; a long chain is only sure to shrink under an order that is new to it.
ROUNDS_PER_ORDER = 2


def _named(members: DataFrame, names: DataFrame) -> DataFrame:
    """``members`` with each component replaced by the name it has in ``(component, name)``, if any."""
    found = members.join(dealt_anew(names), "component", "left")
    return found.select("node", F.coalesce("name", "component").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge ``(a, b)`` to another one.

    A component is named by its smallest node. In each round every node merges
    into the first of its neighbours and itself, in an order drawn by hash. In
    a chain, however its nodes are numbered, about half of them are left then, so
    the number of rounds grows with the logarithm of the longest path.

    The tables of a round are written and read again: a lost executor costs one
    round at most, plans stay short, and joins on a node with many edges can be split.
    """
    edges = written_out(edges.select("a", "b").where("a <> b").distinct(), "edges")
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        order = F.lit(len(merges) // ROUNDS_PER_ORDER)

        def place(node: str, order: Column = order) -> Column:
            return F.struct(F.xxhash64(node, order).alias("place"), F.col(node).alias("node"))

        both = edges.union(edges.select("b", "a"))
        first = both.groupBy("a").agg(F.min(place("b")).alias("b"))
        merged = written_out(first.select(F.col("a").alias("node"), F.least(place("a"), "b")["node"].alias("into")), "merged")
        merges.append(merged)
        left = merged.select(F.col("node").alias("a"), F.col("into").alias("x"))
        right = merged.select(F.col("node").alias("b"), F.col("into").alias("y"))
        edges = edges.join(left, "a").join(right, "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        edges = written_out(edges.where("a <> b").distinct(), "edges")
    if not merges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    members = merges.pop().withColumnRenamed("into", "component")
    while merges:
        names = members.select(F.col("node").alias("component"), F.col("component").alias("name"))
        members = written_out(_named(merges.pop().withColumnRenamed("into", "component"), names), "members")
    return written_out(_named(members, members.groupBy("component").agg(F.min("node").alias("name"))), "members")
