"""Exact top-k search over sparse integer vectors by inner product.

Items are packed into blocks, each with an inverted index: for every
dimension the positions and weights of the items that use it. A query is a
sparse row of the same kind. Its dimensions are taken one after the other;
each scatters its weighted postings into a dense array with one score per
item of the block. The best k of a block are selected by partition, and the
blocks' selections are merged per query.

Queries are packed into blocks too, and every query block visits every item
block, so each item takes part in each query's result.

Defined results: vectors that are null or hold a null, NaN or infinite
component take no part; an empty vector scores 0 with every item; ties go to
the smaller id; a query with fewer than k candidates returns all of them.
Ids must be unique. Scores must stay within 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roomscope.llm.tables import read_corpus_table

ITEMS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 512

SCALE = 256
NEIGHBOURS = 5
QUERY_EVERY = 50

_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def integer_weights(vector: str, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; NULL when a component is missing or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _packed(vectors: DataFrame, per_block: int, prefix: str) -> tuple[DataFrame, int]:
    """Blocks of about ``per_block`` vectors as flat arrays, and their number."""
    n_blocks = max(1, -(-vectors.count() // per_block))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        sizes = rows["weights"].map(len).to_numpy(dtype=np.int64)
        weights = np.concatenate(rows["weights"].to_list()).astype(np.int64)
        columns = [rows["id"].to_numpy(dtype=np.int64), sizes, weights]
        return pd.DataFrame([[rows["block"].iloc[0], *(c.tobytes() for c in columns)]])

    blocked = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
    schema = f"{prefix}_block int, {prefix}_ids binary, {prefix}_sizes binary, {prefix}_weights binary"
    return blocked.groupBy("block").applyInPandas(pack, schema), n_blocks


class _Postings:
    """The inverted index of one item block."""

    def __init__(self, ids: bytes, sizes: bytes, weights: bytes):
        self.ids = np.frombuffer(ids, dtype=np.int64)
        rows, dims, values = _entries(sizes, weights)
        self.largest = float(np.abs(values).max(initial=0))
        # Doubles hold every score exactly while no sum can reach 2**53.
        order = np.argsort(dims, kind="stable")
        self._rows, self._values = rows[order], values[order]
        self._cuts = np.searchsorted(dims[order], np.arange(dims.max(initial=-1) + 2))
        # Postings of most items are faster to add as a whole column with zeros between them.
        self._columns: dict[int, np.ndarray] = {}
        for dim in np.flatnonzero(2 * np.diff(self._cuts) > len(self.ids)).tolist():
            postings = slice(self._cuts[dim], self._cuts[dim + 1])
            self._columns[dim] = np.zeros(len(self.ids), dtype=np.int64)
            self._columns[dim][self._rows[postings]] = self._values[postings]

    def scores(self, dims: np.ndarray, values: np.ndarray) -> np.ndarray:
        exact = len(values) * self.largest * float(np.abs(values).max(initial=0)) < 2**53
        out = np.zeros(len(self.ids), dtype=np.float64 if exact else np.int64)
        for dim, weight in zip(dims.tolist(), values.tolist(), strict=True):
            if dim in self._columns:
                out += self._columns[dim] * weight
            elif dim + 1 < len(self._cuts):
                postings = slice(self._cuts[dim], self._cuts[dim + 1])
                # An item appears once in a dimension's postings, so no update is lost.
                out[self._rows[postings]] += self._values[postings] * weight
        return out.astype(np.int64)


def _entries(sizes: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, dimension and weight of every non-zero component."""
    counts, values = np.frombuffer(sizes, dtype=np.int64), np.frombuffer(weights, dtype=np.int64)
    rows = np.repeat(np.arange(len(counts)), counts)
    dims = np.arange(len(values)) - np.repeat(np.cumsum(counts) - counts, counts)
    used = np.flatnonzero(values)
    return rows[used], dims[used], values[used]


def select_best(scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller position."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])


def _searcher(k: int):
    def search(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (row for frame in pairs for row in frame.itertuples(index=False)):
            index = _Postings(pair.item_ids, pair.item_sizes, pair.item_weights)
            query_ids = np.frombuffer(pair.query_ids, dtype=np.int64)
            rows, dims, values = _entries(pair.query_sizes, pair.query_weights)
            cuts = np.searchsorted(rows, np.arange(len(query_ids) + 1))
            found = []
            for i, query_id in enumerate(query_ids.tolist()):
                scores = index.scores(dims[cuts[i] : cuts[i + 1]], values[cuts[i] : cuts[i + 1]])
                others = select_best(scores, k + 1)  # the query itself may be among them
                others = others[index.ids[others] != query_id]
                best = others[select_best(scores[others], k)] if len(others) > k else others
                found.append((np.full(len(best), query_id), index.ids[best], scores[best]))
            yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)), strict=True)))

    return search


def exact_top_k(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The k best items of every query as ``(query_id, rank, vec_id, score)``.

    Both inputs hold ``id`` and ``weights`` (an array of integers, position
    being the dimension). A query never matches the item with its own id.
    """
    query_blocks, n_query_blocks = _packed(queries.where("weights IS NOT NULL"), QUERIES_PER_BLOCK, "query")
    item_blocks, n_item_blocks = _packed(items.where("weights IS NOT NULL"), ITEMS_PER_BLOCK, "item")
    visits = query_blocks.withColumn("item_block", F.explode(F.sequence(F.lit(0), F.lit(n_item_blocks - 1))))
    tasks = n_query_blocks * n_item_blocks
    # Sizes are guessed from few columns, but a visit carries a whole block: broadcasting them would fill the driver.
    pairs = visits.hint("merge").join(item_blocks, "item_block").repartition(min(tasks, 10_000), "item_block", "query_block")
    found = pairs.mapInPandas(_searcher(k), _MATCH_SCHEMA)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth vector, searched among all vectors."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    items = vectors.select(F.col("vec_id").alias("id"), integer_weights("embedding").alias("weights"))
    return exact_top_k(items.where(F.col("id") % QUERY_EVERY == 0), items, NEIGHBOURS)
