"""Mine phrases whose words stand together more often than their parts would suggest.

Every run of words gets a fingerprint from the prefix polynomials of its text.
Fingerprints are counted in rounds by the length of a run: a phrase can only be
frequent if the two phrases that it has without its last and its first word are, so
all others are never counted. Which fingerprints are frequent is kept in a bit
table of fixed size. Clashes in it, and runs that share a fingerprint, make a
phrase look more frequent than it is, never less.

The last pass reads the phrases that are left. In each block of text a fingerprint
points to one of its occurrences, and all others are compared with the bytes
there; those that differ are set apart. Only the pointed ones are turned into
text, whose counts are exact.

The score of a phrase is ``n(phrase)^2 / (n(first part) * n(rest))`` at the cut
into two parts where it is lowest. Phrases that mostly stand inside a longer
one are left out.

Text is split at ASCII punctuation marks and line ends, which no phrase crosses,
and into words at spaces and tabs; ASCII upper case counts as lower case.

Defined results: a null or empty text has no phrases; documents without a
language form one called ``und``; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roomscope.llm.hashing import mix
from roomscope.llm.tables import ROWS_AT_A_TIME, Workspace, read_corpus_table
from roomscope.llm.word_runs import BLOCK_BYTES, WordBlock, folding_table, word_blocks

NO_LANGUAGE = "und"
LONGEST_PHRASE = 3
MIN_COUNT = 10
# A phrase is left out if a longer one makes up so much of its count.
INSIDE_PERCENT = 50
PHRASES_PER_LANGUAGE = 2000

# One bit for each of so many fingerprints: 16 MB. A corpus with more frequent
# phrases than that has more of its rare ones counted, which costs time only.
TABLE_BITS = 1 << 27
# Fingerprints that are gathered before they are counted together.
GATHERED = 1 << 21

_FOLD = folding_table(b"\t", b".,;:!?\n\x0b\x0c\r")
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the polynomials' base and of its inverse."""
    steps = np.full((2, n), [[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


class _Fingerprints:
    """Fingerprints of the word runs of one block, different for each ``seed`` of a text."""

    def __init__(self, block: WordBlock, seeds: np.ndarray):
        up, self._down = _powers(max(BLOCK_BYTES, len(block.codes)) + 1)
        self._sums = np.zeros(len(block.codes) + 1, dtype=np.uint64)
        np.cumsum((block.codes.astype(np.uint64) + np.uint64(1)) * up[: len(block.codes)], out=self._sums[1:])
        self._block, self._seeds = block, seeds[block.text]

    def __call__(self, first: np.ndarray, size: int) -> np.ndarray:
        starts, ends = self._block.starts[first], self._block.ends[first + size - 1]
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + self._seeds[first])


def _is_frequent(table: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    places = fingerprints & np.uint64(TABLE_BITS - 1)
    return (table[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)


def _bit_table(counts: DataFrame, min_count: int) -> np.ndarray:
    """The fingerprints of a count that reaches ``min_count``."""
    place = F.col("fingerprint").bitwiseAND(TABLE_BITS - 1)
    bit = F.expr("shiftleft(1L, cast(fingerprint & 63 AS int))")
    frequent = counts.where(F.col("n") >= min_count).groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = frequent.toArrow()
    table = np.zeros(TABLE_BITS // 64, dtype=np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[pa.RecordBatch, WordBlock, _Fingerprints]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
            part = batch.slice(at, ROWS_AT_A_TIME)
            seeds = part.column("seed").to_numpy().view(np.uint64)
            for block in word_blocks(part.column("text").to_pylist(), _FOLD, longest):
                yield part, block, _Fingerprints(block, seeds)


def _fingerprint_counts(texts: DataFrame, sizes: tuple[int, ...], shorter: np.ndarray | None) -> DataFrame:
    """``(fingerprint, n)`` of all runs of the given sizes whose two shorter runs are in the table ``shorter``."""
    shared = texts.sparkSession.sparkContext.broadcast(shorter)

    def counted(gathered: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(gathered), return_counts=True)
        return pa.RecordBatch.from_pydict({"fingerprint": found.view(np.int64), "n": n})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for _, block, fingerprints in _blocks(batches, max(sizes)):
            for words in sizes:
                first = block.runs(words)
                if shared.value is not None:
                    known = _is_frequent(shared.value, fingerprints(first, words - 1))
                    first = first[known]
                    first = first[_is_frequent(shared.value, fingerprints(first + 1, words - 1))]
                gathered.append(fingerprints(first, words))
                size += len(first)
            if size >= GATHERED:
                yield counted(gathered)
                gathered, size = [], 0
        if gathered:
            yield counted(gathered)

    return texts.mapInArrow(work, "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))


def _bytes_at(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of many stretches, one after the other."""
    before = np.cumsum(lengths) - lengths
    return codes[np.arange(lengths.sum()) + np.repeat(starts - before, lengths)]


def distinct_runs(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One occurrence of each different run of bytes, and how often it occurs; equal runs have equal fingerprints."""
    pointers, counts = [], []
    left = np.arange(len(starts))
    while len(left):
        _, first, group, n = np.unique(fingerprints[left], return_index=True, return_inverse=True, return_counts=True)
        pointed = left[first][group]
        # Only runs that aren't their own pointer need comparing.
        other = np.flatnonzero((pointed != left) & (lengths[pointed] == lengths[left]))
        same = pointed == left
        size = lengths[left[other]]
        alike = _bytes_at(codes, starts[left[other]], size) == _bytes_at(codes, starts[pointed[other]], size)
        if len(other):
            same[other] = np.logical_and.reduceat(alike, np.cumsum(size) - size)
        pointers.append(left[first])
        counts.append(n if same.all() else np.bincount(group[same], minlength=len(first)))
        left = left[~same]
    return np.concatenate([np.empty(0, np.int64), *pointers]), np.concatenate([np.empty(0, np.int64), *counts])


def frequent_phrases(texts: DataFrame, tables: list[np.ndarray], min_count: int) -> DataFrame:
    """``(lang, phrase, n)`` of all phrases that occur ``min_count`` times in a language.

    ``tables[i]`` has the fingerprints of frequent phrases of ``i + 1`` words. A
    null phrase has the number of all words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tables)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block, fingerprints in _blocks(batches, len(shared.value)):
            words, n_words = np.unique(block.text[block.own], return_counts=True)
            yield pa.RecordBatch.from_pydict(
                {"lang": part.column("lang").take(pa.array(words)), "phrase": pa.nulls(len(words), pa.string()), "n": n_words}
            )
            for size, table in enumerate(shared.value, 1):
                first = block.runs(size)
                found = fingerprints(first, size)
                known = _is_frequent(table, found)
                first, found = first[known], found[known]
                starts = block.starts[first]
                lengths = block.ends[first + size - 1] - starts
                pointers, n = distinct_runs(block.codes, starts, lengths, found)
                ends = np.concatenate([[0], np.cumsum(lengths[pointers])]).astype(np.int32)
                data = _bytes_at(block.codes, starts[pointers], lengths[pointers])
                phrases = pa.StringArray.from_buffers(len(pointers), pa.py_buffer(ends), pa.py_buffer(data))
                langs = part.column("lang").take(pa.array(block.text[first[pointers]]))
                yield pa.RecordBatch.from_pydict({"lang": langs, "phrase": phrases, "n": n})

    counts = texts.mapInArrow(work, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counts.where(F.col("phrase").isNull() | (F.col("n") >= min_count))


def _scored(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, a, l, r, score)`` of all phrases of several words, at their weakest cut."""
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")
    cuts = phrases.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), cut)
    cuts = cuts.select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"),
    )
    first = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # Decimals hold the products of counts exactly.
    whole = {name: f"cast({name} AS decimal(15, 0))" for name in "alr"}
    score = F.expr("(1000000BD * {a} * {a}) div ({l} * {r})".format(**whole)).cast("long").alias("score")
    parts = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"])
    weakest = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def _longest_around(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, around)``: the highest count of a longer phrase that holds this one."""
    words = F.split("phrase", " ")
    longer = phrases.select("lang", "n", words.alias("words")).where(F.size("words") > 2)
    runs = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.size("words") - 1),
            lambda size: F.transform(
                F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: F.array_join(F.slice("words", at, size), " ")
            ),
        )
    )
    inside = longer.select("lang", "n", F.explode(runs).alias("phrase"))
    return inside.groupBy("lang", "phrase").agg(F.max("n").alias("around"))


def mine_phrases(
    documents: DataFrame,
    longest: int = LONGEST_PHRASE,
    min_count: int = MIN_COUNT,
    inside_percent: int = INSIDE_PERCENT,
) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` of all frequent phrases of two words or more.

    ``a``, ``l`` and ``r`` count the phrase and its two parts, and ``n`` all words of the
    language. ``score`` is in millionths, rounded down.
    """
    lang = F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")
    texts = documents.select(lang, F.col("text").cast("binary").alias("text")).withColumn("seed", F.xxhash64("lang"))
    tables = [_bit_table(_fingerprint_counts(texts, (1, 2), None), min_count)] * 2
    for size in range(3, longest + 1):
        tables.append(_bit_table(_fingerprint_counts(texts, (size,), tables[-1]), min_count))
    space = Workspace(documents.sparkSession, "phrases")
    phrases = space.keep(frequent_phrases(texts, tables[:longest], min_count), "frequent")
    totals = phrases.where("phrase IS NULL").select("lang", F.col("n").alias("total"))
    phrases = phrases.where("phrase IS NOT NULL")
    mined = _scored(phrases).join(_longest_around(phrases), ["lang", "phrase"], "left")
    mined = mined.where(F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a")))
    return mined.join(totals, "lang").select("lang", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    mined = mine_phrases(read_corpus_table(spark, data_dir, "documents"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = mined.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PHRASES_PER_LANGUAGE)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
