"""Draw the documents of a corpus that look most like a target collection.

Words and pairs of words are hashed into a fixed number of buckets. A bucket's
gain is the logarithm of how much more frequent it is in the target than in
the corpus, and a document's weight is the mean gain of its features, looked
up in an array. Adding Gumbel noise, fixed by the document's id, to the
weights makes the highest scores a sample without replacement in proportion
to the weights' exponentials.

The cutoff of the draw is found without sorting the corpus. A quantile sketch
gives a bracket of scores around it. Exact counts above and inside the bracket
say whether the cutoff lies there; if not, the bracket is widened. Only its rows
are sorted.

Defined results: each input row gives one output row. A null or empty text has
no features and weight 0. Among equal scores smaller ids go first, then null
ids; of equal rows any one. An empty target gives every bucket the gain that
follows from its count of 0.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.llm.hashing import NOT_ALPHANUMERIC
from roomscope.llm.tables import ROWS_AT_A_TIME, Workspace, read_corpus_table
from roomscope.llm.word_runs import SPACE, WordBlock, folding_table, word_blocks
from roomscope.operators.ranking import with_global_rank

BUCKETS = 10_000
LONGEST_RUN = 2
MIN_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
# Share of all rows by which the sketch may be off; the first bracket is as wide on both sides.
SKETCH_ERROR = 0.001

_FOLD = folding_table(NOT_ALPHANUMERIC)
_LONG_WORD = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320) ^ (table >> 1), table >> 1)
    return table


_CRC = _crc_table()


def _checksums(block: WordBlock, words: np.ndarray, state: np.ndarray) -> np.ndarray:
    """CRC-32 of many words at once, each continuing the checksum in ``state``."""
    starts, lengths = block.starts[words], block.ends[words] - block.starts[words]
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, crc = starts[order], lengths[order], ~state[order]
    n_long = np.searchsorted(-lengths, -_LONG_WORD)  # these are few, and one by one is quicker
    for at in range(n_long):
        word = block.codes[starts[at] : starts[at] + lengths[at]].tobytes()
        crc[at] = ~np.uint32(zlib.crc32(word, int(~crc[at])))
    going = np.searchsorted(-lengths, -np.arange(1, _LONG_WORD + 1), side="right")
    for at, end in enumerate(going):
        if end <= n_long:
            break
        part = crc[n_long:end]
        crc[n_long:end] = _CRC[(part ^ block.codes[starts[n_long:end] + at]) & 0xFF] ^ (part >> 8)
    out = np.empty_like(crc)
    out[order] = ~crc
    return out


def _features(block: WordBlock, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The text and the bucket of all words, then of all pairs of words joined by a space."""
    crc = _checksums(block, np.arange(len(block.starts)), np.zeros(len(block.starts), dtype=np.uint32))
    for size in range(1, LONGEST_RUN + 1):
        runs = block.runs(size)
        if size > 1:
            before = ~crc[runs]
            spaced = ~(_CRC[(before ^ SPACE) & 0xFF] ^ (before >> 8))
            crc[runs] = _checksums(block, runs + size - 1, spaced)
        yield block.text[runs], crc[runs] % buckets


def bucket_counts(documents: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                for block in word_blocks(batch.column("text").slice(at, ROWS_AT_A_TIME).to_pylist(), _FOLD, LONGEST_RUN):
                    for _, found in _features(block, buckets):
                        counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})

    texts = documents.select(F.col("text").cast("binary").alias("text"))
    totals = np.zeros(buckets, dtype=np.int64)
    for row in texts.mapInArrow(work, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's frequency in the target over that in the corpus."""
    n_corpus, n_target, buckets = float(corpus.sum()), float(target.sum()), len(corpus)
    ratios = ((t + 1.0) * (n_corpus + buckets) / ((s + 1.0) * (n_target + buckets)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, drawn by a hash of the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / F.lit(4294967296.0))))


def score_documents(documents: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score)`` of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_words, n_features, total = np.zeros((3, batch.num_rows), dtype=np.int64)
        for block in word_blocks(batch.column("text").to_pylist(), _FOLD, LONGEST_RUN):
            for size, (text, found) in enumerate(_features(block, len(shared.value)), 1):
                counts = np.bincount(text, minlength=batch.num_rows)
                n_features += counts
                n_words += counts if size == 1 else 0
                # Sums of whole numbers far below 2**53 are exact.
                total += np.bincount(text, weights=shared.value[found], minlength=batch.num_rows).astype(np.int64)
        columns = {"doc_id": batch.column("doc_id"), "n_words": n_words, "n_features": n_features}
        return pa.RecordBatch.from_pydict(columns | {"weight": total // np.maximum(n_features, 1)})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_A_TIME):
                yield weigh(batch.slice(at, ROWS_AT_A_TIME))

    id_type = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    weighed = rows.mapInArrow(work, f"doc_id {id_type}, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + _noise(seed))


def find_cutoff(scored: DataFrame, n: int, error: float = SKETCH_ERROR) -> int:
    """The ``n``-th highest score of a table whose scores are whole numbers."""
    place = 1 - n / scored.count()
    while True:
        low, high = scored.approxQuantile("score", [max(0.0, place - 2 * error), min(1.0, place + 2 * error)], error)
        above, inside = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < n <= above + inside:
            break
        error *= 4
    # Equal scores of the bracket are counted before they are sorted.
    passed = above
    bracket = scored.where(F.col("score").between(low, high)).groupBy("score").count().orderBy(F.desc("score"))
    for score, count in bracket.toLocalIterator():
        passed += count
        if passed >= n:
            break
    return score


def draw(scored: DataFrame, percent: int = DRAWN_PERCENT, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``rank`` to a written table of `score_documents`: 1, 2, ... for the documents drawn, else null.

    ``percent`` of the documents with at least ``min_words`` words are drawn.
    """
    eligible = scored.where(F.col("n_words") >= min_words)
    n = eligible.count() * percent // 100
    if not n:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    reached = (F.col("n_words") >= min_words) & (F.col("score") >= find_cutoff(eligible, n))
    # Only rows of the cutoff's own score can come after place n.
    ranked = with_global_rank(scored.where(reached), [F.desc("score"), F.asc_nulls_last("doc_id")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")))
    return ranked.unionByName(scored.where(~reached).withColumn("rank", F.lit(None).cast("long")))


def resample(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` of every document; the drawn ones have a rank.

    ``target`` needs only a column ``text``.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    space = Workspace(documents.sparkSession, "importance-sample")
    return draw(space.keep(score_documents(documents, gains, seed), "scored"), percent)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    ranked = resample(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
