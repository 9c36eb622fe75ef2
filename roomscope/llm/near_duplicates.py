"""Join documents whose sets of word runs are nearly the same.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. Sets that similar differ in few shingles. So when all possible
shingles are dealt to a little more parts than two sets can have
differences, some parts must hold exactly the same shingles in both sets.
The join works on these parts, by a method that depends on a set's size:

* Small sets tolerate few differences. They get a few parts more, so that
  several must agree, and every subset of that fixed size becomes a key.
  Such keys are very selective, but their number grows quickly.
* Large sets are entered in an inverted list for each of their parts.

The boundary between the two is where the cost of one more key per set,
against that of longer lists to scan, makes the lists cheaper. Both sets of
a pair get the same treatment, since similar sets have similar sizes.

Sets that meet under a key are first compared by a sketch that never shows
more differences than there are, which parts texts that only share a common
phrase. What remains is gathered in candidate groups and compared exactly.
Both comparisons run in blocks of bounded size, and a block reports enough
links to connect whatever is linked in it, not every pair. Documents with the
same set are represented by one of them throughout.

Defined results: a document without words or text has an empty set and links
with nothing; one with fewer words than a shingle has its whole word
sequence as the only shingle; each input row gives one output row, and rows
that repeat an id and its text get the same one. Ids must be integers, and
different texts must have different ones.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.llm.hashing import WHITESPACE, WordHasher, mix, shingles
from roomscope.llm.tables import Workspace, in_small_batches, lists, read_corpus_table
from roomscope.operators.components import connected_components

# A set's key is looked up in this many lists' time; longer lists of single
# parts lead to about this many times the comparisons of part subsets.
SCAN_COST = 3.0
SUBSET_PARTS = 2
SPARE_PARTS = 1

# A sketch holds the parity of a set's shingles in at least so many buckets.
# Larger sets get more, as a full sketch would tell none of them apart.
SKETCH_BITS = 2048

# Comparison: shingles and documents in one block.
BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 2000

_words = WordHasher(WHITESPACE)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``size`` words."""
    words = _words(text)
    return np.unique(shingles(words, min(size, max(len(words), 1))))


class PartKeys:
    """Keys of which two similar sets are certain to share one.

    ``percent`` is the similarity threshold. Sizes fall into classes so wide
    that two similar sets are of the same or of neighbouring classes. A set
    gets keys for its own class, and for the next larger one if a similar set
    can be of that class.
    """

    def __init__(self, percent: int):
        self._percent = percent
        self._tops = [1]  # largest size of each class

    def size_class(self, size: int) -> int:
        while self._tops[-1] < size:
            top = self._tops[-1]
            self._tops.append(max(top + 1, top * 100**2 // self._percent**2))
        return int(np.searchsorted(self._tops, size))

    def differences(self, top: int) -> int:
        """The most shingles in which two similar sets of at most ``top`` shingles can differ."""
        return 2 * top * (100 - self._percent) // (100 + self._percent)

    @staticmethod
    def subsets_are_cheaper(differences: int) -> bool:
        parts = differences + SUBSET_PARTS
        return parts * (parts - 1) / 2 <= SCAN_COST * (differences + 1)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        own = self.size_class(len(hashes))
        above = self._tops[own] + 1
        reached = 100 * len(hashes) >= self._percent * above
        return np.concatenate([self._keys(hashes, c) for c in ([own, self.size_class(above)] if reached else [own])])

    def _keys(self, hashes: np.ndarray, size_class: int) -> np.ndarray:
        allowed = self.differences(self._tops[size_class])
        subsets = self.subsets_are_cheaper(allowed)
        # Some parts more than must agree allow for as many without any shingle,
        # which would say nothing. Only a set with even more empty parts has to use
        # them; a similar set that agrees in these alone then has as many, too.
        spare = SPARE_PARTS + allowed // 6
        n_parts = allowed + (SUBSET_PARTS if subsets else 1) + spare
        part = (hashes >> np.uint64(32)).astype(np.int64) * n_parts >> 32
        # Hashes are sorted, so parts are stretches; a part's content is the sum of its mixed hashes.
        cuts = np.searchsorted(part, np.arange(n_parts + 1))
        sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
        np.cumsum(mix(hashes), out=sums[1:])
        name = np.arange(n_parts, dtype=np.uint64) + np.uint64(size_class << 32)
        content = mix(mix(name) + sums[cuts[1:]] - sums[cuts[:-1]])
        filled = cuts[1:] > cuts[:-1]
        if n_parts - np.count_nonzero(filled) <= spare:
            content = content[filled]
        if not subsets:
            return content
        first, second = np.array(list(combinations(range(len(content)), SUBSET_PARTS))).T
        return mix(content[first] * np.uint64(3) + content[second])


def sketch(hashes: np.ndarray) -> bytes:
    """Two sets differ in at least as many shingles as their sketches in bits."""
    bits = SKETCH_BITS
    while bits < len(hashes):
        bits *= 2
    counts = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).tobytes()


class Sketches:
    """Sizes and sketches of many sets, which are referred to by their row numbers."""

    def __init__(self, sizes: np.ndarray, sketches: list[bytes], percent: int):
        self._sizes, self._percent = sizes, percent
        self._words = np.frombuffer(b"".join(sketches), dtype=np.uint64)
        self._widths = np.array([len(s) // 8 for s in sketches], dtype=np.int64)
        self._starts = np.cumsum(self._widths) - self._widths

    def _folded(self, rows: np.ndarray, width: int, to: int) -> np.ndarray:
        # Bucket numbers are remainders, so the parts of a wide sketch add up to the narrow one.
        words = self._words[self._starts[rows][:, None] + np.arange(width)]
        return np.bitwise_xor.reduce(words.reshape(len(rows), width // to, to), axis=1)

    def may_be_similar(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """For each row and its other: False only if they certainly stay below the threshold."""
        most = (self._sizes[rows] + self._sizes[others]) * (100 - self._percent) // (100 + self._percent)
        possible = np.abs(self._sizes[rows] - self._sizes[others]) <= most
        widths = self._widths[rows], self._widths[others]
        left = np.flatnonzero(possible)
        while len(left):
            width, other_width = widths[0][left[0]], widths[1][left[0]]
            alike = (widths[0][left] == width) & (widths[1][left] == other_width)
            now, left = left[alike], left[~alike]
            to = min(width, other_width)
            for at in range(0, len(now), 4096):
                part = now[at : at + 4096]
                bits = self._folded(rows[part], width, to) ^ self._folded(others[part], other_width, to)
                possible[part] = np.bitwise_count(bits).sum(axis=1, dtype=np.int64) <= most[part]
        return possible

    def links(self, rows: np.ndarray) -> list[tuple[int, int]]:
        """Links that connect all of ``rows`` whose sizes and sketches allow them to be similar."""
        links, waiting, unseen = [], [], rows
        while len(unseen):
            if not waiting:
                waiting, unseen = [unseen[0]], unseen[1:]
            at = waiting.pop()
            near = self.may_be_similar(np.full(len(unseen), at), unseen)
            links += [(at, other) for other in unseen[near]]
            waiting += unseen[near].tolist()
            unseen = unseen[~near]
        return links


def _signed(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``(doc_id, n_shingles, sign_a, sign_b, sketch, keys)``: equal signs mean equal sets."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys_of = PartKeys(percent)
        sets = [shingle_set(text, words) for text in batch.column("text").to_pylist()]
        totals = np.array([[mix(s).sum(dtype=np.uint64), mix(~s).sum(dtype=np.uint64)] for s in sets]).reshape(-1, 2).view(np.int64)
        keys = [keys_of(s).view(np.int64) if len(s) else np.empty(0, np.int64) for s in sets]
        columns = {"doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], type=pa.int64())}
        return pa.RecordBatch.from_pydict(
            columns | {"sign_a": totals[:, 0].copy(), "sign_b": totals[:, 1].copy(), "sketch": [sketch(s) for s in sets]}
            | {"keys": lists(keys, pa.int64())}
        )

    schema = "doc_id long, n_shingles long, sign_a long, sign_b long, sketch binary, keys array<long>"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(in_small_batches(work), schema)


def similar_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which reach the threshold with each other, directly or by way of others."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(tokens, kind="stable")
    postings, cuts = owners[order], np.concatenate([[0], np.cumsum(np.bincount(tokens))])
    ends = np.cumsum(sizes)
    unseen = np.ones(len(sets), dtype=bool)
    links = []
    for root in range(len(sets)):
        if not unseen[root]:
            continue
        unseen[root] = False
        waiting = [root]
        while waiting:
            at = waiting.pop()
            own = tokens[ends[at] - sizes[at] : ends[at]]
            lengths = cuts[own + 1] - cuts[own]
            shared = own[lengths > 1]
            if not len(shared):
                continue
            starts, lengths = cuts[shared], lengths[lengths > 1]
            places = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
            met, common = np.unique(postings[places], return_counts=True)
            union = sizes[at] + sizes[met] - common
            similar = met[(100 * common >= percent * union) & unseen[met]]
            unseen[similar] = False
            links += [(int(ids[at]), int(ids[other])) for other in similar]
            waiting += similar.tolist()
    return links


def _different_lists(met: DataFrame) -> DataFrame:
    """One ``component`` for all keys under which the same sets meet: near copies share most of their keys."""
    members = [F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"members_{seed}") for seed in (0, 1)]
    lists = met.groupBy("component").agg(F.count("*").alias("n"), *members)
    return lists.groupBy("n", "members_0", "members_1").agg(F.min("component").alias("component")).select("component")


def _in_blocks(space: Workspace, name: str, members: DataFrame) -> DataFrame:
    """Deal groups to tasks of bounded size: adds ``work, i, j`` to ``(node, component, n_shingles)``.

    Groups that fit one block share a task with others. Larger ones are split
    into blocks, and every two of their blocks meet in a task.
    """
    groups = members.groupBy("component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("n") / BLOCK_DOCUMENTS)).cast("int")
    groups = space.keep(groups.select("component", "total", blocks.alias("blocks")), name)
    bundles = max(1, int((groups.agg(F.sum("total")).first()[0] or 0) // BLOCK_SHINGLES))
    placed = members.join(groups, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    bundle = F.pmod(F.xxhash64("component"), F.lit(bundles))
    small = placed.where("blocks = 1").select("node", "component", bundle.alias("work"), F.lit(-1).alias("i"), F.lit(-1).alias("j"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    large = placed.where("blocks > 1").select("node", "component", "own", other).select(
        "node", "component", F.col("component").alias("work"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")
    )
    return small.unionByName(large)


def _possible_links(space: Workspace, entered: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` among the sets ``(node, component, n_shingles)`` that meet under a key."""
    sketches = entered.select(F.col("doc_id").alias("node"), "n_shingles", "sketch")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("component")
        ids, sizes = rows["node"].to_numpy(), rows["n_shingles"].to_numpy()
        sketches = Sketches(sizes, rows["sketch"].tolist(), percent)
        starts = np.flatnonzero(np.diff(rows["component"].to_numpy(), prepend=rows["component"].iloc[0] - 1))
        lengths = np.diff(starts, append=len(rows))
        pair = starts[lengths == 2]  # most lists, compared all at once
        pair = pair[sketches.may_be_similar(pair, pair + 1)]
        links = list(zip(pair, pair + 1, strict=True))
        for start, length in zip(starts[lengths > 2], lengths[lengths > 2], strict=True):
            links += sketches.links(np.arange(start, start + length))
        found = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    placed = _in_blocks(space, "lists", met).join(sketches, "node")
    return placed.groupBy("work", "i", "j").applyInPandas(compare, "a long, b long").distinct()


def _exact_links(space: Workspace, documents: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` among the members ``(node, component, n_shingles)`` of candidate groups."""
    texts = documents.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["node", "text"])
        sets = [shingle_set(text, words) for text in rows["text"]]
        return pd.DataFrame(similar_links(rows["node"].to_numpy(), sets, percent), columns=["a", "b"], dtype="int64")

    placed = texts.join(_in_blocks(space, "groups", candidates), "node")
    return placed.groupBy("work", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicate_groups(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: documents linked by a similarity of ``percent`` or more.

    A component is named by its smallest id; a document that links with none
    is its own component.
    """
    space = Workspace(documents.sparkSession, "near-duplicates")
    with_keys = space.keep(_signed(documents, words, percent).withColumn("row", F.monotonically_increasing_id()), "with-keys")
    signs = ["sign_a", "sign_b", "n_shingles"]
    firsts = with_keys.where("n_shingles > 0").groupBy(*signs).agg(F.min("doc_id").alias("first"), F.min_by("row", "doc_id").alias("row"))
    firsts = space.keep(firsts, "firsts")
    # Of equal sets only the first is entered, and only once if its row is repeated:
    # lists of members are told apart by sums in which a member that occurs twice cancels.
    entered = with_keys.join(firsts.select("row"), "row", "left_semi")
    postings = entered.select(F.col("doc_id").alias("node"), F.explode("keys").alias("component"))
    keys_met = postings.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").select("component")
    met = space.keep(postings.join(space.keep(keys_met, "keys-met"), "component"), "met")
    signed = space.keep(with_keys.drop("keys"), "signed")
    space.drop("with-keys", "keys-met")  # by far the largest
    sizes = firsts.select(F.col("first").alias("node"), "n_shingles")
    different = met.join(_different_lists(met), "component", "left_semi").join(sizes, "node")
    different = space.keep(different, "different")
    space.drop("met")
    entered = signed.join(firsts.select("row"), "row", "left_semi")
    possible = space.keep(_possible_links(space, entered, different, percent), "possible")
    candidates = space.keep(connected_components(possible).join(sizes, "node"), "candidates")
    links = _exact_links(space, documents, candidates, words, percent)
    linked = connected_components(space.keep(links, "links")).withColumnRenamed("node", "first")
    named = firsts.join(linked, "first", "left").select(*signs, F.coalesce("component", "first").alias("component_id"))
    return signed.select("doc_id", *signs).join(space.keep(named, "named"), signs, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word runs agree to 90% or more."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"), words=3, percent=90)
