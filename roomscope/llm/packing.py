"""Pack tokenized documents into as few fixed-length sequences as possible.

Documents are tokenized and end with a closing id; only those longer than a
sequence are cut. The pieces are then packed by bin completion: the longest
piece left opens a sequence, and branch and bound looks for the filling of
its remaining room that wastes least. Only undominated fillings are tried,
those to which no left-out piece could be added and whose last piece could
not be swapped for a longer one; several shorter pieces may take its place.
The best filling so far is the incumbent; a branch ends when it can't waste
less, and a search ends at waste 0.

Stretches of the documents' order form groups that are packed independently,
so the work spreads over the cluster and the sequences follow that order.

Defined results: a null text counts as empty and yields one piece with only
the closing id; each row is packed once, also when rows or ids repeat.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Generator, Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.llm.tables import in_small_batches, read_corpus_table

SEQUENCE_TOKENS = 4096
CLOSING_ID = 1
# A group is packed when it has so many tokens: about a thousand sequences, which
# leaves hardly any room unused and keeps a training order that changes slowly.
GROUP_TOKENS = 1 << 22
# Fillings looked at for one sequence before the incumbent is taken. It bounds
# the time that a search may take, not what is packed.
STEPS_PER_SEQUENCE = 200

_SEPARATORS = re.compile(r"[\x1c-\x1f]")
_WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")
_PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'  # ASCII, without the apostrophe


def _stays_alphanumeric(char: str) -> bool:
    """Whether a tokenizer still sees letters and digits only once it has normalised ``char``.

    Some letters turn into two characters, the second of which counts as punctuation.
    """
    return char.isalnum() and (char.isascii() or normalize("NFC", char).lower().isalnum())


class WordTable(dict):
    """Token ids (little-endian bytes) of text between white space, kept for reuse.

    It serves tokenizers that drop white space, read ASCII upper case as lower
    case and never join letters or digits with punctuation other than an
    apostrophe: then the ids of a word's parts can be put together.
    """

    # Words seen first are the most frequent ones, so they are kept when the table is full.
    MAX_WORDS = 800_000
    MAX_LENGTH = 64

    def __init__(self, tokenizer):
        self._encode = tokenizer.encode

    def __missing__(self, word: str) -> bytes:
        body = word.rstrip(_PUNCTUATION)
        if len(body) < len(word) and body and _stays_alphanumeric(body[-1]):
            ids = self[body] + self[word[len(body) :]]
        elif word.isascii() and word != word.lower():
            ids = self[word.lower()]
        else:
            ids = np.array(self._encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(word) <= self.MAX_LENGTH and len(self) < self.MAX_WORDS:
            self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        text = text or ""
        # These control characters part words for Python, but are text for tokenizers.
        words = _WHITE_SPACE.split(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, filter(None, words)))


_tables: dict[int, WordTable] = {}  # by checksum of the tokenizer; Python workers outlive a task


def _word_table(definition: str) -> WordTable:
    from tokenizers import Tokenizer

    key = hash(definition)
    if key not in _tables:
        _tables[key] = WordTable(Tokenizer.from_str(definition))
    return _tables[key]


def _cut(batch: pa.RecordBatch, table: WordTable, capacity: int) -> pa.RecordBatch:
    """The pieces of a batch's documents; ``row``, ``kind`` and ``doc_id`` are those of the document."""
    closing = np.array([CLOSING_ID], dtype="<u4").tobytes()
    out = {"at": [], "piece": [], "start": [], "length": [], "token_ids": []}
    for at, text in enumerate(batch.column("text").to_pylist()):
        ids = table.ids(text) + closing
        for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[start : start + 4 * capacity]
            for name, value in zip(out, (at, piece, start // 4, len(part) // 4, part), strict=True):
                out[name].append(value)
    rows = pa.array(out.pop("at"), type=pa.int64())
    columns = {name: batch.column(name).take(rows) for name in ("row", "kind", "doc_id")}
    return pa.RecordBatch.from_pydict(columns | {"piece": pa.array(out.pop("piece"), type=pa.int32())} | out)


class _Shelf:
    """The lengths that are left, with how many pieces have each."""

    def __init__(self, lengths: np.ndarray):
        values, counts = np.unique(lengths, return_counts=True)
        self.values, self.counts = values.tolist(), dict(zip(values.tolist(), counts.tolist(), strict=True))

    def take(self, length: int) -> None:
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.values[bisect_right(self.values, length) - 1]

    def complete(self, room: int, budget: int = STEPS_PER_SEQUENCE) -> list[int]:
        """Lengths that fill ``room`` with least waste, as far as ``budget`` steps show.

        Fillings are walked in falling order of their lengths, depth first, so
        the first one is the greedy best fit.
        """
        values, counts = self.values, self.counts
        best: list[int] = []
        least = left = room
        if not values or values[0] > room:
            return best
        shortest = values[0]
        chosen: list[int] = []
        at = bisect_right(values, left) - 1
        repeats = 0  # how often the length in question is chosen already
        while True:
            # No more than left // shortest pieces can follow, none longer than the one in question.
            while at >= 0 and left - values[at] * (left // shortest) < least:
                length = values[at]
                if repeats == counts[length]:
                    at, repeats = at - 1, 0
                    continue
                chosen.append(length)
                left -= length
                repeats += 1
                fitting = bisect_right(values, left) - 1
                if fitting < at:
                    at, repeats = fitting, 0
            if left < least:
                best, least = chosen.copy(), left
            budget -= 1
            if not least or budget <= 0:
                return best
            # Shorten the last piece so far that another one fits beside it; less would be dominated.
            while chosen:
                last = chosen.pop()
                left += last
                at, repeats = bisect_right(values, min(last - 1, left - shortest)) - 1, 0
                if at >= 0 and left - values[at] * (left // shortest) < least:
                    break
            else:
                return best


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence number and the offset of each piece.

    Sequences are numbered by the mean place of their tokens in the order
    given, and the pieces of a sequence keep that order.
    """
    shelf = _Shelf(lengths)
    order = np.argsort(lengths, kind="stable")
    ends = np.searchsorted(lengths[order], np.arange(capacity + 2))
    following = ends[:-1].tolist()  # the next piece of each length
    sequence = np.zeros(len(lengths), dtype=np.int64)
    number = 0
    while shelf.values:
        longest = shelf.values[-1]
        shelf.take(longest)
        filling = shelf.complete(capacity - longest)
        for length in filling:
            shelf.take(length)
        for length in (longest, *filling):
            sequence[order[following[length]]] = number
            following[length] += 1
        number += 1
    places = np.bincount(sequence, weights=lengths * np.arange(len(lengths))) / np.bincount(sequence, weights=lengths)
    sequence = np.argsort(np.argsort(places, kind="stable"))[sequence]
    order = np.argsort(sequence, kind="stable")
    starts = np.cumsum(lengths[order]) - lengths[order]
    offset = np.zeros(len(lengths), dtype=np.int64)
    offset[order] = starts - starts[np.searchsorted(sequence[order], sequence[order])]
    return sequence, offset


def pack_kinds(lengths: np.ndarray, kinds: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``pack_lengths``, but pieces of different kinds never share a sequence."""
    sequence, offset = np.zeros((2, len(lengths)), dtype=np.int64)
    number = 0
    for kind in np.unique(kinds):
        own = np.flatnonzero(kinds == kind)
        packed, offset[own] = pack_lengths(lengths[own], capacity)
        sequence[own] = number + packed
        number += int(packed.max()) + 1
    # The kinds' sequences take turns, in the order of the pieces.
    places = np.bincount(sequence, weights=lengths * np.arange(len(lengths))) / np.bincount(sequence, weights=lengths)
    return np.argsort(np.argsort(places, kind="stable"))[sequence], offset


def _packed(pieces: Iterator[pa.RecordBatch], capacity: int) -> Iterator[pa.RecordBatch]:
    """Pack the pieces of one partition, group by group."""
    group, tokens, number = [], 0, None

    def finish() -> Generator[pa.RecordBatch, None, int]:
        lengths, kinds = (np.concatenate([part.column(name).to_numpy() for part in group]) for name in ("length", "kind"))
        sequence, offset = pack_kinds(lengths, kinds, capacity)
        at = 0
        for part in group:
            here = slice(at, at + part.num_rows)
            columns = {name: part.column(name) for name in part.schema.names if name not in ("row", "kind")}
            yield pa.RecordBatch.from_pydict(columns | {"sequence_id": number + sequence[here], "offset": offset[here]})
            at += part.num_rows
        return int(sequence.max()) + 1

    for part in pieces:
        if not part.num_rows:
            continue
        if number is None:
            number = part.column("row")[0].as_py() >> 33 << 33  # the part of a row's number that tells partitions apart
        group.append(part)
        tokens += int(part.column("length").to_numpy().sum())
        if tokens >= GROUP_TOKENS:
            number += yield from finish()
            group, tokens = [], 0
    if group:
        yield from finish()


def pack_documents(
    documents: DataFrame, tokenizer_file: str | None = None, capacity: int = SEQUENCE_TOKENS, apart: str | None = None
) -> DataFrame:
    """``(doc_id, piece, start, length, token_ids, sequence_id, offset)`` of all pieces.

    The pieces of a sequence fill it from offset 0 without gaps, and sequences
    are numbered in the order of the documents. ``token_ids`` are little-endian
    unsigned 32-bit numbers. The tokenizer file is read on the driver and sent
    to the executors. Documents that differ in the column ``apart`` share no sequence.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_table(definition.value)
        return _packed(in_small_batches(lambda batch: _cut(batch, table, capacity))(batches), capacity)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, token_ids binary, sequence_id long, offset long"
    kind = F.xxhash64(apart) if apart else F.lit(0).cast("long")
    return documents.select(F.monotonically_increasing_id().alias("row"), kind.alias("kind"), "doc_id", "text").mapInArrow(work, schema)


def in_file_order(documents: DataFrame) -> DataFrame:
    """The rows of a Parquet table in the order in which they were written.

    A plain scan reads large files first and several files in one partition.
    """
    place = {"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")}
    return documents.select("*", *[c.alias(name) for name, c in place.items()]).orderBy(*place).drop(*place)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences; ids are summed up by their checksum."""
    # In random order, so that no group depends on a source or a length.
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text").orderBy(F.rand(0))
    return pack_documents(documents).select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset"
    )
