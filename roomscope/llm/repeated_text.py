"""Remove passages that already stand earlier in the corpus.

Every byte that belongs to a string of ``WINDOW`` bytes which also starts
earlier (in a document with a smaller id, or before in the same document) is
removed. Overlaps count, strings are judged on the text as it came in, and a
string never reaches from one document into the next.

The corpus is cut by prefix-free parsing. The trigger of a window is the
smallest rolling hash of the short grams in it; windows in a row with the
same trigger form a phrase. Equal text is thereby cut into equal phrases
wherever it stands, and a window can only repeat where its trigger does.

* The parse is compared first. Where a whole phrase came up before, all of
  its windows did, and nothing below the phrase is looked at.
* The dictionary holds the first place of each different phrase. Only phrases
  that share a trigger with another one can share some of their windows. They
  are parsed once more, into short runs of windows at the same distance from
  the trigger. All windows of a run have a core of bytes in common, so only
  runs with equal cores can share windows, and equal runs are repeats as a
  whole. This leaves the runs in which a repeated passage begins or ends.
* Their suffixes, as far as a window reaches, are put in corpus order, and all
  but the first of equal ones are repeats.

Defined results: a null text counts as empty; nothing is removed from texts
shorter than a window; each input row gives one output row. Ids must be
unique integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.llm.hashing import BLOCK_BYTES, WindowHasher, mix
from roomscope.llm.tables import ROWS_AT_A_TIME, Workspace, in_small_batches, read_corpus_table

WINDOW = 100
GRAM = 56  # long enough to be rare by chance, short enough to leave a choice of places
GRAMS_PER_WINDOW = WINDOW - GRAM + 1
RUN = 8  # most windows in a run

_PARSE_SCHEMA = "trigger long, content long, doc_id long, start int, windows int, inner int"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def _triggers_met_twice(grams: np.ndarray, triggers: np.ndarray) -> np.ndarray:
    """Triggers whose gram stands at two places of one phrase, so that windows may repeat within it."""
    around = np.zeros(GRAMS_PER_WINDOW - 1, dtype=np.uint64)
    # No window's trigger is above any gram in it, so a gram is a trigger
    # where the largest trigger of the windows around it is its own hash.
    largest = ~_sliding_min(~np.concatenate([around, triggers, around]), GRAMS_PER_WINDOW)
    places = np.flatnonzero(largest == grams)
    values = grams[places]
    return values[1:][(values[1:] == values[:-1]) & (np.diff(places) <= GRAMS_PER_WINDOW)]


def phrases(text: bytes | None) -> tuple[np.ndarray, ...]:
    """Trigger, content hash, first window, number of windows and inner repeats (0 or 1) of each phrase."""
    codes = np.frombuffer(text or b"", dtype=np.uint8)
    found = [[np.empty(0, np.uint64)] * 2 + [np.empty(0, np.int64)] * 3]
    # A phrase cut by the end of a block keeps its trigger, so it is still compared window by window.
    for at in range(0, max(len(codes) - WINDOW + 1, 0), BLOCK_BYTES - WINDOW + 1):
        hashes = WindowHasher(codes[at : at + BLOCK_BYTES])
        grams = hashes.every(GRAM)
        triggers = _sliding_min(grams, GRAMS_PER_WINDOW)
        starts = np.concatenate([[0], np.flatnonzero(triggers[1:] != triggers[:-1]) + 1])
        ends = np.append(starts[1:], len(triggers))
        inner = np.isin(triggers[starts], _triggers_met_twice(grams, triggers)).astype(np.int64)
        found.append([triggers[starts], hashes(starts, ends + WINDOW - 1), starts + at, ends - starts, inner])
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _phrase_table(documents: DataFrame) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        parsed = [phrases(text) for text in batch.column("text").to_pylist()]
        ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(p[0]) for p in parsed])
        trigger, content, start, windows, inner = (np.concatenate(parts) for parts in zip(*parsed, strict=True))
        return pa.RecordBatch.from_pydict({
            "trigger": trigger.view(np.int64), "content": content.view(np.int64), "doc_id": ids,
            "start": start.astype(np.int32), "windows": windows.astype(np.int32), "inner": inner.astype(np.int32),
        })

    return documents.mapInArrow(in_small_batches(work), _PARSE_SCHEMA)


class _Stretches:
    """Stretches of texts laid end to end, and all of their windows.

    ``at`` is where each window begins, ``owner`` the stretch it belongs to,
    ``doc_id`` and ``start`` its place in the corpus.
    """

    def __init__(self, codes: list[np.ndarray], places: list[tuple[int, int, int]]):
        ids, starts, windows = np.array(places, dtype=np.int64).reshape(-1, 3).T
        before = np.cumsum(windows) - windows
        number = np.arange(windows.sum())
        self.owner = np.repeat(np.arange(len(places)), windows)
        self.at = number + self.owner * (WINDOW - 1)
        self.doc_id, self.start = ids[self.owner], (starts - before)[self.owner] + number
        self.hashes = WindowHasher(np.concatenate(codes) if codes else np.empty(0, np.uint8))
        self._first_window, self._lengths = before, windows + WINDOW - 1

    def suffixes(self) -> dict[str, np.ndarray]:
        middle = self.at + WINDOW // 2
        halves = {"suffix": self.hashes(self.at, middle), "check": self.hashes(middle, self.at + WINDOW)}
        return {n: h.view(np.int64) for n, h in halves.items()} | {"doc_id": self.doc_id, "start": self.start.astype(np.int32)}

    def runs(self) -> dict[str, np.ndarray]:
        """Each stretch must be a phrase, so that all of its windows have the same trigger."""
        grams = self.hashes.every(GRAM)
        triggers = _sliding_min(grams, GRAMS_PER_WINDOW)[self.at[self._first_window]]
        found = np.flatnonzero(grams == np.repeat(triggers, self._lengths)[: len(grams)])
        # The first place of the trigger in a window depends on the window's bytes alone.
        ahead = found[np.searchsorted(found, self.at)] - self.at
        level = ahead // RUN
        same = (level[1:] == level[:-1]) & (ahead[1:] < ahead[:-1]) & (self.owner[1:] == self.owner[:-1])
        first = np.concatenate([[0], np.flatnonzero(~same) + 1])
        windows = np.diff(first, append=len(self.at))
        begin, level = self.at[first], level[first]
        core = begin + ahead[first] - level * RUN
        cores = mix(self.hashes(core, core + WINDOW - RUN + 1) + level.astype(np.uint64))
        return {
            "trigger": cores.view(np.int64), "content": self.hashes(begin, begin + windows + WINDOW - 1).view(np.int64),
            "doc_id": self.doc_id[first], "start": self.start[first].astype(np.int32),
            "windows": windows.astype(np.int32), "inner": np.zeros(len(first), np.int32),
        }


def _over_places(documents: DataFrame, places: DataFrame, work: Callable[[_Stretches], dict], schema: str) -> DataFrame:
    """Apply ``work`` to the texts' stretches at ``(doc_id, start, windows)``."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, taken, size = [], [], 0
        for batch in (b.slice(at, ROWS_AT_A_TIME) for b in batches for at in range(0, b.num_rows, ROWS_AT_A_TIME)):
            for doc_id, text, places in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "text", "places")), strict=True):
                text = np.frombuffer(text, dtype=np.uint8)
                for start, windows in (place.values() for place in places):
                    length = windows + WINDOW - 1
                    if taken and size + length > BLOCK_BYTES:
                        yield pa.RecordBatch.from_pydict(work(_Stretches(codes, taken)))
                        codes, taken, size = [], [], 0
                    codes.append(text[start : start + length])
                    taken.append((doc_id, start, windows))
                    size += length
        if taken:
            yield pa.RecordBatch.from_pydict(work(_Stretches(codes, taken)))

    return documents.join(wanted, "doc_id").select("doc_id", "text", "places").mapInArrow(run, schema)


def _compare_parse(space: Workspace, name: str, table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans that repeat as a whole, and the places whose windows must still be compared."""
    repeated = table.groupBy("trigger").agg((F.count("*") + F.max("inner")).alias("n")).where("n > 1").select("trigger")
    shared = space.keep(table.join(space.keep(repeated, f"{name}-triggers"), "trigger"), f"{name}-shared")

    phrase = ["trigger", "content", "windows"]
    dictionary = shared.groupBy(*phrase).agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"), F.max("inner").alias("inner")
    )
    dictionary = space.keep(dictionary, f"{name}-dictionary")
    again = shared.join(dictionary.where("n > 1").select(*phrase, "first"), phrase).where(F.struct("doc_id", "start") != F.col("first"))
    whole = again.select("doc_id", "start", (F.col("start") + F.col("windows") + WINDOW - 1).alias("end"))

    several = dictionary.groupBy("trigger").agg((F.count("*") + F.max("inner")).alias("n")).where("n > 1").select("trigger")
    compared = dictionary.join(space.keep(several, f"{name}-several"), "trigger").select("first.doc_id", "first.start", "windows")
    return whole, compared


def repeated_spans(documents: DataFrame) -> DataFrame:
    """``(doc_id, start, end)``: byte ranges that are repeats; they may overlap.

    ``documents`` holds ``doc_id`` and ``text`` as bytes.
    """
    space = Workspace(documents.sparkSession, "repeated-text")
    phrases_again, compared = _compare_parse(space, "phrases", _phrase_table(documents))
    runs = space.keep(_over_places(documents, compared, _Stretches.runs, _PARSE_SCHEMA), "runs")
    runs_again, compared = _compare_parse(space, "runs", runs)
    schema = "suffix long, check long, doc_id long, start int"
    suffixes = space.keep(_over_places(documents, compared, _Stretches.suffixes, schema), "suffixes")
    firsts = suffixes.groupBy("suffix", "check").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
    firsts = space.keep(firsts.where("n > 1").select("suffix", "check", "first"), "first-suffixes")
    later = suffixes.join(firsts, ["suffix", "check"]).where(F.struct("doc_id", "start") != F.col("first"))
    later = later.select("doc_id", "start", (F.col("start") + WINDOW).alias("end"))
    return space.keep(phrases_again.unionByName(runs_again).unionByName(later), "spans")


def cut_repeats(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``, ``kept`` being the bytes that stay."""
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = {"n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans"), strict=True):
            codes = np.frombuffer(text, dtype=np.uint8)
            depth = np.zeros(len(codes) + 1, dtype=np.int32)
            if spans.is_valid:
                np.add.at(depth, spans.values.field("start").to_numpy(), 1)
                np.add.at(depth, spans.values.field("end").to_numpy(), -1)
            removed = np.cumsum(depth) > 0
            kept = codes[~removed[:-1]]
            begins = np.count_nonzero(removed[1:] & ~removed[:-1]) + int(removed[0])
            for name, value in zip(out, (len(codes), len(codes) - len(kept), begins, kept.tobytes()), strict=True):
                out[name].append(value)
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | out)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.join(spans, "doc_id", "left").mapInArrow(in_small_batches(work), schema)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once repeated passages are removed."""
    cut = cut_repeats(read_corpus_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
