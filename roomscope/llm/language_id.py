"""Language identification with a string kernel.

Two texts are compared by the character n-grams (one to three characters,
case folded) that they both contain: the blended-spectrum presence kernel
``|A & B| / sqrt(|A| * |B|)``. Learning takes a bounded sample of labelled
texts. Some of them serve as Nystroem landmarks, which turn the kernel into
ordinary features, and one-versus-rest ridge regression on those features
gives a score per language. The landmarks' n-grams and the regression
weights multiply out to one matrix, so a batch of texts is scored by a
single matrix product with its n-gram presence rows.

Presence rows have a fixed number of columns; n-grams are hashed to them.

Defined results: a text that is null or holds no letter is ``und`` with
score 0; equal scores go to the language that sorts first. Every input row
gives one output row. Without any labelled text, every document is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roomscope.llm.hashing import mix
from roomscope.llm.tables import read_corpus_table

UNDETERMINED = "und"

GRAM_SIZES = (1, 2, 3)
GRAM_COLUMNS = 1 << 15
TEXTS_AT_A_TIME = 64
# A long text's n-grams are gathered in pieces of this many characters.
PIECE_CHARS = 1 << 20

# The labelled sample that a model learns from, and the landmarks among it.
TEXTS_PER_LANGUAGE = 400
LANDMARKS = 400
RIDGE = 1e-3

# One document in four is kept out of learning, by the checksum of its id.
FOLDS, HELD_OUT_FOLD = 4, 2


def gram_presence(texts: list[str | None]) -> np.ndarray:
    """One row per text, with a 1 in the column of every n-gram it contains."""
    present = np.zeros((len(texts), GRAM_COLUMNS), dtype=np.uint8)
    for row, text in zip(present, texts, strict=True):
        for at in range(0, len(text or ""), PIECE_CHARS):
            piece = text[at : at + PIECE_CHARS + max(GRAM_SIZES) - 1].lower()
            chars = np.frombuffer(piece.encode("utf-32-le", "replace"), dtype=np.uint32)
            codes = np.zeros(len(chars), dtype=np.uint32)
            for size in range(1, max(GRAM_SIZES) + 1):
                # Horner's rule: each step appends the next character to every n-gram.
                codes = codes[: len(chars) - size + 1] * np.uint32(0x01000193) + chars[size - 1 :]
                if size in GRAM_SIZES and len(codes):
                    spread = (codes + np.uint32(size)) * np.uint32(0x9E3779B1)
                    row[spread >> np.uint32(32 - GRAM_COLUMNS.bit_length() + 1)] = 1
    return present


def has_letters(texts: list[str | None]) -> np.ndarray:
    return np.array([any(map(str.isalpha, text or "")) for text in texts], dtype=bool)


def _scaled(present: np.ndarray) -> np.ndarray:
    """Presence rows of unit length: their products are kernel values."""
    rows = present.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """``languages`` in sorted order and a weight per n-gram column and language."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The best language of each text and its score from 0 to 1."""
        lettered = has_letters(texts)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = _scaled(gram_presence(texts)) @ self.weights + self.offsets
        best = scores.argmax(axis=1)
        # The regression aims at 1 for a text's own language and at 0 for others.
        top = np.clip(scores[np.arange(len(texts)), best], 0.0, 1.0).astype(np.float64)
        names = [self.languages[b] if has else UNDETERMINED for b, has in zip(best, lettered, strict=True)]
        return names, np.where(lettered, top, 0.0)


def fit(present: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Learn from presence rows in random order and their languages."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((GRAM_COLUMNS, 0), np.float32), np.zeros(0, np.float32))
    marks = _scaled(present[:landmarks])
    kernel = np.vstack([_scaled(present[i : i + 256]) @ marks.T for i in range(0, len(present), 256)]).astype(np.float64)
    # Nystroem: features whose inner products approximate the kernel.
    values, vectors = np.linalg.eigh(kernel[: len(marks)])
    useful = values > 1e-6 * values.max()
    project = vectors[:, useful] / np.sqrt(values[useful])
    features = kernel @ project
    wanted = np.array([[label == language for language in languages] for label in labels], dtype=np.float64)
    # Rare languages weigh as much as frequent ones.
    weight = (1.0 / wanted.sum(axis=0))[wanted.argmax(axis=1)][:, None]
    weight /= weight.sum()
    center, mean = (weight * features).sum(axis=0), (weight * wanted).sum(axis=0)
    centered = features - center
    gram = centered.T @ (weight * centered) + ridge * np.eye(features.shape[1]) / features.shape[1]
    solved = np.linalg.solve(gram, centered.T @ (weight * (wanted - mean)))
    weights = marks.T @ (project @ solved).astype(np.float32)
    return LanguageModel(languages, weights, (mean - center @ solved).astype(np.float32))


def learn_languages(documents: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on a sample of the documents that have a language and are not held out.

    The sample is at most ``texts_per_language`` texts of each language, the
    same ones on every run. Only their presence rows, of fixed size, reach
    the driver, however long the texts are.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    by_chance = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(by_chance))
        .where(F.col("place") <= texts_per_language)
        .select("doc_id")
    )
    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id", "left_semi")

    def presence(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                part = batch.slice(at, TEXTS_AT_A_TIME)
                rows = np.packbits(gram_presence(part.column("text").to_pylist()), axis=1)
                yield pa.RecordBatch.from_pydict({"lang": part.column("lang"), "grams": [r.tobytes() for r in rows]})

    rows = sample.mapInArrow(presence, "lang string, grams binary").orderBy(F.xxhash64("grams"), "lang").collect()
    packed = np.frombuffer(b"".join(r["grams"] for r in rows), dtype=np.uint8).reshape(len(rows), GRAM_COLUMNS // 8)
    return fit(np.unpackbits(packed, axis=1), [r["lang"] for r in rows])


def held_out():
    """Whether a document is kept out of learning, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every document, from its whole text."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # one row of weights per n-gram column

    def work(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                part = batch.slice(at, TEXTS_AT_A_TIME)
                names, scores = shared.value.predict(part.column("text").to_pylist())
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "lang_pred": names, "score": scores})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {id_type}, lang_pred string, score double")


def in_known_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents whose text has a letter, with the predicted language where ``lang`` is null.

    ``lang`` stays null if the model knows no language. All else stays as it is.
    Only documents without a language are sent to Python.
    """
    lettered = documents.where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return lettered
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                part = batch.slice(at, TEXTS_AT_A_TIME)
                names = shared.value.predict(part.column("text").to_pylist())[0]
                place = part.schema.get_field_index("lang")
                field = part.schema.field(place)
                yield part.set_column(place, field, pa.array(names, type=field.type))

    unnamed = lettered.where("lang IS NULL").mapInArrow(work, documents.schema)
    return lettered.where("lang IS NOT NULL").unionByName(unnamed)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; held-out ones took no part in learning."""
    documents = read_corpus_table(spark, data_dir, "documents")
    found = identify_languages(documents, learn_languages(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
