"""Find license notices in documents by diagonal voting.

Every run of three words of a document is hashed and joined to the same runs
of the license templates. A match at word ``p`` of the document and word
``t`` of the template votes for the diagonal ``p - t``, the place where the
template would begin. A template that stands in the text word for word
collects all of its votes on one diagonal; one with words left out or put in
spreads them over neighbouring diagonals, which are merged before the
covered share of the template is checked.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
with ASCII upper case read as lower case.

Defined results: a null or empty text has no words and no labels; each input
row gives one output row, also when rows or ids repeat; other columns of the
input are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roomscope.llm.hashing import NOT_ALPHANUMERIC, WordHasher, shingles
from roomscope.llm.tables import in_small_batches, lists, read_corpus_table

GRAM_WORDS = 3

# Short names by which a license is usually cited; they count only when they
# stand in the text word for word.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices that label a document when most of their words are found in order.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the apache license 2 0": "apache-2",
    "licensed under the apache license v2 0": "apache-2",
    "licensed under the creative commons attribution noncommercial license": "cc-by-nc",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "licensed under a creative commons attribution noncommercial 3 0 unported license": "cc-by-nc",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "you can redistribute it and or modify it under the terms of the gnu general public license"
    " as published by the free software foundation either version 3 of the license": "gpl-3",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
}

# Words that tell a license from others with nearly the same notice. Where a
# notice has them, they must be found as they stand.
DECISIVE = ("apache", "license 2 0", "license v2 0", "version 2", "noncommercial", "gnu general", "version 3", "mozilla")

# Words that may be put in or left out between two stretches of one notice.
MAX_SHIFT = 3
# Share of a notice's three-word runs that must be found. In a short notice, one
# changed word may break more: all runs that hold it.
MIN_COVERAGE = 0.7

_GRAMS_SCHEMA = "row long, n_words long, grams array<long>"


def _document_grams(documents: DataFrame) -> DataFrame:
    words_of = WordHasher(NOT_ALPHANUMERIC)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = [words_of(text) for text in batch.column("text").to_pylist()]
        grams = [shingles(w, GRAM_WORDS).view(np.int64) for w in words]
        n_words = pa.array([len(w) for w in words], type=pa.int64())
        columns = {"doc_id": batch.column("doc_id"), "row": batch.column("row"), "n_words": n_words}
        return pa.RecordBatch.from_pydict(columns | {"grams": lists(grams, pa.int64())})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    # The row number within the scan tells repeated ids apart.
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary"))
    return rows.mapInArrow(in_small_batches(work), f"doc_id {id_type}, {_GRAMS_SCHEMA}")


def template_grams(spark: SparkSession, templates: dict[str, str]) -> DataFrame:
    """``(template, at, gram, n_grams, decides, decisive)``: the hashed word runs of each template.

    ``decisive`` has a bit for each of the template's decisive phrases, and
    ``decides`` those of the phrases that the run holds.
    """
    words_of = WordHasher(NOT_ALPHANUMERIC)
    rows = []
    for template in templates:
        grams = shingles(words_of(template.encode()), GRAM_WORDS).view(np.int64).tolist()
        if not grams:
            raise ValueError(f"a template needs at least {GRAM_WORDS} words: {template!r}")
        words = template.split()
        runs = [f" {' '.join(words[at : at + GRAM_WORDS])} " for at in range(len(grams))]
        decides = [sum(1 << bit for bit, phrase in enumerate(DECISIVE) if f" {phrase} " in run) for run in runs]
        decisive = int(np.bitwise_or.reduce(decides))
        rows += [(template, at, gram, len(grams), decides[at], decisive) for at, gram in enumerate(grams)]
    return spark.createDataFrame(rows, "template string, at int, gram long, n_grams int, decides int, decisive int")


def find_notices(
    documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES
) -> DataFrame:
    """Each document's license spans: one row per document with the array ``spans``.

    A span is ``(template, label, exact, first_word, last_word, coverage)``,
    ``first_word`` being where the template begins and ``last_word`` where its
    last matched run starts. ``exact`` spans hold a phrase word for word.
    """
    spark = documents.sparkSession
    labels = phrases | notices
    # The templates are fixed text of a few hundred words, safe to broadcast.
    templates = F.broadcast(template_grams(spark, labels))
    grams = _document_grams(documents).select("row", "doc_id", "n_words", F.posexplode_outer("grams").alias("pos", "gram"))
    hits = grams.join(templates, "gram", "left").where(F.col("template").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
    document = ["row", "doc_id", "n_words"]
    diagonals = hits.groupBy(*document, "template", "n_grams", "decisive", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.count("at").alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"), F.bit_or("decides").alias("decides")
    )
    # Neighbouring diagonals of one template belong together when their
    # matches also follow each other closely in the text.
    by_place = Window.partitionBy("row", "template").orderBy("first", "diagonal")
    apart = (
        (F.abs(F.col("diagonal") - F.lag("diagonal").over(by_place)) > MAX_SHIFT)
        | (F.col("first") - F.lag("last").over(by_place) > MAX_SHIFT + GRAM_WORDS)
    )
    merged = diagonals.withColumn("span", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(by_place))
    exact = F.col("votes") == F.col("n_grams")
    spans = merged.groupBy(*document, "template", "n_grams", "decisive", "span").agg(
        F.sum("votes").alias("votes"),
        F.min("first").alias("first_word"),
        F.max("last").alias("last_word"),
        F.bit_or("decides").alias("decides"),
        F.collect_list(F.when(exact, F.col("diagonal"))).alias("places"),
    )
    label_of = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    coverage = F.least(F.lit(1.0), F.col("votes") / F.col("n_grams"))
    is_phrase = F.col("template").isin(*phrases)
    enough = F.when(is_phrase, F.size("places") > 0).otherwise(
        (F.col("votes") >= F.least(MIN_COVERAGE * F.col("n_grams"), F.col("n_grams") - GRAM_WORDS)) & (F.col("decides") == F.col("decisive"))
    )
    kept = F.col("template").isNotNull() & enough
    span = F.struct(
        "template", label_of[F.col("template")].alias("label"), is_phrase.alias("exact"), "first_word", "last_word",
        "places", coverage.alias("coverage"),
    )
    return spans.groupBy(*document).agg(F.collect_list(F.when(kept, span)).alias("spans")).drop("row")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document, with the places of the usual short names."""
    found = find_notices(read_corpus_table(spark, data_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    places = F.flatten(F.transform(exact, lambda s: s["places"]))

    def joined(spans):
        return F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))))

    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )
