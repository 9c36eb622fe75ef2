"""TF-IDF keywords of listing descriptions.

Documents are ``(id, tokens)`` rows. Term statistics are long tables keyed by
``(id, term)`` or ``term`` built with ``explode`` and combining aggregates.
IDF is the raw ratio ``N / df`` with no logarithm or smoothing, and a score
is ``(n / n_words) * (N / df)`` evaluated in exactly that order.

Scaling notes: frequent terms such as "the" occur in almost every document,
so joins on ``term`` are skewed; adaptive execution splits skewed partitions
or turns the join into a broadcast once the term table proves small. The
only hand-placed broadcast is one listing's own terms, which is bounded by a
single description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomscope import checksql as q
from roomscope.functions.text import normalize_text, tokenize
from roomscope.session import dealt_anew, written_out


def documents(listings: DataFrame) -> DataFrame:
    """``(id, tokens)`` for every listing; empty descriptions give ``['']``."""
    return listings.select("id", tokenize(normalize_text("description")).alias("tokens"))


def require_rows(df: DataFrame, what: str) -> None:
    """Fail fast when ``df`` is empty (an unknown id or name)."""
    if df.isEmpty():
        raise ValueError(f"unknown {what}")


def description_word_counts(docs: DataFrame) -> DataFrame:
    return docs.select("id", F.size("tokens").cast("bigint").alias("n_words"))


def description_term_sets(docs: DataFrame) -> DataFrame:
    return docs.select("id", F.array_sort(F.array_distinct("tokens")).alias("terms"))


def listings_containing_term(docs: DataFrame, term: str) -> DataFrame:
    """Listings whose tokens contain ``term`` exactly, with its number of occurrences."""
    n = F.size(F.filter("tokens", lambda t: t == F.lit(term))).cast("bigint")
    return docs.where(F.array_contains("tokens", term)).select("id", n.alias("n"))


def corpus_size(docs: DataFrame) -> DataFrame:
    return docs.agg(F.count("*").alias("n_documents"))


def _term_counts_with_length(docs: DataFrame) -> DataFrame:
    exploded = docs.select("id", F.size("tokens").alias("n_words"), F.explode("tokens").alias("term"))
    return exploded.groupBy("id", "term", "n_words").agg(F.count("*").alias("n"))


def term_counts(docs: DataFrame) -> DataFrame:
    return _term_counts_with_length(docs).select("id", "term", "n")


def term_frequency(docs: DataFrame) -> DataFrame:
    return _term_counts_with_length(docs).select("id", "term", (F.col("n") / F.col("n_words")).alias("tf"))


def _distinct_terms(docs: DataFrame) -> DataFrame:
    return docs.select("id", F.explode(F.array_distinct("tokens")).alias("term"))


def document_frequency(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """``(term, df)``: listings whose tokens contain each term.

    ``terms`` (a one-column ``term`` table) restricts the count to those
    terms with a semi-join before the aggregate.
    """
    used = _distinct_terms(docs)
    if terms is not None:
        used = used.join(terms.select("term").distinct(), "term", "left_semi")
    return used.groupBy("term").agg(F.count("*").alias("df"))


def _with_corpus_size(df: DataFrame, docs: DataFrame) -> DataFrame:
    # One aggregated row: a broadcast of proven size.
    return df.crossJoin(F.broadcast(docs.agg(F.count("*").alias("n_docs"))))


def inverse_document_frequency(docs: DataFrame, terms: DataFrame | None = None) -> DataFrame:
    """``(term, idf)`` with idf = N / df, no logarithm; ``terms`` as for document_frequency."""
    idf = _with_corpus_size(document_frequency(docs, terms), docs)
    return idf.select("term", (F.col("n_docs") / F.col("df")).alias("idf"))


def _target_terms(docs: DataFrame, listing_id: int) -> DataFrame:
    """The target's tokens as a small local table ``(term, n_words)``.

    One description is fetched (a single row, bounded by one text) and its
    tokens come back as a literal array exploded on the JVM, a one-partition
    table that is broadcast where it is joined.
    """
    rows = docs.where(F.col("id") == listing_id).select("tokens").take(1)
    if not rows:
        raise ValueError(f"unknown listing id {listing_id}")
    tokens = rows[0]["tokens"]
    literal = F.array(*[F.lit(t) for t in tokens]).cast("array<string>")
    one = docs.sparkSession.range(1)
    return one.select(F.explode(literal).alias("term"), F.lit(len(tokens)).alias("n_words"))


def listing_term_matches(docs: DataFrame, listing_id: int) -> DataFrame:
    """``(term, id)`` for each distinct term of the target and each listing using it."""
    terms = _target_terms(docs, listing_id).select("term").distinct()
    return _distinct_terms(docs).join(F.broadcast(terms), "term").select("term", "id")


def _score(n: str, n_words: str, n_docs: str, df: str) -> F.Column:
    return (F.col(n) / F.col(n_words)) * (F.col(n_docs) / F.col(df))


def listing_term_scores(docs: DataFrame, listing_id: int) -> DataFrame:
    """``(term, score)`` for every distinct term of one listing."""
    tf = _target_terms(docs, listing_id).groupBy("term", "n_words").agg(F.count("*").alias("n"))
    # Document frequency only of the target's terms: a semi-join before the aggregate.
    df = (
        _distinct_terms(docs)
        .join(F.broadcast(tf.select("term")), "term", "left_semi")
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )
    scored = _with_corpus_size(tf.join(df, "term"), docs)
    return scored.select("term", _score("n", "n_words", "n_docs", "df").alias("score"))


def listing_keywords(docs: DataFrame, listing_id: int, k: int = 100, order: str = "numeric") -> DataFrame:
    """The ``k`` best terms of one listing by score, ties by term.

    ``order="text"`` ranks by the decimal text of the score instead.
    """
    if order == "text":
        return listing_keywords_text_order(docs, listing_id, k)
    if order != "numeric":
        raise ValueError(f"order must be 'numeric' or 'text', got {order!r}")
    return listing_term_scores(docs, listing_id).orderBy(F.desc("score"), F.asc("term")).limit(k)


def listing_keywords_text_order(docs: DataFrame, listing_id: int, k: int = 100) -> DataFrame:
    """As :func:`listing_keywords`, but ranked by the decimal text of each score.

    Reports that sorted scores as text rank this way: ``9.5E-4`` comes
    before ``80.0``, which comes before ``100.0``.
    """
    return top_by_score_text(listing_term_scores(docs, listing_id), k)


def top_by_score_text(scores: DataFrame, k: int) -> DataFrame:
    """The ``k`` first ``(term, score)`` rows in descending order of the score's text."""
    return scores.orderBy(F.desc(F.col("score").cast("string")), F.asc("term")).limit(k)


def keywords_for_all_listings(docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best terms of every listing: ``(id, rank, term, score)``."""
    # Each (id, term) row is one listing using the term, so df comes from the
    # same counts; written out, they are tokenized once.
    counts = written_out(_term_counts_with_length(docs), "term-counts")
    df = counts.groupBy("term").agg(F.count("*").alias("df"))
    scored = _with_corpus_size(counts.join(dealt_anew(df), "term"), docs)
    scored = scored.select("id", "term", _score("n", "n_words", "n_docs", "df").alias("score"))
    w = Window.partitionBy("id").orderBy(F.desc("score"), F.asc("term"))
    ranked = scored.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("id", "rank", "term", "score")


# What each query returns, restated in DuckDB SQL over the raw tables.

_DOCS = {"clean_listings": q.CLEAN_LISTINGS, "docs": q.TOKENS}
_COUNTS = "SELECT id, len(tokens) AS n_words, unnest(tokens) AS term FROM docs"

DESCRIPTION_WORD_COUNTS_SQL = q.with_ctes("SELECT id, CAST(len(tokens) AS BIGINT) AS n_words FROM docs", **_DOCS)

DESCRIPTION_TERM_SETS_SQL = q.with_ctes("SELECT id, list_sort(list_distinct(tokens)) AS terms FROM docs", **_DOCS)

LISTINGS_CONTAINING_TERM_SQL = q.with_ctes(
    "SELECT id, CAST(len(list_filter(tokens, lambda t: t = '{term}')) AS BIGINT) AS n FROM docs "
    "WHERE list_contains(tokens, '{term}')",
    **_DOCS,
)

CORPUS_SIZE_SQL = q.with_ctes(
    "SELECT count(*) AS n_documents FROM parsed", parsed=q.PARSED_LINES
)

TERM_COUNTS_SQL = q.with_ctes(
    f"SELECT id, term, count(*) AS n FROM ({_COUNTS}) GROUP BY id, term", **_DOCS
)

TERM_FREQUENCY_SQL = q.with_ctes(
    f"SELECT id, term, count(*) / any_value(n_words) AS tf FROM ({_COUNTS}) GROUP BY id, term", **_DOCS
)

_DF = "SELECT term, count(*) AS df FROM (SELECT id, unnest(list_distinct(tokens)) AS term FROM docs) GROUP BY term"

DOCUMENT_FREQUENCY_SQL = q.with_ctes(_DF, **_DOCS)

INVERSE_DOCUMENT_FREQUENCY_SQL = q.with_ctes(
    "SELECT term, (SELECT count(*) FROM docs) / df AS idf FROM dfs", **_DOCS, dfs=_DF
)

LISTING_TERM_MATCHES_SQL = q.with_ctes(
    """
SELECT t.term, d.id FROM (SELECT DISTINCT unnest(tokens) AS term FROM docs WHERE id = {listing_id}) t
JOIN (SELECT id, unnest(list_distinct(tokens)) AS term FROM docs) d ON d.term = t.term
""",
    **_DOCS,
)

_SCORES = f"""
SELECT c.id, c.term, (c.n / c.n_words) * ((SELECT count(*) FROM docs) / f.df) AS score
FROM (SELECT id, term, n_words, count(*) AS n FROM ({_COUNTS}) GROUP BY id, term, n_words) c
JOIN dfs f ON f.term = c.term
"""

KEYWORDS_FOR_ALL_LISTINGS_SQL = q.with_ctes(
    """
SELECT id, rank, term, score FROM (
  SELECT id, term, score, row_number() OVER (PARTITION BY id ORDER BY score DESC, term) AS rank FROM scores
) WHERE rank <= {k}
""",
    **_DOCS,
    dfs=_DF,
    scores=_SCORES,
)

_LINE_DOCS = {
    "parsed": q.PARSED_LINES,
    "docs": f"SELECT id, {q.tokens('description')} AS tokens FROM parsed",
    "dfs": _DF,
    "scores": _SCORES,
}

LISTING_KEYWORDS_JOB_SQL = q.with_ctes(
    "SELECT term, score FROM scores WHERE id = {listing_id} ORDER BY score DESC, term LIMIT {k}", **_LINE_DOCS
)
