"""Full-text search over listing descriptions, answered from a saved index.

The index has a row for each word and listing, with the word's places and its
TF-IDF score. It is sorted by word, so a search reads little more than the rows
of its own words. Places count words only: case, punctuation, digits and
repeated spaces are gone before.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope import checksql as q
from roomscope.functions.text import normalize_text, tokenize
from roomscope.operators import keywords
from roomscope.session import dealt_anew


def word_places(listings_clean: DataFrame) -> DataFrame:
    """``(word, id, places, score)``: where each word stands in a listing's description."""
    docs = keywords.documents(listings_clean)
    words = F.filter("tokens", lambda t: t != "")
    placed = docs.select("id", F.size("tokens").alias("n_words"), F.posexplode(words).alias("place", "word"))
    places = placed.groupBy("word", "id", "n_words").agg(F.array_sort(F.collect_list("place")).alias("places"))
    idf = keywords.inverse_document_frequency(docs).withColumnRenamed("term", "word")
    score = F.size("places") / F.col("n_words") * F.col("idf")
    return places.join(dealt_anew(idf), "word").select("word", "id", "places", score.alias("score"))


def save_index(listings_clean: DataFrame, path: str) -> None:
    """Write the index and the listings' names under ``path``, replacing an earlier index."""
    places = word_places(listings_clean)
    places.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.mode("overwrite").parquet(f"{path}/words")
    listings_clean.select("id", "name").write.mode("overwrite").parquet(f"{path}/names")


def parse_query(spark: SparkSession, query: str) -> tuple[list[str], list[list[str]]]:
    """The distinct words of a query in order of first appearance, and its phrases.

    Double quotes pair up from the left and enclose phrases; a last one without
    a partner only separates. Words are split as in descriptions.
    """
    parts = query.split('"')
    texts = spark.range(1).select(*[tokenize(normalize_text(F.lit(p)), drop_empty=True).alias(f"p{i}") for i, p in enumerate(parts)])
    found = [list(words) for words in texts.first()]
    words = list(dict.fromkeys(w for part in found for w in part))
    if not words:
        raise ValueError(f"the query {query!r} has no words")
    return words, [part for i, part in enumerate(found) if i % 2 and i < len(parts) - 1 and len(part) > 1]


def _holds(phrase: Sequence[str], places: dict[str, Column]) -> Column:
    """Whether the words stand one right after another: their places, moved back to the first one's, have one in common."""

    def begins(i: int) -> Column:
        return F.transform(places[phrase[i]], lambda place: place - i)

    return F.size(reduce(F.array_intersect, map(begins, range(len(phrase))))) > 0


def search(spark: SparkSession, path: str, query: str, k: int = 100) -> DataFrame:
    """``(id, name, score)`` of the ``k`` best listings that hold all words and phrases of ``query``."""
    words, phrases = parse_query(spark, query)
    index = spark.read.parquet(f"{path}/words").where(F.col("word").isin(words))
    of_word = [F.max(F.when(F.col("word") == w, F.struct("places", "score"))).alias(f"w{i}") for i, w in enumerate(words)]
    found = index.groupBy("id").agg(*of_word).where(" AND ".join(f"w{i} IS NOT NULL" for i in range(len(words))))
    places = {w: F.col(f"w{i}.places") for i, w in enumerate(words)}
    for phrase in phrases:
        found = found.where(_holds(phrase, places))
    score = F.col("w0.score")
    for i in range(1, len(words)):
        score = score + F.col(f"w{i}.score")
    best = found.select("id", score.alias("score")).orderBy(F.desc("score"), "id").limit(k)
    return best.join(spark.read.parquet(f"{path}/names"), "id").select("id", "name", "score")


def search_sql(words: list[str], phrases: list[list[str]]) -> str:
    """The same search in DuckDB SQL over the raw tables, by a scan of all descriptions; ``{k}`` is left to fill in."""
    tests = [f"list_contains(tokens, '{w}')" for w in words]
    text = "' ' || array_to_string(list_filter(tokens, lambda t: t <> ''), ' ') || ' '"
    tests += [f"contains({text}, ' {' '.join(p)} ')" for p in phrases]
    scores = [
        f"len(list_filter(tokens, lambda t: t = '{w}')) / len(tokens)"
        f" * ((SELECT count(*) FROM docs) / (SELECT count(*) FROM docs WHERE list_contains(tokens, '{w}')))"
        for w in words
    ]
    return q.with_ctes(
        f"SELECT id, name, {' + '.join(scores)} AS score FROM docs JOIN clean_listings USING (id)"
        f" WHERE {' AND '.join(tests)} ORDER BY score DESC, id LIMIT {{k}}",
        clean_listings=q.CLEAN_LISTINGS,
        docs=q.TOKENS,
    )
