"""Neighborhood membership, vocabularies and TF-IDF across neighborhoods.

A neighborhood's document is the bag of its listings' tokens, each listing
counted on its own (never fused with the next). Term statistics are built
from long ``(neighborhood, term)`` rows, so a very large neighborhood is
spread over tasks by term instead of being gathered into one row; only the
operators whose output *is* one row per neighborhood (its vocabulary, its
joined text) build such a row, and only as the final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomscope import checksql as q
from roomscope.operators.keywords import require_rows
from roomscope.session import dealt_anew, written_out


def neighborhood_members(neighborhood_map_clean: DataFrame, name: str) -> DataFrame:
    """Distinct listing ids mapped to ``name`` exactly."""
    return neighborhood_map_clean.where(F.col("neighborhood") == name).select("listing_id").distinct()


def listings_in_neighborhood(listings_clean: DataFrame, neighborhood_map_clean: DataFrame, name: str) -> DataFrame:
    members = neighborhood_members(neighborhood_map_clean, name)
    return listings_clean.join(members, listings_clean["id"] == members["listing_id"], "left_semi").select(
        "id", "name", "city"
    )


def listings_with_neighborhood(
    listings_clean: DataFrame, neighborhood_map_clean: DataFrame, columns: tuple[str, ...] = ("city",)
) -> DataFrame:
    """One row per distinct matched ``(id, neighborhood)`` pair with the listing's ``columns``.

    Repeated map rows give one pair; unmatched rows on either side drop out.
    """
    pairs = neighborhood_map_clean.select("listing_id", "neighborhood").distinct()
    attrs = listings_clean.select("id", *columns)
    return pairs.join(attrs, pairs["listing_id"] == attrs["id"]).select("id", "neighborhood", *columns)


def neighborhood_count(neighborhood_map_clean: DataFrame) -> DataFrame:
    """Distinct names of the map, '' included; listings are not consulted."""
    return neighborhood_map_clean.select("neighborhood").distinct().agg(F.count("*").alias("n_neighborhoods"))


def member_documents(docs: DataFrame, neighborhood_map_clean: DataFrame, name: str) -> DataFrame:
    """Documents of the listings mapped to ``name``; fails when there are none."""
    members = neighborhood_members(neighborhood_map_clean, name)
    out = docs.join(members, docs["id"] == members["listing_id"], "left_semi")
    require_rows(out, f"neighborhood {name!r} (or it has no listings)")
    return out


def neighborhood_document(normalized: DataFrame, neighborhood_map_clean: DataFrame, name: str, sep: str = " ") -> DataFrame:
    """One row: the members' normalised texts in ascending id order joined with ``sep``.

    ``normalized`` is ``(id, normalized)``. The output is a single document by
    definition; all work before the final concatenation stays distributed.
    """
    members = member_documents(normalized, neighborhood_map_clean, name)
    ordered = F.array_sort(F.collect_list(F.struct("id", "normalized")))
    text = F.array_join(F.transform(ordered, lambda s: s["normalized"]), sep)
    return members.agg(text.alias("document")).select(F.lit(name).alias("neighborhood"), "document")


def neighborhood_word_total(docs: DataFrame, neighborhood_map_clean: DataFrame, name: str) -> DataFrame:
    members = member_documents(docs, neighborhood_map_clean, name)
    total = F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("bigint")
    return members.agg(total.alias("n_words")).select(F.lit(name).alias("neighborhood"), "n_words")


def _member_term_counts(docs: DataFrame, neighborhood_map_clean: DataFrame, name: str) -> DataFrame:
    members = member_documents(docs, neighborhood_map_clean, name)
    counts = members.select(F.explode("tokens").alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    total = counts.agg(F.sum("n").alias("n_words"))
    return counts.crossJoin(F.broadcast(total))


def neighborhood_term_frequency(docs: DataFrame, neighborhood_map_clean: DataFrame, name: str) -> DataFrame:
    counts = _member_term_counts(docs, neighborhood_map_clean, name)
    return counts.select("term", "n", (F.col("n") / F.col("n_words")).alias("tf"))


def _matched_documents(docs: DataFrame, neighborhood_map_clean: DataFrame) -> DataFrame:
    """``(id, neighborhood, tokens)`` for each distinct matched pair."""
    pairs = neighborhood_map_clean.select("listing_id", "neighborhood").distinct()
    return pairs.join(docs, pairs["listing_id"] == docs["id"]).select("id", "neighborhood", "tokens")


def neighborhood_vocabulary(docs: DataFrame, neighborhood_map_clean: DataFrame) -> DataFrame:
    """Every matched neighborhood with the sorted union of its listings' tokens.

    Distinct ``(neighborhood, term)`` rows come first, so the shuffle is keyed
    by term as well and only the final, duplicate-free list is gathered.
    """
    matched = _matched_documents(docs, neighborhood_map_clean)
    terms = matched.select("neighborhood", F.explode_outer("tokens").alias("term")).distinct()
    return terms.groupBy("neighborhood").agg(F.array_sort(F.collect_list("term")).alias("terms"))


def _name_term_counts(docs: DataFrame, neighborhood_map_clean: DataFrame) -> DataFrame:
    """``(neighborhood, term, n)``: occurrences of each term in each matched neighborhood."""
    matched = _matched_documents(docs, neighborhood_map_clean)
    exploded = matched.select("neighborhood", F.explode("tokens").alias("term"))
    return exploded.groupBy("neighborhood", "term").agg(F.count("*").alias("n"))


def neighborhood_term_scores(docs: DataFrame, neighborhood_map_clean: DataFrame, name: str) -> DataFrame:
    """``(term, score)`` with score = tf × (B / nb) for one neighborhood's terms.

    The neighborhood's own counts and the number of names using each term
    both come from one ``(neighborhood, term)`` count table, which is written
    out, so the export is tokenised once.
    """
    counts = written_out(_name_term_counts(docs, neighborhood_map_clean), "neighborhood-terms")
    own = counts.where(F.col("neighborhood") == name).select("term", "n")
    require_rows(own, f"neighborhood {name!r} (or it has no listings)")
    total = own.agg(F.sum("n").alias("n_words"))
    nb = counts.groupBy("term").agg(F.count("*").alias("nb"))
    b = neighborhood_count(neighborhood_map_clean)
    scored = own.join(nb, "term").crossJoin(F.broadcast(total)).crossJoin(F.broadcast(b))
    score = (F.col("n") / F.col("n_words")) * (F.col("n_neighborhoods") / F.col("nb"))
    return scored.select("term", score.alias("score"))


def neighborhood_keywords(docs: DataFrame, neighborhood_map_clean: DataFrame, name: str, k: int = 100) -> DataFrame:
    scores = neighborhood_term_scores(docs, neighborhood_map_clean, name)
    return scores.orderBy(F.desc("score"), F.asc("term")).limit(k)


def keywords_for_all_neighborhoods(docs: DataFrame, neighborhood_map_clean: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best terms of every matched neighborhood: ``(neighborhood, rank, term, score)``."""
    counts = written_out(_name_term_counts(docs, neighborhood_map_clean), "neighborhood-terms")
    totals = counts.groupBy("neighborhood").agg(F.sum("n").alias("n_words"))
    nb = counts.groupBy("term").agg(F.count("*").alias("nb"))
    b = neighborhood_count(neighborhood_map_clean)
    scored = counts.join(dealt_anew(totals), "neighborhood").join(dealt_anew(nb), "term").crossJoin(F.broadcast(b))
    score = (F.col("n") / F.col("n_words")) * (F.col("n_neighborhoods") / F.col("nb"))
    w = Window.partitionBy("neighborhood").orderBy(F.desc("score"), F.asc("term"))
    ranked = scored.select("neighborhood", "term", score.alias("score")).withColumn(
        "rank", F.row_number().over(w).cast("bigint")
    )
    return ranked.where(F.col("rank") <= k).select("neighborhood", "rank", "term", "score")


# What each query returns, restated in DuckDB SQL over the raw tables.

_BASE = {"clean_listings": q.CLEAN_LISTINGS, "clean_map": q.CLEAN_MAP}

NEIGHBORHOOD_MEMBERS_SQL = q.with_ctes(
    "SELECT DISTINCT listing_id FROM clean_map WHERE neighborhood = {name}", clean_map=q.CLEAN_MAP
)

LISTINGS_IN_NEIGHBORHOOD_SQL = q.with_ctes(
    "SELECT id, name, city FROM clean_listings WHERE id IN "
    "(SELECT listing_id FROM clean_map WHERE neighborhood = {name})",
    **_BASE,
)

LISTINGS_WITH_NEIGHBORHOOD_SQL = q.with_ctes(
    "SELECT l.id, p.neighborhood, l.city FROM (SELECT DISTINCT listing_id, neighborhood FROM clean_map) p "
    "JOIN clean_listings l ON l.id = p.listing_id",
    **_BASE,
)

NEIGHBORHOOD_COUNT_SQL = q.with_ctes(
    "SELECT count(DISTINCT neighborhood) AS n_neighborhoods FROM clean_map", clean_map=q.CLEAN_MAP
)

_MEMBERS = "SELECT * FROM {docs} WHERE id IN (SELECT listing_id FROM clean_map WHERE neighborhood = {name})"

NEIGHBORHOOD_DOCUMENT_SQL = q.with_ctes(
    "SELECT {name} AS neighborhood, string_agg(normalized, ' ' ORDER BY id) AS document FROM members",
    **_BASE,
    norm=f"SELECT id, {q.normalize('description')} AS normalized FROM clean_listings",
    members=_MEMBERS.replace("{docs}", "norm"),
)

_LDOCS = {**_BASE, "docs": q.TOKENS, "members": _MEMBERS.replace("{docs}", "docs")}

NEIGHBORHOOD_WORD_TOTAL_SQL = q.with_ctes(
    "SELECT {name} AS neighborhood, CAST(sum(len(tokens)) AS BIGINT) AS n_words FROM members", **_LDOCS
)

_MEMBER_COUNTS = "SELECT term, count(*) AS n FROM (SELECT unnest(tokens) AS term FROM members) GROUP BY term"

NEIGHBORHOOD_TERM_FREQUENCY_SQL = q.with_ctes(
    "SELECT term, n, n / (SELECT sum(n) FROM counts) AS tf FROM counts", **_LDOCS, counts=_MEMBER_COUNTS
)

_PAIRS = "SELECT DISTINCT p.listing_id AS id, p.neighborhood FROM clean_map p JOIN docs d ON d.id = p.listing_id"
_NAME_TERMS = "SELECT DISTINCT p.neighborhood, unnest(d.tokens) AS term FROM pairs p JOIN docs d ON d.id = p.id"

NEIGHBORHOOD_VOCABULARY_JOB_SQL = q.with_ctes(
    """
SELECT p.neighborhood,
       list_sort(list_distinct(flatten(list(d.tokens)))) AS terms
FROM pairs p JOIN docs d ON d.id = p.id
GROUP BY p.neighborhood
""",
    parsed=q.PARSED_LINES,
    clean_map=q.CLEAN_MAP,
    docs=f"SELECT id, {q.tokens('description')} AS tokens FROM parsed",
    pairs=_PAIRS,
)

_NB_SCORES = """
SELECT c.term, (c.n / (SELECT sum(n) FROM counts)) * ((SELECT count(DISTINCT neighborhood) FROM clean_map) / nb.nb) AS score
FROM counts c JOIN (SELECT term, count(*) AS nb FROM name_terms GROUP BY term) nb ON nb.term = c.term
"""

NEIGHBORHOOD_KEYWORDS_JOB_SQL = q.with_ctes(
    "SELECT term, score FROM scores ORDER BY score DESC, term LIMIT {k}",
    parsed=q.PARSED_LINES,
    clean_map=q.CLEAN_MAP,
    docs=f"SELECT id, {q.tokens('description')} AS tokens FROM parsed",
    members=_MEMBERS.replace("{docs}", "docs"),
    counts=_MEMBER_COUNTS,
    pairs=_PAIRS,
    name_terms=_NAME_TERMS,
    scores=_NB_SCORES,
)

KEYWORDS_FOR_ALL_NEIGHBORHOODS_SQL = q.with_ctes(
    """
SELECT neighborhood, rank, term, score FROM (
  SELECT neighborhood, term, score,
         row_number() OVER (PARTITION BY neighborhood ORDER BY score DESC, term) AS rank
  FROM (
    SELECT c.neighborhood, c.term,
           (c.n / t.n_words) * ((SELECT count(DISTINCT neighborhood) FROM clean_map) / nb.nb) AS score
    FROM counts c
    JOIN (SELECT neighborhood, sum(n) AS n_words FROM counts GROUP BY neighborhood) t ON t.neighborhood = c.neighborhood
    JOIN (SELECT term, count(*) AS nb FROM counts GROUP BY term) nb ON nb.term = c.term
  )
) WHERE rank <= {k}
""",
    **_BASE,
    docs=q.TOKENS,
    pairs=_PAIRS,
    counts="SELECT neighborhood, term, count(*) AS n FROM "
    "(SELECT p.neighborhood, unnest(d.tokens) AS term FROM pairs p JOIN docs d ON d.id = p.id) GROUP BY 1, 2",
)
