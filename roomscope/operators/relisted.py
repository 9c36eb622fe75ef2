"""Homes that are advertised under several listing ids.

Two listings match if they lie close together and their descriptions use
nearly the same words; a home's listings are connected by matches.

Two sets of words of which a share ``s`` is common must have a word in common
among the rarest ``(1 - s)`` of each. Only listings that share such a word, in
the same part of town, are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomscope import checksql as q
from roomscope.functions.text import normalize_text, tokenize
from roomscope.operators.components import connected_components
from roomscope.operators.places import distance_sql, located, pairs_within
from roomscope.session import dealt_anew, written_out


def _shared_words(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b))


def _with_rare_words(homes: DataFrame, share: float) -> DataFrame:
    """``(id, word)``: the words of which two sets that match must have one in common."""
    words = homes.select("id", F.explode("words").alias("word"))
    uses = words.groupBy("word").agg(F.count("*").alias("uses"))
    ranked = words.join(dealt_anew(uses), "word").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("words"))
    n = F.size("words")
    # The slack keeps a product that is whole, but for rounding, from counting as the next number.
    rare = (n - F.ceil(share * n - 1e-9) + 1).cast("int")
    return ranked.select("id", F.explode(F.slice("words", F.lit(1), rare)["word"]).alias("word"))


def matching_listings(listings: DataFrame, km: float, share: float) -> DataFrame:
    """Links ``(a, b)`` that connect all listings less than ``km`` apart whose words agree to ``share`` or more."""
    words = F.array_distinct(tokenize(normalize_text("description"), drop_empty=True)).alias("words")
    described = located(listings, "description").select("id", "latitude", "longitude", words).where(F.size("words") > 0)
    described = described.withColumn("text", F.sha2(F.array_join(F.array_sort("words"), " "), 256))
    described = written_out(described, "described")
    # Listings with the same words at the same place are compared as one.
    spot = ["text", "latitude", "longitude"]
    firsts = described.groupBy(*spot).agg(F.min("id").alias("first"))
    copies = described.join(dealt_anew(firsts), spot).select(F.col("first").alias("a"), F.col("id").alias("b"))
    homes = written_out(described.join(firsts, described["id"] == firsts["first"], "left_semi"), "homes")

    rare = _with_rare_words(homes, share).join(homes.select("id", "latitude", "longitude", F.size("words").alias("n")), "id")
    rare = written_out(rare, "rare-words")
    close = pairs_within(rare, rare, km, on=("word",)).where("id < other_id")
    close = close.where(F.least("n", "other_n") >= share * F.greatest("n", "other_n") - 1e-9)
    pairs = close.select(F.col("id").alias("a"), F.col("other_id").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(homes.select(F.col("id").alias(side), F.col("words").alias(f"words_{side}")), side)
    common = _shared_words(F.col("words_a"), F.col("words_b"))
    match = common / (F.size("words_a") + F.size("words_b") - common) >= share
    return pairs.where(match).select("a", "b").union(copies.where("a <> b"))


def relisted_homes(listings: DataFrame, km: float = 0.2, share: float = 0.8) -> DataFrame:
    """``(id, home_id, n_listings)`` of every listing whose home has others; a home is named by its lowest id."""
    members = connected_components(matching_listings(listings, km, share))
    members = members.select(F.col("node").alias("id"), F.col("component").alias("home_id"))
    sizes = members.groupBy("home_id").agg(F.count("*").alias("n_listings"))
    return members.join(dealt_anew(sizes), "home_id").select("id", "home_id", "n_listings")


_COMMON = "len(list_intersect(a.words, b.words))"

RELISTED_HOMES_SQL = (
    "WITH RECURSIVE "
    + q.with_ctes(
        """
SELECT id, home_id, count(*) OVER (PARTITION BY home_id) AS n_listings
FROM (SELECT a AS id, min(b) AS home_id FROM reached GROUP BY a)
""",
        parsed=q.PARSED_LINES,
        described=f"""
SELECT id, latitude, longitude, list_distinct(list_filter({q.tokens('description')}, lambda w: w <> '')) AS words
FROM parsed WHERE latitude IS NOT NULL AND longitude IS NOT NULL""",
        links=f"""
SELECT a.id AS a, b.id AS b FROM described a, described b
WHERE a.id <> b.id AND abs(a.latitude - b.latitude) < 0.1 AND len(a.words) > 0 AND {distance_sql('a', 'b')} < {{km}}
  AND {_COMMON} / (len(a.words) + len(b.words) - {_COMMON}) >= {{share}}""",
        reached="SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a",
    ).removeprefix("WITH ")
)
