"""Corpus operators against brute force, on small rows that include odd ones.

All texts are made up for these tests.
"""

import hashlib
import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from roomscope.llm import (
    exact_dedup,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    repeated_text,
    source_mix,
    token_rollup,
    top_k_search,
    warc_archive,
)

WORDS = "river stone cloud lamp quiet garden seven paper north winter glass road".split()


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(5)
    base = [" ".join(chance.choices(WORDS, k=n)) for n in (3, 40, 60, 200)]
    near = base[3].split()
    near[100] = "changed"
    return [None, "", "  \n", *base, base[1].upper(), " ".join(near), "ab" * 120, base[2] + " " + base[1], "é" * 70 + base[1]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # An extra column has a name that results use, too.
    rows = [(i, t, "en", None if i % 3 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, component_id string")


def test_exact_copies_and_colliding_digests(documents, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault((text or "").lower(), []).append(i)
    expected = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    weak = lambda text: F.length(text).cast("string")  # many different texts share this digest
    for digest in (exact_dedup.sha256_hex, weak):
        found = exact_dedup.find_copies(documents, digest).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected


def test_exact_copies_match_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    found = exact_dedup.document_copies(spark, folder)
    assert sorted(map(tuple, found.collect())) == sorted(con.execute(exact_dedup.DOCUMENT_COPIES_SQL).fetchall())


def test_archives_match_sql_and_stream_large_payloads(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
    found = [tuple(r) for r in warc_archive.page_records(spark, folder).collect()]
    assert sorted(found, key=str) == sorted(con.execute(warc_archive.PAGE_RECORDS_SQL).fetchall(), key=str)

    html = ["é\r\n\r\nWARC/1.1\r\n" * 50, None, "é\r\n\r\nWARC/1.1\r\n" * 50]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").withColumn("url", F.lit("a\nb"))
    out = f"file://{tmp_path}/archives"
    chunks = warc_archive.read_archives(warc_archive.archive_pages(pages, out), out, chunk_bytes=64).collect()
    first = sorted((r for r in chunks if r["record_id"] == "0"), key=lambda r: r["chunk_no"])
    assert b"".join(r["data"] for r in first) == html[0].encode() and len(first) > 10
    assert first[-1]["sha256_so_far"] == hashlib.sha256(html[0].encode()).hexdigest()
    assert {r["record_id"]: r["refers_to"] for r in chunks} == {"0": None, "1": None, "2": "0"}


def test_each_page_row_gives_one_record(spark, tmp_path):
    shared, other = "shared " * 30, "other " * 30
    rows = [(1, shared), (2, shared), (3, other), (None, shared), (None, "short"), (3, "a second text of one id")] * 2
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("url", F.lit("a"))
    con = duckdb.connect()
    con.execute("CREATE TABLE pages (page_id BIGINT, html VARCHAR)")
    con.executemany("INSERT INTO pages VALUES (?, ?)", rows)
    out = f"file://{tmp_path}/archives"
    found = warc_archive.records_of(warc_archive.read_archives(warc_archive.archive_pages(pages, out), out, with_data=False))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(con.execute(warc_archive.PAGE_RECORDS_SQL).fetchall(), key=str)


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_similar_sets_are_linked(documents, texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for _ in group:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_duplicates.near_duplicate_groups(documents, size, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == dict(enumerate(zip(map(len, sets), group)))


def test_near_copies_are_linked_when_every_row_is_repeated(spark):
    chance = random.Random(8)
    rows = []
    for group in range(12):
        words = [f"w{chance.randrange(10**6)}" for _ in range(120)]
        rows += [(2 * group, " ".join(words)), (2 * group + 1, " ".join([*words[:-1], "changed"]))]
    documents = spark.createDataFrame(rows * 2, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(documents, 5, 80).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == sorted((i, i // 2 * 2) for i, _ in rows * 2)


def test_chain_of_revisions_is_one_group(spark):
    chance = random.Random(9)
    words = [f"w{chance.randrange(10**6)}" for _ in range(300)]
    rows = []
    for i in range(50):  # each version changes a little; the last has nothing in common with the first
        rows.append((i + 7, " ".join(words)))
        words[6 * i : 6 * i + 6] = [f"v{i}_{j}" for j in range(6)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r["component_id"] for r in found} == {7} and len(found) == 50


def test_repeated_bytes_are_cut(documents, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            window = data[at : at + 100]
            gone.update(range(at, at + 100) if window in seen else ())
            seen.add(window)
        kept = bytes(b for at, b in enumerate(data) if at not in gone)
        expected[i] = (len(data), len(gone), sum(at - 1 not in gone for at in gone), kept)
    found = repeated_text.cut_repeats(documents).collect()
    assert {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in found} == expected


def test_best_items_with_ties_and_unusable_vectors(spark):
    chance = np.random.default_rng(3)
    vectors = [v.tolist() for v in chance.integers(-3, 4, (120, 6)) / 2]
    vectors[7], vectors[8], vectors[9] = None, [None] * 6, [float("nan")] * 6
    items = spark.createDataFrame(list(enumerate(vectors)), "id long, v array<double>")
    items = items.select("id", top_k_search.integer_weights("v").alias("weights"))
    usable = {i: np.floor(np.array(v) * 256).astype(int) for i, v in enumerate(vectors) if i not in (7, 8, 9)}
    expected = []
    for q in (i for i in usable if i % 10 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, top_k_search.exact_top_k(items.where("id % 10 = 0"), items, 5).collect())) == expected


def test_blocks_of_vectors_are_not_broadcast(spark):
    items = spark.range(300).selectExpr("id", "array(id % 7, id % 5 - 2, 0) AS weights")
    found = top_k_search.exact_top_k(items.where("id % 50 = 0"), items, 5)
    assert len(found.collect()) == 30
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    tested = language_id.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right = tested.where("lang = lang_pred").count()
    assert right >= 0.95 * tested.count() > 0


def test_text_without_letters_has_no_language(documents):
    model = language_id.learn_languages(documents)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_languages(documents, model).collect()}
    assert [found[i] for i in range(4)] == ["und", "und", "und", "en"]
    assert language_id.learn_languages(documents.limit(0)).predict(["text"])[0] == ["und"]


def test_packing_fills_sequences_without_gaps():
    lengths = np.random.default_rng(1).integers(1, 101, 3000)
    sequence, offset = packing.pack_lengths(lengths, 100)
    order = np.lexsort((offset, sequence))
    at = 0
    for i, before in zip(order, [None, *order[:-1]]):
        at = at + lengths[before] if before is not None and sequence[before] == sequence[i] else 0
        assert offset[i] == at and at + lengths[i] <= 100
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 100


def test_packing_replaces_a_piece_by_several_shorter_ones():
    sequence, _ = packing.pack_lengths(np.array([2500] * 2 + [1500] * 2 + [1096] + [798] * 4), 4096)
    assert sequence.max() + 1 == 3


def test_search_finds_the_least_waste():
    chance = random.Random(4)
    for _ in range(300):
        lengths = [chance.randint(5, 60) for _ in range(chance.randint(1, 9))]
        room = chance.randint(1, 120)
        reached = {0}
        for length in lengths:
            reached |= {r + length for r in reached if r + length <= room}
        found = packing._Shelf(np.array(lengths)).complete(room, budget=10**6)
        assert sum(found) == max(reached) and all(found.count(f) <= lengths.count(f) for f in found)


def test_word_table_gives_the_tokenizers_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    table = packing.WordTable(tokenizer)
    for text in [*texts, "It's (NOT) 12,5% — l'été; Σίσυφος's!! a\x1cb　c", "...'s--x'", "EVİ. evi\u0307. \u0958! \uFB1D,"]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(table.ids(text), dtype="<u4").tolist() == ids


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 17), f"s{i % 4}" if i % 5 else None) for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mix.mix_sources(documents)
    found = mix.join(documents, "doc_id").groupBy("source").agg(
        F.sum("taken"), F.first("target"), F.first("source_size"), F.max(F.col("taken") - 2 * F.col("size"))
    ).collect()
    sizes = sum(len(t.split()) for _, t, _ in rows)
    assert sum(r[2] for r in found) == pytest.approx(1.5 * sizes)
    for _, taken, target, size, over in found:
        assert abs(taken - target) <= 17 and target <= 2 * size and over <= 0
    assert source_mix.mix_sources(documents.limit(0)).count() == 0


def test_rollup_takes_each_batch_once(spark, tmp_path):
    schema = "source string, lang string, tokenizer string, n_tokens long"
    old = spark.createDataFrame([("a", "en", "v1", 10), ("a", "en", "v1", 5), (None, None, "v1", None)], schema)
    new = spark.createDataFrame([("a", "en", "v2", 7)], schema)
    rollup = token_rollup.TokenRollup(spark, str(tmp_path))
    for _ in range(2):
        rollup.commit("load", token_rollup.inserts(old))
    rollup.commit("revise", token_rollup.revisions(old.where("n_tokens = 10"), new))
    rollup.commit("delete", token_rollup.deletes(old.where("source IS NULL")))
    assert sorted(map(tuple, rollup.totals().collect())) == [("a", "en", "v1", 1, 5), ("a", "en", "v2", 1, 7)]


def test_rollup_without_commits_and_after_one_that_broke_off(spark, tmp_path):
    rollup = token_rollup.TokenRollup(spark, str(tmp_path / "rollup"))
    assert rollup.totals().collect() == []
    counts = spark.createDataFrame([("a", "en", "v1", 10)], "source string, lang string, tokenizer string, n_tokens long")
    broken = counts.withColumn("n_tokens", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        rollup.commit("load", token_rollup.inserts(broken))
    assert rollup.totals().collect() == []
    rollup.commit("load", token_rollup.inserts(counts))
    with pytest.raises(Exception, match="stopped"):
        rollup.commit("more", token_rollup.inserts(broken))
    rollup.commit("load", token_rollup.inserts(broken))  # delivered before
    assert [tuple(r) for r in rollup.totals().collect()] == [("a", "en", "v1", 1, 10)]


def test_license_notices(spark):
    texts = [
        "Released UNDER the MIT-License. cc by nc cc by nc", None, "under the license",
        "Permission is hereby granted, free of charge, to any person getting a copy of this software",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: r["spans"] for r in license_scan.find_notices(rows.union(rows.limit(0))).collect()}
    assert sorted(p for s in spans[0] for p in s["places"]) == [1, 5, 8]
    assert [spans[1], spans[2]] == [[], []]
    assert [s["label"] for s in spans[3]] == ["mit"] and not spans[3][0]["exact"]


def test_usual_license_headers_and_their_neighbours(spark):
    gpl = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
        " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    texts = {
        gpl.format("", 3): ["gpl-3"],
        gpl.format("", 2): [],
        gpl.format("Lesser ", 3): [],
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["cc-by-nc"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": [],
        "Licensed under the Creative Commons Attribution License": [],
        "Licensed under the Apache Software License, Version 2.0": ["apache-2"],
        "Licensed under the Apache Licence, Version 2.0": ["apache-2"],
        "Licensed under the Apache License 2.0": ["apache-2"],
        "Licensed under the Apache License, Version 1.1": [],
        "Licensed under the Example License, Version 2.0": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: sorted({s["label"] for s in r["spans"]}) for r in license_scan.find_notices(rows).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
