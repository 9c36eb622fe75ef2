"""Exact de-duplication of documents with a streaming keyed state.

Texts count as equal when they are identical after lower-casing A to Z. A
stream of ``(digest, doc_id, locator)`` rows keeps one state entry per
digest, on disk and without expiry: the document to keep, where its content
lies, and how many documents share the digest. Text that arrives years later
still meets its first copy. The stream stops when it has read everything and
picks up new files on the next start with the same state folder.

A digest that comes up again is a hit. The full texts of all hits are then
compared byte for byte, so documents whose digests merely collide stay apart.

Defined results: a null text counts as empty; of equal texts the one with
the largest id stays; rows that repeat an id and its text are kept or
dropped together; other columns are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.llm.tables import read_corpus_table
from roomscope.session import apply_recommended_conf, fresh_output_dir


def normalised_text() -> Column:
    return F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def update_digest_state(arrivals: DataFrame, state_path: str, changes_path: str) -> None:
    """Run a stream of ``(digest, doc_id, locator)`` rows into the keyed state.

    Each micro-batch writes the entries that it changed to a folder of its
    own, which a repeated batch overwrites.
    """
    kept = F.max(F.struct("doc_id", "locator")).alias("kept")
    entries = arrivals.groupBy("digest").agg(kept, F.count("*").alias("copies"))

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{changes_path}/batch={batch_id}")

    query = (
        entries.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", state_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_entries(spark: SparkSession, changes_path: str) -> DataFrame:
    """The newest entry of every digest: both of its values only ever grow."""
    return spark.read.parquet(changes_path).groupBy("digest").agg(F.max("kept").alias("kept"), F.max("copies").alias("copies"))


def find_copies(documents: DataFrame, digest: Callable[[Column], Column] = sha256_hex) -> DataFrame:
    """``(doc_id, digest, keep_id, group_size, kept)``, one row per input row."""
    spark = documents.sparkSession
    apply_recommended_conf(spark)
    # Each state partition would otherwise reserve disk space ahead of its few small logs.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    run = fresh_output_dir(spark, "exact-dedup")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    arrivals = documents.select("doc_id", digest(normalised_text()).alias("digest"), F.input_file_name().alias("locator"))
    arrivals.write.parquet(f"{run}/arrivals")
    stream = spark.readStream.schema(f"doc_id {id_type}, digest string, locator string").parquet(f"{run}/arrivals")
    update_digest_state(stream, f"{run}/state", f"{run}/changes")
    try:
        # Written out, so that the join below meets plain rows on both sides and a
        # digest shared by many documents can be split over tasks.
        entries = latest_entries(spark, f"{run}/changes").checkpoint()
    except AnalysisException as e:
        if e.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        return _result(spark.read.parquet(f"{run}/arrivals"), F.col("doc_id"), F.lit(1).cast("long"))  # no rows arrived
    members = spark.read.parquet(f"{run}/arrivals").select("doc_id", "digest").join(entries, "digest")
    found = _result(members, F.col("kept.doc_id"), F.col("copies"))

    hits = members.where("copies > 1").select("doc_id", "digest").distinct()
    texts = documents.join(hits, "doc_id").select("digest", "doc_id", normalised_text().alias("content"))
    different = texts.groupBy("digest", "content").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    collided = different.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest").checkpoint()
    if collided.isEmpty():
        return found
    apart = texts.join(collided, "digest").join(different, ["digest", "content"])
    return found.join(collided, "digest", "left_anti").select(*found.columns).unionByName(
        _result(apart, F.col("keep_id"), F.col("group_size"))
    )


def _result(rows: DataFrame, keep_id: Column, group_size: Column) -> DataFrame:
    kept = F.coalesce(F.col("doc_id") == keep_id, F.lit(True))
    return rows.select("doc_id", "digest", keep_id.alias("keep_id"), group_size.alias("group_size"), kept.alias("kept"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    found = find_copies(read_corpus_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


# The same result in DuckDB SQL.
DOCUMENT_COPIES_SQL = """
WITH d AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS h
    FROM documents
)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, h AS text_sha256
FROM d WINDOW g AS (PARTITION BY h)
"""
