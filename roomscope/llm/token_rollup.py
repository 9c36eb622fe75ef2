"""Token totals per source, language and tokenizer version, kept by deltas.

Totals are never recounted. Every batch of changes holds inserted documents,
deleted ones and ones whose count was revised; each is a signed number of
documents and tokens. A batch is summed up per group, written aside and then
committed by renaming its folder to the name of the batch. So readers see a
batch whole or not at all, a commit that breaks off leaves the totals as they were,
and a repeated delivery changes nothing. The totals are the sum of all
committed batches. One writer commits at a time.

Defined results: a null source, language or text count is a group of its own
or 0 tokens; a batch without changes commits nothing but its name; groups
whose documents have all been deleted drop out of the totals, which have no rows
before the first commit.
"""

from __future__ import annotations

import base64
import os
import re
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.llm.tables import in_small_batches, read_corpus_table
from roomscope.session import fresh_output_dir

GROUP = ["source", "lang", "tokenizer"]
TOTALS_SCHEMA = "source string, lang string, tokenizer string, n_docs long, n_tokens long"

TOKENIZER = "byte_bpe_50k"
# How the vocabulary's training data was split into words.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[str, object] = {}  # Python workers outlive a task


def token_counts(documents: DataFrame, ranks_file: str, tokenizer: str = TOKENIZER) -> DataFrame:
    """``(doc_id, source, lang, tokenizer, n_tokens)`` of every document's whole text."""
    with open(ranks_file, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        if tokenizer not in _encoders:
            import tiktoken

            lines = map(bytes.split, ranks.value.splitlines())
            table = {base64.b64decode(token): int(rank) for token, rank in lines}
            _encoders[tokenizer] = tiktoken.Encoding(tokenizer, pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        encode = _encoders[tokenizer].encode_ordinary
        n_tokens = [len(encode(text or "")) for text in batch.column("text").to_pylist()]
        kept = {name: batch.column(name) for name in ("doc_id", "source", "lang")}
        return pa.RecordBatch.from_pydict(kept | {"tokenizer": [tokenizer] * len(n_tokens), "n_tokens": n_tokens})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, source string, lang string, tokenizer string, n_tokens long"
    return documents.select("doc_id", "source", "lang", "text").mapInArrow(in_small_batches(work), schema)


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add documents with their ``n_tokens``."""
    return counts.select(*GROUP, F.lit(1).alias("docs"), F.coalesce("n_tokens", F.lit(0)).cast("long").alias("tokens"))


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take documents out again, with the counts they went in with."""
    added = inserts(counts)
    return added.select(*GROUP, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens"))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents whose count, source, language or tokenizer version is new."""
    return deletes(before).unionByName(inserts(after))


class TokenRollup:
    """The totals in a folder shared by the cluster."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder.rstrip("/")

    def _path(self, name: str):
        """A path in the rollup's folder and the file system that holds it."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        return path, path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def commit(self, batch_id: str, changes: DataFrame) -> None:
        """Apply a batch of changes once, however often it is delivered."""
        if not re.fullmatch(r"[\w.-]+", batch_id):
            raise ValueError(f"a batch name may hold letters, digits, '_', '.' and '-' only: {batch_id!r}")
        committed, files = self._path(f"batch={batch_id}")
        if files.exists(committed):
            return
        aside = f"_unfinished-{uuid.uuid4().hex}"
        summed = changes.groupBy(*GROUP).agg(F.sum("docs").alias("n_docs"), F.sum("tokens").alias("n_tokens"))
        summed.write.parquet(f"{self._folder}/{aside}")
        if not files.rename(self._path(aside)[0], committed):
            raise RuntimeError(f"batch {batch_id} could not be committed")

    def totals(self) -> DataFrame:
        """``(source, lang, tokenizer, n_docs, n_tokens)`` over all committed batches."""
        every, files = self._path("batch=*")
        if not files.globStatus(every):
            return self._spark.createDataFrame([], TOTALS_SCHEMA)
        batches = self._spark.read.schema(TOTALS_SCHEMA).parquet(f"{self._folder}/batch=*")
        summed = batches.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return summed.where("n_docs <> 0 OR n_tokens <> 0")


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents, loaded into a new rollup as its first batch."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], f"{TOKENIZER}.tiktoken")
    rollup = TokenRollup(spark, fresh_output_dir(spark, "token-rollup"))
    rollup.commit("first-load", inserts(token_counts(read_corpus_table(spark, data_dir, "documents"), ranks_file)))
    return rollup.totals()
