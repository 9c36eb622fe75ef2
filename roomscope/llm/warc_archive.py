"""Write web pages as WARC archives and read them back in chunks.

Payloads travel as a chunked record table: one row per record identifier and
chunk number, with a bounded number of bytes. Writing and reading stream
these rows, so a payload of any size never has to fit in memory as a whole
outside the table that it comes from. While a record is read, a running
digest is carried from chunk to chunk; the last chunk's digest is that of the
whole payload.

Of records with the same payload only one is written as ``response``; the
others are ``revisit`` records that point to it. Payloads below a minimum
size are always written in full.

Archives are gzip files with one member per record. Each task writes files
with new names and reports them in a manifest, which alone says what belongs
to the archive: files of failed or repeated attempts are never read.

Defined results: a null payload counts as empty; of equal payloads the one
with the smallest id is the response; each page row gives one record, also
when its id is null or repeated. Records of one id are told apart by their
archive and their number in it.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomscope.llm.tables import read_corpus_table
from roomscope.session import fresh_output_dir

CHUNK_BYTES = 1 << 20
MIN_SHARED_BYTES = 100
RECORDS_PER_FILE = 20_000

HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
_END = b"\r\n\r\n"

CHUNK_SCHEMA = (
    "path string, record_no long, record_id string, chunk_no int, record_type string, refers_to string, payload_digest string, "
    "n_bytes long, sha256_so_far string, last boolean"
)


def _open(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder that Spark names, and the path there."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = "file://" + folder.removeprefix("file:")
    return FileSystem.from_uri(folder)


def shared_payloads(payloads: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """``(sha256, first)``: payloads of several records, and the id of the response that holds each.

    ``payloads`` holds ``id``, ``size`` and ``sha256`` of each record.
    """
    shared = payloads.where(F.col("size") >= min_shared_bytes)
    firsts = shared.groupBy("sha256").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Written out, so that a payload shared by many records can be split over tasks in a join.
    return firsts.select("sha256", "first").checkpoint()


def chunked(payload: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """The slices of a binary column, at least one."""
    last = F.greatest(F.octet_length(payload) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last, F.lit(chunk_bytes)), lambda at: F.substring(payload, at + 1, F.lit(chunk_bytes)))


def _header(row: dict, size: int) -> bytes:
    kind = "response" if row["refers_to"] is None else "revisit"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:record:{row['record_id'] or ''}>",
        # Line breaks in an address would end the header early.
        f"WARC-Target-URI: {'%0A'.join((row['url'] or '').splitlines())}",
        f"WARC-Date: {row['date']}",
        f"WARC-Payload-Digest: sha256:{row['sha256']}",
        f"Content-Type: application/http; msgtype=response",
        f"Content-Length: {size}",
    ]
    if kind == "revisit":
        lines.insert(3, f"WARC-Refers-To: <urn:record:{row['refers_to']}>")
        lines.insert(4, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + _END


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write chunk rows as archives and return their manifest ``(path, n_records)``.

    ``records`` holds ``record_id, chunk_no, n_chunks, url, date, sha256, size,
    refers_to, data``; all chunks of a record lie in one partition, in order.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)
        fs.create_dir(root, recursive=True)
        sink, member, path, n = None, None, "", 0
        done: dict[str, list] = {"path": [], "n_records": []}

        def finish() -> None:
            sink.close()
            done["path"].append(path)
            done["n_records"].append(n)

        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk_no"] == 0:
                    if sink is None or n == RECORDS_PER_FILE:
                        if sink is not None:
                            finish()
                        path, n = f"{uuid.uuid4().hex}.warc.gz", 0
                        sink = fs.open_output_stream(f"{root}/{path}", compression=None)
                    member = gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=1, mtime=0)
                    whole = row["refers_to"] is None
                    member.write(_header(row, len(HTTP_HEADER) + (row["size"] if whole else 0)) + HTTP_HEADER)
                if row["refers_to"] is None:
                    member.write(row["data"])
                if row["chunk_no"] == row["n_chunks"] - 1:
                    member.write(_END)
                    member.close()
                    n += 1
        if sink is not None:
            finish()
        yield pa.RecordBatch.from_pydict(done, schema=pa.schema([("path", pa.string()), ("n_records", pa.int64())]))

    return records.mapInArrow(write, "path string, n_records long").checkpoint()


def _read_records(source, path: str, chunk_bytes: int) -> Iterator[dict]:
    """Stream one archive as chunk rows."""
    record_no = -1
    while version := source.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while (line := source.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        left = int(fields["content-length"])
        while (line := source.readline()) not in (b"\r\n", b""):
            left -= len(line)
        left -= len(line)
        digest, number, record_no = hashlib.sha256(), 0, record_no + 1
        name = lambda field: fields.get(field, "").removeprefix("<urn:record:").removesuffix(">") or None
        while True:
            data = source.read(min(left, chunk_bytes))
            if left and not data:
                raise ValueError(f"record {name('warc-record-id')} is cut short")
            left -= len(data)
            digest.update(data)
            yield {
                "path": path, "record_no": record_no,
                "record_id": name("warc-record-id"), "chunk_no": number, "record_type": fields["warc-type"],
                "refers_to": name("warc-refers-to"), "payload_digest": fields["warc-payload-digest"].removeprefix("sha256:"),
                "n_bytes": len(data), "sha256_so_far": digest.hexdigest(),
                "last": left == 0, "data": data,
            }
            number += 1
            if not left:
                break
        if source.read(len(_END)) != _END:
            raise ValueError(f"record {name('warc-record-id')} doesn't end where its length says")


def read_archives(manifest: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The chunked record table of the archives in a manifest, optionally without the bytes."""
    schema = CHUNK_SCHEMA + (", data binary" if with_data else "")
    names = [field.split()[0] for field in schema.split(", ")]
    rows_at_a_time = 1000 if not with_data else max(1, (16 << 20) // chunk_bytes)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _open(folder)

        def packed(rows: list[dict]) -> pa.RecordBatch:
            types = {"chunk_no": pa.int32(), "record_id": pa.string(), "refers_to": pa.string()}
            return pa.RecordBatch.from_pydict({n: pa.array([r[n] for r in rows], type=types.get(n)) for n in names})

        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows = []
            with fs.open_input_stream(f"{root}/{path}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as source:
                for row in _read_records(source, path, chunk_bytes):
                    rows.append(row)
                    if len(rows) == rows_at_a_time:
                        yield packed(rows)
                        rows = []
            if rows:
                yield packed(rows)

    # One file per task: left alone, Spark would put the few rows of a manifest into one.
    files = manifest.select("path").repartition(max(1, manifest.count()))
    return files.mapInArrow(read, schema)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``(page_id, url, html)`` rows as archives in ``folder``; returns the manifest."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    summed = pages.select(
        "page_id", "url", F.octet_length(payload).cast("long").alias("size"), F.sha2(payload, 256).alias("sha256"), payload.alias("payload")
    )
    chunks = (
        summed.join(shared_payloads(summed.withColumnRenamed("page_id", "id")), "sha256", "left")
        .withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first")))
        .select("page_id", "url", "sha256", "size", "refers_to", chunked(F.col("payload")).alias("chunks"))
        .select("*", F.size("chunks").alias("n_chunks"), F.posexplode("chunks").alias("chunk_no", "data"))
    )
    today = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    records = chunks.select(
        F.col("page_id").cast("string").alias("record_id"), "chunk_no", "n_chunks", "url", today.alias("date"), "sha256", "size",
        F.col("refers_to").cast("string").alias("refers_to"), "data",
    )
    return write_archives(records, folder)


def records_of(chunks: DataFrame) -> DataFrame:
    """What each record in a chunked record table holds; a revisit's payload is that of the record it refers to."""
    wholes = chunks.groupBy("path", "record_no").agg(
        F.first("record_id").cast("long").alias("page_id"),
        F.sum("n_bytes").alias("payload_bytes"),
        F.max_by("sha256_so_far", "chunk_no").alias("read_digest"),
        F.first("payload_digest").alias("named_digest"),
        F.first("record_type").alias("record_type"),
        F.first("refers_to").cast("long").alias("refers_to"),
    ).checkpoint()
    responses = wholes.where("refers_to IS NULL").withColumn("payload_digest", F.col("read_digest"))
    held = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = wholes.where("refers_to IS NOT NULL").drop("payload_bytes").withColumnRenamed("named_digest", "payload_digest")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.select(columns).unionByName(revisits.join(held, ["refers_to", "payload_digest"]).select(columns))


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report what each record holds."""
    folder = fresh_output_dir(spark, "warc")
    manifest = archive_pages(read_corpus_table(spark, data_dir, "pages"), folder)
    return records_of(read_archives(manifest, folder, with_data=False))


# The same result in DuckDB SQL.
PAGE_RECORDS_SQL = """
WITH p AS (
    SELECT page_id, octet_length(encode(coalesce(html, ''))) AS n, sha256(coalesce(html, '')) AS h FROM pages
), f AS (SELECT *, min(page_id) OVER (PARTITION BY h) AS first FROM p)
SELECT page_id, n AS payload_bytes, h AS payload_digest,
       CASE WHEN n >= 100 AND page_id <> first THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN n >= 100 AND page_id <> first THEN first END AS refers_to
FROM f
"""
