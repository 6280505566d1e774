"""WARC archives of crawled pages, written and read as streams.

Writing: every task writes its rows into one compressed archive.  Pages with the
same payload are stored once; later ones are revisit records that refer to the
first.  Reading: a record comes back as rows of a chunked table, each with the
record's id, a chunk number and the digest of the payload so far, so that no
task ever holds a whole record.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txlake.session import materialize, read_table, scratch_dir

CHUNK = 1 << 20
SHARED_FROM = 100  # payload bytes from which equal payloads are stored once
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_type string, page_id long, url string, refers_to long, chunk long, start long, data binary, "
          "digest string, last boolean, payload_bytes long")


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that every executor reaches: shared mounts, HDFS and object stores."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def revisits(pages: DataFrame, folder: str) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages whose payload a page with a smaller id already has.

    Only ids and digests are shuffled.  Payloads under 100 bytes are never
    shared, and a page without an id refers to none.
    """
    sizes = materialize(pages.where(F.octet_length("payload") >= SHARED_FROM)
                        .select("page_id", F.sha2("payload", 256).alias("digest")), f"{folder}/digests")
    first = sizes.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return sizes.join(first, "digest").where("page_id != refers_to").distinct()


def write_record(out: BinaryIO, page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, date: str) -> None:
    """One gzip member per record, so that readers can start at any of them."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = memoryview(payload if refers_to is None else b"")
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    member = zlib.compressobj(3, zlib.DEFLATED, 31)
    out.write(member.compress("\r\n".join(["WARC/1.1", *head, "", ""]).encode() + http))
    for at in range(0, len(body), CHUNK):
        out.write(member.compress(body[at:at + CHUNK]))
    out.write(member.compress(b"\r\n\r\n") + member.flush())


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; returns ``file`` and ``records`` of each archive.

    A NULL html is an empty payload.  A task that is run again writes a file of
    its own, and only files of finished tasks are listed.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    whole = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    known = revisits(whole, folder)
    records = whole.withColumn("digest", F.sha2("payload", 256)).join(known, ["page_id", "digest"], "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, written = TaskContext.get(), 0
        store, root = filesystem(folder)
        store.create_dir(f"{root}/archives", recursive=True)
        name = f"archives/{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*batch.columns):
                    page_id, url, payload, digest, refers_to = (v.as_py() for v in row)
                    write_record(out, page_id, url, payload, digest, refers_to, date)
                    written += 1
        yield pa.RecordBatch.from_pydict({"file": [f"{folder}/{name}"], "records": [written]})

    ordered = records.select("page_id", "url", "payload", "digest", "refers_to")
    return materialize(ordered.mapInArrow(run, "file string, records long").where("records > 0"), f"{folder}/written")


def headers(stream: BinaryIO) -> dict[str, str]:
    """Header lines up to the blank line; names in lower case."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.lower()] = value.strip()
    return found


def page_number(record_id: str | None) -> int | None:
    digits = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_records(stream: BinaryIO, chunk_bytes: int, with_data: bool) -> Iterator[tuple]:
    """Rows of the chunked record table; an empty payload is one empty chunk."""
    while line := stream.readline():
        if not line.strip():
            continue
        warc = headers(stream)
        left = int(warc["content-length"])
        begin = stream.tell()
        stream.readline()
        http = headers(stream)
        left -= stream.tell() - begin
        kind, refers_to = warc["warc-type"], page_number(warc.get("warc-refers-to"))
        about = (kind, page_number(warc["warc-record-id"]), warc["warc-target-uri"], refers_to)
        if kind == "revisit":
            yield (*about, 0, 0, None, warc["warc-payload-digest"].removeprefix("sha256:"), True, int(http["content-length"]))
            continue
        digest, number, start = hashlib.sha256(), 0, 0
        while number == 0 or left:
            data = stream.read(min(chunk_bytes, left)) if left else b""
            if left and not data:
                raise EOFError("the archive ends within a record")
            left -= len(data)
            digest.update(data)
            yield (*about, number, start, data if with_data else None, digest.hexdigest(), not left, start + len(data))
            number, start = number + 1, start + len(data)


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK, with_data: bool = True) -> DataFrame:
    """The chunked record table of the archives in column ``file``.

    ``payload_bytes`` and ``digest`` cover the payload up to and including the
    chunk, so the row marked ``last`` has those of the whole payload.  A revisit
    is one row without data, with the size and digest of the payload it shares.
    """
    schema = pa.schema([("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("refers_to", pa.int64()),
                        ("chunk", pa.int64()), ("start", pa.int64()), ("data", pa.binary()), ("digest", pa.string()),
                        ("last", pa.bool_()), ("payload_bytes", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (f for batch in batches for f in batch.column("file").to_pylist()):
            store, path = filesystem(file)
            with store.open_input_stream(path, compression=None, buffer_size=CHUNK) as raw, gzip.GzipFile(fileobj=raw) as stream:
                rows, size = [], 0
                for row in read_records(stream, chunk_bytes, with_data):
                    rows.append(row)
                    size += 200 + len(row[6] or b"")
                    if size > 8 * CHUNK:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = archives.select("file")
    return files.repartition(max(files.count(), 1), "file").mapInArrow(run, CHUNKS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and report what each record holds."""
    written = write_archives(read_table(spark, tables_dir, "pages"), scratch_dir(spark, "warc"))
    records = read_archives(written, with_data=False).where("last")
    return records.select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
