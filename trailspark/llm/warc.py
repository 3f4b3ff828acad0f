"""Write web pages to WARC archives and read them back through a two-level capture index.

Archives hold one gzip member per record.  A payload that occurs again is
written once; later records revisit the first.  Captures are sorted by their
URL with the host reversed and cut into compressed blocks; a sparse directory
keeps each block's first key.  To read a capture, search the directory, then
the block, and fetch only the record's own byte range.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_CAPTURES = 1000
CAPTURES = "key string, id string, archive string, offset bigint, length bigint"
DIRECTORY = "first string, last string, shard string, offset bigint, length bigint, captures bigint"
RECORDS = "id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, payload binary"
_URN = "urn:x-page:"


def _files(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))


def sort_key(url: str | None) -> str:
    """``http://www.example.com/a?b`` becomes ``com,example,www)/a?b``; a URL without a host stays as it is."""
    found = re.match(r"[^:/?#]+://([^/?#]*)(.*)", url or "", re.S)
    return ",".join(reversed(found[1].lower().split("."))) + ")" + found[2] if found else url or ""


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(key: str, url: str | None, refers_to: str | None, payload: bytes, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_URN}{key}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <{_URN}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple:
    """A row of ``RECORDS``; a revisit has no payload of its own."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    name = lambda field: fields[field][len(_URN) + 1 : -1] if field in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    return (
        name("WARC-Record-ID"),
        fields.get("WARC-Target-URI"),
        fields["WARC-Type"],
        name("WARC-Refers-To"),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        size,
        None if revisit else payload,
    )


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 256) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), schema, strict=True)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (id, url, html) with ``refers_to``: the smallest id with an equal payload of at least ``min_bytes``, unless it is the row's own."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.withColumn("_digest", F.sha1(payload))
    first = (
        pages.where(F.octet_length(payload) >= min_bytes).groupBy(F.col("_digest").alias("_of")).agg(F.min("id").alias("_first"), F.count("*").alias("_n")).where("_n > 1")
    )
    return pages.join(first, F.col("_digest") == F.col("_of"), "left").select(
        "id", "url", "html", F.when(F.col("_first") != F.col("id"), F.col("_first")).alias("refers_to")
    )


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (id, url, html) below ``folder`` and index them; returns the block directory.

    ``folder`` is a new path that all executors can write to.  Every task attempt writes files of
    its own, and only those of attempts that succeeded are indexed.  A null html is an empty
    payload, a null url gives a record without target, and repeated rows give a record each.  An
    empty table gives an empty directory.
    """
    spark = pages.sparkSession

    def archive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, root = _files(folder)
        files.create_dir(f"{root}/archives", recursive=True)
        name = f"archives/{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        out, at = None, 0

        def rows() -> Iterator[tuple]:
            nonlocal out, at
            for batch in batches:
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                for row in batch.to_pylist():
                    member = _member(_record(row["id"], row["url"], row["refers_to"], (row["html"] or "").encode(), date))
                    out.write(member)
                    yield sort_key(row["url"]), row["id"], name, at, len(member)
                    at += len(member)
            if out:
                out.close()

        yield from _batches(rows(), _arrow(CAPTURES), 4096)

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, root = _files(folder)
        files.create_dir(f"{root}/index", recursive=True)
        name = f"index/{task.partitionId():06d}-{task.taskAttemptId()}.cdx.gz"

        def rows() -> Iterator[tuple]:
            out, at, block = None, 0, []

            def flush() -> tuple:
                nonlocal out, at
                out = out or files.open_output_stream(f"{root}/{name}", compression=None)
                member = _member("\n".join(map(json.dumps, block)).encode())
                out.write(member)
                at += len(member)
                return block[0][0], block[-1][0], name, at - len(member), len(member), len(block)

            for batch in batches:
                for capture in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    block.append(capture)
                    if len(block) == BLOCK_CAPTURES:
                        yield flush()
                        block = []
            if block:
                yield flush()
            if out:
                out.close()

        yield from _batches(rows(), _arrow(DIRECTORY))

    pages = mark_revisits(pages.select("id", "url", "html"), min_revisit_bytes)
    pages = pages.select(F.col("id").cast("string"), "url", "html", F.col("refers_to").cast("string"))
    pages.mapInArrow(archive, CAPTURES).write.parquet(f"{folder}/captures")
    captures = spark.read.schema(CAPTURES).parquet(f"{folder}/captures")
    ordered = captures.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    ordered.mapInArrow(index, DIRECTORY).write.parquet(f"{folder}/directory")
    return spark.read.schema(DIRECTORY).parquet(f"{folder}/directory")


def _read(blocks: DataFrame, folder: str, keys: Sequence[str] | None) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _files(folder)

        def fetch(name: str, ranges: Iterable[tuple[int, int]]) -> Iterator[bytes]:
            with files.open_input_file(f"{root}/{name}") as source:
                for offset, length in ranges:
                    yield zlib.decompress(source.read_at(length, offset), 31)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for b in batch.to_pylist():
                    (block,) = fetch(b["shard"], [(b["offset"], b["length"])])
                    captures = [json.loads(line) for line in block.decode().split("\n")]
                    if keys is not None:
                        found = []
                        for key in keys:
                            at = bisect_left(captures, key, key=lambda c: c[0])
                            while at < len(captures) and captures[at][0] == key:
                                found.append(captures[at])
                                at += 1
                        captures = found
                    by_archive: dict[str, list[tuple[int, int]]] = {}
                    for _, _, archive, offset, length in captures:
                        by_archive.setdefault(archive, []).append((offset, length))
                    for archive, ranges in by_archive.items():
                        yield from map(_parse, fetch(archive, sorted(ranges)))

        yield from _batches(rows(), _arrow(RECORDS), 64)

    return blocks.mapInArrow(run, RECORDS)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record below ``folder``, block by block of the index."""
    blocks = spark.read.schema(DIRECTORY).parquet(f"{folder}/directory")
    return _read(blocks.repartition(spark.sparkContext.defaultParallelism * 4), folder, None)


def lookup(spark: SparkSession, folder: str, urls: Sequence[str]) -> DataFrame:
    """The records captured for a few URLs; only blocks that can hold them are opened."""
    keys = sorted({sort_key(url) for url in urls})
    may_hold = F.lit(False)
    for key in keys:
        may_hold = may_hold | ((F.col("first") <= key) & (F.col("last") >= key))
    return _read(spark.read.schema(DIRECTORY).parquet(f"{folder}/directory").where(may_hold), folder, keys)
