"""WARC archives of web pages with a two-level capture index.

Every page becomes one record, a gzip member of its own, so that it can be
read without the rest of its file.  The index sorts all captures by their URL
key (``com,example,www)/path``), packs them into compressed blocks, and keeps
the first key of each block in a small directory.  A lookup searches the
directory by bisection, opens the blocks it names, and reads the records'
ranges.
"""

from __future__ import annotations

import base64
import gzip
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailroll.llm.shared_files import create, new_folder, open_store, stored

#: Equal payloads from this size on are stored once.
MIN_REVISIT_BYTES = 1000
#: Captures in an index block, and bytes after which a task begins a new archive file.
BLOCK_CAPTURES = 3000
FILE_BYTES = 256 << 20
#: Bytes of a file that are read one after the other, and index blocks for each reading task.
STRETCH_BYTES = 4 << 20
BLOCKS_PER_TASK = 2

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = "key string, page_id long, file string, offset long, bytes long"
_RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def url_key(url: str | None) -> str:
    """The URL with its host reversed and in lower case, without scheme and fragment; URLs of one domain sort together."""
    host, mark, rest = (url or "").partition("://")[2].partition("#")[0].partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + mark + rest


def _record(row: dict, date: str) -> bytes:
    payload = row["html"]
    digest = "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = ["WARC/1.1", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}", f"WARC-Page-ID: {row['page_id']}"]
    if row["url"]:
        head.append("WARC-Target-URI: " + quote(row["url"], safe="%/:=&?~#+!$,;'@()*[]|"))
    if row["refers_to"] is None:
        head.append("WARC-Type: response")
        block += payload
    else:
        head += ["WARC-Type: revisit", f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To-Page-ID: {row['refers_to']}"]
    head += [f"WARC-Payload-Digest: {digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def _parse(data: bytes) -> dict:
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    refers, page = fields.get("WARC-Refers-To-Page-ID"), fields["WARC-Page-ID"]
    return {
        "page_id": None if page == "None" else int(page), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": int(refers) if refers else None, "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload": None if refers else payload,
    }


@dataclass
class Archive:
    """Archive files under ``folder`` and their index: sorted blocks of captures, and each block's first key."""

    spark: SparkSession
    folder: str

    @property
    def blocks(self) -> DataFrame:
        return self.spark.read.schema("part long, block long, first_key string, captures binary").parquet(f"{self.folder}/index")

    def directory(self) -> list[tuple[str, int, int]]:
        """First key, part and block of every index block, in order: one entry for thousands of captures."""
        return sorted(tuple(row) for row in self.blocks.select("first_key", "part", "block").collect())

    def lookup(self, urls: Iterable[str]) -> list[dict]:
        """The records of a few URLs; none for a URL that the archive lacks."""
        directory, wanted = self.directory(), {url_key(url) for url in urls}
        first = [entry[0] for entry in directory]
        named = {directory[i][1:] for key in wanted for i in range(max(0, bisect_left(first, key) - 1), bisect_right(first, key))}
        found = []
        for part, block in sorted(named):
            for row in self.blocks.where((F.col("part") == part) & (F.col("block") == block)).collect():
                found += [capture for capture in _unpack(row["captures"]) if capture["key"] in wanted]
        return [record for batch in _read_ranges(found) for record in batch.to_pylist()]

    def records(self) -> DataFrame:
        """All records, read by the ranges in the index, file by file."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for captures in batch["captures"]:
                    yield pa.RecordBatch.from_pylist(_unpack(captures.as_py()), _schema())

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _read_ranges(batch.to_pylist())

        # A stretch of a file is read by one task, in order.  The number of tasks is set, as the captures are far
        # smaller than what they stand for.
        stretch, tasks = F.floor(F.col("offset") / STRETCH_BYTES), 1 + self.blocks.count() // BLOCKS_PER_TASK
        captures = self.blocks.select("captures").mapInArrow(unpack, _CAPTURE).repartition(tasks, "file", stretch)
        return captures.sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD)


def _write_file(rows: Iterator[dict], name: str, date: str) -> list[dict]:
    """Writes records until the file is full or ``rows`` end; without rows there is no file."""
    captures, offset, out = [], 0, None
    for row in rows:
        out = out or create(name)
        data = _record(row, date)
        out.write(data)
        captures.append({"key": url_key(row["url"]), "page_id": row["page_id"], "file": name, "offset": offset, "bytes": len(data)})
        offset += len(data)
        if offset >= FILE_BYTES:
            break
    if out:
        out.close()
    return captures


def _schema() -> pa.Schema:
    return pa.schema([("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("bytes", pa.int64())])


def _pack(captures: list[dict]) -> bytes:
    with pa.BufferOutputStream() as out:
        with pa.ipc.new_stream(out, _schema()) as stream:
            stream.write_batch(pa.RecordBatch.from_pylist(captures, _schema()))
        return zlib.compress(out.getvalue())


def _unpack(data: bytes) -> list[dict]:
    return pa.ipc.open_stream(zlib.decompress(data)).read_all().to_pylist()


def _read_ranges(captures: list[dict], size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    fields = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])
    name, file, rows, held = None, None, [], 0
    for capture in captures:
        if capture["file"] != name:
            name = capture["file"]
            store, path = open_store(name)
            file = store.open_input_file(path)
        rows.append(_parse(file.read_at(capture["bytes"], capture["offset"])))
        held += len(rows[-1]["payload"] or b"")
        if held > size:
            yield pa.RecordBatch.from_pylist(rows, fields)
            rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, fields)


def write_archive(pages: DataFrame, *, date: str, folder: str | None = None) -> Archive:
    """Writes a record for each row of ``pages(page_id, url, html)`` and the index over them.

    The payload is the page's text in UTF-8, nothing for a null.  Of equal
    payloads of at least ``MIN_REVISIT_BYTES``, the one with the largest
    ``page_id`` is stored, as ``response``; the others are ``revisit`` records
    that name it.  Rows that repeat with their id are responses each.  A page
    without URL has the key ``)``.  ``date`` is the capture time that the
    records carry.  Files of tasks that were lost and run again are in no index.
    """
    spark = pages.sparkSession
    folder = folder or new_folder(spark, "web-archive")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("html"),
    ).withColumn("digest", F.sha1("html")).withColumn("size", F.octet_length("html"))
    kept = stored(
        rows.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest", "size")
        .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    refers = F.when(F.col("page_id") != F.col("kept"), F.col("kept"))
    rows = rows.join(kept, ["digest", "size"], "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        # Captures are passed on once their file is complete.
        while captures := _write_file(rows, f"{folder}/archive/{uuid.uuid4().hex}.warc.gz", date):
            yield pa.RecordBatch.from_pylist(captures, _schema())

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, held = TaskContext.get().partitionId(), 0, []

        def packed(captures: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"part": part, "block": block, "first_key": captures[0]["key"], "captures": _pack(captures)}])

        for batch in batches:
            held += batch.to_pylist()
            while len(held) >= BLOCK_CAPTURES:
                yield packed(held[:BLOCK_CAPTURES])
                held, block = held[BLOCK_CAPTURES:], block + 1
        if held:
            yield packed(held)

    captures = stored(rows.mapInArrow(write, _CAPTURE))
    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(index, "part long, block long, first_key string, captures binary").write.parquet(f"{folder}/index")
    return Archive(spark, folder)
