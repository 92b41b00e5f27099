"""Writing pages to WARC files compressed with a Zstandard dictionary, and reading them back.

A file begins with a frame that plain decompressors skip; it holds a dictionary
built from the file's own first records. Every record follows as a frame of its
own, so a reader with the dictionary can start at any of them. A page whose
payload is also that of another page is written as a revisit record, which
refers to the record with the payload instead of repeating it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.lineage import stored
from sojourn.llm.tables import read
from sojourn.session import run_dir, ship_library

# The number that marks a skippable frame with a dictionary in front of compressed WARC records.
DICTIONARY_MAGIC = 0x184D2A5D
VERSION = b"WARC/1.1"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))


def record_id(key: int, digest: str) -> str:
    """A name for the record of this page and payload, from which key_of gives the page's key back."""
    k, d = f"{key & (1 << 64) - 1:016x}", base64.b32decode(digest).hex()
    return f"<urn:uuid:{k[:8]}-{k[8:12]}-8{d[:3]}-8{d[3:6]}-{k[12:]}{d[6:14]}>"


def key_of(name: str) -> int:
    a, b, _, _, c = name[len("<urn:uuid:") : -1].split("-")
    key = int(a + b + c[:4], 16)
    return key - (1 << 64) if key >> 63 else key


def make_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in fields), f"Content-Length: {len(block)}".encode()]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def page_record(key: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """The record of a page; with `original`, one that revisits the record of the page with that key."""
    kind = "response" if original is None else "revisit"
    fields = [("WARC-Type", kind), ("WARC-Date", date)]
    if key is not None:
        fields.append(("WARC-Record-ID", record_id(key, digest)))
    if url is not None:
        # Signs that can't stand in a header are escaped as in any address.
        fields.append(("WARC-Target-URI", quote(url, safe=PRINTABLE)))
    fields.append(("WARC-Payload-Digest", f"sha1:{digest}"))
    if original is not None:
        fields += [("WARC-Refers-To", record_id(original, digest)), ("WARC-Profile", SAME_PAYLOAD)]
    fields.append(("Content-Type", "application/http;msgtype=response"))
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return make_record(fields, head.encode() + (payload if original is None else b""))


def parse_page(record: bytes) -> dict | None:
    """What a record says of its page, or none for records of other kinds. A damaged payload raises an error."""
    head, rest = record.split(b"\r\n\r\n", 1)
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if version.encode() != VERSION or fields["WARC-Type"] not in ("response", "revisit"):
        return None
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(http.rsplit(b"Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    name, original = fields.get("WARC-Record-ID"), fields.get("WARC-Refers-To")
    if original is None and (len(payload) != size or base32_sha1(payload) != digest):
        raise ValueError(f"the record {name} is damaged")
    return {
        "key": name and key_of(name),
        "url": fields.get("WARC-Target-URI"),
        "payload": payload if original is None else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": original and key_of(original),
    }


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


class WarcWriter:
    """Writes records to an open file, behind a dictionary built from the first of them.

    Records of up to `sample` bytes in all are held back to build it. A few
    short records give no dictionary; the file then has none.
    """

    def __init__(self, file: BinaryIO, size: int = 65_536, sample: int = 4_000_000):
        self.file, self.size, self.sample = file, size, sample
        self.waiting: list[bytes] | None = []
        self.waiting_bytes = self.written = 0

    def add(self, record: bytes) -> None:
        if self.waiting is None:
            self._write(self.compressor.compress(record))
            return
        self.waiting.append(record)
        self.waiting_bytes += len(record)
        if self.waiting_bytes >= self.sample:
            self._begin()

    def finish(self) -> None:
        if self.waiting is not None:
            self._begin()

    def _write(self, data: bytes) -> None:
        self.file.write(data)
        self.written += len(data)

    def _begin(self) -> None:
        waiting, self.waiting = self.waiting, None
        # The builder looks at a record's first part only, so long ones are handed over in pieces.
        pieces = [r[at : at + 32_768] for r in waiting for at in range(0, len(r), 32_768)]
        try:
            dictionary = zstandard.train_dictionary(min(self.size, self.waiting_bytes // 10 + 256), pieces, level=3)
        except zstandard.ZstdError:
            dictionary = None
        options = {"level": 3, "write_checksum": True}
        if dictionary is None:
            self.compressor = zstandard.ZstdCompressor(**options)
        else:
            data = zstandard.ZstdCompressor(level=19).compress(dictionary.as_bytes())
            self._write(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
            self.compressor = zstandard.ZstdCompressor(dict_data=dictionary, **options)
        for record in waiting:
            self._write(self.compressor.compress(record))


def read_records(file: BinaryIO, at_once: int = 1 << 20) -> Iterator[bytes]:
    """All records of an open file, one after the other."""
    head = file.read(8)
    dictionary, rest = None, head
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_MAGIC:
        data = file.read(struct.unpack("<II", head)[1])
        dictionary, rest = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(data)), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    frame, parts = decompressor.decompressobj(), []
    while rest or (rest := file.read(at_once)):
        parts.append(frame.decompress(rest))
        rest = b""
        if frame.eof:
            yield b"".join(parts)
            rest, frame, parts = frame.unused_data, decompressor.decompressobj(), []
    if parts:
        raise ValueError("the file ends within a record")


def write_archive(
    pages: DataFrame, folder: str, date: str, key: str = "page_id", url: str = "url", payload: str = "html",
    least: int = 0,
) -> DataFrame:
    """Write all pages to WARC files in `folder`, and return a table of the files: file, size, n_records.

    Of pages with equal payloads of at least `least` bytes, the one with the
    largest key is a response and the others revisit it. Pages with equal
    payloads and the largest key are responses all, as are those without a key
    if no equal one has one. Null payloads are empty; null addresses are left
    out; other columns are not archived. `date` (such as 2024-05-01T00:00:00Z)
    is the time of all records. Each task writes one file, under a name of its
    own first, so a task that is lost or runs twice leaves the same file. No
    pages give no files. `folder` is a path or URI that all workers reach.
    """
    ship_library(pages.sparkSession)
    rows = pages.select(
        F.col(key).cast("long").alias("key"), F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    copied = rows.where(F.octet_length("payload") >= least).groupBy("sha1").agg(
        F.max("key").alias("original"), F.count("*").alias("n")
    ).where("n > 1").drop("n")
    typed = rows.join(copied, "sha1", "left").select(
        "key", "url", "payload", "sha1",
        F.when(~F.col("original").eqNullSafe(F.col("key")), F.col("original")).alias("original"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, path = FileSystem.from_uri(folder)
        system.create_dir(path)
        name = f"pages-{task.partitionId():06d}.warc.zst"
        part, count = f"{path}/.{name}.{task.taskAttemptId()}", 0
        with system.open_output_stream(part, compression=None) as file:
            writer = WarcWriter(file)
            about = b"format: WARC File Format 1.1\r\n"
            info = [("WARC-Type", "warcinfo"), ("WARC-Date", date), ("WARC-Filename", name)]
            writer.add(make_record([*info, ("Content-Type", "application/warc-fields")], about))
            for batch in batches:
                for k, u, data, sha1, original in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                    writer.add(page_record(k, u, data, base64.b32encode(sha1).decode(), original, date))
                count += batch.num_rows
            if count:
                writer.finish()
        if not count:
            system.delete_file(part)
            return
        system.move(part, f"{path}/{name}")
        yield pa.RecordBatch.from_pylist([{"file": name, "size": writer.written, "n_records": count}])

    return stored(typed.mapInArrow(write, "file string, size long, n_records long"), "page-archive")


def read_archive(files: DataFrame, folder: str, payloads: bool = True, key: str = "page_id") -> DataFrame:
    """All pages of the files that write_archive lists.

    Gives the page's key, url, payload (null for revisits), payload_bytes and
    payload_digest of the whole payload, record_type and refers_to, the key of
    the page that a revisit refers to. Without `payloads` that column is left
    out. Every payload is compared with its digest.
    """
    spark = files.sparkSession
    ship_library(spark)
    names = ["key", "url", *(["payload"] if payloads else []), "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = {"key": pa.int64(), "payload": pa.binary(), "payload_bytes": pa.int64(), "refers_to": pa.int64()}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            held, size = [], 0
            with system.open_input_stream(f"{path}/{name}", compression=None) as file:
                for page in filter(None, map(parse_page, read_records(file))):
                    held.append({n: page[n] for n in names})
                    size += len(page["payload"] or b"") if payloads else 0
                    if len(held) == 2000 or size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
            if held:
                yield pa.RecordBatch.from_pylist(held, schema)

    ddl = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = files.select("file").repartition(tasks).mapInArrow(load, ", ".join(f"{f.name} {ddl[f.type]}" for f in schema))
    return found.withColumnRenamed("key", key)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, and report from the files how each one is stored."""
    folder = run_dir(spark, "archive")
    files = write_archive(read(spark, tables_dir, "pages"), folder, date="2024-01-01T00:00:00Z")
    return read_archive(files, folder, payloads=False).drop("url")
