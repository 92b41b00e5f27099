"""Archives read back by the reader, and by nothing but the file format."""

import base64
import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from sojourn.llm.warc import DICTIONARY_MAGIC, WarcWriter, key_of, read_archive, read_records, record_id, write_archive

DATE = "2024-05-01T00:00:00Z"
PAGE = "<html><body><p>The heron stood in shallow water.</p>\r\n\r\n<p>WARC/1.1 é 中文 {}</p></body></html>"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages():
    rows = [(i, f"http://example.com/{i}?q=ü x\n", PAGE.format(i % 40)) for i in range(300)]
    rows += [(1000 + i, None, None if i % 2 else "") for i in range(5)]
    rows += [(2000, "http://example.com/long", PAGE.format("long " * 200_000)), (-5, "", "x"), (-5, "", "x"), (-9, "", "x")]
    return rows + [(None, "u", "only here"), (None, "u", "x"), (None, "v", "two without key"), (None, "v", "two without key")]


def test_pages_come_back_with_copies_as_revisits(spark, pages, tmp_path):
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("sha1", F.lit("old"))
    files = write_archive(frame.repartition(3), str(tmp_path), DATE)
    assert files.agg(F.sum("n_records")).collect()[0][0] == len(pages)
    largest = {}
    for key, _, html in pages:
        if key is not None:
            largest[html or ""] = max(key, largest.get(html or "", key))
    expected = []
    for key, _, html in pages:
        text = html or ""
        original = largest.get(text)
        revisit = original is not None and key != original
        expected.append(
            (key, None if revisit else text.encode(), len(text.encode()), digest(text), "revisit" if revisit else "response",
             original if revisit else None)
        )
    columns = ["page_id", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    got = read_archive(files, str(tmp_path))
    rows = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in got.select(columns).collect()]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    assert got.where("page_id = 7").collect()[0].url == "http://example.com/7?q=%C3%BC%20x%0A"
    assert "payload" not in read_archive(files, str(tmp_path), payloads=False).columns


def test_short_payloads_are_not_revisited(spark, tmp_path):
    frame = spark.createDataFrame([(1, "", "ab"), (2, "", "ab"), (3, "", "abc"), (4, "", "abc")], "page_id int, url string, html string")
    files = write_archive(frame, str(tmp_path), DATE, least=3)
    kinds = {r.page_id: r.refers_to for r in read_archive(files, str(tmp_path)).collect()}
    assert kinds == {1: None, 2: None, 3: 4, 4: None}


def test_no_pages_give_no_files(spark, tmp_path):
    files = write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path), DATE)
    assert files.count() == 0 and read_archive(files, str(tmp_path)).count() == 0


def test_a_file_is_a_skippable_dictionary_and_one_frame_per_record():
    records = [f"WARC/1.1\r\nWARC-Type: response\r\n\r\n{PAGE.format(i)}".encode() for i in range(2000)]
    file = io.BytesIO()
    writer = WarcWriter(file, sample=200_000)
    for record in records:
        writer.add(record)
    writer.finish()
    data = file.getvalue()
    magic, size = struct.unpack("<II", data[:8])
    assert magic == DICTIONARY_MAGIC and writer.written == len(data)
    dictionary = zstandard.ZstdCompressionDict(zstandard.ZstdDecompressor().decompress(data[8 : 8 + size]))
    first = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
    assert first.decompress(data[8 + size :]) == records[0]
    assert list(read_records(io.BytesIO(data), at_once=1000)) == records
    plain = sum(len(zstandard.ZstdCompressor(level=3).compress(r)) for r in records)
    assert len(data) < plain / 2


def test_damage_is_found():
    file = io.BytesIO()
    writer = WarcWriter(file)
    writer.add(b"a record that stands alone")
    writer.finish()
    data = bytearray(file.getvalue())
    assert list(read_records(io.BytesIO(data))) == [b"a record that stands alone"]
    with pytest.raises(ValueError, match="within a record"):
        list(read_records(io.BytesIO(data[:-3])))
    data[-1] ^= 1
    with pytest.raises(zstandard.ZstdError):
        list(read_records(io.BytesIO(data)))


@pytest.mark.parametrize("key", [0, 1, -1, 2**63 - 1, -(2**63), 123_456_789_012_345])
def test_record_names_hold_the_key(key):
    name = record_id(key, digest("x"))
    assert key_of(name) == key and len(name) == len("<urn:uuid:>") + 36
