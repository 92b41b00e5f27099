"""Writing documents' token ids to compressed files that can be read document by document.

A file holds one zstandard frame per document, in ascending order of their
keys, each compressed on its own. Two frames that decompressors skip follow:
a table of the documents' keys, and a seek table in zstandard's seekable format
with every frame's sizes and checksum. A reader takes the two tables from the
end of the file and then only the frames it needs.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.functions.lineage import stored
from sojourn.llm.batches import WordTable, plain_strings, ranges, slices
from sojourn.llm.tables import read, tokenizer_file
from sojourn.session import run_dir, ship_library

# Numbers of the seekable format: what marks a skippable frame, the seek table's frame and its end.
KEYS_MAGIC, SEEK_MAGIC, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents' ids, of at most `ids` different values, to an open file."""

    def __init__(self, file: BinaryIO, ids: int):
        self.file, self.kind = file, np.dtype("<u2" if ids <= 1 << 16 else "<u4")
        self.compressor = zstandard.ZstdCompressor(level=1)
        self.keys: list[int] = []
        self.frames: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, key: int, ids: np.ndarray) -> None:
        data = ids.astype(self.kind).tobytes()
        frame = self.compressor.compress(data)
        self.file.write(frame)
        self.keys.append(key)
        self.frames.append((len(frame), len(data), checksum(data)))
        self.tokens += len(ids)

    def finish(self) -> None:
        keys = struct.pack("<I", self.kind.itemsize) + np.array(self.keys, "<i8").tobytes()
        self.file.write(struct.pack("<II", KEYS_MAGIC, len(keys)) + keys)
        table = np.array(self.frames, "<u4").tobytes() + struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEK_END)
        self.file.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)


class TokenFileReader:
    """Reads single documents from an open file of known size."""

    def __init__(self, file: BinaryIO, size: int):
        self.file, self.decompressor = file, zstandard.ZstdDecompressor()
        file.seek(size - 9)
        count, _, end = struct.unpack("<IBI", file.read(9))
        if end != SEEK_END:
            raise ValueError("the file has no seek table")
        file.seek(size - 9 - 12 * count)
        self.frames = np.frombuffer(file.read(12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.cumsum(self.frames[:, 0]) - self.frames[:, 0]
        file.seek(int(self.frames[:, 0].sum()) + 8)
        self.kind = np.dtype(f"<u{struct.unpack('<I', file.read(4))[0]}")
        self.keys = np.frombuffer(file.read(8 * count), "<i8")

    def frame(self, at: int) -> np.ndarray:
        """The ids of the document at this place of the file."""
        self.file.seek(int(self.starts[at]))
        size, whole, expected = self.frames[at].tolist()
        data = self.decompressor.decompress(self.file.read(size), max_output_size=whole) if whole else b""
        if len(data) != whole or checksum(data) != expected:
            raise ValueError(f"document {self.keys[at]} is damaged")
        return np.frombuffer(data, self.kind)

    def document(self, key: int) -> np.ndarray:
        """The ids of the document with this key; only its frame is read."""
        at = int(np.searchsorted(self.keys, key))
        if at == len(self.keys) or self.keys[at] != key:
            raise KeyError(key)
        return self.frame(at)


# Words that a tokenizer gets in one text.
JOINED = 64


class ByteEncoder:
    """A byte-level BPE tokenizer with the ids of the words it has met, once per worker."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        # In the vocabulary every byte is written as one character; special tokens stand as they are.
        self.bytes = np.zeros(self.size, np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.bytes[i] = len(token)
        added = self.tokenizer.get_added_tokens_decoder()
        for i, token in added.items():
            self.bytes[i] = len(token.content.encode())
        # Texts that are encoded whole: with a space beside other white space of any kind,
        # with two line breaks in a row, or with a special token.
        self.irregular = "|".join(
            [r" [\s\v\x{85}\p{Z}]", r"[\s\v\x{85}\p{Z}] ", r"\n\n", *(re.escape(t.content) for t in added.values())]
        )
        self.table = WordTable(self.words)

    def texts(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int64) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has.

        Words that begin with white space and don't end with it are encoded
        several to a text. No token goes on from one into the next,
        and the bytes of the tokens tell where each word ends.
        """
        joint = np.fromiter((w[:1] in (" ", "\n") and not w[-1].isspace() for w in words), bool, len(words))
        order = np.argsort(~joint, kind="stable")
        listed, n = [words[i] for i in order.tolist()], int(joint.sum())
        texts = ["".join(listed[i : min(i + JOINED, n)]) for i in range(0, n, JOINED)] + listed[n:]
        ids = np.concatenate(self.texts(texts))
        ends = np.cumsum(pc.binary_length(pa.array(listed)).to_numpy())
        stops = np.empty(len(words), np.int64)
        stops[order] = np.searchsorted(np.cumsum(self.bytes[ids]), ends, side="right")
        lengths = np.empty(len(words), np.int64)
        lengths[order] = np.diff(stops[order], prepend=0)
        return ids[ranges(stops - lengths, lengths)].astype(np.int32), lengths


@lru_cache(maxsize=2)
def _encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def cut_signs(words: pa.StringArray) -> tuple[pa.StringArray, pa.StringArray]:
    """Every word without the ASCII punctuation after its last letter or digit, and that punctuation."""
    bare = pc.ascii_rtrim(words, characters=string.punctuation)
    bare = pc.if_else(pc.match_substring_regex(bare, r"[\p{L}\p{N}]$"), bare, words)
    left = pc.subtract(pc.binary_length(words), pc.binary_length(bare)).to_numpy(zero_copy_only=False)
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int32)[words.offset + 1 : words.offset + len(words) + 1]
    signs = np.frombuffer(data, np.uint8)[ranges(ends - left, left)] if left.any() else np.zeros(0, np.uint8)
    places = np.concatenate([[0], np.cumsum(left)]).astype(np.int32)
    return bare, pa.StringArray.from_buffers(len(words), pa.py_buffer(places), pa.py_buffer(signs))


def encode_texts(texts: pa.StringArray, path: str, end: int) -> Iterator[np.ndarray]:
    """The ids of every text under a byte-level BPE tokenizer, with `end` after the last.

    No token of such a tokenizer spans a letter or digit and other signs, or goes on
    past the space or single line break after a word. So words with the white space before
    them and the signs after them are each encoded once for all their occurrences.
    """
    encoder = _encoder(path)
    table = encoder.table
    irregular = pc.match_substring_regex(texts, encoder.irregular)
    cut = pc.split_pattern(pc.replace_substring(pc.if_else(irregular, "", texts), "\n", " \n"), " ")
    offsets, coded = cut.offsets.to_numpy(), cut.flatten().dictionary_encode()
    offsets, codes, words = offsets - offsets[0], coded.indices.to_numpy(), coded.dictionary
    # The first word of a text has no space before it.
    leading, first = np.unique(codes[offsets[:-1]], return_inverse=True)
    spaced = pc.if_else(pc.starts_with(words, "\n"), words, pc.binary_join_element_wise("", words, " "))
    bare, signs = cut_signs(pa.concat_arrays([spaced, words.take(pa.array(leading))]))
    parts = pa.concat_arrays([bare, signs]).dictionary_encode()
    rows = table.find(parts.dictionary.to_pylist())[parts.indices.to_numpy()].reshape(2, -1)
    # The ids of every distinct word in a row, and from these the ids of all texts.
    lengths = table.lengths[rows]
    of_words = table.values[ranges(table.starts[rows.T.ravel()], lengths.T.ravel())]
    lengths = lengths.sum(axis=0)
    starts = np.cumsum(lengths) - lengths
    codes = codes.copy()
    codes[offsets[:-1]] = len(words) + first
    lengths = lengths[codes]
    ids = of_words[ranges(starts[codes], lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
    for i, whole in enumerate(irregular.to_pylist()):
        found = encoder.texts([texts[i].as_py()])[0] if whole else ids[ends[i] : ends[i + 1]]
        yield np.append(found, end)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the ids of all documents to files in `folder`, and return a table of the files.

    `tokenizer` is the path of a byte-level BPE tokenizer that every worker
    can read. Each task writes one file of a range of keys, under a name of
    its own first, so a task that is lost or runs twice leaves the same file.
    The result has a row per file: file, size, n_docs, n_tokens, and start,
    the tokens in all files before. Keys are whole numbers without nulls;
    documents with equal keys stay next to each other. A null or empty text
    has the `end` id only. `folder` is a path or URI that all workers reach.
    """
    spark = docs.sparkSession
    ship_library(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, path = FileSystem.from_uri(folder)
        system.create_dir(path)
        name = f"tokens-{task.partitionId():06d}.zst"
        part, writer = f"{path}/.{name}.{task.taskAttemptId()}", None
        with system.open_output_stream(part) as file:
            for batch in batches:
                for piece in slices(batch, text):
                    writer = writer or TokenFileWriter(file, _encoder(tokenizer).size)
                    encoded = encode_texts(plain_strings(piece.column(text)), tokenizer, end)
                    for k, ids in zip(piece.column(key).to_pylist(), encoded, strict=True):
                        writer.add(k, ids)
            if writer:
                writer.finish()
        if not writer:
            system.delete_file(part)
            return
        size = system.get_file_info(part).size
        system.move(part, f"{path}/{name}")
        yield pa.RecordBatch.from_pylist(
            [{"file": name, "size": size, "n_docs": len(writer.keys), "n_tokens": writer.tokens}]
        )

    rows = docs.select(F.col(key).cast("long").alias(key), text).repartitionByRange(key).sortWithinPartitions(key)
    files = stored(rows.mapInArrow(write, "file string, size long, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """All documents of the files that write_token_files lists, as (key, start, n_tokens, ids).

    start counts the tokens of all documents before; ids holds the ids as
    little-endian unsigned 32-bit integers. Every checksum is verified.
    """
    spark = files.sparkSession
    ship_library(spark)

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with system.open_input_file(f"{path}/{row['file']}") as file:
                reader, start = TokenFileReader(file, row["size"]), row["start"]
                for first in range(0, len(reader.keys), 500):
                    keys = reader.keys[first : first + 500]
                    ids = [reader.frame(i).astype("<u4") for i in range(first, first + len(keys))]
                    counts = np.array([len(x) for x in ids])
                    starts = start + np.cumsum(counts) - counts
                    start += int(counts.sum())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(starts), pa.array(counts), pa.array([x.tobytes() for x in ids])],
                        [key, "start", "n_tokens", "ids"],
                    )

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks).mapInArrow(load, f"`{key}` long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to files and report each document's place and checksum from them."""
    folder = run_dir(spark, "tokens")
    docs = read(spark, tables_dir, "documents")
    files = write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), end=2)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
