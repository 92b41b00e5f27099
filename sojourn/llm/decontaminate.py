"""Finding passages of benchmark items in documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm.batches import add_columns, lists, plain_strings, ranges, slices, sums
from sojourn.llm.tables import read
from sojourn.session import ship_library

# Bytes that separate words: all of ASCII but letters and digits. Capitals become small letters.
_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
SHINGLE = 3


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return text.translate(_BYTES).split()


class Windows:
    """The passages of some items that count as a match, and their words as numbers.

    A window is `length` consecutive words of an item, or a shorter item whole.
    """

    def __init__(self, items: list[tuple[str, bytes]], length: int):
        found: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            words = words_of(text)
            for start in range(max(1, len(words) - length + 1) if words else 0):
                found.setdefault(tuple(words[start : start + length]), set()).add(item)
        self.items = [sorted(names) for names in found.values()]
        self.sizes = np.array([len(w) for w in found], np.int64)
        vocabulary = sorted({word for window in found for word in window})
        self.codes = {word: i for i, word in enumerate(vocabulary)}
        self.words = np.full((len(found), max([1, *self.sizes])), -1, np.int64)
        for row, window in zip(self.words, found, strict=True):
            row[: len(window)] = [self.codes[w] for w in window]

    def shingles(self, codes: np.ndarray, size: int) -> np.ndarray:
        """For every position, a number for the `size` words from there on, or -1 where one is unknown."""
        n = len(codes) - size + 1
        if n < 1:
            return np.zeros(0, np.int64)
        total, known = np.full(n, size, np.int64), np.ones(n, bool)
        for i in range(size):
            part = codes[i : i + n]
            total = total * (len(self.codes) + SHINGLE + 1) + part
            known &= part >= 0
        return np.where(known, total, -1)

    def document_codes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The words of all texts as numbers, -1 for those in no item, with a -1 after each text; and where each begins."""
        get, codes, counts = self.codes.get, [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words) + 1)
            codes.extend([get(word, -1) for word in words])
            codes.append(-1)
        return np.array(codes, np.int64), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)

    def shingle_sizes(self) -> list[int]:
        return sorted({min(SHINGLE, int(s)) for s in self.sizes})


def shingle_counts(docs: DataFrame, windows: Windows, text: str) -> dict[int, int]:
    """How often each shingle of the windows occurs in the documents; there are as many as the windows have."""
    sizes = windows.shingle_sizes()
    wanted = np.unique(np.concatenate([windows.shingles(row, s) for s in sizes for row in windows.words] or [[]]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(wanted), np.int64)
        for part in chain.from_iterable(slices(batch, text) for batch in batches):
            codes, _ = windows.document_codes(plain_strings(part.column(0)).cast(pa.binary()).to_pylist())
            for size in sizes:
                found = windows.shingles(codes, size)
                found = found[found >= 0]
                at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
                totals += np.bincount(at[wanted[at] == found], minlength=len(wanted))
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[some]), pa.array(totals[some])], ["shingle", "n"])

    ship_library(docs.sparkSession)
    partial = docs.select(text).mapInArrow(count, "shingle long, n long")
    return {r.shingle: r.n for r in partial.groupBy("shingle").agg(F.sum("n").alias("n")).toLocalIterator()}


def mark_block(docs: DataFrame, windows: Windows, text: str, first: bool) -> DataFrame:
    """Add what one block of items hits to the documents, and to what earlier blocks have hit."""
    counts = shingle_counts(docs, windows, text) if len(windows.items) else {}
    # The prefix of a window that must occur whole is its rarest shingle: (shingle, its place in the window, window).
    prefix = {size: [] for size in windows.shingle_sizes()}
    for at, (row, size) in enumerate(zip(windows.words, windows.sizes, strict=True)):
        short = min(SHINGLE, int(size))
        found = windows.shingles(row[:size], short).tolist()
        place = min(range(len(found)), key=lambda i: (counts.get(found[i], 0), i))
        prefix[short].append((found[place], place, at))
    tables = {size: np.array(sorted(rows), np.int64) for size, rows in prefix.items()}

    def occurrences(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin, and which."""
        starts, which = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, table in tables.items():
            found = windows.shingles(codes, size)
            places = np.flatnonzero(found >= 0)
            low = np.searchsorted(table[:, 0], found[places], "left")
            number = np.searchsorted(table[:, 0], found[places], "right") - low
            entry = table[ranges(low, number)]
            start, window = np.repeat(places, number) - entry[:, 1], entry[:, 2]
            # Bounds on position and length: the window must lie within the words of one text.
            text_of = np.searchsorted(offsets, np.repeat(places, number), "right") - 1
            fits = (start >= offsets[text_of]) & (start + windows.sizes[window] < offsets[text_of + 1])
            start, window = start[fits], window[fits]
            for i in range(windows.words.shape[1]):
                same = (windows.sizes[window] <= i) | (codes[np.minimum(start + i, len(codes) - 1)] == windows.words[window, i])
                start, window = start[same], window[same]
            starts.append(start)
            which.append(window)
        return np.concatenate(starts), np.concatenate(which)

    def mark(batch: pa.RecordBatch) -> list:
        codes, offsets = windows.document_codes(plain_strings(batch.column(text)).cast(pa.binary()).to_pylist())
        start, window = occurrences(codes, offsets)
        text_of = np.searchsorted(offsets, start, "right") - 1
        items = [set() for _ in range(batch.num_rows)] if first else [set(x) for x in batch.column("items").to_pylist()]
        for t, w in np.unique(np.stack([text_of, window], axis=1), axis=0).tolist():
            items[t].update(windows.items[w])
        end = start + windows.sizes[window]
        if not first:
            spans = batch.column("hit_spans")
            base = np.repeat(offsets[:-1], np.diff(spans.offsets.to_numpy()))
            both = (spans.flatten().to_numpy() + base).reshape(-1, 2)
            start, end = np.concatenate([start, both[:, 0]]), np.concatenate([end, both[:, 1]])
        change = np.bincount(start, minlength=len(codes) + 1) - np.bincount(end, minlength=len(codes) + 1)
        hit = (np.cumsum(change) > 0).astype(np.int64)
        edges = np.flatnonzero(np.diff(hit, prepend=0))
        # A run ends on the word after its last one, which is in the same text: each text has a word more.
        owner = np.searchsorted(offsets, edges, "right") - 1
        spans = lists(edges - offsets[owner], np.bincount(owner, minlength=batch.num_rows), pa.int64())
        return [
            pa.array(np.diff(offsets) - 1),
            pa.array(sums(hit[:-1], offsets)),
            spans,
            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        ]

    schema = "n_words long, n_hit long, hit_spans array<bigint>, items array<string>"
    return add_columns(docs, schema, mark, text)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    item: str = "item_id",
    text: str = "text",
    length: int = 13,
    share: int = 20,
    block: int = 4_000_000,
) -> DataFrame:
    """Add to every document how much of it repeats benchmark items.

    New columns: n_words; n_hit, the words inside any occurrence of `length`
    consecutive words of an item (or of a shorter item whole); hit_spans, the
    first word and the word after the last of every run of such words, in a
    row; items, the sorted names of items found; contaminated, whether at
    least one word in `share` is hit. Null texts have no words, items without
    words or name match nothing, and items with equal names count as one.

    Every window is looked up by its rarest shingle, counted over all
    documents. Items are held in blocks of about `block` bytes, each of which
    takes two passes over the documents, so their number isn't bounded.
    """
    marked, held, size, first = docs, [], 0, True
    for row in items.select(F.col(item).cast("string"), text).dropna().toLocalIterator():
        held.append((row[0], row[1].encode()))
        size += len(held[-1][1])
        if size >= block:
            marked, held, size, first = mark_block(marked, Windows(held, length), text, first), [], 0, False
    if held or first:
        marked = mark_block(marked, Windows(held, length), text, first)
    return marked.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words")))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and of which items."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
