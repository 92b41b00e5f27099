"""Running a function over the rows of a DataFrame in Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sojourn.session import ship_library

# Bytes of text worked on at once. A single longer text forms a slice of its own.
SLICE_BYTES = 6_000_000


def plain_strings(column: pa.Array | pa.ChunkedArray) -> pa.StringArray:
    """The column as one string array with empty strings for nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.string()), "")


def slices(batch: pa.RecordBatch, column: str | None, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most `limit` bytes of `column`, or one row."""
    if column is None or batch.num_rows < 2:
        yield batch
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start, before = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start, before = stop, int(ends[stop - 1])


def release_memory() -> None:
    """Give unused memory back to the machine; a worker lives on after its task, beside others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def add_columns(
    df: DataFrame,
    schema: str,
    function: Callable[[pa.RecordBatch], list],
    text: str | None = None,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Append the columns of `schema` (DDL), which `function` makes from each batch.

    Batches are cut by the bytes of column `text`. The input's columns stay,
    but for those in `drop` and those whose names the new columns take, in
    any case of letters. No rows are added, removed or moved.
    """
    ship_library(df.sparkSession)
    new = StructType.fromDDL(schema)
    taken = {name.lower() for name in [*new.names, *drop]}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text) if batch.num_rows else ():
                made = function(part)
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + made, names + new.names)
                del made, part
        release_memory()

    return df.mapInArrow(run, StructType(kept + new.fields))


def lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list array from all values in a row and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of values[offsets[i]:offsets[i + 1]] for every i."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[offsets[1:]] - total[offsets[:-1]]


def split_words(texts: pa.StringArray, separator: str | None = " ") -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Words of every text as codes into the list of distinct words.

    Returns the offsets of each text's words, their codes, and the distinct
    words. Texts are cut at every `separator`, so two in a row make an empty
    word; without one, at runs of ASCII white space.
    """
    words = pc.ascii_split_whitespace(texts) if separator is None else pc.split_pattern(texts, separator)
    coded = words.flatten().dictionary_encode()
    offsets = words.offsets.to_numpy()
    return offsets - offsets[0], coded.indices.to_numpy(), coded.dictionary.to_pylist()


class WordTable:
    """What a function gives for each word, kept between batches of one worker.

    `function` takes a list of words and returns a list of integers for each,
    or all these integers in a row as an array, and how many each word has.
    It gets words of at most `at_once` characters in one call, or one word.
    Once the table holds words of `limit` characters, further ones stay only
    until the next search. Both bound the memory of a worker and change no result.
    """

    def __init__(
        self,
        function: Callable[[list[str]], list[list[int]] | tuple[np.ndarray, np.ndarray]],
        limit: int = 4_000_000,
        at_once: int = 400_000,
    ):
        self.function, self.limit, self.at_once = function, limit, at_once
        self.rows: dict[str, int] = {}
        self.characters = 0
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.values = np.zeros(0, np.int32)

    def find(self, words: list[str]) -> np.ndarray:
        """The row of each of the distinct `words`; see `starts`, `lengths` and `values`."""
        if len(self.lengths) > len(self.rows):
            self.starts, self.lengths = self.starts[: len(self.rows)], self.lengths[: len(self.rows)]
            self.values = self.values[: self.starts[-1] + self.lengths[-1]] if len(self.rows) else self.values[:0]
        get = self.rows.get
        rows = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            new = [words[i] for i in missing]
            sizes = np.cumsum(np.fromiter(map(len, new), np.int64, len(new)))
            kept_lengths, kept_values = [], []
            at = 0
            while at < len(new):
                stop = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + self.at_once, side="right"))
                values, lengths = self.integers(new[at : (at := max(stop, at + 1))])
                kept_values.append(values)
                kept_lengths.append(lengths)
            lengths, values = np.concatenate(kept_lengths), np.concatenate(kept_values)
            first = len(self.lengths)
            self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.values = np.concatenate([self.values, values])
            rows[missing] = np.arange(first, first + len(new))
            # Words are kept from the first on, as far as there is room.
            room = int(np.searchsorted(sizes, self.limit - self.characters, side="right"))
            if room:
                self.rows.update(zip(new[:room], rows[missing[:room]].tolist(), strict=True))
                self.characters += int(sizes[room - 1])
        return rows

    def integers(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        made = self.function(words)
        if isinstance(made, tuple):
            return made
        lengths = np.fromiter(map(len, made), np.int64, len(made))
        return np.fromiter(chain.from_iterable(made), np.int32, int(lengths.sum())), lengths
