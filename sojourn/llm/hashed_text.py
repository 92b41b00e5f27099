"""Hashed terms of texts, and sparse rows of them for small models fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.llm.batches import WordTable, add_columns, lists, plain_strings, ranges, split_words


def hashed(term: str) -> int:
    """A 31-bit hash of the term, the same in every process."""
    return xxhash.xxh32_intdigest(term.encode()) >> 1


def document_terms(
    texts: pa.StringArray, table: WordTable, repeats: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of every text, how often each occurs in it, and the terms of each text counted.

    `table` gives the terms of a word. The term `repeats`, if given, is added
    to every word that equals the one before it.
    """
    offsets, codes, words = split_words(texts, None)
    rows = table.find(words)[codes]
    lengths = table.lengths[rows]
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    terms = table.values[ranges(table.starts[rows], lengths)].astype(np.int64)
    owners = np.repeat(owner, lengths)
    if repeats is not None and len(codes) > 1:
        again = np.flatnonzero((codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])) + 1
        terms = np.concatenate([terms, np.full(len(again), repeats)])
        owners = np.concatenate([owners, owner[again]])
    keys, counts = np.unique((owners << 32) | terms, return_counts=True)
    return keys & 0xFFFFFFFF, counts, np.bincount(keys >> 32, minlength=len(texts))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """At most `size` documents that have a label, chosen by a hash of their key.

    Only the chosen keys and labels, of a size that `size` bounds, are sent to
    the tasks that scan the documents.
    """
    usable = labels.select(F.col(key), F.col(label).cast("int").alias("label")).dropna()
    chosen = usable.orderBy(F.xxhash64(key), key, "label").limit(size)
    return docs.join(F.broadcast(chosen), key)


def collect_terms(
    sample: DataFrame, words: Callable[[list[str]], list[list[int]]], text: str, repeats: int | None = None
) -> tuple[SparseRows, np.ndarray]:
    """Fetch the terms and labels of a sample whose size its caller has bounded."""

    def find(batch: pa.RecordBatch) -> list:
        terms, counts, lengths = document_terms(plain_strings(batch.column(text)), WordTable(words), repeats)
        return [lists(terms, lengths, pa.int64()), lists(counts, lengths, pa.int32())]

    found = add_columns(sample.select("label", text), "terms array<bigint>, counts array<int>", find, text, (text,))
    rows = found.toArrow()
    terms = rows.column("terms").combine_chunks()
    counts = rows.column("counts").combine_chunks()
    offsets = terms.offsets.to_numpy()
    return (
        SparseRows(terms.flatten().to_numpy(), counts.flatten().to_numpy(), np.diff(offsets)),
        rows.column("label").to_numpy(),
    )


class SparseRows:
    """Rows of (term, value) pairs, with the two products that fitting needs."""

    def __init__(self, terms: np.ndarray, values: np.ndarray, lengths: np.ndarray):
        self.terms, self.values, self.lengths = terms, values.astype(np.float32), lengths
        self.row = np.repeat(np.arange(len(lengths)), lengths)

    def __len__(self) -> int:
        return len(self.lengths)

    def known(self, vocabulary: np.ndarray) -> SparseRows:
        """Keep the terms of the sorted vocabulary, replaced by their positions in it."""
        at = np.searchsorted(vocabulary, self.terms)
        keep = vocabulary[np.minimum(at, len(vocabulary) - 1)] == self.terms if len(vocabulary) else at < 0
        lengths = np.bincount(self.row[keep], minlength=len(self))
        return SparseRows(at[keep], self.values[keep], lengths)

    def vocabulary(self, least: int) -> np.ndarray:
        """The sorted terms that at least this many rows have."""
        terms, rows = np.unique(self.terms, return_counts=True)
        return terms[rows >= least]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """For every row, the sum of value times weight."""
        return np.bincount(self.row, self.values * weights[self.terms], len(self))

    def back(self, rows: np.ndarray, size: int) -> np.ndarray:
        """For every term, the sum of value times the number given for its row."""
        return np.bincount(self.terms, self.values * rows[self.row], size)


def descend(
    parameters: list[np.ndarray], gradients: Callable[[], list[np.ndarray]], steps: int, rate: float
) -> None:
    """Change the parameters in place by Adam's rule, with a step size that falls to zero."""
    means = [np.zeros_like(p) for p in parameters]
    squares = [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        for p, g, m, s in zip(parameters, gradients(), means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            size = rate * (1 - (step - 1) / steps)
            p -= size * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))
