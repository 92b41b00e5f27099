"""Grading the quality of texts with an ordinal regression over hashed terms."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sojourn.llm.batches import WordTable, add_columns, plain_strings
from sojourn.llm.hashed_text import (
    SparseRows,
    collect_terms,
    descend,
    document_terms,
    hashed,
    labelled_sample,
    logistic,
)
from sojourn.llm.tables import read

REPEATED = hashed("a word equal to the one before")
_UPPER, _LOWER, _DIGITS = re.compile(r"[A-ZÀ-ÖØ-Þ]{2,}"), re.compile(r"[^\W\d_A-ZÀ-ÖØ-Þ]+"), re.compile(r"\d+")


def shape_terms(words: list[str]) -> list[list[int]]:
    """The terms of each word: the word itself and its shape.

    A shape keeps punctuation and shortens letters and digits to one of a
    kind: `Thre***` has the shape `Aa***` and `2,500` has `0,0`.
    """
    terms = []
    for word in words:
        shape = _DIGITS.sub("0", _LOWER.sub("a", _UPPER.sub("AA", word)))
        terms.append([hashed(word.lower()), hashed(" " + shape[:12])])
    return terms


@dataclass
class GradeModel:
    """One weight per term, shared by all grades, and ordered thresholds between the grades."""

    grades: np.ndarray
    vocabulary: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, rows: SparseRows) -> np.ndarray:
        """For every row and grade but the lowest, the probability of that grade or a higher one."""
        known = rows.known(self.vocabulary)
        return logistic(known.dot(self.weights)[:, None] - self.thresholds)


def shares(rows: SparseRows) -> SparseRows:
    """Values as roots of the terms' shares of their row, so that long texts weigh like short ones."""
    totals = np.bincount(rows.row, rows.values, len(rows))
    rows.values = np.sqrt(rows.values / totals[rows.row]).astype(np.float32)
    return rows


def fit_grades(
    rows: SparseRows, labels: np.ndarray, least: int = 5, steps: int = 80, decay: float = 2e-5
) -> GradeModel:
    """Fit a cumulative-link model: the log-odds of exceeding a threshold are linear in the terms.

    `least` is the number of rows a term must occur in and `decay` the pull
    of the weights towards zero. With no labels every text has grade 0; with
    one grade only, every text has that grade.
    """
    grades = np.unique(labels) if len(labels) else np.zeros(1, int)
    vocabulary = rows.vocabulary(least)
    known, place = shares(rows).known(vocabulary), np.searchsorted(grades, labels)
    above = place[:, None] > np.arange(len(grades) - 1)
    share = (above.sum(axis=0) + 0.5) / (len(labels) + 1)
    start = -np.log(share / (1 - share))
    weights = np.zeros(len(vocabulary))
    if len(grades) < 2 or not len(vocabulary):
        return GradeModel(grades, vocabulary, weights, start)
    # The first threshold and the logarithms of the steps to the next ones, which keeps them in order.
    first, gaps = start[:1].copy(), np.log(np.maximum(np.diff(start), 1e-3))

    def thresholds() -> np.ndarray:
        return first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])

    def gradients() -> list[np.ndarray]:
        # A row's grade has the probability F(low) - F(high), with F at the thresholds around it.
        tail = logistic(known.dot(weights)[:, None] - thresholds())
        padded = np.hstack([np.ones((len(labels), 1)), tail, np.zeros((len(labels), 1))])
        i = np.arange(len(labels))
        low, high = padded[i, place], padded[i, place + 1]
        chance = np.maximum(low - high, 1e-9)
        by_low, by_high = low * (1 - low) / chance / len(labels), high * (1 - high) / chance / len(labels)
        each = known.back(by_high - by_low, len(vocabulary)) + decay * weights
        by_threshold = np.bincount(place, by_low, len(grades))[1:] - np.bincount(place, by_high, len(grades))[:-1]
        later = np.cumsum(by_threshold[::-1])[::-1]
        return [each, later[:1], later[1:] * np.exp(gaps)]

    descend([weights, first, gaps], gradients, steps, 0.4)
    return GradeModel(grades, vocabulary, weights, thresholds())


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    sample: int = 8_000,
) -> GradeModel:
    """Fit to at most `sample` rated documents, chosen by a hash of their key.

    Ratings are whole numbers, higher for better texts. Rows without a key or
    rating take no part; a null text counts as empty.
    """
    rows, known = collect_terms(labelled_sample(docs, labels, label, key, sample), shape_terms, text, REPEATED)
    return fit_grades(rows, known)


def grade_documents(
    docs: DataFrame, model: GradeModel, least: int | None = None, probability: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add expected_grade, tail_probability and selected to every document.

    tail_probability is the chance of grade `least` or better, by default of any
    grade above the lowest; a document is selected from `probability` on. Whole texts are graded; a null or empty
    text is graded by the thresholds alone. Columns named like the new ones
    are replaced.
    """
    grades, at = model.grades, 1 if least is None else int(np.searchsorted(model.grades, least))

    def grade(batch: pa.RecordBatch) -> list:
        texts = plain_strings(batch.column(text))
        rows = shares(SparseRows(*document_terms(texts, WordTable(shape_terms), REPEATED)))
        tails = np.hstack([np.ones((len(texts), 1)), model.tails(rows), np.zeros((len(texts), 1))])
        expected = grades[0] + tails[:, 1:-1] @ np.diff(grades)
        return [pa.array(expected), pa.array(tails[:, at]), pa.array(tails[:, at] >= probability)]

    return add_columns(docs, "expected_grade double, tail_probability double, selected boolean", grade, text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected quality grade of every document and whether it is selected for training."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read(spark, tables_dir, "labels"))
    graded = grade_documents(docs, model)
    return graded.select("doc_id", "expected_grade", "tail_probability", "selected")
