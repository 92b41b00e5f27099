"""Scoring texts for toxicity with a factorization machine over hashed terms."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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

# Letters of a word's beginning that form a term of their own, so that
# inflections and compounds of a word share what is learned about it.
STEM = 4


def word_terms(words: list[str]) -> list[list[int]]:
    """The terms of each word: the word without case and outer punctuation, and its beginning."""
    terms = []
    for word in words:
        bare = word.lower().strip(string.punctuation)
        terms.append([hashed(bare), hashed(bare[:STEM] + "-")] if len(bare) > STEM else [hashed(bare)] if bare else [])
    return terms


@dataclass
class FactorizationMachine:
    """Weights of terms and of pairs of terms; a pair's weight is the product of two short vectors."""

    vocabulary: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, rows: SparseRows) -> np.ndarray:
        """Log-odds of rows whose terms are positions in the vocabulary."""
        total = self.bias[0] + rows.dot(self.weights)
        for f in self.factors:
            total += 0.5 * (rows.dot(f) ** 2 - rows.dot(f * f))
        return total

    def without_idle_terms(self, least: float = 0.02) -> FactorizationMachine:
        """The same without terms that have no vector and a weight under `least`, the size of the last steps."""
        kept = (np.abs(self.weights) >= least) | self.factors.any(axis=0)
        return FactorizationMachine(self.vocabulary[kept], self.bias, self.weights[kept], self.factors[:, kept])

    def score(self, rows: SparseRows) -> np.ndarray:
        return logistic(self.raw(rows.known(self.vocabulary)))


def telling_terms(rows: SparseRows, labels: np.ndarray, least: int, deviations: float) -> np.ndarray:
    """The sorted terms whose share of label 1 is `deviations` standard deviations from the overall share.

    They must also be off by as many rows, or rare terms would pass by one row.
    """
    terms, at = np.unique(rows.terms, return_inverse=True)
    n = np.bincount(at, minlength=len(terms))
    ones = np.bincount(at, labels[rows.row], len(terms))
    share = labels.mean() if len(labels) else 0
    chance = np.maximum(np.sqrt(n * share * (1 - share)), 1)
    return terms[(n >= least) & (np.abs(ones - n * share) >= deviations * chance)]


def telling_pairs(rows: SparseRows, labels: np.ndarray, least: int, deviations: float, most: int = 1_000) -> np.ndarray:
    """The sorted terms of pairs whose share of label 1 is not the sum of what either term adds alone.

    Looks at all pairs of the `most` terms that are most frequent in rows of
    label 1. As they are many, chance must be exceeded by twice `deviations`.
    """
    terms, n = np.unique(rows.terms[labels[rows.row] == 1], return_counts=True)
    terms = np.sort(terms[np.argsort(-n, kind="stable")[:most]])
    few = rows.known(terms)
    table = np.zeros((len(rows), len(terms)), np.float32)
    table[few.row, few.terms] = 1
    n, ones = table.T @ table, table[labels == 1].T @ table[labels == 1]
    alone = np.diag(ones) / np.diag(n)
    share = np.clip(alone[:, None] + alone - labels.mean(), 0, 1)
    chance = np.maximum(np.sqrt(n * share * (1 - share)), 1)
    telling = (n >= least) & (np.abs(ones - n * share) >= 2 * deviations * chance)
    np.fill_diagonal(telling, False)
    return terms[telling.any(axis=0)]


def fit_machine(
    rows: SparseRows,
    labels: np.ndarray,
    size: int = 4,
    least: int = 3,
    deviations: float = 3.0,
    steps: int = 60,
    decay: float = 2e-4,
) -> FactorizationMachine:
    """Fit to rows of terms with 0/1 labels.

    All terms that occur in `least` rows take part. Each weight is pulled to
    zero by what `deviations` standard deviations of chance would move it.
    Then the terms that tell, alone or in pairs, which rows of label 1 the
    weights miss get vectors of length `size`, with `decay` as their pull
    towards zero, so terms count that are harmless but for their company.
    Terms that end near zero are dropped. With labels of one
    kind only, or none, every score is the share of label 1 with one row of
    either kind added.
    """
    rows.values[:] = 1
    vocabulary = rows.vocabulary(least)
    known, n = rows.known(vocabulary), max(len(rows), 1)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias, weights = np.array([np.log(share / (1 - share))]), np.zeros(len(vocabulary))
    model = FactorizationMachine(vocabulary, bias, weights, np.zeros((size, len(vocabulary))))
    if len(np.unique(labels)) < 2 or not len(vocabulary):
        return model
    pull = deviations * np.sqrt(np.bincount(known.terms, minlength=len(vocabulary)) * share * (1 - share)) / n

    def alone() -> list[np.ndarray]:
        error = (logistic(bias[0] + known.dot(weights)) - labels) / n
        return [np.array([error.sum()]), known.back(error, len(vocabulary)) + pull * np.sign(weights)]

    descend([bias, weights], alone, steps, 0.15)
    missed = (labels == 1) & (logistic(bias[0] + known.dot(weights)) < 0.6)
    if missed.sum() < least:
        return model.without_idle_terms()
    paired = np.union1d(*[f(known, missed.astype(int), least, deviations) for f in (telling_terms, telling_pairs)])
    if not len(paired):
        return model.without_idle_terms()
    few = known.known(paired)
    offset, own = known.dot(weights), np.zeros(len(paired))
    pairs = FactorizationMachine(paired, bias, own, np.random.default_rng(7).normal(0, 0.01, (size, len(paired))))

    def together() -> list[np.ndarray]:
        error = (logistic(offset + pairs.raw(few)) - labels) / n
        each = few.back(error, len(paired))
        by_factor = [few.back(error * few.dot(f), len(paired)) - f * each for f in pairs.factors]
        return [np.array([error.sum()]), each + decay * own, np.stack(by_factor) + decay * pairs.factors]

    descend([bias, own, pairs.factors], together, steps, 0.15)
    weights[paired] += own
    model.factors[:, paired] = pairs.factors
    return model.without_idle_terms()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    sample: int = 12_000,
) -> FactorizationMachine:
    """Fit to at most `sample` labelled documents, chosen by a hash of their key.

    Rows without a key or label take no part; a null text counts as empty.
    """
    rows, known = collect_terms(labelled_sample(docs, labels, label, key, sample), word_terms, text)
    return fit_machine(rows, known)


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7, text: str = "text"
) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from `threshold` on) to every document.

    Whole texts are scored; a null or empty text gets the score of a text
    without known terms. Columns named like the new ones are replaced.
    """

    def score(batch: pa.RecordBatch) -> list:
        rows = SparseRows(*document_terms(plain_strings(batch.column(text)), WordTable(word_terms)))
        rows.values[:] = 1
        scores = model.score(rows)
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return add_columns(docs, "score double, predicted int", score, text)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, chosen by key, is held out from learning."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(docs, read(spark, tables_dir, "labels").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
