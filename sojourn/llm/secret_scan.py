"""Finding keys, tokens and passwords in texts, with a random forest against false positives."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.lineage import stored
from sojourn.llm.batches import add_columns, lists, plain_strings
from sojourn.llm.forest import Forest
from sojourn.llm.hashed_text import hashed
from sojourn.llm.tables import read
from sojourn.session import ship_library

# A long run of the characters that keys are made of; only runs with a digit are candidates, or what is assigned.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}")
# Beginnings of keys by which their issuers make them recognisable.
ISSUED = r"^(-----BEGIN |AKIA|ASIA|AIza|ghp_|gho_|ghs_|github_pat_|glpat-|sk-|sk_live_|rk_live_|xox[abpr]-|npm_|eyJ[A-Za-z0-9])"
# The block of a private key, and a password between a user's name and a host in an address.
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\s\S]*?(?:-----END [A-Z ]*PRIVATE KEY-----|\Z)")
USER = r"://[^\s/:@]*:"
IN_ADDRESS = re.compile(USER + r"([^\s/@]+)@")
# Values that stand for a secret in examples and templates.
PLACEHOLDER = r"(?i)^(your|my|some|the|insert|enter)[_ -]|[_ -]here$|example|placeholder|change_?me|^[<\[{$%].*[>\]}%]$|^(x+|\*+|\.+)$"
# A name of a credential, and what assigns a value to it.
NAME = r"(?i)(?:password|passwd|passphrase|pwd|secret|token|api_?key|access_?key|auth|credential)s?[\"']?\s*"
OPERATOR = r"(?:=>|:=|=+|:)"
# The assigned value: all between quotes, or else up to the next white space.
VALUE = re.compile(r"""\s*(?:"((?:\\.|[^"\\\n])+)"|'((?:\\.|[^'\\\n])+)'|["']?([^\s"']\S*))""")
# Values that can as well be prose, a count or a call if they stand without quotes.
UNCLEAR = r"^([A-Z]?[a-z]+|[0-9]{1,11}|.*[(\[{].*)$"
BEFORE, AFTER, WORD_FEATURES = 48, 24, 16
_NAMED, _OPERATORS = re.compile(NAME + "$"), re.compile(OPERATOR)
_CLASSES = str.maketrans(
    {**{chr(c): "a" for c in range(97, 123)}, **{chr(c): "A" for c in range(65, 91)}, **{str(d): "0" for d in range(10)}}
)
_LETTERS, _LAST_WORD = re.compile(r"[A-Za-z]{3,}"), re.compile(r"(\w+)\W*$")


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of everything that could be a secret, in order and without overlaps.

    That is every block of a private key, a password in an address, the whole value
    assigned to a credential's name, of any length and characters, and
    elsewhere every long run of a key's characters with a digit.
    """
    whole = [m.span() for m in KEY_BLOCK.finditer(text)] + [m.span(1) for m in IN_ADDRESS.finditer(text)]
    assigned, last = [], 0
    for operator in _OPERATORS.finditer(text):
        if assigned and operator.start() < assigned[-1][1] or not _NAMED.search(text[max(0, operator.start() - BEFORE) : operator.start()]):
            continue
        match = VALUE.match(text, operator.end())
        if not match:
            continue
        start, end = match.span(match.lastindex)
        if match.lastindex == 3:
            end = start + len(match[3].rstrip(".,;)]}>\"'"))
        if start < end:
            assigned.append((start, end))
    if whole:
        # Of overlapping ones the first that is whole stays.
        found, assigned = sorted([(a, 0, b) for a, b in whole] + [(a, 1, b) for a, b in assigned]), []
        spans = sorted(whole)
        for a, kind, b in found:
            at = bisect_right(spans, (b, -1)) - 1
            if a >= last and (kind == 0 or at < 0 or spans[at][1] <= a):
                assigned.append((a, b))
                last = b
    at = 0
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(assigned) and assigned[at][1] <= start:
            yield assigned[at]
            at += 1
        inside = at < len(assigned) and assigned[at][0] < end
        if not inside and any(c.isdigit() for c in match[0]):
            yield start, end
    yield from assigned[at:]


def features(before: str, value: str, after: str, dictionary: frozenset[str]) -> list[float]:
    """What tells a secret from other long strings.

    Length, shares and transitions of character classes, variety of
    characters, coverage by dictionary words, signs of a path or address, an
    assignment, quotes, and which of a few groups the word before falls in.
    """
    kinds, size = value.translate(_CLASSES), len(value)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:], strict=False))
    covered = sum(len(w) for w in _LETTERS.findall(value) if w.lower() in dictionary)
    word = _LAST_WORD.search(before)
    group = hashed(word[1].lower()) % WORD_FEATURES if word else -1
    return [
        size,
        kinds.count("0") / size,
        kinds.count("A") / size,
        kinds.count("a") / size,
        changes / size,
        len(set(value)) / size,
        covered / size,
        value.count("/") + ("://" in before[-24:]) + before.endswith(("/", ".", "@", "#")),
        before.rstrip(" \"'").endswith(("=", ":")),
        before.endswith(('"', "'")) and after.startswith(('"', "'")),
        *[group == i for i in range(WORD_FEATURES)],
    ]


@dataclass
class SecretModel:
    forest: Forest
    dictionary: frozenset[str]

    def score(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        rows = [features(*finding, self.dictionary) for finding in findings]
        return self.forest.score(np.array(rows, float)) if rows else np.zeros(0)


def list_findings(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every candidate of the documents with the text around it, as (before, value, after)."""

    def find(batch: pa.RecordBatch) -> list:
        found, counts = [], []
        for t in plain_strings(batch.column(text)).to_pylist():
            own = [[t[max(0, a - BEFORE) : a], t[a:b], t[b : b + AFTER]] for a, b in candidates(t)]
            found += own
            counts.append(len(own))
        flat = pa.array(found, pa.list_(pa.string()))
        return [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), flat)]

    found = add_columns(docs.select(text), "found array<array<string>>", find, text, (text,))
    one = found.select(F.explode("found").alias("f"))
    return one.select(*[F.col("f")[i].alias(n) for i, n in enumerate(("before", "value", "after"))])


def known_secret() -> Column:
    """Labels findings that an issuer's prefix or the name they are assigned to gives away.

    Values that stand for a secret in examples are harmless. Values without
    quotes that can as well be a word, a count or a call get no label.
    """
    named = F.col("before").rlike(NAME + OPERATOR + r"\s*[\"']?$") | F.col("before").rlike(USER + "$")
    issued, assigned = F.col("value").rlike(ISSUED), named & ~F.col("value").rlike(PLACEHOLDER)
    unclear = assigned & ~F.col("before").rlike("[\"']$") & F.col("value").rlike(UNCLEAR)
    return F.when(issued | ~unclear, (issued | assigned).cast("int"))


def sample_findings(findings: DataFrame, size: int) -> list[Row]:
    """At most `size` distinct findings of each label (0 and 1), chosen by a hash.

    Every task first reduces its findings to as many, so few are stored.
    """
    ship_library(findings.sparkSession)
    columns = ["before", "value", "after", "label"]
    usable = findings.select(*columns[:3], F.col("label").cast("int").alias("label")).dropna()

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held else table
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
            table = table.sort_by([(c, "ascending") for c in ("place", *columns)])
            held = pa.concat_tables([table.filter(pc.field("label") == v).slice(0, size) for v in (0, 1)])
        if held:
            yield from held.to_batches()

    placed = usable.withColumn("place", F.xxhash64(*columns))
    few = stored(placed.mapInArrow(reduce, placed.schema), "findings")
    return [r for v in (0, 1) for r in few.where(F.col("label") == v).distinct().orderBy("place", *columns).limit(size).collect()]


def fit_secrets(findings: DataFrame, sample: int = 4_000, words: int = 2_000) -> SecretModel:
    """Fit to at most `sample` distinct labelled findings (before, value, after, label).

    Half of them at most have either label, so that secrets are learned
    however rare they are. The dictionary has the `words` most frequent
    words of at least three letters around them. Without findings of both
    labels, all candidates get the same score, 0 without any finding.
    """
    rows = sample_findings(findings, sample // 2)
    counts: dict[str, int] = {}
    for r in rows:
        for word in _LETTERS.findall(f"{r.before} {r.after}".lower()):
            counts[word] = counts.get(word, 0) + 1
    dictionary = frozenset(sorted(counts, key=lambda w: (-counts[w], w))[:words])
    table = [features(r.before, r.value, r.after, dictionary) for r in rows]
    return SecretModel(Forest(np.array(table, float), np.array([r.label for r in rows], float)), dictionary)


def redact_secrets(
    docs: DataFrame, model: SecretModel, threshold: float = 0.5, mark: str = "[SECRET]", text: str = "text"
) -> DataFrame:
    """Replace the secrets in every text by `mark`, and add n_candidates, n_secrets and secret_spans.

    A candidate is a secret if its score reaches `threshold`. secret_spans has
    the start and end of each in the original text, in characters, in a row.
    Whole texts are searched; a null text stays null and has no secrets.
    Columns named like the new ones are replaced.
    """

    def redact(batch: pa.RecordBatch) -> list:
        texts = batch.column(text).to_pylist()
        places = [list(candidates(t or "")) for t in texts]
        scores = model.score(
            [(t[max(0, a - BEFORE) : a], t[a:b], t[b : b + AFTER]) for t, own in zip(texts, places, strict=True) for a, b in own]
        )
        clean, spans, counts, at = [], [], [], 0
        for t, own in zip(texts, places, strict=True):
            secret = [place for place, score in zip(own, scores[at:], strict=False) if score >= threshold]
            at += len(own)
            if secret:
                starts, ends = zip(*secret, strict=True)
                t = mark.join(t[a:b] for a, b in zip((0, *ends), (*starts, len(t)), strict=True))
            clean.append(t)
            spans += [x for place in secret for x in place]
            counts.append(len(secret))
        counts = np.array(counts)
        return [
            pa.array(clean, pa.string()),
            pa.array([len(own) for own in places], pa.int32()),
            pa.array(counts, pa.int32()),
            lists(np.array(spans, np.int32), 2 * counts, pa.int32()),
        ]

    return add_columns(docs, f"`{text}` string, n_candidates int, n_secrets int, secret_spans array<int>", redact, text)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document, by a forest that learns from findings with a telling prefix or name."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_secrets(list_findings(docs).withColumn("label", known_secret()))
    return redact_secrets(docs, model).select("doc_id", "n_candidates", "n_secrets", "secret_spans")
