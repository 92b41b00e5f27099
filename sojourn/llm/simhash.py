"""Finding near copies of documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.lineage import stored
from sojourn.llm.batches import add_columns, plain_strings
from sojourn.llm.components import connected
from sojourn.llm.tables import read
from sojourn.session import ship_library


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64 bits that over half of the text's shingle hashes have set.

    Words are cut at ASCII white space, with A-Z in lower case. A text with
    fewer words than `shingle` has one shingle of all its words; one without
    words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(min(shingle, len(words)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*parts, strict=False))]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    common = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(common, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """Add the column fingerprint (a long with the 64 bits) to every document; null counts as empty."""

    def find(batch: pa.RecordBatch) -> list:
        texts = plain_strings(batch.column(text)).cast(pa.binary()).to_pylist()
        return [pa.array(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))]

    return add_columns(docs, "fingerprint long", find, text)


def byte_masks(distance: int) -> list[int]:
    """Masks of byte positions, of which every pair within `distance` bits agrees on at least one.

    Such a pair has at least 8 - distance equal bytes, so half of them,
    rounded up, lie in the lower or in the upper four positions.
    """
    half = (8 - distance + 1) // 2
    return [sum(0xFF << 8 * (i + at) for i in chosen) for at in (0, 4) for chosen in combinations(range(4), half)]


def near(x: np.ndarray, y: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs share enough bytes by position, and then differ in at most `distance` bits."""
    differing = np.atleast_1d(x ^ y)
    shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    result = shared >= 8 - distance
    result[result] = np.bitwise_count(differing[result]) <= distance
    return result


def tie(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints, enough links to connect all that links connect.

    Grows one component at a time and compares only with what no component
    has yet, so a large group of near copies takes few comparisons and gives
    one link for each member, not one for each pair.
    """
    left, right = [], []
    rest = np.arange(len(prints))
    while len(rest) > 1:
        open_ends, rest = [rest[0]], rest[1:]
        while open_ends and len(rest):
            at = open_ends.pop()
            found = near(prints[rest], prints[at], distance)
            new, rest = rest[found], rest[~found]
            left.append(np.full(len(new), at))
            right.append(new)
            open_ends.extend(new)
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *left]).astype(np.int64), np.concatenate([empty, *right]).astype(np.int64)


def group_links(keys: np.ndarray, prints: np.ndarray, ids: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the ids of near fingerprints with equal keys; rows are sorted by key."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(first, len(keys)))
    a, b = [], []
    pairs = first[sizes == 2]
    pairs = pairs[near(prints[pairs], prints[pairs + 1], distance)] if len(pairs) else pairs
    a.append(pairs)
    b.append(pairs + 1)
    for start, size in zip(first[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        left, right = tie(prints[start : start + size], distance)
        a.append(left + start)
        b.append(right + start)
    return ids[np.concatenate(a)], ids[np.concatenate(b)]


def indexed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Every fingerprint under the value of its bytes at the positions of each mask, sorted by these keys."""
    chosen = F.array(*[F.lit(np.uint64(m).astype(np.int64).item()) for m in masks])
    keyed = prints.select("id", "fingerprint", F.posexplode(chosen).alias("part", "mask")).select(
        "id", "fingerprint", F.xxhash64("part", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("key")
    )
    return keyed.repartition("key").sortWithinPartitions("key")


def link_groups(keyed: DataFrame, distance: int, limit: int | None = None) -> DataFrame:
    """Links between near fingerprints with equal keys, as (a, b, linked).

    A key that more than `limit` rows turn out to share isn't compared or kept in
    memory: its rows pass through as (id, fingerprint, false).
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, passing = [], 0, None
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("key", "fingerprint", "id")], axis=1)
            if passing is not None:
                through = int(np.searchsorted(rows[:, 0], passing, side="right"))
                yield output(rows[:through, 2], rows[:through, 1], False)
                rows = rows[through:]
            if not len(rows):
                continue
            passing = None
            # The last key may go on in the next batch.
            whole = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
            if held and (whole or held[-1][-1, 0] != rows[-1, 0]):
                yield compared(np.concatenate([*held, rows[:whole]]))
                held, size = [], 0
            elif whole:
                yield compared(rows[:whole])
            held.append(rows[whole:])
            size += len(rows) - whole
            if limit is not None and size > limit:
                group = np.concatenate(held)
                yield output(group[:, 2], group[:, 1], False)
                held, size, passing = [], 0, group[0, 0]
        if held:
            yield compared(np.concatenate(held))

    def compared(rows: np.ndarray) -> pa.RecordBatch:
        prints = np.ascontiguousarray(rows[:, 1]).view(np.uint64)
        return output(*group_links(rows[:, 0], prints, rows[:, 2], distance), True)

    def output(a: np.ndarray, b: np.ndarray, linked: bool) -> pa.RecordBatch:
        columns = [pa.array(a), pa.array(b), pa.array(np.full(len(a), linked))]
        return pa.RecordBatch.from_arrays(columns, ["a", "b", "linked"])

    return keyed.mapInArrow(link, "a long, b long, linked boolean")


def fingerprint_links(prints: DataFrame, distance: int = 3, limit: int = 10_000) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints that differ in at most `distance` bits.

    `prints` has one row (id, fingerprint) per fingerprint. Each is indexed
    under the values of its bytes at the positions of every mask; rows with
    equal values meet in one task, which tallies the bytes that pairs share,
    drops pairs with fewer than 8 - distance and verifies the rest. The links
    connect all that the full set of links connects. `distance` is 0 to 7.

    Where more than `limit` fingerprints share a value, they are indexed again by
    every choice of 8 - distance bytes, all that near pairs surely share. Such a
    finer group differs in `distance` bytes at most.
    """
    ship_library(prints.sparkSession)
    first = stored(link_groups(indexed(prints, byte_masks(distance)), distance, limit), "fingerprint-links")
    crowded = first.where("not linked").select(F.col("a").alias("id"), F.col("b").alias("fingerprint")).distinct()
    finer = [sum(0xFF << 8 * i for i in chosen) for chosen in combinations(range(8), 8 - distance)]
    second = link_groups(indexed(crowded, finer), distance)
    return first.where("linked").union(second).select("a", "b").distinct()


def near_copies(
    docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The fingerprint and the component of every document, as (key, fingerprint, component_id).

    Documents are linked if their fingerprints differ in at most `distance`
    bits; a component is named after the smallest key in it. Keys are whole
    numbers without nulls; rows with equal keys count as copies of one another
    only if their fingerprints are near. Equal fingerprints are compared once.
    """
    prints = stored(add_fingerprints(docs.select(key, text), shingle, text).select(key, "fingerprint"), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(key).cast("long").alias("id")), "distinct-fingerprints")
    found = connected(fingerprint_links(distinct, distance))
    named = distinct.join(found, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) and group of near copies of every document."""
    found = near_copies(read(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
