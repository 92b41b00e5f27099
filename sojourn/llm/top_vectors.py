"""Exact search for the vectors with the highest inner products, over a bit-sliced index."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sojourn.functions.lineage import stored
from sojourn.llm.batches import ranges, release_memory
from sojourn.llm.tables import read
from sojourn.session import ship_library

SCALE = 1024
# Bytes of components in one block of vectors.
BLOCK_BYTES = 8_000_000
# Results that a task holds before it drops those that can't be among the best.
HELD = 2_000_000
LONG = (1 << 63) - 1


def pack_vectors(vectors: DataFrame, rows: int) -> DataFrame:
    """The usable vectors in blocks of at most `rows`, as (ids, lengths, components), all binary.

    `vectors` has an id and a vector. Null vectors and those with null or
    non-finite components are left out. Blocks don't move rows between tasks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, size = [], 0, 0
        for batch in batches:
            longest = int(np.diff(batch.column(1).offsets.to_numpy()).max(initial=1))
            step = max(min(rows, BLOCK_BYTES // (8 * max(longest, 1))), 1)
            for at in range(0, batch.num_rows, step):
                part = usable(batch.slice(at, step))
                if held and (n + len(part[0]) > rows or size + part[2].nbytes > BLOCK_BYTES):
                    yield output(held)
                    held, n, size = [], 0, 0
                held.append(part)
                n, size = n + len(part[0]), size + part[2].nbytes
        if n:
            yield output(held)

    def usable(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        column = batch.column(1)
        valid = column.is_valid().to_numpy(zero_copy_only=False)
        lengths = np.where(valid, np.diff(column.offsets.to_numpy()), 0)
        values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(lengths)), lengths)
        good = valid & (np.bincount(row[~np.isfinite(values)], minlength=len(lengths)) == 0)
        return batch.column(0).to_numpy()[good], lengths[good].astype(np.int64), values[good[row]]

    def output(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        columns = [pa.array([np.concatenate(c).tobytes()], pa.binary()) for c in zip(*held, strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["ids", "lengths", "components"])

    return vectors.mapInArrow(pack, "ids binary, lengths binary, components binary")


def unpack(ids: bytes, lengths: bytes, components: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block and its vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    sizes = np.frombuffer(lengths, np.int64)
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))))
    matrix[np.repeat(np.arange(len(sizes)), sizes), ranges(np.zeros(len(sizes), np.int64), sizes)] = np.frombuffer(components)
    return np.frombuffer(ids, np.int64), matrix


def whole(x: float) -> int:
    """A component scaled and rounded down, of any size."""
    return int(x) * SCALE if abs(x) >= 1 << 53 else math.floor(x * SCALE)


def is_wide(matrix: np.ndarray) -> np.ndarray:
    """Rows with a component so large that a score could leave the range of a long."""
    largest = math.isqrt(LONG // max(matrix.shape[1], 1)) // SCALE - 1
    return (np.abs(matrix) > largest).any(axis=1)


def add_slices(weighted: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Add bitmaps that count 2 ** weight each, row by row; the sums come as slices, lowest bit first.

    Three bitmaps of a weight become one of that weight and a carry of the next.
    """
    total, weight = [], 0
    width = next(iter(weighted.values()))[0].shape[-1]
    while weighted:
        stack = np.vstack(weighted.pop(weight, [np.zeros((1, width), np.uint64)]))
        while len(stack) > 1:
            third = max(len(stack) // 3, 1)
            a, b, rest = stack[:third], stack[third : 2 * third], stack[2 * third :]
            c, rest = rest[:third], rest[third:]
            either = a ^ b
            carry = a & b
            if len(c):
                carry |= c & either
                either = either ^ c
            weighted.setdefault(weight + 1, []).append(carry)
            stack = np.vstack([either, rest])
        total.append(stack[0])
        weight += 1
    return total


class SlicedBlock:
    """An index of some vectors: for each component, one bitmap over the rows per kept bit."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, kept: int = 7):
        self.ids, self.vectors = ids, vectors
        raised = vectors - vectors.min(axis=0)
        bits = int(raised.max(initial=0)).bit_length()
        self.kept, self.dropped = min(kept, bits), max(bits - kept, 0)
        rows = -(-len(ids) // 64) * 64
        self.present = self.pack(np.ones(len(ids), bool), rows)
        levels = (raised.T >> self.dropped)[:, None, :] >> np.arange(self.kept)[None, :, None]
        self.slices = self.pack((levels & 1).astype(bool), rows)

    @staticmethod
    def pack(bits: np.ndarray, rows: int) -> np.ndarray:
        packed = np.packbits(bits, axis=-1, bitorder="little")
        fill = [(0, 0)] * (packed.ndim - 1) + [(0, rows // 8 - packed.shape[-1])]
        return np.ascontiguousarray(np.pad(packed, fill)).view(np.uint64)

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that can be among the k best, by the kept bits alone."""
        weighted: dict[int, list[np.ndarray]] = {}
        for q, slices in zip(query.tolist(), self.slices, strict=True):
            # A negative factor counts how far the component is below its largest value.
            part = slices if q > 0 else ~slices & self.present
            for bit in range(abs(q).bit_length()):
                if abs(q) >> bit & 1:
                    for level in range(self.kept):
                        weighted.setdefault(bit + level, []).append(part[level : level + 1])
        if not weighted or len(self.ids) <= k:
            return np.arange(len(self.ids))
        total = add_slices(weighted)
        # From the highest slice down: rows surely among the best, rows still tied with the k-th, and its sum.
        above, tied, kth = np.zeros_like(self.present), self.present, 0
        for bit in reversed(range(len(total))):
            ones = tied & total[bit]
            if np.bitwise_count(above | ones).sum() >= k:
                tied, kth = ones, kth | 1 << bit
            else:
                above, tied = above | ones, tied & ~total[bit]
        # Dropped bits can move two rows against each other by less than this.
        least = kth - int(np.abs(query).sum())
        if self.dropped == 0:
            chosen = above | tied
        elif least <= 0:
            chosen = self.present
        else:
            above, tied = np.zeros_like(self.present), self.present
            for bit in reversed(range(len(total))):
                if least >> bit & 1:
                    tied = tied & total[bit]
                else:
                    above, tied = above | (tied & total[bit]), tied & ~total[bit]
            chosen = above | tied
        return np.flatnonzero(np.unpackbits(chosen.view(np.uint8), bitorder="little"))

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the k best rows but the query's own; ties go to smaller ids."""
        rows = self.candidates(query, k + int((self.ids == own).sum()))
        rows = rows[self.ids[rows] != own]
        scores = self.vectors[rows] @ query
        order = np.lexsort([self.ids[rows], -scores])[:k]
        return self.ids[rows[order]], scores[order]


def ranked_first(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows (query, id, score) in columns, the k best of each query; ties go to smaller ids."""
    # Of the smallest long there is no negative, so the order is turned by its complement.
    found = found[:, np.lexsort([found[1], ~found[2], found[0]])]
    first = np.flatnonzero(np.diff(found[0], prepend=found[0, :1] - 1))
    place = np.arange(found.shape[1]) - np.repeat(first, np.diff(np.append(first, found.shape[1])))
    return found[:, place < k]


class VectorBlock:
    """A block of vectors that answers queries, through a bit-sliced index where scores surely fit a long."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray):
        self.ids, self.matrix = ids, matrix
        self.wide = is_wide(matrix)
        plain = ~self.wide
        self.index = SlicedBlock(ids[plain], np.floor(matrix[plain] * SCALE).astype(np.int64)) if plain.any() else None

    def search(self, asked: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """The k best rows of each query, as (query, id, score) in columns."""
        width = min(self.matrix.shape[1], queries.shape[1])
        found = [np.zeros((3, 0), np.int64)]
        for own, query, wide in zip(asked.tolist(), queries, is_wide(queries), strict=True):
            if self.index is not None and not wide:
                scaled = np.zeros(self.matrix.shape[1], np.int64)
                scaled[:width] = np.floor(query[:width] * SCALE)
                best, scores = self.index.best(own, scaled, k)
                found.append(np.stack([np.full(len(best), own), best, scores]))
            rows = np.flatnonzero((self.wide | wide) & (self.ids != own))
            if len(rows):
                factors = [whole(x) for x in query[:width].tolist()]
                exact = [sum(whole(x) * f for x, f in zip(v, factors, strict=True)) for v in self.matrix[rows, :width].tolist()]
                scores = np.array([min(max(s, -LONG - 1), LONG) for s in exact], np.int64)
                found.append(np.stack([np.full(len(rows), own), self.ids[rows], scores]))
        return ranked_first(np.concatenate(found, axis=1), k)


def search_blocks(pairs: DataFrame, k: int) -> DataFrame:
    """The k best rows that each task finds for each query, from pairs of a block of vectors and one of queries."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, block = np.zeros((3, 0), np.int64), None, None
        for batch in batches:
            for at in range(batch.num_rows):
                row = [c[at].as_py() for c in batch.columns]
                # All queries of a block of vectors follow one another, so it is indexed once.
                if row[:3] != last:
                    last, block = row[:3], VectorBlock(*unpack(*row[:3]))
                held = np.concatenate([held, block.search(*unpack(*row[3:]), k)], axis=1)
                if held.shape[1] > HELD:
                    held = ranked_first(held, k)
                    if held.shape[1] > HELD // 2:
                        yield output(held)
                        held = held[:, :0]
        yield output(ranked_first(held, k))
        del held, last, block
        release_memory()

    def output(found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "id", "score"])

    return pairs.mapInArrow(search, "query_id long, id long, score long")


def top_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    block: int = 1_000,
    rows: int = 65_536,
) -> DataFrame:
    """For each query, the k vectors with the highest inner product, as (query_id, rank, key, score).

    Components are scaled by 1024 and rounded down, so scores are exact whole
    numbers; one beyond the range of a long counts as the nearest long. Both
    tables have the columns `key` (whole numbers, no nulls) and `vector`; a
    vector with the query's key is no candidate, and of queries with equal
    keys one counts. Ties go to the smaller key. Null vectors and those with
    null or non-finite components take no part, as queries or candidates.

    Queries are stored in blocks of `block`, and every block of up to `rows`
    vectors meets every block of queries, whole blocks being the rows of that
    join. Neither table passes through one task or the driver, and only the k
    best rows per query leave a task.
    """
    ship_library(vectors.sparkSession)
    table = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    asked = queries.groupBy(F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("vector"))
    names = ["query_ids", "query_lengths", "query_components"]
    blocks = stored(pack_vectors(asked, block).toDF(*names), "query-blocks")
    found = search_blocks(pack_vectors(table, rows).crossJoin(blocks), k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best partners of every hundredth embedding among all embeddings."""
    vectors = read(spark, tables_dir, "embeddings")
    return top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
