"""The trie of conversations that begin with the same turns, as a table of its nodes.

A model that has read a shared beginning once can reuse it for all
conversations that go on from there; the nodes say how many those are and what
is saved. Conversations are sorted by the codes of their turns, so that those
under one node stand side by side. The numbers of turns that neighbours share
go into a sparse table of range minima, in which the first and last
conversation of every prefix are found by binary search, each on its own.
Sorted conversations are cut into blocks. A node that goes on in another block
gives one partial row per block, and these are added up in the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sojourn.functions.lineage import materialize
from sojourn.llm.batches import ranges
from sojourn.session import ship_library

# Bytes of a turn's code, and the turns and conversations that a block holds at most (or one conversation).
CODE = 16
BLOCK_TURNS, BLOCK_ROWS = 250_000, 65_536

NODE = (
    "node binary, parent binary, part int, block int, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, n_ends long, ends string, ends_sha256 string"
)


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (the codes of its turns in a row) and sizes (their texts' bytes).

    Turns are put in order of turn, role and code.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    coded = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), code.alias("code"), F.octet_length(text).alias("size")).alias("t"),
    )
    rows = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    paths = rows.select(
        "conv_id",
        F.unhex(F.array_join("t.code", "")).alias("path"),
        F.col("t.size").cast("array<long>").alias("sizes"),
    )
    if conversations is None:
        return paths
    known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return known.join(paths, "conv_id", "full").select(
        "conv_id",
        F.coalesce("path", F.lit(b"")).alias("path"),
        F.coalesce("sizes", F.array().cast("array<long>")).alias("sizes"),
    )


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    n = min(len(a), len(b)) // CODE
    x, y = (np.frombuffer(p, np.uint8, n * CODE).reshape(n, CODE) for p in (a, b))
    other = np.flatnonzero((x != y).any(axis=1))
    return int(other[0]) if len(other) else n


class RangeMinima:
    """A sparse table: the minimum of every range of values whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > 1 << (len(self.levels) - 1):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of values[first..last]."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        result = np.empty(len(first), np.int64)
        for k in np.unique(level):
            at = level == k
            result[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << int(k)) + 1])
        return result

    def extend_right(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The last place up to which all values after `start` are at least `least`."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            table = self.levels[k]
            inside = at + 1 < len(table)
            ok = inside & (table[np.where(inside, at + 1, 0)] >= least)
            at[ok] += 1 << k
        return at

    def extend_left(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The first place from which all values after it up to `start` are at least `least`."""
        at = start.copy()
        for k in reversed(range(len(self.levels))):
            table, step = self.levels[k], 1 << k
            inside = at - step >= 0
            ok = inside & (table[np.where(inside, at - step + 1, 0)] >= least)
            at[ok] -= step
        return at


def block_nodes(
    ids: np.ndarray, paths: list[bytes], sizes: np.ndarray, before: int, after: int, place: tuple[int, int]
) -> pa.RecordBatch:
    """All nodes of a block of sorted conversations; `sizes` are the bytes of all its turns in a row.

    before and after: turns that the first and last conversation share with
    their neighbours in other blocks, -1 without one. Nodes reaching into
    another block carry their key in `node`, and so does each one's `parent`.
    """
    lengths = np.array([len(p) // CODE for p in paths])
    starts = np.cumsum(lengths) - lengths
    codes = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    # Turns shared with the row before: up to the first place where the codes differ.
    both = np.minimum(lengths[1:], lengths[:-1])
    differ = (codes[ranges(starts[1:], both)] != codes[ranges(starts[:-1], both)]).any(axis=1)
    places, first = np.append(np.flatnonzero(differ), len(differ)), np.cumsum(both) - both
    lcp = np.concatenate([[before], np.minimum(places[np.searchsorted(places, first)] - first, both)]).astype(np.int64)
    following = np.append(lcp[1:], after)
    minima, smallest = RangeMinima(lcp), RangeMinima(ids)

    # A row begins the prefixes longer than what it shares; the first row stands for all of its own.
    least = np.where(np.arange(len(ids)) == 0, 0, lcp + 1)
    counts = lengths - least + 1
    offsets = np.cumsum(counts) - counts
    row, depth = np.repeat(np.arange(len(ids)), counts), ranges(least, counts)
    last = minima.extend_right(row, depth)
    begins = depth > lcp[row]
    is_open = ~begins | ((last == len(ids) - 1) & (depth <= after))

    # The row that begins the prefix one turn shorter.
    up = np.maximum(depth - 1, 0)
    above = minima.extend_left(row, up)
    parent = np.where(depth > 0, offsets[above] + up - least[above], -1)

    upto = np.concatenate([[0], np.cumsum(sizes)])
    total = upto[starts + lengths] - upto[starts]
    shared = np.maximum(lcp, 0)
    new = total - (upto[starts + shared] - upto[starts])
    sums = np.concatenate([np.zeros((3, 1), np.int64), np.cumsum([total, new, following < lengths], axis=1)], axis=1)
    members, new_bytes, leaves = sums[:, last + 1] - sums[:, row]
    n = last - row + 1
    shorter = upto[starts[row] + up] - upto[starts[row]]
    # All bytes from this turn on, less those of one reading of each distinct turn.
    own = np.where(begins, total[row] - shorter, new[row])
    saved = members - n * shorter - (new_bytes - new[row] + own)
    children = np.bincount(parent[begins & (parent >= 0)], minlength=len(row))

    # Copies of one conversation stand in a row, the shortest under a node first.
    copy = np.append(False, (lcp[1:] == lengths[1:]) & (lengths[1:] == lengths[:-1]))
    run_start = np.flatnonzero(~copy)
    run_length = np.diff(np.append(run_start, len(ids)))
    run = np.cumsum(~copy) - 1
    ends = np.where(lengths[row] == depth, run_length[run[row]], 0)

    keys: dict[int, bytes] = {}
    for r in dict.fromkeys(row[is_open].tolist()):
        opened = set(np.flatnonzero(is_open[offsets[r] : offsets[r] + counts[r]]).tolist())
        state = hashlib.sha256(b"root")
        for d in range(int(lengths[r]) + 1):
            if d:
                state.update(paths[r][(d - 1) * CODE : d * CODE])
            if d - int(least[r]) in opened:
                keys[int(offsets[r]) + d - int(least[r])] = state.digest()
    conv = smallest.minimum(row, last)
    names = ids.astype("U")
    nothing = hashlib.sha256(b"").hexdigest()
    texts, hashes = [None] * len(row), [nothing] * len(row)
    for i in np.flatnonzero(ends).tolist():
        joined = ",".join(names[row[i] : row[i] + ends[i]])
        if i in keys:
            texts[i] = joined
        else:
            hashes[i] = hashlib.sha256(joined.encode()).hexdigest()
    above_open = np.where(parent >= 0, is_open[parent], True)
    columns = [
        pa.array([keys.get(i) for i in range(len(row))], pa.binary()),
        pa.array([keys.get(p) for p in parent.tolist()], pa.binary()),
        pa.array(np.full(len(row), place[0]), pa.int32()),
        pa.array(np.full(len(row), place[1]), pa.int32()),
        pa.array(conv),
        pa.array(depth),
        pa.array(conv[parent], mask=above_open),
        pa.array(n),
        pa.array(children),
        pa.array(leaves),
        pa.array(saved),
        pa.array(ends),
        pa.array(texts, pa.string()),
        pa.array(hashes),
    ]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in NODE.split(", ")])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last path of a partition."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = batch.column(0)[0].as_py() if first is None else first
            last = batch.column(0)[batch.num_rows - 1].as_py()
    if first is not None:
        part = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pylist([{"part": part, "first": first, "last": last}])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.to_pylist()
        shared = [-1 if r["before"] is None else shared_turns(r["before"], r["first"]) for r in rows]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared, pa.int32())], ["part", "shared"])


def sorted_nodes(paths: DataFrame) -> DataFrame:
    """Nodes of all blocks; those that reach into another block have a row in each."""
    ordered = materialize(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    edges = ordered.select("path").mapInArrow(_edges, "part long, first binary, last binary")
    neighbours = edges.withColumn("before", F.lag("last").over(Window.orderBy("part"))).select("part", "first", "before")
    # Two numbers per partition.
    shared = {r.part: r.shared for r in neighbours.mapInArrow(_compare, "part long, shared int").collect()}
    parts = sorted(shared)
    after = {a: shared[b] for a, b in zip(parts, parts[1:], strict=False)}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        before = shared.get(part, -1)
        ids, paths, sizes, turns = [], [], [], 0
        for batch in batches:
            for conv, path, size in zip(
                batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True
            ):
                if ids and (turns + len(size) > BLOCK_TURNS or len(ids) == BLOCK_ROWS):
                    common = shared_turns(paths[-1], path)
                    yield block_nodes(np.array(ids), paths, np.concatenate(sizes), before, common, (part, block))
                    before, block = common, block + 1
                    ids, paths, sizes, turns = [], [], [], 0
                ids.append(conv)
                paths.append(path)
                sizes.append(size.values.to_numpy())
                turns += len(size)
        if ids:
            yield block_nodes(np.array(ids), paths, np.concatenate(sizes), before, after.get(part, -1), (part, block))

    return ordered.select("conv_id", "path", "sizes").mapInArrow(build, NODE)


def _hash_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of every node's texts, comma-joined in the order they come in."""
    node, state = None, None
    for batch in batches:
        done = []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key == node:
                state.update(b",")
            else:
                if node is not None:
                    done.append({"node": node, "ends_sha256": state.hexdigest()})
                node, state = key, hashlib.sha256()
            state.update(text.encode())
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if node is not None:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}])


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of a conversation, the empty one included.

    `turns` has conv_id, turn, role and text; `conversations` may list further
    conv_ids, also of conversations without any turn. Two turns are the same
    if role and text are. A node's members are the conversations that begin
    with it, and its subtree includes itself:

    * conv_id, the smallest member, and depth, the number of turns, name a node;
      parent_conv_id is the conv_id of the node one turn shorter, null for the root;
    * n_convs members, n_children nodes one turn longer, n_leaves nodes of the
      subtree that nothing goes on from;
    * saved_tokens: over the subtree, the UTF-8 bytes of each node's last text
      times the members that need not read it again, which is all but one;
    * n_ends members end here; ends_sha256 is the SHA-256 of their conv_ids in
      ascending order, comma-joined. A list of them could hold most of the table.

    Null roles and texts count as empty, null turns come first, and turns of
    one number in order of role and content; a repeated row is a further turn.
    Rows without a conv_id are left out, other columns ignored. An empty table
    has no nodes. One task holds the codes of a whole conversation, 16 bytes a
    turn, but no texts.
    """
    ship_library(turns.sparkSession)
    nodes = materialize(sorted_nodes(turn_paths(turns, conversations)))
    counted = ["n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends"]
    parts = nodes.where("node is not null")
    texts = parts.where("ends is not null").select("node", "ends", "part", "block")
    hashed = (
        texts.repartition("node").sortWithinPartitions("node", "part", "block").select("node", "ends")
        .mapInArrow(_hash_in_order, "node binary, ends_sha256 string")
    )
    whole = (
        parts.groupBy("node", "parent", "depth")
        .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in counted])
        .join(hashed, "node", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
        .withColumn("parent_conv_id", F.lit(None).cast("long"))
    )
    columns = ["parent", "conv_id", "depth", "parent_conv_id", *counted, "ends_sha256"]
    above = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    rows = nodes.where("node is null").select(columns).unionByName(whole.select(columns))
    return rows.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *counted, "ends_sha256"
    )
