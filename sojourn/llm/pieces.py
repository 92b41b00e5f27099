"""SentencePiece encoding by suffix-array matching, and decoding.

The words of a batch are joined to one text and its suffixes sorted. A binary
search finds the range of suffixes that begin with each piece of the model,
and so every place where the piece occurs. These places are edges from a
piece's start to its end. Edges are sorted by position and relaxed from left
to right: each position keeps the piece that ends there in the model's own
segmentation of the text before it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm.batches import WordTable, add_columns, lists, plain_strings, ranges, split_words
from sojourn.llm.tables import read, tokenizer_file

SPACE = "▁"
_CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_MEMO_BITS = 20
# Characters of the parts in which long words are encoded, and by how many these overlap.
PART, OVERLAP = 1000, 100
# Characters that are encoded side by side.
AT_ONCE = 150_000


class PieceModel:
    """The pieces of a SentencePiece BPE model with byte fallback, and which of them can stand side by side.

    Such a model merges neighbouring symbols, best score first and leftmost
    first among equals, as long as the result is a piece.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
        self.byte_ids = np.zeros(256, np.int32)
        self.size = len(model.pieces)
        self.bytes: list[bytes] = [b""] * self.size
        for i, p in enumerate(model.pieces):
            if p.type == p.BYTE:
                self.bytes[i] = bytes([int(p.piece[3:5], 16)])
                self.byte_ids[self.bytes[i][0]] = i
            elif p.type == p.NORMAL:
                self.bytes[i] = p.piece.encode()
        self.scores = {i: model.pieces[i].score for i in normal.values()}
        # A number beyond all pieces stands for a character that is no piece; it never merges.
        self.unknown = self.size
        self.merged_at = np.full(self.size + 1, np.inf)
        self.left = np.full(self.size + 1, -1, np.int64)
        self.right = np.full(self.size + 1, -1, np.int64)
        usable, pairs = [], {}
        for piece, i in normal.items():
            for cut in range(1, len(piece)):
                a, b = normal.get(piece[:cut]), normal.get(piece[cut:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = self.scores[i]
            last = self.last_merge(piece, normal)
            if last is not None:
                usable.append(i)
                if len(piece) > 1:
                    self.merged_at[i] = self.scores[i]
                    self.left[i], self.right[i] = last
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_scores = np.array([pairs[k] for k in self.pair_keys.tolist()])
        self.usable = np.array(usable, np.int64)
        self.memo_keys = np.full(1 << _MEMO_BITS, -1, np.int64)
        self.memo = np.zeros(1 << _MEMO_BITS, bool)
        self.prepare_search()

    def last_merge(self, piece: str, normal: dict[str, int]) -> tuple[int, int] | None:
        """The two pieces that the model merges last to form this one, or none if it never forms it."""
        parts = list(piece)
        while len(parts) > 2:
            joined = [normal.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            scores = [-np.inf if j is None else self.scores[j] for j in joined]
            best = max(scores)
            if best == -np.inf:
                return None
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 1:
            return (-1, -1)
        ids = tuple(normal.get(p, self.unknown) for p in parts)
        return None if self.unknown in ids else ids

    def prepare_search(self) -> None:
        """Bounds of every usable piece for each eight bytes of a suffix, as big-endian numbers."""
        lengths = np.array([len(self.bytes[i]) for i in self.usable])
        depth = -(-int(lengths.max(initial=1)) // 8)
        low = b"".join(self.bytes[i].ljust(8 * depth, b"\0") for i in self.usable)
        high = b"".join(self.bytes[i].ljust(8 * depth, b"\xff") for i in self.usable)
        self.low = np.frombuffer(low, ">u8").reshape(-1, depth).astype(np.uint64)
        self.high = np.frombuffer(high, ">u8").reshape(-1, depth).astype(np.uint64)
        self.lengths = lengths
        texts = [b.replace(SPACE.encode(), b" ") for b in self.bytes]
        self.text_lengths = np.array([len(t) for t in texts])
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.text = np.frombuffer(b"".join(texts), np.uint8)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the model leaves pieces a and b side by side, each formed on its own.

        Undoes the merges that formed them, latest first. Before each, the
        symbols at the boundary must not have had a better merge.
        """
        keys = a << 32 | b
        slots = (keys * np.int64(0x9E3779B97F4A7C15 - (1 << 64)) >> (64 - _MEMO_BITS)) & ((1 << _MEMO_BITS) - 1)
        known = self.memo_keys[slots] == keys
        result = self.memo[slots]
        if not known.all():
            new, at = np.unique(keys[~known], return_inverse=True)
            answers = self.check_pairs(new >> 32, new & 0xFFFFFFFF)
            result[~known] = answers[at]
            new_slots = np.zeros(len(new), np.int64)
            new_slots[at] = slots[~known]
            self.memo_keys[new_slots] = new
            # Of several new pairs in one slot the last one stays.
            stays = self.memo_keys[new_slots] == new
            self.memo[new_slots[stays]] = answers[stays]
        return result

    def check_pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        result = np.ones(len(a), bool)
        open_pairs = np.arange(len(a))
        limit, strict = np.full(len(a), -np.inf), np.ones(len(a), bool)
        while len(open_pairs):
            keys = a << 32 | b
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            score = np.where(self.pair_keys[at] == keys, self.pair_scores[at], -np.inf)
            joins = (score > limit) | (~strict & (score == limit))
            result[open_pairs[joins]] = False
            go = ~joins & (np.isfinite(self.merged_at[a]) | np.isfinite(self.merged_at[b]))
            open_pairs, a, b = open_pairs[go], a[go], b[go]
            # Equal merges happen from left to right, so of two the right one is undone first,
            # and an equal merge at the boundary comes after one on its left but before one on its right.
            undo_left = self.merged_at[a] < self.merged_at[b]
            limit, strict = np.where(undo_left, self.merged_at[a], self.merged_at[b]), undo_left
            a, b = np.where(undo_left, self.right[a], a), np.where(undo_left, b, self.left[b])
        return result


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes by their first 8 * depth bytes, and the eight bytes at every position.

    Zero bytes end words; what follows one doesn't matter. Sorts by eight
    bytes first and then doubles the length, for suffixes that go on.
    """
    padded = np.concatenate([text, np.zeros(8 * depth + 8, np.uint8)])
    eight = np.zeros(len(padded) - 7, np.uint64)
    for i in range(8):
        eight = eight << np.uint64(8) | padded[i : len(padded) - 7 + i]
    order = np.argsort(eight[: len(text)])
    ends = np.flatnonzero(padded == 0)
    word_left = ends[np.searchsorted(ends, np.arange(len(text)))] - np.arange(len(text))
    ranked = eight[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    rank = np.zeros(len(text), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    covered = 8
    while covered < 8 * depth:
        # Suffixes with equal ranks stand side by side, so sorting those that go on leaves the others in place.
        places = np.flatnonzero(word_left[order] >= covered)
        if not len(places):
            break
        some = order[places]
        keys = rank[some] << 32 | rank[some + covered]
        again = np.argsort(keys)
        some, keys = some[again], keys[again]
        order[places] = some
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[some] = np.maximum.accumulate(np.where(new, places, 0))
        covered *= 2
    return order, eight


def search(
    order: np.ndarray, eight: np.ndarray, level: int, low: np.ndarray, high: np.ndarray, values: np.ndarray, side: str
) -> np.ndarray:
    """Binary search for every value among the suffixes from low to high, by the eight bytes at this level."""
    while (active := low < high).any():
        middle = np.minimum((low + high) // 2, len(order) - 1)
        found = eight[order[middle] + 8 * level]
        before = active & (found <= values if side == "right" else found < values)
        low, high = np.where(before, middle + 1, low), np.where(active & ~before, middle, high)
    return low


def occurrences(model: PieceModel, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where pieces occur in the text, as (start, piece)."""
    depth = model.low.shape[1]
    order, eight = sort_suffixes(text, depth)
    begin = np.zeros(len(model.usable), np.int64)
    end = np.full(len(model.usable), len(order), np.int64)
    for level in range(depth):
        longer = np.flatnonzero((model.lengths > 8 * level) & (begin < end))
        inside = begin[longer], end[longer]
        begin[longer] = search(order, eight, level, *inside, model.low[longer, level], "left")
        end[longer] = search(order, eight, level, *inside, model.high[longer, level], "right")
    counts = end - begin
    return order[ranges(begin, counts)], np.repeat(model.usable, counts)


def encode_words(model: PieceModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all words in a row, and how many each has; spaces are written as the model's own sign.

    A long word, such as a text in a script without spaces, is encoded in
    parts that overlap, side by side with other words.
    """
    if max(map(len, words), default=0) <= PART + OVERLAP:
        return encode_parts(model, [w.encode() for w in words])
    parts, first = [], []
    for w in words:
        first.append(len(parts))
        parts += [w[at : at + PART + OVERLAP].encode() for at in range(0, max(len(w) - OVERLAP, 1), PART)]
    made = [encode_parts(model, parts[at : at + AT_ONCE // PART]) for at in range(0, len(parts), AT_ONCE // PART)]
    values, lengths = (np.concatenate(c) for c in zip(*made, strict=True))
    ends = np.cumsum(lengths)
    found = []
    for w, a, b in zip(words, first, [*first[1:], len(parts)], strict=True):
        ids = [values[ends[i] - lengths[i] : ends[i]] for i in range(a, b)]
        joined = join_parts(model, w, ids) if b - a > 1 else ids[0]
        found.append(encode_parts(model, [w.encode()])[0] if joined is None else joined)
    return np.concatenate(found), np.array([len(ids) for ids in found])


def join_parts(model: PieceModel, word: str, parts: list[np.ndarray]) -> np.ndarray | None:
    """The ids of a word from those of its overlapping parts, or none if they nowhere fit together.

    Only one row of pieces for a text has all neighbours staying apart. So if
    two parts both have a cut at some place, and the pieces around it stay apart,
    the row that changes from one part to the other there is the right one.
    """
    sizes = np.array([len(b) for b in model.bytes])
    starts = np.concatenate([[0], np.cumsum([len(word[at : at + PART].encode()) for at in range(0, len(word), PART)])])
    kept, held, cuts = [], parts[0], np.cumsum(sizes[parts[0]])
    for k, following in enumerate(parts[1:], 1):
        own = starts[k] + np.cumsum(sizes[following]) - sizes[following]
        shared, left, right = np.intersect1d(cuts, own, return_indices=True)
        # Single bytes can lie within a character.
        whole = (sizes[held[left]] > 0) & ~np.isin(held[left], model.byte_ids) & ~np.isin(following[right], model.byte_ids)
        fits = np.flatnonzero(whole)
        fits = fits[model.stay_apart(held[left[fits]].astype(np.int64), following[right[fits]].astype(np.int64))]
        if not len(fits):
            return None
        # Far from both ends, as the end of a part can change the pieces before it.
        at = fits[len(fits) // 2]
        kept.append(held[: left[at] + 1])
        held, cuts = following[right[at] :], (own + sizes[following])[right[at] :]
    return np.concatenate([*kept, held])


def encode_parts(model: PieceModel, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of all words in a row, and how many each has."""
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    text = np.frombuffer(b"\0".join(raw) + b"\0", np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    start, piece = occurrences(model, text)
    length = np.array([len(b) for b in model.bytes] + [0])[piece]
    # Characters that are no piece get an edge of their own.
    lead = np.ones(len(text), bool)
    lead[starts + sizes] = False
    lead &= (text & 0xC0) != 0x80
    width = np.select([text < 0x80, text < 0xE0, text < 0xF0], [1, 2, 3], 4)
    lead[start[length == width[start]]] = False
    unknown = np.flatnonzero(lead)
    start, length = np.concatenate([start, unknown]), np.concatenate([length, width[unknown]])
    piece = np.concatenate([piece, np.full(len(unknown), model.unknown)])
    # Sort edges by where they end in their word, so that all words are relaxed at once.
    word_start = np.repeat(starts, sizes + 1)
    place = start + length - word_start[start]
    by_place = np.argsort(place.astype(np.uint16) if place.max(initial=0) < 1 << 16 else place, kind="stable")
    start, length, piece = start[by_place], length[by_place], piece[by_place]
    groups = np.concatenate([[0], np.cumsum(np.bincount(place))])
    last, back = np.full(len(text) + 1, model.unknown), np.zeros(len(text) + 1, np.int64)
    count = np.zeros(len(text) + 1, np.int64)
    for a, b in zip(groups[:-1].tolist(), groups[1:].tolist(), strict=True):
        if a < b:
            s, p, n = start[a:b], piece[a:b], length[a:b]
            fits = model.stay_apart(last[s], p)
            s, p, n = s[fits], p[fits], n[fits]
            last[s + n], back[s + n] = p, n
            count[s + n] = count[s] + np.where(p == model.unknown, n, 1)
    # Walk back from the end of every word.
    at, total = starts + sizes, count[starts + sizes]
    ends = np.cumsum(total)
    ids, write = np.zeros(int(total.sum()), np.int32), ends.copy()
    active = np.flatnonzero(at > starts)
    while len(active):
        here = at[active]
        p, n = last[here], back[here]
        if not n.all():
            raise ValueError("the model's pieces don't fit its merges")
        odd = p == model.unknown
        write[active] -= np.where(odd, n, 1)
        ids[write[active][~odd]] = p[~odd]
        ids[ranges(write[active][odd], n[odd])] = model.byte_ids[text[ranges(here[odd] - n[odd], n[odd])]]
        at[active] = here - n
        active = active[at[active] > starts[active]]
    return ids, total


@lru_cache(maxsize=2)
def _loaded(path: str) -> tuple[PieceModel, WordTable]:
    """The model and the ids of the words it has met, once per worker."""
    model = PieceModel(path)
    return model, WordTable(lambda words: encode_words(model, words), limit=1_500_000, at_once=AT_ONCE)


def encode_batch(path: str, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and how many each text has."""
    _, table = _loaded(path)
    texts = pc.replace_substring(texts, " ", SPACE)
    # Texts with other white space than single spaces between words are cut with their runs of spaces whole.
    odd = pc.match_substring_regex(texts, f"^$|^{SPACE}|{SPACE}$|{SPACE}{SPACE}").to_numpy(zero_copy_only=False)
    offsets, codes, words = split_words(pc.if_else(pa.array(odd), "", texts), SPACE)
    rows = table.find([SPACE + w for w in words])[codes]
    lengths = table.lengths[rows]
    ids = table.values[ranges(table.starts[rows], lengths)]
    ends = np.concatenate([[0], np.cumsum(lengths)])[offsets]
    if not odd.any():
        return ids, np.diff(ends)
    parts = [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]
    for i in np.flatnonzero(odd):
        chunks = _CHUNKS.findall(SPACE + t) if (t := texts[i].as_py()) else []
        distinct = list(dict.fromkeys(chunks))
        found = dict(zip(distinct, table.find(distinct).tolist(), strict=True))
        own = np.array([found[c] for c in chunks], np.int64)
        parts[i] = table.values[ranges(table.starts[own], table.lengths[own])]
    return np.concatenate(parts), np.array([len(p) for p in parts])


def decode_batch(path: str, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
    """The texts that ids in a row stand for, given how many each text has."""
    model, _ = _loaded(path)
    sizes = model.text_lengths[ids]
    data = model.text[ranges(model.text_starts[ids], sizes)].tobytes()
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])].tolist()
    # The first piece has a space before the text that isn't part of it.
    return [data[a:b].decode(errors="replace")[1:] for a, b in zip(ends, ends[1:], strict=False)]


def encode_documents(docs: DataFrame, model: str, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """Add pieces, the ids of every whole text, and restored, whether decoding them gives the text back.

    `model` is the path of a SentencePiece BPE model that every worker can
    read, one that keeps all white space and falls back to bytes. No piece of
    such a model goes on past the space after a word, so words are encoded
    once per batch. A null or empty text has no pieces. The model's own sign
    for a space can't be told from a space, so texts with it aren't restored.
    Columns named like the new ones are replaced, those in `drop` left out.
    """

    def encode(batch: pa.RecordBatch) -> list:
        texts = plain_strings(batch.column(text))
        ids, lengths = encode_batch(model, texts)
        same = pc.equal(texts, pa.array(decode_batch(model, ids, lengths), pa.string()))
        return [lists(ids, lengths, pa.int32()), same]

    return add_columns(docs, "pieces array<int>, restored boolean", encode, text, drop)


def decode_documents(encoded: DataFrame, model: str, name: str = "decoded") -> DataFrame:
    """Add the text that the ids in the column pieces stand for; null or no pieces give an empty text.

    Bytes that form no character become replacement characters.
    """

    def decode(batch: pa.RecordBatch) -> list:
        column = batch.column("pieces")
        column = pc.if_else(pc.is_valid(column), column, pa.scalar([], column.type))
        texts = decode_batch(model, column.flatten().to_numpy(), np.diff(column.offsets.to_numpy()))
        return [pa.array(texts, pa.string())]

    return add_columns(encoded, f"`{name}` string", decode)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the document back."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(docs, tokenizer_file("piece_bpe_32k.model"), drop=("text",))
    return encoded.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "restored")
