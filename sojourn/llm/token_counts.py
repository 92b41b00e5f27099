"""Counting a document's tokens without making its token ids."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.llm.batches import WordTable, add_columns, plain_strings, split_words, sums
from sojourn.llm.tables import read, tokenizer_file

# Texts in which white space is more than single spaces between words; there
# pieces of white space can span what is cut at a space.
IRREGULAR = r"^ | $|  |\x{2581}"


@lru_cache(maxsize=2)
def _counter(model: str):
    """The tokenizer and the piece counts of the words it has met, once per worker."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    return pieces, WordTable(lambda words: [[len(ids)] for ids in pieces.encode(words, num_threads=1)])


def count_tokens(docs: DataFrame, model: str, limit: int = 4096, text: str = "text") -> DataFrame:
    """Add n_bytes, n_tokens and over_limit (more than `limit` tokens) to every document.

    `model` is the path of a SentencePiece BPE model that every worker can
    read. No piece of such a model continues past the space after a word, so
    a text has the sum of its words' pieces. Each task counts the pieces once
    per distinct word, joins these counts to the words of its documents and
    sums them per document; nothing is shuffled. Texts with leading, trailing
    or repeated spaces are counted whole. A null text counts as empty: no
    bytes, no tokens. Columns named like the new ones are replaced.
    """

    def count(batch: pa.RecordBatch) -> list:
        texts = plain_strings(batch.column(text))
        pieces, table = _counter(model)
        offsets, codes, words = split_words(texts)
        rows = table.find(words)
        per_word = table.values[table.starts[rows]].astype(np.int64)
        tokens = sums(per_word[codes], offsets)
        odd = np.flatnonzero(pc.match_substring_regex(texts, IRREGULAR).to_numpy(zero_copy_only=False))
        for i in odd:
            tokens[i] = len(pieces.encode(texts[i].as_py()))
        return [pc.binary_length(texts).cast(pa.int64()), pa.array(tokens), pa.array(tokens > limit)]

    return add_columns(docs, "n_bytes long, n_tokens long, over_limit boolean", count, text)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes, tokens and whether a context of 4096 tokens is exceeded, for every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select(F.col("doc_id"), "n_bytes", "n_tokens", "over_limit")
