"""From raw documents to token ids for training, in five stages.

Every stage reads the Parquet table that the one before has written. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sojourn.functions.lineage import stored
from sojourn.llm.decontaminate import find_contamination
from sojourn.llm.pieces import encode_documents
from sojourn.llm.quality import fit_quality, grade_documents
from sojourn.llm.secret_scan import fit_secrets, known_secret, list_findings, redact_secrets
from sojourn.llm.simhash import near_copies
from sojourn.llm.tables import read, tokenizer_file


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The documents with all columns but those `used` packed into one, and a function that unpacks them.

    Packed columns can't be replaced by a job's new ones, whatever their names.
    """
    others = [c for c in docs.columns if c not in used]
    packed = docs.select(*used, *([F.struct(*[F.col(f"`{c}`") for c in others]).alias("set_aside")] if others else []))
    back = [F.col(c) if c in used else F.col("set_aside").getField(c).alias(c) for c in docs.columns]
    return packed, lambda rows: rows.select(back)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely of the lowest quality grade than of a higher one.

    Without ratings of at least two grades nothing tells them apart, and all documents stay.
    """
    model = fit_quality(docs, read(spark, tables_dir, "labels"))
    if len(model.grades) < 2:
        return docs
    packed, unpacked = set_aside(docs, "text")
    return unpacked(grade_documents(packed, model).where("selected"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of every group of near copies, keep one row, with the smallest id that is not null.

    Rows get a number of their own, written once, as ids can be null or repeated.
    """
    packed, unpacked = set_aside(docs, "doc_id", "text")
    rows = stored(packed.withColumn("row_number", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_copies(rows, shingle=3, distance=3, key="row_number")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")
    first = groups.join(rows.select("row_number", "doc_id"), "row_number").groupBy("component_id").agg(
        F.min_by("row_number", order).alias("row_number")
    )
    return unpacked(rows.join(first, "row_number", "left_semi"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is passages of benchmark items."""
    packed, unpacked = set_aside(docs, "text")
    return unpacked(find_contamination(packed, read(spark, tables_dir, "benchmark")).where("not contaminated"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts by a mark; all documents stay."""
    model = fit_secrets(list_findings(docs).withColumn("label", known_secret()))
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    packed, unpacked = set_aside(docs, "text")
    return unpacked(redact_secrets(packed, model)).withColumn("n_chars", length)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document that is left."""
    encoded = encode_documents(docs, tokenizer_file("piece_bpe_32k.model"), drop=("text",))
    return encoded.select("doc_id", "lang", "source", "pieces", F.size("pieces").alias("n_pieces"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
