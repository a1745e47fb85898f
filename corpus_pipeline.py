"""A training corpus from raw documents: quality rules, shared lines, near
duplicates and secrets, then packing into sequences.

Each stage takes what the one before it kept, with the columns of `documents`,
and its decisions take effect there. The last returns packed sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import staged
from sluice.llm.line_dedup import drop_shared_lines
from sluice.llm.near_duplicates import near_duplicates
from sluice.llm.packing import pack_documents, packed_sequences
from sluice.llm.quality import judge_documents
from sluice.llm.queries import tokenizer_file
from sluice.llm.secret_scan import scan_documents
from sluice.sources.tables import read_table


COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """The columns of documents, with another text and its length; others go."""
    return docs.select("doc_id", F.col(text).alias("text"), "lang", "source", F.length(text).cast("long").alias("n_chars"))


def _with_rows(docs: DataFrame) -> DataFrame:
    """A written copy in which each row has a number of its own, so that a verdict
    meets its row whatever ids are null or repeat."""
    return staged(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "rows")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules keep. Each row is judged by itself; labels count for
    all rows of their id, and rows without an id have none."""
    rows = _with_rows(docs)
    labels = read_table(spark, sf_dir, "labels").join(rows.select("doc_id", "row"), "doc_id")
    kept = judge_documents(rows, labels.select(F.col("row").alias("doc_id"), "quality"), id_col="row").where("kept")
    return rows.join(kept.select(F.col("doc_id").alias("row")), "row", "left_semi").select(*COLUMNS)


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many of them share."""
    return _with_text(drop_shared_lines(docs), "text")


def near_duplicate_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, repeated rows and rows without an id
    included: the one with the smallest id, null last."""
    rows = _with_rows(docs)
    ids = near_duplicates(rows, id_col="row").select(F.col("doc_id").alias("row"), "class_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = ids.join(rows.select("row", "doc_id"), "row").groupBy("class_id").agg(F.min(order).alias("first"))
    return rows.join(first.select("first.row"), "row", "left_semi").select(*COLUMNS)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return _with_text(scan_documents(docs), "redacted")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 token ids, with the ids of their documents."""
    return packed_sequences(pack_documents(docs, tokenizer_file()))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near duplicates", near_duplicate_documents),
    ("secret scan", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole table of documents, each written and read
    again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
