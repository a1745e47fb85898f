"""The operators of this package over whole tables, each a function of
(spark, data_dir). They return keys, counts and digests of what the operators
make, so that results can be compared without moving texts."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.byte_bpe import decode_ids, encode_texts
from sluice.llm.exact_dedup import exact_duplicates
from sluice.llm.filter_audit import FILTERS, audit_filters, failure_cells
from sluice.llm.line_dedup import drop_shared_lines
from sluice.llm.near_duplicates import near_duplicates
from sluice.llm.nearest_vectors import nearest_vectors
from sluice.llm.packing import pack_documents
from sluice.llm.quality import COUNTS, judge_documents
from sluice.llm.secret_scan import joined, scan_documents
from sluice.llm.sharding import hilbert_shards
from sluice.llm.substring_dedup import remove_repeated_bytes
from sluice.llm.token_files import read_token_files, write_token_files
from sluice.session import fresh_dir
from sluice.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of each document and whether the quality rules keep it."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of each document, read back from the binary
    token files written for the whole table."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts, along a Hilbert curve through
    language, source and length."""
    docs = read_table(spark, data_dir, "documents")
    raw = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    rows = docs.select("doc_id", "lang", "source", "n_chars", (F.octet_length(raw) + 1).cast("long").alias("size"),
                       F.crc32(raw).alias("text_crc32"))
    return hilbert_shards(rows, ["lang", "source", "n_chars"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document, and a digest of what stays."""
    kept = drop_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", sha256("text"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of each document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from each document as they stand in an earlier one, and a
    digest of what stays."""
    kept = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), sha256("kept", "kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document, by kind and place."""
    found = scan_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          sha256("ids", "ids_sha256"), sha256("decoded", "decoded_sha256"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes per language, in every order of them."""
    docs, labels = (read_table(spark, data_dir, x) for x in ("documents", "labels"))
    return audit_filters(failure_cells(docs, labels), FILTERS)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row stays of each group of documents with equal texts."""
    found = exact_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def sha256(column: str, name: str = "kept_sha256") -> Column:
    return F.sha2(F.col(column).cast("binary"), 256).alias(name)
