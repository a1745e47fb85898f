"""Concatenate-and-cut packing of documents into training sequences.

All documents form one stream of tokens, each closed by an end token. The first
pass encodes every document once and sums the tokens of each partition; prefix
sums over these totals place every document in the stream. The second pass cuts
the stream into fixed windows. A document that crosses a window's boundary
leaves one record in each window that it touches. Only the last sequence is
padded."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.frames import staged, text_slices, with_bases
from sluice.llm.tokens import text_encoder

ENCODED = "doc_id long, part int, before long, doc_tokens long, ids binary"


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Token ids of each document with `end_id` behind them (little-endian
    unsigned 32-bit), and the tokens before it in its partition."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        encoder, part, before = text_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for some in text_slices(batches, 1):
            ids = [x + end for x in encoder(some.column(1).to_pylist())]
            sizes = np.array([len(x) // 4 for x in ids])
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.array(np.full(len(ids), part, "int32")),
                 pa.array(before + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(ids, pa.binary())],
                ["doc_id", "part", "before", "doc_tokens", "ids"])
            before += int(sizes.sum())

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(encode, ENCODED)


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: doc_id, start and length in its
    document, doc_tokens, sequence_id, offset there, and the piece's ids.

    Null and empty texts give the end token alone. Rows that repeat an id are
    packed like any others, and a null id is kept. No rows give no pieces."""
    placed = with_bases(staged(encode_documents(docs, tokenizer_file, end_id, id_col, text_col), "encoded"),
                        "part", "doc_tokens")
    at = F.col("_base") + F.col("before")

    def piece(sequence_id):
        start = F.greatest(sequence_id * length - F.col("at"), F.lit(0))
        size = F.least((sequence_id + 1) * length - F.col("at"), F.col("doc_tokens")) - start
        return F.struct(start.alias("start"), size.alias("length"), sequence_id.alias("sequence_id"),
                        (F.col("at") + start - sequence_id * length).alias("offset"),
                        F.substring("ids", (4 * start + 1).cast("int"), (4 * size).cast("int")).alias("ids"))

    windows = F.sequence(F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length))
    return (placed.withColumn("at", at)
            .select("doc_id", "doc_tokens", F.explode(F.transform(windows, piece)).alias("piece"))
            .select("doc_id", "doc_tokens", "piece.*"))


def packed_sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """Whole sequences: sequence_id, n_tokens without padding, doc_ids in
    order, and `length` ids (little-endian unsigned 32-bit). A group holds
    `length` tokens at most."""
    pad = F.lit(bytearray(np.array([pad_id], "<u4").tobytes()))
    own = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(own.alias("p")).select(
        "sequence_id", F.aggregate("p.length", F.lit(0).cast("long"), lambda a, x: a + x).alias("n_tokens"),
        F.col("p.doc_id").alias("doc_ids"),
        F.rpad(F.aggregate("p.ids", F.lit(bytearray()), lambda a, x: F.concat(a, x)), 4 * length, pad).alias("ids"))
