"""Exact duplicates by grace hashing.

Records are dealt to buckets by a hash and written out, and each bucket goes
through a hash table of bounded size (a dict: open addressing that compares whole
keys). Contents that found no place in a full table are written out again and
dealt anew by another hash, until every bucket has fitted.

Before that, each task of the first scan finds the copies among its own rows, so
that a text which fills a third of the table reaches its bucket once a task
rather than once a row."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from sluice.llm.frames import staged, text_slices

TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
RESULTS = ["keep_id", "group_size", "kept", "text_sha256"]


def one_space(raw: bytes | None) -> bytes:
    """The text with one space for each run of white space; nothing for null."""
    raw = (raw or b"").translate(TO_SPACE)
    while b"  " in raw:
        raw = raw.replace(b"  ", b" ")
    return raw


def copies_within_tasks(rows: DataFrame, text_col: str, table_bytes: int) -> DataFrame:
    """Add `leader`, the row of an equal text seen before in the same task or the
    row itself, and the digest and size of the text. A full table starts anew."""
    place = rows.schema["doc"].dataType.names.index(text_col)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = {}, 0
        for batch in batches:
            texts = pc.struct_field(batch.column("doc"), [place]).cast(pa.large_binary())
            found = []
            for row, raw in zip(batch.column("row").to_pylist(), texts.to_pylist()):
                text = one_space(raw)
                first = seen.get(text)
                if first is None:
                    if held > table_bytes:
                        seen, held = {}, 0
                    held += len(text) + 200
                    first = seen[text] = (row, hashlib.sha256(text).digest(), len(text))
                found.append(first)
            leader, digest, size = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(leader, pa.int64()), pa.array(digest, pa.binary()), pa.array(size, pa.int64())],
                [*batch.schema.names, "leader", "digest", "size"])

    schema = StructType(list(rows.schema)).add("leader", "long").add("digest", "binary").add("size", "long")
    return rows.mapInArrow(find, schema)


def compare_bucket(table_bytes: int):
    """For a task of mapInArrow: the first row of each row's text, or, where the
    table was full before a text came, null and the row as it was."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, held = {}, 0
        for batch in batches:
            for some in text_slices([batch], 3):
                found, rest = [], []
                for row, raw in zip(some.column(0).to_pylist(), some.column(3).cast(pa.large_binary()).to_pylist()):
                    text = one_space(raw)
                    # A text is in the table from its first row on or never.
                    if text not in table and held <= table_bytes:
                        held += len(text) + 200
                        table[text] = row
                    found.append(table.get(text))
                    rest.append(raw if found[-1] is None else None)
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:3], pa.array(rest, pa.binary()).cast(pa.string()), pa.array(found, pa.int64())],
                    ["row", "digest", "size", "text", "first"])
    return compare


def first_rows(records: DataFrame, table_bytes: int) -> DataFrame:
    """(row, first) for `records` (row, digest, size, text): equal texts have the
    same `first`, one of their rows."""
    done, level = [], 0
    while True:
        size = records.agg(F.sum(F.col("size") + 200)).first()[0] or 0
        buckets = max(1, math.ceil(2 * size / table_bytes))
        dealt = records.repartition(buckets, F.xxhash64(F.lit(level), "digest"))
        compared = staged(dealt.mapInArrow(
            compare_bucket(table_bytes), "row long, digest binary, size long, text string, first long"), f"buckets-{level}")
        done.append(compared.where("first is not null").select("row", "first"))
        records = compared.where("first is null").drop("first")
        if records.isEmpty():
            return reduce(DataFrame.union, done)
        level += 1


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     table_bytes: int = 1 << 26) -> DataFrame:
    """Every row of `docs` with `keep_id` (the id of the row that stays of all rows
    with its text), `group_size`, `kept`, and `text_sha256` of the text compared.

    Texts are equal if they are after each run of white space has become one space;
    null counts as empty. The row with the smallest id stays, null ids last; of
    repeated rows with that id exactly one does. Input columns named like the
    results are replaced. A task holds about `table_bytes` of texts."""
    docs = docs.drop(*RESULTS)
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    rows = staged(copies_within_tasks(rows, text_col, table_bytes // 2), "records")
    leaders = rows.where("row = leader").select("row", "digest", "size", F.col("doc")[text_col].alias("text"))
    doc_id = F.col("doc")[id_col]
    groups = rows.groupBy("leader").agg(
        F.count("*").alias("n"), F.min(F.struct(doc_id.isNull(), doc_id.alias("id"), "row")).alias("keep"))
    # One row a task and text, so that no window holds all copies of a text.
    every = Window.partitionBy("first")
    groups = groups.join(first_rows(leaders, table_bytes).withColumnRenamed("row", "leader"), "leader").select(
        "leader", F.sum("n").over(every).alias("group_size"), F.min("keep").over(every).alias("keep"))
    return rows.join(groups, "leader").select(
        "doc.*", F.col("keep.id").alias("keep_id"), "group_size", (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
