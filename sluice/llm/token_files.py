"""Token ids as flat binary files that can be memory-mapped.

For each partition P, in ascending order of document id:

- tokens-P.bin   ids, unsigned 16-bit where the vocabulary allows, else 32-bit
- docs-P.bin     document ids, signed 64-bit
- offsets-P.bin  tokens of all documents before each one and after the last,
                 counted over all partitions, unsigned 64-bit

manifest.json lists the partitions. All numbers are little-endian. The folder
must be one that all machines share; it is written through pyarrow's file
systems and memory-mapped where it is a mounted path."""

from __future__ import annotations

import json
import re
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.frames import text_slices
from sluice.llm.tokens import text_encoder

READ_TOKENS = 1 << 20
NO_ID = -1 << 63


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def _put(folder: str, name: str, chunks) -> None:
    """Write a file under a name of its own, then give it its final name: a
    task that runs twice leaves one whole file."""
    store, path = _open(folder)
    with store.open_output_stream(own := f"{path}/.{name}.{uuid4().hex}") as file:
        for chunk in chunks:
            file.write(chunk)
    store.move(own, f"{path}/{name}")


def _get(folder: str, name: str, dtype: str) -> np.ndarray:
    store, path = _open(folder)
    info = store.get_file_info(f"{path}/{name}")
    if not info.size:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(info.path, dtype, "r")
    with store.open_input_file(info.path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append `end_id`, and write the files to `folder`,
    which must not exist yet.

    Null texts count as empty. Rows with a null id come first, stored under the
    smallest 64-bit number; rows that repeat an id are ordered by their text."""
    spark = docs.sparkSession
    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    dtype = "<u2" if max(text_encoder(tokenizer_file).vocabulary_size - 1, end_id) < 1 << 16 else "<u4"

    def write(batches):
        part, ids, sizes = TaskContext.get().partitionId(), [], []
        encoder = text_encoder(tokenizer_file)

        def tokens():
            for some in text_slices(batches, 1):
                ids.append(some.column(0).fill_null(NO_ID).to_numpy())
                for raw in encoder(some.column(1).to_pylist()):
                    own = np.append(np.frombuffer(raw, "<u4"), end_id).astype(dtype)
                    sizes.append(len(own))
                    yield own

        _put(folder, f"tokens-{part:05}.bin", tokens())
        if sizes:
            _put(folder, f"docs-{part:05}.bin", [np.concatenate(ids).astype("<i8")])
            _put(folder, f"sizes-{part:05}.bin", [np.array(sizes, "<u8")])
            yield pa.RecordBatch.from_pydict({"part": [part], "tokens": [sum(sizes)]})

    ordered = docs.select(F.col(id_col).cast("long"), text_col).repartitionByRange(id_col)
    # One row per partition comes back.
    totals = sorted(map(tuple, ordered.sortWithinPartitions(id_col, text_col)
                        .mapInArrow(write, "part long, tokens long").collect()))
    bases = np.cumsum([0, *(n for _, n in totals)]).tolist()
    parts = [part for part, _ in totals]

    def place(batches):
        for batch in batches:
            for i in batch.column(0).to_pylist():
                sizes = _get(folder, f"sizes-{parts[i]:05}.bin", "<u8")
                _put(folder, f"offsets-{parts[i]:05}.bin",
                     [np.concatenate([[0], np.cumsum(sizes)]).astype("<u8") + np.uint64(bases[i])])
            yield batch

    if parts:
        spark.range(0, len(parts), 1, len(parts)).mapInArrow(place, "id long").write.format("noop").mode("overwrite").save()
    manifest = {"dtype": dtype, "end_id": end_id, "tokens": bases[-1], "parts": parts}
    _put(folder, "manifest.json", [json.dumps(manifest).encode()])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: doc_id, start (tokens of all documents before
    it), n_tokens and its ids as little-endian unsigned 32-bit integers."""
    manifest = json.loads(_get(folder, "manifest.json", "u1").tobytes())
    parts, dtype = manifest["parts"], manifest["dtype"]

    def read(batches):
        for part in (parts[i] for batch in batches for i in batch.column(0).to_pylist()):
            tokens, docs = _get(folder, f"tokens-{part:05}.bin", dtype), _get(folder, f"docs-{part:05}.bin", "<i8")
            offsets = _get(folder, f"offsets-{part:05}.bin", "<u8").astype("i8")
            places = offsets - offsets[0]
            groups = np.flatnonzero(np.diff(places[:-1] // READ_TOKENS, prepend=-1))
            for a, b in zip(groups, [*groups[1:], len(docs)]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[a:b], mask=docs[a:b] == NO_ID), pa.array(offsets[a:b]), pa.array(np.diff(offsets[a:b + 1])),
                     pa.array([tokens[i:j].astype("<u4").tobytes() for i, j in zip(places[a:b], places[a + 1:b + 1])],
                              pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")
