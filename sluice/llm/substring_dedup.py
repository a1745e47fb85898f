"""Removing long strings of bytes that stand earlier in a collection.

A suffix array of all texts would be many times their size. Equal strings of
the asked length share their sampled positions, though: each such string holds
at least one position whose short gram has the least hash around it. Only
suffixes at these positions are gathered, and only where the gram repeats.

They are range-partitioned by their leading bytes with sampled splitters and
sorted. Where the leading gram is equal, all strings of the asked length that
hold it are compared: the first keeps its bytes, later ones lose them. Groups
at the edge of a partition may go on in the next one; their strings are
compared again across all partitions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.llm.frames import staged, text_slices

#: Bytes of a gram, and positions handled at a time.
GRAM, CHUNK = 32, 1 << 18
ROWS = 1 << 14
BYTES = np.random.default_rng(11).integers(0, 1 << 63, 256, "u8") * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
POWERS = np.cumprod(np.full(1 << 19, BASE, "u8"))
BACK = np.cumprod(np.full(1 << 19, pow(BASE, -1, 1 << 64), "u8"))


def rolling_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of each run of `size` bytes, along the last axis."""
    n = text.shape[-1]
    sums = np.cumsum(BYTES[text] * POWERS[:n], axis=-1, dtype="u8")
    runs = sums[..., size - 1:].copy()
    runs[..., 1:] -= sums[..., :n - size]
    runs *= BACK[:n - size + 1]
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    return runs ^ (runs >> np.uint64(29))


def sampled_positions(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions, and their grams' hashes, of which each run of `length` bytes
    holds at least one whole; equal runs hold them at equal places."""
    places, hashes, wide = [], [], length - GRAM + 1
    for start in range(0, max(0, len(text) - length + 1), CHUNK):
        least = rolling_hashes(text[start:start + CHUNK + length - 1], GRAM)
        grams, at, reach = least, np.arange(len(least)), 1
        while reach < wide:  # the leftmost least hash of ever longer windows
            step = min(reach, wide - reach)
            lower = least[step:] < least[:-step]
            least, at = np.where(lower, least[step:], least[:-step]), np.where(lower, at[step:], at[:-step])
            reach += step
        at = np.unique(at)
        places.append(at + start)
        hashes.append(grams[at])
    if not places:
        return np.empty(0, int), np.empty(0, "u8")
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


def _repeated_positions(docs: DataFrame, length: int) -> DataFrame:
    """id and the positions in it whose gram stands elsewhere too."""
    def sample(batches):
        for some in text_slices(batches, 1, 1 << 21):
            found = [sampled_positions(np.frombuffer((x or "").encode(), "u1"), length) for x in some.column(1).to_pylist()]
            ids = np.repeat(some.column(0).to_numpy(), [len(x) for x, _ in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(np.concatenate([x for x, _ in found]).astype("i4")),
                 pa.array(np.concatenate([x for _, x in found]).view("i8"))], ["id", "at", "gram"])

    grams = docs.mapInArrow(sample, "id long, at int, gram long")

    def twice(batches):
        """Rows, sorted by gram, that have an equal neighbour."""
        last, known = None, False
        for batch in batches:
            if last is not None:
                batch = pa.concat_batches([last, batch])
            gram = batch.column(2).to_numpy()
            same = np.concatenate([[known], gram[1:] == gram[:-1], [False]])
            keep = same[:-1] | same[1:]
            if len(gram):
                last, known = batch.slice(len(gram) - 1), bool(same[-2])
                yield batch.slice(0, len(gram) - 1).filter(pa.array(keep[:-1])).select(["id", "at"])
        if last is not None and known:
            yield last.select(["id", "at"])

    # Written, so that the grams' shuffle files are gone before texts are shuffled.
    return staged(grams.repartition("gram").sortWithinPartitions("gram").mapInArrow(twice, "id long, at int")
                  .groupBy("id").agg(F.collect_set("at").alias("places")), "places")


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """For each repeated position, the bytes around it that strings of `length`
    with its gram can cover; `skip` of these lie before the text's start, and
    are padding."""
    back = length - GRAM

    def cut(batches):
        for some in text_slices(batches, 1, 1 << 20):
            for doc, text, places in zip(*(c.to_pylist() for c in some.columns)):
                raw = np.frombuffer(text.encode(), "u1")
                places = [x for x in places if x + GRAM <= len(raw)]  # others are of another text
                for i in range(0, len(places), ROWS):
                    at = np.array(places[i:i + ROWS])
                    cells = at[:, None] + np.arange(-back, length)
                    around = raw[np.clip(cells, 0, len(raw) - 1)]
                    strings = pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(back + length), len(at), [None, pa.py_buffer(around)]).cast(pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), doc)), pa.array(at.astype("i4")), strings,
                         pa.array(np.maximum(back - at, 0).astype("i4")),
                         pa.array(np.minimum(len(raw) - at, length).astype("i4"))],
                        ["id", "at", "around", "skip", "rest"])

    return docs.join(_repeated_positions(docs, length), "id").select("id", "text", "places").mapInArrow(
        cut, "id long, at int, around binary, skip int, rest int")


def _earlier_spans(suffixes: DataFrame, length: int) -> DataFrame:
    """id, start and stop of stretches that strings standing earlier cover."""
    back = length - GRAM

    def compare(rows: pa.RecordBatch, edge: np.ndarray):
        """Spans of rows in order, and the strings first seen in groups at an edge."""
        # Rows of a repeated document lie side by side, and count once.
        ids, at = rows.column("id").to_numpy(), rows.column("at").to_numpy()
        once = np.concatenate([[True], (ids[1:] != ids[:-1]) | (at[1:] != at[:-1])])
        rows, edge = rows.filter(pa.array(once)), edge[once]
        n = rows.num_rows
        ids, at = rows.column("id").to_numpy(), rows.column("at").to_numpy().astype("i8")
        around = np.frombuffer(b"".join(rows.column("around").to_pylist()), "u1").reshape(n, -1)
        offset = np.arange(back + 1)
        real = (offset >= rows.column("skip").to_numpy()[:, None]) & (
            offset + length <= back + rows.column("rest").to_numpy()[:, None])
        hashes = rolling_hashes(around, length) + np.arange(back + 1, dtype="u8") * np.uint64(BASE)
        row, place = np.nonzero(real)
        _, first = np.unique(hashes[real], return_index=True)
        again = np.ones(len(row), bool)
        again[first] = False
        repeated = np.zeros_like(real)
        repeated[row[again], place[again]] = True
        hit = np.flatnonzero(repeated.any(1))
        start = at[hit] - back + repeated[hit].argmax(1)
        stop = at[hit] + length - repeated[hit, ::-1].argmax(1)
        new = np.flatnonzero(~again & edge[row])
        begin = at[row[new]] - back + place[new]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ids[hit], ids[row[new]]])), pa.array(np.concatenate([start, begin]).astype("i4")),
             pa.array(np.concatenate([stop, begin + length]).astype("i4")),
             pa.concat_arrays([pa.nulls(len(hit), pa.int64()), pa.array(hashes[row[new], place[new]].view("i8"))])],
            ["id", "start", "stop", "string"])

    def spans(batches):
        held, first = None, None
        equal = lambda grams, one: pa.compute.equal(grams, one).to_numpy(zero_copy_only=False)
        for batch in batches:
            if not batch.num_rows:
                continue
            held = batch if held is None else pa.concat_batches([held, batch])
            grams = pa.compute.binary_slice(held.column("around"), back, length)
            first, last = first or grams[0], grams[-1]
            if held.num_rows >= ROWS and grams[0] != last:
                cut = int(equal(grams, last).argmax())
                yield compare(held.slice(0, cut), equal(grams, first)[:cut])
                held = held.slice(cut)
        if held is not None:
            grams = pa.compute.binary_slice(held.column("around"), back, length)
            yield compare(held, equal(grams, first) | equal(grams, last))

    order = [F.substring("around", back + 1, GRAM), "id", "at"]
    found = staged(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        spans, "id long, start int, stop int, string long"), "spans")
    # Each partition tells a string once, so that no group is larger than the number of partitions.
    place = F.row_number().over(Window.partitionBy("string").orderBy("id", "start"))
    across = found.where("string is not null").withColumn("n", place).where("n > 1")
    return found.where("string is null").union(across.drop("n")).select("id", "start", "stop")


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 100) -> DataFrame:
    """doc_id, n_bytes, removed (array of start, stop in bytes) and the `kept`
    bytes of each row.

    A byte goes if a string of `length` bytes that covers it also starts
    earlier: in a smaller id, or before in the same text. Null texts count as
    empty. Repeated rows count as one document and all get its result. So do rows
    that repeat an id with other texts: what goes from one goes from all. Rows with a null id keep all bytes and
    count for none."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    spans = _earlier_spans(_suffixes(texts.where("id is not null"), length), length)
    spans = spans.groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))

    def remove(batches):
        for some in text_slices(batches, 1):
            sizes, gone, kept = [], [], []
            for text, found in zip(some.column(1).to_pylist(), some.column(2).to_pylist()):
                raw, runs, at, out = text.encode(), [], 0, []
                for start, stop in sorted((x["start"], x["stop"]) for x in found or ()):
                    if runs and start <= runs[-1][1]:
                        runs[-1] = (runs[-1][0], max(stop, runs[-1][1]))
                    else:
                        runs.append((start, stop))
                for start, stop in runs:
                    out.append(raw[at:start])
                    at = stop
                sizes.append(len(raw))
                gone.append(runs)
                kept.append(b"".join([*out, raw[at:]]))
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(sizes), pa.array(gone, span), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, removed array<struct<start int, stop int>>, kept binary")
