"""Shards in Hilbert-curve order of several metadata dimensions.

Each dimension is quantised by its own quantiles, which all rows decide. Rows
are sorted by the place of their cell on a Hilbert curve and cut into runs of
equal length, so that each shard spans a small range of every dimension and a
filter on any of them skips most shards."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.frames import with_positions

BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the curve of each row of `cells` (n x dimensions, integers
    under 2**bits)."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):  # undo the turns of the coarser cubes
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(high, q - 1, swap)
            x[i] ^= swap
    for i in range(1, n):  # Gray code
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[n - 1] & q, q - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            index = index << 1 | x[i] >> b & 1
    return index


def _with_ordinals(rows: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Texts replaced by their place among all different ones, so that no two
    share one. Nulls stay."""
    for name in texts:
        values = with_positions(rows.select(name).where(F.col(name).isNotNull()).distinct(), [name])
        rows = rows.join(values.select(name, "_position"), name, "left").drop(name).withColumnRenamed("_position", name)
    return rows


def hilbert_shards(docs: DataFrame, dimensions: Sequence[str], shards: int = 16,
                   id_col: str = "doc_id", bits: int = BITS) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (gapless from 0 in a shard).
    Row counts of any two shards differ by one at most.

    Rows with a null dimension come first in it. Within a cell, `id_col` decides,
    null first. Repeated rows take a slot each. Columns named shard or slot are
    replaced. No rows give no rows."""
    docs = docs.drop("shard", "slot")
    steps = [i / 2 ** bits for i in range(1, 2 ** bits)]
    # Columns of the input lie in a struct, where no name of a helper meets them.
    names = [f"d{i}" for i in range(len(dimensions))]
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), *(F.col(c).alias(x) for c, x in zip(dimensions, names)))
    rows = _with_ordinals(rows, [x for x, kind in rows.dtypes if x in names and kind == "string"])
    values = rows.select("doc", "id", *(F.col(x).cast("double").alias(x) for x in names))
    cuts = [np.array(x or []) for x in values.agg(*(F.percentile_approx(x, steps, 10_000) for x in names)).first()]

    def place(*columns: pd.Series) -> pd.Series:
        cells = [np.where(x.isna(), 0, np.searchsorted(cut, x.to_numpy())) for x, cut in zip(columns, cuts)]
        return pd.Series(hilbert_index(np.stack(cells, 1), bits))

    ranked = with_positions(values.select("doc", "id", F.pandas_udf(place, "long")(*names).alias("curve")), ["curve", "id"])
    shard = F.expr(f"_position * {shards} div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("_position") - first).cast("long"))
            .select("doc.*", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, in slot order. Several tasks write a large one."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
