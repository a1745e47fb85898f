"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns each vector into a code whose
Hamming distance follows the angle. Codes are split into bytes, each with an
index of its own. Two codes within a radius must be close in at least one byte
(pigeonhole), so probing the near values of every byte finds all codes within
the radius; these are ranked by the exact cosine of the original vectors.

The sample also sets the radius. Where a block of vectors has fewer candidates
than neighbours are asked for, the radius grows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors that the rotation and the radius are learned from, at most.
FIT_ROWS = 4096
INDEX_BLOCK, QUERY_BLOCK = 16384, 2048
BIT_COUNT = np.bitwise_count(np.arange(256, dtype="u1"))
DISTANCE = BIT_COUNT[np.arange(256)[:, None] ^ np.arange(256)]


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def learn_rotation(sample: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation that bring unit vectors close to the corners of a
    cube (iterative quantisation)."""
    unit = _unit(sample)
    mean = unit.mean(0)
    centred, size = unit - mean, unit.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(size, size)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(centred @ rotation > 0, 1.0, -1.0).T @ centred)
        rotation = (u @ v).T
    return mean, rotation


def binary_codes(x: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits((_unit(x) - mean) @ rotation > 0, axis=1)


def learn_radius(sample: np.ndarray, codes: np.ndarray, k: int, share: float = 0.98) -> int:
    """Hamming distance that covers `share` of the true neighbours in the
    sample. In a larger table the true neighbours are nearer."""
    some = np.arange(min(len(sample), 512))
    near = _unit(sample)[some] @ _unit(sample).T
    near[some, some] = -np.inf
    top = np.argsort(-near, axis=1)[:, :k]
    return int(np.quantile(BIT_COUNT[codes[some][:, None] ^ codes[top]].sum(2), share))


class ByteIndexes:
    """One posting list for each byte of the codes and each of its values."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.lists = []
        for column in codes.T:
            order = np.argsort(column, kind="stable")
            self.lists.append(np.split(order, np.searchsorted(column[order], np.arange(1, 256))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code is no further than `radius`."""
        least, more = divmod(radius, len(code))
        # If the first bytes all differ in more than `least` bits, the rest can't all differ in `least`.
        near = [lists[v] for i, lists in enumerate(self.lists)
                for v in np.flatnonzero(DISTANCE[code[i]] <= least - (i > more))]
        rows = np.unique(np.concatenate(near)) if near else np.empty(0, int)
        return rows[BIT_COUNT[self.codes[rows] ^ code].sum(1, dtype=int) <= radius]


def usable(vector: Column) -> Column:
    """Neither null nor zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The `k` nearest other rows that are found for each row where `is_query`
    holds: query_id, rank from 1, vec_id and score (cosine in double
    precision); ties go to the smaller id.

    Null, zero or non-finite vectors and null ids take no part, nor do vectors
    of another length than most have. An id that repeats counts once, with the
    first of its vectors in their order."""
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    n, asking, size = rows.agg(F.count("*"), F.count_if("asks"), F.mode(F.size("v"))).first()
    schema = "query_id long, rank int, vec_id long, score double"
    if not asking:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("v") == size)
    sample = np.array([x.v for x in rows.select("v", F.xxhash64("id").alias("h")).orderBy("h").limit(FIT_ROWS).collect()])
    mean, rotation = learn_rotation(sample)
    radius = learn_radius(sample, binary_codes(sample, mean, rotation), k)
    parts, asks = -(-n // INDEX_BLOCK), -(-asking // QUERY_BLOCK)

    def once(block: pd.DataFrame) -> pd.DataFrame:
        """All rows of an id are in one block."""
        if block.id.duplicated().any():
            block = block.assign(order=block.v.map(tuple)).sort_values(["id", "order"]).drop_duplicates("id")
        return block

    def search(key, own: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        own, questions = once(own), once(questions)
        if not len(own) or not len(questions):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, ids = np.stack(own.v), own.id.to_numpy()
        norms, index = np.sqrt((x * x).sum(1)), ByteIndexes(binary_codes(x, mean, rotation))
        q = np.stack(questions.v)
        found = []
        for query, vector, code in zip(questions.id, q, binary_codes(q, mean, rotation)):
            reach, wanted = radius, min(k, int((ids != query).sum()))
            while (near := (hit := index.within(code, reach))[ids[hit] != query]).size < wanted:
                reach += len(code)
            score = (x[near] * vector).sum(1) / (norms[near] * np.sqrt((vector * vector).sum()))
            best = np.lexsort((ids[near], -score))[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
        return pd.concat(found)

    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = rows.select("id", "v", block(parts).alias("part"), every(asks).alias("ask"))
    questions = rows.where("asks").select("id", "v", every(parts).alias("part"), block(asks).alias("ask"))
    found = own.groupBy("part", "ask").cogroup(questions.groupBy("part", "ask")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
