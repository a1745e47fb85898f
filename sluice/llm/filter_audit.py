"""What each filter of a chain removes, in every order of the filters.

A document's failures are a set of filters, so the documents of a part fall into
2^n cells. From the cells follows how many documents each coalition of filters
removes, and all else from differences of coalitions: what a filter removes at its
step, what earlier filters had taken, and what it costs in labelled documents.

Shapley values come from the least squares problem whose solution they are: the
additive game closest to the removals, coalitions weighted by the Shapley kernel,
that adds up to what all filters remove together. Its normal equations are solved
in fractions, so the values are exact."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.llm.frames import text_slices

UPPER = bytes(range(65, 91))
MARKS = b"#$%&*|"
MAX_FILTERS = 8


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The solution of a regular system of linear equations."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k, row in enumerate(rows):
            if k != i and row[i]:
                rows[k] = [x - row[i] * y for x, y in zip(row, rows[i])]
    return [row[-1] for row in rows]


def shapley_values(removed: Sequence[int], n: int) -> list[Fraction]:
    """Shapley value of each of `n` filters, from what each coalition (a bit mask)
    removes. The last unknown is the multiplier of the constraint."""
    normal = [[Fraction(0)] * (n + 1) for _ in range(n + 1)]
    right = [Fraction(0)] * (n + 1)
    for coalition in range(1, 2 ** n - 1):
        members = [i for i in range(n) if coalition >> i & 1]
        size = len(members)
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        for i in members:
            right[i] += weight * int(removed[coalition])
            for k in members:
                normal[i][k] += weight
    for i in range(n):
        normal[i][n] = normal[n][i] = Fraction(1)
    right[n] = Fraction(int(removed[-1]))
    return solve(normal, right)[:n]


def audit_part(cells: pd.DataFrame, filters: Sequence[str]) -> pd.DataFrame:
    """All orders and steps of one part, from its documents by set of failures:
    `failed` (a bit mask), `n`, `good` and `toxic`."""
    n = len(filters)
    counts = np.zeros((2 ** n, 3), np.int64)
    np.add.at(counts, cells.failed.to_numpy(), cells[["n", "good", "toxic"]].to_numpy())
    masks = np.arange(2 ** n)
    removed = np.array([counts[(masks & coalition) > 0].sum(0) for coalition in masks])
    total = counts[:, 0].sum()
    shapley = [int(factorial(n) * x) for x in shapley_values(removed[:, 0], n)]
    rows = []
    for order in permutations(range(n)):
        name, before = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here, good, toxic = removed[after] - removed[before]
            rows.append((cells.part.iloc[0], name, step, total - removed[after][0], here, removed[1 << i][0] - here,
                         counts[1 << i][0], good, toxic, shapley[i]))
            before = after
    return pd.DataFrame(rows, columns=AUDIT.replace(" string", "").replace(" long", "").replace(" int", "").split(", "))


AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def audit_filters(cells: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step, with document counts.

    `cells` has `part`, `failed` (bit i: filter i fails), `n`, `good` and `toxic`;
    there are at most 2^n rows a part. `shapley` is the filter's removals summed
    over all orders. A table without rows gives none."""
    if not 2 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"between 2 and {MAX_FILTERS} filters can be audited")
    return cells.groupBy("part").applyInPandas(lambda rows: audit_part(rows, filters), AUDIT)


def text_failures(text: str | None) -> int:
    """Filters that a text fails by itself: bit 0 under 200 words, 1 less than half
    of the words distinct, 2 over three percent capitals A-Z, 3 any of #$%&*|."""
    raw = (text or "").encode()
    words = raw.split()
    capitals, marks = (len(raw) - len(raw.translate(None, x)) for x in (UPPER, MARKS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 3 * len(text or "")) << 2 | (marks > 0) << 3)


FILTERS = "ABCDE"


def failure_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  part_col: str = "lang") -> DataFrame:
    """Documents by part ('' for null) and set of failed filters, with how many of
    them are labelled good (quality 1) and toxic (1).

    The last filter fails a text that a smaller id of any part also has. Null texts
    are empty, null ids larger than all others and without labels, and repeated rows
    of one id don't fail each other. Labels that repeat count once."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in text_slices(batches, 2):
            texts = some.column(2).to_pylist()
            digests = [hashlib.sha256((x or "").encode()).digest() for x in texts]
            yield pa.RecordBatch.from_arrays(
                [some.column(0), some.column(1), pa.array(map(text_failures, texts), pa.int32()), pa.array(digests)],
                ["id", "part", "failed", "digest"])

    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long"), part, text_col).mapInArrow(
        measure, "id long, part string, failed int, digest binary")
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    # Rows of an id are together after the join, so this grouping moves nothing.
    keys = ["digest", "part", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")]
    ids = texts.join(known, "id", "left").groupBy("id", *keys).agg(F.count("*").alias("n"))
    # Copies of a text are counted before they meet: a few rows a text remain.
    kinds = ids.groupBy("digest", "part", "failed", "good", "toxic").agg(
        F.sum("n").alias("n"), F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "n")).alias("first"))
    smallest = F.min(F.struct("first.no_id", "first.id")).over(Window.partitionBy("digest"))
    kinds = kinds.withColumn("smallest", smallest)
    # Rows with no id aren't told apart, so all of them stay where none has an id.
    firsts = (F.when(~F.struct("first.no_id", "first.id").eqNullSafe(F.col("smallest")), 0).otherwise(F.col("first.n")))
    split = kinds.select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("failed"), firsts.alias("n")),
        F.struct((F.col("failed") + 16).alias("failed"), (F.col("n") - firsts).alias("n")))).alias("cell"))
    count = lambda of: F.sum(F.col("cell.n") * F.col(of)).alias(of)
    return split.groupBy("part", "cell.failed").agg(F.sum("cell.n").alias("n"), count("good"), count("toxic"))
