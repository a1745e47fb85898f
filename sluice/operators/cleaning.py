"""Row filters, projections and the percentile trim."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.keys import assign_block_ids


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose column equals the value exactly; NULL is dropped."""
    return df.where(F.col(column) == F.lit(value))


def is_missing(c: Column, dtype: str) -> Column:
    """NULL, NaN for floating columns, and the empty string for text."""
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    if dtype == "string":
        return c.isNull() | (c == F.lit(""))
    return c.isNull()


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value (see is_missing) in any of the columns,
    all columns by default."""
    types = dict(df.dtypes)
    cols = list(columns) if columns is not None else list(df.columns)
    keep = F.lit(True)
    for name in cols:
        keep = keep & ~is_missing(F.col(name), types[name])
    return df.where(keep)


def quantile_bounds(df: DataFrame, column: str,
                    probs: Sequence[float] = (0.05, 0.95),
                    names: Sequence[str] = ("p05", "p95")) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics,
    one row. Every row counts, repeats too; no rows gives NULL bounds.

    The aggregate keeps a count per distinct value, merged partially before
    the shuffle, so its memory follows the number of distinct values."""
    q = F.percentile(F.col(column), F.array(*[F.lit(float(p)) for p in probs]))
    out = df.agg(q.alias("_q"), F.count(F.lit(1)).alias("n_rows"))
    return out.select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)], "n_rows")


def trim_percentiles(df: DataFrame, column: str, lo: float = 0.05,
                     hi: float = 0.95, approx_accuracy: int | None = None) -> DataFrame:
    """Keep rows with lo-quantile <= value <= hi-quantile, both computed over
    all rows of df. The bounds are one scalar subquery, run once and folded
    into the filter, so no join is planned.

    Exact bounds keep a count per distinct value; for a column with very
    many distinct values pass approx_accuracy to use a quantile sketch
    (values of the data, rank error about 1/approx_accuracy)."""
    if approx_accuracy:
        agg = F.percentile_approx(F.col(column), [lo, hi], approx_accuracy)
    else:
        agg = F.percentile(F.col(column), F.array(F.lit(lo), F.lit(hi)))
    q = df.agg(agg.alias("_q"))
    bounds = q.select("_q").scalar()
    c = F.col(column)
    return df.where((c >= bounds[0]) & (c <= bounds[1]))


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float] = (0.05, 0.95),
                    accuracy: int = 10_000) -> list[float | None]:
    """Exact quantiles, equal to those of `quantile_bounds`, of a column with any
    number of distinct values. NULLs don't count, NaN is the largest number.

    A sketch brackets each quantile; the next pass counts the rows below a bracket
    and, by value, those inside. Only these values are sorted, over many tasks, and
    two numbers a quantile reach the driver."""
    values = df.select(F.col(column).cast("double").alias("v")).where("v is not null")
    n = values.count()
    if not n:
        return [None] * len(probs)
    ranks = {(i, k) for i, p in enumerate(probs) for k in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))}
    slack, found = 2 / accuracy + 2 / n, {}
    while ranks - found.keys():
        ends = [min(max(p + x, 0.0), 1.0) for p in probs for x in (-slack, slack)]
        sketch = values.agg(F.percentile_approx("v", ends, accuracy)).first()[0]
        low, high = (F.array(*map(F.lit, x)) for x in (sketch[::2], sketch[1::2]))
        place = F.posexplode(F.transform(low, lambda x, i: F.struct(x.alias("low"), F.get(high, i).alias("high"))))
        # All rows below a bracket are one group, merged before the shuffle.
        groups = (values.select("v", place.alias("i", "ends")).where("v <= ends.high")
                  .groupBy("i", F.when(F.col("v") >= F.col("ends.low"), F.col("v")).alias("v")).agg(F.count("*").alias("rows")))
        ordered = assign_block_ids(groups, ["i", "v"], "rows", start_after=-1, out_col="first")
        bases = ordered.groupBy("i").agg(F.min("first").alias("base"))
        rank = F.col("first") - F.col("base")
        wanted = F.filter(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(k).alias("k")) for i, k in sorted(ranks)]),
                          lambda x: (x["i"] == F.col("i")) & (x["k"] >= rank) & (x["k"] < rank + F.col("rows")))
        hits = ordered.join(bases, "i").where("v is not null").select("v", F.explode(wanted).alias("at")).select("at.*", "v")
        found |= {(r.i, r.k): r.v for r in hits.collect()}
        slack *= 4
    result = []
    for i, p in enumerate(probs):
        at = p * (n - 1)
        a, b = found[i, math.floor(at)], found[i, math.ceil(at)]
        result.append(a if a == b else (math.ceil(at) - at) * a + (at - math.floor(at)) * b)
    return result


def trailing_window(df: DataFrame, column: str, run_date: str, days: int) -> DataFrame:
    """Keep rows dated on or after run_date minus days; no upper bound."""
    start = F.date_sub(F.lit(run_date).cast("date"), days)
    return df.where(F.col(column) >= start)


def newer_than(df: DataFrame, column: str, cursor: str) -> DataFrame:
    """Rows whose time text is strictly after the cursor in plain text order.
    NULL never passes. The predicate reaches the Parquet scan."""
    return df.where(F.col(column) > F.lit(cursor))


def any_newer_than(df: DataFrame, columns: Iterable[str], cursor: str) -> DataFrame:
    """Rows where any of the time texts is strictly after the cursor. A plain
    OR of comparisons (NULL fails each), so the predicate reaches the scan."""
    cond = None
    for name in columns:
        c = F.col(name) > F.lit(cursor)
        cond = c if cond is None else (cond | c)
    return df.where(cond)


def project(df: DataFrame, mapping: Mapping[str, str | Column]) -> DataFrame:
    """Select, order and rename: output name -> source column or expression."""
    cols = []
    for out, src in mapping.items():
        expr = F.col(src) if isinstance(src, str) else src
        cols.append(expr.alias(out))
    return df.select(*cols)


def conform(df: DataFrame, columns: Mapping[str, str], required: Sequence[str] = ()) -> DataFrame:
    """Fixed rows from documents: absent optional columns become typed NULLs,
    and a NULL in a required column fails the job."""
    present = set(df.columns)
    cols = []
    for name, dtype in columns.items():
        c = F.col(name) if name in present else F.lit(None).cast(dtype)
        if name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"required field {name} is missing"))).otherwise(c)
        cols.append(c.cast(dtype).alias(name))
    return df.select(*cols)
