"""Whole-row picks per group (extremes, newest version) and top-k.

Picks are aggregates over a struct whose first fields order the rows, so
Spark merges them partially before the shuffle: a hot key costs one row per
partition, not all of its rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  payload: Sequence[str], use_max: bool) -> DataFrame:
    """Per group of keys, the payload of the row first (use_max=False) or
    last (use_max=True) in the given order."""
    names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[o.alias(n) for o, n in zip(order, names)],
                      *[F.col(p) for p in payload])
    agg = F.max(packed) if use_max else F.min(packed)
    out = df.groupBy(*keys).agg(agg.alias("_pick"))
    return out.select(*keys, *[F.col(f"_pick.{p}").alias(p) for p in payload])


def row_at_min(df: DataFrame, keys: Sequence[str], column: str,
               tiebreak: str, payload: Sequence[str] | None = None) -> DataFrame:
    """Per group, the row with the lowest value; ties go to the smallest
    tiebreak. Rows with a NULL value must be filtered out beforehand."""
    payload = list(payload) if payload is not None else [c for c in df.columns if c not in keys]
    return pick_by_order(df, keys, [F.col(column), F.col(tiebreak)], payload, use_max=False)


def row_at_max(df: DataFrame, keys: Sequence[str], column: str,
               tiebreak: str, payload: Sequence[str] | None = None) -> DataFrame:
    """Per group, the row with the highest value; ties go to the smallest
    tiebreak (the value is negated so one minimum does both)."""
    payload = list(payload) if payload is not None else [c for c in df.columns if c not in keys]
    return pick_by_order(df, keys, [-F.col(column), F.col(tiebreak)], payload, use_max=False)


def latest_per_key(df: DataFrame, key: str, newest_by: Sequence[str],
                   payload: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per key, the whole row that is greatest by the newest_by columns in
    order (NULL lowest). Callers end the list with a unique column so the
    choice is deterministic. `by` names further columns to group by."""
    payload = list(payload) if payload is not None else [c for c in df.columns if c not in (key, *by)]
    packed = F.struct(*newest_by, *[p for p in payload if p not in newest_by])
    out = df.groupBy(key, *by).agg(F.max(packed).alias("_pick"))
    return out.select(key, *by, *[F.col(f"_pick.{p}").alias(p) for p in payload])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in the given order; planned as one
    TakeOrderedAndProject, which keeps k rows per partition."""
    return df.orderBy(*order).limit(k)
