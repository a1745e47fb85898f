"""Merging a batch of rows into a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_by_key(stored: DataFrame, batch: DataFrame, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """Upsert by one full join: matched rows take the batch's columns, NULLs
    included, but for those in `keep`. Where `stored` is bucketed by the key, only
    the batch moves."""
    s, b = stored.alias("s"), batch.select(*stored.columns, F.lit(True).alias("_new")).alias("b")
    new, old = F.col("b._new").isNotNull(), F.col(f"s.{key}").isNotNull()
    def pick(name: str) -> Column:
        from_stored = old if name in keep else ~new
        return F.when(from_stored, F.col(f"s.{name}")).otherwise(F.col(f"b.{name}")).alias(name)
    return s.join(b, F.col(f"s.{key}") == F.col(f"b.{key}"), "full_outer").select(*map(pick, stored.columns))
