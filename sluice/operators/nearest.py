"""The nearest earlier or later value of the same key.

A window over a key would put all its rows into one task. Here rows are
range-partitioned by key and order, so a key with a third of all rows spreads
over many tasks; each looks at its own rows, and one row per partition carries
the value across the edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.session import fresh_dir


def with_nearest(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
                 out_col: str, after: bool = False) -> DataFrame:
    """Add `out_col`: `value` of the closest row before this one (`after`: behind
    it) in `order` that has the same keys and a value that isn't NULL; NULL if there
    is none. A NULL key counts as a key. `order` should be total within a key."""
    spark, path, names = rows.sparkSession, fresh_dir(rows.sparkSession, "nearest"), [*keys, *order]
    # Written once, so that both uses below see the same ranges.
    (rows.withColumn("_value", value).repartitionByRange(*names)
     .withColumn("_part", F.spark_partition_id()).write.parquet(path))
    ranged = spark.read.parquet(path)
    closest, towards = (F.min, F.desc) if after else (F.max, F.asc)
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.last("_value", ignorenulls=True).over(
        before(Window.partitionBy("_part", *keys).orderBy(*map(towards, order))))
    edge = F.when(F.col("_value").isNotNull(), F.struct(*names, "_value"))
    edges = ranged.groupBy("_part").agg(closest(edge).alias("_edge"))
    # One row per partition: a bounded window, and a bounded broadcast.
    edges = edges.select("_part", closest("_edge").over(before(Window.orderBy(towards("_part")))).alias("_edge"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col("_edge")[k])
    return (ranged.withColumn("_inside", inside).join(F.broadcast(edges), "_part")
            .withColumn(out_col, F.coalesce("_inside", F.when(same, F.col("_edge")["_value"])))
            .drop("_part", "_value", "_inside", "_edge"))
