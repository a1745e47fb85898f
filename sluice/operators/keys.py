"""Dense generated keys without a single-partition sort.

Parents are numbered in a global order: each parent gets the first id of a
block as large as its number of children. The rows are range-partitioned
on the order, each partition sums its own blocks, and a running total over
the (few) partition sums gives every partition its offset; a bounded
window inside each partition does the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.session import fresh_dir


def assign_block_ids(parents: DataFrame, order: Sequence[str], size_col: str,
                     start_after: int | Column = 0, out_col: str = "first_id",
                     partitions: int | None = None) -> DataFrame:
    """Add `out_col`, the first id of each parent's block: start_after + 1
    plus the sizes of all parents before it in `order` (which must be a
    total order). Ids follow the order without gaps."""
    spark = parents.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = parents.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    # Written once to the work folder, with each row's range number, so that
    # both uses below see the same partitioning.
    staged = fresh_dir(spark, "block-ids")
    ranged.write.parquet(staged)
    ranged = spark.read.parquet(staged)
    totals = ranged.groupBy("_part").agg(F.sum(size_col).alias("_total"))
    # One row per partition: a bounded single-partition running sum.
    before = F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    inside = F.sum(size_col).over(Window.partitionBy("_part").orderBy(*order)
                                  .rowsBetween(Window.unboundedPreceding, -1))
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    out = ranged.withColumn("_inside", F.coalesce(inside, F.lit(0))).join(
        F.broadcast(offsets), "_part")
    return (out.withColumn(out_col, (start + F.col("_offset") + F.col("_inside") + 1).cast("long"))
            .drop("_part", "_offset", "_inside"))
