"""Small helpers that the operators of this package share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.session import fresh_dir

#: Spark removes the shuffle files of a finished query while this is set.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the shared work folder and read it back, so that
    several later steps see the same rows in the same partitions and a lost
    executor costs no recomputation. Nothing needs the shuffle files of that write
    any more, so they go at once instead of filling the disks."""
    return _written(df, fresh_dir(df.sparkSession, label))


@contextmanager
def staged_for(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """A staged table for the steps of a `with` block. Its folder, which is made here,
    goes at the end of the block, so what they return must be written by then."""
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    try:
        yield _written(df, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, made longer until no column of `df` has it."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name


def text_slices(batches: Iterable[pa.RecordBatch], column: int,
                limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `limit` bytes of `column` (one row
    at least), which bounds what a task builds from it at a time."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // limit
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(a, b - a)


def with_bases(df: DataFrame, part: str, size: str, base: str = "_base",
               total: str = "_total") -> DataFrame:
    """Add to each row the sum of `size` over all partitions before its own
    (`part` numbers them) and over all. The running sum is over one row per
    partition, which also bounds what is broadcast."""
    sums = df.groupBy(part).agg(F.sum(size).alias("_size"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bases = sums.select(part, F.coalesce(F.sum("_size").over(before), F.lit(0)).cast("long").alias(base),
                        F.sum("_size").over(every).cast("long").alias(total))
    return df.join(F.broadcast(bases), part)


def with_positions(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `_position`, the gapless rank of each row in `order` from 0, and
    `_total`, the number of rows. Rows are range-partitioned, so that no value
    but an exact tie needs to stay in one task."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_row"), F.lit(1).alias("_one"))
    return (with_bases(staged(ranged, "ranged"), "_part", "_one")
            .withColumn("_position", F.col("_base") + F.col("_row")).drop("_part", "_row", "_one", "_base"))
