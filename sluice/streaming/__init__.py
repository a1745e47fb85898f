"""Tables kept current while exports arrive as a stream.

A micro-batch keeps no state. It reduces its own rows (to the newest version per
key, say) and appends them to a table of pending rows; `fold` reduces all pending
rows by the same rule into the finished table. As the rule gives the same result in
any order and grouping, neither the order of arrival nor the size of a batch
matters, and rows may be late by any time.

The number of the last batch is published together with its rows, so that a batch
that Spark repeats after a stop is skipped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sluice.operators.sinks import PublishedTables


@dataclass(frozen=True)
class StreamJob:
    """How a stream of `source` rows becomes `table`."""
    table: str
    source: str
    schema: Callable[[], StructType]
    rows: Callable[[DataFrame], DataFrame]     # what a source row contributes
    reduce: Callable[[DataFrame], DataFrame]   # fewer rows that say the same
    finish: Callable[[DataFrame], DataFrame]   # the table from all reduced rows

    @property
    def pending(self) -> str:
        return f"{self.table}_pending"


def read_stream(spark: SparkSession, folder: str, schema: StructType, name_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in a folder, optionally only those whose name
    matches name_glob; files_per_batch caps the files in one micro-batch."""
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_completion(docs: DataFrame, tables: PublishedTables, job: StreamJob) -> StreamingQuery:
    """Take in everything available now, then stop."""
    note = f"{job.table} stream"

    def take(batch: DataFrame, number: int) -> None:
        done = tables.note(note)
        if done is None or number > done:
            new = tables.write(job.pending, job.reduce(job.rows(batch)))
            tables.publish({job.pending: tables.appended(job.pending, new)}, {note: number})

    query = (docs.writeStream.foreachBatch(take).trigger(availableNow=True)
             .option("checkpointLocation", f"{tables.root}/_stream/{job.table}").start())
    query.awaitTermination()
    return query


def fold(tables: PublishedTables, job: StreamJob) -> None:
    """Bring the finished table up to date, and leave its pending rows reduced in
    one folder. To be run as often as readers need it."""
    pending = tables.write(job.pending, job.reduce(tables.read(job.pending)))
    columns = [field["name"] for field in pending["schema"]["fields"]]
    tables.publish({job.pending: [pending], job.table: [tables.write(job.table, job.finish(tables.rows([pending], columns)))]})
