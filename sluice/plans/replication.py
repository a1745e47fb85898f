"""Replication of document collections into replica tables.

A run keeps the versions whose time text is after the run's cursor (plain
text order; NULL never passes), keeps the newest whole version per business
key, and formats it for the replica: time texts become TIMESTAMP_NTZ and
JSON fields keep their text, with absent and null both written `null`.
`sluice.plans.loads` merges the result into the replica by key: whole rows, or
for tickets and reviews all but the stored creation fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import json_or_null_literal
from sluice.functions.times import insert_epoch_seconds, parse_doc_time
from sluice.operators.cleaning import any_newer_than
from sluice.operators.ranking import latest_per_key
from sluice.sources.collections import (
    EVENTS, RECOMMENDATIONS, REVIEWS, SESSIONS, TICKETS, CollectionSpec, read_collection)

DEFAULT_CURSOR = "1970-01-01"
# Insert time (epoch seconds, 2026-03-01T00:00:00Z) between the two batches of the
# merge jobs.
SPLIT_EPOCH = 1772323200


def passing(docs: DataFrame, spec: CollectionSpec, cursor: str) -> DataFrame:
    """Versions whose cursor time text is after the cursor."""
    return any_newer_than(docs, spec.cursor_columns, cursor)


def newest_versions(docs: DataFrame, spec: CollectionSpec, cursor: str,
                    columns: Sequence[str] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Per key, the passing version greatest by (newest_by text, _id), NULL
    text lowest: its key, `_id` and the given columns (all by default). Only
    these are scanned and shuffled. Versions with a NULL key are left out. `by`
    names further columns to group by."""
    docs = passing(docs, spec, cursor).where(F.col(spec.key).isNotNull())
    wanted = spec.columns if columns is None else columns
    return latest_per_key(docs, spec.key, [spec.newest_by, "_id"],
                          payload=["_id", *[c for c in dict.fromkeys(wanted) if c not in (spec.key, "_id")]], by=by)


def format_replica(kept: DataFrame, spec: CollectionSpec,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Replica rows from kept versions: required fields present, times
    parsed, JSON text with `null` for absent values, the given columns (all
    of the replica by default) in order."""
    for name in spec.required:
        kept = kept.where(F.col(name).isNotNull())
    cols = []
    for name in columns or spec.columns:
        c = F.col(name)
        if name in spec.time_columns:
            c = parse_doc_time(c)
        elif name in spec.json_columns:
            c = json_or_null_literal(c)
        cols.append(c.alias(name))
    return kept.select(*cols)


def replicate(docs: DataFrame, spec: CollectionSpec, cursor: str = DEFAULT_CURSOR,
              columns: Sequence[str] | None = None) -> DataFrame:
    """One replication batch of a collection: newest passing version per
    key, formatted for its replica table. A caller that needs only some
    columns names them, since Spark can't prune inside the aggregate; `_id`
    may be among them."""
    columns = list(columns or spec.columns)
    return format_replica(newest_versions(docs, spec, cursor, [*columns, *spec.required]), spec, columns)


def rejects(docs: DataFrame, spec: CollectionSpec, cursor: str = DEFAULT_CURSOR) -> DataFrame:
    """Passing versions with a NULL key (missing_key), and keys whose newest
    version lacks a required field (missing_<field>, with that version's
    _id)."""
    label = F.lit(spec.name).alias("collection")
    missing_key = (passing(docs, spec, cursor).where(F.col(spec.key).isNull())
                   .select(label, "_id", F.lit("missing_key").alias("reason")))
    out = missing_key
    if spec.required:
        kept = newest_versions(docs, spec, cursor, spec.required)
        for name in spec.required:
            out = out.unionByName(kept.where(F.col(name).isNull()).select(
                label, "_id", F.lit(f"missing_{name}").alias("reason")))
    return out


def inserted_before(docs: DataFrame, epoch_seconds: int) -> DataFrame:
    """The collection as it stood at a moment: versions inserted earlier."""
    return docs.where(insert_epoch_seconds(F.col("_id")) < F.lit(epoch_seconds))


def inserted_from(docs: DataFrame, epoch_seconds: int) -> DataFrame:
    return docs.where(insert_epoch_seconds(F.col("_id")) >= F.lit(epoch_seconds))


# --- entry points ---------------------------------------------------------

def replicate_sessions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replicate(read_collection(spark, data_dir, SESSIONS), SESSIONS, columns=columns)


def replicate_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replicate(read_collection(spark, data_dir, EVENTS), EVENTS, columns=columns)


def replicate_tickets(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replicate(read_collection(spark, data_dir, TICKETS), TICKETS, columns=columns)


def replicate_recommendations(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replicate(read_collection(spark, data_dir, RECOMMENDATIONS), RECOMMENDATIONS, columns=columns)


def replicate_reviews(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return replicate(read_collection(spark, data_dir, REVIEWS), REVIEWS, columns=columns)


def replication_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for spec in (SESSIONS, EVENTS, TICKETS, RECOMMENDATIONS, REVIEWS):
        part = rejects(read_collection(spark, data_dir, spec), spec)
        out = part if out is None else out.unionByName(part)
    return out


def tickets_since_cursor(spark: SparkSession, data_dir: str,
                         cursor: str = "2026-03-15") -> DataFrame:
    return replicate(read_collection(spark, data_dir, TICKETS), TICKETS, cursor)
