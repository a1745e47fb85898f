"""Reports across all five document collections: version statistics, late
arrivals, and one profile row per user."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import json_array_size, json_value_digest
from sluice.functions.times import insert_epoch_seconds, insert_time, parse_doc_time
from sluice.operators.nearest import with_nearest
from sluice.plans.replication import (
    replicate_recommendations, replicate_reviews, replicate_sessions, replicate_tickets)
from sluice.sources.collections import ALL, TICKETS, CollectionSpec, read_collection

LATE_SECONDS = 86_400


def business_time(spec: CollectionSpec) -> F.Column:
    """The time a version describes: its newest-by field, except tickets,
    whose update time falls back to the creation time."""
    if spec is TICKETS:
        return F.coalesce(parse_doc_time(F.col("updated_at")), parse_doc_time(F.col("created_at")))
    return parse_doc_time(F.col(spec.newest_by))


def version_stats(docs_by_spec: list[tuple[CollectionSpec, DataFrame]]) -> DataFrame:
    """Per collection: documents, distinct keys, most versions of one key,
    keys with several versions, and documents with a NULL key. An empty
    collection has a row of zeros."""
    spark = docs_by_spec[0][1].sparkSession
    keys = spark.createDataFrame([(s.name, None, 0) for s, _ in docs_by_spec], "collection string, key string, one int")
    for s, d in docs_by_spec:
        keys = keys.union(d.select(F.lit(s.name), F.col(s.key), F.lit(1)))
    per_key = keys.groupBy("collection", "key").agg(F.sum("one").alias("n"))
    has_key = F.col("key").isNotNull()
    return per_key.groupBy("collection").agg(
        F.sum("n").alias("docs"),
        F.count(F.when(has_key, 1)).alias("keys"),
        F.coalesce(F.max(F.when(has_key, F.col("n"))), F.lit(0)).alias("max_versions"),
        F.count(F.when(has_key & (F.col("n") >= 2), 1)).alias("multi_version_keys"),
        F.coalesce(F.sum(F.when(~has_key, F.col("n"))), F.lit(0)).alias("null_keys"))


def state_history(docs_by_spec: list[tuple[CollectionSpec, DataFrame]]) -> DataFrame:
    """Every state that a document has had and when it was current: valid_from its
    insert time, valid_to that of the key's next state (NULL for the current one).

    Versions follow each other by `_id`; one that repeats the content before it is
    no new state, a return to an older content is. JSON compares by value. Versions
    without a business key are left out."""
    parts = []
    for spec, docs in docs_by_spec:
        content = [json_value_digest(F.col(c)).alias(c) if c in spec.json_columns else F.col(c) for c in spec.columns]
        parts.append(docs.where(F.col(spec.key).isNotNull()).select(
            F.lit(spec.name).alias("collection"), F.col("_id").alias("document_id"), F.col(spec.key).alias("business_key"),
            F.sha2(F.to_json(F.struct(*content)), 256).alias("content")))
    keys, order = ["collection", "business_key"], ["document_id"]
    versions = with_nearest(reduce(DataFrame.unionByName, parts), keys, order, F.col("content"), "earlier")
    states = versions.where("earlier is null or earlier != content").select(
        "collection", "document_id", "business_key", insert_time(F.col("document_id")).alias("valid_from"))
    return with_nearest(states, keys, order, F.col("valid_from"), "valid_to", after=True)


def late_documents(docs_by_spec: list[tuple[CollectionSpec, DataFrame]]) -> DataFrame:
    """Per collection and business day, versions stored a day or more after
    their business time (insert time from the document id, UTC)."""
    parts = []
    for spec, docs in docs_by_spec:
        t = business_time(spec)
        business_micros = F.timestamp_diff(
            "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)
        inserted_micros = insert_epoch_seconds(F.col("_id")) * F.lit(1_000_000)
        late = inserted_micros - business_micros >= F.lit(LATE_SECONDS * 1_000_000)
        parts.append(docs.select(F.lit(spec.name).alias("collection"), F.to_date(t).alias("day"),
                                 t.isNotNull().alias("_has"), late.alias("_late"))
                     .where(F.col("_has") & F.col("_late")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("collection", "day").agg(F.count(F.lit(1)).alias("late_docs"))


def profiles(sessions: DataFrame, tickets: DataFrame, reviews: DataFrame,
             recommendations: DataFrame) -> DataFrame:
    """One row per user found in any replica: rows per table (0 if none) and
    the size of the current recommendation array (NULL if none or not an
    array). One union and one aggregation, merged before the shuffle."""
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    none = F.lit(None).cast("int")
    rows = (sessions.select("user_id", one.alias("s"), zero.alias("t"), zero.alias("r"), none.alias("k"))
            .unionByName(tickets.select("user_id", zero.alias("s"), one.alias("t"), zero.alias("r"), none.alias("k")))
            .unionByName(reviews.select("user_id", zero.alias("s"), zero.alias("t"), one.alias("r"), none.alias("k")))
            .unionByName(recommendations.select(
                "user_id", zero.alias("s"), zero.alias("t"), zero.alias("r"),
                json_array_size(F.col("recommended_products")).alias("k"))))
    return rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.sum("s").alias("sessions"), F.sum("t").alias("tickets"), F.sum("r").alias("reviews"),
        F.max("k").alias("recommended"))


def _all_docs(spark: SparkSession, data_dir: str) -> list[tuple[CollectionSpec, DataFrame]]:
    return [(s, read_collection(spark, data_dir, s)) for s in ALL]


# --- entry points ---------------------------------------------------------

def document_version_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_stats(_all_docs(spark, data_dir))


def late_document_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_documents(_all_docs(spark, data_dir))


def user_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles(replicate_sessions(spark, data_dir, "user_id"), replicate_tickets(spark, data_dir, "user_id"),
                    replicate_reviews(spark, data_dir, "user_id"), replicate_recommendations(spark, data_dir, "user_id", "recommended_products"))


def document_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_history([(s, read_collection(spark, data_dir, s)) for s in ALL])
