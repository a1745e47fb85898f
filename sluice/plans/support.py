"""Support ticket analytics from the replica table and the version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.functions.json import parsed_variant, variant_array
from sluice.functions.text import normalized_label
from sluice.functions.times import insert_time, parse_doc_time
from sluice.operators.nearest import with_nearest
from sluice.plans.replication import replicate_tickets
from sluice.sources.collections import TICKETS, read_collection

_MICROS = 1_000_000.0
SPAN_START = "2026-02-01"
SPAN_END = "2026-03-31"
DONE_STATUSES = ("resolved", "closed")


def _is_open(status: F.Column) -> F.Column:
    s = normalized_label(status)
    return s.isNull() | ~s.isin(*DONE_STATUSES)


def backlog_daily(docs: DataFrame, first_day: str = SPAN_START,
                  last_day: str = SPAN_END) -> DataFrame:
    """Unresolved tickets at the end of each day: a ticket's state on day D
    is its version with the greatest _id inserted before D + 1 day.

    The last version per (ticket, insert day) is taken by a partial-merged
    aggregate, so one busy ticket shrinks to one row per day; open/closed
    changes then become +1/-1 deltas per day and a running sum over the
    days gives the backlog."""
    v = docs.where(F.col("ticket_id").isNotNull()).select(
        "ticket_id", F.to_date(insert_time(F.col("_id"))).alias("day"),
        F.struct(F.col("_id"), F.col("status")).alias("v"))
    per_day = v.groupBy("ticket_id", "day").agg(F.max("v").alias("v"))
    per_day = per_day.select("ticket_id", "day", _is_open(F.col("v.status")).cast("int").alias("o"))
    prev = F.lag("o", 1, 0).over(Window.partitionBy("ticket_id").orderBy("day"))
    deltas = (per_day.withColumn("delta", F.col("o") - prev)
              .where(F.col("delta") != 0)
              .withColumn("day", F.greatest(F.col("day"), F.lit(first_day).cast("date")))
              .groupBy("day").agg(F.sum("delta").alias("delta")))
    calendar = deltas.sparkSession.range(1).select(F.explode(F.sequence(
        F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("day"))
    days = calendar.join(deltas, "day", "left").fillna({"delta": 0})
    # One row per calendar day: a bounded, single-partition running sum.
    running = F.sum("delta").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return days.select("day", running.cast("long").alias("open_tickets"))


def status_transitions(docs: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive versions (by _id) of
    each ticket; statuses trimmed and lower-cased, NULL differs from text.

    A ticket with a third of all versions is spread over many tasks."""
    v = docs.where(F.col("ticket_id").isNotNull()).select(
        "ticket_id", "_id", normalized_label(F.col("status")).alias("to_status"))
    pairs = with_nearest(v, ["ticket_id"], ["_id"], F.struct(F.col("to_status").alias("from_status")), "earlier")
    changed = pairs.where("earlier is not null").select("earlier.from_status", "to_status").where(
        ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return changed.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def reopen_rate(tickets: DataFrame, docs: DataFrame) -> DataFrame:
    """Per issue type of the replica: tickets, those with any version
    'reopened', and the share."""
    ever = docs.where(F.col("ticket_id").isNotNull()).groupBy("ticket_id").agg(
        F.bool_or(normalized_label(F.col("status")) == "reopened").alias("reopened"))
    t = tickets.select("ticket_id", "issue_type").join(ever, "ticket_id", "left")
    out = t.groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(F.col("reopened"), 1)).alias("reopened"))
    return out.withColumn("rate", F.col("reopened") / F.col("tickets"))


def approx_resolution(tickets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per issue type: resolutions counted and approximate p50 and p90 in
    seconds (values of the data, rank error about 1/accuracy)."""
    res = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("updated_at")) / _MICROS
    t = tickets.select("issue_type", res.alias("r")).where(F.col("r").isNotNull())
    out = t.groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("r", [0.5, 0.9], accuracy).alias("q"))
    return out.select("issue_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def first_responses(docs: DataFrame) -> DataFrame:
    """Per ticket, the earliest time of an agent's message in any version."""
    def sent(message: F.Column) -> F.Column:
        text = lambda path: F.when(
            F.schema_of_variant(F.try_variant_get(message, path, "variant")) == "STRING",
            F.try_variant_get(message, path, "string"))
        return F.when(text("$.from") == "agent", parse_doc_time(text("$.at")))

    messages = variant_array(parsed_variant(F.col("messages")))
    return docs.where(F.col("ticket_id").isNotNull()).select(
        "ticket_id", F.array_min(F.transform(messages, sent)).alias("at")).groupBy("ticket_id").agg(
        F.min("at").alias("first_response"))


def first_response_time(tickets: DataFrame, docs: DataFrame) -> DataFrame:
    """Per issue type: tickets, those that an agent has answered, and the mean
    and longest seconds from creation to the first answer."""
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("first_response"))
    return (tickets.join(first_responses(docs), "ticket_id", "left").groupBy("issue_type").agg(
        F.count("*").alias("tickets"), F.count(micros).alias("answered"),
        (F.avg(micros) / _MICROS).alias("avg_response_seconds"),
        (F.max(micros) / _MICROS).alias("max_response_seconds")))


# --- entry points ---------------------------------------------------------

def ticket_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return backlog_daily(read_collection(spark, data_dir, TICKETS))


def ticket_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_transitions(read_collection(spark, data_dir, TICKETS))


def ticket_reopen_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reopen_rate(replicate_tickets(spark, data_dir, "ticket_id", "issue_type"), read_collection(spark, data_dir, TICKETS))


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_resolution(replicate_tickets(spark, data_dir, "issue_type", "created_at", "updated_at"))


def ticket_first_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_response_time(replicate_tickets(spark, data_dir, "ticket_id", "issue_type", "created_at"),
                               read_collection(spark, data_dir, TICKETS))
