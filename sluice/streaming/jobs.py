"""The streaming jobs.

- room daily extremes: per (room, day) of clean indoor readings, distinct
  readings, minimum and maximum;
- hourly event type counts: distinct event documents per one-hour window
  of their timestamp and normalised type;
- sessions: the newest version per session by (start_time, _id);
- tickets: status, type, messages and update time from the newest version by
  (updated_at, _id), user and creation time from the first version inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import normalized_label
from sluice.functions.times import parse_doc_time
from sluice.operators.sinks import PublishedTables
from sluice.plans import iot, replication
from sluice.session import fresh_dir
from sluice.sources.collections import EVENTS, SESSIONS, TICKETS
from sluice.streaming import StreamJob, fold, read_stream, run_to_completion


def room_days(readings: DataFrame) -> DataFrame:
    """Distinct readings per room and day, with the least and greatest temp."""
    return readings.groupBy("room_id", "noted_date").agg(
        F.count("*").alias("readings"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"))


def event_hours(docs: DataFrame) -> DataFrame:
    """The hour and normalised type of each event document with a time."""
    at = parse_doc_time(F.col("timestamp"))
    return docs.select("_id", F.date_trunc("hour", at).cast("timestamp_ntz").alias("window_start"),
                       normalized_label(F.col("event_type")).alias("event_type")).where("window_start is not null")


def session_versions(docs: DataFrame) -> DataFrame:
    return replication.newest_versions(docs, SESSIONS, replication.DEFAULT_CURSOR)


def ticket_versions(docs: DataFrame) -> DataFrame:
    """Each version as a candidate for both picks of its ticket. Only versions that
    pass the cursor may be the newest; a NULL time is the lowest."""
    cursor = F.lit(replication.DEFAULT_CURSOR)
    passing = F.coalesce((F.col("created_at") > cursor) | (F.col("updated_at") > cursor), F.lit(False))
    return docs.where(F.col(TICKETS.key).isNotNull()).select(
        TICKETS.key, F.when(passing, F.struct("updated_at", "_id", "status", "issue_type", "messages")).alias("newest"),
        F.struct("_id", "user_id", "created_at").alias("first"))


def ticket_picks(versions: DataFrame) -> DataFrame:
    return versions.groupBy(TICKETS.key).agg(F.max("newest").alias("newest"), F.min("first").alias("first"))


def tickets_table(picks: DataFrame) -> DataFrame:
    rows = picks.where("newest is not null").select(
        TICKETS.key, "first.user_id", "newest.status", "newest.issue_type", "newest.messages", "first.created_at",
        "newest.updated_at")
    return replication.format_replica(rows, TICKETS)


ROOM_DAYS = StreamJob("room_day_extremes", iot.READINGS, lambda: iot.READINGS_SCHEMA, iot.clean_readings, iot.distinct_readings, room_days)
EVENT_HOURS = StreamJob(
    "event_type_hours", EVENTS.table, EVENTS.schema, event_hours, lambda rows: rows.dropDuplicates(["_id"]),
    lambda rows: rows.groupBy("window_start", "event_type").agg(F.count("*").alias("docs")))
SESSION_ROWS = StreamJob("user_sessions", SESSIONS.table, SESSIONS.schema, lambda docs: docs, session_versions,
                         lambda versions: replication.format_replica(versions, SESSIONS))
TICKET_ROWS = StreamJob("support_tickets", TICKETS.table, TICKETS.schema, ticket_versions, ticket_picks, tickets_table)


# --- entry points ---------------------------------------------------------

def _run(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    tables = PublishedTables(spark, fresh_dir(spark, job.table))
    # The pattern lets the table be one file or a folder of part files.
    run_to_completion(read_stream(spark, f"{data_dir}/{job.source}.parque[t]", job.schema()), tables, job)
    fold(tables, job)
    return tables.read(job.table)


def stream_room_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, ROOM_DAYS)


def stream_event_type_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, EVENT_HOURS)


def stream_sessions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, SESSION_ROWS)


def stream_tickets_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir, TICKET_ROWS)
