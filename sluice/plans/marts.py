"""Summary tables rebuilt from the replica tables.

- support stats: ticket count and mean and longest resolution time per
  (status, issue_type), every ticket counted, open ones too;
- user activity: per user, sessions, seconds and the distinct pages and
  actions seen. The default counting follows the project's lateral unnest
  of pages and actions, where a session weighs pages x actions (an empty or
  non-array value counting as one NULL element); `fan_out=False` counts each
  session once.

The weighted totals come from array sizes, so the pages x actions product is
never materialised. Equal elements of a user are merged before the shuffle, so
that a user with very many sessions costs only their distinct pages and actions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.functions.json import json_elements_text, with_null_if_empty
from sluice.plans.replication import replicate_sessions, replicate_tickets

_MICROS = 1_000_000.0
# What the activity mart needs of a session.
ACTIVITY_COLUMNS = ("session_id", "user_id", "start_time", "end_time", "pages_visited", "actions")
USER_ACTIVITY_COLUMNS = ("user_id", "session_count", "total_seconds", "popular_pages", "popular_actions")


def resolution_micros() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("updated_at"))


def support_stats(tickets: DataFrame, *by: str) -> DataFrame:
    """Per (status, issue_type) as stored: tickets, mean and maximum of
    updated_at - created_at in seconds over tickets having both. `by` names
    columns to group by first."""
    micros = resolution_micros()
    out = tickets.groupBy(*by, "status", "issue_type").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.avg(micros).alias("_avg"), F.max(micros).alias("_max"))
    return out.select(*by, "status", "issue_type", "ticket_count",
                      (F.col("_avg") / _MICROS).alias("avg_resolution_seconds"),
                      (F.col("_max") / _MICROS).alias("max_resolution_seconds"))


def session_elements(sessions: DataFrame, *by: str) -> DataFrame:
    """Sessions with `pages` and `actions` arrays (one NULL element for an
    empty or non-array value) and `micros`, the session length. `by` names
    columns to keep."""
    return sessions.select(
        "session_id", "user_id", *by,
        with_null_if_empty(json_elements_text(F.col("pages_visited"))).alias("pages"),
        with_null_if_empty(json_elements_text(F.col("actions"))).alias("actions"),
        F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")).alias("micros"))


def _sorted_with_null(values: F.Column, has_null: F.Column) -> F.Column:
    ordered = F.array_sort(values)
    return F.when(has_null, F.concat(ordered, F.array(F.lit(None).cast("string")))).otherwise(ordered)


def activity_elements(sessions: DataFrame, fan_out: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Per user, the distinct pages (`k` is p) and actions (a) as `v`, and one row (s)
    with the sessions' weights `w` and weighted length `micros`. `by` names further
    columns to group by."""
    s = session_elements(sessions, *by)
    weight = (F.size("pages").cast("long") * F.size("actions").cast("long")) if fan_out else F.lit(1).cast("long")
    tagged = F.concat(
        F.array(F.struct(F.lit("s").alias("k"), F.lit(None).cast("string").alias("v"))),
        F.transform("pages", lambda p: F.struct(F.lit("p").alias("k"), p.alias("v"))),
        F.transform("actions", lambda a: F.struct(F.lit("a").alias("k"), a.alias("v"))))
    rows = s.select("user_id", *by, weight.alias("w"), "micros", F.explode(tagged).alias("e")).select("*", "e.*")
    is_session = F.col("k") == "s"
    return rows.groupBy("user_id", *by, "k", "v").agg(
        F.sum(F.when(is_session, F.col("w"))).alias("w"),
        F.sum(F.when(is_session, F.col("w").cast("decimal(19,0)") * F.col("micros").cast("decimal(19,0)"))).alias("micros"))


def elements_summary(elements: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The activity summary (see `user_activity`) from `activity_elements`."""
    is_page, is_action = F.col("k") == "p", F.col("k") == "a"
    out = elements.groupBy("user_id", *by).agg(
        F.sum("w").alias("session_count"), F.sum("micros").cast("double").alias("_micros"),
        F.collect_set(F.when(is_page, F.col("v"))).alias("_pages"),
        F.bool_or(is_page & F.col("v").isNull()).alias("_page_null"),
        F.collect_set(F.when(is_action, F.col("v"))).alias("_actions"),
        F.bool_or(is_action & F.col("v").isNull()).alias("_action_null"))
    return out.select(
        "user_id", "session_count", (F.col("_micros") / _MICROS).alias("total_seconds"),
        _sorted_with_null(F.col("_pages"), F.col("_page_null")).alias("popular_pages"),
        _sorted_with_null(F.col("_actions"), F.col("_action_null")).alias("popular_actions"), *by)


def user_activity(sessions: DataFrame, fan_out: bool = True) -> DataFrame:
    """Per user: session_count, total_seconds, popular_pages and
    popular_actions (distinct, code point order, NULL last when any
    session contributed one)."""
    return elements_summary(activity_elements(sessions, fan_out))


def user_activity_states(sessions: DataFrame, fan_out: bool = True) -> DataFrame:
    """The activity summary after each of several daily runs, from sessions that are
    current from their day `run` until the day `until` (NULL: to the end). Its rows
    have both dates too.

    A user's summary changes only on days on which one of their sessions does, so it
    is computed for these days only."""
    changes = sessions.select("user_id", F.explode(F.array("run", "until")).alias("day")).where("day is not null").distinct()
    after = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    days = changes.select("user_id", "day", after.alias("after"))
    elements = activity_elements(sessions, fan_out, ["run", "until"]).join(days, "user_id")
    current = elements.where("run <= day and coalesce(until > day, true)").drop("run", "until")
    return elements_summary(current.withColumnsRenamed({"day": "run", "after": "until"}), ["run", "until"])


def pages_actions_unnest(sessions: DataFrame) -> DataFrame:
    """One row per session, page element and action element: the row set
    of the lateral unnest (pages x actions rows for each session)."""
    s = session_elements(sessions)
    return (s.select("session_id", "user_id", "micros", F.explode("pages").alias("page"), "actions")
            .select("session_id", "user_id", "page", F.explode("actions").alias("action"),
                    (F.col("micros") / _MICROS).alias("seconds")))


# --- entry points ---------------------------------------------------------

def support_stats_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return support_stats(replicate_tickets(spark, data_dir, "status", "issue_type", "created_at", "updated_at"))


def user_activity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity(replicate_sessions(spark, data_dir, *ACTIVITY_COLUMNS), fan_out=True)


def user_activity_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity(replicate_sessions(spark, data_dir, *ACTIVITY_COLUMNS), fan_out=False)


def session_pages_actions_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages_actions_unnest(replicate_sessions(spark, data_dir, *ACTIVITY_COLUMNS))
