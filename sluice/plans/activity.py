"""Session and event analytics over the replica tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.functions.json import json_field_number, json_field_string, json_string_elements
from sluice.functions.text import normalized_label
from sluice.functions.times import parse_doc_time
from sluice.operators.nearest import with_nearest
from sluice.operators.ranking import top_k
from sluice.plans.replication import replicate_events, replicate_sessions
from sluice.plans.reviews import product_ids
from sluice.sources.collections import RECOMMENDATIONS, SESSIONS, read_collection

_MICROS = 1_000_000.0


def retention_weekly(sessions: DataFrame) -> DataFrame:
    """Per week of users' first sessions and week since then: the users of that
    first week, and how many of them started a session. Weeks begin on Monday."""
    day = F.to_date("start_time")
    weeks = (sessions.where("start_time is not null")
             .select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct())
    # Both windows see one row a week at most.
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = cohorts.groupBy("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_no")).agg(
        F.count("*").alias("active_users"))
    users = F.max(F.when(F.col("week_no") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "week_no", users.alias("cohort_users"), "active_users",
                         (F.col("active_users") / users).alias("retention"))


def device_revenue(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Purchases and revenue by currency and the device of the session that the
    buyer had started last; NULL where there is no such session or device."""
    details = F.col("details")
    bought = events.where((normalized_label(F.col("event_type")) == "purchase") & F.col("timestamp").isNotNull()).select(
        json_field_string(details, "$.user_id").alias("user_id"), F.col("timestamp").alias("at"),
        F.lit(True).alias("bought"), F.col("event_id").alias("id"), F.lit(None).cast("string").alias("device_type"),
        json_field_string(details, "$.currency").alias("currency"),
        json_field_number(details, "$.amount").alias("amount")).where("amount is not null")
    started = sessions.where("start_time is not null").select(
        "user_id", F.col("start_time").alias("at"), F.lit(False).alias("bought"), F.col("session_id").alias("id"),
        json_field_string(F.col("device"), "$.type").alias("device_type"))
    # At the same time, sessions stand before purchases.
    rows = with_nearest(bought.unionByName(started, allowMissingColumns=True), ["user_id"], ["at", "bought", "id"],
                        F.when(~F.col("bought"), F.struct("device_type")), "session")
    return rows.where("bought").groupBy(F.col("session.device_type").alias("device_type"), "currency").agg(
        F.count("*").alias("purchases"), F.sum("amount").alias("revenue"))


def daily_active(sessions: DataFrame) -> DataFrame:
    """Distinct users per day of session start."""
    s = sessions.where(F.col("start_time").isNotNull())
    return s.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"))


def approx_daily_active(docs: DataFrame, lg_size: int = 16) -> DataFrame:
    """Estimated distinct users per day over every stored session version,
    from one sketch of at most 2**lg_size cells per day."""
    start = parse_doc_time(F.col("start_time"))
    d = docs.where(F.col("user_id").isNotNull()).select(F.to_date(start).alias("day"), "user_id")
    return d.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_size)).alias("active_users"))


def page_sessions(sessions: DataFrame) -> DataFrame:
    """Per page (string elements only), the number of sessions visiting it."""
    pages = sessions.select("session_id", F.explode(F.array_distinct(
        json_string_elements(F.col("pages_visited")))).alias("page"))
    return pages.groupBy("page").agg(F.count(F.lit(1)).alias("sessions"))


def ranked_top_pages(sessions: DataFrame, k: int = 20) -> DataFrame:
    """The k pages visited in most sessions, ties by page text, ranked."""
    top = top_k(page_sessions(sessions), [F.col("sessions").desc(), F.col("page").asc()], k)
    # Ranking k rows after the limit: a single small window.
    rank = F.row_number().over(Window.orderBy(F.col("sessions").desc(), F.col("page").asc()))
    return top.select(rank.cast("int").alias("rank"), "page", "sessions")


def heavy_hitter_pages(sessions: DataFrame, share: float = 0.01) -> DataFrame:
    """Pages with at least `share` of all page visits (repeats counted).

    Counts are exact: a partial-merged count per page is as cheap as a
    sketch here and has no error. The total is a scalar subquery over the
    same per-page counts, so the sessions are read once."""
    visits = sessions.select(F.explode(json_string_elements(F.col("pages_visited"))).alias("page"))
    counts = visits.groupBy("page").agg(F.count(F.lit(1)).alias("est_visits"))
    total = counts.agg(F.sum("est_visits").alias("n")).select("n").scalar()
    return counts.where(F.col("est_visits") >= total * F.lit(share))


def duration_by_device(sessions: DataFrame) -> DataFrame:
    """Per device type (the `type` string of a device object, else NULL):
    sessions and mean length in seconds over sessions with both times."""
    micros = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time"))
    out = sessions.groupBy(json_field_string(F.col("device"), "$.type").alias("device_type")).agg(
        F.count(F.lit(1)).alias("sessions"), F.avg(micros).alias("_avg"))
    return out.select("device_type", "sessions", (F.col("_avg") / _MICROS).alias("avg_seconds"))


def session_gaps(sessions: DataFrame) -> DataFrame:
    """Per user with two or more started sessions: count and mean gap
    between consecutive starts, (last - first) / (n - 1)."""
    s = sessions.where(F.col("start_time").isNotNull())
    out = s.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("start_time").alias("_first"), F.max("start_time").alias("_last"))
    span = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_last")) / _MICROS
    return (out.where(F.col("sessions") >= 2)
            .select("user_id", "sessions", (span / (F.col("sessions") - 1)).alias("avg_gap_seconds")))


def funnel_daily(sessions: DataFrame) -> DataFrame:
    """Per day of start: sessions, and those whose actions hold
    'add_to_cart' and 'purchase' (exact string elements)."""
    s = sessions.where(F.col("start_time").isNotNull())
    actions = json_string_elements(F.col("actions"))
    s = s.select(F.to_date("start_time").alias("day"),
                 F.array_contains(actions, "add_to_cart").alias("cart"),
                 F.array_contains(actions, "purchase").alias("buy"))
    return s.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("cart"), 1)).alias("with_cart"),
        F.count(F.when(F.col("buy"), 1)).alias("with_purchase"))


def event_type_counts(events: DataFrame) -> DataFrame:
    """Per day and normalised event type (trimmed, lower-cased)."""
    e = events.where(F.col("timestamp").isNotNull())
    return e.groupBy(F.to_date("timestamp").alias("day"),
                     normalized_label(F.col("event_type")).alias("event_type")).agg(
        F.count(F.lit(1)).alias("events"))


def purchase_revenue(events: DataFrame) -> DataFrame:
    """Per day and currency: purchases with a numeric amount and their sum."""
    e = events.where((normalized_label(F.col("event_type")) == "purchase")
                     & F.col("timestamp").isNotNull())
    e = e.select(F.to_date("timestamp").alias("day"),
                 json_field_string(F.col("details"), "$.currency").alias("currency"),
                 json_field_number(F.col("details"), "$.amount").alias("amount"))
    return e.where(F.col("amount").isNotNull()).groupBy("day", "currency").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue"))


def _joined_spans(spans: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Spans of the same keys with at most the gap between them made one."""
    order = Window.partitionBy(*keys).orderBy("first_event", "last_event")
    idle = F.timestamp_diff("MICROSECOND", F.lag("last_event").over(order), F.col("first_event"))
    starts = F.when(idle <= gap_minutes * 60_000_000, 0).otherwise(1)
    return (spans.withColumn("_starts", starts).withColumn("_visit", F.sum("_starts").over(order))
            .groupBy(*keys, "_visit").agg(F.min("first_event").alias("first_event"),
                                          F.max("last_event").alias("last_event"), F.sum("events").alias("events")))


def visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user: runs of events with at most the gap between two.

    Runs are built within each day, then joined over midnight, so that a busy
    user's events are spread over as many tasks as days."""
    at = F.col("timestamp")
    spans = events.select(json_field_string(F.col("details"), "$.user_id").alias("user_id"),
                          F.to_date(at).alias("day"), at.alias("first_event"), at.alias("last_event"),
                          F.lit(1).alias("events"))
    daily = _joined_spans(spans.where("user_id is not null and day is not null"), ["user_id", "day"], gap_minutes)
    return _joined_spans(daily, ["user_id"], gap_minutes).select("user_id", "first_event", "last_event", "events")


def purchases_by_recommendation(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Per day: purchases, those whose user had a recommendation by then, and
    those whose product it named.

    In force is the version with the latest time at or before the purchase. The
    version in force when a day begins is handed on to that day, so a busy user's
    rows are spread over as many tasks as days."""
    bought = events.where((normalized_label(F.col("event_type")) == "purchase") & F.col("timestamp").isNotNull()).select(
        json_field_string(F.col("details"), "$.user_id").alias("user_id"), F.col("timestamp").alias("at"),
        json_field_string(F.col("details"), "$.sku").alias("sku")).where("user_id is not null and sku is not null")
    updated = parse_doc_time(F.col("last_updated"))
    lists = versions.where(F.col("user_id").isNotNull() & updated.isNotNull()).select(
        "user_id", updated.alias("at"),
        F.struct(updated.alias("at"), "_id", product_ids(F.col("recommended_products")).alias("products")).alias("list"))

    rows = (bought.withColumn("list", F.lit(None).cast(lists.schema["list"].dataType))
            .unionByName(lists.withColumn("sku", F.lit(None).cast("string"))).withColumn("day", F.to_date("at")))
    before = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (rows.groupBy("user_id", "day").agg(F.max("list").alias("last"))
                 .select("user_id", "day", F.max("last").over(before).alias("list")).where("list is not null")
                 .select("user_id", "day", F.col("list.at").alias("at"), "list", F.lit(None).cast("string").alias("sku")))
    so_far = (Window.partitionBy("user_id", "day").orderBy("at", F.col("sku").isNotNull())
              .rowsBetween(Window.unboundedPreceding, 0))
    judged = rows.unionByName(handed_on).withColumn("list", F.max("list").over(so_far)).where("sku is not null")
    return judged.groupBy("day").agg(
        F.count("*").alias("purchases"), F.count("list").alias("with_recommendation"),
        F.count_if(F.array_contains("list.products", F.col("sku"))).alias("recommended"))


# --- entry points ---------------------------------------------------------

def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active(replicate_sessions(spark, data_dir, "user_id", "start_time"))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_active(read_collection(spark, data_dir, SESSIONS))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_top_pages(replicate_sessions(spark, data_dir, "session_id", "pages_visited"))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_pages(replicate_sessions(spark, data_dir, "pages_visited"))


def session_duration_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_by_device(replicate_sessions(spark, data_dir, "device", "start_time", "end_time"))


def user_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_gaps(replicate_sessions(spark, data_dir, "user_id", "start_time"))


def session_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_daily(replicate_sessions(spark, data_dir, "start_time", "actions"))


def event_type_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_type_counts(replicate_events(spark, data_dir, "timestamp", "event_type"))


def purchase_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchase_revenue(replicate_events(spark, data_dir, "timestamp", "event_type", "details"))


def bounce_rate_daily(sessions: DataFrame) -> DataFrame:
    """Per day of start: sessions, bounces (at most one page string element
    and no action string element) and their share."""
    s = sessions.where(F.col("start_time").isNotNull())
    bounced = ((F.size(json_string_elements(F.col("pages_visited"))) <= 1)
               & (F.size(json_string_elements(F.col("actions"))) == 0))
    out = s.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(bounced, 1)).alias("bounced"))
    return out.withColumn("bounce_rate", F.col("bounced") / F.col("sessions"))


def error_codes_daily(events: DataFrame) -> DataFrame:
    """Per day and error code (the numeric `code` of the details, NULL when
    absent), replicated error events and their distinct users."""
    e = events.where((normalized_label(F.col("event_type")) == "error") & F.col("timestamp").isNotNull())
    code = json_field_number(F.col("details"), "$.code").cast("long")
    user = json_field_string(F.col("details"), "$.user_id")
    return e.select(F.to_date("timestamp").alias("day"), code.alias("code"), user.alias("u")).groupBy(
        "day", "code").agg(F.count(F.lit(1)).alias("events"), F.count_distinct("u").alias("users"))


def session_bounce_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounce_rate_daily(replicate_sessions(spark, data_dir, "start_time", "pages_visited", "actions"))


def event_error_codes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_codes_daily(replicate_events(spark, data_dir, "timestamp", "event_type", "details"))


def event_log_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits(replicate_events(spark, data_dir, "timestamp", "details"))


def recommended_purchases_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases_by_recommendation(replicate_events(spark, data_dir, "timestamp", "event_type", "details"),
                                       read_collection(spark, data_dir, RECOMMENDATIONS))


def user_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_weekly(replicate_sessions(spark, data_dir, "user_id", "start_time"))


def revenue_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_revenue(replicate_events(spark, data_dir),
                          replicate_sessions(spark, data_dir, "session_id", "user_id", "start_time", "device"))
