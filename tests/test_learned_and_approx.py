"""Learned jobs meet their held-out bars; approximate jobs stay within their
error bounds against exact answers computed here."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from sluice.plans import activity, iot, models, replication, support


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_moderation_beats_majority_and_085(spark, sf):
    pred = models.review_moderation_model(spark, sf)
    truth = replication.replicate_reviews(spark, sf).select(
        "review_id", F.lower(F.trim("moderation_status")).alias("st"))
    held = pred.join(truth, "review_id").where(
        F.col("st").isin("approved", "rejected", "flagged") & F.col("review_id").endswith("0"))
    n = held.count()
    acc = held.where(F.col("st") == F.col("predicted_status")).count() / n
    majority = held.groupBy("st").count().agg(F.max("count")).first()[0] / n
    assert acc >= 0.85 and acc > majority
    assert pred.count() == truth.count()


def test_resolution_beats_issue_type_median(spark, sf):
    pred = models.ticket_resolution_model(spark, sf)
    feats = models.resolution_features(replication.replicate_tickets(spark, sf))
    held = F.col("ticket_id").endswith("0") | F.col("ticket_id").endswith("5")
    train = feats.where(F.col("label").isNotNull() & ~held)
    med = train.groupBy("issue").agg(F.percentile("label", 0.5).alias("med"))
    test = feats.where(F.col("label").isNotNull() & held).join(pred, "ticket_id").join(med, "issue", "left")
    r = test.agg(F.avg(F.abs(F.col("label") - F.col("predicted_seconds"))).alias("mae"),
                 F.avg(F.abs(F.col("label") - F.col("med"))).alias("base")).first()
    assert r.mae < r.base


def test_forecast_no_worse_than_last_week(spark, sf):
    fc = models.room_temperature_forecast(spark, sf)
    daily = iot.room_daily_stats(iot.clean_readings(spark.read.parquet(f"{sf}/readings.parquet")))
    cut = F.lit("2026-03-25").cast("date")
    past = daily.where(F.col("noted_date") < cut)
    base = past.groupBy("room_id").agg(
        F.avg(F.when(F.col("noted_date") >= F.date_sub(cut, 7), F.col("avg_temp"))).alias("w"),
        F.max(F.struct("noted_date", "avg_temp")).alias("l")).select(
        "room_id", F.coalesce("w", "l.avg_temp").alias("b"))
    actual = daily.where(F.col("noted_date").between(cut, F.lit("2026-03-31").cast("date")))
    m = fc.join(actual, ["room_id", "noted_date"]).join(base, "room_id")
    r = m.agg(F.avg(F.abs(F.col("avg_temp") - F.col("predicted_avg_temp"))).alias("mae"),
              F.avg(F.abs(F.col("avg_temp") - F.col("b"))).alias("base")).first()
    assert r.mae <= r.base
    assert fc.count() == 7 * past.select("room_id").distinct().count()


def _rank_ok(values, v, p):
    """Some position of v among the sorted values is within 0.01 n of p n;
    for groups so small that no value can be that close, within one
    position."""
    n = len(values)
    positions = [i + 1 for i, x in enumerate(values) if x == v]
    return bool(positions) and min(abs(r - p * n) for r in positions) <= max(0.01 * n, 1.0)


def test_approx_temp_quantiles_rank_error(spark, sf):
    temps = sorted(r.temp for r in iot.clean_readings(spark.read.parquet(f"{sf}/readings.parquet")).collect())
    row = iot.approx_temp_quantiles(spark, sf).first()
    for p, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
        assert _rank_ok(temps, v, p)


def test_approx_resolution_quantiles_rank_error(spark, sf):
    t = replication.replicate_tickets(spark, sf)
    res = t.select("issue_type", (F.timestamp_diff("MICROSECOND", "created_at", "updated_at") / 1e6).alias("r")) \
        .where(F.col("r").isNotNull()).collect()
    groups = {}
    for r in res:
        groups.setdefault(r.issue_type, []).append(r.r)
    for row in support.approx_resolution_quantiles(spark, sf).collect():
        values = sorted(groups[row.issue_type])
        assert row.n == len(values)
        assert _rank_ok(values, row.p50, 0.5) and _rank_ok(values, row.p90, 0.9)


def test_approx_daily_active_users_within_two_percent(spark, sf):
    exact = dict(duckdb.connect().execute(
        f"""SELECT CAST(try_cast(replace(regexp_replace(start_time, 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS DATE) d,
                   count(DISTINCT user_id)
            FROM '{sf}/session_docs.parquet'
            WHERE user_id IS NOT NULL
              AND regexp_full_match(start_time, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}([T ]\\d{{1,2}}:\\d{{2}}(:\\d{{2}}(\\.\\d{{1,9}})?)?)?Z?')
            GROUP BY 1""").fetchall())
    got = {r.day: r.active_users for r in activity.approx_daily_active_users(spark, sf).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n


def test_approx_top_pages_bounds(spark, sf):
    sessions = replication.replicate_sessions(spark, sf)
    visits = sessions.select(F.explode(activity.json_string_elements(F.col("pages_visited"))).alias("p"))
    counts = {r.p: r.n for r in visits.groupBy("p").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    got = {r.page: r.est_visits for r in activity.approx_top_pages(spark, sf).collect()}
    assert {p for p, n in counts.items() if n >= 0.01 * total} <= set(got)
    for page, est in got.items():
        assert counts[page] >= 0.009 * total
        assert abs(est - counts[page]) <= 0.001 * total
