"""Small hand-built cases for the cleaning, trim, merge and mart rules.
All rows are made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice.functions.times import parse_month_first
from sluice.operators.merge import merge_by_key
from sluice.plans import iot, loads, marts, replication
from sluice.sources.collections import REVIEWS, SESSIONS, TICKETS

READINGS = [
    ("a", "R1", "01-03-2024 08:00", 10.0, "In"),
    ("b", "R1", "01-03-2024 09:00", 20.0, "In"),
    ("c", "R1", "01-03-2024 10:00", 20.0, "In"),
    ("d", "R1", "02-03-2024 08:00", 25.0, "In"),
    ("e", "", "02-03-2024 09:00", 22.0, "In"),
    ("f", "R2", "13-03-2024 08:00", 30.0, "In"),
    ("g", "R2", "13-03-2024 09:00", 90.0, "In"),
    ("h", "R2", "junk", 24.0, "In"),
    ("i", "R2", "02-03-2024 10:00", None, "In"),
    ("j", "R2", "02-03-2024 11:00", 23.0, "Out"),
    ("k", "R2", "02-03-2024 12:00", 23.0, "in"),
    ("l", "R2", "31-02-2024 12:00", 23.0, "In"),
    ("m", "R2", "02-03-2024 12:00", float("nan"), "In"),
]
SCHEMA = "id string, room_id string, noted_date string, temp double, out_in string"


@pytest.fixture
def readings(spark):
    return spark.createDataFrame(READINGS, SCHEMA)


def test_trim_and_extremes(readings):
    bounds = iot.temp_bounds(readings).first()
    assert bounds.p05 == pytest.approx(12.5) and bounds.p95 == pytest.approx(75.0)
    kept = sorted(r.id for r in iot.trimmed_readings(readings).collect())
    assert kept == ["b", "c", "d", "f"]
    rows = iot.extreme_days(iot.trim_day_values(iot.day_values(iot.clean_readings(readings)))).collect()
    assert [r.id for r in rows[:3]] == ["b", "d", "f"]
    assert [r.id for r in rows[3:]] == ["f", "d", "b"]


def test_rejects_partition_the_input(readings):
    clean = {r.id for r in iot.clean_readings(readings).collect()}
    rejects = {r.id: r.reason for r in iot.reading_rejects(readings).collect()}
    assert clean.isdisjoint(rejects) and clean | set(rejects) == {r[0] for r in READINGS}
    assert rejects == {"e": "missing_room", "h": "bad_date", "i": "missing_temp", "j": "not_indoor",
                       "k": "not_indoor", "l": "bad_date", "m": "missing_temp"}


def test_full_load_keeps_rooms_missing(readings):
    kept = sorted(r.id for r in iot.full_load_rows(readings).collect())
    assert kept == ["b", "c", "d", "e", "f"]


def test_incremental_window_deletes_vanished_dates(spark, readings):
    stored = spark.createDataFrame(
        [("x", dt.date(2024, 3, 1), 1.0, "R"), ("y", dt.date(2024, 3, 3), 1.0, "R"), ("z", None, 1.0, "R")],
        "id string, noted_date date, temp double, room_id string").withColumn("out_in", F.lit(None).cast("string"))
    tables = loads.fresh_tables(spark, "golden")
    tables.publish({loads.CALENDAR: [loads.calendar_folder(tables, stored)]})
    batch = iot.incremental_batch(readings, "2024-03-05", 3).withColumn("out_in", F.lit(None).cast("string"))
    loads.load_incremental(tables, loads.calendar_folder(tables, batch), "2024-03-05", 3)
    assert sorted(r.id for r in tables.read(loads.CALENDAR).collect()) == ["d", "f", "x", "z"]


def test_guessed_format_is_month_first(spark, readings):
    folder = tempfile.mkdtemp(prefix="guess-test-")
    readings.coalesce(1).write.mode("overwrite").parquet(folder + "/r")
    scanned = spark.read.parquet(folder + "/r")
    parser = iot.guess_date_parser(scanned)
    assert parser is parse_month_first
    rows = iot.trimmed_readings(scanned, parser).collect()
    assert sorted(r.id for r in rows) == ["b", "c"]
    assert {r.noted_date for r in rows} == {dt.date(2024, 1, 3)}


def test_upserts(spark):
    cur = spark.createDataFrame([("k1", "u1", "open", "t0"), ("k2", "u2", "open", "t0")],
                                "k string, u string, s string, t string")
    new = spark.createDataFrame([("k1", "u9", None, "t-1"), ("k3", "u3", "new", "t1")],
                                "k string, u string, s string, t string")
    whole = {r.k: tuple(r) for r in merge_by_key(cur, new, "k").collect()}
    assert whole == {"k1": ("k1", "u9", None, "t-1"), "k2": ("k2", "u2", "open", "t0"),
                     "k3": ("k3", "u3", "new", "t1")}
    part = merge_by_key(cur, new, "k", keep=["u"])
    rows = {r.k: tuple(r) for r in part.collect()}
    assert rows["k1"] == ("k1", "u1", None, "t-1")
    assert rows["k3"] == ("k3", "u3", "new", "t1")
    twice = {r.k: tuple(r) for r in merge_by_key(part, new, "k", keep=["u"]).collect()}
    assert twice == rows


def _docs(spark, spec, rows):
    return spark.createDataFrame(rows, spec.schema())


def test_replication_rules(spark):
    docs = _docs(spark, TICKETS, [
        ("690000000000000000000001", "t1", "u1", "open", "billing", None, "2024-01-10", None),
        ("690000000000000000000002", "t1", "u1", "closed", "billing", None, "2024-01-10", "2024-01-16T00:00:00"),
        ("690000000000000000000003", "t2", "u2", "open", "billing", None, "2024-01-15T00:00:00", None),
        ("690000000000000000000004", "t3", "u3", "open", "billing", None, "2024-01-15", None),
        ("690000000000000000000005", None, "u4", "open", "billing", None, "2024-01-20", None),
    ])
    out = {r.ticket_id: r for r in replication.replicate(docs, TICKETS, "2024-01-15").collect()}
    assert set(out) == {"t1", "t2"}
    assert out["t1"].status == "closed" and out["t1"].messages == "null"
    assert out["t2"].created_at == dt.datetime(2024, 1, 15)


def test_session_without_user_is_rejected(spark):
    docs = _docs(spark, SESSIONS, [
        ("690000000000000000000001", "s1", "u1", "2024-01-02", None, None, None, None),
        ("690000000000000000000002", "s1", None, "2024-01-03", None, None, None, None),
    ])
    assert replication.replicate(docs, SESSIONS).count() == 0
    rej = replication.rejects(docs, SESSIONS).collect()
    assert [(r.collection, r._id, r.reason) for r in rej] == [
        ("sessions", "690000000000000000000002", "missing_user_id")]


def test_review_partial_update_keeps_product(spark):
    stored = _docs(spark, REVIEWS, [("690000000000000000000001", "r1", "u1", "p1", "ok", 3, "pending", "[]",
                                     "2024-01-01")])
    batch = _docs(spark, REVIEWS, [("690000000000000000000002", "r1", "u1", "p9", "ok", 5, "approved", None,
                                    "2024-01-01")])
    merged = merge_by_key(replication.replicate(stored, REVIEWS), replication.replicate(batch, REVIEWS), REVIEWS.key,
                          REVIEWS.keep_on_match).collect()
    assert len(merged) == 1
    r = merged[0]
    assert (r.product_id, r.rating, r.moderation_status, r.flags) == ("p1", 5, "approved", "null")


def test_user_activity_marts(spark):
    t0 = dt.datetime(2024, 1, 1)
    sessions = spark.createDataFrame([
        ("s1", "u1", t0, t0 + dt.timedelta(seconds=100), '["a","b"]', "null", '["x","y","z"]'),
        ("s2", "u1", t0, t0 + dt.timedelta(seconds=50), "[]", "null", '["x"]'),
        ("s3", "u2", t0, None, '["a","a"]', "null", "[]"),
    ], "session_id string, user_id string, start_time timestamp_ntz, end_time timestamp_ntz, "
       "pages_visited string, device string, actions string")
    fan = {r.user_id: r for r in marts.user_activity(sessions, fan_out=True).collect()}
    assert (fan["u1"].session_count, fan["u1"].total_seconds) == (7, 650.0)
    assert fan["u1"].popular_pages == ["a", "b", None] and fan["u1"].popular_actions == ["x", "y", "z"]
    assert (fan["u2"].session_count, fan["u2"].total_seconds) == (2, None)
    assert fan["u2"].popular_pages == ["a"] and fan["u2"].popular_actions == [None]
    once = {r.user_id: r for r in marts.user_activity(sessions, fan_out=False).collect()}
    assert (once["u1"].session_count, once["u1"].total_seconds) == (2, 150.0)
    assert marts.pages_actions_unnest(sessions).count() == 9


def test_support_stats(spark):
    t0 = dt.datetime(2024, 1, 1)
    tickets = spark.createDataFrame([
        ("t1", "open", "billing", t0, t0 + dt.timedelta(seconds=60)),
        ("t2", "open", "billing", t0, t0 + dt.timedelta(seconds=180)),
        ("t3", "open", "billing", t0, None),
    ], "ticket_id string, status string, issue_type string, created_at timestamp_ntz, updated_at timestamp_ntz")
    r = marts.support_stats(tickets).first()
    assert (r.ticket_count, r.avg_resolution_seconds, r.max_resolution_seconds) == (3, 120.0, 180.0)


def test_results_do_not_depend_on_partitioning(spark, readings):
    a = sorted(iot.room_daily_stats(iot.clean_readings(readings)).collect())
    b = sorted(iot.room_daily_stats(iot.clean_readings(readings.repartition(7))).collect())
    assert a == b


def test_guessed_format_on_the_export(spark, data_root):
    import os
    import pyarrow.parquet as pq
    data_dir = os.path.join(data_root, "sf0.001")
    table = pq.read_table(os.path.join(data_dir, "readings.parquet"), columns=["noted_date", "out_in"]).to_pylist()
    first = next(r["noted_date"] for r in table if r["out_in"] == "In" and r["noted_date"] is not None)
    readings = spark.read.parquet(os.path.join(data_dir, "readings.parquet"))
    parser = iot.guess_date_parser(readings)
    fields = first.split(" ")[0].split("-")
    leading = [int(x) for x in fields[:2]] if len(fields) == 3 and all(x.isdigit() for x in fields) else []
    if leading and all(0 < x <= 12 for x in leading):
        # Both leading fields could be a month, so month-first is chosen.
        assert parser is parse_month_first
    got = sorted(iot.iot_extreme_days_guessed_format(spark, data_dir).collect())
    assert got == sorted(iot.extreme_days(iot.trim_day_values(iot.day_values(iot.clean_readings(readings, parser)))).collect())
