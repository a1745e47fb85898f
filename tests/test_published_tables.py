"""Tables that change together, and the loads on them. Rows are made up for the
tests unless they come from the given tables."""

import datetime as dt
import os
import re

import pytest

from sluice.operators.merge import merge_by_key
from sluice.operators.sinks import PublishedTables
from sluice.plans import iot, loads, nutrition, pets, replication
from sluice.sources.collections import ALL, SESSIONS, TICKETS, read_collection
from sluice.sources.tables import read_table

KV = "k string, u string, s string"
READING = "id string, noted_date date, temp double, room_id string"


@pytest.fixture
def tables(spark):
    return loads.fresh_tables(spark, "test-tables")


def files(tables):
    return {os.path.join(a, x) for a, _, names in os.walk(tables.root.removeprefix("file:")) for x in names if x.endswith(".parquet")}


def test_tables_change_together_or_not_at_all(spark, tables):
    a, b = spark.range(1), spark.range(2)
    tables.refresh({"a": a, "b": b}, {"run": 1})
    broken = b.selectExpr("if(id = 1, raise_error('stop'), id) id")
    with pytest.raises(Exception, match="stop"):
        tables.refresh({"a": b, "b": broken}, {"run": 2})
    # Another reader, with the same folder only.
    others = PublishedTables(spark, tables.root)
    assert (others.read("a").count(), others.read("b").count(), others.note("run")) == (1, 2, 1)
    tables.publish({"a": tables.appended("a", tables.write("a", b))})
    tables.refresh({"b": b.limit(0)})
    assert (others.read("a").count(), others.read("b").count()) == (3, 0)
    assert others.read("never", "x int").count() == 0
    with pytest.raises(KeyError):
        others.read("never")
    with pytest.raises(ValueError):
        tables.publish({"a": tables.appended("a", tables.write("a", spark.createDataFrame([("x",)], "id string")))})


def test_readers_keep_their_rows_while_tables_change(spark, tables):
    tables.refresh({"a": spark.range(3)})
    before = tables.read("a")
    tables.refresh({"a": spark.range(7)})
    assert before.count() == 3 and tables.read("a").count() == 7


def test_a_published_folder_is_plain_parquet(spark, tables, data_root):
    docs = read_collection(spark, os.path.join(data_root, "odd"), SESSIONS)
    loads.run_replication(tables, {"sessions": docs})
    (folder,) = tables.folders("user_sessions")
    assert not folder.keys() & {"where", "dates"}
    plain = spark.read.parquet(f"{tables.root}/{folder['path']}")
    assert sorted(plain.collect()) == sorted(replication.replicate(docs, SESSIONS).collect())


def test_upserts_keep_columns_and_are_idempotent(spark, tables):
    first = spark.createDataFrame([("k1", "u1", "open"), ("k2", "u2", "open")], KV)
    second = spark.createDataFrame([("k1", "u9", None), ("k3", "u3", "new")], KV)
    rows = lambda: {r.k: (r.u, r.s) for r in tables.read("t").collect()}
    tables.publish({"t": tables.upserted("t", first, "k", ["u"])})
    for _ in range(2):
        tables.publish({"t": tables.upserted("t", second, "k", ["u"])})
        assert rows() == {"k1": ("u1", None), "k2": ("u2", "open"), "k3": ("u3", "new")}
    # Appended rows have no layout; the next upsert gives them one.
    tables.publish({"t": tables.appended("t", tables.write("t", spark.createDataFrame([("k4", "u4", "x")], KV)))})
    tables.publish({"t": tables.upserted("t", spark.createDataFrame([("k4", "u5", "y")], KV), "k")})
    assert len(rows()) == 4 and rows()["k4"] == ("u5", "y") and tables.folders("t")[0]["key"] == "k"


def test_an_upsert_shuffles_its_batch_only(spark, tables):
    rows = spark.range(1000).selectExpr("string(id) k", "'u' u", "'s' s")
    tables.publish({"t": tables.upserted("t", rows, "k")})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    merged = merge_by_key(tables._bucketed(tables.folders("t")[0]), spark.createDataFrame([("1", "v", "w")], KV), "k")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(re.findall("Exchange", plan)) == 1 and "Bucketed: true" in plan


def test_a_window_reload_writes_its_window_only(spark, tables):
    day = lambda i, d: (i, d and dt.date(2024, 3, d), 1.0, "R")
    write = lambda *rows: tables.write("c", spark.createDataFrame(rows, READING), by_date="noted_date")
    ids = lambda: "".join(sorted(r.id for r in tables.read("c").collect()))
    reload = lambda new, start: tables.publish({"c": tables.window_replaced("c", new, "noted_date", start)})
    tables.publish({"c": [write(day("x", 1), day("y", 3), day("z", None))]})
    stored = files(tables)
    reload(write(day("d", 4)), "2024-03-02")
    assert ids() == "dxz" and stored < files(tables) and len(files(tables)) == len(stored) + 1
    tables.publish({"c": tables.appended("c", write(day("a", 1), day("b", 9)))})
    reload(write(day("e", 3), day("f", 5)), "2024-03-03")
    assert ids() == "aefxz"
    plan = tables.read("c")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*noted_date", plan)
    reload(write(), "2024-03-01")
    assert ids() == "z"


def test_windows_of_one_folder_join(spark, tables):
    rows = [(str(i), dt.date(2024, 3, i), 1.0, "R") for i in range(1, 20)]
    folder = tables.write("c", spark.createDataFrame(rows, READING), by_date="noted_date")
    for start in ("2024-03-03", "2024-03-04", "2024-03-06", "2024-03-05"):
        tables.publish({"c": tables.window_replaced("c", folder, "noted_date", start)})
    assert len(tables.folders("c")) == 1 and tables.read("c").count() == 17
    tables.publish({"c": tables.window_replaced("c", folder, "noted_date", "2024-03-02")})
    assert len(tables.folders("c")) == 1 and tables.read("c").count() == 18


def test_stopped_replay_resumes(spark, data_root):
    readings = read_table(spark, os.path.join(data_root, "sf0.001"), iot.READINGS)
    whole, part = (loads.fresh_tables(spark, "replay") for _ in range(2))
    loads.replay_incremental(whole, readings, "2026-03-01", "2026-03-10")
    loads.replay_incremental(part, readings, "2026-03-01", "2026-03-04")
    loads.replay_incremental(part, readings, "2026-03-01", "2026-03-10")
    want = iot.trimmed_readings(readings).where("noted_date >= '2026-02-26'").select(iot.CALENDAR_COLUMNS)
    for tables in (whole, part):
        assert tables.note("calendar replay") == "2026-03-10"
        assert sorted(tables.read(loads.CALENDAR).select(iot.CALENDAR_COLUMNS).collect()) == sorted(want.collect())


def test_daily_extremes_load_appends_both_tables(spark, tables, data_root):
    readings = read_table(spark, os.path.join(data_root, "sf0.001"), iot.READINGS)
    trimmed = iot.trimmed_readings(readings)
    loads.load_daily_extremes(tables, loads.calendar_folder(tables, trimmed))
    assert sorted(tables.read(loads.THRESHOLDS).collect()) == sorted(iot.extreme_days(iot.day_values(trimmed)).collect())
    loads.load_daily_extremes(tables, loads.calendar_folder(tables, trimmed))
    assert tables.read(loads.CALENDAR).count() == 2 * trimmed.count()
    loads.load_full(tables, readings)
    assert tables.read(loads.CALENDAR).count() == iot.full_load_rows(readings).count()


def test_replication_rerun_changes_nothing_and_marts_follow(spark, tables, data_root):
    data_dir = os.path.join(data_root, "odd")
    collections = {s.name: read_collection(spark, data_dir, s) for s in ALL}
    state = lambda: {t: sorted(tables.read(t).collect(), key=str) for t in loads.REPLICA_TABLES.values()}
    loads.run_replication(tables, collections)
    first = state()
    loads.run_replication(tables, collections)
    assert first == state()
    assert first["support_tickets"] == sorted(replication.replicate_tickets(spark, data_dir).collect(), key=str)
    loads.refresh_marts(tables)
    assert tables.read("support_stats_vw").count() > 0 and tables.read("user_activity_vw").count() > 0


def test_loads_share_one_calendar(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = [tuple(r) for r in loads.iot_calendar_all_loads(spark, data_dir).collect()]
    start = dt.date(2026, 3, 17)
    extremes = [tuple(r) for r in iot.iot_extremes_calendar(spark, data_dir).collect()]
    full = [(r.id, r.room_id, r.noted_date, r.temp, None) for r in iot.iot_full_load(spark, data_dir).collect()]
    batch = [(*r[:4], None) for r in extremes if r[2] >= start]
    expected = extremes + [r for r in extremes + full if r[2] < start] + batch
    text = lambda found: sorted(map(repr, found))
    assert text(rows) == text(expected)


def test_days_on_lasting_tables(spark, tables, data_root):
    """Two days, the second started again after all its jobs had run."""
    data_dir = os.path.join(data_root, "odd")
    jobs = [*loads.DAILY_JOBS, "counts"]
    loads.run_jobs(tables, data_dir, "2026-03-10", jobs)
    loads.run_jobs(tables, data_dir, "2026-06-01", jobs)
    state = tables.current()
    loads.run_jobs(tables, data_dir, "2026-06-01", jobs)
    assert tables.current() == state
    rows = {(str(r.run_date), r.table_name): r.rows for r in tables.read(loads.ROW_COUNTS).collect()}
    assert len(rows) == 2 * len(loads.KEPT_TABLES)
    assert rows["2026-06-01", "pets"] == pets.pets_ingest(spark, data_dir).count()
    assert rows["2026-06-01", "foods"] == nutrition.nutrition_foods(spark, data_dir).count()
    ids = [r.id for r in tables.read("foods").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert rows["2026-06-01", loads.THRESHOLDS] == 2 * rows["2026-03-10", loads.THRESHOLDS]


def _versions(spark, spec, rows):
    """Documents of a collection, each with the day and order of its insert."""
    stamp = lambda day: f"{int(dt.datetime.fromisoformat(f'{day}T12:00:00+00:00').timestamp()):08x}"
    full = [{c: None for c in spec.source_columns} | row | {"_id": stamp(day) + f"{i:016x}"} for i, (day, row) in enumerate(rows)]
    return spark.createDataFrame([tuple(x[c] for c in spec.source_columns) for x in full], spec.schema())


def test_replicas_of_a_span_equal_daily_runs(spark, tables, data_root):
    # Made up for the test: late, older, rejected and repeated versions.
    session = lambda key, user, start, page: {"session_id": key, "user_id": user, "start_time": start, "end_time": f"{start}T01:00:00",
                                              "pages_visited": f'["{page}", "/"]', "actions": '["click"]'}
    ticket = lambda status, created, updated, user="u1": {"ticket_id": "t", "user_id": user, "status": status, "created_at": created,
                                                          "updated_at": updated}
    docs = {s.name: read_collection(spark, os.path.join(data_root, "odd"), s) for s in ALL}
    docs["sessions"] = docs["sessions"].union(_versions(spark, SESSIONS, [
        ("2026-03-01", session("a", "u1", "2026-03-01", "/a")), ("2026-03-11", session("a", None, "2026-03-10", "/b")),
        ("2026-03-12", session("a", "u1", "2026-03-02", "/c")), ("2026-03-20", session("a", "u9", "2026-03-20", "/z")),
        ("2026-03-10", session("b", "u7", "2026-03-10", "/e")), ("2026-03-12", session("b", "u3", "2026-03-11", "/e")),
        ("2026-03-01", session("c", "u1", "2026-03-01", "/f")), ("2026-03-11", session("c", None, "2026-03-10", "/g")),
        ("2026-03-12", session("c", "u2", "2026-03-12", "/h")), ("2026-03-11", session("d", None, "2026-03-11", "/i"))]))
    docs["tickets"] = docs["tickets"].union(_versions(spark, TICKETS, [
        ("2026-03-10", ticket("open", "2026-03-10", "2026-03-10", None)), ("2026-03-11", ticket("new", "2026-03-09", "2026-03-09")),
        ("2026-03-12", ticket("closed", "2026-03-08", "2026-03-12"))]))
    daily = loads.fresh_tables(spark, "daily")
    whole = loads.replicated_folders(tables, docs, "2026-03-11", "2026-03-13")
    text = lambda rows: sorted(map(str, rows.collect()))
    for day in (11, 12, 13):
        midnight = int(dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc).timestamp())
        loads.run_replication(daily, {n: replication.inserted_before(d, midnight) for n, d in docs.items()})
        loads.refresh_marts(daily)
        for name in (*loads.REPLICA_TABLES.values(), loads.USER_ACTIVITY):
            expected = daily.read(name)
            assert text(tables.rows(loads._current(whole[name], f"2026-03-{day}"), expected.columns)) == text(expected) != []


def test_scheduled_jobs_write_replicas_once(spark, data_root, monkeypatch):
    """However many days are replayed, and with the row counts of daily runs."""
    monkeypatch.setattr(loads, "DAILY_JOBS", ("extremes", "replication", "marts"))
    data_dir, written = os.path.join(data_root, "odd"), []
    write, merge = PublishedTables.write, PublishedTables.upserted
    monkeypatch.setattr(PublishedTables, "write", lambda self, name, *a, **k: written.append(name) or write(self, name, *a, **k))
    monkeypatch.setattr(PublishedTables, "upserted", lambda self, name, *a: written.append(name) or merge(self, name, *a))
    replayed = loads.scheduled_jobs_replay(spark, data_dir, "2026-03-10", "2026-03-11").collect()
    assert [written.count(n) for n in [*loads.REPLICA_TABLES.values(), loads.USER_ACTIVITY, loads.THRESHOLDS]] == [1] * 7
    tables = loads.fresh_tables(spark, "daily")
    for day in ("2026-03-10", "2026-03-11"):
        loads.run_jobs(tables, data_dir, day, [*loads.DAILY_JOBS, "counts"])
    assert sorted(replayed) == sorted(tables.read(loads.ROW_COUNTS).collect())
    assert len(replayed) == 2 * len(loads.KEPT_TABLES)
