"""The session replay against a brute-force simulation of its daily runs,
on the small tables and on the copy with nulls and repeated keys."""

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest

from sluice.plans import loads, replication
from sluice.sources.collections import SESSIONS, read_collection


def _ts(text):
    if text is None or pd.isna(text):
        return None
    t = text[:-1] if text.endswith("Z") else text
    try:
        return dt.datetime.fromisoformat(t.replace("T", " "))
    except ValueError:
        return None


def _simulate(docs: pd.DataFrame) -> dict:
    docs = docs.copy()
    docs["inserted"] = docs["_id"].map(lambda i: int(i[:8], 16))
    table = {}
    day = dt.date(2026, 2, 2)
    while day <= dt.date(2026, 4, 1):
        cutoff = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
        cursor = (day - dt.timedelta(days=1)).isoformat()
        seen = docs[(docs.inserted < cutoff) & docs.start_time.notna() & docs.session_id.notna()]
        seen = seen[seen.start_time > cursor]
        newest = {}
        for row in seen.itertuples():
            key = (row.start_time, row._1)
            if row.session_id not in newest or key > newest[row.session_id][0]:
                newest[row.session_id] = (key, row)
        for sid, (_, row) in newest.items():
            if row.user_id is None or pd.isna(row.user_id):
                continue
            table[sid] = (row.user_id, _ts(row.start_time), _ts(row.end_time),
                          *[("null" if v is None or pd.isna(v) else v)
                            for v in (row.pages_visited, row.device, row.actions)])
        day += dt.timedelta(days=1)
    return table


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_session_replay_matches_simulation(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = pd.read_parquet(os.path.join(data_dir, "session_docs.parquet"))
    expected = _simulate(docs)
    got = {r.session_id: tuple(r)[1:] for r in loads.sessions_daily_replay(spark, data_dir).collect()}
    assert got == expected


def test_stopped_session_replay_resumes(spark, data_root):
    docs = read_collection(spark, os.path.join(data_root, "odd"), SESSIONS)
    whole, part = (loads.fresh_tables(spark, "replay") for _ in range(2))
    loads.replay_sessions(whole, docs, "2026-02-02", "2026-04-01")
    loads.replay_sessions(part, docs, "2026-02-02", "2026-02-20")
    loads.replay_sessions(part, docs, "2026-02-02", "2026-04-01")
    table = loads.REPLICA_TABLES["sessions"]
    assert sorted(part.read(table).collect(), key=str) == sorted(whole.read(table).collect(), key=str)
    # Later replications merge into what the replay left.
    loads.run_replication(part, {"sessions": docs})
    assert part.read(table).count() == replication.replicate(docs, SESSIONS).count()


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_table_of_part_files(spark, data_root, parts):
    from sluice.sources.tables import read_table
    from sluice.streaming import jobs

    data_dir = os.path.join(data_root, "sf0.001")
    folder = tempfile.mkdtemp(prefix="parts-test-")
    read_table(spark, data_dir, "event_docs").repartition(parts).write.parquet(f"{folder}/event_docs.parquet")
    rows = lambda d: sorted(map(str, jobs.stream_event_type_hourly_counts(spark, d).collect()))
    assert rows(folder) == rows(data_dir) != []
