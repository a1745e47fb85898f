"""Streaming jobs give the batch result whatever the batch split, and a
restart neither loses nor repeats batches. Documents are made up for the
test."""

import os
import tempfile

from pyspark.sql import functions as F

from sluice.operators.sinks import PublishedTables
from sluice.plans import replication
from sluice.sources.collections import SESSIONS, TICKETS
from sluice.streaming import fold, read_stream, run_to_completion
from sluice.streaming import jobs

SESSION_DOCS = [
    # _id (insert time first), session_id, user_id, start_time, end_time, pages, device, actions
    ("69800000aa0000000000000a", "s1", "u1", "2026-02-02T10:00:00", None, '["/a"]', None, "[]"),
    ("69810000aa0000000000000b", "s1", "u1", "2026-02-02T10:00:00", "2026-02-02T10:05:00", '["/a", "/b"]', '{"type": "mobile"}', '["click"]'),
    ("69820000aa0000000000000c", "s2", None, "2026-02-03", None, None, None, None),
    ("69830000aa0000000000000d", "s2", "u2", "2026-02-01T09:00:00Z", None, "[]", '"kiosk"', "null"),
    ("69840000aa0000000000000e", None, "u3", "2026-02-04T00:00:00", None, None, None, None),
    ("69850000aa0000000000000f", "s3", "u3", None, None, None, None, None),
]

TICKET_DOCS = [
    ("69800000bb0000000000000a", "t1", "u1", "open", "billing", "[]", "2026-02-01T10:00:00", None),
    ("69810000bb0000000000000b", "t1", "u9", "closed", "billing", "[]", "2026-02-01T10:00:00", "2026-02-02T10:00:00"),
    ("69820000bb0000000000000c", "t1", "u9", "reopened", "Billing", None, "2026-02-01T10:00:00", None),
    ("69830000bb0000000000000d", "t2", "u2", "open", None, None, None, None),
]


def _write_split(spark, rows, schema, folder, name, parts):
    df = spark.createDataFrame(rows, schema)
    for i in range(parts):
        chunk = df.where(F.abs(F.hash("_id")) % parts == i)
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    files = []
    for root, _, names in os.walk(folder):
        files += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    for i, f in enumerate(sorted(files)):
        os.rename(f, os.path.join(folder, f"{name}-{i}.parquet"))


def _run(spark, folder, job, root):
    """Take in one file per batch; the finished table and the last batch's number."""
    tables = PublishedTables(spark, root)
    query = run_to_completion(read_stream(spark, folder, job.schema(), name_glob="*.parquet", files_per_batch=1), tables, job)
    assert all(not p["stateOperators"] for p in query.recentProgress)
    batches = tables.note(f"{job.table} stream")
    fold(tables, job)
    assert len(tables.folders(job.pending)) == 1
    return sorted(tables.read(job.table).collect(), key=str), batches


def test_sessions_stream_matches_batch_and_restarts(spark):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write_split(spark, SESSION_DOCS, SESSIONS.schema(), src, "sessions", 3)
    root = os.path.join(scratch, "tables")
    docs = spark.createDataFrame(SESSION_DOCS, SESSIONS.schema())
    expected = sorted(replication.replicate(docs, SESSIONS).collect(), key=str)
    first = _run(spark, src, jobs.SESSION_ROWS, root)
    assert first == (expected, first[1]) and first[1] >= 1
    assert _run(spark, src, jobs.SESSION_ROWS, root) == first


def test_tickets_stream_keeps_first_user_and_creation(spark):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write_split(spark, TICKET_DOCS, TICKETS.schema(), src, "tickets", 2)
    rows = {r.ticket_id: r for r in _run(spark, src, jobs.TICKET_ROWS, os.path.join(scratch, "tables"))[0]}
    assert set(rows) == {"t1"}
    t1 = rows["t1"]
    assert (t1.user_id, t1.status, t1.issue_type) == ("u1", "closed", "billing")
    assert str(t1.updated_at) == "2026-02-02 10:00:00"


def test_restart_picks_up_only_new_files(spark):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    first, later = SESSION_DOCS[:3], SESSION_DOCS[3:]
    _write_split(spark, first, SESSIONS.schema(), src, "early", 1)
    root = os.path.join(scratch, "tables")
    _run(spark, src, jobs.SESSION_ROWS, root)
    more = os.path.join(scratch, "more")
    os.makedirs(more)
    _write_split(spark, later, SESSIONS.schema(), more, "late", 1)
    for name in os.listdir(more):
        if name.endswith(".parquet"):
            os.rename(os.path.join(more, name), os.path.join(src, name))
    docs = spark.createDataFrame(SESSION_DOCS, SESSIONS.schema())
    assert _run(spark, src, jobs.SESSION_ROWS, root)[0] == sorted(replication.replicate(docs, SESSIONS).collect(), key=str)


def test_a_repeated_batch_is_skipped(spark):
    """Without its checkpoint, the stream hands out its first batches again."""
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    spark.createDataFrame(SESSION_DOCS, SESSIONS.schema()).coalesce(1).write.parquet(os.path.join(scratch, "in"))
    tables = PublishedTables(spark, os.path.join(scratch, "tables"))
    docs = lambda: read_stream(spark, os.path.join(scratch, "in"), SESSIONS.schema())
    run_to_completion(docs(), tables, jobs.SESSION_ROWS)
    before = tables.current()
    os.rename(os.path.join(tables.root, "_stream"), os.path.join(scratch, "lost"))
    run_to_completion(docs(), tables, jobs.SESSION_ROWS)
    assert tables.current() == before
