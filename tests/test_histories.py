"""Jobs that follow users, tickets and replicas over time, against plain
Python over the same rows."""

import datetime as dt
import json
import os
import re
from bisect import bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.functions.times import parse_doc_time
from sluice.plans import activity, loads, marts, replication, reviews, support
from sluice.sources.collections import ALL, RECOMMENDATIONS, TICKETS, read_collection


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _json(text):
    try:
        return json.loads(text or "null")
    except ValueError:
        return None


def _field(text, name):
    value = _json(text)
    value = value.get(name) if isinstance(value, dict) else None
    return value if isinstance(value, str) else None


def test_visits(spark, data_dir):
    times = defaultdict(list)
    for r in replication.replicate_events(spark, data_dir).where("timestamp is not null").collect():
        if (user := _field(r.details, "user_id")) is not None:
            times[user].append(r.timestamp)
    expected = []
    for user, at in times.items():
        at.sort()
        start = 0
        for i in range(1, len(at) + 1):
            if i == len(at) or at[i] - at[i - 1] > dt.timedelta(minutes=30):
                expected.append((user, at[start], at[i - 1], i - start))
                start = i
    assert sorted(map(tuple, activity.event_log_visits(spark, data_dir).collect())) == sorted(expected)


def test_visit_gap_is_inclusive_and_passes_midnight(spark):
    """Made-up events: exactly 30 minutes apart over midnight, then a little more."""
    at = ["2026-03-01 23:45:00", "2026-03-02 00:15:00", "2026-03-02 00:45:00.000001", "2026-03-02 00:45:00.000001"]
    events = spark.createDataFrame([(t, '{"user_id": "u"}') for t in at], "t string, details string").select(
        F.col("t").cast("timestamp_ntz").alias("timestamp"), "details")
    assert sorted(r.events for r in activity.visits(events).collect()) == [2, 2]


def test_purchases_by_recommendation(spark, data_dir):
    lists = defaultdict(list)
    versions = read_collection(spark, data_dir, RECOMMENDATIONS).withColumn("at", parse_doc_time(F.col("last_updated")))
    for r in versions.where("at is not null and user_id is not null").collect():
        lists[r.user_id].append((r["at"], r._id, r.recommended_products))
    expected = defaultdict(lambda: [0, 0, 0])
    for r in replication.replicate_events(spark, data_dir).where("timestamp is not null").collect():
        user, sku = _field(r.details, "user_id"), _field(r.details, "sku")
        if (r.event_type or "").strip().lower() != "purchase" or user is None or sku is None:
            continue
        day = expected[r.timestamp.date()]
        day[0] += 1
        known = sorted(lists[user], key=lambda x: x[:2])
        if n := bisect_right([x[0] for x in known], r.timestamp):
            products = _json(known[n - 1][2])
            day[1] += 1
            day[2] += isinstance(products, list) and sku in [
                x.get("sku") if isinstance(x, dict) else x for x in products]
    found = {r.day: [r.purchases, r.with_recommendation, r.recommended]
             for r in activity.recommended_purchases_daily(spark, data_dir).collect()}
    assert found == dict(expected)


def test_first_response_time(spark):
    """Made-up tickets with odd messages."""
    at = lambda who, t: {"from": who, "text": "x", "at": t}
    rows = [
        ("1", json.dumps([at("agent", "2026-03-01T12:00:00"), at("agent", "2026-03-01T10:00:01.500Z"), 7, None])),
        ("1", json.dumps([at("agent", "2026-03-01 09:59:59"), at("user", "2026-03-01T00:00:00")])),
        ("2", json.dumps([at("Agent", "2026-03-01T12:00:00"), at("agent", "soon"), at("agent", 5)])),
        ("3", '{"from": "agent", "at": "2026-03-01T12:00:00"}'), ("3", "broken ["), (None, None)]
    docs = spark.createDataFrame(rows, "ticket_id string, messages string")
    tickets = spark.sql("select id ticket_id, kind issue_type, timestamp_ntz'2026-03-01 10:00:00' created_at "
                        "from values ('1', 'a'), ('2', 'a'), ('3', null) t(id, kind)")
    found = {r.issue_type: tuple(r)[1:] for r in support.first_response_time(tickets, docs).collect()}
    assert found == {"a": (2, 1, -1.0, -1.0), None: (1, 0, None, None)}


def test_language_mix(spark, data_dir):
    listed = defaultdict(set)
    for r in spark.read.parquet(os.path.join(data_dir, "language_words.parquet")).collect():
        listed[r.word.strip().lower()].add(r.language)
    expected = Counter()
    for r in replication.replicate_reviews(spark, data_dir).where("review_text is not null").collect():
        hits = Counter(x for w in re.findall(r"[^\W\d_]+", r.review_text) for x in listed[w.lower()])
        status = r.moderation_status.strip().lower() if r.moderation_status is not None else None
        expected[status, min(hits, key=lambda x: (-hits[x], x)) if hits else None] += 1
    found = reviews.review_language_mix(spark, data_dir).collect()
    assert {(r.status, r.language): r.reviews for r in found} == dict(expected)
    for status in {r.status for r in found}:
        assert sum(r.share for r in found if r.status == status) == pytest.approx(1)


def test_support_history_equals_daily_replication(spark, data_dir):
    """Each day's summary from replicas that are merged day by day."""
    docs = read_collection(spark, data_dir, TICKETS)
    store = loads.fresh_tables(spark, "history")
    days = ["2026-02-20", "2026-02-21", "2026-02-22", "2026-02-23"]
    expected = []
    for day in days:
        midnight = int(dt.datetime.fromisoformat(f"{day}T00:00:00+00:00").timestamp())
        loads.run_replication(store, {"tickets": replication.inserted_before(docs, midnight)})
        expected += [(dt.date.fromisoformat(day), *r) for r in marts.support_stats(store.read("support_tickets")).collect()]
    loads.replay_support_stats(store, docs, days[0], days[1])
    first = store.read(loads.SUPPORT_HISTORY).count()
    loads.replay_support_stats(store, docs, days[0], days[-1])
    found = [tuple(r) for r in store.read(loads.SUPPORT_HISTORY).collect()]
    rounded = lambda rows: sorted(repr([round(x, 3) if isinstance(x, float) else x for x in r]) for r in rows)
    assert rounded(found) == rounded(expected) and first == sum(r[0] <= dt.date(2026, 2, 21) for r in found)
    assert rounded(store.read(loads.SUPPORT_STATS).collect()) == rounded(r[1:] for r in expected if str(r[0]) == days[-1])


def test_missed_changes(spark, data_dir):
    docs = {s.name: read_collection(spark, data_dir, s) for s in ALL}
    expected = {}
    for s in ALL:
        rows = lambda df: {r[s.key]: tuple(_json(r[c]) if c in s.json_columns else r[c] for c in s.columns)
                           for r in df.collect()}
        old = rows(replication.replicate(replication.inserted_before(docs[s.name], replication.SPLIT_EPOCH), s))
        new = rows(replication.replicate(docs[s.name], s, "2026-03-01"))
        kept = old | {k: tuple(old[k][i] if k in old and c in s.keep_on_match else x
                               for i, (c, x) in enumerate(zip(s.columns, v))) for k, v in new.items()}
        fresh = rows(replication.replicate(docs[s.name], s))
        for k in kept.keys() | fresh.keys():
            if kept.get(k) != fresh.get(k):
                expected[s.name, k] = "missing" if k not in kept else "extra" if k not in fresh else "outdated"
    found = loads.replication_missed_changes(spark, data_dir).collect()
    assert {(r.collection, r.business_key): r.difference for r in found} == expected and len(found) == len(expected)


def test_only_used_columns_are_read(spark, data_root):
    plan = activity.daily_active_users(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "user_id" in plan and not re.search("device|pages_visited|actions|end_time", plan)


def test_an_empty_collection_has_a_row(spark, data_dir):
    from sluice.plans.collections_report import version_stats
    docs = [(s, read_collection(spark, data_dir, s).limit(0 if s is TICKETS else 5)) for s in ALL]
    found = {r.collection: tuple(r)[1:] for r in version_stats(docs).collect()}
    assert len(found) == 5 and found["tickets"] == (0, 0, 0, 0, 0) and found["events"][0] == 5
