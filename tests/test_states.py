"""Neighbours within a key, histories of documents and the erasure of users. The
rows are made up for the test."""

import os
import random

from pyspark.sql import functions as F

from sluice.functions.json import json_value_digest
from sluice.operators.nearest import with_nearest
from sluice.plans import loads
from sluice.plans.collections_report import state_history
from sluice.sources.collections import ALL, EVENTS, SESSIONS, read_collection


def test_nearest_value_across_ranges(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["hot"] * 6 + ["a", "b", None]), i, draw.choice([None, None, i])) for i in range(600)]
    table = spark.createDataFrame(rows, "k string, at int, v int")
    for after in (False, True):
        found = {r.at: r.near for r in with_nearest(table, ["k"], ["at"], F.col("v"), "near", after).collect()}
        for k, at, _ in rows:
            values = [v for k2, at2, v in rows if k2 == k and v is not None and (at2 > at if after else at2 < at)]
            assert found[at] == ((min if after else max)(values) if values else None)
    assert with_nearest(table.limit(0), ["k"], ["at"], F.col("v"), "near").count() == 0


def test_history_keeps_each_change(spark):
    version = lambda second, key, kind, details: (f"{second:08x}" + "0" * 16, key, "2026-03-01", kind, details)
    docs = spark.createDataFrame([
        version(1, "e", "view", '{"a": 1, "b": 2}'), version(2, "e", "view", '{"b": 2.0, "a": 1}'),  # the same value
        version(3, "e", "view", '{"a": true, "b": 2}'), version(4, "e", "view", '{"a": 1, "b": 2}'),  # and back
        version(5, "e", None, None), version(6, "e", None, "null"), version(7, "e", None, "not json"),
        version(8, "f", "x", None), version(9, None, "x", None)],
        "_id string, event_id string, timestamp string, event_type string, details string")
    second = lambda t: t and t.minute * 60 + t.second
    found = sorted((r.business_key, second(r.valid_from), second(r.valid_to)) for r in state_history([(EVENTS, docs)]).collect()
                   if r.business_key == "e")
    assert found == [("e", 1, 3), ("e", 3, 4), ("e", 4, 5), ("e", 5, 6), ("e", 6, 7), ("e", 7, None)]
    assert state_history([(EVENTS, docs)]).where("valid_to is null").count() == 2


def test_digest_of_large_documents_is_short(spark):
    items = ", ".join(f'{{"n": {i}}}' for i in range(2000))
    docs = [f'{{"a": 1, "b": [{items}]}}', f'{{"b": [{items}], "a": 1.0}}', f'{{"a": 2, "b": [{items}]}}', "not json", None]
    table = spark.createDataFrame([(i, x) for i, x in enumerate(docs)], "at int, doc string")
    one, same, other, text, none = [r[0] for r in table.orderBy("at").select(json_value_digest(F.col("doc"))).collect()]
    assert one == same and len({one, other, text}) == 3 and none is None
    assert {len(x) for x in (one, other, text)} == {64}


def test_erased_users_stay_away(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = {s.name: read_collection(spark, folder, s) for s in ALL}
    tables = loads.fresh_tables(spark, "erasure-test")
    loads.run_replication(tables, docs)
    rows = lambda s: {r[0]: r for r in tables.read(loads.REPLICA_TABLES[s.name]).select(s.key, *s.columns).collect()}
    before = {s.name: rows(s) for s in ALL}
    user = next(iter(before["sessions"].values())).user_id
    gone = {}
    for s in ALL:
        named = F.get_json_object("details", "$.user_id") if s is EVENTS else F.col("user_id")
        gone[s.name] = {r[0] for r in docs[s.name].where(named == user).select(s.key).collect()}
    assert gone["sessions"] and gone["events"]
    for _ in range(2):
        loads.erase_users(tables, docs, [user])
        for _ in range(2):
            for s in ALL:
                assert rows(s) == {k: r for k, r in before[s.name].items() if k not in gone[s.name]}, s.name
            loads.run_replication(tables, docs)
    # A new document of an erased user doesn't enter either.
    new = docs["sessions"].limit(1).withColumn("session_id", F.lit("new")).withColumn("user_id", F.lit(user))
    loads.run_replication(tables, {"sessions": new})
    assert "new" not in rows(SESSIONS)
