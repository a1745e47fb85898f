"""Small operators on rows built here (made up for the tests)."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice.functions.json import json_elements_text, json_equal, json_or_null_literal, with_null_if_empty
from sluice.functions.text import normalized_label, normalized_text, underscore_name
from sluice.functions.times import days_before, insert_time, parse_doc_time, seconds_between
from sluice.operators import cleaning


def test_filters_and_projection(spark):
    df = spark.createDataFrame([("In", 1.0, "a"), ("in", float("nan"), "b"), (None, None, ""), ("In", 2.0, None)],
                               "side string, t double, r string")
    assert cleaning.filter_equals(df, "side", "In").count() == 2
    assert cleaning.drop_incomplete(df).count() == 1
    assert cleaning.drop_incomplete(df, ["t"]).count() == 2
    out = cleaning.project(df, {"room": "r", "side": "side"})
    assert out.columns == ["room", "side"]


def test_cursor_filters_and_window(spark):
    df = spark.createDataFrame([("2024-01-15", None), ("2024-01-15T00:00:00", None), (None, "2024-02-01"),
                                ("2024-01-01", "2024-01-02")], "a string, b string")
    assert cleaning.newer_than(df, "a", "2024-01-15").count() == 1
    assert cleaning.any_newer_than(df, ["a", "b"], "2024-01-15").count() == 2
    days = spark.createDataFrame([("2024-03-01",), ("2024-03-02",), ("2024-03-09",)], "d string") \
        .select(F.col("d").cast("date").alias("d"))
    assert cleaning.trailing_window(days, "d", "2024-03-05", 3).count() == 2


def test_conform_fills_optional_and_fails_required(spark):
    df = spark.createDataFrame([("k1", "x")], "key string, a string")
    out = cleaning.conform(df, {"key": "string", "a": "string", "b": "int"}, required=["key"])
    assert out.first().asDict() == {"key": "k1", "a": "x", "b": None}
    bad = spark.createDataFrame([(None, "x")], "key string, a string")
    with pytest.raises(Exception):
        cleaning.conform(bad, {"key": "string"}, required=["key"]).collect()


def test_time_and_text_functions(spark):
    df = spark.createDataFrame([("697ea357005e15f7e5000000", "2026-02-01T06:39:19.151Z", "2026-02-01 06:40:19")],
                               "i string, a string, b string")
    r = df.select(insert_time(F.col("i")).alias("ins"),
                  seconds_between(parse_doc_time(F.col("a")), parse_doc_time(F.col("b"))).alias("s"),
                  days_before(F.lit("2024-03-05").cast("date"), 3).alias("d"),
                  normalized_label(F.lit(" Click ")).alias("l"), underscore_name(F.lit("b-12")).alias("n"),
                  normalized_text(F.lit("  Spam\t  RING ")).alias("t")).first()
    assert str(r.ins) == "2026-02-01 00:50:31"
    assert r.s == pytest.approx(59.849)
    assert str(r.d) == "2024-03-02" and r.l == "click" and r.n == "b_12" and r.t == "spam ring"


def test_json_helpers(spark):
    df = spark.createDataFrame([('["a", {"x": 1}]',), ("[]",), ('"s"',), (None,)], "j string")
    rows = df.select(json_or_null_literal(F.col("j")).alias("t"),
                     with_null_if_empty(json_elements_text(F.col("j"))).alias("e")).collect()
    assert [r.t for r in rows][-1] == "null"
    assert [r.e for r in rows] == [["a", '{"x":1}'], [None], [None], [None]]


def test_json_equal_by_value(spark):
    same = [("[1, {\"a\": 2}]", "[1e0,{\"a\":2.0}]"), (None, None), ("x", "x"), ('{"a":1,"b":[]}', '{"b":[],"a":1}')]
    other = [("1", "true"), ("0", "false"), ("[1,2]", "[2,1]"), (None, "null"), ("x", "y"), ("9007199254740993", "9007199254740992")]
    rows = spark.createDataFrame(same + other, "a string, b string").select(json_equal(F.col("a"), F.col("b")).alias("e")).collect()
    assert [r.e for r in rows] == [True] * len(same) + [False] * len(other)


@pytest.mark.parametrize("probs", [[0.05, 0.95], [0.0, 0.33, 0.5, 1.0]])
def test_exact_quantiles_equal_the_aggregate(spark, probs):
    many = spark.range(0, 200_000, 1, 8).select(F.rand(1).alias("x"))
    tied = spark.range(30_000).select(F.when(F.col("id") % 3 == 0, 0.05).alias("x"))
    few = spark.range(7).select((F.col("id") % 5 * 1.5).alias("x"))
    for df in (many.union(tied), few, few.limit(1)):
        want = df.agg(F.percentile("x", F.array(*map(F.lit, probs)))).first()[0]
        assert cleaning.exact_quantiles(df, "x", probs) == want
    assert cleaning.exact_quantiles(few.limit(0), "x", probs) == [None] * len(probs)


def test_extremes_scan_the_readings_once(spark, data_root):
    from sluice.plans import iot
    plan = iot.iot_extreme_days(spark, os.path.join(data_root, "sf0.001"))
    plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in text


def test_document_readers(spark):
    from sluice.sources.documents import read_json_documents, read_xml_documents
    folder = tempfile.mkdtemp(prefix="docs-test-")
    with open(os.path.join(folder, "pets.json"), "w") as f:
        f.write('{"pets": [\n  {"name": "Ash", "birthYear": 2019},\n  {"name": "Bo"}\n]}\n')
    pets = read_json_documents(spark, os.path.join(folder, "pets.json"),
                               "pets array<struct<name: string, birthYear: int>>")
    assert [p.name for p in pets.first().pets] == ["Ash", "Bo"]
    with open(os.path.join(folder, "sheet.xml"), "w") as f:
        f.write('<nutrition><food><name>Oat</name><calories total="120" fat="36"/></food>'
                '<food><name>Rye</name><calories total="90" fat="9"/></food></nutrition>')
    foods = read_xml_documents(spark, os.path.join(folder, "sheet.xml"), "food",
                               "name string, calories struct<_total: int, _fat: int>")
    assert sorted((r.name, r.calories._total) for r in foods.collect()) == [("Oat", 120), ("Rye", 90)]


def test_trim_with_sketch_keeps_values_of_the_data(spark):
    df = spark.range(1, 1001).select(F.col("id").cast("double").alias("v"))
    exact = cleaning.trim_percentiles(df, "v")
    approx = cleaning.trim_percentiles(df, "v", approx_accuracy=10_000)
    lo, hi = exact.agg(F.min("v"), F.max("v")).first()
    assert (lo, hi) == (51.0, 950.0)
    alo, ahi = approx.agg(F.min("v"), F.max("v")).first()
    assert abs(alo - 50.95) <= 10 and abs(ahi - 950.05) <= 10
