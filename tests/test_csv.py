"""CSV files that many tasks read. Texts are made up to hold what breaks lines."""

import csv
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice.sources.csv import read_csv_table, read_csv_text, read_readings_csv

TEXTS = ["a,b", '"q"', '"', "a\\", '\\"', "x\ny", "x\r\ny", "x\ry", " pad ", "#c", "it's", "\n", '",\n"', "\n\n\n", "é" * 30, "plain"]


@pytest.fixture
def small_ranges(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def write(rows, header, folder, name):
    with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n", quoting=csv.QUOTE_ALL if name == "b" else csv.QUOTE_MINIMAL).writerows([header, *rows])


def test_one_file_with_line_breaks_in_quotes_is_read_by_many_tasks(spark, small_ranges):
    rng = random.Random(4)
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # One record is longer than several byte ranges.
    rows = [(str(i), "".join(rng.choices(TEXTS, k=rng.randint(1, 4))), rng.choice(TEXTS)) for i in range(300)]
    rows[150] = ("150", "long\n" * 300, '"')
    rows[:2] = [("0", "a/b", "c"), ("1", "n,a/b,c\nn,a/b,c", "c")]
    write(rows[:200], ["n", "a/b", "c"], folder, "a")
    write(rows[200:], ["n", "a/b", "c"], folder, "b")
    assert spark.read.text(folder).rdd.getNumPartitions() > 50
    found = read_csv_table(spark, folder)
    assert found.columns == ["n", "a/b", "c"] and dict(found.dtypes)["n"] == "bigint"
    assert sorted(tuple(r) for r in found.collect()) == sorted((int(n), a, c) for n, a, c in rows)


def test_types_come_from_all_records(spark, small_ranges):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    rows = [(str(i), f"{i}", "NA", f"{i}.5", "1") for i in range(400)] + [("x", "1e3", "", "-inf", "")]
    write(rows, ["text", "double", "empty", "real", "whole"], folder, "a")
    found = read_csv_table(spark, folder)
    assert dict(found.dtypes) == {"text": "string", "double": "double", "empty": "string", "real": "double", "whole": "bigint"}
    assert found.agg(F.min("real"), F.max("double"), F.count("whole")).first()[:] == (float("-inf"), 1000.0, 400)


def test_sensor_export(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    write([("a", "R1", "01-03-2024 08:00", "10", "In"), ("b", "null", "junk", "NA", ""), ("c", "<NA>", "x", "warm", " In")],
          ["id", "room_id/id", "noted_date", "temp", "out/in"], folder, "a")
    found = read_readings_csv(spark, folder)
    assert found.columns == ["id", "room_id", "noted_date", "temp", "out_in"]
    assert sorted(map(tuple, found.collect())) == [
        ("a", "R1", "01-03-2024 08:00", 10.0, "In"), ("b", None, "junk", None, None), ("c", None, "x", None, " In")]


def test_files_are_parsed_once(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"a, b","a; c"\nx,1\n"two\nlines",2\n')
    rows = read_csv_text(spark, str(tmp_path))
    assert rows.columns == ["a, b", "a; c"]
    assert rows.inputFiles() and all(x.endswith(".parquet") for x in rows.inputFiles())
    assert sorted(map(tuple, rows.collect())) == [("two\nlines", "2"), ("x", "1")]
