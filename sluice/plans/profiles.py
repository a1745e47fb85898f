"""Profiles of exports whose columns nobody has declared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.cleaning import exact_quantiles
from sluice.sources.csv import column_types, present


def csv_profile(rows: DataFrame, table_name: str) -> DataFrame:
    """One row per column of text `rows` (see `read_csv_text`): `column_type`
    ('number' if every value but missing ones is one, else 'text'), rows, missing and
    distinct values, and for numbers their range and exact 5th and 95th percentile.

    Equal values are counted before they meet, so that a column of one value costs
    no more than others. Only quantiles of number columns need passes of their own."""
    numbers = [c for c, kind in column_types(rows).items() if kind != "string"]
    cells = []
    for c in rows.columns:
        value = present(F.col(f"`{c}`"))
        # Adding 0.0 makes -0.0 equal to 0.0.
        number = value.try_cast("double") + F.lit(0.0) if c in numbers else F.lit(None).cast("double")
        cells.append(F.struct(F.lit(c).alias("column_name"), number.alias("number"),
                              (F.lit(None).cast("string") if c in numbers else value).alias("text")))
    values = rows.select(F.explode(F.array(*cells)).alias("c")).groupBy("c.column_name", "c.number", "c.text").agg(
        F.count("*").alias("n"))
    known = F.coalesce(F.col("number").cast("string"), F.col("text"))
    bounds = [(c, *exact_quantiles(rows.select(present(F.col(f"`{c}`")).try_cast("double").alias("v")), "v")) for c in numbers]
    quantiles = rows.sparkSession.createDataFrame(bounds, "column_name string, p05 double, p95 double")
    profile = values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(known.isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.count(known).alias("distinct_values"), F.min("number").alias("min_value"), F.max("number").alias("max_value"))
    kind = F.when(F.col("column_name").isin(numbers), "number").otherwise("text")
    return profile.join(quantiles, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", kind.alias("column_type"), "rows", "missing", "distinct_values",
        "min_value", "max_value", "p05", "p95")
