"""Landed XML nutrition sheets loaded into four tables.

- daily_values: one row per nutrient (tag name with '-' as '_'), value and
  units attribute, the last sheet in load order winning (an upsert);
- foods: one row per <food> with a generated id, numbered in load order
  (fetched_at, file_name, position in the sheet) after the table's maximum;
- food_nutrients: the seven measures of each food, one row each;
- food_micros: vitamin and mineral children, tag names as written.

A sheet is loaded only when it is well-formed, rooted at <nutrition>, and
every food has a name, serving text, integer calories attributes, the seven
measures as numbers and numeric vitamin and mineral values. Other sheets go
to the quarantine and count nowhere. Calories beyond the range of INT are integers
too, so their sheet is loaded, with NULL in their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import underscore_name
from sluice.operators.keys import assign_block_ids
from sluice.sources.documents import (
    nutrition_document, nutrition_variant, read_landed)

NUTRITION_DOCS = "nutrition_docs"

# The seven measured nutrients: element name -> nutrient name in the table.
MEASURES = {
    "total-fat": "total_fat",
    "saturated-fat": "saturated_fat",
    "cholesterol": "cholesterol",
    "sodium": "sodium",
    "carb": "carb",
    "fiber": "fiber",
    "protein": "protein",
}

INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

FOOD_COLUMNS = ["id", "name", "manufacturer", "serving_value", "serving_unit",
                "calories_total", "calories_fat"]


def _is_int(c: Column) -> Column:
    return F.coalesce(c.rlike(INTEGER_TEXT), F.lit(False))


def _is_number(c: Column) -> Column:
    return F.coalesce(c.rlike(NUMBER_TEXT), F.lit(False))


def _number(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def _food_ok(f: Column) -> Column:
    ok = (f["name"].isNotNull() & f["serving"]["_VALUE"].isNotNull()
          & _is_int(f["calories"]["_total"]) & _is_int(f["calories"]["_fat"]))
    for element in MEASURES:
        ok = ok & _is_number(f[element])
    for group in ("vitamins", "minerals"):
        ok = ok & F.coalesce(F.forall(F.map_values(f[group]), _is_number), F.lit(True))
    return ok


def parsed_sheets(docs: DataFrame) -> DataFrame:
    """Every sheet with `valid` and its parsed foods."""
    # A generator's output isn't inlined, so each sheet is parsed once.
    parsed = docs.select("file_name", "fetched_at", "body",
                         F.explode(F.array(nutrition_document(F.col("body")))).alias("foods"))
    valid = F.coalesce(F.forall("foods", _food_ok), F.lit(False))
    return parsed.withColumn("valid", valid)


def sheet_rejects(docs: DataFrame) -> DataFrame:
    return parsed_sheets(docs).where(~F.col("valid")).select("file_name", "fetched_at")


def daily_values_of(sheets: DataFrame) -> DataFrame:
    """Per nutrient, value and unit from the last valid sheet holding it."""
    v = sheets.where(F.col("valid")).select(
        "file_name", "fetched_at",
        F.explode(F.try_variant_get(nutrition_variant(F.col("body")), "$.daily-values",
                                    "map<string,variant>")).alias("tag", "x"))
    is_obj = F.schema_of_variant(F.col("x")).startswith("OBJECT")
    text = F.when(is_obj, F.try_variant_get("x", "$._VALUE", "string")).otherwise(
        F.try_variant_get("x", "$", "string"))
    unit = F.when(is_obj, F.try_variant_get("x", "$._units", "string"))
    rows = v.select(underscore_name(F.col("tag")).alias("nutrient"), "fetched_at", "file_name",
                    _number(text).alias("value"), unit.alias("unit"))
    latest = rows.groupBy("nutrient").agg(F.max(F.struct("fetched_at", "file_name", "value", "unit")).alias("l"))
    return latest.select("nutrient", F.col("l.value").alias("value"), F.col("l.unit").alias("unit"))


def numbered_foods(sheets: DataFrame, start_after: int | Column = 0) -> DataFrame:
    """One row per food of the valid sheets with its generated id and the
    parsed element struct `f` (for the child tables)."""
    valid = sheets.where(F.col("valid")).select(
        "file_name", "fetched_at", "foods", F.size("foods").alias("n"))
    blocks = assign_block_ids(valid, ["fetched_at", "file_name"], "n", start_after)
    foods = blocks.select("first_id", F.posexplode("foods").alias("pos", "f"))
    return foods.select((F.col("first_id") + F.col("pos")).alias("id"), "f")


def food_rows(foods: DataFrame) -> DataFrame:
    f = F.col("f")
    return foods.select(
        "id", F.trim(f["name"]).alias("name"), f["mfr"].alias("manufacturer"),
        _number(f["serving"]["_VALUE"]).alias("serving_value"),
        f["serving"]["_units"].alias("serving_unit"),
        F.trim(f["calories"]["_total"]).try_cast("int").alias("calories_total"),
        F.trim(f["calories"]["_fat"]).try_cast("int").alias("calories_fat"))


def nutrient_rows(foods: DataFrame) -> DataFrame:
    """Seven rows per food, one per measured nutrient."""
    wide = foods.select(F.col("id").alias("food_id"),
                        *[_number(F.col("f")[e]).alias(n) for e, n in MEASURES.items()])
    return wide.unpivot(["food_id"], list(MEASURES.values()), "nutrient", "value")


def micro_rows(foods: DataFrame) -> DataFrame:
    """Vitamin and mineral children as (food_id, type, name, value)."""
    parts = []
    for group, label in (("vitamins", "vitamin"), ("minerals", "mineral")):
        parts.append(foods.select(F.col("id").alias("food_id"), F.lit(label).alias("type"),
                                  F.explode(F.col("f")[group]).alias("name", "text"))
                     .select("food_id", "type", "name", _number(F.col("text")).alias("value")))
    return parts[0].unionByName(parts[1])


# --- entry points ---------------------------------------------------------

def _sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_sheets(read_landed(spark, data_dir, NUTRITION_DOCS))


def nutrition_daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_values_of(_sheets(spark, data_dir))


def nutrition_foods(spark: SparkSession, data_dir: str) -> DataFrame:
    return food_rows(numbered_foods(_sheets(spark, data_dir)))


def nutrition_food_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    return nutrient_rows(numbered_foods(_sheets(spark, data_dir)))


def nutrition_food_micros(spark: SparkSession, data_dir: str) -> DataFrame:
    return micro_rows(numbered_foods(_sheets(spark, data_dir)))


def nutrition_doc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return sheet_rejects(read_landed(spark, data_dir, NUTRITION_DOCS))


def foods_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    foods = nutrition_foods(spark, data_dir)
    return foods.groupBy("manufacturer").agg(
        F.count(F.lit(1)).alias("foods"), F.avg("calories_total").alias("avg_calories"))


def food_daily_value_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each food nutrient as a percentage of its daily reference value.
    The daily values hold one row per nutrient name; adaptive execution
    broadcasts them when their measured size is small."""
    sheets = _sheets(spark, data_dir)
    nutrients = nutrient_rows(numbered_foods(sheets))
    daily = daily_values_of(sheets).where(F.col("value") != 0).select(
        "nutrient", F.col("value").alias("daily"))
    out = nutrients.join(daily, "nutrient")
    return out.select("food_id", "nutrient", (F.lit(100.0) * F.col("value") / F.col("daily")).alias("percent"))
