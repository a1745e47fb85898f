"""Landed files stored one row per file: file_name, fetched_at, body.

Bodies are parsed with Spark's own JSON (variant) and XML readers, one
document per row, so parsing spreads over the cluster with the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

# One nutrition sheet read as text fields, so that the strict number rules
# can be checked on the text and a bad value rejects the file.
NUTRITION_SCHEMA = (
    "nutrition array<struct<food: array<struct<"
    "name: string, mfr: string, "
    "serving: struct<_VALUE: string, _units: string>, "
    "calories: struct<_total: string, _fat: string>, "
    "`total-fat`: string, `saturated-fat`: string, cholesterol: string, sodium: string, "
    "carb: string, fiber: string, protein: string, "
    "vitamins: map<string, string>, minerals: map<string, string>>>>>, "
    "_corrupt_record string")

XML_DECLARATION = r"(?s)^\s*<\?xml\s.*?\?>"
# A comment or processing instruction, then white space.
_ASIDE = r"(<!--([^-]|-[^-])*+-->\s*|<\?.*?\?>\s*)*"
# Before the root element <nutrition> and behind it, only these may stand.
NUTRITION_START = r"(?s)^\s*" + _ASIDE + r"<nutrition[\s/>]"
NUTRITION_END = r"(?s)(</nutrition\s*>|^\s*" + _ASIDE + r"<nutrition(\s[^<]*)?/>)\s*" + _ASIDE + "$"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Landed files as stored; fetched_at is read as a TIMESTAMP."""
    return read_table(spark, data_dir, name).select(
        "file_name", F.col("fetched_at").cast("timestamp").alias("fetched_at"), "body")


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed files straight from storage: one row per file with its path,
    modification time and whole text."""
    raw = spark.read.option("wholetext", True).text(path)
    return raw.select(F.col("_metadata.file_path").alias("file_name"),
                      F.col("_metadata.file_modification_time").alias("fetched_at"),
                      F.col("value").alias("body"))


def read_json_documents(spark: SparkSession, path: str, schema) -> DataFrame:
    """Whole JSON documents (one per file, possibly spanning many lines)
    read with a declared schema; files are spread over the tasks."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_xml_documents(spark: SparkSession, path: str, row_tag: str, schema) -> DataFrame:
    """XML files read with Spark's XML source: one row per `row_tag`
    element, attributes as `_name` fields and element text as `_VALUE`."""
    return spark.read.option("rowTag", row_tag).schema(schema).xml(path)


def json_document(body: Column) -> Column:
    """The body as a variant; NULL when it is not one valid JSON value.

    Spark's parser stops at the end of the first value. So the body is parsed
    as the first of two array elements; the second, a hash of the body, is
    reached only if nothing else follows the value."""
    both = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), F.md5(body), F.lit('"]'))),
                             "$", "array<variant>")

    def first(values: Column) -> Column:
        whole = (F.size(values) == 2) & (F.try_variant_get(F.get(values, F.lit(1)), "$", "string") == F.md5(body))
        return F.when(whole, F.get(values, F.lit(0)))

    # In an array of one, the parsed body is computed once for all its uses.
    return F.get(F.transform(F.array(both), first), F.lit(0))


def nutrition_document(body: Column) -> Column:
    """The foods of a body that is one <nutrition> element (an empty array if
    it has none); NULL for any other body and for malformed XML.

    Spark's parser stops at the end of the root element. So the body is parsed
    within an element of its own, which ends only behind all of the body. With
    a single <nutrition> in it, and one at both ends, nothing else is there."""
    inner = F.concat(F.lit("<sheets>"), F.regexp_replace(body, XML_DECLARATION, ""), F.lit("</sheets>"))
    read = F.from_xml(inner, NUTRITION_SCHEMA, {"mode": "PERMISSIVE",
                                                "columnNameOfCorruptRecord": "_corrupt_record"})

    def foods(d: Column) -> Column:
        bare = F.regexp_replace(body, XML_DECLARATION, "")
        whole = d["_corrupt_record"].isNull() & bare.rlike(NUTRITION_START) & bare.rlike(NUTRITION_END)
        one = F.size(d["nutrition"]) == 1
        return F.when(whole & one, F.coalesce(F.get(d["nutrition"], F.lit(0))["food"], F.array()))

    return F.get(F.transform(F.array(read), foods), F.lit(0))


def nutrition_variant(body: Column) -> Column:
    """The body as a variant, keeping element attributes next to the text.
    Only for bodies already known to be well-formed."""
    return F.from_xml(body, "variant")
