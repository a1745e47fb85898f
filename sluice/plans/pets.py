"""Landed JSON pet lists flattened into the pets table.

A file is valid when its body is one JSON object whose `pets` value is an
array of objects. Every element becomes a row; `favFoods` keeps absent
(SQL NULL) and JSON null (the text `null`) apart. Invalid files are
quarantined with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import is_nonempty_json_array
from sluice.functions.text import normalized_label
from sluice.sources.documents import json_document, read_landed

PET_DOCS = "pet_docs"


def _parsed(docs: DataFrame) -> DataFrame:
    doc = json_document(F.col("body"))
    pets = F.try_variant_get(doc, "$.pets", "array<variant>")
    all_objects = F.forall(pets, lambda x: F.schema_of_variant(x).startswith("OBJECT"))
    return docs.select("file_name", "fetched_at", doc.isNotNull().alias("_json"),
                       F.when(all_objects, pets).alias("_pets"))


def pet_rows(docs: DataFrame) -> DataFrame:
    """One row per pet of every valid file; no deduplication."""
    pets = _parsed(docs).where(F.col("_pets").isNotNull()).select(F.explode("_pets").alias("p"))
    p = F.col("p")
    return pets.select(
        F.try_variant_get(p, "$.name", "string").alias("name"),
        F.try_variant_get(p, "$.species", "string").alias("species"),
        F.to_json(F.try_variant_get(p, "$.favFoods", "variant")).alias("favFoods"),
        F.try_variant_get(p, "$.birthYear", "int").alias("birthyear"),
        F.try_variant_get(p, "$.photo", "string").alias("photo"))


def pet_rejects(docs: DataFrame) -> DataFrame:
    """Invalid files: invalid_json, or no_pets_array when the body parses
    but has no array of objects under `pets`."""
    p = _parsed(docs)
    reason = F.when(~F.col("_json"), F.lit("invalid_json")).when(
        F.col("_pets").isNull(), F.lit("no_pets_array"))
    return p.select("file_name", "fetched_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def species_counts(pets: DataFrame) -> DataFrame:
    """Pets per normalised species, and those with a non-empty favFoods
    array."""
    return pets.groupBy(normalized_label(F.col("species")).alias("species")).agg(
        F.count(F.lit(1)).alias("pets"),
        F.count(F.when(is_nonempty_json_array(F.col("favFoods")), 1)).alias("with_fav_foods"))


# --- entry points ---------------------------------------------------------

def pets_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return pet_rows(read_landed(spark, data_dir, PET_DOCS))


def pet_doc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return pet_rejects(read_landed(spark, data_dir, PET_DOCS))


def pets_species_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_counts(pets_ingest(spark, data_dir))
