"""Review moderation and recommendation analytics over the replica tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sluice.functions.json import (
    is_nonempty_json_array, parsed_variant, variant_array)
from sluice.functions.text import normalized_label
from sluice.plans.replication import replicate_recommendations, replicate_reviews
from sluice.sources.tables import read_table


def _valid_rating() -> F.Column:
    return F.col("rating").between(1, 5)


def rating_summary(reviews: DataFrame) -> DataFrame:
    """Per product, approved reviews, those rated 1 to 5 and their mean."""
    r = reviews.where(normalized_label(F.col("moderation_status")) == "approved")
    return r.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(F.when(_valid_rating(), 1)).alias("rated"),
        F.avg(F.when(_valid_rating(), F.col("rating"))).alias("avg_rating"))


def moderation_summary(reviews: DataFrame) -> DataFrame:
    """Per normalised moderation status: reviews, mean valid rating and
    reviews carrying at least one flag."""
    return reviews.groupBy(normalized_label(F.col("moderation_status")).alias("status")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.when(_valid_rating(), F.col("rating"))).alias("avg_rating"),
        F.count(F.when(is_nonempty_json_array(F.col("flags")), 1)).alias("with_flags"))


@F.pandas_udf(T.StringType())
def folded_text(texts: pd.Series) -> pd.Series:
    """Full Unicode case folding, white space runs made one space, ends
    trimmed; empty results become NULL."""
    def fold(t):
        if t is None:
            return None
        out = " ".join(t.casefold().split())
        return out or None
    return texts.map(fold)


def duplicate_texts(reviews: DataFrame, min_reviews: int = 3, min_users: int = 2) -> DataFrame:
    """Normalised review texts shared by at least min_reviews reviews from
    at least min_users distinct users."""
    r = reviews.select(folded_text(F.col("review_text")).alias("normalized_text"), "user_id")
    out = r.where(F.col("normalized_text").isNotNull()).groupBy("normalized_text").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("user_id").alias("users"))
    return out.where((F.col("reviews") >= min_reviews) & (F.col("users") >= min_users))


def product_ids(products: F.Column) -> F.Column:
    """Distinct products of a recommendation's JSON array: its string elements
    and the string `sku` of its objects. NULL for any other value."""
    arr = variant_array(parsed_variant(products))

    def product(x):
        sku = F.try_variant_get(x, "$.sku", "variant")
        return (F.when(F.schema_of_variant(x) == "STRING", F.variant_get(x, "$", "string"))
                .when(F.schema_of_variant(sku) == "STRING", F.variant_get(sku, "$", "string")))

    return F.array_distinct(F.filter(F.transform(arr, product), lambda p: p.isNotNull()))


def recommended_products(recommendations: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) pairs of the current recommendations."""
    return recommendations.select("user_id", F.explode(product_ids(F.col("recommended_products"))).alias("product_id"))


def product_reach(recommendations: DataFrame) -> DataFrame:
    """Per product, users currently recommended it."""
    return recommended_products(recommendations).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("users"))


def recommended_and_reviewed(recommendations: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product, users who reviewed it while it is among their current
    recommendations. The pairs are distinct on both sides, so the semi join
    on (user, product) spreads even a busy user or product."""
    reviewed = reviews.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()) \
        .select("user_id", "product_id").distinct()
    pairs = recommended_products(recommendations).join(
        reviewed, ["user_id", "product_id"], "left_semi")
    return pairs.groupBy("product_id").agg(F.count(F.lit(1)).alias("users"))


def language_mix(reviews: DataFrame, words: DataFrame) -> DataFrame:
    """Per normalised moderation status and detected language: reviews with a
    text, and their share of the status.

    A text's language is the one that lists most of its words (runs of letters
    and combining marks in lower case, repeats counted), the first by name if
    several do, NULL if none lists any."""
    listed = words.select(F.lower(F.trim("word")).alias("word"), "language").distinct()
    found = F.transform(F.regexp_extract_all("review_text", F.lit(r"([\p{L}\p{M}]+)"), F.lit(1)), F.lower)
    texts = reviews.where(F.col("review_text").isNotNull()).select(
        "review_id", normalized_label(F.col("moderation_status")).alias("status"), F.explode_outer(found).alias("word"))
    hits = texts.join(listed, "word", "left").groupBy("review_id", "status", "language").agg(F.count("*").alias("n"))
    best = F.min(F.struct(F.col("language").isNull().alias("none"), (-F.col("n")).alias("n"), "language"))
    counts = (hits.groupBy("review_id", "status").agg(best.alias("best"))
              .groupBy("status", F.col("best.language").alias("language")).agg(F.count("*").alias("reviews")))
    every = F.sum("reviews").over(Window.partitionBy("status"))
    return counts.withColumn("share", F.col("reviews") / every)


# --- entry points ---------------------------------------------------------

def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_summary(replicate_reviews(spark, data_dir, "product_id", "moderation_status", "rating"))


def review_moderation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return moderation_summary(replicate_reviews(spark, data_dir, "moderation_status", "rating", "flags"))


def review_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_texts(replicate_reviews(spark, data_dir, "review_text", "user_id"))


def recommendation_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_reach(replicate_recommendations(spark, data_dir, "user_id", "recommended_products"))


def recommended_then_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommended_and_reviewed(replicate_recommendations(spark, data_dir, "user_id", "recommended_products"),
                                    replicate_reviews(spark, data_dir, "user_id", "product_id"))


def review_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_mix(replicate_reviews(spark, data_dir, "review_id", "review_text", "moderation_status"),
                        read_table(spark, data_dir, "language_words"))
