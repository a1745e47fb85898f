"""Learned jobs: moderation decisions, ticket resolution time and room
temperature forecasts. Training and scoring run as Spark ML pipelines over
the replica tables, so they scale with the data like the other jobs.

Held-out rows are chosen by a rule on the key (a review id ending in '0', a
ticket id ending in '0' or '5') and never seen in training; every row,
held out or unlabelled, gets a prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF, IDF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.json import json_array_size, json_string_elements
from sluice.functions.text import normalized_label
from sluice.plans import iot
from sluice.plans.replication import replicate_reviews, replicate_tickets
from sluice.sources.tables import read_table

MODERATION_LABELS = ("approved", "rejected", "flagged")
# Words and runs of symbols ('$$$', '****', '>>>') both carry signal.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"


# --- moderation -------------------------------------------------------------

def moderation_features(reviews: DataFrame) -> DataFrame:
    """Token lists from the text, the flags and the rating bucket; label
    column `status` where the decision is known."""
    status = normalized_label(F.col("moderation_status"))
    flags = F.transform(json_string_elements(F.col("flags")), lambda f: F.concat(F.lit("flag="), f))
    rating = F.concat(F.lit("rating="), F.coalesce(F.col("rating").cast("string"), F.lit("none")))
    no_flags = F.when(F.size(flags) == 0, F.array(F.lit("flag=none"))).otherwise(F.array())
    return reviews.select(
        "review_id",
        F.coalesce(F.lower(F.col("review_text")), F.lit("")).alias("text"),
        F.concat(flags, no_flags, F.array(rating)).alias("meta"),
        F.when(status.isin(*MODERATION_LABELS), status).alias("status"))


def moderation_model(reviews: DataFrame) -> DataFrame:
    """Predicted decision for every review, trained on labelled reviews whose
    id does not end in '0'."""
    data = moderation_features(reviews)
    train = data.where(F.col("status").isNotNull() & ~F.col("review_id").endswith("0"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN_PATTERN, gaps=False),
        HashingTF(inputCol="words", outputCol="word_tf", numFeatures=1 << 16),
        IDF(inputCol="word_tf", outputCol="word_idf"),
        HashingTF(inputCol="meta", outputCol="meta_tf", numFeatures=1 << 8),
        VectorAssembler(inputCols=["word_idf", "meta_tf"], outputCol="features"),
        StringIndexer(inputCol="status", outputCol="label"),
        LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                           maxIter=25, regParam=0.01, elasticNetParam=0.0),
    ])
    fitted = pipeline.fit(train)
    labels = fitted.stages[-2].labels
    scored = fitted.transform(data.withColumn("status", F.lit(labels[0])))
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_status", labels=labels)
    return to_name.transform(scored).select("review_id", "predicted_status")


# --- ticket resolution ----------------------------------------------------

def resolution_features(tickets: DataFrame) -> DataFrame:
    """Conversation size and length, with issue type; label in seconds for
    resolved or closed tickets with both times."""
    status = normalized_label(F.col("status"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("updated_at")) / 1e6
    done = status.isin("resolved", "closed") & F.col("created_at").isNotNull() & F.col("updated_at").isNotNull()
    return tickets.select(
        "ticket_id", F.coalesce(F.col("issue_type"), F.lit("none")).alias("issue"),
        F.coalesce(json_array_size(F.col("messages")), F.lit(-1)).cast("double").alias("n_messages"),
        F.length(F.coalesce(F.col("messages"), F.lit(""))).cast("double").alias("chars"),
        F.when(done, seconds).alias("label"))


def resolution_model(tickets: DataFrame) -> DataFrame:
    """Predicted seconds from creation to last update for every ticket,
    trained (absolute loss) on labelled tickets whose id does not end in
    '0' or '5'."""
    data = resolution_features(tickets)
    held_out = F.col("ticket_id").endswith("0") | F.col("ticket_id").endswith("5")
    train = data.where(F.col("label").isNotNull() & ~held_out)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="issue", outputCol="issue_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["issue_ix"], outputCols=["issue_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["issue_vec", "n_messages", "chars"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute",
                     maxIter=60, maxDepth=4, stepSize=0.2, seed=7),
    ])
    fitted = pipeline.fit(train)
    return fitted.transform(data).select("ticket_id", F.col("prediction").alias("predicted_seconds"))


# --- room temperature forecast ------------------------------------------

def temperature_forecast(readings: DataFrame, first_day: str = "2026-03-25",
                         last_day: str = "2026-03-31", window_days: int = 28) -> DataFrame:
    """Per room and day of the horizon, the mean of the room's daily mean
    temperatures over the window_days before first_day; a room with no day
    in that window uses its last week's mean, else its last day's.

    The series are flat with day-to-day noise, so a longer trailing mean
    beats the last week in back-tests on earlier weeks."""
    daily = iot.room_daily_stats(iot.clean_readings(readings)).select("room_id", "noted_date", "avg_temp")
    cut = F.lit(first_day).cast("date")
    past = daily.where(F.col("noted_date") < cut)
    in_window = F.col("noted_date") >= F.date_sub(cut, window_days)
    in_week = F.col("noted_date") >= F.date_sub(cut, 7)
    per_room = past.groupBy("room_id").agg(
        F.avg(F.when(in_window, F.col("avg_temp"))).alias("long"),
        F.avg(F.when(in_week, F.col("avg_temp"))).alias("week"),
        F.max(F.struct("noted_date", "avg_temp")).alias("last"))
    predicted = F.coalesce(F.col("long"), F.col("week"), F.col("last.avg_temp"))
    horizon = F.sequence(cut, F.lit(last_day).cast("date"))
    return per_room.select("room_id", F.explode(horizon).alias("noted_date"),
                           predicted.alias("predicted_avg_temp"))


# --- entry points ---------------------------------------------------------

def review_moderation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return moderation_model(replicate_reviews(spark, data_dir))


def ticket_resolution_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolution_model(replicate_tickets(spark, data_dir))


def room_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_forecast(read_table(spark, data_dir, iot.READINGS))
