"""Temperature sensor jobs: cleaning, percentile trim, daily extremes, the
calendar loads (append, full refresh, trailing window) and room analytics.

Input `readings`: id, room_id, noted_date (text), temp (double), out_in.
Re-exported rows repeat an id and are then equal in every column.

Cleaning rules shared by the jobs:
- indoor means out_in is exactly 'In' (case and spaces count);
- noted_date must read day-first (`d-M-yyyy H:mm`), impossible dates fail;
- temp must be present and not NaN; room must be neither NULL nor empty.
The trim keeps rows between the exact 5th and 95th percentile of temp over
all clean rows, computed before any date filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from sluice.functions.times import (
    parse_day_first, parse_iso_minutes, parse_month_first)
from sluice.operators.cleaning import quantile_bounds, trim_percentiles
from sluice.operators.ranking import row_at_max, row_at_min
from sluice.sources.tables import read_table

READINGS = "readings"
CALENDAR_COLUMNS = ["id", "noted_date", "temp", "room_id"]
EXPORT_COLUMNS = ["id", "room_id", "noted_date", "temp", "out_in"]
READINGS_SCHEMA = StructType([StructField(c, DoubleType() if c == "temp" else StringType()) for c in EXPORT_COLUMNS])


# --- cleaning -------------------------------------------------------------

def _indoor(df: DataFrame) -> Column:
    return F.coalesce(F.col("out_in") == F.lit("In"), F.lit(False))


def _temp_present() -> Column:
    return F.col("temp").isNotNull() & ~F.isnan(F.col("temp"))


def _room_present() -> Column:
    return F.col("room_id").isNotNull() & (F.col("room_id") != F.lit(""))


def parsed(readings: DataFrame, parser=parse_day_first) -> DataFrame:
    """Readings with `_ts`, the parsed time of noted_date (NULL if it does
    not read)."""
    return readings.withColumn("_ts", parser(F.col("noted_date")))


def clean_readings(readings: DataFrame, parser=parse_day_first,
                   keep_time: bool = False) -> DataFrame:
    """Indoor rows with a parsed day and every field present; copies stay.
    Columns id, room_id, noted_date (DATE), temp, out_in, and `_ts` when
    keep_time is set."""
    df = parsed(readings, parser)
    df = df.where(_indoor(df) & F.col("_ts").isNotNull() & _temp_present() & _room_present())
    cols = [F.col("id"), F.col("room_id"), F.to_date("_ts").alias("noted_date"),
            F.col("temp"), F.col("out_in")]
    if keep_time:
        cols.append(F.col("_ts"))
    return df.select(*cols)


def reading_rejects(readings: DataFrame) -> DataFrame:
    """Rows the daily cleaning drops, raw, with the first rule each fails:
    not_indoor, bad_date, missing_temp, missing_room."""
    df = parsed(readings)
    reason = (F.when(~_indoor(df), F.lit("not_indoor"))
              .when(F.col("_ts").isNull(), F.lit("bad_date"))
              .when(~_temp_present(), F.lit("missing_temp"))
              .when(~_room_present(), F.lit("missing_room")))
    return (df.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*EXPORT_COLUMNS, "reason"))


def trimmed_readings(readings: DataFrame, parser=parse_day_first) -> DataFrame:
    """Clean rows with p05 <= temp <= p95 over all clean rows."""
    return trim_percentiles(clean_readings(readings, parser), "temp")


def temp_bounds(readings: DataFrame) -> DataFrame:
    """p05, p95 and n_rows over the clean rows."""
    return quantile_bounds(clean_readings(readings), "temp")


def distinct_readings(clean: DataFrame) -> DataFrame:
    """Each reading id once. Copies are equal rows, so any copy will do;
    the aggregate is merged before the shuffle."""
    value_cols = [c for c in clean.columns if c != "id"]
    return clean.groupBy("id").agg(*[F.max(c).alias(c) for c in value_cols])


# --- daily extremes load ------------------------------------------------

def daily_coldest(trimmed: DataFrame) -> DataFrame:
    """Per day, the whole reading with the lowest temp; ties to smallest id."""
    return row_at_min(trimmed, ["noted_date"], "temp", "id")


def daily_hottest(trimmed: DataFrame) -> DataFrame:
    """Per day, the whole reading with the highest temp; ties to smallest id."""
    return row_at_max(trimmed, ["noted_date"], "temp", "id")


def day_values(clean: DataFrame) -> DataFrame:
    """Per day and temperature, the number of readings (`n`) and the one with the
    smallest id (`r`). It answers the percentiles and both daily picks."""
    rest = [c for c in EXPORT_COLUMNS if c != "id"]
    return clean.groupBy("noted_date", "temp").agg(F.count("*").alias("n"), F.min(F.struct("id", *rest)).alias("r"))


def trim_day_values(values: DataFrame) -> DataFrame:
    """`day_values` between the exact 5th and 95th percentile of all readings.

    Spark computes `values` once for both uses if they are the same plan. So both
    use all its columns, and the filter is on the reading's temp, as one on the
    grouping column would move below the aggregation."""
    bounds = values.agg(F.percentile("temp", F.array(F.lit(0.05), F.lit(0.95)), F.col("n")).alias("q"),
                        F.count("r").alias("readings"))
    q = bounds.select(F.when(F.col("readings") > 0, F.col("q"))).scalar()
    return values.where((F.col("n") > 0) & (F.col("r.temp") >= q[0]) & (F.col("r.temp") <= q[1]))


def extreme_days(values: DataFrame, k: int = 5) -> DataFrame:
    """The k days with the lowest daily minimum and the k with the highest
    daily maximum (ties by earlier day), one whole reading each; a day in
    both lists appears twice. `values` are `day_values` of the trimmed readings.

    One aggregation finds both daily picks (the hottest as the minimum of
    the negated temperature); the two rankings then run over one row per day
    and list."""
    pick = lambda temp: F.min(F.struct(temp.alias("t"), "r"))
    daily = values.groupBy("noted_date").agg(pick(F.col("r.temp")).alias("c"), pick(-F.col("r.temp")).alias("h"))
    picks = daily.select(F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("c.t").alias("key"), F.col("c.r").alias("r")),
        F.struct(F.lit(1).alias("kind"), F.col("h.t").alias("key"), F.col("h.r").alias("r")))).alias("p"))
    rank = F.row_number().over(Window.partitionBy("p.kind").orderBy("p.key", "p.r.noted_date"))
    ranked = picks.select("p.kind", rank.alias("rank"), "p.r.*").where(F.col("rank") <= k)
    return ranked.orderBy("kind", "rank").select(*EXPORT_COLUMNS)


def full_load_rows(readings: DataFrame) -> DataFrame:
    """The manual full reload: indoor rows with a parsed date and a temp
    (rooms may be missing), trimmed by their own percentiles."""
    df = parsed(readings)
    df = df.where(_indoor(df) & F.col("_ts").isNotNull() & _temp_present())
    df = df.select("id", F.to_date("_ts").alias("noted_date"), "temp", "room_id")
    return trim_percentiles(df, "temp")


def window_start(run_date: str, days: int) -> Column:
    return F.date_sub(F.lit(run_date).cast("date"), days)


def incremental_batch(readings: DataFrame, run_date: str, days: int = 3) -> DataFrame:
    """Clean, trimmed rows dated on or after run_date minus days (no upper
    bound); the trim covers all clean rows, before the date filter."""
    trimmed = trimmed_readings(readings)
    return (trimmed.where(F.col("noted_date") >= window_start(run_date, days))
            .select(*CALENDAR_COLUMNS))


def incremental_load(readings: DataFrame, run_date: str, days: int = 3) -> DataFrame:
    """The calendar that one trailing-window reload leaves of a full load of the
    same readings: rows before the window trimmed by the full load's bounds, which
    cover rows without a room, the others by those of the daily cleaning.

    One aggregation finds both pairs of bounds, one pass the rows."""
    df = parsed(readings)
    df = df.where(_indoor(df) & F.col("_ts").isNotNull() & _temp_present())
    probs = F.array(F.lit(0.05), F.lit(0.95))
    bounds = df.agg(F.struct(F.percentile("temp", probs).alias("stored"),
                             F.percentile(F.when(_room_present(), F.col("temp")), probs).alias("batch"))).scalar()
    rows = df.select("id", F.to_date("_ts").alias("noted_date"), "temp", "room_id")
    fits = lambda side: (F.col("temp") >= bounds[side][0]) & (F.col("temp") <= bounds[side][1])
    new = F.col("noted_date") >= window_start(run_date, days)
    return rows.where((~new & fits("stored")) | (new & _room_present() & fits("batch")))


# --- date format guessing ----------------------------------------------

# Candidate formats tried, in this order, on the first indoor date value.
GUESS_CANDIDATES = (
    ("month_first", parse_month_first),
    ("day_first", parse_day_first),
    ("iso_minutes", parse_iso_minutes),
)


def guess_date_parser(readings: DataFrame):
    """Pick the parser for noted_date from the first non-NULL indoor value
    in source order (file, then row position): month-first is tried before
    day-first, as a format guesser does. Only that one value reaches the
    driver."""
    first = (readings.where(_indoor(readings) & F.col("noted_date").isNotNull())
             .select(F.min(F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"),
                                    F.col("noted_date"))).alias("f"))
             .select(*[parser(F.col("f.noted_date")).isNotNull().alias(name)
                       for name, parser in GUESS_CANDIDATES]))
    row = first.first()
    if row is not None:
        for name, parser in GUESS_CANDIDATES:
            if row[name]:
                return parser
    raise ValueError("no candidate date format fits the first indoor date value")


# --- room analytics -------------------------------------------------------

def room_daily_stats(clean: DataFrame) -> DataFrame:
    """Per room and day: distinct readings, min, max and mean temp."""
    once = distinct_readings(clean)
    return once.groupBy("room_id", "noted_date").agg(
        F.count(F.lit(1)).alias("readings"), F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"), F.avg("temp").alias("avg_temp"))


def room_daily_extremes_of(clean: DataFrame) -> DataFrame:
    """Per room and day, the coldest and hottest reading with their ids;
    ties to the smallest id. One aggregation, merged before the shuffle."""
    cold = F.min(F.struct(F.col("temp").alias("t"), F.col("id").alias("i")))
    hot = F.min(F.struct((-F.col("temp")).alias("t"), F.col("id").alias("i")))
    out = clean.groupBy("room_id", "noted_date").agg(cold.alias("c"), hot.alias("h"))
    return out.select("room_id", "noted_date", F.col("c.i").alias("coldest_id"),
                      F.col("c.t").alias("coldest_temp"), F.col("h.i").alias("hottest_id"),
                      (-F.col("h.t")).alias("hottest_temp"))


def room_bounds(clean: DataFrame) -> DataFrame:
    """Per room, n and exact p05/p95 of temp over distinct readings."""
    once = distinct_readings(clean)
    q = F.percentile(F.col("temp"), F.array(F.lit(0.05), F.lit(0.95)))
    out = once.groupBy("room_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("room_id", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p95"))


def room_hourly(clean_with_time: DataFrame) -> DataFrame:
    """Per room and hour of day: distinct readings and mean temp."""
    once = distinct_readings(clean_with_time.withColumn("hour", F.hour("_ts")).drop("_ts"))
    return once.groupBy("room_id", "hour").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("temp").alias("avg_temp"))


def indoor_outdoor_gap(readings: DataFrame) -> DataFrame:
    """Per room and day having both sides: mean indoor temp, mean outdoor
    temp and their difference. Side is out_in trimmed and lower-cased."""
    df = parsed(readings)
    side = F.lower(F.trim(F.col("out_in")))
    df = (df.where(_room_present() & F.col("_ts").isNotNull() & _temp_present()
                   & side.isin("in", "out"))
          .select("id", "room_id", F.to_date("_ts").alias("noted_date"), "temp",
                  side.alias("side")))
    once = distinct_readings(df)
    out = once.groupBy("room_id", "noted_date").agg(
        F.avg(F.when(F.col("side") == "in", F.col("temp"))).alias("avg_in"),
        F.avg(F.when(F.col("side") == "out", F.col("temp"))).alias("avg_out"))
    return (out.where(F.col("avg_in").isNotNull() & F.col("avg_out").isNotNull())
            .withColumn("gap", F.col("avg_in") - F.col("avg_out")))


def hot_streaks(trimmed: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Per room, the longest run of consecutive days whose maximum reached
    the threshold, and the first day of the earliest such run.

    Runs are found on one row per hot (room, day): a day minus its rank in
    the room is constant within a run."""
    daily = trimmed.groupBy("room_id", "noted_date").agg(F.max("temp").alias("max_temp"))
    hot = daily.where(F.col("max_temp") >= F.lit(threshold))
    rank = F.row_number().over(Window.partitionBy("room_id").orderBy("noted_date"))
    runs = (hot.withColumn("run", F.date_sub(F.col("noted_date"), rank))
            .groupBy("room_id", "run")
            .agg(F.count(F.lit(1)).cast("int").alias("days"), F.min("noted_date").alias("first")))
    best = runs.groupBy("room_id").agg(
        F.min(F.struct((-F.col("days")).alias("d"), F.col("first").alias("f"))).alias("b"))
    return best.select("room_id", (-F.col("b.d")).alias("longest_days"),
                       F.col("b.f").alias("first_day"))


def approx_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p05, p50 and p95 of temp; each is a value of the data
    with rank error about 1/accuracy of the rows."""
    q = F.percentile_approx("temp", [0.05, 0.5, 0.95], accuracy)
    return clean.agg(q.alias("q")).select(
        F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))


# --- entry points: (spark, data_dir) -> DataFrame -----------------------

def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


def readings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(_readings(spark, data_dir)).select(*EXPORT_COLUMNS)


def readings_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_rejects(_readings(spark, data_dir))


def temp_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return temp_bounds(_readings(spark, data_dir))


def iot_extremes_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return trimmed_readings(_readings(spark, data_dir)).select(*EXPORT_COLUMNS)


def iot_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return extreme_days(trim_day_values(day_values(clean_readings(_readings(spark, data_dir)))))


def iot_extreme_days_guessed_format(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = _readings(spark, data_dir)
    return extreme_days(trim_day_values(day_values(clean_readings(readings, guess_date_parser(readings)))))


def daily_coldest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_coldest(trimmed_readings(_readings(spark, data_dir))).select(
        "noted_date", "id", "room_id", "temp")


def daily_hottest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_hottest(trimmed_readings(_readings(spark, data_dir))).select(
        "noted_date", "id", "room_id", "temp")


def iot_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_load_rows(_readings(spark, data_dir))


def iot_incremental_load(spark: SparkSession, data_dir: str,
                         run_date: str = "2026-03-20", days: int = 3) -> DataFrame:
    return incremental_load(_readings(spark, data_dir), run_date, days)


def readings_repeat_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = _readings(spark, data_dir).groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
    return counts.where(F.col("copies") >= 2)


def room_daily_temperature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return room_daily_stats(clean_readings(_readings(spark, data_dir)))


def room_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return room_daily_extremes_of(clean_readings(_readings(spark, data_dir)))


def room_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return room_bounds(clean_readings(_readings(spark, data_dir)))


def room_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return room_hourly(clean_readings(_readings(spark, data_dir), keep_time=True))


def indoor_outdoor_gap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return indoor_outdoor_gap(_readings(spark, data_dir))


def room_hot_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_streaks(trimmed_readings(_readings(spark, data_dir)))


def approx_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(clean_readings(_readings(spark, data_dir)))


def quality_daily(readings: DataFrame) -> DataFrame:
    """Per day of the export (NULL when the date does not read day-first)
    and outcome ('clean' or the first failed rule): rows. A daily view of
    how much of the export the cleaning keeps."""
    df = parsed(readings)
    outcome = (F.when(~_indoor(df), F.lit("not_indoor"))
               .when(F.col("_ts").isNull(), F.lit("bad_date"))
               .when(~_temp_present(), F.lit("missing_temp"))
               .when(~_room_present(), F.lit("missing_room"))
               .otherwise(F.lit("clean")))
    return df.groupBy(F.to_date("_ts").alias("day"), outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows"))


def readings_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_daily(_readings(spark, data_dir))


def sensor_gaps(clean_with_time: DataFrame, min_hours: int = 3) -> DataFrame:
    """Per room, each run of at least min_hours whole hours without a clean
    reading between two hours that have one: gap_start (first empty hour),
    gap_end (the next hour with a reading) and missing_hours.

    The window runs over distinct (room, hour) rows, so a room's partition
    is bounded by the hours of its span, not by its number of readings."""
    hours = clean_with_time.select("room_id", F.window("_ts", "1 hour").start.alias("hour")).distinct()
    prev = F.lag("hour").over(Window.partitionBy("room_id").orderBy("hour"))
    steps = hours.select("room_id", prev.alias("prev"), "hour").where(F.col("prev").isNotNull())
    missing = (F.timestamp_diff("HOUR", F.col("prev"), F.col("hour")) - 1).alias("missing_hours")
    gaps = steps.select("room_id", F.timestamp_add("HOUR", F.lit(1), F.col("prev")).alias("gap_start"),
                        F.col("hour").alias("gap_end"), missing)
    return gaps.where(F.col("missing_hours") >= min_hours)


def room_sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_gaps(clean_readings(_readings(spark, data_dir), keep_time=True))
