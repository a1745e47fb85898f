"""The loading jobs. Each writes its tables as new folders and publishes them
together (see `sluice.operators.sinks`), so that a stopped job changes nothing.

- pets load: pets of new files appended, invalid files quarantined;
- daily extremes load: thresholds and trimmed calendar rows appended together;
- full load: the calendar replaced by the freshly cleaned, trimmed rows;
- incremental load and its daily replay: the trailing date window deleted and
  refilled;
- replication run: five collections merged into five replicas; the session replay
  advances its cursor day by day;
- marts: both summary tables rebuilt from the replicas;
- nutrition ingest: daily values upserted, foods appended with ids after the
  table's maximum, their nutrient and micro rows with them.

`run_jobs` runs any of them for one date on tables that last from day to day.

The `(spark, data_dir)` entry points run a job into a fresh folder under the
session's work folder and return what it published.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sluice.functions.json import json_equal, json_field_string
from sluice.functions.times import insert_time, parse_doc_time
from sluice.operators.cleaning import drop_incomplete, trim_percentiles
from sluice.operators.ranking import pick_by_order
from sluice.operators.sinks import Folder, PublishedTables
from sluice.plans import iot, marts, nutrition, pets, replication
from sluice.session import fresh_dir, work_dir
from sluice.sources.collections import (
    ALL, EVENTS, RECOMMENDATIONS, REVIEWS, SESSIONS, TICKETS, CollectionSpec, read_collection, read_collection_json)
from sluice.sources.csv import read_readings_csv
from sluice.sources.documents import read_landed
from sluice.sources.dumps import read_collection_dump
from sluice.sources.tables import read_table

CALENDAR = "iot_temperature_calendar"
THRESHOLDS = "iot_temperature_thresholds"
REPLICA_TABLES = {
    "sessions": "user_sessions", "events": "event_logs", "tickets": "support_tickets",
    "recommendations": "user_recommendations", "reviews": "moderation_queue",
}
SUPPORT_STATS, USER_ACTIVITY = "support_stats_vw", "user_activity_vw"
ERASED_USERS, ERASED_KEYS = "erased_users", "erased_keys"
SUPPORT_HISTORY = "support_stats_history"
NUTRITION_TABLES = ("daily_values", "foods", "food_nutrients", "food_micros")
KEPT_TABLES = ("pets", *NUTRITION_TABLES, THRESHOLDS, CALENDAR, *REPLICA_TABLES.values(),
               SUPPORT_STATS, USER_ACTIVITY)
# Landed files that a load has taken in or quarantined, by source.
LOADED_FILES = "loaded_files"
LOADED_FILES_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("file_name", T.StringType())])
ROW_COUNTS = "table_row_counts"


def fresh_tables(spark: SparkSession, label: str) -> PublishedTables:
    return PublishedTables(spark, fresh_dir(spark, label))


def _days(first: str, last: str, after: str | None = None) -> list[str]:
    """Days from `first` to `last`, those up to `after` left out."""
    span = (dt.date.fromisoformat(last) - dt.date.fromisoformat(first)).days + 1
    days = [(dt.date.fromisoformat(first) + dt.timedelta(days=i)).isoformat() for i in range(span)]
    return [d for d in days if after is None or d > after]


def _window_start(run_date: str, days: int) -> str:
    return (dt.date.fromisoformat(run_date) - dt.timedelta(days=days)).isoformat()


def _materialised(df: DataFrame) -> DataFrame:
    """Cut the lineage of an input reused by many runs (reliable checkpoint
    in the work folder)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _table_counts(tables: PublishedTables, names: Sequence[str]) -> DataFrame:
    """Rows of each table, 0 for one that was never published."""
    empty = tables.spark.createDataFrame([(n, 0) for n in names], "table_name string, rows long")
    counts = [tables.read(n).agg(F.count("*").alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n in names if tables.has(n)]
    return reduce(DataFrame.union, counts, empty).groupBy("table_name").agg(F.sum("rows").alias("rows"))


# --- temperature calendar -------------------------------------------------

def _without_side(rows: DataFrame) -> DataFrame:
    """Calendar rows of the loads that don't write `out_in`: it is NULL."""
    return rows.withColumn("out_in", F.lit(None).cast("string")).select(*iot.EXPORT_COLUMNS)


def calendar_folder(tables: PublishedTables, rows: DataFrame) -> Folder:
    return tables.write(CALENDAR, rows.select(*iot.EXPORT_COLUMNS), by_date="noted_date")


def thresholds_folder(tables: PublishedTables, trimmed: Folder) -> Folder:
    """The ten extreme rows of the trimmed ones. They take their columns by position,
    as the export has them."""
    extremes = iot.extreme_days(iot.day_values(tables.rows([trimmed], iot.EXPORT_COLUMNS)))
    stored = tables.current()["tables"].get(THRESHOLDS, {"columns": iot.EXPORT_COLUMNS})["columns"]
    return tables.write(THRESHOLDS, extremes.toDF(*stored))


def load_daily_extremes(tables: PublishedTables, trimmed: Folder, notes: Mapping | None = None,
                        thresholds: Folder | None = None) -> None:
    """Append the ten extreme rows (`thresholds`, if they are already written) and all
    trimmed rows (see `calendar_folder`) together."""
    new = thresholds or thresholds_folder(tables, trimmed)
    tables.publish({THRESHOLDS: tables.appended(THRESHOLDS, new), CALENDAR: tables.appended(CALENDAR, trimmed)}, notes,
                   {CALENDAR: iot.EXPORT_COLUMNS})


def load_full(tables: PublishedTables, readings: DataFrame, notes: Mapping | None = None) -> None:
    """Replace the calendar with the full reload; an empty result leaves it empty."""
    tables.publish({CALENDAR: [calendar_folder(tables, _without_side(iot.full_load_rows(readings)))]}, notes)


def load_incremental(tables: PublishedTables, batch: Folder, run_date: str, days: int = 3,
                     notes: Mapping | None = None) -> None:
    """Delete the window from run_date - days on and insert the rows that `batch`
    has there."""
    start = _window_start(run_date, days)
    tables.publish({CALENDAR: tables.window_replaced(CALENDAR, batch, "noted_date", start)}, notes)


def replay_incremental(tables: PublishedTables, readings: DataFrame, first: str, last: str, days: int = 3) -> None:
    """One incremental run per day, each on the table the previous run published;
    a stopped replay resumes after its last run. The cleaned, trimmed rows of the
    readings are written once, by date, and each run takes its window from them."""
    note = "calendar replay"
    runs = _days(first, last, tables.note(note))
    if runs:
        rows = calendar_folder(tables, _without_side(iot.trimmed_readings(readings)))
        for run_date in runs:
            load_incremental(tables, rows, run_date, days, {note: run_date})


# --- replication ----------------------------------------------------------

def run_replication(tables: PublishedTables, collections: Mapping[str, DataFrame],
                    cursors: Mapping[str, str] | None = None, notes: Mapping | None = None,
                    with_ids: bool = False) -> None:
    """One daily replication: each collection's batch merged into its replica by
    its rule, all published together. `with_ids` adds the kept document's `_id`."""
    cursors = cursors or {}
    merged = {}
    for spec in ALL:
        if spec.name in collections:
            batch = replication.replicate(collections[spec.name], spec, cursors.get(spec.name, replication.DEFAULT_CURSOR),
                                          [*spec.columns, *["_id"] * with_ids])
            batch = _without_erased(tables, batch, collections[spec.name], spec)
            table = REPLICA_TABLES[spec.name]
            merged[table] = tables.upserted(table, batch, spec.key, spec.keep_on_match)
    tables.publish(merged, notes)


def _current(states: Folder, run: str) -> list[Folder]:
    """Of rows with the dates `run` and `until`, those that are current on a day."""
    return [{**states, "where": f"run <= DATE'{run}' and coalesce(until > DATE'{run}', true)"}]


def replica_states(tables: PublishedTables, docs: DataFrame, spec: CollectionSpec, first: str, last: str,
                   cursor: str = replication.DEFAULT_CURSOR) -> DataFrame:
    """A replica as each daily replication from `first` to `last` leaves it: its rows
    with `run`, the day from which a row is current, and `until`, the day on which
    the next one takes its place.

    The run of a day sees the documents inserted before it. A row changes only on
    days with new versions, so each of its states is found once and then counts for
    all days until the next."""
    inserted = F.to_date(insert_time(F.col("_id")))
    run = F.greatest(F.date_add(inserted, 1), F.lit(first).cast("date"))
    dated = docs.where(inserted.isNotNull()).withColumn("run", run).where(F.col("run") <= F.lit(last).cast("date"))
    versions = replication.newest_versions(dated, spec, cursor, by=["run"])
    order = Window.partitionBy(spec.key).orderBy("run")
    others = [c for c in versions.columns if c not in (spec.key, "run", spec.newest_by, "_id")]
    newest = F.max(F.struct(spec.newest_by, "_id", *others)).over(order)
    rows = replication.format_replica(versions.select(spec.key, "run", newest.alias("now")).select(spec.key, "run", "now.*"),
                                      spec, [*spec.columns, "run"])
    rows = _without_erased(tables, rows, docs, spec)
    if tables.has(REPLICA_TABLES[spec.name]):
        rows = rows.unionByName(tables.read(REPLICA_TABLES[spec.name]).withColumn("run", F.lit("0001-01-01").cast("date")))
    kept = [F.first(c).over(order).alias(c) if c in spec.keep_on_match else F.col(c) for c in spec.columns]
    return rows.select(*kept, "run", F.lead("run").over(order).alias("until"))


def replicated_folders(tables: PublishedTables, collections: Mapping[str, DataFrame], first: str, last: str,
                       cursors: Mapping[str, str] | None = None) -> dict[str, Folder]:
    """All replicas and the activity summary as the daily runs of a span leave them
    (see `replica_states`), by table."""
    cursors = cursors or {}
    found = {REPLICA_TABLES[s.name]: tables.write(REPLICA_TABLES[s.name], replica_states(
        tables, collections[s.name], s, first, last, cursors.get(s.name, replication.DEFAULT_CURSOR))) for s in ALL}
    sessions = tables.rows([found[REPLICA_TABLES["sessions"]]], [*SESSIONS.columns, "run", "until"])
    return found | {USER_ACTIVITY: tables.write(USER_ACTIVITY, marts.user_activity_states(sessions))}


def keys_of_users(docs: DataFrame, spec: CollectionSpec, users: DataFrame) -> DataFrame:
    """Business keys of which any version names one of the users (`user_id`)."""
    named = json_field_string(F.col("details"), "$.user_id") if spec is EVENTS else F.col("user_id")
    keys = docs.select(F.lit(spec.name).alias("collection"), F.col(spec.key).alias("business_key"), named.alias("user_id"))
    return (keys.where("business_key is not null").join(users, "user_id", "left_semi")
            .select("collection", "business_key").distinct())


def _without_erased(tables: PublishedTables, batch: DataFrame, docs: DataFrame, spec: CollectionSpec) -> DataFrame:
    """A batch without the keys of erased users, those in new documents included."""
    if not tables.has(ERASED_KEYS):
        return batch
    keys = tables.read(ERASED_KEYS).where(F.col("collection") == spec.name).unionByName(
        keys_of_users(docs, spec, tables.read(ERASED_USERS)))
    return batch.join(keys.select(F.col("business_key").alias(spec.key)), spec.key, "left_anti").select(*batch.columns)


def erase_users(tables: PublishedTables, collections: Mapping[str, DataFrame], users: Sequence[str]) -> None:
    """Remove users from all replicas at once, and keep them out of later
    replications. A row goes if any version of its document names such a user.
    Marts change with their next refresh.

    Folders that are no longer current still hold the rows until they are removed."""
    new = tables.spark.createDataFrame([(u,) for u in users], "user_id string")
    erased = {ERASED_USERS: [tables.write(ERASED_USERS, tables.read(ERASED_USERS, new.schema).union(new).distinct())]}
    everyone = tables.rows(erased[ERASED_USERS], ["user_id"])
    found = [keys_of_users(collections[s.name], s, everyone) for s in ALL]
    keys = reduce(DataFrame.unionByName, found, tables.read(ERASED_KEYS, "collection string, business_key string"))
    erased[ERASED_KEYS] = [tables.write(ERASED_KEYS, keys.distinct())]
    gone = tables.rows(erased[ERASED_KEYS], ["collection", "business_key"])
    for spec in ALL:
        name = REPLICA_TABLES[spec.name]
        rows, own = tables.read(name), gone.where(F.col("collection") == spec.name)
        kept = rows.join(own.select(F.col("business_key").alias(spec.key)), spec.key, "left_anti").select(*rows.columns)
        erased[name] = [tables.write(name, kept)]
    tables.publish(erased)


def session_batches(docs: DataFrame, runs: Sequence[str]) -> DataFrame:
    """The batches of daily session runs with their `run`: the run of day d sees the
    versions inserted before d, uses the day before as its cursor and keeps the
    newest passing version per session.

    Each version is expanded only into the runs that see it (from the day after its
    insert) and whose cursor it passes (bounded by its own start date)."""
    spec = SESSIONS
    span_end = F.lit(runs[-1]).cast("date")
    # A start text led by a zero-padded date compares with the padded cursors as
    # that date does, so no run after the day after it passes; any other text is
    # bounded by the span only. The exact text predicate below decides in both cases.
    padded = F.col("start_time").rlike(r"^\d{4}-\d{2}-\d{2}")
    started = F.when(padded, F.substring("start_time", 1, 10).try_cast("date"))
    lo = F.greatest(F.date_add(F.to_date(insert_time(F.col("_id"))), 1), F.lit(runs[0]).cast("date"))
    hi = F.least(span_end, F.coalesce(F.date_add(started, 2), span_end))
    candidates = (docs.where(F.col(spec.key).isNotNull() & F.col("start_time").isNotNull())
                  .withColumn("run", F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array()))))
    visible = candidates.where(F.col("start_time") > F.date_format(F.date_sub("run", 1), "yyyy-MM-dd"))
    kept = pick_by_order(visible, [spec.key, "run"], [F.col(spec.newest_by), F.col("_id")],
                         [c for c in spec.source_columns if c != spec.key], use_max=True)
    return replication.format_replica(kept, spec, [*spec.columns, "run"])


def replay_sessions(tables: PublishedTables, docs: DataFrame, first: str, last: str) -> None:
    """Daily session replication over a span, each run published before the next;
    a stopped replay resumes after its last run.

    A row of the replica is current from its run until the next run with the same
    session. So all runs' rows are written once, with both dates, and each run
    publishes those that are current on its day."""
    table, note = REPLICA_TABLES["sessions"], "session replay"
    runs = _days(first, last, tables.note(note))
    if not runs:
        return
    rows = session_batches(docs, runs)
    if tables.has(table):
        rows = rows.unionByName(tables.read(table).withColumn("run", F.lit("0001-01-01").cast("date")))
    until = F.lead("run").over(Window.partitionBy(SESSIONS.key).orderBy("run"))
    states = tables.write(table, rows.withColumn("until", until))
    for run in runs:
        tables.publish({table: _current(states, run)}, {note: run}, {table: SESSIONS.columns})


def second_batch(spark: SparkSession, data_dir: str, spec: CollectionSpec) -> DataFrame:
    """A replica after two runs: one over the documents inserted before March 2026,
    one over the others, merged by the collection's rule."""
    docs, tables = read_collection(spark, data_dir, spec), fresh_tables(spark, f"{spec.name}-batches")
    for part in (replication.inserted_before(docs, replication.SPLIT_EPOCH),
                 replication.inserted_from(docs, replication.SPLIT_EPOCH)):
        run_replication(tables, {spec.name: part})
    return tables.read(REPLICA_TABLES[spec.name])


def missed_changes(tables: PublishedTables, collections: Mapping[str, DataFrame]) -> DataFrame:
    """Business keys whose replica row differs from a fresh replication of all
    documents: `missing` from the replica, `extra` in it, or `outdated`. JSON
    columns compare by value."""
    found = []
    for spec in ALL:
        kept, fresh = tables.read(REPLICA_TABLES[spec.name]), replication.replicate(collections[spec.name], spec)
        side = lambda rows, name: rows.select(F.col(spec.key).alias("business_key"), F.struct(*spec.columns).alias(name))
        pairs = side(kept, "kept").join(side(fresh, "fresh"), "business_key", "full_outer")
        equal = lambda c: json_equal if c in spec.json_columns else Column.eqNullSafe
        same = reduce(Column.__and__, [equal(c)(F.col(f"kept.{c}"), F.col(f"fresh.{c}")) for c in spec.columns])
        difference = F.when(F.col("kept").isNull(), "missing").when(F.col("fresh").isNull(), "extra").when(~same, "outdated")
        found.append(pairs.select(F.lit(spec.name).alias("collection"), "business_key", difference.alias("difference")))
    return reduce(DataFrame.unionByName, found).where("difference is not null")


# --- marts ------------------------------------------------------------------

def support_stats_by_day(docs: DataFrame, first: str, last: str) -> DataFrame:
    """The support summary as each day's run would leave it. The run of a day
    sees the documents inserted before it; a ticket keeps the creation time
    that the first run to see it stored.

    A ticket changes only on days with new versions, so each state is found
    once and then counts for all days until the next."""
    spec = TICKETS
    run = F.greatest(F.date_add(F.to_date(insert_time(F.col("_id"))), 1), F.lit(first).cast("date"))
    seen = replication.passing(docs, spec, replication.DEFAULT_CURSOR).where(F.col(spec.key).isNotNull())
    newest = F.max(F.struct(spec.newest_by, "_id", "status", "issue_type", "created_at"))
    changes = seen.groupBy(spec.key, run.alias("from")).agg(newest.alias("new")).where(F.col("from") <= last)
    order = Window.partitionBy(spec.key).orderBy("from")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    states = changes.select(
        "from", F.coalesce(F.date_sub(F.lead("from").over(order), 1), F.lit(last).cast("date")).alias("to"),
        F.max("new").over(so_far).alias("now"), F.first("new.created_at").over(so_far).alias("created_at"))
    days = states.select(F.explode(F.sequence("from", "to")).alias("run_date"), "now.status", "now.issue_type",
                         parse_doc_time(F.col("created_at")).alias("created_at"),
                         parse_doc_time(F.col("now.updated_at")).alias("updated_at"))
    return marts.support_stats(days, "run_date")


def replay_support_stats(tables: PublishedTables, docs: DataFrame, first: str, last: str) -> None:
    """Per day, the support summary replaced and added to the history. All summaries
    are computed and written at once; each day publishes its own. A stopped replay
    resumes after its last day."""
    note = "support history"
    runs = _days(first, last, tables.note(note))
    if not runs:
        return
    history = support_stats_by_day(docs, first, last)
    rows = tables.write(SUPPORT_HISTORY, history.where(F.col("run_date") >= runs[0]), by_date="run_date")
    earlier = tables.folders(SUPPORT_HISTORY)
    for day in runs:
        tables.publish({SUPPORT_STATS: [{**rows, "where": f"run_date = DATE'{day}'"}],
                        SUPPORT_HISTORY: [*earlier, {**rows, "where": f"run_date <= DATE'{day}'"}]},
                       {note: day}, {SUPPORT_STATS: history.drop("run_date").columns})


def refresh_marts(tables: PublishedTables, fan_out: bool = True, notes: Mapping | None = None,
                  activity: Sequence[Folder] | None = None) -> None:
    """Rebuild both summary tables from the replicas; readers see the old pair or
    the new one. `activity` is the summary by user, if it is already written."""
    sessions, tickets = (tables.read(REPLICA_TABLES[x]) for x in ("sessions", "tickets"))
    activity = activity or [tables.write(USER_ACTIVITY, marts.user_activity(sessions, fan_out=fan_out))]
    tables.publish({SUPPORT_STATS: [tables.write(SUPPORT_STATS, marts.support_stats(tickets))], USER_ACTIVITY: activity},
                   notes, {USER_ACTIVITY: marts.USER_ACTIVITY_COLUMNS})


# --- landed files -----------------------------------------------------------

def new_files(tables: PublishedTables, docs: DataFrame, source: str) -> DataFrame:
    """Landed files of a source that no earlier load has taken in."""
    known = tables.read(LOADED_FILES, LOADED_FILES_SCHEMA).where(F.col("source") == source)
    return docs.join(known.select("file_name"), "file_name", "left_anti")


def _appended(tables: PublishedTables, new: Mapping[str, DataFrame]) -> dict[str, list[Folder]]:
    return {name: tables.appended(name, tables.write(name, rows)) for name, rows in new.items()}


def _loaded(docs: DataFrame, source: str) -> DataFrame:
    return docs.select(F.lit(source).alias("source"), "file_name")


def load_pets(tables: PublishedTables, docs: DataFrame, notes: Mapping | None = None) -> None:
    """Append the pets of valid files and, with the reason, the others to a
    quarantine. The files are found first, so that no others are parsed."""
    docs = _materialised(docs)
    tables.publish(_appended(tables, {"pets": pets.pet_rows(docs), "pet_rejects": pets.pet_rejects(docs),
                                      LOADED_FILES: _loaded(docs, pets.PET_DOCS)}), notes)


def ingest_nutrition(tables: PublishedTables, docs: DataFrame, notes: Mapping | None = None) -> None:
    """Upsert daily values (latest sheet per nutrient) and append foods, with ids
    after the stored maximum, and their nutrient and micro rows. Rejected sheets
    load nothing but their names, into a quarantine."""
    sheets = _materialised(nutrition.parsed_sheets(docs))
    stored = tables.read("foods", "id long").agg(F.max("id")).first()[0]
    foods = _materialised(nutrition.numbered_foods(sheets, stored or 0))
    new = _appended(tables, {
        "foods": nutrition.food_rows(foods), "food_nutrients": nutrition.nutrient_rows(foods),
        "food_micros": nutrition.micro_rows(foods),
        "nutrition_rejects": sheets.where(~F.col("valid")).select("file_name", "fetched_at"),
        LOADED_FILES: _loaded(sheets, nutrition.NUTRITION_DOCS)})
    daily = tables.upserted("daily_values", nutrition.daily_values_of(sheets), "nutrient")
    tables.publish({"daily_values": daily, **new}, notes)


# --- days on lasting tables --------------------------------------------------

DAILY_JOBS = ("pets", "nutrition", "extremes", "incremental", "replication", "marts")
JOBS = (*DAILY_JOBS, "full", "counts")


def run_jobs(tables: PublishedTables, data_dir: str, run_date: str, jobs: Sequence[str] = DAILY_JOBS,
             days: int = 3, cursors: Mapping[str, str] | None = None,
             trimmed: Mapping[str, Folder] | None = None, replicated: Mapping[str, Folder] | None = None) -> None:
    """Run jobs for one date, in the given order, on the tables that earlier
    runs left. A job that is already done for the date is skipped, so a stopped
    run is simply started again.

    A run sees the files fetched and the documents inserted before its date,
    and takes in files that no earlier run has. `days` is the look-back of the
    incremental load, `cursors` holds the replication's cursor by collection.
    Besides the daily jobs, `full` reloads the calendar and `counts` notes the rows
    of every table. Runs over one export can share its `trimmed` rows (see
    `trimmed_folders`), those of a span of days also what they replicate (see
    `replicated_folders`)."""
    spark = tables.spark
    midnight = int(dt.datetime.fromisoformat(f"{run_date}T00:00:00+00:00").timestamp())

    def readings() -> DataFrame:
        return read_table(spark, data_dir, iot.READINGS)

    def landed(source: str) -> DataFrame:
        docs = read_landed(spark, data_dir, source)
        return new_files(tables, docs.where(F.col("fetched_at") < F.timestamp_seconds(F.lit(midnight))), source)

    def extremes(notes: Mapping) -> None:
        rows = trimmed["extremes"] if trimmed else calendar_folder(tables, iot.trimmed_readings(readings()))
        load_daily_extremes(tables, rows, notes, trimmed["thresholds"] if trimmed else None)

    def incremental(notes: Mapping) -> None:
        rows = trimmed["incremental"] if trimmed else calendar_folder(
            tables, _without_side(iot.incremental_batch(readings(), run_date, days)))
        load_incremental(tables, rows, run_date, days, notes)

    def replicate(notes: Mapping) -> None:
        if replicated:
            names = {REPLICA_TABLES[s.name]: s.columns for s in ALL}
            tables.publish({name: _current(replicated[name], run_date) for name in names}, notes, names)
            return
        seen = {s.name: replication.inserted_before(read_collection(spark, data_dir, s), midnight) for s in ALL}
        run_replication(tables, seen, cursors, notes)

    def summaries(notes: Mapping) -> None:
        refresh_marts(tables, notes=notes, activity=_current(replicated[USER_ACTIVITY], run_date) if replicated else None)

    def counts(notes: Mapping) -> None:
        rows = _table_counts(tables, KEPT_TABLES).withColumn("run_date", F.lit(run_date).cast("date"))
        tables.publish(_appended(tables, {ROW_COUNTS: rows.select("run_date", "table_name", "rows")}), notes)

    steps = {
        "pets": lambda notes: load_pets(tables, landed(pets.PET_DOCS), notes),
        "nutrition": lambda notes: ingest_nutrition(tables, landed(nutrition.NUTRITION_DOCS), notes),
        "extremes": extremes,
        "incremental": incremental,
        "replication": replicate,
        "marts": summaries,
        "full": lambda notes: load_full(tables, readings(), notes),
        "counts": counts,
    }
    for job in jobs:
        note = f"{job} {run_date}"
        if not tables.note(note):
            steps[job]({note: "done"})


def trimmed_folders(tables: PublishedTables, readings: DataFrame) -> dict[str, Folder]:
    """The cleaned and trimmed rows of one export, for the extremes load (with its
    `thresholds`) and, without their side, for the incremental load of several days.

    The clean rows are written first, as the bounds, the ranges of dates and the rows
    themselves each need a pass over them."""
    clean = tables.rows([tables.write(CALENDAR, iot.clean_readings(readings))], iot.EXPORT_COLUMNS)
    extremes = calendar_folder(tables, trim_percentiles(clean, "temp"))
    rows = tables.rows([extremes], iot.EXPORT_COLUMNS)
    return {"extremes": extremes, "thresholds": thresholds_folder(tables, extremes),
            "incremental": calendar_folder(tables, _without_side(rows))}


# --- raw exports --------------------------------------------------------------

def calendar_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The daily extremes load of a CSV export into new tables; returns what it
    appended to the calendar. Rows with any missing field are dropped."""
    tables = fresh_tables(spark, "csv-extremes")
    trimmed = iot.trimmed_readings(drop_incomplete(read_readings_csv(spark, path)))
    load_daily_extremes(tables, calendar_folder(tables, trimmed))
    return tables.read(CALENDAR)


def replicas_from_json(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """The replication of JSON exports (path by collection) into new tables."""
    return _replica_contents(spark, {s.name: read_collection_json(spark, paths[s.name], s) for s in ALL})


def replicas_from_dumps(spark: SparkSession, paths: Mapping[str, str], cursors: Mapping[str, str] | None = None) -> DataFrame:
    """The replication of binary dumps (path by collection) into new tables, of
    documents after each collection's cursor."""
    return _replica_contents(spark, {s.name: read_collection_dump(spark, paths[s.name], s) for s in ALL}, cursors)


def _replica_contents(spark: SparkSession, collections: Mapping[str, DataFrame],
                      cursors: Mapping[str, str] | None = None) -> DataFrame:
    """Each replica row's key, document id and main JSON column."""
    tables = fresh_tables(spark, "export-replication")
    run_replication(tables, collections, cursors, with_ids=True)
    rows = [tables.read(REPLICA_TABLES[s.name]).select(
        F.lit(s.name).alias("collection"), F.col(s.key).alias("business_key"), F.col("_id").alias("document_id"),
        F.col(s.json_columns[0]).alias("content")) for s in ALL]
    return reduce(DataFrame.unionByName, rows)


# --- entry points ---------------------------------------------------------

def iot_incremental_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = fresh_tables(spark, "calendar-replay")
    replay_incremental(tables, read_table(spark, data_dir, iot.READINGS), "2026-02-01", "2026-03-31")
    return tables.read(CALENDAR).select(*iot.CALENDAR_COLUMNS)


def sessions_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = fresh_tables(spark, "sessions-replay")
    replay_sessions(tables, read_collection(spark, data_dir, SESSIONS), "2026-02-02", "2026-04-01")
    return tables.read(REPLICA_TABLES["sessions"])


def replication_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily replication into empty replicas; returns the rows of each."""
    tables = fresh_tables(spark, "replication")
    run_replication(tables, {s.name: read_collection(spark, data_dir, s) for s in ALL})
    return _table_counts(tables, list(REPLICA_TABLES.values()))


def nutrition_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every landed sheet into empty tables; returns the rows of each."""
    tables = fresh_tables(spark, "nutrition")
    ingest_nutrition(tables, read_landed(spark, data_dir, nutrition.NUTRITION_DOCS))
    return _table_counts(tables, NUTRITION_TABLES)


def iot_calendar_all_loads(spark: SparkSession, data_dir: str, run_date: str = "2026-03-20",
                           days: int = 3) -> DataFrame:
    """The calendar after a full, an extremes, an incremental and another
    extremes load, each on what the one before left."""
    tables = fresh_tables(spark, "calendar")
    readings = read_table(spark, data_dir, iot.READINGS)
    trimmed = trimmed_folders(tables, readings)
    load_full(tables, readings)
    load_daily_extremes(tables, trimmed["extremes"], thresholds=trimmed["thresholds"])
    load_incremental(tables, trimmed["incremental"], run_date, days)
    load_daily_extremes(tables, trimmed["extremes"], thresholds=trimmed["thresholds"])
    return tables.read(CALENDAR)


def scheduled_jobs_replay(spark: SparkSession, data_dir: str, first: str = "2026-03-26",
                          last: str = "2026-04-01", days: int = 3,
                          cursors: Mapping[str, str] | None = None) -> DataFrame:
    """All daily jobs over a span of dates on the same tables; the rows that each
    table holds after every date."""
    tables = fresh_tables(spark, "scheduled-jobs")
    trimmed = trimmed_folders(tables, read_table(spark, data_dir, iot.READINGS))
    docs = {s.name: read_collection(spark, data_dir, s) for s in ALL}
    replicated = replicated_folders(tables, docs, first, last, cursors)
    for run_date in _days(first, last):
        run_jobs(tables, data_dir, run_date, [*DAILY_JOBS, "counts"], days, cursors, trimmed, replicated)
    return tables.read(ROW_COUNTS)


def support_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = fresh_tables(spark, "support-history")
    replay_support_stats(tables, read_collection(spark, data_dir, TICKETS), "2026-02-02", "2026-04-01")
    return tables.read(SUPPORT_HISTORY)


def replication_missed_changes(spark: SparkSession, data_dir: str,
                               cursors: Mapping[str, str] | None = None) -> DataFrame:
    """What the replicas miss after a first run over the documents inserted
    before March 2026 and a second over all, with cursors moved to that day."""
    tables = fresh_tables(spark, "moved-cursors")
    docs = {s.name: read_collection(spark, data_dir, s) for s in ALL}
    run_replication(tables, {n: replication.inserted_before(d, replication.SPLIT_EPOCH) for n, d in docs.items()})
    run_replication(tables, docs, cursors or {n: "2026-03-01" for n in docs})
    return missed_changes(tables, docs)


def sessions_upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return second_batch(spark, data_dir, SESSIONS)


def events_upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return second_batch(spark, data_dir, EVENTS)


def recommendations_upsert_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return second_batch(spark, data_dir, RECOMMENDATIONS)


def tickets_partial_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return second_batch(spark, data_dir, TICKETS)


def reviews_partial_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return second_batch(spark, data_dir, REVIEWS)


def user_erasure_run(spark: SparkSession, data_dir: str, users: Sequence[str] = ("u-kiosk-0001",)) -> DataFrame:
    """Rows of each replica and mart before users are erased, and after a further
    replication of all documents."""
    tables, names = fresh_tables(spark, "erasure"), [*REPLICA_TABLES.values(), SUPPORT_STATS, USER_ACTIVITY]
    docs = {s.name: read_collection(spark, data_dir, s) for s in ALL}
    run_replication(tables, docs)
    refresh_marts(tables)
    before = _table_counts(tables, names)
    erase_users(tables, docs, users)
    run_replication(tables, docs)
    refresh_marts(tables)
    return before.withColumnRenamed("rows", "rows_before").join(
        _table_counts(tables, names).withColumnRenamed("rows", "rows_after"), "table_name")
