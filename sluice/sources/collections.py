"""Document collections exported one stored version per row.

Each collection has a specification: its business key, the time text the
cursor compares, what "newest" means, which fields are times or JSON, and
which columns a matched row keeps on a partial update.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.tables import read_table


@dataclass(frozen=True)
class CollectionSpec:
    name: str                      # collection label in reports
    table: str                     # exported table name
    key: str                       # business key
    columns: tuple[str, ...]       # replica columns, in order
    cursor_columns: tuple[str, ...]  # time texts compared with the cursor (any passes)
    newest_by: str                 # time text deciding the newest version
    time_columns: tuple[str, ...] = ()
    json_columns: tuple[str, ...] = ()
    required: tuple[str, ...] = ()  # besides the key, NULL in the kept version rejects it
    keep_on_match: tuple[str, ...] = ()  # stored values kept by a partial update
    types: dict[str, str] = field(default_factory=dict)

    @property
    def update_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c != self.key and c not in self.keep_on_match)

    @property
    def source_columns(self) -> tuple[str, ...]:
        return ("_id",) + self.columns

    def schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(c, T._parse_datatype_string(self.types.get(c, "string")))
            for c in self.source_columns])


SESSIONS = CollectionSpec(
    name="sessions", table="session_docs", key="session_id",
    columns=("session_id", "user_id", "start_time", "end_time", "pages_visited", "device", "actions"),
    cursor_columns=("start_time",), newest_by="start_time",
    time_columns=("start_time", "end_time"),
    json_columns=("pages_visited", "device", "actions"),
    required=("user_id",))

EVENTS = CollectionSpec(
    name="events", table="event_docs", key="event_id",
    columns=("event_id", "timestamp", "event_type", "details"),
    cursor_columns=("timestamp",), newest_by="timestamp",
    time_columns=("timestamp",), json_columns=("details",))

TICKETS = CollectionSpec(
    name="tickets", table="ticket_docs", key="ticket_id",
    columns=("ticket_id", "user_id", "status", "issue_type", "messages", "created_at", "updated_at"),
    cursor_columns=("created_at", "updated_at"), newest_by="updated_at",
    time_columns=("created_at", "updated_at"), json_columns=("messages",),
    keep_on_match=("user_id", "created_at"))

RECOMMENDATIONS = CollectionSpec(
    name="recommendations", table="recommendation_docs", key="user_id",
    columns=("user_id", "recommended_products", "last_updated"),
    cursor_columns=("last_updated",), newest_by="last_updated",
    time_columns=("last_updated",), json_columns=("recommended_products",))

REVIEWS = CollectionSpec(
    name="reviews", table="review_docs", key="review_id",
    columns=("review_id", "user_id", "product_id", "review_text", "rating",
             "moderation_status", "flags", "submitted_at"),
    cursor_columns=("submitted_at",), newest_by="submitted_at",
    time_columns=("submitted_at",), json_columns=("flags",),
    keep_on_match=("user_id", "product_id", "submitted_at"),
    types={"rating": "int"})

ALL = (SESSIONS, EVENTS, TICKETS, RECOMMENDATIONS, REVIEWS)
BY_NAME = {s.name: s for s in ALL}


def read_collection(spark: SparkSession, data_dir: str, spec: CollectionSpec) -> DataFrame:
    """Scan an exported collection, keeping only its declared fields."""
    return read_table(spark, data_dir, spec.table).select(*spec.source_columns)


def read_collection_json(spark: SparkSession, path: str, spec: CollectionSpec) -> DataFrame:
    """A JSON-lines export as the document store writes it: `_id` as
    {"$oid": text}, nested values in place. Returns the columns of
    `read_collection`, nested values as JSON text."""
    types = {f.name: f.dataType.simpleString() for f in spec.schema().fields}
    types |= {"_id": "struct<`$oid`: string>"} | dict.fromkeys(spec.json_columns, "variant")
    raw = spark.read.schema(", ".join(f"`{n}` {t}" for n, t in types.items())).json(path)
    plain = {"_id": F.col("_id.$oid")} | {c: F.to_json(c) for c in spec.json_columns}
    return raw.select(*[plain.get(c, F.col(c)).alias(c) for c in spec.source_columns])
