"""Parsing and arithmetic of the time values found in exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sensor export time: day and month of one or two digits, dash, four-digit
# year, space, hour of one or two digits, colon, two-digit minutes.
DAY_FIRST_SHAPE = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{2})$"

# Document time: date, then 'T' or a space and a time with optional seconds
# and fraction, and an optional trailing 'Z'; a bare date means midnight.
DOC_TIME_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?Z?$"

_EPOCH_NTZ = "1970-01-01 00:00:00"


def _parse_with(c: Column, shape: str, pattern: str) -> Column:
    """Text of the given shape parsed with a strict datetime pattern (so
    impossible dates give NULL), as TIMESTAMP_NTZ; any other text gives NULL.
    The shape check rejects what the pattern alone would accept, such as
    three-digit days or trailing seconds."""
    return F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(pattern)).cast("timestamp_ntz"))


def parse_day_first(c: Column) -> Column:
    """`d-M-yyyy H:mm` text to TIMESTAMP_NTZ; anything else, including
    impossible dates such as 31 February, gives NULL."""
    return _parse_with(c, DAY_FIRST_SHAPE, "d-M-yyyy H:mm")


def parse_month_first(c: Column) -> Column:
    """`M-d-yyyy H:mm` text to TIMESTAMP_NTZ, NULL when it does not fit."""
    return _parse_with(c, DAY_FIRST_SHAPE, "M-d-yyyy H:mm")


def parse_iso_minutes(c: Column) -> Column:
    """`yyyy-MM-dd HH:mm` text to TIMESTAMP_NTZ, NULL when it does not fit."""
    return _parse_with(c, r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{2}$", "yyyy-M-d H:mm")


def parse_doc_time(c: Column) -> Column:
    """Document time text to TIMESTAMP_NTZ (see DOC_TIME_SHAPE); other text
    gives NULL."""
    cleaned = F.regexp_replace(c, "Z$", "")
    return F.when(c.rlike(DOC_TIME_SHAPE), cleaned.try_cast("timestamp_ntz"))


def insert_time(object_id: Column) -> Column:
    """Insert time of a 24-hex document id: its first 8 hex digits are epoch
    seconds. Returned as TIMESTAMP_NTZ in UTC."""
    seconds = F.conv(F.substring(object_id, 1, 8), 16, 10).try_cast("long")
    return F.timestamp_add("SECOND", seconds, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def insert_epoch_seconds(object_id: Column) -> Column:
    """Epoch seconds encoded in the first 8 hex digits of a document id."""
    return F.conv(F.substring(object_id, 1, 8), 16, 10).try_cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Signed seconds from start to end, fractions kept; NULL if either is
    NULL. Counted in microseconds so nothing is truncated."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def days_before(day: Column, n: int) -> Column:
    return F.date_sub(day, n)
