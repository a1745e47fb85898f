"""Text normalisation used for grouping labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_label(c: Column) -> Column:
    """Surrounding white space removed and lower-cased: 'Click' and
    ' click' become 'click'. NULL stays NULL."""
    return F.lower(F.trim(c))


def underscore_name(c: Column) -> Column:
    """Every '-' replaced by '_' (XML tag names to column-style names)."""
    return F.replace(c, F.lit("-"), F.lit("_"))


def normalized_text(c: Column) -> Column:
    """Lower-cased, runs of white space made one space, ends trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))
