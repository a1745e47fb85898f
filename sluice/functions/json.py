"""JSON text columns: serialisation rules and array elements."""

from __future__ import annotations

import hashlib
import json
from decimal import MAX_PREC, Context, Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def json_or_null_literal(c: Column) -> Column:
    """Stored JSON text, where an absent field (SQL NULL) becomes the JSON
    text `null`, as an explicit null already is."""
    return F.coalesce(c, F.lit("null"))


def json_elements_text(c: Column) -> Column:
    """Elements of a JSON array as text: strings as their value, other values
    as compact JSON. NULL when the text is not a JSON array."""
    return F.from_json(c, "array<string>")


def with_null_if_empty(arr: Column) -> Column:
    """An array with at least one element as is; otherwise (NULL or empty)
    a one-element array holding NULL, as a left lateral unnest yields."""
    return F.when(F.size(arr) > 0, arr).otherwise(
        F.array(F.lit(None).cast("string")))


def parsed_variant(c: Column) -> Column:
    return F.try_parse_json(c)


def variant_array(v: Column) -> Column:
    """The elements of a variant holding an array, else NULL."""
    return F.try_variant_get(v, "$", "array<variant>")


def json_string_elements(c: Column) -> Column:
    """Only the string elements of a JSON array; other elements are left
    out, and a non-array gives an empty array."""
    arr = variant_array(parsed_variant(c))
    strings = F.transform(
        F.filter(arr, lambda x: F.schema_of_variant(x) == F.lit("STRING")),
        lambda x: F.variant_get(x, "$", "string"))
    return F.coalesce(strings, F.array().cast("array<string>"))


def json_array_size(c: Column) -> Column:
    """Number of elements of a JSON array; NULL when the value is not an
    array."""
    return F.size(variant_array(parsed_variant(c)))


def is_nonempty_json_array(c: Column) -> Column:
    return F.coalesce(json_array_size(c) > 0, F.lit(False))


def json_field_string(c: Column, path: str) -> Column:
    """A string field of a JSON object; NULL if absent or not a string."""
    v = F.try_variant_get(parsed_variant(c), path, "variant")
    return F.when(F.schema_of_variant(v) == F.lit("STRING"),
                  F.variant_get(v, "$", "string"))


def json_field_number(c: Column, path: str) -> Column:
    """A numeric field of a JSON object as DOUBLE; NULL if absent or not a
    number."""
    v = F.try_variant_get(parsed_variant(c), path, "variant")
    kind = F.schema_of_variant(v)
    numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def same_json(a: str | None, b: str | None) -> bool:
    """Whether two texts hold the same JSON value: 1 is 1e0, but true is not 1."""
    number = lambda text: ("number", Decimal(text))
    try:
        return json.loads(a, parse_int=number, parse_float=number) == json.loads(b, parse_int=number, parse_float=number)
    except (TypeError, ValueError):
        return False


def value_text(text: str | None) -> str | None:
    """A text that all JSON texts of the same value share; text that isn't JSON
    stays apart from all others."""
    exact = Context(prec=MAX_PREC)
    number = lambda x: exact.normalize(exact.plus(Decimal(x)))
    if text is None:
        return None
    try:
        return "value " + repr(json.loads(text, parse_int=number, parse_float=number,
                                          object_pairs_hook=lambda x: tuple(sorted(dict(x).items()))))
    except (ValueError, RecursionError):
        return "text " + text


def json_value_digest(c: Column) -> Column:
    """A digest that all JSON texts of the same value share (see `value_text`), to
    compare or group JSON by value. It is short, whatever the size of the documents."""
    digest = lambda text: hashlib.sha256(value_text(text).encode()).hexdigest()
    return F.pandas_udf(lambda texts: texts.map(digest, na_action="ignore"), "string")(c)


def json_equal(a: Column, b: Column) -> Column:
    """Whether two JSON texts are equal by value; NULL equals NULL. Only texts that
    differ are parsed."""
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([same_json(x, y) for x, y in zip(left, right)], dtype=bool)

    differ = ~a.eqNullSafe(b)
    return ~differ | F.pandas_udf(compare, "boolean")(F.when(differ, a), F.when(differ, b))
