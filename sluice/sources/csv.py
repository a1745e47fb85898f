"""CSV exports with a header row, read by many tasks each.

A field in quotes may hold line breaks, so a line need not be a record, and where a
byte range starts nothing shows whether it starts within quotes. The number of
quotes before it does: if odd, it does. So the quotes of each range are counted
first, and running sums over the ranges tell every task where its records start."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from sluice.session import fresh_dir

# Header names of the sensor export and the plain names used downstream.
READINGS_CSV_COLUMNS = {
    "id": "id",
    "room_id/id": "room_id",
    "noted_date": "noted_date",
    "temp": "temp",
    "out/in": "out_in",
}
# Texts that stand for a missing value in an export, beside the empty one.
MISSING_TEXTS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null")
NUMBER = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI]nf(inity)?)$"
WHOLE_NUMBER = r"^[+-]?[0-9]{1,18}$"
CSV_OPTIONS = {"multiLine": "true", "lineSep": "\n", "escape": '"', "mode": "PERMISSIVE"}


def join_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records (`part` null) from the lines of whole byte ranges in their order:
    (text, range, quoted, start), `quoted` telling whether the range starts within
    quotes. Lines before its first record have part 0, a record it doesn't end part
    1. The first record of a file (start 0) is its header, which is left out."""
    current, inside, held, header, started = None, False, [], False, False

    def rest() -> list[tuple]:
        return [("\n".join(held), current, int(started))] if held else []

    for batch in batches:
        text, ranges, quoted, start = batch.columns
        quotes, ranges = pc.count_substring(text, '"').to_numpy(), ranges.to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(ranges)) + 1), len(ranges)]
        done: list[tuple] = []
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if ranges[a] != current:
                done += rest()
                current, inside, held, started = int(ranges[a]), quoted[int(a)].as_py(), [], False
                header = start[int(a)].as_py() == 0
            after = (inside + np.cumsum(quotes[a:b])) % 2 == 1
            before = np.concatenate([[inside], after[:-1]])
            # Most lines are records of their own and stay in Arrow.
            single = ~(before | after)
            if header and single[0] and not held:
                a, single, before, after, header = a + 1, single[1:], before[1:], after[1:], False
            lines = text[a:b]
            whole = lines.filter(pa.array(single))
            yield pa.RecordBatch.from_arrays(
                [whole, pa.array(np.full(len(whole), current)), pa.nulls(len(whole), pa.int32())], ["text", "range", "part"])
            others = lines.filter(pa.array(~single)).to_pylist()
            for line, open_before, open_after in zip(others, before[~single].tolist(), after[~single].tolist()):
                started = started or not open_before
                held.append(line)
                if not open_after:
                    if not header:
                        done.append(("\n".join(held), current, None if started else 0))
                    held, header = [], False
            inside = bool(after[-1]) if len(after) else False
        yield _pieces(done)
    yield _pieces(rest())


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    text, ranges, part = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(text, pa.string()), pa.array(ranges, pa.int64()), pa.array(part, pa.int32())], ["text", "range", "part"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record but the headers, in any order."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    # One row per byte range.
    quotes = lines.groupBy("file", "start").agg(F.sum(F.regexp_count("text", F.lit('"'))).alias("quotes"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = quotes.select("file", "start", F.row_number().over(Window.orderBy("file", "start")).cast("long").alias("range"),
                           (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("quoted"))
    pieces = lines.join(F.broadcast(ranges), ["file", "start"]).select("text", "range", "quoted", "start").mapInArrow(
        join_lines, "text string, range long, part int")
    # A record over several ranges: its start (part 1), then part 0 of those after.
    order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, 0)
    cut = pieces.where("part is not null").withColumn("record", F.sum("part").over(order))
    whole = cut.groupBy("record").agg(F.array_sort(F.collect_list(F.struct("range", "part", "text"))).alias("pieces"))
    return pieces.where("part is null").select("text").union(whole.select(F.array_join("pieces.text", "\n")))


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with the same header, every column as text.

    Fields in quotes may hold line breaks, and quotes as two of them; a quote has no
    other use. A backslash is a plain character, and white space stays.

    The files are parsed once, into the work folder, so that later steps can read
    the rows several times."""
    names = spark.read.options(header=True, **CSV_OPTIONS).csv(path).columns
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in names)
    records = csv_records(spark, path).where("text != ''")
    rows = records.select(F.from_csv("text", F.lit(schema), CSV_OPTIONS).alias("r")).select("r.*")
    # Plain names, as Parquet does not take all that a header may hold.
    plain, parsed = rows.toDF(*[f"c{i}" for i in range(len(names))]), fresh_dir(spark, "csv-rows")
    plain.write.parquet(parsed)
    return spark.read.schema(plain.schema).parquet(parsed).toDF(*rows.columns)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV files (see `read_csv_text`) with the columns of `schema`, by position, or
    with types inferred from all records. What doesn't read as its type is NULL."""
    rows = read_csv_text(spark, path)
    if schema is not None:
        return rows.select(*[F.col(f"`{c}`").try_cast(f.dataType).alias(f.name) for c, f in zip(rows.columns, schema)])
    return rows.select(*[typed(F.col(f"`{c}`"), kind).alias(c) for c, kind in column_types(rows).items()])


def present(c: Column) -> Column:
    """The text, or NULL if it stands for a missing value."""
    return F.when(~c.isin("", *MISSING_TEXTS), c)


def column_types(rows: DataFrame) -> dict[str, str]:
    """Per text column, `bigint` or `double` if all values but missing ones are such
    numbers and there is one, else `string`. One pass over all rows."""
    checks = []
    for i, c in enumerate(rows.columns):
        value = present(F.col(f"`{c}`"))
        checks += [F.bool_and(value.rlike(WHOLE_NUMBER)).alias(f"whole{i}"), F.bool_and(value.rlike(NUMBER)).alias(f"number{i}")]
    found = rows.agg(*checks).first()
    return {c: "bigint" if found[f"whole{i}"] else "double" if found[f"number{i}"] else "string"
            for i, c in enumerate(rows.columns)}


def typed(value: Column, kind: str) -> Column:
    """A text as its column's type; missing values of numbers are NULL."""
    return value if kind == "string" else present(value).try_cast(kind)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The sensor export with plain column names. Empty fields, MISSING_TEXTS
    and temperatures that do not read as numbers become NULL; all other text
    stays as written."""
    raw = read_csv_text(spark, path)
    values = {out: present(F.col(f"`{c}`")) for c, out in READINGS_CSV_COLUMNS.items()}
    return raw.select(*[(v.try_cast("double") if out == "temp" else v).alias(out) for out, v in values.items()])
