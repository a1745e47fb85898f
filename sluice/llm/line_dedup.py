"""Dropping lines that many documents share.

Lines are exploded and normalised, the documents of each line are counted by
its hash, and lines over the threshold go, but for the document with the
largest id. The rest is put together again by position. All steps are built-in
functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.frames import staged

SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    key = F.trim(line, F.lit(SPACE))
    plain = F.octet_length(key) == F.length(key)
    return F.when(plain, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def _hash(key: Column) -> Column:
    """128 bits, so that no two lines of a large collection share a hash."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """Columns of `docs` with new texts, and `n_lines`, `n_dropped`.

    Lines of `min_length` characters or more found in `min_documents` documents
    or more stay only in the one with the largest id. A null text counts as one
    empty line and comes back empty. Repeated rows count as one document and all get
    its result; an id that repeats with another text is a document of its own. Rows
    with a null id keep all lines and count for none. Columns n_lines and n_dropped
    of the input are replaced."""
    docs = docs.drop("n_lines", "n_dropped")
    # Columns of the input lie in a struct, where no name of a helper meets them.
    text = F.coalesce(F.col("doc")[text_col], F.lit(""))
    rows = docs.select(F.struct("*").alias("doc")).withColumn("key", F.struct(F.col("doc")[id_col].alias("id"), F.xxhash64(text).alias("text")))
    lines = F.split(text, "\n", -1)
    keys = F.transform(lines, lambda x, i: F.struct(i.alias("at"), line_key(x).alias("key")))
    long = F.filter(keys, lambda x: F.length(x["key"]) >= min_length)
    hashed = rows.where("key.id is not null").select(
        "key", F.transform(long, lambda x: F.struct(x["at"].alias("at"), _hash(x["key"]).alias("h"))).alias("lines"))
    hashed = staged(hashed.dropDuplicates(["key"]), "lines")
    # Each document counts once for a line, and sums are made before the shuffle.
    # As a table of its own, the result lets Spark broadcast it or split hot lines.
    shared = staged(hashed.select("key.id", F.explode(F.array_distinct("lines.h")).alias("h")).groupBy("h")
                    .agg(F.count("*").alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_documents), "shared")
    drops = (hashed.select("key", F.explode("lines").alias("line")).select("key", "line.at", "line.h")
             .join(shared, "h").where(F.col("key.id") < F.col("keeper"))
             .groupBy("key").agg(F.array_sort(F.collect_list("at")).alias("drops")))
    dropped = F.coalesce("drops", F.array().cast("array<int>"))
    # The kept runs lie before, between and behind the dropped positions.
    edges = F.concat(F.array(F.lit(-1)), dropped, F.array(F.size("lines")))
    runs = F.transform(F.sequence(F.lit(1), F.size("edges") - 1), lambda i: F.slice(
        F.col("lines"), F.get("edges", i - 1) + 2, F.get("edges", i) - F.get("edges", i - 1) - 1))
    kept = F.array_join(F.flatten(runs), "\n").alias(text_col)
    return (rows.join(drops, "key", "left").withColumn("lines", lines).withColumn("edges", edges)
            .select(*(kept if c == text_col else F.col("doc")[c].alias(c) for c in docs.columns),
                    F.size("lines").cast("long").alias("n_lines"), (F.size("edges") - 2).cast("long").alias("n_dropped")))
