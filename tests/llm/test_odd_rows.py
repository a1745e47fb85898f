"""Repeated rows, null and repeated ids, clashing names and empty tables, through
the whole-table queries and the pipeline. Texts and labels are made up."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import queries
from sluice.llm.line_dedup import drop_shared_lines
from sluice.llm.near_duplicates import near_duplicates
from sluice.llm.nearest_vectors import nearest_vectors
from sluice.llm.secret_scan import scan_documents
from sluice.llm.sharding import hilbert_index, hilbert_shards
from sluice.llm.substring_dedup import remove_repeated_bytes
from tests.llm.corpus import texts

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WHOLE_TABLE = [queries.packed_pieces, queries.quality_verdicts, queries.token_file_index, queries.document_shards,
               queries.documents_without_shared_lines, queries.document_classes, queries.documents_without_repeated_bytes,
               queries.document_secrets, queries.byte_bpe_round_trip, queries.exact_copies]


def rows():
    found = [(i, x, ["en", "de", None][i % 3], None if i % 7 == 0 else f"s{i % 4}", len(x or "")) for i, x in enumerate(texts())]
    return found + found[:5] + found[-3:] + [(None, "no id " * 60, "en", "s1", 360), (3, "another text of id three", "en", "s1", 24)]


def write(spark, folder, docs):
    spark.createDataFrame(docs, COLUMNS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(0, 50, 3)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize("query", WHOLE_TABLE, ids=lambda f: f.__name__)
def test_whole_table_queries_take_odd_rows_and_none(spark, tmp_path_factory, query):
    odd = query(spark, write(spark, tmp_path_factory.mktemp("odd"), rows())).collect()
    counts = {i: sum(r[0] == i for r in rows()) for i in range(len(texts()))}
    if query is not queries.packed_pieces:  # that has a row for each piece
        assert {i: sum(r.doc_id == i for r in odd) for i in counts} == counts
    assert {r.doc_id for r in odd} >= set(counts)
    assert query(spark, write(spark, tmp_path_factory.mktemp("none"), [])).count() == 0


def test_pipeline_keeps_one_row_of_each_group_and_rows_without_id(spark, tmp_path):
    """Clean texts of invented words; one three times under one id, one without id."""
    rng = np.random.default_rng(1)
    clean = [" ".join("".join(rng.choice(list("aeiklmnorst"), 6)) for _ in range(120)) for _ in range(6)]
    docs = [(1, clean[0]), (1, clean[0]), (1, clean[0]), (None, clean[1]), (2, clean[2]), (3, clean[2]), (4, clean[3]), (4, clean[4]),
            (5, "too short"), (None, None), (6, f"{clean[5]} password=hunter2hunter2")]
    folder = write(spark, tmp_path, [(i, x, "en", "s", len(x or "")) for i, x in docs])
    table = spark.read.parquet(f"{folder}/documents.parquet")
    steps = dict(corpus_pipeline.STAGES)
    for name in list(steps)[:-1]:
        table = steps[name](spark, table, folder)
        assert table.columns == corpus_pipeline.COLUMNS
    want = [(1, clean[0]), (None, clean[1]), (2, clean[2]), (4, clean[3]), (4, clean[4]), (6, f"{clean[5]} [secret]")]
    assert sorted(((r.doc_id or 0, r.text) for r in table.collect())) == sorted((i or 0, x) for i, x in want)
    sequences = corpus_pipeline.run(spark, folder).collect()
    assert len(sequences) > 0
    empty = write(spark, tmp_path / "none", [])
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_one_id_with_several_texts(spark):
    shared = "a line that these three documents hold"
    docs = [(1, f"x\n{shared}"), (1, shared), (2, shared), (3, shared), (1, None)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = drop_shared_lines(table.withColumn("key", F.lit(7)).withColumn("_id", F.lit(8)))
    assert sorted((r.doc_id, r.text, r.n_dropped, r["key"], r["_id"]) for r in found.collect()) == [
        (1, "", 0, 7, 8), (1, "", 1, 7, 8), (1, "x", 1, 7, 8), (2, "", 1, 7, 8), (3, shared, 0, 7, 8)]
    long = " ".join(str(7001 * i) for i in range(90))
    kept = remove_repeated_bytes(spark.createDataFrame([(1, long), (2, f"{long}!"), (2, None)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in kept) == [(1, long), (2, ""), (2, "!")]


def test_helpers_meet_no_column_of_the_input(spark):
    table = spark.createDataFrame([(1, "token=abcdefghijklmnop", 5, 6, 7, 8)],
                                  "doc_id long, text string, found int, _found int, _part int, curve int")
    row = scan_documents(table).first()
    assert (row["found"], row["_found"], row.redacted) == (5, 6, "[secret]")
    row = hilbert_shards(table, ["text", "found"]).first()
    assert (row["_part"], row["curve"], row.shard, row.slot) == (7, 8, 0, 0)


def test_repeated_vectors_count_once(spark):
    x = np.random.default_rng(3).normal(size=(60, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] * 3 + [(1, x[5].tolist())], "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    assert len(found) == 15 and len({(r.query_id, r.vec_id) for r in found}) == 15


def test_shards_follow_the_curve_and_prune(spark):
    """One source differs from all others at its second letter."""
    places = [f"https://site-{i:03}.example" for i in range(100)] + ["http://old.example"]
    docs = [(i, places[i * 7 % 101], i * 13 % 64) for i in range(101 * 64)]
    table = spark.createDataFrame(docs, "doc_id long, source string, n_chars long").repartition(4)
    found = hilbert_shards(table, ["source", "n_chars"], 16, bits=6).collect()
    rank = {x: i for i, x in enumerate(sorted(places))}
    steps = np.arange(1, 64) / 64
    cells = []
    for values in ([rank[r.source] for r in found], [r.n_chars for r in found]):
        cuts = np.sort(values)[np.ceil(steps * len(values)).astype(int) - 1]
        cells.append(np.searchsorted(cuts, values))
    curve = hilbert_index(np.stack(cells, 1), 6)
    order = np.lexsort(([r.doc_id for r in found], curve))
    assert [(found[i]["shard"], found[i].slot) for i in order] == sorted((r["shard"], r.slot) for r in found)
    for column in ("source", "n_chars"):
        held = {}
        for r in found:
            held.setdefault(r[column], set()).add(r["shard"])
        assert np.mean([len(x) for x in held.values()]) < 8
