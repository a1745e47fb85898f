"""Similarity join of documents on word shingles, by a MinHash LSH forest.

Each tree of the forest holds all documents under labels of twelve minimum hashes,
in sorted order, so that documents which agree in a prefix are neighbours. At first
only whole labels match. The matches are verified by exact Jaccard similarity, and
the least similar pair found tells how long a prefix may be for such pairs to meet
in some tree with the target recall. If matched prefixes are longer, they are
shortened to that, and so on until none needs to be.

Documents that meet, directly or through others, form a cluster; within clusters
the exact similarity decides. Documents with equal shingle sets count as one until
the end. Large clusters are compared block by block, and only counts and the
smallest linked id leave a block, never its pairs.

A forest finds similar documents with a probability, so links between clusters are
then looked for exactly: in any order of all shingles, two similar sets have one in
common among the first of each. Frequent shingles come last in that order."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.llm.components import connected_components
from sluice.llm.frames import staged, staged_for, text_slices

TREES, DEPTH, RECALL = 32, 12, 0.999
BLOCK = 512
# Shingles are frequent if this many of the documents looked at hold them, one in
# SAMPLE. Only the work depends on it, not the links.
SAMPLE, FREQUENT, MOST = 32, 8, 100_000
PARITY_BITS = 1024
MARKS = string.punctuation


def prefix_length(similarity: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix, at most `depth`, at which pairs of this similarity
    meet in some tree with the probability `recall`."""
    while depth > 1 and 1 - (1 - similarity ** depth) ** trees < recall:
        depth -= 1
    return depth


def word_shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the different runs of `size` words. Case and
    marks around words don't count. A shorter text is one run; one without
    words is a run of its own characters."""
    words = [x for x in (w.strip(MARKS) for w in (text or "").lower().split()) if x]
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(" ".join(words) if words else f"\n{text or ''}")], "u8")
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    runs = np.zeros(len(words) - size + 1, "u8")
    for i in range(size):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + one[i:len(one) - size + 1 + i]
    return np.unique(runs)


def _frequent(docs: DataFrame, id_col: str, text_col: str, size: int) -> np.ndarray:
    """The most frequent shingles, the rarest first."""
    def shingles(batches):
        for some in text_slices(batches, 0, 1 << 20):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([word_shingles(x, size) for x in some.column(0).to_pylist()]).view("i8"))], ["shingle"])

    looked_at = docs.where(F.pmod(F.xxhash64(id_col), F.lit(SAMPLE)) == 0).select(text_col)
    counts = looked_at.mapInArrow(shingles, "shingle long").groupBy("shingle").count().where(F.col("count") >= FREQUENT)
    found = counts.orderBy(F.desc("count"), "shingle").limit(MOST).collect()
    return np.array([r.shingle for r in reversed(found)], "i8").view("u8")


def _first_shingles(shingles: np.ndarray, similarity: float, frequent: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The first shingles of a sorted set, so many that no similar set can miss them
    all. `frequent` ones, sorted, come last by their `rank`."""
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
        late = frequent[at] == shingles
        if late.any():
            shingles = np.concatenate([shingles[~late], shingles[late][np.argsort(rank[at[late]])]])
    return shingles[:len(shingles) - int(np.ceil(similarity * len(shingles) - 1e-6)) + 1]


def _parity(shingles: np.ndarray) -> bytes:
    """Bits of which two sets differ in at most as many as in shingles. A larger set
    has more, a power of two, as in too few any two large sets look alike."""
    bits = max(PARITY_BITS, 1 << (len(shingles) - 1).bit_length())
    places = ((shingles >> np.uint64(20)) % np.uint64(bits)).astype("i8")
    return np.packbits(np.bincount(places, minlength=bits) & 1).tobytes()


def _differing_bits(one: pa.Array, two: pa.Array) -> np.ndarray:
    """Number of bits in which each two parities differ, the wider one folded to the
    width of the other."""
    widths = np.stack([pc.binary_length(x).to_numpy() for x in (one, two)], 1)
    found = np.zeros(len(one), "i8")
    for pair in np.unique(widths, axis=0):
        rows = np.flatnonzero((widths == pair).all(1))
        a, b = (np.bitwise_xor.reduce(np.frombuffer(b"".join(x.take(pa.array(rows)).to_pylist()), "u1")
                                      .reshape(len(rows), -1, pair.min()), axis=1) for x in (one, two))
        found[rows] = np.bitwise_count(a ^ b).sum(1)
    return found


def _digest(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def _sketch(docs: DataFrame, id_col: str, text_col: str, size: int, similarity: float) -> DataFrame:
    """doc_id, a 128-bit hash of its shingle set, its labels (for each tree its number
    and a byte of each minimum hash), its number of shingles, the first of them and
    their parity."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, (TREES, DEPTH), "u8") * np.uint64(2) + np.uint64(1)
    frequent = _frequent(docs, id_col, text_col, size)
    rank = np.argsort(frequent)
    frequent = frequent[rank]

    def sketch(batches):
        for some in text_slices(batches, 1, 1 << 20):
            sets = [word_shingles(x, size) for x in some.column(1).to_pylist()]
            starts, every = np.cumsum([0, *map(len, sets[:-1])]), np.concatenate(sets)
            labels = np.empty((len(sets), TREES, DEPTH + 1), "u1")
            for tree in range(TREES):
                labels[:, tree, 0] = tree
                for k, factor in enumerate(factors[tree], 1):
                    least = np.minimum.reduceat(every * factor, starts)
                    labels[:, tree, k] = (least * np.uint64(0x94D049BB133111EB)) >> np.uint64(56)
            first = [_first_shingles(x, similarity, frequent, rank) for x in sets]
            yield pa.RecordBatch.from_arrays(
                [some.column(0), pa.array([_digest(x) for x in sets], pa.binary()),
                 pa.array([x.tobytes() for x in labels], pa.binary()), pa.array([len(x) for x in sets], pa.int32()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, first)]), pa.int32()),
                                          pa.array(np.concatenate(first).view("i8"))),
                 pa.array([_parity(x) for x in sets], pa.binary())],
                ["doc_id", "same", "labels", "size", "first", "parity"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        sketch, "doc_id long, same binary, labels binary, size int, first array<long>, parity binary")


def _neighbours(batches):
    """For sorted rows (label, id): id, the id before it and how many hashes they
    share. The first and last row of a task have their label instead."""
    names, width, before = ["id", "previous", "shared", "label"], DEPTH + 1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(1).to_numpy()
        labels = np.frombuffer(b"".join(batch.column(0).to_pylist()), "u1").reshape(-1, width)
        edge = before is None
        last_id, last = (ids[0], labels[0]) if edge else before
        other = labels != np.concatenate([last[None], labels[:-1]])
        shared = np.where(other.any(1), other.argmax(1), width) - 1
        edges = pa.array([labels[0].tobytes() if edge else None, *[None] * (len(ids) - 1)], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(np.concatenate([[last_id], ids[:-1]])), pa.array(shared.astype("i4")), edges], names)
        before = ids[-1], labels[-1]
    if before:
        yield pa.RecordBatch.from_arrays(
            [pa.array([before[0]]), pa.array([before[0]]), pa.array([0], pa.int32()), pa.array([before[1].tobytes()])], names)


def _forest(sets: DataFrame) -> DataFrame:
    """Neighbours in the sorted labels of all trees (see `_neighbours`)."""
    width = DEPTH + 1
    starts = F.sequence(F.lit(1), F.lit((TREES - 1) * width + 1), F.lit(width))
    rows = sets.select(F.explode(starts).alias("at"), "id", "labels").select(F.substring("labels", F.col("at"), F.lit(width)).alias("label"), "id")
    return rows.repartitionByRange("label", "id").sortWithinPartitions("label", "id").mapInArrow(
        _neighbours, "id long, previous long, shared int, label binary")


def _matches(forest: DataFrame, depth: int) -> DataFrame:
    """Links (id, first) that lead from each document to all that share a prefix of
    `depth` hashes with it in some tree."""
    inside = forest.where((F.col("shared") >= depth) & (F.col("id") != F.col("previous"))).select("id", F.col("previous").alias("first"))
    # Two rows a task join what range partitioning has cut.
    same = Window.partitionBy(F.substring("label", 1, depth + 1))
    cut = forest.where("label is not null").select("id", F.min("id").over(same).alias("first")).where("id != first")
    return inside.union(cut).distinct()


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    number = np.cumsum(common) - 1
    keep = common[column]
    owner, column = owner[keep], number[column[keep]]
    shared, wide = np.zeros((len(sets), len(sets)), "f4"), min(max(1, (1 << 22) // len(sets)), max(1, int(common.sum())))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(common.sum()), wide):
        a, b = np.searchsorted(column, [start, start + wide])
        part = np.zeros((len(sets), wide), "f4")
        part[owner[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    return shared


def _compare(similarity: float):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links within a block, or between two different ones."""
        rows = rows.drop_duplicates("id")
        sets = [np.frombuffer(x, "u8") for x in rows.shingles]
        sizes, ids, own = np.array([len(x) for x in sets], "f8"), rows.id.to_numpy(), rows.own.to_numpy()
        both = _shared(sets).astype("f8")
        linked = both * (1 + similarity) >= similarity * (sizes[:, None] + sizes) - 1e-6
        np.fill_diagonal(linked, False)
        if rows.a.iloc[0] != rows.b.iloc[0]:
            linked &= own[:, None] != own
        found = linked.any(1)
        # The smallest id that links lead to within the block, through others too.
        root, before = ids, None
        while before is None or (root != before).any():
            before, root = root, np.where(linked, root, root[:, None]).min(1)
        least = np.where(linked, both / np.maximum(sizes[:, None] + sizes - both, 1), 1).min(1)
        return pd.DataFrame({"id": ids, "links": linked @ rows.copies.to_numpy(), "root": root, "least": least})[found]

    return compare


def _verified(clusters: DataFrame, sets: DataFrame, texts: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """Exact links within clusters: per set and block its number of links, the
    smallest id that they lead to and the least similarity."""
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    members = (clusters.join(clusters.groupBy("component").agg(F.count("*").alias("size")), "component")
               .join(sets.select("id", "doc_id", "same", "copies"), "id")
               .select("id", "doc_id", "same", "component", "copies", blocks.alias("blocks"),
                       F.pmod(F.xxhash64("id"), blocks).cast("int").alias("own")))

    def shingles(batches):
        for some in text_slices(batches, 6):
            found = [word_shingles(x, shingle) for x in some.column(6).to_pylist()]
            # Other texts can have the same id.
            own = pa.array([_digest(x) == y for x, y in zip(found, some.column(5).to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([*some.columns[:5], pa.array([x.tobytes() for x in found], pa.binary())],
                                             ["id", "component", "copies", "blocks", "own", "shingles"]).filter(own)

    known = members.join(texts, "doc_id").select("id", "component", "copies", "blocks", "own", "same", "text").mapInArrow(
        shingles, "id long, component long, copies long, blocks int, own int, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (known.withColumn("other", other)
             .withColumn("a", F.least("own", "other")).withColumn("b", F.greatest("own", "other")))
    return staged(pairs.groupBy("component", "a", "b").applyInPandas(
        _compare(similarity), "id long, links long, root long, least double"), "links")


def _between(clusters: DataFrame, sets: DataFrame, texts: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """Exact links (id, other) between sets of different clusters, each in both
    directions."""
    known = sets.join(clusters, "id", "left").select("id", F.coalesce("component", "id").alias("cluster"), "size", "first")
    rows = known.select("id", "cluster", "size", F.posexplode("first").alias("place", "shingle"))
    same = Window.partitionBy("shingle")
    shared = staged(rows.select("*", F.min("cluster").over(same).alias("low"), F.max("cluster").over(same).alias("high"))
                    .where("low != high").drop("low", "high"), "shared-shingles")
    a, b = shared.alias("a"), shared.alias("b")
    # At the first shingle that two sets share, enough must be left of both.
    left = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    enough = left * (1 + similarity) >= similarity * (F.col("a.size") + F.col("b.size")) - 1e-6
    pairs = (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id"))
                    & (F.col("a.cluster") != F.col("b.cluster")) & enough)
             .select(F.col("a.id").alias("id"), F.col("b.id").alias("other")).distinct())

    def alike(batches):
        for some in text_slices(text_slices(batches, 0), 1):
            most = some.column(2).to_numpy() * (1 - similarity) / (1 + similarity) + 1e-6
            yield some.select(range(3, 9)).filter(pa.array(_differing_bits(some.column(0), some.column(1)) <= most))

    def linked(batches):
        for some in text_slices(text_slices(batches, 4), 5):
            keep = []
            for same_a, same_b, text_a, text_b in zip(*(some.column(i).to_pylist() for i in range(2, 6))):
                one, two = word_shingles(text_a, shingle), word_shingles(text_b, shingle)
                both = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(both * (1 + similarity) >= similarity * (len(one) + len(two)) - 1e-6
                            and _digest(one) == same_a and _digest(two) == same_b)
            yield some.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    def side(key: str, columns: list[str]) -> DataFrame:
        return sets.select(F.col("id").alias(key), *[F.col(c).alias(f"{c}_{key}") for c in columns])

    known = ["parity", "size", "same", "doc_id"]
    close = staged(pairs.join(side("id", known), "id").join(side("other", known), "other")
                   .select("parity_id", "parity_other", (F.col("size_id") + F.col("size_other")).alias("sizes"),
                           "id", "other", "same_id", "same_other", "doc_id_id", "doc_id_other")
                   .mapInArrow(alike, "id long, other long, same_id binary, same_other binary, doc_id_id long, doc_id_other long"),
                   "close-pairs")
    # Only texts of close pairs are moved.
    ids = close.select(F.col("doc_id_id").alias("doc_id")).union(close.select("doc_id_other"))
    near, full = texts.join(ids, "doc_id", "left_semi"), close
    for key in ("id", "other"):
        full = full.join(near.select(F.col("doc_id").alias(f"doc_id_{key}"), F.col("text").alias(f"text_{key}")), f"doc_id_{key}")
    found = staged(full.select("id", "other", "same_id", "same_other", "text_id", "text_other")
                   .mapInArrow(linked, "id long, other long").distinct(), "links-between")
    return found.union(found.select("other", "id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = 0.8, shingle: int = 5) -> DataFrame:
    """doc_id, class_id (the smallest id that links lead to, its own if none)
    and n_links (other documents at `similarity` or more) of every row.

    Null texts count as empty ones, which are copies of each other. Rows with a
    null id are left out. Repeated rows count as copies; an id that repeats with
    other texts has one row for each, with the links of that text."""
    docs = docs.where(F.col(id_col).isNotNull())
    one = [F.first(c).alias(c) for c in ("labels", "size", "first", "parity")]
    with staged_for(_sketch(docs, id_col, text_col, shingle, similarity), "sketches") as sketches:
        rows = staged(sketches.select("doc_id", "same"), "sets-of-rows")
        different = sketches.groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), *one)
        with staged_for(different.withColumn("id", F.monotonically_increasing_id()), "labelled-sets") as labelled:
            forest = staged(_forest(labelled), "forest")
            sets = staged(labelled.drop("labels"), "sets")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    depth, needed = DEPTH + 1, DEPTH
    while needed < depth:
        depth = needed
        clusters = connected_components(_matches(forest, depth), "id", "first")
        links = _verified(clusters, sets, texts, similarity, shingle)
        least = links.agg(F.min("least")).first()[0]
        # Without any link yet, pairs may be as unlike as asked for.
        needed = min(depth, prefix_length(max(similarity, least or 0.0)))

    others = _between(clusters, sets, texts, similarity, shingle).join(
        sets.select(F.col("id").alias("other"), "copies"), "other")
    links = links.select("id", "links", "root").union(others.select("id", "copies", "other"))
    members = sets.select("same", "id", "doc_id", "copies").join(connected_components(links, "id", "root"), "id", "left")
    members = members.withColumn("component", F.coalesce("component", "id"))
    classes = members.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    found = (members.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(classes, "component")
             .select("same", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return rows.join(found, "same").select("doc_id", "class_id", "n_links")
