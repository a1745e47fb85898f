"""The trie of all turns that conversations begin with.

Each distinct conversation is a sequence of turn digests. The sequences are sorted
and cut into shards, and each shard writes its part of the trie as balanced
parentheses. The closing one of a node, found with the least and largest excess of
whole blocks, delimits its subtree, so that counts of leaves, conversations and
bytes are differences of running sums. Nodes on the path where one shard ends and
the next begins lie in both; their counts are added up at the end."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.llm.frames import staged

BLOCK = 64
NOBODY = np.iinfo(np.int64).max


class Parentheses:
    """Balanced parentheses, given as booleans that are true where a node opens."""

    def __init__(self, opens: np.ndarray):
        excess = np.cumsum(np.where(opens, 1, -1), dtype=np.int32)
        self.excess = np.concatenate([excess, np.full(-len(excess) % BLOCK, excess[-1] + 1, np.int32)]).reshape(-1, BLOCK)
        self.least, self.most = self.excess.min(1), self.excess.max(1)

    def find_close(self, opened: np.ndarray) -> np.ndarray:
        """Where the nodes that open at the given places close."""
        parts = np.array_split(opened, len(opened) // 65536 + 1)
        return np.concatenate([self._find_close(x) for x in parts])

    def _find_close(self, opened: np.ndarray) -> np.ndarray:
        block, place = np.divmod(opened, BLOCK)
        wanted = self.excess[block, place] - 1
        hit = (self.excess[block] == wanted[:, None]) & (np.arange(BLOCK) > place[:, None])
        far = np.flatnonzero(~hit.any(1))
        ahead = far
        while len(ahead):
            block[ahead] += 1
            at = block[ahead]
            ahead = ahead[(self.least[at] > wanted[ahead]) | (self.most[at] < wanted[ahead])]
        hit[far] = self.excess[block[far]] == wanted[far, None]
        return block * BLOCK + hit.argmax(1)


def least_in_ranges(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of values[first..last] for each pair, from minima of all spans
    whose length is a power of two."""
    level = np.frexp(last - first + 1)[1] - 1
    out = np.empty(len(first), values.dtype)
    for k in range(int(level.max(initial=0)) + 1):
        here = level == k
        out[here] = np.minimum(values[first[here]], values[last[here] - (1 << k) + 1])
        values = np.minimum(values[:-(1 << k)], values[1 << k:]) if len(values) > 1 << k else values
    return out


NODE = [("spine", pa.binary()), ("parent_spine", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
        ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())]


def shard_nodes(shard: pa.Table) -> pa.Table:
    """Nodes of one shard's sequences. A row whose `n` is 0 is the last sequence of
    the shard before. Nodes that other shards may share have a `spine` key."""
    shard = shard.sort_by("row")
    keys, sizes = (shard[x].to_pylist() for x in ("key", "sizes"))
    n, first = shard["n"].to_numpy(), shard["first"].to_numpy()
    path, parents, opened, closed, ends, starts = [0], [-1], [], [], [], []
    before, deep = [], 0
    for key in keys:
        # Two longs make up the digest of a turn.
        common, limit = 0, min(len(before), len(key))
        while common < limit and before[common] == key[common]:
            common += 1
        common //= 2
        start, new = len(parents), len(key) // 2 - common
        closed.append(deep - common)
        opened.append(new)
        starts.append(common)
        if new:
            parents += [path[common], *range(start, start + new - 1)]
        path[common + 1:] = range(start, start + new)
        ends.append(path[-1])
        before, deep = key, len(key) // 2
    turns = np.stack([closed, opened], 1).ravel()
    bits = np.concatenate([[True], np.repeat(np.tile([False, True], len(keys)), turns), np.zeros(deep + 1, bool)])
    parents, ends = np.array(parents), np.array(ends)
    depth = np.concatenate([[0], *(np.arange(a, a + b) + 1 for a, b in zip(starts, opened))]).astype(np.int64)
    size = np.concatenate([[0], *(x[a:] for x, a in zip(sizes, starts))]).astype(np.int64)
    through = np.concatenate([[0], *(np.cumsum(x)[a:] for x, a in zip(sizes, starts))]).astype(np.int64)

    tree, places = Parentheses(bits), np.flatnonzero(bits)
    last = np.cumsum(bits)[tree.find_close(places)] - 1
    nodes = np.arange(len(parents))
    below = lambda values: (sums := np.concatenate([[0], np.cumsum(values)]))[last + 1] - sums[nodes]
    known = 0 if n[0] else 1 + opened[0]  # nodes of the shard before, counted there
    new = nodes >= known

    members, weight, lowest = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64), np.full(len(nodes), NOBODY)
    members[ends] = n
    weight[ends] = n * np.array([sum(x) for x in sizes])
    lowest[ends] = first
    leaf = (~bits[places + 1]).astype(np.int64)
    if known:
        leaf[ends[0]] -= 1
    n_convs = below(members)
    # Bytes of all conversations from this turn on, less those of each distinct turn.
    saved = below(weight) - n_convs * (through - size) - below(np.where(new, size, 0))
    children = np.bincount(parents[new & (nodes > 0)], minlength=len(nodes))
    conv = least_in_ranges(lowest, nodes, last)

    spine = np.full(len(nodes), None)
    for row in (0, len(keys) - 1):
        state, line, node = hashlib.blake2b(digest_size=16), [], ends[row]
        while node > 0:
            line.append(node)
            node = parents[node]
        spine[0] = b""
        for at, node in enumerate(reversed(line)):
            state.update(np.array(keys[row][2 * at:2 * at + 2], np.int64).tobytes())
            spine[node] = state.digest()
    digest = np.full(len(nodes), None)
    digest[ends] = shard["ends_sha256"].to_pylist()
    of_parent = np.where(parents < 0, None, spine[parents])
    whole = np.equal(of_parent, None) & (parents >= 0)
    columns = [spine, of_parent, depth, conv, pa.array(conv[parents], mask=~whole), n_convs, children, below(leaf), saved, digest]
    table = pa.table([x if isinstance(x, pa.Array) else pa.array(x, t) for x, (_, t) in zip(columns, NODE)], names=[x for x, _ in NODE])
    return table.filter(pa.array(n_convs > 0))


def joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of one sequence (a, b) in sorted rows (a, b, conv_id): number, smallest
    id and all ids as text, in pieces of a batch at most."""
    for batch in batches:
        a, b, ids = (x.to_numpy() for x in batch.columns)
        start = np.flatnonzero(np.diff(a, prepend=a[:1] - 1) | np.diff(b, prepend=b[:1]))
        stop = np.append(start[1:], len(ids))[:len(start)]
        texts = [",".join(map(str, ids[i:k].tolist())) for i, k in zip(start, stop)]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(x[start]) for x in (a, b, ids)), pa.array(stop - start), pa.array(texts, pa.string())],
            ["a", "b", "first", "n", "ids"])


def digested_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of each sequence, in order, as one SHA-256 digest. Only the state
    of the digest is held, however many conversations are equal."""
    sequence = None
    names = ["first", "n", "ends_sha256"]
    for batch in batches:
        done = []
        for a, b, first, n, ids in zip(*(x.to_pylist() for x in batch.columns)):
            if sequence == (a, b):
                state.update(b"," + ids.encode())
                total += n
                continue
            if sequence:
                done.append((smallest, total, state.hexdigest()))
            sequence, smallest, total, state = (a, b), first, n, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names)
    if sequence:
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (smallest, total, state.hexdigest())], names)


def sequences(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, key, sizes): two longs of digest and the UTF-8 bytes of each turn."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    turn = F.struct("turn", role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                    F.octet_length(text).cast("long").alias("size"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if ids is not None:
        rows = rows.union(ids.select(F.col("conv_id").cast("long"), F.lit(None)))
    # collect_list leaves out the nulls of conversations without turns.
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("t"))
            .select("conv_id", F.flatten(F.transform("t", lambda x: F.array(x["a"], x["b"]))).alias("key"), F.col("t.size").alias("sizes")))


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None, shard_turns: int = 1 << 18) -> DataFrame:
    """One row for each distinct run of turns (role, text) that conversations begin
    with, from the empty one at depth 0.

    `turns` has conv_id, turn, role and text; other columns don't matter. Turns are
    ordered by `turn`, null first, then by role; null roles and texts are empty. A
    repeated row is one more turn, rows without conv_id belong to no conversation.
    `ids` (conv_id) may name conversations without turns. No conversations, no rows.

    conv_id: smallest conversation that begins so; parent_conv_id: that of the run
    without its last turn; n_convs: conversations that begin so; n_children: ways in
    which it goes on; n_leaves: ways in which it ends for good; saved_tokens: bytes
    that storing each turn of the subtree once saves; ends_sha256: digest of the ids
    of conversations that end here, joined by commas.

    A shard holds about `shard_turns` turns, and always whole conversations, 24 bytes
    a turn. Equal conversations are one row before they are sorted."""
    convs = staged(sequences(turns, ids), "sequences")
    hashed = convs.select(F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"), "conv_id")
    pieces = hashed.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(
        joined_ids, "a long, b long, first long, n long, ids string")
    equal = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(
        digested_ids, "first long, n long, ends_sha256 string")
    distinct = convs.join(equal, F.col("conv_id") == F.col("first")).drop("conv_id")

    total = convs.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranged = distinct.repartitionByRange(math.ceil(total / shard_turns) or 1, "key").sortWithinPartitions("key")
    shards = staged(ranged.select("*", F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("row")), "shards")
    # One row a shard: its last sequence goes to the next one.
    ends = shards.groupBy("shard").agg(F.max_by(F.struct("key", "sizes"), "row").alias("end"))
    ends = ends.select("shard", F.lag("end").over(Window.orderBy("shard")).alias("end")).where("end is not null")
    before = ends.select("end.key", "end.sizes", F.lit(int(NOBODY)).cast("long").alias("first"), F.lit(0).cast("long").alias("n"),
                         F.lit(None).cast("string").alias("ends_sha256"), "shard", F.lit(-1).cast("long").alias("row"))
    schema = ", ".join(f"{x} {'binary' if t == pa.binary() else 'string' if t == pa.string() else 'long'}" for x, t in NODE)
    nodes = staged(shards.unionByName(before).groupBy("shard").applyInArrow(shard_nodes, schema), "nodes")

    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    merged = staged(nodes.where("spine is not null").groupBy("spine").agg(
        F.first("parent_spine").alias("parent_spine"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.first("parent_conv_id").alias("parent_conv_id"), *(F.sum(x).alias(x) for x in counts),
        F.max("ends_sha256").alias("ends_sha256")), "spines")
    parents = merged.select(F.col("spine").alias("parent_spine"), F.col("conv_id").alias("above"))
    return nodes.where("spine is null").unionByName(merged).join(parents, "parent_spine", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *counts,
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
