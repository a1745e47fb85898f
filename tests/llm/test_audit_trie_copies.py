"""Filter audit, conversation trie and exact duplicates against plain readings."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from sluice.llm.conversation_trie import Parentheses, conversation_trie
from sluice.llm.exact_dedup import exact_duplicates
from sluice.llm.filter_audit import FILTERS, audit_filters, failure_cells
from tests.llm.corpus import documents, texts

WORD = r"[^\x20\x09-\x0D]+"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# --- exact duplicates

COPIES = ["a b", " a b", "a  b", "a\t\nb", "a b", None, "", " ", "\n\r\x0b", "a\x1cb", "a b", "A b", "x" * 50_000] * 2


@pytest.mark.parametrize("table_bytes", [1 << 26, 3_000])
def test_exact_duplicates_equal_brute_force(spark, table_bytes):
    rows = {3 * i + 1: re.sub(r"[\x20\x09-\x0D]+", " ", x or "") for i, x in enumerate(COPIES + texts())}
    groups = defaultdict(list)
    for i, x in rows.items():
        groups[x].append(i)
    found = exact_duplicates(documents(spark, COPIES + texts()), table_bytes=table_bytes).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == {
        i: (min(groups[x]), len(groups[x]), i == min(groups[x]), sha(x)) for i, x in rows.items()}
    assert len(found) == len(rows) and all(r["shard"] == "own" for r in found)


def test_exact_duplicates_keep_one_of_repeated_and_null_ids(spark):
    rows = [(None, "a"), (2, "a"), (2, "a"), (3, "b"), (None, "c"), (None, "c"), (3, None)]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, text string, row int, leader int, kept int")
    found = [(r.text, r.doc_id, r.keep_id, r.group_size) for r in exact_duplicates(docs.repartition(4)).where("kept").collect()]
    assert sorted(found, key=str) == sorted([("a", 2, 2, 3), ("b", 3, 3, 1), ("c", None, None, 2), (None, 3, 3, 1)], key=str)
    assert exact_duplicates(docs.limit(0)).count() == 0


# --- filter audit

def failures(rows):
    """Failed filters of (id, text, part), each rule as it is written."""
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, part in rows:
        text = text or ""
        words = re.findall(WORD, text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": first[text] < i}
        yield i, part or "", {x for x, y in failed.items() if y}


def plain_audit(rows, good, toxic):
    out, taken = {}, defaultdict(int)
    found = list(failures(rows))
    for part in {p for _, p, _ in found}:
        for order in permutations(FILTERS):
            left = {i: f for i, p, f in found if p == part}
            for step, x in enumerate(order, 1):
                failing = {i for i, p, f in found if p == part and x in f}
                gone = {i for i in left if x in left[i]}
                left = {i: f for i, f in left.items() if i not in gone}
                taken[part, x] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(failing) - len(gone), sum(f == {x} for _, p, f in found if p == part),
                    len(gone & good), len(gone & toxic)]
    return {k: (*v, taken[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_running_every_order(spark):
    rng = random.Random(3)
    extra = ["", "SHOUT " * 300, "same text # " * 120, " ".join(map(str, range(250))), " ".join(map(str, range(250))) + " $"]
    rows = [(i, x, rng.choice(["en", "de", None, ""])) for i, x in enumerate(texts() + [rng.choice(extra) for _ in range(60)])]
    ids = [i for i, *_ in rows]
    good, toxic = set(rng.sample(ids, 40)), set(rng.sample(ids, 20))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, failed int").repartition(5)
    labels = spark.createDataFrame([(i, int(i in good), int(i in toxic)) for i in ids[::-1] + ids[:9]] + [(None, 1, 1), (999, 1, None)],
                                   "doc_id long, quality int, toxic int")
    found = audit_filters(failure_cells(docs, labels), FILTERS).collect()
    assert len(found) == 3 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == plain_audit(rows, good, toxic)
    assert audit_filters(failure_cells(docs.limit(0), labels), FILTERS).count() == 0


def test_repeated_and_null_ids_in_the_audit(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", "y"), (None, "a", "y"), (None, "b", "y"), (None, "b", "y")],
                                 "doc_id long, text string, lang string")
    cells = failure_cells(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).where("n > 0").collect()
    assert {(r.part, r.failed >= 16): r.n for r in cells} == {("x", False): 2, ("y", True): 2, ("y", False): 2}


# --- conversation trie

def plain_trie(convs):
    members, after = defaultdict(list), defaultdict(set)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            after[node[:-1]].add(node)
    leaves, saved, out = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        inside, below = members[node], after[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = (len(inside) - 1) * (len(node[-1][1].encode()) if node else 0) + sum(saved[x] for x in below)
        ends = sorted(c for c in inside if len(convs[c]) == len(node))
        out.add((min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside), len(below), leaves[node],
                 saved[node], sha(",".join(map(str, ends)))))
    return out


@pytest.mark.parametrize("shard_turns", [1 << 18, 50, 5])
def test_trie_equals_brute_force(spark, shard_turns):
    """Made-up turns of one or two syllables, so that many conversations agree."""
    rng = random.Random(shard_turns)
    turn = lambda: (rng.choice(["user", "bot"]), rng.choice(["é", "bb", "ccc"]) * rng.randint(1, 2))
    convs = {c: [turn() for _ in range(rng.choice([0, 1, 2, 3, 7, 30]))] for c in rng.sample(range(10 ** 6), 70)}
    ids = list(convs)
    for a, b in zip(ids[:20], ids[20:40]):
        convs[a] = convs[b] + convs[a][:2]
    for a in ids[40:50]:
        convs[a] = convs[ids[51]]
    convs[ids[0]] = [("user", "x" * 50_000)] + [("bot", "")] * 500
    rows = [(c, i or None, r, t or None, "own") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", "own")],
                                  "conv_id long, turn long, role string, text string, row string")
    found = conversation_trie(turns, spark.createDataFrame([(c,) for c in ids], "conv_id long"), shard_turns).collect()
    want = plain_trie(convs)
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_trie_of_repeated_rows_and_of_nothing(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")],
                                  "conv_id long, turn long, role string, text string")
    assert {(r.conv_id, r.depth, r.n_convs) for r in conversation_trie(turns).collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
    assert conversation_trie(turns.limit(0)).count() == 0


def test_closing_parentheses():
    rng, bits, deep = random.Random(1), [], 0
    while len(bits) < 3000 or deep:
        up = deep == 0 or (len(bits) < 3000 and rng.random() < 0.55)
        bits.append(up)
        deep += 1 if up else -1
    stack, close = [], {}
    for i, up in enumerate(bits):
        if up:
            stack.append(i)
        else:
            close[stack.pop()] = i
    at = np.flatnonzero(bits)
    # One pair around all, as a trie has one root.
    assert (Parentheses(np.array([True, *bits, False])).find_close(at + 1) == np.array([close[i] for i in at]) + 1).all()
