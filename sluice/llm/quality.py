"""Quality rules whose cutoffs keep a stated share of good documents.

Every rule scores a document between 0 and 1 and rejects scores over its
cutoff. Labelled documents are dealt into two halves. The first half lays one
path for each stratum, along which the cutoffs of all rules are lowered in
turn. The second tests it: from the loosest cutoffs on, each step must show, by
the exact binomial test, that all rules together reject no more than the stated
share of good documents, and the last step before one fails is taken. As the
steps have a fixed order, the error probability is divided among strata only. A
stratum with too few labels to support a first step has no rejections."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.frames import staged, text_slices

SYMBOLS = b"#*$%&|<>"
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))
SPACE = b" \t\n\x0b\x0c\r"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RULES = ["symbol_share", "mark_share", "upper_share", "repeat_share", "dup_line_share"]
STEPS = 200


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three found twice or more."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    one = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    two = np.unique(one[:-1] * len(ids) + one[1:], return_inverse=True)[1]
    _, place, times = np.unique(two[:-1] * len(ids) + one[2:], return_inverse=True, return_counts=True)
    hit = np.zeros(len(words), bool)
    again = times[place] > 1
    for i in range(3):
        hit[i:len(words) - 2 + i] |= again
    return int(hit.sum())


def text_counts(text: str | None) -> tuple[float, ...]:
    """Values of COUNTS, then of RULES."""
    raw = (text or "").encode()
    words = raw.split()
    n_words = len(words)
    without = lambda chars: len(raw) - len(raw.translate(None, chars))
    chars = len(text or "") - without(SPACE)
    symbols, letters = without(SYMBOLS), without(LETTERS)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    dup, repeat = len(lines) - len(set(lines)), repeated_words(words)
    return (n_words, chars, symbols, dup, repeat, symbols / max(chars, 1), without(MARKS) / max(chars, 1),
            without(UPPER) / max(letters, 1), repeat / max(n_words, 1), dup / max(len(lines), 1))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            stratum_col: str = "lang") -> DataFrame:
    """doc_id, stratum ('' for null), COUNTS and RULES of whole texts."""
    names = ["doc_id", "stratum", *COUNTS, *RULES]

    def count(batches):
        for some in text_slices(batches, 2):
            rows = np.array([text_counts(x) for x in some.column(2).to_pylist()]).T
            columns = [pa.array(x.astype("i8") if i < len(COUNTS) else x) for i, x in enumerate(rows)]
            yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), *columns], names)

    return docs.select(F.col(id_col).cast("long"), F.coalesce(F.col(stratum_col).cast("string"), F.lit("")), text_col).mapInArrow(
        count, ", ".join(["doc_id long", "stratum string", *(f"{x} long" for x in COUNTS), *(f"{x} double" for x in RULES)]))


def at_most(k: int, n: int, p: float) -> float:
    """Probability of k or fewer successes in n trials."""
    i = np.arange(k + 1)
    log = np.frompyfunc(math.lgamma, 1, 1)
    terms = (math.lgamma(n + 1) - log(i + 1) - log(n - i + 1)).astype(float) + i * math.log(p) + (n - i) * math.log1p(-p)
    return float(min(1.0, np.exp(terms).sum()))


def choose_cutoffs(cells: pd.DataFrame, share: float, error: float) -> np.ndarray:
    """Cutoffs of all rules in one stratum. `cells` has the number (`n`) of
    documents by quality, half and score in each rule (0 to STEPS)."""
    scores, n, good = cells[RULES].to_numpy(), cells.n.to_numpy(), cells.quality.to_numpy() == 1
    left = cells.half.to_numpy() == 0
    test, tested = scores[good & ~left], n[good & ~left]
    # A share of good documents weighs five times that of bad ones.
    worth = np.where(good, -5 * n / max(n[good & left].sum(), 1), n / max(n[~good & left].sum(), 1))
    cutoffs = np.full(len(RULES), STEPS)
    while True:
        # What each rule gains, by cutoff from the loosest, among those not rejected yet.
        gain = np.array([np.bincount(x[left], worth[left], STEPS + 1)[::-1].cumsum() for x in scores.T])
        rule, over = np.unravel_index(gain.argmax(), gain.shape)
        if gain[rule, over] < 1e-9:
            return cutoffs / STEPS
        proposed = STEPS - 1 - over
        for step in range(cutoffs[rule] - 1, proposed - 1, -1):
            lower = np.where(np.arange(len(RULES)) == rule, step, cutoffs)
            wrong = int(tested[(test > lower).any(1)].sum())
            if at_most(wrong, int(tested.sum()), share) > error:
                return cutoffs / STEPS
            cutoffs = lower
        left &= scores[:, rule] <= proposed


def learn_cutoffs(measured: DataFrame, labels: DataFrame, false_rejections: float = 0.02,
                  error: float = 0.05) -> DataFrame:
    """One row per stratum with labels: a cutoff for each rule, so that with
    probability 1 - `error` all rules together reject at most the share
    `false_rejections` of the good documents of `measured` in every stratum.

    `labels` has doc_id and quality (1 good, 0 bad; others don't count)."""
    known = measured.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    scores = [F.ceil(F.col(x) * STEPS).cast("int").alias(x) for x in RULES]
    cells = (known.select("stratum", "quality", half.alias("half"), *scores)
             .groupBy("stratum", "quality", "half", *RULES).agg(F.count("*").alias("n")))
    level = error / max(1, known.select("stratum").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        cutoffs = choose_cutoffs(rows, false_rejections, level)
        return pd.DataFrame([{"stratum": rows.stratum.iloc[0], **dict(zip(RULES, cutoffs))}])

    return cells.groupBy("stratum").applyInPandas(
        choose, ", ".join(["stratum string", *(f"{x} double" for x in RULES)]))


def judge_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    stratum_col: str = "lang") -> DataFrame:
    """doc_id, COUNTS, RULES, base_failed and kept for every row of `docs`.

    base_failed: under 50 words, or more than half of the words repeat. Null
    texts have no words. Without labels, all that pass the base are kept. The
    rules' cutoffs are learned from documents that pass it, as only these are
    theirs to reject."""
    measured = staged(measure(docs, id_col, text_col, stratum_col), "measured")
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    cutoffs = learn_cutoffs(measured.where(~failed), labels)
    cutoffs = cutoffs.select("stratum", F.struct(*RULES).alias("cutoff"))
    over = F.lit(False)
    for rule in RULES:
        over |= F.coalesce(F.col(rule) > F.col(f"cutoff.{rule}"), F.lit(False))
    return (measured.join(cutoffs, "stratum", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & ~over).drop("cutoff", "stratum"))
