"""Made-up texts for the tests of this folder: copies, near copies, shared lines
and passages, and rows with nulls, nothing, odd characters or very long texts."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, spans string"


def texts(seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ñe", "tu", "s", "r"]) for _ in range(rng.randint(1, 4)))
    line = lambda n: " ".join(word() for _ in range(n))
    passage, shared = line(60), "  This line stands in MANY documents. "
    out = []
    for i in range(40):
        text = "\n".join([line(rng.randint(3, 50)) for _ in range(rng.randint(1, 6))])
        if i % 4 == 1:
            text = f"{text}\n{shared.lower() if i % 3 else shared}\n{line(9)}"
        if i % 5 == 2:
            text = text[:len(text) // 2] + passage + text[len(text) // 2:]
        out.append(text)
    out += out[:6] + [out[3]] * 5
    for i in range(8):  # one word differs
        words = out[7].split(" ")
        words[rng.randrange(len(words))] = "other"
        out.append(" ".join(words))
    return out + [None, "", " ", "\n\n", "of " * 300, "ab" * 400, "x" * 20_000, "é　ñ\x00 \x1c\x85 \U0001F600 a  b \n\n c ", line(8000)]


def documents(spark, rows=None):
    """A table of documents with extra columns whose names operators use."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame(
        [(3 * i + 1, x, ["en", "de", None][i % 3], f"src{i % 5}", len(x or ""), "own", None) for i, x in enumerate(rows)],
        SCHEMA).repartition(5)
