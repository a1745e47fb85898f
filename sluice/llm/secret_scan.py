"""Finding secrets in texts.

An Aho-Corasick automaton finds the keywords of all kinds in one pass. Regular
expressions run only at its hits, anchored there. Tokens that carry a checksum
of their own count only if it holds. Runs of hexadecimal digits have no
keyword; they are found by a plain search."""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.frames import unused_name

KINDS = ["assign", "access", "hex", "github", "npm"]
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
GITHUB = re.compile(r"gh[opsur]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
NPM = re.compile(r"npm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def base62_checksum(value: str) -> str:
    """CRC-32 of the value as six base-62 digits, as such tokens end in."""
    n, digits = zlib.crc32(value.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        digits = BASE62[digit] + digits
    return digits


def _signed(match: re.Match) -> bool:
    return base62_checksum(match[1]) == match[2]


#: Keywords in lower case, the kind, the expression at a hit, and what a match must meet.
SCANS = [(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign", ASSIGN, lambda m: len(m[2]) >= 12),
         (("akia",), "access", ACCESS, lambda m: len(m[0]) >= 18),
         (("gho_", "ghp_", "ghs_", "ghu_", "ghr_"), "github", GITHUB, _signed),
         (("npm_",), "npm", NPM, _signed)]


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for i, (words, *_) in enumerate(SCANS):
        for word in words:
            found.add_word(word, (i, len(word) - 1))
    found.make_automaton()
    return found


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind number, end) in code points, in order. Matches of a kind
    never overlap; the leftmost counts, and one that fails its test still
    covers its place."""
    if not text:
        return []
    low = text.lower()
    if len(low) != len(text):  # one capital letter becomes two characters
        low = text.replace("İ", "I").lower()
    spans = [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
    hits = sorted((end - back, i) for end, (i, back) in _automaton().iter(low))
    covered = [0] * len(SCANS)
    for start, i in hits:
        _, kind, pattern, holds = SCANS[i]
        if start >= covered[i] and (match := pattern.match(text, start)):
            covered[i] = match.end()
            if holds(match):
                spans.append((start, KINDS.index(kind), match.end()))
    return sorted(spans)


def redact(text: str | None, spans: list[tuple[int, int, int]], mark: str) -> str | None:
    """The text with `mark` for each stretch that spans cover."""
    if not spans:
        return text
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_documents(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """Add `spans` (array of kind, start, end; code points, end exclusive) and
    the `redacted` text, in which `mark` stands for each secret. Null texts
    hold no secrets and stay null. Columns of these names are replaced."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    kind = "struct<spans: array<struct<kind: string, start: int, end: int>>, redacted: string>"

    @F.arrow_udf(kind)
    def scan(column: pa.Array) -> pa.Array:
        texts = column.to_pylist()
        found = [find_secrets(x) for x in texts]
        return pa.StructArray.from_arrays(
            [pa.array([[(KINDS[k], a, b) for a, k, b in x] for x in found], span),
             pa.array([redact(x, s, mark) for x, s in zip(texts, found)], pa.string())], ["spans", "redacted"])

    docs = docs.drop("spans", "redacted")
    name = unused_name(docs, "found")
    return docs.withColumn(name, scan(text_col)).select("*", f"{name}.spans", f"{name}.redacted").drop(name)


def joined(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
