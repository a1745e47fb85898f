"""Byte-level BPE through a sentencepiece model made from a rank file.

Every byte stands for one character, 256 code points higher. The pieces of the
model are the vocabulary's entries in these characters, scored by their
negative rank, so that sentencepiece merges in the order of the ranks. The
model is written in its wire format, with identity normalisation. Texts are
split by the pattern first and each part is encoded by itself."""

from __future__ import annotations

import base64
import struct
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.frames import text_slices

#: How the vocabularies of this kind split texts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Parts remembered in each of two generations, and the longest that is.
REMEMBERED, LONGEST = 250_000, 64


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def as_characters(raw: bytes) -> str:
    return (np.frombuffer(raw, "u1").astype("<u2") + 256).tobytes().decode("utf-16-le")


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    def varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """A sentencepiece BPE model whose piece i + 1 is the i-th token by rank;
    piece 0 is the unknown piece, which no text needs as all bytes are in."""
    pieces = [_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)]
    pieces += [_field(1, as_characters(token).encode()) + _field(2, -float(rank)) + _field(3, 1)
               for token, rank in sorted(ranks.items(), key=lambda x: x[1])]
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, 0)  # BPE, size, id of the unknown piece
    trainer += b"".join(_field(n, (1 << 64) - 1) for n in (41, 42, 43))  # no begin, end or padding piece
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, x) for x in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    def __init__(self, path: str):
        import sentencepiece

        ranks = read_ranks(path)
        if any(bytes([b]) not in ranks for b in range(256)):
            raise ValueError(f"{path} lacks single bytes")
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.ids = np.array(sorted(ranks.values()), "<u4")
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        # A part that is a token itself needs no merges.
        self.whole = {token.decode(): struct.pack("<I", rank) for token, rank in ranks.items() if _is_text(token)}
        self.known, self.older = dict(self.whole), {}

    def _merge(self, parts: list[str]) -> dict[str, bytes]:
        raw = [x.encode() for x in parts]
        text, ends = as_characters(b"".join(raw)), np.cumsum([len(x) for x in raw]).tolist()
        merged = self.model.encode([text[a:b] for a, b in zip([0, *ends], ends)], num_threads=1) if parts else []
        sizes = [4 * len(x) for x in merged]
        ids = self.ids[np.fromiter(chain.from_iterable(merged), np.int64, sum(sizes) // 4) - 1].tobytes()
        ends = np.cumsum(sizes).tolist()
        return {part: ids[a:b] for part, a, b in zip(parts, [0, *ends], ends)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [self.split(x) for x in texts]
        new = set().union(*parts)
        if len(self.known) > REMEMBERED:
            self.known, self.older = dict(self.whole), self.known
        self.known.update([(x, self.older[x]) for x in new.difference(self.known) if x in self.older])
        found = self._merge(list(new.difference(self.known)))
        self.known.update(found)
        ids = [b"".join(map(self.known.__getitem__, x)) for x in parts]
        for part in (x for x in found if len(x) > LONGEST):
            del self.known[part]
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The codec of this process, kept between tasks."""
    return ByteBpe(path)


def encode_texts(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and `ids` (little-endian unsigned 32-bit) of each row. Null and
    empty texts have no ids."""
    def encode(batches):
        codec = byte_bpe(rank_file)
        for some in text_slices(batches, 1):
            ids = codec.encode([x or "" for x in some.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays([some.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add to rows of doc_id and ids the `decoded` bytes."""
    def decode(batches):
        codec = byte_bpe(rank_file)
        for some in text_slices(batches, 1):
            raw = [codec.decode(x) for x in some.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(raw, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")
