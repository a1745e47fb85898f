"""Encoding whole texts with a byte-level BPE tokenizer file.

A byte-level tokenizer starts a new piece at every space that a character
other than white space follows, at a single line break, and at a mark behind a
letter. Texts are therefore cut there and each different piece is encoded once
and remembered; joined ids equal those of the whole text. Arrow finds the different
pieces of many texts and puts their ids in place."""

from __future__ import annotations

import json
import os
import re
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = re.compile(r" (?=\S)")
#: Pieces remembered in each of two generations, and the longest that is.
REMEMBERED, LONGEST = 600_000, 64
#: Different runs of marks remembered.
RUNS = 10_000


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        if (split.get("type") != "ByteLevel" or not split.get("use_regex", True)
                or split.get("add_prefix_space") or spec.get("normalizer")
                or any(not x["special"] for x in spec.get("added_tokens", []))):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        # A byte-level token has one character for each byte.
        self.n_bytes = np.array([len(self.tokenizer.id_to_token(i) or "")
                                 for i in range(self.vocabulary_size)])
        self.marks: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _encode(self, pieces: list[str]) -> dict[str, bytes]:
        """Ids of each piece, with a space before it unless it starts with a
        line break. Many pieces go through the tokenizer as one text, whose
        ids are dealt out by their bytes."""
        found = {}
        pieces.sort(key=lambda x: x[:1] != "\n")  # others may end in white space
        groups = [pieces[i:i + 500] for i in range(0, len(pieces), 500)]
        spaced = [[x if x[:1] == "\n" else f" {x}" for x in some] for some in groups]
        encoded = self.tokenizer.encode_batch_fast(["".join(x) for x in spaced], add_special_tokens=False)
        for some, texts, one in zip(groups, spaced, encoded):
            ids = np.array(one.ids, "<u4")
            ends = np.cumsum([len(x.encode()) for x in texts])
            cuts = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1
            raw, start = ids.tobytes(), 0
            for piece, cut in zip(some, (4 * cuts).tolist()):
                found[piece] = raw[start:cut]
                start = cut
        return found

    def _learn(self, pieces: set[str]) -> list[str]:
        """Make all pieces known; returns the new ones."""
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        self.known.update([(x, self.older[x]) for x in pieces.difference(self.known) if x in self.older])
        new = pieces.difference(self.known)
        # Marks behind a letter are encoded by themselves.
        stems = {x: x.rstrip(string.punctuation) for x in new if x[-1:] in string.punctuation}
        marked = {x: stem for x, stem in stems.items() if stem[-1:].isalpha()}
        found = self._encode(list(new.difference(marked).union(x for x in marked.values() if x not in self.known)))
        if len(self.marks) > RUNS:
            self.marks = {}
        for piece, stem in marked.items():
            run = piece[len(stem):]
            if run not in self.marks:
                self.marks[run] = self._ids(run).tobytes()
            found[piece] = (found.get(stem) or self.known[stem]) + self.marks[run]
        self.known.update(found)
        return list(found)

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        """One value per text; null counts as empty."""
        firsts, even, others = [], [], {}
        for i, text in enumerate(texts):
            text, rest = text or "", None
            # Even: one space or line break between words and no other white space.
            if text.replace("\n", " ") == " ".join(text.split()):
                first, cut, rest = text.replace("\n", " \n").partition(" ")
                rest = rest if cut else None
            else:
                first, *others[i] = CUT.split(text)
            firsts.append(first)
            even.append(rest)
        ids = [self._ids(x).tobytes() for x in firsts]
        uneven = pa.array(others.values(), pa.list_(pa.string()))
        pieces = pa.concat_arrays([pc.split_pattern(pa.array(even, pa.string()), " "), uneven])
        every = pieces.flatten().dictionary_encode()
        different = every.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = self._learn(set(different))
        placed = pa.array([self.known[x] for x in different], pa.large_binary()).take(every.indices)
        if len(placed):
            ends = np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy())
            ends = np.frombuffer(placed.buffers()[1], "i8")[np.concatenate([[0], ends])].tolist()
            raw = memoryview(placed.buffers()[2])
            for i, start, end in zip([*range(len(texts)), *others], ends, ends[1:]):
                ids[i] += raw[start:end]
        for piece in new:
            if len(piece) > LONGEST:
                del self.known[piece]
        return ids


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of this process, kept between tasks."""
    return TextEncoder(path)
