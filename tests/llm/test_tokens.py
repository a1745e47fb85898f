"""Packing, token files and byte-level BPE against the tokenizer libraries."""

import os
import zlib

import numpy as np

from sluice.llm.byte_bpe import PATTERN, decode_ids, encode_texts, read_ranks
from sluice.llm.packing import pack_documents, packed_sequences
from sluice.llm.token_files import read_token_files, write_token_files
from sluice.llm.tokens import TextEncoder
from sluice.session import fresh_dir
from tests.llm.corpus import documents, texts

FOLDER = os.environ["TOKENIZER_DIR"]
FILE = os.path.join(FOLDER, "byte_bpe_50k.json")


def plain_ids(rows, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return {3 * i + 1: [*tokenizer.encode(x or "", add_special_tokens=False).ids, end] for i, x in enumerate(rows)}


def test_white_space_keeps_the_ids_of_whole_texts():
    rows = ["Name\tAge\nAnn\t31\n\n", "a\tb\n\n\nc\td", "a\u00a0b  c", "\na\tb", "a\tb ", "a b\nc", " ", "", None]
    found = [np.frombuffer(x, "<u4").tolist() for x in TextEncoder(FILE)(rows)]
    assert found == [x[:-1] for x in plain_ids(rows, 0).values()]


def test_packing_covers_each_id_once(spark):
    ids = plain_ids(texts(), 1)
    pieces = pack_documents(documents(spark), FILE, length=256)
    rows = pieces.orderBy("doc_id", "start").collect()
    joined, fill = {}, {}
    for r in rows:
        own = np.frombuffer(r.ids, "<u4").tolist()
        assert len(own) == r.length and r.start == len(joined.get(r.doc_id, [])) and r.doc_tokens == len(ids[r.doc_id])
        joined.setdefault(r.doc_id, []).extend(own)
        fill.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert joined == ids
    for k, parts in fill.items():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] == 256 or k == max(fill)
    assert sorted(fill) == list(range(len(fill)))
    whole = packed_sequences(pieces, 256, pad_id=9).orderBy("sequence_id").collect()
    assert {len(r.ids) for r in whole} == {1024}
    assert sum(r.n_tokens for r in whole) == sum(map(len, ids.values()))
    assert np.frombuffer(whole[-1].ids, "<u4")[whole[-1].n_tokens:].tolist() == [9] * (256 - whole[-1].n_tokens)


def test_token_files_hold_documents_in_order(spark):
    ids = plain_ids(texts(), 2)
    write_token_files(documents(spark), folder := fresh_dir(spark, "tokens"), FILE)
    start = 0
    for r in read_token_files(spark, folder).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens) == (start, len(ids[r.doc_id]))
        assert zlib.crc32(r.ids) == zlib.crc32(np.array(ids[r.doc_id], "<u4").tobytes())
        start += r.n_tokens
    assert start == sum(map(len, ids.values()))


def test_token_files_hold_rows_without_id_first(spark):
    rows = [(5, "b"), (None, "a b c"), (-7, "a"), (None, None)]
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), folder := fresh_dir(spark, "tokens"), FILE)
    found = read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, -7, 5] and [r.n_tokens for r in found] == [1, 4, 2, 2]


def test_no_documents_no_tokens(spark):
    none = documents(spark, [])
    assert pack_documents(none, FILE).count() == 0
    write_token_files(none, folder := fresh_dir(spark, "tokens"), FILE)
    assert read_token_files(spark, folder).count() == 0


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    import tiktoken

    ranks = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})
    rows = [*texts(), *("".join(map(chr, range(a, a + 512))) for a in range(0, 0x3000, 512)), "<|endoftext|> don't we'LL"]
    found = decode_ids(encode_texts(documents(spark, rows), ranks), ranks).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[(r.doc_id - 1) // 3] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_words_are_encoded_once_whatever_marks_follow():
    encoder = TextEncoder(FILE)
    rows = ["A plain word, then", "a word### then word&&&. word*** 'word' it's' word!?\nword... x1## --", "word  word%%%\n\n word$$$ ", None, "one"]
    whole = [x[:-1] for x in plain_ids(rows, 0).values()]
    sent, encode = [], encoder._encode
    encoder._encode = lambda pieces: sent.extend(pieces) or encode(pieces)
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder(rows)] == whole
    assert sent.count("word") == 1 and not {"word###", "word&&&.", "word***", "word!?"} & set(sent)
