"""Token counts, packing and token files, against the tokenizers library called text by text."""

import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from varweave.llm.packing import pack
from varweave.llm.token_counts import count_tokens, safe_parts
from varweave.llm.token_files import Codes, encode_codes, read_token_files, write_token_files
from varweave.llm.tokens import IdEncoder, tokenizer_file


@pytest.fixture(scope="module")
def expected(odd_docs):
    library = Tokenizer.from_file(tokenizer_file())
    return {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in odd_docs.collect()}


def test_encoder_gives_the_library_ids(odd_docs, expected):
    encoder = IdEncoder(tokenizer_file())
    assert encoder.fast is not None
    assert all(encoder.encode(r.text or "").tolist() == expected[r.doc_id] for r in odd_docs.collect())


def test_counts(odd_docs, expected):
    rows = count_tokens(odd_docs, tokenizer_file(), limit=100).collect()
    assert len(rows) == odd_docs.count()
    size = {r.doc_id: len((r.text or "").encode()) for r in odd_docs.collect()}
    assert all((r.n_tokens, r.n_bytes, r.over_limit) == (len(expected[r.doc_id]), size[r.doc_id], len(expected[r.doc_id]) > 100) for r in rows)


@pytest.mark.parametrize("text", ["a b  c \n d e's  " * 40, "x" * 300, " lead", ""])
def test_parts_of_long_texts_add_up(text):
    library = Tokenizer.from_file(tokenizer_file())
    parts = safe_parts(text, 10)
    assert "".join(parts) == text
    assert sum(len(library.encode(p).ids) for p in parts) == len(library.encode(text).ids)


def test_packing_loses_no_id(odd_docs, expected):
    pieces = pack(odd_docs, tokenizer_file(), end_id=1, length=64).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append(p)
        ids = [*expected[p.doc_id], 1]
        assert p.doc_tokens == len(ids)
        assert list(struct.unpack(f"<{p.length}I", p.ids)) == ids[p.start : p.start + p.length]
    assert sum(p.length for p in pieces) == sum(len(expected[r.doc_id]) + 1 for r in odd_docs.collect())
    for k, own in sequences.items():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == 64 or k == max(sequences)


def test_token_files_read_back(spark, odd_docs, expected, tmp_path):
    docs = odd_docs.dropDuplicates(["doc_id"])
    write_token_files(docs, tokenizer_file(), str(tmp_path / "ids"), end_id=2)
    start = 0
    rows = sorted(read_token_files(spark, str(tmp_path / "ids")).collect())
    assert len(rows) == docs.count()
    for r in rows:
        ids = [*expected[r.doc_id], 2]
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_any_code_can_be_read_alone():
    ids = np.random.default_rng(1).choice([0, 3, 255, 256, 50256, 70000, 2**32 - 1], 3000).astype(np.uint32)
    codes = Codes(encode_codes(ids))
    assert [codes[i] for i in range(0, 3000, 7)] == ids[::7].tolist()
    assert all(codes.span(a, b).tolist() == ids[a:b].tolist() for a, b in [(0, 3000), (511, 513), (777, 2222), (5, 5), (2999, 3000)])
    assert len(Codes(encode_codes(ids[:0]))) == 0


def test_empty_table(odd_docs, spark, tmp_path):
    none = odd_docs.limit(0)
    assert count_tokens(none, tokenizer_file()).count() == pack(none, tokenizer_file()).count() == 0
    write_token_files(none, tokenizer_file(), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
