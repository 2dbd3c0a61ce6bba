"""Token files and packing against the tokenizer itself."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from paddock.llm import packing, token_files, tokens
from paddock.llm.queries import byte_bpe

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")

TEXTS = ["", None, " ", "a  b \n c", "one two\nthree  \n four", "x y 　z é ü", "<|endoftext|> it's 12 %%", "one<|endoftext|>two <|endoftext|>. <|endoftext|>", "end. \"So,\" it's... don't;no (a-b)/c?! é.", ".", "x.\n\ny . z-", "word " * 3000, "same", "same"]


def expected(text):
    tokenizer = Tokenizer.from_file(byte_bpe())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_batches_give_the_ids_of_whole_texts():
    ids, at = tokens.BatchEncoder(byte_bpe()).encode(TEXTS)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [expected(text) for text in TEXTS]


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 5000])
def test_payload_round_trip(n):
    rng = np.random.default_rng(n)
    ids = np.where(rng.random(n) < 0.05, rng.integers(0, 2**32, n), rng.integers(0, 900, n)).astype(np.uint32)
    payload = token_files.pack(ids)
    assert np.array_equal(token_files.unpack(payload), ids)
    assert np.array_equal(token_files.unpack(payload, n // 3, n // 2), ids[n // 3 : n // 2])


def test_token_files_keep_every_document_in_order(spark, documents, tmp_path):
    rows = [(i * 3, text) for i, text in enumerate(TEXTS)] + [(None, "no id"), (3, "again")]
    token_files.write_token_files(documents(rows), str(tmp_path / "ids"), byte_bpe(), end_id=0)
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert sorted((r.doc_id is not None, r.doc_id, bytes(r.ids)) for r in found) == sorted(
        (i is not None, i, np.array([*expected(text), 0], "<u4").tobytes()) for i, text in rows
    )
    assert [r.start for r in found] == np.cumsum([0, *[len(r.ids) // 4 for r in found]])[:-1].tolist()
    assert [r.doc_id for r in found][1:] == sorted(i for i, _ in rows if i is not None)


def test_empty_table(spark, documents, tmp_path):
    token_files.write_token_files(documents([]), str(tmp_path / "ids"), byte_bpe())
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
    assert packing.pack_documents(spark, documents([]), byte_bpe()).count() == 0


def test_best_fit_takes_the_fullest_bin_with_room():
    bins = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1]


def test_packed_pieces_hold_the_documents(spark, documents):
    rows = [(i, text) for i, text in enumerate(TEXTS)]
    pieces = packing.pack_documents(spark, documents(rows), byte_bpe(), size=64, end_id=2).collect()
    for i, text in rows:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert b"".join(bytes(p.ids) for p in own) == np.array([*expected(text), 2], "<u4").tobytes()
        assert all(len(p.ids) == 256 for p in own[1:])
    by_sequence = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == by_sequence.get(p.sequence_id, 0)
        by_sequence[p.sequence_id] = p.offset + len(p.ids) // 4
    assert max(by_sequence.values()) <= 64
