"""Piece ids against the SentencePiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from postpulse.llm.pieces import PieceCoder, encode_documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR does not name the vocabulary files")


def texts() -> list[str]:
    rng = random.Random(1)
    letters = "abcdefghij thetionin -=_/.,\n  ABéü日本𝒳\t0123"
    out = ["", " ", "  ", " a", "a ", "hello  world", "x\ny\n\nz\tq", "日本語𝒳é", "①ﬁ", "<s>hi", "\x00a b\x00",
           "-" * 300, "=" * 77 + "abc" * 100, "a" * 20_000]
    return out + ["".join(rng.choice(letters) for _ in range(rng.choice([3, 20, 200, 1500]))) for _ in range(300)]


def test_same_as_library():
    with open(MODEL, "rb") as file:
        model = file.read()
    library, coder = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCoder(model)
    for text, ids in zip(texts(), coder.encode(texts())):
        assert ids.tolist() == library.encode(text)
        assert coder.decode(ids) == text


def test_table(spark):
    rows = [(k, t, 1) for k, t in enumerate(texts())] + [(-1, None, 1), (-1, None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, piece_ids int")
    found = encode_documents(table, MODEL)
    result = found.collect()
    assert sorted((r.doc_id, r.decoded) for r in result) == sorted((k, t or "") for k, t, _ in rows)
    assert all(r.piece_ids == [] for r in result if r.doc_id == -1)
    assert encode_documents(table.limit(0), MODEL).count() == 0
