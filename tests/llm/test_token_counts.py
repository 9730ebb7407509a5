"""Token counts after edits against encoding the edited text."""

from __future__ import annotations

import os
import random

import pytest

from postpulse.llm.token_counts import (PartCounter, TokenTree, count_table, counts_after_redaction, edit_count_table,
                                        token_counts)

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR does not name the vocabulary files")


def test_edits_match_encoding_again():
    with open(RANKS, "rb") as file:
        counter = PartCounter(file.read())
    rng = random.Random(3)
    pieces = ["word", " the", "  ", "\n", " \n\n ", "'s", "'", "12", " 7", "é", "日本", "!?", " x", "ing", "𝒳", "\t"]
    text_of = lambda n: "".join(rng.choice(pieces) for _ in range(n))
    for size in [0, 1, 3, 10, 100, 1000] * 40:
        text = text_of(size)
        tree = TokenTree(text, counter)
        for _ in range(6):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 0, 1, 5, 50]))
            new = text_of(rng.choice([0, 1, 2, 20]))
            text = text[:start] + new + text[end:]
            tree.replace(start, end, new)
            assert "".join(part for parts, _ in tree.blocks for part in parts) == text
            assert tree.tokens == len(counter.encoding.encode_ordinary(text))


def test_few_parts_are_encoded_again():
    with open(RANKS, "rb") as file:
        counter = PartCounter(file.read())
    tree = TokenTree("some words " * 20_000, counter)
    before = tree.encoded
    tree.replace(100_000, 100_004, "other")
    assert tree.encoded - before < 20


def test_table(spark):
    rows = [(1, "write to a@b.co or c@d.ef now"), (2, None), (3, ""), (4, "no address"), (4, "no address")]
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n_tokens int")
    found = sorted(tuple(r)[:3] for r in counts_after_redaction(table, "[a-z]+@[a-z.]+", "<email>", RANKS).collect())
    with open(RANKS, "rb") as file:
        count = lambda text, encoding=PartCounter(file.read()).encoding: len(encoding.encode_ordinary(text))
    assert found == [(1, count(rows[0][1]), count("write to <email> or <email> now")), (2, 0, 0), (3, 0, 0),
                     *[(4, count("no address"), count("no address"))] * 2]
    assert token_counts(table.limit(0), RANKS).count() == 0


def test_stored_counts_follow_rounds_of_edits(spark, tmp_path):
    """Texts and edits made up for the test; each round starts from the table that the last one wrote."""
    with open(RANKS, "rb") as file:
        encode = PartCounter(file.read()).encoding.encode_ordinary
    rng = random.Random(8)
    texts = {k: "".join(rng.choice(["word", " the", "  ", "\n", "'s", "12", "é", "日本", "!?", "𝒳"]) for _ in range(k * k)) for k in range(30)}
    texts[30] = "some words " * 30_000
    rows = [*texts.items(), (31, None), (32, "kept"), (32, "kept"), (None, "no id")]
    documents = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, parts int")
    count_table(documents, RANKS).write.parquet(str(tmp_path / "0"))
    for number in range(3):
        edits = [(99, 0, 0, "no such text"), (30, 10**9, 10**9, "beyond"), (None, 0, 0, "no id"), (1, None, 0, "no place")]
        for key, text in texts.items():
            start = rng.randint(0, len(text))
            end = min(len(text), start + 3)
            new = rng.choice(["", "x", " new 7"])
            edits.append((key, start, end, new))
            texts[key] = text[:start] + new + text[end:]
        changes = spark.createDataFrame(edits, "doc_id long, start int, end int, text string")
        edit_count_table(spark.read.parquet(str(tmp_path / str(number))), changes, RANKS).write.parquet(str(tmp_path / str(number + 1)))
        found = spark.read.parquet(str(tmp_path / str(number + 1))).collect()
        assert len(found) == len(rows)
        for row in found:
            text = texts.get(row.doc_id, {31: "", 32: "kept", None: "no id"}.get(row.doc_id))
            assert "".join(row.parts) == text and row.n_tokens == sum(row.part_tokens) == len(encode(text))
            assert row.n_encoded_again < 40
    assert edit_count_table(count_table(documents.limit(0), RANKS), changes, RANKS).count() == 0
