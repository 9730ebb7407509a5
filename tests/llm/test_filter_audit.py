"""Filter interactions against a plain count over every order, on small rows made up for the test."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest

from postpulse.llm.filter_audit import filter_interactions, positional_popcount

DOCS = "doc_id long, text string, source string, failed string"


def fails(row: tuple, rows: list[tuple]) -> set[str]:
    doc, text, *_ = row
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    copy = any(other[0] is not None and doc is not None and other[0] < doc and (other[1] or "") == text for other in rows)
    return {name for name, failed in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": copy}.items() if failed}


def plain(rows: list[tuple], labels: list[tuple]) -> set[tuple]:
    good = {doc for doc, quality, _ in labels if quality == 1 and doc is not None}
    toxic = {doc for doc, _, mark in labels if mark == 1 and doc is not None}
    parts: dict[str, list] = {}
    for row in rows:
        parts.setdefault(row[2] or "", []).append((row[0], fails(row, rows)))
    out = set()
    for part, members in parts.items():
        steps, shares = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                shares[name] += len(gone)
                steps.append((part, "".join(order), step, len(left), len(gone),
                              sum(name in m[1] for m in members) - len(gone), sum(m[1] == {name} for m in members),
                              sum(m[0] in good for m in gone), sum(m[0] in toxic for m in gone)))
        out |= {(*row, shares[row[1][row[2] - 1]]) for row in steps}
    return out


def some_rows() -> tuple[list, list]:
    rng = random.Random(5)
    def text(words, kinds, extra=""):
        return " ".join(f"w{rng.randrange(kinds)}" for _ in range(words)) + extra
    texts = [None, "", " \t\n", "Äß 漢字 ok", text(199, 900), text(200, 900), text(250, 20), text(250, 900, " | x"),
             "A" * 40 + text(300, 900), "a b " * 150, text(60_000, 90_000), "X", "é" * 49 + "A", "é" * 50 + "A"]
    rows = [(k, rng.choice(texts), rng.choice(["a", "b", "", None]), "clash") for k in range(90)]
    rows += [rows[7], rows[7], (None, texts[5], "a", ""), (None, None, None, None)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for k in range(0, 90, 2)]
    return rows, [*labels, labels[3], (None, 1, 1), (5000, 1, 1)]


def test_every_order_matches_a_plain_count(spark):
    rows, labels = some_rows()
    got = filter_interactions(spark.createDataFrame(rows, DOCS).repartition(5),
                              spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = [tuple(row) for row in got.collect()]
    assert len(found) == 600 * 3
    assert set(found) == plain(rows, labels)


def test_an_empty_table_has_no_parts(spark):
    got = filter_interactions(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert got.count() == 0


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 31, 1000, 65_537])
def test_bits_are_added_by_position(size):
    words = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
    expected = [(words >> np.uint32(k) & 1).sum() for k in range(32)]
    assert positional_popcount(words).tolist() == [int(n) for n in expected]
