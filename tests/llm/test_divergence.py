"""Divergence of sources against a plain computation, on small rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from postpulse.llm import divergence
from postpulse.llm.divergence import source_divergence

DOCS = "doc_id long, text string, lang string, source string, term string, n string"
A_TO_Z = {k: k + 32 for k in range(65, 91)}


def plain(rows: list[tuple]) -> set[tuple]:
    counts: dict[str, dict[str, Counter]] = {}
    documents: dict[str, Counter] = {}
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(A_TO_Z))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(set(terms))
    out = set()
    for lang, sources in counts.items():
        kept = {term for term, n in documents[lang].items() if n >= 3}
        whole = sum(sources.values(), Counter())

        def shares(own):
            total = sum(own[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (own[t] + 1) // total for t in kept}

        q, p = shares(whole), {source: shares(own) for source, own in sources.items()}
        for source in sources:
            pairs = [(-sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources if o != source]
            terms = [(-((p[source][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept
                     if sources[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def some_rows() -> list[tuple]:
    rng = random.Random(8)
    stems = ["Ab", "zz", "Über", "ÜBER", "漢", "q", "\U0001F600x", "É"]
    def text():
        return "".join(rng.choice(stems) + chr(97 + int(rng.paretovariate(0.7)) % 26) * rng.randrange(1, 9)
                       + rng.choice([" ", "\n", "1", "-", "\x00", " "]) for _ in range(rng.randrange(80)))
    rows = [(k, text(), rng.choice(["en", "en", "de", None]), rng.choice(["hot", "hot", "a", "b", "", None]), "t", "n")
            for k in range(400)]
    rows += [rows[0], rows[0], (None, None, None, None, None, None), (900, "", "fr", "a", "", ""), (901, None, "fr", "b", "", ""),
             (902, "alone once", "it", "a", "", ""), (903, "word " * 200_000, "en", "a", "", "")]
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_divergence_matches_a_plain_computation(spark, monkeypatch, small):
    if small:  # many pieces, shards and blocks
        monkeypatch.setattr(divergence, "SHARD_ROWS", 300)
    rows = some_rows()
    found = [tuple(row) for row in source_divergence(spark.createDataFrame(rows, DOCS).repartition(6)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows)


def test_an_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_shares_are_exact_for_large_counts():
    count, total = np.array([0, 1, 10**15 - 7, 123_456_789_012_345]), 10**15
    assert divergence._share(count, np.int64(total)).tolist() == [1 + 10**9 * int(c) // total for c in count]
