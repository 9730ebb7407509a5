"""Benchmark passages in documents against a plain search on small rows."""

from __future__ import annotations

import hashlib
import random
import re
import time

from postpulse.llm.contamination import benchmark_overlap, drop_contaminated


def words_of(text: str | None) -> list[str]:
    lowered = (text or "").translate({k: k + 32 for k in range(65, 91)})
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_overlap(text: str | None, items: list[tuple[int, str | None]]) -> tuple:
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        size = min(13, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if own and tuple(words[at:at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(str(item))
    listed = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(words), len(hit), len(found), listed, bool(hit) and 20 * len(hit) >= len(words)


def cases() -> tuple[list, list]:
    rng = random.Random(11)
    def text(n):
        return " ".join(rng.choice(["ab", "Über", "x1", "the", "of", "zz", "q"]) + str(rng.randrange(30)) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([40, 13, 14, 5, 1, 12, 60, 60])]
    items += [(8, None), (9, " .,! "), (10, items[0][1]), (11, "same same same same same")]
    docs = [(0, None), (1, ""), (2, text(500))]
    for k in range(3, 60):
        _, source = rng.choice(items[:8])
        words = source.split()
        a = rng.randrange(len(words))
        piece = words[a:a + rng.choice([3, 11, 12, 13, 14, 20, 60])]
        docs.append((k, text(rng.choice([0, 5, 100, 400])) + " -- " + ", ".join(piece).upper().replace("Ü", "Ü") + ". " + text(30)))
    docs.append((60, "same " * 40))
    docs.append((61, items[1][1] + " " + items[1][1]))
    return docs, items


def test_matches_plain_search(spark):
    docs, items = cases()
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in docs], "doc_id long, text string, item string, row int")
    passages = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in benchmark_overlap(table, passages).collect()}
    expected = {i: plain_overlap(t, items) for i, t in docs}
    assert found == expected
    assert sum(x[1] > 0 for x in expected.values()) > 10
    kept = drop_contaminated(table, passages)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, x in expected.items() if not x[4]}


def test_empty_tables(spark):
    docs, items = cases()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    passages = spark.createDataFrame(items, "item_id long, text string")
    assert benchmark_overlap(table.limit(0), passages).count() == 0
    assert not benchmark_overlap(table, passages.limit(0)).filter("n_hit > 0 or n_items > 0 or contaminated").count()


def test_many_equal_items_and_occurrences(spark):
    """Equal items cost little more than one, however often documents repeat them."""
    docs = spark.createDataFrame([(k % 199, "yes " * 300) for k in range(200)] + [(None, "yes")], "doc_id long, text string")
    items = spark.createDataFrame([(k, "Yes") for k in range(1000)] + [(None, "yes"), (None, None)], "item_id long, text string")
    started = time.monotonic()
    found = benchmark_overlap(docs, items).collect()
    assert time.monotonic() - started < 60
    listed = hashlib.sha256(",".join(sorted(str(k) for k in range(1000))).encode()).hexdigest()
    assert len(found) == 201
    assert {(r.n_hit == r.n_words, r.n_items, r.items_sha256, r.contaminated) for r in found} == {(True, 1000, listed, True)}
