"""Fingerprints and groups of near-duplicates against plain Python on small rows."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from postpulse.llm import simhash

SCHEMA = "doc_id long, text string, component_id string, fingerprint int"


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in (text or "").translate({k: k + 32 for k in range(65, 91)})
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(ids: list[int], prints: list[int]) -> dict[int, int]:
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, p in zip(ids, prints):
            for b, q in zip(ids, prints):
                if (p ^ q).bit_count() <= 4 and root[a] < root[b]:
                    root[b], changed = root[a], True
    return root


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = ["Alpha", "beta", "GAMMA", "delta", "Éclair", "zeta", "eta", "theta"]
    rows = []
    for i in range(60):
        text = " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(rng.choice([1, 3, 5, 200])))
        rows.append((i, text))
        if i % 3 == 0:  # near copies: one word changed at the end
            rows += [(100 + 10 * i + k, text + f" tail{k}") for k in range(4)]
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "one"), (904, "ONE")]
    table = spark.createDataFrame([(i, t, "clash", 7) for i, t in rows], SCHEMA)
    found = {r.doc_id: r for r in simhash.near_duplicates(table).collect()}
    prints = [plain_fingerprint(t) for _, t in rows]
    groups = plain_components([i for i, _ in rows], prints)
    assert len(found) == len(rows)
    for (i, _), p in zip(rows, prints):
        assert (found[i].fingerprint, found[i].component_id) == (f"{p:016x}", groups[i])
    kept = simhash.keep_one(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in groups if groups[i] == i)


def test_repeated_rows_and_empty_table(spark):
    table = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, "x")], "doc_id long, text string")
    found = simhash.near_duplicates(table).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 1), (1, 1), (1, 1), (2, 2)]
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_keys_with_several_blocks_lose_no_link(spark):
    """A large group of near copies is compared in blocks; the groups must stay the same."""
    rng = np.random.default_rng(3)
    base = np.uint64(0x0123456789ABCDEF)
    values = {int(base)}
    while len(values) < 300:
        value = base
        for bit in rng.integers(0, 64, 3):
            value ^= np.uint64(1) << np.uint64(bit)
        values.add(int(value))
    values |= {int(v) for v in rng.integers(0, 1 << 63, 50, dtype=np.uint64)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    from postpulse.llm.components import connected_components
    expected = connected_components(simhash.near_links(table)).collect()
    blocks = connected_components(simhash.near_links(table, block=16)).collect()
    assert len(expected) >= 300
    assert sorted(expected) == sorted(blocks)
    assert len({r.root for r in expected}) == 1
