"""Shards have near-equal bytes, gapless slots and every row once, on rows made up for the test."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from postpulse.llm.sharding import shard_documents

DOCS = "doc_id long, text string, source string, lang string, shard string, size string"


def some_rows(n: int, seed: int = 3) -> list[tuple]:
    """A third of the rows share one text and one source."""
    rng = random.Random(seed)
    copy = "copied text " * 9
    return [(k, copy if k % 3 == 0 else rng.choice([None, "", "ä" * rng.randrange(400), f"text {k} " * rng.randrange(60)]),
             "hot" if k % 3 == 0 else rng.choice([None, "", "a", "b", "c"]), rng.choice(["en", "de", None]), "x", "y")
            for k in range(n)]


def placed(spark, rows, count, **options) -> list:
    got = shard_documents(spark.createDataFrame(rows, DOCS).repartition(4), count, **options).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == Counter(
        (row[0], len((row[1] or "").encode()) + 1, zlib.crc32((row[1] or "").encode())) for row in rows)
    slots = defaultdict(list)
    for row in got:
        slots[row.shard].append(row.slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    return got


@pytest.mark.parametrize("count", [16, 5])
def test_shards_have_nearly_the_same_bytes(spark, count):
    rows = some_rows(6000)
    got = placed(spark, rows, count)
    sizes = Counter()
    for row in got:
        sizes[row.shard] += row.size
    share, longest = sum(sizes.values()) / count, max(row.size for row in got)
    assert sorted(sizes) == list(range(count))
    assert max(abs(size - share) for size in sizes.values()) <= 0.01 * share + longest


def test_documents_of_a_shard_are_alike(spark):
    """Most shards hold few of the sources, where a random deal would give each shard all of them."""
    got = placed(spark, some_rows(6000), 16)
    source = {row[0]: row[2] for row in some_rows(6000)}
    sources = defaultdict(set)
    for row in got:
        sources[row.shard].add(source[row.doc_id])
    assert sum(map(len, sources.values())) <= 2.5 * 16


def test_few_repeated_and_missing_rows(spark):
    row = (1, "one", "a", "en", "", "")
    assert len(placed(spark, [row, row, (None, None, None, None, None, None)], 16)) == 3
    assert placed(spark, [], 16) == []
    long = [(k, "x" * (3_000_000 if k == 5 else 10), "a", "en", "", "") for k in range(40)]
    assert len({r.shard for r in placed(spark, long, 4)}) >= 2


def test_number_of_shards_follows_from_the_target(spark):
    rows = some_rows(600)
    total = sum(len((row[1] or "").encode()) + 1 for row in rows)
    got = placed(spark, rows, None, target_bytes=total // 7 + 1)
    assert {row.shard for row in got} == set(range(7))
