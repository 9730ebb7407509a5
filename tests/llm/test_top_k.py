"""Nearest vectors against brute force, with ties, repeated rows and odd vectors."""

from __future__ import annotations

import math
import random

import pytest

from postpulse.llm.top_k import nearest


@pytest.mark.parametrize("block_rows", [16, 16_384])
def test_matches_brute_force(spark, block_rows):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-1.0, 0.5, 0.001, rng.random()]) for _ in range(6)]) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)]  # many equal vectors
    rows += [(0, rows[0][1]), (401, None), (402, [1.0, None, 2.0]), (403, [float("nan")]), (404, [float("inf")]), (450, []), (None, [1.0])]
    table = spark.createDataFrame([(i, v, 3) for i, v in rows], "vec_id long, embedding array<float>, score int")
    found = sorted(tuple(r) for r in nearest(table, block_rows=block_rows).collect())
    import numpy as np
    good = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for at, (i, v) in enumerate(good):
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for k, (j, w) in enumerate(good) if k != at)
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:5], 1)]
    assert found == sorted(expected)


def test_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest(table).collect()] == [(0, 1, 1, 131072)]
    assert nearest(table.limit(0)).count() == 0
