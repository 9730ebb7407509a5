"""Positions in a sorted feed against sorting the rows in Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from postpulse.operators.posts import sort_feed

SCHEMA = "post_id long, score double, name string, at timestamp"


def _rows(n: int) -> list[tuple]:
    """Rows made up for the test, with nulls, NaN and many ties."""
    rng = random.Random(n)
    start = dt.datetime(2021, 3, 1)
    return [(k, rng.choice([None, math.nan, -1.0, 0.0, 0.5, rng.random()]), rng.choice([None, "", "a", "b", "é"]),
             rng.choice([None, start + dt.timedelta(hours=rng.randrange(5))])) for k in range(n)]


def _key(value) -> tuple:
    """Null before all values and NaN after them."""
    if value is None:
        return (0,)
    return (2,) if value != value else (1, value)


@pytest.mark.parametrize("ascending", [(True, True, True, True), (False, True, False, True), (True, False, True, False)])
@pytest.mark.parametrize("ranges", [1, 7])
def test_positions_match_a_plain_sort(spark, ascending, ranges):
    rows = _rows(1500)
    expected = rows
    for column, up in reversed(list(zip((1, 2, 3, 0), ascending))):
        expected = sorted(expected, key=lambda row: _key(row[column]), reverse=not up)
    feed = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = sort_feed(feed, ["score", "name", "at", "post_id"], ascending, ranges=ranges).collect()
    assert sorted((row.pos, row.post_id) for row in found) == [(k, row[0]) for k, row in enumerate(expected, 1)]


def test_equal_rows_and_empty_feeds(spark):
    feed = spark.createDataFrame([(1, 0.0, "a", None)] * 300, SCHEMA)
    assert sorted(row.pos for row in sort_feed(feed, ["score"], [True], ranges=4).collect()) == list(range(1, 301))
    assert sort_feed(feed.limit(0), ["score"], [True]).count() == 0


def test_nothing_is_written(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        sort_feed(spark.createDataFrame(_rows(50), SCHEMA), ["post_id"], [False]).collect()
        assert not [path for path in tmp_path.rglob("*") if path.is_file()]
    finally:
        if before:
            spark.sparkContext.setCheckpointDir(before)
