"""Places, trends, delays, the archive and the result topic, against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from postpulse.operators.archive import merge_deliveries, read_archive
from postpulse.operators.delays import delay_percentiles
from postpulse.operators.places import locations_by_place
from postpulse.plans import reports, scoring
from postpulse.session import run_dir
from postpulse.sources.messages import parse_post_messages
from postpulse.sources.tables import read_table
from postpulse.streaming.results import enriched_messages, parse_enriched


def test_places_join_spellings(spark):
    places = ["India", " india", "INDIA", "India", "Straße", "STRASSE\n", "", " ", None, None, "New  York", "new york"]
    posts = spark.createDataFrame([(p,) for p in places], "user_location string")
    found = {r.location: r for r in locations_by_place(posts).collect()}
    raw = Counter(places)
    place = {p: None if p is None else p.casefold().strip() for p in raw}
    totals = Counter(None if p is None else p.casefold().strip() for p in places)
    assert set(found) == set(raw)
    for p, r in found.items():
        assert (r.place, r.n, r.place_n) == (place[p], raw[p], totals[place[p]])
        assert r.spellings == sum(place[q] == place[p] for q in raw)
        assert r.location_rank == 1 + sum(n > raw[p] for n in raw.values())
        assert r.place_rank == 1 + sum(n > totals[place[p]] for n in totals.values())


def test_percentiles_are_delays_that_occur(spark):
    chance = random.Random(3)
    rows = [(g, None if chance.random() < .05 else int(chance.gauss(0, 3e6)) // step * step)
            for g, size, step in (("a", 1, 1), ("b", 2, 1), ("c", 997, 1), ("d", 400, 500_000)) for _ in range(size)]
    rows += [("a", -1), ("e", None)]
    found = {r.g: r for r in delay_percentiles(spark.createDataFrame(rows, "g string, delay long"), ["g"]).collect()}
    assert set(found) == {"a", "b", "c", "d"}
    for g, r in found.items():
        own = sorted(d for name, d in rows if name == g and d is not None)
        assert r.n == len(own)
        for percent in (50, 95, 99):
            assert r[f"p{percent}"] == own[-(-len(own) * percent // 100) - 1] / 1e6


def _deliveries(spark, rows):
    day = datetime(2021, 3, 1, 12)
    return spark.createDataFrame(
        [(i, text, created and day + timedelta(days=created), fetched and day + timedelta(hours=fetched), polarity)
         for i, text, created, fetched, polarity in rows],
        "post_id long, text string, created_at timestamp, fetched_at timestamp, polarity double")


def test_archive_does_not_depend_on_portions(spark):
    rows = [(1, "old", 1, 1, .1), (1, "new", 2, 5, .2), (2, "b", 1, 2, .3), (2, "a", 1, 2, .9), (2, "a", 1, 2, float("nan")),
            (3, None, None, None, None), (3, "dated", 3, 1, .5), (4, "same", 4, 4, .5), (4, "same", 4, 4, .5), (5, "x", None, 9, .1)]
    expected = {1: ("new", .2), 2: ("a", .9), 3: ("dated", .5), 4: ("same", .5), 5: ("x", .1)}
    for portions in ([rows], [rows[::-1]], [rows[:1], rows[1:4], rows[4:], rows[:3]]):
        path = f"{run_dir(spark, 'archive-test')}/posts"
        for portion in portions:
            merge_deliveries(_deliveries(spark, portion), path)
        kept = read_archive(_deliveries(spark, rows), path).collect()
        assert len(kept) == len(expected)
        assert {r.post_id: (r.text, r.polarity) for r in kept} == expected
        assert all(r.day == (r.created_at and r.created_at.date()) for r in kept)


def test_rising_hashtags(spark):
    chance = random.Random(5)
    start = datetime(2021, 3, 1)
    hourly = {(hour, tag): chance.randint(1, 30) for hour in range(60) for tag in "abcdefghijklmnop" if chance.random() < .4}
    table = spark.createDataFrame([(start + timedelta(hours=h), tag, n) for (h, tag), n in hourly.items()],
                                  "window_start timestamp, tag string, n long")
    found = {(r.window_start, r["rank"]): (r.tag, r.n, r.before, r.rise) for r in reports.rising_hashtags(table).collect()}
    expected = {}
    for hour in range(60):
        rises = []
        for (h, tag), n in hourly.items():
            if h == hour:
                before = sum(hourly.get((e, tag), 0) for e in range(hour - 24, hour))
                rises.append((before - 24 * n, tag, n, before))
        for rank, (fall, tag, n, before) in enumerate(sorted(r for r in rises if r[0] < 0)[:10], 1):
            expected[start + timedelta(hours=hour), rank] = (tag, n, before, -fall)
    assert found == expected


GOOD = {"tweet": "é", "length": 1, "polarity": 1, "sentiment": "Negative", "recv_time": "2021-03-01 10:00:00.5",
        "fetched_at": "2021-03-01T10:00:00"}


@pytest.mark.parametrize("change, valid", [
    ({}, True), ({"extra": [1]}, True), ({"length": 2 ** 31}, False), ({"length": "1"}, False), ({"length": 1.5}, False),
    ({"polarity": "0.5"}, False), ({"tweet": None}, False), ({"recv_time": "2021-03-01T10:00:00"}, False),
    ({"fetched_at": "2021-02-30T10:00:00"}, False), ({"fetched_at": "2021-03-01T10:00:00.1234567"}, False),
    ({"fetched_at": "2021-03-01T10:00:00\n"}, False)])
def test_enriched_messages_are_checked(spark, change, valid):
    values = [json.dumps(GOOD | change), f" {json.dumps(GOOD | change)}\n", json.dumps(GOOD | change) + " {}"]
    rows = parse_enriched(spark.createDataFrame([(0, k, v) for k, v in enumerate(values)],
                                                "kafka_partition int, kafka_offset long, value string")).collect()
    assert [r.valid for r in sorted(rows, key=lambda r: r.kafka_offset)] == [valid, valid, False]


def test_published_messages_can_be_landed(spark, odd):
    posts = parse_post_messages(read_table(spark, odd, "post_messages").dropDuplicates(["kafka_partition", "kafka_offset"]))
    published = enriched_messages(posts, F.lit(datetime(2021, 5, 1)))
    landed = parse_enriched(published)
    assert published.count() == posts.where("valid").count() == landed.where("valid").count()
    both = landed.join(posts.select("kafka_partition", "kafka_offset", "text", F.col("polarity").alias("given")),
                       ["kafka_partition", "kafka_offset"])
    assert both.where("tweet <> text or length <> length(text) or not (polarity <=> given)").count() == 0


def test_scoring_without_a_model_fails_clearly(spark, tiny):
    path = run_dir(spark, "no-model")
    for job in (scoring.score_posts, scoring.publish_scored_posts, scoring.check_model_rollout):
        with pytest.raises(ValueError, match=path):
            job(spark, tiny, path)
