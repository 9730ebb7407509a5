"""Cleaner, sentiment and time edge cases, worked out by reading the rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.functions.sentiment import sentiment_label, signed_polarity
from postpulse.functions.times import render_iso, time_of_day

CLEANER_CASES = [
    # input, live cleaner, training cleaner
    ("RT @bob: Stay #safe_now https://t.co/x", " : Stay safe now ", "RT : Stay safe now"),
    ("@john_doe hi", " doe hi", " doe hi"),
    ("@_x hi", " hi", "hi"),
    ("ALERT START", "ALE STA", "ALERT START"),
    ("R#T", "", "RT"),
    ("awwww cute", "a cute", "a cute"),
    ("a@b.com", "a.com", "a.com"),
    ("a\nb  c", "a\nb  c", "a b c"),
    ("htt://x y", " y", "y"),
    ("http://x y", " y", "y"),
    ("ok \U0001F637 go", "ok \U0001F637 go", "ok  go"),
    ("", "", ""),
    (None, None, None),
]


def _one(spark, expr, values, schema="t string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_cleaners(spark):
    inputs = [c[0] for c in CLEANER_CASES]
    assert _one(spark, T.clean_live_text, inputs) == [c[1] for c in CLEANER_CASES]
    assert _one(spark, T.clean_training_text, inputs) == [c[2] for c in CLEANER_CASES]


def test_single_steps(spark):
    assert _one(spark, T.strip_mentions, ["@john_doe hi", "a@b.com", "@_x", "@", "@Ab1é"]) == \
        ["_doe hi", "a.com", "@_x", "@", "é"]
    assert _one(spark, T.strip_urls, ["go www", "wwwx", "https:// x", "x @ y"]) == ["go www", "", "https:// x", "x @ y"]
    assert _one(spark, T.unmark_hashtags, ["#stay_home", "R#T", "__"]) == ["stay home", "RT", "  "]
    assert _one(spark, T.strip_retweet_marker, ["RT @a: x", "ALERT START", "RRTT", "rt Rt"]) == \
        [" @a: x", "ALE STA", "RT", "rt Rt"]
    assert _one(spark, T.collapse_whitespace, ["  a\n\tb 　c  ", "  \n", "x\u001cy"]) == ["a b c", "", "x y"]


def test_emoji(spark):
    heart = "❤️"
    family = "\U0001F468‍\U0001F469"
    out = _one(spark, T.strip_emoji, [f"a{heart}b", f"x{family}y", "\U0001F44D\U0001F3FD", "© 2021",
                                      "\U0001F1EB\U0001F1F7", "#1*", "plain"])
    assert out == ["a️b", "x‍y", "", " 2021", "", "#1*", "plain"]


def test_explode_words_keeps_empty_words(spark):
    df = spark.createDataFrame([(1, "The the  virus virus!"), (2, ""), (3, None)], "post_id long, text string")
    from postpulse.operators.counts import explode_words

    rows = sorted((r.post_id, r.pos, r.word) for r in explode_words(df).collect())
    assert rows == [(1, 0, "The"), (1, 1, "the"), (1, 2, ""), (1, 3, "virus"), (1, 4, "virus!"), (2, 0, "")]


def test_text_length_counts_code_points(spark):
    assert _one(spark, T.text_length, ["", "ab", "\U0001F637", "❤️", None]) == [0, 2, 1, 2, None]


def test_sentiment_and_signed_polarity(spark):
    values = [0.0, 0.25, 0.5, 0.51, 1.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    rows = df.select(sentiment_label("p"), signed_polarity("p")).collect()
    labels = [r[0] for r in rows]
    assert labels == ["Positive", "Positive", "Neutral", "Negative", "Negative", "Neutral", None]
    signed = [r[1] for r in rows]
    assert signed[:5] == [1.0, 0.5, 0.0, -0.02, -1.0]
    assert math.isnan(signed[5]) and signed[6] is None


def test_time_rendering(spark):
    stamps = [dt.datetime(2021, 3, 1, 10, 0, 1, 250000), dt.datetime(2021, 3, 1, 10, 0, 1)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
    rows = df.select(render_iso("ts"), time_of_day("ts")).collect()
    assert [tuple(r) for r in rows] == [("2021-03-01T10:00:01.250000", "10:00:01.250000"),
                                        ("2021-03-01T10:00:01", "10:00:01")]


@pytest.mark.parametrize("text,expected", [
    ("#COVID19 now", True), ("Covid19!", True), ("@covid19", True), ("covid19x", False),
    ("xcovid19", False), ("covid_19", False), ("covid19_", False), ("éCOVID19", False), ("COVID19", True),
])
def test_track_filter_whole_term(spark, text, expected):
    from postpulse.operators.statuses import track_filter

    df = spark.createDataFrame([(text, "en"), (text, "es"), (None, "en"), (text, None)], "text string, lang string")
    kept = track_filter(df).count()
    assert kept == (1 if expected else 0)
