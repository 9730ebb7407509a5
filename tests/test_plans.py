"""Physical plans: no Python in the counting and decoding paths, filters and columns reach the scan."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postpulse.operators.counts import merge_counts
from postpulse.plans import queries as Q
from postpulse.plans import training as TR
from postpulse.streaming.jobs import windowed_counts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [Q.word_counts, Q.hashtag_counts, Q.location_counts, Q.sentiment_share, Q.top_k_counts,
            Q.word_weights, Q.decode_posts, Q.merge_counts, Q.clean_training_text, Q.explode_words,
            Q.flatten_statuses, Q.track_filter_statuses, Q.location_sentiment_share, TR.tfidf,
            TR.term_frequencies, TR.clean_labelled_corpus]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue()


@pytest.mark.parametrize("query", JVM_ONLY, ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, tiny, query):
    plan = _plan(query(spark, tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_stemming_is_the_python_step(spark, tiny):
    assert any(node in _plan(TR.stem_corpus(spark, tiny)) for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns_and_pushes_language(spark, tiny):
    plan = _plan(Q.track_filter_statuses(spark, tiny))
    assert "EqualTo(lang,en)" in plan
    words = _plan(Q.word_counts(spark, tiny))
    assert "ReadSchema: struct<text:string>" in words


def test_counters_share_one_scan(spark, tiny):
    # The stop words are the only other table.
    physical = _plan(Q.top_k_counts(spark, tiny)).split("== Physical Plan ==")[1]
    assert [scan.count("text#") for scan in physical.split("FileScan parquet")[1:]].count(0) == 1
    assert physical.count("FileScan parquet") == 2


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None, ""]), st.integers(0, 9)), max_size=12),
       st.integers(1, 4))
def test_merge_is_associative_and_commutative(spark, pairs, cut):
    df = spark.createDataFrame(pairs, "key string, n long")
    whole = {r.key: r.n for r in merge_counts(df).collect()}
    parts = [spark.createDataFrame(pairs[i::cut], "key string, n long") for i in range(cut)]
    split = {r.key: r.n for r in merge_counts(*reversed(parts)).collect()}
    nested = {r.key: r.n for r in merge_counts(merge_counts(*parts[:1]), *parts[1:]).collect()}
    assert whole == split == nested


def test_window_counts_shuffle_posts_and_not_words(spark):
    posts = spark.createDataFrame(
        [(datetime(2021, 3, 1, 10), "a b a", ["x"], "here", 0.9, "unused")],
        "fetched_at timestamp, text string, hashtags array<string>, user_location string, polarity double, source string")
    counts = windowed_counts(posts, ["b"])
    shuffles = [line for line in _plan(counts).splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "hashpartitioning(batch_start" in shuffles[0] and "key" not in shuffles[0]
    assert {(r.counter, r.key, r.n) for r in counts.collect()} == {
        ("word", "a", 2), ("hashtag", "x", 1), ("location", "here", 1), ("sentiment", "Negative", 1)}
