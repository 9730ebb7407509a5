"""Counting laws: sums, associativity, independence from partitioning, leaderboards."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.operators import counts as C
from postpulse.operators.leaderboard import BOARD_SCHEMA, fold_envelopes, ranked
from postpulse.plans import queries as Q
from postpulse.sources.tables import read_table


def test_location_and_sentiment_counts_sum_to_rows(spark, sf):
    posts = read_table(spark, sf, "posts")
    n = posts.count()
    assert C.location_counts(posts).agg(F.sum("n")).first()[0] == n
    assert C.sentiment_counts(posts).agg(F.sum("n")).first()[0] == n
    shares = Q.sentiment_share(spark, sf).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-12


def test_counts_do_not_depend_on_partitioning(spark, sf):
    posts = read_table(spark, sf, "posts")
    stop = read_table(spark, sf, "stop_words")
    a = sorted(map(tuple, C.all_counts(posts, stop).collect()), key=repr)
    b = sorted(map(tuple, C.all_counts(posts.repartition(3), stop).collect()), key=repr)
    assert a == b


def test_one_pass_counts_equal_single_counters(spark, sf):
    posts = read_table(spark, sf, "posts")
    stop = read_table(spark, sf, "stop_words")
    both = C.all_counts(posts, stop)
    words = {r.word: r.n for r in C.word_counts(posts, stop).collect()}
    assert words == {r.key: r.n for r in both.where("counter = 'word'").collect()}
    tags = {r.tag: r.n for r in C.hashtag_counts(posts).collect()}
    assert tags == {r.key: r.n for r in both.where("counter = 'hashtag'").collect()}


def test_small_counting_cases(spark):
    posts = spark.createDataFrame(
        [(1, "The the  virus virus!", ["COVID19", "covid19", "mask", "mask"], "Oslo", 0.2),
         (2, "x", [], "oslo", 0.7), (3, "y", [], None, 0.5), (4, "z", [], None, float("nan"))],
        "post_id long, text string, hashtags array<string>, user_location string, polarity double")
    stop = ["the"]
    words = {r.word: r.n for r in C.word_counts(posts, stop).collect()}
    assert words == {"The": 1, "": 1, "virus": 1, "virus!": 1, "x": 1, "y": 1, "z": 1}
    assert {r.tag: r.n for r in C.hashtag_counts(posts).collect()} == {"covid19": 1, "mask": 2}
    assert {r.location: r.n for r in C.location_counts(posts).collect()} == {"Oslo": 1, "oslo": 1, None: 2}
    assert {r.sentiment: r.n for r in C.sentiment_counts(posts).collect()} == \
        {"Positive": 1, "Negative": 1, "Neutral": 2}


def test_word_weights_sizes(spark):
    counts = spark.createDataFrame([("a", 2000), ("b", 500), ("c", 1)], "word string, n long")
    rows = {r.word: (r.weight, r.size) for r in C.word_weights(counts).collect()}
    assert rows["a"] == (1.0, 1000.0) and rows["b"] == (0.25, 250.0) and rows["c"][1] is None


def test_top_k_ties_and_nulls(spark):
    counts = spark.createDataFrame([("b", 3), (None, 3), ("a", 3), ("c", 1)], "key string, n long")
    rows = [(r.rank, r.key) for r in C.top_k(counts, 3).orderBy("rank").collect()]
    assert rows == [(1, "a"), (2, "b"), (3, None)]


def _brute_fold(envelopes, k, per_step=1):
    kept = {}
    for i, pairs in enumerate(envelopes):
        for key, n in pairs:
            kept[key] = kept.get(key, 0) + n
        if (i + 1) % per_step == 0 or i == len(envelopes) - 1:
            kept = dict(sorted(kept.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:k])
    return sorted(kept.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))


def _fold(spark, envelopes, k, per_step=1):
    rows = [("t", offset, True, pairs) for offset, pairs in enumerate(envelopes)]
    parsed = spark.createDataFrame(rows, "topic string, kafka_offset long, valid boolean, pairs array<struct<key:string,n:bigint>>")
    board = fold_envelopes(spark.createDataFrame([], BOARD_SCHEMA), parsed, {"t": k}, envelopes_per_step=per_step)
    return [(r.key, r.n) for r in ranked(board, {"t": k}).orderBy("rank").collect()]


def test_lossy_leaderboard_example(spark):
    envelopes = [[("a", 3), ("b", 2), ("c", 1)], [("c", 1)], [("c", 1)]]
    assert _fold(spark, envelopes, 2) == [("a", 3), ("b", 2)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", None, ""]), st.integers(1, 5)),
                         max_size=4), min_size=1, max_size=8),
       st.integers(1, 3), st.sampled_from([1, 2]))
def test_lossy_leaderboard_matches_brute_force(spark, envelopes, k, per_step):
    assert _fold(spark, envelopes, k, per_step) == _brute_fold(envelopes, k, per_step)


def test_leaderboard_equals_merge_when_k_covers_all(spark):
    envelopes = [[("a", 3), ("b", 2)], [("c", 1), (None, 4)], [], [("a", 1)]]
    merged = {}
    for pairs in envelopes:
        for key, n in pairs:
            merged[key] = merged.get(key, 0) + n
    assert dict(_fold(spark, envelopes, 10)) == merged


def test_global_positions_are_dense_and_ordered(spark):
    from postpulse.operators.posts import sort_feed

    df = spark.range(0, 50_000).select((F.col("id") % 997).alias("k"), F.col("id").alias("tie")) \
        .repartition(11)
    numbered = sort_feed(df, ["k", "tie"], [False, True], ranges=7).collect()
    got = sorted((r.pos, r.k, r.tie) for r in numbered)
    assert [g[0] for g in got] == list(range(1, 50_001))
    want = sorted(((r.k, r.tie) for r in df.collect()), key=lambda kt: (-kt[0], kt[1]))
    assert [(g[1], g[2]) for g in got] == want
