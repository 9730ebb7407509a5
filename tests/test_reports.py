"""Reports without SQL: heavy hitters against exact counts, leaderboards against a brute-force fold."""

from __future__ import annotations

import json

from postpulse.operators import counts as C
from postpulse.plans import streams as ST
from postpulse.sources.tables import read_table


def test_heavy_hitters_guarantee(spark, sf):
    posts = read_table(spark, sf, "posts")
    stop = read_table(spark, sf, "stop_words")
    exact = {r.word: r.n for r in C.word_counts(posts, stop).collect()}
    total = sum(exact.values())
    approx = {r.word: r.n for r in ST.approx_word_counts(spark, sf).collect()}
    for word, n in exact.items():
        if n >= 0.001 * total:
            assert word in approx
        if n < 0.0005 * total:
            assert word not in approx
    for word, n in approx.items():
        assert abs(n - exact[word]) <= 0.0005 * total


def test_heavy_hitters_on_partitioned_skewed_input(spark):
    # One hot item holding a third of the rows, plus a long tail, over many partitions.
    rows = [("hot",)] * 3000 + [(f"w{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "word string").repartition(13)
    from postpulse.operators.heavy_hitters import heavy_hitters

    out = {r.word: r.n for r in heavy_hitters(df, "word", 0.01, 0.005).collect()}
    assert abs(out["hot"] - 3000) <= 0.0025 * 9000
    assert all(n >= 0.005 * 9000 for n in out.values())


def _envelopes(spark, tables):
    rows = read_table(spark, tables, "count_envelopes").orderBy("topic", "kafka_offset").collect()
    by_topic = {}
    for r in rows:
        try:
            value = json.loads(r.value)
        except (TypeError, ValueError):
            continue
        data = value.get("data") if isinstance(value, dict) else None
        if not isinstance(data, list):
            continue
        ok = all(isinstance(p, list) and len(p) == 2 and (p[0] is None or isinstance(p[0], str))
                 and isinstance(p[1], int) and not isinstance(p[1], bool) for p in data)
        if ok:
            by_topic.setdefault(r.topic, []).append(data)
    return by_topic


def _brute(by_topic, per_step):
    out = {}
    for topic, envelopes in by_topic.items():
        k = 5 if topic == "sentiment_counts" else 100
        def order(kv):
            return (-kv[1], kv[0] is None, kv[0] or "")
        kept = {}
        for i, data in enumerate(envelopes):
            for key, n in data:
                kept[key] = kept.get(key, 0) + n
            if (i + 1) % per_step == 0 or i == len(envelopes) - 1:
                kept = dict(sorted(kept.items(), key=order)[:k])
        out[topic] = sorted(kept.items(), key=order)
    return out


def _spark_board(df):
    out = {}
    for r in df.orderBy("topic", "rank").collect():
        out.setdefault(r.topic, []).append((r.key, r.n))
    return out


def test_bounded_leaderboard_matches_brute_force(spark, odd):
    assert _spark_board(ST.bounded_leaderboard(spark, odd)) == _brute(_envelopes(spark, odd), 1)


def test_poll_leaderboard_matches_brute_force(spark, sf):
    assert _spark_board(ST.poll_merged_leaderboard(spark, sf)) == _brute(_envelopes(spark, sf), 50)


def _board_over_batches(spark, envelopes, cuts, per_step, sizes=None):
    """The board after folding (topic, offset, pairs) in the given number of equal batches."""
    from postpulse.operators.leaderboard import BOARD_SCHEMA, fold_envelopes, ranked

    board = spark.createDataFrame([], BOARD_SCHEMA)
    step = -(-len(envelopes) // cuts)
    for at in range(0, len(envelopes), step):
        parsed = spark.createDataFrame([(t, o, True, p) for t, o, p in envelopes[at:at + step]],
                                       "topic string, kafka_offset long, valid boolean, pairs array<struct<key:string,n:bigint>>")
        folded = fold_envelopes(board, parsed, sizes, 3, per_step)
        board = spark.createDataFrame(folded.collect(), BOARD_SCHEMA)
    return _spark_board(ranked(board, sizes, 3))


def test_leaderboard_does_not_depend_on_how_the_stream_is_cut(spark):
    import random

    for seed, low in ((1, 0), (2, -3)):  # the second with negative counts
        rng = random.Random(seed)
        envelopes = [(rng.choice(["a", "b"]), k, [(rng.choice([None, "", *"pqrstuvwxyz"]), rng.randrange(low, 6))
                                                  for _ in range(rng.randrange(7))]) for k in range(60)]
        for per_step in (1, 7):
            want = {}
            for topic in "ab":
                kept, own = {}, [p for t, _, p in envelopes if t == topic]
                for k, pairs in enumerate(own, 1):
                    for key, n in pairs:
                        kept[key] = kept.get(key, 0) + n
                    if k % per_step == 0 or k == len(own):
                        kept = dict(sorted(kept.items(), key=lambda i: (-i[1], i[0] is None, i[0] or ""))[:3])
                want[topic] = [*kept.items()]
            for cuts in (1, 3):
                assert _board_over_batches(spark, envelopes, cuts, per_step, {}) == want
