"""The quality model: held-out accuracy on built rows, and odd rows."""

from __future__ import annotations

import random

from postpulse.llm.quality import FEATURES, keep_good, quality_scores, text_features


def rows_of_two_kinds() -> tuple[list, list]:
    """Made-up prose with label 1 and made-up junk with label 0."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(400):
        words = ["".join(rng.choice("abcdeiou") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(5, 200))]
        good = i % 4 != 0
        text = " ".join(words).capitalize() + "." if good else " | ".join(words[:20] * 3).upper()
        docs.append((i, text))
        labels.append((i, int(good)))
    return docs, labels


def test_held_out_accuracy(spark):
    docs, labels = rows_of_two_kinds()
    table = spark.createDataFrame([(i, t, 5.0) for i, t in docs], "doc_id long, text string, score double")
    marks = spark.createDataFrame(labels, "doc_id long, quality int")
    found = quality_scores(table, marks).collect()
    truth = dict(labels)
    held_out = [r for r in found if r.held_out]
    assert len(found) == len(docs) and 80 < len(held_out) < 190
    assert sum(r.predicted == truth[r.doc_id] for r in held_out) > 0.97 * len(held_out)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    assert keep_good(table, marks).columns == table.columns


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, "x"), (2, ""), (3, "word " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 1)], "doc_id long, quality int")
    assert len(quality_scores(docs, labels).collect()) == 5
    assert len(quality_scores(docs, labels.limit(0)).collect()) == 5
    assert quality_scores(docs.limit(0), labels).count() == 0


def test_capital_words_of_long_texts():
    text = b"NAME of an item " * 2000
    assert text_features(text)[FEATURES.index("capital_words")] == 0.25
