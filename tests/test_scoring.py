"""Scoring posts with a saved model, in batch and on a stream, and reading topics."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel

from postpulse.ml.models import fit_text_model
from postpulse.plans import training as TR
from postpulse.session import run_dir
from postpulse.sources.tables import read_table
from postpulse.sources.topics import read_topic
from postpulse.streaming import jobs as J
from postpulse.streaming.results import enriched_posts, parse_enriched


@pytest.fixture(scope="module")
def saved_model(spark, sf):
    train = TR.labelled(spark, sf).where("side = 'train'")
    model = fit_text_model(train, "logistic", {"stop_words": False, "stemmed": False, "weighting": "tfidf"},
                           {"penalty": "l2", "c": 1.0}, [])
    path = run_dir(spark, "scoring-model")
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def test_scores_are_probabilities_and_equal_for_equal_text(spark, sf, saved_model):
    posts = read_table(spark, sf, "posts").select("post_id", "text")
    scored = J.scored(posts, saved_model).collect()
    assert len(scored) == posts.count()
    by_text = {}
    for r in scored:
        assert 0.0 <= r.polarity <= 1.0
        by_text.setdefault(r.text, set()).add(r.polarity)
    assert all(len(v) == 1 for v in by_text.values())


def test_clean_option_scores_cleaned_text(spark, saved_model):
    posts = spark.createDataFrame([(1, "@bob vaccine works https://x.example/1"), (2, "vaccine works")],
                                  "post_id long, text string")
    raw = {r.post_id: r.polarity for r in J.scored(posts, saved_model).collect()}
    cleaned = {r.post_id: (r.text, r.polarity) for r in J.scored(posts, saved_model, clean=True).collect()}
    assert cleaned[1][0] == "@bob vaccine works https://x.example/1"
    assert abs(cleaned[1][1] - cleaned[2][1]) < 1e-12
    assert set(raw) == {1, 2}


def test_models_without_probability_are_refused(spark, sf):
    train = TR.labelled(spark, sf).where("side = 'train'")
    svm = fit_text_model(train, "svm", {"stop_words": False, "stemmed": False, "weighting": "tfidf"},
                         {"kernel": "linear", "c": 1.0}, [])
    with pytest.raises(ValueError):
        J.scored(train.select("row_index", "text"), svm)


def test_scoring_a_stream(spark, sf, saved_model):
    out = run_dir(spark, "score-stream")
    stream = read_topic(spark, "test", source="files", path=f"{sf}/posts.parquet")
    sink = f"{out}/scored"

    def batch(df, batch_id):
        J.scored(df.select("post_id", "text"), saved_model).write.mode("overwrite").parquet(f"{sink}/b={batch_id}")

    q = stream.writeStream.option("checkpointLocation", f"{out}/cp").trigger(availableNow=True).foreachBatch(batch).start()
    q.awaitTermination()
    streamed = {r.post_id: r.polarity for r in spark.read.parquet(sink).collect()}
    batch_scores = {r.post_id: r.polarity for r in J.scored(
        read_table(spark, sf, "posts").select("post_id", "text"), saved_model).collect()}
    assert streamed == batch_scores


def test_decode_enriched_rows(spark):
    # Enriched messages made up for the test.
    msgs = spark.createDataFrame(
        [(0, 1, '{"tweet": "hi", "length": 2, "polarity": 0.7, "sentiment": "Negative", '
                '"recv_time": "2021-03-01 10:00:00.000001", "fetched_at": "2021-03-01T10:00:00"}'),
         (0, 2, "not json")], "kafka_partition int, kafka_offset long, value string")
    rows = enriched_posts(parse_enriched(msgs)).collect()
    assert len(rows) == 1 and rows[0].tweet == "hi" and rows[0].sentiment == "Negative"


def test_producer_resumes_without_gaps_or_repeats(spark, sf, saved_model):
    import os
    import time as clock

    from pyspark.sql import functions as F

    from postpulse.operators.statuses import track_filter

    base = run_dir(spark, "producer-restart")
    statuses = read_table(spark, sf, "statuses")
    parts = []
    for i in range(2):
        path = f"{base}/parts/p{i}"
        statuses.where(F.pmod("status_id", F.lit(2)) == i).coalesce(1).write.parquet(path)
        parts.append(path)
    landing, out = f"{base}/landing", f"{base}/out"
    os.makedirs(landing, exist_ok=True)

    def move_in(path, name):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(landing, f"{name}-{f}"))
        clock.sleep(0.05)

    def stream():
        return spark.readStream.schema(statuses.schema).option("maxFilesPerTrigger", "1").parquet(landing)

    move_in(parts[0], "a")
    J.publish_scored_posts_job(stream(), saved_model, out).wait()
    move_in(parts[1], "b")
    J.publish_scored_posts_job(stream(), saved_model, out).wait()
    published = sorted(r.post_id for r in J.read_published(spark, out).collect())
    expected = sorted(r.status_id for r in track_filter(statuses).collect())
    assert published == expected
