"""Text features and models: stemming, TF-IDF, kernel maps, persistence, cross-validation."""

from __future__ import annotations

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from postpulse.ml.features import text_feature_stages
from postpulse.ml.kernels import KernelFeatures
from postpulse.ml.models import fit_text_model, predictions
from postpulse.ml.porter import stem
from postpulse.operators.corpus import fold_of
from postpulse.plans import training as TR
from postpulse.session import run_dir


@pytest.mark.parametrize("word,expected", [
    ("caresses", "caress"), ("ponies", "poni"), ("running", "run"), ("was", "wa"), ("happy", "happi"),
    ("relational", "relat"), ("hopping", "hop"), ("filing", "file"), ("generalizations", "gener"),
    ("oscillators", "oscil"), ("adoption", "adopt"), ("controll", "control"), ("at", "at"), ("x1ing", "x1ing"), ("a1ing", "a1"),
    ("feed", "feed"), ("agreed", "agre"), ("plastered", "plaster"), ("conflated", "conflat"), ("troubled", "troubl"),
    ("sized", "size"), ("fizzed", "fizz"), ("sky", "sky"), ("conditional", "condit"), ("vietnamization", "vietnam"),
    ("replacement", "replac"), ("probate", "probat"), ("cease", "ceas"), ("roll", "roll"), ("y" * 100_000, "y" * 99_999 + "i"),
], ids=lambda word: word[:20])
def test_porter_examples(word, expected):
    assert stem(word) == expected


def test_stem_corpus_matches_python_stemmer(spark, sf):
    tokens = {r.row_index: r.tokens for r in TR.tokenize(spark, sf).collect()}
    stems = {r.row_index: r.tokens for r in TR.stem_corpus(spark, sf).collect()}
    assert stems.keys() == tokens.keys()
    for k, toks in tokens.items():
        assert stems[k] == [stem(t) for t in toks]


def test_stop_tokens_removed_after_stemming(spark, sf):
    stop = set(r.word for r in spark.read.parquet(f"{sf}/stop_words.parquet").collect())
    stems = {r.row_index: r.tokens for r in TR.stem_corpus(spark, sf).collect()}
    kept = {r.row_index: r.tokens for r in TR.remove_stop_tokens(spark, sf).collect()}
    for k, toks in stems.items():
        assert kept[k] == [t for t in toks if t not in stop]


EXAMPLE = {1: {"a": 0.613356, "b": 0.789807}, 2: {"a": 0.508542, "c": 0.861037}, 3: {"a": 0.361965, "b": 0.932192}}


def test_tfidf_example(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a c"), (3, "a b b")], "row_index long, text string")
    got = {}
    for r in TR.tfidf_weights(docs).collect():
        got.setdefault(r.row_index, {})[r.term] = r.weight
    for doc, weights in EXAMPLE.items():
        assert got[doc].keys() == weights.keys()
        for term, w in weights.items():
            assert abs(got[doc][term] - w) < 1e-6


def test_tfidf_pipeline_matches_example(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a c"), (3, "a b b")], "row_index long, text string")
    model = Pipeline(stages=text_feature_stages(lowercase=True, stemmed=False, stop_words=None,
                                                weighting="tfidf")).fit(docs)
    vocab = model.stages[1].vocabulary
    for r in model.transform(docs).collect():
        dense = r.features.toArray()
        weights = {vocab[i]: dense[i] for i in range(len(vocab)) if dense[i] != 0}
        for term, w in EXAMPLE[r.row_index].items():
            assert abs(weights[term] - w) < 1e-6
        assert abs(sum(v * v for v in dense) - 1.0) < 1e-9


def test_rbf_features_separate_xor(spark):
    # Two-dimensional XOR clusters, made up for the test.
    import random

    rng = random.Random(3)
    rows = []
    for _ in range(400):
        x, y = rng.choice([-1, 1]), rng.choice([-1, 1])
        rows.append((Vectors.dense([x + rng.gauss(0, 0.2), y + rng.gauss(0, 0.2)]), float(x * y > 0)))
    df = spark.createDataFrame(rows, ["features", "label"])
    model = Pipeline(stages=[KernelFeatures(inputCol="features", outputCol="mapped", kernel="rbf",
                                            numFeatures=256, gamma=1.0),
                             LinearSVC(featuresCol="mapped", regParam=0.001, maxIter=200)]).fit(df)
    acc = model.transform(df).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.95


def test_poly_features_learn_xor(spark):
    import random

    rng = random.Random(5)
    rows = []
    for _ in range(400):
        x, y = rng.choice([-1, 1]), rng.choice([-1, 1])
        rows.append((Vectors.dense([x + rng.gauss(0, 0.1), y + rng.gauss(0, 0.1), 1.0]), float(x * y > 0)))
    df = spark.createDataFrame(rows, ["features", "label"])
    model = Pipeline(stages=[KernelFeatures(inputCol="features", outputCol="mapped", kernel="poly",
                                            numFeatures=512, gamma=1.0, degree=2, coef0=1.0),
                             LinearSVC(featuresCol="mapped", regParam=0.0001, maxIter=300)]).fit(df)
    acc = model.transform(df).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.9


def test_logistic_beats_majority_and_survives_reload(spark, sf):
    preds = TR.train_logistic(spark, sf).collect()
    acc = sum(r.prediction == r.label for r in preds) / len(preds)
    majority = sum(r.label == 0 for r in preds) / len(preds)
    assert acc > majority
    assert all(0.0 <= r.probability <= 1.0 and (r.prediction == 1) == (r.probability > 0.5) for r in preds)
    persisted = TR.persist_model(spark, sf).collect()
    assert len(persisted) == len(preds)
    assert all(abs(r.probability_before - r.probability_after) < 1e-12 for r in persisted)


def test_svm_margin_and_forest_probability(spark, sf):
    svm = TR.train_linear_svm(spark, sf).collect()
    assert all((r.prediction == 1) == (r.margin > 0) for r in svm)
    forest = TR.train_random_forest(spark, sf).collect()
    assert all(0 <= r.probability <= 1 and (r.prediction == 1) == (r.probability > 0.5) for r in forest)


def separate_accuracy(train, family, cfg, params, folds=5):
    """Mean accuracy of a separate fit for each fold."""
    data = train.withColumn("fold", fold_of("row_index", folds)).cache()
    found = []
    for fold in range(folds):
        model = fit_text_model(data.where(F.col("fold") != fold), family, cfg, params, [])
        rows = predictions(model, data.where(F.col("fold") == fold)).collect()
        found.append(sum(r.prediction == r.label for r in rows) / len(rows))
    return sum(found) / len(found)


@pytest.fixture(scope="module")
def small_corpus(spark):
    """Texts made up for the test: some words lean to one label, and one text in eight has the wrong one."""
    import random

    rng = random.Random(12)
    rows = []
    for k in range(400):
        label = rng.randrange(2)
        words = [f"{'pn'[label if rng.random() < 0.7 else 1 - label]}{rng.randrange(12)}" for _ in range(6)]
        rows.append((k, " ".join([*words, f"x{rng.randrange(20)}"]), label if k % 8 else 1 - label))
    return spark.createDataFrame(rows, "row_index long, text string, label int").coalesce(2).cache()


def test_saved_pipeline_scores_a_stream(spark, sf):
    train = TR.labelled(spark, sf).where("side = 'train'")
    model = fit_text_model(train, "logistic", {"stop_words": False, "stemmed": True, "weighting": "tfidf"},
                           {"penalty": "l2", "c": 1.0}, [])
    path = run_dir(spark, "model-test")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    batch = predictions(loaded, train.limit(20)).collect()
    assert all(not math.isnan(r.probability) for r in batch)


def test_finished_search_is_stored_and_loaded(spark, sf):
    train = TR.labelled(spark, sf).where("side = 'train'")
    cfg = {"stop_words": False, "stemmed": False, "weighting": "tfidf"}
    params = {"penalty": "l2", "c": 1.0}
    model = fit_text_model(train, "logistic", cfg, params, [])
    best = {**cfg, **params, "cv_accuracy": 0.75}
    found = {"results": [best, {**cfg, "penalty": "l1", "c": 10.0, "cv_accuracy": 0.5}], "best": best,
             "model": model, "holdout": (10, 7, 0.7)}
    folder = run_dir(spark, "search-store")
    TR._store_search(spark, folder, found)
    loaded = TR._load_search(spark, folder)
    assert loaded["best"] == best and loaded["holdout"] == (10, 7, 0.7)
    def canon(items):
        return sorted(tuple(sorted(r.items())) for r in items)

    assert canon(loaded["results"]) == canon(found["results"])
    rows = train.limit(30)
    a = {r.row_index: r.probability for r in predictions(model, rows).collect()}
    b = {r.row_index: r.probability for r in predictions(loaded["model"], rows).collect()}
    assert a == b
    assert TR._load_search(spark, run_dir(spark, "search-missing")) is None


def test_search_fingerprint_depends_on_inputs(spark, sf, tiny):
    assert TR._fingerprint(spark, sf, "logistic") == TR._fingerprint(spark, sf, "logistic")
    assert TR._fingerprint(spark, sf, "logistic") != TR._fingerprint(spark, tiny, "logistic")
    assert TR._fingerprint(spark, sf, "logistic") != TR._fingerprint(spark, sf, "svm")
