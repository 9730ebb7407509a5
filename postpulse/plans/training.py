"""Corpus and training queries: cleaning job, CSV hand-over, features, models, grid search.

Every query takes ``(spark, tables_dir)``. Documents are the rows of the cleaned corpus
keyed by ``row_index``; label 1 means negative. The hashed split keeps 20% as holdout.
"""

from __future__ import annotations

import hashlib
import inspect
import json
import os
import threading

from pyspark.ml import PipelineModel
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.labels import binary_label as binary_label_col
from postpulse.functions.labels import collapse_label as collapse_label_col
from postpulse.functions import text
from postpulse.ml import features, kernels, landmarks, linear, models, porter
from postpulse.ml import search as ml_search
from postpulse.ml.features import TOKEN_GAPS, PorterStemmer
from postpulse.ml.models import FAMILIES, FEATURE_GRID, accuracy, fit_text_model, predictions
from postpulse.ml.search import (best_candidate, cross_validate, refit_best, results_frame,
                                 split_candidate)
from postpulse.operators import corpus as CO
from postpulse.session import pin_utc, run_dir, shared_dir
from postpulse.sources.corpus_csv import read_corpus_csv, write_corpus_csv
from postpulse.sources.tables import read_table


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "corpus")


def _stop_list(spark: SparkSession, tables_dir: str) -> list[str]:
    """The whole stop-word list, which a saved model keeps among its stages."""
    return [row["word"] for row in read_table(spark, tables_dir, "stop_words").filter("word is not null").collect()]


def cleaned_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned two-class corpus (row_index, text, sentiment_category), not written."""
    return CO.prepare_corpus(_corpus(spark, tables_dir))


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned corpus with label and split side."""
    return (CO.with_binary_label(cleaned_corpus(spark, tables_dir))
            .withColumn("side", CO.split_side("row_index")))


# ---- corpus ----------------------------------------------------------------------------

def clean_labelled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus cleaning job: clean, relabel, drop neutral, write CSV, and read it back."""
    out = run_dir(spark, "cleaned-corpus")
    write_corpus_csv(cleaned_corpus(spark, tables_dir), out)
    # Cleaned texts are never null (rows without text were dropped), so an empty
    # field read back from the CSV is an empty text.
    back = read_corpus_csv(spark, out, na_columns=())
    return back.withColumn("text", F.coalesce("text", F.lit("")))


def corpus_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus columns training uses as CSV with a header and read them back."""
    out = run_dir(spark, "corpus-csv")
    write_corpus_csv(_corpus(spark, tables_dir), out)
    return read_corpus_csv(spark, out)


def collapse_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_index, sentiment_category) with very positive/negative folded."""
    return _corpus(spark, tables_dir).select(
        "row_index", collapse_label_col("sentiment_category").alias("sentiment_category"))


def binary_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_index, label): 1 for negative, else 0."""
    return _corpus(spark, tables_dir).select("row_index", binary_label_col("sentiment_category").alias("label"))


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(label, n, share) over the cleaned corpus."""
    return CO.class_balance(cleaned_corpus(spark, tables_dir))


def preview_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first five corpus rows by row_index."""
    return CO.preview_corpus(_corpus(spark, tables_dir))


def split_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_index, side) of the cleaned corpus."""
    return CO.split_corpus(cleaned_corpus(spark, tables_dir))


# ---- token features ----------------------------------------------------------------------

def _tokens(df: DataFrame, lowercase: bool = True) -> DataFrame:
    return RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_GAPS, gaps=True,
                          toLowercase=lowercase, minTokenLength=1).transform(df)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_index, tokens): whitespace tokens of each cleaned text, lowercased."""
    return _tokens(cleaned_corpus(spark, tables_dir)).select("row_index", "tokens")


def stem_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_index, tokens): Porter stems of the lowercased tokens."""
    toks = _tokens(cleaned_corpus(spark, tables_dir))
    return PorterStemmer(inputCol="tokens", outputCol="stems").transform(toks) \
        .select("row_index", F.col("stems").alias("tokens"))


def remove_stop_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_index, tokens): stems minus exact stop-word matches."""
    stems = stem_corpus(spark, tables_dir)
    remover = StopWordsRemover(inputCol="tokens", outputCol="kept",
                               stopWords=_stop_list(spark, tables_dir), caseSensitive=True)
    return remover.transform(stems).select("row_index", F.col("kept").alias("tokens"))


def _term_counts(docs: DataFrame) -> DataFrame:
    terms = _tokens(docs).select("row_index", F.explode("tokens").alias("term"))
    return terms.groupBy("row_index", "term").agg(F.count("*").alias("count"))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_index, term, count): raw term counts, every term in the vocabulary."""
    return _term_counts(cleaned_corpus(spark, tables_dir))


def tfidf_weights(docs: DataFrame) -> DataFrame:
    """(row_index, term, weight): count x (ln((1 + n) / (1 + df)) + 1), unit length per document.

    Document frequencies are one aggregation by term, joined back by term. Adaptive
    execution sees the measured size of the df table: below the broadcast threshold the
    join becomes a broadcast join, above it both sides shuffle by term and partitions
    of very common terms are split.
    """
    counts = _term_counts(docs)
    n_docs = docs.count()
    df_terms = counts.groupBy("term").agg(F.count("*").alias("df"))
    joined = counts.join(df_terms, "term")
    raw = F.col("count") * (F.log((1 + F.lit(n_docs)) / (1 + F.col("df"))) + 1)
    weighted = joined.select("row_index", "term", raw.alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("row_index")))
    return weighted.select("row_index", "term", (F.col("w") / norm).alias("weight"))


def tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_index, term, weight) with smoothed idf and unit length."""
    return tfidf_weights(cleaned_corpus(spark, tables_dir))


# ---- single models ----------------------------------------------------------------------

def _train_test(spark: SparkSession, tables_dir: str):
    data = labelled(spark, tables_dir)
    return data.where(F.col("side") == "train"), data.where(F.col("side") == "test")


def _single_model(spark, tables_dir, family, feature_cfg, params):
    train, test = _train_test(spark, tables_dir)
    stop = _stop_list(spark, tables_dir)
    model = fit_text_model(train, family, feature_cfg, params, stop)
    return model, test


def train_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_index, label, prediction, probability): L2 logistic, C = 1, lowercased TF-IDF."""
    model, test = _single_model(spark, tables_dir, "logistic",
                                {"stop_words": False, "stemmed": False, "weighting": "tfidf"},
                                {"penalty": "l2", "c": 1.0})
    return predictions(model, test)


def train_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_index, label, prediction, margin): linear SVM, C = 1, TF-IDF."""
    model, test = _single_model(spark, tables_dir, "svm",
                                {"stop_words": False, "stemmed": False, "weighting": "tfidf"},
                                {"kernel": "linear", "c": 1.0})
    return predictions(model, test)


def train_kernel_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_index, label, prediction): RBF-kernel SVM via landmark rows, C = 1."""
    model, test = _single_model(spark, tables_dir, "svm",
                                {"stop_words": False, "stemmed": False, "weighting": "tfidf"},
                                {"kernel": "rbf", "c": 1.0})
    return predictions(model, test).select("row_index", "label", "prediction")


def train_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_index, label, prediction, probability): 100 trees of depth 10, seed 1, raw counts."""
    model, test = _single_model(spark, tables_dir, "forest",
                                {"stop_words": False, "stemmed": False, "weighting": "counts"},
                                {"trees": 100, "depth": 10})
    return predictions(model, test)


def persist_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(row_index, probability_before, probability_after) around a save and reload."""
    model, test = _single_model(spark, tables_dir, "logistic",
                                {"stop_words": False, "stemmed": False, "weighting": "tfidf"},
                                {"penalty": "l2", "c": 1.0})
    path = run_dir(spark, "model")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = predictions(model, test).select("row_index", F.col("probability").alias("probability_before"))
    after = predictions(loaded, test).select("row_index", F.col("probability").alias("probability_after"))
    return before.join(after, "row_index")


# ---- grid search -------------------------------------------------------------------------

_SEARCHES: dict = {}
_KEY_LOCKS: dict = {}
_LOCK = threading.Lock()

RESULTS_SCHEMA = "candidate string, cv_accuracy double"
HOLDOUT_SCHEMA = "rows bigint, correct bigint, accuracy double"


def _fingerprint(spark: SparkSession, tables_dir: str, family: str) -> str | None:
    """Identity of a search: its inputs (files, sizes, times), the grid and the source of features and models.

    None when the input files cannot be inspected locally; the search then always runs.
    """
    parts = [os.path.abspath(tables_dir), family, repr(FAMILIES[family].model_grid), repr(FEATURE_GRID),
             *(inspect.getsource(module) for module in (features, kernels, landmarks, linear, models, porter, text, CO, ml_search))]
    for table in ("corpus", "stop_words"):
        for f in sorted(read_table(spark, tables_dir, table).inputFiles()):
            local = f.replace("file://", "", 1).replace("file:", "", 1)
            if not os.path.exists(local):
                return None
            st = os.stat(local)
            parts.append(f"{f}:{st.st_size}:{st.st_mtime_ns}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:20]


def _load_search(spark: SparkSession, folder: str) -> dict | None:
    try:
        results = [json.loads(r.candidate) | {"cv_accuracy": r.cv_accuracy}
                   for r in spark.read.schema(RESULTS_SCHEMA).parquet(f"{folder}/results").collect()]
        best_row = spark.read.schema(RESULTS_SCHEMA).parquet(f"{folder}/best").first()
        holdout = spark.read.schema(HOLDOUT_SCHEMA).parquet(f"{folder}/holdout").first()
        model = PipelineModel.load(f"{folder}/model")
    except Exception:
        return None
    if not results or best_row is None or holdout is None:
        return None
    best = json.loads(best_row.candidate) | {"cv_accuracy": best_row.cv_accuracy}
    return {"results": results, "best": best, "model": model, "saved": f"{folder}/model",
            "holdout": (holdout.rows, holdout.correct, holdout.accuracy)}


def _store_search(spark: SparkSession, folder: str, found: dict) -> None:
    """Write the search's outputs; the model is written last, so a complete model means a complete search."""
    def rows(items):
        return [(json.dumps({k: v for k, v in r.items() if k != "cv_accuracy"}, sort_keys=True),
                 float(r["cv_accuracy"])) for r in items]

    spark.createDataFrame(rows(found["results"]), RESULTS_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(f"{folder}/results")
    spark.createDataFrame(rows([found["best"]]), RESULTS_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(f"{folder}/best")
    spark.createDataFrame([tuple(found["holdout"])], HOLDOUT_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(f"{folder}/holdout")
    found["model"].write().overwrite().save(f"{folder}/model")
    found["saved"] = f"{folder}/model"


def search(spark: SparkSession, tables_dir: str, family: str) -> dict:
    """Cross-validate a family's grid, refit the best on all training rows, score the holdout.

    A finished search is written under the shared folder, keyed by a fingerprint of its
    inputs and grid: the candidate table, the winner, the holdout figures and the fitted
    model. Later jobs on the same inputs (reports, scoring, the producer) load it
    instead of searching again.
    """
    key = (spark.sparkContext.applicationId, tables_dir, family)
    with _LOCK:
        if key in _SEARCHES:
            return _SEARCHES[key]
        key_lock = _KEY_LOCKS.setdefault(key, threading.Lock())
    with key_lock:
        with _LOCK:
            if key in _SEARCHES:
                return _SEARCHES[key]
        return _run_search(spark, tables_dir, family, key)


def _run_search(spark: SparkSession, tables_dir: str, family: str, key: tuple) -> dict:
    fingerprint = _fingerprint(spark, tables_dir, family)
    folder = f"{shared_dir(spark)}/searches/{family}-{fingerprint}" if fingerprint else None
    found = _load_search(spark, folder) if folder else None
    if found is None:
        train, test = _train_test(spark, tables_dir)
        # A small file is read by one task, but each of the many passes over its rows is work for all cores.
        train = train.repartition(spark.sparkContext.defaultParallelism, "row_index").cache()
        stop = _stop_list(spark, tables_dir)
        results = cross_validate(train, family, stop)
        best = best_candidate(results, family)
        model = refit_best(train, family, best, stop)
        holdout = accuracy(predictions(model, test)).first()
        train.unpersist()
        found = {"results": results, "best": best, "model": model,
                 "holdout": (holdout["rows"], holdout["correct"], holdout["accuracy"])}
        if folder:
            _store_search(spark, folder, found)
    with _LOCK:
        _SEARCHES[key] = found
    return found


def grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy of each logistic candidate (48)."""
    return results_frame(spark, search(spark, tables_dir, "logistic")["results"], "logistic")


def grid_search_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy of each SVM candidate (72)."""
    return results_frame(spark, search(spark, tables_dir, "svm")["results"], "svm")


def grid_search_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-validated accuracy of each random-forest candidate (72)."""
    return results_frame(spark, search(spark, tables_dir, "forest")["results"], "forest")


def best_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning logistic candidate and its cross-validated accuracy."""
    return results_frame(spark, [search(spark, tables_dir, "logistic")["best"]], "logistic")


def holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rows, correct, accuracy) of the refit best logistic model on the holdout."""
    rows, correct, acc = search(spark, tables_dir, "logistic")["holdout"]
    return spark.createDataFrame([(int(rows), int(correct), float(acc))],
                                 "rows bigint, correct bigint, accuracy double")


def _describe(candidate: dict, family: str) -> str:
    feature_cfg, params = split_candidate(candidate, family)
    parts = [f"{k}={v}" for k, v in {**feature_cfg, **params}.items()]
    return ", ".join(parts)


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(family, cv_accuracy, test_accuracy) of each family's best candidate."""
    rows = []
    for family in FAMILIES:
        found = search(spark, tables_dir, family)
        rows.append((family, float(found["best"]["cv_accuracy"]), float(found["holdout"][2])))
    return spark.createDataFrame(rows, "family string, cv_accuracy double, test_accuracy double")


def train_sentiment_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training job: search all three families, save the best logistic model, report."""
    rows = []
    for family in FAMILIES:
        found = search(spark, tables_dir, family)
        rows.append((family, _describe(found["best"], family), float(found["best"]["cv_accuracy"]),
                     float(found["holdout"][2])))
    save_best_model(spark, tables_dir)
    return spark.createDataFrame(rows, "family string, best_params string, cv_accuracy double, "
                                       "test_accuracy double")


def save_best_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> str:
    """Save the best logistic pipeline (tokenizer, vocabulary, idf, classifier) for scoring."""
    found = search(spark, tables_dir, "logistic")
    if "saved" in found and path is None:
        return found["saved"]
    target = path or run_dir(spark, "sentiment-model")
    found["model"].write().overwrite().save(target)
    if path is None:
        found["saved"] = target
    return target
