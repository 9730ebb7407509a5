"""Sentiment classifiers: logistic regression, SVM (linear or kernel map) and random forest.

The penalty C of a liblinear-style objective (sum of losses + |w|^2 / 2C) maps to MLlib's
``regParam = 1 / (C x training rows)`` with ``standardization=False``, so C keeps its
meaning whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.ml.features import text_feature_stages
from postpulse.ml.landmarks import LandmarkFeatures

FEATURE_GRID = [
    {"stop_words": sw, "stemmed": st, "weighting": wt}
    for sw, st, wt in product((True, False), (False, True), ("tfidf", "counts"))
]


@dataclass(frozen=True)
class Family:
    name: str
    lowercase: bool
    model_grid: list = field(hash=False)
    param_names: tuple = ()


FAMILIES = {
    "logistic": Family("logistic", True,
                       [{"penalty": p, "c": float(c)} for p, c in product(("l1", "l2"), (1, 10, 100))],
                       ("penalty", "c")),
    "svm": Family("svm", False,
                  [{"kernel": k, "c": float(c)} for k, c in product(("linear", "rbf", "poly"), (1, 10, 100))],
                  ("kernel", "c")),
    "forest": Family("forest", False,
                     [{"trees": t, "depth": d} for t, d in product((100, 150, 200), (5, 10, 15))],
                     ("trees", "depth")),
}

# Landmark rows of a kernel SVM, and so the width of its features.
KERNEL_FEATURES = 512
MAX_ITER = 100
# Convergence tolerance of the linear solvers: the default of the liblinear-style
# solvers the grids were designed for (MLlib's own default is 1e-6).
TOLERANCE = 1e-4
# Memory for node statistics per pass of the forest learner: more nodes per pass means
# fewer passes over the data for deep trees.
FOREST_NODE_MEMORY_MB = 1024


def classifier_stages(family: str, params: dict, n_train: int, features_col: str = "features",
                      label_col: str = "label", seed: int = 1) -> list:
    """The classifier stage(s) of one candidate."""
    n = max(int(n_train), 1)
    if family == "logistic":
        return [LogisticRegression(featuresCol=features_col, labelCol=label_col,
                                   regParam=1.0 / (params["c"] * n),
                                   elasticNetParam=1.0 if params["penalty"] == "l1" else 0.0,
                                   standardization=False, maxIter=MAX_ITER, tol=TOLERANCE)]
    if family == "svm":
        stages = []
        col = features_col
        if params["kernel"] != "linear":
            stages.append(LandmarkFeatures(inputCol=features_col, outputCol="_mapped",
                                           kernel=params["kernel"], count=KERNEL_FEATURES, seed=seed))
            col = "_mapped"
        stages.append(LinearSVC(featuresCol=col, labelCol=label_col, regParam=1.0 / (params["c"] * n),
                                standardization=False, maxIter=MAX_ITER, tol=TOLERANCE))
        return stages
    if family == "forest":
        return [RandomForestClassifier(featuresCol=features_col, labelCol=label_col,
                                       numTrees=int(params["trees"]), maxDepth=int(params["depth"]),
                                       seed=seed, maxMemoryInMB=FOREST_NODE_MEMORY_MB, cacheNodeIds=True)]
    raise ValueError(f"unknown family {family!r}")


def text_model_pipeline(family: str, feature_cfg: dict, model_params: dict, n_train: int,
                        stop_words: Sequence[str], text_col: str = "text") -> Pipeline:
    """Features and classifier of one candidate as a single pipeline (saved and loaded as one)."""
    fam = FAMILIES[family]
    stages = text_feature_stages(text_col, "features", lowercase=fam.lowercase,
                                 stemmed=feature_cfg["stemmed"],
                                 stop_words=list(stop_words) if feature_cfg["stop_words"] else None,
                                 weighting=feature_cfg["weighting"])
    return Pipeline(stages=stages + classifier_stages(family, model_params, n_train))


def fit_text_model(train: DataFrame, family: str, feature_cfg: dict, model_params: dict,
                   stop_words: Sequence[str], n_train: int | None = None) -> PipelineModel:
    n = n_train if n_train is not None else train.count()
    return text_model_pipeline(family, feature_cfg, model_params, n, stop_words).fit(train)


def positive_probability(col: str = "probability"):
    """Probability of class 1 from MLlib's probability vector."""
    return F.get(vector_to_array(F.col(col)), 1)


def predictions(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ("row_index", "label")) -> DataFrame:
    """(keep..., prediction, probability or margin) for each row."""
    out = model.transform(rows)
    cols = [*keep, F.col("prediction").cast("int").alias("prediction")]
    if "probability" in out.columns:
        cols.append(positive_probability().alias("probability"))
    else:
        cols.append(F.get(vector_to_array(F.col("rawPrediction")), 1).alias("margin"))
    return out.select(*cols)


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(rows, correct, accuracy) in one aggregation."""
    hit = (F.col(prediction).cast("int") == F.col(label).cast("int")).cast("long")
    return pred.agg(F.count("*").alias("rows"), F.sum(hit).cast("bigint").alias("correct")) \
        .select("rows", F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct"),
                (F.coalesce("correct", F.lit(0)) / F.col("rows")).alias("accuracy"))
