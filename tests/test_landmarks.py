"""Kernel features from landmarks against the kernels themselves and against random features."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from postpulse.ml.kernels import KernelFeatures
from postpulse.ml.landmarks import LandmarkFeatures, LandmarkFeaturesModel

KERNELS = {"rbf": lambda x, y: np.exp(-0.5 * ((x - y) ** 2).sum()), "poly": lambda x, y: (0.5 * (x @ y) + 1.0) ** 3}


@pytest.fixture(scope="module")
def vectors(spark):
    """Sparse and dense vectors made up for the test, in a few clusters, with an empty one and copies."""
    rng = random.Random(5)
    rows = []
    for k in range(200):
        own = {(k % 5) * 8 + rng.randrange(8): rng.random() for _ in range(4)}
        vector = Vectors.sparse(40, own)
        rows.append((k, Vectors.dense(vector.toArray()) if k % 3 else vector))
    rows += [(200, Vectors.sparse(40, {})), (201, rows[0][1]), (202, rows[0][1])]
    return spark.createDataFrame(rows, ["id", "x"]).repartition(3).cache()


def _largest_errors(frame, kernel) -> tuple[float, float]:
    """The largest and the mean error of products of features against kernel values, over all pairs."""
    rows = frame.select("id", "y").collect()
    known = {row["id"]: row["x"].toArray() for row in frame.sparkSession.table("kernel_input").collect()}
    made = np.array([row["y"].toArray() for row in rows])
    exact = np.array([[kernel(known[a["id"]], known[b["id"]]) for b in rows] for a in rows])
    errors = np.abs(made @ made.T - exact)
    return errors.max(), errors.mean()


@pytest.mark.parametrize("kernel", KERNELS)
def test_features_give_the_kernel(spark, vectors, kernel, tmp_path):
    vectors.createOrReplaceTempView("kernel_input")
    settings = {"inputCol": "x", "outputCol": "y", "kernel": kernel, "gamma": 0.5, "coef0": 1.0}
    whole = LandmarkFeatures(count=300, **settings).fit(vectors)
    assert _largest_errors(whole.transform(vectors), KERNELS[kernel])[0] < 1e-3
    few = LandmarkFeatures(count=60, **settings).fit(vectors)
    random_ones = KernelFeatures(numFeatures=60, **settings).fit(vectors)
    error = _largest_errors(few.transform(vectors), KERNELS[kernel])[1]
    assert error < _largest_errors(random_ones.transform(vectors), KERNELS[kernel])[1] / 2
    few.save(str(tmp_path / "model"))
    again = LandmarkFeaturesModel.load(str(tmp_path / "model"))
    assert {r.id: r.y for r in again.transform(vectors).collect()} == {r.id: r.y for r in few.transform(vectors).collect()}


def test_no_rows(vectors):
    with pytest.raises(ValueError, match="at least one row"):
        LandmarkFeatures(inputCol="x", outputCol="y", gamma=1.0).fit(vectors.limit(0))
