"""Kernel features from landmark rows (the Nystroem method, Williams and Seeger, 2001).

A few training rows serve as landmarks. The features of a row are its kernel values with them, turned so
that the product of two rows' features is their kernel value wherever the landmarks span the rows. As the
landmarks come from the data, the features describe it better than as many random ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.ml.kernels import map_vectors, scale_gamma, sparse_parts

# Directions in which the landmarks differ less than this, as a share of the largest, are left out.
LEAST_SPREAD = 1e-10


class Landmarks:
    """Landmark rows, stored by feature, and the turn that makes features of kernel values."""

    def __init__(self, sizes: tuple, at: tuple, values: tuple, kernel: str, gamma: float, degree: int, coef0: float) -> None:
        self.count, self.kernel, self.gamma, self.degree, self.coef0 = len(sizes), kernel, gamma, degree, coef0
        at, values, ends = np.array(at, dtype=np.int64), np.array(values, dtype=float), np.cumsum(sizes)
        rows = [(at[end - size:end], values[end - size:end]) for size, end in zip(sizes, ends)]
        order = np.argsort(at, kind="stable")
        self.features, starts = np.unique(at[order], return_index=True)
        self.starts = np.append(starts, len(at))
        self.owners, self.values = np.repeat(np.arange(self.count), sizes)[order], values[order]
        self.norms = np.array([own @ own for _, own in rows])
        spread, directions = np.linalg.eigh(self.kernel_values(rows))
        kept = spread > LEAST_SPREAD * max(spread[-1], 0.0)
        # Unused directions stay as columns of zeros, so that the width is the number of landmarks.
        self.turn = directions * np.where(kept, 1.0 / np.sqrt(np.where(kept, spread, 1.0)), 0.0)

    def _products(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The inner product of a row with each landmark."""
        place = np.searchsorted(self.features, at)
        known = place < len(self.features)
        known[known] = self.features[place[known]] == at[known]
        spans = [(self.starts[k], self.starts[k + 1], value) for k, value in zip(place[known], values[known])]
        if not spans:
            return np.zeros(self.count)
        return np.bincount(np.concatenate([self.owners[a:b] for a, b, _ in spans]),
                           np.concatenate([self.values[a:b] * value for a, b, value in spans]), self.count)

    def kernel_values(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The kernel of each row with each landmark."""
        products = np.array([self._products(at, values) for at, values in rows]).reshape(len(rows), self.count)
        if self.kernel == "poly":
            return (self.gamma * products + self.coef0) ** self.degree
        norms = np.array([values @ values for _, values in rows])
        return np.exp(-self.gamma * np.maximum(0.0, norms[:, None] + self.norms - 2 * products))

    def transform(self, vectors: list[dict]) -> np.ndarray:
        return self.kernel_values([sparse_parts(vector)[:2] for vector in vectors]) @ self.turn


@lru_cache(maxsize=2)
def _landmarks(*made_of) -> Landmarks:
    """The tasks of one Python worker share the landmarks of the last models."""
    return Landmarks(*made_of)


class _LandmarkParams(HasInputCol, HasOutputCol, HasSeed):
    kernel = Param(Params._dummy(), "kernel", "'rbf' or 'poly'", TypeConverters.toString)
    gamma = Param(Params._dummy(), "gamma", "kernel gamma; <= 0 means 1 / (features x variance)", TypeConverters.toFloat)
    degree = Param(Params._dummy(), "degree", "polynomial degree", TypeConverters.toInt)
    coef0 = Param(Params._dummy(), "coef0", "polynomial offset", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(kernel="rbf", gamma=0.0, degree=3, coef0=0.0, seed=7)


class LandmarkFeatures(Estimator, _LandmarkParams, DefaultParamsReadable, DefaultParamsWritable):
    """Picks ``count`` random rows as landmarks, or all if there are fewer, and fits gamma when not given."""

    count = Param(Params._dummy(), "count", "number of landmarks and width of the features", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, kernel="rbf", count=512, gamma=0.0, degree=3, coef0=0.0, seed=7):
        super().__init__()
        self._setDefault(count=512)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> LandmarkFeaturesModel:
        gamma = self.getOrDefault(self.gamma)
        if gamma <= 0:
            gamma = scale_gamma(dataset, self.getInputCol())
        chosen = (dataset.select(F.unwrap_udt(self.getInputCol()).alias("vector")).where("vector is not null")
                  .orderBy(F.rand(self.getSeed())).limit(self.getOrDefault(self.count)).collect())
        if not chosen:
            raise ValueError("landmarks need at least one row")
        rows = [sparse_parts(row["vector"]) for row in chosen]
        return LandmarkFeaturesModel(
            inputCol=self.getInputCol(), outputCol=self.getOutputCol(), gamma=gamma,
            **{name: self.getOrDefault(name) for name in ("kernel", "degree", "coef0")},
            sizes=[len(at) for at, _, _ in rows], indices=[int(k) for at, _, _ in rows for k in at],
            values=[float(value) for _, own, _ in rows for value in own])


class LandmarkFeaturesModel(Transformer, _LandmarkParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the features on Arrow batches; other vector columns are dropped. The landmarks are saved with the model."""

    sizes = Param(Params._dummy(), "sizes", "number of values of each landmark", TypeConverters.toListInt)
    indices = Param(Params._dummy(), "indices", "features of all landmarks in turn", TypeConverters.toListInt)
    values = Param(Params._dummy(), "values", "values of all landmarks in turn", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, kernel="rbf", gamma=1.0, degree=3, coef0=0.0, sizes=None,
                 indices=None, values=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        made_of = (*(tuple(self.getOrDefault(name)) for name in ("sizes", "indices", "values")),
                   *(self.getOrDefault(name) for name in ("kernel", "gamma", "degree", "coef0")))
        return map_vectors(dataset, self.getInputCol(), self.getOutputCol(),
                           lambda vectors: _landmarks(*made_of).transform(vectors))
