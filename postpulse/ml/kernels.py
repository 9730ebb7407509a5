"""Explicit kernel feature maps, so a linear SVM can stand in for a kernel SVM at scale.

* 'rbf':  random Fourier features (Rahimi and Recht, 2007) for exp(-gamma |x - y|^2)
* 'poly': Tensor Sketch (Pham and Pagh, 2013) for (gamma x.y + coef0)^degree

Random weights are never stored: each weight is a counter-based hash of (seed, feature
index, output index), so every executor derives the same map for the sparse entries it
sees, and the work per row is proportional to its non-zero entries. The map runs in
``mapInPandas`` on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, HasSeed
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.session import ship_package

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * _M1
        x = (x ^ (x >> np.uint64(27))) * _M2
        return x ^ (x >> np.uint64(31))


def _hash(seed: int, stream: int, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        base = _mix(np.uint64(seed) * _GOLD + np.uint64(stream))
        r = _mix(rows.astype(np.uint64)[:, None] * _GOLD + base)
        return _mix(r ^ (cols.astype(np.uint64)[None, :] * _M2 + base))


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * (1.0 / (1 << 53))


def gaussian_rows(seed: int, index: np.ndarray, width: int) -> np.ndarray:
    """Standard normal rows for feature indices ``index`` (Box-Muller on hashed uniforms)."""
    cols = np.arange(width, dtype=np.int64)
    u1 = _uniform(_hash(seed, 1, index, cols))
    u2 = _uniform(_hash(seed, 2, index, cols))
    return np.sqrt(-2.0 * np.log(u1)) * np.cos(2.0 * np.pi * u2)


def fourier_offsets(seed: int, width: int) -> np.ndarray:
    cols = np.arange(width, dtype=np.int64)
    return 2.0 * np.pi * _uniform(_hash(seed, 3, np.array([0]), cols))[0]


def sparse_parts(v: dict) -> tuple[np.ndarray, np.ndarray, int]:
    if v["type"] == 0:
        return np.asarray(v["indices"], dtype=np.int64), np.asarray(v["values"], dtype=np.float64), int(v["size"])
    values = np.asarray(v["values"], dtype=np.float64)
    idx = np.nonzero(values)[0]
    return idx.astype(np.int64), values[idx], len(values)


def rff_batch(vectors, gamma: float, width: int, seed: int) -> list[list[float]]:
    """Random Fourier features for a batch of vectors (dicts as Arrow delivers them)."""
    parts = [sparse_parts(v) for v in vectors]
    if not parts:
        return []
    used = np.unique(np.concatenate([p[0] for p in parts])) if parts else np.array([], dtype=np.int64)
    w = gaussian_rows(seed, used, width) * np.sqrt(2.0 * gamma) if len(used) else np.zeros((0, width))
    b = fourier_offsets(seed, width)
    scale = np.sqrt(2.0 / width)
    out = []
    for idx, val, _ in parts:
        pos = np.searchsorted(used, idx)
        proj = val @ w[pos] if len(idx) else np.zeros(width)
        out.append((scale * np.cos(proj + b)).tolist())
    return out


def tensor_sketch_batch(vectors, gamma: float, coef0: float, degree: int, width: int,
                        seed: int) -> list[list[float]]:
    """Tensor Sketch features for a batch of vectors; coef0 enters as one extra coordinate."""
    out = []
    scale = gamma ** (degree / 2.0)
    for v in vectors:
        idx, val, size = sparse_parts(v)
        if coef0:
            idx = np.append(idx, size)
            val = np.append(val, np.sqrt(coef0 / gamma))
        prod = np.ones(width, dtype=np.complex128)
        for i in range(degree):
            h = _hash(seed, 10 + 2 * i, idx, np.array([0]))[:, 0]
            s = _hash(seed, 11 + 2 * i, idx, np.array([0]))[:, 0]
            bucket = (h % np.uint64(width)).astype(np.int64)
            sign = np.where((s >> np.uint64(63)) == 0, 1.0, -1.0)
            sketch = np.bincount(bucket, weights=sign * val, minlength=width)
            prod *= np.fft.fft(sketch)
        out.append((scale * np.real(np.fft.ifft(prod))).tolist())
    return out


def map_vectors(dataset: DataFrame, in_col: str, out_col: str, function: Callable[[list], Sequence]) -> DataFrame:
    """Add what ``function`` makes of Arrow batches of vectors; other vector columns are dropped."""
    keep = [f for f in dataset.schema.fields if not isinstance(f.dataType, VectorUDT) and f.name != out_col]
    schema = T.StructType(keep + [T.StructField("_map", T.ArrayType(T.DoubleType()))])
    names = [f.name for f in keep]

    def apply(batches):
        for pdf in batches:
            out = pdf[names].copy()
            out["_map"] = list(function(pdf[in_col].tolist()))
            yield out

    ship_package(dataset.sparkSession)
    mapped = dataset.select(*names, in_col).mapInPandas(apply, schema)
    return mapped.withColumn(out_col, array_to_vector("_map")).drop("_map")


class _KernelParams(HasInputCol, HasOutputCol, HasSeed):
    kernel = Param(Params._dummy(), "kernel", "'rbf' or 'poly'", TypeConverters.toString)
    numFeatures = Param(Params._dummy(), "numFeatures", "width of the feature map", TypeConverters.toInt)
    gamma = Param(Params._dummy(), "gamma", "kernel gamma; <= 0 means 1 / (features x variance)",
                  TypeConverters.toFloat)
    degree = Param(Params._dummy(), "degree", "polynomial degree", TypeConverters.toInt)
    coef0 = Param(Params._dummy(), "coef0", "polynomial offset", TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(kernel="rbf", numFeatures=512, gamma=0.0, degree=3, coef0=0.0, seed=7)


class KernelFeatures(Estimator, _KernelParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits gamma (when not given) as 1 / (features x variance of all feature values)."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, kernel="rbf", numFeatures=512, gamma=0.0,
                 degree=3, coef0=0.0, seed=7):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "KernelFeaturesModel":
        gamma = self.getOrDefault(self.gamma)
        if gamma <= 0:
            gamma = scale_gamma(dataset, self.getInputCol())
        return KernelFeaturesModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                                   kernel=self.getOrDefault(self.kernel),
                                   numFeatures=self.getOrDefault(self.numFeatures), gamma=gamma,
                                   degree=self.getOrDefault(self.degree),
                                   coef0=self.getOrDefault(self.coef0), seed=self.getOrDefault(self.seed))


def scale_gamma(dataset: DataFrame, col: str) -> float:
    """1 / (d x var) over all n x d entries, from column sums and squared norms (one aggregation)."""
    stats = dataset.select(Summarizer.metrics("sum", "normL2", "count").summary(F.col(col)).alias("s")) \
        .select("s.sum", "s.normL2", "s.count").first()
    sums, norms, n = stats[0].toArray(), stats[1].toArray(), stats[2]
    d = len(sums)
    cells = float(n) * d
    if cells == 0:
        return 1.0
    mean = sums.sum() / cells
    var = (norms ** 2).sum() / cells - mean ** 2
    return 1.0 / (d * var) if var > 0 else 1.0


class KernelFeaturesModel(Transformer, _KernelParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies the fitted feature map on Arrow batches; other vector columns are dropped."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, kernel="rbf", numFeatures=512, gamma=0.0,
                 degree=3, coef0=0.0, seed=7):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        in_col, out_col = self.getInputCol(), self.getOutputCol()
        kernel = self.getOrDefault(self.kernel)
        width = self.getOrDefault(self.numFeatures)
        gamma = self.getOrDefault(self.gamma)
        degree = self.getOrDefault(self.degree)
        coef0 = self.getOrDefault(self.coef0)
        seed = self.getOrDefault(self.seed)

        def features(vectors: list) -> list:
            if kernel == "rbf":
                return rff_batch(vectors, gamma, width, seed)
            return tensor_sketch_batch(vectors, gamma, coef0, degree, width, seed)

        return map_vectors(dataset, in_col, out_col, features)
