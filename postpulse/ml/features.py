"""Text feature stages for MLlib pipelines.

* whitespace tokenizer (``RegexTokenizer``), lowercasing optional
* ``PorterStemmer``: Arrow-batched stemming of token arrays, persistable
* stop-word removal (``StopWordsRemover``, case-sensitive, after stemming)
* raw counts (``CountVectorizer``) over the most frequent terms, a million at most
* ``SmoothedIDF``: idf = ln((1 + n) / (1 + df)) + 1, then L2 normalisation

Every stage is fitted inside ``Pipeline.fit``, so cross-validation refits the
vocabulary and idf on each fold's training rows only.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.feature import (IDF, CountVectorizer, ElementwiseProduct, Normalizer,
                                RegexTokenizer, StopWordsRemover)
from pyspark.ml.linalg import Vectors
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from postpulse.functions.text import WHITESPACE_CLASS
from postpulse.session import ship_package

# Java regex for whitespace runs (same set as the cleaners use).
TOKEN_GAPS = "[" + WHITESPACE_CLASS + "]+"

# Terms of a model at most. A larger corpus keeps its most frequent terms, found by Spark, so
# that the vocabulary on the driver and a model's weights stay bounded: about 100 MB.
MAX_VOCABULARY = 1 << 20


def _stem_series(tokens: pd.Series) -> pd.Series:
    from postpulse.ml.porter import stem_tokens

    return tokens.map(stem_tokens)


@functools.lru_cache(maxsize=1)
def _stem_arrays():
    """The Arrow-batched stemming UDF (created on first use, once a session exists)."""
    return pandas_udf(_stem_series, "array<string>")


class PorterStemmer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Replace every token of an array column by its Porter stem (order and repeats kept)."""

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        return dataset.withColumn(self.getOutputCol(), _stem_arrays()(F.col(self.getInputCol())))


class SmoothedIDF(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fits idf = ln((1 + n) / (1 + df)) + 1 and scales term counts by it.

    MLlib's IDF fits ln((1 + n) / (1 + df)); the fitted model here is an
    ``ElementwiseProduct`` with that vector plus one, so terms found in every
    document keep a weight of 1 instead of 0. The fitted stage is a built-in
    transformer, so the pipeline saves and loads like any other.
    """

    @keyword_only
    def __init__(self, inputCol: str | None = None, outputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ElementwiseProduct:
        idf = IDF(inputCol=self.getInputCol(), outputCol="_idf_unused", minDocFreq=0).fit(dataset)
        scaling = Vectors.dense((idf.idf.toArray() + 1.0).tolist())
        return ElementwiseProduct(scalingVec=scaling, inputCol=self.getInputCol(),
                                  outputCol=self.getOutputCol())


def text_feature_stages(text_col: str = "text", features_col: str = "features", *,
                        lowercase: bool, stemmed: bool, stop_words: Sequence[str] | None,
                        weighting: str, vocab_size: int = MAX_VOCABULARY,
                        min_df: float = 1.0) -> list:
    """Stages turning raw text into a feature vector for one feature configuration.

    ``weighting`` is 'tfidf' (smoothed idf and unit length) or 'counts' (raw counts).
    ``stop_words`` removes exact, case-sensitive matches after stemming; None keeps all.
    """
    stages: list = [RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=TOKEN_GAPS,
                                   gaps=True, toLowercase=lowercase, minTokenLength=1)]
    current = "_tokens"
    if stemmed:
        stages.append(PorterStemmer(inputCol=current, outputCol="_stems"))
        current = "_stems"
    if stop_words is not None:
        stages.append(StopWordsRemover(inputCol=current, outputCol="_kept",
                                       stopWords=list(stop_words), caseSensitive=True))
        current = "_kept"
    counts_col = "_counts" if weighting == "tfidf" else features_col
    stages.append(CountVectorizer(inputCol=current, outputCol=counts_col, vocabSize=vocab_size,
                                  minDF=min_df))
    if weighting == "tfidf":
        stages.append(SmoothedIDF(inputCol="_counts", outputCol="_weighted"))
        stages.append(Normalizer(inputCol="_weighted", outputCol=features_col, p=2.0))
    elif weighting != "counts":
        raise ValueError(f"unknown weighting {weighting!r}")
    return stages


def feature_pipeline(**kwargs) -> Pipeline:
    return Pipeline(stages=text_feature_stages(**kwargs))
