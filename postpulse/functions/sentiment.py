"""Sentiment columns derived from ``polarity``, the model's probability of negative sentiment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE = "Negative"
POSITIVE = "Positive"
NEUTRAL = "Neutral"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_label(polarity: Column | str) -> Column:
    """'Negative' above 0.5, 'Positive' below, 'Neutral' at exactly 0.5 or NaN, null for null.

    NaN is tested first because Spark orders NaN above every number.
    """
    p = _col(polarity)
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(p), F.lit(NEUTRAL))
            .when(p > 0.5, F.lit(NEGATIVE))
            .when(p < 0.5, F.lit(POSITIVE))
            .otherwise(F.lit(NEUTRAL)))


def signed_polarity(polarity: Column | str) -> Column:
    """The dashboard score (0.5 - p) / 0.5 to two places, halves away from zero: +1 most positive."""
    p = _col(polarity)
    return F.round((F.lit(0.5) - p) / F.lit(0.5), 2)
