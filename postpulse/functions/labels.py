"""Corpus label columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.config import NEGATIVE_LABEL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_label(label: Column | str) -> Column:
    """'very positive' -> 'positive', 'very negative' -> 'negative'; all else unchanged.

    Matching is exact (case- and space-sensitive), so odd spellings pass through.
    """
    c = _col(label)
    return (F.when(c == "very positive", F.lit("positive"))
            .when(c == "very negative", F.lit("negative"))
            .otherwise(c))


def binary_label(label: Column | str) -> Column:
    """1 for a negative label (after collapsing), 0 for anything else, null included."""
    return F.when(collapse_label(label) == NEGATIVE_LABEL, 1).otherwise(0).cast("int")
