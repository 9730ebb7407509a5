"""Raw statuses from the filtered feed: the tracking filter and flattening to post records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.config import TRACK_LANGS, TRACK_TERMS

# Characters that may not touch a tracked term: letters, digits and the underscore.
WORD_CHAR = r"\p{L}\p{N}_"


def track_pattern(terms: Sequence[str] = TRACK_TERMS) -> str:
    """Case-insensitive whole-term match of any of ``terms``, without look-around.

    Written as (start or a non-word character), term, (non-word character or end),
    so the same pattern runs in Java regex and in RE2.
    """
    alts = "|".join(r"\Q" + t + r"\E" for t in terms)
    return rf"(?i)(^|[^{WORD_CHAR}])(?:{alts})([^{WORD_CHAR}]|$)"


def track_filter(statuses: DataFrame, terms: Sequence[str] = TRACK_TERMS,
                 langs: Sequence[str] = TRACK_LANGS) -> DataFrame:
    """Statuses in one of ``langs`` whose text mentions a tracked term as a whole word."""
    # A plain conjunction: null lang or text drops the row, and the language test
    # reaches the parquet scan as a pushed filter.
    return statuses.where(F.col("lang").isin(*langs) & F.col("text").isNotNull()
                          & F.col("text").rlike(track_pattern(terms)))


def extract_hashtags(entities: Column | str = "entities") -> Column:
    """The text of each hashtag entity, in order; an empty list when there are none."""
    e = F.col(entities) if isinstance(entities, str) else entities
    return F.coalesce(e.getField("hashtags").getField("text"), F.array().cast("array<string>"))


def flatten_statuses(statuses: DataFrame) -> DataFrame:
    """Nested status to the flat post record (``place`` is not carried)."""
    return statuses.select(
        F.col("status_id").alias("post_id"), "text", "created_at",
        F.col("geo").getField("coordinates").alias("geo"), "coordinates",
        extract_hashtags("entities").alias("hashtags"),
        F.col("user").getField("location").alias("user_location"))
