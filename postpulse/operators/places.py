"""Locations next to the places they name, to show how far spellings split a place."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from postpulse.functions.text import EDGE_WHITESPACE
from postpulse.operators.counts import location_counts
from postpulse.session import ship_package


@F.pandas_udf(StringType())
def case_folded(texts: pd.Series) -> pd.Series:
    """Full Unicode case folding, which Spark lacks; lower case alone keeps 'ß' apart from 'SS'."""
    return texts.map(str.casefold, na_action="ignore")


def with_rank(rows: DataFrame, value: str, rank: str) -> DataFrame:
    """``rows`` with 1 + the number of rows of a larger ``value``.

    Only the distinct values are ordered, each with its number of rows, so no task sees all rows.
    """
    above = Window.orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = rows.groupBy(value).agg(F.count("*").alias("_rows")).select(
        value, (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).alias(rank))
    return rows.join(ranks, value)


def locations_by_place(posts: DataFrame) -> DataFrame:
    """(location, place, n, place_n, spellings, location_rank, place_rank), one row per raw location.

    The place is the location in folded case without white space at its ends. A null location is a
    place of its own, apart from an empty one. Posts are counted first, so only distinct locations are folded.
    """
    ship_package(posts.sparkSession)
    counts = location_counts(posts).withColumn(
        "place", F.regexp_replace(case_folded("location"), EDGE_WHITESPACE, ""))
    places = counts.groupBy(F.col("place").alias("_place")).agg(
        F.sum("n").alias("place_n"), F.count("*").alias("spellings"))
    placed = counts.join(with_rank(places, "place_n", "place_rank"), F.col("place").eqNullSafe(F.col("_place")))
    return with_rank(placed, "n", "location_rank").select(
        "location", "place", "n", "place_n", "spellings", "location_rank", "place_rank")
