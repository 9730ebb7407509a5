"""Frequent items in bounded memory, with Spark's own sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The sketch counts to within 3.5 / tracked items of all rows.
SKETCH_ERROR = 3.5


def heavy_hitters(items: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """(item, n): every item with count >= support x N, none below (support - error) x N.

    Reported n lies within error x N of the true count; nulls are not counted. Requires
    0 < error <= support. Items are summed up in each task and then in one sketch, whose
    size depends on the error only.
    """
    tracked = 1 << math.ceil(math.log2(4 * SKETCH_ERROR / error))
    least = support - error / 2
    longest = min(tracked, math.ceil(1 / (least - SKETCH_ERROR / tracked)) + 1)  # no more items can reach it
    found = items.filter(F.col(column).isNotNull()).agg(
        F.expr(f"approx_top_k(`{column}`, {longest}, {tracked})").alias("top"), F.count("*").alias("total"))
    return (found.select(F.explode("top").alias("t"), "total").filter(F.col("t.count") >= F.col("total") * least)
            .select(F.col("t.item").alias(column), F.col("t.count").alias("n")))
