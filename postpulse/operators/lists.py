"""Applying lookup lists, such as stop words or excluded tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_in(col: Column, values: Sequence[str]) -> Column:
    """True when ``col`` is not one of ``values`` (a null value is kept)."""
    if not values:
        return F.lit(True)
    return F.coalesce(~col.isin(list(values)), F.lit(True))


def drop_listed(df: DataFrame, column: str, values: DataFrame | Sequence[str] | None, only: Column | None = None) -> DataFrame:
    """Drop rows whose ``column`` equals an entry of ``values``; nulls are kept.

    A table is applied by an anti-join on its first column, whatever its length; Spark broadcasts it
    while it is small. With ``only``, rows for which it is not true are kept too.
    """
    if isinstance(values, DataFrame):
        listed = values.select(F.col(values.columns[0]).alias("__listed"))
        match = F.col(column) == F.col("__listed")
        return df.join(listed, match if only is None else match & only, "left_anti")
    keep = not_in(F.col(column), values or [])
    return df.where(keep if only is None else keep | ~only)
