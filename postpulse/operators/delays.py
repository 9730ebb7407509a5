"""Exact percentiles of delays, per group, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def delay_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``; negative if the clocks say so, null if either is missing."""
    return F.unix_micros(end) - F.unix_micros(start)


def delay_percentiles(delays: DataFrame, by: Sequence[str], percents: Sequence[int] = (50, 95, 99),
                      delay: str = "delay") -> DataFrame:
    """(by..., n, p50, p95, p99): delays in seconds that at least that percentage of a group does not exceed.

    A percentile is always a delay that occurs. Delays are counted by whole second first; only the second
    that a percentile falls into is then looked at by the microsecond. So a busy group spreads over
    many tasks, and the rows that one task orders are bounded by the seconds of the range and the microseconds of a second.
    Null delays are left out.
    """
    by = list(by)
    second = F.floor(F.col(delay) / 1_000_000).alias("_second")
    counts = delays.where(F.col(delay).isNotNull()).groupBy(*by, second, delay).agg(F.count("*").alias("_rows"))
    seconds = counts.groupBy(*by, "_second").agg(F.sum("_rows").alias("_rows"))
    group = Window.partitionBy(*by)
    upto = group.orderBy("_second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    percent = F.explode(F.array(*map(F.lit, percents))).alias("_percent")
    place = F.expr("(n * _percent + 99) div 100 - _upto + _rows")  # counted from the start of its second
    wanted = (seconds.select(*by, "_second", "_rows", F.sum("_rows").over(upto).alias("_upto"),
                             F.sum("_rows").over(group).alias("n"))
              .select("*", percent).withColumn("_place", place)
              .where((F.col("_place") > 0) & (F.col("_place") <= F.col("_rows")))
              .select(*by, "_second", "n", "_percent", "_place"))
    within = Window.partitionBy(*by, "_second", "_percent").orderBy(delay).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    reached = (counts.join(wanted, [*by, "_second"]).withColumn("_reached", F.sum("_rows").over(within))
               .where(F.col("_reached") >= F.col("_place")))
    return reached.groupBy(*by, "n").agg(
        *((F.min(F.when(F.col("_percent") == p, F.col(delay))) / 1_000_000).alias(f"p{p}") for p in percents))
