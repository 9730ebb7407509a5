"""Row-wise post operators: enrichment, feed rows, filters and sorts, newest posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from postpulse.config import FEED_SIZE
from postpulse.functions.sentiment import sentiment_label, signed_polarity
from postpulse.functions.text import text_length
from postpulse.functions.times import (clock_of_day, render_created_at, render_iso,
                                       render_recv_time, time_of_day)

# Sampled rows for each range of a sorted feed; more make the ranges more even.
SAMPLED_PER_RANGE = 20


def stamp_times(posts: DataFrame, now: Column | None = None, keep: Sequence[str] = ("post_id",)) -> DataFrame:
    """Creation and fetch times as the producer writes them, plus the job's receive time."""
    now = now if now is not None else F.current_timestamp()
    return posts.select(*keep, render_created_at("created_at").alias("created_at"),
                        render_iso("fetched_at").alias("fetched_at"),
                        render_recv_time(now).alias("recv_time"))


def enrich_posts(posts: DataFrame, now: Column | None = None, keep: Sequence[str] = ("post_id",)) -> DataFrame:
    """The enriched row the stream job publishes: raw text, length, polarity, label, times."""
    now = now if now is not None else F.current_timestamp()
    return posts.select(*keep, F.col("text").alias("tweet"), text_length("text").alias("length"),
                        F.col("polarity"), sentiment_label("polarity").alias("sentiment"),
                        render_recv_time(now).alias("recv_time"),
                        render_iso("fetched_at").alias("fetched_at"))


def feed_view(posts: DataFrame, now: Column | None = None, keep: Sequence[str] = ("post_id",)) -> DataFrame:
    """Dashboard feed rows: raw text, signed polarity, fetch time of day, display time."""
    now = now if now is not None else F.current_timestamp()
    return posts.select(*keep, F.col("text").alias("tweet"),
                        signed_polarity("polarity").alias("polarity"),
                        time_of_day("fetched_at").alias("fetched_at"),
                        clock_of_day(now).alias("dashboard_time"))


def filter_feed(feed: DataFrame, *conditions: Column) -> DataFrame:
    """Apply every user-chosen column filter to the feed."""
    out = feed
    for c in conditions:
        out = out.where(c)
    return out


def sort_feed(feed: DataFrame, columns: Sequence[str], ascending: Sequence[bool], position: str = "pos",
              ranges: int | None = None) -> DataFrame:
    """Number the feed in a user-chosen order, 1, 2, ... without gathering the rows into one task.

    ``columns`` and ``ascending`` mean what they mean in ``DataFrame.orderBy``: nulls come first, or last if
    descending. End with columns that tell rows apart, as equal rows are numbered by one task.

    Borders from a sample of the rows cut the order into ``ranges``, by default as many as there are shuffle
    partitions. A row's position is the number of rows in the ranges before its own, counted exactly, plus its
    number within. The feed is read for each of the three steps, and nothing is written.
    """
    ranges = ranges or int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.unix_micros(name) if feed.schema[name].dataType == TimestampType() else F.col(name) for name in columns]
    order = [F.col(name).asc() if up else F.col(name).desc() for name, up in zip(columns, ascending)]
    sample = (feed.select(*(key.alias(f"_{k}") for k, key in enumerate(keys))).orderBy(F.rand(1)).limit(ranges * SAMPLED_PER_RANGE)
              .orderBy([f"_{k}" for k in range(len(keys))], ascending=list(ascending)))
    types = [field.dataType for field in sample.schema]
    borders = sample.collect()[SAMPLED_PER_RANGE::SAMPLED_PER_RANGE]

    def reached(border: Sequence) -> Column:
        """Whether a row is at or behind the border; values are compared in structs, where null is the least."""
        behind = F.lit(True)
        for key, up, value, kind in reversed(list(zip(keys, ascending, border, types))):
            own, other = F.struct(key.alias("k")), F.struct(F.lit(value).cast(kind).alias("k"))
            behind = (own > other if up else own < other) | ((own == other) & behind)
        return behind

    def find(first: int, last: int) -> Column:
        """The range from ``first`` to ``last`` that a row is in, by halving."""
        if first == last:
            return F.lit(first)
        middle = (first + last + 1) // 2
        return F.when(reached(borders[middle - 1]), find(middle, last)).otherwise(find(first, middle - 1))

    placed = feed.withColumn("_range", find(0, len(borders)))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    numbered = placed.withColumn("_number", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn(position, (F.col("_offset") + F.col("_number")).cast("bigint")).drop("_range", "_number", "_offset"))


def latest(df: DataFrame, order: Sequence[Column], n: int = FEED_SIZE, rank: str = "rank") -> DataFrame:
    """The first n rows in ``order``, ranked 1..n (TakeOrderedAndProject, n rows per task)."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def latest_posts(posts: DataFrame, n: int = FEED_SIZE) -> DataFrame:
    """The n most recently fetched posts, newest first, ties by post_id descending."""
    order = [F.col("fetched_at").desc(), F.col("post_id").desc()]
    return latest(posts.select("post_id", "text", "fetched_at", "polarity"), order, n) \
        .select("rank", "post_id", "text", "fetched_at", "polarity")
