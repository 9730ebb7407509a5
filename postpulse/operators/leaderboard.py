"""The dashboard's lossy leaderboard: add each envelope (or poll), keep the top K, forget the rest.

The result depends on the order of envelopes, so it is a sequential fold per topic. Most
keys never reach the board, and these are found and dropped in parallel before the fold: a
key can only enter if it is among the K largest of some step's own sums. What is left, a few
sums for each step, is sorted by step and folded in one pass that holds the board only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.config import DEFAULT_TOP_K, TOP_K_BY_TOPIC
from postpulse.session import ship_package

# The kept totals of each topic. A row without n says how many envelopes its unfinished step has so far.
BOARD_SCHEMA = "topic string, key string, n bigint, envelopes bigint"


def _order(item):
    key, n = item
    return (-n, key is None, key if key is not None else "")


def _size(k_by_topic: dict | None, default_k: int) -> Column:
    sizes = TOP_K_BY_TOPIC if k_by_topic is None else k_by_topic
    pairs = [F.lit(value) for item in sizes.items() for value in item]
    return F.coalesce(F.create_map(*pairs)[F.col("topic")], F.lit(default_k)) if pairs else F.lit(default_k)


def _best_first(*by: str) -> Window:
    return Window.partitionBy(*by).orderBy(F.desc("n"), F.asc_nulls_last("key"))


def step_sums(board: DataFrame, parsed: DataFrame, envelopes_per_step: int) -> DataFrame:
    """(topic, step, key, n, open): what each step adds. ``open`` marks a last step with too few envelopes.

    A row without n stands for a step that adds nothing.
    """
    valid = parsed.where("valid").select("topic", "kafka_offset", "pairs")
    carried = board.where("n is null").select("topic", F.col("envelopes").alias("carried"))
    place = F.row_number().over(Window.partitionBy("topic").orderBy("kafka_offset"))
    envelopes = (valid.select("topic", "kafka_offset").distinct().join(carried, "topic", "left")
                 .withColumn("place", place + F.coalesce("carried", F.lit(0)) - 1)
                 .withColumn("last", F.max("place").over(Window.partitionBy("topic")))
                 .select("topic", "kafka_offset", F.floor(F.col("place") / envelopes_per_step).alias("step"), "last"))
    pairs = (valid.join(envelopes, ["topic", "kafka_offset"])
             .select("topic", "step", "last", F.explode_outer("pairs").alias("p"))
             .groupBy("topic", "step", "last", F.col("p.key").alias("key")).agg(F.sum("p.n").alias("n")))
    return pairs.select("topic", "step", "key", "n", "last",
                        ((F.col("step") + 1) * envelopes_per_step > F.col("last") + 1).alias("open"))


def fold_envelopes(board: DataFrame, parsed: DataFrame, k_by_topic: dict | None = None,
                   default_k: int = DEFAULT_TOP_K, envelopes_per_step: int = 1) -> DataFrame:
    """The board after adding the valid envelopes of ``parsed`` (see ``parse_envelopes``) in offset order.

    After each ``envelopes_per_step`` envelopes (1: after every envelope; 50: per dashboard
    poll) the totals are cut to the K largest, ties by key ascending, null last. An unfinished
    step keeps all its keys, for the next call to go on with.
    """
    ship_package(board.sparkSession)
    size = _size(k_by_topic, default_k)
    sums = step_sums(board, parsed, envelopes_per_step)
    kept = board.where("n is not null").select("topic", "key", "n")
    # With a negative count a key may enter by the fall of others, so such a topic keeps all of its keys.
    falling = sums.select("topic", "n").unionByName(kept.select("topic", "n")).where("n < 0").select("topic").distinct()
    best = (sums.where("n is not null").withColumn("rank", F.row_number().over(_best_first("topic", "step")))
            .where(F.col("rank") <= size).select("topic", "key"))
    entering = best.unionByName(kept.select("topic", "key")).distinct().withColumn("enters", F.lit(True)).alias("e")
    chosen = (sums.alias("s").join(entering, F.expr("s.topic <=> e.topic and s.key <=> e.key"), "left")
              .join(falling.alias("f"), F.expr("s.topic <=> f.topic"), "left")
              .where("e.enters or f.topic is not null or s.open or s.n is null")
              .select("s.topic", "s.step", "s.key", "s.n", "s.open", "s.last"))
    before = kept.select("topic", F.lit(-1).cast("bigint").alias("step"), "key", "n", F.lit(True).alias("open"),
                         F.lit(None).cast("bigint").alias("last"))
    marks = board.where("n is null").select("topic", F.lit(-1).cast("bigint").alias("step"), F.lit(None).cast("string").alias("key"),
                                            F.lit(None).cast("bigint").alias("n"), F.lit(True).alias("open"),
                                            (F.col("envelopes") - 1).alias("last"))
    ordered = (before.unionByName(marks).unionByName(chosen).withColumn("size", size)
               .repartition("topic").sortWithinPartitions("topic", "step"))

    def fold(batches):
        import pandas as pd

        def rows(topic, totals, last):
            marked = [(topic, None, None, (last + 1) % envelopes_per_step)]
            return pd.DataFrame([(topic, key, n, None) for key, n in totals.items()] + marked,
                                columns=["topic", "key", "n", "envelopes"]).astype({"n": "Int64", "envelopes": "Int64"})

        now, totals, last = None, {}, -1  # (topic, step, open, size) of the step being added
        for pdf in batches:
            columns = (pdf[c].astype(object).where(pdf[c].notna(), None)
                       for c in ("topic", "step", "open", "size", "key", "n", "last"))
            for topic, step, is_open, size, key, n, upto in zip(*columns):
                if now is None or (topic, step) != now[:2]:
                    if now is not None and not now[2]:
                        totals = dict(sorted(totals.items(), key=_order)[:now[3]])
                    if now is not None and topic != now[0]:
                        yield rows(now[0], totals, last)
                        totals, last = {}, -1
                    now = topic, step, is_open, size
                if upto is not None:
                    last = int(upto)
                if n is not None:
                    totals[key] = totals.get(key, 0) + int(n)
        if now is not None:
            if not now[2]:
                totals = dict(sorted(totals.items(), key=_order)[:now[3]])
            yield rows(now[0], totals, last)

    return ordered.mapInPandas(fold, BOARD_SCHEMA)


def ranked(board: DataFrame, k_by_topic: dict | None = None, default_k: int = DEFAULT_TOP_K) -> DataFrame:
    """(topic, rank, key, n): the K largest totals of each topic of a board."""
    return (board.where("n is not null").withColumn("rank", F.row_number().over(_best_first("topic")))
            .where(F.col("rank") <= _size(k_by_topic, default_k)).select("topic", "rank", "key", "n"))
