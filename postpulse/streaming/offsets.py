"""Counting each message of a topic once, however often it is captured.

What has been seen is kept as ranges of offsets. A topic without gaps needs one range for
each of its partitions, whatever its age, where a set of all messages would grow with it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.sources.messages import MESSAGE_KEY
from postpulse.streaming.runner import start
from postpulse.streaming.tables import SnapshotTable

STRETCH = 1 << 17  # offsets of a partition that are put into ranges together


def offset_ranges(messages: DataFrame) -> DataFrame:
    """(kafka_partition, stretch, first, last): the unbroken ranges of offsets among the messages."""
    keys = messages.select(*MESSAGE_KEY, F.floor(F.col("kafka_offset") / STRETCH).alias("stretch")).distinct()
    place = F.row_number().over(Window.partitionBy("kafka_partition", "stretch").orderBy("kafka_offset"))
    return (keys.withColumn("run", F.col("kafka_offset") - place).groupBy("kafka_partition", "stretch", "run")
            .agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last")).drop("run"))


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """(kafka_partition, first, last): ranges that overlap or touch become one."""
    order = Window.partitionBy("kafka_partition").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = ranges.withColumn("starts", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("long"))
    return (starts.withColumn("run", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("kafka_partition", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .select("kafka_partition", "first", "last"))


class SeenMessages:
    """The offset ranges that a job has processed, as a table that each batch replaces."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = SnapshotTable(spark, folder, "kafka_partition int, first bigint, last bigint")

    def fresh(self, messages: DataFrame, arrived: DataFrame, batch_id: int) -> DataFrame:
        """The messages that no earlier batch had, each once. ``arrived`` has their ranges."""
        seen, new = self.table.before(batch_id).alias("seen"), arrived.alias("new")
        # Mostly nothing overlaps, and Spark then leaves out the second join.
        again = new.join(seen, F.expr("seen.kafka_partition = new.kafka_partition and seen.last >= new.first "
                                      "and seen.first <= new.last")).select(
            "new.kafka_partition", "stretch", F.greatest("seen.first", "new.first").alias("first"),
            F.least("seen.last", "new.last").alias("last")).alias("again")
        once = messages.dropDuplicates(list(MESSAGE_KEY)).alias("once")
        return once.join(again, F.expr(
            f"once.kafka_partition = again.kafka_partition and floor(once.kafka_offset / {STRETCH}) = again.stretch "
            "and once.kafka_offset between again.first and again.last"), "left_anti")

    def remember(self, arrived: DataFrame, batch_id: int) -> None:
        ranges = self.table.before(batch_id).unionByName(arrived.drop("stretch"))
        self.table.replace(joined_ranges(ranges), batch_id)


def start_once(messages: DataFrame, out: str, batch: Callable[[DataFrame, int], None],
               dedupe_delay: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Starts a job whose ``batch`` gets every message of the stream once.

    A message is known by partition and offset. By default copies are found at any distance.
    A topic with very many gaps (a compacted one, or one written in transactions) has as many
    ranges; give a ``dedupe_delay`` there, such as '1 hour' of broker time, within which
    copies are looked for instead.
    """
    if dedupe_delay:
        stream = messages.withWatermark("kafka_ts", dedupe_delay).dropDuplicatesWithinWatermark(list(MESSAGE_KEY))
        return start(stream, f"{out}/checkpoint", batch=batch, trigger=trigger)
    seen = SeenMessages(messages.sparkSession, f"{out}/seen")

    def run(df: DataFrame, batch_id: int) -> None:
        arrived = offset_ranges(df).persist()  # a second look at the batch, at its offsets only
        batch(seen.fresh(df, arrived, batch_id), batch_id)
        seen.remember(arrived, batch_id)
        arrived.unpersist()

    return start(messages, f"{out}/checkpoint", batch=run, trigger=trigger)
