"""Count envelopes of a stream's windows: one for each window and count topic, empty windows included.

A window stays open until a post has come that is a while later, so posts of one window may
arrive in several micro-batches. Counts of open windows are kept as a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.config import BATCH_INTERVAL, COUNT_TOPICS
from postpulse.streaming.tables import SnapshotTable

CLOSE_DELAY = "10 seconds"
NOTHING = '{"data":[]}'


def _micros(spark: SparkSession, interval: str) -> int:
    start = "timestamp '1970-01-01 00:00:00'"
    return spark.sql(f"select unix_micros({start} + interval {interval}) - unix_micros({start})").first()[0]


def _packed(counts: DataFrame) -> DataFrame:
    """(batch_start, data): the envelopes of each window of (counter, batch_start, key, n), in the order of the topics."""
    pair = F.array(F.col("key").cast("variant"), F.col("n").cast("variant"))
    lists = [F.collect_list(F.when(F.col("counter") == counter, pair)) for counter in COUNT_TOPICS]
    return counts.groupBy("batch_start").agg(F.array(*(F.to_json(F.struct(x.alias("data"))) for x in lists)).alias("data"))


def _messages(packed: DataFrame) -> DataFrame:
    """(topic, key, value, batch_start): one message for each topic; the key names the window."""
    values = [F.struct(F.lit(topic).alias("topic"), F.coalesce(F.col("data")[k], F.lit(NOTHING)).alias("value"))
              for k, topic in enumerate(COUNT_TOPICS.values())]
    found = packed.select("batch_start", F.col("batch_start").cast("string").alias("key"), F.explode(F.array(*values)).alias("message"))
    return found.select("message.topic", "key", "message.value", "batch_start")


def envelopes(counts: DataFrame) -> DataFrame:
    """(topic, key, value, batch_start): the envelopes of every window that occurs in the counts."""
    return _messages(_packed(counts))


class WindowEnvelopes:
    """Takes the counts of each micro-batch and gives the envelopes of the windows that it closes.

    Every window from the first post on gets one envelope a topic, in one micro-batch. A post
    that comes after its window has closed counts in the oldest open one, so that the sum of
    all envelopes stays right.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str = BATCH_INTERVAL, delay: str = CLOSE_DELAY):
        # A row without a counter says which window is published next.
        self.table = SnapshotTable(spark, folder, "counter string, batch_start timestamp, key string, n bigint")
        self.spark, self.step, self.delay = spark, _micros(spark, interval), _micros(spark, delay)

    def _all(self, counts: DataFrame, first: int, end: int) -> DataFrame:
        """The envelopes of all windows from ``first`` to before ``end``."""
        start = F.timestamp_micros(F.col("id") * self.step).alias("batch_start")
        windows = self.spark.range(first // self.step, end // self.step).select(start)
        return _messages(windows.join(_packed(counts), "batch_start", "left"))

    def _state(self, rows: DataFrame) -> tuple[int | None, int | None, int | None]:
        """The next window to publish, if one has been, and the first and last one with counts."""
        start = F.unix_micros("batch_start")
        return tuple(rows.agg(F.max(F.when(F.col("counter").isNull(), start)), F.min(F.when(F.col("counter").isNotNull(), start)),
                              F.max(F.when(F.col("counter").isNotNull(), start))).first())

    def close(self, counts: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The envelopes that a batch with these counts closes, and the rows to ``keep`` for the next."""
        rows = self.table.before(batch_id).unionByName(counts)
        mark, first, last = self._state(rows)
        if last is None:
            return _messages(_packed(counts)), rows
        first = first if mark is None else mark
        end = max(first, (last - self.delay) // self.step * self.step)
        floor = F.timestamp_micros(F.lit(first).cast("long"))
        totals = (rows.filter("counter is not null").withColumn("batch_start", F.greatest("batch_start", floor))
                  .groupBy("counter", "batch_start", "key").agg(F.sum("n").cast("bigint").alias("n")))
        border = F.timestamp_micros(F.lit(end).cast("long"))
        kept = totals.filter(F.col("batch_start") >= border)
        if mark is not None or end > first:
            nothing = F.lit(None)
            kept = kept.unionByName(self.spark.range(1).select(
                nothing.cast("string").alias("counter"), border.alias("batch_start"), nothing.cast("string").alias("key"),
                nothing.cast("bigint").alias("n")))
        return self._all(totals.filter(F.col("batch_start") < border), first, end), kept

    def keep(self, rows: DataFrame, batch_id: int) -> None:
        self.table.replace(rows, batch_id)

    def still_open(self) -> DataFrame:
        """The envelopes of the windows that no batch has closed yet, as they are now."""
        rows = self.table.read()
        mark, first, last = self._state(rows)
        counts = rows.filter("counter is not null")
        if last is None:
            return _messages(_packed(counts))
        return self._all(counts, first if mark is None else mark, last + self.step)
