"""Batch-id keyed outputs for ``foreachBatch``: replays overwrite, so writes are idempotent.

Structured Streaming may run a micro-batch again after a failure. Every output here is
written to ``<path>/batch_id=<id>`` with overwrite, so a replayed batch replaces its own
earlier attempt instead of adding a second copy. Readers see the union of batches.

Messages (rows with topic, key and value) can instead go to Kafka, for which the connector
jar must be on the classpath. Kafka writes are at-least-once: a replayed batch sends its
messages again, with the same keys, by which readers can drop the repeats.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


@dataclass(frozen=True)
class Sink:
    """Where an output goes: a folder of parquet or JSON files, or a Kafka topic."""

    path: str
    format: str = "parquet"
    options: dict = field(default_factory=dict, hash=False)

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"


def write_messages(messages: DataFrame, sink: Sink, batch_id: int) -> None:
    """Publish one micro-batch's messages (topic, key, value) to Kafka, or as files."""
    rows = messages.select("topic", F.col("key").cast("string").alias("key"), "value")
    if sink.format == "kafka":
        rows.write.format("kafka").options(**sink.options).save()
    else:
        write_batch(rows, sink, batch_id)


def write_batch(df: DataFrame, sink: Sink, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch overwrites them."""
    (df.write.mode("overwrite").format(sink.format).options(**sink.options)
     .save(sink.batch_path(batch_id)))


def read_batches(spark: SparkSession, sink: Sink, schema: StructType | None = None) -> DataFrame:
    """All batches written to a file sink, with their ``batch_id``."""
    reader = spark.read.format(sink.format)
    if schema is not None:
        reader = reader.schema(StructType(schema.fields + [StructField("batch_id", LongType())]))
    return reader.load(sink.path)


def read_messages(spark: SparkSession, sink: Sink) -> DataFrame:
    """(topic, key, value): the messages of all batches of a file sink."""
    return spark.read.format(sink.format).schema("topic string, key string, value string, batch_id long") \
        .load(sink.path).drop("batch_id")
