"""Reading message topics as streams: Kafka when the connector is present, landed files otherwise.

Every reader returns the same columns whatever the source:
``kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string``
(plus ``topic`` for multi-topic reads), so the decoders do not care where messages came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.config import COUNT_TOPICS
from postpulse.sources.messages import parse_post_messages
from postpulse.sources.tables import stream_parquet

POST_TOPIC = "test"
RESULT_TOPIC = "result"


def read_topic(spark: SparkSession, topics: str | Sequence[str], *, source: str = "kafka",
               path: str | None = None, options: dict | None = None,
               max_per_trigger: int | None = None) -> DataFrame:
    """A stream of the messages of ``topics``.

    ``source='kafka'`` subscribes with the given options (``kafka.bootstrap.servers``
    and so on); ``maxOffsetsPerTrigger`` bounds each micro-batch. ``source='files'``
    reads landed parquet files holding the same columns from ``path``.
    """
    names = [topics] if isinstance(topics, str) else list(topics)
    if source == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", ",".join(names))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        raw = reader.load()
        return raw.select("topic", F.col("partition").alias("kafka_partition"),
                          F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
                          F.col("value").cast("string").alias("value"))
    if source == "files":
        if path is None:
            raise ValueError("a file source needs a path")
        stream = stream_parquet(spark, path, max_per_trigger)
        if "topic" in stream.columns and len(names) >= 1:
            stream = stream.where(F.col("topic").isin(*names))
        return stream
    raise ValueError(f"unknown source {source!r}")


def read_post_stream(spark: SparkSession, **kwargs) -> DataFrame:
    """The post topic, decoded: typed fields, ``valid`` flag and the raw value."""
    return parse_post_messages(read_topic(spark, POST_TOPIC, **kwargs))


def read_count_envelope_stream(spark: SparkSession, **kwargs) -> DataFrame:
    """The four count topics, as raw envelopes with their topic."""
    return read_topic(spark, list(COUNT_TOPICS.values()), **kwargs)
