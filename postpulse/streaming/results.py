"""The topic of enriched posts: publishing it from the post topic, and landing it as a typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.sentiment import sentiment_label
from postpulse.functions.text import text_length
from postpulse.functions.times import render_recv_time
from postpulse.sources import messages as M
from postpulse.sources.topics import RESULT_TOPIC, read_topic
from postpulse.streaming.offsets import start_once
from postpulse.streaming.runner import Job
from postpulse.streaming.sinks import Sink, read_messages, write_batch, write_messages

_DATE, _CLOCK = r"^\d{4}-\d{2}-\d{2}", r"\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

ENRICHED_TABLE = ("kafka_partition int, kafka_offset bigint, tweet string, length int, polarity double, "
                  "sentiment string, recv_time timestamp, fetched_at timestamp")


def _time(text: Column, between: str) -> Column:
    return F.when(text.rlike(_DATE + between + _CLOCK), text.try_cast("timestamp"))


def parse_enriched(messages: DataFrame) -> DataFrame:
    """The typed fields of enriched posts, with ``valid`` and the ``raw`` value.

    Valid is a value that is one JSON object and nothing else, with tweet and sentiment as strings, length as a whole
    number that fits, polarity as a number, and both times as the jobs write them.
    """
    field = F.col("_v")

    def typed(name: str, kind: str) -> Column:
        return F.try_variant_get(field, f"$.{name}", kind)

    def json_type(name: str) -> Column:
        return F.schema_of_variant(typed(name, "variant"))

    number = json_type("polarity").isin(*M.NUMBER_TYPES) | json_type("polarity").startswith("DECIMAL")
    times = {"recv_time": _time(typed("recv_time", "string"), " "), "fetched_at": _time(typed("fetched_at", "string"), "T")}
    valid = (F.schema_of_variant(field).startswith("OBJECT") & (json_type("tweet") == "STRING")
             & (json_type("sentiment") == "STRING") & json_type("length").isin(*M.INTEGER_TYPES)
             & typed("length", "int").isNotNull() & number & times["recv_time"].isNotNull() & times["fetched_at"].isNotNull())
    return messages.select(*M.MESSAGE_KEY, F.col("value").alias("raw"), M.parse_alone("value").alias("_v")).select(
        *M.MESSAGE_KEY, "raw", F.coalesce(valid, F.lit(False)).alias("valid"), typed("tweet", "string").alias("tweet"),
        typed("length", "int").alias("length"), typed("polarity", "double").alias("polarity"),
        typed("sentiment", "string").alias("sentiment"), *(time.alias(name) for name, time in times.items()))


def enriched_posts(parsed: DataFrame) -> DataFrame:
    """The valid messages as typed rows."""
    return parsed.where("valid").drop("raw", "valid")


def read_enriched_stream(spark: SparkSession, **kwargs) -> DataFrame:
    """The valid messages of the enriched topic as a stream of typed rows."""
    return enriched_posts(parse_enriched(read_topic(spark, RESULT_TOPIC, **kwargs)))


def land_enriched_job(messages: DataFrame, out: str, dedupe_delay: str | None = None,
                      trigger: dict | None = None) -> Job:
    """Lands the topic as a typed table and a table of rejects, each message in one of them, once."""
    posts, rejects = Sink(f"{out}/posts"), Sink(f"{out}/rejects")

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = parse_enriched(df).persist()
        write_batch(enriched_posts(parsed), posts, batch_id)
        write_batch(M.rejected_messages(parsed), rejects, batch_id)
        parsed.unpersist()

    return Job([start_once(messages, out, batch, dedupe_delay, trigger)], out)


def read_landed_enriched(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(f"{ENRICHED_TABLE}, batch_id long").parquet(f"{out}/posts").drop("batch_id")


def enriched_messages(parsed: DataFrame, received: Column | None = None) -> DataFrame:
    """(kafka_partition, kafka_offset, topic, key, value): the enriched message of each valid post message.

    The key is the post message's partition and offset, such as '2-1017'.
    """
    received = F.current_timestamp() if received is None else received
    record = F.struct(
        F.col("text").alias("tweet"), text_length("text").alias("length"), "polarity",
        sentiment_label("polarity").alias("sentiment"), render_recv_time(received).alias("recv_time"),
        F.col("fetched_at_text").alias("fetched_at"))
    return parsed.where("valid").select(*M.MESSAGE_KEY, F.lit(RESULT_TOPIC).alias("topic"),
                                        F.concat_ws("-", *M.MESSAGE_KEY).alias("key"),
                                        F.to_json(record, {"ignoreNullFields": "false"}).alias("value"))


def publish_enriched_job(messages: DataFrame, out: str, sink: Sink | None = None, dedupe_delay: str | None = None,
                         trigger: dict | None = None) -> Job:
    """Publishes each valid post message, enriched, to ``sink``: a topic, or files under ``out``."""
    sink = sink or Sink(f"{out}/messages")
    rejects = Sink(f"{out}/rejects")

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = M.parse_post_messages(df).persist()
        write_messages(enriched_messages(parsed), sink, batch_id)
        write_batch(M.rejected_messages(parsed), rejects, batch_id)
        parsed.unpersist()

    return Job([start_once(messages, out, batch, dedupe_delay, trigger)], out)


def read_enriched_messages(spark: SparkSession, out: str) -> DataFrame:
    """(kafka_partition, kafka_offset, topic, value): the published messages, by the post message they come from."""
    source = F.split("key", "-")
    return read_messages(spark, Sink(f"{out}/messages")).select(
        source[0].cast("int").alias("kafka_partition"), source[1].cast("bigint").alias("kafka_offset"), "topic", "value")
