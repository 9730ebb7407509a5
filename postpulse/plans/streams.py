"""Streaming jobs and the remaining reports as named queries over a folder of tables.

Each streaming query replays a landed table as a stream (``availableNow``) through
its checkpointed job into a fresh folder under the shared checkpoint directory,
then reads the job's table back. Run continuously, the same jobs take a Kafka or
file stream and a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.config import BATCH_INTERVAL, POLL_MAX_ENVELOPES
from postpulse.operators import counts as C
from postpulse.operators.heavy_hitters import heavy_hitters
from postpulse.session import pin_utc, run_dir
from postpulse.sources.tables import read_table, stream_table
from postpulse.streaming import jobs as J
from postpulse.streaming.sinks import Sink, read_batches, read_messages, write_messages
from postpulse.streaming.windows import envelopes


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    pin_utc(spark)
    return stream_table(spark, tables_dir, name)


def _stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


def batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(counter, batch_start, key, n): per-800 ms-window counts over the post stream."""
    out = run_dir(spark, "batch-counts")
    J.batch_counts_job(_stream(spark, tables_dir, "posts"), _stop(spark, tables_dir), out).wait()
    return J.read_batch_counts(spark, out)


def running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(counter, key, n): totals since the start of the post stream."""
    out = run_dir(spark, "running-counts")
    J.running_counts_job(_stream(spark, tables_dir, "posts"), _stop(spark, tables_dir), out).wait()
    return J.read_running_counts(spark, out)


def hourly_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(window_start, rank, tag, n): the ten most used hashtags per hour of fetch time."""
    out = run_dir(spark, "hourly-hashtags")
    J.hourly_hashtags_job(_stream(spark, tables_dir, "posts"), out).wait()
    return J.read_hourly_top_hashtags(spark, out, 10)


def hourly_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(window_start, sentiment, n, share): sentiment mix per hour of fetch time over the post stream."""
    out = run_dir(spark, "hourly-sentiment")
    J.hourly_sentiment_job(_stream(spark, tables_dir, "posts"), out).wait()
    return J.read_hourly_sentiment(spark, out)


def rolling_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rank, post_id, tweet, length, polarity, sentiment, fetched_at): the 50 newest posts."""
    out = run_dir(spark, "rolling-feed")
    J.rolling_feed_job(_stream(spark, tables_dir, "posts"), out).wait()
    return J.read_rolling_feed(spark, out)


def bounded_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, rank, key, n): the lossy leaderboard after folding every envelope in order."""
    out = run_dir(spark, "bounded-leaderboard")
    J.bounded_leaderboard_job(_stream(spark, tables_dir, "count_envelopes"), out).wait()
    return J.read_leaderboard(spark, out)


def poll_merged_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, rank, key, n): the leaderboard as the dashboard polls it, 50 envelopes per poll."""
    out = run_dir(spark, "poll-leaderboard")
    J.bounded_leaderboard_job(_stream(spark, tables_dir, "count_envelopes"), out,
                              envelopes_per_step=POLL_MAX_ENVELOPES).wait()
    return J.read_leaderboard(spark, out)


def dashboard_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, rank, key, n): top keys of the running totals of every count topic."""
    out = run_dir(spark, "dashboard-leaderboards")
    J.dashboard_leaderboards_job(_stream(spark, tables_dir, "count_envelopes"), out).wait()
    return J.read_dashboard_leaderboards(spark, out)


def live_post_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(counter, batch_start, key, n): the stream job's per-window counts over the post topic."""
    out = run_dir(spark, "live-analytics")
    J.live_post_analytics_job(_stream(spark, tables_dir, "post_messages"), _stop(spark, tables_dir), out).wait()
    return J.read_live_counts(spark, out)


def land_post_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed post table landed from the post topic (one row per valid message)."""
    out = run_dir(spark, "landed-posts")
    J.land_post_messages_job(_stream(spark, tables_dir, "post_messages"), out).wait()
    return read_batches(spark, Sink(f"{out}/posts")).drop("batch_id")


def dashboard_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed table: the 50 newest valid post messages."""
    out = run_dir(spark, "dashboard-feed")
    J.dashboard_feed_job(_stream(spark, tables_dir, "post_messages"), out).wait()
    return J.read_dashboard_feed(spark, out)


def write_count_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, batch_start, value): one JSON envelope per count topic and 800 ms window that holds a post."""
    pin_utc(spark)
    counts = J.windowed_counts(read_table(spark, tables_dir, "posts"), _stop(spark, tables_dir), BATCH_INTERVAL)
    sink = Sink(f"{run_dir(spark, 'count-envelopes')}/envelopes")
    write_messages(envelopes(counts), sink, 0)
    return read_messages(spark, sink).select("topic", F.col("key").cast("timestamp").alias("batch_start"), "value")


# Heavy hitters: report words with at least 0.1% of all occurrences, error below 0.05%.
HEAVY_SUPPORT = 0.001
HEAVY_ERROR = 0.0005


def approx_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n): frequent words from bounded-memory summaries, counts within 0.05% of N."""
    pin_utc(spark)
    words = C.live_words(read_table(spark, tables_dir, "posts"), _stop(spark, tables_dir))
    return heavy_hitters(words, "word", HEAVY_SUPPORT, HEAVY_ERROR)
