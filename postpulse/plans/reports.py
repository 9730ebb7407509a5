"""Reports and jobs that watch the pipeline: places, trends, delays, the archive and the result topic.

Every query takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.operators.archive import merge_deliveries, read_archive
from postpulse.operators.counts import top_k_within
from postpulse.operators.delays import delay_between, delay_percentiles
from postpulse.operators.places import locations_by_place
from postpulse.session import pin_utc, run_dir
from postpulse.sources.messages import MESSAGE_KEY
from postpulse.sources.tables import read_table, stream_table
from postpulse.streaming import results as R
from postpulse.streaming.jobs import hourly_hashtags_job, read_hourly_hashtags

DAY = 24 * 3600


def location_leaderboard_normalised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post counts and ranks of every raw location, next to those of the place it names."""
    return locations_by_place(read_table(spark, tables_dir, "posts"))


def archive_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges the deliveries of all posts into a table stored by day of writing, and reads it back."""
    pin_utc(spark)
    posts = read_table(spark, tables_dir, "posts")
    path = f"{run_dir(spark, 'archive')}/posts"
    merge_deliveries(posts, path)
    return read_archive(posts, path).select("post_id", "day", *(name for name in posts.columns if name != "post_id"))


def rising_hashtags(hourly: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """(window_start, rank, tag, n, before, rise): per hour, the tags most above their level of the ``hours`` before."""
    earlier = Window.partitionBy("tag").orderBy(F.unix_seconds("window_start")).rangeBetween(-hours * 3600, -1)
    rises = (hourly.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
             .withColumn("rise", hours * F.col("n") - F.col("before")).where("rise > 0"))
    return top_k_within(rises, ("window_start",), "tag", k, value="rise").select(
        "window_start", "rank", "tag", "n", "before", "rise")


def emerging_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten hashtags of each hour that rise most above their previous day, over the post stream."""
    pin_utc(spark)
    out = run_dir(spark, "emerging-hashtags")
    hourly_hashtags_job(stream_table(spark, tables_dir, "posts"), out).wait()
    return rising_hashtags(read_hourly_hashtags(spark, out))


def pipeline_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(stage, hour, n, p50, p95, p99): delays of the producer and of the stream job, by hour of fetch time."""
    pin_utc(spark)
    posts = read_table(spark, tables_dir, "posts")
    results = R.enriched_posts(R.parse_enriched(read_table(spark, tables_dir, "result_messages")
                                                .dropDuplicates(list(MESSAGE_KEY))))
    hour = F.date_trunc("hour", "fetched_at").alias("hour")
    delays = (posts.select(F.lit("producer").alias("stage"), hour, delay_between("created_at", "fetched_at").alias("delay"))
              .unionByName(results.select(F.lit("stream").alias("stage"), hour,
                                          delay_between("fetched_at", "recv_time").alias("delay"))))
    return delay_percentiles(delays, ("stage", "hour"))


def land_enriched_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed table landed from the topic of enriched posts."""
    pin_utc(spark)
    out = run_dir(spark, "landed-results")
    R.land_enriched_job(stream_table(spark, tables_dir, "result_messages"), out).wait()
    return R.read_landed_enriched(spark, out)


def publish_enriched_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched message of every valid post message, as published on the result topic."""
    pin_utc(spark)
    out = run_dir(spark, "published-results")
    R.publish_enriched_job(stream_table(spark, tables_dir, "post_messages"), out).wait()
    return R.read_enriched_messages(spark, out)
