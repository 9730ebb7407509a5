"""Checkpointed streaming jobs built from the batch operators.

Each job takes a streaming DataFrame and an output folder, starts a query whose
checkpoint lives in that folder, and writes through ``foreachBatch`` with batch-id
keyed, overwrite-on-replay outputs. A restart from the checkpoint therefore neither
skips nor repeats rows. Readers beside each job turn the written batches into the
job's table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.config import BATCH_INTERVAL, EXCLUDED_HASHTAGS, FEED_SIZE, TOP_K_BY_TOPIC
from postpulse.functions.sentiment import sentiment_label, signed_polarity
from postpulse.functions.text import clean_training_text, text_length
from postpulse.functions.times import clock_of_day, render_created_at, render_iso
from postpulse.ml.models import positive_probability
from postpulse.operators import counts as C
from postpulse.operators import leaderboard as L
from postpulse.operators import statuses as S
from postpulse.operators.lists import drop_listed
from postpulse.sources import messages as M
from postpulse.sources.topics import POST_TOPIC
from postpulse.streaming.offsets import start_once
from postpulse.streaming.results import enriched_messages
from postpulse.streaming.runner import Job, start
from postpulse.streaming.sinks import Sink, read_batches, read_messages, write_batch, write_messages
from postpulse.streaming.tables import SnapshotTable, TotalsTable
from postpulse.streaming.windows import CLOSE_DELAY, WindowEnvelopes

COUNTS_SCHEMA = T.StructType([
    T.StructField("counter", T.StringType()), T.StructField("batch_start", T.TimestampType()),
    T.StructField("key", T.StringType()), T.StructField("n", T.LongType())])


def _sink(out: str, name: str) -> Sink:
    return Sink(f"{out}/{name}")


def windowed_counts(posts: DataFrame, stop_words, interval: str = BATCH_INTERVAL,
                    excluded: Sequence[str] = EXCLUDED_HASHTAGS) -> DataFrame:
    """(counter, batch_start, key, n) for the rows at hand: tumbling windows of fetched_at.

    Posts are shuffled by window before they are split. Short windows repeat few words, so
    shuffling their counts would move a row for almost every word.
    """
    with_window = (posts.withColumn("batch_start", F.window("fetched_at", interval).start)
                   .select("batch_start", "text", "hashtags", "user_location", "polarity").repartition("batch_start"))
    counts = C.all_counts(with_window, stop_words, excluded, by=("batch_start",))
    return counts.select("counter", "batch_start", "key", "n")


def sum_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge per-batch partial counts into totals (associative, so batch boundaries do not matter)."""
    return partials.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n"))


# ---- per-window counts --------------------------------------------------------------------

def batch_counts_job(posts: DataFrame, stop_words, out: str, interval: str = BATCH_INTERVAL,
                     trigger: dict | None = None) -> Job:
    """Per-window counts of words, hashtags, locations and sentiments.

    Each micro-batch writes the partial counts of its own rows; a window whose rows
    arrive over several micro-batches (late rows) gets several partials, and the table
    sums them. No state is kept between batches, so nothing grows with time.
    """
    sink = _sink(out, "partials")

    def batch(df: DataFrame, batch_id: int) -> None:
        write_batch(windowed_counts(df, stop_words, interval), sink, batch_id)

    return Job([start(posts, f"{out}/checkpoint", batch=batch, trigger=trigger)], out)


def read_batch_counts(spark: SparkSession, out: str) -> DataFrame:
    partials = read_batches(spark, _sink(out, "partials"), COUNTS_SCHEMA)
    return sum_partials(partials, ("counter", "batch_start", "key")).select("counter", "batch_start", "key", "n")


def hourly_hashtags_job(posts: DataFrame, out: str, excluded: Sequence[str] = EXCLUDED_HASHTAGS,
                        trigger: dict | None = None) -> Job:
    """Partial hashtag counts per one-hour window of fetched_at, written per micro-batch."""
    sink = _sink(out, "partials")

    def batch(df: DataFrame, batch_id: int) -> None:
        hours = df.withColumn("window_start", F.window("fetched_at", "1 hour").start)
        write_batch(C.hashtag_counts(hours, excluded, by=("window_start",)), sink, batch_id)

    return Job([start(posts, f"{out}/checkpoint", batch=batch, trigger=trigger)], out)


HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("tag", T.StringType()), T.StructField("n", T.LongType())])


def read_hourly_hashtags(spark: SparkSession, out: str) -> DataFrame:
    """(window_start, tag, n): how often each tag was used in each hour."""
    return sum_partials(read_batches(spark, _sink(out, "partials"), HOURLY_SCHEMA), ("window_start", "tag"))


def read_hourly_top_hashtags(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    return C.top_k_within(read_hourly_hashtags(spark, out), ("window_start",), "tag", k) \
        .select("window_start", "rank", "tag", "n")


def hourly_sentiment_job(posts: DataFrame, out: str, trigger: dict | None = None) -> Job:
    """Partial post counts per (hour of fetched_at, sentiment label), written per micro-batch."""
    sink = _sink(out, "partials")

    def batch(df: DataFrame, batch_id: int) -> None:
        hours = df.withColumn("window_start", F.window("fetched_at", "1 hour").start)
        write_batch(C.sentiment_counts(hours, by=("window_start",)), sink, batch_id)

    return Job([start(posts, f"{out}/checkpoint", batch=batch, trigger=trigger)], out)


HOURLY_SENTIMENT_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()),
                                        T.StructField("sentiment", T.StringType()),
                                        T.StructField("n", T.LongType())])


def read_hourly_sentiment(spark: SparkSession, out: str) -> DataFrame:
    """(window_start, sentiment, n, share): the sentiment mix of each hour."""
    partials = read_batches(spark, _sink(out, "partials"), HOURLY_SENTIMENT_SCHEMA)
    totals = sum_partials(partials, ("window_start", "sentiment"))
    return C.with_share(totals, by=("window_start",)).select("window_start", "sentiment", "n", "share")


# ---- running totals ------------------------------------------------------------------------

def _running_totals(spark: SparkSession, out: str) -> TotalsTable:
    return TotalsTable(spark, f"{out}/totals", ("counter", "key"), "counter string, key string, n bigint")


def running_counts_job(posts: DataFrame, stop_words, out: str, trigger: dict | None = None) -> Job:
    """Totals since the start per (counter, key): each batch adds the counts of its own rows.

    The table of totals is the only state, so nothing is kept twice.
    """
    totals = _running_totals(posts.sparkSession, out)

    def batch(df: DataFrame, batch_id: int) -> None:
        totals.add(C.all_counts(df, stop_words), batch_id)

    return Job([start(posts, f"{out}/checkpoint", batch=batch, trigger=trigger)], out, [totals])


def read_running_counts(spark: SparkSession, out: str) -> DataFrame:
    return _running_totals(spark, out).read().select("counter", "key", "n")


# ---- rolling feed ---------------------------------------------------------------------------

FEED_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("tweet", T.StringType()),
    T.StructField("length", T.IntegerType()), T.StructField("polarity", T.DoubleType()),
    T.StructField("sentiment", T.StringType()), T.StructField("fetched_ts", T.TimestampType())])


def rolling_feed_job(posts: DataFrame, out: str, n: int = FEED_SIZE, trigger: dict | None = None) -> Job:
    """Keep the n newest posts: each batch merges its rows with the kept ones and keeps n.

    Each task keeps only its own n best rows before the final pick (TakeOrderedAndProject).
    """
    feed = SnapshotTable(posts.sparkSession, f"{out}/feed", FEED_SCHEMA)

    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.select("post_id", F.col("text").alias("tweet"), text_length("text").alias("length"),
                         "polarity", sentiment_label("polarity").alias("sentiment"),
                         F.col("fetched_at").alias("fetched_ts"))
        kept = feed.before(batch_id)
        newest = kept.unionByName(rows).orderBy(F.col("fetched_ts").desc(), F.col("post_id").desc()).limit(n)
        feed.replace(newest, batch_id)

    return Job([start(posts, f"{out}/checkpoint", batch=batch, trigger=trigger)], out)


def read_rolling_feed(spark: SparkSession, out: str) -> DataFrame:
    kept = SnapshotTable(spark, f"{out}/feed", FEED_SCHEMA).read()
    order = [F.col("fetched_ts").desc(), F.col("post_id").desc()]
    return kept.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "post_id", "tweet", "length", "polarity", "sentiment",
                       render_iso("fetched_ts").alias("fetched_at"))


# ---- leaderboards ---------------------------------------------------------------------------

def bounded_leaderboard_job(envelopes: DataFrame, out: str, envelopes_per_step: int = 1,
                            k_by_topic: dict | None = None, trigger: dict | None = None) -> Job:
    """The lossy leaderboard: each batch folds its envelopes, in offset order, into the kept rows.

    A step of several envelopes that a batch leaves unfinished goes on in the next one, so the
    result does not depend on how the stream is cut into batches.
    """
    board = SnapshotTable(envelopes.sparkSession, f"{out}/board", L.BOARD_SCHEMA)

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = M.parse_envelopes(df, keep=("topic", "kafka_offset"))
        folded = L.fold_envelopes(board.before(batch_id), parsed, k_by_topic, envelopes_per_step=envelopes_per_step)
        board.replace(folded, batch_id)

    return Job([start(envelopes, f"{out}/checkpoint", batch=batch, trigger=trigger)], out)


def read_leaderboard(spark: SparkSession, out: str, k_by_topic: dict | None = None) -> DataFrame:
    return L.ranked(SnapshotTable(spark, f"{out}/board", L.BOARD_SCHEMA).read(), k_by_topic)


def _topic_totals(spark: SparkSession, out: str) -> TotalsTable:
    return TotalsTable(spark, f"{out}/totals", ("topic", "key"), "topic string, key string, n bigint")


def dashboard_leaderboards_job(envelopes: DataFrame, out: str, trigger: dict | None = None) -> Job:
    """Running totals per (topic, key) from the count envelopes, with a rejects output.

    Each batch is parsed once; envelopes that do not parse go to ``rejects``.
    """
    totals, rejects = _topic_totals(envelopes.sparkSession, out), _sink(out, "rejects")

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = M.parse_envelopes(df, keep=("topic", "kafka_partition", "kafka_offset")).persist()
        pairs = parsed.where("valid").select("topic", F.explode("pairs").alias("p"))
        totals.add(pairs.groupBy("topic", F.col("p.key").alias("key")).agg(F.sum("p.n").alias("n")), batch_id)
        write_batch(parsed.where(~F.col("valid")).select("topic", "kafka_partition", "kafka_offset", "value"),
                    rejects, batch_id)
        parsed.unpersist()

    return Job([start(envelopes, f"{out}/checkpoint", batch=batch, trigger=trigger)], out, [totals])


def read_dashboard_leaderboards(spark: SparkSession, out: str) -> DataFrame:
    totals = _topic_totals(spark, out).read()
    return C.top_k_per_counter(totals.withColumnRenamed("topic", "counter"), TOP_K_BY_TOPIC) \
        .withColumnRenamed("counter", "topic").select("topic", "rank", "key", "n")


# ---- live analytics, landing and feed over the post topic -------------------------------------

def live_post_analytics_job(messages: DataFrame, stop_words, out: str, interval: str = BATCH_INTERVAL,
                            dedupe_delay: str | None = None, trigger: dict | None = None, now=None,
                            result_sink: Sink | None = None, count_sink: Sink | None = None,
                            close_delay: str = CLOSE_DELAY) -> Job:
    """The stream job: decode, quarantine, count per window, publish enriched rows and envelopes.

    The decoded batch is persisted once and feeds all outputs: rejects, enriched rows,
    per-window counts and one count envelope per topic and window, empty windows included.
    The messages go to ``result_sink`` and ``count_sink``, topics or files under ``out``. A
    window is published once a post has come that is ``close_delay`` younger.
    """
    rejects, counts_sink = _sink(out, "rejects"), _sink(out, "counts")
    result_sink, count_sink = result_sink or _sink(out, "enriched"), count_sink or _sink(out, "envelopes")
    windows = WindowEnvelopes(messages.sparkSession, f"{out}/open-windows", interval, close_delay)

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = M.parse_post_messages(df).persist()
        write_batch(M.rejected_messages(parsed), rejects, batch_id)
        write_messages(enriched_messages(parsed, now), result_sink, batch_id)
        counts = windowed_counts(parsed.where("valid"), stop_words, interval).persist()
        write_batch(counts, counts_sink, batch_id)
        closed, still_open = windows.close(counts, batch_id)
        write_messages(closed, count_sink, batch_id)
        windows.keep(still_open, batch_id)
        counts.unpersist()
        parsed.unpersist()

    return Job([start_once(messages, out, batch, dedupe_delay, trigger)], out)


def read_envelopes(spark: SparkSession, out: str, interval: str = BATCH_INTERVAL) -> DataFrame:
    """(topic, key, value): one envelope a topic for every window from the first post to the last.

    Windows that are still open are given as they are now.
    """
    now_open = WindowEnvelopes(spark, f"{out}/open-windows", interval).still_open().drop("batch_start")
    return read_messages(spark, _sink(out, "envelopes")).unionByName(now_open)


def read_live_counts(spark: SparkSession, out: str) -> DataFrame:
    partials = read_batches(spark, _sink(out, "counts"), COUNTS_SCHEMA)
    return sum_partials(partials, ("counter", "batch_start", "key")).select("counter", "batch_start", "key", "n")


def land_post_messages_job(messages: DataFrame, out: str, dedupe_delay: str | None = None,
                           trigger: dict | None = None) -> Job:
    """Land the post topic as a typed table plus a rejects table, one row per message."""
    typed, rejects = _sink(out, "posts"), _sink(out, "rejects")

    def batch(df: DataFrame, batch_id: int) -> None:
        parsed = M.parse_post_messages(df).persist()
        write_batch(M.valid_posts(parsed), typed, batch_id)
        write_batch(M.rejected_messages(parsed), rejects, batch_id)
        parsed.unpersist()

    return Job([start_once(messages, out, batch, dedupe_delay, trigger)], out)


def dashboard_feed_job(messages: DataFrame, out: str, n: int = FEED_SIZE, dedupe_delay: str | None = None,
                       trigger: dict | None = None) -> Job:
    """The feed table: the n newest valid messages, replaced after each batch."""
    feed = SnapshotTable(messages.sparkSession, f"{out}/feed", DASH_FEED_SCHEMA)

    def batch(df: DataFrame, batch_id: int) -> None:
        posts = M.parse_post_messages(df).where("valid").select(
            *M.MESSAGE_KEY, F.col("text").alias("tweet"), "polarity", "fetched_at", "fetched_at_text")
        order = [F.col("fetched_at").desc(), F.col("kafka_partition").desc(), F.col("kafka_offset").desc()]
        feed.replace(feed.before(batch_id).unionByName(posts).orderBy(*order).limit(n), batch_id)

    return Job([start_once(messages, out, batch, dedupe_delay, trigger)], out)


DASH_FEED_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
    T.StructField("tweet", T.StringType()), T.StructField("polarity", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("fetched_at_text", T.StringType())])


def read_dashboard_feed(spark: SparkSession, out: str, now=None) -> DataFrame:
    kept = SnapshotTable(spark, f"{out}/feed", DASH_FEED_SCHEMA).read()
    stamp = now if now is not None else F.current_timestamp()
    return kept.select(*M.MESSAGE_KEY, "tweet", signed_polarity("polarity").alias("polarity"),
                       F.substring_index("fetched_at_text", "T", -1).alias("fetched_at"),
                       clock_of_day(stamp).alias("dashboard_time"))


# ---- producer ---------------------------------------------------------------------------------

def scored(posts: DataFrame, model: PipelineModel, text_col: str = "text", clean: bool = False) -> DataFrame:
    """Add ``polarity``: the model's probability of the negative class for the text.

    The raw text is scored unless ``clean`` asks for the training cleaner first. Models
    without a probability output (the SVMs) cannot give a polarity and are refused.
    """
    cols = [c for c in posts.columns if c != "polarity"]
    text = clean_training_text(F.col(text_col)) if clean else F.col(text_col)
    # The pipeline reads a column named "text": hand it the text to score and keep the
    # row's own columns under other names meanwhile.
    renamed = {c: f"_row_{c}" for c in cols}
    model_input = posts.select(*[F.col(c).alias(renamed[c]) for c in cols], text.alias("text"))
    out = model.transform(model_input)
    if "probability" not in out.columns:
        raise ValueError("the model gives no class probability, so it cannot score polarity")
    return out.select(*[F.col(renamed[c]).alias(c) for c in cols], positive_probability().alias("polarity"))


def publish_scored_posts_job(statuses: DataFrame, model: PipelineModel, out: str, sink: Sink | None = None,
                             trigger: dict | None = None) -> Job:
    """The producer: tracking filter, flatten, score, and publish one JSON message per post.

    Messages go to ``sink``, a topic or files under ``out``, with the post's id as their key.

    The saved model is applied inside each micro-batch (it is never refitted); nulls are
    written out so every message carries every field.
    """
    posts = S.flatten_statuses(S.track_filter(statuses)).withColumn("fetched_at", F.current_timestamp())
    sink = sink or _sink(out, "messages")

    def batch(df: DataFrame, batch_id: int) -> None:
        record = F.struct(F.col("post_id").alias("id"), "text",
                          render_created_at("created_at").alias("created_at"),
                          render_iso("fetched_at").alias("fetched_at"), "geo", "coordinates", "hashtags",
                          "user_location", "polarity")
        write_messages(scored(df, model).select(
            F.lit(POST_TOPIC).alias("topic"), F.col("post_id").alias("key"),
            F.to_json(record, {"ignoreNullFields": "false"}).alias("value")), sink, batch_id)

    return Job([start(posts, f"{out}/checkpoint", batch=batch, trigger=trigger)], out)


PUBLISHED_SCHEMA = ("id bigint, text string, created_at string, fetched_at string, geo array<double>, "
                    "coordinates struct<type:string,coordinates:array<double>>, hashtags array<string>, "
                    "user_location string, polarity double")


def read_published(spark: SparkSession, out: str) -> DataFrame:
    return read_messages(spark, _sink(out, "messages")).select(F.from_json("value", PUBLISHED_SCHEMA).alias("m")).select(
        F.col("m.id").alias("post_id"), "m.text", "m.created_at", "m.fetched_at", "m.geo", "m.coordinates",
        "m.hashtags", "m.user_location", "m.polarity")
