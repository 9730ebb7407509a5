"""Named queries over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

These are the batch entry points a user runs against landed tables; the streaming
jobs in ``postpulse.streaming.jobs`` (run as queries from ``postpulse.plans.streams``)
reuse the same operators on streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.config import FEED_SIZE, TOP_K_BY_COUNTER, WORD_CLOUD_WORDS
from postpulse.functions import text as T
from postpulse.functions.sentiment import sentiment_label, signed_polarity
from postpulse.functions.times import time_of_day
from postpulse.operators import counts as C
from postpulse.operators import posts as P
from postpulse.operators import statuses as S
from postpulse.sources import messages as M
from postpulse.session import pin_utc
from postpulse.sources.tables import read_table


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "posts")


def _stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stop_words")


# ---- text functions, one row per post -------------------------------------------------

def _text_query(fn):
    def query(spark: SparkSession, tables_dir: str) -> DataFrame:
        return _posts(spark, tables_dir).select("post_id", fn("text").alias("text"))
    query.__doc__ = f"(post_id, text): {fn.__doc__}"
    return query


strip_mentions = _text_query(T.strip_mentions)
strip_urls = _text_query(T.strip_urls)
unmark_hashtags = _text_query(T.unmark_hashtags)
strip_retweet_marker = _text_query(T.strip_retweet_marker)
collapse_whitespace = _text_query(T.collapse_whitespace)
strip_emoji = _text_query(T.strip_emoji)
clean_live_text = _text_query(T.clean_live_text)
clean_training_text = _text_query(T.clean_training_text)


def text_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, length): code points of the raw text."""
    return _posts(spark, tables_dir).select("post_id", T.text_length("text").alias("length"))


def explode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, pos, word): the live-cleaned text split on single spaces."""
    return C.explode_words(_posts(spark, tables_dir))


def explode_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, pos, tag): one row per hashtag occurrence."""
    return C.explode_hashtags(_posts(spark, tables_dir))


# ---- sentiment and time columns -------------------------------------------------------

def sentiment_label_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, sentiment) from polarity."""
    return _posts(spark, tables_dir).select("post_id", sentiment_label("polarity").alias("sentiment"))


def signed_polarity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, polarity): the dashboard's signed score."""
    return _posts(spark, tables_dir).select("post_id", signed_polarity("polarity").alias("polarity"))


def time_of_day_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, fetched_at): fetch time as a time of day."""
    return _posts(spark, tables_dir).select("post_id", time_of_day("fetched_at").alias("fetched_at"))


def stamp_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, created_at, fetched_at, recv_time) rendered as the producer and job write them."""
    return P.stamp_times(_posts(spark, tables_dir))


def enrich_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched rows the stream job publishes."""
    return P.enrich_posts(_posts(spark, tables_dir))


def feed_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard feed rows for every post."""
    return P.feed_view(_posts(spark, tables_dir))


def filter_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows of negative posts whose text contains 'vaccine' (case-sensitive)."""
    feed = P.feed_view(_posts(spark, tables_dir))
    return P.filter_feed(feed, F.col("polarity") < 0, F.col("tweet").contains("vaccine"))


def sort_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed numbered by signed polarity ascending (NaN last), newest fetch first, then post_id."""
    posts = _posts(spark, tables_dir)
    rows = posts.select("post_id", F.col("fetched_at").alias("fetched_ts"),
                        F.col("text").alias("tweet"), signed_polarity("polarity").alias("polarity"),
                        time_of_day("fetched_at").alias("fetched_at"))
    ordered = P.sort_feed(rows, ["polarity", "fetched_ts", "post_id"], [True, False, True])
    return ordered.select("pos", "post_id", "tweet", "polarity", "fetched_at")


def latest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most recently fetched posts."""
    return P.latest_posts(_posts(spark, tables_dir), FEED_SIZE)


# ---- counts ----------------------------------------------------------------------------

def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n) over all posts after live cleaning and stop-word removal."""
    return C.word_counts(_posts(spark, tables_dir), _stop(spark, tables_dir))


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tag, n) over all posts without the exact tag COVID19."""
    return C.hashtag_counts(_posts(spark, tables_dir))


def location_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(location, n): posts per raw user location."""
    return C.location_counts(_posts(spark, tables_dir))


def sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sentiment, n): posts per label."""
    return C.sentiment_counts(_posts(spark, tables_dir))


def sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sentiment, n, share): the pie-chart data."""
    return C.with_share(C.sentiment_counts(_posts(spark, tables_dir)))


def word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, n, weight, size): the word cloud's top 100 words."""
    counts = C.word_counts(_posts(spark, tables_dir), _stop(spark, tables_dir))
    return C.word_weights(counts, WORD_CLOUD_WORDS)


def top_k_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(counter, rank, key, n): bar-chart data for the four counters, from one pass."""
    counts = C.all_counts(_posts(spark, tables_dir), _stop(spark, tables_dir))
    return C.top_k_per_counter(counts, TOP_K_BY_COUNTER)


def hashtag_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(tag, sentiment, n): hashtag occurrences by the label of their post."""
    posts = _posts(spark, tables_dir).withColumn("sentiment", sentiment_label("polarity"))
    return C.hashtag_counts(posts, by=("sentiment",)).select("tag", "sentiment", "n")


def location_sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(location, sentiment, n, share): sentiment mix of each raw location."""
    posts = _posts(spark, tables_dir)
    return C.sentiment_share_by(posts, F.col("user_location"), "location")


def daily_sentiment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, sentiment, n, share): sentiment mix per UTC day of posting."""
    posts = _posts(spark, tables_dir)
    return C.sentiment_share_by(posts, F.to_date("created_at"), "day")


def sentiment_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(sentiment, word, n, weight, size): word-cloud data per sentiment label."""
    posts = _posts(spark, tables_dir).withColumn("sentiment", sentiment_label("polarity"))
    counts = C.word_counts(posts, _stop(spark, tables_dir), by=("sentiment",))
    return C.word_weights(counts, WORD_CLOUD_WORDS, by=("sentiment",)) \
        .select("sentiment", "word", "n", "weight", "size")



# ---- post messages, count envelopes, raw statuses --------------------------------------

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "post_messages")


def _envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "count_envelopes")


def _statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, tables_dir, "statuses")


def decode_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct message: decoded fields and a validity flag."""
    return M.decode_posts(_messages(spark, tables_dir))


def land_post_messages_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed post rows of the valid, distinct messages (batch form of the landing job)."""
    parsed = M.parse_post_messages(M.distinct_messages(_messages(spark, tables_dir)))
    return M.valid_posts(parsed)


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, value): each post as the JSON message published on the post topic."""
    return M.encode_records(_posts(spark, tables_dir))


def unpack_count_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, kafka_offset, pos, key, n): the pairs of every valid envelope."""
    return M.unpack_envelopes(_envelopes(spark, tables_dir))


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, key, n): all valid envelopes summed per topic and key."""
    pairs = M.unpack_envelopes(_envelopes(spark, tables_dir))
    return C.merge_counts(pairs.select("topic", "key", "n"), keys=("topic", "key"))


def track_filter_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(status_id, text, lang) of English statuses mentioning covid19 as a whole word."""
    return S.track_filter(_statuses(spark, tables_dir)).select("status_id", "text", "lang")


def flatten_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw status as a flat post record."""
    return S.flatten_statuses(_statuses(spark, tables_dir))


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(status_id, hashtags) from the hashtag entities."""
    return _statuses(spark, tables_dir).select("status_id", S.extract_hashtags("entities").alias("hashtags"))
