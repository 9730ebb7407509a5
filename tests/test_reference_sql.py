"""Every query with reference SQL returns exactly what the SQL returns, on clean and odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from postpulse.plans import queries as Q
from postpulse.plans import queries_sql as S
from postpulse.plans import streams as ST
from postpulse.plans import training as TR

CASES = {
    "explode_hashtags": (Q.explode_hashtags, S.EXPLODE_HASHTAGS),
    "word_counts": (Q.word_counts, S.WORD_COUNTS),
    "hashtag_counts": (Q.hashtag_counts, S.HASHTAG_COUNTS),
    "location_counts": (Q.location_counts, S.LOCATION_COUNTS),
    "sentiment_counts": (Q.sentiment_counts, S.SENTIMENT_COUNTS),
    "unpack_count_envelopes": (Q.unpack_count_envelopes, S.UNPACK_COUNT_ENVELOPES),
    "merge_counts": (Q.merge_counts, S.MERGE_COUNTS),
    "class_balance": (TR.class_balance, S.CLASS_BALANCE),
    "sentiment_share": (Q.sentiment_share, S.SENTIMENT_SHARE),
    "word_weights": (Q.word_weights, S.WORD_WEIGHTS),
    "top_k_counts": (Q.top_k_counts, S.TOP_K_COUNTS),
    "tokenize": (TR.tokenize, S.TOKENIZE),
    "term_frequencies": (TR.term_frequencies, S.TERM_FREQUENCIES),
    "tfidf": (TR.tfidf, S.TFIDF),
    "sentiment_label": (Q.sentiment_label_query, S.SENTIMENT_LABEL),
    "signed_polarity": (Q.signed_polarity_query, S.SIGNED_POLARITY),
    "collapse_label": (TR.collapse_label, S.COLLAPSE_LABEL),
    "binary_label": (TR.binary_label, S.BINARY_LABEL),
    "time_of_day": (Q.time_of_day_query, S.TIME_OF_DAY),
    "sort_feed": (Q.sort_feed, S.SORT_FEED),
    "latest_posts": (Q.latest_posts, S.LATEST_POSTS),
    "preview_corpus": (TR.preview_corpus, S.PREVIEW_CORPUS),
    "track_filter_statuses": (Q.track_filter_statuses, S.TRACK_FILTER_STATUSES),
    "flatten_statuses": (Q.flatten_statuses, S.FLATTEN_STATUSES),
    "extract_hashtags": (Q.extract_hashtags, S.EXTRACT_HASHTAGS),
    "decode_posts": (Q.decode_posts, S.DECODE_POSTS),
    "corpus_csv_round_trip": (TR.corpus_csv_round_trip, S.CORPUS_CSV_ROUND_TRIP),
    "clean_labelled_corpus": (TR.clean_labelled_corpus, S.CLEAN_LABELLED_CORPUS),
    "hashtag_sentiment_counts": (Q.hashtag_sentiment_counts, S.HASHTAG_SENTIMENT_COUNTS),
    "location_sentiment_share": (Q.location_sentiment_share, S.LOCATION_SENTIMENT_SHARE),
    "daily_sentiment_share": (Q.daily_sentiment_share, S.DAILY_SENTIMENT_SHARE),
    "sentiment_word_weights": (Q.sentiment_word_weights, S.SENTIMENT_WORD_WEIGHTS),
    "strip_mentions": (Q.strip_mentions, S.STRIP_MENTIONS),
    "strip_urls": (Q.strip_urls, S.STRIP_URLS),
    "unmark_hashtags": (Q.unmark_hashtags, S.UNMARK_HASHTAGS),
    "strip_retweet_marker": (Q.strip_retweet_marker, S.STRIP_RETWEET_MARKER),
    "collapse_whitespace": (Q.collapse_whitespace, S.COLLAPSE_WHITESPACE),
    "strip_emoji": (Q.strip_emoji, S.STRIP_EMOJI),
    "clean_live_text": (Q.clean_live_text, S.CLEAN_LIVE_TEXT),
    "clean_training_text": (Q.clean_training_text, S.CLEAN_TRAINING_TEXT),
    "text_length": (Q.text_length, S.TEXT_LENGTH),
    "explode_words": (Q.explode_words, S.EXPLODE_WORDS),
    "filter_feed": (lambda s, d: Q.filter_feed(s, d).drop("dashboard_time"), S.FILTER_FEED),
    "stamp_times": (lambda s, d: Q.stamp_times(s, d).drop("recv_time"), S.STAMP_TIMES_NO_CLOCK),
    "land_post_messages_batch": (Q.land_post_messages_batch, S.LAND_POST_MESSAGES),
}

STREAM_CASES = {
    "batch_counts": (ST.batch_counts, S.BATCH_COUNTS),
    "running_counts": (ST.running_counts, S.RUNNING_COUNTS),
    "hourly_top_hashtags": (ST.hourly_top_hashtags, S.HOURLY_TOP_HASHTAGS),
    "rolling_feed": (ST.rolling_feed, S.ROLLING_FEED),
    "hourly_sentiment_trend": (ST.hourly_sentiment_trend, S.HOURLY_SENTIMENT_TREND),
    "dashboard_leaderboards": (ST.dashboard_leaderboards, S.DASHBOARD_LEADERBOARDS),
    "live_post_analytics": (ST.live_post_analytics, S.LIVE_POST_ANALYTICS),
    "land_post_messages": (ST.land_post_messages, S.LAND_POST_MESSAGES),
    "dashboard_feed": (lambda s, d: ST.dashboard_feed(s, d).drop("dashboard_time"), S.DASHBOARD_FEED_NO_CLOCK),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_query_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    query, sql = CASES[name]
    assert_same(query(spark, tables), tables, sql)


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stream_replay_matches_reference_sql(spark, request, name, which):
    tables = request.getfixturevalue(which)
    query, sql = STREAM_CASES[name]
    assert_same(query(spark, tables), tables, sql)
