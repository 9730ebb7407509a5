"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a query over the tables registered as views under their own names.
The tests run it next to the Spark query and compare the results row for row.
Patterns are the same explicit character classes the Spark expressions use.
"""

from __future__ import annotations

from postpulse.functions.text import (EDGE_WHITESPACE, MENTION_PATTERN, URL_PATTERN,
                                      WHITESPACE_RUN, emoji_pattern)


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def strip_mentions_sql(x: str) -> str:
    return f"regexp_replace({x}, {_sql_str(MENTION_PATTERN)}, '', 'g')"


def strip_urls_sql(x: str) -> str:
    return f"regexp_replace({x}, {_sql_str(URL_PATTERN)}, '', 'g')"


def unmark_hashtags_sql(x: str) -> str:
    return f"replace(replace({x}, '#', ''), '_', ' ')"


def strip_retweet_sql(x: str) -> str:
    return f"replace({x}, 'RT', '')"


def collapse_whitespace_sql(x: str) -> str:
    trimmed = f"regexp_replace({x}, {_sql_str(EDGE_WHITESPACE)}, '', 'g')"
    return f"regexp_replace({trimmed}, {_sql_str(WHITESPACE_RUN)}, ' ', 'g')"


def strip_emoji_sql(x: str) -> str:
    return f"regexp_replace({x}, {_sql_str(emoji_pattern())}, '', 'g')"


def clean_live_sql(x: str) -> str:
    return strip_retweet_sql(unmark_hashtags_sql(strip_urls_sql(strip_mentions_sql(x))))


def clean_training_sql(x: str) -> str:
    return unmark_hashtags_sql(strip_emoji_sql(collapse_whitespace_sql(strip_urls_sql(strip_mentions_sql(x)))))


def sentiment_sql(p: str) -> str:
    return (f"CASE WHEN {p} IS NULL THEN NULL WHEN isnan({p}) THEN 'Neutral' "
            f"WHEN {p} > 0.5 THEN 'Negative' WHEN {p} < 0.5 THEN 'Positive' ELSE 'Neutral' END")


def signed_sql(p: str) -> str:
    return f"round((0.5 - {p}) / 0.5, 2)"


def utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"


def time_of_day_sql(ts: str) -> str:
    return (f"CASE WHEN microsecond({utc(ts)}) % 1000000 <> 0 "
            f"THEN strftime({utc(ts)}, '%H:%M:%S.%f') ELSE strftime({utc(ts)}, '%H:%M:%S') END")


def iso_sql(ts: str) -> str:
    return (f"CASE WHEN microsecond({utc(ts)}) % 1000000 <> 0 "
            f"THEN strftime({utc(ts)}, '%Y-%m-%dT%H:%M:%S.%f') ELSE strftime({utc(ts)}, '%Y-%m-%dT%H:%M:%S') END")


def _text_sql(fn) -> str:
    return f"SELECT post_id, {fn('text')} AS text FROM posts"


STRIP_MENTIONS = _text_sql(strip_mentions_sql)
STRIP_URLS = _text_sql(strip_urls_sql)
UNMARK_HASHTAGS = _text_sql(unmark_hashtags_sql)
STRIP_RETWEET_MARKER = _text_sql(strip_retweet_sql)
COLLAPSE_WHITESPACE = _text_sql(collapse_whitespace_sql)
STRIP_EMOJI = _text_sql(strip_emoji_sql)
CLEAN_LIVE_TEXT = _text_sql(clean_live_sql)
CLEAN_TRAINING_TEXT = _text_sql(clean_training_sql)

TEXT_LENGTH = "SELECT post_id, CAST(length(text) AS INTEGER) AS length FROM posts"

# Words: the live-cleaned text split on single spaces; DuckDB lists are 1-based.
EXPLODE_WORDS = f"""
SELECT post_id, CAST(i - 1 AS INTEGER) AS pos, words[i] AS word
FROM (SELECT post_id, string_split({clean_live_sql('text')}, ' ') AS words FROM posts WHERE text IS NOT NULL) w,
     range(1, len(words) + 1) r(i)
"""

EXPLODE_HASHTAGS = """
SELECT post_id, CAST(i - 1 AS INTEGER) AS pos, hashtags[i] AS tag
FROM posts, range(1, len(hashtags) + 1) r(i)
"""

_WORDS = f"""
SELECT post_id, polarity, unnest(string_split({clean_live_sql('text')}, ' ')) AS word
FROM posts WHERE text IS NOT NULL
"""

WORD_COUNTS = f"""
SELECT word, count(*) AS n FROM ({_WORDS}) w
WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
GROUP BY word
"""

HASHTAG_COUNTS = """
SELECT tag, count(*) AS n FROM (SELECT unnest(hashtags) AS tag FROM posts) t
WHERE tag IS DISTINCT FROM 'COVID19' GROUP BY tag
"""

LOCATION_COUNTS = "SELECT user_location AS location, count(*) AS n FROM posts GROUP BY user_location"

SENTIMENT_COUNTS = f"SELECT {sentiment_sql('polarity')} AS sentiment, count(*) AS n FROM posts GROUP BY 1"

SENTIMENT_SHARE = f"""
SELECT sentiment, n, n / sum(n) OVER () AS share FROM ({SENTIMENT_COUNTS}) c
"""

SENTIMENT_LABEL = f"SELECT post_id, {sentiment_sql('polarity')} AS sentiment FROM posts"

SIGNED_POLARITY = f"SELECT post_id, {signed_sql('polarity')} AS polarity FROM posts"

TIME_OF_DAY = f"SELECT post_id, {time_of_day_sql('fetched_at')} AS fetched_at FROM posts"

WORD_WEIGHTS = f"""
SELECT word, n, n / max(n) OVER () AS weight,
       CASE WHEN 1000.0 * n / max(n) OVER () > 1 THEN 1000.0 * n / max(n) OVER () END AS size
FROM ({WORD_COUNTS}) c ORDER BY n DESC, word ASC LIMIT 100
"""

_ALL_COUNTS = f"""
SELECT 'word' AS counter, word AS key, n FROM ({WORD_COUNTS}) a
UNION ALL SELECT 'hashtag', tag, n FROM ({HASHTAG_COUNTS}) b
UNION ALL SELECT 'location', location, n FROM ({LOCATION_COUNTS}) c
UNION ALL SELECT 'sentiment', sentiment, n FROM ({SENTIMENT_COUNTS}) d
"""

TOP_K_COUNTS = f"""
SELECT counter, CAST(rank AS INTEGER) AS rank, key, n FROM (
  SELECT counter, key, n,
         row_number() OVER (PARTITION BY counter ORDER BY n DESC, key ASC NULLS LAST) AS rank
  FROM ({_ALL_COUNTS}) a) r
WHERE rank <= CASE WHEN counter = 'sentiment' THEN 5 ELSE 100 END
"""

HASHTAG_SENTIMENT_COUNTS = f"""
SELECT tag, sentiment, count(*) AS n
FROM (SELECT unnest(hashtags) AS tag, {sentiment_sql('polarity')} AS sentiment FROM posts) t
WHERE tag IS DISTINCT FROM 'COVID19' GROUP BY tag, sentiment
"""

LOCATION_SENTIMENT_SHARE = f"""
SELECT location, sentiment, n, n / sum(n) OVER (PARTITION BY location) AS share
FROM (SELECT user_location AS location, {sentiment_sql('polarity')} AS sentiment, count(*) AS n
      FROM posts GROUP BY 1, 2) c
"""

DAILY_SENTIMENT_SHARE = f"""
SELECT day, sentiment, n, n / sum(n) OVER (PARTITION BY day) AS share
FROM (SELECT CAST({utc('created_at')} AS DATE) AS day, {sentiment_sql('polarity')} AS sentiment, count(*) AS n
      FROM posts GROUP BY 1, 2) c
"""

SENTIMENT_WORD_WEIGHTS = f"""
SELECT sentiment, word, n, n / max(n) OVER (PARTITION BY sentiment) AS weight,
       CASE WHEN 1000.0 * n / max(n) OVER (PARTITION BY sentiment) > 1
            THEN 1000.0 * n / max(n) OVER (PARTITION BY sentiment) END AS size
FROM (SELECT sentiment, word, n,
             row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, word ASC) AS r
      FROM (SELECT {sentiment_sql('polarity')} AS sentiment, word, count(*) AS n FROM ({_WORDS}) w
            WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
            GROUP BY 1, 2) c) t
WHERE r <= 100
"""

LATEST_POSTS = """
SELECT CAST(row_number() OVER (ORDER BY fetched_at DESC, post_id DESC) AS INTEGER) AS rank,
       post_id, text, fetched_at, polarity
FROM posts ORDER BY fetched_at DESC, post_id DESC LIMIT 50
"""

FILTER_FEED = f"""
SELECT post_id, text AS tweet, {signed_sql('polarity')} AS polarity,
       {time_of_day_sql('fetched_at')} AS fetched_at
FROM posts
WHERE {signed_sql('polarity')} < 0 AND NOT isnan(polarity) AND contains(text, 'vaccine')
"""

SORT_FEED = f"""
SELECT row_number() OVER (ORDER BY CASE WHEN isnan(polarity) THEN 1 ELSE 0 END,
                                   {signed_sql('polarity')} ASC, fetched_at DESC, post_id ASC) AS pos,
       post_id, text AS tweet, {signed_sql('polarity')} AS polarity,
       {time_of_day_sql('fetched_at')} AS fetched_at
FROM posts
"""

STAMP_TIMES_NO_CLOCK = f"""
SELECT post_id, strftime({utc('created_at')}, '%Y-%m-%d %H:%M:%S') AS created_at,
       {iso_sql('fetched_at')} AS fetched_at
FROM posts
"""

# ---- post messages ------------------------------------------------------------------------

_FETCHED = "json_extract_string(value, '$.fetched_at')"
_FETCHED_TS = (f"CASE WHEN regexp_matches({_FETCHED}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?$') "
               f"THEN TRY_CAST(replace({_FETCHED}, 'T', ' ') AS TIMESTAMP) END")
_CREATED = "json_extract_string(value, '$.created_at')"
_CREATED_TS = (f"CASE WHEN regexp_matches({_CREATED}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?$') "
               f"THEN TRY_CAST({_CREATED} AS TIMESTAMP) END")

# One row per message key, with the strict validity test applied to parseable JSON only.
_MESSAGES = f"""
WITH m AS (SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, value
           FROM post_messages),
     j AS (SELECT *, coalesce(json_valid(value), false) AS ok FROM m),
     t AS (SELECT *, ok AND json_type(CASE WHEN ok THEN value END) = 'OBJECT'
                  AND json_type(CASE WHEN ok THEN value END, '$.text') = 'VARCHAR'
                  AND json_type(CASE WHEN ok THEN value END, '$.polarity') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                  AS obj
           FROM j),
     v AS (SELECT *, coalesce(obj AND {_FETCHED_TS.replace('value', 'CASE WHEN obj THEN value END')} IS NOT NULL, false)
                  AS valid
           FROM t)
SELECT kafka_partition, kafka_offset, valid,
       CASE WHEN valid THEN value END AS value_ok
FROM v
"""

DECODE_POSTS = f"""
SELECT kafka_partition, kafka_offset, valid,
       json_extract_string(value_ok, '$.text') AS text,
       CAST(json_extract_string(value_ok, '$.polarity') AS DOUBLE) AS polarity,
       {_FETCHED_TS.replace('value', 'value_ok')} AS fetched_at,
       CASE WHEN valid THEN coalesce(from_json(json_extract(value_ok, '$.hashtags'), '["VARCHAR"]'), []) END AS hashtags,
       json_extract_string(value_ok, '$.user_location') AS user_location
FROM ({_MESSAGES}) d
"""

LAND_POST_MESSAGES = f"""
SELECT kafka_partition, kafka_offset,
       CAST(json_extract(value_ok, '$.id') AS BIGINT) AS post_id,
       json_extract_string(value_ok, '$.text') AS text,
       {_CREATED_TS.replace('value', 'value_ok')} AS created_at,
       {_FETCHED_TS.replace('value', 'value_ok')} AS fetched_at,
       from_json(json_extract(value_ok, '$.geo'), '["DOUBLE"]') AS geo,
       from_json(json_extract(value_ok, '$.coordinates'), '{{"type": "VARCHAR", "coordinates": ["DOUBLE"]}}') AS coordinates,
       coalesce(from_json(json_extract(value_ok, '$.hashtags'), '["VARCHAR"]'), []) AS hashtags,
       json_extract_string(value_ok, '$.user_location') AS user_location,
       CAST(json_extract_string(value_ok, '$.polarity') AS DOUBLE) AS polarity
FROM ({_MESSAGES}) d WHERE valid
"""

# ---- count envelopes ----------------------------------------------------------------------

_ENVELOPES = """
WITH j AS (SELECT topic, kafka_offset, value, coalesce(json_valid(value), false) AS ok FROM count_envelopes),
     d AS (SELECT topic, kafka_offset,
                  CASE WHEN ok AND json_type(CASE WHEN ok THEN value END) = 'OBJECT'
                        AND json_type(CASE WHEN ok THEN value END, '$.data') = 'ARRAY'
                       THEN from_json(json_extract(CASE WHEN ok THEN value END, '$.data'), '["JSON"]') END AS data
           FROM j),
     p AS (SELECT topic, kafka_offset, data,
                  list_bool_and(list_transform(data, lambda x:
                      coalesce(json_type(x) = 'ARRAY' AND json_array_length(x) = 2
                               AND json_type(x, '$[0]') IN ('VARCHAR', 'NULL')
                               AND json_type(x, '$[1]') IN ('UBIGINT', 'BIGINT'), false))) AS pairs_ok
           FROM d WHERE data IS NOT NULL)
SELECT topic, kafka_offset, data FROM p WHERE coalesce(pairs_ok, true)
"""

UNPACK_COUNT_ENVELOPES = f"""
SELECT topic, kafka_offset, CAST(i - 1 AS INTEGER) AS pos,
       json_extract_string(data[i], '$[0]') AS key, CAST(json_extract(data[i], '$[1]') AS BIGINT) AS n
FROM ({_ENVELOPES}) e, range(1, len(data) + 1) r(i)
"""

MERGE_COUNTS = f"""
SELECT topic, key, CAST(sum(n) AS BIGINT) AS n FROM ({UNPACK_COUNT_ENVELOPES}) u GROUP BY topic, key
"""

# ---- raw statuses -------------------------------------------------------------------------

TRACK_FILTER_STATUSES = r"""
SELECT status_id, text, lang FROM statuses
WHERE lang = 'en' AND regexp_matches(text, '(?i)(^|[^\p{L}\p{N}_])(?:covid19)([^\p{L}\p{N}_]|$)')
"""

EXTRACT_HASHTAGS = """
SELECT status_id, coalesce(list_transform(entities.hashtags, lambda h: h.text), []) AS hashtags FROM statuses
"""

FLATTEN_STATUSES = """
SELECT status_id AS post_id, text, created_at, geo.coordinates AS geo, coordinates,
       coalesce(list_transform(entities.hashtags, lambda h: h.text), []) AS hashtags,
       "user".location AS user_location
FROM statuses
"""

# ---- corpus ------------------------------------------------------------------------------

def collapse_label_sql(c: str) -> str:
    return (f"CASE WHEN {c} = 'very positive' THEN 'positive' "
            f"WHEN {c} = 'very negative' THEN 'negative' ELSE {c} END")


CLEAN_LABELLED_CORPUS = f"""
SELECT row_index, {clean_training_sql('text')} AS text, {collapse_label_sql('sentiment_category')} AS sentiment_category
FROM corpus
WHERE text IS NOT NULL AND sentiment_category IS DISTINCT FROM 'neutral'
"""

COLLAPSE_LABEL = f"SELECT row_index, {collapse_label_sql('sentiment_category')} AS sentiment_category FROM corpus"

BINARY_LABEL = f"""
SELECT row_index, CAST(CASE WHEN {collapse_label_sql('sentiment_category')} = 'negative' THEN 1 ELSE 0 END AS INTEGER)
       AS label FROM corpus
"""

CLASS_BALANCE = f"""
SELECT label, n, n / sum(n) OVER () AS share FROM (
  SELECT CAST(CASE WHEN sentiment_category = 'negative' THEN 1 ELSE 0 END AS INTEGER) AS label, count(*) AS n
  FROM ({CLEAN_LABELLED_CORPUS}) c GROUP BY 1) g
"""

PREVIEW_CORPUS = "SELECT row_index, text, sentiment_category FROM corpus ORDER BY row_index LIMIT 5"

CORPUS_CSV_ROUND_TRIP = """
SELECT row_index,
       CASE WHEN text = '' OR text IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A')
            THEN NULL ELSE text END AS text,
       sentiment_category
FROM corpus
"""

TOKENIZE = f"""
SELECT row_index, list_filter(regexp_split_to_array(lower(text), {_sql_str(WHITESPACE_RUN)}), lambda t: t <> '')
       AS tokens
FROM ({CLEAN_LABELLED_CORPUS}) c
"""

TERM_FREQUENCIES = f"""
SELECT row_index, term, count(*) AS count FROM (SELECT row_index, unnest(tokens) AS term FROM ({TOKENIZE}) t) u
GROUP BY row_index, term
"""

TFIDF = f"""
WITH tf AS ({TERM_FREQUENCIES}),
     n AS (SELECT count(*) AS n_docs FROM ({CLEAN_LABELLED_CORPUS}) c),
     df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
     w AS (SELECT row_index, tf.term, count * (ln((1 + n_docs) / (1 + df)) + 1) AS w
           FROM tf JOIN df USING (term) CROSS JOIN n)
SELECT row_index, term, w / sqrt(sum(w * w) OVER (PARTITION BY row_index)) AS weight FROM w
"""

# ---- streams replayed from tables ------------------------------------------------------------

def window_start_sql(ts: str, micros: int) -> str:
    return f"make_timestamp(CAST(floor(epoch_us({ts}) / {micros}) AS BIGINT) * {micros})"


def _counts_by(by_sql: str, source: str) -> str:
    """(counter, batch_start, key, n) for posts-shaped rows of ``source`` with a window expression."""
    return f"""
SELECT 'word' AS counter, b AS batch_start, word AS key, count(*) AS n
FROM (SELECT {by_sql} AS b, unnest(string_split({clean_live_sql('text')}, ' ')) AS word FROM {source}
      WHERE text IS NOT NULL) w
WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY 1, 2, 3
UNION ALL
SELECT 'hashtag', b, tag, count(*) FROM (SELECT {by_sql} AS b, unnest(hashtags) AS tag FROM {source}) t
WHERE tag IS DISTINCT FROM 'COVID19' GROUP BY 1, 2, 3
UNION ALL
SELECT 'location', {by_sql}, user_location, count(*) FROM {source} GROUP BY 1, 2, 3
UNION ALL
SELECT 'sentiment', {by_sql}, {sentiment_sql('polarity')}, count(*) FROM {source} GROUP BY 1, 2, 3
"""


BATCH_COUNTS = _counts_by(window_start_sql("fetched_at", 800_000), "posts")

RUNNING_COUNTS = f"SELECT counter, key, n FROM ({_ALL_COUNTS}) a"

HOURLY_TOP_HASHTAGS = f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, tag, n FROM (
  SELECT window_start, tag, n, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag ASC) AS rank
  FROM (SELECT date_trunc('hour', {utc('fetched_at')}) AS window_start, tag, count(*) AS n
        FROM (SELECT fetched_at, unnest(hashtags) AS tag FROM posts) t
        WHERE tag IS DISTINCT FROM 'COVID19' GROUP BY 1, 2) c) r
WHERE rank <= 10
"""

ROLLING_FEED = f"""
SELECT CAST(row_number() OVER (ORDER BY fetched_at DESC, post_id DESC) AS INTEGER) AS rank, post_id,
       text AS tweet, CAST(length(text) AS INTEGER) AS length, polarity, {sentiment_sql('polarity')} AS sentiment,
       {iso_sql('fetched_at')} AS fetched_at
FROM posts ORDER BY fetched_at DESC, post_id DESC LIMIT 50
"""

DASHBOARD_LEADERBOARDS = f"""
SELECT topic, CAST(rank AS INTEGER) AS rank, key, n FROM (
  SELECT topic, key, n, row_number() OVER (PARTITION BY topic ORDER BY n DESC, key ASC NULLS LAST) AS rank
  FROM ({MERGE_COUNTS}) m) r
WHERE rank <= CASE WHEN topic = 'sentiment_counts' THEN 5 ELSE 100 END
"""

_VALID_POSTS = f"({LAND_POST_MESSAGES})"

LIVE_POST_ANALYTICS = _counts_by(window_start_sql("fetched_at", 800_000), _VALID_POSTS)

DASHBOARD_FEED_NO_CLOCK = f"""
SELECT kafka_partition, kafka_offset, text AS tweet, {signed_sql('polarity')} AS polarity,
       split_part(json_extract_string(value, '$.fetched_at'), 'T', 2) AS fetched_at
FROM (SELECT l.*, m.value FROM {_VALID_POSTS} l
      JOIN (SELECT DISTINCT ON (kafka_partition, kafka_offset) * FROM post_messages) m
      USING (kafka_partition, kafka_offset)) v
ORDER BY v.fetched_at DESC, kafka_partition DESC, kafka_offset DESC LIMIT 50
"""

HOURLY_SENTIMENT_TREND = f"""
SELECT window_start, sentiment, n, n / sum(n) OVER (PARTITION BY window_start) AS share
FROM (SELECT date_trunc('hour', {utc('fetched_at')}) AS window_start, {sentiment_sql('polarity')} AS sentiment,
             count(*) AS n
      FROM posts GROUP BY 1, 2) c
"""
