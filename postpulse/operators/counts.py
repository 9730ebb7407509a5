"""Word, hashtag, location and sentiment counts, leaderboards and shares.

Every count is one ``groupBy(...).count()``: Spark combines map-side before the
shuffle, so a hot key (the empty word, a null location, one dominant place) costs
one partial row per task, not a third of the data in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.config import (EXCLUDED_HASHTAGS, TOP_K_BY_COUNTER, WORD_CLOUD_SCALE,
                              WORD_CLOUD_WORDS)
from postpulse.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE, sentiment_label
from postpulse.functions.text import clean_live_text, split_words
from postpulse.operators.lists import drop_listed, not_in

COUNTERS = ("word", "hashtag", "location", "sentiment")


def explode_words(posts: DataFrame, text: str = "text", keep: Sequence[str] = ("post_id",)) -> DataFrame:
    """One row per word of the live-cleaned text: split on U+0020, empty words kept."""
    return posts.select(*keep, F.posexplode(split_words(clean_live_text(text))).alias("pos", "word"))


def explode_hashtags(posts: DataFrame, keep: Sequence[str] = ("post_id",)) -> DataFrame:
    """One row per element of ``hashtags``, numbered from 0; an empty list gives none."""
    return posts.select(*keep, F.posexplode("hashtags").alias("pos", "tag"))


def live_words(posts: DataFrame, stop_words, keep: Sequence[str] = ()) -> DataFrame:
    """Words of the live-cleaned text minus exact (case-sensitive) stop-word matches."""
    words = posts.select(*keep, F.explode(split_words(clean_live_text("text"))).alias("word"))
    return drop_listed(words, "word", stop_words)


def word_counts(posts: DataFrame, stop_words, by: Sequence[str] = ()) -> DataFrame:
    """(word, n): word occurrences after live cleaning and stop-word removal.

    Stop words go after counting, when each is a single row.
    """
    counts = live_words(posts, None, keep=by).groupBy(*by, "word").agg(F.count("*").alias("n"))
    return drop_listed(counts, "word", stop_words)


def counted_tags(posts: DataFrame, excluded: Sequence[str] = EXCLUDED_HASHTAGS,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Hashtag occurrences minus the excluded tags; a tag repeated in a post counts twice."""
    tags = posts.select(*keep, F.explode(F.coalesce("hashtags", F.array().cast("array<string>"))).alias("tag"))
    return tags.where(not_in(F.col("tag"), list(excluded)))


def hashtag_counts(posts: DataFrame, excluded: Sequence[str] = EXCLUDED_HASHTAGS,
                   by: Sequence[str] = ()) -> DataFrame:
    """(tag, n): hashtag occurrences, case-sensitive, without the excluded tags."""
    return counted_tags(posts, excluded, keep=by).groupBy(*by, "tag").agg(F.count("*").alias("n"))


def location_counts(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(location, n): posts per raw user location; null is a location of its own."""
    return (posts.select(*by, F.col("user_location").alias("location"))
            .groupBy(*by, "location").agg(F.count("*").alias("n")))


def sentiment_counts(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(sentiment, n): posts per sentiment label; labels that do not occur have no row."""
    return (posts.select(*by, sentiment_label("polarity").alias("sentiment"))
            .groupBy(*by, "sentiment").agg(F.count("*").alias("n")))


def counter_pairs(posts: DataFrame, excluded: Sequence[str] = EXCLUDED_HASHTAGS,
                  by: Sequence[str] = ()) -> DataFrame:
    """(counter, key) for all four counters from a single pass over the posts.

    Each post yields its words, counted hashtags, location and sentiment as one
    array of structs, exploded once. Stop words are still among the words.
    """
    excluded = list(excluded)

    def pair(counter: str, key: Column) -> Column:
        return F.struct(F.lit(counter).alias("counter"), key.cast("string").alias("key"))

    empty = F.array().cast("array<struct<counter:string,key:string>>")
    words = split_words(clean_live_text("text"))
    word_pairs = F.coalesce(F.transform(words, lambda w: pair("word", w)), empty)
    tags = F.coalesce(F.col("hashtags"), F.array().cast("array<string>"))
    if excluded:
        tags = F.filter(tags, lambda t: not_in(t, excluded))
    tag_pairs = F.transform(tags, lambda t: pair("hashtag", t))
    single = F.array(pair("location", F.col("user_location")),
                     pair("sentiment", sentiment_label("polarity")))
    return posts.select(*by, F.inline(F.concat(word_pairs, tag_pairs, single)))


def all_counts(posts: DataFrame, stop_words, excluded: Sequence[str] = EXCLUDED_HASHTAGS,
               by: Sequence[str] = ()) -> DataFrame:
    """(counter, key, n) for words, hashtags, locations and sentiments in one shuffle."""
    counts = counter_pairs(posts, excluded, by).groupBy(*by, "counter", "key").agg(F.count("*").alias("n"))
    return drop_listed(counts, "key", stop_words, only=F.col("counter") == "word")


def merge_counts(*counts: DataFrame, keys: Sequence[str] = ("key",), value: str = "n") -> DataFrame:
    """Sum partial counts by key; associative and commutative, null keys kept."""
    merged = counts[0]
    for c in counts[1:]:
        merged = merged.unionByName(c)
    return merged.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))


def top_k(counts: DataFrame, k: int, key: str = "key", value: str = "n",
          rank: str = "rank") -> DataFrame:
    """The k largest counts, ties by key ascending (code point order), null last, ranked 1..k.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps only its own
    k best rows, so no single task sees all keys; numbering runs on the k survivors.
    """
    best = counts.orderBy(F.col(value).desc(), F.col(key).asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col(value).desc(), F.col(key).asc_nulls_last())
    return best.select(F.row_number().over(w).cast("int").alias(rank), key, value)


def top_k_per_counter(counts: DataFrame, k_by_counter: dict[str, int] | None = None,
                      counter: str = "counter") -> DataFrame:
    """(counter, rank, key, n): the top keys of each counter of a (counter, key, n) table.

    One pass over the counts: a two-level ranking per counter with the largest K,
    then each counter is cut to its own K. Counters not listed keep none.
    """
    k_by_counter = k_by_counter or TOP_K_BY_COUNTER
    limits = F.create_map(*[x for name, k in k_by_counter.items() for x in (F.lit(name), F.lit(k))])
    ranked = top_k_within(counts.where(F.col(counter).isin(*k_by_counter)), (counter,), "key",
                          max(k_by_counter.values()))
    return ranked.where(F.col("rank") <= limits[F.col(counter)]).select(counter, "rank", "key", "n")


TOP_K_BUCKETS = 64


def top_k_within(counts: DataFrame, by: Sequence[str], key: str, k: int, value: str = "n",
                 rank: str = "rank", buckets: int = TOP_K_BUCKETS) -> DataFrame:
    """The k largest counts of each group of ``by``, ties by key ascending, ranked 1..k.

    Two-level: rows are first ranked within (group, hash bucket of key) and cut to k,
    then the at most buckets x k survivors of a group are ranked. A group with very
    many keys (a hot hour, the word counter) is thus never ranked in a single task.
    """
    order = [F.col(value).desc(), F.col(key).asc_nulls_last()]
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets))
    w1 = Window.partitionBy(*by, bucket).orderBy(*order)
    best = counts.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    w2 = Window.partitionBy(*by).orderBy(*order)
    return best.withColumn(rank, F.row_number().over(w2).cast("int")).where(F.col(rank) <= k)


def word_weights(counts: DataFrame, k: int = WORD_CLOUD_WORDS, scale: float = WORD_CLOUD_SCALE,
                 word: str = "word", by: Sequence[str] = ()) -> DataFrame:
    """Word-cloud data: top k words, weight = n / largest n, size = scale x weight when above 1."""
    order = [F.col("n").desc(), F.col(word).asc_nulls_last()]
    if by:
        best = top_k_within(counts, by, word, k).drop("rank")
        top = Window.partitionBy(*by)
    else:
        best = counts.orderBy(*order).limit(k)
        top = Window.partitionBy()
    weight = F.col("n") / F.max("n").over(top)
    size = F.lit(scale) * weight
    return best.select(*by, word, "n", weight.alias("weight"),
                       F.when(size > 1, size).alias("size"))


def with_share(counts: DataFrame, by: Sequence[str] = (), value: str = "n",
               share: str = "share") -> DataFrame:
    """Add share = n / sum(n) within ``by``; used on small aggregated results."""
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return counts.withColumn(share, F.col(value) / F.sum(value).over(w))


SENTIMENT_BUCKETS = ((NEGATIVE, "_neg"), (POSITIVE, "_pos"), (NEUTRAL, "_neu"), (None, "_null"))


def sentiment_share_by(posts: DataFrame, key: Column, key_name: str) -> DataFrame:
    """(key, sentiment, n, share): sentiment mix per key with one shuffle.

    Posts are aggregated by key with one conditional count per label (map-side
    combined, so a hot key is cheap), then unpivoted; share = n / posts of the key.
    """
    label = sentiment_label("polarity")
    aggs = []
    for name, alias in SENTIMENT_BUCKETS:
        cond = label.isNull() if name is None else (label == name)
        aggs.append(F.count_if(cond).alias(alias))
    per_key = posts.select(key.alias(key_name), "polarity").groupBy(key_name).agg(
        F.count("*").alias("_total"), *aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).cast("string").alias("sentiment"), F.col(alias).alias("n"))
        for name, alias in SENTIMENT_BUCKETS]))
    out = per_key.select(key_name, "_total", stacked.alias("s"))
    return (out.where(F.col("s.n") > 0)
            .select(key_name, F.col("s.sentiment").alias("sentiment"), F.col("s.n").alias("n"),
                    (F.col("s.n") / F.col("_total")).alias("share")))
