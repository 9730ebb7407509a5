"""Decoding and encoding the JSON messages of the post topic and the count topics.

Messages are parsed once into Spark's ``variant`` type, which keeps the JSON type of
every field. That lets validation be strict (a quoted number is not a number, a
truncated message is not an object) with built-in expressions only, so decoding
stays inside generated code and never raises on bad input: invalid messages are
flagged and routed to a rejects output instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.times import parse_created_at, parse_iso, render_created_at, render_iso

MESSAGE_KEY = ("kafka_partition", "kafka_offset")

NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

GEO_TYPE = "array<double>"
POINT_TYPE = "struct<type:string,coordinates:array<double>>"


def _field(v: Column, name: str, as_type: str = "variant") -> Column:
    return F.try_variant_get(v, f"$.{name}", as_type)


def _is_number(t: Column) -> Column:
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def parse_alone(text: str) -> Column:
    """The JSON value that a column's text holds, or null if anything else stands with it.

    The parser stops after the first value, so the text is parsed as the first element of a
    list whose second is its hash. Only with a single value does the hash come second.
    """
    def listed(value: Column) -> Column:
        mark = F.xxhash64(value)
        text = F.concat(F.lit("["), value, F.lit(","), mark.cast("string"), F.lit("]"))
        return F.struct(mark.alias("mark"), F.try_parse_json(text).alias("list"))

    def first(parsed: Column) -> Column:
        return F.when(F.try_variant_get(parsed["list"], "$[1]", "bigint") == parsed["mark"],
                      F.try_variant_get(parsed["list"], "$[0]", "variant"))

    # As functions of an element, they hold the text once, however often a query refers to the value.
    return F.transform(F.transform(F.array(text), listed), first)[0]


def distinct_messages(messages: DataFrame, key: Sequence[str] = MESSAGE_KEY,
                      copies_identical: bool = True) -> DataFrame:
    """One row per message key: a message captured twice (same partition and offset) counts once.

    Rows sharing a key are whole copies of each other, so a plain ``distinct()`` is
    enough and runs as a hash aggregation with map-side de-duplication; otherwise the
    first row per key is kept.
    """
    if copies_identical:
        return messages.distinct()
    return messages.dropDuplicates(list(key))


def parse_post_messages(messages: DataFrame, keep: Sequence[str] = MESSAGE_KEY) -> DataFrame:
    """Decode post messages into typed fields plus a ``valid`` flag.

    Valid: a JSON object whose ``text`` is a string, whose ``polarity`` is a JSON number
    and whose ``fetched_at`` parses as 'YYYY-MM-DDTHH:MM:SS[.fraction]' (UTC). All decoded
    fields of an invalid message are null. ``raw`` keeps the original value.
    """
    v = parse_alone("value")
    parsed = messages.select(*keep, F.col("value").alias("raw"), v.alias("_v"))
    j = F.col("_v")
    text_t = F.schema_of_variant(_field(j, "text"))
    pol_t = F.schema_of_variant(_field(j, "polarity"))
    fetched = parse_iso(_field(j, "fetched_at", "string"))
    valid = F.coalesce(F.schema_of_variant(j).startswith("OBJECT") & (text_t == "STRING")
                       & _is_number(pol_t) & fetched.isNotNull(), F.lit(False))

    def only_valid(c: Column) -> Column:
        return F.when(F.col("valid"), c)

    with_flag = parsed.withColumn("valid", valid)
    return with_flag.select(
        *keep, "raw", "valid",
        only_valid(_field(j, "id", "bigint")).alias("post_id"),
        only_valid(_field(j, "text", "string")).alias("text"),
        only_valid(parse_created_at(_field(j, "created_at", "string"))).alias("created_at"),
        only_valid(fetched).alias("fetched_at"),
        only_valid(_field(j, "fetched_at", "string")).alias("fetched_at_text"),
        only_valid(_field(j, "geo", GEO_TYPE)).alias("geo"),
        only_valid(_field(j, "coordinates", POINT_TYPE)).alias("coordinates"),
        only_valid(F.coalesce(_field(j, "hashtags", "array<string>"),
                              F.array().cast("array<string>"))).alias("hashtags"),
        only_valid(_field(j, "user_location", "string")).alias("user_location"),
        only_valid(_field(j, "polarity", "double")).alias("polarity"),
    )


def decode_posts(messages: DataFrame) -> DataFrame:
    """(kafka_partition, kafka_offset, valid, text, polarity, fetched_at, hashtags, user_location)."""
    return parse_post_messages(distinct_messages(messages)).select(
        *MESSAGE_KEY, "valid", "text", "polarity", "fetched_at", "hashtags", "user_location")


def valid_posts(parsed: DataFrame) -> DataFrame:
    """The typed post table of the valid messages."""
    return parsed.where("valid").select(
        *MESSAGE_KEY, "post_id", "text", "created_at", "fetched_at", "geo", "coordinates",
        "hashtags", "user_location", "polarity")


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Partition, offset and raw value of every message that does not decode."""
    return parsed.where(~F.col("valid")).select(*MESSAGE_KEY, F.col("raw").alias("value"))


def encode_records(posts: DataFrame, keep: Sequence[str] = ("post_id",)) -> DataFrame:
    """One JSON message per post with every field present, nulls written out."""
    record = F.struct(
        F.col("text"), render_created_at("created_at").alias("created_at"),
        render_iso("fetched_at").alias("fetched_at"), F.col("geo"), F.col("coordinates"),
        F.col("hashtags"), F.col("user_location"), F.col("polarity"))
    return posts.select(*keep, F.to_json(record, {"ignoreNullFields": "false"}).alias("value"))


# ---- count envelopes -------------------------------------------------------------------

def parse_envelopes(envelopes: DataFrame, keep: Sequence[str] = ("topic", "kafka_offset")) -> DataFrame:
    """Validate count envelopes ``{"data": [[key, n], ...]}``; keep the pair list of valid ones.

    Valid: a JSON object whose ``data`` is a list of two-element lists holding a string
    or null key and an integer count that fits in 64 bits. ``pairs`` is null for an invalid envelope.
    """
    parsed = envelopes.select(*keep, "value", parse_alone("value").alias("_v"))
    j = F.col("_v")
    data = F.try_variant_get(j, "$.data", "array<variant>")

    def good_pair(p: Column) -> Column:
        arr = F.try_variant_get(p, "$", "array<variant>")
        key_t = F.schema_of_variant(F.get(arr, 0))
        n_t = F.schema_of_variant(F.get(arr, 1))
        return F.coalesce(arr.isNotNull() & (F.size(arr) == 2) & key_t.isin("STRING", "VOID")
                          & n_t.isin(*INTEGER_TYPES), F.lit(False))

    valid = F.coalesce(F.schema_of_variant(j).startswith("OBJECT") & data.isNotNull()
                       & F.forall(data, good_pair), F.lit(False))
    pairs = F.transform(data, lambda p: F.struct(
        F.try_variant_get(p, "$[0]", "string").alias("key"),
        F.try_variant_get(p, "$[1]", "bigint").alias("n")))
    return parsed.select(*keep, "value", valid.alias("valid"),
                            F.when(valid, pairs).alias("pairs"))


def unpack_envelopes(envelopes: DataFrame, keep: Sequence[str] = ("topic", "kafka_offset")) -> DataFrame:
    """(topic, kafka_offset, pos, key, n): one row per pair of each valid envelope."""
    parsed = parse_envelopes(envelopes, keep).where("valid")
    return parsed.select(*keep, F.posexplode("pairs").alias("pos", "pair")) \
        .select(*keep, F.col("pos").cast("int").alias("pos"), "pair.key", "pair.n")


def rejected_envelopes(envelopes: DataFrame, keep: Sequence[str] = ("topic", "kafka_partition", "kafka_offset")
                       ) -> DataFrame:
    return parse_envelopes(envelopes, keep).where(~F.col("valid")).select(*keep, "value")


def pack_envelopes(counts: DataFrame, by: Sequence[str], key: str = "key", value: str = "n") -> DataFrame:
    """One JSON envelope ``{"data": [[key, n], ...]}`` per group of ``by``; null keys written as null.

    Pairs are written as variant arrays so a string key and an integer count share a list.
    """
    pair = F.array(F.col(key).cast("variant"), F.col(value).cast("variant"))
    grouped = counts.groupBy(*by).agg(F.collect_list(pair).alias("data"))
    return grouped.select(*by, F.to_json(F.struct(F.col("data").alias("data"))).alias("value"))
