"""Decoding and encoding of post messages and count envelopes."""

from __future__ import annotations

import datetime as dt
import json

from postpulse.plans import queries as Q
from postpulse.plans import streams as ST
from postpulse.sources import messages as M
from postpulse.sources.tables import read_table

# Message values below are made up for the test.
GOOD = '{"id": 7, "text": "caf\\u00e9 #x", "created_at": "2021-03-01 10:00:00", ' \
       '"fetched_at": "2021-03-01T10:00:01.250000", "geo": null, "coordinates": null, ' \
       '"hashtags": ["x"], "user_location": null, "polarity": 0.25}'
VARIANTS = {
    1: GOOD,
    2: GOOD.replace('"polarity": 0.25', '"polarity": "0.25"'),
    3: GOOD[:40],
    4: None,
    5: "",
    6: GOOD.replace('"fetched_at": "2021-03-01T10:00:01.250000"', '"fetched_at": "2021-03-01T10:00:01"')
            .replace('"hashtags": ["x"], ', ''),
    7: '["not", "an", "object"]',
    8: GOOD.replace('"text": "caf\\u00e9 #x"', '"text": 5'),
    9: GOOD.replace('"polarity": 0.25', '"polarity": 1'),
    10: GOOD + " trailing",
    11: GOOD + GOOD,
    12: GOOD + "," + GOOD,
    13: GOOD + "] x",
    14: GOOD + "} x",
    15: f"  {GOOD}\n",
    16: GOOD.replace('01.250000"', '01.250000\\n"'),
}


def _messages(spark):
    rows = [(0, off, dt.datetime(2021, 3, 1), v) for off, v in VARIANTS.items()]
    rows.append((0, 1, dt.datetime(2021, 3, 1), GOOD))
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")


def test_decode_flags_and_fields(spark):
    out = {r.kafka_offset: r for r in M.decode_posts(_messages(spark)).collect()}
    assert len(out) == len(VARIANTS)
    assert {o for o, r in out.items() if r.valid} == {1, 6, 9, 15}
    assert out[1].text == "café #x" and out[1].polarity == 0.25 and out[1].hashtags == ["x"]
    assert out[1].fetched_at == dt.datetime(2021, 3, 1, 10, 0, 1, 250000)
    assert out[6].hashtags == [] and out[6].user_location is None
    assert out[9].polarity == 1.0
    assert all(out[o].text is None and out[o].hashtags is None for o in (2, 3, 4, 5, 7, 8))


def test_rejects_keep_raw_value(spark):
    parsed = M.parse_post_messages(M.distinct_messages(_messages(spark)))
    rejects = {r.kafka_offset: r.value for r in M.rejected_messages(parsed).collect()}
    assert rejects[2] == VARIANTS[2] and rejects[4] is None and set(rejects) == {2, 3, 4, 5, 7, 8, 10, 11, 12, 13, 14, 16}


def test_envelope_validation(spark):
    values = ['{"data": [["Oslo", 2], [null, 3]]}', '{"data": []}', '{"data": [["a", "3"]]}',
              '{"data": [[1, 3]]}', '{"data": [["a", 3.5]]}', '{"data": [["a"]]}', '{"data"',
              '{"x": []}', '{"data": [["a", 1, 2]]}', '{"data": [["a", 3.0]]}', '{"data": [["a", 99999999999999999999]]}',
              '{"data": []} trailing', '{"data": []}{"data": []}']
    df = spark.createDataFrame([("t", i, v) for i, v in enumerate(values)], "topic string, kafka_offset long, value string")
    valid = {r.kafka_offset for r in M.parse_envelopes(df).where("valid").collect()}
    assert valid == {0, 1}
    pairs = sorted((r.pos, r.key, r.n) for r in M.unpack_envelopes(df).collect())
    assert pairs == [(0, "Oslo", 2), (1, None, 3)]


def test_encode_records_round_trip(spark, sf):
    posts = read_table(spark, sf, "posts")
    encoded = {r.post_id: json.loads(r.value) for r in Q.encode_records(spark, sf).collect()}
    for r in posts.limit(300).collect():
        msg = encoded[r.post_id]
        assert set(msg) == {"text", "created_at", "fetched_at", "geo", "coordinates", "hashtags",
                            "user_location", "polarity"}
        assert msg["text"] == r.text and msg["polarity"] == r.polarity and msg["hashtags"] == r.hashtags
        assert msg["created_at"] == r.created_at.strftime("%Y-%m-%d %H:%M:%S")
        iso = r.fetched_at.isoformat()
        assert msg["fetched_at"] == iso
        assert msg["user_location"] == r.user_location


def test_write_count_envelopes_hold_batch_counts(spark, sf):
    envelopes = ST.write_count_envelopes(spark, sf)
    counts = ST.batch_counts(spark, sf)
    topic_of = {"word": "word_counts", "hashtag": "hashtag_counts", "location": "location_counts",
                "sentiment": "sentiment_counts"}
    want = {}
    for r in counts.collect():
        want.setdefault((topic_of[r.counter], r.batch_start), set()).add((r.key, r.n))
    got = {}
    for r in envelopes.collect():
        got[(r.topic, r.batch_start)] = {(k, n) for k, n in json.loads(r.value)["data"]}
    windows = {b for _, b in want}
    assert set(got) == {(t, b) for t in topic_of.values() for b in windows}
    for key, pairs in got.items():
        assert pairs == want.get(key, set())
