"""Tables kept by stream jobs: one row a key, whole feeds, envelopes of all windows, messages counted once."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from postpulse.config import COUNT_TOPICS
from postpulse.operators import counts as C
from postpulse.session import run_dir
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs as J
from postpulse.streaming.offsets import joined_ranges, offset_ranges
from postpulse.streaming.sinks import Sink, read_messages
from postpulse.streaming.tables import SnapshotTable, TotalsTable

KEYED = "key string, n bigint"


def test_totals_have_one_row_a_key_after_many_batches_and_a_restart(spark):
    folder = run_dir(spark, "totals")
    rng, want = random.Random(1), Counter()
    for run in range(2):  # the second run starts from what the first one left
        table = TotalsTable(spark, folder, ["key"], KEYED, merge_every=3)
        for batch_id in range(run * 7, run * 7 + 8):  # the last batch of the first run comes again
            rows = [(rng.choice(["a", "b", "", None, str(batch_id)]), rng.randrange(5)) for _ in range(6)]
            if batch_id > 7 or not run:
                for key, n in rows:
                    want[key] += n
            table.add(spark.createDataFrame(rows, KEYED), batch_id)
        assert {r.key: r.n for r in table.read().collect()} == want
        table.merge()
    stored = TotalsTable(spark, folder, ["key"], KEYED)
    base = spark.read.parquet(f"{folder}/base-{stored._current()['base']}")
    assert sorted(map(tuple, base.collect()), key=repr) == sorted(want.items(), key=repr)
    assert not stored._current()["new"]


def test_an_error_while_merging_stops_the_job(spark):
    table = TotalsTable(spark, run_dir(spark, "totals-error"), ["key"], KEYED, merge_every=1)
    table._merge = lambda: 1 / 0
    table.add(spark.createDataFrame([("a", 1)], KEYED), 0)
    table._merging.join()
    with pytest.raises(ZeroDivisionError):
        table.add(spark.createDataFrame([("a", 1)], KEYED), 1)


def test_a_snapshot_never_mixes_batches_and_a_repeated_batch_starts_from_the_one_before(spark):
    folder = run_dir(spark, "snapshots")
    table = SnapshotTable(spark, folder, "id long")
    assert table.read().count() == 0
    for batch_id in range(6):
        table.replace(spark.range(10 * batch_id, 10 * batch_id + 5), batch_id)
        assert {r.id // 10 for r in table.read().collect()} == {batch_id}
    # A crash after the rows are written and before they are named leaves the table as it was.
    free = next(p for p in range(5) if p not in table._versions().values())
    spark.range(99).write.mode("overwrite").parquet(f"{folder}/part-{free}")
    assert table.read().count() == 5
    assert {r.id // 10 for r in table.before(5).collect()} == {4}
    table.replace(spark.range(99), 5)
    assert table.read().count() == 5


def _replay(spark, table, parts, key, start):
    """Runs ``start(stream)`` over the table landed as files, one file a micro-batch, with a restart in between."""
    folder = run_dir(spark, "landing")
    for half in range(2):
        for part in range(half, parts, 2):
            table.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part).coalesce(1).write.mode("append").parquet(f"{folder}/files")
        start(spark.readStream.schema(table.schema).option("maxFilesPerTrigger", "1").parquet(f"{folder}/files")).wait()


def test_jobs_leave_bounded_tables_after_many_batches_and_a_restart(spark, tiny):
    posts, stop, base = read_table(spark, tiny, "posts"), read_table(spark, tiny, "stop_words"), run_dir(spark, "bounded")
    _replay(spark, posts, 12, "post_id", lambda s: J.running_counts_job(s, stop, f"{base}/totals"))
    want = C.all_counts(posts, stop).select("counter", "key", "n")
    totals = J.read_running_counts(spark, f"{base}/totals")
    assert totals.count() == totals.select("counter", "key").distinct().count() == want.count()
    assert totals.exceptAll(want).count() == 0
    _replay(spark, posts, 12, "post_id", lambda s: J.rolling_feed_job(s, f"{base}/feed"))
    table = SnapshotTable(spark, f"{base}/feed/feed", J.FEED_SCHEMA)
    assert len(table._versions()) <= 4
    assert all(table._load(part).count() <= 50 for part in table._versions().values())


def test_offsets_become_ranges(spark):
    rng = random.Random(4)
    offsets = {(rng.randrange(2), rng.choice([rng.randrange(60), 131_072 + rng.randrange(-9, 9)])) for _ in range(70)}
    rows = spark.createDataFrame([*offsets, *offsets], "kafka_partition int, kafka_offset long")
    found = joined_ranges(offset_ranges(rows).drop("stretch")).collect()
    assert {(r.kafka_partition, at) for r in found for at in range(r.first, r.last + 1)} == offsets
    starts = {(p, at) for p, at in offsets if (p, at - 1) not in offsets}
    assert {(r.kafka_partition, r.first) for r in found} == starts and len(found) == len(starts)


def _message(partition, offset, at, tag):
    """A post message made up for the test."""
    value = json.dumps({"id": offset, "text": "w", "polarity": 0.9, "fetched_at": at.isoformat(), "hashtags": [tag]})
    return partition, offset, at, value


def test_every_window_has_one_envelope_and_messages_count_once(spark):
    start = datetime(2021, 3, 1, 12)
    seconds = [0.0, 0.1, 0.5, 0.9, 3.3, 3.4, 20.0, 20.1, 3.5, 40.0, 41.7]
    messages = [_message(k % 2, k // 2, start + timedelta(seconds=s), f"t{k}") for k, s in enumerate(seconds)]
    batches = [messages[:3], messages[2:5], messages[5:7], [*messages[7:10], messages[0]], messages[10:], messages[:4]]
    schema = "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string"
    folder, out = run_dir(spark, "window-files"), run_dir(spark, "window-job")
    stop = spark.createDataFrame([("the",)], "word string")
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)
        J.live_post_analytics_job(stream, stop, out, close_delay="5 seconds").wait()
    found = J.read_envelopes(spark, out).collect()
    windows = {(start + timedelta(milliseconds=800 * k)) for k in range(53)}
    assert Counter((r.topic, datetime.fromisoformat(r.key)) for r in found) == Counter(
        (topic, at) for topic in COUNT_TOPICS.values() for at in windows)
    tags = Counter()
    for row in found:
        if row.topic == "hashtag_counts":
            for tag, n in json.loads(row.value)["data"]:
                tags[tag] += n
                if tag in ("t0", "t1", "t2"):  # one window, two batches
                    assert datetime.fromisoformat(row.key) == start
    assert tags == Counter(f"t{k}" for k in range(len(seconds)))
    ranges = spark.read.parquet(f"{out}/seen/part-0")
    assert ranges.count() <= 2  # one for each partition
    published = read_messages(spark, Sink(f"{out}/enriched"))
    assert sorted(r.key for r in published.collect()) == sorted(f"{k % 2}-{k // 2}" for k in range(len(seconds)))
    assert {r.topic for r in published.collect()} == {"result"}


def test_messages_go_to_the_sinks_that_are_given(spark, tiny):
    base = run_dir(spark, "sinks")
    results, counts = Sink(f"{base}/results", "json"), Sink(f"{base}/counts", "json")
    messages = read_table(spark, tiny, "post_messages")
    J.live_post_analytics_job(spark.readStream.schema(messages.schema).parquet(f"{tiny}/post_messages.parque[t]"),
                              read_table(spark, tiny, "stop_words"), f"{base}/out", result_sink=results, count_sink=counts).wait()
    for sink, topics in ((results, {"result"}), (counts, set(COUNT_TOPICS.values()))):
        found = read_messages(spark, sink)
        assert found.columns == ["topic", "key", "value"]
        assert {r.topic for r in found.select("topic").distinct().collect()} == topics
        assert found.where("key is null or value is null").count() == 0
