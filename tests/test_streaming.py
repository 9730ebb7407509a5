"""Streaming jobs: a stream equals the batch query, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from postpulse.operators import counts as C
from postpulse.session import run_dir
from postpulse.sources.tables import read_table, stream_parquet
from postpulse.streaming import jobs as J


def _land_in_parts(spark, tables_dir, table, folder, parts, key):
    """Write the table as ``parts`` files (one per key % parts), oldest first."""
    df = read_table(spark, tables_dir, table)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i}"
        df.where(F.pmod(F.col(key), F.lit(parts)) == i).coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return df, paths


def _stream_of(spark, src, schema_df):
    return (spark.readStream.schema(schema_df.schema).option("maxFilesPerTrigger", "1")
            .parquet(f"{src}/*.parquet"))


def _move_in(spark, part_path, landing, name):
    os.makedirs(landing.replace("file:", ""), exist_ok=True)
    files = [f for f in os.listdir(part_path.replace("file:", "")) if f.endswith(".parquet")]
    for f in files:
        os.link(os.path.join(part_path.replace("file:", ""), f), os.path.join(landing.replace("file:", ""), f"{name}-{f}"))
    time.sleep(0.05)


def test_running_counts_survive_restart(spark, sf):
    base = run_dir(spark, "restart-test")
    posts, parts = _land_in_parts(spark, sf, "posts", f"{base}/parts", 3, "post_id")
    landing = f"{base}/landing"
    stop = read_table(spark, sf, "stop_words")
    out = f"{base}/out"
    _move_in(spark, parts[0], landing, "a")
    _move_in(spark, parts[1], landing, "b")
    J.running_counts_job(_stream_of(spark, landing, posts), stop, out).wait()
    _move_in(spark, parts[2], landing, "c")
    J.running_counts_job(_stream_of(spark, landing, posts), stop, out).wait()
    got = sorted(map(tuple, J.read_running_counts(spark, out).collect()), key=repr)
    want = sorted(map(tuple, C.all_counts(posts, stop).select("counter", "key", "n").collect()), key=repr)
    assert got == want


def test_batch_counts_and_landing_survive_restart(spark, sf):
    base = run_dir(spark, "restart-test")
    posts, parts = _land_in_parts(spark, sf, "posts", f"{base}/parts", 3, "post_id")
    landing = f"{base}/landing"
    stop = read_table(spark, sf, "stop_words")
    out = f"{base}/out"
    _move_in(spark, parts[0], landing, "a")
    J.batch_counts_job(_stream_of(spark, landing, posts), stop, out).wait()
    _move_in(spark, parts[1], landing, "b")
    _move_in(spark, parts[2], landing, "c")
    J.batch_counts_job(_stream_of(spark, landing, posts), stop, out).wait()
    per_window = J.read_batch_counts(spark, out)
    summed = sorted(map(tuple, per_window.groupBy("counter", "key").agg(F.sum("n").alias("n"))
                        .select("counter", "key", "n").collect()), key=repr)
    want = sorted(map(tuple, C.all_counts(posts, stop).select("counter", "key", "n").collect()), key=repr)
    assert summed == want


def test_rolling_feed_keeps_newest_across_batches(spark, sf):
    base = run_dir(spark, "feed-test")
    posts, parts = _land_in_parts(spark, sf, "posts", f"{base}/parts", 3, "post_id")
    landing = f"{base}/landing"
    for i, p in enumerate(parts):
        _move_in(spark, p, landing, f"p{i}")
    out = f"{base}/out"
    J.rolling_feed_job(_stream_of(spark, landing, posts), out).wait()
    got = [(r.rank, r.post_id) for r in J.read_rolling_feed(spark, out).orderBy("rank").collect()]
    want = posts.orderBy(F.col("fetched_at").desc(), F.col("post_id").desc()).limit(50).collect()
    assert [g[1] for g in got] == [r.post_id for r in want]
    assert len(got) == 50


def test_stream_parquet_reads_single_file_table(spark, sf):
    stream = stream_parquet(spark, f"{sf}/stop_words.parquet")
    out = run_dir(spark, "single-file")
    q = (stream.writeStream.format("parquet").option("checkpointLocation", f"{out}/cp")
         .trigger(availableNow=True).start(f"{out}/data"))
    q.awaitTermination()
    assert spark.read.parquet(f"{out}/data").count() == read_table(spark, sf, "stop_words").count()


def test_bounded_leaderboard_continues_from_kept_rows_after_restart(spark, sf):
    from test_reports import _brute, _envelopes

    base = run_dir(spark, "leaderboard-restart")
    envelopes = read_table(spark, sf, "count_envelopes")
    cut = envelopes.approxQuantile("kafka_offset", [0.5], 0.0)[0]
    first, second = f"{base}/parts/first", f"{base}/parts/second"
    envelopes.where(F.col("kafka_offset") <= cut).coalesce(1).write.parquet(first)
    envelopes.where(F.col("kafka_offset") > cut).coalesce(1).write.parquet(second)
    landing, out = f"{base}/landing", f"{base}/out"
    _move_in(spark, first, landing, "a")
    J.bounded_leaderboard_job(_stream_of(spark, landing, envelopes), out).wait()
    _move_in(spark, second, landing, "b")
    J.bounded_leaderboard_job(_stream_of(spark, landing, envelopes), out).wait()
    got = {}
    for r in J.read_leaderboard(spark, out).orderBy("topic", "rank").collect():
        got.setdefault(r.topic, []).append((r.key, r.n))
    assert got == _brute(_envelopes(spark, sf), 1)


def test_live_job_counts_each_message_once_across_restart(spark, sf):
    from postpulse.plans.queries_sql import LIVE_POST_ANALYTICS
    from compare import assert_same

    base = run_dir(spark, "live-restart")
    messages, parts = _land_in_parts(spark, sf, "post_messages", f"{base}/parts", 2, "kafka_offset")
    landing, out = f"{base}/landing", f"{base}/out"
    stop = read_table(spark, sf, "stop_words")
    _move_in(spark, parts[0], landing, "a")
    J.live_post_analytics_job(_stream_of(spark, landing, messages), stop, out).wait()
    _move_in(spark, parts[1], landing, "b")
    _move_in(spark, parts[0], landing, "a-again")
    J.live_post_analytics_job(_stream_of(spark, landing, messages), stop, out).wait()
    assert_same(J.read_live_counts(spark, out), sf, LIVE_POST_ANALYTICS)
    rejects = spark.read.parquet(f"{out}/rejects").select("kafka_partition", "kafka_offset").distinct().count()
    valid = spark.read.parquet(f"{out}/enriched").count()
    distinct = messages.select("kafka_partition", "kafka_offset").distinct().count()
    assert rejects + valid == distinct


def test_dashboard_totals_survive_restart(spark, sf):
    from compare import assert_same
    from postpulse.plans.queries_sql import DASHBOARD_LEADERBOARDS

    base = run_dir(spark, "dashboard-restart")
    envelopes, parts = _land_in_parts(spark, sf, "count_envelopes", f"{base}/parts", 2, "kafka_offset")
    landing, out = f"{base}/landing", f"{base}/out"
    _move_in(spark, parts[0], landing, "a")
    J.dashboard_leaderboards_job(_stream_of(spark, landing, envelopes), out).wait()
    _move_in(spark, parts[1], landing, "b")
    J.dashboard_leaderboards_job(_stream_of(spark, landing, envelopes), out).wait()
    assert_same(J.read_dashboard_leaderboards(spark, out), sf, DASHBOARD_LEADERBOARDS)


def test_landing_survives_restart_and_redelivery(spark, sf):
    from compare import assert_same
    from postpulse.plans.queries_sql import LAND_POST_MESSAGES
    from postpulse.streaming.sinks import Sink, read_batches

    base = run_dir(spark, "landing-restart")
    messages, parts = _land_in_parts(spark, sf, "post_messages", f"{base}/parts", 2, "kafka_offset")
    landing, out = f"{base}/landing", f"{base}/out"
    _move_in(spark, parts[0], landing, "a")
    J.land_post_messages_job(_stream_of(spark, landing, messages), out).wait()
    _move_in(spark, parts[1], landing, "b")
    _move_in(spark, parts[1], landing, "b-again")
    J.land_post_messages_job(_stream_of(spark, landing, messages), out).wait()
    landed = read_batches(spark, Sink(f"{out}/posts")).drop("batch_id")
    assert_same(landed, sf, LAND_POST_MESSAGES)
