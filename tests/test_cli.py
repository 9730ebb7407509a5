"""The command-line runner lists every job and runs one."""

from __future__ import annotations

import contextlib
import io

from postpulse.__main__ import catalog, main


def test_catalog_names_jobs_and_reports():
    names = set(catalog())
    for name in ("word_counts", "live_post_analytics", "train_sentiment_models", "strip_emoji",
                 "sentiment_label", "hourly_sentiment_trend", "bounded_leaderboard"):
        assert name in names


def test_runs_a_report(spark, tiny, tmp_path):
    out = str(tmp_path / "shares")
    assert main(["sentiment_share", tiny, "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert abs(sum(r.share for r in rows) - 1.0) < 1e-9


def test_list():
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        assert main(["--list"]) == 0
    assert "top_k_counts" in buf.getvalue().split()
