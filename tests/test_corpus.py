"""Corpus preparation, the CSV hand-over and the hashed split."""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse.operators import corpus as CO
from postpulse.plans import training as TR
from postpulse.session import run_dir
from postpulse.sources.corpus_csv import read_corpus_csv, write_corpus_csv


def test_csv_round_trip_keeps_awkward_text(spark):
    texts = ['say "hi", ok', "line one\nline two", "  edge spaces  ", "comma,only", "ünïcödé 😷",
             "NA", "", None, "null", "\"quoted\"", "a\r\nb"]
    df = spark.createDataFrame([(i, t, "positive") for i, t in enumerate(texts)],
                               "row_index long, text string, sentiment_category string")
    out = run_dir(spark, "csv-test")
    write_corpus_csv(df, out)
    back = {r.row_index: r.text for r in read_corpus_csv(spark, out).collect()}
    missing = {"NA", "", None, "null"}
    for i, t in enumerate(texts):
        assert back[i] == (None if t in missing else t)


def test_labels_and_neutral_filter(spark):
    df = spark.createDataFrame([(1, "x", "very negative"), (2, "x", "negative"), (3, "x", "neutral"),
                                (4, "x", "very positive"), (5, "x", None), (6, None, "negative"),
                                (7, "x", "Very Negative")],
                               "row_index long, text string, sentiment_category string")
    out = {r.row_index: (r.sentiment_category, r.label) for r in
           CO.with_binary_label(CO.prepare_corpus(df)).collect()}
    assert out == {1: ("negative", 1), 2: ("negative", 1), 4: ("positive", 0), 5: (None, 0),
                   7: ("Very Negative", 0)}


def test_split_is_stable_disjoint_and_near_fifth(spark, data_root):
    big = spark.range(0, 200_000).withColumnRenamed("id", "row_index")
    sides = CO.split_corpus(big)
    share = sides.agg(F.avg((F.col("side") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.01
    again = CO.split_corpus(big.repartition(7))
    assert sides.exceptAll(again).count() == 0


def test_cleaned_corpus_split_covers_every_row(spark, sf):
    sides = TR.split_corpus(spark, sf)
    n = TR.cleaned_corpus(spark, sf).count()
    assert sides.count() == n and sides.select("row_index").distinct().count() == n
    assert set(r.side for r in sides.select("side").distinct().collect()) == {"train", "test"}
