"""Preparing the labelled corpus for training: filters, cleaning, labels, split, summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.config import HOLDOUT_FRACTION, NEUTRAL_LABEL, SPLIT_SEED
from postpulse.functions.labels import binary_label, collapse_label
from postpulse.functions.text import clean_training_text
from postpulse.operators.counts import with_share

CORPUS_COLUMNS = ("row_index", "text", "sentiment_category")


def drop_missing_text(corpus: DataFrame) -> DataFrame:
    """Rows whose text is missing are dropped; 'NA' and '' are texts."""
    return corpus.where(F.col("text").isNotNull())


def prune_corpus(corpus: DataFrame) -> DataFrame:
    """Keep only the columns training uses."""
    return corpus.select(*CORPUS_COLUMNS)


def drop_neutral(corpus: DataFrame, label: str = "sentiment_category") -> DataFrame:
    """Drop the label 'neutral' (exact match); null labels stay."""
    return corpus.where(~F.col(label).eqNullSafe(NEUTRAL_LABEL))


def prepare_corpus(raw: DataFrame) -> DataFrame:
    """The cleaning job: drop missing text, prune, clean text, collapse labels, drop neutral.

    Narrow transformations only: no shuffle, so it scales with the number of files.
    """
    return (raw.transform(drop_missing_text)
            .transform(prune_corpus)
            .withColumn("text", clean_training_text("text"))
            .withColumn("sentiment_category", collapse_label("sentiment_category"))
            .transform(drop_neutral))


def with_binary_label(corpus: DataFrame, label: str = "label") -> DataFrame:
    return corpus.withColumn(label, binary_label("sentiment_category"))


def class_balance(corpus: DataFrame) -> DataFrame:
    """(label, n, share): rows per training label of a prepared corpus."""
    counts = with_binary_label(corpus).groupBy("label").agg(F.count("*").alias("n"))
    return with_share(counts)


def preview_corpus(corpus: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the smallest row_index, in order."""
    return corpus.select(*CORPUS_COLUMNS).orderBy("row_index").limit(n)


def split_bucket(key: Column | str, seed: int, buckets: int = 10_000) -> Column:
    """A bucket in [0, buckets) from a hash of the seed and the key: stable across runs and layouts."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), k), F.lit(buckets))


def split_side(key: Column | str = "row_index", test_fraction: float = HOLDOUT_FRACTION,
               seed: int = SPLIT_SEED) -> Column:
    """'test' for about ``test_fraction`` of keys, else 'train'; depends only on key and seed."""
    cut = int(round(test_fraction * 10_000))
    return F.when(split_bucket(key, seed) < cut, F.lit("test")).otherwise(F.lit("train"))


def split_corpus(corpus: DataFrame, test_fraction: float = HOLDOUT_FRACTION,
                 seed: int = SPLIT_SEED) -> DataFrame:
    """(row_index, side): an unstratified hashed split."""
    return corpus.select("row_index", split_side("row_index", test_fraction, seed).alias("side"))


def fold_of(key: Column | str = "row_index", folds: int = 5, seed: int = SPLIT_SEED + 1) -> Column:
    """Cross-validation fold in [0, folds) from a hash of the key (a different seed than the split)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), k), F.lit(folds)).cast("int")
