"""Cleans a document table for training, in five stages, and encodes what is left.

Run it with ``run(spark, tables_dir)``. Every stage is written under the shared folder and
read again by the next one, so a failure repeats one stage and not the whole pipeline.

Every stage takes null texts, repeated rows, missing ids and empty tables, keeps the columns
that it does not write, and says below what becomes of such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.common import written
from postpulse.llm.contamination import drop_contaminated
from postpulse.llm.pieces import encode_documents
from postpulse.llm.quality import keep_good
from postpulse.llm.repeated_lines import without_repeats
from postpulse.llm.simhash import keep_one
from postpulse.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model rejects go.

    Null and empty texts are scored as texts without words. Rows that repeat an id go
    together, if one of them is rejected. Rows without an id stay.
    """
    return keep_good(docs, read_table(spark, tables_dir, "labels"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Later copies of repeated passages go from the texts; every document stays.

    A text may end up empty; null texts stay null. Rows that repeat both id and text are no
    copies of each other.
    """
    out = without_repeats(docs, count_col=None)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in out.columns else out


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays, the one with the smallest id.

    All documents without words, null ones too, are one group. Rows that repeat the id that
    stays do so too, and so do rows without an id.
    """
    return keep_one(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark go.

    Texts without words hold none. Rows that repeat an id go together. Rows without an id stay.
    """
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document that is left, one row for each; null and empty texts have no pieces."""
    return encode_documents(docs)


STAGES = [
    ("quality", drop_poor_documents),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
