"""The operators of this package applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.contamination import benchmark_overlap
from postpulse.llm.credentials import secrets
from postpulse.llm.divergence import source_divergence
from postpulse.llm.filter_audit import filter_interactions
from postpulse.llm.language_model import text_scores
from postpulse.llm.personal_data import EMAIL, personal_data
from postpulse.llm.pieces import encode_documents
from postpulse.llm.quality import quality_scores
from postpulse.llm.repeated_lines import without_repeats
from postpulse.llm.sharding import shard_documents
from postpulse.llm.simhash import near_duplicates
from postpulse.llm.token_counts import counts_after_redaction
from postpulse.llm.top_k import nearest
from postpulse.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document occurs in the benchmark items."""
    return benchmark_overlap(read_table(spark, tables_dir, "documents"),
                             read_table(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the later copies of passages that repeat across documents."""
    return without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    return encode_documents(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return nearest(read_table(spark, tables_dir, "embeddings"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, tables_dir, "documents"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a model of the others."""
    return text_scores(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and similar strings in every document."""
    return secrets(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, as it is and with its e-mail addresses masked."""
    return counts_after_redaction(read_table(spark, tables_dir, "documents"), EMAIL, "<email>")


SHARDS = 16


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A shard for every document, so that 16 shards have nearly the same number of bytes.

    ``law`` says that bytes are balanced. ``grown_shard`` is null, as one more shard would move any document.
    """
    return shard_documents(read_table(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_term_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the words of each source differ from those of the other sources of its language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in each of their orders, by source."""
    return filter_interactions(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
