"""The corpus CSV hand-over between the cleaning job and the training job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Texts a pandas-style reader treats as missing, read back as null.
NA_VALUES = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A")

CORPUS_SCHEMA = "row_index bigint, text string, sentiment_category string"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_corpus_csv(corpus: DataFrame, path: str,
                     columns: Sequence[str] = ("row_index", "text", "sentiment_category")) -> None:
    """Write the corpus as CSV with a header; quotes, commas, newlines and edge spaces survive.

    Each task writes its own file, so the write is as parallel as the data. A rerun
    overwrites the folder, so a retried job leaves one copy.
    """
    (corpus.select(*columns).write.mode("overwrite").options(**_CSV_OPTIONS)
     .option("quoteAll", "false").option("emptyValue", '""').csv(path))


def read_corpus_csv(spark: SparkSession, path: str, schema: str = CORPUS_SCHEMA,
                    na_values: Sequence[str] = NA_VALUES, na_columns: Sequence[str] = ("text",)) -> DataFrame:
    """Read a corpus CSV written with a header; empty and missing-marker texts become null."""
    df = spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)
    for c in na_columns:
        df = df.withColumn(c, F.when((F.col(c) == "") | F.col(c).isin(*na_values), F.lit(None))
                           .otherwise(F.col(c)))
    return df
