"""Reading the input tables, in batch or as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def _stream_glob(path: str) -> str:
    """A path the file stream source accepts whether the table is one file or a folder.

    The stream source lists the files *inside* a plain path, which misses a table stored
    as a single file; a glob matching exactly the path itself (its last character in
    brackets) is expanded to the file, or to the folder's files, on any file system.
    """
    if any(ch in path for ch in "*?[]{}") or not path:
        return path
    return path[:-1] + "[" + path[-1] + "]"


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table landed as parquet files.

    The schema is taken from the landed files once, so the stream has a fixed schema.
    A folder of files is replayed file by file when ``max_files_per_trigger`` is set.
    """
    path = table_path(tables_dir, name)
    return stream_parquet(spark, path, max_files_per_trigger)


def stream_parquet(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_glob(path))
