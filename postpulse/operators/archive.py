"""A lasting table of posts, one row each, that later deliveries are merged into."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.session import run_dir


def _last_null(value: Column, column: str) -> list[Column]:
    return [F.col(column).isNull(), value]


def newest_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per post_id: its delivery with the latest fetched_at, taken whole.

    Ties go to the latest created_at, the first text, then the smallest polarity. The choice does not depend on
    the order of rows or on how they are split, so deliveries can be merged in any portions.
    """
    order = F.struct(*_last_null(-F.unix_micros("fetched_at"), "fetched_at"),
                     *_last_null(-F.unix_micros("created_at"), "created_at"),
                     *_last_null(F.col("text"), "text"), *_last_null(F.col("polarity"), "polarity"))
    row = F.struct(*(name for name in deliveries.columns if name != "post_id"))
    return deliveries.groupBy("post_id").agg(F.min_by(row, order).alias("row")).select("post_id", "row.*")


def read_archive(like: DataFrame, path: str) -> DataFrame:
    """The archive at ``path``: the columns of ``like`` and the day of writing."""
    schema = like.withColumn("day", F.to_date("created_at")).schema
    return like.sparkSession.read.schema(schema).parquet(path)


def merge_deliveries(deliveries: DataFrame, path: str) -> None:
    """Merges deliveries into the archive at ``path``, which is stored by the UTC day of created_at.

    Only days that hold or get one of the delivered posts are written again. They are complete in the shared
    folder before the archive changes, and a merge that was cut off can be repeated.
    """
    spark = deliveries.sparkSession
    dated = newest_deliveries(deliveries).withColumn("day", F.to_date("created_at"))
    try:
        archive = read_archive(deliveries, path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        dated.repartition("day", F.pmod(F.xxhash64("post_id"), F.lit(16))).write.partitionBy("day").parquet(path)
        return
    ids = dated.select(F.col("post_id").alias("_delivered"))
    held = archive.join(ids, F.col("post_id").eqNullSafe(F.col("_delivered")), "left_semi").select("day")
    days = [row["day"] for row in held.union(dated.select("day")).distinct().collect()]  # one row a calendar day
    touched = F.col("day").isin([day for day in days if day]) | (F.col("day").isNull() & F.lit(None in days))
    merged = newest_deliveries(archive.where(touched).drop("day").unionByName(deliveries))
    staged = f"{run_dir(spark, 'archive-merge')}/posts"
    merged.withColumn("day", F.to_date("created_at")).write.parquet(staged)
    complete = read_archive(deliveries, staged)
    (complete.repartition("day", F.pmod(F.xxhash64("post_id"), F.lit(16))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    for day in set(days) - {row["day"] for row in complete.select("day").distinct().collect()}:
        # Every post of this day has moved to another one.
        complete.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day={day or '__HIVE_DEFAULT_PARTITION__'}")
