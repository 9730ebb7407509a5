"""Jobs and reports that use a saved sentiment model. They load it from its path and never train.

Every query takes ``(spark, tables_dir, model_path)``; ``train_sentiment_models`` saves such a model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.sentiment import sentiment_label
from postpulse.plans.training import labelled
from postpulse.session import pin_utc, run_dir
from postpulse.sources.tables import read_table, stream_table
from postpulse.streaming import jobs as J

CUTS = range(10, 100, 10)  # percent


def load_model(path: str) -> PipelineModel:
    """The model saved at ``path``; an error that names the path if there is none."""
    try:
        return PipelineModel.load(path)
    except Exception as error:
        raise ValueError(f"no saved model can be loaded from {path}") from error


def _holdout(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """The held-out corpus rows with their label and, as polarity, the probability of label 1."""
    return J.scored(labelled(spark, tables_dir).where("side = 'test'"), load_model(model_path))


def score_posts(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """(post_id, polarity): the model's probability that each raw post text is negative."""
    pin_utc(spark)
    posts = read_table(spark, tables_dir, "posts").select("post_id", "text")
    return J.scored(posts, load_model(model_path)).select("post_id", "polarity")


def publish_scored_posts(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """The producer over the status stream: filter, flatten, score, publish; messages read back."""
    pin_utc(spark)
    model, out = load_model(model_path), run_dir(spark, "published-posts")
    J.publish_scored_posts_job(stream_table(spark, tables_dir, "statuses"), model, out).wait()
    return J.read_published(spark, out)


def model_drift(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """(day, n, mean_polarity, holdout_mean, drift): live scores by day against those of the held-out rows."""
    pin_utc(spark)
    expected = _holdout(spark, tables_dir, model_path).agg(F.avg("polarity")).first()[0]
    posts = read_table(spark, tables_dir, "posts").where("fetched_at is not null")
    return (posts.groupBy(F.to_date("fetched_at").alias("day"))
            .agg(F.count("*").alias("n"), F.avg(F.when(~F.isnan("polarity"), F.col("polarity"))).alias("mean_polarity"))
            .withColumn("holdout_mean", F.lit(expected).cast("double"))
            .withColumn("drift", F.col("mean_polarity") - F.col("holdout_mean")))


def check_model_rollout(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """(old_sentiment, new_sentiment, n): how the labels of all posts would change with the model at ``model_path``.

    The posts are written with both polarities (columns old_polarity and polarity) before they are counted.
    """
    pin_utc(spark)
    posts = read_table(spark, tables_dir, "posts").select("post_id", "text", F.col("polarity").alias("old_polarity"))
    path = f"{run_dir(spark, 'rescored-posts')}/posts"
    J.scored(posts, load_model(model_path)).write.parquet(path)
    return spark.read.parquet(path).groupBy(
        sentiment_label("old_polarity").alias("old_sentiment"), sentiment_label("polarity").alias("new_sentiment")
    ).agg(F.count("*").alias("n"))


def evaluate_saved_model(spark: SparkSession, tables_dir: str, model_path: str) -> DataFrame:
    """Hits, misses, precision and recall for negative texts among the held-out rows, at nine cuts."""
    negative = F.col("label") == 1

    def at(percent: int):
        called = F.col("polarity") > percent / 100
        return F.struct(
            F.lit(percent).alias("cut_percent"), F.count_if(negative & called).alias("true_positives"),
            F.count_if(~negative & called).alias("false_positives"), F.count_if(negative & ~called).alias("false_negatives"),
            F.count_if(~negative & ~called).alias("true_negatives"))

    counts = _holdout(spark, tables_dir, model_path).agg(F.array(*map(at, CUTS)).alias("cuts")).select(F.inline("cuts"))
    return counts.select("*", F.try_divide("true_positives", F.col("true_positives") + F.col("false_positives")).alias("precision"),
                         F.try_divide("true_positives", F.col("true_positives") + F.col("false_negatives")).alias("recall"))
