"""A lightweight topic classifier using diagonal linear discriminant analysis on title vectors.

Training needs only each label's count, mean and variance, so it takes a single aggregation regardless
of the number of labeled examples. The model is a table with one row per topic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    var_pop,
)

from tomelens.learning.encoder import WordEncoder
from tomelens.learning.topic_models import LinearTopicModel
from tomelens.learning.topics import best_topic

# Keeps the weights finite for dimensions with zero variance in the training data.
_MIN_VARIANCE = 1e-6


def training_rows(labeled_df: DataFrame) -> DataFrame:
    return labeled_df.filter(~col("held_out") & col("label").isNotNull()).select(
        "title", "label"
    )


def train(training_df: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Fit the model on ``title`` and ``label`` rows and return ``embedding``, ``bias`` and ``prior`` per label."""
    vector = coalesce("vector", array_repeat(lit(0.0), max(encoder.width, 1)))
    dimension_window = Window.partitionBy("dimension")
    class_size = col("size")
    mean = col("mean")
    weight = col("weight")
    pooled_variance = F.sum(col("variance") * class_size).over(
        dimension_window
    ) / F.sum(class_size).over(dimension_window)
    return (
        encoder.encode(training_df)
        .select("label", posexplode(vector).alias("dimension", "value"))
        .groupBy("label", "dimension")
        .agg(
            F.count("*").alias("size"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
        .withColumn("weight", mean / (pooled_variance + _MIN_VARIANCE))
        .withColumn("prior", class_size / F.sum(class_size).over(dimension_window))
        .groupBy("label", "prior")
        .agg(
            sort_array(collect_list(struct("dimension", weight)))["weight"].alias(
                "embedding"
            ),
            (log("prior") - F.sum(mean * weight) / 2).alias("bias"),
        )
    )


class TrainedTopicModel(LinearTopicModel):
    """Scores titles with a model from :func:`train`. Titles with no in-vocabulary words fall back to the class priors."""

    def rank(self, titles_df: DataFrame, count: int) -> DataFrame:
        top_topics = (
            self.topics.sort_by([("prior", "descending"), ("label", "ascending")])
            .slice(0, count)
            .to_pylist()
        )
        priors = (
            struct(lit(row["label"]).alias("label"), lit(row["prior"]).alias("score"))
            for row in top_topics
        )
        return (
            super()
            .rank(titles_df, count)
            .withColumn("topics", coalesce("topics", array(*priors)))
        )


def predict(titles_df: DataFrame, model: TrainedTopicModel) -> DataFrame:
    return (
        model.rank(titles_df, 1)
        .select("title", best_topic().alias("topic"))
        .select("title", "topic.*")
    )
