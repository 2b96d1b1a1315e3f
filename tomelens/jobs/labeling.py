"""Jobs that label title files with topics and train a custom topic classifier."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from tomelens.learning import classifier, topics
from tomelens.learning.classifier import TrainedTopicModel
from tomelens.learning.encoder import WordEncoder
from tomelens.learning.topic_models import TopicModel
from tomelens.sources.text_files import read_labeled, read_titles, write_labeled
from tomelens.storage import Output, literal_path

log = logging.getLogger(__name__)


def categorize_file(
    spark: SparkSession, titles_path: str, output_path: str, model: TopicModel
) -> DataFrame:
    """Label each non-empty line of the files at ``titles_path``, write CSV to ``output_path`` and read it back."""
    write_labeled(
        topics.categorize(read_titles(spark, titles_path), model), output_path
    )
    return read_labeled(spark, output_path)


def load_classifier(
    spark: SparkSession, path: str, encoder: WordEncoder
) -> TrainedTopicModel:
    """Load the model that :func:`train_classifier` saved under ``path``."""
    return TrainedTopicModel(encoder, spark.read.parquet(literal_path(f"{path}/model")))


def train_classifier(
    labeled_df: DataFrame, encoder: WordEncoder, output: Output
) -> tuple[TrainedTopicModel, float | None]:
    """Fit on the training split, save to ``model``, and return the reloaded model with its held-out accuracy.

    Per-topic precision and recall are written to ``evaluation``. Accuracy is None if no labels are held out.
    """
    output.save(
        "model", classifier.train(classifier.training_rows(labeled_df), encoder)
    )
    model = load_classifier(labeled_df.sparkSession, output.folder, encoder)
    evaluation_df = output.save(
        "evaluation", topics.evaluate(labeled_df.filter("held_out"), model)
    )
    accuracy = evaluation_df.agg(
        try_divide(F.sum("correct"), F.sum("labeled"))
    ).first()[0]
    log.info("held-out accuracy of the topic classifier: %s", accuracy)
    return model, accuracy
