"""Assign topic labels to titles as their files arrive."""

from pyspark.sql import DataFrame, SparkSession

from tomelens.learning.topic_models import TopicModel
from tomelens.learning.topics import categorize
from tomelens.operators.pages import filter_nonempty_titles
from tomelens.sources.text_files import read_labeled, write_labeled
from tomelens.storage import make_folder, stage
from tomelens.streaming.job import StreamJob, deduplicate_stream


class TitleLabeling(StreamJob):
    """Label titles from the ``text_files.stream_titles`` stream.

    Titles are deduplicated across batches before inference. Each batch writes one folder of CSV files
    under ``labeled``; a retried batch overwrites the same folder.
    """

    def __init__(self, spark: SparkSession, folder: str, model: TopicModel):
        super().__init__(spark, folder)
        self.model = model
        self.labeled = f"{folder}/labeled"
        make_folder(spark, self.labeled)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(filter_nonempty_titles(stream))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        write_labeled(
            categorize(stage(batch, self.spark), self.model),
            f"{self.labeled}/batch-{batch_id:08d}",
        )

    def result(self) -> DataFrame:
        return read_labeled(self.spark, self.labeled)
