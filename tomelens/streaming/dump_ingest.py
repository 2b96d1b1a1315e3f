"""Maintain a table of each page's latest revision from incoming dump chunk files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tomelens.operators.pages import newest_revisions
from tomelens.sources import records
from tomelens.sources.pieces import pack_small_files
from tomelens.sources.records import IdRule
from tomelens.sources.schemas import PAGE_SCHEMA, POSITION_SCHEMA, QUARANTINE_SCHEMA
from tomelens.streaming.job import StreamJob


class DumpIngest(StreamJob):
    """Ingest pages from the ``pieces.stream_pieces`` stream.

    Each page is stored with its position in the dump, so tie-breaking is independent of file arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pages = self.table(
            "pages", StructType([*PAGE_SCHEMA, *POSITION_SCHEMA]), newest_revisions
        )
        self.quarantine = self.table("quarantine", QUARANTINE_SCHEMA)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed_records = records.parse_records(
            self.spark, batch, PAGE_SCHEMA, IdRule.PAGE_ID_REQUIRED
        )
        self.quarantine.add(records.broken(parsed_records), batch_id)
        self.pages.add(
            newest_revisions(records.filter_valid_records(parsed_records)), batch_id
        )

    def result(self) -> DataFrame:
        return self.pages.read().select(*PAGE_SCHEMA.names)

    def _run(self, stream: DataFrame, **trigger: str | bool) -> None:
        with pack_small_files(self.spark):
            super()._run(stream, **trigger)
