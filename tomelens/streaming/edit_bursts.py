"""Detect bursts of edits per page from the streaming revision log."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    inline,
    sequence,
    struct,
    timestamp_micros,
    transform,
    unix_date,
    unix_micros,
    when,
)

from tomelens.functions.dates import utc_date
from tomelens.operators.relational import lookup
from tomelens.sources.merge_table import latest_row_resolver
from tomelens.storage import stage
from tomelens.streaming.job import StreamJob, collect_distinct_dates

# Timestamps are stored as epoch microseconds.
_EDIT_SCHEMA = "rev_id bigint, page_id bigint, day date, moment bigint, user_id bigint"
_RUN_SCHEMA = "page_id bigint, day date, start bigint, end bigint, edits bigint, editors bigint, anonymous_edits bigint"
_SPAN_KEY = ("page_id", "start", "end")


def _micros_to_date(micros: Column) -> Column:
    return utc_date(timestamp_micros(micros))


def _explode_by_day(spans: DataFrame, margin: int = 0) -> DataFrame:
    """Explode each span into one row per ``day`` it overlaps when padded by ``margin`` on both sides."""
    start_date = _micros_to_date(col("start") - margin)
    end_date = _micros_to_date(col("end") + margin)
    days = transform(
        sequence(unix_date(start_date), unix_date(end_date)), date_from_unix_date
    )
    return spans.withColumn("day", explode(days))


class EditBursts(StreamJob):
    """Sessionize a ``revision_log`` stream by page. A gap of more than ``gap_minutes`` ends a session (run).

    Spark's session windows would have to drop late revisions or keep all history in state, and
    they skew a heavily edited page onto one task. Instead, each batch is merged with adjacent stored
    sessions, and only affected sessions are recomputed. A session is stored under every day it spans, so a
    batch reads only the relevant days. A session merged into an earlier one is tombstoned with a null end.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_minutes: int = 30,
        min_edits: int = 3,
    ):
        super().__init__(spark, folder)
        self.gap = gap_minutes * 60_000_000
        self.min_edits = min_edits
        self.edits = self.table("edits", _EDIT_SCHEMA, dated_by="day")
        self.runs = self.table(
            "runs",
            _RUN_SCHEMA,
            latest_row_resolver("page_id", "day", "start"),
            dated_by="day",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumns(
            {"day": utc_date("edited_at"), "moment": unix_micros("edited_at")}
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_edits = self.edits.add(batch, batch_id)
        affected = stage(self._touched_runs(new_edits, batch_id))
        superseded = affected.select(
            "page_id",
            inline(F.filter("stored", lambda span: span["start"] != col("start"))),
        )
        updates = _explode_by_day(self._count(affected)).unionByName(
            _explode_by_day(superseded).drop("end"), allowMissingColumns=True
        )
        self.runs.add(updates, batch_id)

    def result(self) -> DataFrame:
        bursts = self.runs.read().filter(
            (col("day") == _micros_to_date(col("start")))
            & (col("edits") >= self.min_edits)
        )
        first_edit = timestamp_micros("start").alias("first_edit")
        last_edit = timestamp_micros("end").alias("last_edit")
        return bursts.select(
            "page_id", first_edit, last_edit, "edits", "editors", "anonymous_edits"
        )

    def _slot(self, time_col: str) -> Column:
        """Return the time bucket index. Buckets are one gap wide, so a page's edits in a bucket share a session."""
        return expr(f"({time_col} - pmod({time_col}, {self.gap})) div {self.gap}")

    def _touched_runs(self, new_edits: DataFrame, batch_id: int) -> DataFrame:
        """Return the bounds of the sessions that contain new edits.

        The window processes at most two rows per page and time bucket on the affected days.
        """
        new_spans = new_edits.groupBy("page_id", self._slot("moment")).agg(
            F.min("moment").alias("start"), F.max("moment").alias("end")
        )
        lookup_keys = (
            _explode_by_day(new_spans, self.gap).select("page_id", "day").distinct()
        )
        stored_spans = self.runs.read(
            only=lookup_keys,
            before=batch_id,
            days=collect_distinct_dates(lookup_keys, "day"),
        )
        stored_spans = stored_spans.select(*_SPAN_KEY).dropna().distinct()
        spans = new_spans.selectExpr(*_SPAN_KEY, "true as fresh").union(
            stored_spans.selectExpr(*_SPAN_KEY, "false as fresh")
        )
        page_window = Window.partitionBy("page_id").orderBy("start", "fresh")
        session_cutoff = (
            F.max("end").over(page_window.rowsBetween(Window.unboundedPreceding, -1))
            + self.gap
        )
        return (
            spans.withColumn("opens_run", col("start") > session_cutoff)
            .withColumn("run", count_if("opens_run").over(page_window))
            .groupBy("page_id", "run")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                F.max("fresh").alias("touched"),
                collect_list(when(~col("fresh"), struct("start", "end"))).alias(
                    "stored"
                ),
            )
            .filter("touched")
        )

    def _count(self, sessions: DataFrame) -> DataFrame:
        edits = self.edits.read(
            days=collect_distinct_dates(_explode_by_day(sessions), "day")
        )
        edits = edits.select(
            "rev_id", "page_id", self._slot("moment").alias("slot"), "user_id"
        ).distinct()
        buckets = sessions.select(
            *_SPAN_KEY,
            explode(sequence(self._slot("start"), self._slot("end"))).alias("slot"),
        )
        return (
            lookup(edits, buckets, ["page_id", "slot"], "inner")
            .groupBy(*_SPAN_KEY)
            .agg(
                count("*").alias("edits"),
                count_distinct("user_id").alias("editors"),
                count_if(col("user_id").isNull()).alias("anonymous_edits"),
            )
        )
