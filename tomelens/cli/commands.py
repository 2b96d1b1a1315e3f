"""CLI command handlers. Each takes a SparkSession and the parsed options and returns a DataFrame to display."""

from argparse import Namespace
from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tomelens.defaults import DUMP_PROJECT, HALF_YEAR_DAYS
from tomelens.functions.answers import CATEGORIES, PAGEVIEWS, REVISIONS, TOP
from tomelens.functions.dates import DateRange
from tomelens.jobs import dump_files, labeling, page_store, topic_dumps, view_tables
from tomelens.jobs import refresh as refreshing
from tomelens.jobs import search as searching
from tomelens.jobs.fetch import LANDING_SCHEMA, filter_responses_by_requests, fetch
from tomelens.jobs.histories import fetch_histories
from tomelens.jobs.insights import (
    AnalysisOptions,
    analyze_titles,
    build_core_table,
    read_dump,
    sum_half_year_views,
)
from tomelens.jobs.link_store import LinkStore
from tomelens.jobs.response_store import LatestResponseStore, check_health
from tomelens.learning.pretrained import load_transformer
from tomelens.learning.topic_models import PretrainedTopicModel, TopicModel
from tomelens.operators.estimates import estimate_distinct_articles
from tomelens.operators.service_requests import (
    RequestScope,
    build_requests,
    top_list_responses,
)
from tomelens.plans.catalog import QUERIES
from tomelens.plans.inputs import word_encoder, zero_shot_model
from tomelens.sources.pieces import stream_pieces
from tomelens.sources.records import audit_files
from tomelens.sources.schemas import PAGE_SCHEMA
from tomelens.sources.tables import read_rows, read_table, stream_table
from tomelens.sources.text_files import stream_titles
from tomelens.sources.transports import HttpTransport
from tomelens.storage import Output
from tomelens.streaming.activity import ViewsWithEdits, combine_logs
from tomelens.streaming.daily_views import DailyViews
from tomelens.streaming.dump_ingest import DumpIngest
from tomelens.streaming.edit_bursts import EditBursts
from tomelens.streaming.job import StreamJob
from tomelens.streaming.labeling import TitleLabeling
from tomelens.streaming.title_views import TitleViews
from tomelens.streaming.trending import TrendingTitles

# Maps each flag of the insights command to the API endpoint it requires.
SWITCHES = {
    "title_file": None,
    "views": PAGEVIEWS,
    "categories": CATEGORIES,
    "edits": REVISIONS,
    "trends": TOP,
}
STREAMS = (
    "pages",
    "title-views",
    "daily-views",
    "trends",
    "edit-bursts",
    "activity",
    "labels",
)


class UsageError(Exception):
    """Raised when an option required by the command is missing."""


def pages(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read a dump and write the ID, title and timestamp of each page."""
    print(PAGE_SCHEMA.treeString())
    output = Output(options.output)
    return output.save("pages", build_core_table(spark, options.dump, output))


def insights(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the title file, views, categories, edits, trends and a summary for a dump's titles."""
    output = Output(options.output)
    enabled = [name for name in SWITCHES if getattr(options, name)] or list(SWITCHES)
    scope = RequestScope(
        views_project=options.views_project,
        lookup_project=options.lookup_project,
        trend_project=options.trend_project,
        access=options.access,
        period=DateRange(options.first_day, options.last_day),
        trend_date=options.trend_date,
    )
    titles = _load_titles(spark, options)
    responses, top_responses = _load_responses(
        titles, options, scope, [SWITCHES[name] for name in enabled if SWITCHES[name]]
    )
    analyses = AnalysisOptions(
        **{name: name in enabled for name in SWITCHES},
        normalize_trends=options.normalize_trends,
    )
    return analyze_titles(titles, responses, top_responses, output, scope, analyses)[
        "summary"
    ]


def half_year(spark: SparkSession, options: Namespace) -> DataFrame:
    """Sum page views for a dump's titles over the 180 days up to a given date."""
    period = DateRange.trailing(options.as_of, HALF_YEAR_DAYS)
    scope = RequestScope(
        views_project=options.views_project, access=options.access, period=period
    )
    titles = _load_titles(spark, options)
    responses, _ = _load_responses(titles, options, scope, [PAGEVIEWS])
    return sum_half_year_views(titles, responses, options.as_of, Output(options.output))


def refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh missing, failed or stale responses for the stored pages and count the outcomes."""
    period = DateRange(options.first_day, options.last_day)
    scope = RequestScope(
        options.views_project,
        options.lookup_project,
        access=options.access,
        period=period,
    )
    stored_pages, edits = (
        read_table(spark, _require_option(options, "tables"), name)
        for name in ("dump_pages", "revision_log")
    )
    transport = _build_transport(options, {PAGEVIEWS, REVISIONS})
    responses = refreshing.refresh_responses(
        stored_pages, edits, transport, _require_option(options, "landing"), scope
    )
    return responses.groupBy("endpoint", "reason", "http_status").count()


def histories(spark: SparkSession, options: Namespace) -> DataFrame:
    """Fetch the full revision history for each stored page title and count its edits."""
    stored_pages = read_table(spark, _require_option(options, "tables"), "dump_pages")
    transport = _build_transport(options, {REVISIONS})
    scope = RequestScope(lookup_project=options.lookup_project)
    return fetch_histories(
        stored_pages, transport, _require_option(options, "landing"), scope
    )


def index(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write an index of record offsets for a single dump file."""
    return dump_files.index_dump(spark, options.dump, Output(options.output))


def index_words(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build an inverted index from a table of pages."""
    return searching.build_index(
        read_rows(spark, options.table, "dump_pages"), options.output
    )


def search(spark: SparkSession, options: Namespace) -> DataFrame:
    """Search the output of index-words for the pages that best match the query terms."""
    return searching.search(spark, options.table, options.words, options.show)


def links(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update a table of links and category tags from a dump and list the additions and removals per page."""
    store = LinkStore(spark, options.output)
    if options.start_from:
        store.reset(read_rows(spark, options.start_from, "dump_pages"))
    return store.update(options.dump)


def export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export a table of pages as one XML dump per topic, overwriting any previous export, and count pages per topic."""
    topic_dumps.export_by_topic(
        read_rows(spark, options.table, "dump_pages"),
        _load_model(spark, options),
        options.output,
    )
    return topic_dumps.read_export(spark, options.output).groupBy("topic").count()


def split(spark: SparkSession, options: Namespace) -> DataFrame:
    """Split a dump into compressed chunk files of bounded size."""
    return dump_files.split_dump(
        spark, options.dump, options.output, options.max_bytes
    ).orderBy("chunk_id")


def audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report corrupt records and truncation for each dump file, most severe first."""
    return audit_files(spark, options.dump).orderBy(
        "cut_off", "broken", "untitled", ascending=False
    )


def land(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest all records of a dump into a typed table."""
    records, _ = page_store.land_dump(spark, options.dump, options.output)
    return records


def merge(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert a dump into a table that keeps the latest revision of each page."""
    store = page_store.PageStore(spark, options.output)
    if options.start_from:
        store.reset(read_rows(spark, options.start_from, "dump_pages"))
    store.merge(options.dump)
    return store.read()


def validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Split a table of pages into valid and quarantined rows and count the validation errors by type."""
    errors = page_store.validate(
        read_rows(spark, options.table, "dump_pages"), Output(options.output)
    )
    return errors.groupBy("problem").count()


def rechunk(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rewrite a table of pages as ID-ordered chunks of roughly equal size."""
    stored_pages = read_rows(spark, options.table, "dump_pages")
    return (
        page_store.rechunk(stored_pages, Output(options.output), options.max_bytes)
        .groupBy("chunk_id")
        .count()
    )


def health(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the responses in a table by outcome and quarantine those that cannot be parsed."""
    output = Output(options.output)
    return output.save(
        "health", check_health(read_rows(spark, options.table, "api_responses"), output)
    )


def compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Upsert responses into a table that keeps the current response for each request."""
    store = LatestResponseStore(spark, options.output)
    store.merge(read_rows(spark, options.table, "api_responses"))
    return store.read()


def monthly(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the monthly view table and the daily sketches of distinct articles from a view log."""
    view_log = read_rows(spark, options.table, "view_log")
    view_tables.update_monthly_views(view_log, f"{options.output}/views", options.month)
    return estimate_distinct_articles(
        view_tables.update_article_sketches(
            view_log, f"{options.output}/sketches", options.month
        )
    )


def categorize(spark: SparkSession, options: Namespace) -> DataFrame:
    """Label each line of a title file with its top-scoring topic and write CSV, overwriting any previous output."""
    return labeling.categorize_file(
        spark, options.titles, options.output, _load_model(spark, options)
    )


def train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train a topic classifier on the hand-labeled titles and report its held-out accuracy."""
    tables_dir = _require_option(options, "tables")
    examples = read_table(spark, tables_dir, "labeled_titles")
    _, accuracy = labeling.train_classifier(
        examples, word_encoder(spark, tables_dir), Output(options.output)
    )
    return spark.createDataFrame([(accuracy,)], "held_out_accuracy double")


def watch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a streaming job on the files in an input directory, once or continuously."""
    job, stream = _build_stream_job(spark, options)
    if options.every:
        job.follow(stream, options.every)
    else:
        job.catch_up(stream)
    return job.result()


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a predefined query on the stored tables."""
    return QUERIES[options.name](spark, options.tables)


def _require_option(options: Namespace, name: str) -> str:
    if getattr(options, name) is None:
        raise UsageError(f"--{name.replace('_', '-')} is needed for this run")
    return getattr(options, name)


def _load_titles(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.limit:
        return dump_files.read_first_titles(spark, options.dump, options.limit)
    return read_dump(spark, options.dump, Output(options.output))


def _build_transport(options: Namespace, endpoints: set[str]) -> HttpTransport:
    return HttpTransport(
        metrics_url=(
            _require_option(options, "metrics_url")
            if endpoints & {PAGEVIEWS, TOP}
            else ""
        ),
        query_url=(
            _require_option(options, "query_url")
            if endpoints & {CATEGORIES, REVISIONS}
            else ""
        ),
        agent=_require_option(options, "agent"),
        timeout=options.timeout,
        max_parallel=options.max_parallel,
    )


def _load_responses(
    titles: DataFrame, options: Namespace, scope: RequestScope, endpoints: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the per-title and top-list responses, read from stored tables or fetched from the API."""
    spark = titles.sparkSession
    if options.tables:
        return read_table(spark, options.tables, "api_responses"), read_table(
            spark, options.tables, "top_responses"
        )
    if not endpoints:
        responses = spark.createDataFrame([], LANDING_SCHEMA)
    else:
        requests = build_requests(titles, scope, endpoints)
        transport = _build_transport(options, set(endpoints))
        landing_path = _require_option(options, "landing")
        with (
            refreshing.refresh_run(spark, landing_path)
            if options.ask_again
            else nullcontext(0)
        ) as since:
            responses = filter_responses_by_requests(
                requests, fetch(requests, transport, landing_path, since=since)
            )
    return responses, top_list_responses(responses)


def _load_model(spark: SparkSession, options: Namespace) -> TopicModel:
    if options.transformer:
        return PretrainedTopicModel(partial(load_transformer, options.transformer))
    tables_dir = _require_option(options, "tables")
    if options.classifier:
        return labeling.load_classifier(
            spark, options.classifier, word_encoder(spark, tables_dir)
        )
    return zero_shot_model(spark, tables_dir)


def _build_stream_job(
    spark: SparkSession, options: Namespace
) -> tuple[StreamJob, DataFrame]:
    input_dir = options.inbox
    output_dir = options.output
    read_options = (
        {"maxFilesPerTrigger": options.max_files} if options.max_files else {}
    )

    def read_pages() -> DataFrame:
        return read_table(spark, _require_option(options, "tables"), "dump_pages")

    match options.job:
        case "pages":
            return DumpIngest(spark, output_dir), stream_pieces(
                spark, input_dir, **read_options
            )
        case "title-views":
            return TitleViews(spark, output_dir), stream_table(
                spark, input_dir, "api_responses", **read_options
            )
        case "daily-views":
            return DailyViews(spark, output_dir), stream_table(
                spark, input_dir, "view_log", **read_options
            )
        case "trends":
            return TrendingTitles(spark, output_dir, read_pages()), stream_table(
                spark, input_dir, "top_responses", **read_options
            )
        case "edit-bursts":
            return EditBursts(spark, output_dir), stream_table(
                spark, input_dir, "revision_log", **read_options
            )
        case "activity":
            logs = (
                stream_table(spark, f"{input_dir}/{log}", log, **read_options)
                for log in ("view_log", "revision_log")
            )
            return ViewsWithEdits(spark, output_dir, read_pages()), combine_logs(
                *logs, DUMP_PROJECT
            )
        case _:
            return TitleLabeling(
                spark, output_dir, _load_model(spark, options)
            ), stream_titles(spark, input_dir, **read_options)
