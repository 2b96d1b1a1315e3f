"""Jobs that analyze the titles in a directory of dump chunk files.

Every job raises ``FileNotFoundError`` if the directory is missing, and writes invalid records
to ``quarantine`` in its output.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit
from pyspark.sql.types import StructType

from tomelens.defaults import HALF_YEAR_DAYS
from tomelens.functions.answers import NO_RESPONSE
from tomelens.functions.dates import DateRange
from tomelens.operators import pages, responses, trends
from tomelens.operators.service_requests import RequestScope
from tomelens.session import run_concurrently
from tomelens.sources import records
from tomelens.sources.schemas import CORE_SCHEMA, TITLE_SCHEMA
from tomelens.sources.text_files import read_titles, write_titles
from tomelens.storage import Output, require_not_exists

log = logging.getLogger(__name__)


def read_dump(
    spark: SparkSession,
    dump_path: str,
    output: Output,
    schema: StructType = TITLE_SCHEMA,
) -> DataFrame:
    """Return the dump's valid records and quarantine invalid ones with their source file and raw text."""
    records_df = records.read_records(spark, dump_path, schema)
    output.save("quarantine", records.broken(records_df))
    return records.filter_valid_records(records_df)


def build_core_table(spark: SparkSession, dump_path: str, output: Output) -> DataFrame:
    """Return the id, title and revision timestamp of each record."""
    return pages.select_core_columns(read_dump(spark, dump_path, output, CORE_SCHEMA))


def export_titles(spark: SparkSession, dump_path: str, output: Output) -> DataFrame:
    """Write the title file to ``titles`` and return its lines."""
    return _write_titles(read_dump(spark, dump_path, output), output)


def title_views(
    spark: SparkSession,
    dump_path: str,
    landed_df: DataFrame,
    period: DateRange,
    output: Output,
) -> DataFrame:
    """Return each record's ``title``, ``views`` in the period, and request outcome."""
    return responses.enrich(
        read_dump(spark, dump_path, output).select("title"),
        responses.view_totals(landed_df, period),
    )


def title_categories(
    spark: SparkSession, dump_path: str, landed_df: DataFrame, output: Output
) -> DataFrame:
    """Return each record's ``title``, ``categories`` and request outcome."""
    return responses.enrich(
        read_dump(spark, dump_path, output).select("title"),
        responses.category_lists(landed_df),
    )


def title_edits(
    spark: SparkSession, dump_path: str, landed_df: DataFrame, output: Output
) -> DataFrame:
    """Return each record's ``title``, ``edits`` and request outcome."""
    return responses.enrich(
        read_dump(spark, dump_path, output).select("title"),
        responses.edit_counts(landed_df),
    )


def trending_titles(
    spark: SparkSession,
    dump_path: str,
    top_responses_df: DataFrame,
    scope: RequestScope,
    output: Output,
) -> DataFrame:
    """Return ``rank``, ``title`` and ``views`` for the daily top list entries that match a title in the dump."""
    return _find_trending_titles(
        read_dump(spark, dump_path, output),
        top_responses_df,
        scope,
        output,
        normalize=False,
    )


def half_year_views(
    spark: SparkSession,
    dump_path: str,
    landed_df: DataFrame,
    as_of: date,
    output: Output,
) -> DataFrame:
    """Run :func:`sum_half_year_views` on all records in the dump."""
    return sum_half_year_views(
        read_dump(spark, dump_path, output), landed_df, as_of, output
    )


def sum_half_year_views(
    titles_df: DataFrame, landed_df: DataFrame, as_of: date, output: Output
) -> DataFrame:
    """Return ``title`` and total ``views`` for the 180 days up to ``as_of``.

    Rows without view data are excluded and written to ``half_year_views/skipped=true`` with their
    request status and outcome.
    """
    views_df = responses.view_totals(
        landed_df, DateRange.trailing(as_of, HALF_YEAR_DAYS)
    )
    totals_df = responses.enrich(titles_df.select("title"), views_df).withColumn(
        "skipped", col("views").isNull()
    )
    return (
        output.save("half_year_views", totals_df, "skipped")
        .filter("not skipped")
        .select("title", "views")
    )


def _write_titles(titles_df: DataFrame, output: Output) -> DataFrame:
    path = output.path("titles")
    require_not_exists(titles_df.sparkSession, path)
    write_titles(titles_df, path)
    return read_titles(titles_df.sparkSession, path)


def _find_trending_titles(
    titles_df: DataFrame,
    top_responses_df: DataFrame,
    scope: RequestScope,
    output: Output,
    normalize: bool,
) -> DataFrame:
    """Return the daily top list entries that match ``titles_df``.

    Saves the list and its outcome to ``top_list``, and logs a warning if it is missing or unusable.
    """
    list_key = (scope.trend_project, scope.access, scope.trend_date)
    top_list_df = output.save(
        "top_list", trends.get_daily_list(top_responses_df, *list_key)
    )
    status = top_list_df.select(
        "outcome", col("articles").isNotNull().alias("usable")
    ).first()
    if status is None or not status.usable:
        log.warning(
            "no top list for %s, %s, %s: %s",
            *list_key,
            status.outcome if status else NO_RESPONSE
        )
    return trends.filter_to_dump_titles(
        trends.explode_title_entries(top_list_df, normalize), titles_df
    ).select("rank", "title", "views")


@dataclass(frozen=True)
class AnalysisOptions:
    """Flags that enable each analysis. ``normalize_trends`` treats underscores in top list titles as spaces."""

    title_file: bool = True
    views: bool = True
    categories: bool = True
    edits: bool = True
    trends: bool = True
    normalize_trends: bool = False


def analyze_titles(
    titles_df: DataFrame,
    landed_df: DataFrame,
    top_responses_df: DataFrame,
    output: Output,
    scope: RequestScope = RequestScope(),
    options: AnalysisOptions = AnalysisOptions(),
) -> dict[str, DataFrame]:
    """Write each enabled analysis as a separate output, plus a ``summary`` with one row per title."""
    titles_df = titles_df.select("title")

    def enrich_and_save(name: str, facts_df: DataFrame) -> DataFrame:
        return output.save(name, responses.enrich(titles_df, facts_df))

    def save_trends() -> DataFrame:
        return output.save(
            "trends",
            _find_trending_titles(
                titles_df, top_responses_df, scope, output, options.normalize_trends
            ),
        )

    steps = {
        "title_file": lambda: _write_titles(titles_df, output),
        "views": lambda: enrich_and_save(
            "views", responses.view_totals(landed_df, scope.period)
        ),
        "categories": lambda: enrich_and_save(
            "categories", responses.category_lists(landed_df)
        ),
        "edits": lambda: enrich_and_save("edits", responses.edit_counts(landed_df)),
        "trends": save_trends,
    }
    enabled_steps = {
        name: step for name, step in steps.items() if getattr(options, name)
    }
    results = run_concurrently(titles_df.sparkSession, enabled_steps)
    results["summary"] = output.save("summary", _summarize(titles_df, results))
    return results


def analyze_dump(
    spark: SparkSession,
    dump_path: str,
    landed_df: DataFrame,
    top_responses_df: DataFrame,
    output: Output,
    scope: RequestScope = RequestScope(),
    options: AnalysisOptions = AnalysisOptions(),
) -> dict[str, DataFrame]:
    """Run :func:`analyze_titles` on all records in the dump, parsing it only once."""
    return analyze_titles(
        read_dump(spark, dump_path, output),
        landed_df,
        top_responses_df,
        output,
        scope,
        options,
    )


def _summarize(titles_df: DataFrame, results: dict[str, DataFrame]) -> DataFrame:
    """Combine metrics per title with a union and one aggregation to avoid joins. Disabled metrics are null."""
    metrics = {
        "views": col("views"),
        "categories": array_size("categories").alias("category_count"),
        "edits": col("edits"),
        "trends": col("rank").alias("trending_rank"),
    }
    column_types = {
        "views": "bigint",
        "category_count": "bigint",
        "edits": "bigint",
        "trending_rank": "int",
    }
    base_df = titles_df.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in column_types.items()}
    )
    metric_dfs = (
        results[name].select("title", metric)
        for name, metric in metrics.items()
        if name in results
    )
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        metric_dfs,
        base_df,
    )
    return (
        unioned_df.dropna(subset="title")
        .groupBy("title")
        .agg(*(F.min(name).alias(name) for name in column_types))
    )
