"""Tests for the partitioning and query plan properties needed to handle large and skewed inputs."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import assert_matches_sql, assert_rows_equal, create_df, settings
from tomelens.operators import views
from tomelens.operators.relational import lookup
from tomelens.operators.running import (
    BLOCK,
    aggregate_following,
    aggregate_preceding,
    assign_range_blocks,
)
from tomelens.plans.catalog import QUERIES, equivalent_sql


@pytest.fixture
def many_blocks(spark):
    """Prevent Spark from coalescing a small input into a single partition."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 9,
        },
    ):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_uses_skew_join_against_aggregated_table(spark, plan_of, how):
    skewed_df = spark.range(90_000, numPartitions=9).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "sha1(string(id)) as load"
    )
    lookup_df = spark.range(5_000).groupBy(col("id").alias("key")).count()
    small_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 30,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 200_000,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 200_000,
    }
    with settings(spark, small_thresholds):
        joined_df = lookup(skewed_df, lookup_df, "key", how)
        joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)


def test_running_totals_split_skewed_group_across_tasks(spark, many_blocks):
    groups = {"hot": range(90), "cold": range(3), None: range(4)}
    df = create_df(
        spark,
        "key string, step int",
        [(key, step) for key, steps in groups.items() for step in steps],
    )
    blocks_df = assign_range_blocks(df, ["key", "step"])
    assert blocks_df.filter("key = 'hot'").select(BLOCK).distinct().count() > 1

    preceding_df = aggregate_preceding(
        blocks_df, ["key"], ["step"], total=(F.sum, col("step"))
    )
    result_df = aggregate_following(
        preceding_df, ["key"], ["step"], following=(F.min, col("step"))
    )
    expected = [
        (key, *row)
        for key, steps in groups.items()
        for row in zip(steps, [None, *accumulate(steps)], [*steps[1:], None])
    ]
    assert_rows_equal(result_df.drop(BLOCK), expected)


@pytest.mark.parametrize(
    "name", ["edit_reverts", "views_per_revision", "pages_rechunk"]
)
def test_results_are_independent_of_block_boundaries(spark, odd_dir, many_blocks, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), equivalent_sql(name), odd_dir)


@pytest.mark.parametrize(
    "operator, rows_per_report",
    [(views.by_access_and_agent, 4), (views.monthly_totals, 1)],
)
def test_aggregated_rows_per_partition_are_bounded(
    spark, monkeypatch, operator, rows_per_report
):
    monkeypatch.setattr(views, "REPORTS_PER_TASK", 500, raising=False)
    log_df = spark.range(6_000).selectExpr(
        "id as log_id",
        "'simple' as project",
        "if(id % 3 = 0, 'Hot', string(id)) as article",
        "'desktop' as access",
        "'user' as agent",
        "timestamp'2024-12-15' as viewed_at",
        "1L as views",
    )
    by_partition = operator(log_df.union(log_df.filter("log_id < 100"))).groupBy(
        spark_partition_id()
    )
    _, row_counts, view_totals = zip(
        *by_partition.agg(count("*"), F.sum("views")).collect()
    )
    assert max(row_counts) <= 500 * rows_per_report
    assert sum(view_totals) == 6_000 * rows_per_report


def test_filters_are_pushed_down_and_page_text_is_pruned(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["stale_popular_pages"](spark, small_dir))
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan))
    assert "EqualTo(project,simple)" in pushed_filters
    assert "GreaterThanOrEqual(viewed_at" in pushed_filters
    assert "revision:struct<timestamp:string>" in plan


def test_unused_body_column_is_pruned(spark, small_dir, plan_of):
    assert "body" not in plan_of(QUERIES["refetch_backlog"](spark, small_dir))


@pytest.mark.parametrize("name", ["daily_top_articles", "category_top_titles"])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, small_dir, plan_of, name
):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name",
    ["top_articles", "trending_movers", "monthly_view_series", "categories_rendered"],
)
def test_response_bodies_are_parsed_in_single_plan_node(
    spark, small_dir, plan_of, name
):
    plan_lines = plan_of(QUERIES[name](spark, small_dir)).splitlines()
    assert sum("from_json" in line for line in plan_lines) == 1


def test_capped_pageviews_filters_responses_before_parsing(spark, small_dir, plan_of):
    plan = plan_of(QUERIES["capped_pageviews"](spark, small_dir))
    assert plan.rindex("from_json") < plan.index("LeftSemi")
