"""Tests comparing approximate aggregations with exact results."""

import pytest

from tests.support import collect_sorted_rows, run_sql
from tomelens.plans import views
from tomelens.plans.sql_fragments import REPORTS


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact_values_by_key(sql, data_dir):
    """Run the query and return a dict of its last column, keyed by the remaining columns."""
    return {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(run_sql(f"with {REPORTS} {sql}", data_dir))
    }


def test_approx_distinct_articles_are_within_five_percent(spark, data_dir):
    expected = exact_values_by_key(
        """select project, grain, start, count(distinct article)
        from (select *, unnest(['day', 'month', 'all']) as grain, unnest([view_date, month, null]) as start
            from reports where article is not null) group by all""",
        data_dir,
    )
    actual = collect_sorted_rows(views.approx_distinct_articles(spark, data_dir))
    assert len(actual) == len(expected)
    assert {row[:-1]: row[-1] for row in actual} == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_totals = exact_values_by_key(
        """select project, month, list(total order by total)
        from (select project, month, article, sum(views)::bigint as total from reports group by all)
        where article is not null group by all""",
        data_dir,
    )
    actual = collect_sorted_rows(views.approx_view_quantiles(spark, data_dir))
    assert len(actual) == 3 * len(exact_totals)
    for project, month, percentile, count, value in actual:
        totals = exact_totals[project, month]
        rank_errors = [
            abs(rank - count * percentile / 100)
            for rank, total in enumerate(totals, 1)
            if total == value
        ]
        assert count == len(totals)
        assert min(rank_errors) <= 0.002 * count + 1


def test_heavy_hitters_include_all_frequent_articles_and_exclude_rare_ones(
    spark, data_dir
):
    exact_counts = exact_values_by_key(
        """select project, article, [sum(views), sum(sum(views)) over (partition by project)]::bigint[]
        from reports where article is not null and views > 0 group by project, article""",
        data_dir,
    )
    actual = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(views.approx_heavy_articles(spark, data_dir))
    }
    assert actual.keys() >= {
        key for key, (count, total) in exact_counts.items() if count >= 0.005 * total
    }
    assert actual.items() <= {
        (key, count)
        for key, (count, total) in exact_counts.items()
        if count >= 0.004 * total
    }
