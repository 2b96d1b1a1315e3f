"""Page link graph analysis. A title shared by several pages resolves to the page with the smallest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
)

from tomelens.functions.markup import link_targets
from tomelens.operators.closure import strongly_connected_components
from tomelens.operators.components import connected_components
from tomelens.operators.pages import distinct_titles, deduplicate_pages
from tomelens.operators.relational import first_per_key, lookup, coalesce_zero
from tomelens.operators.traversal import propagate_labels
from tomelens.session import parallelism, run_concurrently
from tomelens.storage import (
    checkpoint,
    evaluate,
    save_and_observe,
    stage,
    stage_and_count,
)

_ITERATIONS_PER_CHECKPOINT = 5


def _with_targets(pages: DataFrame) -> DataFrame:
    return deduplicate_pages(
        pages, "title", link_targets("revision.text").alias("targets")
    )


def _build_edges(page_targets: DataFrame) -> DataFrame:
    """Return distinct ``source`` and ``target`` id pairs, excluding self-links and links to missing pages."""
    title_lookup = page_targets.groupBy("title").agg(F.min("id").alias("target"))
    linked_titles = page_targets.select(
        col("id").alias("source"), explode("targets").alias("title")
    )
    return (
        lookup(linked_titles, title_lookup, "title", "inner")
        .filter("source != target")
        .select("source", "target")
    )


def missing_targets(pages: DataFrame) -> DataFrame:
    """Return each linked ``title`` that has no page, with its number of ``linking_pages``."""
    return (
        _with_targets(pages)
        .select(explode_outer("targets").alias("title"))
        .filter(col("title") != "")
        .groupBy("title")
        .agg(count("*").alias("linking_pages"))
        .join(distinct_titles(pages), "title", "left_anti")
    )


def _unpersist_all(cached: list[DataFrame]) -> None:
    """Empty the list, unpersisting in reverse order so each DataFrame is released before its dependencies."""
    while cached:
        cached.pop().unpersist()


def pagerank(
    pages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute link counts and PageRank per page. Dangling pages distribute their score evenly over all pages.

    Each score is a uniform base score plus the damped inflow from incoming links. Scores sum to 1,
    so the base score can be derived from the total inflow. The adjacency lists are partitioned once
    and the cached inflows are co-partitioned with them, so an iteration shuffles only per-page sums.
    Periodic checkpoints limit recomputation after an executor failure.
    """
    page_targets, page_count = stage_and_count(_with_targets(pages))
    edges = stage(_build_edges(page_targets))
    # Each adjacency list comes from one page's text, so it is no larger than that page's row.
    by_source = edges.repartition(parallelism(pages.sparkSession), "source").groupBy(
        col("source").alias("id")
    )
    adjacency = (
        by_source.agg(collect_list("target").alias("targets"))
        .sortWithinPartitions("id")
        .persist()
    )

    page_count = max(page_count, 1)
    base_score = 1 / page_count
    inflows = edges.select(col("target").alias("id"), lit(0.0).alias("inflow")).limit(0)
    cached: list[DataFrame] = []
    try:
        for remaining in reversed(range(iterations)):
            contribution = (
                base_score + damping * coalesce("inflow", lit(0.0))
            ) / array_size("targets")
            next_inflows = (
                adjacency.join(inflows.hint("merge"), "id", "left")
                .select("targets", contribution.alias("share"))
                .select(explode("targets").alias("id"), "share")
                .groupBy("id")
                .agg(F.sum("share").alias("inflow"))
            )
            if remaining % _ITERATIONS_PER_CHECKPOINT:
                inflows = next_inflows.persist()
                cached.append(inflows)
                _, total_inflow = save_and_observe(inflows, evaluate, F.sum("inflow"))
            else:
                inflows, total_inflow = save_and_observe(
                    next_inflows, checkpoint, F.sum("inflow")
                )
                _unpersist_all(cached)
            base_score = (1 - damping * (total_inflow or 0.0)) / page_count
    finally:
        _unpersist_all([adjacency, *cached])

    degrees = (
        edges.selectExpr(
            "stack(2, target, 1, 0, source, 0, 1) as (id, incoming, outgoing)"
        )
        .groupBy("id")
        .agg(F.sum("incoming").alias("in_links"), F.sum("outgoing").alias("out_links"))
    )
    score = base_score + damping * coalesce("inflow", lit(0.0))
    return (
        page_targets.join(degrees, "id", "left")
        .join(inflows, "id", "left")
        .select(
            "id",
            coalesce_zero("in_links"),
            coalesce_zero("out_links"),
            score.alias("score"),
        )
    )


def find_link_components(pages: DataFrame) -> DataFrame:
    """Find each page's weakly connected component (``island``) and strongly connected component (``group``).

    Each component is reported as its smallest page id and its page count.
    """
    page_targets = stage(_with_targets(pages))
    edges = stage(_build_edges(page_targets))
    jobs = {
        "island": lambda: connected_components(edges),
        "group": lambda: strongly_connected_components(edges),
    }
    result = page_targets.select("id")
    for name, component_map in run_concurrently(pages.sparkSession, jobs).items():
        assignments = page_targets.select("id").join(
            component_map.toDF("id", "part"), "id", "left"
        )
        assignments = assignments.withColumn("part", coalesce("part", "id"))
        components = assignments.groupBy("part").agg(
            F.min("id").alias(f"{name}_id"), count("*").alias(f"{name}_pages")
        )
        result = result.join(
            lookup(assignments, components, "part", "inner").drop("part"), "id"
        )
    return result


def propagate_topics(pages: DataFrame, manual_labels: DataFrame) -> DataFrame:
    """Propagate manual labels over the undirected link graph. ``wave`` is the hop count from the nearest seed."""
    page_targets = stage(_with_targets(pages))
    edges = (
        _build_edges(page_targets)
        .selectExpr("stack(2, source, target, target, source) as (source, target)")
        .distinct()
    )
    majority_labels = first_per_key(
        manual_labels.groupBy("title", "label").count(),
        ["title"],
        [-col("count"), "label"],
    )
    seeds = lookup(
        page_targets.select(col("id").alias("node"), "title"),
        majority_labels,
        "title",
        "inner",
    )
    return page_targets.select("id").join(
        propagate_labels(seeds, stage(edges)).withColumnRenamed("node", "id"),
        "id",
        "left",
    )
