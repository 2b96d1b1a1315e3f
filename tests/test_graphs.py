"""Tests comparing graph traversals and category overlaps with brute-force reference implementations."""

from collections import Counter
from itertools import combinations, count
from random import Random

import pytest

from tests.support import assert_matches_sql, assert_rows_equal, create_df
from tomelens.operators import closure, rollup
from tomelens.operators.components import connected_components
from tomelens.operators.overlap import candidate_pairs, overlapping_categories
from tomelens.operators.traversal import resolve_pointer_chains, propagate_labels
from tomelens.plans.graph import CATEGORY_TREE_VIEWS_SQL, category_tree_views

EDGES = "source int, target int"


def random_edges(num_nodes, num_edges):
    """Generate random edges, drawing a third of them from node 0. Self-loops and cycles may occur."""
    rng = Random(num_edges)
    return {
        (rng.randrange(num_nodes) if i % 3 else 0, rng.randrange(num_nodes))
        for i in range(num_edges)
    }


def reference_label_propagation(seeds, edges):
    visited = {node: (label, 0) for node, label in seeds}
    for depth in count(1):
        votes = {}
        for source, target in edges:
            if source in visited and target not in visited:
                votes.setdefault(target, []).append(visited[source][0])
        if not votes:
            return [(node, *state) for node, state in visited.items()]
        visited |= {
            node: (max(sorted(labels), key=labels.count), depth)
            for node, labels in votes.items()
        }


def test_label_propagation_uses_majority_vote(spark):
    edges = random_edges(60, 200)
    seeds = [(1, "b"), (2, "a"), (3, "b"), (4, "c"), (99, "alone")]
    result_df = propagate_labels(
        create_df(spark, "node int, label string", seeds),
        create_df(spark, EDGES, edges),
    )
    assert_rows_equal(result_df, reference_label_propagation(seeds, edges))


def reference_transitive_closure(edges):
    return {
        (source, node)
        for source, target in edges
        for node, _, _ in reference_label_propagation([(target, "")], edges)
    }


@pytest.fixture
def merging_cycles(monkeypatch):
    """Lower the closure size thresholds so that cycles are merged even in small graphs."""
    monkeypatch.setattr(closure, "FEW_PAIRS", 0)
    monkeypatch.setattr(closure, "PAIRS_PER_EDGE", 1)


def test_small_closure_contains_all_reachable_pairs(spark):
    edges = random_edges(30, 50) | {(node, node + 1) for node in range(29, 50)}
    components_df, pairs_df = closure.compute_transitive_closure(
        create_df(spark, EDGES, edges)
    )
    assert components_df.isEmpty()
    assert_rows_equal(pairs_df, reference_transitive_closure(edges))


def test_large_closure_merges_exactly_the_strongly_connected_components(
    spark, merging_cycles
):
    chained_cycles = {
        (40, 41),
        (41, 40),
        (41, 42),
        (42, 43),
        (43, 44),
        (44, 42),
        (44, 0),
        (45, 45),
    }
    edges = random_edges(30, 70) | chained_cycles
    expected = reference_transitive_closure(edges)
    components_df, pairs_df = closure.compute_transitive_closure(
        create_df(spark, EDGES, edges)
    )
    component_by_node = {node: node for node in range(46)} | dict(
        components_df.collect()
    )
    for a, b in combinations(component_by_node, 2):
        assert (component_by_node[a] == component_by_node[b]) == (
            {(a, b), (b, a)} <= expected
        )
    assert_rows_equal(
        pairs_df,
        {
            (component_by_node[source], component_by_node[target])
            for source, target in expected
        },
    )


def test_converged_component_is_not_reprocessed_while_long_cycle_iterates(
    spark, monkeypatch
):
    row_counts = []
    stage_and_count = closure.stage_and_count

    def spy_stage_and_count(*args):
        staged_df, reported_count = stage_and_count(*args)
        row_counts.append(staged_df.count())
        return staged_df, reported_count

    monkeypatch.setattr(closure, "stage_and_count", spy_stage_and_count)
    monkeypatch.setattr(closure, "FEW_NEWS", 100, raising=False)
    star = [edge for leaf in range(1, 500) for edge in ((0, leaf), (leaf, 0))]
    cycle = [(1_000 + node, 1_000 + (node + 1) % 16) for node in range(16)]
    nodes_by_component = {}
    for node, component in closure.strongly_connected_components(
        create_df(spark, EDGES, [*star, *cycle, (-1, 7), (7, -2)])
    ).collect():
        nodes_by_component.setdefault(component, {component}).add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(range(1_000, 1_016)),
        set(range(500)),
    ]
    assert sum(row_count > 100 for row_count in row_counts) <= 3


def test_merging_cycles_preserves_category_tree_totals(spark, odd_dir, merging_cycles):
    assert_matches_sql(
        category_tree_views(spark, odd_dir), CATEGORY_TREE_VIEWS_SQL, odd_dir
    )


def assert_rollup_totals(spark, groups, edges):
    parents, totals = {}, Counter()
    for node, parent in edges:
        parents.setdefault(node, set()).add(parent)
    for group, nodes in enumerate(groups):
        visited = frontier = set(nodes)
        while (
            frontier := set().union(*(parents.get(node, ()) for node in frontier))
            - visited
        ):
            visited = visited | frontier
        totals.update(dict.fromkeys(visited, group + 1))
    rows = [
        (group, node, group + 1) for group, nodes in enumerate(groups) for node in nodes
    ]
    memberships_df = create_df(spark, "group int, node int, views bigint", rows)
    edges_df = create_df(spark, "node int, parent int", edges)
    assert_rows_equal(
        rollup.roll_up(memberships_df, edges_df, ["views"]), totals.items()
    )


def test_rollup_counts_each_group_once_per_ancestor(spark):
    rng = Random(3)
    assert_rollup_totals(
        spark,
        [rng.sample(range(70), rng.randint(1, 4)) for _ in range(90)],
        random_edges(60, 75),
    )


def test_rollup_avoids_join_explosion_at_hub_node(spark, monkeypatch):
    joined_dfs, lookup = [], rollup.lookup

    def spy_lookup(*args):
        joined_dfs.append(lookup(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(rollup, "lookup", spy_lookup)
    monkeypatch.setattr(closure, "lookup", spy_lookup)
    edges = [
        edge
        for node in range(1, 1_501)
        for edge in ((node, 0), (0, -node), (-node, 9_999))
    ]
    assert_rollup_totals(spark, [[node] for node in range(-1_500, 1_501)], edges)
    assert max(df.count() for df in joined_dfs) <= len(edges)


def test_connected_components_of_chains_and_stars(spark):
    chain = Random(7).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(70, 99)),
        (65, 65),
        (66, 67),
        (67, 66),
    ]
    expected = [
        *((node, 0) for node in range(1, 60)),
        (67, 66),
        *((node, 70) for node in range(71, 100)),
    ]
    assert_rows_equal(connected_components(create_df(spark, EDGES, edges)), expected)


def test_resolves_long_pointer_chains_and_terminates_on_cycles(spark):
    chain = [(node, node + 1, node == 99) for node in range(100)]
    cycles = [
        (200, 201, False),
        (201, 202, False),
        (202, 200, False),
        (203, 200, False),
        (204, 204, False),
    ]
    result_df = resolve_pointer_chains(
        create_df(spark, f"{EDGES}, arrived boolean", chain + cycles)
    )
    assert_rows_equal(
        result_df.filter("arrived"),
        [(node, 100, True, 100 - node) for node in range(100)],
    )
    assert_rows_equal(
        result_df.filter("not arrived").select("source"), [row[:1] for row in cycles]
    )


def create_title_categories_df(spark, category_lists):
    rows = [(str(i), sorted(categories)) for i, categories in enumerate(category_lists)]
    return create_df(spark, "title string, categories array<string>", rows)


def reference_overlaps(category_lists):
    sizes = Counter(name for categories in category_lists for name in categories)
    pairs = Counter(
        pair
        for categories in category_lists
        for pair in combinations(sorted(categories), 2)
    )
    return [
        (a, b, overlap, overlap / (sizes[a] + sizes[b] - overlap))
        for (a, b), overlap in pairs.items()
        if overlap > 1
    ]


@pytest.mark.parametrize("long_list", [5, 500])
def test_overlap_finds_all_pairs_in_long_category_lists(spark, long_list):
    rng = Random(2)
    names = [f"c{i}" for i in range(200)]
    category_lists = [
        sorted(rng.sample(names[: 2 * size + 9], size))
        for size in [1, 2, 3, 4] * 10 + [8, 20, 90] * 4
    ]
    category_lists += category_lists[-2:-1] + [["hot", "hotter"]] * 25
    category_lists += [[*names[:40], f"own {i}"] for i in range(5)] + [
        ["c1", "c2"] + [name] for name in names[30:]
    ]
    assert_rows_equal(
        overlapping_categories(
            create_title_categories_df(spark, category_lists), long_list
        ),
        reference_overlaps(category_lists),
    )


def test_long_lists_with_low_overlap_yield_few_candidate_pairs(spark):
    category_lists = [
        [f"{title_id}-{i}" for i in range(1_000)] for title_id in range(12)
    ]
    category_lists += [
        [name] for categories in category_lists for name in categories
    ] + [category_lists[0][:3], [category_lists[1][0], category_lists[2][0]]]
    titles_df = create_title_categories_df(spark, category_lists)
    assert candidate_pairs(titles_df, long_list=100).count() < 20
    expected = [(*pair, 2, 2 / 4) for pair in combinations(category_lists[0][:3], 2)]
    assert_rows_equal(overlapping_categories(titles_df), expected)
