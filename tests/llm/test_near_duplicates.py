import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    collect_in_input_order,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows_equal, create_df
from tomelens.llm import metric_join, near_duplicates, queries, voronoi
from tomelens.llm.words import sizes_to_offsets


def generate_overlapping_sets(rng: random.Random, count: int) -> list[frozenset]:
    """Generate sets at varied Jaccard distances: random integer ranges with up to five elements dropped."""
    starts = (rng.randrange(4 * count) for _ in range(count))
    return [
        frozenset(rng.sample(range(start, start + 40), rng.randint(35, 40)))
        for start in starts
    ]


def create_region_df(spark, sets: list[frozenset]):
    rows = [
        ("r", node, np.array(sorted(shingles), np.int64).tobytes(), node / len(sets))
        for node, shingles in enumerate(sets)
    ]
    return create_df(
        spark, "region string, node bigint, shingles binary, novelty double", rows
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
@pytest.mark.parametrize("seed", range(3))
def test_voronoi_links_match_brute_force(seed, threshold):
    sets = generate_overlapping_sets(random.Random(seed), 300)
    packed = voronoi.Sets(
        np.concatenate([sorted(shingles) for shingles in sets]),
        sizes_to_offsets([len(shingles) for shingles in sets]),
    )
    expected = brute_force.similar_pairs(sets, threshold)

    assert {
        tuple(sorted(pair))
        for pair in zip(*voronoi.all_links(packed, len(packed), threshold))
    } == expected
    spanning_edges = zip(*voronoi.spanning_links(packed, len(packed), threshold))
    assert brute_force.connected_components(
        len(packed), spanning_edges
    ) == brute_force.connected_components(len(packed), expected)


@pytest.mark.parametrize("spanning", [True, False])
def test_oversized_region_join_is_exact(spark, spanning):
    rng = random.Random(5)
    sets = generate_overlapping_sets(rng, 90) + [
        frozenset(rng.sample(range(-60, 0), rng.randint(47, 56))) for _ in range(90)
    ]
    rng.shuffle(sets)
    edges = metric_join.join_regions(
        create_region_df(spark, sets), Fraction(4, 5), spanning, region_bytes=150_000
    ).collect()

    expected = brute_force.similar_pairs(sets)
    assert brute_force.connected_components(
        len(sets), edges
    ) == brute_force.connected_components(len(sets), expected)
    assert spanning or {tuple(sorted(edge)) for edge in edges} == expected


def test_large_near_duplicate_group_has_linear_edge_count(spark):
    rng = random.Random(6)
    sets = [frozenset(rng.sample(range(100), 95)) for _ in range(3_000)]
    edges = metric_join.join_regions(
        create_region_df(spark, sets), Fraction(4, 5), spanning=True
    ).collect()
    assert len(edges) <= 3 * len(sets) and set(
        brute_force.connected_components(len(sets), edges)
    ) == {0}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    footer = generate_text(rng, 20)
    long_text = generate_text(rng, 30_000)
    revisions = [generate_text(rng, 150)]
    for _ in range(12):
        revisions.append(apply_random_edits(rng, revisions[-1], 2))
    texts = [
        *revisions,
        *(apply_random_edits(rng, revisions[0], n_edits) for n_edits in range(8)),
        *(f"{generate_text(rng, n_words)} {footer}" for n_words in range(1, 20)),
        *(long_text, apply_random_edits(rng, long_text, 50), revisions[3].upper()),
        *("a b c d e f g h", "a b c d e f g h i", "a b c d e f g"),
        *("two words", "TWO\nwords", "two words more", "É", "é"),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


def test_groups_match_brute_force(spark, rows):
    sets = [brute_force.shingle_set(text) for _, text in rows]
    roots = brute_force.connected_components(len(rows), brute_force.similar_pairs(sets))
    result = collect_in_input_order(
        near_duplicates.group_near_duplicates(create_documents_df(spark, rows))
    )

    assert [row.copies for row in result] == ["own"] * len(rows)
    for row, shingles, root in zip(result, sets, roots):
        member_ids = [
            doc_id for (doc_id, _), doc_root in zip(rows, roots) if doc_root == root
        ]
        min_id = min(set(member_ids) - {None}, default=None)
        assert (row.n_shingles, row.component_id, row.component_size) == (
            len(shingles),
            min_id,
            len(member_ids),
        )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs = create_documents_df(spark, rows)
    roots = brute_force.connected_components(
        len(rows),
        brute_force.similar_pairs([brute_force.shingle_set(text) for _, text in rows]),
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[root] for root in set(roots)]
    )


def test_link_counts_match_brute_force(spark, rows):
    links = brute_force.similar_pairs(
        [brute_force.shingle_set(text) for _, text in rows]
    )
    expected = Counter(node for link in links for node in link)
    result = collect_in_input_order(
        near_duplicates.count_links(create_documents_df(spark, rows))
    )
    assert [(row.n_links, row.copies) for row in result] == [
        (expected[i], "own") for i in range(len(rows))
    ]
    assert near_duplicates.count_links(create_documents_df(spark, [])).collect() == []


def test_grouping_handles_oversized_texts_and_blank_corpus(spark):
    text = generate_text(random.Random(9), 400_000)
    for texts, expected in [
        ((text, f"{text} more"), [(0, 0), (1, 0)]),
        ((None, " "), [(0, 0), (1, 1)]),
    ]:
        result = near_duplicates.group_near_duplicates(
            create_documents_df(spark, list(enumerate(texts)))
        )
        assert_rows_equal(result.select("doc_id", "component_id"), expected)


def test_similar_pairs_with_custom_shingle_size_and_threshold(spark, rows):
    distinct_rows = list(enumerate(dict.fromkeys(text for _, text in rows if text)))
    expected = brute_force.similar_pairs(
        [brute_force.shingle_set(text, 2) for _, text in distinct_rows], Fraction(3, 5)
    )
    docs = create_documents_df(spark, distinct_rows).withColumn(
        "doc_id", col("doc_id").cast("int")
    )
    assert_rows_equal(
        near_duplicates.find_similar_pairs(docs, shingle_words=2, threshold=0.6),
        expected,
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, medium_dir),
        queries.NEAR_DUPLICATE_GROUPS_SQL,
        medium_dir,
    )
