import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    collect_in_input_order,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, create_df
from tomelens.llm import queries
from tomelens.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("containment", [1.0, 0.6])
def test_hits_match_brute_force(spark, containment):
    rng = random.Random(1)
    question, other_question, null_id_question = (
        generate_text(rng, 14).replace("\n", " ") for _ in range(3)
    )
    items = [
        (1, question),
        (1, question),
        (2, f"{question} more"),
        (10, other_question),
        (None, null_id_question),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (5, "ÇODE"),
        (6, "id at"),
        (7, "la la la la"),
        (7, "five short words right here"),
    ]
    words = question.split()
    texts = [
        *(
            " ".join(words[start:end])
            for start, end in [(0, 9), (0, 10), (4, 14), (5, 14)]
        ),
        *(
            f"{generate_text(rng, 5)} {apply_random_edits(rng, other_question, n_edits)} {generate_text(rng, 5)}"
            for n_edits in (0, 1, 1, 1, 2, 3)
        ),
        f"{generate_text(rng, 3_000)} {'--'.join(words).upper()} {other_question}",
        null_id_question,
        *("la " * size for size in (3, 4, 50)),
        *("five short words right", "so: Five short words, right here!"),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    config = MatchConfig(containment=containment)
    result = collect_in_input_order(
        find_contamination(
            create_documents_df(spark, rows),
            create_df(spark, BENCHMARK_SCHEMA, items),
            config,
        )
    )

    assert [(row.doc_id, row.text, row.text_key) for row in result] == [
        (*row, "own") for row in rows
    ]
    for row in result:
        expected_spans, expected_ids = brute_force.benchmark_hits(
            row.text, items, containment=containment
        )
        assert (list(map(tuple, row.hit_spans)), row["items"]) == (
            expected_spans,
            expected_ids,
        )
        assert row.n_words == len(brute_force.normalized_words(row.text))


@pytest.mark.parametrize(
    ("items", "kept"), [([], [1, 2]), ([(1, "the very end")], [2])]
)
def test_handles_empty_benchmark_and_match_at_end_of_long_text(spark, items, kept):
    docs = create_documents_df(
        spark, [(1, "word " * 1_000_000 + "the very end"), (2, "the very start")]
    )
    result = drop_contaminated(docs, create_df(spark, BENCHMARK_SCHEMA, items))
    assert (
        result.columns == docs.columns
        and sorted(row.doc_id for row in result.drop("text").collect()) == kept
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, medium_dir),
        queries.BENCHMARK_OVERLAP_SQL,
        medium_dir,
    )
