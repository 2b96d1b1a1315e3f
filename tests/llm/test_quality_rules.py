import random
from collections import Counter

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    collect_in_input_order,
    edge_case_rows,
    generate_text,
)
from tomelens.llm import queries
from tomelens.llm.quality_rules import (
    LabelModel,
    score_quality,
    filter_by_quality,
    compute_text_metrics,
)


def test_base_counts_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abé\U0001f600,#  \n\r\x0b", k=300)) for _ in range(60)
    ]
    texts += [" ".join(rng.choices("abc", k=size)) for size in range(40)] + [
        "a " * 5,
        "a " * 6,
        generate_text(rng, 30_000) * 2,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = collect_in_input_order(score_quality(create_documents_df(spark, rows)))

    assert [(row.doc_id, row.text, row.words) for row in result] == [
        (*row, "own") for row in rows
    ]
    for row in result:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == brute_force.base_counts(row.text)
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(2)
    accuracies = (0.95, 0.85, 0.7, 0.55)
    true_labels = (1 if rng.random() < 0.7 else -1 for _ in range(40_000))
    pattern_counts = Counter(
        tuple(
            (rng.random() < 0.8) * (label if rng.random() < accuracy else -label)
            for accuracy in accuracies
        )
        for label in true_labels
    )
    model = LabelModel.fit(pattern_counts, len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )


def test_filter_drops_low_quality_texts_but_tolerates_one_negative_vote(spark):
    rng = random.Random(3)
    clean = [generate_text(rng, 100) for _ in range(50)] + [
        generate_text(rng, 100).replace(".", "")
    ]
    low_quality = [
        " | ".join(word for word in generate_text(rng, 100).split() if len(word) > 4)
        for _ in range(8)
    ]
    docs = create_documents_df(spark, list(enumerate(clean + low_quality)))
    filtered_df = filter_by_quality(docs)
    assert (
        filtered_df.columns == docs.columns
        and [row.text for row in collect_in_input_order(filtered_df)] == clean
    )


def test_text_metrics_plan_has_no_python_udfs_or_shuffles(spark, small_dir, plan_of):
    plan = plan_of(
        compute_text_metrics(queries.read_table(spark, small_dir, "documents"))
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_quality_verdicts_agree_with_labels(spark, medium_dir):
    result = queries.quality_verdicts(spark, medium_dir).join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    result = result.where("not base_failed").toPandas()
    assert (
        result[result.quality == 1].kept.mean() >= 0.99
        and result[result.quality == 0].kept.mean() <= 0.1
    )
