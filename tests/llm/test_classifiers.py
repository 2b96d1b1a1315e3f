"""Tests for the quality and toxicity classifiers. The toxic words in the test data are made up."""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    create_documents_df,
    collect_in_input_order,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, collect_sorted_rows
from tomelens.llm import line_quality, queries, toxicity
from tomelens.llm.crf import forward_backward
from tomelens.llm.training import SampleLimit, sample_examples, held_out

LABELS_SCHEMA = "doc_id bigint, label int"


def test_marginals_match_the_sum_over_all_labelings():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 4, 5, 11])
    emissions = rng.normal(size=11)
    transitions = rng.normal(size=(2, 2))
    expected_unary, expected_pairwise = [], []
    for chain in np.split(emissions, bounds[1:-1]):
        labelings = np.array(list(product(range(2), repeat=len(chain))))
        weights = np.exp(
            labelings @ chain
            + transitions[labelings[:, :-1], labelings[:, 1:]].sum(axis=1)
        )
        expected_unary += list(weights @ labelings / weights.sum())
        expected_pairwise += list(
            weights @ (labelings[:, :-1] < labelings[:, 1:]) / weights.sum()
        )
    unary, pairwise = forward_backward(emissions, transitions, bounds)
    assert unary == pytest.approx(expected_unary) and pairwise[0, 1] == pytest.approx(
        expected_pairwise
    )


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    docs = create_documents_df(
        spark, [(i, f"text {i:05}") for i in range(100)] + [(100, "long" * 100)]
    )
    labels = docs.selectExpr("doc_id", "1 as label")
    by_count, by_size = (
        sample_examples(docs, labels, limit)[0]
        for limit in (SampleLimit(7, 399), SampleLimit(50, 55))
    )
    assert (len(by_count), by_size) == (7, by_count[:5])
    assert (
        sample_examples(docs.repartition(7), labels, SampleLimit(7, 399))[0] == by_count
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark):
    rng = random.Random(1)
    good = [generate_text(rng, 60) for _ in range(30)]
    bad = [generate_text(rng, 60).upper().replace(" ", "### ") for _ in range(10)]
    rows = [
        *enumerate([*good, *bad, f"{good[0]}\n{bad[0]}", generate_text(rng, 50_000)]),
        *edge_case_rows(),
    ]
    labels = [(i, int(i < 30)) for i in range(40)] * 2 + [(40, None), (None, 0)]
    docs = create_documents_df(spark, rows)
    model = line_quality.fit_line_model(docs, create_df(spark, LABELS_SCHEMA, labels))
    result = collect_in_input_order(line_quality.score_lines(docs, model))

    assert len(result) == len(rows) and all(
        0 <= row.score <= 1 and row.label == "own" for row in result
    )
    assert len({(row.text or "", row.score) for row in result}) == len(
        {text or "" for _, text in rows}
    )
    mixed_row, long_row = result[40:42]
    assert [score > 0.5 for score in mixed_row.line_scores] == [True] * 5 + [
        False
    ] * 5 and long_row.score > 0.9
    line_lengths = [len(line) + 1 for line in mixed_row.text.split("\n")]
    assert mixed_row.score == pytest.approx(
        np.average(mixed_row.line_scores, weights=line_lengths), abs=1e-6
    )


def test_detects_unlabeled_toxic_texts(spark):
    rng = random.Random(2)
    insults = ["grobnik", "snarfle", "blurghead"]
    toxic = [f"{generate_text(rng, 30)} {rng.choice(insults)}" for _ in range(100)] + [
        generate_text(rng, 50_000) + " GROBNIK!"
    ]
    rows = [
        *enumerate(toxic + [generate_text(rng, 30) for _ in range(400)]),
        *edge_case_rows(),
    ]
    docs = create_documents_df(spark, rows)
    positives = create_df(spark, "doc_id bigint", [*zip(range(40)), (0,), (None,)])
    result = collect_in_input_order(
        toxicity.score_toxicity(
            docs, toxicity.fit_toxicity_model(docs, positives, prior=0.2)
        )
    )
    assert [row.score >= 0.5 for row in result] == [True] * len(toxic) + [False] * (
        len(rows) - len(toxic)
    )


def test_blockwise_training_is_invariant_to_duplicates_and_partitioning(spark):
    rng = random.Random(3)
    rows = [(i, generate_text(rng, 30) + " grobnik" * (i < 120)) for i in range(600)]
    docs = create_documents_df(spark, rows)
    positives = create_df(spark, "doc_id bigint", list(zip(range(40))))
    dup_docs = create_documents_df(
        spark, rows + rows[:1] * 300 + rows[-1:] * 300
    ).repartition(7)
    model, dup_model = (
        toxicity.fit_toxicity_model(df, positives, 0.2, block_entries=200)
        for df in (docs, dup_docs)
    )

    assert model.words == dup_model.words and model.weights == pytest.approx(
        dup_model.weights
    )
    assert_rows_equal(
        toxicity.score_toxicity(docs, model).where("score >= 0.5").select("doc_id"),
        list(zip(range(120))),
    )


@pytest.mark.parametrize(("n_clean", "n_toxic"), [(1_800, 0), (0, 1_800), (900, 900)])
def test_labeled_duplicates_do_not_change_toxicity_scores(
    spark, tmp_path, n_clean, n_toxic
):
    rng = random.Random(4)
    texts = [generate_text(rng, 30) + " grobnik" * (i < 120) for i in range(600)]

    def compute_scores(table_dir, input_texts):
        docs = create_df(
            spark, "doc_id bigint, text string", list(enumerate(input_texts))
        )
        docs.write.parquet(f"{table_dir}/documents.parquet")
        docs.selectExpr("doc_id", "int(text like '%grobnik') as toxic").write.parquet(
            f"{table_dir}/labels.parquet"
        )
        return (
            queries.toxicity_scores(spark, str(table_dir))
            .where("doc_id < 600")
            .orderBy("doc_id")
            .toPandas()
        )

    baseline = compute_scores(tmp_path / "plain", texts)
    toxic, *_, clean = (texts[doc_id] for doc_id in baseline.doc_id[~baseline.held_out])
    with_duplicates = compute_scores(
        tmp_path / "flooded", texts + [clean] * n_clean + [toxic] * n_toxic
    )
    assert with_duplicates.predicted.tolist() == [1] * 120 + [0] * 480
    assert with_duplicates.score.tolist() == pytest.approx(baseline.score.tolist())


def test_positive_example_without_informative_words_flags_nothing(spark):
    docs = create_documents_df(spark, [(1, None), (2, "plain words")])
    model = toxicity.fit_toxicity_model(
        docs, create_df(spark, "doc_id bigint", [(1,)]), prior=0.1
    )
    assert toxicity.score_toxicity(docs, model).where("score < 0.5").count() == 2


def test_scores_are_constant_without_labels(spark):
    docs = create_documents_df(spark, edge_case_rows())
    labels = create_df(spark, LABELS_SCHEMA, [])
    quality_df = line_quality.score_lines(
        docs, line_quality.fit_line_model(docs, labels)
    )
    toxicity_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels, prior=0.1)
    )
    assert_rows_equal(
        quality_df.select("score").union(toxicity_df.select("score")).distinct(),
        [(0.5,), (0.1,)],
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_accuracy_on_held_out_documents(spark, large_dir, query, label):
    result = (
        query(spark, large_dir)
        .join(queries.read_table(spark, large_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    holdout = result[result.held_out]
    assert (holdout.predicted == holdout[label]).groupby(
        holdout[label]
    ).mean().min() >= 0.85


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, tmp_path, small_dir, query
):
    flipped_labels = {
        name: F.abs(col(name) - held_out(col("doc_id")).cast("int"))
        for name in ("quality", "toxic")
    }
    overrides = {
        "labels": flipped_labels,
        "documents": dict.fromkeys(["lang", "source"], lit("other")),
    }
    for name, columns in overrides.items():
        queries.read_table(spark, small_dir, name).withColumns(columns).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_rows_equal(
        query(spark, str(tmp_path)), collect_sorted_rows(query(spark, small_dir))
    )
