"""Tests evaluating the models against brute-force results and held-out data."""

import sys
from collections import Counter
from datetime import date
from functools import partial
from itertools import groupby
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, crc32, regexp_replace, when

from tests.odd_tables import TITLES
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    create_df,
    collect_sorted_rows,
)
from tomelens.jobs.labeling import load_classifier, train_classifier
from tomelens.learning import classifier
from tomelens.learning.encoder import WordEncoder
from tomelens.learning.forecast import forecast_month
from tomelens.learning.neighbors import approximate_neighbors, exact_neighbors
from tomelens.learning.pretrained import load_transformer
from tomelens.learning.similarity import related_titles
from tomelens.learning.suggestions import suggest_categories
from tomelens.learning.topic_models import PretrainedTopicModel
from tomelens.learning.topics import categorize
from tomelens.operators.categories import category_sets
from tomelens.plans import topics, views
from tomelens.plans.inputs import word_encoder
from tomelens.plans.sql_fragments import REPORTS
from tomelens.sources.tables import read_table
from tomelens.storage import Output


def title_vectors(data_dir, table_name):
    """Return the mean word vector for each distinct title in the table with at least one in-vocabulary word."""
    word_vectors = dict(
        pd.read_parquet(f"{data_dir}/word_vectors.parquet").itertuples(index=False)
    )
    vectors = {}
    for title in (
        pd.read_parquet(f"{data_dir}/{table_name}.parquet").title.dropna().unique()
    ):
        words = (
            "".join(chars).lower()
            for is_word, chars in groupby(title, str.isalpha)
            if is_word
        )
        if matched_vectors := [
            word_vectors[word] for word in words if word in word_vectors
        ]:
            vectors[title] = np.mean(matched_vectors, axis=0, dtype=np.float64)
    return vectors


def cosine_similarities(left, right):
    left, right = (
        np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
        for vectors in (left, right)
    )
    return left @ right.T


def create_titles_df(spark, titles):
    return create_df(spark, "title string", [(title,) for title in titles])


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6], ids=["joined", "broadcast"])
def test_title_vector_is_mean_of_in_vocabulary_word_vectors(
    spark, odd_dir, max_broadcast_bytes
):
    encoder = WordEncoder(
        read_table(spark, odd_dir, "word_vectors"), max_broadcast_bytes
    )
    expected = title_vectors(odd_dir, "title_lines")
    actual = encoder.encode(create_titles_df(spark, (*TITLES, *TITLES, None))).collect()
    assert len(actual) == 2 * len(TITLES) + 1
    for title, vector in actual:
        assert vector == (pytest.approx(expected[title]) if title in expected else None)


def test_join_based_encoding_is_identical_regardless_of_word_order(spark, odd_dir):
    vocabulary_df = read_table(spark, odd_dir, "word_vectors")
    titles_df = create_titles_df(spark, ["river music page", "page river music"])
    assert (
        len(
            {
                tuple(row.vector)
                for row in WordEncoder(vocabulary_df, 0)
                .encode(titles_df.repartition(2))
                .collect()
            }
        )
        == 1
    )


def test_scoring_error_affects_only_failing_title(spark):
    def classify(titles, labels):
        return [[1 / len(title.strip()), 0.25] for title in titles]

    model = PretrainedTopicModel(lambda: classify, labels=["long", "brief"])
    assert_rows_equal(
        categorize(
            create_titles_df(spark, ["ab", "ab", " ", "abcd", "abcde", "", None]), model
        ),
        [("ab", "brief (0.50)")] * 2
        + [(" ", "uncategorized"), ("abcd", "brief (0.25)"), ("abcde", "long (0.25)")],
    )


def test_model_load_error_fails_job(spark, tmp_path):
    with pytest.raises(Exception, match="FileNotFoundError"):
        categorize(
            create_titles_df(spark, ["A"]),
            PretrainedTopicModel(partial(open, tmp_path / "model")),
        ).collect()


def test_transformer_scores_follow_input_label_order(monkeypatch):
    def fake_zero_shot(titles, candidate_labels):
        return [
            {"labels": candidate_labels[::-1], "scores": [0.9, 0.1]} for _ in titles
        ]

    monkeypatch.setitem(
        sys.modules,
        "transformers",
        SimpleNamespace(pipeline=lambda task, model: fake_zero_shot),
    )
    assert load_transformer("any")(["A"], ["art", "law"]) == [[0.1, 0.9]]


@pytest.mark.parametrize(
    ("tables", "least"), [("medium_dir", 0.55), ("large_dir", 0.7)]
)
def test_classifier_meets_minimum_accuracy_on_held_out_data(
    request, spark, tmp_path, tables, least
):
    data_dir = request.getfixturevalue(tables)
    labeled_df = read_table(spark, data_dir, "labeled_titles")
    encoder = word_encoder(spark, data_dir)
    _, accuracy = train_classifier(labeled_df, encoder, Output(str(tmp_path)))
    held_out_pdf = labeled_df.where("held_out and label is not null").toPandas()
    model = load_classifier(spark, str(tmp_path), encoder)
    predictions_pdf = (
        classifier.predict(create_titles_df(spark, set(held_out_pdf.title)), model)
        .toPandas()
        .set_index("title")
    )
    assert accuracy == pytest.approx(
        (held_out_pdf.title.map(predictions_pdf.label) == held_out_pdf.label).mean()
    )
    assert accuracy >= least
    assert predictions_pdf.score.between(0, 1).all()


def test_classifier_ignores_held_out_labels_and_is_case_insensitive(
    spark, tmp_path, odd_dir
):
    examples = [("music", "music", False)] * 2 + [
        ("river", "geography", False),
        ("page", None, False),
    ]
    examples += [("music", "law", True)] * 9
    labeled_df = create_df(
        spark, "title string, label string, held_out boolean", examples
    )
    model, accuracy = train_classifier(
        labeled_df, word_encoder(spark, odd_dir), Output(str(tmp_path))
    )
    result_df = classifier.predict(
        create_titles_df(spark, ["MUSIC", "River", "unknown"]), model
    )
    assert_rows_equal(
        result_df.drop("score"),
        [("MUSIC", "music"), ("River", "geography"), ("unknown", "music")],
    )
    assert accuracy == 0


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir", "large_dir"])
def test_clustering_roughly_halves_sum_of_squared_distances(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    result_pdf = (
        topics.title_clusters(spark, data_dir)
        .toPandas()
        .set_index("title", verify_integrity=True)
    )
    vectors_pdf = pd.DataFrame.from_dict(
        title_vectors(data_dir, "title_lines"), orient="index"
    )
    clustered_pdf = result_pdf.loc[vectors_pdf.index]
    distances = np.linalg.norm(
        vectors_pdf - vectors_pdf.groupby(clustered_pdf.cluster_id).transform("mean"),
        axis=1,
    )
    assert result_pdf.drop(vectors_pdf.index).isna().all(axis=None)
    assert clustered_pdf.cluster_id.between(0, 25).all()
    assert clustered_pdf.distance.to_numpy() == pytest.approx(distances, abs=1e-9)
    assert (distances**2).sum() <= 0.52 * (
        (vectors_pdf - vectors_pdf.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_related_titles_have_high_nearest_neighbor_recall(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = title_vectors(data_dir, "dump_pages")
    similarities = cosine_similarities(list(vectors.values()), list(vectors.values()))
    np.fill_diagonal(similarities, -np.inf)
    result_pdf = (
        topics.related_titles(spark, data_dir).toPandas().sort_values(["title", "rank"])
    )
    title_idx, related_idx = (
        pd.Index(vectors).get_indexer(result_pdf[name])
        for name in ("title", "related_title")
    )
    assert result_pdf["rank"].tolist() == [1, 2, 3, 4, 5] * len(vectors)
    assert not result_pdf.duplicated(["title", "related_title"]).any()
    assert result_pdf.groupby("title").similarity.is_monotonic_decreasing.all()
    assert np.allclose(
        result_pdf.similarity, similarities[title_idx, related_idx], rtol=0, atol=1e-9
    )
    assert (
        result_pdf.similarity >= np.partition(similarities, -5)[title_idx, -5] - 1e-6
    ).mean() >= 0.9


@pytest.mark.parametrize("copies", [1, 3, 200])
def test_titles_with_identical_vectors_are_related(spark, odd_dir, copies):
    titles_df = create_titles_df(spark, [f"music {i}" for i in range(copies)])
    result_pdf = related_titles(titles_df, word_encoder(spark, odd_dir)).toPandas()
    assert (
        len(result_pdf.drop_duplicates(["title", "related_title"]))
        == len(result_pdf)
        == copies * min(5, copies - 1)
    )
    assert (result_pdf.title != result_pdf.related_title).all()


@pytest.mark.parametrize("block_rows", [10, 1_000], ids=["in blocks", "broadcast"])
def test_exact_neighbors_match_brute_force(spark, block_rows):
    queries, items = np.random.default_rng(0).normal(size=(2, 35, 4)).tolist()
    result_df = exact_neighbors(
        create_df(spark, "query int, vector array<double>", enumerate(queries)),
        create_df(spark, "item int, vector array<double>", enumerate(items)),
        3,
        block_rows,
    )
    expected = [
        (query, item, float(row[item]), rank)
        for query, row in enumerate(cosine_similarities(queries, items))
        for rank, item in enumerate(np.argsort(-row)[:3].tolist(), 1)
    ]
    assert_rows_equal(result_df, expected)


def test_approximate_neighbors_have_high_recall_with_multilevel_partitioning(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(40, 16))[rng.integers(40, size=4_000)]
        + 0.5 * rng.normal(size=(4_000, 16))
    ).tolist()
    queries_df = create_df(
        spark, "query int, vector array<double>", enumerate(vectors[:500])
    )
    items_df = create_df(
        spark, "item int, vector array<double>", enumerate(vectors[500:])
    )
    result_pdf = approximate_neighbors(
        queries_df, items_df, 5, cell_items=50, block_rows=1_000
    ).toPandas()
    top5_thresholds = np.partition(
        cosine_similarities(vectors[:500], vectors[500:]), -5
    )[:, -5]
    assert len(result_pdf) == 2_500
    assert (
        result_pdf.similarity >= top5_thresholds[result_pdf["query"]] - 1e-9
    ).mean() >= 0.9


def test_forecast_uses_oldest_month_of_long_history(spark):
    months = [
        at(f"{2023 + (9 + offset) // 12}-{(9 + offset) % 12 + 1:02}-15")
        for offset in range(14)
    ]
    series = {"A": [10 * (offset % 2) + 10 for offset in range(14)]}
    series["B"] = [20, *series["A"][1:]]
    reports = [
        (article, *report)
        for article, counts in series.items()
        for report in zip(months, counts)
    ]
    log_rows = [
        (n, "en", article, None, None, month, views, month)
        for n, (article, month, views) in enumerate(reports)
    ]
    forecast_a, forecast_b = (
        forecast_month(create_df(spark, "view_log", log_rows), date(2024, 12, 1))
        .orderBy("article")
        .collect()
    )
    assert forecast_a.predicted_views < forecast_b.predicted_views


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir"])
def test_forecast_outperforms_last_month_baseline(request, spark, tables):
    forecast_pdf = views.view_forecast(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    total_error = (forecast_pdf.predicted_views - forecast_pdf.actual_views).abs().sum()
    assert (
        total_error
        <= 0.95
        * (forecast_pdf.last_month_views - forecast_pdf.actual_views).abs().sum()
    )


def test_forecast_does_not_leak_future_data(spark, odd_dir):
    view_log_df = read_table(spark, odd_dir, "view_log")
    december = date(2024, 12, 1)
    forecast_df = forecast_month(view_log_df, december)
    history_only_forecast_df = forecast_month(
        view_log_df.where(col("viewed_at") < at("2024-12-01")), december
    )
    assert_rows_equal(
        history_only_forecast_df.drop("actual_views"),
        collect_sorted_rows(forecast_df.drop("actual_views")),
    )
    totals_sql = f"""with {REPORTS}
        select project, article, sum(if(month = '2024-11-01', views, 0))::bigint as last_month_views,
            sum(if(month = '2024-12-01', views, 0))::bigint as actual_views
        from reports where article is not null group by all having min(month) < '2024-12-01'"""
    assert_matches_sql(
        forecast_df.where("predicted_views between 0 and 1e99").drop("predicted_views"),
        totals_sql,
        odd_dir,
    )


def test_suggestions_recover_held_out_categories_without_their_tags(spark, medium_dir):
    categories_df = category_sets(read_table(spark, medium_dir, "api_responses"))
    is_held_out = crc32(col("title").cast("binary")) % 4 == 0
    untagged_revision = col("revision").withField(
        "text", regexp_replace("revision.text", r"\[\[Category:[^\]]*\]\]", "")
    )
    pages_df = read_table(spark, medium_dir, "dump_pages")
    pages_df = pages_df.withColumn(
        "revision", when(is_held_out, untagged_revision).otherwise(col("revision"))
    )
    suggestions_df = suggest_categories(
        pages_df, categories_df.where(~is_held_out), word_encoder(spark, medium_dir)
    )
    eval_rows = (
        suggestions_df.where("rank = 1")
        .join(categories_df, "title")
        .withColumn("hidden", is_held_out)
        .collect()
    )
    assert len(eval_rows) > 50
    assert all(row.hidden for row in eval_rows)
    [(_, baseline_hits)] = Counter(
        category for row in eval_rows for category in row.categories
    ).most_common(1)
    assert sum(row.category in row.categories for row in eval_rows) >= 2 * baseline_hits


def test_suggestions_use_text_of_untagged_pages(spark, odd_dir):
    texts = {
        "A": "music",
        "B": "music music page",
        "C": "river",
        "New": "x " * 50_000 + "music",
        "Blank": None,
    }
    rows = [
        (page_id, title, {"text": text})
        for page_id, (title, text) in enumerate(texts.items())
    ]
    categories_df = create_df(
        spark,
        "title string, categories array<string>",
        [("A", ["M"]), ("B", ["M"]), ("C", ["R"])],
    )
    result_df = suggest_categories(
        create_df(spark, "dump_pages", rows * 2),
        categories_df,
        word_encoder(spark, odd_dir),
        count=1,
    )
    assert_rows_equal(
        result_df.select("title", "category"), [("New", "M"), ("Blank", "M")]
    )
