import random

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    collect_in_input_order,
    edge_case_rows,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows
from tomelens.llm import queries

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_QUESTION = generate_text(random.Random(0), 20)


def write_tables(spark, table_dir, rows):
    create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        f"{table_dir}/documents.parquet"
    )
    create_df(
        spark, "item_id bigint, text string", [(1, BENCHMARK_QUESTION)]
    ).write.parquet(f"{table_dir}/benchmark.parquet")
    create_df(spark, "doc_id bigint, quality int, toxic int", []).write.parquet(
        f"{table_dir}/labels.parquet"
    )
    return str(table_dir)


def test_pipeline_applies_each_stage_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = [generate_text(rng, 200) for _ in range(23)]
    passage = generate_text(rng, 100)
    texts = [
        *clean[:20],
        *(f"{clean[20]}1{passage}", f"{clean[21]}2{passage}"),
        *(clean[0], apply_random_edits(rng, clean[1], 2)),
        f"{clean[22]} {BENCHMARK_QUESTION}",
        *("buy now " * 50, "too short", "", None),
    ]
    rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in enumerate(texts)
    ]
    mix_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows + rows[5:6]))

    expected = [*clean[:20], f"{clean[20]}1", f"{clean[21]}2"]
    result = (
        mix_df.orderBy("doc_id").select("doc_id", "text", "n_chars", "copy").collect()
    )
    assert list(map(tuple, result)) == [
        (doc_id, text, len(text), 1) for doc_id, text in enumerate(expected)
    ]


def test_removes_repeated_passages_over_50_words_or_400_bytes(spark):
    def make_passage(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    over_word_limit = make_passage("é", 51)
    at_word_limit = make_passage("b", 50)
    over_byte_limit = make_passage("c" * 40, 10)
    left = make_passage("d", 10)
    middle = make_passage("e", 35)
    right = make_passage("f", 10)
    expected_by_input = {
        f"one {over_word_limit} two": "one  two",
        over_word_limit.replace(" ", "\n ") + " three": " three",
        f"<{over_byte_limit}>": "<>",
        f"[{over_byte_limit}]": "[]",
    }
    unchanged = [
        f"g {at_word_limit} h",
        f"i {at_word_limit} j",
        f"{left} {middle}",
        f"{middle} {right}",
        f"{left} {middle} {right}",
    ]
    result = corpus_pipeline.remove_repeated_passages(
        spark,
        create_documents_df(spark, list(enumerate([*expected_by_input, *unchanged]))),
        "",
    )
    assert [row.text for row in collect_in_input_order(result)] == [
        *expected_by_input.values(),
        *unchanged,
    ]


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, apply):
    docs = create_documents_df(spark, edge_case_rows()).selectExpr(
        "*", "string(null) as lang", "bigint(null) as n_chars"
    )
    result = apply(spark, docs, write_tables(spark, tmp_path, []))
    expected_counts = {
        "quality_rules": 2,
        "near_duplicates": 10,
        "repeated_passages": 11,
        "decontamination": 11,
        "mixing": 6,
    }
    output_rows = collect_sorted_rows(result)
    assert len(output_rows) == expected_counts[name]
    assert name == "mixing" or (
        result.dtypes == docs.dtypes
        and set(output_rows) <= set(collect_sorted_rows(docs))
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.license_scan,
        queries.quality_scores,
        queries.toxicity_scores,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(spark, tmp_path, [])).collect() == []
