import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    collect_in_input_order,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal
from tomelens.llm import queries
from tomelens.llm.license_templates import MENTIONS, TEMPLATES, Template
from tomelens.llm.licenses import scan_licenses


def find_license_mentions(text):
    words = brute_force.normalized_words(text)
    phrases = [
        (brute_force.normalized_words(notice), label) for label, notice in MENTIONS
    ]
    return [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]


def test_finds_all_mentions_at_correct_word_offsets(spark):
    rng = random.Random(1)
    parts = [
        "under the",
        "MIT",
        "license",
        "mit_LICENSE",
        "Apache License,",
        "version 2.0",
        "cc",
        "by-nc",
        "ncé",
        "x",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(200)]
    texts.append(generate_text(rng, 400_000) + " cc by nc")
    rows = [*enumerate(texts), *edge_case_rows()]
    result = collect_in_input_order(
        scan_licenses(create_documents_df(spark, rows), MENTIONS)
    )

    assert [(row.doc_id, row.fields) for row in result] == [
        (doc_id, "own") for doc_id, _ in rows
    ]
    for row in result:
        assert row.n_words == len(brute_force.normalized_words(row.text))
        assert [
            (match.word, match.label) for match in row.licenses
        ] == find_license_mentions(row.text)


def test_each_notice_fully_matches_its_template(spark):
    docs = create_documents_df(
        spark, [(index, notice) for index, (_, notice) in enumerate(TEMPLATES)]
    )
    for row in scan_licenses(docs).collect():
        assert (row.doc_id, 1.0) in [
            (match.template, match.score) for match in row.licenses
        ]
        assert {match.label for match in row.licenses} == {TEMPLATES[row.doc_id].label}


def test_key_phrases_are_required_and_other_words_affect_score(spark):
    template = Template(
        "made-up", "you may [copy this freely] if you kindly [name the author]"
    )
    texts = [
        "Copy this freely, but name the author.",
        "You may copy this freely if you kindly name the writer.",
        "You may copy this freely" + " and so on" * 5 + " name the author.",
    ]
    reworded, missing_phrase, large_gap = collect_in_input_order(
        scan_licenses(create_documents_df(spark, list(enumerate(texts))), [template])
    )
    assert (
        0.3 < reworded.licenses[0].score < 0.8
        and missing_phrase.licenses == large_gap.licenses == []
    )
    with pytest.raises(ValueError, match="square brackets"):
        scan_licenses(
            create_documents_df(spark, []), [Template("none", "no key phrase")]
        )


def test_query_aggregates_mentions_per_document(spark, medium_dir):
    expected = []
    for doc in queries.read_table(spark, medium_dir, "documents").collect():
        positions, labels = list(zip(*find_license_mentions(doc.text))) or ((), ())
        bounds = min(positions, default=None), max(positions, default=None)
        expected.append(
            (doc.doc_id, len(positions), *bounds, ",".join(sorted(set(labels))))
        )
    result = queries.license_scan(spark, medium_dir)
    assert_rows_equal(
        result.select("doc_id", "n_base", "first_word", "last_word", "base_labels"),
        expected,
    )
