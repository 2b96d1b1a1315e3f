import math
import os
import random

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    collect_in_input_order,
    edge_case_rows,
)
from tomelens.llm import queries
from tomelens.llm.token_counts import WORD_START, Trie, count_tokens, read_vocabulary


def expected_token_counts(text, vocabulary):
    segmentations = [
        brute_force.best_segmentation(WORD_START + word, vocabulary)
        for word in brute_force.split_on_whitespace(text)
    ]
    return (
        len(segmentations),
        sum(count for _, count in segmentations),
        pytest.approx(sum(score for score, _ in segmentations)),
    )


def test_trie_has_one_node_per_distinct_prefix():
    words = sorted({"a", "ab", "abc", "abd", "b", "ba"})
    nodes = [
        word[:depth]
        for prefix_len, word in Trie(words).branches
        for depth in range(prefix_len + 1, len(word) + 1)
    ]
    assert nodes == sorted(
        {word[:depth] for word in words for depth in range(1, len(word) + 1)}
    )


def test_token_counts_match_brute_force_segmentation(spark):
    rng = random.Random(1)
    tokens = {
        prefix + "".join(rng.choices("abé", k=rng.randrange(5)))
        for prefix in ("", WORD_START)
        for _ in range(25)
    }
    vocabulary = {token: -rng.uniform(1, 9) for token in sorted(tokens - {""})}
    texts = ["".join(rng.choices("aabbéé中 \n", k=80)) for _ in range(40)]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = collect_in_input_order(
        count_tokens(create_documents_df(spark, rows), vocabulary)
    )

    assert [(row.doc_id, row.fields) for row in actual] == [
        (doc_id, "own") for doc_id, _ in rows
    ]
    for row in actual:
        assert (
            row.n_pre_tokens,
            row.n_tokens,
            row.log_probability,
        ) == expected_token_counts(row.text, vocabulary)


def test_count_tokens_handles_very_long_word_and_text(spark):
    docs_df = create_documents_df(spark, [(1, "ab" * 200_000), (2, "ab " * 3_000_000)])
    result_df = count_tokens(
        docs_df, {WORD_START: -1.0, "a": -2.0, "b": -2.0, "ab": -3.0}
    ).drop("text")
    assert [row.n_tokens for row in collect_in_input_order(result_df)] == [
        200_001,
        6_000_000,
    ]


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizers"
)
def test_unigram_token_counts_query_with_public_vocabulary(spark, small_dir):
    vocabulary = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    assert math.fsum(map(math.exp, vocabulary.values())) == pytest.approx(1)
    docs_df = queries.read_table(spark, small_dir, "documents").filter(
        "length(text) < 600"
    )
    for row in (
        queries.unigram_token_counts(spark, small_dir).join(docs_df, "doc_id").collect()
    ):
        assert (
            row.n_pre_tokens,
            row.n_tokens,
            row.log_probability,
        ) == expected_token_counts(row.text, vocabulary)
