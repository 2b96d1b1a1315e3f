import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm import brute_force
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    collect_in_input_order,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, create_df, stages_run
from tests.support import settings as session_settings
from tomelens.llm import queries, repeats
from tomelens.llm.anchors import Segmenter
from tomelens.llm.bwt import ShardMerge, Transform
from tomelens.llm.frames import join_on_text_key
from tomelens.llm.repeats import (
    remove_repeats,
    repeated_word_runs,
    find_repeat_candidates,
)
from tomelens.llm.words import raw_bytes

byte_strings = st.lists(st.sampled_from([0, 97, 255]), max_size=30).map(bytes)
hypothesis_settings = settings(deadline=None, database=None, max_examples=200)


@hypothesis_settings
@given(
    st.lists(st.lists(byte_strings, min_size=1, max_size=4), min_size=1, max_size=4),
    st.integers(1, 13),
)
def test_shard_merge_sorts_suffixes_and_finds_common_prefixes(shards, depth):
    transforms = [Transform.of(*raw_bytes(pa.array(shard))) for shard in shards]
    texts = [
        shard[index] for shard, (_, order) in zip(shards, transforms) for index in order
    ]
    merge = ShardMerge([transform for transform, _ in transforms], depth)
    text_ids, suffix_lengths = merge.locate()

    suffixes = [
        texts[text_ids[row]][::-1][: suffix_lengths[row]][::-1][:depth]
        for row in merge.interleave
    ]
    assert suffixes == sorted(
        text[start:][:depth] for text in texts for start in range(len(text) + 1)
    )
    for previous, suffix, approx_lcp in zip(suffixes, suffixes[1:], merge.common[1:]):
        exact_lcp = len(os.path.commonprefix([previous, suffix]))
        assert approx_lcp <= exact_lcp <= 2 * approx_lcp and (approx_lcp == depth) == (
            exact_lcp == depth
        )


def assert_segments_cover_windows(
    texts: list[bytes], window_bytes: int, anchor_bytes: int
) -> None:
    segments = Segmenter(window_bytes, anchor_bytes).cut(
        *raw_bytes(pa.array(texts, pa.binary()))
    )
    positions, anchor_by_window = [], {}
    for text_id, start, size, anchor, periodic in zip(*segments):
        windows = [
            texts[text_id][pos : pos + window_bytes]
            for pos in range(start, start + size - window_bytes + 1)
        ]
        positions += [(text_id, start + offset) for offset in range(len(windows))]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert size < 3 * window_bytes and (
            periodic or len(set(windows)) == len(windows)
        )
    assert positions == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - window_bytes + 1)
    ]


@hypothesis_settings
@given(st.lists(byte_strings, max_size=6), st.integers(1, 9), st.integers(1, 9))
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    texts, size_a, size_b
):
    assert_segments_cover_windows(texts, max(size_a, size_b), min(size_a, size_b))


def test_segments_cover_windows_across_block_boundaries_in_long_text():
    random_text = np.random.default_rng(1).integers(97, 99, 70_000, np.uint8).tobytes()
    assert_segments_cover_windows([random_text, b"ab" * 20_000], 12, 4)


@pytest.mark.parametrize("bucket_bytes", [2**18, 600])
def test_remove_repeats_matches_brute_force(spark, bucket_bytes):
    rng = random.Random(3)
    shared_passage = generate_text(rng, 30)
    original = generate_text(rng, 200)
    texts = [
        *(
            f"{generate_text(rng, 15)} {shared_passage} {generate_text(rng, 15)}"
            for _ in range(40)
        ),
        *(apply_random_edits(rng, original, 4) for _ in range(3)),
        generate_text(rng, 30_000) + original[:60],
        original[100:159],
        "ab" * 5_000,
        "z" * 60,
        "y" * 61,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = collect_in_input_order(
        remove_repeats(create_documents_df(spark, rows), 60, bucket_bytes)
    )

    assert [(row.doc_id, row.text, row.copies) for row in actual] == [
        (*row, "own") for row in rows
    ]
    for row, spans in zip(
        actual, brute_force.repeated_spans([text for _, text in rows], 60)
    ):
        deduped = bytearray((row.text or "").encode())
        for start, end in reversed(spans):
            del deduped[start:end]
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes, row.kept_text) == (
            spans,
            deduped,
            deduped.decode(),
        )


@pytest.mark.parametrize("bucket_bytes", [2**18, 600])
def test_repeated_word_runs_match_brute_force(spark, bucket_bytes):
    rng = random.Random(4)
    shared_passage = generate_text(rng, 30)
    original = generate_text(rng, 2_000)
    texts = [
        *(
            f"{generate_text(rng, 15)} {shared_passage} {generate_text(rng, 15)}"
            for _ in range(40)
        ),
        *(apply_random_edits(rng, original, 60) for _ in range(3)),
        shared_passage.replace(" ", "\t\n"),
        "a b " * 500,
        "z " * 12,
        "y " * 13,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    docs_df = create_documents_df(spark, rows)
    actual = collect_in_input_order(
        join_on_text_key(docs_df, repeated_word_runs(docs_df, 12, bucket_bytes))
    )
    expected = brute_force.repeated_word_spans([text for _, text in rows], 12)
    assert [list(map(tuple, row.spans or [])) for row in actual] == expected


def test_partially_removed_multibyte_character_is_dropped_from_text(spark):
    rows = [(1, "one é-shared-一 left"), (2, "two ũ-shared-丁 right")]
    first, second = collect_in_input_order(
        remove_repeats(create_documents_df(spark, rows), 8)
    )
    assert first.kept_bytes == b"one \xc3\x80 left"
    assert (first.kept_text, second.kept_text) == ("one  left", "two  right")


def test_repeated_passages_query_matches_brute_force(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    texts, expected = [doc.text for doc in docs], []
    word_spans = brute_force.repeated_word_spans(texts, 51)
    for doc, spans, passages in zip(
        docs, brute_force.repeated_spans(texts, 400), word_spans
    ):
        deduped = bytearray(doc.text.encode())
        size = len(deduped)
        for start, end in reversed(spans):
            del deduped[start:end]
        byte_stats = (
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        expected.append(
            (
                doc.doc_id,
                *byte_stats,
                sum(end - start for start, end in passages),
                len(passages),
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, small_dir), expected)


def test_query_reports_passages_over_50_words_below_removal_threshold(spark, tmp_path):
    words_51, words_50 = (
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix, size in (("a", 51), ("b", 50))
    )
    cases = [
        (1, f"one {words_51} two", 51, 1),
        (2, words_51.replace(" ", "\n ") + f" three {words_51}", 102, 2),
        (3, f"four {words_50} five", 0, 0),
        (4, f"six {words_50} seven", 0, 0),
        *[(5, words_51.upper(), 51, 1)] * 2,
        (6, "", 0, 0),
        (None, None, 0, 0),
    ]
    create_documents_df(spark, [case[:2] for case in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, text, *passage_stats in cases:
        text_bytes = (text or "").encode()
        expected.append(
            (
                doc_id,
                len(text_bytes),
                0,
                0,
                hashlib.sha256(text_bytes).hexdigest(),
                *passage_stats,
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, str(tmp_path)), expected)


def test_query_shuffles_unique_texts_once_and_preserves_edge_case_rows(spark, tmp_path):
    rng = random.Random(5)
    long_word = rng.randbytes(200).hex()
    short_words = " ".join(map(str, range(51)))
    unique_texts = [rng.randbytes(10_000).hex() for _ in range(100)]
    cases = [
        *((i, text, text, 0, 0) for i, text in enumerate(unique_texts)),
        (1, f"<{long_word}>", "<>", 1, 0),
        (None, f"é{long_word}", "é", 1, 0),
        *[(2, long_word.upper(), "", 1, 0)] * 2,
        *[(3, short_words, short_words, 0, 1)] * 2,
        *[(4, None, "", 0, 0), (5, "", "", 0, 0)] * 2,
    ]
    create_documents_df(spark, [case[:2] for case in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = []
    for doc_id, text, deduped, n_spans, n_passages in cases:
        size = len((text or "").encode())
        deduped = deduped.encode()
        byte_stats = (
            size,
            size - len(deduped),
            n_spans,
            hashlib.sha256(deduped).hexdigest(),
        )
        expected.append((doc_id, *byte_stats, 51 * n_passages, n_passages))

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), stages_run(spark) as stages:
        assert_rows_equal(queries.repeated_passages(spark, str(tmp_path)), expected)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.5 * sum(
        map(len, unique_texts)
    )


def test_segments_are_counted_indexed_and_merged_with_one_shuffle(spark, plan_of):
    rows = [
        (7, text, len(text), text, 1)
        for text in (b"same", b"same", b"<part", b"part>", b"other")
    ]
    segments_df = create_df(
        spark,
        "anchor bigint, piece binary, size bigint, text binary, copies bigint",
        rows,
    )
    result_df = repeats._indexed_repeats(segments_df, 1, 4, 5)
    plan = plan_of(result_df)
    assert (
        plan.count("Exchange"),
        plan.count("Sort ["),
        plan.count("HashAggregate"),
    ) == (1, 1, 0)
    assert_rows_equal(result_df, [(b"same", 0, 4), (b"<part", 1, 5), (b"part>", 0, 4)])


def test_frequent_segments_are_preaggregated_before_shuffle(spark, monkeypatch):
    indexed_repeats = repeats._indexed_repeats
    copy_counts = []

    def spy_indexed_repeats(segments_df, *args):
        copy_counts.extend(row.copies for row in segments_df.collect())
        return indexed_repeats(segments_df, *args)

    monkeypatch.setattr(repeats, "_indexed_repeats", spy_indexed_repeats)
    result_df = remove_repeats(
        create_documents_df(spark, [(1, "0123456789")] * 500), 10, 600
    )
    assert_rows_equal(result_df.select("kept_text"), [("",)] * 500)
    assert copy_counts == [500]


def test_rejects_candidates_prefiltered_for_a_different_length(spark):
    candidates_df = find_repeat_candidates(create_documents_df(spark, []), 60, 12)
    with pytest.raises(AnalysisException):
        repeated_word_runs(candidates_df, 11, screened=True)
