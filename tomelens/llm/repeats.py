"""Remove long repeated byte strings from a corpus by merging suffix indexes.

Merging whole corpus shards would require shuffling all suffixes on every refinement pass. Instead,
suffixes are first bucketed by the anchors of their windows, so that no repeat crosses buckets. Each
task builds a Burrows-Wheeler transform (BWT) for every shard of its bucket, merges the transforms
and finds the repeats from the common prefixes.

Three optimizations keep buckets small without missing any repeats. Text segments ("pieces") whose
anchor occurs only once are not indexed. Identical pieces are deduplicated and indexed with a copy
count. Pieces with a skewed anchor, such as the edges of a widely quoted passage, are split again
using longer anchors, up to the full window size.

Repeated word sequences are found by running the same search after replacing each word with its hash.
A symbol is therefore a byte or a hash. Windows, anchors, pieces and spans are measured in symbols of
``width`` bytes. When both searches run, ``find_repeat_candidates`` selects the candidate texts for
both with a single shuffle of the corpus.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    expr,
    first,
    flatten,
    get,
    inline,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    substr,
    xxhash64,
    zip_with,
)

from tomelens.llm import frames
from tomelens.llm.anchors import Segmenter
from tomelens.llm.bwt import ShardMerge, Transform
from tomelens.llm.frames import TEXT_KEY, let, stage, text_bytes, text_key
from tomelens.llm.words import SPACED, Words, sizes_to_offsets, raw_bytes, slice_batches
from tomelens.operators.relational import lookup
from tomelens.session import parallelism
from tomelens.storage import save_and_observe

MIN_REPEAT_BYTES = 400
BUCKET_BYTES = 2**18

# Anchor length at each segmentation level, as a fraction of the window size.
_ANCHOR_SHARES = (0.2, 0.9, 0.99, 1)
_SHARDS_PER_BUCKET = 3
_HASH_BYTES = 8
_SPANS = "array<struct<start:bigint,end:bigint>>"

# Encodes texts as symbol strings; None if no encoding is needed.
_Encoder = Callable[[pa.Array], pa.Array] | None


def _raw_symbols(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of all texts and the offsets that delimit each text."""
    data, offsets = raw_bytes(texts)
    return data.view(f"u{width}"), offsets // width


def _cuts(
    texts: DataFrame, encode: _Encoder, width: int, window: int, anchor_size: int
) -> DataFrame:
    """Segment the texts and return piece metadata only. A ``weight`` above 1 means a piece may match itself."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(window, anchor_size)
        for batch in slice_batches(batches):
            symbols = encode(batch["text"]) if encode else batch["text"]
            text_ids, start, size, anchor, periodic = segmenter.cut(
                *_raw_symbols(symbols, width)
            )
            weight = batch["copies"].to_numpy()[text_ids] + periodic
            columns = {"start": start, "size": size, "anchor": anchor, "weight": weight}
            yield pa.record_batch({TEXT_KEY: batch[TEXT_KEY].take(text_ids), **columns})

    return texts.mapInArrow(
        segment_batches,
        f"{TEXT_KEY} binary, start bigint, size bigint, anchor bigint, weight bigint",
    )


def _find_shared_cuts(
    texts: DataFrame, encode: _Encoder, width: int, window: int, anchor_size: int
) -> DataFrame:
    """Return the ``cuts`` whose anchor occurs more than once, grouped by text key. Texts with none are omitted."""
    cuts = stage(_cuts(texts, encode, width, window, anchor_size))
    shared_anchors = (
        cuts.groupBy("anchor").agg(F.sum("weight").alias("total")).filter("total > 1")
    )
    cuts_by_text = lookup(cuts, shared_anchors, "anchor", "semi").groupBy(TEXT_KEY)
    return cuts_by_text.agg(
        sort_array(collect_set(struct("start", "size", "anchor"))).alias("cuts")
    )


def _find_candidate_texts(
    texts: DataFrame, encode: _Encoder, width: int, window: int, anchor_size: int
) -> DataFrame:
    """Return the texts that have a shared anchor, along with their ``cuts``."""
    return lookup(
        texts,
        _find_shared_cuts(texts, encode, width, window, anchor_size),
        TEXT_KEY,
        "inner",
    )


def _shared_pieces(candidates: DataFrame, encode: _Encoder, width: int) -> DataFrame:
    """Return each occurrence of a piece with a shared anchor, with its bytes as ``text`` and digest as ``piece``."""

    def extract_pieces(text: Column) -> Column:
        return F.transform(
            "cuts",
            lambda cut: cut.withField(
                "text", substr(text, cut["start"] * width + 1, cut["size"] * width)
            ),
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            symbols = encode(batch["text"]).cast(batch["text"].type)
            yield batch.set_column(
                batch.schema.get_field_index("text"), "text", symbols
            )

    if encode:
        candidates = candidates.mapInArrow(encode_batches, candidates.schema)
    occurrences = candidates.select(
        TEXT_KEY, "copies", inline(let(col("text"), extract_pieces))
    )
    return occurrences.withColumn("piece", frames.digest(col("text")))


def _index_shard(pieces: pa.Table, width: int) -> tuple[Transform, pa.Table]:
    """Return the BWT of the pieces, plus their keys, sizes and copy counts in the transform's string order."""
    transform, order = Transform.of(
        *_raw_symbols(pieces["text"].combine_chunks(), width)
    )
    return transform, pieces.select(["piece", "size", "copies"]).take(order)


def _merge_bucket(pieces: pa.Table, width: int, window: int) -> pa.Table:
    """Index and merge a bucket's shards, returning the spans of each piece covered by runs of repeated windows."""
    shards = pieces["shard"].to_numpy()
    transforms, metadata = zip(
        *(
            _index_shard(pieces.filter(shards == shard), width)
            for shard in np.unique(shards)
        )
    )
    keys, sizes, copies = pa.concat_tables(metadata).columns
    string_ids, suffix_lengths = ShardMerge(transforms, window).repeated_suffixes(
        copies.to_numpy()
    )

    offsets = sizes_to_offsets(sizes.to_numpy() + 1)
    is_repeated = np.zeros(offsets[-1] + 1, bool)
    is_repeated[offsets[string_ids + 1] - suffix_lengths] = True
    run_starts, run_ends = (
        np.flatnonzero(is_repeated[:-1] != is_repeated[1:]).reshape(-1, 2).T
    )
    piece_ids = np.searchsorted(offsets, run_starts, side="right") - 1
    start = run_starts - offsets[piece_ids]
    end = run_ends - offsets[piece_ids] + window - 1
    return pa.table({"piece": keys.take(piece_ids), "start": start, "end": end})


def _indexed_repeats(
    pieces: DataFrame, width: int, window: int, n_buckets: int
) -> DataFrame:
    """Return the repeated spans of each distinct piece. Counting, indexing and merging share one shuffle and sort."""
    return (
        pieces.withColumn("bucket", pmod(xxhash64("anchor"), lit(n_buckets)))
        .repartition("bucket")
        .groupBy("bucket", "piece", "size")
        .agg(first("text").alias("text"), F.sum("copies").alias("copies"))
        .withColumn("shard", pmod(xxhash64("piece"), lit(_SHARDS_PER_BUCKET)))
        .groupBy("bucket")
        .applyInArrow(
            lambda bucket: _merge_bucket(bucket, width, window),
            "piece binary, start bigint, end bigint",
        )
    )


def _find_repeat_spans(
    candidates: DataFrame,
    encode: _Encoder,
    width: int,
    window: int,
    next_anchor_sizes: Sequence[int],
    bucket_bytes: int,
) -> DataFrame:
    """Return the repeated ``spans`` per text key, omitting texts with none. Each text counts ``copies`` times.

    An anchor's ``load`` is the byte size of its distinct pieces; its ``volume`` is the byte size of all occurrences.
    """
    occurrences = stage(_shared_pieces(candidates, encode, width))
    size_bytes = col("size") * width
    load = F.sum(size_bytes).alias("load")
    volume = F.sum(size_bytes * col("count")).alias("volume")
    anchor_stats = (
        occurrences.groupBy("anchor", "piece", "size")
        .count()
        .groupBy("anchor")
        .agg(load, volume)
    )
    hot_anchors, (total_load, max_load, max_volume) = save_and_observe(
        anchor_stats,
        lambda df: stage(df.filter(col("volume") > bucket_bytes).drop("volume")),
        array(F.sum("load"), F.max("load"), F.max("volume")),
    )

    pieces = occurrences.select("anchor", "piece", "size", "text", "copies")
    to_resegment = None
    if (max_volume or 0) > bucket_bytes:
        # Pre-aggregate duplicates for hot anchors to avoid shuffling them all to a single task.
        aggregated = pieces.join(hot_anchors, "anchor").groupBy(
            "anchor", "load", "piece", "size", "text"
        )
        aggregated = aggregated.agg(F.sum("copies").alias("copies"))
        if next_anchor_sizes and max_load > bucket_bytes:
            aggregated = stage(aggregated)
            is_oversized = col("load") > bucket_bytes
            to_resegment = aggregated.filter(is_oversized).select(
                col("piece").alias(TEXT_KEY), "text", "copies"
            )
            aggregated = aggregated.filter(~is_oversized)
        pieces = pieces.join(hot_anchors, "anchor", "anti").unionByName(
            aggregated.drop("load")
        )

    n_buckets = max(
        (total_load or 0) // bucket_bytes, 4 * parallelism(candidates.sparkSession)
    )
    piece_spans = stage(_indexed_repeats(pieces, width, window, n_buckets))
    if to_resegment is not None:
        to_resegment = _find_candidate_texts(
            to_resegment, None, width, window, next_anchor_sizes[0]
        )
        resegmented_spans = _find_repeat_spans(
            to_resegment, None, width, window, next_anchor_sizes[1:], bucket_bytes
        )
        piece_spans = piece_spans.union(
            resegmented_spans.select(TEXT_KEY, inline("spans"))
        )

    matches = (
        occurrences.select(TEXT_KEY, "piece", col("start").alias("offset"))
        .distinct()
        .join(piece_spans, "piece")
    )
    spans = collect_set(
        expr("struct(offset + start as start, offset + end as end)")
    ).alias("spans")
    return stage(
        matches.groupBy(TEXT_KEY)
        .agg(spans)
        .withColumn("spans", frames.merge_spans(col("spans")))
    )


def _anchor_sizes(window: int) -> list[int]:
    return sorted({max(1, round(window * fraction)) for fraction in _ANCHOR_SHARES})


def _prepare_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        text_key(), text_bytes().alias("text"), lit(1).cast("bigint").alias("copies")
    )


def _cuts_column_name(width: int, window: int) -> str:
    """Return a column name specific to the window and width, so cuts can't be reused with a different window."""
    return f"cuts_{window}x{width}"


def _repeated_strings(
    docs: DataFrame,
    encode: _Encoder,
    width: int,
    window: int,
    bucket_bytes: int,
    screened: bool,
) -> DataFrame:
    """Return the symbol ``spans`` covered by repeated windows, per text key."""
    anchor_size, *next_anchor_sizes = _anchor_sizes(window)
    if screened:
        cuts = col(_cuts_column_name(width, window))
        candidates = docs.filter(cuts.isNotNull()).select(
            TEXT_KEY, "text", "copies", cuts.alias("cuts")
        )
    else:
        candidates = _find_candidate_texts(
            _prepare_texts(docs), encode, width, window, anchor_size
        )
    return _find_repeat_spans(
        candidates, encode, width, window, next_anchor_sizes, bucket_bytes
    )


def _hash_words(texts: pa.Array) -> pa.Array:
    words = Words.split(texts, SPACED)
    buffers = [
        None,
        pa.py_buffer(words.bounds * _HASH_BYTES),
        pa.py_buffer(words.hashes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)


def _locate_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Convert ``spans`` from word offsets to byte offsets in ``text``."""
    for batch in slice_batches(batches):
        byte_spans = []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            in_word = np.frombuffer(
                b" " + text.translate(SPACED) + b" ", np.uint8
            ) != ord(" ")
            starts, ends = np.flatnonzero(in_word[:-1] != in_word[1:]).reshape(-1, 2).T
            byte_spans.append(
                [
                    {"start": starts[span["start"]], "end": ends[span["end"] - 1]}
                    for span in spans
                ]
            )
        yield pa.record_batch(
            {
                TEXT_KEY: batch[TEXT_KEY],
                "spans": pa.array(byte_spans, batch["spans"].type),
            }
        )


def find_repeat_candidates(
    docs: DataFrame, min_bytes: int, min_words: int
) -> DataFrame:
    """Return one row per document that may contain a repeat of ``min_bytes`` bytes or ``min_words`` words.

    Rows include ``text_key`` and binary ``text``. The other documents have no shared anchors, so
    dropping them doesn't affect the repeats found. Pass the result to ``remove_repeats`` or
    ``repeated_word_runs`` with ``screened=True`` and the same minimum lengths.
    """
    if min_bytes < 1 or min_words < 1:
        raise ValueError("min_bytes and min_words must be positive")
    texts = _prepare_texts(docs)

    def find_cuts(encode: _Encoder, width: int, window: int) -> DataFrame:
        cuts = _find_shared_cuts(texts, encode, width, window, _anchor_sizes(window)[0])
        return cuts.withColumnRenamed("cuts", _cuts_column_name(width, window))

    def build_candidates() -> DataFrame:
        shared_cuts = find_cuts(None, 1, min_bytes).join(
            find_cuts(_hash_words, _HASH_BYTES, min_words), TEXT_KEY, "full"
        )
        return lookup(texts, shared_cuts, TEXT_KEY, "inner")

    return frames.stage_result(docs.sparkSession, build_candidates)


def repeated_word_runs(
    docs: DataFrame,
    min_words: int,
    bucket_bytes: int = BUCKET_BYTES,
    *,
    screened: bool = False,
) -> DataFrame:
    """Find all words covered by a sequence of ``min_words`` words that repeats within or across texts.

    Returns one row per distinct matching text, with its ``text_key`` and the maximal runs as ``spans``
    of zero-based word offsets. See ``remove_repeats`` for word splitting and ``screened``.
    """
    if min_words < 1 or bucket_bytes < 1:
        raise ValueError("min_words and bucket_bytes must be positive")
    return frames.stage_result(
        docs.sparkSession,
        lambda: _repeated_strings(
            docs, _hash_words, _HASH_BYTES, min_words, bucket_bytes, screened
        ),
    )


def _repeated_words(
    candidates: DataFrame, n_words: int, bucket_bytes: int
) -> DataFrame:
    """Return the text key and byte ``spans`` of each candidate with a repeated sequence of ``n_words`` words."""
    word_spans = repeated_word_runs(candidates, n_words, bucket_bytes, screened=True)
    matched_texts = lookup(
        candidates.select(TEXT_KEY, "text"), word_spans, TEXT_KEY, "inner"
    )
    return matched_texts.mapInArrow(_locate_words, f"{TEXT_KEY} binary, spans {_SPANS}")


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted ``spans`` from ``text`` and concatenate the remaining bytes."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(text).cast("bigint"))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substr(text, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "")


def _align_to_char_boundary(text: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary from ``offset`` in the given direction."""
    candidate_offsets = array(*(offset + step * direction for step in range(4)))
    boundaries = F.filter(
        candidate_offsets,
        lambda pos: (pos <= 0)
        | ~substr(text, pos + 1, lit(1)).between(b"\x80", b"\xbf"),
    )
    return coalesce(get(boundaries, 0), offset)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    min_words: int | None = None,
    *,
    screened: bool = False,
) -> DataFrame:
    """Remove all bytes covered by a substring of ``min_bytes`` bytes that repeats within or across texts.

    If ``min_words`` is set, repeated sequences of that many words are also removed, regardless of byte
    length. Words are split on any run of whitespace and compared as 64-bit hashes.
    Set ``screened`` if ``docs`` is the output of ``find_repeat_candidates`` for the same minimum lengths.

    Adds ``removed_spans`` (maximal runs of repeated bytes), ``kept_bytes`` (exactly the remaining bytes)
    and ``kept_text`` (which also drops any character split by a span boundary). All occurrences are
    removed, including the first, so duplicate texts and rows lose all their text unless it is below
    the minimum length. Null and empty texts produce empty text. Long texts are indexed in pieces like
    any other. Output columns overwrite existing ones of the same name and don't depend on ``bucket_bytes``.
    """
    if min_bytes < 1 or bucket_bytes < 1 or (min_words is not None and min_words < 1):
        raise ValueError("min_bytes, bucket_bytes and min_words must be positive")
    if min_words is None:
        spans = _repeated_strings(docs, None, 1, min_bytes, bucket_bytes, screened)
    else:
        candidates = (
            docs if screened else find_repeat_candidates(docs, min_bytes, min_words)
        )
        word_repeat_spans = _repeated_words(candidates, min_words, bucket_bytes)
        spans = _repeated_strings(
            candidates, None, 1, min_bytes, bucket_bytes, screened=True
        )
        merged_spans = frames.merge_spans(flatten(collect_set("spans")))
        spans = stage(
            spans.union(word_repeat_spans)
            .groupBy(TEXT_KEY)
            .agg(merged_spans.alias("spans"))
        )
    removed_spans = col("removed_spans")

    def remove_char_aligned_spans(text: Column) -> Column:
        def align_span(span: Column) -> Column:
            start = _align_to_char_boundary(text, span["start"], -1)
            end = _align_to_char_boundary(text, span["end"], 1)
            return struct(start.alias("start"), end.alias("end"))

        return _remove_spans(text, F.transform(removed_spans, align_span))

    output_columns = {
        "kept_bytes": let(
            text_bytes(), lambda text: _remove_spans(text, removed_spans)
        ).cast("binary"),
        "kept_text": let(text_bytes(), remove_char_aligned_spans),
    }
    docs_with_spans = frames.join_on_text_key(
        docs, spans.withColumnRenamed("spans", "removed_spans")
    )
    return docs_with_spans.withColumn(
        "removed_spans", coalesce(removed_spans, array().cast(_SPANS))
    ).withColumns(output_columns)
