"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles with their offsets. A document span that
meets the containment threshold must contain one of the window's rarest shingles (its prefix), so
only those are joined to the corpus. Length and position filters prune the candidates: the window
must fit in the document on both sides of the shingle. Containment is then verified on the words.

The corpus is scanned twice, to count shingles and to find prefixes. In both scans a bounded-size
Bloom filter keeps irrelevant shingles out of the shuffle, so the benchmark can be any size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tomelens.llm import frames
from tomelens.llm.bloom import BloomFilter
from tomelens.llm.frames import TEXT_KEY, stage, text_bytes, text_key
from tomelens.llm.words import (
    ALPHANUMERIC_LOWER,
    Words,
    to_list_array,
    sizes_to_offsets,
    map_text_slices,
    concat_ranges,
    slice_batches,
)
from tomelens.operators.relational import lookup

_SHINGLE_HITS_PER_BATCH = 20_000


@dataclass(frozen=True)
class MatchConfig:
    """A window of ``window_words`` matches if at least a ``containment`` fraction of its shingles match by position.

    A containment of 1 requires all words to be equal; lower values also match reworded passages.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "shingles must fit into a window, and containment must be above 0 and at most 1"
            )

    def needed(self, n_shingles: Column) -> Column:
        return greatest(
            ceil(F.round(n_shingles * self.containment, 9)).cast("int"), lit(1)
        )


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per sliding window of each item: ``item_id``, ``words``, ``shingles`` and a ``window`` hash."""

    def tokenize(texts: pa.Array) -> dict[str, pa.Array]:
        words = Words.split(texts, ALPHANUMERIC_LOWER)
        shingles = words.shingles(config.shingle_words)
        return {
            "words": to_list_array(words.values, words.bounds),
            "shingles": to_list_array(*shingles),
        }

    def slice_window(start: Column) -> Column:
        shingles = F.slice(
            "item.shingles", start, config.window_words - config.shingle_words + 1
        )
        return struct(
            F.slice("item.words", start, config.window_words).alias("words"),
            shingles.alias("shingles"),
        )

    starts = sequence(
        lit(1), greatest(size("item.words") - config.window_words + 1, lit(1))
    )
    return (
        benchmark.select(
            "item_id",
            map_text_slices(
                tokenize, "words array<binary>, shingles array<bigint>"
            ).alias("item"),
        )
        .select("item_id", inline(transform(starts, slice_window)))
        .filter(size("words") > 0)
        .withColumn(
            "window", frames.digest(array_join(col("words").cast("array<string>"), " "))
        )
    )


def _count_shingles(
    texts: DataFrame, bloom_filter: BloomFilter, widths: Sequence[int]
) -> DataFrame:
    """Count the corpus occurrences of each ``shingle`` that passes the Bloom filter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.split(batch["text"], ALPHANUMERIC_LOWER)
            for width in widths:
                shingles, _ = words.shingles(width)
                value_counts = np.unique(
                    shingles[bloom_filter.passing(shingles)], return_counts=True
                )
                yield pa.record_batch(list(value_counts), ["shingle", "frequency"])

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "shingle bigint, frequency bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    window_shingles: DataFrame, frequencies: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match contains one, then drop those not in the corpus."""
    ranked = sort_array(collect_list(struct("frequency", "shingle", "offset")))
    return (
        lookup(window_shingles, frequencies, "shingle")
        .groupBy("window", "words")
        .agg(ranked.alias("ranked"), count("*").cast("int").alias("n_shingles"))
        .withColumn("needed", config.needed(col("n_shingles")))
        .selectExpr(
            "window",
            "words",
            "n_shingles",
            "needed",
            "inline(slice(ranked, 1, n_shingles - needed + 1))",
        )
        .filter("frequency > 0")
    )


def _find_shingle_hits(
    texts: DataFrame,
    bloom_filter: BloomFilter,
    widths: Sequence[int],
    window_words: int,
) -> DataFrame:
    """Return one row per text with ``n_words``, plus one per Bloom filter hit, described by the ``seen`` struct.

    A hit has the shingle's ``position`` and its ``context``: the surrounding words, starting at word index ``first``.
    """
    hit_type = pa.struct(
        {
            "shingle": pa.int64(),
            "position": pa.int32(),
            "first": pa.int32(),
            "context": pa.list_(pa.binary()),
        }
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.split(batch["text"], ALPHANUMERIC_LOWER)
            yield pa.record_batch(
                {
                    TEXT_KEY: batch[TEXT_KEY],
                    "n_words": words.counts,
                    "seen": pa.nulls(len(batch), hit_type),
                }
            )
            for width in widths:
                shingles, bounds = words.shingles(width)
                hit_indices = bloom_filter.passing(shingles)
                for chunk in np.array_split(
                    hit_indices, len(hit_indices) // _SHINGLE_HITS_PER_BATCH + 1
                ):
                    text_idx = np.searchsorted(bounds, chunk, side="right") - 1
                    positions = chunk - bounds[text_idx]
                    n_words = words.counts[text_idx]
                    context_starts = np.maximum(positions - window_words + 1, 0)
                    sizes = (
                        np.minimum(positions + window_words, n_words) - context_starts
                    )
                    context = to_list_array(
                        words.values.take(
                            concat_ranges(
                                words.bounds[text_idx] + context_starts, sizes
                            )
                        ),
                        sizes_to_offsets(sizes),
                    )
                    hits = pa.StructArray.from_arrays(
                        [shingles[chunk], positions, context_starts, context],
                        hit_type.names,
                    )
                    yield pa.record_batch(
                        {
                            TEXT_KEY: batch[TEXT_KEY].take(text_idx),
                            "n_words": n_words,
                            "seen": hits.cast(hit_type),
                        }
                    )

    hit_schema = "struct<shingle:bigint,position:int,first:int,context:array<binary>>"
    return texts.mapInArrow(
        scan_partition, f"{TEXT_KEY} binary, n_words bigint, seen {hit_schema}"
    )


def _find_window_matches(
    shingle_hits: DataFrame, prefixes: DataFrame, shingle_words: int
) -> DataFrame:
    """Verify candidate matches and return each word ``span`` where a ``window`` occurs in a text."""

    def count_matching_shingles(word_matches: Column) -> Column:
        offsets = sequence(lit(1), "n_shingles")
        return size(
            F.filter(
                offsets,
                lambda offset: array_min(F.slice(word_matches, offset, shingle_words)),
            )
        )

    start = col("position") - col("offset")
    end = start + size("words")
    in_bounds = (start >= 0) & (end <= col("n_words"))
    candidate_words = F.slice("context", start - col("first") + 1, size("words"))
    overlap = frames.let(
        zip_with(candidate_words, "words", lambda actual, expected: actual == expected),
        count_matching_shingles,
    )
    return (
        shingle_hits.select(TEXT_KEY, "n_words", "seen.*")
        .join(prefixes, "shingle")
        .filter(when(in_bounds, overlap >= col("needed")))
        .select(
            TEXT_KEY,
            "window",
            struct(start.alias("start"), end.alias("end")).alias("span"),
        )
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    texts = docs.select(text_key(), text_bytes().alias("text"))
    windows = stage(_item_windows(benchmark, config).distinct())
    width = least(size("words"), lit(config.shingle_words))
    widths = [row[0] for row in windows.select(width).distinct().collect()]

    window_shingles = windows.drop("item_id").distinct()
    window_shingles = window_shingles.select(
        "window", "words", posexplode("shingles").alias("offset", "shingle")
    )
    benchmark_filter = BloomFilter.build(
        windows.select(explode("shingles").alias("shingle")), col("shingle")
    )
    prefixes = stage(
        _select_prefix_shingles(
            window_shingles, _count_shingles(texts, benchmark_filter, widths), config
        )
    )
    shingle_hits = stage(
        _find_shingle_hits(
            texts,
            BloomFilter.build(prefixes, col("shingle")),
            widths,
            config.window_words,
        )
    )

    matches = _find_window_matches(shingle_hits, prefixes, config.shingle_words).join(
        windows.select("window", "item_id"), "window"
    )
    return (
        shingle_hits.filter("seen is null")
        .select(TEXT_KEY, "n_words")
        .unionByName(matches, allowMissingColumns=True)
        .groupBy(TEXT_KEY)
        .agg(
            F.max("n_words").alias("n_words"),
            collect_set("span").alias("hit_spans"),
            sort_array(collect_set("item_id")).alias("items"),
        )
        .withColumn("hit_spans", frames.merge_spans(col("hit_spans")))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (merged, zero-based spans of matched words) and ``items`` (matched item ids).

    ``benchmark`` has ``item_id`` and ``text``. Matching ignores ASCII case and punctuation. An item
    shorter than a window is treated as one window. Null and empty texts never match on either side.
    Items with a null id can match but aren't listed, and duplicate ids are listed once. Duplicate
    documents get identical results. Output columns overwrite existing columns of the same name.
    """
    return frames.join_on_text_key(
        docs, _compute_contamination(docs, benchmark, config)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a match, leaving the columns unchanged."""
    return frames.anti_join_on_text_key(
        docs,
        _compute_contamination(docs, benchmark, config).filter(size("hit_spans") > 0),
    )
