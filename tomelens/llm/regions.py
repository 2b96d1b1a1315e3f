"""Initial region assignment for the Jaccard join, using prefix filtering to select pivots.

Almost all texts are at distance 1 from each other, so a pivot sampled from the whole corpus is
uninformative. However, two similar sets must share a shingle in their prefixes (their few rarest
shingles). For each prefix shingle, one text containing it is selected as a pivot, and each set is
assigned to the regions of its shingles' pivots. Near duplicates mostly share a single pivot, and a
text with enough unique shingles is not assigned to any region.

Shingles are counted over all texts. They are shuffled from text blocks to hash buckets and back as
packed arrays, four bytes each. A hash collision only overestimates a shingle's frequency.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from tomelens.llm.frames import TEXT_KEY, stage, text_bytes, text_key
from tomelens.llm.words import (
    SPACED_LOWER,
    Words,
    sizes_to_offsets,
    offsets_to_segment_ids,
    raw_bytes,
    slice_batches,
)
from tomelens.operators.relational import lookup
from tomelens.session import parallelism
from tomelens.storage import save_and_observe

_BLOCK_BYTES = 4 * 2**20
_TEXT_BYTES_PER_BUCKET = 8 * 2**20
_TOKEN_COUNT_SCHEMA = "block bigint, bucket bigint, tokens binary, counts binary"
_PASSTHROUGH_COLUMNS = (TEXT_KEY, "node", "first_id", "copies")
_PROFILE_TYPE = pa.struct(
    {
        "shingles": pa.binary(),
        "novelty": pa.float64(),
        "rarest": pa.list_(pa.int64()),
        "n_nominating": pa.int64(),
    }
)


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive offsets into one binary element."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = raw_bytes(packed.combine_chunks())
    return data.view(np.uint32), offsets // 4


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, and the per-text offsets."""
    shingles, offsets = Words.split(texts, SPACED_LOWER).shingles(shingle_words)
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]


def _tokens(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Encode each shingle as a token by replacing its high 32 bits with its bucket id."""
    return (shingles >> 32) % n_buckets << 32 | shingles & 0xFFFFFFFF


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct text with a unique ``node``, its smallest id, its row count and a size-bounded ``block``."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _BLOCK_BYTES):
            yield batch.append_column("block", pa.repeat(batch["node"][0], len(batch)))

    texts = (
        docs.groupBy(text_bytes().alias("text"))
        .agg(
            F.min(col("doc_id").cast("bigint")).alias("first_id"),
            count("*").alias("copies"),
        )
        .select("*", text_key(), monotonically_increasing_id().alias("node"))
    )
    return texts.mapInArrow(
        assign_blocks, f"{texts.schema.toNullable().toDDL()}, block bigint"
    )


def _count_block_tokens(
    texts: DataFrame, shingle_words: int, n_buckets: int
) -> DataFrame:
    """Return the distinct tokens per block and bucket, with their document frequencies within the block."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pc.run_end_encode(batch["block"])
            ends = runs.run_ends.to_pylist()
            for block, start, end in zip(runs.values, [0, *ends], ends):
                shingles, _ = _shingle_sets(batch["text"][start:end], shingle_words)
                tokens, counts = np.unique(
                    _tokens(shingles, n_buckets), return_counts=True
                )
                buckets, sizes = np.unique(tokens >> 32, return_counts=True)
                packed = [
                    _pack(values.astype(np.uint32), sizes_to_offsets(sizes))
                    for values in (tokens, counts)
                ]
                names = ["block", "bucket", "tokens", "counts"]
                yield pa.record_batch(
                    [pa.repeat(block, len(buckets)), buckets, *packed], names
                )

    return texts.select("block", "text").mapInArrow(count_tokens, _TOKEN_COUNT_SCHEMA)


def _shared_tokens(tallies: pa.Table) -> pa.Table:
    """Replace a bucket's per-block token counts with global counts, dropping tokens that occur only once."""
    (tokens, offsets), (counts, _) = _unpack(tallies["tokens"]), _unpack(
        tallies["counts"]
    )
    token_indices = pa.array(tokens).dictionary_encode().indices.to_numpy()
    totals = np.minimum(np.bincount(token_indices, counts), 2**32 - 1).astype(
        np.uint32
    )[token_indices]
    is_shared = totals > 1
    packed = [
        _pack(values[is_shared], sizes_to_offsets(is_shared)[offsets])
        for values in (tokens, totals)
    ]
    return (
        tallies.select(["block", "bucket"])
        .append_column("tokens", packed[0])
        .append_column("counts", packed[1])
    )


def _profile_block(
    texts: pa.Table,
    shared_counts: pa.Table,
    shingle_words: int,
    n_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    shingles, offsets = _shingle_sets(texts["text"].combine_chunks(), shingle_words)
    (tokens, token_offsets), (totals, _) = _unpack(shared_counts["tokens"]), _unpack(
        shared_counts["counts"]
    )
    tokens = (
        shared_counts["bucket"].to_numpy()[offsets_to_segment_ids(token_offsets)] << 32
        | tokens
    )
    counts = np.append(totals, 1)[
        pc.index_in(_tokens(shingles, n_buckets), pa.array(tokens))
        .fill_null(-1)
        .to_numpy()
    ]

    def build_profile(start: int, end: int, n_unshared: int) -> dict | None:
        size = end - start
        prefix_length = size - math.ceil(size * threshold) + 1
        if not size or n_unshared >= prefix_length:
            return None
        text_shingles = shingles[start:end]
        frequencies = counts[start:end]
        return {
            "shingles": text_shingles.tobytes(),
            "novelty": np.mean(1 / frequencies),
            "rarest": text_shingles[
                np.argsort(frequencies, kind="stable")[n_unshared:prefix_length]
            ],
            "n_nominating": size
            - math.ceil(size * 2 * threshold / (1 + threshold))
            + 1
            - n_unshared,
        }

    n_unshared = np.diff(sizes_to_offsets(counts == 1)[offsets])
    profiles = pa.array(
        list(
            map(
                build_profile,
                offsets[:-1].tolist(),
                offsets[1:].tolist(),
                n_unshared.tolist(),
            )
        ),
        _PROFILE_TYPE,
    )
    return (
        texts.select(_PASSTHROUGH_COLUMNS)
        .append_column("n_shingles", [np.diff(offsets)])
        .append_column("profile", profiles)
    )


def profile_texts(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Stage one row per distinct text with its key, ``node``, ``first_id``, ``copies``, ``n_shingles`` and ``profile``.

    The profile is null if the text cannot match any other. Otherwise it holds the packed ``shingles``, their
    mean inverse frequency as ``novelty``, and the ``rarest`` shingles that also occur in other texts. In a
    similar pair, one of the smaller set's first ``n_nominating`` rarest shingles is in the larger set's ``rarest``.
    """
    texts, total_bytes = save_and_observe(
        _deduplicate_texts(docs), stage, F.sum(length("text"))
    )
    n_buckets = max(
        (total_bytes or 0) // _TEXT_BYTES_PER_BUCKET, 4 * parallelism(docs.sparkSession)
    )
    shared_counts = stage(
        _count_block_tokens(texts, shingle_words, n_buckets)
        .groupBy("bucket")
        .applyInArrow(_shared_tokens, _TOKEN_COUNT_SCHEMA)
    )
    schema = (
        f"{TEXT_KEY} binary, node bigint, first_id bigint, copies bigint, n_shingles bigint, "
        "profile struct<shingles:binary,novelty:double,rarest:array<bigint>,n_nominating:bigint>"
    )
    blocks = texts.groupBy("block").cogroup(shared_counts.groupBy("block"))
    return stage(
        blocks.applyInArrow(
            lambda block, counts: _profile_block(
                block, counts, shingle_words, n_buckets, threshold
            ),
            schema,
        )
    )


def assign_initial_regions(profiles: DataFrame) -> DataFrame:
    """Return ``region``, ``node``, ``shingles`` and ``novelty`` rows such that every similar pair shares a region."""
    postings = profiles.select(
        "node", "profile.novelty", "profile.n_nominating", posexplode("profile.rarest")
    )
    postings = postings.withColumnRenamed("col", "shingle")
    pivot_candidate = when(col("pos") < col("n_nominating"), struct("novelty", "node"))
    pivots = (
        postings.groupBy("shingle")
        .agg(
            F.min(pivot_candidate)["node"].cast("string").alias("region"),
            count("*").alias("holders"),
        )
        .filter("holders > 1 and region is not null")
    )
    memberships = (
        lookup(postings, pivots, "shingle", "inner").select("region", "node").distinct()
    )
    shingle_sets = profiles.filter("profile is not null").select(
        "node", "profile.shingles", "profile.novelty"
    )
    return memberships.join(shingle_sets, "node")
