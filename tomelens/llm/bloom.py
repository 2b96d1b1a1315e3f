"""A blocked Bloom filter of 64-bit hashes, built by Spark and probed inside tasks.

Each hash selects one 32-byte block and sets one bit in each of its eight lanes, so a probe reads a
single cache line. The filter never exceeds ``max_bytes``: additional keys only raise the false
positive rate, and matches must always be confirmed with an exact join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, shiftrightunsigned

MAX_FILTER_BYTES = 64 * 2**20

_LANES = 8
_BLOCK_BYTES = 4 * _LANES
_KEYS_PER_BLOCK = 16
# Each lane uses five of the hash's low bits; the remaining high bits select the block.
_LANE_BITS = 5
_BLOCK_SHIFT = _LANES * _LANE_BITS


@dataclass(frozen=True)
class BloomFilter:
    blocks: Broadcast

    @classmethod
    def build(
        cls, df: DataFrame, key_hash: Column, max_bytes: int = MAX_FILTER_BYTES
    ) -> "BloomFilter":
        """Build a filter with about 0.1% false positives if ``max_bytes`` allows two bytes per row. Scans ``df`` twice."""
        num_blocks = max(
            1, min(df.count() // _KEYS_PER_BLOCK + 1, max_bytes // _BLOCK_BYTES)
        )
        lane_masks = (
            expr(
                f"bit_or(shiftleft(1, int(shiftright(hash, {lane * _LANE_BITS}) & 31)))"
            ).alias(f"lane_{lane}")
            for lane in range(_LANES)
        )
        block_id = shiftrightunsigned("hash", _BLOCK_SHIFT) % num_blocks
        nonempty_blocks = (
            df.select(key_hash.alias("hash"))
            .groupBy(block_id.alias("block"))
            .agg(*lane_masks)
            .toArrow()
        )
        blocks = np.zeros((num_blocks, _LANES), np.int32)
        for lane in range(_LANES):
            blocks[nonempty_blocks["block"].to_numpy(), lane] = nonempty_blocks[
                f"lane_{lane}"
            ].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(blocks))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the filter."""
        blocks = self.blocks.value
        block_ids = (hashes.view(np.uint64) >> np.uint64(_BLOCK_SHIFT)).astype(
            np.int32
        ) % len(blocks)
        candidate_indices = np.arange(len(hashes))
        for lane in range(_LANES):
            is_set = (
                blocks[block_ids, lane] >> (hashes >> lane * _LANE_BITS & 31) & 1
            ).astype(bool)
            candidate_indices = candidate_indices[is_set]
            block_ids = block_ids[is_set]
            hashes = hashes[is_set]
        return candidate_indices

    def may_contain(self, key_hash: Column) -> Column:
        @arrow_udf("boolean")
        def probe_filter(hashes: pa.Array) -> pa.Array:
            is_candidate = np.zeros(len(hashes), bool)
            is_candidate[self.passing(hashes.to_numpy())] = True
            return pa.array(is_candidate)

        return probe_filter(key_hash)
