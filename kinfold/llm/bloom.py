"""Detect candidate duplicate hashes with a pair of Bloom filters.

Each hash sets a few bits of one word in the *once* filter. Any bit that was already set is also set in the
*twice* filter. A duplicate hash therefore always has all its bits set in *twice*, while a unique hash rarely
does. Filter pairs can be merged in any order, giving the same result as adding all hashes to a single pair.

The filters for a large corpus do not fit on one machine, so they are sharded by hash range and never moved.
Instead, hashes are shuffled to their shard in packed arrays, at eight bytes each, and only candidates are returned.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kinfold.llm.batches import split_binary, flatten_binary

BITS_PER_HASH = 3
# With 64-bit words, this gives a false positive rate of about 1%.
HASHES_PER_WORD = 4

_HASH_BATCH_SIZE = 2**20


class DuplicateBloomFilters:
    """The *once* and *twice* Bloom filters, each made of `n_words` 64-bit words."""

    def __init__(self, n_words: int):
        self.once = np.zeros(n_words, np.uint64)
        self.twice = np.zeros(n_words, np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        """Add 64-bit hashes to the filters."""
        word_indices, masks = _word_indices_and_masks(hashes, len(self.once))
        for bit in np.uint64(1) << np.arange(64, dtype=np.uint64):
            unique_indices, counts = np.unique(
                word_indices[masks & bit != 0], return_counts=True
            )
            self.merge(unique_indices, bit, bit * (counts > 1))

    def merge(
        self, word_indices: np.ndarray, once: np.ndarray, twice: np.ndarray
    ) -> None:
        """Merge in the bits of another filter pair at `word_indices`, which must be distinct."""
        self.twice[word_indices] |= twice | (self.once[word_indices] & once)
        self.once[word_indices] |= once


def may_be_duplicate(twice: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that test positive in the *twice* filter."""
    word_indices, masks = _word_indices_and_masks(hashes, len(twice))
    return twice[word_indices] & masks == masks


def find_candidate_duplicates(
    df: DataFrame,
    hash_fn: Callable[[pa.Table], np.ndarray],
    n_hashes: int,
    max_bytes: int,
) -> DataFrame:
    """Return (part, hashes) rows with the packed hashes of each `part` that may occur more than once in `df`.

    Uses enough shards to hold `n_hashes` in filters of `max_bytes` each, and at least one per shuffle partition.
    Each part emits a given hash at most twice, so a hot key does not overload its shard.
    """
    n_words = n_hashes // HASHES_PER_WORD + 1
    n_shards = max(
        math.ceil(8 * n_words / max_bytes),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def shard_hashes(part: pa.Table) -> pa.Table:
        unique_hashes, counts = np.unique(hash_fn(part), return_counts=True)
        hashes = np.repeat(unique_hashes, np.minimum(counts, 2))
        shards, starts = np.unique((hashes >> 32) * n_shards >> 32, return_index=True)
        packed = _pack_hashes(hashes, np.append(starts, len(hashes)))
        return pa.table(
            {
                "part": pa.repeat(part["part"][0], len(shards)),
                "shard": shards.astype(np.int64),
                **packed,
            }
        )

    def probe_shard(shard: pa.Table) -> pa.Table:
        packed, offsets = flatten_binary(shard["hashes"].combine_chunks())
        hashes = np.frombuffer(packed, "<u8")
        filters = DuplicateBloomFilters(math.ceil(n_words / n_shards))
        batches = np.array_split(hashes, math.ceil(len(hashes) / _HASH_BATCH_SIZE))
        for batch in batches:
            filters.add(batch)
        candidates = np.flatnonzero(
            np.concatenate(
                [may_be_duplicate(filters.twice, batch) for batch in batches]
            )
        )
        bounds = np.searchsorted(candidates, offsets // 8)
        return pa.table(
            {"part": shard["part"], **_pack_hashes(hashes[candidates], bounds)}
        ).filter(np.diff(bounds) > 0)

    sharded = df.groupBy("part").applyInArrow(
        shard_hashes, "part bigint, shard bigint, hashes binary"
    )
    return (
        sharded.repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(probe_shard, "part bigint, hashes binary")
    )


def _pack_hashes(hashes: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    return {"hashes": split_binary(hashes.tobytes(), 8 * bounds).cast(pa.binary())}


def _word_indices_and_masks(
    hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and its bitmask within that word."""
    bits = [
        np.uint64(1) << (hashes >> np.uint64(6 * index) & np.uint64(63))
        for index in range(BITS_PER_HASH)
    ]
    return (hashes >> np.uint64(6 * BITS_PER_HASH)) % np.uint64(
        n_words
    ), np.bitwise_or.reduce(bits)
