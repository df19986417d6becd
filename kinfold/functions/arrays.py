"""NumPy equivalents of distinct, join and group-by minimum, for data local to a single task."""

import numpy as np
import pyarrow.compute as pc

_LOW_32_BITS_MASK = 2**32 - 1


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, which is bijective."""
    hashed = values.view(np.uint64) + 0x9E3779B97F4A7C15
    hashed = (hashed ^ hashed >> 30) * 0xBF58476D1CE4E5B9
    hashed = (hashed ^ hashed >> 27) * 0x94D049BB133111EB
    return (hashed ^ hashed >> 31).view(np.int64)


def pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack each pair of array indices into a single integer, preserving sort order."""
    return first << 32 | second


def unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `pack_pairs` into two index arrays."""
    return pairs >> 32, pairs & _LOW_32_BITS_MASK


def count_distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct index pairs in ascending order, with their counts."""
    pairs, counts = np.unique(pack_pairs(first, second), return_counts=True)
    return *unpack_pairs(pairs), counts


def sums(group_ids: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Return the exact integer sum of `values` per group. Group ids are zero-based."""
    totals = np.zeros(n_groups, np.int64)
    np.add.at(totals, group_ids, values)
    return totals


def least(group_ids: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the indices of the rows that rank first in each group by the integer `sort_keys`, including ties.

    Group ids are zero-based.
    """
    row_indices = np.arange(len(group_ids))
    for key in sort_keys:
        values = key[row_indices]
        group_min = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(group_min, group_ids, values)
        min_indices = np.flatnonzero(values == group_min[group_ids])
        row_indices = row_indices[min_indices]
        group_ids = group_ids[min_indices]
    return row_indices


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of (range id, index), with one entry per index in each range."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + lengths - np.cumsum(lengths))[range_ids],
    )


def find_indices(values: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in `values`, or -1 if not found. `values` must be distinct."""
    return (
        pc.index_in(lookup_keys, pc.cast(values, "int64"))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def find_indices_sorted(values: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Like `find_indices`, but use binary search instead of a hash table. `values` must be in ascending order."""
    if not len(values):
        return np.full(len(lookup_keys), -1)
    indices = np.searchsorted(values[:-1], lookup_keys)
    return np.where(values[indices] == lookup_keys, indices, -1)
