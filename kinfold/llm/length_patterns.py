"""Plan sequence packing from a length histogram (based on Krell et al., 2021).

A *pattern* lists the lengths packed into one sequence. All patterns of up to three lengths that fill a sequence
exactly are enumerated, and non-negative least squares finds the repeat counts that best match the histogram.
The repeat counts are rounded, and the remaining chunks are packed with best-fit decreasing.

Time and memory depend on the sequence length, not on the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

# Patterns use only the lengths that account for the most tokens. This limit yields at most 700,000 patterns.
MAX_PATTERN_LENGTHS = 2048
FIT_ITERATIONS = 100
# Triples far outnumber pairs, so with uniform initial weights they use up the short chunks needed to pair long ones.
PAIR_INITIAL_WEIGHT = 1e5


class PackingPattern(NamedTuple):
    """A group of `repeats` sequences with the same `contents`, as (length, copies) pairs, and `room` unused tokens."""

    contents: tuple[tuple[int, int], ...]
    repeats: int
    room: int


def plan_sequences(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Return packing patterns with exactly one slot per chunk in `histogram`, which maps length to count."""
    counts = np.zeros(max_length + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    patterns = enumerate_full_patterns(counts)
    fitted, residual = _round_repeats(patterns, fit_repeats(patterns, counts), counts)
    return fitted + best_fit_decreasing(residual)


def enumerate_full_patterns(counts: np.ndarray) -> np.ndarray:
    """Return one column per triple of observed lengths that fills a sequence, longest first. 0 marks an unused slot."""
    token_counts = counts * np.arange(len(counts))
    top_lengths = np.argsort(-token_counts, kind="stable")[:MAX_PATTERN_LENGTHS]
    lengths = np.union1d(top_lengths[token_counts[top_lengths] > 0], [0]).astype(
        np.int32
    )[::-1]
    first, second = np.meshgrid(lengths, lengths, indexing="ij", copy=False)
    third = len(counts) - 1 - first - second
    is_descending = (first >= second) & (second >= third) & (third >= 0)
    patterns = np.array(
        [first[is_descending], second[is_descending], third[is_descending]], np.intp
    )
    return np.ascontiguousarray(patterns[:, np.isin(patterns[2], lengths)])


def fit_repeats(
    patterns: np.ndarray, counts: np.ndarray, iterations: int = FIT_ITERATIONS
) -> np.ndarray:
    """Fit non-negative repeat counts that minimize the sum of `(slots - count) ** 2 / count` over all lengths.

    Dividing by the count stops frequent lengths from dominating the fit. All coefficients are non-negative, so
    multiplicative updates converge to the solution (Daube-Witherspoon and Muehllehner, 1986) without a dense matrix.
    """
    weights = 1 / np.maximum(counts, 1)
    targets = (weights * counts)[patterns].sum(axis=0)
    repeats = np.where(patterns[2] == 0, PAIR_INITIAL_WEIGHT, 1)
    for _ in range(iterations):
        repeats *= targets / (
            weights * count_slots_by_length(patterns, repeats, len(counts))
        )[patterns].sum(axis=0)
    return repeats


def count_slots_by_length(
    patterns: np.ndarray, repeats: np.ndarray, n_lengths: int
) -> np.ndarray:
    """Return the number of slots of each length that the repeated patterns provide."""
    slots = sum(np.bincount(lengths, repeats, n_lengths) for lengths in patterns)
    slots[0] = 0
    return slots


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Pack each chunk, longest first, into the fullest sequence it fits in. Identical sequences are filled in bulk."""
    capacity_key = attrgetter("room")
    # Sorted by remaining capacity. The last entry is a sentinel with more empty sequences than can ever be used.
    patterns = [PackingPattern((), int(counts.sum()) + 1, len(counts) - 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            best_fit = patterns.pop(bisect_left(patterns, length, key=capacity_key))
            copies = min(best_fit.room // length, remaining)
            n_filled = min(best_fit.repeats, remaining // copies)
            remaining -= n_filled * copies
            extended = PackingPattern(
                (*best_fit.contents, (length, copies)),
                n_filled,
                best_fit.room - copies * length,
            )
            insort(patterns, extended, key=capacity_key)
            if n_filled < best_fit.repeats:
                insort(
                    patterns,
                    best_fit._replace(repeats=best_fit.repeats - n_filled),
                    key=capacity_key,
                )
    return patterns[:-1]


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, counts: np.ndarray
) -> tuple[list[PackingPattern], np.ndarray]:
    """Round repeats to integers without exceeding `counts`, and return the patterns and the residual counts.

    The fit gives small fractional repeats to many patterns, so each pattern's rounding error is carried to the next.
    """
    usage_ratio = count_slots_by_length(patterns, repeats, len(counts)) / np.maximum(
        counts, 1
    )
    feasible_repeats = repeats / usage_ratio[patterns].max(axis=0, initial=1)
    rounded = np.diff(np.rint(np.cumsum(feasible_repeats)), prepend=0).astype(np.int64)
    fitted, residual = [], counts.tolist()
    for lengths, requested in zip(
        patterns.T[rounded > 0].tolist(), rounded[rounded > 0].tolist(), strict=True
    ):
        contents = tuple(Counter(filter(None, lengths)).items())
        if allocated := min(
            requested, *(residual[length] // copies for length, copies in contents)
        ):
            fitted.append(PackingPattern(contents, allocated, 0))
            for length, copies in contents:
                residual[length] -= allocated * copies
    return fitted, np.array(residual)
