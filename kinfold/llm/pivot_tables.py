"""Find near-duplicate 64-bit fingerprints by Hamming distance, using pivot-based filtering.

A *pivot table* stores each fingerprint's Hamming distance to a set of reference fingerprints (pivots). By the
triangle inequality, two rows differ in any column by at most the distance between their fingerprints. The largest
column difference is therefore a lower bound that prunes pairs, and only the remaining candidates are verified.

The table also determines the partitioning. Half of the pivots form a chain in which each flips two new bits of
the previous one. The delta between two adjacent columns depends only on those two bits, so a pair at distance d
differs in at most d deltas. By the pigeonhole principle, it matches on at least one of d + 1 bands of the chain.
Rows that match on a band form a *cell*. Oversized cells are split recursively using tables with different
pivots, and finally tiled. Every pair within the distance threshold always shares at least one cell.
"""

import random
from collections.abc import Iterator
from itertools import accumulate, count, pairwise
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kinfold.plans.joins import broadcast_if_small, join_skewed, union_by_name
from kinfold.plans.snapshots import Snapshot, snapshot, temporary_snapshots

CHAIN_STEPS = 32
FREE_REFERENCES = 31

MAX_CELL_SIZE = 1024
# At distance 3, four tables are enough to split a trillion unrelated fingerprints into cells of MAX_CELL_SIZE.
MAX_TABLES = 4


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> Snapshot:
    """Return (src, dst) edges whose connected components equal those of all pairs within `max_distance` bits.

    `fingerprints` must have one row per distinct `fingerprint`. Each task reduces its verified pairs to a
    spanning forest, so the edge count for a dense cluster of near duplicates is linear in its size, not quadratic.
    """
    if not 0 <= max_distance < CHAIN_STEPS:
        raise ValueError(f"max_distance must be from 0 to {CHAIN_STEPS - 1}")
    with temporary_snapshots() as retain:
        cells = (
            _partition_into_cells(fingerprints, max_distance)
            .repartition("cell")
            .sortWithinPartitions("cell")
        )
        edges = cells.mapInArrow(
            lambda batches: _link_cells(batches, max_distance), "src bigint, dst bigint"
        )
        return retain(snapshot(edges.distinct()))


def reference_fingerprints(table_index: int) -> np.ndarray:
    """Generate the pivots for one table: a chain of `CHAIN_STEPS` steps, followed by independent random pivots."""
    rng = random.Random(table_index)
    bits = rng.sample(range(64), 64)
    flip_masks = (
        1 << first | 1 << second
        for first, second in zip(bits[::2], bits[1::2], strict=True)
    )
    chain = accumulate(flip_masks, xor, initial=rng.getrandbits(64))
    return np.array(
        [*chain, *(rng.getrandbits(64) for _ in range(FREE_REFERENCES))], np.uint64
    )


def _partition_into_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (cell, fingerprint) rows where every near pair shares a cell and no cell far exceeds `MAX_CELL_SIZE`."""
    members = fingerprints.selectExpr("0L AS cell", "fingerprint")
    finalized = []
    for table_index in range(MAX_TABLES):
        assigned = _split_cells(members, table_index, max_distance)
        oversized = snapshot(
            assigned.groupBy("cell")
            .agg(F.count("*").alias("size"))
            .filter(col("size") > MAX_CELL_SIZE)
        )
        if not oversized.rows:
            return union_by_name([*finalized, assigned])
        with_sizes = snapshot(
            join_skewed(
                assigned,
                broadcast_if_small(oversized.df, oversized.rows),
                "cell",
                "left",
            )
        ).df
        finalized.append(with_sizes.filter("size IS NULL").drop("size"))
        members = with_sizes.filter("size IS NOT NULL")
    return union_by_name([*finalized, _tile_cells(members)])


def _split_cells(members: DataFrame, table_index: int, max_distance: int) -> DataFrame:
    chain = (
        reference_fingerprints(table_index)[: CHAIN_STEPS + 1].view(np.int64).tolist()
    )
    columns = [f"distance_{index}" for index in range(len(chain))]
    distances = (
        f"bit_count(fingerprint ^ {pivot}L) AS {name}"
        for pivot, name in zip(chain, columns, strict=True)
    )
    deltas = [f"{current} - {previous}" for previous, current in pairwise(columns)]
    bands = np.array_split(deltas, max_distance + 1)
    cell_keys = ", ".join(
        f"xxhash64(cell, {index}, {', '.join(band)})"
        for index, band in enumerate(bands)
    )
    return members.selectExpr("*", *distances).selectExpr(
        f"explode(array({cell_keys})) AS cell", "fingerprint"
    )


def _tile_cells(members: DataFrame) -> DataFrame:
    """Hash each cell into blocks of about half of `MAX_CELL_SIZE`, and create a new cell for every pair of blocks."""
    n_blocks = f"ceil(2 * size / {MAX_CELL_SIZE})"
    replicated = members.repartition("fingerprint").selectExpr(
        "*",
        f"pmod(xxhash64(fingerprint), {n_blocks}) AS own",
        f"explode(sequence(0L, {n_blocks} - 1)) AS other",
    )
    tile_key = "xxhash64(cell, least(own, other), greatest(own, other))"
    return replicated.filter("own <> other").selectExpr(
        f"{tile_key} AS cell", "fingerprint"
    )


def _link_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pivots = reference_fingerprints(0)
    for cells, fingerprints in _rebatch_by_cell(batches):
        roots = _find_component_roots(
            len(cells),
            *_find_near_pairs(
                cells, fingerprints.view(np.uint64), pivots, max_distance
            ),
        )
        is_child = roots != np.arange(len(cells))
        endpoints = np.sort(
            [fingerprints[is_child], fingerprints[roots[is_child]]], axis=0
        )
        yield pa.record_batch({"src": endpoints[0], "dst": endpoints[1]})


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the sorted rows as (cells, fingerprints) arrays, splitting only at cell boundaries."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield pending


def _find_near_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, pivots: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the row indices of each pair that shares a cell and is within `max_distance` bits.

    Rows are sorted by distance to the last pivot, and each scans forward only while that distance is within
    `max_distance` of its own.
    """
    table = np.bitwise_count(fingerprints[:, None] ^ pivots).view(np.int8)
    order = np.lexsort((table[:, -1], cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    table = table[order]
    rows = np.arange(len(cells))
    pairs = [np.empty((2, 0), np.int64)]
    for offset in count(1):
        rows = rows[rows + offset < len(cells)]
        rows = rows[
            (cells[rows + offset] == cells[rows])
            & (table[rows + offset, -1] - table[rows, -1] <= max_distance)
        ]
        if not len(rows):
            return order[np.hstack(pairs)]
        candidates = rows[
            np.abs(table[rows + offset] - table[rows]).max(axis=1) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        pairs.append(np.stack([matches, matches + offset]))


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given the edges (`left`, `right`)."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
