"""K-means with zone-map pruning, using integer arithmetic so that results are exact and independent of partitioning.

The vectors are sorted along a Hilbert curve once and stored in blocks. Each block has a *zone map*: the bounding
box given by the minimum and maximum of every component. A centroid that is farther than another from every point
in the box cannot be the nearest to any of its vectors, so a block is compared only with the remaining candidates.

Each iteration scans the blocks and shuffles only one partial sum per task, centroid and component. Pruning removes
most centroids for low-dimensional or well-separated data, and few for uniformly distributed high-dimensional data.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
)

from kinfold.errors import KinfoldError
from kinfold.llm.batches import limit_arrow_batch_size, split_binary, flatten_binary
from kinfold.llm.hilbert import MAX_BITS, hilbert_keys
from kinfold.plans.snapshots import snapshot, temporary_snapshots

# Approximate size of a Hilbert key in bits, which determines the grid resolution.
KEY_BITS = 256

_BLOCK_SCHEMA = "vec_ids array<bigint>, points binary, low binary, high binary"


@dataclass(frozen=True)
class CentroidClustering:
    """K-means result: `assignments` (vec_id, cluster, distance) and `clusters` (cluster, centroid, size, inertia).

    Centroids and squared distances are in scaled integer units. Inertia is null if it overflows 64 bits.
    """

    assignments: DataFrame
    clusters: DataFrame


def cluster_embeddings(
    embeddings: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 5,
    scale: int = 256,
    seed: int = 42,
    block_size: int = 256,
) -> CentroidClustering:
    """Cluster rows of (vec_id, embedding) with Lloyd's algorithm, quantizing each component x to floor(`scale` * x).

    The initial centroids are the `k` vectors with the lowest SHA-256 of `<seed>:<vec_id>`. Each round assigns every
    vector to the nearest centroid, breaking ties by lowest index, and updates each centroid to the floor of its
    vectors' mean. An empty cluster keeps its centroid. A final assignment pass follows the last round.

    Vectors that are null, have a length other than `dimensions`, or have a null or non-finite component are
    skipped. Null ids are kept and sampled last, duplicate rows count separately, and sampling ties between equal
    ids are broken by Hilbert key. Fewer than `k` vectors yield one centroid each, and empty input yields two empty
    tables. Other columns are ignored. Raises `KinfoldError` if distances could overflow 64 bits.
    """
    if min(k, dimensions, scale, block_size) < 1 or rounds < 0:
        raise ValueError(
            "k, dimensions, scale and block_size must be positive, and rounds not negative"
        )
    limit_arrow_batch_size(embeddings.sparkSession)
    vectors = embeddings.filter(size("embedding") == dimensions).select(
        col("vec_id").cast("bigint"), "embedding"
    )
    space = _compute_vector_space(vectors, dimensions, scale)
    with temporary_snapshots() as keep:
        encoded = vectors.mapInArrow(
            space.locate, "vec_id bigint, key binary, point binary"
        )
        keyed_points = snapshot(
            encoded.withColumn("row_no", monotonically_increasing_id())
        )
        centroids = _sample_initial_centroids(keyed_points.df, space, k, seed)
        blocks = snapshot(_build_blocks(keyed_points.df, space, block_size)).df
        keyed_points.discard()
        for _ in range(rounds):
            previous_centroids, centroids = centroids, _update_centroids(
                blocks, space, centroids
            )
            if np.array_equal(previous_centroids, centroids):
                break
        assignments = keep(snapshot(_assign_clusters(blocks, space, centroids))).df
    return CentroidClustering(assignments, _summarize_clusters(centroids, assignments))


def candidate_centroids(
    low: np.ndarray, high: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return the indices of centroids that may be nearest, including ties, to some point in the bounding box."""
    min_distances = np.square(np.clip(centroids, low, high) - centroids).sum(axis=1)
    max_distances = np.maximum(
        np.square(centroids - low), np.square(centroids - high)
    ).sum(axis=1)
    # Compare each centroid to the one with the lowest worst-case distance, at the corner that favours it most.
    reference = centroids[max_distances.argmin()]
    corners = np.where(centroids > reference, high, low)
    not_dominated = np.square(corners - centroids).sum(axis=1) <= np.square(
        corners - reference
    ).sum(axis=1)
    return np.flatnonzero((min_distances <= max_distances.min()) & not_dominated)


@dataclass(frozen=True)
class _VectorSpace:
    """Bounding box of all scaled vectors, which determines the Hilbert grid and the integer dtype of stored points."""

    scale: int
    low: np.ndarray
    high: np.ndarray
    point_type: np.dtype

    def locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches of (vec_id, key, point) with each valid vector's Hilbert key and packed components."""
        bits = min(max(KEY_BITS // len(self.low), 1), MAX_BITS)
        for vec_ids, points in _scale_vectors(batches, self.scale):
            cells = (
                (points.astype(np.int64) - self.low)
                * 2**bits
                // (self.high - self.low + 1)
            )
            keys = _pack_rows(hilbert_keys(cells, bits))
            packed = _pack_rows(points.astype(self.point_type))
            yield pa.record_batch({"vec_id": vec_ids, "key": keys, "point": packed})

    def unpack(self, packed: bytes) -> np.ndarray:
        """Decode concatenated points into a matrix with one row per point."""
        return np.frombuffer(packed, self.point_type).reshape(-1, len(self.low))


def _compute_vector_space(
    vectors: DataFrame, dimensions: int, scale: int
) -> _VectorSpace:
    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, points in _scale_vectors(batches, scale):
            yield pa.record_batch(
                {
                    "axis": range(dimensions),
                    "low": points.min(axis=0),
                    "high": points.max(axis=0),
                }
            )

    batch_bounds = vectors.mapInArrow(
        compute_bounds, "axis bigint, low double, high double"
    )
    bounds = np.zeros((2, dimensions))
    for axis, *axis_bounds in (
        batch_bounds.groupBy("axis").agg(F.min("low"), F.max("high")).collect()
    ):
        bounds[:, axis] = axis_bounds
    max_abs = np.abs(bounds).max()
    if 2 * max_abs >= math.sqrt(2**63 / dimensions):
        raise KinfoldError(
            f"a scaled component of {max_abs:g} is too large for 64-bit distances; lower the scale"
        )
    return _VectorSpace(
        scale, *bounds.astype(np.int64), np.min_scalar_type(-int(max_abs) - 1)
    )


def _scale_vectors(
    batches: Iterable[pa.RecordBatch], scale: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the ids and scaled components of each batch's finite vectors, skipping batches that have none."""
    for batch in filter(len, batches):
        values = (
            batch["embedding"]
            .flatten()
            .cast(pa.float64())
            .fill_null(math.nan)
            .to_numpy()
            .reshape(len(batch), -1)
        )
        if (is_finite := np.isfinite(values).all(axis=1)).any():
            yield batch["vec_id"].filter(is_finite), np.floor(values[is_finite] * scale)


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return split_binary(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix[0].nbytes
    ).cast(pa.binary())


def _sample_initial_centroids(
    keyed_points: DataFrame, space: _VectorSpace, k: int, seed: int
) -> np.ndarray:
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sampled = (
        keyed_points.withColumn("lot", sample_key)
        .orderBy(asc_nulls_last("lot"), "key", "point")
        .take(k)
    )
    return space.unpack(b"".join(row.point for row in sampled)).astype(np.int64)


def _build_blocks(
    keyed_points: DataFrame, space: _VectorSpace, block_size: int
) -> DataFrame:
    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            packed, offsets = flatten_binary(batch["point"])
            points = space.unpack(packed)
            bounds = np.array([*range(0, len(batch), block_size), len(batch)], np.int32)
            yield pa.record_batch(
                {
                    "vec_ids": pa.ListArray.from_arrays(bounds, batch["vec_id"]),
                    "points": split_binary(packed, offsets[bounds]).cast(pa.binary()),
                    "low": _pack_rows(np.minimum.reduceat(points, bounds[:-1])),
                    "high": _pack_rows(np.maximum.reduceat(points, bounds[:-1])),
                }
            )

    # Including the row number avoids skew by letting duplicates of one vector span several partitions.
    return (
        keyed_points.repartitionByRange("key", "row_no")
        .sortWithinPartitions("key")
        .mapInArrow(split_into_blocks, _BLOCK_SCHEMA)
    )


def _find_nearest_centroids(
    batches: Iterable[pa.RecordBatch], space: _VectorSpace, centroids: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield each block's ids, its points and the index of each point's nearest centroid."""
    squared_norms = np.square(centroids).sum(axis=1)
    for batch in batches:
        for vec_ids, *packed in zip(*batch.columns, strict=True):
            points, (low,), (high,) = (
                space.unpack(field.as_buffer()).astype(np.int64) for field in packed
            )
            candidates = candidate_centroids(low, high, centroids)
            # Omit the point's own norm, which is constant across centroids.
            scores = squared_norms[candidates] - 2 * (points @ centroids[candidates].T)
            yield vec_ids.values, points, candidates[scores.argmin(axis=1)]


def _update_centroids(
    blocks: DataFrame, space: _VectorSpace, centroids: np.ndarray
) -> np.ndarray:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        sizes = np.zeros(len(centroids), np.int64)
        for _, points, nearest in _find_nearest_centroids(batches, space, centroids):
            np.add.at(sums, nearest, points)
            np.add.at(sizes, nearest, 1)
        if len(non_empty := np.flatnonzero(sizes)):
            yield pa.record_batch(
                {
                    "cluster": non_empty,
                    "size": sizes[non_empty],
                    "sums": list(sums[non_empty]),
                }
            )

    partial_sums = blocks.mapInArrow(
        compute_partial_sums, "cluster bigint, size bigint, sums array<bigint>"
    )
    components = partial_sums.selectExpr(
        "cluster", "size", "posexplode(sums) AS (axis, total)"
    )
    sum_sql = "sum(CAST(total AS decimal(28, 0)))"
    floored_mean = expr(f"({sum_sql} - pmod({sum_sql}, sum(size))) div sum(size)")
    cluster, axis, mean = map(
        np.asarray,
        components.groupBy("cluster", "axis").agg(floored_mean).toArrow().columns,
    )
    updated = centroids.copy()
    updated[cluster, axis] = mean
    return updated


def _assign_clusters(
    blocks: DataFrame, space: _VectorSpace, centroids: np.ndarray
) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for vec_ids, points, nearest in _find_nearest_centroids(
            batches, space, centroids
        ):
            distances = np.square(points - centroids[nearest]).sum(axis=1)
            yield pa.record_batch(
                {
                    "vec_id": vec_ids,
                    "cluster": nearest.astype(np.int32),
                    "distance": distances,
                }
            )

    return blocks.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def _summarize_clusters(centroids: np.ndarray, assignments: DataFrame) -> DataFrame:
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    components = pa.array(list(centroids), pa.list_(pa.int64()))
    centroids_df = assignments.sparkSession.createDataFrame(
        pa.table({"cluster": cluster_ids, "centroid": components})
    )
    cluster_stats = assignments.groupBy("cluster").agg(
        expr("count(*) AS size"),
        expr("sum(CAST(distance AS decimal(28, 0))) AS inertia"),
    )
    return centroids_df.join(cluster_stats, "cluster", "left").selectExpr(
        "cluster",
        "centroid",
        "coalesce(size, 0) AS size",
        "try_cast(coalesce(inertia, 0) AS bigint) AS inertia",
    )
