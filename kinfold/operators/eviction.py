"""Repair sparse clusters by evicting their lowest-degree members one at a time.

Members are ranked by (degree, id), where the degree counts neighbours among the remaining members. The
lowest-ranked member is evicted for as long as it is adjacent to fewer than half of the others. Each eviction
reduces disagreements, and the final count is no higher than if every vertex were a singleton.

The algorithm is sequential, so a cluster of bounded size is processed in a single task. A larger cluster is first
pruned with joins: pick any (degree, id) as a *cutoff*, and remove members at or below it until none remain.
The result is independent of removal order, so the sequential algorithm reaches exactly the same set, unless it
stops earlier. It can stop only at a set of at most `2 * degree + 1` members whose minimum is that degree. So if
more members remain than twice the cutoff's degree, all those evictions are valid without computing their order.

Some cores, such as a ring or a random graph, are removed entirely at any cutoff, so only the order determines
which members remain. These are processed in *batches*: a task runs the sequential algorithm for a bounded number
of rows, fetching the neighbours of each member it evicts, and Spark then removes those members and saves the rest.
"""

import heapq
import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from kinfold.operators.edges import (
    adjacency,
    as_self_loops,
    edge_endpoints,
    simple_edges,
    subgraph_without,
)
from kinfold.operators.labels import label_by_smallest_member
from kinfold.operators.scoring import inside_edges
from kinfold.plans.joins import broadcast_if_small, join_skewed, union_by_name
from kinfold.plans.pages import open_pages, save_pages
from kinfold.plans.positions import with_position
from kinfold.plans.snapshots import Snapshot, snapshot, temporary_snapshots

# Row limit (members plus intra-cluster edges) for a cluster processed in one task, and batch size for larger ones.
MAX_ROWS_IN_TASK = 2_000_000
# Maximum fraction of a cluster's members that a cutoff targets. The target is lowered after a cutoff fails validation.
_MAX_SHARE = 1 / 3
# A cutoff is tried only if it targets at least this many batches of work, and gets a few pruning iterations per batch.
MIN_LEGS_PER_BAR = 4
_WAVES_PER_LEG = 4

_IS_LOOSE = "2 * weakest.degree < size - 1"


def evict_misfits(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Evict each cluster's lowest-degree members until all are adjacent to at least half of the others, or one remains.

    Returns rows of (id, old_cluster, evicted, cluster_id). An evicted vertex becomes a singleton, and each cluster is
    labeled with its smallest id. Edges with an unassigned endpoint are ignored. The operation is idempotent.

    A core that is too large for one task and cannot be pruned by a cutoff takes one batch of about twenty Spark jobs
    per `MAX_ROWS_IN_TASK` rows. Its tasks read from the shared directory through PyArrow (see `plans.pages`).
    """
    members = assignment.select("id", "cluster_id")
    intra_edges = inside_edges(simple_edges(edges), members).selectExpr(
        "src_cluster AS cluster_id", "src", "dst"
    )
    with temporary_snapshots() as keep:
        rows = snapshot(intra_edges.unionByName(as_self_loops(members, ["cluster_id"])))
        retained = union_by_name(
            [keep(finished).df for finished in _iter_retained_members(rows)]
        )
    labels = label_by_smallest_member(retained).selectExpr("id", "cluster_id AS label")
    return members.join(labels, "id", "left").selectExpr(
        "id",
        "cluster_id AS old_cluster",
        "label IS NULL AS evicted",
        "coalesce(label, id) AS cluster_id",
    )


def _iter_retained_members(pending: Snapshot) -> Iterator[Snapshot]:
    """Yield rows of (cluster_id, id) as clusters finish. `pending` holds their edges and one self-loop per member."""
    fraction = _MAX_SHARE
    for attempt in count():
        member_degrees = snapshot(_member_degrees(pending.df), pending.rows)
        is_large = expr(f"{_IS_LOOSE} AND size + n_edges > {MAX_ROWS_IN_TASK}")
        metrics = {
            "large": count_if(is_large),
            "largest": F.max(when(is_large, expr("size + n_edges"))),
        }
        clusters = snapshot(
            _summarize_clusters(member_degrees.df), member_degrees.rows, **metrics
        )
        n_large = clusters.measures["large"]
        if not attempt or n_large < clusters.rows:
            dense_clusters = clusters.df.filter(f"NOT {_IS_LOOSE}")
            small_clusters = clusters.df.filter(_IS_LOOSE).filter(~is_large)
            unchanged = _filter_by_clusters(
                member_degrees.df, dense_clusters, clusters.rows
            ).select("cluster_id", "id")
            yield snapshot(
                unchanged.union(
                    _evict_in_tasks(
                        _filter_by_clusters(pending.df, small_clusters, clusters.rows)
                    )
                )
            )
        if not n_large:
            return

        large_clusters = broadcast_if_small(clusters.df.filter(is_large), n_large)
        n_batches = fraction * clusters.measures["largest"] / MAX_ROWS_IN_TASK
        if n_batches < MIN_LEGS_PER_BAR:
            # Raise the target fraction slowly, so cutoffs are retried after a core but waste little time within it.
            pending = _run_eviction_batch(pending, member_degrees, large_clusters)
            factor = 1.2
        else:
            cutoffs = snapshot(
                _sample_cutoffs(member_degrees.df, large_clusters, fraction, attempt),
                member_degrees.rows,
            )
            pending, all_valid = _prune_below_cutoffs(
                pending, cutoffs, max_waves=_WAVES_PER_LEG * math.ceil(n_batches)
            )
            factor = 4 if all_valid else 1 / 4
        fraction = min(factor * fraction, _MAX_SHARE)
        member_degrees.discard()


def _member_degrees(rows: DataFrame) -> DataFrame:
    endpoints = edge_endpoints(rows, ["cluster_id", "src <> dst AS is_link"])
    return endpoints.groupBy("cluster_id", "id").agg(
        expr("count_if(is_link) AS degree")
    )


def _summarize_clusters(member_degrees: DataFrame) -> DataFrame:
    return member_degrees.groupBy("cluster_id").agg(
        expr("count(*) AS size"),
        expr("sum(degree) div 2 AS n_edges"),
        expr("min(struct(degree, id)) AS weakest"),
    )


def _filter_by_clusters(
    rows: DataFrame, clusters: DataFrame, max_clusters: int, how: str = "left_semi"
) -> DataFrame:
    return join_skewed(
        rows,
        broadcast_if_small(clusters.select("cluster_id"), max_clusters),
        "cluster_id",
        how,
    )


def _sample_cutoffs(
    member_degrees: DataFrame, clusters: DataFrame, fraction: float, seed: int
) -> DataFrame:
    """Return rows of (cluster_id, weakest, bar), where `bar` is the cutoff.

    The lowest-ranked of `1 / fraction` sampled members has about that fraction of the cluster below it.
    """
    is_sampled = f"pmod(xxhash64(id, {seed}), ceil(size * {fraction}D)) = 0"
    cutoff_sql = (
        f"coalesce(min(if({is_sampled}, struct(degree, id), NULL)), weakest) AS bar"
    )
    return (
        join_skewed(member_degrees, clusters, "cluster_id")
        .groupBy("cluster_id", "weakest")
        .agg(expr(cutoff_sql))
    )


def _prune_below_cutoffs(
    pending: Snapshot, cutoffs: Snapshot, max_waves: int
) -> tuple[Snapshot, bool]:
    """Prune the clusters in `cutoffs`, and return their remaining rows and whether every cutoff was valid.

    A cluster loses only its lowest-ranked member if its cutoff leaves too few members to validate the evictions,
    or if pruning has not converged after `max_waves` iterations.
    """
    pruned = snapshot(
        _filter_by_clusters(pending.df, cutoffs.df, cutoffs.rows), pending.rows
    )
    for iteration in count():
        with_cutoffs = join_skewed(
            _member_degrees(pruned.df),
            broadcast_if_small(cutoffs.df, cutoffs.rows),
            "cluster_id",
        )
        below_cutoff = snapshot(
            with_cutoffs.filter("struct(degree, id) <= bar").select("cluster_id", "id"),
            pruned.rows,
        )
        if not below_cutoff.rows or iteration == max_waves:
            break
        pruned = pruned.replaced_by(
            subgraph_without(
                pruned.df,
                broadcast_if_small(below_cutoff.df.select("id"), below_cutoff.rows),
            )
        )
        below_cutoff.discard()

    converged = _filter_by_clusters(
        pruned.df.filter("src = dst"),
        below_cutoff.df.select("cluster_id").distinct(),
        cutoffs.rows,
        "left_anti",
    )
    remaining_counts = converged.groupBy("cluster_id").agg(expr("count(*) AS n_left"))
    invalid_cutoffs = cutoffs.df.join(remaining_counts, "cluster_id", "left").filter(
        "coalesce(n_left, 0) <= 2 * bar.degree"
    )
    failed = snapshot(
        invalid_cutoffs.select("cluster_id", "weakest.id"), pruned.rows + cutoffs.rows
    )
    lowest_ranked_ids = broadcast_if_small(failed.df.select("id"), failed.rows)
    fallback = subgraph_without(
        _filter_by_clusters(pending.df, failed.df, failed.rows), lowest_ranked_ids
    )
    remaining = pending.replaced_by(
        _filter_by_clusters(pruned.df, failed.df, failed.rows, "left_anti").unionByName(
            fallback
        )
    )
    pruned.discard()
    return remaining, not failed.rows


def _run_eviction_batch(
    pending: Snapshot, member_degrees: Snapshot, clusters: DataFrame
) -> Snapshot:
    """Evict a batch of up to `MAX_ROWS_IN_TASK` rows from each of the `clusters` and return the remaining rows.

    A task starts with that many of the lowest-ranked members. It evicts no more than that, so any other member
    that becomes the lowest-ranked must have lost a neighbour, and therefore appears in the fetched rows.
    """
    max_rows = MAX_ROWS_IN_TASK
    rows = join_skewed(pending.df, clusters, "cluster_id", "left_semi")
    with temporary_snapshots() as keep:
        degrees = broadcast_if_small(
            member_degrees.df.select("id", "degree"), member_degrees.rows
        )
        pages = save_pages(join_skewed(adjacency(rows), degrees, {"nbr": "id"}))

        def evict(lowest_ranked: pa.Table) -> pa.Table:
            degree_by_id = dict(
                zip(
                    lowest_ranked["id"].to_pylist(),
                    lowest_ranked["degree"].to_pylist(),
                    strict=True,
                )
            )
            evicted = _compute_evictions(
                degree_by_id,
                lowest_ranked["size"][0].as_py(),
                open_pages(pages),
                max_rows,
            )
            return pa.table({"id": pa.array(evicted, pa.int64())})

        members = join_skewed(
            member_degrees.df, clusters.select("cluster_id", "size"), "cluster_id"
        )
        lowest_ranked = with_position(members, ["degree", "id"], ["cluster_id"]).filter(
            col("position") < max_rows
        )
        evicted = snapshot(
            lowest_ranked.groupBy("cluster_id").applyInArrow(evict, "id bigint"),
            member_degrees.rows,
        )
        return keep(
            pending.replaced_by(
                subgraph_without(rows, broadcast_if_small(evicted.df, evicted.rows))
            )
        )


def _evict_in_tasks(rows: DataFrame) -> DataFrame:
    """Process each cluster in a single task and return the retained members as rows of (cluster_id, id)."""

    def evict(cluster: pa.Table) -> pa.Table:
        ids, src_idx = np.unique(
            np.concatenate([cluster["src"], cluster["dst"]]), return_inverse=True
        )
        dst_idx = np.roll(src_idx, len(cluster))
        src_idx, dst_idx = src_idx[src_idx != dst_idx], dst_idx[src_idx != dst_idx]
        degrees = np.bincount(src_idx, minlength=len(ids)).tolist()
        neighbors = dst_idx[np.argsort(src_idx)]
        offsets = np.cumsum([0, *degrees])

        def get_neighbors(member: int) -> Iterable[tuple[int, None]]:
            return zip(
                neighbors[offsets[member] : offsets[member + 1]].tolist(), repeat(None)
            )

        retained = np.delete(
            ids, _compute_evictions(dict(enumerate(degrees)), len(ids), get_neighbors)
        )
        return pa.table(
            {"cluster_id": cluster["cluster_id"][: len(retained)], "id": retained}
        )

    return rows.groupBy("cluster_id").applyInArrow(
        evict, "cluster_id bigint, id bigint"
    )


def _compute_evictions(
    degrees: dict[int, int | None],
    size: int,
    get_neighbors: Callable[[int], Iterable],
    max_rows: float = math.inf,
) -> list[int]:
    """Return the members to evict from a cluster of `size`, stopping once they and their edges reach `max_rows`.

    `get_neighbors` returns each neighbour with its initial degree, which is used if it is missing from `degrees`.
    """
    heap = sorted((degree, member) for member, degree in degrees.items())
    evicted = []
    while max_rows > 0:
        degree, member = heapq.heappop(heap)
        if degree != degrees[member]:
            continue
        if 2 * degree >= size - len(evicted) - 1:
            break
        evicted.append(member)
        degrees[member], max_rows = None, max_rows - 1 - degree
        for neighbor, initial_degree in get_neighbors(member):
            if (current_degree := degrees.get(neighbor, initial_degree)) is not None:
                degrees[neighbor] = current_degree - 1
                heapq.heappush(heap, (current_degree - 1, neighbor))
    return evicted
