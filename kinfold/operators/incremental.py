"""Incrementally update a plain pivot clustering after a few edge changes, without a full recompute.

A vertex's assignment depends only on its earlier neighbours. If any are pivots, it joins the one from the
earliest round, breaking ties by vertex order. Otherwise it becomes a pivot in the round after the last of them
is assigned. So only the endpoints of changed edges need recomputing, followed by the later neighbours of any
vertex whose assignment changed. Under a random order this propagation converges quickly (Censor-Hillel,
Haramaty and Karnin, 2016).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr

from kinfold.functions.priority import DEFAULT_SEED
from kinfold.operators.pivots import VertexOrder
from kinfold.plans.buckets import BucketedTable
from kinfold.plans.joins import broadcast_if_small, join_skewed, union_by_name
from kinfold.plans.lookups import build_key_filter
from kinfold.plans.positions import get_latest_records
from kinfold.plans.snapshots import Snapshot, snapshot

# A vertex lookup table, or a function that takes rows of `id` and returns a subset containing all their rows.
LookupSource = DataFrame | BucketedTable | Callable[[DataFrame], DataFrame]

_ASSIGNMENT_COLUMNS = ["id", "cluster_id", "round_no"]


def pivot_cluster_revisions(
    adjacency_source: LookupSource,
    previous: LookupSource,
    changed_vertices: DataFrame,
    seed: int = DEFAULT_SEED,
    stored_rows: int = 0,
) -> DataFrame:
    """Return the (id, cluster_id, round_no) upserts that turn `previous` into the `pivot_cluster` of a changed graph.

    `adjacency_source` is that graph's `adjacency`, and `previous` is the `pivot_cluster` of an earlier version
    with the same seed. `changed_vertices` lists, without duplicates, the new vertices and the endpoints of all
    edges added or removed since then.

    A table bucketed by `id` is never shuffled, and a small batch of changes reads only the matching zones.
    Other tables are not shuffled as long as the batch can be broadcast. If a table was written with
    `range_partition_by_key` on `id`, and `stored_rows` gives the row count of `adjacency_source`, a small
    batch reads only the pages around its keys.
    """
    order = VertexOrder(seed)
    # One row for each vertex that has been revised or is pending recomputation.
    state = snapshot(
        changed_vertices.selectExpr(
            "id",
            "bigint(NULL) AS cluster_id",
            "bigint(NULL) AS round_no",
            "true AS in_doubt",
        ),
        doubts=count("*"),
    )
    while True:
        revisions = state.df.filter("cluster_id IS NOT NULL").select(
            *_ASSIGNMENT_COLUMNS
        )
        if not state.measures["doubts"]:
            return revisions
        pending_ids = state.df.filter("in_doubt").select("id")
        neighbors = _look_up(
            adjacency_source, pending_ids, state.measures["doubts"], stored_rows
        )
        with_self_loops = neighbors.select("id", "nbr").union(
            pending_ids.selectExpr("id", "id AS nbr")
        )
        incident_edges = snapshot(
            order.orient(
                with_self_loops.selectExpr("id", "id AS src", "nbr AS dst"), keep=["id"]
            )
        )

        changed = _recompute_assignments(
            incident_edges, previous, revisions, order, stored_rows
        )
        changes_to_propagate = broadcast_if_small(
            changed.filter("affects_others"), state.measures["doubts"]
        )
        affected = join_skewed(
            incident_edges.df.filter("dst <> id"),
            changes_to_propagate,
            "id",
            "left_semi",
        )
        old_state = state
        state = snapshot(
            _next_state(revisions, changed, affected), doubts=count_if("in_doubt")
        )
        old_state.discard()
        incident_edges.discard()


def upsert_revisions(assignment: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert `revisions` into `assignment`, keyed by `id`."""
    return assignment.join(revisions, "id", "left_anti").unionByName(revisions)


def _look_up(
    table: LookupSource, ids: DataFrame, max_ids: int, stored_rows: int
) -> DataFrame:
    if isinstance(table, BucketedTable):
        return table.join(ids, max_ids, "left_semi")
    prefiltered = (table(ids) if callable(table) else table).filter(
        build_key_filter("id", ids, stored_rows)
    )
    return join_skewed(prefiltered, broadcast_if_small(ids, max_ids), "id", "left_semi")


def _recompute_assignments(
    incident_edges: Snapshot,
    previous: LookupSource,
    revisions: DataFrame,
    order: VertexOrder,
    stored_rows: int,
) -> DataFrame:
    """Recompute the pending vertices' assignments from their earlier neighbours, and return those that changed."""
    dependencies = incident_edges.df.filter("dst = id").select("id", "src")
    stored = _look_up(
        previous, dependencies.selectExpr("src AS id"), incident_edges.rows, stored_rows
    ).select(*_ASSIGNMENT_COLUMNS)
    versions = union_by_name(
        [
            stored.selectExpr("*", "0 AS version"),
            revisions.selectExpr("*", "1 AS version"),
        ]
    )

    src_assignments = join_skewed(
        dependencies,
        get_latest_records(versions, ["id"], ["version"]),
        {"src": "id"},
        "left",
    )
    aggregated = (
        order.attach(src_assignments, "src", "priority")
        .groupBy("id")
        .agg(
            expr(
                "min(struct(round_no, priority, src)) FILTER (WHERE src <> id AND src = cluster_id) AS taker"
            ),
            expr("max(round_no) FILTER (WHERE src <> id) AS last_to_leave"),
            expr("max(struct(cluster_id, round_no)) FILTER (WHERE src = id) AS before"),
        )
    )
    recomputed = aggregated.selectExpr(
        "id",
        "coalesce(taker.src, id) AS cluster_id",
        "coalesce(taker.round_no, last_to_leave + 1, 1) AS round_no",
        "before",
    )
    # Later neighbours depend on whether a vertex is a pivot and on its round, but not on which pivot it joins.
    same_round_and_role = "round_no <=> before.round_no AND (cluster_id = id) <=> (before.cluster_id = id)"
    flagged = recomputed.withColumn(
        "affects_others", expr(f"NOT ({same_round_and_role})")
    )
    return flagged.filter("affects_others OR cluster_id <> before.cluster_id").drop(
        "before"
    )


def _next_state(
    revisions: DataFrame, changed: DataFrame, affected: DataFrame
) -> DataFrame:
    updates = [
        revisions.selectExpr(
            "id", "struct(0 AS version, cluster_id, round_no) AS fate"
        ),
        changed.selectExpr("id", "struct(1 AS version, cluster_id, round_no) AS fate"),
        affected.selectExpr("dst AS id"),
    ]
    merged = (
        union_by_name(updates)
        .groupBy("id")
        .agg(expr("max(fate) AS fate"), expr("bool_or(fate IS NULL) AS in_doubt"))
    )
    return merged.select("id", "fate.cluster_id", "fate.round_no", "in_doubt")
