"""Incremental updates to stored edge and cluster tables.

Each row records the log entry that last updated it, and only a newer entry can overwrite it. Updates are
therefore idempotent, and batches may overlap, be replayed or arrive out of order.
"""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, struct

from kinfold.operators import refinement
from kinfold.operators.changes import (
    CHANGE_ORDER,
    REQUEST_ORDER,
    apply_edge_changes,
    get_latest_changes,
    get_latest_requests,
    validate_changes,
    validate_requests,
)
from kinfold.operators.clustering import pivot_cluster
from kinfold.operators.edges import induced_subgraph, simple_edges, vertices
from kinfold.operators.graph import Graph
from kinfold.operators.labels import (
    label_by_smallest_member,
    rename_clusters,
    allocate_unused_labels,
)
from kinfold.plans.joins import join_skewed, union_by_name
from kinfold.plans.snapshots import snapshot, temporary_snapshots
from kinfold.sources.keyed_table import KeyedTable, attach_stored_values

# Pre-commit callback that receives the rows a batch is about to write. A listener that updates
# a derived table will receive the same rows again if the batch is retried.
Listener = Callable[[DataFrame], None]


class EdgeStore:
    """Stores the edges of a changing graph in `<path>/edges` and rejected changes in `<path>/quarantine`.

    A deleted edge is kept as a tombstone (`present` is false) so that an older insert cannot restore it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/edges", ["src", "dst"])
        self.quarantine = KeyedTable(spark, f"{path}/quarantine", ["change_id"])

    def start_from(self, edges: DataFrame) -> None:
        """Initialize the table with `edges` if it does not exist."""
        null_change_cols = [
            "timestamp(NULL) AS changed_at",
            "bigint(NULL) AS change_id",
        ]
        self.table.create_if_absent(
            simple_edges(edges).selectExpr(
                "src", "dst", *null_change_cols, "true AS present"
            )
        )

    def edges(self) -> DataFrame:
        """Return the current edges as (src, dst, last_change_id), with the smaller vertex id in `src`."""
        return (
            self.table.read()
            .filter("present")
            .selectExpr("src", "dst", "change_id AS last_change_id")
        )

    def graph(self) -> Graph:
        """Return a graph of the current edges whose vertex set also includes the endpoints of deleted edges."""
        all_edges = self.table.read()
        return Graph(
            all_edges.filter("present").select("src", "dst"), vertices(all_edges)
        )

    def merge(self, changes: DataFrame, listener: Listener | None = None) -> None:
        """Merge a batch from the change log into the edge table.

        The listener receives (src, dst, gain) for each upserted pair. `gain` is 1 for an added edge,
        -1 for a deleted edge, and 0 otherwise.
        """
        self.quarantine.insert_new(
            validate_changes(changes).filter("problem IS NOT NULL")
        )
        with temporary_snapshots():
            latest = snapshot(
                get_latest_changes(changes), sources=approx_count_distinct("src")
            )
            updates = _filter_newer_updates(
                self.table.with_stored(latest.df, latest.measures["sources"]),
                CHANGE_ORDER,
            )
            if listener is not None:
                listener(
                    updates.selectExpr(
                        "src",
                        "dst",
                        "bigint(present) - bigint(_stored.present <=> true) AS gain",
                    )
                )
            self.table.upsert(updates.drop("_stored"))


class ClusterStore:
    """Stores a clustering in `<path>/clusters` and rejected move requests in `<path>/quarantine`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, f"{path}/clusters", ["id"])
        self.quarantine = KeyedTable(spark, f"{path}/quarantine", ["request_id"])

    def start_from(self, assignment: DataFrame) -> None:
        """Initialize the table with `assignment` if it does not exist."""
        self.table.create_if_absent(_with_null_request_columns(assignment))

    def assignment(self) -> DataFrame:
        """Return the current cluster assignment as (id, cluster_id)."""
        return self.table.read().select("id", "cluster_id")

    def apply_requests(
        self, requests: DataFrame, listener: Listener | None = None
    ) -> None:
        """Apply a batch of move requests atomically.

        The listener receives (id, from_cluster, to_cluster) for each vertex that changes cluster.
        """
        with temporary_snapshots():
            stored_df = snapshot(self.table.read(requests.select("id").distinct())).df
            validated_df = snapshot(
                validate_requests(requests.distinct(), stored_df)
            ).df
            self.quarantine.insert_new(validated_df.filter("problem IS NOT NULL"))
            updates = _filter_newer_updates(
                attach_stored_values(
                    get_latest_requests(validated_df), stored_df, self.table.key
                ),
                REQUEST_ORDER,
            )
            if listener is not None:
                moves = updates.selectExpr(
                    "id",
                    "_stored.cluster_id AS from_cluster",
                    "cluster_id AS to_cluster",
                )
                listener(moves.filter("from_cluster <> to_cluster"))
            self.table.upsert(updates.drop("_stored"))

    def place_new_vertices(self, edges: DataFrame) -> DataFrame:
        """Insert the new vertices in `edges` and return the result of `refinement.place_new_vertices`.

        A vertex that is best left as a singleton is stored with an unused cluster label.
        """
        current_df = self.assignment()
        with temporary_snapshots() as keep:
            placements = keep(
                snapshot(refinement.place_new_vertices(edges, current_df))
            ).df
            singletons = placements.filter("cluster_id IS NULL").selectExpr(
                "id AS cluster_id"
            )
            new_clusters = allocate_unused_labels(singletons, current_df).toDF(
                "id", "cluster_id"
            )
            self.table.upsert(
                _with_null_request_columns(
                    union_by_name(
                        [placements.filter("cluster_id IS NOT NULL"), new_clusters]
                    )
                )
            )
        return placements

    def recluster(
        self, edges: DataFrame, changes: DataFrame, **options: Any
    ) -> DataFrame:
        """Recluster the vertices of all clusters affected by applying `changes` to `edges`.

        Only the affected vertices are upserted, and their ids are returned. Each new cluster is labeled with
        its smallest vertex id, unless an unaffected cluster already uses that label.
        """
        current_df = self.assignment()
        with temporary_snapshots() as keep:
            latest_changes = snapshot(get_latest_changes(changes)).df
            changed_ids = snapshot(vertices(latest_changes)).df
            stale_clusters = snapshot(
                current_df.join(changed_ids, "id", "left_semi")
                .select("cluster_id")
                .distinct()
            ).df
            affected_df = join_skewed(
                current_df, stale_clusters, "cluster_id", "left_semi"
            )
            unaffected_df = join_skewed(
                current_df, stale_clusters, "cluster_id", "left_anti"
            )
            affected_ids = keep(
                snapshot(affected_df.select("id").union(changed_ids).distinct())
            ).df

            subgraph = Graph(
                apply_edge_changes(
                    induced_subgraph(edges, affected_ids), latest_changes
                ).edges,
                affected_ids,
            )
            reclustered_df = snapshot(
                label_by_smallest_member(
                    pivot_cluster(subgraph, **options).drop("round_no")
                )
            ).df
            relabeled_df = rename_clusters(
                reclustered_df, allocate_unused_labels(reclustered_df, unaffected_df)
            )
            # Preserve each vertex's last move request metadata so that a redelivered request is still a no-op.
            self.table.upsert(
                relabeled_df.join(
                    self.table.read(affected_ids).drop("cluster_id"), "id", "left"
                )
            )
        return affected_ids


def _with_null_request_columns(assignment: DataFrame) -> DataFrame:
    return assignment.selectExpr(
        "id",
        "timestamp(NULL) AS requested_at",
        "bigint(NULL) AS request_id",
        "cluster_id",
    )


def _filter_newer_updates(updates: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the updates that are newer than the existing row in their `_stored` column."""
    # Nulls sort first, so any update is newer than a row that is missing or was never updated from the log.
    is_newer = struct(*order_cols) > struct(
        *(f"_stored.{column}" for column in order_cols)
    )
    return snapshot(updates.filter(is_newer)).df
