"""Queries that incrementally update a persisted copy of the social graph or its clustering."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.jobs.maintenance import ClusterStore, EdgeStore
from kinfold.operators.changes import apply_edge_changes, get_latest_changes
from kinfold.operators.clustering import pivot_cluster
from kinfold.operators.edges import adjacency, vertices
from kinfold.operators.graph import Graph
from kinfold.operators.incremental import upsert_revisions, pivot_cluster_revisions
from kinfold.operators.labels import label_by_smallest_member
from kinfold.plans.buckets import BucketedTable
from kinfold.plans.scratch import new_scratch_path
from kinfold.plans.snapshots import snapshot
from kinfold.queries.sql_parts import (
    CHANGED_EDGES_CTE,
    LATEST_CHANGES_CTES,
    GRAPH_CTES,
    PIVOT_ROUNDS_CTES,
    MOVE_REQUEST_CTES,
    SEEDED_ORDER_CTE,
    SOCIAL_GRAPH_CTES,
    STORED_GRAPH_CTES,
)
from kinfold.sources.dataset import load
from kinfold.streaming.backfill import split_log_into_batches


def merge_edge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into the edge table in two batches and return the updated table."""
    store = EdgeStore(spark, new_scratch_path(spark, "edge-store"))
    store.start_from(load(spark, data_dir, "social_edges"))
    for batch in split_log_into_batches(
        load(spark, data_dir, "edge_changes"), "change_id", 2
    ):
        store.merge(batch)
    return store.edges()


def apply_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the move requests and return the clustering with a `moved` flag for each vertex."""
    store = _copy_stored_clusters(spark, data_dir)
    old_assignment = store.assignment().withColumnRenamed("cluster_id", "old_label")
    store.apply_requests(load(spark, data_dir, "move_requests"))
    return (
        store.assignment()
        .join(old_assignment, "id")
        .selectExpr("id", "cluster_id", "cluster_id <> old_label AS moved")
    )


def place_new_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert unassigned vertices into the clustering and return each one's cluster and cost delta."""
    return _copy_stored_clusters(spark, data_dir).place_new_vertices(
        load(spark, data_dir, "social_edges")
    )


def incremental_recluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clusters affected by the change log and return the clustering, labeled by smallest member ID."""
    store = _copy_stored_clusters(spark, data_dir)
    reclustered_vertices = store.recluster(
        load(spark, data_dir, "social_edges"), load(spark, data_dir, "edge_changes")
    )
    flagged_assignment = label_by_smallest_member(store.assignment()).join(
        reclustered_vertices.selectExpr("id", "true AS freed"), "id", "left"
    )
    return flagged_assignment.fillna({"freed": False})


def incremental_pivot_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the social graph's pivot clustering from the change log, recomputing only the affected vertices."""
    initial_graph = Graph.of(load(spark, data_dir, "social_edges")).saved()
    assignment_snapshot = snapshot(
        pivot_cluster(initial_graph), initial_graph.n_vertices
    )
    latest_changes = snapshot(
        get_latest_changes(load(spark, data_dir, "edge_changes"))
    ).df
    adjacency_table = BucketedTable(
        snapshot(adjacency(apply_edge_changes(initial_graph, latest_changes).edges)),
        ["id"],
    )
    revisions = pivot_cluster_revisions(
        adjacency_table,
        BucketedTable(assignment_snapshot, ["id"]),
        vertices(latest_changes),
    )
    return upsert_revisions(assignment_snapshot.df, revisions)


def _copy_stored_clusters(spark: SparkSession, data_dir: str) -> ClusterStore:
    store = ClusterStore(spark, new_scratch_path(spark, "cluster-store"))
    store.start_from(load(spark, data_dir, "stored_clusters"))
    return store


MERGE_EDGE_CHANGES_SQL = f"WITH {SOCIAL_GRAPH_CTES}, {LATEST_CHANGES_CTES}, {CHANGED_EDGES_CTE} SELECT * FROM changed"

INCREMENTAL_PIVOT_CLUSTER_SQL = f"""
    WITH RECURSIVE listed AS (
        SELECT src, dst FROM ({MERGE_EDGE_CHANGES_SQL})
        UNION ALL
        SELECT unnest([src, dst]), unnest([src, dst])
        FROM (WITH {SOCIAL_GRAPH_CTES}, {LATEST_CHANGES_CTES} SELECT * FROM listed UNION ALL SELECT src, dst FROM decided)),
    {GRAPH_CTES}, {SEEDED_ORDER_CTE}, {PIVOT_ROUNDS_CTES}
    SELECT * FROM clustered"""

APPLY_MOVES_SQL = f"""
    WITH {MOVE_REQUEST_CTES} SELECT id, new_label AS cluster_id, new_label <> old_label AS moved FROM requested"""

PLACE_NEW_VERTICES_SQL = f"""
    WITH {STORED_GRAPH_CTES},
    offers AS (
        SELECT c.id, cluster_id, cluster_size - 2 * count(*) AS delta
        FROM contacts c JOIN stored_clusters s ON s.id = c.nbr JOIN sizes USING (cluster_id)
        GROUP BY c.id, cluster_id, cluster_size HAVING delta < 0
        QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY delta, cluster_id) = 1)
    SELECT id, offers.cluster_id, coalesce(delta, 0) AS delta
    FROM nodes ANTI JOIN stored_clusters USING (id) LEFT JOIN offers USING (id)"""
