"""Streaming jobs that maintain a graph's edges, vertex degrees and pivot clustering."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kinfold.functions.priority import DEFAULT_SEED
from kinfold.jobs.maintenance import EdgeStore
from kinfold.operators.changes import filter_valid_changes
from kinfold.operators.clustering import CLUSTERED_SCHEMA, pivot_cluster
from kinfold.operators.edges import adjacency, canonical_edges, edge_endpoints, vertices
from kinfold.operators.incremental import pivot_cluster_revisions
from kinfold.plans.joins import MAX_BROADCAST_ROWS
from kinfold.sources.keyed_table import KeyedTable
from kinfold.sources.text import (
    QUARANTINE_KEY,
    bad_lines,
    get_valid_edges,
    classify_edge_lines,
)
from kinfold.streaming.runner import start_foreach_batch

# If a batch affects more than this fraction of the vertices, a full recompute is cheaper than an incremental update.
# On a social graph with hub vertices, the break-even point in rows read is slightly above one percent.
MAX_TOUCHED_SHARE = 0.01


def stream_edge_files(
    lines: DataFrame, state_path: str, sep: str = ",", every: str | None = None
) -> StreamingQuery:
    """Build the table `<state_path>/edges` of (src, dst, times_listed) from a `line_stream`.

    Self-loops and lines without the separator are skipped. Other bad lines are written to `<state_path>/quarantine`.
    """
    edges_path = f"{state_path}/edges"
    KeyedTable(lines.sparkSession, edges_path, ["src", "dst"]).declare(
        "src bigint, dst bigint, times_listed bigint"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        classified = classify_edge_lines(batch, sep)
        if classified.measures["bad"]:
            KeyedTable(spark, f"{state_path}/quarantine", QUARANTINE_KEY).add(
                bad_lines(classified), batch_id
            )
        edges = canonical_edges(
            get_valid_edges(classified).filter("src <> dst")
        ).selectExpr("*", "1L AS times_listed")
        KeyedTable(spark, edges_path).add(edges, batch_id)

    return start_foreach_batch(lines, process_batch, state_path, every)


def stream_degrees(
    changes: DataFrame, state_path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the table `<state_path>/degrees` of (id, degree), starting from an empty graph."""
    degrees_path = f"{state_path}/degrees"
    KeyedTable(changes.sparkSession, degrees_path, ["id"]).declare(
        "id bigint, degree bigint"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def update_degrees(edge_updates: DataFrame) -> None:
            KeyedTable(batch.sparkSession, degrees_path).add(
                edge_endpoints(edge_updates, ["gain AS degree"]), batch_id
            )

        EdgeStore(batch.sparkSession, state_path).merge(batch, update_degrees)

    return start_foreach_batch(changes, process_batch, state_path, every)


def stream_pivot_cluster(
    changes: DataFrame,
    state_path: str,
    seed: int = DEFAULT_SEED,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the table `<state_path>/clusters` as the `pivot_cluster` result for the current graph.

    The graph starts empty, and a vertex remains after its last edge is removed. A small batch reads and rewrites
    only the affected neighborhood, using the adjacency table `<state_path>/contacts`, which stores each edge in
    both directions. The seed must stay the same across restarts.
    """
    spark = changes.sparkSession
    clusters_path = f"{state_path}/clusters"
    adjacency_path = f"{state_path}/contacts"
    KeyedTable(spark, clusters_path, ["id"]).declare(CLUSTERED_SCHEMA)
    edge_table = EdgeStore(spark, state_path).table
    adjacency_table = KeyedTable(spark, adjacency_path, ["id", "nbr"])
    if edge_table.is_empty:
        adjacency_table.declare("id bigint, nbr bigint, present boolean")
    else:
        adjacency_table.create_if_absent(adjacency(edge_table.read(), ["present"]))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = EdgeStore(batch.sparkSession, state_path)
        clusters, adjacency_table = (
            KeyedTable(batch.sparkSession, path)
            for path in (clusters_path, adjacency_path)
        )
        store.merge(
            batch,
            lambda edge_updates: adjacency_table.upsert(
                adjacency(edge_updates.filter("gain <> 0"), ["gain > 0 AS present"])
            ),
        )
        # Derive these from the batch rather than the merge output, which has no new changes on a retry.
        affected_vertices = vertices(filter_valid_changes(batch))
        incremental_threshold = min(
            MAX_TOUCHED_SHARE * clusters.stored_rows, MAX_BROADCAST_ROWS
        )
        if incremental_threshold and affected_vertices.count() <= incremental_threshold:

            def read_neighbors(ids: DataFrame) -> DataFrame:
                return adjacency_table.read_around(ids).filter("present")

            clusters.upsert(
                pivot_cluster_revisions(
                    read_neighbors,
                    clusters.read_around,
                    affected_vertices,
                    seed,
                    adjacency_table.stored_rows,
                )
            )
        else:
            clusters.replace(pivot_cluster(store.graph(), seed=seed, max_rounds=None))

    return start_foreach_batch(changes, process_batch, state_path, every)
