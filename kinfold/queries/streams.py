"""Queries that backfill a streaming job from a stored log and return its final table.

The log is delivered in batches. The job stops after each batch and restarts from its checkpoint for the next.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kinfold.plans.scratch import new_scratch_path
from kinfold.queries.sql_parts import (
    CHANGED_EDGES_CTE,
    LATEST_CHANGES_CTES,
    GRAPH_CTES,
    PARSED_EDGES_CTES,
    PIVOT_ROUNDS_CTES,
    MOVE_REQUEST_CTES,
    SEEDED_ORDER_CTE,
    SOCIAL_GRAPH_CTES,
)
from kinfold.sources.dataset import load, load_clustered_graph
from kinfold.sources.keyed_table import KeyedTable
from kinfold.sources.text import unpack_lines
from kinfold.streaming import clusters, graph
from kinfold.streaming.backfill import backfill, split_log_into_batches
from kinfold.streaming.runner import change_stream, line_stream, request_stream

BACKFILL_BATCH_COUNT = 3

# Maps each log table to its sequence column (increasing in arrival order) and its stream reader.
_LOG_SOURCES = {
    "edge_changes": ("change_id", change_stream),
    "move_requests": ("request_id", request_stream),
}


def stream_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest edge files as they arrive in the landing directory and return the resulting edge table."""
    landing_path = new_scratch_path(spark, "landing")
    state_path = new_scratch_path(spark, "stream")
    backfill(
        split_log_into_batches(
            load(spark, data_dir, "edge_lines"),
            F.hash("file_name"),
            BACKFILL_BATCH_COUNT,
        ),
        deliver=lambda batch: unpack_lines(batch, landing_path),
        start=lambda: graph.stream_edge_files(
            line_stream(spark, landing_path, parted=True), state_path
        ),
    )
    return KeyedTable(spark, f"{state_path}/edges").read()


def stream_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's degree in the graph built from the change log."""
    state_path = _run_backfill(spark, data_dir, "edge_changes", graph.stream_degrees)
    return KeyedTable(spark, f"{state_path}/degrees").read()


def stream_pivot_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pivot clustering of the graph built from the change log."""
    state_path = _run_backfill(
        spark, data_dir, "edge_changes", graph.stream_pivot_cluster
    )
    return KeyedTable(spark, f"{state_path}/clusters").read().drop("round_no")


def stream_daily_cut_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of edge changes that span two stored clusters, by day and change type."""
    assignment = load(spark, data_dir, "stored_clusters")
    state_path = _run_backfill(
        spark, data_dir, "edge_changes", clusters.stream_daily_cut_share, assignment
    )
    return clusters.daily_cut_share(spark, state_path)


def stream_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored cluster's edge and disagreement counts after applying the change log to the social graph."""
    edges, assignment = load_clustered_graph(spark, data_dir)
    state_path = _run_backfill(
        spark,
        data_dir,
        "edge_changes",
        clusters.stream_disagreements,
        edges,
        assignment,
    )
    return KeyedTable(spark, f"{state_path}/scores").read()


def stream_cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size and counts of members gained and lost after applying the move requests."""
    assignment = load(spark, data_dir, "stored_clusters")
    state_path = _run_backfill(
        spark, data_dir, "move_requests", clusters.stream_cluster_sizes, assignment
    )
    return clusters.current_cluster_sizes(spark, state_path)


def _run_backfill(
    spark: SparkSession,
    data_dir: str,
    log_table: str,
    start_query: Callable[..., StreamingQuery],
    *static_dfs: DataFrame,
) -> str:
    """Replay the full log through `start_query(stream, *static_dfs, state_path)` and return the state path."""
    sequence_col, read_stream = _LOG_SOURCES[log_table]
    landing_path = new_scratch_path(spark, "landing")
    state_path = new_scratch_path(spark, "stream")
    backfill(
        split_log_into_batches(
            load(spark, data_dir, log_table), sequence_col, BACKFILL_BATCH_COUNT
        ),
        deliver=lambda batch: batch.write.mode("append").parquet(landing_path),
        start=lambda: start_query(
            read_stream(spark, landing_path), *static_dfs, state_path
        ),
    )
    return state_path


STREAM_EDGE_FILES_SQL = f"""
    WITH {PARSED_EDGES_CTES}
    SELECT least(l.src, l.dst) AS src, greatest(l.src, l.dst) AS dst, count(*) AS times_listed
    FROM listed l WHERE l.src <> l.dst GROUP BY 1, 2"""

STREAM_DEGREES_SQL = f"""
    WITH {LATEST_CHANGES_CTES}
    SELECT id, count(*) FILTER (kind = 'add') AS degree
    FROM (SELECT unnest([src, dst]) AS id, kind FROM decided) GROUP BY id"""

STREAM_PIVOT_CLUSTER_SQL = f"""
    WITH RECURSIVE {LATEST_CHANGES_CTES},
    listed AS (
        SELECT src, dst FROM decided WHERE kind = 'add'
        UNION ALL SELECT unnest([src, dst]), unnest([src, dst]) FROM decided),
    {GRAPH_CTES}, {SEEDED_ORDER_CTE}, {PIVOT_ROUNDS_CTES}
    SELECT id, cluster_id FROM clustered"""

STREAM_DAILY_CUT_SHARE_SQL = f"""
    WITH {LATEST_CHANGES_CTES}
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, kind,
           count(*) FILTER (a.cluster_id = b.cluster_id) AS n_inside,
           count(*) FILTER (a.cluster_id <> b.cluster_id) AS n_cut,
           count(*) FILTER (a.id IS NULL OR b.id IS NULL) AS n_unassigned,
           n_cut / nullif(n_inside + n_cut, 0) AS cut_share
    FROM counting LEFT JOIN stored_clusters a ON a.id = src LEFT JOIN stored_clusters b ON b.id = dst
    GROUP BY change_date, kind"""

STREAM_DISAGREEMENTS_SQL = f"""
    WITH {SOCIAL_GRAPH_CTES}, {LATEST_CHANGES_CTES}, {CHANGED_EDGES_CTE},
    ends AS (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS nbr FROM changed)
    SELECT a.cluster_id, count(*) FILTER (a.cluster_id = b.cluster_id) // 2 AS inside,
           count(DISTINCT a.id) * (count(DISTINCT a.id) - 1) // 2 - inside AS missing,
           count(*) FILTER (a.cluster_id <> b.cluster_id) AS cut
    FROM stored_clusters a LEFT JOIN ends USING (id) LEFT JOIN stored_clusters b ON b.id = nbr
    GROUP BY a.cluster_id"""

STREAM_CLUSTER_SIZES_SQL = f"""
    WITH {MOVE_REQUEST_CTES},
    sides AS (SELECT *, unnest(list_distinct([old_label, new_label])) AS cluster_id FROM requested)
    SELECT cluster_id, count(*) FILTER (new_label = cluster_id) AS cluster_size,
           count(*) FILTER (old_label <> cluster_id) AS gained, count(*) FILTER (new_label <> cluster_id) AS lost
    FROM sides GROUP BY cluster_id"""
