"""Compare multiple clusterings of one `ShardedGraph` edge by edge, without materializing a row per edge.

Assignments are (id, cluster_id) rows plus the run column. Every run must assign exactly the graph's vertices.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col

from kinfold.operators.sharded_graph import (
    ROUTING_COLUMNS,
    ShardedGraph,
    count_owned_vertices,
    publish_vertex_values,
)
from kinfold.plans.runs import Runs
from kinfold.plans.shards import Shard


def count_intra_cluster_edges(
    graph: ShardedGraph, assignments: DataFrame, runs: Runs
) -> DataFrame:
    """Count all edges (`edges`) and intra-cluster edges (`inside`) for each run and shard."""
    labels_df = _distribute_run_labels(graph, assignments, runs)
    counts_df = graph.shards.rows(
        partial(_count_shard_intra_edges, len(runs)),
        "run_no int, edges bigint, inside bigint",
        labels_df,
    )
    return counts_df.select(
        runs.array()[col("run_no")].alias(runs.name), "edges", "inside"
    )


def build_majority_graph(
    graph: ShardedGraph, assignments: DataFrame, runs: Runs
) -> ShardedGraph:
    """Keep all vertices, and only the edges whose endpoints share a cluster in more than half of the runs."""
    n_runs = len(runs)

    def has_majority(shard: Shard) -> np.ndarray:
        return 2 * sum(_is_intra_cluster(shard, run) for run in range(n_runs)) > n_runs

    return graph.restricted(
        has_majority, _distribute_run_labels(graph, assignments, runs)
    )


def _distribute_run_labels(
    graph: ShardedGraph, assignments: DataFrame, runs: Runs
) -> DataFrame:
    run_no = (array_position(runs.array(), col(runs.name)) - 1).alias("run_no")
    labels_df = (
        assignments.select(run_no, "id", "cluster_id").dropna().filter("run_no >= 0")
    )
    return graph.shards.reading(*ROUTING_COLUMNS).apply(
        partial(_publish_run_labels, len(runs)), graph.to_owners(labels_df)
    )


def _publish_run_labels(n_runs: int, shard: Shard) -> None:
    for run in range(n_runs):
        row_idx = np.flatnonzero((shard["run_no"] == run) & (shard["slot"] >= 0))
        labels = np.zeros(count_owned_vertices(shard), np.int64)
        is_labeled = np.zeros(count_owned_vertices(shard), bool)
        labels[shard["slot"][row_idx]], is_labeled[shard["slot"][row_idx]] = (
            shard["cluster_id"][row_idx],
            True,
        )
        publish_vertex_values(
            shard, **{f"label_{run}": labels, f"is_labeled_{run}": is_labeled}
        )


def _is_intra_cluster(shard: Shard, run: int) -> np.ndarray:
    """Return a mask of the adjacency entries whose endpoints share a cluster in the given run."""
    labels = shard[f"label_{run}"]
    is_labeled = shard[f"is_labeled_{run}"].astype(bool)
    ends, nbrs = shard["ends"], shard["nbrs"]
    return (labels[ends] == labels[nbrs]) & is_labeled[ends] & is_labeled[nbrs]


def _count_shard_intra_edges(n_runs: int, shard: Shard) -> dict[str, np.ndarray]:
    intra_counts = np.array(
        [
            np.count_nonzero(_is_intra_cluster(shard, run) & shard["rises"])
            for run in range(n_runs)
        ]
    )
    return {
        "run_no": np.arange(n_runs),
        "edges": np.full(n_runs, shard["rises"].sum()),
        "inside": intra_counts,
    }
