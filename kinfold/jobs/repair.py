"""Job that repairs a stored clustering and reports the improvement."""

import logging

from pyspark.sql import DataFrame

from kinfold.operators.edges import simple_edges
from kinfold.operators.eviction import evict_misfits
from kinfold.operators.graph import Graph
from kinfold.operators.scoring import clustering_totals
from kinfold.plans.snapshots import save_parquet, snapshot, temporary_snapshots

log = logging.getLogger(__name__)


def eviction_job(
    edges: DataFrame, assignment: DataFrame, output_path: str
) -> DataFrame:
    """Write the result of `evict_misfits` to a new Parquet table and return a DataFrame that reads from it.

    Logs the disagreement count before and after eviction, along with the all-singletons baseline, which is
    an upper bound for the repaired clustering.
    """
    with temporary_snapshots():
        graph = Graph(snapshot(simple_edges(edges)).df, assignment.select("id"))
        repaired_df = save_parquet(
            evict_misfits(graph.edges, assignment), output_path
        ).df
        totals_before = clustering_totals(graph, assignment).first()
        totals_after = clustering_totals(
            graph, repaired_df.select("id", "cluster_id")
        ).first()
    log.info(
        "disagreements: %d before eviction, %d after, %d with every vertex alone",
        totals_before.disagreements,
        totals_after.disagreements,
        totals_before.n_edges,
    )
    return repaired_df
