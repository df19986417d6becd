"""Queries that refine the stored clustering of the social graph."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.jobs import tuning
from kinfold.jobs.repair import eviction_job
from kinfold.operators import refinement, repair
from kinfold.plans.scratch import new_scratch_path
from kinfold.plans.snapshots import save_parquet
from kinfold.queries.sql_parts import STORED_GRAPH_CTES
from kinfold.sources.dataset import load, load_clustered_graph


def neighbor_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vertex's neighbors by cluster."""
    return refinement.neighbor_cluster_counts(*load_clustered_graph(spark, data_dir))


def move_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost delta of moving each vertex individually to each neighboring cluster."""
    return refinement.move_deltas(*load_clustered_graph(spark, data_dir))


def best_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the move with the largest cost reduction for each vertex that has an improving move."""
    return refinement.best_moves(*load_clustered_graph(spark, data_dir))


def refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering after ten local search iterations in which all vertices move simultaneously."""
    return refinement.refine(*load_clustered_graph(spark, data_dir))


def refine_monotone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering after ten local search iterations that never increase its cost."""
    return refinement.refine(*load_clustered_graph(spark, data_dir), mode="monotone")


def refinement_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost after each of up to 50 iterations of `refine`."""
    return refinement.refinement_sweep(*load_clustered_graph(spark, data_dir))


def refine_keep_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the best clustering found in up to 50 iterations of `refine` to Parquet and read it back."""
    best_assignment = refinement.refine_keep_best(
        *load_clustered_graph(spark, data_dir)
    )
    return save_parquet(best_assignment, new_scratch_path(spark, "best-clusters")).df


def tuned_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best cohesion-filtered clustering over four seeds and up to ten `refine` iterations. Export it as CSV."""
    return tuning.tuned_clustering_job(
        load(spark, data_dir, "social_edges"), new_scratch_path(spark, "export")
    )


def merge_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge clusters until no merge lowers the cost and return the resulting clustering."""
    return repair.merge_fragments(*load_clustered_graph(spark, data_dir))


def split_disconnected_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cluster into its connected components and return the resulting clustering."""
    return repair.split_disconnected_clusters(*load_clustered_graph(spark, data_dir))


def evict_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evict poorly connected members from their clusters, write the clustering to a table, and read it back."""
    return eviction_job(
        *load_clustered_graph(spark, data_dir),
        new_scratch_path(spark, "repaired-clusters"),
    )


NEIGHBOR_CLUSTER_COUNTS_SQL = f"""
    WITH {STORED_GRAPH_CTES} SELECT id, other AS cluster_id, count(*) AS links FROM labeled GROUP BY ALL"""

MOVE_DELTAS_SQL = f"""
    WITH {STORED_GRAPH_CTES},
    touched AS (
        SELECT id, own, other, count(*) AS links,
               (sum(count(*) FILTER (own = other)) OVER (PARTITION BY id))::BIGINT AS at_home
        FROM labeled GROUP BY id, own, other)
    SELECT id, own AS from_cluster, other AS to_cluster,
           (b.cluster_size - 2 * links) - (a.cluster_size - 1 - 2 * at_home) AS delta
    FROM touched JOIN sizes a ON a.cluster_id = own JOIN sizes b ON b.cluster_id = other WHERE own <> other"""

BEST_MOVES_SQL = f"""
    SELECT * FROM ({MOVE_DELTAS_SQL}) WHERE delta < 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delta, to_cluster) = 1"""
