"""Queries that cluster the social graph, the graph suite, and co-purchased parts."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.jobs import resumable
from kinfold.operators import (
    baskets,
    clustering,
    comparison,
    ensembles,
    methods,
    scoring,
)
from kinfold.operators.graph import Graph
from kinfold.plans.scratch import new_scratch_path
from kinfold.plans.snapshots import save_parquet
from kinfold.queries.sql_parts import (
    GRAPH_CTES,
    PIVOT_ROUNDS_CTES,
    SEEDED_ORDER_CTE,
    SOCIAL_GRAPH_CTES,
    SUPPLIED_ORDER_CTES,
)
from kinfold.sources.dataset import load


def pivot_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the social graph with the basic parallel pivot algorithm."""
    return clustering.pivot_cluster(load(spark, data_dir, "social_edges"))


def cohesive_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the social graph with one pass of the cohesion filter per round."""
    return clustering.cohesive_cluster(load(spark, data_dir, "social_edges"))


def core_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the social graph, repeating the cohesion filter until it converges."""
    return clustering.core_cluster(load(spark, data_dir, "social_edges"))


def cluster_and_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `core_cluster` followed by ten steps of local search."""
    return methods.cluster_and_refine(load(spark, data_dir, "social_edges"))


def adaptive_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `core_cluster` with a threshold that decreases from 70 to 30 percent."""
    return clustering.adaptive_cluster(load(spark, data_dir, "social_edges"))


def round_capped_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `core_cluster` for at most three rounds, after which the remaining vertices become singletons."""
    return clustering.core_cluster(
        load(spark, data_dir, "social_edges"), max_rounds=3, on_limit="singletons"
    )


def pivot_cluster_given_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `pivot_cluster` with the priorities in `vertex_draws`."""
    priorities = load(spark, data_dir, "vertex_draws")
    return clustering.pivot_cluster(
        load(spark, data_dir, "social_edges"), priorities=priorities
    )


def sequential_pivot_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering that the sequential algorithm, processing one pivot at a time, would produce."""
    return clustering.sequential_pivot_cluster(load(spark, data_dir, "social_edges"))


def resumable_pivot_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `pivot_cluster`, stopping after the first round and then resuming from the saved state."""
    state_path = new_scratch_path(spark, "resumable-clustering")
    resumable.resumable_pivot_cluster(
        load(spark, data_dir, "social_edges"), state_path, stop_after=1
    )
    return resumable.resumable_pivot_cluster(
        load(spark, data_dir, "social_edges"), state_path
    )


def auto_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the social graph with a method selected by graph size."""
    return methods.auto_cluster(load(spark, data_dir, "social_edges"))


def best_of_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-cost pivot clustering across the seeds 1, 2, 3 and 42."""
    return ensembles.best_of_seeds(load(spark, data_dir, "social_edges"))


def consensus_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster on the edges that are intra-cluster in at least two of three pivot runs."""
    return ensembles.consensus_cluster(load(spark, data_dir, "social_edges"))


def round_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the convergence of `cohesive_cluster` by round."""
    return clustering.round_summary(cohesive_cluster(spark, data_dir))


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of the three pivot methods against a no-clustering baseline."""
    return ensembles.method_comparison(load(spark, data_dir, "social_edges"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and fragmentation of `core_cluster` at thresholds of 30, 50 and 70 percent."""
    return ensembles.threshold_sweep(load(spark, data_dir, "social_edges"))


def clustering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of the social graph, and the cluster and disagreement counts of its `pivot_cluster`."""
    graph = Graph.of(load(spark, data_dir, "social_edges")).saved()
    return scoring.clustering_report(graph, clustering.pivot_cluster(graph))


def cluster_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the clusters of a new `pivot_cluster` run to the stored clusters."""
    return comparison.cluster_lineage(
        pivot_cluster(spark, data_dir), load(spark, data_dir, "stored_clusters")
    )


def suite_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all graphs of the suite in one loop, write the clusterings as one table, and score each."""
    graphs = Graph.of(load(spark, data_dir, "suite_edges"), by=["graph_id"]).saved()
    written = save_parquet(
        clustering.pivot_cluster(graphs), new_scratch_path(spark, "suite-clusters")
    )
    totals = scoring.clustering_totals(graphs, written.df)
    return totals.select(
        "graph_id", "n_vertices", "n_edges", "n_clusters", "rounds", "disagreements"
    )


def copurchase_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the parts that share an order, write the cluster assignments as a table, and score the clusters."""
    orders = load(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey AS basket", "l_partkey AS id"
    )
    written = save_parquet(
        baskets.basket_cluster(orders), new_scratch_path(spark, "part-clusters")
    )
    return baskets.basket_cluster_scores(orders, written.df)


_SOCIAL_CLUSTERING_CTES = (
    f"WITH RECURSIVE {SOCIAL_GRAPH_CTES}, {SEEDED_ORDER_CTE}, {PIVOT_ROUNDS_CTES}"
)

# Computes the size and edge counts of each cluster from `clustered` and `contacts`.
_CLUSTER_SCORE_CTES = """
    tallies AS (
        SELECT a.cluster_id, count(DISTINCT a.id) AS cluster_size,
               count(*) FILTER (a.cluster_id = b.cluster_id) // 2 AS inside,
               count(*) FILTER (a.cluster_id <> b.cluster_id) AS cut
        FROM clustered a LEFT JOIN contacts c USING (id) LEFT JOIN clustered b ON b.id = c.nbr GROUP BY ALL),
    scores AS (
        SELECT cluster_id, cluster_size, inside, cluster_size * (cluster_size - 1) // 2 - inside AS missing, cut
        FROM tallies)"""

PIVOT_CLUSTER_SQL = f"{_SOCIAL_CLUSTERING_CTES} SELECT * FROM clustered"

PIVOT_CLUSTER_GIVEN_ORDER_SQL = f"""
    WITH RECURSIVE {SOCIAL_GRAPH_CTES}, {SUPPLIED_ORDER_CTES}, {PIVOT_ROUNDS_CTES} SELECT * FROM clustered"""

SEQUENTIAL_PIVOT_CLUSTER_SQL = f"""
    {_SOCIAL_CLUSTERING_CTES}
    SELECT c.id, arg_min(nbr, place) AS cluster_id
    FROM (SELECT * FROM contacts UNION ALL SELECT id, id FROM nodes) c JOIN ranked r ON r.id = nbr
    WHERE nbr IN (SELECT cluster_id FROM clustered) GROUP BY c.id"""

RESUMABLE_PIVOT_CLUSTER_SQL = PIVOT_CLUSTER_SQL

CLUSTERING_REPORT_SQL = f"""
    {_SOCIAL_CLUSTERING_CTES}, {_CLUSTER_SCORE_CTES}
    SELECT (SELECT count(*) FROM nodes) AS n_vertices, (SELECT count(*) FROM edges) AS n_edges,
           count(*) AS n_clusters, coalesce(sum(missing) + sum(cut) // 2, 0)::BIGINT AS disagreements
    FROM scores"""

CLUSTER_LINEAGE_SQL = f"""
    {_SOCIAL_CLUSTERING_CTES},
    matches AS (
        SELECT c.cluster_id, (sum(count(*)) OVER (PARTITION BY c.cluster_id))::BIGINT AS cluster_size,
               s.cluster_id AS old_cluster, count(s.id) AS overlap
        FROM clustered c LEFT JOIN stored_clusters s ON s.id = c.id GROUP BY c.cluster_id, s.cluster_id
        QUALIFY row_number() OVER (PARTITION BY c.cluster_id ORDER BY overlap DESC, old_cluster) = 1)
    SELECT *, overlap > 0 AND row_number() OVER heirs = 1 AS keeps_label
    FROM matches WINDOW heirs AS (PARTITION BY old_cluster ORDER BY overlap DESC, cluster_id)"""

COPURCHASE_CLUSTER_SQL = f"""
    WITH RECURSIVE listed AS (
        SELECT a.l_partkey AS src, b.l_partkey AS dst FROM lineitem a JOIN lineitem b USING (l_orderkey)
        WHERE a.l_partkey <= b.l_partkey),
    {GRAPH_CTES}, {SEEDED_ORDER_CTE}, {PIVOT_ROUNDS_CTES}, {_CLUSTER_SCORE_CTES}
    SELECT * FROM scores"""
