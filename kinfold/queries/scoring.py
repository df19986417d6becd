"""Queries that describe and score the stored clustering of the social graph."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators import labels, scoring
from kinfold.queries.sql_parts import STORED_GRAPH_CTES
from kinfold.sources.dataset import load, load_clustered_graph


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices in each cluster."""
    return labels.cluster_sizes(load(spark, data_dir, "stored_clusters"))


def with_cluster_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex with the size of its cluster."""
    return labels.with_cluster_size(load(spark, data_dir, "stored_clusters"))


def number_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel the clusters with consecutive IDs from 1 to K."""
    return labels.number_clusters(load(spark, data_dir, "stored_clusters"))


def intra_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vertex's intra-cluster degree from the raw edge rows."""
    return scoring.intra_degrees(*load_clustered_graph(spark, data_dir))


def vertex_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the disagreements (cut edges plus missing intra-cluster edges) for each vertex."""
    return scoring.vertex_disagreements(*load_clustered_graph(spark, data_dir))


def cut_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw edge rows whose endpoints are in different clusters."""
    return scoring.cut_edges(*load_clustered_graph(spark, data_dir))


def missing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-adjacent vertex pairs within each cluster."""
    return scoring.missing_pairs(*load_clustered_graph(spark, data_dir))


def total_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clustering's total disagreement count as a single row."""
    return scoring.total_disagreements(*load_clustered_graph(spark, data_dir))


def fragmentation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate vertex counts and disagreements by cluster size bucket."""
    return scoring.fragmentation_report(*load_clustered_graph(spark, data_dir))


def worst_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-cost clusters, each with its highest-cost member."""
    return scoring.worst_clusters(*load_clustered_graph(spark, data_dir))


def cluster_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of adjacent clusters with the cost delta of merging them."""
    return scoring.cluster_graph(*load_clustered_graph(spark, data_dir))


_COST_CTES = f"""WITH {STORED_GRAPH_CTES},
    by_vertex AS (
        SELECT id, cluster_id, cluster_size, count(*) FILTER (own = other) AS inside,
               cluster_size - 1 - inside AS missing, count(*) FILTER (own <> other) AS cut
        FROM stored_clusters JOIN sizes USING (cluster_id) LEFT JOIN labeled USING (id)
        GROUP BY id, cluster_id, cluster_size),
    by_cluster AS (
        SELECT cluster_id, cluster_size, (sum(v.inside) // 2)::BIGINT AS inside,
               (sum(v.missing) // 2)::BIGINT AS missing, sum(v.cut)::BIGINT AS cut,
               first(id ORDER BY v.missing + v.cut DESC, id) AS worst_member
        FROM by_vertex v GROUP BY cluster_id, cluster_size)"""

_LABELED_EDGES_SELECT = """
    SELECT src, dst, a.cluster_id AS src_cluster, b.cluster_id AS dst_cluster
    FROM social_edges JOIN stored_clusters a ON a.id = src JOIN stored_clusters b ON b.id = dst"""

CLUSTER_SIZES_SQL = "SELECT cluster_id, count(*) AS cluster_size FROM stored_clusters GROUP BY cluster_id"

WITH_CLUSTER_SIZE_SQL = "SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM stored_clusters"

NUMBER_CLUSTERS_SQL = "SELECT id, dense_rank() OVER (ORDER BY cluster_id) AS cluster_id FROM stored_clusters"

INTRA_DEGREES_SQL = f"""
    WITH ends AS (SELECT unnest([src, dst]) AS id FROM ({_LABELED_EDGES_SELECT}) WHERE src_cluster = dst_cluster)
    SELECT s.id, count(e.id) AS intra_degree FROM stored_clusters s LEFT JOIN ends e ON e.id = s.id GROUP BY s.id"""

VERTEX_DISAGREEMENTS_SQL = f"""
    {_COST_CTES} SELECT id, cluster_id, missing, cut, missing + cut AS disagreements FROM by_vertex"""

CUT_EDGES_SQL = f"{_LABELED_EDGES_SELECT} WHERE a.cluster_id <> b.cluster_id"

MISSING_PAIRS_SQL = (
    f"{_COST_CTES} SELECT cluster_id, cluster_size, inside, missing FROM by_cluster"
)

TOTAL_DISAGREEMENTS_SQL = f"""
    {_COST_CTES}
    SELECT *, cut + missing AS disagreements FROM (
        SELECT count(*) // 2 AS n_edges, count(*) FILTER (own <> other) // 2 AS cut,
               (SELECT coalesce(sum(missing), 0)::BIGINT FROM by_cluster) AS missing
        FROM labeled)"""

FRAGMENTATION_REPORT_SQL = f"""
    {_COST_CTES}
    SELECT (2 ** floor(log2(cluster_size)))::BIGINT AS size_band, count(*) AS n_clusters,
           sum(cluster_size)::BIGINT AS n_vertices, sum(inside)::BIGINT AS inside,
           sum(missing)::BIGINT AS missing, sum(cut)::BIGINT AS cut_ends
    FROM by_cluster GROUP BY size_band"""

WORST_CLUSTERS_SQL = f"""
    {_COST_CTES}
    SELECT cluster_id, row_number() OVER (ORDER BY missing + cut DESC, cluster_id) AS place,
           cluster_size, missing, cut, worst_member
    FROM by_cluster QUALIFY place <= 100"""

CLUSTER_GRAPH_SQL = f"""
    WITH {STORED_GRAPH_CTES}
    SELECT own AS cluster_a, other AS cluster_b, count(*) AS links,
           a.cluster_size * b.cluster_size - 2 * count(*) AS merge_delta
    FROM labeled JOIN sizes a ON a.cluster_id = own JOIN sizes b ON b.cluster_id = other
    WHERE own < other GROUP BY own, other, a.cluster_size, b.cluster_size"""
