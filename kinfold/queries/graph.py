"""Queries that prepare and profile graphs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from kinfold.functions.priority import MAX_PRIORITY
from kinfold.operators import edges, methods, triangles
from kinfold.queries.sql_parts import SOCIAL_GRAPH_CTES, SUPPLIED_ORDER_CTES
from kinfold.sources.dataset import load


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social graph's edge rows, normalized so that `src <= dst`."""
    return edges.canonical_edges(load(spark, data_dir, "social_edges"))


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct vertices of the social graph."""
    return edges.vertices(load(spark, data_dir, "social_edges"))


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social graph's edge rows in both directions, excluding self-loops."""
    return edges.adjacency(load(spark, data_dir, "social_edges"))


def simple_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social graph's deduplicated undirected edges, excluding self-loops."""
    return edges.simple_edges(load(spark, data_dir, "social_edges"))


def neighbor_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's sorted neighbors as comma-separated strings, in chunks of 1,000."""
    chunks = edges.neighbor_lists(load(spark, data_dir, "social_edges"))
    return chunks.withColumn(
        "neighbors", array_join(col("neighbors").cast("array<string>"), ",")
    )


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's raw degree and distinct neighbor count."""
    return edges.degrees(load(spark, data_dir, "social_edges"))


def attach_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vertex to its supplied priority, defaulting to `MAX_PRIORITY`."""
    return edges.attach_attribute(
        vertices(spark, data_dir), load(spark, data_dir, "vertex_draws"), MAX_PRIORITY
    )


def labeled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each edge row of the social graph to the stored cluster IDs of its endpoints."""
    return edges.labeled_edges(
        load(spark, data_dir, "social_edges"), load(spark, data_dir, "stored_clusters")
    )


def remove_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that are not in `retired_vertices`."""
    return edges.remove_vertices(
        vertices(spark, data_dir), load(spark, data_dir, "retired_vertices")
    )


def induced_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social graph's edge rows where neither endpoint is in `retired_vertices`."""
    retired_ids = load(spark, data_dir, "retired_vertices").select("id").distinct()
    return edges.subgraph_without(load(spark, data_dir, "social_edges"), retired_ids)


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size statistics and the recommended clustering method for each graph in the suite."""
    return methods.graph_profile(load(spark, data_dir, "suite_edges"), by=["graph_id"])


def bad_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the adjacent and non-adjacent pairs among each vertex's neighbors."""
    return triangles.bad_triangle_counts(load(spark, data_dir, "social_edges"))


def bad_triangle_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disjoint bad triangles, whose count is a lower bound on any clustering's disagreements."""
    return triangles.bad_triangle_packing(load(spark, data_dir, "social_edges"))


CANONICAL_EDGES_SQL = f"WITH {SOCIAL_GRAPH_CTES} SELECT least(src, dst) AS src, greatest(src, dst) AS dst FROM listed"

VERTICES_SQL = f"WITH {SOCIAL_GRAPH_CTES} SELECT * FROM nodes"

ADJACENCY_SQL = """
    SELECT src AS id, dst AS nbr FROM social_edges WHERE src <> dst
    UNION ALL SELECT dst, src FROM social_edges WHERE src <> dst"""

SIMPLE_EDGES_SQL = f"WITH {SOCIAL_GRAPH_CTES} SELECT * FROM edges"

NEIGHBOR_LISTS_SQL = f"""
    WITH {SOCIAL_GRAPH_CTES},
    entries AS (
        SELECT id, nbr, (row_number() OVER (PARTITION BY id ORDER BY nbr) - 1) // 1000 AS chunk_no
        FROM nodes LEFT JOIN ({ADJACENCY_SQL}) USING (id))
    SELECT id, chunk_no, coalesce(string_agg(nbr::VARCHAR, ',' ORDER BY nbr), '') AS neighbors
    FROM entries GROUP BY ALL"""

DEGREES_SQL = f"""
    WITH {SOCIAL_GRAPH_CTES}
    SELECT id, count(*) AS degree, count(DISTINCT nbr) FILTER (nbr <> id) AS n_neighbors
    FROM (SELECT src AS id, dst AS nbr FROM listed UNION ALL SELECT dst, src FROM listed) GROUP BY id"""

ATTACH_ATTRIBUTE_SQL = (
    f"WITH {SOCIAL_GRAPH_CTES}, {SUPPLIED_ORDER_CTES} SELECT * FROM drawn"
)

LABELED_EDGES_SQL = f"""
    WITH {SOCIAL_GRAPH_CTES}
    SELECT src, dst, a.cluster_id AS src_cluster, b.cluster_id AS dst_cluster
    FROM listed LEFT JOIN stored_clusters a ON a.id = src LEFT JOIN stored_clusters b ON b.id = dst"""

REMOVE_VERTICES_SQL = f"WITH {SOCIAL_GRAPH_CTES} SELECT id FROM nodes EXCEPT SELECT id FROM retired_vertices"

INDUCED_SUBGRAPH_SQL = f"""
    WITH {SOCIAL_GRAPH_CTES}
    SELECT src, dst FROM listed
    ANTI JOIN retired_vertices a ON a.id = src ANTI JOIN retired_vertices b ON b.id = dst"""

GRAPH_PROFILE_SQL = """
    WITH listed AS (SELECT * FROM suite_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
    degrees AS (
        SELECT graph_id, src AS id, count(*) FILTER (src <> dst) AS degree
        FROM (SELECT graph_id, src, dst FROM listed UNION SELECT graph_id, dst, src FROM listed) GROUP BY ALL),
    raw AS (
        SELECT graph_id, count(*) AS n_rows, count(*) FILTER (src IS NULL OR dst IS NULL) AS n_null_rows,
               count(*) FILTER (src = dst) AS n_loops
        FROM suite_edges GROUP BY graph_id),
    sized AS (
        SELECT raw.*, count(id) AS n_vertices, (coalesce(sum(degree), 0) // 2)::BIGINT AS n_edges,
               coalesce(max(degree), 0) AS max_degree
        FROM raw LEFT JOIN degrees USING (graph_id) GROUP BY ALL)
    SELECT *, CASE WHEN n_edges <= 10000 THEN 'refined' WHEN n_edges <= 1000000 THEN 'core' ELSE 'pivot' END AS method
    FROM sized"""

BAD_TRIANGLE_COUNTS_SQL = f"""
    WITH {SOCIAL_GRAPH_CTES},
    degrees AS (SELECT id, count(nbr) AS degree FROM nodes LEFT JOIN contacts USING (id) GROUP BY id),
    corners AS (
        SELECT unnest([a.src, a.dst, b.dst]) AS id
        FROM edges a JOIN edges b ON b.src = a.dst JOIN edges c ON c.src = a.src AND c.dst = b.dst)
    SELECT d.id, degree, count(c.id) AS triangles, degree * (degree - 1) // 2 - count(c.id) AS bad_triangles
    FROM degrees d LEFT JOIN corners c ON c.id = d.id GROUP BY d.id, degree"""
