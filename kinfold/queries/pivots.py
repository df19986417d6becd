"""Queries that expose each step of the first pivot round, using the priorities in `vertex_draws`."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators import cohesion, pivots
from kinfold.operators.edges import vertices
from kinfold.operators.graph import Graph
from kinfold.plans.snapshots import snapshot
from kinfold.queries.sql_parts import (
    SOCIAL_GRAPH_CTES,
    SUPPLIED_ORDER_CTES,
    build_seeded_priority_sql,
)
from kinfold.sources.dataset import load


def vertex_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the priority of each vertex in the social graph using the default seed."""
    return pivots.vertex_priorities(vertices(load(spark, data_dir, "social_edges")))


def local_minima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices with no lower-priority neighbor, flagging which tie-breaking rules make them pivots."""
    return pivots.minima_with_ties(
        load(spark, data_dir, "social_edges"), load(spark, data_dir, "vertex_draws")
    )


def pivot_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims: rows pairing each pivot with itself and with each of its neighbors."""
    _, claims = _load_graph_and_claims(spark, data_dir)
    return claims


def neighborhood_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each neighbor of a pivot, return the count and fraction of the pivot's other neighbors adjacent to it."""
    return cohesion.neighborhood_support(*_load_graph_and_claims(spark, data_dir))


def cohesion_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims that remain after one pass of the cohesion filter."""
    return cohesion.cohesion_filter(*_load_graph_and_claims(spark, data_dir))


def cohesion_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claims that remain after iterating the cohesion filter to convergence."""
    return cohesion.cohesion_core(*_load_graph_and_claims(spark, data_dir))


def resolve_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claimed vertex with its assigned pivot and the number of pivots that claimed it."""
    return pivots.resolve_claims(
        pivot_claims(spark, data_dir), load(spark, data_dir, "vertex_draws")
    )


def _load_graph_and_claims(
    spark: SparkSession, data_dir: str
) -> tuple[Graph, DataFrame]:
    graph = Graph.of(load(spark, data_dir, "social_edges")).partitioned().saved()
    minima = snapshot(pivots.local_minima(graph, load(spark, data_dir, "vertex_draws")))
    return graph, pivots.pivot_claims(graph, minima.df)


_FIRST_ROUND_CTES = f"""{SOCIAL_GRAPH_CTES}, {SUPPLIED_ORDER_CTES},
    minima AS (
        SELECT a.id AS pivot_id FROM ranked a LEFT JOIN contacts c USING (id) LEFT JOIN ranked b ON b.id = c.nbr
        GROUP BY a.id HAVING count(*) FILTER (b.place < a.place) = 0),
    around AS (SELECT pivot_id, nbr AS id FROM minima JOIN contacts ON id = pivot_id)"""

# For each candidate in table {0}, count the adjacent candidates of the same pivot.
_SUPPORT_SELECT = """
    SELECT a.pivot_id, a.id, count(b.id) AS links, count(*) OVER (PARTITION BY a.pivot_id) AS candidates
    FROM {0} a LEFT JOIN contacts c ON c.id = a.id LEFT JOIN {0} b ON b.pivot_id = a.pivot_id AND b.id = c.nbr
    GROUP BY a.pivot_id, a.id"""

_SELF_CLAIMS_SELECT = "SELECT pivot_id, pivot_id AS id FROM minima"

VERTEX_PRIORITIES_SQL = f"WITH {SOCIAL_GRAPH_CTES} SELECT id, {build_seeded_priority_sql('id')} AS priority FROM nodes"

LOCAL_MINIMA_SQL = f"""
    WITH {SOCIAL_GRAPH_CTES}, {SUPPLIED_ORDER_CTES}
    SELECT a.id, count(*) FILTER (b.priority = a.priority AND b.id < a.id) = 0 AS wins_by_id,
           count(*) FILTER (b.priority = a.priority) = 0 AS wins_strictly
    FROM drawn a LEFT JOIN contacts c USING (id) LEFT JOIN drawn b ON b.id = c.nbr
    GROUP BY a.id HAVING count(*) FILTER (b.priority < a.priority) = 0"""

PIVOT_CLAIMS_SQL = (
    f"WITH {_FIRST_ROUND_CTES} {_SELF_CLAIMS_SELECT} UNION ALL SELECT * FROM around"
)

NEIGHBORHOOD_SUPPORT_SQL = f"""
    WITH {_FIRST_ROUND_CTES}
    SELECT *, if(candidates = 1, 1, links / (candidates - 1)) AS ratio FROM ({_SUPPORT_SELECT.format("around")})"""

COHESION_FILTER_SQL = f"""
    WITH {_FIRST_ROUND_CTES} {_SELF_CLAIMS_SELECT}
    UNION ALL SELECT pivot_id, id FROM ({_SUPPORT_SELECT.format("around")}) WHERE links >= candidates // 2"""

COHESION_CORE_SQL = f"""
    WITH RECURSIVE {_FIRST_ROUND_CTES},
    passes AS (
        SELECT pivot_id, id, true AS stays, false AS is_stable FROM around
        UNION ALL (
            WITH pending AS (SELECT pivot_id, id FROM passes WHERE stays AND NOT is_stable)
            SELECT pivot_id, id, links >= candidates // 2,
                   bool_and(links >= candidates // 2) OVER (PARTITION BY pivot_id)
            FROM ({_SUPPORT_SELECT.format("pending")})))
    {_SELF_CLAIMS_SELECT} UNION ALL SELECT pivot_id, id FROM passes WHERE is_stable"""

RESOLVE_CLAIMS_SQL = f"""
    WITH {_FIRST_ROUND_CTES}
    SELECT c.id, arg_min(pivot_id, place) AS cluster_id, count(*) AS n_claims
    FROM ({_SELF_CLAIMS_SELECT} UNION ALL SELECT * FROM around) c JOIN ranked r ON r.id = pivot_id GROUP BY c.id"""
