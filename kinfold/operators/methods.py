"""Registry of clustering methods, and method selection by graph size."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from kinfold.operators.clustering import cohesive_cluster, core_cluster, pivot_cluster
from kinfold.operators.cohesion import DEFAULT_THRESHOLD_PCT, CohesionRule
from kinfold.operators.graph import Graph
from kinfold.operators.refinement import DEFAULT_STEPS, refine
from kinfold.plans.runs import Runs

# Maximum edge counts at which refinement and the cohesion filter, respectively, are worth their cost.
SMALL_GRAPH_EDGES = 10_000
MEDIUM_GRAPH_EDGES = 1_000_000

PIVOT_METHODS = Runs("method", ["pivot", "cohesive", "core"])


def cluster_and_refine(
    edges: DataFrame | Graph,
    max_iterations: int = DEFAULT_STEPS,
    mode: str = "synchronous",
    **options: Any,
) -> DataFrame:
    """Run `core_cluster` followed by `refine`. A label is not guaranteed to be the id of a member of its cluster."""
    graph = Graph.of(edges).partitioned().saved()
    return refine(graph, core_cluster(graph, **options), max_iterations, mode)


METHODS: dict[str, Callable[..., DataFrame]] = {
    "pivot": pivot_cluster,
    "cohesive": cohesive_cluster,
    "core": core_cluster,
    "refined": cluster_and_refine,
}


def select_method_by_size(
    n_edges: int, small: int = SMALL_GRAPH_EDGES, medium: int = MEDIUM_GRAPH_EDGES
) -> str:
    """Return the name of the most thorough method suitable for a graph with `n_edges` edges."""
    return "refined" if n_edges <= small else "core" if n_edges <= medium else "pivot"


def auto_cluster(
    edges: DataFrame | Graph,
    small: int = SMALL_GRAPH_EDGES,
    medium: int = MEDIUM_GRAPH_EDGES,
    on_limit: str = "singletons",
    **options: Any,
) -> DataFrame:
    """Cluster with the method chosen by `select_method_by_size`, returning rows of (id, cluster_id, method).

    With the default `on_limit`, it always runs to completion.
    """
    graph = Graph.of(edges).saved()
    method = select_method_by_size(graph.n_edges, small, medium)
    clustered = METHODS[method](graph, on_limit=on_limit, **options)
    return clustered.select(*graph.by, "id", "cluster_id", lit(method).alias("method"))


def cluster_with_all_methods(edges: DataFrame | Graph, **options: Any) -> DataFrame:
    """Cluster with each of the `PIVOT_METHODS` in one loop, returning rows of (method, id, cluster_id, round_no)."""
    rule = CohesionRule(
        threshold_pct=expr(f"if(method = 'pivot', 0, {DEFAULT_THRESHOLD_PCT})"),
        until_stable=expr("method = 'core'"),
        runs=PIVOT_METHODS,
    )
    return pivot_cluster(edges, cohesion=rule, **options)


def graph_profile(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Profile each graph: n_rows, n_null_rows, n_loops, n_vertices, n_edges, max_degree and the selected `method`."""
    endpoints_not_null = "src IS NOT NULL AND dst IS NOT NULL"
    low, high = (
        expr(f"if({endpoints_not_null}, {sql_func}(src, dst), NULL)")
        for sql_func in ("least", "greatest")
    )
    # All rows with a null endpoint are grouped under (NULL, NULL), so a single scan produces every count.
    pair_counts = edges.groupBy(*by, low.alias("low"), high.alias("high")).count()
    endpoints = pair_counts.selectExpr(
        "*", "posexplode(array(low, high)) AS (side, id)"
    )
    vertex_stats = endpoints.groupBy(*by, "id").agg(
        expr("sum(if(side = 0, count, 0)) AS rows"),
        expr("sum(if(side = 0 AND low = high, count, 0)) AS loops"),
        expr("count_if(low <> high) AS degree"),
    )
    profile = vertex_stats.groupBy(*by).agg(
        expr("coalesce(sum(rows), 0) AS n_rows"),
        expr("coalesce(sum(if(id IS NULL, rows, 0)), 0) AS n_null_rows"),
        expr("coalesce(sum(loops), 0) AS n_loops"),
        expr("count(id) AS n_vertices"),
        expr("coalesce(sum(degree), 0) div 2 AS n_edges"),
        expr("coalesce(max(degree), 0) AS max_degree"),
    )
    n_edges = col("n_edges")
    method = when(n_edges <= SMALL_GRAPH_EDGES, "refined").when(
        n_edges <= MEDIUM_GRAPH_EDGES, "core"
    )
    return profile.withColumn("method", method.otherwise("pivot"))
