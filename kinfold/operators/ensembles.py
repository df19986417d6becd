"""Compare or combine multiple clusterings of the same graph.

All runs go through a single loop, identified by an extra key column, so they share their Spark jobs and
the edge list is cleaned only once.
"""

import logging
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kinfold.functions.priority import DEFAULT_SEED
from kinfold.operators.clustering import pivot_cluster
from kinfold.operators.cohesion import CohesionRule
from kinfold.operators.graph import Graph
from kinfold.operators.methods import PIVOT_METHODS, cluster_with_all_methods
from kinfold.operators.scoring import label_edges_per_run, totals_per_run
from kinfold.operators.sharded_runs import build_majority_graph
from kinfold.plans.literals import create_literal_table
from kinfold.plans.runs import Runs

log = logging.getLogger(__name__)


def best_of_seeds(
    edges: DataFrame | Graph,
    seeds: Sequence[int] = (1, 2, 3, DEFAULT_SEED),
    **options: Any,
) -> DataFrame:
    """Return the pivot clustering with the fewest disagreements, as rows of (id, cluster_id, seed, disagreements).

    Ties are broken by the lowest seed. Every seed's score is logged.
    """
    graph = Graph.of(edges).partitioned().saved()
    runs = Runs("seed", seeds)
    clustered = pivot_cluster(graph.repeated(runs), seed=col("seed"), **options)
    costs = dict(
        sorted(
            totals_per_run(graph, clustered, runs)
            .select("seed", "disagreements")
            .collect()
        )
    )
    for seed, cost in costs.items():
        log.info("seed %d: %d disagreements", seed, cost)
    best_seed = min(costs, key=costs.get)
    best_run = clustered.filter(col("seed") == best_seed)
    return best_run.select(
        "id",
        "cluster_id",
        "seed",
        lit(costs[best_seed]).cast("bigint").alias("disagreements"),
    )


def consensus_cluster(
    edges: DataFrame | Graph,
    seeds: Sequence[int] = (1, 2, 3),
    final_seed: int = DEFAULT_SEED,
    **options: Any,
) -> DataFrame:
    """Cluster using only the *stable* edges, whose endpoints share a cluster for a majority of the `seeds`.

    This reduces sensitivity to any one random ordering. Returns rows of (id, cluster_id, stable_degree).
    """
    graph = Graph.of(edges).partitioned().saved()
    runs = Runs("seed", seeds)
    clustered = pivot_cluster(graph.repeated(runs), seed=col("seed"), **options)
    if graph.sharded is not None and not graph.by:
        stable_graph = Graph.from_shards(
            build_majority_graph(graph.sharded, clustered, runs)
        )
    else:
        votes_sql = " + ".join(
            f"int(src_clusters[{run}] = dst_clusters[{run}])"
            for run in range(len(runs))
        )
        stable_edges = label_edges_per_run(graph, clustered, runs).filter(
            f"2 * ({votes_sql}) > {len(runs)}"
        )
        stable_graph = (
            Graph(stable_edges.select("src", "dst"), graph.vertices)
            .saved()
            .partitioned()
        )
    consensus = pivot_cluster(stable_graph, seed=final_seed, **options).join(
        stable_graph.degrees(), "id", "left"
    )
    return consensus.selectExpr(
        "id", "cluster_id", "coalesce(degree, 0) AS stable_degree"
    )


def method_comparison(edges: DataFrame | Graph, **options: Any) -> DataFrame:
    """Score the "pivot", "cohesive" and "core" methods against a "singletons" baseline of one cluster per vertex.

    Returns rows of (method, rounds, n_clusters, cut, missing, disagreements).
    """
    graph = Graph.of(edges).partitioned().saved()
    scores = totals_per_run(
        graph, cluster_with_all_methods(graph, **options), PIVOT_METHODS
    )
    baseline = create_literal_table(
        scores.sparkSession,
        [("singletons", 0, graph.n_vertices, graph.n_edges, 0, graph.n_edges)],
        "method string, rounds bigint, n_clusters bigint, cut bigint, missing bigint, disagreements bigint",
    )
    return scores.select(*baseline.columns).union(baseline)


def threshold_sweep(
    edges: DataFrame | Graph, thresholds: Sequence[int] = (30, 50, 70), **options: Any
) -> DataFrame:
    """Score `core_cluster` at each threshold to show the trade-off between disagreements and fragmentation.

    Returns rows of (threshold_pct, rounds, n_clusters, n_singletons, disagreements).
    """
    graph = Graph.of(edges).partitioned().saved()
    runs = Runs("threshold_pct", thresholds)
    rule = CohesionRule(col("threshold_pct"), until_stable=True, runs=runs)
    scores = totals_per_run(graph, pivot_cluster(graph, cohesion=rule, **options), runs)
    return scores.select(
        "threshold_pct", "rounds", "n_clusters", "n_singletons", "disagreements"
    )
