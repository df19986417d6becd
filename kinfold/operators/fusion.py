"""Fuse several clusterings of one graph into a clustering that is no worse than any of them.

A *region* of two clusterings is a minimal set of vertices that splits no cluster of either. Regions are
independent of each other, so the lower-cost clustering can be selected in each one.

A cluster's *balance* is its number of vertex pairs minus twice its internal edges, i.e. its cost relative to
singletons. The edges are only needed for the balances, which are computed for all clusterings in one pass.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from kinfold.functions.counting import total
from kinfold.operators.edges import simple_edges, vertices
from kinfold.operators.graph import Graph
from kinfold.operators.repair import connected_components
from kinfold.operators.scoring import cluster_scores
from kinfold.plans.joins import join_skewed
from kinfold.plans.runs import Runs
from kinfold.plans.snapshots import Snapshot, snapshot, temporary_snapshots

log = logging.getLogger(__name__)


def fuse_clusterings(edges: DataFrame | Graph, solutions: DataFrame) -> DataFrame:
    """Fuse the clusterings in rows of (solution, id, cluster_id) into rows of (id, cluster_id), one per vertex.

    Every vertex starts as a singleton. Each solution, in name order, then replaces the clusters of the regions
    in which it has strictly fewer disagreements. Within a solution, unknown vertices and rows with a null are
    ignored, and a vertex without exactly one label is a singleton. A cluster is labeled with its smallest id.

    The disagreements of every solution and of the result are logged. Each solution takes a few dozen Spark jobs.
    """
    with temporary_snapshots() as retain:
        graph = Graph.of(edges).saved()
        solution_names = sorted(
            name
            for (name,) in solutions.select("solution").dropna().distinct().collect()
        )
        fused = snapshot(
            graph.vertices.selectExpr("id", "id AS cluster_id", "0L AS balance"),
            graph.size,
        )
        if solution_names:
            candidates = _build_candidate_clusters(
                graph, solutions, Runs("solution", solution_names)
            )
        for name in solution_names:
            candidate_df = candidates.df.filter(col("solution") == name)
            fused, balance = _fuse_solution(
                fused,
                candidate_df.selectExpr(
                    "id", "cluster_id AS offer", "balance AS offer_balance"
                ),
            )
            log.info("%s: %d disagreements", name, graph.n_edges + balance)
        log.info(
            "fused clustering: %d disagreements",
            graph.n_edges + fused.measures.get("balance", 0),
        )
        return retain(fused).df.select("id", "cluster_id")


def _build_candidate_clusters(
    graph: Graph, solutions: DataFrame, runs: Runs
) -> Snapshot:
    """Return rows of (solution, id, cluster_id, balance).

    Each cluster is labeled with its smallest member id, and its balance is stored on that member's row.
    """
    grouped = solutions.dropna(subset=["solution", "id", "cluster_id"]).groupBy(
        "solution", "id"
    )
    labels = grouped.agg(
        expr(
            "if(min(cluster_id) = max(cluster_id), min(cluster_id), NULL) AS cluster_id"
        )
    )
    members = snapshot(
        labels.filter("cluster_id IS NOT NULL").join(graph.vertices, "id", "left_semi")
    )
    min_ids = members.df.groupBy("solution", "cluster_id").agg(
        expr("min(id) AS smallest")
    )
    clusters = cluster_scores(graph.repeated(runs), members.df).join(
        min_ids, ["solution", "cluster_id"]
    )
    scored = join_skewed(members.df, clusters, "cluster_id", by=["solution"])
    balance_expr = "if(id = smallest, missing - inside, 0) AS balance"
    return snapshot(
        scored.selectExpr("solution", "id", "smallest AS cluster_id", balance_expr),
        graph.size * len(runs),
    )


def _fuse_solution(current: Snapshot, candidate_df: DataFrame) -> tuple[Snapshot, int]:
    """Fuse one solution into the current clustering, and return the result with that solution's total balance."""
    with temporary_snapshots() as retain:
        joined = current.df.join(candidate_df, "id", "left").withColumn(
            "offer", coalesce("offer", "id")
        )
        combined = snapshot(
            joined.fillna(0, ["offer_balance"]),
            current.rows,
            offered=total("offer_balance"),
        )
        # Labels are member ids, so two clusters with the same label overlap and need no edge to share a region.
        overlaps = simple_edges(
            combined.df.selectExpr("cluster_id AS src", "offer AS dst")
        )
        regions = connected_components(
            Graph(overlaps, vertices(overlaps)), vertices(overlaps)
        )
        with_region = join_skewed(
            combined.df,
            regions.selectExpr("id", "cluster_id AS region"),
            {"cluster_id": "id"},
            "left",
        )
        with_region = snapshot(
            with_region.withColumn("region", coalesce("region", "cluster_id")),
            combined.rows,
        ).df

        comparisons = with_region.groupBy("region").agg(
            expr("sum(offer_balance) < sum(balance) AS is_better")
        )
        selected = join_skewed(with_region, comparisons, "region").selectExpr(
            "id",
            "if(is_better, offer, cluster_id) AS cluster_id",
            "if(is_better, offer_balance, balance) AS balance",
        )
        return (
            retain(current.replaced_by(selected, balance=total("balance"))),
            combined.measures["offered"],
        )
