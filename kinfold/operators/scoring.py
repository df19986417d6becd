"""The cost of a clustering: `cut` edges between clusters, plus `missing` edges within them.

Missing edges are derived from cluster sizes and never materialized. An assignment has one row per vertex,
and edges with an unassigned endpoint are ignored. Unless a function says that it uses raw edge rows,
edge direction, duplicates and self-loops do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, arrays_zip, col, expr, inline, row_number

from kinfold.functions.counting import pair_count, total, sum_columns
from kinfold.operators.edges import (
    attach_to_ends,
    edge_endpoints,
    labeled_edges,
    count_pair_occurrences,
)
from kinfold.operators.graph import Graph
from kinfold.operators.labels import cluster_sizes, with_cluster_size
from kinfold.operators.sharded_runs import count_intra_cluster_edges
from kinfold.plans.joins import broadcast_if_small, union_by_name
from kinfold.plans.runs import Runs


def cut_edges(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return the raw edge rows between different clusters, with `src_cluster` and `dst_cluster`."""
    return labeled_edges(edges, assignment, "inner").filter(
        "src_cluster <> dst_cluster"
    )


def inside_edges(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return the raw edge rows within a single cluster, with `src_cluster` and `dst_cluster`."""
    return labeled_edges(edges, assignment, "inner").filter("src_cluster = dst_cluster")


def intra_degrees(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Compute each assigned vertex's intra-cluster degree from raw edge rows. A self-loop counts twice."""
    endpoints = edge_endpoints(
        inside_edges(count_pair_occurrences(edges), assignment), ["times_listed"]
    )
    return (
        union_by_name([assignment.select("id"), endpoints])
        .groupBy("id")
        .agg(total("times_listed").alias("intra_degree"))
    )


def vertex_disagreements(edges: DataFrame | Graph, assignment: DataFrame) -> DataFrame:
    """Return rows of (id, cluster_id, missing, cut, disagreements). Each disagreement counts at both vertices."""
    graph = Graph.of(edges)
    labeled = labeled_edges(graph.edges, assignment, "inner", graph.by)
    edge_counts = (
        edge_endpoints(labeled, [*graph.by, "src_cluster = dst_cluster AS is_inside"])
        .groupBy(*graph.by, "id")
        .agg(
            expr("count_if(is_inside) AS inside"),
            expr("count_if(NOT is_inside) AS cut"),
        )
    )
    members = with_cluster_size(
        assignment.select(*graph.by, "id", "cluster_id"), graph.by
    )
    return (
        members.join(edge_counts, [*graph.by, "id"], "left")
        .fillna(0, ["inside", "cut"])
        .selectExpr(
            *graph.by, "id", "cluster_id", "cluster_size - 1 - inside AS missing", "cut"
        )
        .withColumn("disagreements", expr("missing + cut"))
    )


def compute_edge_contributions(
    labeled: DataFrame, by: Sequence[str] = (), weight: str = "1L"
) -> DataFrame:
    """Return each labeled edge's contribution to its one or two clusters, as rows of (cluster_id, inside, cut)."""
    same_cluster = "src_cluster = dst_cluster"
    return labeled.selectExpr(
        *by,
        f"explode(if({same_cluster}, array(src_cluster), array(src_cluster, dst_cluster))) AS cluster_id",
        f"if({same_cluster}, {weight}, 0L) AS inside",
        f"if({same_cluster}, 0L, {weight}) AS cut",
    )


def aggregate_cluster_scores(
    contributions: DataFrame, assignment: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `compute_edge_contributions` rows to (cluster_id, cluster_size, inside, missing, cut) per cluster."""
    members = assignment.selectExpr(*by, "cluster_id", "1L AS cluster_size")
    sums = (
        union_by_name([members, contributions])
        .groupBy(*by, "cluster_id")
        .agg(*sum_columns("cluster_size", "inside", "cut"))
    )
    missing = pair_count("cluster_size") - col("inside")
    return sums.select(
        *by, "cluster_id", "cluster_size", "inside", missing.alias("missing"), "cut"
    )


def cluster_scores(edges: DataFrame | Graph, assignment: DataFrame) -> DataFrame:
    """Return rows of (cluster_id, cluster_size, inside, missing, cut). A cut edge counts for both its clusters."""
    graph = Graph.of(edges)
    contributions = compute_edge_contributions(
        labeled_edges(graph.edges, assignment, "inner", graph.by), graph.by
    )
    return aggregate_cluster_scores(contributions, assignment, graph.by)


def missing_pairs(edges: DataFrame | Graph, assignment: DataFrame) -> DataFrame:
    """Count the non-adjacent vertex pairs in each cluster, as rows of (cluster_id, cluster_size, inside, missing)."""
    return cluster_scores(edges, assignment).drop("cut")


def clustering_totals(edges: DataFrame | Graph, assignment: DataFrame) -> DataFrame:
    """Return one row per graph: n_vertices, n_edges, n_clusters, n_singletons, cut, missing and disagreements.

    If the assignment has a `round_no` column, the number of `rounds` is reported too.
    """
    graph = Graph.of(edges)
    pairs = graph.edges.selectExpr("*", "1L AS times_listed")
    return _compute_totals(
        labeled_edges(pairs, assignment, "inner", graph.by), assignment, graph.by
    )


def label_edges_per_run(graph: Graph, assignments: DataFrame, runs: Runs) -> DataFrame:
    """Add `src_clusters` and `dst_clusters` to the edges: arrays of each endpoint's label in every run.

    This joins the edges once rather than once per run. Every run must assign exactly the graph's vertices.
    """
    labels = assignments.groupBy(*graph.by, "id").agg(
        runs.side_by_side("cluster_id").alias("labels")
    )
    if graph.sharded is not None and not graph.by:
        run_labels = {f"label_{run}": col("labels")[run] for run in range(len(runs))}
        label_arrays = (
            array(*(f"{endpoint}_{name}" for name in run_labels)).alias(
                f"{endpoint}_clusters"
            )
            for endpoint in ("src", "dst")
        )
        return graph.sharded.attach_to_ends(labels, **run_labels).select(
            "src", "dst", *label_arrays
        )
    max_labels = None if graph.n_vertices is None else graph.n_vertices * len(runs)
    return attach_to_ends(
        graph.edges,
        broadcast_if_small(labels, max_labels),
        "left",
        graph.by,
        clusters="labels",
    )


def totals_per_run(graph: Graph, assignments: DataFrame, runs: Runs) -> DataFrame:
    """Compute `clustering_totals` for each run. If `graph` is a single empty graph, the totals are zero."""
    if graph.sharded is not None and not graph.by and _has_bigint_columns(assignments):
        counts = count_intra_cluster_edges(
            graph.sharded, assignments, runs
        ).withColumnRenamed("edges", "times_listed")
        return _aggregate_totals(counts, assignments, [runs.name])
    run_labels = arrays_zip(runs.array(), "src_clusters", "dst_clusters")
    labeled = label_edges_per_run(graph, assignments, runs).select(
        *graph.by,
        inline(run_labels).alias(runs.name, "src_cluster", "dst_cluster"),
        expr("1L AS times_listed"),
    )
    if not graph.by:
        labeled = union_by_name(
            [labeled, runs.repeat(labeled.sparkSession.range(1, numPartitions=1))]
        )
    return _compute_totals(labeled, assignments, [*graph.by, runs.name])


def total_disagreements(
    edges: DataFrame,
    assignment: DataFrame,
    simplify: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the objective, as one row of (n_edges, cut, missing, disagreements) per graph.

    With `simplify=False`, raw edge rows are counted: each self-loop or duplicate intra-cluster edge lowers the
    score by one and each duplicate cut edge raises it by one, so the result can be negative.
    """
    if simplify:
        totals = clustering_totals(Graph.of(edges, by=by), assignment)
    else:
        totals = _compute_totals(
            labeled_edges(count_pair_occurrences(edges, by), assignment, "inner", by),
            assignment,
            by,
        )
    return totals.select(*by, "n_edges", "cut", "missing", "disagreements")


def clustering_report(edges: DataFrame | Graph, assignment: DataFrame) -> DataFrame:
    """Return one summary row per graph: n_vertices, n_edges, n_clusters and disagreements."""
    graph = Graph.of(edges)
    totals = clustering_totals(graph, assignment)
    return totals.select(
        *graph.by, "n_vertices", "n_edges", "n_clusters", "disagreements"
    )


def fragmentation_report(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Aggregate vertex counts and cost by `size_band`, the cluster size rounded down to a power of two."""
    size_band = expr("shiftleft(1L, length(bin(cluster_size)) - 1)").alias("size_band")
    return (
        cluster_scores(edges, assignment)
        .groupBy(size_band)
        .agg(
            expr("count(*) AS n_clusters"),
            expr("sum(cluster_size) AS n_vertices"),
            *sum_columns("inside", "missing"),
            expr("sum(cut) AS cut_ends"),
        )
    )


def worst_clusters(
    edges: DataFrame, assignment: DataFrame, top: int = 100
) -> DataFrame:
    """Return the `top` clusters with the most missing plus cut edges, each with its highest-cost member.

    Ties go to the lowest label, and among members to the lowest id.
    """
    clusters = (
        vertex_disagreements(edges, assignment)
        .groupBy("cluster_id")
        .agg(
            expr("count(*) AS cluster_size"),
            expr("sum(missing) div 2 AS missing"),
            expr("sum(cut) AS cut"),
            expr("min(struct(-disagreements, id)).id AS worst_member"),
        )
    )
    sort_keys = [expr("missing + cut").desc(), col("cluster_id")]
    rank = row_number().over(Window.orderBy(*sort_keys)).cast("bigint").alias("place")
    worst = clusters.orderBy(*sort_keys).limit(top)
    return worst.select(
        "cluster_id", rank, "cluster_size", "missing", "cut", "worst_member"
    )


def cluster_links(edges: DataFrame | Graph, assignment: DataFrame) -> DataFrame:
    """Contract each cluster to a single vertex and return the edges, as (src, dst, links, src_size, dst_size)."""
    link_counts = (
        cut_edges(Graph.of(edges).edges, assignment)
        .selectExpr(
            "least(src_cluster, dst_cluster) AS src",
            "greatest(src_cluster, dst_cluster) AS dst",
        )
        .groupBy("src", "dst")
        .agg(expr("count(*) AS links"))
    )
    sizes = cluster_sizes(assignment).withColumnRenamed("cluster_id", "id")
    return attach_to_ends(link_counts, sizes, size="cluster_size")


def cluster_graph(edges: DataFrame | Graph, assignment: DataFrame) -> DataFrame:
    """Return each pair of adjacent clusters, with its `links` and the change in cost if only that pair merged."""
    return cluster_links(edges, assignment).selectExpr(
        "src AS cluster_a",
        "dst AS cluster_b",
        "links",
        "src_size * dst_size - 2 * links AS merge_delta",
    )


def _has_bigint_columns(assignment: DataFrame) -> bool:
    return {dtype for _, dtype in assignment.select("id", "cluster_id").dtypes} == {
        "bigint"
    }


def _compute_totals(
    labeled: DataFrame, assignment: DataFrame, by: Sequence[str]
) -> DataFrame:
    edge_counts = labeled.selectExpr(
        *by, "times_listed", "if(src_cluster = dst_cluster, times_listed, 0) AS inside"
    )
    return _aggregate_totals(edge_counts, assignment, by)


def _aggregate_totals(
    edge_counts: DataFrame, assignment: DataFrame, by: Sequence[str]
) -> DataFrame:
    round_aggs = (
        [expr("coalesce(max(round_no), 0) AS round_no")]
        if "round_no" in assignment.columns
        else []
    )
    per_cluster = assignment.groupBy(*by, "cluster_id").agg(
        expr("count(*) AS size"), *round_aggs
    )
    sums = (
        union_by_name([per_cluster, edge_counts])
        .groupBy(*by)
        .agg(
            total("size").alias("n_vertices"),
            total("times_listed").alias("n_edges"),
            expr("count(size) AS n_clusters"),
            expr("count_if(size = 1) AS n_singletons"),
            (total("times_listed") - total("inside")).alias("cut"),
            (total(pair_count("size")) - total("inside")).alias("missing"),
            *round_aggs,
        )
    )
    return sums.withColumn("disagreements", expr("cut + missing")).withColumnRenamed(
        "round_no", "rounds"
    )
