"""Validate externally produced clusterings. A valid one lists exactly its graph's vertices, once each.

A result's `status` is the first of these that applies: "malformed" (a row has a null),
"duplicate_vertex" (an id is listed twice, even with the same cluster), "vertex_mismatch" (the ids differ from
the graph's vertices), or "ok". Scores are null unless the status is "ok".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, when

from kinfold.functions.counting import pair_count, total
from kinfold.operators.edges import edge_endpoints, count_pair_occurrences, vertices
from kinfold.operators.labels import cluster_sizes
from kinfold.operators.scoring import total_disagreements
from kinfold.plans.joins import join_skewed, union_by_name
from kinfold.plans.snapshots import snapshot

OK = "ok"


def duplicate_vertices(assignment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the duplicate ids with their row count (`occurrences`) and distinct cluster count (`n_clusters`)."""
    grouped = assignment.filter("id IS NOT NULL").groupBy(*by, "id")
    counts_df = grouped.agg(
        expr("count(*) AS occurrences"),
        expr("count(DISTINCT cluster_id) AS n_clusters"),
    )
    return counts_df.filter("occurrences > 1")


def coverage_diff(
    edges: DataFrame, assignment: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return (id, problem) rows: "missing" for ids only in the graph, "unknown" for ids only in the assignment."""
    unmatched_df = _compute_vertex_coverage(edges, assignment, by).filter(
        "id IS NOT NULL AND in_graph <> (occurrences > 0)"
    )
    return unmatched_df.selectExpr(
        *by, "id", "if(in_graph, 'missing', 'unknown') AS problem"
    )


def validate(edges: DataFrame, assignment: DataFrame) -> str:
    """Return the validation status of a single clustering of a single graph."""
    return (
        _aggregate_statuses(_compute_vertex_coverage(edges, assignment, ()), ())
        .first()
        .status
    )


def verify(
    edges: DataFrame,
    assignment: DataFrame,
    simplify: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one (status, disagreements) row for each graph that appears in either table.

    See `total_disagreements` for the meaning of `simplify`.
    """
    coverage_df = snapshot(_compute_vertex_coverage(edges, assignment, by)).df
    # A graph whose edges all have a null endpoint has no vertices, but still needs a result row.
    null_edges_df = edges.filter("src IS NULL OR dst IS NULL").selectExpr(
        *by, "false AS has_null"
    )
    statuses_df = _aggregate_statuses(union_by_name([coverage_df, null_edges_df]), by)
    scores_df = total_disagreements(
        edges, coverage_df.filter("occurrences = 1"), simplify, by
    )
    return _combine_status_and_scores(
        union_by_name([statuses_df, scores_df]), by, "disagreements"
    )


def verify_each(
    edges: DataFrame, solutions: DataFrame, name: str = "file_name"
) -> DataFrame:
    """Validate and score multiple clusterings of one graph, keyed by column `name`, in a single pass over the graph.

    Returns (`name`, status, disagreements, raw_disagreements) rows. The raw score counts edge rows as
    listed, like `total_disagreements` with `simplify=False`.
    """
    pairs_df = snapshot(count_pair_occurrences(edges)).df
    graph_vertices = snapshot(vertices(pairs_df))
    assignments_df = solutions.groupBy(name, "id").agg(
        expr("count(*) AS occurrences"),
        expr("bool_or(id IS NULL OR cluster_id IS NULL) AS has_null"),
        expr("min(cluster_id) AS cluster_id"),
    )
    assignments_df = snapshot(assignments_df).df
    coverage_df = join_skewed(
        assignments_df,
        graph_vertices.df.selectExpr("id", "true AS in_graph"),
        "id",
        "left",
    )
    has_mismatch = (count("*") != graph_vertices.rows) | (
        count("in_graph") != graph_vertices.rows
    )
    statuses_df = snapshot(
        coverage_df.groupBy(name).agg(_build_status_column(has_mismatch))
    ).df

    valid_df = join_skewed(
        assignments_df, statuses_df.filter(col("status") == OK), name, "left_semi"
    )
    src_labeled_df = join_skewed(
        pairs_df,
        valid_df.selectExpr(name, "id", "cluster_id AS src_cluster"),
        {"src": "id"},
    )
    labeled_df = join_skewed(
        src_labeled_df,
        valid_df.select(name, "id", "cluster_id"),
        {"dst": "id"},
        by=[name],
    )
    # Count all intra-cluster pairs, then subtract one per intra-cluster edge and add one per cut edge.
    sign = "if(src_cluster = cluster_id, -1L, 1L)"
    intra_pairs = pair_count("cluster_size")
    cluster_scores_df = cluster_sizes(valid_df, [name]).withColumns(
        {"disagreements": intra_pairs, "raw_disagreements": intra_pairs}
    )
    edge_scores_df = labeled_df.selectExpr(
        name,
        f"if(src = dst, 0L, {sign}) AS disagreements",
        f"{sign} * times_listed AS raw_disagreements",
    )
    return _combine_status_and_scores(
        union_by_name([statuses_df, cluster_scores_df, edge_scores_df]),
        [name],
        "disagreements",
        "raw_disagreements",
    )


def _compute_vertex_coverage(
    edges: DataFrame, assignment: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return one row per id in either table, with in_graph, occurrences in the assignment, has_null and cluster_id."""
    endpoints_df = edge_endpoints(edges, [*by, "false AS is_listed"])
    assigned_df = assignment.selectExpr(*by, "id", "cluster_id", "true AS is_listed")
    return (
        union_by_name([endpoints_df, assigned_df])
        .groupBy(*by, "id")
        .agg(
            expr("bool_or(NOT is_listed) AS in_graph"),
            expr("count_if(is_listed) AS occurrences"),
            expr(
                "bool_or(is_listed AND (id IS NULL OR cluster_id IS NULL)) AS has_null"
            ),
            expr("min(cluster_id) AS cluster_id"),
        )
    )


def _aggregate_statuses(coverage_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return coverage_df.groupBy(*by).agg(
        _build_status_column(expr("bool_or(in_graph <> (occurrences > 0))"))
    )


def _build_status_column(has_mismatch: Column) -> Column:
    return (
        when(bool_or("has_null"), "malformed")
        .when(F.max("occurrences") > 1, "duplicate_vertex")
        .when(has_mismatch, "vertex_mismatch")
        .otherwise(OK)
        .alias("status")
    )


def _combine_status_and_scores(
    results_df: DataFrame, by: Sequence[str], *score_cols: str
) -> DataFrame:
    """Combine each graph's status with the sums of its `score_cols`, which are null unless the status is "ok"."""
    status = F.max("status")
    score_sums = [
        when(status == OK, total(score_col)).alias(score_col)
        for score_col in score_cols
    ]
    return results_df.groupBy(*by).agg(status.alias("status"), *score_sums)
