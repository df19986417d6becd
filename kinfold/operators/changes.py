"""Validation and deduplication of edge change and move request logs, which may be late, out of order or duplicated.

The latest record for each edge or vertex wins, ordered by timestamp with the record id as a tiebreaker.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinfold.operators.edges import canonical_edges, vertices
from kinfold.operators.graph import Graph
from kinfold.plans.joins import join_skewed
from kinfold.plans.positions import get_latest_records

CHANGE_SCHEMA = (
    "change_id bigint, changed_at timestamp, kind string, src bigint, dst bigint"
)
REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, id bigint, to_cluster bigint"
)

CHANGE_ORDER = ("changed_at", "change_id")
REQUEST_ORDER = ("requested_at", "request_id")


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add a `problem` column with the reason a change is invalid, or null if it is valid."""
    problem_sql = """CASE WHEN kind IS NULL OR kind NOT IN ('add', 'remove') THEN 'unknown_kind'
                      WHEN src IS NULL OR dst IS NULL THEN 'null_end'
                      WHEN src = dst THEN 'loop' END"""
    return changes.withColumn("problem", expr(problem_sql))


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the additions and removals of edges between two distinct vertices, normalized so that `src` < `dst`."""
    return canonical_edges(
        validate_changes(changes).filter("problem IS NULL").drop("problem")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each edge, as rows of (src, dst, changed_at, change_id, present)."""
    valid_changes = filter_valid_changes(changes).selectExpr(
        "src", "dst", *CHANGE_ORDER, "kind = 'add' AS present"
    )
    return get_latest_records(valid_changes, ["src", "dst"], CHANGE_ORDER)


def apply_edge_changes(edges: DataFrame | Graph, latest_changes: DataFrame) -> Graph:
    """Apply the output of `get_latest_changes` to a graph. Referenced vertices are added, and none are removed."""
    graph = Graph.of(edges)
    unchanged_edges = canonical_edges(graph.edges).join(
        latest_changes, ["src", "dst"], "left_anti"
    )
    updated_edges = unchanged_edges.unionByName(
        latest_changes.filter("present").select("src", "dst")
    )
    return Graph(
        updated_edges, graph.vertices.union(vertices(latest_changes)).distinct()
    )


def validate_requests(requests: DataFrame, assignment: DataFrame) -> DataFrame:
    """Add a `problem` column with the reason a move request is invalid, or null if it is valid."""
    joined = join_skewed(
        requests, assignment.selectExpr("id", "true AS is_known"), "id", "left"
    )
    problem_sql = "CASE WHEN is_known IS NULL THEN 'unknown_vertex' WHEN to_cluster IS NULL THEN 'no_target' END"
    return joined.withColumn("problem", expr(problem_sql)).drop("is_known")


def get_latest_requests(validated_requests: DataFrame) -> DataFrame:
    """Return the latest valid request for each vertex, as rows of (id, requested_at, request_id, cluster_id)."""
    valid_requests = validated_requests.filter("problem IS NULL").selectExpr(
        "id", *REQUEST_ORDER, "to_cluster AS cluster_id"
    )
    return get_latest_records(valid_requests, ["id"], REQUEST_ORDER)
