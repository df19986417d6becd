"""The steps of one pivot round: order the vertices, select the pivots, and resolve competing claims."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull, lit
from pyspark.sql.types import DoubleType, IntegralType, LongType

from kinfold.functions.priority import (
    DEFAULT_SEED,
    MAX_INTEGER_PRIORITY,
    MAX_PRIORITY,
    seeded_digest,
    seeded_priority,
)
from kinfold.operators.edges import adjacency
from kinfold.operators.graph import Graph
from kinfold.plans.joins import join_skewed, union_by_name

_TIE_BREAK_CONDITIONS = {"id": "wins_by_id", "strict": "wins_strictly", "allow": "true"}
_NATIVE_PRIORITY_TYPES = (LongType(), DoubleType())


@dataclass(frozen=True)
class VertexOrder:
    """An ordering of vertices by ascending priority, then by ascending id.

    Priorities are hashed from `seed`, unless `priorities` supplies them as one row of (id, priority) per
    vertex. A missing, null or NaN supplied priority defaults to the largest finite value.
    """

    seed: int | Column = DEFAULT_SEED
    priorities: DataFrame | None = None

    def attach(self, df: DataFrame, vertex_col: str, output_col: str) -> DataFrame:
        """Add `output_col`, a sort key for the priority of the vertex in `vertex_col`."""
        if self.priorities is None:
            return df.withColumn(output_col, seeded_digest(vertex_col, self.seed))
        priority_lookup = self.priorities.dropna(subset=["priority"]).selectExpr(
            "id", f"priority AS {output_col}"
        )
        joined = join_skewed(df, priority_lookup, {vertex_col: "id"}, "left")
        return joined.withColumn(output_col, self._or_last(output_col))

    def orient(self, edges: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Orient each edge from its earlier endpoint to its later one, preserving the columns in `keep`.

        `turned` is true if the edge was reversed, and `tied` if a priority tie was broken by id.
        """
        return _orient_by_priority(
            self.attach(
                self.attach(edges, "src", "src_priority"), "dst", "dst_priority"
            ),
            keep,
        )

    def orient_graph(self, graph: Graph) -> DataFrame:
        """Apply `orient` to a graph's edges. For a sharded graph, supplied priorities are sent to the edge shards."""
        has_native_type = (
            self.priorities is not None
            and self.priorities.schema["priority"].dataType in _NATIVE_PRIORITY_TYPES
        )
        if graph.sharded is None or graph.by or not has_native_type:
            return self.orient(graph.edges, graph.by)
        priority_lookup = (
            self.priorities.dropna(subset=["priority"])
            .groupBy("id")
            .agg(expr("min(priority) AS priority"))
        )
        return _orient_by_priority(
            graph.sharded.attach_to_ends(
                priority_lookup, priority=self._or_last("priority")
            )
        )

    def _or_last(self, priority_col: str) -> Column:
        is_integral = isinstance(
            self.priorities.schema["priority"].dataType, IntegralType
        )
        return coalesce(
            priority_col, lit(MAX_INTEGER_PRIORITY if is_integral else MAX_PRIORITY)
        )


def _orient_by_priority(edges: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    is_reversed = (
        "src_priority > dst_priority OR (src_priority = dst_priority AND src > dst)"
    )
    return edges.selectExpr(
        *keep,
        f"if({is_reversed}, dst, src) AS src",
        f"if({is_reversed}, src, dst) AS dst",
        f"{is_reversed} AS turned",
        "src_priority = dst_priority AS tied",
    )


def vertex_priorities(vertices: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a deterministic pseudorandom `priority` that depends only on the seed and the vertex id."""
    return vertices.withColumn("priority", seeded_priority("id", seed))


def minima_with_ties(edges: DataFrame | Graph, priorities: DataFrame) -> DataFrame:
    """Return the vertices that have no neighbour of lower priority, with tie-break flags.

    `wins_by_id` is true if every neighbour of equal priority has a larger id, and `wins_strictly` if
    there is no such neighbour.
    """
    graph = Graph.of(edges)
    oriented = VertexOrder(priorities=priorities).orient_graph(graph)
    # An edge always counts against its later endpoint, and against its earlier endpoint only on a tie.
    endpoints = oriented.selectExpr(
        *graph.by, "tied", "stack(2, dst, true, src, false) AS (id, is_later)"
    )
    vertex_flags = (
        union_by_name([graph.vertices, endpoints.filter("is_later OR tied")])
        .groupBy(*graph.by, "id")
        .agg(
            expr("count_if(NOT tied) > 0 AS beaten"),
            expr("count_if(is_later) = 0 AS wins_by_id"),
            expr("count_if(tied) = 0 AS wins_strictly"),
        )
    )
    return vertex_flags.filter("NOT beaten").drop("beaten")


def local_minima(
    edges: DataFrame | Graph, priorities: DataFrame, ties: str = "id"
) -> DataFrame:
    """Return the pivots: vertices that are isolated or precede all their neighbours.

    Of two neighbours with equal priority, the lower id may be a pivot under `ties="id"`, neither under
    "strict", and both under "allow".
    """
    if ties not in _TIE_BREAK_CONDITIONS:
        raise ValueError(
            f"ties must be one of {list(_TIE_BREAK_CONDITIONS)}, got {ties!r}"
        )
    return (
        minima_with_ties(edges, priorities)
        .filter(_TIE_BREAK_CONDITIONS[ties])
        .drop("wins_by_id", "wins_strictly")
    )


def pivot_claims(edges: DataFrame | Graph, pivots: DataFrame) -> DataFrame:
    """Return claims as rows of (pivot_id, id), pairing each pivot with itself and with each of its neighbours."""
    graph = Graph.of(edges)
    if graph.sharded is None or graph.by:
        pivot_adjacency = join_skewed(
            adjacency(graph.edges, graph.by), pivots, "id", "left_semi", graph.by
        )
    else:
        flagged_edges = graph.sharded.attach_to_ends(
            pivots.selectExpr("id", "id AS mark"), claims=isnotnull("mark")
        )
        symmetrize_expr = (
            "stack(2, src, dst, src_claims, dst, src, dst_claims) AS (id, nbr, claims)"
        )
        pivot_adjacency = flagged_edges.selectExpr(symmetrize_expr).filter("claims")
    neighbors = pivot_adjacency.selectExpr(*graph.by, "id AS pivot_id", "nbr AS id")
    return neighbors.unionByName(pivots.selectExpr(*graph.by, "id AS pivot_id", "id"))


def resolve_claims(
    claims: DataFrame, order: VertexOrder | DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Assign each claimed vertex to its earliest pivot, returning rows of (id, cluster_id, n_claims).

    `order` may also be a DataFrame of priorities.
    """
    if isinstance(order, DataFrame):
        order = VertexOrder(priorities=order)
    return (
        order.attach(claims, "pivot_id", "priority")
        .groupBy(*by, "id")
        .agg(
            expr("min(struct(priority, pivot_id)).pivot_id AS cluster_id"),
            expr("count(*) AS n_claims"),
        )
    )
