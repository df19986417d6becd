"""A normalized graph that several operators can share, so that the edge list is deduplicated only once."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinfold.operators.edges import (
    as_self_loops,
    attach_to_ends,
    edge_endpoints,
    simple_edges,
)
from kinfold.operators.sharded_graph import MIN_SHARDED_EDGES, ShardedGraph
from kinfold.plans.joins import broadcast_if_small
from kinfold.plans.runs import Runs
from kinfold.plans.snapshots import estimate_size_in_bytes, snapshot


@dataclass(frozen=True)
class Graph:
    """A simple undirected graph, or several graphs keyed by the columns in `by`.

    `edges` has one row per adjacent pair, in either direction, and `vertices` has one row per vertex. The counts
    are known once the graph is materialized. Until then, `listed` is the raw edge list, if it was built from one.
    A large graph may be stored as `sharded`, and stays sharded when it is replicated for the runs in `copies`.
    If it was materialized with its degrees, `saved_degrees` has a row of (id, degree) for every vertex.
    """

    edges: DataFrame
    vertices: DataFrame
    by: tuple[str, ...] = ()
    n_edges: int | None = None
    n_vertices: int | None = None
    listed: DataFrame | None = None
    sharded: ShardedGraph | None = None
    copies: Runs | None = None
    saved_degrees: DataFrame | None = None

    @classmethod
    def of(
        cls,
        edges: "DataFrame | Graph",
        vertices: DataFrame | None = None,
        by: Sequence[str] = (),
    ) -> "Graph":
        """Normalize a raw edge list: direction and duplicates are ignored, and a self-loop only adds its vertex.

        `vertices` adds ids that need not appear in any edge. An existing `Graph` is not normalized again.
        """
        if isinstance(edges, Graph):
            graph = edges
        else:
            graph = cls(
                simple_edges(edges, by),
                edge_endpoints(edges, by).distinct(),
                tuple(by),
                listed=edges,
            )
        if vertices is None:
            return graph
        extra_vertices = vertices.select(*graph.by, "id").filter("id IS NOT NULL")
        return cls(
            graph.edges, graph.vertices.unionByName(extra_vertices).distinct(), graph.by
        )

    @classmethod
    def from_loops(
        cls, df: DataFrame, by: Sequence[str] = (), with_degrees: bool = False
    ) -> "Graph":
        """Materialize a graph given in the `with_loops` format, optionally with its degrees.

        Computing degrees also collects the edge endpoints, so in that case only isolated vertices need a self-loop.
        """
        table = snapshot(df, vertices=expr("count_if(src = dst)"))
        edges = table.df.filter("src <> dst")
        vertices = table.df.filter("src = dst").selectExpr(*by, "src AS id")
        graph = cls(
            edges,
            vertices,
            tuple(by),
            table.rows - table.measures["vertices"],
            table.measures["vertices"],
        )
        if not with_degrees:
            return graph
        endpoints = edge_endpoints(table.df, [*by, "src <> dst AS is_link"])
        degrees = snapshot(
            endpoints.groupBy(*by, "id").agg(expr("count_if(is_link) AS degree"))
        )
        return replace(
            graph,
            vertices=degrees.df.drop("degree"),
            n_vertices=degrees.rows,
            saved_degrees=degrees.df,
        )

    @classmethod
    def from_shards(cls, sharded: ShardedGraph) -> "Graph":
        """Create a graph backed by the given shards."""
        vertices = sharded.vertices().select("id")
        return cls(
            sharded.edges(),
            vertices,
            (),
            sharded.n_edges,
            sharded.n_vertices,
            sharded=sharded,
        )

    @property
    def size(self) -> int | None:
        """The number of edges plus vertices, or None if they have not been counted."""
        return None if self.n_edges is None else self.n_edges + self.n_vertices

    def with_loops(self) -> DataFrame:
        """Return the graph as a single DataFrame: its edges plus a self-loop for every vertex."""
        return self.edges.unionByName(as_self_loops(self.vertices, self.by))

    def saved(self, with_degrees: bool = False) -> "Graph":
        """Count the graph and materialize it to shared storage for reuse. A materialized graph is returned as is.

        `with_degrees` also computes and stores the degrees, for callers that need them more than once.
        """
        if self.size is not None:
            return self
        graph = self
        if with_degrees and self.listed is not None:
            graph = replace(
                self,
                vertices=edge_endpoints(
                    self.listed.filter("src = dst"), self.by
                ).distinct(),
            )
        return Graph.from_loops(graph.with_loops(), self.by, with_degrees)

    def partitioned(self) -> "Graph":
        """Shard the graph if it is a single large graph with 64-bit ids; otherwise return it unchanged."""
        if self.by or self.sharded is not None:
            return self
        edge_list = self.with_loops() if self.listed is None else self.listed
        # An edge takes at least one byte, so the size estimate is enough to rule out small inputs.
        if (
            estimate_size_in_bytes(edge_list) if self.size is None else self.n_edges
        ) < MIN_SHARDED_EDGES:
            return self
        if {dtype for _, dtype in edge_list.select("src", "dst").dtypes} != {"bigint"}:
            return self
        sharded = ShardedGraph.if_large(edge_list)
        return self if sharded is None else Graph.from_shards(sharded)

    def degrees(self) -> DataFrame:
        """Return rows of (id, degree) for all non-isolated vertices."""
        if self.sharded is not None:
            return self._per_copy(self.sharded.vertices().filter("degree > 0")).select(
                *self.by, "id", "degree"
            )
        if self.saved_degrees is not None:
            return self.saved_degrees.filter("degree > 0")
        return (
            edge_endpoints(self.edges, self.by)
            .groupBy(*self.by, "id")
            .agg(expr("count(*) AS degree"))
        )

    def with_degrees(self) -> DataFrame:
        """Return the edges with `src_degree` and `dst_degree` columns."""
        if self.sharded is not None:
            return self._per_copy(self.sharded.edges(with_degrees=True))
        degrees = broadcast_if_small(self.degrees(), self.n_vertices)
        return attach_to_ends(self.edges, degrees, "left", self.by, degree="degree")

    def uphill(self, *extra_exprs: str) -> "Graph":
        """Orient each edge towards its higher-degree endpoint, breaking ties by higher id.

        With m edges, this bounds the out-degree by sqrt(2m), so triangle enumeration along this orientation
        never fans out from a hub. `extra_exprs` are additional edge columns, given as SQL expressions over
        `src_degree` and `dst_degree`, the endpoint degrees in no particular order.
        """
        graph = self.saved()
        degree_edges = graph.with_degrees()
        is_ascending = (
            "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst)"
        )
        edges = degree_edges.selectExpr(
            *self.by,
            f"if({is_ascending}, src, dst) AS src",
            f"if({is_ascending}, dst, src) AS dst",
            *extra_exprs,
        )
        return replace(graph, edges=edges)

    def repeated(self, runs: Runs) -> "Graph":
        """Replicate the graph once per run."""
        graph = self.saved()
        return Graph(
            runs.repeat(graph.edges),
            runs.repeat(graph.vertices),
            by=(*self.by, runs.name),
            n_edges=graph.n_edges * len(runs),
            n_vertices=graph.n_vertices * len(runs),
            sharded=None if self.by else self.sharded,
            copies=None if self.by else runs,
        )

    def _per_copy(self, df: DataFrame) -> DataFrame:
        return df if self.copies is None else self.copies.repeat(df)
