"""Projections, filters and joins on raw edge lists. Rows with a null endpoint are ignored throughout."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
)

from kinfold.plans.joins import broadcast_if_small, join_skewed, union_by_name
from kinfold.plans.positions import with_position
from kinfold.plans.snapshots import snapshot

_BOTH_DIRECTIONS_SQL = (
    "inline(array(struct(src AS id, dst AS nbr), struct(dst AS id, src AS nbr)))"
)


def drop_incomplete_edges(edges: DataFrame) -> DataFrame:
    """Drop rows with a null `src` or `dst`."""
    return edges.filter("src IS NOT NULL AND dst IS NOT NULL")


def canonical_edges(edges: DataFrame) -> DataFrame:
    """Order the endpoints so that `src <= dst`, preserving duplicates, self-loops and any other columns."""
    return drop_incomplete_edges(edges).withColumns(
        {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    )


def simple_edges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the deduplicated edges without self-loops, ordered so that `src < dst`."""
    pairs = edges.filter("src <> dst").selectExpr(
        *by, "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return pairs.distinct()


def count_pair_occurrences(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per edge or self-loop, with its number of occurrences in either direction as `times_listed`."""
    return (
        canonical_edges(edges)
        .groupBy(*by, "src", "dst")
        .agg(expr("count(*) AS times_listed"))
    )


def edge_endpoints(edges: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Explode each edge into two rows, each with one endpoint as `id` and the columns in `extra_cols`."""
    return drop_incomplete_edges(edges).selectExpr(
        *extra_cols, "explode(array(src, dst)) AS id"
    )


def vertices(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct endpoints, including those that occur only in self-loops."""
    return edge_endpoints(edges, by).distinct()


def as_self_loops(vertices: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Convert each vertex to a self-loop, so that an edge list can include it without connecting it."""
    return vertices.selectExpr(*by, "id AS src", "id AS dst")


def adjacency(edges: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Return each edge as (id, nbr) in both directions. Self-loops are dropped and duplicates are kept."""
    return edges.filter("src <> dst").selectExpr(*extra_cols, _BOTH_DIRECTIONS_SQL)


def degrees(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Compute the degree of each vertex. Any additional `vertices` without edges get zeros.

    `degree` includes duplicate edges and counts a self-loop twice. `n_neighbors` counts distinct other vertices.
    """
    endpoints = edge_endpoints(
        count_pair_occurrences(edges), ["times_listed", "src <> dst AS is_link"]
    )
    if vertices is not None:
        endpoints = union_by_name([endpoints, vertices.select("id")])
    return endpoints.groupBy("id").agg(
        expr("coalesce(sum(times_listed), 0) AS degree"),
        expr("count_if(is_link) AS n_neighbors"),
    )


def neighbor_lists(
    edges: DataFrame, vertices: DataFrame | None = None, chunk_size: int = 1000
) -> DataFrame:
    """Return each vertex's sorted neighbours as rows of (id, chunk_no, neighbors), up to `chunk_size` per row.

    Duplicate edges produce duplicate neighbours. A vertex that has only self-loops, or appears only in
    `vertices`, gets one empty chunk. A hub's full list is never held in a single task.
    """
    if chunk_size < 1:
        raise ValueError(f"chunk_size must be positive, got {chunk_size}")
    entries = (
        drop_incomplete_edges(edges)
        .selectExpr(_BOTH_DIRECTIONS_SQL)
        .selectExpr("id", "nullif(nbr, id) AS nbr")
    )
    if vertices is not None:
        entries = union_by_name([entries, vertices.select("id")])
    hubs = snapshot(
        entries.groupBy("id")
        .agg(count("nbr").alias("length"))
        .filter(col("length") > chunk_size)
    )
    hub_ids = broadcast_if_small(hubs.df, hubs.rows)

    non_hub_groups = join_skewed(entries, hub_ids, "id", "left_anti").groupBy(
        "id", expr("0L AS chunk_no")
    )
    non_hub_lists = non_hub_groups.agg(
        expr("sort_array(collect_list(nbr)) AS neighbors")
    )
    if not hubs.rows:
        return non_hub_lists
    return non_hub_lists.union(
        _chunk_neighbors(
            join_skewed(entries.dropna(), hub_ids, "id", "left_semi"), chunk_size
        )
    )


def _chunk_neighbors(entries: DataFrame, chunk_size: int) -> DataFrame:
    neighbor_counts = entries.groupBy("id", "nbr").agg(expr("count(*) AS copies"))
    neighbor_counts = with_position(
        neighbor_counts, ["nbr"], by=["id"], weight=col("copies")
    )
    # The duplicates of one neighbour may span several chunks, so split them into one segment per chunk.
    chunk_no_sql = f"explode(sequence(position div {chunk_size}, (position + copies - 1) div {chunk_size})) AS chunk_no"
    length_sql = f"least(position + copies, (chunk_no + 1) * {chunk_size}) - greatest(position, chunk_no * {chunk_size})"
    segments = neighbor_counts.selectExpr("*", chunk_no_sql).repartition(
        "id", "chunk_no"
    )
    neighbors_sql = (
        f"sort_array(flatten(collect_list(array_repeat(nbr, int({length_sql})))))"
    )
    return segments.groupBy("id", "chunk_no").agg(expr(f"{neighbors_sql} AS neighbors"))


def attach_attribute(vertices: DataFrame, values: DataFrame, default: Any) -> DataFrame:
    """Join each vertex to its value in `values`, a table with `id` and one other column.

    If the value is missing, null or NaN, the vertex gets `default` and `defaulted` is true.
    """
    (value_col,) = (column for column in values.columns if column != "id")
    joined = vertices.join(values.dropna(subset=[value_col]), "id", "left")
    return joined.withColumns(
        {value_col: coalesce(value_col, lit(default)), "defaulted": isnull(value_col)}
    )


def attach_to_ends(
    edges: DataFrame,
    values: DataFrame,
    how: str = "inner",
    by: Sequence[str] = (),
    may_repeat: bool = False,
    **columns: str,
) -> DataFrame:
    """Join both endpoints to a lookup table with one row per `id`.

    Each keyword selects a column of `values`: `cluster="cluster_id"` adds `src_cluster` and `dst_cluster`.
    """
    edge_cols = edges.columns
    for endpoint in ("src", "dst"):
        lookup = values.selectExpr(
            *by,
            "id",
            *(f"{source} AS {endpoint}_{name}" for name, source in columns.items()),
        )
        edges = join_skewed(
            edges,
            lookup,
            {endpoint: "id"},
            how,
            by,
            spread_by=edge_cols,
            may_repeat=may_repeat,
        )
    return edges


def labeled_edges(
    edges: DataFrame, assignment: DataFrame, how: str = "left", by: Sequence[str] = ()
) -> DataFrame:
    """Add `src_cluster` and `dst_cluster`. An unassigned endpoint gets null, or drops the edge if `how="inner"`."""
    return attach_to_ends(
        drop_incomplete_edges(edges),
        assignment,
        how,
        by,
        may_repeat=True,
        cluster="cluster_id",
    )


def remove_vertices(vertices: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the vertices that are not in `removed`, which may contain null, duplicate and unknown ids."""
    return vertices.join(removed.select("id").distinct(), "id", "left_anti")


def induced_subgraph(
    edges: DataFrame, vertices: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the edges with both endpoints in `vertices`, a table with one row per id."""
    for endpoint in ("src", "dst"):
        edges = join_skewed(
            edges, vertices, {endpoint: "id"}, "left_semi", by, may_repeat=True
        )
    return edges


def subgraph_without(
    edges: DataFrame, removed: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the edges with neither endpoint in `removed`, a table with one row per id."""
    edges = drop_incomplete_edges(edges)
    for endpoint in ("src", "dst"):
        edges = join_skewed(edges, removed, {endpoint: "id"}, "left_anti", by)
    return edges
