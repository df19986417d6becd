import math

import pytest

from kinfold.operators import edges as ops
from kinfold.operators.graph import Graph
from tests.datasets import HIGHEST, LOWEST
from tests.helpers import assignment_table, edge_table, rows, table, vertex_table


@pytest.fixture
def raw(spark):
    return edge_table([(2, 1), (1, 2), (2, 3), (4, 4), (5, None), (None, None)])


def test_canonical_edges_compare_endpoints_as_signed_integers(spark):
    edges_df = edge_table([(HIGHEST, LOWEST), (0, -1), (7, None)])
    assert rows(ops.canonical_edges(edges_df)) == [(LOWEST, HIGHEST), (-1, 0)]


def test_self_loop_adds_its_vertex_and_edge_with_null_endpoint_is_ignored(raw):
    assert rows(ops.vertices(raw)) == [(1,), (2,), (3,), (4,)]
    assert rows(ops.simple_edges(raw)) == [(1, 2), (2, 3)]


def test_degrees_count_duplicates_and_self_loops_and_include_extra_vertices(raw):
    assert rows(ops.degrees(raw, vertex_table([1, 9]))) == [
        (1, 2, 1),
        (2, 3, 2),
        (3, 1, 1),
        (4, 2, 0),
        (9, 0, 0),
    ]


@pytest.mark.parametrize("chunk_size", [1, 4, 1000])
def test_neighbor_lists_split_duplicate_runs_across_chunks(
    spark, configure, chunk_size
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    edges = [(0, v) for v in range(-20, 20)] + [(3, 0)] * 11 + [(50, 50)]
    adjacency = {v: [] for v in (*range(-20, 20), 50, 60)}
    for a, b in edges:
        if a != b:
            adjacency[a].append(b)
            adjacency[b].append(a)
    expected = [
        (v, start // chunk_size, sorted(neighbors)[start : start + chunk_size])
        for v, neighbors in adjacency.items()
        for start in range(0, max(1, len(neighbors)), chunk_size)
    ]
    assert (
        rows(ops.neighbor_lists(edge_table(edges), vertex_table([0, 60]), chunk_size))
        == expected
    )


def test_attach_attribute_defaults_missing_null_and_nan_values(spark):
    weights_df = table(
        [(1, 0.5), (2, None), (3, math.nan), (9, 0.1)], "id bigint, weight double"
    )
    result_df = ops.attach_attribute(vertex_table([1, 2, 3, 4]), weights_df, -1.0)
    assert rows(result_df) == [
        (1, 0.5, False),
        (2, -1.0, True),
        (3, -1.0, True),
        (4, -1.0, True),
    ]


def test_labeled_edges_keep_rows_with_unassigned_endpoint(raw):
    labeled_df = ops.labeled_edges(raw, assignment_table({1: -1, 2: 0}))
    assert rows(labeled_df) == [
        (1, 2, -1, 0),
        (2, 1, 0, -1),
        (2, 3, 0, None),
        (4, 4, None, None),
    ]


def test_subgraphs_keep_duplicates_and_self_loops(raw):
    expected = [(1, 2), (2, 1), (4, 4)]
    assert rows(ops.induced_subgraph(raw, vertex_table([1, 2, 4, 5]))) == expected
    assert rows(ops.subgraph_without(raw, vertex_table([3, None]))) == expected


def test_remove_vertices_ignores_null_ids(spark):
    assert rows(
        ops.remove_vertices(vertex_table([1, 2]), vertex_table([2, 2, None, 8]))
    ) == [(1,)]


def test_saved_graph_has_vertex_and_edge_counts(raw):
    graph = Graph.of(raw, vertex_table([1, 9, None])).saved()
    assert (graph.n_vertices, graph.n_edges) == (5, 2)
    assert graph.saved() is graph and Graph.of(graph) is graph


def test_uphill_orients_edges_from_lower_to_higher_degree(spark):
    oriented_graph = Graph.of(edge_table("5-1 5-9 2-5 1-2")).uphill()
    assert rows(oriented_graph.edges) == [(1, 2), (1, 5), (2, 5), (9, 5)]
