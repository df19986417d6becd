import logging
from itertools import combinations, product

import pytest

from kinfold.operators.graph import Graph
from kinfold.operators.triangles import (
    bad_triangle_counts,
    bad_triangle_packing,
    triangles,
)
from tests import model
from tests.expectations import assert_maximal_packing
from tests.helpers import community_edges, edge_table, measured, rows, vertex_table

SHAPES = {
    "clique": list(combinations(range(25), 2)),
    "hubs with the same few neighbours": list(product(range(12), range(100, 130))),
    "hub": [(0, v) for v in range(1, 30_000)] + [(v, v + 1) for v in range(1, 3000)],
    "dense and random": community_edges(seed=1, vertices=30, size=30, inside=0.5),
}


def test_each_triangle_is_listed_once(spark):
    edge_list = community_edges(seed=0)
    graph = model.build_graph(edge_list)
    expected = [
        (a, b, c)
        for a, b, c in combinations(sorted(graph), 3)
        if {b, c} <= graph[a] and c in graph[b]
    ]
    actual = [
        (a, b, c)
        for a, b, third_vertices in triangles(edge_table(edge_list)).collect()
        for c in third_vertices
    ]
    assert sorted(tuple(sorted(triangle)) for triangle in actual) == expected


def test_hub_bad_triangles_are_counted_without_enumeration(spark):
    star_edges = spark.range(1, 100_001).selectExpr("id AS src", "50000L AS dst")
    counts = bad_triangle_counts(star_edges.union(edge_table("1-2")))
    assert rows(counts.filter("degree > 1")) == [
        (1, 2, 1, 0),
        (2, 2, 1, 0),
        (50_000, 99_999, 1, 4_999_850_000),
    ]


def test_degrees_and_vertices_share_one_scan_of_materialized_edges(spark, tmp_path):
    edge_list = [
        pair
        for start in range(0, 2000, 40)
        for pair in combinations(range(start, start + 40), 2)
    ]
    edge_table(edge_list).write.parquet(str(tmp_path / "edges"))
    with measured(spark) as metrics:
        counts = rows(bad_triangle_counts(spark.read.parquet(str(tmp_path / "edges"))))
    assert counts == [(v, 39, 741, 0) for v in range(2000)]
    # Expect four scans: two of the input (edges and self-loops) and two of the materialized edges (count and orient).
    assert metrics["read"] < 4.5 * len(edge_list)


@pytest.mark.parametrize(
    "given",
    [
        lambda edges: edges,
        lambda edges: Graph.of(edges).saved(),
        lambda edges: Graph.of(edges, vertex_table([None])),
    ],
    ids=["as listed", "saved", "with further vertices"],
)
def test_counts_with_nulls_duplicates_self_loops_and_empty_input(spark, given):
    edge_list = [
        (1, 2),
        (2, 1),
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 4),
        (3, 3),
        (5, 5),
        (5, 5),
        (6, None),
        (None, None),
    ]
    expected = [(1, 2, 1, 0), (2, 2, 1, 0), (3, 3, 1, 2), (4, 1, 0, 0), (5, 0, 0, 0)]
    assert rows(bad_triangle_counts(given(edge_table(edge_list)))) == expected
    assert rows(bad_triangle_counts(given(edge_table([])))) == []


def test_materializing_with_degrees_preserves_graph(spark):
    graph = Graph.of(edge_table("1-2 2-1 2-3 3-3 5-5 5-5"))
    baseline = graph.saved()
    with_degrees = graph.saved(with_degrees=True)
    assert (
        (with_degrees.n_edges, with_degrees.n_vertices)
        == (baseline.n_edges, baseline.n_vertices)
        == (2, 4)
    )
    assert rows(with_degrees.with_loops()) == rows(baseline.with_loops())
    assert rows(with_degrees.degrees()) == rows(baseline.degrees())


@pytest.mark.parametrize("shape", SHAPES)
def test_packing_is_maximal_and_lower_bounds_cost(spark, caplog, shape):
    graph = model.build_graph(SHAPES[shape])
    with caplog.at_level(logging.INFO, "kinfold"):
        packing = rows(bad_triangle_packing(edge_table(SHAPES[shape])))
    assert_maximal_packing(graph, packing)
    assert len(packing) <= model.cost(graph, model.pivot_labels(graph))
    assert f"fewer than {len(packing)} disagreements" in caplog.text
