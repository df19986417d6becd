import logging
from itertools import combinations

import pytest

from kinfold import RoundLimitError, auto_cluster, best_of_seeds, total_disagreements
from kinfold.operators.clustering import (
    cohesive_cluster,
    core_cluster,
    pivot_cluster,
    round_summary,
    sequential_pivot_cluster,
)
from kinfold.operators.graph import Graph
from kinfold.operators.methods import select_method_by_size
from tests import model
from tests.expectations import expected_labels
from tests.helpers import (
    community_edges,
    edge_table,
    collect_clusters,
    collect_labels,
    ascending_id_priorities,
    rows,
    table,
    vertex_table,
)

BRIDGE = "1-2 1-3 2-3 3-4 4-5 4-6 5-6"
LATE_PIVOT = "1-2 2-3 3-5 4-5"
STAR = "1-2 1-3 1-4 1-5"
FLOOR = "1-2 1-3 1-4 2-3"
CASCADE = "1-2 1-3 1-4 1-5 1-6 1-7 2-4 2-5 2-6 3-5 3-6 3-7"


def path(length):
    return edge_table([(v, v + 1) for v in range(1, length)])


@pytest.mark.parametrize(
    ("method", "edges", "groups", "rounds", "cut", "missing"),
    [
        (pivot_cluster, BRIDGE, [[1, 2, 3], [4, 5, 6]], 2, 1, 0),
        (core_cluster, BRIDGE, [[1, 2, 3], [4, 5, 6]], 2, 1, 0),
        (cohesive_cluster, "1-3 2-3", [[1, 3], [2]], 1, 1, 0),
        (pivot_cluster, LATE_PIVOT, [[1, 2], [3], [4, 5]], 2, 2, 0),
        (pivot_cluster, STAR, [[1, 2, 3, 4, 5]], 1, 0, 6),
        (cohesive_cluster, STAR, [[1], [2], [3], [4], [5]], 2, 4, 0),
        (core_cluster, FLOOR, [[1, 2, 3], [4]], 2, 1, 0),
        (pivot_cluster, CASCADE, [[1, 2, 3, 4, 5, 6, 7]], 1, 0, 9),
        (cohesive_cluster, CASCADE, [[1, 2, 3], [4], [5], [6], [7]], 2, 10, 1),
        (core_cluster, CASCADE, [[v] for v in range(1, 8)], 3, 12, 0),
    ],
)
def test_small_graphs(spark, method, edges, groups, rounds, cut, missing):
    clustered_df = method(edge_table(edges), priorities=ascending_id_priorities())
    assert collect_labels(clustered_df) == {
        v: group[0] for group in groups for v in group
    }
    assert max(row.round_no for row in clustered_df.collect()) == rounds
    assert total_disagreements(edge_table(edges), clustered_df).first()[1:] == (
        cut,
        missing,
        cut + missing,
    )


def test_sequential_pivot_assigns_vertex_to_first_pivot_regardless_of_round(spark):
    clustered_df = sequential_pivot_cluster(
        edge_table(LATE_PIVOT), priorities=ascending_id_priorities()
    )
    assert collect_clusters(clustered_df) == [[1, 2], [3, 5], [4]]


def test_sequential_pivot_matches_reference_implementation(spark):
    edges = community_edges(seed=1, inside=0.3)
    expected = model.sequential_pivot_labels(
        model.build_graph(edges), model.seeded_order(9)
    )
    assert (
        collect_labels(sequential_pivot_cluster(edge_table(edges), seed=9)) == expected
    )


@pytest.mark.parametrize("method", [pivot_cluster, cohesive_cluster, core_cluster])
def test_disjoint_cliques_are_recovered(spark, method):
    cliques = [[0, 1], [2, 3, 4], list(range(5, 12))]
    edges_df = edge_table(
        [pair for clique in cliques for pair in combinations(clique, 2)]
    )
    assert collect_clusters(method(edges_df, vertices=vertex_table([20]))) == [
        *cliques,
        [20],
    ]


def test_clustering_is_invariant_to_edge_order_direction_duplicates_and_config(
    spark, configure
):
    edges = community_edges(seed=2)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.ansi.enabled": "false",
        }
    )
    reordered_df = edge_table(
        [(b, a) for a, b in reversed(edges)] + edges[::3]
    ).repartition(5)
    assert collect_labels(core_cluster(reordered_df)) == expected_labels(
        "core", model.build_graph(edges)
    )


def test_grouped_graphs_are_clustered_independently(spark):
    graphs = {"a": community_edges(seed=4), "b": community_edges(seed=5), "c": [(0, 0)]}
    edges_df = table(
        [(name, *edge) for name in graphs for edge in graphs[name]],
        "name string, src bigint, dst bigint",
    )
    assert rows(pivot_cluster(Graph.of(edges_df, by=["name"]))) == sorted(
        (name, v, *assignment)
        for name in graphs
        for v, assignment in model.pivot_rounds(model.build_graph(graphs[name])).items()
    )


def test_long_path_converges_at_exactly_max_rounds(spark):
    clustered_df = pivot_cluster(
        path(60), priorities=ascending_id_priorities(), max_rounds=30
    )
    assert rows(clustered_df) == [
        (v, v - (v + 1) % 2, (v + 1) // 2) for v in range(1, 61)
    ]


def test_exceeding_max_rounds_raises_even_if_last_round_is_trivial(spark):
    with pytest.raises(RoundLimitError, match="1 vertices .* after 2 rounds"):
        pivot_cluster(path(5), priorities=ascending_id_priorities(), max_rounds=2)


def test_unassigned_vertices_can_become_singletons_at_round_limit(spark, caplog):
    with caplog.at_level(logging.INFO, "kinfold"):
        clustered_df = pivot_cluster(
            path(5),
            priorities=ascending_id_priorities(),
            max_rounds=1,
            on_limit="singletons",
        )
    assert rows(clustered_df) == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, None),
        (4, 4, None),
        (5, 5, None),
    ]
    assert rows(round_summary(clustered_df)) == [(1, 5, 1, 2)]
    assert "round 1: 5 vertices remaining, 1 pivots, 2 assigned" in caplog.text
    assert "3 vertices are left alone" in caplog.text


def test_size_limits_are_inclusive():
    assert [
        select_method_by_size(n) for n in (10_000, 10_001, 1_000_000, 1_000_001)
    ] == ["refined", "core", "core", "pivot"]


@pytest.mark.parametrize(("medium", "method"), [(4, "core"), (3, "pivot")])
def test_auto_cluster_counts_distinct_edges(spark, medium, method):
    clustered_df = auto_cluster(
        edge_table(f"{STAR} 2-1 1-1"),
        small=1,
        medium=medium,
        priorities=ascending_id_priorities(),
    )
    assert rows(clustered_df) == [
        (v, v if method == "core" else 1, method) for v in range(1, 6)
    ]


def test_best_of_seeds_logs_every_seed_and_breaks_ties_by_lowest_seed(spark, caplog):
    with caplog.at_level(logging.INFO, "kinfold"):
        best_df = best_of_seeds(edge_table("1-2 2-3 1-3"), seeds=[8, 5, 8, 6])
    assert {(row.seed, row.disagreements) for row in best_df.collect()} == {(5, 0)}
    assert all(f"seed {seed}: 0 disagreements" in caplog.text for seed in (5, 6, 8))
