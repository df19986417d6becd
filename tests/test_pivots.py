import math

import pytest
from pyspark.sql.functions import col

from kinfold.operators import cohesion
from kinfold.operators.clustering import core_cluster
from kinfold.operators.graph import Graph
from kinfold.operators.pivots import (
    local_minima,
    pivot_claims,
    resolve_claims,
    vertex_priorities,
)
from kinfold.plans.runs import Runs
from tests import model
from tests.helpers import (
    community_edges,
    edge_table,
    collect_labels,
    ascending_id_priorities,
    measured,
    rows,
    table,
    vertex_table,
)

CASCADE = "1-2 1-3 1-4 1-5 1-6 1-7 2-4 2-5 2-6 3-5 3-6 3-7"


def test_priorities_match_known_hashes_of_seed_and_id(spark):
    assert rows(vertex_priorities(vertex_table([-1, 0, 1]))) == [
        (-1, 917572319104388914),
        (0, 761537681252206945),
        (1, 401063473960680634),
    ]
    assert rows(vertex_priorities(vertex_table([5]), seed=-3)) == [
        (5, model.seeded_order(-3)(5)[0])
    ]


@pytest.mark.parametrize(
    ("ties", "expected"), [("id", [1, 4]), ("strict", [4]), ("allow", [1, 2, 4])]
)
def test_local_minima_tie_breaking(spark, ties, expected):
    priorities = table(
        [(1, 0.0), (2, -0.0), (3, math.nan)], "id bigint, priority double"
    )
    assert rows(local_minima(edge_table("2-1 2-3 4-4"), priorities, ties)) == [
        (v,) for v in expected
    ]


def test_integer_priorities_are_compared_exactly(spark):
    priorities = table([(1, 2**60 + 1), (2, 2**60)], "id bigint, priority bigint")
    assert rows(local_minima(edge_table("1-2 2-3"), priorities)) == [(2,)]


def test_conflicting_claims_are_resolved_by_priority_before_id(spark):
    claims = pivot_claims(edge_table("1-4 4-1 2-4 3-4"), vertex_table([1, 2, 3]))
    priorities = table([(1, 0.9), (2, 0.1), (3, 0.1)], "id bigint, priority double")
    assert rows(resolve_claims(claims, priorities)) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 1),
        (4, 2, 3),
    ]


def test_support_includes_unlinked_and_sole_candidates(spark):
    edges = edge_table("1-2 1-3 1-4 2-3 7-8 9-9")
    support = cohesion.neighborhood_support(
        edges, pivot_claims(edges, vertex_table([1, 7, 9]))
    )
    assert rows(support) == [
        (1, 2, 1, 3, 0.5),
        (1, 3, 1, 3, 0.5),
        (1, 4, 0, 3, 0.0),
        (7, 8, 0, 1, 1.0),
    ]


def test_second_pass_drops_candidates_that_lost_support(spark):
    edges = edge_table(CASCADE)
    claims = pivot_claims(edges, vertex_table([1]))
    assert rows(cohesion.cohesion_filter(edges, claims)) == [(1, 1), (1, 2), (1, 3)]
    assert rows(cohesion.cohesion_core(edges, claims)) == [(1, 1)]


def test_cohesion_filter_scans_pivot_self_claims_once(spark, monkeypatch):
    monkeypatch.setattr("kinfold.plans.snapshots.SMALL_TABLE_ROWS", -1)
    edges = edge_table(CASCADE)
    filtered_claims = cohesion.cohesion_filter(
        edges, pivot_claims(edges, spark.range(-9998, 2))
    )
    with measured(spark) as metrics:
        assert rows(filtered_claims) == [
            *((v, v) for v in range(-9998, 2)),
            (1, 2),
            (1, 3),
        ]
    assert metrics["read"] < 1.5 * 10_000


def test_cohesion_filter_handles_null_duplicate_and_non_adjacent_claims(spark):
    edges = edge_table([(1, 2), (1, 3), (1, 4), (2, 3), (3, 2), (5, 5), (None, 1)])
    valid_claims = [(1, 1), (1, 2), (1, 3), (1, 4), (5, 5)]
    invalid_claims = [
        (1, 1),
        (1, None),
        (6, None),
        (None, 2),
        (None, None),
        (7, 99),
        (8, 4),
        (8, 4),
    ]
    claims = table(valid_claims + invalid_claims, "pivot_id bigint, id bigint")
    assert rows(cohesion.cohesion_filter(edges, claims)) == [
        (1, 1),
        (1, 2),
        (1, 3),
        (5, 5),
        (6, None),
        (7, 99),
        (8, 4),
    ]
    assert rows(cohesion.cohesion_filter(edges, claims.limit(0))) == []


@pytest.mark.parametrize(
    "in_row_limit", [0, 9, 1000], ids=["by joins", "mixed", "in rows"]
)
def test_join_based_and_in_row_peeling_match_reference_model(
    spark, monkeypatch, in_row_limit
):
    monkeypatch.setattr(cohesion, "MAX_CANDIDATES_IN_ROW", in_row_limit)
    edge_list = community_edges(seed=3, size=16, inside=0.6)
    ref_graph = model.build_graph(edge_list)
    graph = Graph.of(edge_table(edge_list)).uphill()
    neighborhoods = cohesion.Neighborhoods.of(
        pivot_claims(graph, graph.vertices), graph.edges, graph.size
    )
    rule = cohesion.CohesionRule(
        col("pct"),
        until_stable=col("pct") != 51,
        runs=Runs("pct", [0, 50, 51, 60, 100]),
    )

    filtered_claims = neighborhoods.surviving_claims(rule)

    assert any(
        model.prune_candidates(ref_graph, ref_graph[v], 60, 2)
        != model.prune_candidates(ref_graph, ref_graph[v], 60, 1)
        for v in ref_graph
    )
    assert rows(filtered_claims) == sorted(
        (pct, pivot, v)
        for pct in (0, 50, 51, 60, 100)
        for pivot in ref_graph
        for v in {pivot}
        | model.prune_candidates(
            ref_graph, ref_graph[pivot], pct, 1 if pct == 51 else math.inf
        )
    )


def test_hub_in_small_graph_is_not_collected_into_single_row(spark, monkeypatch):
    edge_list = [(0, leaf) for leaf in range(1, 1200)] + [(1, 2), (-1, -2)]
    peel_by_joins = cohesion.Neighborhoods._peel_by_joins
    join_peeled_pivots = []

    def spy_peel_by_joins(neighborhoods, *args):
        join_peeled_pivots.extend(
            rows(neighborhoods.claims.select("pivot_id").distinct())
        )
        return peel_by_joins(neighborhoods, *args)

    monkeypatch.setattr(cohesion.Neighborhoods, "_peel_by_joins", spy_peel_by_joins)
    filtered_claims = cohesion.cohesion_core(
        edge_table(edge_list),
        pivot_claims(edge_table(edge_list), vertex_table([0, -1])),
    )
    ref_graph = model.build_graph(edge_list)
    assert join_peeled_pivots == [(0,)]
    assert rows(filtered_claims) == sorted(
        (p, v)
        for p in (0, -1)
        for v in {p} | model.prune_candidates(ref_graph, ref_graph[p], 50, math.inf)
    )


def test_rejects_invalid_threshold_and_tie_rule(spark):
    with pytest.raises(ValueError, match="threshold_pct"):
        cohesion.CohesionRule(101)
    with pytest.raises(ValueError, match="ties"):
        local_minima(
            edge_table("1-2"), vertex_priorities(vertex_table([1])), ties="coin"
        )


@pytest.mark.parametrize("in_row_limit", [3, 9])
def test_core_cluster_never_collects_hub_into_single_row(
    spark, monkeypatch, in_row_limit
):
    def checked_peel_in_rows(
        neighborhoods, *args, peel=cohesion.Neighborhoods._peel_in_rows
    ):
        assert (
            neighborhoods._widths().filter(col("candidates") > in_row_limit).isEmpty()
        )
        return peel(neighborhoods, *args)

    monkeypatch.setattr(cohesion, "MAX_CANDIDATES_IN_ROW", in_row_limit)
    monkeypatch.setattr(cohesion.Neighborhoods, "_peel_in_rows", checked_peel_in_rows)
    # The first pivot has ten neighbors, one of which is a hub with an even higher degree.
    edge_list = [
        *((1, leaf) for leaf in range(2, 12)),
        *((2, leaf) for leaf in range(3, 20)),
    ]
    clustered = core_cluster(
        edge_table(edge_list), priorities=ascending_id_priorities()
    )
    assert collect_labels(clustered) == model.pivot_labels(
        model.build_graph(edge_list), order=lambda v: v, passes=100
    )
