"""Check that every local search execution strategy produces the same steps."""

import logging
import random
from itertools import combinations

import pytest

from kinfold.operators import pricing, search
from kinfold.operators.graph import Graph
from kinfold.operators.refinement import refine, refine_keep_best
from kinfold.plans import buckets, snapshots
from kinfold.plans.runs import Runs
from tests import model
from tests.helpers import (
    assignment_table,
    community_edges,
    edge_table,
    collect_labels,
    measured,
    rows,
    table,
)


@pytest.fixture
def revisions(monkeypatch):
    """Force link count caching from the second step on, and record the moved-vertex count of each `reprice` call."""
    monkeypatch.setattr(pricing, "SMALL_GRAPH_CONTACTS", 0)
    monkeypatch.setattr(search, "CALM_SHARE", 1)
    monkeypatch.setattr(search, "MIN_STEPS_LEFT", 1)
    moved_counts = []
    original_reprice = pricing.LinkCounts.reprice

    def reprice_spy(counts, moved, n_moved):
        moved_counts.append(n_moved)
        return original_reprice(counts, moved, n_moved)

    monkeypatch.setattr(pricing.LinkCounts, "reprice", reprice_spy)
    return moved_counts


def random_search_case(seed):
    """Build a randomly labeled graph with communities, a hub, some unlabeled vertices and an isolated vertex."""
    rng = random.Random(seed)
    edges = community_edges(seed, vertices=120, size=6, outside=0.01) + [
        (0, leaf) for leaf in range(100, 130)
    ]
    labels = {v: rng.randrange(-20, 20) for v in [*range(130), 500] if v % 17 != 3}
    return edges, model.restricted(model.build_graph(edges), labels), labels


def assert_steps_match_model(seed, n_steps, mode):
    edges, graph, labels = random_search_case(seed)
    trace = model.local_search(graph, labels, n_steps, monotone=mode == "monotone")
    steps = search.local_search(
        Graph.of(edge_table(edges)), assignment_table(labels), n_steps, mode
    )
    for step, (_, before), (moved, after) in zip(
        steps, trace[:-1], trace[1:], strict=True
    ):
        assert (step.costs_before, step.moved, collect_labels(step.after.df)) == (
            [model.cost(graph, before)],
            moved,
            after,
        )


def test_small_graph_runs_multiple_steps_per_checkpoint(spark):
    assert_steps_match_model(seed=0, n_steps=7, mode="synchronous")
    edges, _, labels = random_search_case(0)
    graph = Graph.of(edge_table(edges)).saved()
    with measured(spark) as metrics:
        refine(graph, assignment_table(labels), max_iterations=10)
    assert metrics["jobs"] < 10


@pytest.mark.parametrize(
    ("mode", "strayed_share"),
    [("synchronous", 1), ("synchronous", 0.2), ("monotone", 0.1)],
)
def test_steps_using_cached_link_counts_match_model(
    spark, monkeypatch, revisions, mode, strayed_share
):
    monkeypatch.setattr(search, "STRAYED_SHARE", strayed_share)
    assert_steps_match_model(seed=1, n_steps=7, mode=mode)
    assert revisions and max(revisions) <= strayed_share * 124


def test_steps_match_model_with_skew_splitting_and_snapshot_cleanup(
    spark, configure, monkeypatch, revisions
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(search, "STRAYED_SHARE", 1)
    monkeypatch.setattr(search, "LONGEST_CYCLE", 1)
    monkeypatch.setattr(snapshots, "SMALL_TABLE_ROWS", -1)
    monkeypatch.setattr(pricing, "NEIGHBORS_PER_ROW", 16)
    monkeypatch.setattr(pricing, "MAX_CONTACTS_IN_TASK", 30)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 25)
    assert_steps_match_model(seed=2, n_steps=4, mode="synchronous")
    assert len(revisions) == 2


def test_cost_is_tracked_separately_per_run(spark, monkeypatch, caplog, revisions):
    monkeypatch.setattr(search, "STRAYED_SHARE", 1)
    edges, graph, labels = random_search_case(3)
    initial_by_seed = {1: labels, 2: {v: label % 17 for v, label in labels.items()}}
    runs = Runs("seed", [1, 2])
    initial_rows = [
        (seed, *row)
        for seed, initial in initial_by_seed.items()
        for row in initial.items()
    ]
    with caplog.at_level(logging.INFO, "kinfold"):
        assignments_df = table(
            initial_rows, "seed bigint, id bigint, cluster_id bigint"
        )
        best_df = refine_keep_best(
            Graph.of(edge_table(edges)).repeated(runs),
            assignments_df,
            max_iterations=3,
            runs=runs,
        )
    candidates = [
        (model.cost(graph, step_labels), seed, n, step_labels)
        for seed, initial in initial_by_seed.items()
        for n, (_, step_labels) in enumerate(
            model.local_search(graph, initial, steps=3)
        )
    ]
    assert all(
        f"seed {seed}, iteration {n}: {cost} disagreements" in caplog.text
        for cost, seed, n, _ in candidates
    )
    cost, seed, n, best_labels = min(candidates)
    assert revisions and rows(best_df) == sorted(
        (seed, v, label, n, cost) for v, label in best_labels.items()
    )


def test_step_with_few_moves_reads_and_shuffles_small_fraction_of_graph(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Triangles that have already converged, plus ten vertices that need several steps to converge.
    triangles_df = spark.range(1000, 301_000).selectExpr(
        "id AS src", "id - (id - 1) % 3 + id % 3 AS dst"
    )
    converged_df = spark.range(1000, 301_000).selectExpr(
        "id", "id - (id - 1) % 3 AS cluster_id"
    )
    edges = community_edges(seed=8, vertices=10, size=5, outside=0.1)
    labels = {v: v % 4 for v in model.build_graph(edges)}
    graph = Graph.of(triangles_df.union(edge_table(edges))).saved()
    trace = model.local_search(model.build_graph(edges), labels)

    steps = search.local_search(
        graph, converged_df.union(assignment_table(labels)), 10, "synchronous"
    )
    next(steps), next(steps)
    for iteration in (2, 3):
        with measured(spark) as metrics:
            step = next(steps)
        assert step.costs_before == [
            model.cost(model.build_graph(edges), trace[iteration][1])
        ]
        assert step.moved == trace[iteration + 1][0]
        assert (
            0 < metrics["read"] < graph.size / 4
            and metrics["shuffled"] < graph.size / 100
        )
