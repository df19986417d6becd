import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from kinfold.operators import refinement, repair, search
from kinfold.operators.merging import IncrementalMerger
from kinfold.operators.refinement import (
    apply_moves,
    best_moves,
    independent_moves,
    move_deltas,
    refine,
)
from kinfold.operators.repair import (
    connected_components,
    merge_fragments,
    split_disconnected_clusters,
)
from kinfold.plans import snapshots
from tests import model
from tests.helpers import (
    assignment_table,
    community_edges,
    edge_table,
    collect_labels,
    measured,
    rows,
    vertex_table,
)

BRIDGE = "1-2 1-3 2-3 3-4 4-5 4-6 5-6"
STAR = "1-2 1-3 1-4 1-5"


def alone(count):
    return {v: v for v in range(1, count + 1)}


def random_case(seed):
    edges = community_edges(seed, vertices=24, size=6)
    rng = random.Random(seed)
    graph = model.build_graph(edges)
    return edges, graph, {v: rng.randrange(-4, 5) for v in graph}


@pytest.mark.parametrize(
    ("edges", "start", "mode", "costs", "end"),
    [
        (
            BRIDGE,
            {1: 1, 2: 1, 3: 4, 4: 4, 5: 4, 6: 4},
            "synchronous",
            [4, 1],
            [1, 1, 1, 4, 4, 4],
        ),
        ("1-2", alone(2), "synchronous", [1] * 11, [1, 2]),
        ("1-2", alone(2), "monotone", [1, 0], [2, 2]),
        (STAR, alone(5), "synchronous", [4] + [10] * 10, [1, 2, 2, 2, 2]),
        (STAR, alone(5), "monotone", [4, 3], [2, 2, 3, 4, 5]),
    ],
)
def test_local_search_on_small_graphs(spark, edges, start, mode, costs, end):
    inputs = edge_table(edges), assignment_table(start)
    trace = rows(refinement.refinement_sweep(*inputs, max_iterations=10, mode=mode))
    assert [cost for _, _, cost, _ in trace] == costs
    assert [step for step, _, _, is_best in trace if is_best] == [
        costs.index(min(costs))
    ]
    assert rows(refine(*inputs, mode=mode)) == list(enumerate(end, 1))


@pytest.mark.parametrize(
    ("steps", "expected"),
    [(0, {1: 1, 2: 2}), (1001, {1: 2, 2: 1}), (1002, {1: 1, 2: 2})],
)
def test_cycle_detection_returns_labels_for_requested_iteration(spark, steps, expected):
    assert (
        collect_labels(
            refine(edge_table("1-2"), assignment_table(alone(2)), max_iterations=steps)
        )
        == expected
    )


def test_move_deltas_match_brute_force_cost_change(spark):
    edges, graph, labels = random_case(1)
    initial_cost = model.brute_force_cost(graph, labels)
    assert rows(move_deltas(edge_table(edges), assignment_table(labels))) == sorted(
        (
            v,
            labels[v],
            target,
            model.brute_force_cost(graph, labels | {v: target}) - initial_cost,
        )
        for v in graph
        for target in {labels[u] for u in graph[v]} - {labels[v]}
    )


def test_independent_moves_change_cost_by_sum_of_deltas(spark):
    edges, graph, labels = random_case(2)
    moves_df = independent_moves(
        best_moves(edge_table(edges), assignment_table(labels))
    )
    deltas = [row.delta for row in moves_df.collect()]
    updated_labels = collect_labels(apply_moves(assignment_table(labels), moves_df))
    assert len(deltas) > 1
    assert model.cost(graph, updated_labels) - model.cost(graph, labels) == sum(deltas)


def test_refine_rejects_unknown_mode(spark):
    with pytest.raises(ValueError, match="mode"):
        refine(edge_table("1-2"), assignment_table(alone(2)), mode="greedy")


def test_merges_fragmented_clique_over_multiple_steps(spark):
    edges_df = edge_table([*combinations(range(1, 10), 2), (9, 10)])
    merged_df = merge_fragments(edges_df, assignment_table(alone(11)))
    assert collect_labels(merged_df) == dict.fromkeys(range(1, 10), 1) | {
        10: 10,
        11: 11,
    }


def test_merge_fragments_avoids_spark_job_per_merge(spark):
    edges = list(combinations(range(1, 61), 2))
    with measured(spark) as metrics:
        merged = collect_labels(
            merge_fragments(edge_table(edges), assignment_table(alone(60)))
        )
    assert merged == model.merged_fragments(model.build_graph(edges), alone(60))
    assert metrics["jobs"] < 2 * 59


@pytest.mark.parametrize(
    "max_links", [12, 10_000], ids=["some groups in tasks", "all groups in tasks"]
)
def test_task_local_merge_matches_model(spark, monkeypatch, max_links):
    monkeypatch.setattr(repair, "STEPS_BEFORE_SPLIT", 0)
    monkeypatch.setattr(repair, "MAX_LINKS_IN_TASK", max_links)
    edges = community_edges(seed=4, vertices=240, size=6, inside=0.8, outside=0.001)
    labels = {v: -(v * 5 // 6) for v in model.build_graph(edges)}
    merged_df = merge_fragments(edge_table(edges), assignment_table(labels))
    assert collect_labels(merged_df) == model.merged_fragments(
        model.build_graph(edges), labels
    )


def test_incremental_merger_stops_at_step_boundary_for_any_limit():
    for seed in range(300):
        rng = random.Random(seed)
        graph = model.build_graph(
            community_edges(
                seed, vertices=40, size=rng.choice([5, 20]), inside=rng.random()
            )
        )
        labels = {v: rng.randrange(-60, 60) for v in graph}
        expected = model.merged_fragments(graph, labels)
        sizes = Counter(labels.values())
        links = defaultdict(list)
        for (a, b), n in Counter(
            (labels[v], labels[u]) for v in graph for u in graph[v]
        ).items():
            links[a] += [[b, n, sizes[a], sizes[b]]] * (a != b)
        for limits in (
            {},
            {"max_held": rng.randrange(150)},
            {"max_read": rng.randrange(1500)},
        ):
            merger = IncrementalMerger(links.get)
            merger.run(list(links), **limits)
            label_map = {old: new for old, new, _ in merger.outcome()}
            merged = {v: label_map.get(label, label) for v, label in labels.items()}
            assert all(
                Counter(merged.values())[new] == size
                for _, new, size in merger.outcome()
            )
            assert (
                model.merged_fragments(graph, merged) if limits else merged
            ) == expected


def test_job_count_stays_similar_when_group_exceeds_task_limit(spark, monkeypatch):
    monkeypatch.setattr(repair, "MAX_LINKS_IN_TASK", 100_000)
    job_counts = {}
    for size in (440, 1000):
        clique = spark.range(size * size).selectExpr(
            f"id div {size} + 1 AS src", f"id % {size} + 1 AS dst"
        )
        with measured(spark) as metrics:
            assert collect_labels(
                merge_fragments(clique, assignment_table(alone(size)))
            ) == dict.fromkeys(alone(size), 1)
        job_counts[size] = metrics["jobs"]
    assert job_counts[1000] < 1.6 * job_counts[440] < 120


def test_merging_large_dense_and_sparse_groups_matches_model(spark, monkeypatch):
    monkeypatch.setattr(repair, "MAX_LINKS_IN_TASK", 700)
    edges = [
        *community_edges(seed=1, vertices=200, size=100, inside=0.8, outside=0),
        *pairwise(range(1000, 1800)),
    ]
    labels = {v: v for v in model.build_graph(edges)}
    with measured(spark) as metrics:
        merged = collect_labels(
            merge_fragments(edge_table(edges), assignment_table(labels))
        )
    assert merged == model.merged_fragments(model.build_graph(edges), labels)
    assert metrics["jobs"] < 400


def test_best_step_is_retained_across_later_iterations(spark, monkeypatch):
    monkeypatch.setattr(snapshots, "SMALL_TABLE_ROWS", -1)
    monkeypatch.setattr(search, "LONGEST_CYCLE", 1)
    monkeypatch.setattr(search, "STEPS_PER_SAVE", 1)
    best_df = refinement.refine_keep_best(
        edge_table(STAR), assignment_table(alone(5)), max_iterations=3
    )
    assert rows(best_df) == [(v, v, 0, 4) for v in alone(5)]


def test_long_path_is_single_connected_component(spark):
    path = random.Random(0).sample(range(-500, 500), 1000)
    components_df = connected_components(
        edge_table(list(pairwise(path))), vertex_table([*path, 900])
    )
    assert collect_labels(components_df) == dict.fromkeys(path, -500) | {900: 900}


def test_splits_cluster_connected_only_through_another_cluster(spark):
    split_df = split_disconnected_clusters(
        edge_table("1-2 2-3 3-4"), assignment_table({1: 7, 2: 8, 3: 7, 4: 7})
    )
    assert rows(split_df) == [(1, 7, 1), (2, 8, 2), (3, 7, 3), (4, 7, 3)]
