"""Check that sharded graphs give the same results as unsharded ones without shuffling one row per edge."""

import gc
import logging
import math
import random
from contextlib import contextmanager
from dataclasses import replace
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from kinfold.functions.priority import seeded_priorities
from kinfold.jobs.files import ClusteringJob
from kinfold.jobs.tuning import tuned_clustering_job
from kinfold.learning import pairs, threshold
from kinfold.operators import (
    clustering,
    cohesion,
    ensembles,
    estimates,
    methods,
    pivots,
    refinement,
    triangles,
)
from kinfold.operators.graph import Graph
from kinfold.operators.scoring import totals_per_run
from kinfold.operators.search import _has_same_assignment, local_search
from kinfold.operators.sharded_graph import ShardedGraph
from kinfold.operators.sharded_moves import ShardedLabels, _prune_candidate_edges
from kinfold.operators.sharded_rounds import (
    ShardedRounds,
    _generate_priorities,
    _store_edge_order,
)
from kinfold.plans.runs import Runs
from kinfold.plans.shards import Shards
from tests import model
from tests.expectations import assert_maximal_packing, expected_labels
from tests.helpers import (
    assignment_table,
    community_edges,
    edge_table,
    collect_labels,
    measured,
    rows,
    table,
)

# Dense communities, two connected hubs, a path ending in the int64 max and min, and rows with a null endpoint.
EDGES = [
    *community_edges(seed=5, vertices=400, size=80, inside=0.8, outside=0.001),
    *((hub, v) for hub in (1000, 1001) for v in [*range(430), 1000]),
    *zip([0, *range(500, 508), 2**63 - 1], [*range(500, 508), 2**63 - 1, -(2**63)]),
    *[(None, 3), (2000, None)],
]
GRAPH = model.build_graph(EDGES)
N_EDGES = len(model.list_edges(GRAPH))
# One hub and some other vertices are unlabeled, and some labeled vertices are isolated.
LABELS = {
    v: random.Random(v).choice([v // 80] * 3 + [-1, v])
    for v in [*GRAPH, 3000, 3001]
    if v % 25 != 1
}
ASSIGNED = model.restricted(GRAPH, LABELS)
# Disjoint cliques with random ids, so that the ids do not compress.
CLIQUES = [random.Random(seed).sample(range(2**62), 10) for seed in range(2000)]
N_MEMBERS = sum(map(len, CLIQUES))


@pytest.fixture
def in_shards(spark, monkeypatch):
    """Return a context manager that forces sharding and asserts fewer than `per_edge` rows are shuffled per edge."""

    @contextmanager
    def force_sharding(per_edge=1):
        for module in ("graph", "sharded_graph"):
            monkeypatch.setattr(f"kinfold.operators.{module}.MIN_SHARDED_EDGES", 0)
        monkeypatch.setattr("kinfold.operators.sharded_graph.SAMPLED_ONE_IN", 16)
        monkeypatch.setattr("kinfold.operators.sharded_graph.HUB_DEGREE", 250)
        with measured(spark) as metrics:
            yield
        assert metrics["shuffled"] < per_edge * N_EDGES

    return force_sharding


@pytest.fixture
def cliques(in_shards, configure):
    """Return `CLIQUES` as a sharded graph, with automatic broadcast joins disabled to simulate large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with in_shards(per_edge=math.inf):
        return Graph.of(
            edge_table([edge for clique in CLIQUES for edge in combinations(clique, 2)])
        ).partitioned()


def test_tuning_job_reuses_shards_across_seeds_and_steps(in_shards, tmp_path, caplog):
    with in_shards(), caplog.at_level(logging.INFO, "kinfold"):
        actual = rows(
            tuned_clustering_job(
                edge_table(EDGES), tmp_path / "best", seeds=[1, 2], max_iterations=2
            )
        )
    initial_by_seed = {
        seed: model.pivot_labels(GRAPH, order=model.seeded_order(seed), passes=math.inf)
        for seed in (1, 2)
    }
    candidates = [
        (model.cost(GRAPH, labels), seed, n, labels)
        for seed, initial in initial_by_seed.items()
        for n, (_, labels) in enumerate(model.local_search(GRAPH, initial, steps=2))
    ]
    assert all(
        f"seed {seed}, iteration {n}: {cost} disagreements" in caplog.text
        for cost, seed, n, _ in candidates
    )
    cost, seed, n, best_labels = min(candidates)
    assert actual == sorted(
        (v, label, seed, n, cost) for v, label in best_labels.items()
    )


@pytest.mark.parametrize(
    "listed",
    [EDGES, [(7, 7)], [(1, 2), (2, 1)], []],
    ids=["hubs", "loop", "edge", "empty"],
)
def test_shards_contain_each_edge_and_vertex_once(in_shards, listed):
    expected = model.build_graph(listed)
    with in_shards():
        graph = Graph.of(edge_table(listed)).partitioned()
        assert rows(graph.edges) == sorted(model.list_edges(expected))
        assert rows(graph.degrees()) == sorted(
            (v, len(expected[v])) for v in expected if expected[v]
        )
        assert collect_labels(clustering.core_cluster(graph)) == expected_labels(
            "core", expected
        )
    assert (graph.n_vertices, graph.n_edges) == (
        len(expected),
        len(model.list_edges(expected)),
    )
    assert graph.sharded.is_narrow == (listed is not EDGES)


@pytest.mark.parametrize(
    "limit", ["sharded_graph.HUB_DEGREE", "sharded_rounds.MAX_PAIRS_PER_SHARD"]
)
def test_round_falls_back_to_joins_when_shard_limit_is_exceeded(
    in_shards, monkeypatch, limit
):
    with in_shards(per_edge=10):
        monkeypatch.setattr(f"kinfold.operators.{limit}", 0)
        assert collect_labels(
            clustering.core_cluster(edge_table(EDGES))
        ) == expected_labels("core", GRAPH)


def test_best_step_stays_readable_after_later_steps_are_discarded(
    in_shards, monkeypatch
):
    monkeypatch.setattr("kinfold.operators.search.LONGEST_CYCLE", 1)
    with in_shards():
        actual = rows(
            refinement.refine_keep_best(
                edge_table(EDGES), assignment_table(LABELS), max_iterations=6
            )
        )
    trace = model.local_search(ASSIGNED, LABELS, steps=6)
    cost, n, best_labels = min(
        (model.cost(ASSIGNED, labels), n, labels) for n, (_, labels) in enumerate(trace)
    )
    assert actual == sorted((v, label, n, cost) for v, label in best_labels.items())


def test_refinement_sweep_reports_every_step(in_shards):
    with in_shards():
        actual = rows(
            refinement.refinement_sweep(
                edge_table(EDGES), assignment_table(LABELS)
            ).drop("is_best")
        )
    trace = model.local_search(ASSIGNED, LABELS, steps=50)
    assert actual == [
        (n, moved, model.cost(ASSIGNED, labels))
        for n, (moved, labels) in enumerate(trace)
    ]


def test_clustering_and_refinement_share_shards(in_shards):
    with in_shards():
        actual = collect_labels(
            methods.cluster_and_refine(edge_table(EDGES), max_iterations=2)
        )
    assert actual == model.refined(GRAPH, expected_labels("core", GRAPH), steps=2)


def test_refinement_step_shuffles_labels_but_not_edges(in_shards):
    with in_shards():
        actual = collect_labels(
            refinement.refine(
                edge_table(EDGES), assignment_table(LABELS), max_iterations=2
            )
        )
    assert actual == model.refined(ASSIGNED, LABELS, steps=2)


@pytest.mark.parametrize("odd_row", [(5, None), (None, 0), (5, LABELS[5])])
def test_refine_with_null_or_duplicate_assignment_matches_unsharded(in_shards, odd_row):
    inputs = edge_table(EDGES), assignment_table([*LABELS.items(), odd_row])
    unsharded = rows(refinement.refine(*inputs, max_iterations=1))
    with in_shards(per_edge=10):
        assert rows(refinement.refine(*inputs, max_iterations=1)) == unsharded


def test_monotone_steps_resolve_conflicting_moves_across_shards(in_shards):
    with in_shards():
        actual = collect_labels(
            refinement.refine(
                edge_table(EDGES), assignment_table(LABELS), 3, "monotone"
            )
        )
    assert actual == model.refined(ASSIGNED, LABELS, steps=3, monotone=True)


def test_edge_features_avoid_per_triangle_shuffle(in_shards):
    unsharded = rows(pairs.edge_features(edge_table(EDGES)))
    with in_shards():
        assert rows(pairs.edge_features(edge_table(EDGES))) == unsharded


def test_threshold_learning_reuses_shards_across_thresholds(in_shards):
    labeled_pairs = [
        (v, v + 9, v // 80 == (v + 9) // 80, False) for v in range(0, 390, 3)
    ]
    labels_df = table(
        labeled_pairs, "src bigint, dst bigint, same_group boolean, held_out boolean"
    )
    with in_shards():
        report_df, _ = threshold.learned_cohesion_threshold(
            edge_table(EDGES), labels_df, thresholds=[0, 70]
        )
    runs = {pct: model.pivot_labels(GRAPH, passes=1, threshold=pct) for pct in (0, 70)}
    expected = [
        (pct, sum((run[a] == run[b]) == same for a, b, same, _ in labeled_pairs))
        for pct, run in runs.items()
    ]
    assert rows(report_df.select("threshold_pct", "train_right")) == expected


def test_triangle_packing_avoids_joining_adjacency_lists(in_shards, monkeypatch):
    unsharded = rows(triangles.bad_triangle_packing(edge_table(EDGES)))
    monkeypatch.setattr(triangles, "_uphill_lists", None)
    with in_shards(per_edge=math.inf):
        packing = rows(triangles.bad_triangle_packing(edge_table(EDGES)))
    assert_maximal_packing(GRAPH, packing)
    assert packing == unsharded


def test_best_of_seeds_reuses_shards_for_clustering_and_scoring(in_shards):
    with in_shards():
        actual = rows(ensembles.best_of_seeds(edge_table(EDGES), seeds=[3, 1]))
    runs = {
        seed: model.pivot_labels(GRAPH, order=model.seeded_order(seed))
        for seed in (3, 1)
    }
    cost, seed = min((model.cost(GRAPH, labels), seed) for seed, labels in runs.items())
    assert actual == sorted((v, label, seed, cost) for v, label in runs[seed].items())


def test_threshold_sweep_filters_shared_first_round_per_threshold(in_shards):
    with in_shards():
        actual = rows(
            ensembles.threshold_sweep(edge_table(EDGES), [70, 30]).select(
                "threshold_pct", "disagreements"
            )
        )
    runs = {
        pct: model.pivot_labels(GRAPH, passes=math.inf, threshold=pct)
        for pct in (30, 70)
    }
    assert actual == [(pct, model.cost(GRAPH, labels)) for pct, labels in runs.items()]


def test_method_comparison_reuses_shards_across_methods(in_shards):
    with in_shards():
        actual = dict(
            rows(
                ensembles.method_comparison(edge_table(EDGES)).select(
                    "method", "disagreements"
                )
            )
        )
    costs = {
        method: model.cost(GRAPH, expected_labels(method, GRAPH))
        for method in ("pivot", "cohesive", "core")
    }
    assert actual == costs | {"singletons": N_EDGES}


def test_consensus_counts_edge_votes_within_shards(in_shards):
    unsharded = rows(ensembles.consensus_cluster(edge_table(EDGES)))
    with in_shards():
        assert rows(ensembles.consensus_cluster(edge_table(EDGES))) == unsharded


def test_clustering_job_partitions_edges_read_from_text(spark, in_shards, tmp_path):
    (tmp_path / "edges.txt").write_text(
        "".join(f"{a},{b}\n" for a, b in EDGES if None not in (a, b))
    )
    job = ClusteringJob(
        tmp_path / "edges.txt",
        tmp_path / "clusters",
        "refined",
        options={"max_iterations": 1},
    )
    with in_shards():
        assert collect_labels(job.run(spark)) == model.refined(
            GRAPH, expected_labels("core", GRAPH), steps=1
        )


def test_approx_cohesion_avoids_per_pair_shuffle_for_small_neighborhoods(in_shards):
    unsharded = rows(
        estimates.approx_neighborhood_cohesion(
            edge_table(EDGES), probes=4000, pool_size=200
        )
    )
    with in_shards(per_edge=2):
        assert (
            rows(
                estimates.approx_neighborhood_cohesion(
                    edge_table(EDGES), probes=4000, pool_size=200
                )
            )
            == unsharded
        )


def test_best_moves_avoids_per_edge_shuffle(in_shards):
    unsharded = rows(refinement.best_moves(edge_table(EDGES), assignment_table(LABELS)))
    with in_shards():
        assert (
            rows(refinement.best_moves(edge_table(EDGES), assignment_table(LABELS)))
            == unsharded
        )


def test_move_deltas_include_every_hub_move(in_shards):
    unsharded = rows(
        refinement.move_deltas(edge_table(EDGES), assignment_table(LABELS))
    )
    with in_shards():
        assert (
            rows(refinement.move_deltas(edge_table(EDGES), assignment_table(LABELS)))
            == unsharded
        )
    assert {to for v, _, to, _ in unsharded if v == 1000} == {
        LABELS[v] for v in ASSIGNED[1000]
    } - {LABELS[1000]}


def build_initial_claims(first: int):
    """Return the graph and its first-round pivot claims, with vertex `first` ranked ahead of all others.

    The priorities include ties, nulls and missing vertices.
    """
    priorities = [
        (v, -1.0 if v == first else None if v % 7 == 0 else float(v % 5))
        for v in GRAPH
        if v % 11 != 3
    ]
    graph = Graph.of(edge_table(EDGES)).partitioned()
    return graph, pivots.pivot_claims(
        graph,
        pivots.local_minima(graph, table(priorities, "id bigint, priority double")),
    )


def test_pivot_claims_and_cohesion_filter_avoid_shuffling_edges(in_shards):
    unsharded = rows(cohesion.cohesion_filter(*build_initial_claims(first=1)))
    with in_shards():
        assert (
            rows(cohesion.cohesion_filter(*build_initial_claims(first=1))) == unsharded
        )


def test_neighborhood_support_is_complete_for_hub_pivot(in_shards):
    with in_shards():
        actual = rows(
            cohesion.neighborhood_support(*build_initial_claims(first=1000)).filter(
                "pivot_id = 1000"
            )
        )
    assert [row[1:3] for row in actual] == sorted(
        (v, len(GRAPH[v] & GRAPH[1000])) for v in GRAPH[1000]
    )


def test_adaptive_threshold_keeps_round_count_after_switching_to_joins(
    in_shards, monkeypatch
):
    monkeypatch.setattr(clustering, "MIN_SHARDED_SHARE", 0.5)
    unsharded = rows(
        clustering.adaptive_cluster(
            edge_table(EDGES), start_pct=90, step_pct=30, floor_pct=0
        )
    )
    with in_shards():
        assert (
            rows(
                clustering.adaptive_cluster(
                    edge_table(EDGES), start_pct=90, step_pct=30, floor_pct=0
                )
            )
            == unsharded
        )


def test_prunes_candidate_clusters_that_cannot_lower_cost():
    # Vertex 0 has a relative cost of -1 in its current cluster. It is adjacent to a singleton,
    # a very large cluster, and both members of a two-vertex cluster.
    sizes = np.array([2, 1, 1000, 2, 2])
    _, neighbors = _prune_candidate_edges(
        np.zeros(4, int), np.array([1, 2, 3, 4]), sizes, at_home=np.array([-1])
    )
    assert neighbors.tolist() == [3, 4]


def test_shard_function_receives_only_selected_resident_columns(in_shards):
    def get_column_lengths(shard):
        return {name: np.array([len(shard[name])]) for name in ("ids", "nbrs")}

    with in_shards():
        shards = Graph.of(edge_table(EDGES)).partitioned().sharded.shards
        ids_only, no_columns = (
            rows(shards.reading(*cols).rows(get_column_lengths, "ids int, nbrs int"))
            for cols in (["ids"], [])
        )
    assert all(n_ids and not n_neighbors for n_ids, n_neighbors in ids_only)
    assert no_columns == [(0, 0)] * len(shards.addresses)


def test_cycle_detection_avoids_per_vertex_shuffle(spark, in_shards, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # The endpoints of each edge swap labels on every step, so the search never converges.
    graph = Graph.of(edge_table([(v, v + 1) for v in range(0, 400, 2)]))
    singletons = {v: v for v in range(400)}
    with in_shards():
        first, second, third = local_search(
            graph, assignment_table(singletons), 3, "synchronous"
        )
    with measured(spark) as metrics:
        assert _has_same_assignment(first, third)
        assert not _has_same_assignment(
            replace(second, fingerprint=third.fingerprint), third
        )
    assert metrics["shuffled"] < len(singletons) / 4


def test_sharding_labels_avoids_per_vertex_shuffle(spark, cliques):
    labels = {v: clique[0] for clique in CLIQUES for v in clique[1:]} | {-1: 5, -2: 6}
    with measured(spark) as metrics:
        assert (
            collect_labels(ShardedLabels.of(cliques, assignment_table(labels)).df)
            == labels
        )
    assert metrics["shuffled"] < N_MEMBERS / 10


def test_monotone_step_shuffles_one_label_per_cluster(spark, cliques):
    expected = {v: clique[0] for clique in CLIQUES for v in clique}
    initial = ShardedLabels.of(
        cliques,
        assignment_table(expected | {clique[1]: clique[1] for clique in CLIQUES[:50]}),
    )
    with measured(spark) as metrics:
        updated = initial.after_step(is_monotone=True)
    assert collect_labels(updated.df) == expected
    assert metrics["bytes"] < 16 * N_MEMBERS


def test_anchored_labels_are_per_run_and_retain_graph_storage(in_shards):
    initial_by_run = {1: LABELS, 2: {v: v % 7 for v in LABELS}}
    runs = Runs("start", [1, 2])
    records = [
        (run, v, label)
        for run, labels in initial_by_run.items()
        for v, label in labels.items()
    ]
    with in_shards():
        graph = Graph.of(edge_table(EDGES)).partitioned()
        initial = ShardedLabels.of(
            graph.repeated(runs),
            table(records, "start bigint, id bigint, cluster_id bigint"),
        )
        updated = (
            initial.anchored()
            .after_step(is_monotone=False)
            .after_step(is_monotone=True)
        )
        actual = rows(updated.df)
    first_step = {
        run: model.refined(ASSIGNED, labels, steps=1)
        for run, labels in initial_by_run.items()
    }
    expected = {
        run: model.refined(ASSIGNED, labels, steps=1, monotone=True)
        for run, labels in first_step.items()
    }
    assert actual == sorted(
        (run, v, label)
        for run, labels in expected.items()
        for v, label in labels.items()
    )
    assert any(stored is graph.sharded.shards.resident for stored in updated.storage)


def test_pivot_rounds_avoid_shuffling_priorities(spark, cliques):
    with measured(spark) as metrics:
        actual = collect_labels(clustering.pivot_cluster(cliques))
    assert actual == {
        v: min(clique, key=model.seeded_order(42)) for clique in CLIQUES for v in clique
    }
    assert metrics["bytes"] < 28 * N_MEMBERS


def test_vertex_is_not_rehashed_in_every_shard_that_references_it(in_shards):
    def with_hash_count(shard_fn, *args):
        def wrapper(shard):
            hash_spy = mock.Mock(wraps=seeded_priorities)
            with mock.patch.dict(shard_fn.__globals__, seeded_priorities=hash_spy):
                shard_fn(*args, shard)
            shard.report(
                hashed=sum(len(call.args[0]) for call in hash_spy.call_args_list)
            )

        return wrapper

    rng = random.Random(0)
    with in_shards():
        graph = Graph.of(
            edge_table([tuple(rng.sample(range(2000), 2)) for _ in range(10_000)])
        ).partitioned()
        shards = graph.sharded.shards
        ranked = shards.apply(
            with_hash_count(_store_edge_order, ["42"], False),
            shards.apply(with_hash_count(_generate_priorities, ["42"])),
        )
        [n_hashed] = shards.save(ranked, "hashed").measures["hashed"]
    assert graph.n_vertices < n_hashed < 1.2 * graph.n_vertices


def test_worker_excludes_library_objects_from_garbage_collection(spark):
    def check_gc_tracks_numpy(shard):
        return {
            "searched": np.array([any(obj is vars(np) for obj in gc.get_objects())])
        }

    assert (
        rows(Shards.empty(spark, 3).rows(check_gc_tracks_numpy, "searched boolean"))
        == [(False,)] * 3
    )


def test_numpy_priorities_match_spark_priorities(spark):
    ids = [-(2**63), -1, 0, 7, 2**53 + 1, 2**63 - 1]
    spark_priorities = rows(
        pivots.vertex_priorities(table([(v,) for v in ids], "id bigint"), seed=-3)
    )
    assert spark_priorities == list(
        zip(ids, seeded_priorities(np.array(ids), "-3").tolist())
    )


def test_totals_per_run_avoids_per_vertex_shuffle(spark, cliques):
    records = [
        (parts, v, clique[n % parts])
        for parts in (1, 2)
        for clique in CLIQUES
        for n, v in enumerate(clique)
    ]
    assignments_df = table(records, "parts bigint, id bigint, cluster_id bigint")
    with measured(spark) as metrics:
        actual = rows(
            totals_per_run(cliques, assignments_df, Runs("parts", [2, 1])).select(
                "parts", "cut", "missing"
            )
        )
    assert actual == [(1, 0, 0), (2, 25 * len(CLIQUES), 0)]
    assert metrics["shuffled"] < N_MEMBERS / 2


def test_zero_threshold_skips_finding_edges_between_candidates(spark, in_shards):
    with in_shards():
        graph = Graph.of(edge_table(EDGES)).partitioned()
    shuffled_rows = {}
    for pct in (0, 1):
        rounds = ShardedRounds(graph.sharded, None, 42, cohesion.CohesionRule(pct))
        with measured(spark) as metrics:
            rounds.play()
        shuffled_rows[pct] = metrics["shuffled"]
    assert shuffled_rows[0] < 0.85 * shuffled_rows[1]


def test_consensus_does_not_reshard_stable_edges(in_shards, monkeypatch):
    runs = [
        model.pivot_labels(GRAPH, order=model.seeded_order(seed)) for seed in (1, 2, 3)
    ]
    stable_graph = {
        v: {u for u in GRAPH[v] if sum(run[u] == run[v] for run in runs) >= 2}
        for v in GRAPH
    }
    with in_shards():
        graph = Graph.of(edge_table(EDGES)).partitioned()
        monkeypatch.delattr(ShardedGraph, "if_large")
        actual = rows(ensembles.consensus_cluster(graph))
    assert actual == sorted(
        (v, label, len(stable_graph[v]))
        for v, label in model.pivot_labels(stable_graph).items()
    )


def test_cluster_and_refine_avoids_per_vertex_shuffle(spark, cliques):
    with measured(spark) as metrics:
        actual = collect_labels(methods.cluster_and_refine(cliques))
    assert actual == {
        v: min(clique, key=model.seeded_order(42)) for clique in CLIQUES for v in clique
    }
    assert metrics["shuffled"] < N_MEMBERS / 10


def test_move_deltas_compare_to_current_cluster_without_join(spark, cliques):
    labels = {v: clique[n == 1] for clique in CLIQUES for n, v in enumerate(clique)}
    with measured(spark) as metrics:
        actual = rows(refinement.move_deltas(cliques, assignment_table(labels)))
    moves_in = [(singleton, singleton, first, -9) for first, singleton, *_ in CLIQUES]
    moves_out = [
        (v, first, singleton, 7)
        for first, singleton, *others in CLIQUES
        for v in (first, *others)
    ]
    assert actual == sorted(moves_in + moves_out)
    assert metrics["shuffled"] < N_MEMBERS / 10


def test_neighborhood_support_avoids_shuffling_edges(spark, cliques):
    claims = [(clique[0], v) for clique in CLIQUES for v in clique[:8]]
    with measured(spark) as metrics:
        actual = rows(
            cohesion.neighborhood_support(
                cliques, table(claims, "pivot_id bigint, id bigint")
            )
        )
    assert actual == sorted((pivot, v, 6, 7, 1.0) for pivot, v in claims if pivot != v)
    assert metrics["shuffled"] < cliques.n_edges / 10


@pytest.mark.parametrize(
    "odd_claim", [(0, 500), (0, 9999), (9999, 0), (0, None), (0, 1)]
)
def test_support_for_duplicate_or_invalid_claim_matches_unsharded(in_shards, odd_claim):
    claims = [(pivot, v) for pivot in (0, 2, 100, 1000) for v in GRAPH[pivot] - {1}]
    claims_df = table([*claims, odd_claim], "pivot_id bigint, id bigint")
    unsharded = rows(cohesion.neighborhood_support(edge_table(EDGES), claims_df))
    with in_shards(per_edge=10):
        assert (
            rows(
                cohesion.neighborhood_support(
                    Graph.of(edge_table(EDGES)).partitioned(), claims_df
                )
            )
            == unsharded
        )


def test_shard_local_edges_between_candidates_are_not_shuffled(spark, cliques):
    with measured(spark) as unfiltered_metrics:
        unfiltered = rows(clustering.pivot_cluster(cliques))
    with measured(spark) as filtered_metrics:
        assert rows(clustering.adaptive_cluster(cliques)) == unfiltered
    assert filtered_metrics["bytes"] - unfiltered_metrics["bytes"] < cliques.n_edges
