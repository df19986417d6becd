"""Expected results for queries with no reference SQL: exact rows from the brute-force model, or bounds checks."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

from tests import model

EXACT_ROWS = {}
CHECKS = {}

CORE = {"passes": math.inf}


def exact(function):
    EXACT_ROWS[function.__name__] = function
    return function


def check(function):
    CHECKS[function.__name__] = function
    return function


def expected_pivot_rows(graph, **options):
    return [
        (v, *assignment)
        for v, assignment in model.pivot_rounds(graph, **options).items()
    ]


def outcome(graph, **options):
    """Run pivot clustering and return the round count, cluster sizes, and cut and missing edge counts."""
    assignments = model.pivot_rounds(graph, **options)
    labels = {v: pivot for v, (pivot, _) in assignments.items()}
    rounds = max((round_no for _, round_no in assignments.values()), default=0)
    return (
        rounds,
        list(Counter(labels.values()).values()),
        *model.count_cut_and_missing_edges(graph, labels),
    )


def expected_labels(method, graph):
    labels = model.pivot_labels(
        graph, passes={"pivot": 0, "cohesive": 1}.get(method, math.inf)
    )
    return model.refined(graph, labels) if method == "refined" else labels


@exact
def write_assignment(data):
    return [(f"{v},{label}",) for v, label in data.stored.items()]


@exact
def cohesive_clustering_job(data):
    assignments = model.pivot_rounds(data.file_graph, passes=1)
    sorted_pivots = sorted(
        {
            (round_no, model.seeded_order()(pivot))
            for pivot, round_no in assignments.values()
        }
    )
    cluster_ids = {
        pivot: cluster_id for cluster_id, (_, (_, pivot)) in enumerate(sorted_pivots, 1)
    }
    return [(v, cluster_ids[pivot]) for v, (pivot, _) in assignments.items()]


@exact
def core_clustering_job(data):
    return expected_labels("core", data.file_graph).items()


@exact
def refined_clustering_job(data):
    return expected_labels("refined", data.file_graph).items()


@exact
def cluster_and_verify_job(data):
    _, sizes, cut, missing = outcome(data.file_graph)
    return [
        (
            "ok",
            sum(sizes),
            len(model.list_edges(data.file_graph)),
            len(sizes),
            cut,
            missing,
            cut + missing,
        )
    ]


@exact
def fuse_solutions_job(data):
    parsed = [
        (name, model.parse_pair(line)) for name, _, line in data.rows("solution_lines")
    ]
    return model.fused(
        data.file_graph, [(name, *pair) for name, pair in parsed if pair]
    ).items()


@exact
def cohesive_cluster(data):
    return expected_pivot_rows(data.social, passes=1)


@exact
def core_cluster(data):
    return expected_pivot_rows(data.social, **CORE)


@exact
def cluster_and_refine(data):
    return expected_labels("refined", data.social).items()


@exact
def adaptive_cluster(data):
    return expected_pivot_rows(
        data.social, threshold=lambda round_no: max(30, 80 - 10 * round_no), **CORE
    )


@exact
def round_capped_cluster(data):
    return expected_pivot_rows(data.social, max_rounds=3, **CORE)


@exact
def auto_cluster(data):
    n_edges = len(model.list_edges(data.social))
    method = (
        "refined" if n_edges <= 10_000 else "core" if n_edges <= 1_000_000 else "pivot"
    )
    return [
        (v, label, method) for v, label in expected_labels(method, data.social).items()
    ]


@exact
def best_of_seeds(data):
    runs = {
        seed: model.pivot_labels(data.social, order=model.seeded_order(seed))
        for seed in (1, 2, 3, 42)
    }
    cost, seed = min(
        (model.cost(data.social, labels), seed) for seed, labels in runs.items()
    )
    return [(v, label, seed, cost) for v, label in runs[seed].items()]


@exact
def consensus_cluster(data):
    runs = [
        model.pivot_labels(data.social, order=model.seeded_order(seed))
        for seed in (1, 2, 3)
    ]
    stable_edges = [
        (a, b)
        for a, b in model.list_edges(data.social)
        if sum(run[a] == run[b] for run in runs) >= 2
    ]
    graph = model.build_graph(stable_edges, data.social)
    return [(v, label, len(graph[v])) for v, label in model.pivot_labels(graph).items()]


@exact
def round_summary(data):
    assignments = expected_pivot_rows(data.social, passes=1)
    assigned = Counter(round_no for _, _, round_no in assignments)
    pivots = Counter(round_no for v, pivot, round_no in assignments if v == pivot)
    return [
        (n, sum(assigned[m] for m in assigned if m >= n), pivots[n], assigned[n])
        for n in assigned
    ]


@exact
def method_comparison(data):
    n_edges = len(model.list_edges(data.social))
    yield "singletons", 0, len(data.social), n_edges, 0, n_edges
    for method, passes in {"pivot": 0, "cohesive": 1, "core": math.inf}.items():
        rounds, sizes, cut, missing = outcome(data.social, passes=passes)
        yield method, rounds, len(sizes), cut, missing, cut + missing


@exact
def threshold_sweep(data):
    for threshold in (30, 50, 70):
        rounds, sizes, cut, missing = outcome(data.social, threshold=threshold, **CORE)
        yield threshold, rounds, len(sizes), sizes.count(1), cut + missing


@exact
def suite_results_table(data):
    for graph_id, graph in data.suite.items():
        rounds, sizes, cut, missing = outcome(graph)
        yield graph_id, len(graph), len(model.list_edges(graph)), len(
            sizes
        ), rounds, cut + missing


@exact
def refine(data):
    return model.refined(data.stored_graph, data.stored).items()


@exact
def refine_monotone(data):
    return model.refined(data.stored_graph, data.stored, monotone=True).items()


@exact
def refinement_sweep(data):
    trace = model.local_search(data.stored_graph, data.stored, steps=50)
    costs = [model.cost(data.stored_graph, labels) for _, labels in trace]
    return [
        (n, moved, costs[n], n == costs.index(min(costs)))
        for n, (moved, _) in enumerate(trace)
    ]


@exact
def refine_keep_best(data):
    trace = [
        labels
        for _, labels in model.local_search(data.stored_graph, data.stored, steps=50)
    ]
    cost, iteration = min(
        (model.cost(data.stored_graph, labels), n) for n, labels in enumerate(trace)
    )
    return [(v, label, iteration, cost) for v, label in trace[iteration].items()]


@exact
def tuned_clustering_job(data):
    runs = {
        seed: model.pivot_labels(data.social, order=model.seeded_order(seed), **CORE)
        for seed in (1, 2, 3, 42)
    }
    cost, seed, iteration, best_labels = min(
        (model.cost(data.social, labels), seed, n, labels)
        for seed, initial_labels in runs.items()
        for n, (_, labels) in enumerate(model.local_search(data.social, initial_labels))
    )
    return [(v, label, seed, iteration, cost) for v, label in best_labels.items()]


@exact
def merge_fragments(data):
    return model.merged_fragments(data.stored_graph, data.stored).items()


@exact
def split_disconnected_clusters(data):
    internal_edges = [
        (a, b)
        for a, b in model.list_edges(data.stored_graph)
        if data.stored[a] == data.stored[b]
    ]
    components = model.components(model.build_graph(internal_edges, data.stored))
    return [(v, label, components[v]) for v, label in data.stored.items()]


@exact
def evict_misfits(data):
    return model.find_evictions(data.stored_graph, data.stored)


@exact
def incremental_recluster(data):
    changes = model.latest_changes(data.rows("edge_changes"))
    edges = set(model.list_edges(data.social)) - changes.keys() | {
        pair for pair in changes if changes[pair][0]
    }
    changed_vertices = {v for pair in changes for v in pair}
    affected_clusters = {data.stored[v] for v in changed_vertices & data.stored.keys()}
    to_recluster = changed_vertices | {
        v for v, label in data.stored.items() if label in affected_clusters
    }
    labels = data.stored | model.pivot_labels(
        model.restricted(model.build_graph(edges), to_recluster)
    )
    min_ids = {}
    return [
        (v, min_ids.setdefault((v in to_recluster, labels[v]), v), v in to_recluster)
        for v in sorted(labels)
    ]


@exact
def learned_cohesion_threshold(data):
    correct_counts = {}
    for threshold in (0, 25, 50, 75):
        labels = model.pivot_labels(data.social, passes=1, threshold=threshold)
        correct_counts[threshold] = Counter(
            held_out
            for _, a, b, is_match, held_out in data.rows("pair_labels")
            if a in labels and b in labels and is_match == (labels[a] == labels[b])
        )
    best = max(correct_counts, key=lambda threshold: correct_counts[threshold][False])
    return [
        (threshold, counts[False], counts[True], threshold == best)
        for threshold, counts in correct_counts.items()
    ]


def assert_maximal_packing(graph, packing):
    used_pairs = Counter(
        frozenset(pair) for triangle in packing for pair in combinations(triangle, 2)
    )
    assert set(used_pairs.values()) <= {1}
    for center, a, b in packing:
        assert a < b and {a, b} <= graph[center] and b not in graph[a]
    for center, neighbors in graph.items():
        unused_neighbors = [
            v for v in neighbors if frozenset((center, v)) not in used_pairs
        ]
        assert all(
            b in graph[a] or frozenset((a, b)) in used_pairs
            for a, b in combinations(unused_neighbors, 2)
        )


def assert_cohesion_within_tolerance(graph, rows):
    assert sorted(row[:2] for row in rows) == sorted(
        (v, len(graph[v])) for v in graph if len(graph[v]) > 1
    )
    errors = []
    for v, degree, cohesion in rows:
        expected = sum(len(graph[u] & graph[v]) for u in graph[v]) / (
            degree * (degree - 1)
        )
        assert cohesion == expected or expected not in (0, 1)
        errors.append(abs(cohesion - expected))
    assert max(errors, default=0) <= 0.25
    assert sum(error > 0.1 for error in errors) <= 0.01 * len(errors)


@check
def bad_triangle_packing(data, rows):
    assert_maximal_packing(data.social, rows)


@check
def approx_neighborhood_cohesion(data, rows):
    assert_cohesion_within_tolerance(data.social, rows)


@check
def approx_graph_size(data, rows):
    [(n_rows, *estimates)] = rows
    assert n_rows == sum(None not in row for row in data.rows("social_edges"))
    for estimate, expected in zip(
        estimates, (len(data.social), len(model.list_edges(data.social))), strict=True
    ):
        assert abs(estimate - expected) <= max(2, 0.05 * expected)


@check
def approx_degree_quantiles(data, rows):
    degrees = sorted(map(len, data.social.values()))
    assert sorted(rank for rank, _ in rows) == (
        [250, 500, 750, 900, 990, 999] if degrees else []
    )
    for rank, degree in rows:
        assert degree in degrees
        assert bisect_left(degrees, degree) <= len(degrees) * (rank + 0.5) / 1000
        assert bisect_right(degrees, degree) >= len(degrees) * (rank - 0.5) / 1000


@check
def approx_hubs(data, rows):
    counts = Counter(
        v for row in data.rows("social_edges") if None not in row for v in row
    )
    n_endpoints = counts.total()
    assert {v for v in counts if counts[v] >= 0.002 * n_endpoints} <= dict(rows).keys()
    for v, estimate in rows:
        assert (
            counts[v] >= 0.001 * n_endpoints
            and abs(estimate - counts[v]) <= 0.0005 * n_endpoints
        )


@check
def approx_disagreements(data, rows):
    [(n_pairs, n_internal, cut, disagreements)] = rows
    n_edges = len(model.list_edges(data.stored_graph))
    expected_cut, missing = model.count_cut_and_missing_edges(
        data.stored_graph, data.stored
    )
    assert n_pairs == missing + n_edges - expected_cut
    assert (
        max(abs(cut - expected_cut), abs(n_internal - (n_edges - expected_cut)))
        <= 0.02 * n_edges
    )
    assert disagreements == n_pairs - n_internal + cut


@check
def learned_pair_scores(data, rows):
    labels = data.rows("pair_labels")
    scores = dict(rows)
    assert sorted(label_id for label_id, _ in rows) == sorted(
        row[0] for row in labels if row[4]
    )
    if not labels:
        return
    score_by_pair = {}
    for label_id, a, b, _, held_out in labels:
        if held_out:
            assert (
                0
                <= score_by_pair.setdefault(frozenset((a, b)), scores[label_id])
                == scores[label_id]
                <= 1
            )
    train_labels = [
        is_match
        for *_, is_match, held_out in labels
        if is_match is not None and not held_out
    ]
    predictions = [
        (scores[row[0]], row[3]) for row in labels if row[4] and row[3] is not None
    ]
    base_rate = sum(train_labels) / len(train_labels)
    assert sum((s - y) ** 2 for s, y in predictions) <= 0.7 * sum(
        (base_rate - y) ** 2 for _, y in predictions
    )
    negatives = sorted(s for s, y in predictions if not y)
    positive_ranks = [
        (bisect_left(negatives, s) + bisect_right(negatives, s)) / 2
        for s, y in predictions
        if y
    ]
    assert sum(positive_ranks) >= 0.8 * len(positive_ranks) * len(negatives)


@check
def learned_pruned_cluster(data, rows):
    assert sorted(row[:2] for row in rows) == sorted(model.list_edges(data.social))
    keep_flags = {(a, b): is_kept for a, b, is_kept, *_ in rows}
    labels = model.pivot_labels(
        model.build_graph(
            (pair for pair in keep_flags if keep_flags[pair]), data.social
        )
    )
    assert all(
        (labels[a], labels[b]) == (label_a, label_b)
        for a, b, _, label_a, label_b in rows
    )
    is_correct = [
        keep_flags[min(a, b), max(a, b)] == is_match
        for _, a, b, is_match, held_out in data.rows("pair_labels")
        if held_out and is_match is not None and (min(a, b), max(a, b)) in keep_flags
    ]
    assert sum(is_correct) >= 0.8 * len(is_correct)


@check
def learned_method_choice(data, rows):
    assert sorted(row[0] for row in rows) == sorted(data.suite)
    regret, held_out_edges = Counter(), 0
    for (
        graph_id,
        n_vertices,
        n_edges,
        held_out,
        chosen,
        chosen_cost,
        best,
        best_cost,
    ) in rows:
        graph = data.suite[graph_id]
        costs = {
            name: model.cost(graph, expected_labels(name, graph))
            for name in ("pivot", "cohesive", "core", "refined")
        }
        assert (n_vertices, n_edges) == (len(graph), len(model.list_edges(graph)))
        assert (chosen_cost, best, best_cost) == (
            costs[chosen],
            min(costs, key=costs.get),
            min(costs.values()),
        )
        if held_out:
            regret.update(
                {
                    name: cost - best_cost
                    for name, cost in (costs | {"model": chosen_cost}).items()
                }
            )
            held_out_edges += n_edges
    # On held-out graphs, the model's regret may exceed the best fixed method's by at most 3% of the edge count.
    assert (
        regret.pop("model", 0)
        <= min(regret.values(), default=0) + 0.03 * held_out_edges
    ), (regret, held_out_edges)
