import logging
import random
from itertools import combinations, pairwise

import pytest

from kinfold.jobs.repair import eviction_job
from kinfold.operators import eviction
from kinfold.operators.eviction import evict_misfits
from tests import model
from tests.helpers import (
    assignment_table,
    community_edges,
    edge_table,
    collect_labels,
    measured,
    rows,
)


def test_ties_evict_lowest_id_and_half_degree_threshold_is_inclusive(
    spark, tmp_path, caplog
):
    # Three clusters: a four-vertex path, two non-adjacent vertices, and a singleton whose only neighbour is unassigned.
    labels = {1: 7, 2: 7, 3: 7, 4: 7, 5: 8, 6: 8, 9: 1}
    with caplog.at_level(logging.INFO, "kinfold"):
        repaired_df = eviction_job(
            edge_table("1-2 2-3 3-2 3-4 4-5 6-6 9-10"),
            assignment_table(labels),
            f"{tmp_path}/out",
        )
    assert rows(repaired_df) == [
        (1, 7, True, 1),
        (2, 7, False, 2),
        (3, 7, False, 2),
        (4, 7, False, 2),
        (5, 8, True, 5),
        (6, 8, False, 6),
        (9, 1, False, 9),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == rows(repaired_df)
    assert "5 before eviction, 3 after, 4 with every vertex alone" in caplog.text


def test_eviction_is_no_worse_than_singletons_and_is_idempotent(spark):
    edges = community_edges(3)
    graph = model.build_graph(edges)
    repaired_labels = collect_labels(
        evict_misfits(edge_table(edges), assignment_table({v: v // 20 for v in graph}))
    )
    assert model.cost(graph, repaired_labels) <= len(model.list_edges(graph))
    assert (
        evict_misfits(edge_table(edges), assignment_table(repaired_labels))
        .filter("evicted")
        .isEmpty()
    )


@pytest.mark.parametrize("legs_per_bar", [0.1, 100], ids=["by bars", "by legs"])
def test_oversized_clusters_are_pruned_to_task_limit_and_match_reference(
    spark, monkeypatch, legs_per_bar
):
    ids = random.Random(0).sample(range(-500, 500), 300)
    triangles = [
        pair
        for start in range(0, 99, 3)
        for pair in combinations(ids[start : start + 3], 2)
    ]
    star = [(ids[100], leaf) for leaf in ids[101:200]]
    clique_with_leaves = [
        *combinations(ids[200:212], 2),
        *((ids[200 + n % 12], ids[n]) for n in range(212, 290)),
    ]
    edges = triangles + star + clique_with_leaves
    labels = {v: n // 100 for n, v in enumerate(ids)}

    def evict_with_size_check(cluster_rows, evict_in_tasks=eviction._evict_in_tasks):
        assert (
            cluster_rows.groupBy("cluster_id").count().filter("count > 100").isEmpty()
        )
        return evict_in_tasks(cluster_rows)

    monkeypatch.setattr(eviction, "MAX_ROWS_IN_TASK", 100)
    monkeypatch.setattr(eviction, "MIN_LEGS_PER_BAR", legs_per_bar)
    monkeypatch.setattr(eviction, "_evict_in_tasks", evict_with_size_check)
    repaired_df = evict_misfits(edge_table(edges), assignment_table(labels))
    assert rows(repaired_df) == sorted(
        model.find_evictions(model.build_graph(edges, labels), labels)
    )


def test_cascading_core_evictions_run_in_bounded_number_of_jobs(spark, monkeypatch):
    monkeypatch.setattr(eviction, "MAX_ROWS_IN_TASK", 2000)
    rng = random.Random(1)
    random_edges = [tuple(rng.sample(range(3000), 2)) for _ in range(12_000)]
    ring = rng.sample(range(3000, 5000), 2000)
    edges = [*random_edges, *pairwise([*ring, ring[0]])]
    labels = {v: v // 3000 for v in range(5000)}
    with measured(spark) as metrics:
        repaired_rows = rows(evict_misfits(edge_table(edges), assignment_table(labels)))
    assert repaired_rows == sorted(
        model.find_evictions(model.build_graph(edges, labels), labels)
    )
    assert metrics["jobs"] < 200
