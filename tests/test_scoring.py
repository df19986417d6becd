import random
from itertools import combinations

import pytest

from kinfold.operators import scoring
from kinfold.operators.comparison import cluster_lineage, compare_solutions
from kinfold.operators.labels import number_clusters, allocate_unused_labels
from kinfold.operators.validation import coverage_diff, validate, verify
from tests import model
from tests.datasets import HIGHEST, LOWEST
from tests.helpers import (
    assignment_table,
    community_edges,
    edge_table,
    collect_labels,
    rows,
    table,
)


@pytest.mark.parametrize("seed", range(3))
def test_total_vertex_and_cluster_costs_match_brute_force(spark, seed):
    edges = community_edges(seed)
    rng = random.Random(seed)
    graph = model.build_graph(edges)
    labels = {v: rng.randrange(-3, 4 * seed + 1) for v in graph}
    inputs = (edge_table(edges), assignment_table(labels))
    expected_cost = model.brute_force_cost(graph, labels)
    assert scoring.total_disagreements(*inputs).first().disagreements == expected_cost
    assert (
        sum(
            row.disagreements for row in scoring.vertex_disagreements(*inputs).collect()
        )
        == 2 * expected_cost
    )
    assert rows(scoring.cluster_scores(*inputs)) == sorted(
        model.cluster_scores(graph, labels)
    )


def test_missing_pairs_counts_large_cluster_without_enumerating_pairs(spark):
    large_cluster_df = spark.range(300_000).selectExpr("id", "-1L AS cluster_id")
    assert rows(scoring.missing_pairs(edge_table("1-2"), large_cluster_df)) == [
        (-1, 300_000, 1, 44_999_849_999)
    ]


@pytest.mark.parametrize(
    ("edges", "listed", "verdict"),
    [
        ("1-2 2-3", [(1, 1), (2, 1), (3, 3)], ("ok", 1)),
        ("1-2 2-3", [(1, 1), (1, 1), (2, 1), (3, 3)], ("duplicate_vertex", None)),
        ("1-2 2-3", [(1, 1), (2, 1), (9, 9)], ("vertex_mismatch", None)),
        ("1-2 2-3", [(1, 1), (1, 2)], ("duplicate_vertex", None)),
        ("1-2 2-3", [(1, 1), (1, None)], ("malformed", None)),
        ("", [], ("ok", 0)),
    ],
)
def test_verify_and_validate_return_expected_status(spark, edges, listed, verdict):
    assert rows(verify(edge_table(edges), assignment_table(listed))) == [verdict]
    assert validate(edge_table(edges), assignment_table(listed)) == verdict[0]


def test_duplicate_edges_and_self_loops_lower_cost_without_simplify(spark):
    inputs = edge_table("1-2 2-1 2-2 2-3"), assignment_table({1: 1, 2: 1, 3: 3})
    assert rows(verify(*inputs)) == [("ok", 1)]
    assert rows(verify(*inputs, simplify=False)) == [("ok", -1)]


def test_coverage_diff_reports_missing_and_unknown_vertices(spark):
    diff_df = coverage_diff(
        edge_table("1-2 2-3"),
        assignment_table([(1, 1), (2, None), (9, 9), (9, 9), (None, 1)]),
    )
    assert rows(diff_df) == [(3, "missing"), (9, "unknown")]


def test_cluster_numbering_is_contiguous_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    old_labels = [LOWEST, *range(-300, 300, 7), HIGHEST]
    numbered_df = number_clusters(
        assignment_table({v: old_labels[v % len(old_labels)] for v in range(500)})
    )
    assert collect_labels(numbered_df) == {
        v: v % len(old_labels) + 1 for v in range(500)
    }


def test_allocated_labels_are_unique_and_unused(spark):
    fallback_label = spark.sql("SELECT xxhash64(5L, 1)").first()[0]
    requested_df = table(
        [(5,), (5,), (6,), (HIGHEST,), (fallback_label,)], "cluster_id bigint"
    )
    allocated = dict(
        rows(allocate_unused_labels(requested_df, assignment_table({1: 5, 2: HIGHEST})))
    )
    assert (allocated[6], allocated[fallback_label]) == (6, fallback_label)
    assert len(set(allocated.values()) - {5, HIGHEST}) == len(allocated) == 4


def test_compare_solutions_matches_brute_force_pair_counts(spark):
    rng = random.Random(0)
    a, b = ({v: rng.randrange(4) for v in ids} for ids in (range(20), range(5, 30)))
    records = (
        [("a", *row) for row in a.items()]
        + [("b", *row) for row in b.items()]
        + [("b", 5, b[5]), ("c", 0, 1)]
    )
    in_a, in_b = (
        {(u, v) for u, v in combinations(range(6, 20), 2) if labels[u] == labels[v]}
        for labels in (a, b)
    )
    assert rows(
        compare_solutions(
            table(records, "file_name string, id bigint, cluster_id bigint")
        )
    ) == [
        (
            "a",
            "b",
            14,
            len(in_a & in_b),
            len(in_a - in_b),
            len(in_b - in_a),
            len(in_a & in_b) / len(in_a | in_b),
        ),
        ("a", "c", 1, 0, 0, 0, 1.0),
    ]


def test_only_one_part_of_split_cluster_keeps_label(spark):
    lineage_df = cluster_lineage(
        assignment_table({1: 1, 2: 2, 3: 2, 4: 2, 5: 5}), assignment_table({1: 9, 2: 9})
    )
    assert rows(lineage_df) == [
        (1, 1, 9, 1, True),
        (2, 3, 9, 1, False),
        (5, 1, None, 0, False),
    ]
