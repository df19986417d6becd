"""Check reports and counts against hand-computed expected values."""

from kinfold.operators import scoring
from kinfold.operators.methods import graph_profile
from kinfold.operators.validation import duplicate_vertices
from kinfold.sources.text import edge_file_audit
from tests.helpers import assignment_table, edge_table, pairs, rows, table

# A path in cluster 7 and a pair in cluster 8, with duplicate edges, a self-loop, a null endpoint
# and an unassigned vertex.
EDGES = [*pairs("1-2 2-1 2-3 3-3 3-4 4-3 2-5 4-5 5-6 6-99"), (1, None)]
LABELS = {1: 7, 2: 7, 3: 7, 4: 8, 5: 8, 6: -1, 10: 0}


def test_edge_file_audit(spark):
    # Synthetic files with one line of each category, plus a second malformed line.
    raw_lines = ["1,2", "3,", " \r", "3\t4", "# note", "a,b\t5"]
    lines = [("a", 10 * n, text) for n, text in enumerate(raw_lines, 1)] + [
        ("b", 1, " +1 , 02,x")
    ]
    audit_df = edge_file_audit(
        table(lines, "file_name string, line_no bigint, line string")
    )
    assert rows(audit_df) == [
        ("a", 6, 1, 2, 1, 1, 1, 20),
        ("b", 1, 1, 0, 0, 0, 0, None),
    ]


def test_graph_profile(spark):
    assert rows(graph_profile(edge_table(EDGES))) == [(11, 1, 1, 7, 7, 3, "refined")]
    stars_df = spark.range(20_001).selectExpr(
        "id % 2 AS graph_id", "-1L AS src", "id AS dst"
    )
    profile_df = graph_profile(stars_df, ["graph_id"]).select("n_edges", "method")
    assert rows(profile_df) == [(10_000, "refined"), (10_001, "core")]


def test_intra_degrees_and_cut_edges_do_not_deduplicate_edges(spark):
    inputs = edge_table(EDGES), assignment_table(LABELS)
    assert rows(scoring.intra_degrees(*inputs)) == [
        (1, 2),
        (2, 3),
        (3, 3),
        (4, 1),
        (5, 1),
        (6, 0),
        (10, 0),
    ]
    assert rows(scoring.cut_edges(*inputs)) == [
        (2, 5, 7, 8),
        (3, 4, 7, 8),
        (4, 3, 8, 7),
        (5, 6, 8, -1),
    ]


def test_cluster_graph_and_clustering_report(spark):
    inputs = edge_table(EDGES), assignment_table(LABELS)
    assert rows(scoring.cluster_graph(*inputs)) == [(-1, 8, 1, 0), (7, 8, 2, 2)]
    assert rows(scoring.clustering_report(*inputs)) == [(7, 6, 4, 4)]


def test_size_buckets_start_at_powers_of_two(spark):
    labels = {10 * size + n: size for size in (1, 2, 3, 4, 7, 8) for n in range(size)}
    report_df = scoring.fragmentation_report(
        edge_table("20-21 30-31 31-40 10-80"), assignment_table(labels)
    )
    assert rows(report_df) == [
        (1, 1, 1, 0, 0, 1),
        (2, 2, 5, 2, 2, 1),
        (4, 2, 11, 0, 27, 1),
        (8, 1, 8, 0, 28, 1),
    ]


def test_worst_clusters_returns_top_100_and_breaks_ties_by_label(spark):
    labels = {v: v // 2 for v in range(240)}
    worst_df = scoring.worst_clusters(
        edge_table("0-1 239-236"), assignment_table(labels)
    )
    tied_rows = [(label, label + 2, 2, 1, 0, 2 * label) for label in range(1, 99)]
    assert rows(worst_df) == [
        *tied_rows,
        (118, 1, 2, 1, 1, 236),
        (119, 2, 2, 1, 1, 239),
    ]


def test_duplicate_vertices(spark):
    assignments = [
        (1, 7),
        (1, 7),
        (2, 7),
        (2, 8),
        (2, 8),
        (3, 7),
        (4, None),
        (4, 7),
        (None, 7),
        (None, 7),
    ]
    assert rows(duplicate_vertices(assignment_table(assignments))) == [
        (1, 2, 1),
        (2, 3, 2),
        (4, 2, 1),
    ]
