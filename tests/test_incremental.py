import random
from itertools import combinations, pairwise

import pytest

from kinfold.operators.clustering import CLUSTERED_SCHEMA, pivot_cluster
from kinfold.operators.edges import adjacency
from kinfold.operators.incremental import upsert_revisions, pivot_cluster_revisions
from kinfold.plans.buckets import BucketedTable
from kinfold.plans.lookups import range_partition_by_key
from kinfold.plans.snapshots import snapshot
from kinfold.sources import keyed_table
from tests import model
from tests.expectations import expected_pivot_rows
from tests.helpers import (
    community_edges,
    edge_table,
    measured,
    rows,
    table,
    vertex_table,
)


def revise_and_check(old_graph, toggled_edges):
    """Toggle the given edges, assert the incremental result matches a full recompute, and return the revised ids."""
    affected_ids = {v for pair in toggled_edges for v in pair}
    new_graph = model.build_graph(
        set(model.list_edges(old_graph)) ^ set(toggled_edges),
        old_graph.keys() | affected_ids,
    )
    previous = table(expected_pivot_rows(old_graph), CLUSTERED_SCHEMA)
    revisions = pivot_cluster_revisions(
        adjacency(edge_table(model.list_edges(new_graph))),
        previous,
        vertex_table(affected_ids),
    )
    assert rows(upsert_revisions(previous, revisions)) == sorted(
        expected_pivot_rows(new_graph)
    )
    return {row.id for row in revisions.collect()}


@pytest.mark.parametrize("seed", range(2))
def test_random_additions_removals_and_new_vertices(spark, seed):
    graph = model.build_graph(
        community_edges(seed, vertices=200, inside=0.4, outside=0.005)
    )
    rng = random.Random(seed)
    toggled_edges = rng.sample(model.list_edges(graph), 15) + rng.sample(
        list(combinations(range(150, 230), 2)), 15
    )
    assert 0 < len(revise_and_check(graph, toggled_edges)) < len(graph)


def test_change_propagates_only_along_priority_ordered_path(spark):
    path = sorted(range(7), key=model.seeded_order())
    graph = model.build_graph([*pairwise(path), (50, 51), (51, 52)])
    assert revise_and_check(graph, [tuple(sorted(path[:2]))]) == set(path[1:])


def test_small_change_reads_far_fewer_rows_than_full_recompute(spark):
    triangles = spark.range(450_000).selectExpr(
        "id AS src", "id - id % 3 + (id + 1) % 3 AS dst"
    )
    updated_edges = triangles.filter("src <> 0")
    previous = snapshot(range_partition_by_key(pivot_cluster(triangles), ["id"])).df
    adjacency_snapshot = snapshot(
        range_partition_by_key(adjacency(updated_edges), ["id"])
    )
    with measured(spark) as incremental_metrics:
        revisions = pivot_cluster_revisions(
            adjacency_snapshot.df,
            previous,
            vertex_table([0, 1]),
            stored_rows=adjacency_snapshot.rows,
        )
    with measured(spark) as recompute_metrics:
        expected = pivot_cluster(updated_edges)
    assert upsert_revisions(previous, revisions).exceptAll(expected).isEmpty()
    assert 0 < incremental_metrics["read"] < recompute_metrics["read"] / 10


def test_thousands_of_changes_do_not_shuffle_bucketed_tables(spark, configure):
    triangles = spark.range(300_000).selectExpr(
        "id AS src", "id - id % 3 + (id + 1) % 3 AS dst"
    )
    updated_edges = triangles.filter("src % 300 <> 0")
    affected_ids = spark.range(300_000).filter("id % 300 < 2")
    previous = BucketedTable(snapshot(pivot_cluster(triangles)), ["id"])
    adjacency_table = BucketedTable(snapshot(adjacency(updated_edges)), ["id"])
    expected = pivot_cluster(updated_edges)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with measured(spark) as metrics:
        revisions = pivot_cluster_revisions(adjacency_table, previous, affected_ids)
    assert (
        upsert_revisions(previous.join(spark.range(300_000)), revisions)
        .exceptAll(expected)
        .isEmpty()
    )
    assert 0 < metrics["shuffled"] < 100_000


def test_incremental_lookups_use_file_pruning_on_patched_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "ROWS_PER_FILE", 25)
    monkeypatch.setattr(keyed_table, "MIN_INDEXED_FILES", 2)
    old_graph = model.build_graph((v, v - v % 3 + (v + 1) % 3) for v in range(150))
    removed_edges = [
        pair for pair in model.list_edges(old_graph) if max(pair) in (2, 26, 149)
    ]
    new_graph = model.build_graph(
        set(model.list_edges(old_graph)) - set(removed_edges), old_graph.keys()
    )
    previous = keyed_table.KeyedTable(spark, tmp_path / "previous", ["id"])
    adjacency_table = keyed_table.KeyedTable(
        spark, tmp_path / "contacts", ["id", "nbr"]
    )
    previous.replace(table(expected_pivot_rows(old_graph), CLUSTERED_SCHEMA))
    adjacency_table.replace(
        adjacency(edge_table(model.list_edges(old_graph))).selectExpr(
            "*", "true AS present"
        )
    )
    adjacency_table.upsert(
        adjacency(edge_table(removed_edges)).selectExpr("*", "false AS present")
    )
    affected_ids = vertex_table({v for pair in removed_edges for v in pair})
    assert (
        adjacency_table.read_around(affected_ids).count()
        < adjacency_table.stored_rows / 2
    )
    revisions = pivot_cluster_revisions(
        lambda ids: adjacency_table.read_around(ids).filter("present"),
        previous.read_around,
        affected_ids,
    )
    assert rows(upsert_revisions(previous.read(), revisions)) == sorted(
        expected_pivot_rows(new_graph)
    )


def test_unchanged_graph_produces_no_revisions(spark):
    assert revise_and_check(model.build_graph([(1, 2)]), []) == set()
