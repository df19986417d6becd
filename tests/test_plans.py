"""Tests for behavior that matters only at scale: skew handling, broadcast limits and temporary storage cleanup."""

from itertools import combinations
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from kinfold import (
    KinfoldError,
    cluster_and_refine,
    merge_fragments,
    split_disconnected_clusters,
)
from kinfold.operators import edges, labels, refinement, scoring
from kinfold.plans import joins, salting, scratch, snapshots
from tests import model
from tests.expectations import expected_labels
from tests.helpers import (
    assignment_table,
    community_edges,
    edge_table,
    collect_labels,
    measured,
    rows,
    table,
)


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_snapshot_dirs(spark) -> set[Path]:
    return set(Path(scratch.get_shared_root(spark)).glob("kinfold-*/snapshot-*"))


@pytest.fixture
def like_a_cluster(configure):
    """Disable auto-broadcast and lower the AQE thresholds so that 60,000 rows can trigger skew join handling."""
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )


@pytest.fixture
def without_adaptive_execution(configure, monkeypatch):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(salting, "MIN_SKEWED_BYTES", 0)
    monkeypatch.setattr(salting, "SAMPLED_ONE_IN", 1)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 2)


@pytest.mark.parametrize(
    "operator",
    [
        edges.labeled_edges,
        scoring.cluster_scores,
        scoring.vertex_disagreements,
        refinement.best_moves,
        refinement.neighbor_cluster_counts,
        pytest.param(
            lambda _, assignment: labels.with_cluster_size(assignment),
            id="with_cluster_size",
        ),
    ],
)
def test_hub_or_giant_cluster_is_split_across_tasks(spark, like_a_cluster, operator):
    ids = spark.range(60_000, numPartitions=8)
    edges_df = ids.selectExpr("id AS src", "if(id % 3 = 0, 0, id + 1) AS dst")
    plan = get_final_plan(
        operator(
            edges_df, ids.selectExpr("id", "if(id % 3 = 1, -1, id div 4) AS cluster_id")
        )
    )
    assert "skew=true" in plan
    assert not any(
        node in plan for node in ("Broadcast", "Cartesian", "Python", "Window")
    )


def test_hot_key_is_split_when_followed_by_group_by_on_join_key(spark, like_a_cluster):
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    counts = facts.groupBy("key").count()
    assert "skew=true" not in get_final_plan(
        facts.join(counts, "key").groupBy("key").max("value", "count")
    )
    assert "skew=true" in get_final_plan(
        joins.join_skewed(facts, counts, "key").groupBy("key").max("value", "count")
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salting_distributes_hot_key_across_tasks(
    spark, like_a_cluster, without_adaptive_execution, monkeypatch, hot_key
):
    monkeypatch.setattr(salting, "SAMPLED_ONE_IN", 20)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 300)
    facts = spark.range(60_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id AS value"
    )
    joined = joins.join_skewed(
        facts,
        spark.range(60_000).selectExpr("id AS key", "-id AS found"),
        "key",
        "left",
    )
    partition_sizes = [
        row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 3_000


@pytest.mark.parametrize("operator", [edges.labeled_edges, edges.induced_subgraph])
def test_salting_distributes_duplicate_edges_across_tasks(
    spark, like_a_cluster, without_adaptive_execution, monkeypatch, operator
):
    monkeypatch.setattr(salting, "SAMPLED_ONE_IN", 20)
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 300)
    edges_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "if(id % 3 = 0, 3, id - 1) AS dst"
    )
    result = operator(
        edges_df, spark.range(60_000).selectExpr("id", "-id AS cluster_id")
    )
    partition_stats = (
        result.groupBy(spark_partition_id())
        .agg(F.count("*"), expr("count_if(src = 0)"))
        .collect()
    )
    _, partition_sizes, duplicate_counts = zip(*partition_stats, strict=True)
    assert (sum(partition_sizes), sum(duplicate_counts)) == (60_000, 20_000) and max(
        partition_sizes
    ) < 3_000


@pytest.mark.parametrize(
    ("settings", "splits"),
    [
        ({}, True),
        ({"spark.sql.adaptive.skewJoin.enabled": "False"}, False),
        ({"spark.sql.shuffle.partitions": "2001"}, False),
        ({"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "9000"}, False),
        (
            {
                "spark.sql.shuffle.partitions": "9000",
                "spark.shuffle.accurateBlockSkewedFactor": "3",
            },
            True,
        ),
    ],
)
def test_skew_join_effectiveness_depends_on_session_config(settings, splits):
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": "200",
    }
    assert (
        salting.is_skew_join_effective(SimpleNamespace(conf=defaults | settings))
        == splits
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("keys", "salted"),
    [("name number", False), ("number name", False), ("name number", True)],
)
def test_skewed_join_matches_plain_join(spark, request, how, keys, salted):
    if salted:
        request.getfixturevalue("without_adaptive_execution")
    values = [
        (name, number)
        for name in ("ab", "ba", "", None)
        for number in (0, -1, -(2**63), None)
    ]
    left = table(
        [(*row, n) for n, row in enumerate(values + values[::2] * 4)],
        "name string, number bigint, m bigint",
    )
    right = table(
        [(*row, n) for n, row in enumerate(values[::3] * 2)],
        "name string, number bigint, n bigint",
    )
    joined = joins.join_skewed(left, right, keys.split(), how)
    assert rows(joined) == rows(
        left.join(right, keys.split(), how).select(joined.columns)
    )


@pytest.mark.parametrize(
    ("bound", "is_broadcast"),
    [(10, True), (joins.MAX_BROADCAST_ROWS + 1, False), (None, False)],
)
def test_broadcasts_only_when_row_count_is_known_and_small(
    spark, configure, bound, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    joined = spark.range(10).join(
        joins.broadcast_if_small(spark.range(10), bound), "id"
    )
    assert ("Broadcast" in get_final_plan(joined)) == is_broadcast


def test_pairs_within_striped_group_are_emitted_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "STRIPE_WIDTH", 4)
    groups = {1: range(1), 2: range(4), 3: range(-10, 15)}
    members = table(
        [(group, v) for group in groups for v in groups[group]], "g bigint, v bigint"
    )
    expected = [
        (group, *pair) for group in groups for pair in combinations(groups[group], 2)
    ]
    assert rows(joins.pairs_within(members, "g", "v")) == expected


def test_many_to_many_join_distributes_hot_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "STRIPE_WIDTH", 32)
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 25_000)
    left, right = (
        spark.range(1000, numPartitions=1).selectExpr(
            "id div 1000 AS key", f"id AS {alias}"
        )
        for alias in "ab"
    )
    partition_sizes_df = (
        joins.join_many_to_many(left, right, ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    counts = [count for _, count in partition_sizes_df.collect()]
    assert (sum(counts), len(counts)) == (1_000_000, 40) and max(counts) < 50_000


@pytest.mark.parametrize("input_rows", [None, 60_000], ids=["parquet", "checkpoint"])
def test_task_retry_does_not_duplicate_snapshot_rows_or_metrics(spark, input_rows):
    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("simulated loss")
            yield batch

    flaky_df = spark.range(60_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    snapshot = snapshots.snapshot(flaky_df, input_rows, total=F.sum("id"))
    assert (snapshot.rows, snapshot.df.count(), snapshot.measures["total"]) == (
        60_000,
        60_000,
        sum(range(60_000)),
    )


def test_size_estimates_stay_bounded_across_iterations(spark):
    state = snapshots.snapshot(spark.range(3))
    for _ in range(25):
        state = state.replaced_by(state.df.join(state.df, "id").join(state.df, "id"))
    assert (
        len(str(state.df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < 400
    )


def test_iterative_operators_do_not_read_deleted_snapshots_or_leak_snapshots(
    spark, monkeypatch
):
    monkeypatch.setattr(snapshots, "SMALL_TABLE_ROWS", -1)
    edge_list = community_edges(seed=8)
    graph = model.build_graph(edge_list)
    initial_dirs = list_snapshot_dirs(spark)
    singletons = {v: v for v in graph}
    single_cluster = dict.fromkeys(graph, 0)
    with snapshots.temporary_snapshots():
        edges_df = edge_table(edge_list)
        assert collect_labels(cluster_and_refine(edges_df)) == expected_labels(
            "refined", graph
        )
        refined_df = refinement.refine(
            edges_df, assignment_table(singletons), 7, "monotone"
        )
        assert collect_labels(refined_df) == model.refined(
            graph, singletons, steps=7, monotone=True
        )
        assert collect_labels(
            merge_fragments(edges_df, assignment_table(singletons))
        ) == model.merged_fragments(graph, singletons)
        assert collect_labels(
            split_disconnected_clusters(edges_df, assignment_table(single_cluster))
        ) == model.components(graph)
    assert list_snapshot_dirs(spark) == initial_dirs


def test_retained_snapshot_is_deleted_when_outer_scope_exits(spark):
    with snapshots.temporary_snapshots():
        with snapshots.temporary_snapshots() as retain:
            discarded = snapshots.snapshot(spark.range(1))
            retained = retain(snapshots.snapshot(spark.range(2)))
        assert not Path(discarded.folder.path).exists() and retained.df.count() == 2
    assert not Path(retained.folder.path).exists()


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert scratch.new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_non_local_master_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(KinfoldError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_single_task_plan_runs_one_job_and_preserves_session_and_time_zone(spark):
    days = spark.range(48, numPartitions=1).selectExpr(
        "day(timestamp_seconds(3600 * id)) AS day"
    )
    with measured(spark) as metrics:
        snapshot = snapshots.snapshot(
            days.join(days.groupBy("day").count(), "day").distinct(), 48
        )
    assert (
        metrics["jobs"] == 1
        and snapshot.df.sparkSession is spark is SparkSession.active()
    )
    assert rows(snapshot.df) == [(1, 12), (2, 24), (3, 12)]
