import pytest

from kinfold import ClusterStore, EdgeStore
from kinfold.operators.changes import CHANGE_SCHEMA, REQUEST_SCHEMA
from tests.datasets import at
from tests.helpers import (
    assignment_table,
    edge_table,
    collect_clusters,
    collect_labels,
    measured,
    rows,
    table,
)

EARLY_BATCH = [
    (1, at(5), "remove", 2, 1),
    (2, at(5), "add", 3, 4),
    (3, at(5), "mute", 2, 3),
]
LATE_BATCH = [
    (4, at(1), "add", 1, 2),
    (5, at(5), "remove", 4, 3),
    (6, at(2), "add", 6, 5),
    (7, at(2), "add", 8, 8),
]


@pytest.mark.parametrize(
    "batches", [(EARLY_BATCH, LATE_BATCH), (LATE_BATCH, EARLY_BATCH)]
)
def test_merge_applies_latest_change_and_replay_writes_nothing(
    spark, tmp_path, batches
):
    store = EdgeStore(spark, tmp_path)
    store.start_from(edge_table("1-2 3-2 2-3"))
    for batch in batches:
        store.merge(table(batch * 2, CHANGE_SCHEMA))
    versions = store.table.version, store.quarantine.version
    store.merge(table(batches[0], CHANGE_SCHEMA))

    assert (store.table.version, store.quarantine.version) == versions
    assert rows(store.edges()) == [(2, 3, None), (5, 6, 6)]
    assert rows(store.quarantine.read().select("change_id", "problem")) == [
        (3, "unknown_kind"),
        (7, "loop"),
    ]


@pytest.fixture
def path_store(spark, tmp_path):
    """Return an EdgeStore holding a 100,000-edge path graph and a patch that removes edge 0-1."""
    store = EdgeStore(spark, tmp_path)
    store.start_from(spark.range(100_000).selectExpr("id AS src", "id + 1 AS dst"))
    store.merge(
        table([(-1, at(0), "remove", 0, 1), (-2, at(0), "mute", 0, 1)], CHANGE_SCHEMA)
    )
    return store


def removal_changes(spark, count):
    columns = [
        "id AS change_id",
        "timestamp'2100-01-01' AS changed_at",
        "'remove' AS kind",
    ]
    return spark.range(count).selectExpr(*columns, "id * 4 AS src", "id * 4 + 1 AS dst")


def test_large_batch_uses_single_join_for_base_and_patches(
    spark, configure, path_store
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with measured(spark) as metrics:
        path_store.merge(removal_changes(spark, 20_000))
    # The batch is read four times (validate, deduplicate, join, write) and shuffled twice (deduplicate, join).
    assert metrics["read"] < 100_000 + 4.5 * 20_000
    assert metrics["shuffled"] < 100_000 + 2.5 * 20_000
    assert path_store.edges().count() == 80_000


def test_broadcastable_batch_does_not_shuffle_table(spark, path_store):
    with measured(spark) as metrics:
        path_store.merge(removal_changes(spark, 1000))
    assert metrics["shuffled"] < 5000
    assert path_store.edges().count() == 99_000


def test_apply_requests_is_idempotent_and_ignores_stale_requests(spark, tmp_path):
    store = ClusterStore(spark, tmp_path)
    store.start_from(assignment_table({1: 0, 2: 0}))
    batch = table(
        [(1, at(2), 1, 7), (2, at(2), 1, 8), (3, at(3), 1, None), (4, at(3), 9, 7)],
        REQUEST_SCHEMA,
    )
    store.apply_requests(batch)
    version = store.table.version
    store.apply_requests(batch.union(table([(5, at(1), 1, 6)], REQUEST_SCHEMA)))

    assert (store.table.version, collect_labels(store.assignment())) == (
        version,
        {1: 8, 2: 0},
    )
    assert rows(store.quarantine.read().select("request_id", "problem")) == [
        (3, "no_target"),
        (4, "unknown_vertex"),
    ]


def test_new_singleton_stays_separate_when_its_id_collides_with_cluster_label(
    spark, tmp_path
):
    store = ClusterStore(spark, tmp_path)
    edges = edge_table("1-2 3-1 3-2 4-1 5-5")
    store.start_from(assignment_table({1: 4, 2: 4}))
    assert rows(store.place_new_vertices(edges)) == [
        (3, 4, -2),
        (4, None, 0),
        (5, None, 0),
    ]
    assert rows(store.place_new_vertices(edges)) == []
    assert collect_clusters(store.assignment()) == [[1, 2, 3], [4], [5]]


def test_recluster_preserves_unaffected_rows_on_label_collision(spark, tmp_path):
    store = ClusterStore(spark, tmp_path)
    store.start_from(assignment_table({1: 50, 2: 50, 3: 50, 8: 1, 9: 1}))
    changes = table(
        [(1, at(0), "remove", 2, 3), (2, at(0), "add", 3, 4)], CHANGE_SCHEMA
    )
    reclustered_ids = store.recluster(edge_table("1-2 2-3 8-9 1-8"), changes)

    assert rows(reclustered_ids) == [(1,), (2,), (3,), (4,)]
    assert collect_clusters(store.assignment()) == [[1, 2], [3, 4], [8, 9]]
    assert (
        collect_labels(store.assignment()).items() >= {3: 3, 4: 3, 8: 1, 9: 1}.items()
    )
