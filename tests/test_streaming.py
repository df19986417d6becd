"""Test exactly-once results when a streaming query crashes before every micro-batch commit."""

import pytest

from kinfold import ClusterStore, KeyedTable
from kinfold.operators.changes import CHANGE_SCHEMA, REQUEST_SCHEMA
from kinfold.streaming import clusters, graph
from kinfold.streaming.backfill import split_log_into_batches
from kinfold.streaming.runner import change_stream, line_stream, request_stream
from tests import model
from tests.datasets import HIGHEST, LOWEST, at
from tests.helpers import (
    assignment_table,
    edge_table,
    collect_labels,
    pairs,
    rows,
    table,
    vertex_table,
)

# The second batch duplicates change 1, removes an edge, and includes a stale, late-arriving removal from the day before.
CHANGES = [
    [(1, at(24), "add", 1, 2), (2, at(25), "add", 3, 2), (3, at(25), "mute", 1, 3)],
    [
        (1, at(24), "add", 1, 2),
        (4, at(26), "remove", 2, 3),
        (5, at(23.9), "remove", 2, 1),
        (6, at(27), "add", 4, 5),
    ],
]
STORED_LABELS = {1: 7, 2: 7, 3: 8, 4: 8}


@pytest.fixture
def deliver(spark, tmp_path, crash_before_every_commit):
    """Return a function that appends a batch as Parquet and runs a streaming job, restarting after injected crashes."""

    def write_batch_and_run(
        batch, job, *tables, schema=CHANGE_SCHEMA, source=change_stream
    ):
        landing_path = str(tmp_path / "landing")
        table(batch, schema).write.mode("append").parquet(landing_path)
        crash_before_every_commit(
            lambda: job(
                source(spark, landing_path), *tables, tmp_path
            ).awaitTermination()
        )

    return write_batch_and_run


def test_degrees(spark, tmp_path, deliver):
    expected_per_batch = [
        [(1, 1), (2, 2), (3, 1)],
        [(1, 1), (2, 1), (3, 0), (4, 1), (5, 1)],
    ]
    for batch, expected in zip(CHANGES, expected_per_batch, strict=True):
        deliver(batch, graph.stream_degrees)
        assert rows(KeyedTable(spark, tmp_path / "degrees").read()) == expected


@pytest.mark.parametrize("touched_share", [0, 10], ids=["anew", "by revisions"])
def test_pivot_cluster(spark, tmp_path, deliver, monkeypatch, touched_share):
    monkeypatch.setattr(graph, "MAX_TOUCHED_SHARE", touched_share)
    for batch, current_edges in zip(CHANGES, ["1-2 2-3", "1-2 3-3 4-5"], strict=True):
        deliver(batch, graph.stream_pivot_cluster)
        expected = model.pivot_labels(model.build_graph(pairs(current_edges)))
        assert (
            collect_labels(KeyedTable(spark, tmp_path / "clusters").read()) == expected
        )


def test_disagreements(spark, tmp_path, deliver):
    expected_per_batch = [[(7, 1, 0, 2), (8, 0, 1, 2)], [(7, 1, 0, 1), (8, 0, 1, 1)]]
    for batch, expected in zip(CHANGES, expected_per_batch, strict=True):
        deliver(
            batch,
            clusters.stream_disagreements,
            edge_table("1-4 2-3"),
            assignment_table(STORED_LABELS),
        )
        assert rows(KeyedTable(spark, tmp_path / "scores").read()) == expected


@pytest.mark.parametrize("broadcast_up_to", ["-1", "10m"])
def test_disagreements_with_nulls_duplicates_and_noop_batches(
    spark, tmp_path, configure, broadcast_up_to
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    edges = edge_table([(1, 4), (4, 1), (2, 3), (2, 2), (None, 1)])
    assignment = assignment_table(
        [*STORED_LABELS.items(), (4, 8), (None, 7), (5, None)]
    )
    invalid_changes = [
        (7, at(28), "add", None, 1),
        (8, at(28), None, 1, 3),
        (9, at(28), "add", 3, 3),
    ]
    for batch in (CHANGES[0] * 2, invalid_changes, [], CHANGES[1]):
        table(batch, CHANGE_SCHEMA).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
        changes = change_stream(spark, tmp_path / "landing")
        clusters.stream_disagreements(
            changes, edges, assignment, tmp_path
        ).awaitTermination()
    assert rows(KeyedTable(spark, tmp_path / "scores").read().dropna()) == [
        (7, 1, 2, 2),
        (8, 0, 3, 4),
    ]
    assert rows(
        KeyedTable(spark, tmp_path / "quarantine").read().select("change_id")
    ) == [(3,), (7,), (8,), (9,)]


def test_daily_cut_share(spark, tmp_path, deliver):
    for batch in CHANGES:
        deliver(batch, clusters.stream_daily_cut_share, assignment_table(STORED_LABELS))
    assert rows(clusters.daily_cut_share(spark, tmp_path)) == [
        (at(0).date(), "remove", 1, 0, 0, 0.0),
        (at(24).date(), "add", 1, 1, 1, 0.5),
        (at(24).date(), "remove", 0, 1, 0, 1.0),
    ]


def test_cluster_sizes_exclude_transient_labels(spark, tmp_path, deliver):
    batches = [
        [(1, at(1), 1, 99), (2, at(1), 3, 7)],
        [(3, at(2), 1, 7), (4, at(0), 3, 8), (5, at(0), 4, 7)],
    ]
    for batch in batches:
        job = clusters.stream_cluster_sizes
        deliver(
            batch,
            job,
            assignment_table(STORED_LABELS),
            schema=REQUEST_SCHEMA,
            source=request_stream,
        )
    assert rows(clusters.current_cluster_sizes(spark, tmp_path)) == [
        (7, 4, 2, 0),
        (8, 0, 0, 2),
    ]
    assert collect_labels(ClusterStore(spark, tmp_path).assignment()) == dict.fromkeys(
        STORED_LABELS, 7
    )


def test_edge_files_one_per_batch(spark, tmp_path, crash_before_every_commit):
    (tmp_path / "landing").mkdir()
    # Synthetic input files, one with a malformed line.
    (tmp_path / "landing/a.csv").write_text("1,2\n2,1\r\n# note\n3,3\n")
    (tmp_path / "landing/b.csv").write_text("x,y\n2,1\n4,3\n")
    lines = line_stream(spark, tmp_path / "landing", maxFilesPerTrigger="1")
    crash_before_every_commit(
        lambda: graph.stream_edge_files(lines, tmp_path).awaitTermination()
    )
    assert rows(KeyedTable(spark, tmp_path / "edges").read()) == [(1, 2, 3), (3, 4, 1)]
    assert rows(KeyedTable(spark, tmp_path / "quarantine").read()) == [
        ("b.csv", "x,y", 1)
    ]


@pytest.mark.parametrize(
    "ids",
    [[], [5] * 9, [LOWEST, *range(20), *[7] * 20, HIGHEST]],
    ids=["none", "equal", "mixed"],
)
def test_backfill_batches_contain_every_row_once_in_order(spark, ids):
    batches = split_log_into_batches(vertex_table(ids), "id", 4)
    assert [v for batch in batches for (v,) in rows(batch)] == sorted(ids)
