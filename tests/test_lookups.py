"""Tests for key lookups in large persisted tables: bucketed joins in Spark and page reads within a task."""

import pytest

from kinfold.plans import buckets, pages
from kinfold.plans.buckets import BucketedTable
from kinfold.plans.snapshots import snapshot
from tests.helpers import measured, rows, vertex_table


def test_bucketed_table_avoids_shuffle_and_prunes_small_lookups(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = BucketedTable(
        snapshot(spark.range(400_000).selectExpr("id div 4 AS id", "id AS value")),
        ["id"],
    )
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("kinfold")
    ]
    with measured(spark) as small_lookup_metrics:
        matched_rows = rows(
            table.join(
                vertex_table([7, 7, 99_999, -1]).selectExpr("int(id)"), 4, "left_semi"
            )
        )
    assert matched_rows == [
        (value // 4, value) for value in (*range(28, 32), *range(399_996, 400_000))
    ]
    assert small_lookup_metrics["read"] < 12_000
    with measured(spark) as large_lookup_metrics:
        assert table.join(spark.range(0, 100_000, 10), 10_000).count() == 40_000
    assert large_lookup_metrics["shuffled"] < 11_000
    assert table.join(vertex_table([]), 0).isEmpty()


def test_hot_key_is_distributed_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 1000)
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "id AS value"
    )
    table = BucketedTable(snapshot(skewed_df), ["id"])
    matched_df = table.join(vertex_table([0, 1]), 2).selectExpr(
        "value", "spark_partition_id() AS task"
    )
    assert rows(matched_df.select("value")) == sorted(
        [(1,), *((value,) for value in range(0, 30_000, 3))]
    )
    assert (
        max(count for _, count in matched_df.groupBy("task").count().collect()) < 3500
    )


@pytest.mark.parametrize("n_rows", [0, 30_000])
def test_page_lookup_returns_all_rows_for_id_across_pages_and_files(
    spark, configure, monkeypatch, n_rows
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(pages, "PAGE_BYTES", 4096)
    adjacency_df = spark.range(n_rows).selectExpr(
        "if(id % 3 = 0, 0, id div 10 * 2 - 3000) AS id", "id AS nbr"
    )
    lookup_rows = pages.open_pages(pages.save_pages(adjacency_df))
    expected = rows(adjacency_df)
    for lookup_id in (-(2**63), -3000, -2, -1, 0, 2, 2998, 2**63 - 1):
        assert list(lookup_rows(lookup_id)) == [
            [nbr] for vertex_id, nbr in expected if vertex_id == lookup_id
        ]
