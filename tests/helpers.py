"""Helpers for building small DataFrames and collecting results."""

import random
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.datasets import build_arrow_table


def table(rows, schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(
        build_arrow_table(rows, schema), schema
    )


def pairs(text: str) -> list[tuple[int, int]]:
    """Parse an edge list such as "1-2 2-3"."""
    return [tuple(map(int, edge.split("-"))) for edge in text.split()]


def edge_table(edges) -> DataFrame:
    return table(
        pairs(edges) if isinstance(edges, str) else edges, "src bigint, dst bigint"
    )


def vertex_table(ids) -> DataFrame:
    return table([(v,) for v in ids], "id bigint")


def assignment_table(labels) -> DataFrame:
    return table(
        labels.items() if isinstance(labels, dict) else labels,
        "id bigint, cluster_id bigint",
    )


def ascending_id_priorities(n_vertices: int = 1000) -> DataFrame:
    return SparkSession.active().range(n_vertices).selectExpr("id", "id AS priority")


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted ascending with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_labels(df: DataFrame) -> dict[int, int]:
    assignments = df.select("id", "cluster_id").collect()
    assert len(assignments) == len(dict(assignments)), "a vertex has several rows"
    return dict(assignments)


def collect_clusters(df: DataFrame) -> list[list[int]]:
    labels = collect_labels(df)
    return sorted(
        sorted(v for v in labels if labels[v] == label)
        for label in set(labels.values())
    )


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield Spark metrics for the block, populated on exit: `jobs`, rows `read`, rows `shuffled` and shuffle `bytes`."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc.statusTracker().getJobIdsForGroup(job_group)
    metrics["jobs"] = len(job_ids)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }:
        if sc.statusTracker().getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
            metrics.update(bytes=stage.shuffleWriteBytes())


def community_edges(
    seed: int,
    vertices: int = 48,
    size: int = 8,
    inside: float = 0.65,
    outside: float = 0.03,
):
    """Generate the edges of a random planted-partition graph, including reversed duplicates and a self-loop."""
    rng = random.Random(seed)
    edges = [
        (a, b)
        for a, b in combinations(range(vertices), 2)
        if rng.random() < (inside if a // size == b // size else outside)
    ]
    return [*edges, *((b, a) for a, b in edges[::5]), (-7, -7)]
