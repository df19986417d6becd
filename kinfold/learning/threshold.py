"""Tune the cohesion threshold by clustering accuracy on labeled pairs."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kinfold.operators.clustering import pivot_cluster
from kinfold.operators.cohesion import CohesionRule
from kinfold.operators.edges import labeled_edges
from kinfold.operators.graph import Graph
from kinfold.plans.literals import create_literal_table
from kinfold.plans.runs import Runs


def learned_cohesion_threshold(
    edges: DataFrame | Graph,
    labels: DataFrame,
    thresholds: Sequence[int] = (0, 25, 50, 75),
    **options: Any
) -> tuple[DataFrame, DataFrame]:
    """Run `cohesive_cluster` at each threshold and select the one that agrees with the most training labels.

    Returns a report of (threshold_pct, train_right, held_out_right, chosen) and the selected clustering.
    Ties go to the lowest threshold. Pairs with an endpoint that is not in the graph are ignored.
    """
    thresholds = sorted(set(thresholds))
    runs = Runs("threshold_pct", thresholds)
    clustered = pivot_cluster(
        edges, cohesion=CohesionRule(col("threshold_pct"), runs=runs), **options
    )

    label_counts = (
        labels.filter("same_group IS NOT NULL")
        .groupBy("src", "dst", "same_group", "held_out")
        .count()
    )
    labeled = labeled_edges(runs.repeat(label_counts), clustered, "inner", [runs.name])
    correct_pairs = labeled.filter("same_group = (src_cluster = dst_cluster)")
    counts = correct_pairs.groupBy("threshold_pct").agg(
        expr("sum(if(held_out, 0, count))"), expr("sum(if(held_out, count, 0))")
    )
    correct_counts = dict.fromkeys(thresholds, (0, 0)) | {
        row[0]: row[1:] for row in counts.collect()
    }

    best_threshold = max(thresholds, key=lambda threshold: correct_counts[threshold][0])
    report = create_literal_table(
        labels.sparkSession,
        [
            (threshold, *correct_counts[threshold], threshold == best_threshold)
            for threshold in thresholds
        ],
        "threshold_pct bigint, train_right bigint, held_out_right bigint, chosen boolean",
    )
    return report, clustered.filter(col("threshold_pct") == best_threshold).select(
        "id", "cluster_id"
    )
