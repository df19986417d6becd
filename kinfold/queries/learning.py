"""Queries that train models on the labeled pairs in `pair_labels` and on clustering runs over the graph suite."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.learning import method_choice, pairs, threshold
from kinfold.operators.edges import labeled_edges
from kinfold.plans.scratch import new_scratch_path
from kinfold.plans.snapshots import save_parquet
from kinfold.sources.dataset import load


def learned_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out vertex pair belongs in the same cluster."""
    edges = load(spark, data_dir, "social_edges")
    labels = load(spark, data_dir, "pair_labels")
    return pairs.learned_pair_scores(
        edges, labels, new_scratch_path(spark, "pair-model")
    )


def learned_pruned_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the model's keep flag and its endpoints' clusters. Write the clustering to Parquet."""
    edges = load(spark, data_dir, "social_edges")
    labels = load(spark, data_dir, "pair_labels")
    classified_edges, assignment = pairs.learned_pruned_cluster(
        edges, labels, new_scratch_path(spark, "pair-model")
    )
    return labeled_edges(
        classified_edges,
        save_parquet(assignment, new_scratch_path(spark, "pruned-clusters")).df,
    )


def learned_cohesion_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the correctly classified pairs per threshold. Write the selected threshold's clustering to Parquet."""
    edges = load(spark, data_dir, "social_edges")
    labels = load(spark, data_dir, "pair_labels")
    report, assignment = threshold.learned_cohesion_threshold(edges, labels)
    save_parquet(assignment, new_scratch_path(spark, "fitted-clusters"))
    return report


def learned_method_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual best clustering method for each graph in the suite."""
    edges = load(spark, data_dir, "suite_edges")
    return method_choice.learned_method_choice(
        edges, new_scratch_path(spark, "method-model")
    )
