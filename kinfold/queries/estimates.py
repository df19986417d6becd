"""Queries that estimate the size and structure of the social graph, and the cost of its clustering."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators import estimates
from kinfold.sources.dataset import load, load_clustered_graph


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and the approximate vertex and edge counts."""
    return estimates.approx_graph_size(load(spark, data_dir, "social_edges"))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate degree quantiles, from the 25th to the 99.9th percentile."""
    return estimates.approx_degree_quantiles(load(spark, data_dir, "social_edges"))


def approx_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which vertices account for at least 0.2% of all edge endpoints."""
    return estimates.approx_hubs(load(spark, data_dir, "social_edges"))


def approx_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of the stored clustering from a sample of the edges."""
    return estimates.approx_disagreements(*load_clustered_graph(spark, data_dir))


def approx_neighborhood_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how densely connected each vertex's neighborhood is."""
    return estimates.approx_neighborhood_cohesion(load(spark, data_dir, "social_edges"))
