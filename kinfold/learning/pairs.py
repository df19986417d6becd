"""Predict whether two vertices belong to the same cluster from their neighbourhood overlap."""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from kinfold.errors import NoTrainingDataError
from kinfold.operators.clustering import pivot_cluster
from kinfold.operators.edges import adjacency, attach_to_ends, canonical_edges
from kinfold.operators.graph import Graph
from kinfold.operators.sharded_triangles import count_common_neighbors
from kinfold.operators.triangles import triangles
from kinfold.plans.joins import broadcast_if_small, join_skewed, union_by_name
from kinfold.plans.literals import create_literal_table
from kinfold.plans.snapshots import snapshot

log = logging.getLogger(__name__)

# Model features, as SQL expressions over a pair's degrees, its common neighbour count and whether it is an edge.
FEATURES = {
    "is_linked": "linked",
    "is_one_vertex": "int(src = dst)",
    "has_common": "int(common > 0)",
    "log_common": "log1p(common)",
    "log_low_degree": "log1p(low_degree)",
    "log_high_degree": "log1p(high_degree)",
    "low_overlap": "(common + 2 * linked) / (low_degree + 1)",
    "high_overlap": "(common + 2 * linked) / (high_degree + 1)",
}


@dataclass(frozen=True)
class HoldoutMetrics:
    """Evaluation metrics on the holdout labels. The baseline always predicts the training set's positive rate."""

    area_under_roc: float
    squared_error: float
    baseline_squared_error: float


def pair_features(edges: DataFrame | Graph, pairs: DataFrame) -> DataFrame:
    """Return one row of (src, dst, *FEATURES) per distinct pair, with src <= dst.

    Common neighbours are found by expanding the lower-degree endpoint, which avoids listing a hub's neighbours
    for every pair that contains it. A vertex that is not in the graph has no neighbours.
    """
    graph = Graph.of(edges).saved()
    pair_degrees = snapshot(
        _with_degrees(graph, canonical_edges(pairs.select("src", "dst")).distinct())
    ).df

    # Include each source as its own neighbour: that probe matches an edge exactly when the pair is adjacent.
    sources = pair_degrees.selectExpr(
        "src", "dst", "if(src_degree <= dst_degree, src, dst) AS id"
    )
    neighbors = adjacency(graph.edges).union(
        graph.vertices.selectExpr("id", "id AS nbr")
    )
    other_end = "if(id = src, dst, src)"
    probes = join_skewed(neighbors, sources, "id").selectExpr(
        "src",
        "dst",
        "id = nbr AS is_direct",
        f"least(nbr, {other_end}) AS low",
        f"greatest(nbr, {other_end}) AS high",
    )
    matches = join_skewed(
        probes, canonical_edges(graph.edges), {"low": "src", "high": "dst"}, "left_semi"
    )
    return _derive_features(
        _aggregate_pair_counts(union_by_name([pair_degrees, matches]))
    )


def edge_features(edges: DataFrame | Graph) -> DataFrame:
    """Compute `pair_features` for all edges. This is cheaper, as each triangle is found once for its three edges."""
    return _derive_features(_compute_edge_counts(Graph.of(edges).partitioned().saved()))


def _compute_edge_counts(graph: Graph) -> DataFrame:
    if graph.sharded is not None and graph.sharded.is_sparse:
        degrees = (
            "least(src_degree, dst_degree) AS low_degree",
            "greatest(src_degree, dst_degree) AS high_degree",
        )
        return count_common_neighbors(graph.sharded).selectExpr(
            "src", "dst", *degrees, "1L AS linked", "common"
        )
    edge_degrees = graph.with_degrees().withColumn("is_direct", lit(True))
    triples = triangles(graph).selectExpr("src", "dst", "explode(tips) AS tip")
    triangle_edges = triples.selectExpr(
        "stack(3, src, dst, src, tip, dst, tip) AS (src, dst)", "false AS is_direct"
    )
    return _aggregate_pair_counts(
        canonical_edges(union_by_name([edge_degrees, triangle_edges]))
    )


def _with_degrees(graph: Graph, pairs: DataFrame) -> DataFrame:
    degrees = broadcast_if_small(graph.degrees(), graph.n_vertices)
    return attach_to_ends(pairs, degrees, "left", degree="degree").fillna(0)


def _aggregate_pair_counts(degrees_and_paths: DataFrame) -> DataFrame:
    """Aggregate each pair's degrees and path rows (one per direct edge or common neighbour) into a single row."""
    return degrees_and_paths.groupBy("src", "dst").agg(
        F.expr("max(least(src_degree, dst_degree)) AS low_degree"),
        F.expr("max(greatest(src_degree, dst_degree)) AS high_degree"),
        F.expr("count_if(is_direct) AS linked"),
        F.expr("count_if(NOT is_direct) AS common"),
    )


def _derive_features(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "src", "dst", *(f"{expr} AS {name}" for name, expr in FEATURES.items())
    )


def train_pair_model(
    features: DataFrame, labels: DataFrame, model_path: str
) -> PipelineModel:
    """Fit a logistic regression on the training labels, save it, and return the reloaded model."""
    train_labels = canonical_edges(
        labels.filter("NOT held_out AND same_group IS NOT NULL")
    )
    train_labels = train_labels.groupBy(
        "src", "dst", F.expr("double(same_group) AS label")
    ).count()
    # The features derive from a few small counts, so many examples are identical and aggregate into one weighted row.
    grouped = train_labels.join(features, ["src", "dst"]).groupBy(*FEATURES, "label")
    examples = snapshot(grouped.agg(F.expr("sum(count) AS weight")))
    if not examples.rows:
        raise NoTrainingDataError("no pair has a verdict that is not held out")
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(
            weightCol="weight", regParam=1e-3, maxIter=30, tol=1e-4, family="binomial"
        ),
    ]
    Pipeline(stages=stages).fit(examples.df).save(str(model_path))
    examples.discard()
    return PipelineModel.load(str(model_path))


def score_pairs(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return (src, dst, score), where score is the predicted probability that both vertices share a cluster."""
    return model.transform(features).select(
        "src", "dst", vector_to_array("probability")[1].alias("score")
    )


def evaluate_holdout(scores: DataFrame, labels: DataFrame) -> HoldoutMetrics | None:
    """Evaluate (label_id, score) rows against the holdout labels. Return None if no holdout label has a score."""
    prior = (
        labels.filter("NOT held_out").selectExpr("avg(double(same_group))").first()[0]
    )
    holdout = labels.filter("held_out AND same_group IS NOT NULL").selectExpr(
        "label_id", "double(same_group) AS label"
    )
    joined = scores.join(holdout, "label_id")
    mse, base_mse = joined.select(
        F.expr("avg(pow(label - score, 2))"), avg((col("label") - prior) ** 2)
    ).first()
    if mse is None:
        return None
    return HoldoutMetrics(
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(joined),
        mse,
        base_mse,
    )


def learned_pair_scores(
    edges: DataFrame | Graph, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train and save a pair model, log its holdout metrics, and return (label_id, score) for the holdout rows."""
    if labels.isEmpty():
        return create_literal_table(
            labels.sparkSession, [], "label_id bigint, score double"
        )
    features = snapshot(pair_features(edges, labels)).df
    model = train_pair_model(features, labels, model_path)
    holdout = canonical_edges(labels.filter("held_out"))
    scored = join_skewed(holdout, score_pairs(model, features), ["src", "dst"])
    scores = snapshot(scored.select("label_id", "score")).df
    log.info("pair model: %s", evaluate_holdout(scores, labels))
    return scores


def learned_pruned_cluster(
    edges: DataFrame | Graph, labels: DataFrame, model_path: str, **options: Any
) -> tuple[DataFrame, DataFrame]:
    """Train a pair model, prune the edges it scores below 0.5, and run `pivot_cluster` on the remaining edges.

    Returns every edge as (src, dst, kept), and the clustering of all vertices.
    """
    graph = Graph.of(edges).partitioned().saved()
    if not graph.n_edges:
        return graph.edges.withColumn("kept", lit(True)), pivot_cluster(
            graph, **options
        )
    features = snapshot(edge_features(graph))
    scores = score_pairs(train_pair_model(features.df, labels, model_path), features.df)
    flagged_edges = features.replaced_by(
        scores.selectExpr("src", "dst", "score >= 0.5 AS kept")
    ).df
    return flagged_edges, pivot_cluster(
        Graph(flagged_edges.filter("kept").drop("kept"), graph.vertices), **options
    )
