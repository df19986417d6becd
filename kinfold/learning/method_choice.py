"""Train a model on scored runs over many graphs to select a clustering method from a graph's size and density."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from kinfold.errors import NoTrainingDataError
from kinfold.operators.graph import Graph
from kinfold.operators.methods import METHODS, cluster_with_all_methods, graph_profile
from kinfold.operators.refinement import refine
from kinfold.operators.scoring import totals_per_run
from kinfold.plans.joins import union_by_name
from kinfold.plans.literals import create_literal_table
from kinfold.plans.runs import Runs
from kinfold.plans.snapshots import snapshot

log = logging.getLogger(__name__)

# Ordered from cheapest to most expensive. This is also the tie-breaking order.
_METHOD_NAMES = list(METHODS)

# Model features, as SQL expressions over the `graph_profile` columns and `effort`, the index in `_METHOD_NAMES`.
FEATURES = {
    "effort": "effort",
    "log_vertices": "log1p(n_vertices)",
    "log_edges": "log1p(n_edges)",
    "mean_degree": "2 * n_edges / n_vertices",
    "density": "2 * n_edges / n_vertices / greatest(n_vertices - 1, 1)",
    "hub_reach": "max_degree / greatest(n_vertices - 1, 1)",
}

# Tree depths to cross-validate. At depth 0, the model ignores the graph features and learns the best overall method.
CANDIDATE_DEPTHS = (0, 3, 6)
NUM_FOLDS = 3

REPORT_SCHEMA = (
    "graph_id bigint, n_vertices bigint, n_edges bigint, held_out boolean, "
    "chosen_method string, chosen_disagreements bigint, best_method string, best_disagreements bigint"
)


def score_methods(edges: DataFrame) -> DataFrame:
    """Run every method on every graph in (graph_id, src, dst) and return (graph_id, method, disagreements)."""
    graphs = Graph.of(edges, by=["graph_id"]).saved()
    clustered = cluster_with_all_methods(graphs, on_limit="singletons").drop("round_no")
    refined = refine(graphs, clustered.filter("method = 'core'")).withColumn(
        "method", lit("refined")
    )
    scores = totals_per_run(
        graphs, clustered.unionByName(refined), Runs("method", _METHOD_NAMES)
    )
    return scores.select("graph_id", "method", "disagreements")


def train_method_model(
    profiles: DataFrame, scores: DataFrame, model_path: str
) -> PipelineModel:
    """Fit and save a regression tree that predicts regret: disagreements per edge above the graph's best method.

    Unlike a classifier that predicts the best method, this is insensitive to the many graphs on which methods
    tie. Graphs are weighted by edge count, so the selection minimizes total disagreements. The tree depth is
    the value in `CANDIDATE_DEPTHS` with the lowest total under cross-validation, with folds split by graph.
    """
    regret = col("disagreements") - F.min("disagreements").over(
        Window.partitionBy("graph_id")
    )
    examples = _build_candidate_features(profiles).join(scores, ["graph_id", "method"])
    weight = greatest("n_edges", lit(1))
    fold = pmod(F.hash("graph_id"), lit(NUM_FOLDS))
    fold_sizes = {
        f"fold_{fold_id}": F.expr(f"count_if(fold = {fold_id})")
        for fold_id in range(NUM_FOLDS)
    }
    examples = snapshot(
        examples.withColumns(
            {"label": regret / weight, "weight": weight, "fold": fold}
        ),
        **fold_sizes,
    )
    if not examples.rows:
        raise NoTrainingDataError("no scored graph is left to learn from")
    folds = [
        fold_id
        for fold_id, name in enumerate(fold_sizes)
        if 0 < examples.measures[name] < examples.rows
    ]
    _fit_tree(examples.df, _select_depth_by_cv(examples.df, folds)).save(
        str(model_path)
    )
    examples.discard()
    return PipelineModel.load(str(model_path))


def choose_methods(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """Return (graph_id, chosen_method) by lowest predicted regret, breaking ties in favour of the cheapest method."""
    predictions = model.transform(_build_candidate_features(profiles))
    return predictions.groupBy("graph_id").agg(
        F.expr("min(struct(prediction, effort, method)).method AS chosen_method")
    )


def learned_method_choice(
    edges: DataFrame, model_path: str, holdout_fraction: float = 0.25
) -> DataFrame:
    """Train a method selection model on a set of graphs and report its choice for each non-empty graph.

    The result follows `REPORT_SCHEMA`. Graphs are assigned to the holdout set by a hash of `graph_id`. If that
    would leave the training set empty, no graphs are held out.
    """
    is_holdout = shiftrightunsigned(xxhash64("graph_id"), 32) < holdout_fraction * 2**32
    profiled = snapshot(
        graph_profile(edges, ["graph_id"]).filter("n_vertices > 0"),
        training=count_if(~is_holdout),
    )
    if not profiled.rows:
        return create_literal_table(edges.sparkSession, [], REPORT_SCHEMA)
    profiles = profiled.df.withColumn(
        "held_out", is_holdout & lit(profiled.measures["training"] > 0)
    )
    scores = snapshot(score_methods(edges)).df
    model = train_method_model(profiles.filter("NOT held_out"), scores, model_path)

    choices = choose_methods(model, profiles)
    results = (
        _build_candidate_features(profiles)
        .join(scores, ["graph_id", "method"])
        .join(choices, "graph_id")
    )
    report = results.groupBy(
        "graph_id", "n_vertices", "n_edges", "held_out", "chosen_method"
    ).agg(
        F.expr(
            "max(if(method = chosen_method, disagreements, NULL)) AS chosen_disagreements"
        ),
        F.expr("min(struct(disagreements, effort, method)).method AS best_method"),
        F.expr("min(disagreements) AS best_disagreements"),
    )
    report = snapshot(
        report,
        held_out=count_if("held_out"),
        best=F.expr("count_if(held_out AND chosen_disagreements = best_disagreements)"),
        cost=F.expr("sum(if(held_out, chosen_disagreements, 0))"),
        least_cost=F.expr("sum(if(held_out, best_disagreements, 0))"),
    )
    log.info(
        "method model: best choice on %(best)d of %(held_out)d held-out graphs",
        report.measures,
    )
    holdout_scores = scores.join(profiles.filter("held_out"), "graph_id", "left_semi")
    baselines = holdout_scores.groupBy("method").sum("disagreements").collect()
    for policy, cost in [
        ("the model", report.measures["cost"]),
        *((f"always {name}", n) for name, n in baselines),
    ]:
        log.info(
            "held-out regret of %s: %d disagreements",
            policy,
            cost - report.measures["least_cost"],
        )
    return report.df


def _build_candidate_features(profiles: DataFrame) -> DataFrame:
    """Return one row of model features per non-empty graph and method."""
    candidates = profiles.drop("method").filter("n_vertices > 0")
    candidates = candidates.select(
        "*", posexplode(lit(_METHOD_NAMES)).alias("effort", "method")
    )
    return candidates.withColumns(
        {name: F.expr(expr) for name, expr in FEATURES.items()}
    )


def _fit_tree(examples: DataFrame, depth: int) -> PipelineModel:
    assembler = VectorAssembler(
        inputCols=list(FEATURES) if depth else ["effort"], outputCol="features"
    )
    tree = DecisionTreeRegressor(
        maxDepth=depth or len(_METHOD_NAMES) - 1, weightCol="weight", seed=0
    )
    return Pipeline(stages=[assembler, tree]).fit(examples)


def _select_depth_by_cv(examples: DataFrame, folds: list[int]) -> int:
    """Return the depth with the fewest out-of-fold disagreements, breaking ties by lowest total effort."""
    if not folds:
        return min(CANDIDATE_DEPTHS)

    def predict_out_of_fold(depth: int, fold: int) -> DataFrame:
        model = _fit_tree(examples.filter(f"fold <> {fold}"), depth)
        return (
            model.transform(examples.filter(f"fold = {fold}"))
            .drop("features")
            .withColumn("depth", lit(depth))
        )

    predicted = union_by_name(
        predict_out_of_fold(depth, fold) for depth in CANDIDATE_DEPTHS for fold in folds
    )
    chosen = predicted.groupBy("depth", "graph_id").agg(
        F.expr("min(struct(prediction, effort, disagreements)) AS run")
    )
    cv_results = (
        chosen.groupBy("depth")
        .agg(F.sum("run.disagreements"), F.sum("run.effort"))
        .collect()
    )
    for depth, cost, _ in sorted(cv_results):
        log.info(
            "method model of depth %d: %d disagreements in validation", depth, cost
        )
    return min((cost, effort, depth) for depth, cost, effort in cv_results)[-1]
