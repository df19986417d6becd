import math
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.ml import PipelineModel

from kinfold.errors import NoTrainingDataError
from kinfold.learning import pairs
from kinfold.learning.method_choice import (
    choose_methods,
    learned_method_choice,
    train_method_model,
)
from kinfold.sources.dataset import SCHEMAS
from tests import model
from tests.expectations import expected_labels
from tests.helpers import community_edges, edge_table, rows, table

EDGES = community_edges(seed=0, inside=0.8)
GRAPH = model.build_graph(EDGES)


def test_pair_features_match_neighborhoods_in_either_direction(spark):
    query_pairs = [*combinations(range(0, 48, 3), 2), (6, 0), (5, 5), (5, 999)]
    features = pairs.pair_features(edge_table(EDGES), edge_table(query_pairs)).collect()
    assert len(features) == len(query_pairs) - 1
    for row in features:
        src_neighbors = GRAPH[row.src]
        dst_neighbors = GRAPH.get(row.dst, set())
        assert row.is_linked == (row.dst in src_neighbors)
        assert math.expm1(row.log_common) == pytest.approx(
            len(src_neighbors & dst_neighbors)
        )
        assert math.expm1(row.log_low_degree) == pytest.approx(
            min(len(src_neighbors), len(dst_neighbors))
        )


def test_edge_features_match_pair_features_on_edges(spark):
    expected_df = pairs.pair_features(
        edge_table(EDGES), edge_table(model.list_edges(GRAPH))
    )
    assert rows(pairs.edge_features(edge_table(EDGES))) == rows(expected_df)


def test_holdout_labels_do_not_leak_into_training(spark, tmp_path):
    sampled_pairs = random.Random(0).sample(list(combinations(range(48), 2)), 400)
    correct_rows = [
        (n, a, b, a // 8 == b // 8, n % 4 == 0)
        for n, (a, b) in enumerate(sampled_pairs)
    ]
    flipped_rows = [
        (n, b, a, label != held_out, held_out)
        for n, a, b, label, held_out in correct_rows
    ]
    labels = {
        "honest": table(correct_rows, SCHEMAS["pair_labels"]),
        "flipped": table(flipped_rows, SCHEMAS["pair_labels"]),
    }
    scores = {
        name: pairs.learned_pair_scores(
            edge_table(EDGES), labels[name], tmp_path / name
        )
        for name in labels
    }

    assert dict(rows(scores["honest"])) == pytest.approx(dict(rows(scores["flipped"])))
    metrics = pairs.evaluate_holdout(scores["honest"], labels["honest"])
    assert (
        metrics.area_under_roc > 0.95
        and metrics.squared_error < 0.3 * metrics.baseline_squared_error
    )
    assert (
        pairs.evaluate_holdout(scores["flipped"], labels["flipped"]).area_under_roc
        < 0.05
    )


def test_training_requires_labeled_training_rows(spark, tmp_path):
    labels = table(
        [(1, 0, 1, None, False), (2, 0, 2, True, True)], SCHEMAS["pair_labels"]
    )
    with pytest.raises(NoTrainingDataError):
        pairs.learned_pair_scores(edge_table(EDGES), labels, tmp_path / "model")


@pytest.mark.parametrize("n_graphs", [12, 60])
def test_method_model_generalizes_synthetic_rule_to_unseen_graphs(
    spark, tmp_path, n_graphs
):
    # Synthetic scores: all methods tie on dense graphs, and only "core" does well on sparse ones.
    schema = "graph_id bigint, n_vertices bigint, n_edges bigint, max_degree bigint"
    profiles = [
        (g, 20 + g, (20 + g) * (9 if g % 2 else 1), 19) for g in range(n_graphs)
    ]
    scores = [
        (g, method, 0 if g % 2 or method == "core" else n_edges)
        for g, _, n_edges, _ in profiles
        for method in ("pivot", "cohesive", "core", "refined")
    ]
    scores_df = table(scores, "graph_id bigint, method string, disagreements bigint")
    train_method_model(table(profiles, schema), scores_df, tmp_path / "model")
    unseen_df = table([(100, 45, 47, 19), (101, 45, 420, 19)], schema)
    assert rows(
        choose_methods(PipelineModel.load(str(tmp_path / "model")), unseen_df)
    ) == [(100, "core"), (101, "pivot")]


def test_method_model_has_much_lower_holdout_regret_than_any_fixed_method(
    spark, tmp_path
):
    # Plain pivot clustering suits paths, the cohesion filter triangle-free graphs, and local search communities.
    rng, graph_generators = random.Random(0), [
        lambda n: [(v, v + 1) for v in range(n)],
        lambda n: [(a, b) for a in range(3) for b in range(3, n)],
        lambda n: community_edges(
            rng.getrandbits(32), n, size=6, inside=0.8, outside=0.05
        ),
        lambda n: [pair for pair in combinations(range(n), 2) if rng.random() < 0.7],
    ]
    suite = [
        [
            (a + 100 * g, b + 100 * g)
            for a, b in graph_generators[g % 4](rng.randint(12, 24))
        ]
        for g in range(240)
    ]
    suite_df = table(
        [(g, *edge) for g, edges in enumerate(suite) for edge in edges],
        SCHEMAS["suite_edges"],
    )
    holdout_rows = (
        learned_method_choice(suite_df, tmp_path / "model").filter("held_out").collect()
    )
    regret = Counter()
    for row in holdout_rows:
        graph = model.build_graph(suite[row.graph_id])
        costs = {
            name: model.cost(graph, expected_labels(name, graph))
            for name in ("pivot", "cohesive", "core", "refined")
        }
        costs["model"] = costs[row.chosen_method]
        regret.update(
            {name: cost - min(costs.values()) for name, cost in costs.items()}
        )
    assert len(holdout_rows) >= 40
    assert 2 * regret.pop("model") < min(regret.values())
