"""Test the estimators on a graph large enough to trigger sampling and sketching instead of exact counting."""

import random

import pytest

from kinfold.operators import estimates
from kinfold.queries import catalog
from tests import model
from tests.datasets import Dataset
from tests.expectations import CHECKS, assert_cohesion_within_tolerance
from tests.helpers import assignment_table, community_edges, edge_table, rows


@pytest.fixture(scope="module")
def large(tmp_path_factory):
    rng = random.Random(0)
    edges = [(v, v + rng.randrange(12)) for v in range(60_000) for _ in range(4)]
    edges += [
        (-hub, v) for hub in range(1, 30) for v in rng.sample(range(60_000), 70 * hub)
    ]
    edges += [(5, 6)] * 100_000
    stored_clusters = [(v, v // 10) for v in range(-10, 55_000)]
    return Dataset.write(
        tmp_path_factory.mktemp("large"),
        {"social_edges": edges, "stored_clusters": stored_clusters},
    )


@pytest.mark.parametrize(
    "name", [name for name in catalog() if name.startswith("approx_")]
)
def test_estimates_are_within_error_bounds(spark, large, name):
    CHECKS[name](large, rows(catalog()[name](spark, str(large.folder))))


def test_sample_grows_when_most_rows_are_duplicates(spark):
    edges_df = spark.range(500_000).selectExpr("id % 3 AS src", "3L AS dst")
    assignment_df = assignment_table({0: 0, 1: 0, 2: 3, 3: 3})
    assert rows(estimates.approx_disagreements(edges_df, assignment_df)) == [
        (2, 1, 2, 3)
    ]


def test_sampled_cohesion_is_within_tolerance_for_dense_neighbourhoods(spark):
    edges = community_edges(seed=0, vertices=300, size=150, inside=0.8, outside=0.3)
    estimated = rows(
        estimates.approx_neighborhood_cohesion(edge_table(edges), pool_size=100)
    )
    assert_cohesion_within_tolerance(model.build_graph(edges), estimated)


def test_cohesion_is_exact_for_small_neighbourhoods(spark):
    edges = community_edges(seed=0)
    graph = model.build_graph(edges)
    for v, degree, cohesion in rows(
        estimates.approx_neighborhood_cohesion(edge_table(edges))
    ):
        assert cohesion == pytest.approx(
            sum(len(graph[u] & graph[v]) for u in graph[v]) / (degree * (degree - 1))
        )
