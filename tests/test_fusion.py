import logging
import random

import pytest

from kinfold import KinfoldError, fuse_clusterings, fuse_solutions_job
from kinfold.cli import main
from tests import model
from tests.helpers import community_edges, edge_table, collect_labels, table


def test_selects_lower_cost_solution_per_region_and_keeps_earlier_on_tie(
    spark, tmp_path, caplog
):
    (tmp_path / "graph").write_text("1,2\n2,3\n1,3\n4,5\n6,7\n7,8\n9,9\n")
    # Solution "a" clusters the triangle correctly and "b" the pair. They have equal cost on the path.
    (tmp_path / "a").write_text(
        "vertex,cluster\n1,0\n2,0\n3,0\n3,0\n6,1\n7,1\n4,2\n9,2\n77,0\n"
    )
    (tmp_path / "b").write_text("1,0\n2,0\n3,0\n3,5\n4,1\n5,1\n7,2\n8,2\n")
    (tmp_path / "out").mkdir()
    (tmp_path / "out/part-old.csv").write_text("1,1\n")
    paths = [str(tmp_path / name) for name in ("graph", "b", "a")]
    with caplog.at_level(logging.INFO, "kinfold"):
        assert (
            main(
                ["fuse", *paths, "--output", str(tmp_path / "out"), "--single-file"],
                spark,
            )
            == 0
        )
    [part_file] = (tmp_path / "out").glob("part-*")
    assert sorted(part_file.read_text().split()) == [
        "1,1",
        "2,1",
        "3,1",
        "4,4",
        "5,4",
        "6,6",
        "7,6",
        "8,8",
        "9,9",
    ]
    assert all(
        f"{line} disagreements" in caplog.text
        for line in ("/a: 3", "/b: 3", "fused clustering: 1")
    )


def test_fused_clustering_has_lower_cost_than_every_input(spark):
    edges = community_edges(seed=5, vertices=160, outside=0.002)
    graph = model.build_graph(edges)
    runs = {
        f"seed {seed}": model.pivot_labels(graph, order=model.seeded_order(seed))
        for seed in range(3)
    }
    solutions = [
        (name, v, -label)
        for name, labels in runs.items()
        for v, label in labels.items()
    ]
    random.Random(0).shuffle(solutions)
    rows_with_nulls = [(None, 1, 1), ("seed 0", None, 1), ("seed 1", 1, None)]
    solutions_df = table(
        solutions + rows_with_nulls, "solution string, id bigint, cluster_id bigint"
    )
    fused_labels = collect_labels(fuse_clusterings(edge_table(edges), solutions_df))
    assert fused_labels == model.fused(graph, solutions)
    assert model.cost(graph, fused_labels) < min(
        model.cost(graph, labels) for labels in runs.values()
    )


def test_job_rejects_output_path_that_overwrites_an_input_solution(spark, tmp_path):
    with pytest.raises(KinfoldError, match="would replace"):
        fuse_solutions_job(
            spark, f"{tmp_path}/graph", [f"{tmp_path}/runs/first"], f"{tmp_path}/runs"
        )
