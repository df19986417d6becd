import logging
import math

import pytest

from kinfold import (
    ClusteringJob,
    InvalidClusteringError,
    KeyedTable,
    KinfoldError,
    RoundLimitError,
    StateMismatchError,
    resumable_pivot_cluster,
    tuned_clustering_job,
    verify_files,
)
from kinfold.cli import main
from tests import model
from tests.expectations import expected_pivot_rows
from tests.helpers import community_edges, edge_table, collect_labels, rows

EDGES = community_edges(seed=6, inside=0.4)
GRAPH = model.build_graph(EDGES)


@pytest.fixture
def source(tmp_path):
    path = tmp_path / "edges.csv"
    path.write_text("src,dst\n" + "".join(f"{a},{b}\n" for a, b in EDGES))
    return str(path)


def test_cli_clusters_and_verifies(spark, tmp_path, source, capsys):
    output = tmp_path / "out"
    assert (
        main(["cluster", source, str(output), "--seed", "3", "--single-file"], spark)
        == 0
    )
    labels = model.pivot_labels(GRAPH, order=model.seeded_order(3))
    [part_file] = output.glob("part-*")
    assert sorted(part_file.read_text().splitlines()) == sorted(
        f"{v},{label}" for v, label in labels.items()
    )
    assert rows(KeyedTable(spark, f"{output}.quarantine").read()) == [
        ("edges.csv", "src,dst", 1)
    ]

    assert main(["verify", source, str(output)], spark) == 0
    assert f"ok, {model.cost(GRAPH, labels)} disagreements" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("solution", "reason"),
    [
        ("1,1\n2,1\n\n", "malformed"),
        ("1,1\n1,1\n2,1\n", "duplicate_vertex"),
        ("", "vertex_mismatch"),
    ],
)
def test_verifier_reports_failure_reason(spark, tmp_path, capsys, solution, reason):
    paths = str(tmp_path / "graph.csv"), str(tmp_path / "solution.csv")
    (tmp_path / "graph.csv").write_text("1,2\n")
    (tmp_path / "solution.csv").write_text(solution)
    with pytest.raises(InvalidClusteringError, match=reason):
        verify_files(spark, *paths)
    assert main(["verify", *paths], spark) == 1
    assert reason in capsys.readouterr().err


@pytest.mark.parametrize(
    "options",
    [["--max-rounds", "1"], ["--on-bad-line", "fail"], ["--mode", "monotone"]],
    ids=lambda o: o[0],
)
def test_failed_job_preserves_previous_export(spark, tmp_path, source, options):
    (tmp_path / "out").mkdir()
    (tmp_path / "out/part-0.csv").write_text("1,1\n")
    assert main(["cluster", source, str(tmp_path / "out"), *options], spark) == 1
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["part-0.csv"]


def test_job_rejects_output_path_that_overwrites_input(spark, tmp_path, source):
    with pytest.raises(KinfoldError, match="would replace"):
        ClusteringJob(source, f"file://{tmp_path}/").run(spark)


def test_rerun_does_not_duplicate_result_rows(spark, tmp_path, source):
    for seed in (1, 2, 1):
        result_df = ClusteringJob(source, tmp_path / "out", seed=seed).run_and_verify(
            spark, tmp_path / "results"
        )
        cost = model.cost(
            GRAPH, model.pivot_labels(GRAPH, order=model.seeded_order(seed))
        )
        assert rows(result_df.select("seed", "status", "disagreements")) == [
            (seed, "ok", cost)
        ]
    assert KeyedTable(spark, tmp_path / "results").read().count() == 2


def test_tuning_logs_all_scores_and_exports_best_result_only_on_success(
    spark, tmp_path, caplog
):
    (tmp_path / "part-old.csv").write_text("1,1\n")
    with pytest.raises(RoundLimitError):
        tuned_clustering_job(edge_table(EDGES), tmp_path, seeds=[5, 4], max_rounds=1)
    assert [path.name for path in tmp_path.iterdir()] == ["part-old.csv"]

    with caplog.at_level(logging.INFO, "kinfold"):
        best_df = tuned_clustering_job(
            edge_table(EDGES),
            tmp_path,
            seeds=[5, 4],
            max_iterations=2,
            single_file=True,
        )
    [part_file] = tmp_path.glob("part-*")
    assert sorted(part_file.read_text().split()) == sorted(
        f"{v},{label}" for v, label in collect_labels(best_df).items()
    )
    for seed in (4, 5):
        initial_labels = model.pivot_labels(
            GRAPH, order=model.seeded_order(seed), passes=math.inf
        )
        for iteration, (_, labels) in enumerate(
            model.local_search(GRAPH, initial_labels, steps=2)
        ):
            assert (
                f"seed {seed}, iteration {iteration}: {model.cost(GRAPH, labels)} disagreements"
                in caplog.text
            )


def test_resumed_clustering_skips_completed_rounds(spark, tmp_path, caplog):
    assert resumable_pivot_cluster(edge_table(EDGES), tmp_path, stop_after=1) is None
    caplog.clear()
    with caplog.at_level(logging.INFO, "kinfold"):
        result_df = resumable_pivot_cluster(edge_table(EDGES[::-1]), tmp_path)
    assert "round 1:" not in caplog.text and "round 2:" in caplog.text
    assert rows(result_df) == sorted(expected_pivot_rows(GRAPH))
    assert rows(resumable_pivot_cluster(edge_table(EDGES), tmp_path)) == rows(result_df)


def test_clustering_recovers_from_crash_before_every_commit(
    spark, tmp_path, crash_before_every_commit
):
    result_df = crash_before_every_commit(
        lambda: resumable_pivot_cluster(edge_table(EDGES), tmp_path)
    )
    assert rows(result_df) == sorted(expected_pivot_rows(GRAPH))


def test_resume_rejects_different_input_or_seed(spark, tmp_path):
    resumable_pivot_cluster(edge_table(EDGES), tmp_path, stop_after=0)
    with pytest.raises(StateMismatchError):
        resumable_pivot_cluster(edge_table([(100, 101), *EDGES[1:]]), tmp_path)
    with pytest.raises(StateMismatchError):
        resumable_pivot_cluster(edge_table(EDGES), tmp_path, seed=1)


def test_clustering_at_round_limit_publishes_nothing_and_can_resume(spark, tmp_path):
    with pytest.raises(RoundLimitError):
        resumable_pivot_cluster(edge_table(EDGES), tmp_path, max_rounds=1)
    assert not (tmp_path / "clusters").exists()
    assert collect_labels(
        resumable_pivot_cluster(edge_table(EDGES), tmp_path)
    ) == model.pivot_labels(GRAPH)
