"""Jobs that read and write text files: cluster an edge list, verify a clustering, or both."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinfold.errors import InvalidClusteringError, KinfoldError
from kinfold.folders import Folder
from kinfold.functions.priority import DEFAULT_SEED, seeded_priority
from kinfold.operators.edges import as_self_loops
from kinfold.operators.graph import Graph
from kinfold.operators.labels import number_clusters
from kinfold.operators.methods import METHODS, auto_cluster
from kinfold.operators.scoring import clustering_totals
from kinfold.operators.validation import OK, validate, verify_each
from kinfold.plans.literals import create_literal_table
from kinfold.plans.snapshots import snapshot, temporary_snapshots
from kinfold.sources.keyed_table import KeyedTable
from kinfold.sources.text import (
    parse_lines,
    read_assignment,
    read_edges,
    read_lines,
    write_assignment,
)

log = logging.getLogger(__name__)

JOB_METHODS = {**METHODS, "auto": auto_cluster}

RESULT_KEY = ("graph", "method", "seed")
RESULT_COLUMNS = (
    "status",
    "n_vertices",
    "n_edges",
    "n_clusters",
    "cut",
    "missing",
    "disagreements",
)


@dataclass(frozen=True)
class ClusteringJob:
    """Cluster the edge-list files at `input_path` and write the result as CSV to `output_path`.

    Malformed lines are handled as in `read_edges` and are quarantined in `<output_path>.quarantine` by default.
    Cluster labels are pivot ids or, with `numbered`, consecutive integers from 1, ordered by round and then by
    pivot priority. `options` are passed to the clustering method. The output directory is overwritten only after
    clustering completes.
    """

    input_path: str
    output_path: str
    method: str = "pivot"
    seed: int = DEFAULT_SEED
    sep: str = ","
    on_bad_line: str = "quarantine"
    quarantine_path: str | None = None
    numbered: bool = False
    single_file: bool = False
    options: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if self.method not in JOB_METHODS:
            raise ValueError(
                f"method must be one of {list(JOB_METHODS)}, got {self.method!r}"
            )

    def run(self, spark: SparkSession) -> DataFrame:
        """Run the job and return the (id, cluster_id) rows read back from the output."""
        self._protect(spark, self.input_path, self.quarantine_path)
        with temporary_snapshots():
            self._cluster_and_export(self._load(spark))
        return spark.read.csv(
            str(self.output_path),
            schema="id bigint, cluster_id bigint",
            mode="FAILFAST",
        )

    def run_and_verify(self, spark: SparkSession, results_path: str) -> DataFrame:
        """Run the job, validate and score its output, and return the row upserted into the table at `results_path`.

        The table is keyed by input path, method and seed, so a rerun replaces the existing row.
        """
        self._protect(spark, self.input_path, self.quarantine_path, results_path)
        key_columns = {
            "graph": lit(str(self.input_path)),
            "method": lit(self.method),
            "seed": lit(self.seed).cast("bigint"),
        }
        with temporary_snapshots():
            graph = self._load(spark).saved()
            self._cluster_and_export(graph)
            output_df = read_assignment(
                spark, self.output_path, on_bad_line="fail"
            ).drop("file_name")
            status = validate(as_self_loops(graph.vertices), output_df)
            if status != OK:
                raise InvalidClusteringError(f"{self.output_path}: {status}")
            metrics_df = clustering_totals(graph, output_df).withColumns(
                {**key_columns, "status": lit(status)}
            )
            results_table = KeyedTable(spark, results_path, RESULT_KEY)
            results_table.upsert(metrics_df.select(*RESULT_KEY, *RESULT_COLUMNS))
        return results_table.read(spark.range(1).withColumns(key_columns))

    def _protect(self, spark: SparkSession, *paths: str | None) -> None:
        output_dir = Folder(spark, self.output_path)
        for path in filter(None, paths):
            if output_dir.encloses(Folder(spark, path)):
                raise KinfoldError(
                    f"writing to {self.output_path} would replace {path}"
                )

    def _load(self, spark: SparkSession) -> Graph:
        quarantine_path = (
            self.quarantine_path or f"{str(self.output_path).rstrip('/')}.quarantine"
        )
        return Graph.of(
            read_edges(
                spark, self.input_path, self.sep, self.on_bad_line, quarantine_path
            )
        )

    def _cluster_and_export(self, graph: Graph) -> None:
        result_df = JOB_METHODS[self.method](graph, seed=self.seed, **self.options)
        # Unless local search has reassigned the pivots, counting them gives the cluster count without a shuffle.
        has_pivots = "round_no" in result_df.columns
        if log.isEnabledFor(logging.INFO):
            clusters = (
                result_df.filter("id = cluster_id")
                if has_pivots
                else result_df.select("cluster_id").distinct()
            )
            log.info("%d clusters in total", clusters.count())
        if self.numbered:
            round_cols = [col("round_no")] if has_pivots else []
            result_df = snapshot(
                number_clusters(
                    result_df, [*round_cols, seeded_priority("cluster_id", self.seed)]
                )
            ).df
        write_assignment(result_df, self.output_path, self.single_file)


def verify_files(
    spark: SparkSession,
    graph_path: str,
    solution_path: str,
    *,
    sep: str = ",",
    on_bad_line: str = "quarantine",
    quarantine_path: str | None = None,
    per_file: bool = False,
    must_be_valid: bool = True,
) -> DataFrame:
    """Validate and score a clustering, returning (file_name, status, disagreements, raw_disagreements).

    All files at `solution_path` form a single clustering unless `per_file` is set, in which case each file is
    evaluated separately. The graph is loaded as in `read_edges`, except that no line is silently skipped.
    With `must_be_valid`, any status other than "ok" raises `InvalidClusteringError`.
    """
    lines_df = read_lines(spark, solution_path)
    if not per_file:
        lines_df = lines_df.withColumn("file_name", lit(str(solution_path)))
    with temporary_snapshots() as keep:
        edges = read_edges(
            spark, graph_path, sep, on_bad_line, quarantine_path, skip_unseparated=False
        )
        report_snapshot = keep(
            snapshot(verify_each(edges, parse_lines(lines_df, "id", "cluster_id")))
        )
        report_df = report_snapshot.df
        if not report_snapshot.rows and (must_be_valid or not per_file):
            # An empty clustering is valid only for an empty graph.
            result = (OK, 0, 0) if edges.isEmpty() else ("vertex_mismatch", None, None)
            report_df = create_literal_table(
                spark, [(str(solution_path), *result)], report_df.schema.toDDL()
            )
    if must_be_valid:
        require_valid(report_df)
    return report_df


def require_valid(report_df: DataFrame) -> None:
    """Raise `InvalidClusteringError` with the failure reason if any row of a `verify_files` report is not "ok"."""
    if failure := report_df.filter(col("status") != OK).orderBy("file_name").first():
        raise InvalidClusteringError(f"{failure.file_name}: {failure.status}")
