"""Job that fuses the outputs of several runs on the same graph into an improved clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinfold.errors import KinfoldError
from kinfold.folders import Folder
from kinfold.operators.fusion import fuse_clusterings
from kinfold.plans.joins import union_by_name
from kinfold.plans.snapshots import temporary_snapshots
from kinfold.sources.text import parse_lines, read_edges, read_lines, write_assignment


def fuse_solutions_job(
    spark: SparkSession,
    graph_path: str,
    solution_paths: Sequence[str],
    output_path: str,
    *,
    per_file: bool = False,
    single_file: bool = False,
    sep: str = ",",
    on_bad_line: str = "quarantine",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Run `fuse_clusterings` on `vertex,cluster` files, write the result as CSV and return (id, cluster_id).

    The files at each path in `solution_paths` form one clustering, identified by that path. With `per_file`, each
    file is a separate clustering, identified by its file name. Solution lines that are not integer pairs are
    ignored. The graph is loaded as in `read_edges`, and `quarantine_path` defaults to `<output_path>.quarantine`.
    The output directory is overwritten only after the result is complete.
    """
    if not solution_paths:
        raise ValueError("at least one solution path is needed")
    quarantine_path = quarantine_path or f"{str(output_path).rstrip('/')}.quarantine"
    for path in (graph_path, *solution_paths, quarantine_path):
        if Folder(spark, output_path).encloses(Folder(spark, path)):
            raise KinfoldError(f"writing to {output_path} would replace {path}")
    lines_df = union_by_name(
        read_lines(spark, path).withColumn(
            "solution", col("file_name") if per_file else lit(str(path))
        )
        for path in solution_paths
    )
    with temporary_snapshots():
        edges = read_edges(spark, graph_path, sep, on_bad_line, quarantine_path)
        write_assignment(
            fuse_clusterings(edges, parse_lines(lines_df, "id", "cluster_id")),
            output_path,
            single_file,
        )
    return spark.read.csv(
        str(output_path), schema="id bigint, cluster_id bigint", mode="FAILFAST"
    )
