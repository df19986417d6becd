"""Command-line interface. See `python -m kinfold --help`."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from kinfold.errors import InvalidClusteringError, KinfoldError
from kinfold.functions.priority import DEFAULT_SEED
from kinfold.jobs.files import JOB_METHODS, ClusteringJob, require_valid, verify_files
from kinfold.jobs.fusion import fuse_solutions_job
from kinfold.operators.clustering import DEFAULT_MAX_ROUNDS, LIMIT_ACTIONS
from kinfold.operators.refinement import MODES
from kinfold.plans.snapshots import temporary_snapshots
from kinfold.queries import catalog
from kinfold.session import build_session
from kinfold.sources.text import BAD_LINE_ACTIONS

# Maps each option to the clustering methods that support it.
_METHOD_OPTIONS = {
    "max_rounds": set(JOB_METHODS),
    "on_limit": set(JOB_METHODS),
    "threshold_pct": {"cohesive", "core", "refined"},
    "max_iterations": {"refined"},
    "mode": {"refined"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on an input or clustering error."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kinfold").setLevel(logging.INFO)
    try:
        with temporary_snapshots():
            arguments.command(spark or build_session(), arguments)
    except KinfoldError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_cluster_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        name: value
        for name in _METHOD_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    for name in options:
        if arguments.method not in _METHOD_OPTIONS[name]:
            raise KinfoldError(
                f"--{name.replace('_', '-')} does not apply to the method {arguments.method}"
            )
    job = ClusteringJob(
        arguments.input,
        arguments.output,
        method=arguments.method,
        seed=arguments.seed,
        sep=arguments.sep,
        on_bad_line=arguments.on_bad_line,
        quarantine_path=arguments.quarantine,
        numbered=arguments.numbered,
        single_file=arguments.single_file,
        options=options,
    )
    if arguments.results:
        job.run_and_verify(spark, arguments.results).show(truncate=False)
    else:
        job.run(spark)


def _run_verify_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    report_df = verify_files(
        spark,
        arguments.graph,
        arguments.solution,
        sep=arguments.sep,
        on_bad_line=arguments.on_bad_line,
        quarantine_path=arguments.quarantine,
        per_file=arguments.per_file,
        must_be_valid=False,
    )
    if report_df.isEmpty():
        raise InvalidClusteringError(f"{arguments.solution} holds no clustering")
    for row in report_df.orderBy("file_name").toLocalIterator():
        scores = f", {row.disagreements} disagreements ({row.raw_disagreements} counting repeats and loops)"
        print(
            f"{row.file_name}: {row.status}{'' if row.disagreements is None else scores}"
        )
    require_valid(report_df)


def _run_fuse_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    fuse_solutions_job(
        spark,
        arguments.graph,
        arguments.solutions,
        arguments.output,
        per_file=arguments.per_file,
        single_file=arguments.single_file,
        sep=arguments.sep,
        on_bad_line=arguments.on_bad_line,
        quarantine_path=arguments.quarantine,
    )


def _run_query_command(spark: SparkSession, arguments: argparse.Namespace) -> None:
    result_df = catalog()[arguments.name](spark, arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--sep", default=",", help="field separator of the edge list (default: comma)"
    )
    input_parser.add_argument(
        "--on-bad-line", choices=BAD_LINE_ACTIONS, default="quarantine"
    )
    input_parser.add_argument(
        "--quarantine", metavar="PATH", help="table for the bad lines"
    )

    parser = argparse.ArgumentParser(
        prog="kinfold", description="Correlation clustering of large graphs."
    )
    subparsers = parser.add_subparsers(required=True)

    cluster = subparsers.add_parser(
        "cluster", parents=[input_parser], help="cluster edge-list files"
    )
    cluster.set_defaults(command=_run_cluster_command)
    cluster.add_argument("input", help="file, folder or glob of src,dst lines")
    cluster.add_argument("output", help="folder to replace with id,cluster_id lines")
    cluster.add_argument("--method", choices=JOB_METHODS, default="pivot")
    cluster.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of the vertex order"
    )
    cluster.add_argument(
        "--numbered", action="store_true", help="label the clusters 1, 2, 3 and so on"
    )
    cluster.add_argument(
        "--single-file", action="store_true", help="write one CSV file instead of parts"
    )
    cluster.add_argument(
        "--results",
        metavar="PATH",
        help="verify the output and record the run in this table",
    )
    cluster.add_argument(
        "--max-rounds",
        type=int,
        help=f"limit on pivot rounds (default: {DEFAULT_MAX_ROUNDS})",
    )
    cluster.add_argument(
        "--on-limit",
        choices=LIMIT_ACTIONS,
        help="what to do with vertices left at the limit",
    )
    cluster.add_argument(
        "--threshold-pct",
        type=int,
        choices=range(101),
        metavar="0..100",
        help="cohesion threshold",
    )
    cluster.add_argument(
        "--max-iterations", type=int, help="limit on local-search steps"
    )
    cluster.add_argument("--mode", choices=MODES, help="kind of local search")

    verify = subparsers.add_parser(
        "verify", parents=[input_parser], help="check and score a clustering"
    )
    verify.set_defaults(command=_run_verify_command)
    verify.add_argument("graph", help="file, folder or glob of src,dst lines")
    verify.add_argument("solution", help="file, folder or glob of id,cluster_id lines")
    verify.add_argument(
        "--per-file",
        action="store_true",
        help="treat each file as a clustering of its own",
    )

    fuse = subparsers.add_parser(
        "fuse",
        parents=[input_parser],
        help="combine clusterings into one no worse than any",
    )
    fuse.set_defaults(command=_run_fuse_command)
    fuse.add_argument("graph", help="file, folder or glob of src,dst lines")
    fuse.add_argument(
        "solutions",
        nargs="+",
        help="for each clustering, a file, folder or glob of id,cluster_id lines",
    )
    fuse.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="folder to replace with id,cluster_id lines",
    )
    fuse.add_argument(
        "--per-file",
        action="store_true",
        help="treat each file as a clustering of its own",
    )
    fuse.add_argument(
        "--single-file", action="store_true", help="write one CSV file instead of parts"
    )

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a dataset folder"
    )
    query.set_defaults(command=_run_query_command)
    query.add_argument(
        "name", choices=sorted(catalog()), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("data_dir", help="folder of Parquet tables")
    query.add_argument(
        "--output",
        metavar="PATH",
        help="write the result here as Parquet instead of showing its start",
    )
    return parser
