"""Jobs that evaluate multiple clusterings and select the one with the fewest disagreements."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kinfold.functions.priority import DEFAULT_SEED
from kinfold.operators.clustering import core_cluster
from kinfold.operators.graph import Graph
from kinfold.operators.refinement import DEFAULT_STEPS, refine_keep_best
from kinfold.plans.runs import Runs
from kinfold.plans.snapshots import snapshot, temporary_snapshots
from kinfold.sources.text import write_assignment


def tuned_clustering_job(
    edges: DataFrame | Graph,
    output_path: str,
    seeds: Sequence[int] = (1, 2, 3, DEFAULT_SEED),
    max_iterations: int = DEFAULT_STEPS,
    single_file: bool = False,
    **options: Any,
) -> DataFrame:
    """Write the best `core_cluster` result across all seeds and local-search iterations as CSV.

    Ties are broken by lowest seed, then fewest iterations. All seeds run in the same Spark jobs, and every score
    is logged. The output directory is overwritten only after the best result is selected. Returns
    (id, cluster_id, seed, iteration, disagreements).
    """
    runs = Runs("seed", sorted(seeds))
    with temporary_snapshots() as keep:
        graphs = Graph.of(edges).partitioned().repeated(runs)
        clustered_df = core_cluster(graphs, seed=col("seed"), **options)
        best_df = keep(
            snapshot(refine_keep_best(graphs, clustered_df, max_iterations, runs=runs))
        ).df
    write_assignment(best_df, output_path, single_file)
    return best_df.select("id", "cluster_id", "seed", "iteration", "disagreements")
