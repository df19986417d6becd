"""Correlation clustering of large graphs with PySpark DataFrames.

This module exports the main public API. Lower-level building blocks are in `kinfold.operators`.
"""

import sys

from pyspark import cloudpickle

from kinfold.errors import (
    BadLineError,
    InvalidClusteringError,
    KinfoldError,
    RoundLimitError,
    StateMismatchError,
)
from kinfold.jobs.files import ClusteringJob, verify_files
from kinfold.jobs.fusion import fuse_solutions_job
from kinfold.jobs.maintenance import ClusterStore, EdgeStore
from kinfold.jobs.resumable import resumable_pivot_cluster
from kinfold.jobs.tuning import tuned_clustering_job
from kinfold.operators.baskets import basket_cluster
from kinfold.operators.clustering import (
    adaptive_cluster,
    cohesive_cluster,
    core_cluster,
    pivot_cluster,
    sequential_pivot_cluster,
)
from kinfold.operators.ensembles import best_of_seeds, consensus_cluster
from kinfold.operators.eviction import evict_misfits
from kinfold.operators.fusion import fuse_clusterings
from kinfold.operators.graph import Graph
from kinfold.operators.methods import auto_cluster, cluster_and_refine
from kinfold.operators.refinement import refine, refine_keep_best
from kinfold.operators.repair import merge_fragments, split_disconnected_clusters
from kinfold.operators.scoring import (
    cluster_scores,
    clustering_report,
    total_disagreements,
)
from kinfold.operators.validation import verify
from kinfold.session import build_session
from kinfold.sources.keyed_table import KeyedTable
from kinfold.sources.text import (
    read_assignment,
    read_edges,
    read_edges_strict,
    write_assignment,
)

# Pickle task functions by value so that the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "BadLineError",
    "ClusterStore",
    "ClusteringJob",
    "EdgeStore",
    "Graph",
    "InvalidClusteringError",
    "KeyedTable",
    "KinfoldError",
    "RoundLimitError",
    "StateMismatchError",
    "adaptive_cluster",
    "auto_cluster",
    "basket_cluster",
    "best_of_seeds",
    "build_session",
    "cluster_and_refine",
    "cluster_scores",
    "clustering_report",
    "cohesive_cluster",
    "consensus_cluster",
    "core_cluster",
    "evict_misfits",
    "fuse_clusterings",
    "fuse_solutions_job",
    "merge_fragments",
    "pivot_cluster",
    "read_assignment",
    "read_edges",
    "read_edges_strict",
    "refine",
    "refine_keep_best",
    "resumable_pivot_cluster",
    "sequential_pivot_cluster",
    "split_disconnected_clusters",
    "total_disagreements",
    "tuned_clustering_job",
    "verify",
    "verify_files",
    "write_assignment",
]
