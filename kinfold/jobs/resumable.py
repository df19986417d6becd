"""Checkpointed pivot clustering that resumes from the last completed round after an application restart."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kinfold.errors import RoundLimitError, StateMismatchError
from kinfold.functions.priority import DEFAULT_SEED
from kinfold.operators.clustering import (
    CLUSTERED_SCHEMA,
    COUNT_PIVOTS,
    COUNT_VERTICES,
    DEFAULT_MAX_ROUNDS,
    with_round_number,
    build_live_graph,
    log_round,
    run_unfiltered_round,
)
from kinfold.operators.edges import canonical_edges, subgraph_without
from kinfold.operators.graph import Graph
from kinfold.operators.pivots import VertexOrder
from kinfold.plans.joins import broadcast_if_small, union_by_name
from kinfold.plans.literals import create_literal_table
from kinfold.sources.commits import CommitLog
from kinfold.sources.keyed_table import KeyedTable

_LIVE_GRAPH_SCHEMA = "src bigint, dst bigint"


def resumable_pivot_cluster(
    edges: DataFrame,
    state_path: str,
    seed: int = DEFAULT_SEED,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Run or resume `pivot_cluster`, checkpointing each completed round under `state_path`.

    The final clustering is written to the table `<state_path>/clusters` and returned. With `stop_after`,
    the run stops early and returns None once that many rounds are checkpointed. A round is complete only
    when its record is committed, so a partially written round is ignored and recomputed. Raises
    `StateMismatchError` if the checkpoint was written for different input rows or a different seed.
    """
    spark = edges.sparkSession
    vertex_order = VertexOrder(seed)
    run_metadata = {"seed": seed, "input": _fingerprint(edges)}
    # Commit 0 stores the initial graph. Commit n stores the assignments and remaining graph from round n.
    commit_log = CommitLog(spark, f"{state_path}/rounds")
    if not commit_log:
        _commit(
            commit_log,
            build_live_graph(Graph.of(edges), vertex_order).select("src", "dst"),
            run=run_metadata,
        )
    elif commit_log[0]["run"] != run_metadata:
        raise StateMismatchError(
            f"{state_path} holds the progress of {commit_log[0]['run']}, not of {run_metadata}"
        )

    while n_remaining := commit_log[-1]["remaining"]:
        round_no = len(commit_log)
        if stop_after is not None and round_no > stop_after:
            return None
        if round_no > max_rounds:
            raise RoundLimitError(
                f"{n_remaining} vertices are still unclustered after {max_rounds} rounds"
            )
        live = commit_log.read(commit_log[-1]["live"], _LIVE_GRAPH_SCHEMA)
        round_df = with_round_number(
            run_unfiltered_round(live, n_remaining, vertex_order), round_no
        )
        name, assigned = commit_log.stage(round_df, pivots=expr(COUNT_PIVOTS))
        _commit(
            commit_log,
            subgraph_without(live, broadcast_if_small(assigned.df, assigned.rows)),
            assigned=name,
        )
        commit_log.abandon(commit_log[-2]["live"])
        log_round(round_no, n_remaining, assigned.measures["pivots"], assigned.rows)

    round_dfs = [
        commit_log.read(commit_log[n]["assigned"], CLUSTERED_SCHEMA)
        for n in range(1, len(commit_log))
    ]
    table = KeyedTable(spark, f"{state_path}/clusters", ["id"])
    table.create_if_absent(
        union_by_name(round_dfs)
        if round_dfs
        else create_literal_table(spark, [], CLUSTERED_SCHEMA)
    )
    return table.read()


def _commit(commit_log: CommitLog, live: DataFrame, **fields: Any) -> None:
    name, staged = commit_log.stage(live, vertices=expr(COUNT_VERTICES))
    commit_log.append(
        {"live": name, "remaining": staged.measures["vertices"], **fields}
    )


def _fingerprint(edges: DataFrame) -> str:
    """Compute a checksum that ignores row order and edge direction, in a single scan without shuffling the edges."""
    checksum_sql = (
        "concat_ws(':', count(*), sum(cast(xxhash64(src, dst) AS decimal(38, 0))))"
    )
    return canonical_edges(edges).selectExpr(checksum_sql).first()[0]
