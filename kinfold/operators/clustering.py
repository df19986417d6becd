"""Parallel pivot clustering and its filtered variants.

In each round, the unclustered vertices that precede all their unclustered neighbours become pivots.
Each pivot starts a cluster, each neighbour joins the earliest pivot that accepts it, and these vertices are
removed from the graph. The result has one row per vertex: `id`, `cluster_id` (its pivot's id) and `round_no`.

The loop state is a single table, the *live graph*: the edges among the unclustered vertices, each directed
from its earlier endpoint to its later one, plus a self-loop for each of those vertices. Pivots are then the
vertices whose only incoming edge is their self-loop, and their claims are their outgoing edges.
A large graph runs its first rounds in shards (`sharded_rounds`), and only the remainder becomes a live graph.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit

from kinfold.errors import RoundLimitError
from kinfold.functions.priority import DEFAULT_SEED
from kinfold.operators.cohesion import (
    DEFAULT_THRESHOLD_PCT,
    CohesionRule,
    Neighborhoods,
    with_hub_ends,
)
from kinfold.operators.edges import as_self_loops, subgraph_without
from kinfold.operators.graph import Graph
from kinfold.operators.pivots import VertexOrder, pivot_claims, resolve_claims
from kinfold.operators.sharded_rounds import ShardedRounds
from kinfold.plans.joins import broadcast_if_small, join_skewed, union_by_name
from kinfold.plans.snapshots import Snapshot, snapshot, temporary_snapshots

log = logging.getLogger(__name__)

DEFAULT_MAX_ROUNDS = 100
LIMIT_ACTIONS = ("raise", "singletons")
CLUSTERED_SCHEMA = "id bigint, cluster_id bigint, round_no bigint"
# A sharded round scans the whole graph, so it is only worthwhile while more than this fraction of vertices remain.
MIN_SHARDED_SHARE = 0.03

# Aggregate expressions that count the vertices of a live graph and the pivots of an assignment.
COUNT_VERTICES = "count_if(src = dst)"
COUNT_PIVOTS = "count_if(id = cluster_id)"


def pivot_cluster(
    edges: DataFrame | Graph,
    *,
    seed: int | Column = DEFAULT_SEED,
    priorities: DataFrame | None = None,
    vertices: DataFrame | None = None,
    cohesion: CohesionRule | None = None,
    max_rounds: int | None = DEFAULT_MAX_ROUNDS,
    on_limit: str = "raise",
) -> DataFrame:
    """Cluster a graph with parallel pivots, which accept all their neighbours unless `cohesion` is given.

    The vertex order comes from `seed` or from a table of `priorities` (see `VertexOrder`), and the result
    is deterministic given that order. `vertices` adds ids that appear in no edge. If vertices remain after
    `max_rounds`, `on_limit="raise"` raises `RoundLimitError`, and `on_limit="singletons"` puts each of
    them in a singleton cluster with a null `round_no`.

    For several clusterings at once, pass a `Graph.repeated` with its column as `seed`, or a rule with runs.
    """
    if on_limit not in LIMIT_ACTIONS:
        raise ValueError(f"on_limit must be one of {LIMIT_ACTIONS}, got {on_limit!r}")
    if max_rounds is not None and max_rounds < 1:
        raise ValueError(f"max_rounds must be positive or None, got {max_rounds}")
    loop = _start_loop(
        Graph.of(edges, vertices), VertexOrder(seed, priorities), cohesion, max_rounds
    )
    while loop.remaining and loop.n_rounds != max_rounds:
        loop.play_round()
    if loop.remaining:
        if on_limit == "raise":
            raise RoundLimitError(
                f"{loop.remaining} vertices are still unclustered after {max_rounds} rounds"
            )
        log.warning(
            "%d vertices are left alone after %d rounds", loop.remaining, max_rounds
        )
    return loop.result()


def cohesive_cluster(
    edges: DataFrame | Graph,
    threshold_pct: int | Column = DEFAULT_THRESHOLD_PCT,
    **options: Any,
) -> DataFrame:
    """Run `pivot_cluster` with one cohesion filter pass per round. Rejected neighbours are deferred to later rounds."""
    return pivot_cluster(edges, cohesion=CohesionRule(threshold_pct), **options)


def core_cluster(
    edges: DataFrame | Graph,
    threshold_pct: int | Column = DEFAULT_THRESHOLD_PCT,
    **options: Any,
) -> DataFrame:
    """Run `pivot_cluster` with the cohesion filter iterated to a fixed point in each round."""
    return pivot_cluster(
        edges, cohesion=CohesionRule(threshold_pct, until_stable=True), **options
    )


def adaptive_cluster(
    edges: DataFrame | Graph,
    start_pct: int = 70,
    step_pct: int = 10,
    floor_pct: int = 30,
    **options: Any,
) -> DataFrame:
    """Run `core_cluster` with a threshold that decreases each round, so remaining vertices can still form clusters."""
    threshold = greatest(lit(floor_pct), start_pct - step_pct * (col("round_no") - 1))
    return core_cluster(edges, threshold, **options)


def sequential_pivot_cluster(
    edges: DataFrame | Graph,
    seed: int | Column = DEFAULT_SEED,
    priorities: DataFrame | None = None,
) -> DataFrame:
    """Compute the result of the sequential (one pivot at a time) algorithm, as rows of (id, cluster_id).

    Its expected cost is within three times the optimum (Ailon, Charikar and Newman, 2008). Parallel
    rounds find the same pivots, but assign a vertex to a pivot from the earliest round. This function
    assigns it to the earliest of all its neighbouring pivots in vertex order.
    """
    graph = Graph.of(edges).saved()
    parallel_clustering = pivot_cluster(
        graph, seed=seed, priorities=priorities, max_rounds=None
    )
    pivots = parallel_clustering.filter("id = cluster_id").select(*graph.by, "id")
    claims = pivot_claims(graph, broadcast_if_small(pivots, graph.n_vertices))
    return resolve_claims(claims, VertexOrder(seed, priorities), graph.by).drop(
        "n_claims"
    )


def round_summary(clustered: DataFrame) -> DataFrame:
    """Summarize convergence with per-round counts of `remaining` vertices, `pivots` and `assigned` vertices."""
    rounds = clustered.groupBy("round_no").agg(
        expr(f"{COUNT_PIVOTS} AS pivots"), expr("count(*) AS assigned")
    )
    # The unpartitioned window has only one row per round. Vertices with a null round count as remaining in every round.
    remaining_sql = (
        "sum(assigned) OVER (ORDER BY round_no DESC NULLS FIRST) AS remaining"
    )
    return rounds.selectExpr("round_no", remaining_sql, "pivots", "assigned").filter(
        "round_no IS NOT NULL"
    )


def build_live_graph(
    graph: Graph, order: VertexOrder, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the initial live graph. `turned` flags edges that are reversed relative to their direction in `graph`."""
    return union_by_name(
        [
            order.orient(graph.edges, [*graph.by, *keep]).drop("tied"),
            as_self_loops(graph.vertices, graph.by),
        ]
    )


def compute_pivot_claims(
    live: DataFrame, max_vertices: int, by: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Return the claims of a live graph's pivots, as rows of (pivot_id, id) plus the columns in `keep`."""
    pivot_flags = live.groupBy(*by, "dst").agg(expr("bool_and(src = dst) AS is_pivot"))
    pivots = broadcast_if_small(pivot_flags.filter("is_pivot"), max_vertices)
    outgoing_edges = join_skewed(live, pivots, {"src": "dst"}, "left_semi", by)
    return outgoing_edges.selectExpr(*by, "src AS pivot_id", "dst AS id", *keep)


def run_unfiltered_round(
    live: DataFrame, max_vertices: int, order: VertexOrder
) -> DataFrame:
    """Run one round on a live graph without a cohesion filter, returning (id, cluster_id) for the assigned vertices."""
    return resolve_claims(compute_pivot_claims(live, max_vertices), order).drop(
        "n_claims"
    )


def with_round_number(assigned: DataFrame, round_no: int | None) -> DataFrame:
    """Add a `round_no` column with the round in which the rows were assigned."""
    return assigned.withColumn("round_no", lit(round_no).cast("bigint"))


def log_round(round_no: int, remaining: int, pivots: int, assigned: int) -> None:
    """Log the progress of one round."""
    log.info(
        "round %d: %d vertices remaining, %d pivots, %d assigned",
        round_no,
        remaining,
        pivots,
        assigned,
    )


def _start_loop(
    graph: Graph,
    order: VertexOrder,
    cohesion: CohesionRule | None,
    max_rounds: int | None,
) -> "_PivotLoop":
    """Run the sharded rounds, if any, and return a loop initialized with the remaining graph."""
    runs = None if cohesion is None else cohesion.runs
    clustered, n_rounds = [], 0
    with temporary_snapshots() as keep:
        if (
            order.priorities is None
            and not (graph.by and runs)
            and (graph := graph.partitioned()).sharded
        ):
            rounds = ShardedRounds(graph.sharded, graph.copies, order.seed, cohesion)
            remaining = graph.n_vertices * (len(runs) if runs else 1)
            min_remaining = MIN_SHARDED_SHARE * remaining
            while (
                remaining > min_remaining
                and n_rounds != max_rounds
                and (round_counts := rounds.play())
            ):
                n_rounds, (pivots, assigned) = n_rounds + 1, round_counts
                log_round(n_rounds, remaining, pivots, assigned)
                remaining -= assigned
            if n_rounds:
                clustered.append(keep(snapshot(rounds.clustered())).df)
                graph = Graph.from_loops(
                    rounds.rest(), [runs.name] if runs else graph.by
                )
                cohesion = cohesion and replace(cohesion, runs=None)
        loop = _PivotLoop(graph, order, cohesion, clustered, n_rounds)
        keep(loop.storage)
    return loop


class _PivotLoop:
    """State of an in-progress clustering: the live graph and the assignments from completed rounds.

    All runs of a cohesion rule have the same first-round pivots and bonds. Computing these is the most
    expensive step, so the runs share one graph until then, and only afterwards is it replicated per run.
    """

    def __init__(
        self,
        graph: Graph,
        order: VertexOrder,
        cohesion: CohesionRule | None,
        rounds: list[DataFrame],
        n_rounds: int,
    ):
        self._by = graph.by
        self._order = order
        self._cohesion = cohesion
        self._unbranched = None if cohesion is None else cohesion.runs
        with temporary_snapshots() as keep:
            initial_graph, extra_cols = (
                (graph, [])
                if cohesion is None
                else (with_hub_ends(graph), ["hub_ends"])
            )
            self._live = keep(
                snapshot(
                    build_live_graph(initial_graph, order, extra_cols),
                    initial_graph.size,
                    vertices=expr(COUNT_VERTICES),
                )
            )
        self.remaining: int = self._live.measures["vertices"]
        self.rounds, self.n_rounds = rounds, n_rounds

    @property
    def storage(self) -> Snapshot:
        return self._live

    def play_round(self) -> None:
        """Cluster the next pivots with the neighbours they accept, and remove them from the live graph."""
        if self._live.rows == self.remaining:
            # Only self-loops remain, so every vertex is a pivot.
            self._record(
                self._each_alone(), pivots=self.remaining, assigned=self.remaining
            )
            return
        with temporary_snapshots() as keep:
            accepted = self._accepted_claims()
            resolved = resolve_claims(accepted, self._order, self._by).drop("n_claims")
            assigned = keep(
                snapshot(resolved, self._live.rows, pivots=expr(COUNT_PIVOTS))
            )
        self._record(assigned.df, assigned.measures["pivots"], assigned.rows)
        if self.remaining:
            newly_assigned = broadcast_if_small(assigned.df, assigned.rows)
            self._live = self._live.replaced_by(
                subgraph_without(self._live.df, newly_assigned, self._by)
            )
        else:
            self._live.discard()

    def result(self) -> DataFrame:
        """Return all assignments so far, plus each remaining vertex as a singleton with a null `round_no`."""
        is_complete = self.rounds and not self.remaining
        clustered = union_by_name(
            self.rounds
            if is_complete
            else [*self.rounds, with_round_number(self._each_alone(), None)]
        )
        return (
            clustered
            if self._unbranched is None
            else self._unbranched.repeat(clustered)
        )

    def _accepted_claims(self) -> DataFrame:
        if self._cohesion is None:
            return compute_pivot_claims(self._live.df, self.remaining, self._by)
        # A degree-oriented edge with one hub endpoint points to the hub, so a reversed edge has the hub as its source.
        by_hub_sql = "hub_ends + int(turned) >= 2 AS by_hub"
        claims = compute_pivot_claims(
            self._live.df, self.remaining, self._by, [by_hub_sql]
        )
        endpoint_exprs = "if(turned, dst, src) AS src", "if(turned, src, dst) AS dst"
        degree_oriented_edges = self._live.df.filter("src <> dst").selectExpr(
            *self._by, *endpoint_exprs
        )
        neighborhoods = Neighborhoods.of(
            claims, degree_oriented_edges, self._live.rows, self._by, "by_hub"
        )
        accepted = neighborhoods.surviving_claims(self._cohesion, self.n_rounds + 1)
        if self._unbranched is not None:
            self._branch()
        return accepted

    def _branch(self) -> None:
        """Replicate the live graph for each run. From then on, the cohesion rule reads the run column from the rows."""
        runs, self._unbranched = self._unbranched, None
        self._by, self._cohesion = (*self._by, runs.name), replace(
            self._cohesion, runs=None
        )
        self._live = replace(
            self._live, df=runs.repeat(self._live.df), rows=self._live.rows * len(runs)
        )
        self.remaining *= len(runs)

    def _record(self, rows: DataFrame, pivots: int, assigned: int) -> None:
        self.n_rounds += 1
        log_round(self.n_rounds, self.remaining, pivots, assigned)
        self.rounds.append(with_round_number(rows, self.n_rounds))
        self.remaining -= assigned

    def _each_alone(self) -> DataFrame:
        return self._live.df.filter("src = dst").selectExpr(
            *self._by, "src AS id", "src AS cluster_id"
        )
