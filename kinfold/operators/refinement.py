"""Local search: move single vertices into neighbouring clusters where that lowers disagreements.

A move's `delta` is the change in disagreements if only that vertex moves. Edges with an unassigned endpoint
are ignored. See `pricing` for how deltas are computed, and `search` for how the steps are executed.
"""

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from kinfold.operators.edges import adjacency, remove_vertices, vertices
from kinfold.operators.graph import Graph
from kinfold.operators.labels import with_cluster_size
from kinfold.operators.pricing import (
    build_adjacency_with_self_loops,
    compute_vertex_costs,
    aggregate_candidate_clusters,
)
from kinfold.operators.search import (
    MODES,
    SearchStep,
    apply_moves,
    independent_moves,
    local_search,
)
from kinfold.operators.sharded_graph import MAX_HUBS
from kinfold.operators.sharded_moves import ShardedLabels
from kinfold.plans.joins import broadcast_if_small, join_skewed
from kinfold.plans.literals import create_literal_table
from kinfold.plans.runs import Runs
from kinfold.plans.snapshots import snapshot, temporary_snapshots

__all__ = [
    "DEFAULT_STEPS",
    "MODES",
    "apply_moves",
    "best_moves",
    "independent_moves",
    "move_deltas",
    "neighbor_cluster_counts",
    "place_new_vertices",
    "refine",
    "refine_keep_best",
    "refinement_sweep",
]

log = logging.getLogger(__name__)

DEFAULT_STEPS = 10


def neighbor_cluster_counts(
    edges: DataFrame | Graph, assignment: DataFrame
) -> DataFrame:
    """Count each vertex's neighbours per adjacent cluster, as rows of (id, cluster_id, links)."""
    graph = Graph.of(edges)
    labels = assignment.select(*graph.by, "id", "cluster_id")
    neighbor_labels = join_skewed(
        adjacency(graph.edges, graph.by), labels, {"nbr": "id"}, by=graph.by
    )
    counts = neighbor_labels.groupBy(*graph.by, "id", "cluster_id").agg(
        expr("count(*) AS links")
    )
    return join_skewed(counts, labels, "id", "left_semi", graph.by)


def move_deltas(edges: DataFrame | Graph, assignment: DataFrame) -> DataFrame:
    """Return (id, from_cluster, to_cluster, delta) for each vertex and each adjacent cluster other than its own."""
    graph = Graph.of(edges).partitioned()
    if labels := ShardedLabels.of(graph, assignment):
        max_hubs = MAX_HUBS * len(graph.copies or [None])
        return labels.moves().unionByName(
            _compute_move_deltas(labels.hub_options(), graph.by, max_hubs)
        )
    candidates = _compute_costs_from_adjacency(
        build_adjacency_with_self_loops(graph.edges, assignment, graph.by),
        assignment,
        graph.by,
    )
    return _compute_move_deltas(snapshot(candidates.drop("links")).df, graph.by)


def best_moves(edges: DataFrame | Graph, assignment: DataFrame) -> DataFrame:
    """Return each vertex's lowest-delta move, if that delta is negative. Ties go to the lowest label."""
    graph = Graph.of(edges)
    moves = compute_vertex_costs(
        _compute_placement_costs(graph, assignment), graph.by
    ).filter("delta < 0")
    return moves.select(*graph.by, "id", "from_cluster", "to_cluster", "delta")


def refine(
    edges: DataFrame | Graph,
    assignment: DataFrame,
    max_iterations: int = DEFAULT_STEPS,
    mode: str = "synchronous",
) -> DataFrame:
    """Apply the best moves iteratively until none is left or `max_iterations` is reached.

    In "synchronous" mode all vertices move at once. This improves the most in a few steps, but neighbours can
    oscillate indefinitely or all join the same cluster, so the cost may rise. In "monotone" mode only the
    `independent_moves` are applied, and every step lowers the cost.
    """
    graph = Graph.of(edges)
    assignment = assignment.select(*graph.by, "id", "cluster_id")
    if not max_iterations:
        return assignment
    with temporary_snapshots() as keep:
        *_, last_step = _run_search_with_logging(
            graph, assignment, max_iterations, mode
        )
        for table in last_step.storage:
            keep(table)
    return last_step.after.df


def refinement_sweep(
    edges: DataFrame | Graph,
    assignment: DataFrame,
    max_iterations: int = 50,
    mode: str = "synchronous",
) -> DataFrame:
    """Trace `refine` as rows of (iteration, moved, disagreements, is_best), to help tune the number of steps.

    Iteration 0 is the input, and `is_best` marks the earliest iteration with the fewest disagreements.
    """
    with temporary_snapshots():
        steps = list(
            _run_search_with_logging(
                Graph.of(edges), assignment, max_iterations + 1, mode
            )
        )
    costs = [sum(step.costs_before) for step in steps]
    move_counts = [0, *(step.moved for step in steps)]
    best_iteration = costs.index(min(costs))
    trace = [
        (iteration, move_counts[iteration], cost, iteration == best_iteration)
        for iteration, cost in enumerate(costs)
    ]
    schema = "iteration bigint, moved bigint, disagreements bigint, is_best boolean"
    return create_literal_table(assignment.sparkSession, trace, schema)


def refine_keep_best(
    edges: DataFrame | Graph,
    assignment: DataFrame,
    max_iterations: int = 50,
    mode: str = "synchronous",
    runs: Runs | None = None,
) -> DataFrame:
    """Return the best clustering of any `refine` iteration, as rows of (id, cluster_id, iteration, disagreements).

    Iteration 0 is the input, so the result is never worse than the input. Ties go to the earliest iteration, and
    every iteration's cost is logged. For a `Graph.repeated`, pass its `runs` to get the best across all runs,
    with ties going to the first run.
    """
    best_step, best_iteration = None, None
    with temporary_snapshots() as keep:
        steps = _run_search_with_logging(
            Graph.of(edges), assignment, max_iterations + 1, mode, runs, keeps_best=True
        )
        for iteration, step in enumerate(steps):
            if best_step is None or step.standing < best_step.standing:
                best_step, best_iteration = step, iteration
        for table in best_step.storage:
            keep(table)
    cost, run = best_step.standing
    best_labels = (
        best_step.before.df
        if runs is None
        else best_step.before.df.filter(col(runs.name) == runs.values[run])
    )
    return best_labels.selectExpr(
        "*", f"{best_iteration}L AS iteration", f"{cost}L AS disagreements"
    )


def place_new_vertices(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Find the best existing cluster for each unassigned vertex, as rows of (id, cluster_id, delta).

    Each vertex is evaluated independently. If no cluster lowers the cost, `cluster_id` is null and `delta` is 0.
    """
    new_vertices = snapshot(remove_vertices(vertices(edges), assignment)).df
    # There are few new vertices, so filter to their edges before deduplicating.
    neighbors = join_skewed(
        adjacency(edges), new_vertices, "id", "left_semi"
    ).distinct()
    best_clusters = (
        _compute_costs_from_adjacency(neighbors, assignment)
        .filter("strain < 0")
        .groupBy("id")
        .agg(expr("min(struct(strain, cluster_id)) AS best"))
    )
    placements = new_vertices.join(best_clusters, "id", "left")
    return placements.selectExpr(
        "id", "best.cluster_id AS cluster_id", "coalesce(best.strain, 0) AS delta"
    )


def _compute_move_deltas(
    candidates: DataFrame, by: Sequence[str], max_vertices: int | None = None
) -> DataFrame:
    """Compute each move's delta: the vertex's cost in the target cluster minus its cost in the current one."""
    current_costs = candidates.filter("is_home").selectExpr(
        *by, "id", "cluster_id AS from_cluster", "strain AS at_home"
    )
    moves = join_skewed(
        candidates.filter("NOT is_home"),
        broadcast_if_small(current_costs, max_vertices),
        "id",
        by=by,
    )
    return moves.selectExpr(
        *by,
        "id",
        "from_cluster",
        "cluster_id AS to_cluster",
        "strain - at_home AS delta",
    )


def _compute_costs_from_adjacency(
    neighbors: DataFrame, assignment: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate distinct (id, nbr) rows to (id, cluster_id, links, is_home, strain) per vertex and adjacent cluster."""
    members = with_cluster_size(assignment.select(*by, "id", "cluster_id"), by)
    return aggregate_candidate_clusters(
        join_skewed(neighbors, members, {"nbr": "id"}, by=by), by
    )


def _compute_placement_costs(graph: Graph, assignment: DataFrame) -> DataFrame:
    """Compute each vertex's placement cost (`strain`) in its current cluster and in every adjacent cluster."""
    graph = graph.partitioned()
    if labels := ShardedLabels.of(graph, assignment):
        return labels.options()
    return _compute_costs_from_adjacency(
        build_adjacency_with_self_loops(graph.edges, assignment, graph.by),
        assignment,
        graph.by,
    )


def _run_search_with_logging(
    graph: Graph,
    assignment: DataFrame,
    max_steps: int,
    mode: str,
    runs: Runs | None = None,
    keeps_best: bool = False,
) -> Iterator[SearchStep]:
    run_names = (
        ["local search"]
        if runs is None
        else [f"{runs.name} {value}" for value in runs.values]
    )
    for iteration, step in enumerate(
        local_search(graph, assignment, max_steps, mode, runs, keeps_best)
    ):
        for name, cost in zip(run_names, step.costs_before, strict=True):
            log.info("%s, iteration %d: %d disagreements", name, iteration, cost)
        yield step
