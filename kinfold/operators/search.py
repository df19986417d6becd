"""Local search execution, choosing the cheapest strategy for each step based on how many vertices move.

While many vertices move, each step is a full pass over the graph. Near convergence, the link counts of one step
are cached, and later steps are computed incrementally from that cache and the edges of the vertices that have
moved since. The total cost is updated incrementally as well.

A synchronous search rarely converges: a hub's neighbours, for example, can oscillate between two clusters forever.
It does return to nearly the same clustering every other step, so the counts of two steps are cached and each new
step starts from the closer one. The costs of a vertex that only oscillates are then never recomputed.

All of this is implemented with joins. A sharded graph runs every step on its shards instead (`sharded_moves`).
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from kinfold.functions.counting import total
from kinfold.operators.graph import Graph
from kinfold.operators.pricing import LabelSubscribers, LinkCounts, compute_vertex_costs
from kinfold.operators.sharded_moves import ShardedLabels
from kinfold.plans.joins import union_by_name
from kinfold.plans.runs import Runs
from kinfold.plans.snapshots import Snapshot, snapshot, temporary_snapshots

MODES = ("synchronous", "monotone")

# On a small graph, this many synchronous steps are chained into one query plan.
STEPS_PER_SAVE = 5
# Link counts are cached once at most `CALM_SHARE` of the vertices move, if enough steps remain to amortize the write.
# They are stale once more than `STRAYED_SHARE` of the vertices have a different label than when they were cached.
CALM_SHARE, STRAYED_SHARE = 0.01, 0.05
MIN_STEPS_LEFT = 6
# From this size on, a second cache pays off too, so a vertex with the same label as two steps ago counts as stable.
MIN_CONTACTS_TO_COUNT_TWICE = 4_000_000
# Number of previous steps checked for a repeated clustering (cycle detection).
LONGEST_CYCLE = 4
# On a sharded graph, the clustering after this many steps becomes the baseline for later steps, if enough remain.
STEPS_BEFORE_ANCHOR = 2

_COUNTED = ("first_counted", "last_counted")


@dataclass(frozen=True, eq=False)
class SearchStep:
    """One search step, with each run's cost before it. `before` and `after` are backed by the `storage` snapshots.

    `fingerprint` is a hash of `after`.
    """

    costs_before: Sequence[int]
    moved: int
    before: "Labels | ShardedLabels"
    after: "Labels | ShardedLabels"
    fingerprint: int

    @property
    def storage(self) -> list[Snapshot]:
        return [*self.before.storage, *self.after.storage]

    @property
    def standing(self) -> tuple[int, int]:
        """The lowest cost before the step, and the index of the first run with that cost."""
        return min((cost, run) for run, cost in enumerate(self.costs_before))


@dataclass(frozen=True, eq=False)
class Labels:
    """A clustering stored in one `column` of a snapshot. Vertices missing from it fall back to `beneath`."""

    table: Snapshot
    column: str
    by: Sequence[str]
    beneath: "Labels | None" = None

    @property
    def df(self) -> DataFrame:
        """The assignment, as rows of (id, cluster_id)."""
        labels = self.table.df.selectExpr(
            *self.by, "id", f"{self.column} AS cluster_id"
        )
        if self.beneath is None:
            return labels
        return apply_moves(
            self.beneath.df,
            labels.withColumnRenamed("cluster_id", "to_cluster"),
            self.by,
        )

    @property
    def storage(self) -> list[Snapshot]:
        return [self.table, *(self.beneath.storage if self.beneath else ())]


def independent_moves(moves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the moves with the lowest (delta, id) among all moves involving their source or target cluster.

    No two selected moves share a cluster, so together they change the cost by exactly the sum of their deltas.
    """
    cluster_moves = moves.selectExpr(
        *by,
        "explode(array(from_cluster, to_cluster)) AS cluster",
        "struct(delta, id, to_cluster) AS move",
    )
    best_per_cluster = (
        cluster_moves.groupBy(*by, "cluster")
        .agg(expr("min(move) AS move"))
        .select(*by, "move.*")
    )
    return (
        best_per_cluster.groupBy(*by, "id", "to_cluster", "delta")
        .count()
        .filter("count = 2")
        .drop("count")
    )


def apply_moves(
    assignment: DataFrame, moves: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Apply at most one move per vertex, all at once. The other vertices keep their label."""
    joined = assignment.join(moves.select(*by, "id", "to_cluster"), [*by, "id"], "left")
    return joined.withColumn("cluster_id", coalesce("to_cluster", "cluster_id")).drop(
        "to_cluster"
    )


def local_search(
    graph: Graph,
    assignment: DataFrame,
    max_steps: int,
    mode: str,
    runs: Runs | None = None,
    keeps_best: bool = False,
) -> Iterator[SearchStep]:
    """Yield up to `max_steps` steps, stopping after one with no moves. A cycle is replayed without running Spark.

    Only the latest few steps stay readable, plus, with `keeps_best`, the earliest step with the best `standing`.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    graph = graph.partitioned()
    if runs in (None, graph.copies) and (labels := ShardedLabels.of(graph, assignment)):
        search = _ShardedSearchState(labels, max_steps, mode, runs)
    else:
        search = _SearchState(graph, assignment, max_steps, mode, runs)
    recent, best, stored = deque(maxlen=LONGEST_CYCLE), [], {}
    for step_number, step in enumerate(search.steps(), start=1):
        yield step
        if not step.moved or step_number == max_steps:
            return
        for index, earlier in enumerate(recent):
            # Yielding steps that are already computed is cheaper than confirming a cycle.
            if search.steps_left == max_steps - step_number and _has_same_assignment(
                earlier, step
            ):
                yield from islice(
                    cycle([*islice(recent, index + 1, None), step]),
                    max_steps - step_number,
                )
                return
        recent.append(step)
        if keeps_best:
            best = [min([*best, step], key=lambda candidate: candidate.standing)]
        needed = {
            id(table): table
            for retained_step in (*recent, *best)
            for table in retained_step.storage
        }
        for stale_id in stored.keys() - needed.keys():
            stored[stale_id].discard()
        stored = needed


def _has_same_assignment(earlier: SearchStep, later: SearchStep) -> bool:
    if later.fingerprint != earlier.fingerprint:
        return False
    if isinstance(later.after, ShardedLabels):
        return later.after.equals(earlier.after)
    labels = later.after.df
    return labels.join(earlier.after.df, labels.columns, "left_anti").isEmpty()


class _ShardedSearchState:
    """State of a local search on a sharded graph."""

    def __init__(
        self, labels: ShardedLabels, max_steps: int, mode: str, runs: Runs | None
    ):
        self.steps_left = max_steps
        self._labels = labels
        self._mode = mode
        self._runs = runs

    def steps(self) -> Iterator[SearchStep]:
        """Lazily compute and yield the remaining steps."""
        for steps_taken in range(self.steps_left):
            if steps_taken == STEPS_BEFORE_ANCHOR and self.steps_left >= MIN_STEPS_LEFT:
                self._labels = self._labels.anchored()
            before, self._labels = self._labels, self._labels.after_step(
                self._mode == "monotone"
            )
            self.steps_left -= 1
            measures = self._labels.table.measures
            costs = [
                endpoint_count // 2
                for endpoint_count in (
                    measures["ends"] if self._runs else [sum(measures["ends"])]
                )
            ]
            yield SearchStep(
                costs,
                sum(measures["moved"]),
                before,
                self._labels,
                hash(tuple(measures["fingerprint"])),
            )


class _SearchState:
    """State of a join-based local search. Its snapshots store a vertex's label before a step as `from_cluster`."""

    def __init__(
        self,
        graph: Graph,
        assignment: DataFrame,
        max_steps: int,
        mode: str,
        runs: Runs | None,
    ):
        self.steps_left = max_steps
        self._mode = mode
        self._by = graph.by
        self._in_run = (
            [lit(True)]
            if runs is None
            else [col(runs.name) == value for value in runs.values]
        )
        initial_labels = assignment.selectExpr(
            *graph.by, "id", "cluster_id AS from_cluster", "cluster_id"
        ).dropna()
        self._labels = Labels(
            snapshot(initial_labels, graph.size), "cluster_id", graph.by
        )
        self._n_vertices = self._labels.table.rows
        edges = (
            snapshot(graph.edges)
            if graph.n_edges is None
            else Snapshot(graph.edges, graph.n_edges)
        )
        self._audiences = LabelSubscribers(
            edges.df, edges.rows, self._labels.table, graph.by
        )
        edges.discard()

    def steps(self) -> Iterator[SearchStep]:
        """Lazily compute and yield the remaining steps."""
        while self.steps_left:
            full_passes = self._passes()
            yield from full_passes
            n_unstable = full_passes[-1].moved
            if self._audiences.n_contacts >= MIN_CONTACTS_TO_COUNT_TWICE:
                n_unstable = min(n_unstable, self._labels.table.measures["unsettled"])
            is_stable = n_unstable <= CALM_SHARE * self._n_vertices
            if (
                is_stable
                and self.steps_left >= MIN_STEPS_LEFT
                and not self._audiences.is_small
            ):
                yield from self._revisions(full_passes[-1].fingerprint)

    def _passes(self) -> list[SearchStep]:
        """Run the next batch of full passes, carrying each step's labels and costs as columns into one snapshot."""
        by = self._by
        can_chain = self._audiences.is_small and self._mode == "synchronous"
        n_steps = min(STEPS_PER_SAVE if can_chain else 1, self.steps_left)
        if self._labels.beneath is None:
            state = self._labels.table.df.selectExpr(
                *by, "id", "cluster_id", "from_cluster AS earlier"
            )
        else:
            state = self._labels.df.selectExpr("*", "cluster_id AS earlier")
        label_cols = [
            "earlier",
            *(f"label_{index}" for index in range(n_steps - 1)),
            "from_cluster",
            "cluster_id",
        ]
        cost_cols = [
            *(f"cost_{index}" for index in range(n_steps - 1)),
            "disagreements",
        ]

        measures = {"unsettled": expr(f"count_if(cluster_id <> {label_cols[-3]})")}
        with temporary_snapshots() as keep:
            for index, cost_col in enumerate(cost_cols):
                passthrough_cols, (before, after) = (
                    label_cols[: index + 1] + cost_cols[:index],
                    label_cols[index + 1 : index + 3],
                )
                state = compute_vertex_costs(
                    self._audiences.options(state, passthrough_cols),
                    by,
                    passthrough_cols,
                )
                if after != "cluster_id":
                    aliases = (
                        f"from_cluster AS {before}",
                        f"disagreements AS {cost_col}",
                        "to_cluster AS cluster_id",
                    )
                    state = state.selectExpr(*by, "id", *passthrough_cols, *aliases)
                measures |= self._sums(cost_col) | {
                    f"moved_{index}": expr(f"count_if({before} <> {after})"),
                    f"fingerprint_{index}": self._fingerprint(after),
                }
            saved = keep(self._move(state, self._audiences.n_contacts, measures))

        self.steps_left -= n_steps
        self._labels = Labels(saved, "cluster_id", by)
        return [
            SearchStep(
                [
                    endpoint_count // 2
                    for endpoint_count in self._per_run(saved.measures, cost_col)
                ],
                saved.measures[f"moved_{index}"],
                Labels(saved, label_cols[index + 1], by),
                Labels(saved, label_cols[index + 2], by),
                saved.measures[f"fingerprint_{index}"],
            )
            for index, cost_col in enumerate(cost_cols)
        ]

    def _revisions(self, fingerprint: int) -> Iterator[SearchStep]:
        """Yield incremental steps from cached link counts, until the clustering drifts too far from them.

        The changelog lists only the vertices that have moved since the first counts were cached, with their labels
        at the time each cache was built. `fingerprint` is the hash of the current clustering.
        """
        by, base_labels, caches, drift = self._by, self._labels, {}, {}
        changelog = base_labels.df.limit(0)
        measures = self._sums("rise") | {
            "moved": expr("count_if(cluster_id <> from_cluster)"),
            "fingerprint": self._fingerprint("cluster_id").bitwiseXOR(
                self._fingerprint(_COUNTED[0])
            ),
            **{name: expr(f"count_if(cluster_id <> {name})") for name in _COUNTED},
        }
        while self.steps_left:
            if all(
                n_changed > STRAYED_SHARE * self._n_vertices
                for n_changed in drift.values()
            ):
                if not (free_slots := _COUNTED[len(caches) :]):
                    break
                caches[free_slots[0]] = LinkCounts(
                    self._audiences, self._labels.df, **self._sums("disagreements")
                )
                changelog, drift[free_slots[0]] = (
                    changelog.withColumns(dict.fromkeys(free_slots, col("cluster_id"))),
                    0,
                )
            closest = min(drift, key=drift.get)
            with temporary_snapshots() as keep:
                saved = keep(
                    self._move(
                        self._revised(
                            caches[closest], changelog, closest, drift[closest]
                        ),
                        None,
                        measures,
                    )
                )

            self.steps_left -= 1
            self._labels = Labels(saved, "cluster_id", by, base_labels)
            drift = {name: saved.measures[name] for name in caches}
            has_moved = " OR ".join(f"cluster_id <> {name}" for name in _COUNTED)
            changelog = saved.df.filter(has_moved).select(
                *by, "id", "cluster_id", *_COUNTED
            )
            cached_totals = self._per_run(caches[closest].measures, "disagreements")
            increments = self._per_run(saved.measures, "rise")
            yield SearchStep(
                [
                    (endpoint_count + increment) // 2
                    for endpoint_count, increment in zip(
                        cached_totals, increments, strict=True
                    )
                ],
                saved.measures["moved"],
                Labels(saved, "from_cluster", by, base_labels),
                self._labels,
                fingerprint ^ saved.measures["fingerprint"],
            )
        for counts in caches.values():
            counts.discard()

    def _revised(
        self,
        counts: LinkCounts,
        changelog: DataFrame,
        cached_label_col: str,
        n_changed: int,
    ) -> DataFrame:
        """Merge the changelog with cached and recomputed best moves. A recomputed move overrides the cached one."""
        vertex_key = [*self._by, "id"]
        move_template = "struct({} AS is_new, from_cluster, to_cluster, delta) AS wish"
        parts = [
            changelog,
            counts.wishes.df.selectExpr(
                *vertex_key, move_template.format("false"), "0L AS rise"
            ),
        ]
        if n_changed:
            moved = changelog.filter(
                f"cluster_id <> {cached_label_col}"
            ).withColumnRenamed(cached_label_col, "old_label")
            parts.append(
                counts.reprice(moved, n_changed).selectExpr(
                    *vertex_key, move_template.format("true"), "rise"
                )
            )
        label = "coalesce(max(cluster_id), max(wish).from_cluster)"
        return (
            union_by_name(parts)
            .groupBy(*vertex_key)
            .agg(
                expr(f"{label} AS from_cluster"),
                expr("coalesce(max(wish).to_cluster, max(cluster_id)) AS to_cluster"),
                expr("max(wish).delta AS delta"),
                expr("sum(rise) AS rise"),
                *(
                    expr(f"coalesce(max({name}), {label}) AS {name}")
                    for name in _COUNTED
                ),
            )
        )

    def _move(
        self,
        vertex_costs: DataFrame,
        input_rows: int | None,
        measures: dict[str, Column],
    ) -> Snapshot:
        """Apply the moves that the mode allows and snapshot the result, with the new label in `cluster_id`."""
        if self._mode == "synchronous":
            moved = vertex_costs.withColumnRenamed("to_cluster", "cluster_id").drop(
                "least_strain", "delta"
            )
            return snapshot(moved, input_rows, **measures)
        saved = snapshot(vertex_costs, input_rows)
        allowed_moves = independent_moves(saved.df.filter("delta < 0"), self._by)
        current_labels = saved.df.withColumn("cluster_id", col("from_cluster")).drop(
            "to_cluster", "least_strain", "delta"
        )
        return saved.replaced_by(
            apply_moves(current_labels, allowed_moves, self._by), **measures
        )

    def _sums(self, column: str) -> dict[str, Column]:
        return {
            f"{column}_in_{run}": total(when(condition, col(column)))
            for run, condition in enumerate(self._in_run)
        }

    def _per_run(self, measures: dict[str, int], column: str) -> list[int]:
        return [measures[f"{column}_in_{run}"] for run in range(len(self._in_run))]

    def _fingerprint(self, label: str) -> Column:
        return expr(
            f"coalesce(bit_xor(xxhash64({', '.join([*self._by, 'id'])}, {label})), 0)"
        )
