"""Cohesion filter that keeps only the neighbours of a pivot that are well connected to its other neighbours.

Claims are rows of (pivot_id, id). A pivot's candidates are the vertices it claims other than itself, and
a *bond* is an edge between two candidates of the same pivot.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from kinfold.operators.edges import adjacency, edge_endpoints, induced_subgraph
from kinfold.operators.graph import Graph
from kinfold.operators.sharded_bonds import (
    compute_sharded_support,
    find_oversized_pivots,
)
from kinfold.plans.joins import broadcast_if_small, join_skewed, union_by_name
from kinfold.plans.runs import Runs
from kinfold.plans.snapshots import snapshot

DEFAULT_THRESHOLD_PCT = 50

# A pivot with up to this many candidates has at most half a million bonds, which fit in a single row.
MAX_CANDIDATES_IN_ROW = 1000

# SQL for the ids that remain after filtering `candidates`, an array of (id, peers), to convergence. Every pass but
# the last drops a candidate, so one `aggregate` step per candidate is enough; steps after convergence are no-ops.
_SURVIVORS_IN_ROW = """
    aggregate(
        candidates,
        struct(
            filter(candidates, c -> 100 * size(c.peers) >= first_pct * (size(candidates) - 1)) AS kept,
            size(candidates) AS judged),
        (s, step) -> if(size(s.kept) = s.judged, s, struct(
            filter(s.kept, c -> 100 * size(array_intersect(c.peers, s.kept.id)) >= later_pct * (size(s.kept) - 1))
                AS kept,
            size(s.kept) AS judged)),
        s -> s.kept.id)"""


@dataclass(frozen=True)
class CohesionRule:
    """Keep a candidate if it is adjacent to at least `threshold_pct` percent of its pivot's other candidates.

    All failing candidates are dropped at once, and a pivot's only candidate is always kept. With `until_stable`,
    the filter is reapplied to the remaining candidates until none fails. Either setting may be a column
    expression over a graph's `by` columns, `round_no`, and the `runs` column. With `runs`, every claim is
    evaluated once per run.
    """

    threshold_pct: int | Column = DEFAULT_THRESHOLD_PCT
    until_stable: bool | Column = False
    runs: Runs | None = None

    def __post_init__(self):
        if (
            not isinstance(self.threshold_pct, Column)
            and not 0 <= self.threshold_pct <= 100
        ):
            raise ValueError(
                f"threshold_pct must be between 0 and 100, got {self.threshold_pct}"
            )

    @property
    def run_columns(self) -> list[str]:
        """The run key column that `attach` adds, or an empty list if `runs` is not set."""
        return [] if self.runs is None else [self.runs.name]

    def attach(self, rows: DataFrame, round_no: int) -> DataFrame:
        """Add the thresholds for the first pass and for later passes as `first_pct` and `later_pct`."""
        if self.runs is not None:
            rows = self.runs.repeat(rows)
        later_pct = when(lit(self.until_stable), self.threshold_pct).otherwise(0)
        with_round = rows.withColumn("round_no", lit(round_no))
        return with_round.withColumns(
            {"first_pct": lit(self.threshold_pct), "later_pct": later_pct}
        )


def neighborhood_support(edges: DataFrame | Graph, claims: DataFrame) -> DataFrame:
    """Return each candidate's `links` to its pivot's other `candidates`, and their `ratio` (1.0 if there are none)."""
    support = _compute_support(Graph.of(edges), claims.filter("pivot_id <> id"))
    return support.withColumn(
        "ratio", expr("if(candidates = 1, 1D, links / (candidates - 1))")
    )


def cohesion_filter(
    edges: DataFrame | Graph,
    claims: DataFrame,
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return the claims that remain after one pass of the filter. A pivot's self-claim is always kept."""
    return _build_neighborhoods(edges, claims).surviving_claims(
        CohesionRule(threshold_pct)
    )


def cohesion_core(
    edges: DataFrame | Graph,
    claims: DataFrame,
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return the claims that remain after repeating the filter until it converges."""
    return _build_neighborhoods(edges, claims).surviving_claims(
        CohesionRule(threshold_pct, until_stable=True)
    )


def with_hub_ends(graph: Graph) -> Graph:
    """Return `Graph.uphill` with `hub_ends`, each edge's number of endpoints with too many neighbours for one row."""
    hub_flags = (
        f"int({endpoint}_degree > {MAX_CANDIDATES_IN_ROW})"
        for endpoint in ("src", "dst")
    )
    return graph.uphill(f"tinyint({' + '.join(hub_flags)}) AS hub_ends")


def _compute_support(graph: Graph, claims: DataFrame) -> DataFrame:
    """Compute support on the graph's shards where possible. Oversized pivots always fall back to joins."""
    if (
        graph.sharded is None
        or graph.by
        or {dtype for _, dtype in claims.select("pivot_id", "id").dtypes} != {"bigint"}
    ):
        return _build_neighborhoods(graph, claims).support()
    claims = snapshot(claims.select("pivot_id", "id"), graph.size).df
    oversized = snapshot(find_oversized_pivots(graph.sharded, claims))
    pivots = broadcast_if_small(oversized.df, oversized.rows)
    support = compute_sharded_support(
        graph.sharded,
        (
            join_skewed(claims, pivots, "pivot_id", "left_anti")
            if oversized.rows
            else claims
        ),
    )
    if support is None:
        return _build_neighborhoods(graph, claims).support()
    if not oversized.rows:
        return support
    return support.unionByName(
        _build_neighborhoods(
            graph, join_skewed(claims, pivots, "pivot_id", "left_semi")
        ).support()
    )


def _build_neighborhoods(
    edges: DataFrame | Graph, claims: DataFrame
) -> "Neighborhoods":
    graph = Graph.of(edges).uphill()
    return Neighborhoods.of(claims, graph.edges, graph.size, graph.by)


def _flag_non_self_claims(claims: DataFrame) -> DataFrame:
    """Add `on_other`, false for self-claims. Parquet supports predicate pushdown on a flag, but not on comparing ids."""
    return claims.withColumn("on_other", expr("pivot_id IS DISTINCT FROM id"))


@dataclass(frozen=True)
class Neighborhoods:
    """The claims of many pivots, flagged by `_flag_non_self_claims`, and their bonds as rows of (pivot_id, src, dst).

    `max_claims` is an upper bound on the total claim count. Unless `may_be_wide`, each pivot's candidates fit in a row.
    """

    claims: DataFrame
    bonds: DataFrame
    max_claims: int
    by: tuple[str, ...]
    may_be_wide: bool

    @classmethod
    def of(
        cls,
        claims: DataFrame,
        oriented_edges: DataFrame,
        graph_size: int,
        by: tuple[str, ...] = (),
        hub_predicate: str = "true",
    ) -> "Neighborhoods":
        """Find the bonds by joining the candidates to the oriented edges from `Graph.uphill`.

        `hub_predicate` must hold for every claim whose pivot has over `MAX_CANDIDATES_IN_ROW` neighbours. If few
        claims match it, counting the candidates per pivot can be skipped.
        """
        claims_snapshot = snapshot(
            _flag_non_self_claims(claims),
            graph_size,
            by_hubs=expr(f"count_if({hub_predicate})"),
        )
        claims = claims_snapshot.df.select(*by, "pivot_id", "id", "on_other")
        candidates = broadcast_if_small(
            claims.filter("on_other AND pivot_id <> id").drop("on_other"),
            claims_snapshot.rows,
        )
        out_edges = join_skewed(
            candidates.withColumnRenamed("id", "src"), oriented_edges, "src", by=by
        )
        bonds = join_skewed(
            out_edges.filter("dst <> pivot_id"),
            candidates,
            {"dst": "id"},
            "left_semi",
            [*by, "pivot_id"],
        )
        return cls(
            claims,
            bonds,
            claims_snapshot.rows,
            by,
            claims_snapshot.measures["by_hubs"] > MAX_CANDIDATES_IN_ROW,
        )

    def support(self) -> DataFrame:
        """Return one row of (pivot_id, id, links, candidates) per claim."""
        occurrences = self.claims.select(*self._pivot, "id").union(
            edge_endpoints(self.bonds, self._pivot)
        )
        link_counts = occurrences.groupBy(*self._pivot, "id").agg(
            expr("count(*) - 1 AS links")
        )
        joined = join_skewed(
            link_counts,
            broadcast_if_small(self._widths(), self.max_claims),
            self._pivot,
            "left",
        )
        return joined.withColumn(
            "candidates", expr("if(pivot_id = id, nvl(candidates, 0), candidates)")
        )

    def surviving_claims(self, rule: CohesionRule, round_no: int = 1) -> DataFrame:
        """Apply `rule` to all pivots and return the claims that pass.

        Iterating with joins costs a Spark job per pass, so each pivot's neighbourhood is aggregated into a
        single row and filtered there. Only pivots that are too large for one row fall back to joins.
        """
        if rule.until_stable is False:
            return self._one_pass(rule, round_no, "first_pct")
        if not self.may_be_wide:
            return self._peel_in_rows(rule, round_no)
        oversized = snapshot(
            self._widths().filter(f"candidates > {MAX_CANDIDATES_IN_ROW}"),
            self.max_claims,
        )
        if not oversized.rows:
            return self._peel_in_rows(rule, round_no)
        materialized = replace(self, bonds=snapshot(self.bonds).df)
        oversized_pivots = broadcast_if_small(oversized.df, oversized.rows)
        regular_claims = materialized._filtered(
            oversized_pivots, "left_anti"
        )._peel_in_rows(rule, round_no)
        oversized_claims = materialized._filtered(
            oversized_pivots, "left_semi"
        )._peel_by_joins(rule, round_no)
        return regular_claims.unionByName(oversized_claims)

    @property
    def _pivot(self) -> list[str]:
        """The key columns that identify a pivot."""
        return [*self.by, "pivot_id"]

    def _widths(self) -> DataFrame:
        """Count the `candidates` of each pivot that claims a vertex other than itself."""
        return (
            self.claims.filter("on_other")
            .groupBy(*self._pivot)
            .agg(expr("count_if(pivot_id <> id) AS candidates"))
        )

    def _filtered(self, pivots: DataFrame, how: str) -> "Neighborhoods":
        claims, bonds = (
            join_skewed(df, pivots, self._pivot, how)
            for df in (self.claims, self.bonds)
        )
        return replace(self, claims=claims, bonds=bonds)

    def _one_pass(self, rule: CohesionRule, round_no: int, threshold: str) -> DataFrame:
        keep_condition = (
            f"pivot_id = id OR 100 * links >= {threshold} * (candidates - 1)"
        )
        return (
            rule.attach(self.support(), round_no)
            .filter(keep_condition)
            .select(*rule.run_columns, *self._pivot, "id")
        )

    def _peel_in_rows(self, rule: CohesionRule, round_no: int) -> DataFrame:
        """Iterate the filter on one array per pivot, which holds each candidate and its adjacent `peers`."""
        aggregated = (
            union_by_name([self.claims, adjacency(self.bonds, self._pivot)])
            .repartition(*self._pivot)
            .groupBy(*self._pivot, "id")
            .agg(expr("collect_list(nbr) AS peers"))
            .groupBy(*self._pivot)
            .agg(
                expr("collect_list(id) FILTER (WHERE id = pivot_id) AS itself"),
                expr(
                    "collect_list(struct(id, peers)) FILTER (WHERE id <> pivot_id) AS candidates"
                ),
            )
        )
        retained_ids_sql = f"explode(concat(itself, {_SURVIVORS_IN_ROW})) AS id"
        return rule.attach(aggregated, round_no).selectExpr(
            *rule.run_columns, *self._pivot, retained_ids_sql
        )

    def _peel_by_joins(self, rule: CohesionRule, round_no: int) -> DataFrame:
        """Iterate the filter one distributed pass at a time, which supports neighbourhoods of any size."""
        if rule.runs is not None:
            claims = rule.runs.repeat(self.claims)
            bonds = rule.runs.repeat(self.bonds)
            replicated = replace(
                self, claims=claims, bonds=bonds, by=(rule.runs.name, *self.by)
            )
            return replicated._peel_by_joins(replace(rule, runs=None), round_no)
        retained = snapshot(self.claims)
        bonds = snapshot(self.bonds)
        threshold = "first_pct"
        while True:
            current = replace(
                self,
                claims=_flag_non_self_claims(retained.df),
                bonds=bonds.df,
                max_claims=retained.rows,
            )
            retained = snapshot(
                current._one_pass(rule, round_no, threshold),
                candidates=expr("count_if(pivot_id <> id)"),
            )
            if (
                retained.rows == current.max_claims
                or not retained.measures["candidates"]
            ):
                return retained.df
            previous_bonds = bonds
            bonds = snapshot(
                induced_subgraph(bonds.df, retained.df, self._pivot),
                bonds.rows + retained.rows,
            )
            previous_bonds.discard()
            threshold = "later_pct"
