"""Initial rounds of pivot clustering on a `ShardedGraph`, shuffling claims and flags instead of full priorities.

All runs share a single copy of the edges. A round is aborted if a hub would be a pivot or the cohesion filter would
overload a shard. The caller then falls back to joins for the remaining rounds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from kinfold.functions.arrays import least
from kinfold.functions.priority import seeded_priorities
from kinfold.operators.cohesion import CohesionRule
from kinfold.operators.sharded_bonds import (
    answer_for_bonds,
    request_candidate_edges,
    find_candidate_edges,
    tell_n_above,
)
from kinfold.operators.sharded_graph import (
    MAX_PAIRS_PER_SHARD,
    ROUTING_COLUMNS,
    ShardedGraph,
    count_owned_vertices,
    publish_vertex_values,
)
from kinfold.plans.runs import Runs
from kinfold.plans.shards import Shard, filter_blocks_by_columns

_ELECTION_COLUMNS = ("is_live", "beaten_hubs", "is_claim", "is_pivot")


class ShardedRounds:
    """Run pivot rounds in a seeded vertex order, for either the `copies` of a graph or the runs of a cohesion rule."""

    def __init__(
        self,
        graph: ShardedGraph,
        copies: Runs | None,
        seed: int | Column,
        cohesion: CohesionRule | None,
    ):
        self._cohesion, self._rounds = cohesion, []
        self._ordered = replace(graph.shards, runs=copies)
        self._shards = replace(
            graph.shards, runs=copies or (cohesion and cohesion.runs)
        )
        single_row_df = graph.shards.resident.df.sparkSession.range(
            1, numPartitions=1
        ).drop("id")
        self._per_copy = (
            single_row_df if copies is None else copies.repeat(single_row_df)
        )
        seeds = [
            seed_str
            for (seed_str,) in self._per_copy.select(lit(seed).cast("string")).collect()
        ]
        self._seeds = seeds if copies else seeds * len(self._shards.runs or [None])
        priorities_df = self._ordered.reading("ids", *ROUTING_COLUMNS).apply(
            partial(_generate_priorities, self._seeds)
        )
        edge_order_df = self._ordered.apply(
            partial(_store_edge_order, self._seeds, cohesion is not None), priorities_df
        )
        self._order = self._ordered.save(edge_order_df).df

    def play(self) -> tuple[int, int] | None:
        """Run one round and return its pivot and assigned vertex counts, or None if the round is aborted."""
        # In the first round, all runs of a cohesion rule share the same pivots and candidate edges.
        shards = self._shards if self._rounds else self._ordered
        state = filter_blocks_by_columns(self._order, "trails", "n_above"), self._live
        if self._cohesion is None:
            claims_df = shards.apply(
                partial(_send_unfiltered_claims, self._seeds), *state
            )
        else:
            thresholds = self._thresholds()
            filters = thresholds[:, 0] != 0 if shards.runs else [thresholds[:, 0].any()]
            responses_df = shards.apply(
                _answer_edge_requests,
                shards.apply(partial(_elect_and_request_edges, filters), *state),
            )
            claims_df = self._shards.apply(
                partial(_send_cohesive_claims, self._seeds, thresholds), responses_df
            )
        resolve_claims = partial(
            _resolve_shard_claims, self._seeds, len(self._rounds) + 1
        )
        resolved_df = self._shards.reading("ids", "is_hub", *ROUTING_COLUMNS).apply(
            resolve_claims, claims_df
        )
        round_snapshot = self._shards.save(
            resolved_df, "pivots", "assigned", "declined"
        )
        if any(round_snapshot.measures["declined"]):
            return None
        self._rounds.append(round_snapshot.df)
        return sum(round_snapshot.measures["pivots"]), sum(
            round_snapshot.measures["assigned"]
        )

    def clustered(self) -> DataFrame:
        """Return (id, cluster_id, round_no) rows for all completed rounds."""
        assignment_dfs = (
            filter_blocks_by_columns(round_df, "taken") for round_df in self._rounds
        )
        return self._shards.reading("ids").rows(
            _emit_clustered_rows,
            "id bigint, cluster_id bigint, round_no bigint",
            *assignment_dfs
        )

    def rest(self) -> DataFrame:
        """Return the (src, dst) edges between unclustered vertices, plus a self-loop for each such vertex."""
        return self._shards.rows(
            _emit_remaining_edges, "src bigint, dst bigint", self._live
        )

    @property
    def _live(self) -> DataFrame:
        """The blocks that flag whether each vertex known to a shard is still unclustered."""
        return filter_blocks_by_columns(
            self._rounds[-1] if self._rounds else self._order, "is_live"
        )

    def _thresholds(self) -> np.ndarray:
        """Return each run's cohesion thresholds, as percentages, for the first pass and for later passes."""
        runs_df = self._cohesion.attach(self._per_copy, len(self._rounds) + 1)
        return np.array(runs_df.select("first_pct", "later_pct").collect(), float)


def _generate_priorities(seeds: Sequence[str], shard: Shard) -> None:
    """Hash the owned vertices and publish the top 8 of the 60 priority bits, enough to order nearly all edges."""
    priorities = seeded_priorities(
        shard["ids"][: count_owned_vertices(shard)], seeds[shard.run or 0]
    )
    publish_vertex_values(shard, lead=(priorities >> 52).astype(np.uint8))


def _store_edge_order(seeds: Sequence[str], is_filtered: bool, shard: Shard) -> None:
    """Store the vertex order as one `trails` bit per adjacency entry, set if the vertex comes after its neighbour."""
    ids = shard["ids"]
    ends = shard["ends"]
    nbrs = shard["nbrs"]
    end_prefix = shard["lead"][ends]
    nbr_prefix = shard["lead"][nbrs]
    is_after_nbr = end_prefix > nbr_prefix
    tied_idx = np.flatnonzero(end_prefix == nbr_prefix)
    end_ids = ids[ends[tied_idx]]
    nbr_ids = ids[nbrs[tied_idx]]
    seed = seeds[shard.run or 0]
    priority_diff = seeded_priorities(end_ids, seed) - seeded_priorities(nbr_ids, seed)
    is_after_nbr[tied_idx] = np.where(
        priority_diff == 0, end_ids > nbr_ids, priority_diff > 0
    )
    shard.keep(trails=np.packbits(is_after_nbr), is_live=np.ones(len(ids), bool))
    if is_filtered:
        tell_n_above(shard)


def _get_active_mask(shard: Shard) -> np.ndarray:
    return shard["is_live"].astype(bool, copy=False)


def _get_active_edge_indices(shard: Shard) -> np.ndarray:
    """Return the indices of the adjacency entries whose endpoints are both unclustered."""
    is_active = _get_active_mask(shard)
    edge_idx = np.flatnonzero(is_active[shard["ends"]])
    return edge_idx.compress(is_active[shard["nbrs"][edge_idx]])


def _elect_pivots(shard: Shard) -> dict[str, np.ndarray]:
    """Find the pivots among the shard's owned vertices, assuming that no hub is a pivot."""
    is_active = _get_active_mask(shard)
    edge_idx = _get_active_edge_indices(shard)
    ends = shard["ends"][edge_idx]
    nbrs = shard["nbrs"][edge_idx]
    is_eliminated = ~is_active
    is_claim = np.zeros(len(shard["ends"]), bool)
    is_eliminated[np.where(np.unpackbits(shard["trails"])[edge_idx], ends, nbrs)] = True
    is_pivot = ~(is_eliminated | shard["is_hub"])[: count_owned_vertices(shard)]
    is_claim[edge_idx] = is_pivot[ends]
    column_values = (
        is_active,
        np.flatnonzero(is_eliminated & shard["is_hub"]),
        is_claim,
        is_pivot,
    )
    return dict(zip(_ELECTION_COLUMNS, column_values, strict=True))


def _find_earliest_claims(
    claimed: np.ndarray, pivot_ids: np.ndarray, seed: str
) -> np.ndarray:
    """Return the index of the earliest claim on each vertex, computing priorities only for conflicting claims."""
    conflict_idx = np.flatnonzero(np.bincount(claimed)[claimed] > 1)
    priorities = np.zeros(len(claimed), np.int64)
    unique_pivot_ids, inverse_idx = np.unique(
        pivot_ids[conflict_idx], return_inverse=True
    )
    priorities[conflict_idx] = seeded_priorities(unique_pivot_ids, seed)[inverse_idx]
    return least(claimed, priorities, pivot_ids)


def _send_claims(
    seeds: Sequence[str], shard: Shard, election: Mapping[str, np.ndarray]
) -> None:
    """Send each vertex's earliest claim to its owner shard, along with the hubs ruled out locally as pivots."""
    pivot_idx = np.flatnonzero(election["is_pivot"])
    claim_idx = np.flatnonzero(election["is_claim"])
    pivots, claimed = (
        np.concatenate([pivot_idx, shard[side][claim_idx]]) for side in ("ends", "nbrs")
    )
    earliest_idx = _find_earliest_claims(
        claimed, shard["ids"][pivots], seeds[shard.run or 0]
    )
    pivots = pivots[earliest_idx]
    claimed = claimed[earliest_idx]
    owners = shard["owners"]
    slots = shard["slots"]
    eliminated_hubs = election["beaten_hubs"]
    shard.send(owners[claimed], claimed=slots[claimed], pivot_id=shard["ids"][pivots])
    shard.send(owners[eliminated_hubs], beaten_hub=slots[eliminated_hubs])
    shard.keep(was_live=election["is_live"][: count_owned_vertices(shard)])


def _send_unfiltered_claims(seeds: Sequence[str], shard: Shard) -> None:
    _send_claims(seeds, shard, _elect_pivots(shard))


def _elect_and_request_edges(filters: Sequence[bool], shard: Shard) -> None:
    """Elect the pivots and, if `filters` is set for this run, request the edges between their candidates."""
    election = _elect_pivots(shard)
    if filters[shard.run or 0]:
        candidates = shard["nbrs"].compress(election["is_claim"])
        if shard["n_above"][candidates].sum() > MAX_PAIRS_PER_SHARD:
            shard.report(declined=1)
            election["is_claim"][:] = False
        else:
            request_candidate_edges(shard, candidates)
    shard.keep(**election)


def _answer_edge_requests(shard: Shard) -> None:
    shard.keep(**{name: shard[name] for name in _ELECTION_COLUMNS})
    answer_for_bonds(shard, shard["is_live"])


def _send_cohesive_claims(
    seeds: Sequence[str], thresholds: Sequence[Sequence[float]], shard: Shard
) -> None:
    """Send the claims that pass the cohesion filter, reapplying it to each pivot that has just lost a candidate."""
    election, (threshold_pct, later_pct) = {
        name: shard[name] for name in _ELECTION_COLUMNS
    }, thresholds[shard.run or 0]
    if threshold_pct == 0:
        _send_claims(seeds, shard, election)
        return
    claim_idx = np.flatnonzero(shard["is_claim"])
    left, right = find_candidate_edges(
        shard, shard["ends"][claim_idx], shard["nbrs"][claim_idx], shard["is_live"]
    )
    is_accepted = shard["is_claim"].copy()
    while len(claim_idx):
        pivot_group = np.cumsum(np.diff(shard["ends"][claim_idx], prepend=-1) > 0)
        internal_degrees = np.bincount(
            np.concatenate([left, right]), minlength=len(claim_idx)
        )
        is_cohesive = 100 * internal_degrees >= threshold_pct * (
            np.bincount(pivot_group)[pivot_group] - 1
        )
        is_accepted[claim_idx[~is_cohesive]] = False
        needs_recheck = is_cohesive & (
            np.bincount(pivot_group, ~is_cohesive)[pivot_group] > 0
        )
        edge_mask = needs_recheck[left] & needs_recheck[right]
        new_idx = np.cumsum(needs_recheck) - 1
        claim_idx = claim_idx[needs_recheck]
        left = new_idx[left[edge_mask]]
        right = new_idx[right[edge_mask]]
        threshold_pct = later_pct
    _send_claims(seeds, shard, election | {"is_claim": is_accepted})


def _resolve_shard_claims(seeds: Sequence[str], round_no: int, shard: Shard) -> None:
    earliest_idx = _find_earliest_claims(
        shard["claimed"], shard["pivot_id"], seeds[shard.run or 0]
    )
    assigned_slots = shard["claimed"][earliest_idx]
    labels = shard["pivot_id"][earliest_idx]
    # Send the columns to this shard as one block so they stay aligned regardless of the order the rounds arrive in.
    destinations = np.full(len(assigned_slots), shard.number)
    shard.send(
        destinations,
        taken=assigned_slots,
        cluster_id=labels,
        round_no=np.full(len(assigned_slots), round_no),
    )
    is_active = shard["was_live"].copy()
    is_active[assigned_slots] = False
    publish_vertex_values(shard, is_live=is_active)
    is_hub_pivot = shard["is_hub"][: count_owned_vertices(shard)].copy()
    is_hub_pivot[shard["beaten_hub"]] = False
    shard.report(
        pivots=(shard["ids"][assigned_slots] == labels).sum(),
        assigned=len(assigned_slots),
        declined=is_hub_pivot.sum(),
    )


def _emit_clustered_rows(shard: Shard) -> dict[str, np.ndarray]:
    return {
        "id": shard["ids"][shard["taken"]],
        "cluster_id": shard["cluster_id"],
        "round_no": shard["round_no"],
    }


def _emit_remaining_edges(shard: Shard) -> dict[str, np.ndarray]:
    is_active = _get_active_mask(shard)
    self_loops = np.flatnonzero(is_active[: count_owned_vertices(shard)])
    is_active_edge = is_active[shard["ends"]] & is_active[shard["nbrs"]]
    src, dst = (
        np.concatenate([self_loops, shard[side][is_active_edge & shard["rises"]]])
        for side in ("ends", "nbrs")
    )
    return {"src": shard["ids"][src], "dst": shard["ids"][dst]}
