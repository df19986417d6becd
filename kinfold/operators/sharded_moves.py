"""Evaluate and apply vertex moves on a `ShardedGraph`, shuffling only labels and cluster sizes.

Terminology follows `pricing`. A shard stores a label for each owned vertex, followed by labels for some assigned
vertices that are missing from the graph. Labels are dictionary-encoded: `codes` are 1-based indices into the shard's
distinct `names`, and 0 means unassigned.
A long search stores the labels of one step as a resident baseline, `anchor`. A label that equals the baseline has
code -1 and is sent to other shards as a zero, so it takes almost no space.
The size of a cluster, and the number of edges from each hub to it, are aggregated in the shard its label hashes to.
`heard` counts a vertex's neighbours in a cluster, plus the vertex itself if that is its current cluster.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or

from kinfold.functions.arrays import (
    count_distinct_pairs,
    least,
    pack_pairs,
    find_indices,
    splitmix64,
    sums,
    unpack_pairs,
)
from kinfold.operators.graph import Graph
from kinfold.operators.sharded_graph import (
    ROUTING_COLUMNS,
    count_owned_vertices,
    publish_vertex_values,
    publish_to_remote_shards,
)
from kinfold.plans.shards import Shard, Shards, filter_blocks_by_columns
from kinfold.plans.snapshots import Snapshot

_LABEL_COLUMNS = ("names", "codes")
_CANDIDATE_SCHEMA = (
    "id bigint, cluster_id bigint, links bigint, is_home boolean, strain bigint"
)


@dataclass(frozen=True, eq=False)
class ShardedLabels:
    """A clustering stored as blocks in `table`. The blocks in `start` record which vertices are assigned."""

    shards: Shards
    start: Snapshot
    table: Snapshot
    graph_storage: Snapshot

    @classmethod
    def of(cls, graph: Graph, assignment: DataFrame) -> "ShardedLabels | None":
        """Partition (id, cluster_id) rows. Returns None unless the graph is sharded and each id has one 64-bit label."""
        labels_df = assignment.select(*graph.by, "id", "cluster_id")
        if graph.sharded is None or {dtype for _, dtype in labels_df.dtypes[-2:]} != {
            "bigint"
        }:
            return None
        shards = replace(graph.sharded.shards, runs=graph.copies)
        filled_df = labels_df.selectExpr(
            *graph.by,
            "nvl(id, 0) AS id",
            "nvl(cluster_id, 0) AS cluster_id",
            "id IS NULL OR cluster_id IS NULL AS has_null",
        )
        initial = shards.save(
            shards.apply(
                _initialize_labels, graph.sharded.to_owners(filled_df, graph.copies)
            ),
            "irregular",
        )
        if any(initial.measures["irregular"]):
            initial.discard()
            return None
        return cls(shards, initial, initial, shards.resident)

    @property
    def df(self) -> DataFrame:
        """The assignment as (id, cluster_id) rows."""
        blocks = filter_blocks_by_columns(self.start.df, "outsiders"), self._labels
        return self.shards.rows(
            _emit_assignment_rows, "id bigint, cluster_id bigint", *blocks
        )

    @property
    def storage(self) -> list[Snapshot]:
        return [self.table, self.start, self.shards.resident, self.graph_storage]

    def options(self) -> DataFrame:
        """Return the candidate clusters of all assigned vertices, as in `aggregate_candidate_clusters`."""
        return self.shards.rows(
            _emit_candidate_rows, _CANDIDATE_SCHEMA, self._told()
        ).union(self.hub_options())

    def hub_options(self) -> DataFrame:
        """Return the `aggregate_candidate_clusters` rows for hubs, which are distributed across all shards."""
        return self.shards.reading().rows(
            _emit_hub_candidate_rows, _CANDIDATE_SCHEMA, self._tallies
        )

    def moves(self) -> DataFrame:
        """Return (id, from_cluster, to_cluster, delta) for every candidate move of a non-hub vertex."""
        schema = "id bigint, from_cluster bigint, to_cluster bigint, delta bigint"
        return self.shards.rows(_emit_move_rows, schema, self._told())

    def after_step(self, is_monotone: bool) -> "ShardedLabels":
        """Run one step and return the resulting clustering.

        Its table has the metrics `moved` (number of moves), `ends` (twice the cost before the step) and `fingerprint`.
        """
        if is_monotone:
            winning_bids = self.shards.reading().apply(
                _resolve_move_bids, self.shards.apply(_send_move_bids, self._told())
            )
            updated_labels = self.shards.apply(
                _apply_winning_moves, winning_bids, self._labels
            )
        else:
            updated_labels = self.shards.apply(_apply_all_moves, self._told())
        return replace(
            self, table=self.shards.save(updated_labels, "moved", "ends", "fingerprint")
        )

    def anchored(self) -> "ShardedLabels":
        """Return this clustering with its labels stored as the baseline for later steps. Call at most once per search."""
        baseline = self.shards.apply(_store_baseline_labels, self._told())
        return replace(
            self, shards=self.shards.holding(self.shards.resident.df.union(baseline))
        )

    def equals(self, other: "ShardedLabels") -> bool:
        """Return whether another clustering from the same search has the same baseline and identical labels."""
        if self.shards is not other.shards:
            return False
        comparison_df = self.shards.reading().rows(
            _compare_assignments, "differs boolean", self._labels, other._labels
        )
        return not comparison_df.agg(bool_or("differs")).first()[0]

    @property
    def _labels(self) -> DataFrame:
        return filter_blocks_by_columns(self.table.df, *_LABEL_COLUMNS)

    @property
    def _tallies(self) -> DataFrame:
        return filter_blocks_by_columns(self.table.df, "tallied", "hub")

    def _told(self) -> DataFrame:
        sizes = self.shards.reading().apply(_reply_with_cluster_sizes, self._tallies)
        return self.shards.reading("anchor", *ROUTING_COLUMNS).apply(
            _publish_labels, sizes, self._labels
        )


def _initialize_labels(shard: Shard) -> None:
    slots = shard["slot"].copy()
    n_owned = count_owned_vertices(shard)
    unmatched_ids, unmatched_idx = np.unique(shard["unknown"], return_inverse=True)
    slots[slots < 0] = n_owned + unmatched_idx
    labels = np.zeros(n_owned + len(unmatched_ids), np.int64)
    row_counts = np.bincount(slots, minlength=n_owned)
    labels[slots] = shard["cluster_id"]
    shard.keep(outsiders=unmatched_ids)
    shard.report(irregular=shard["has_null"].sum() + (row_counts > 1).sum())
    _send_label_counts(shard, labels, row_counts > 0)


def _send_label_counts(
    shard: Shard, labels: np.ndarray, is_assigned: np.ndarray
) -> None:
    """Store the labels, and send partial counts per label of its members and of each hub's neighbours."""
    shard.report(
        fingerprint=splitmix64(labels ^ splitmix64(np.arange(len(labels)))).sum() >> 24
    )
    codes = np.zeros(len(labels), np.int64)
    distinct_labels, codes[is_assigned], member_counts = np.unique(
        labels[is_assigned], return_inverse=True, return_counts=True
    )
    n_owned = count_owned_vertices(shard)
    stored_codes = codes + is_assigned
    stored_codes[
        np.flatnonzero(
            is_assigned[:n_owned]
            & (labels[:n_owned] == _get_baseline_labels(shard)[:n_owned])
        )
    ] = -1
    shard.keep(names=distinct_labels, codes=stored_codes)
    shard.send(
        shard.of(distinct_labels), tallied=distinct_labels, members=member_counts
    )

    owned_hubs = np.flatnonzero(shard["is_hub"][:n_owned])
    is_hub_edge = shard["is_hub"][shard["nbrs"]]
    sources, hubs = (
        np.concatenate([owned_hubs, shard[side][is_hub_edge]])
        for side in ("ends", "nbrs")
    )
    sources, hubs = sources[is_assigned[sources]], hubs[is_assigned[sources]]
    hubs, flagged_codes, counts = count_distinct_pairs(
        hubs, 2 * codes[sources] + (sources == hubs)
    )
    candidates = distinct_labels[flagged_codes // 2]
    hub_keys = pack_pairs(shard["owners"][hubs], shard["slots"][hubs])
    shard.send(
        shard.of(candidates),
        hub=hub_keys,
        hub_id=shard["ids"][hubs],
        option=candidates,
        heard=counts,
        homes=flagged_codes % 2,
    )


def _aggregate_label_counts(shard: Shard) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the cluster size for each partial count, and the hubs' candidate clusters, each with a source `row`."""
    distinct_labels, codes = np.unique(shard["tallied"], return_inverse=True)
    sizes = sums(codes, shard["members"], len(distinct_labels))
    candidate_codes = np.searchsorted(distinct_labels, shard["option"])
    hubs = np.unique(shard["hub"], return_inverse=True)[1]
    _, first_rows, group_idx = np.unique(
        pack_pairs(hubs, candidate_codes), return_index=True, return_inverse=True
    )
    counts, self_counts = (
        sums(group_idx, shard[name], len(first_rows)) for name in ("heard", "homes")
    )
    candidates = _build_candidate_costs(
        hubs[first_rows],
        shard["option"][first_rows],
        counts,
        self_counts > 0,
        sizes[candidate_codes[first_rows]],
    )
    return sizes[codes], candidates | {"row": first_rows}


def _build_candidate_costs(
    vertices: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
    is_current: np.ndarray,
    sizes: np.ndarray,
) -> dict[str, np.ndarray]:
    links = counts - is_current
    costs = sizes - is_current - 2 * links
    return {
        "vertex": vertices,
        "cluster_id": labels,
        "links": links,
        "is_home": is_current,
        "strain": costs,
    }


def _reply_with_cluster_sizes(shard: Shard) -> None:
    """Reply to partial counts with cluster sizes. A hub gets only its current cluster and this shard's best candidate."""
    sizes, candidates = _aggregate_label_counts(shard)
    shard.send(shard.senders("tallied"), cluster_size=sizes)
    should_send = candidates["is_home"].copy()
    should_send[
        least(candidates["vertex"], candidates["strain"], candidates["cluster_id"])
    ] = True
    owners, candidates["vertex"] = unpack_pairs(shard["hub"][candidates.pop("row")])
    shard.send(
        owners[should_send],
        **{name: values[should_send] for name, values in candidates.items()},
    )


def _get_baseline_labels(shard: Shard) -> np.ndarray:
    return (
        shard["anchor"]
        if len(shard["anchor"])
        else np.zeros(len(shard["owners"]), np.int64)
    )


def _store_baseline_labels(shard: Shard) -> None:
    shard.keep(anchor=_decode_known_labels(shard))


def _get_stored_labels(shard: Shard) -> np.ndarray:
    labels = np.append(0, shard["names"])[shard["codes"]]
    baseline_idx = np.flatnonzero(shard["codes"] < 0)
    labels[baseline_idx] = _get_baseline_labels(shard)[baseline_idx]
    return labels


def _decode_known_labels(shard: Shard) -> np.ndarray:
    n_owned = count_owned_vertices(shard)
    return np.concatenate(
        [
            _get_stored_labels(shard)[:n_owned],
            shard["label_change"] ^ _get_baseline_labels(shard)[n_owned:],
        ]
    )


def _publish_labels(shard: Shard) -> None:
    """Publish each vertex's label XORed with its baseline, and its cluster size (0 if it is unassigned)."""
    labels = _get_stored_labels(shard)
    distinct_labels = shard["names"]
    is_assigned = shard["codes"] != 0
    n_owned = count_owned_vertices(shard)
    sizes = np.zeros(len(labels), np.int64)
    sizes[is_assigned] = shard.answers("cluster_size", shard.of(distinct_labels))[
        find_indices(distinct_labels, labels[is_assigned])
    ]
    publish_vertex_values(shard, known_size=sizes)
    publish_to_remote_shards(
        shard, label_change=labels[:n_owned] ^ _get_baseline_labels(shard)[:n_owned]
    )
    # A vertex missing from the graph never moves, but adds one disagreement per other member of its cluster.
    shard.report(ends=(sizes[n_owned:] - 1).sum())
    shard.keep(
        **{
            name: shard[name]
            for name in (*_LABEL_COLUMNS, "vertex", "cluster_id", "is_home", "strain")
        }
    )


def _compute_candidate_clusters(shard: Shard) -> dict[str, np.ndarray]:
    """Return the candidate clusters of the owned non-hub vertices."""
    distinct_labels, codes = np.unique(_decode_known_labels(shard), return_inverse=True)
    is_assigned = shard["known_size"] > 0
    sizes = np.zeros(len(distinct_labels), np.int64)
    sizes[codes[is_assigned]] = shard["known_size"][is_assigned]
    is_eligible = (is_assigned & ~shard["is_hub"])[: count_owned_vertices(shard)]
    eligible_vertices = np.flatnonzero(is_eligible)
    is_eligible_edge = is_eligible[shard["ends"]] & is_assigned[shard["nbrs"]]
    ends, nbrs = (
        np.concatenate([eligible_vertices, shard[side][is_eligible_edge]])
        for side in ("ends", "nbrs")
    )
    vertices, candidate_codes, counts = count_distinct_pairs(ends, codes[nbrs])
    return _build_candidate_costs(
        vertices,
        distinct_labels[candidate_codes],
        counts,
        candidate_codes == codes[vertices],
        sizes[candidate_codes],
    )


def _prune_candidate_edges(
    ends: np.ndarray, nbrs: np.ndarray, sizes: np.ndarray, at_home: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop inter-cluster edges whose target cluster cannot improve on the vertex's current cost, `at_home`.

    A vertex's edge count to a cluster is bounded by the cluster size and by the vertex's remaining edges. The bound is
    the same for all its edges into one cluster, so they are kept or dropped together, and a second pass tightens it.
    """
    for _ in range(2):
        target_sizes = sizes[nbrs]
        retained_idx = np.flatnonzero(
            target_sizes - 2 * np.minimum(target_sizes, np.bincount(ends)[ends])
            < at_home[ends]
        )
        ends = ends[retained_idx]
        nbrs = nbrs[retained_idx]
    return ends, nbrs


def _find_best_moves(shard: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the owned vertices with an improving move, their best labels and cost deltas. Reports the current cost."""
    labels = _decode_known_labels(shard)
    sizes = shard["known_size"]
    ends = shard["ends"]
    nbrs = shard["nbrs"]
    is_assigned = sizes > 0
    n_owned = count_owned_vertices(shard)
    both_assigned = is_assigned[ends] & is_assigned[nbrs]
    is_eligible = (is_assigned & ~shard["is_hub"])[:n_owned]
    is_eligible_edge = both_assigned & is_eligible[ends]
    is_intra_cluster = labels[ends] == labels[nbrs]
    current_costs = (sizes[:n_owned] - 1) * is_eligible - 2 * np.bincount(
        ends.compress(is_eligible_edge & is_intra_cluster), minlength=n_owned
    )
    current_costs += sums(shard["vertex"], shard["strain"] * shard["is_home"], n_owned)
    shard.report(
        ends=current_costs.sum() + 2 * np.count_nonzero(both_assigned & shard["rises"])
    )

    inter_cluster_idx = np.flatnonzero(is_eligible_edge & ~is_intra_cluster)
    ends, nbrs = _prune_candidate_edges(
        ends[inter_cluster_idx], nbrs[inter_cluster_idx], sizes, current_costs
    )
    distinct_labels, codes = np.unique(labels[nbrs], return_inverse=True)
    size_by_code = np.zeros(len(distinct_labels), np.int64)
    size_by_code[codes] = sizes[nbrs]
    vertices, candidate_codes, links = count_distinct_pairs(ends, codes)
    candidates = {
        "vertex": vertices,
        "cluster_id": distinct_labels[candidate_codes],
        "strain": size_by_code[candidate_codes] - 2 * links,
    }
    vertex, label, cost = (
        np.concatenate([values, shard[name]]) for name, values in candidates.items()
    )
    delta = cost - current_costs[vertex]
    improving_idx = np.flatnonzero((delta < 0) & is_assigned[vertex])
    best_idx = improving_idx[
        least(vertex[improving_idx], delta[improving_idx], label[improving_idx])
    ]
    return vertex[best_idx], label[best_idx], delta[best_idx]


def _move(shard: Shard, vertices: np.ndarray, targets: np.ndarray) -> None:
    labels = _get_stored_labels(shard)
    labels[vertices] = targets
    shard.report(moved=len(vertices))
    _send_label_counts(shard, labels, shard["codes"] != 0)


def _apply_all_moves(shard: Shard) -> None:
    vertices, targets, _ = _find_best_moves(shard)
    _move(shard, vertices, targets)


def _send_move_bids(shard: Shard) -> None:
    """Bid for the source and target cluster of each move, sending only the shard's lowest bid per cluster."""
    vertices, targets, deltas = _find_best_moves(shard)
    clusters = np.concatenate([_get_stored_labels(shard)[vertices], targets])
    bids = {"mover": vertices, "delta": deltas, "id": shard["ids"][vertices]}
    bids = {name: np.tile(values, 2) for name, values in bids.items()} | {
        "cluster": clusters
    }
    lowest_idx = least(
        np.unique(clusters, return_inverse=True)[1], bids["delta"], bids["id"]
    )
    shard.send(
        shard.of(clusters[lowest_idx]),
        **{name: values[lowest_idx] for name, values in bids.items()},
    )


def _resolve_move_bids(shard: Shard) -> None:
    winning_idx = least(
        np.unique(shard["cluster"], return_inverse=True)[1], shard["delta"], shard["id"]
    )
    shard.send(
        shard.senders("cluster")[winning_idx],
        winner=shard["mover"][winning_idx],
        won=shard["cluster"][winning_idx],
    )


def _apply_winning_moves(shard: Shard) -> None:
    """Move each vertex that won the bids for both its source and its target cluster."""
    winners = shard["winner"]
    won_clusters = shard["won"]
    should_move = (np.bincount(winners)[winners] == 2) & (
        won_clusters != _get_stored_labels(shard)[winners]
    )
    _move(shard, winners[should_move], won_clusters[should_move])


def _compare_assignments(shard: Shard) -> dict[str, np.ndarray]:
    """Compare the two halves of each label column, which hold the values from the two clusterings."""
    return {
        "differs": np.array(
            [
                not np.array_equal(*np.array_split(shard[name], 2))
                for name in _LABEL_COLUMNS
            ]
        )
    }


def _emit_assignment_rows(shard: Shard) -> dict[str, np.ndarray]:
    ids = np.concatenate(
        [shard["ids"][: count_owned_vertices(shard)], shard["outsiders"]]
    )
    is_assigned = shard["codes"] != 0
    return {
        "id": ids[is_assigned],
        "cluster_id": _get_stored_labels(shard)[is_assigned],
    }


def _emit_candidate_rows(shard: Shard) -> dict[str, np.ndarray]:
    candidates = _compute_candidate_clusters(shard)
    return {"id": shard["ids"][candidates.pop("vertex")], **candidates}


def _emit_move_rows(shard: Shard) -> dict[str, np.ndarray]:
    candidates = _compute_candidate_clusters(shard)
    vertex, label, is_current, cost = (
        candidates[name] for name in ("vertex", "cluster_id", "is_home", "strain")
    )
    current_idx = np.zeros(count_owned_vertices(shard), np.int64)
    target_idx = np.flatnonzero(~is_current)
    current_idx[vertex[is_current]] = np.flatnonzero(is_current)
    ids = shard["ids"][vertex[target_idx]]
    current_idx = current_idx[vertex[target_idx]]
    return {
        "id": ids,
        "from_cluster": label[current_idx],
        "to_cluster": label[target_idx],
        "delta": cost[target_idx] - cost[current_idx],
    }


def _emit_hub_candidate_rows(shard: Shard) -> dict[str, np.ndarray]:
    _, candidates = _aggregate_label_counts(shard)
    del candidates["vertex"]
    return {"id": shard["hub_id"][candidates.pop("row")], **candidates}
