"""A large graph, partitioned once so that its edges never have to be shuffled again.

Each vertex is *owned* by one shard, which stores its adjacency list. A low-degree vertex is placed by the minimum hash
in its neighbourhood, so most edges in a community stay within a shard. A *hub* stores only its edges to other hubs.
Its remaining edges are stored at their other endpoint, and those shards send it partial aggregates.

A shard's *known* vertices are the ones it owns, which come first, and their neighbours. Its resident columns are:

- per known vertex: `ids`, `degrees`, `is_hub`, `owners`, and `slots`, its index within the owning shard;
- per adjacency entry, sorted: `ends` and `nbrs`, which index the known vertices, and `rises`, the forward edge flag;
- per owned vertex and shard that knows it: `readers` and `read_slots`, which form the routing table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from kinfold.functions.arrays import (
    count_distinct_pairs,
    pack_pairs,
    find_indices,
    splitmix64,
    sums,
    unpack_pairs,
)
from kinfold.functions.counting import total
from kinfold.operators.edges import (
    canonical_edges,
    drop_incomplete_edges,
    edge_endpoints,
)
from kinfold.plans.runs import Runs
from kinfold.plans.shards import Shard, Shards, choose_shard_count
from kinfold.plans.snapshots import snapshot, temporary_snapshots

# With fewer edges than this, joins cost less than partitioning the graph.
MIN_SHARDED_EDGES = 1_000_000
ADJACENCY_ROWS_PER_SHARD = 2_000_000
# Vertices whose degree, estimated from an edge sample, exceeds HUB_DEGREE are hubs, up to MAX_HUBS of them.
HUB_DEGREE, MAX_HUBS = 32_768, 100_000
SAMPLED_ONE_IN = 128
# Only vertices up to this degree are co-located with a neighbour, so that a dense region cannot overload a shard.
MAX_FOLLOWER_DEGREE = 64
# Fall back to joins when a shard would have to look up more vertex pairs than this.
MAX_PAIRS_PER_SHARD = 10_000_000

# The resident columns that `publish_vertex_values` and `count_owned_vertices` read.
ROUTING_COLUMNS = ("readers", "read_slots", "owners")


@dataclass(frozen=True)
class ShardedGraph:
    """A simple graph partitioned into shards, with conversions to and from row-based DataFrames."""

    shards: Shards

    @classmethod
    def if_large(cls, raw_edges: DataFrame) -> "ShardedGraph | None":
        """Clean and partition a raw edge list of 64-bit ids, or return None if a sample shows that it is small."""
        raw_edges = drop_incomplete_edges(raw_edges.select("src", "dst"))
        with temporary_snapshots() as retain:
            sample = (
                canonical_edges(raw_edges)
                .filter(f"pmod(xxhash64(src, dst), {SAMPLED_ONE_IN}) = 0")
                .distinct()
            )
            degrees = (
                edge_endpoints(sample)
                .groupBy("id")
                .agg(expr(f"count(*) * {SAMPLED_ONE_IN} AS degree"))
            )
            degrees = snapshot(degrees, contacts=total("degree"))
            if (
                n_adjacency_rows := degrees.measures["contacts"]
            ) < 2 * MIN_SHARDED_EDGES:
                return None
            hub_rows = (
                degrees.df.filter(f"degree > {HUB_DEGREE}")
                .orderBy(desc("degree"), "id")
                .take(MAX_HUBS)
            )
            hubs = np.array([row.id for row in hub_rows], np.int64)

            shards = Shards.empty(
                raw_edges.sparkSession,
                choose_shard_count(
                    raw_edges.sparkSession, n_adjacency_rows, ADJACENCY_ROWS_PER_SHARD
                ),
            )
            adjacency = shards.apply(
                partial(_send_adjacency_to_owners, hubs),
                shards.deal(raw_edges, partial(_partition_adjacency, hubs)),
            )
            partitioned = shards.holding(
                shards.apply(partial(_build_local_adjacency, hubs), adjacency)
            )
            reordered = shards.holding(
                partitioned.apply(
                    _reorder_known_vertices,
                    shards.apply(
                        _subscribe_to_owners,
                        partitioned.apply(_register_known_vertices),
                    ),
                )
            )
            retain(reordered.resident)
        return cls(reordered)

    @property
    def n_edges(self) -> int:
        return self.shards.resident.measures["edges"].total

    @property
    def n_vertices(self) -> int:
        return self.shards.resident.measures["vertices"].total

    @property
    def is_sparse(self) -> bool:
        """Whether every shard can enumerate its forward wedges (pairs of forward edges from the same vertex)."""
        return (
            self.shards.resident.measures["rising_wedges"].most <= MAX_PAIRS_PER_SHARD
        )

    @property
    def is_narrow(self) -> bool:
        """Whether every shard stores the full adjacency lists of its vertices and can enumerate all their wedges."""
        metrics = self.shards.resident.measures
        return (
            not metrics["hubs"].most and metrics["wedges"].most <= MAX_PAIRS_PER_SHARD
        )

    def vertices(self) -> DataFrame:
        """Return the vertices as (id, degree, owner, slot) rows."""

        def get_owned_vertices(shard: Shard) -> dict[str, np.ndarray]:
            return {
                name: shard[f"{name}s"][: count_owned_vertices(shard)]
                for name in ("id", "degree", "owner", "slot")
            }

        return self.shards.rows(
            get_owned_vertices, "id bigint, degree bigint, owner bigint, slot bigint"
        )

    def edges(self, with_degrees: bool = False) -> DataFrame:
        """Return (src, dst) rows with src < dst, optionally with `src_degree` and `dst_degree`."""
        vertex_columns = {"degree": "degrees"} if with_degrees else {}
        schema = (
            "src bigint, dst bigint"
            + ", src_degree bigint, dst_degree bigint" * with_degrees
        )
        return self.shards.rows(partial(edge_columns, **vertex_columns), schema)

    def restricted(
        self, stays: Callable[[Shard], np.ndarray], blocks: DataFrame
    ) -> "ShardedGraph":
        """Return the subgraph of edges that satisfy `stays`, with the same vertices and partitioning.

        The predicate can read the columns in `blocks`. It must give the same result for both directions of an edge.
        """
        marked_edges = self.shards.apply(partial(_mark_retained_edges, stays), blocks)
        published_degrees = self.shards.reading(*ROUTING_COLUMNS).apply(
            _publish_degrees, marked_edges
        )
        return ShardedGraph(
            self.shards.holding(self.shards.apply(_build_subgraph, published_degrees))
        )

    def to_owners(self, df: DataFrame, runs: Runs | None = None) -> DataFrame:
        """Return blocks that route each row to the owner of its 64-bit `id`, replacing the id with its `slot`.

        Rows must not contain nulls. All rows for an id that is missing from the graph go to one shard with slot -1,
        in the same order as that shard's `unknown` column.
        """
        shards = replace(self.shards, runs=runs)
        names = [name for name in df.columns if name not in ("id", runs and runs.name)]
        directory = self.shards.reading("ids", "owners").apply(_register_owned_ids)
        return shards.reading().apply(
            partial(_forward_to_owners, names),
            directory,
            shards.deal(df, _partition_by_id),
        )

    def attach_to_ends(self, values: DataFrame, **columns: Column) -> DataFrame:
        """Return the `edges` with `src_<name>` and `dst_<name>` for each of the `columns`, without an edge shuffle.

        The columns are numeric or boolean expressions over `values`, a table with one row per `id`. They must be
        non-null even for vertices that are missing from that table.
        """
        vertex_attrs = self.vertices().drop("degree").join(values, "id", "left")
        vertex_attrs = vertex_attrs.select(
            "owner", "slot", *(column.alias(name) for name, column in columns.items())
        )
        names = list(columns)

        def publish_attrs(shard: Shard) -> None:
            publish_vertex_values(
                shard, **{name: get_values_by_slot(shard, name) for name in names}
            )

        published_attrs = self.shards.apply(
            publish_attrs, self.shards.deal(vertex_attrs, deal_to_owners)
        )
        attr_schema = "".join(
            f", src_{name} {dtype}, dst_{name} {dtype}"
            for name, dtype in vertex_attrs.dtypes[2:]
        )
        return self.shards.rows(
            partial(edge_columns, **dict(zip(names, names))),
            f"src bigint, dst bigint{attr_schema}",
            published_attrs,
        )


def count_owned_vertices(shard: Shard) -> int:
    """Return the number of vertices that the shard owns."""
    return np.count_nonzero(shard["owners"] == shard.number)


def deal_to_owners(shard: Shard, owner: np.ndarray, **columns: np.ndarray) -> None:
    """Send vertex rows, which must include a `slot`, to their `owner`, where `get_values_by_slot` can read them."""
    order = np.argsort(columns["slot"])
    shard.send(
        owner[order], **{name: values[order] for name, values in columns.items()}
    )


def get_values_by_slot(shard: Shard, name: str) -> np.ndarray:
    """Return the received column `name` as one value per owned vertex, indexed by slot."""
    values = np.zeros(count_owned_vertices(shard), shard[name].dtype)
    values[shard["slot"]] = shard[name]
    return values


def publish_vertex_values(shard: Shard, **columns: np.ndarray) -> None:
    """Send each owned vertex's values to the shards that know it. Each receives a value per known vertex, in order."""
    shard.send(
        shard["readers"],
        **{name: values[shard["read_slots"]] for name, values in columns.items()},
    )


def publish_to_remote_shards(shard: Shard, **columns: np.ndarray) -> None:
    """Like `publish_vertex_values`, but each shard receives values only for the known vertices it does not own."""
    is_remote = shard["readers"] != shard.number
    slots = shard["read_slots"][is_remote]
    shard.send(
        shard["readers"][is_remote],
        **{name: values[slots] for name, values in columns.items()},
    )


def rises(shard: Shard, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return whether each pair of known vertices points forward: `src` precedes `dst` by (is_hub, degree, id)."""
    return _is_forward_edge(shard["ids"], shard["degrees"], shard["is_hub"], src, dst)


def edge_columns(shard: Shard, **values: str) -> dict[str, np.ndarray]:
    """Return the forward edges as (src, dst) with src < dst, plus the given vertex columns for both endpoints."""
    ids = shard["ids"]
    ends = shard["ends"][shard["rises"]]
    nbrs = shard["nbrs"][shard["rises"]]
    src = np.where(ids[ends] < ids[nbrs], ends, nbrs)
    endpoints = {"src": src, "dst": ends + nbrs - src}
    endpoint_attrs = {
        f"{side}_{name}": shard[column][idx]
        for name, column in values.items()
        for side, idx in endpoints.items()
    }
    return {side: ids[idx] for side, idx in endpoints.items()} | endpoint_attrs


def _is_forward_edge(
    ids: np.ndarray,
    degrees: np.ndarray,
    is_hub: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
) -> np.ndarray:
    ranks = degrees + is_hub * 2**62
    rank_diff = ranks[dst] - ranks[src]
    return (rank_diff > 0) | ((rank_diff == 0) & (ids[src] < ids[dst]))


def _encode_vertex_ids(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return ids, indices[: len(src)], indices[len(src) :]


def _register_owned_ids(shard: Shard) -> None:
    ids = shard["ids"][: count_owned_vertices(shard)]
    shard.send(shard.of(ids), listed_id=ids, listed_slot=np.arange(len(ids)))


def _partition_by_id(shard: Shard, **columns: np.ndarray) -> None:
    order = np.argsort(columns["id"])
    shard.send(
        shard.of(columns["id"])[order],
        **{name: values[order] for name, values in columns.items()},
    )


def _forward_to_owners(names: Sequence[str], shard: Shard) -> None:
    """Forward rows to the shard that registered their id, sorted by slot because ascending slots compress best."""
    directory_idx = find_indices(shard["listed_id"], shard["id"])
    directory_idx, order = unpack_pairs(
        np.sort(pack_pairs(directory_idx, np.arange(len(directory_idx))))
    )
    owners = np.append(shard.senders("listed_id"), shard.number)
    slots = np.append(shard["listed_slot"], -1)
    shard.send(
        owners[directory_idx],
        slot=slots[directory_idx],
        **{name: shard[name][order] for name in names},
    )
    shard.keep(unknown=shard["id"][order[directory_idx < 0]])


def _partition_adjacency(
    hubs: np.ndarray, shard: Shard, src: np.ndarray, dst: np.ndarray
) -> None:
    """Hash-partition adjacency entries by vertex. A hub's entries for non-hubs collapse into a self-loop."""
    ids, src, dst = _encode_vertex_ids(src, dst)
    ends = np.concatenate([src, dst])
    nbrs = np.concatenate([dst, src])
    is_hub = np.isin(ids, hubs)
    ends, nbrs, _ = count_distinct_pairs(
        ends, np.where(is_hub[ends] & ~is_hub[nbrs], ends, nbrs)
    )
    shard.send(shard.of(ids)[ends], id=ids[ends], nbr=ids[nbrs])


def _send_adjacency_to_owners(hubs: np.ndarray, shard: Shard) -> None:
    """Send each vertex's adjacency list to its owner."""
    ids, ends, nbrs = _encode_vertex_ids(shard["id"], shard["nbr"])
    ends, nbrs, _ = count_distinct_pairs(ends, nbrs)
    can_colocate = (np.bincount(ends)[ends] <= MAX_FOLLOWER_DEGREE) & ~np.isin(
        ids, hubs
    )[nbrs]
    partition_keys = splitmix64(ids)
    np.minimum.at(
        partition_keys, ends[can_colocate], partition_keys[nbrs[can_colocate]]
    )
    shard.send(shard.of(partition_keys)[ends], id=ids[ends], nbr=ids[nbrs])


def _build_local_adjacency(hubs: np.ndarray, shard: Shard) -> None:
    ids, ends, nbrs = _encode_vertex_ids(shard["id"], shard["nbr"])
    is_owned = np.bincount(ends, minlength=len(ids)) > 0
    is_non_loop = ends != nbrs
    ends, nbrs, _ = count_distinct_pairs(ends[is_non_loop], nbrs[is_non_loop])
    shard.keep(
        ids=ids, is_own=is_owned, is_hub=np.isin(ids, hubs), ends=ends, nbrs=nbrs
    )


def _count_local_degrees(
    is_hub: np.ndarray, ends: np.ndarray, nbrs: np.ndarray
) -> np.ndarray:
    return np.bincount(
        np.concatenate([ends, nbrs[is_hub[nbrs] & ~is_hub[ends]]]),
        minlength=len(is_hub),
    )


def _register_known_vertices(shard: Shard) -> None:
    """Register each known vertex, with its local partial degree, at the shard that its id hashes to."""
    ids, is_owned, is_hub, ends, nbrs = (
        shard[name] for name in ("ids", "is_own", "is_hub", "ends", "nbrs")
    )
    local_degrees = _count_local_degrees(is_hub, ends, nbrs)
    shard.send(
        shard.of(ids),
        id=ids,
        slot=np.where(is_owned, np.cumsum(is_owned) - 1, -1),
        links=local_degrees,
    )


def _subscribe_to_owners(shard: Shard) -> None:
    ids, vertex_idx = np.unique(shard["id"], return_inverse=True)
    senders = shard.senders("id")
    owner_rows = np.flatnonzero(shard["slot"] >= 0)
    owner_row_idx = owner_rows[np.argsort(vertex_idx[owner_rows])][vertex_idx]
    owners = senders[owner_row_idx]
    slots = shard["slot"][owner_row_idx]
    shard.send(
        senders,
        owner=owners,
        slot=slots,
        degree=sums(vertex_idx, shard["links"], len(ids))[vertex_idx],
    )
    shard.send(owners, reader=senders, read_slot=slots)


def _reorder_known_vertices(shard: Shard) -> None:
    """Sort the known vertices into the order in which `publish_vertex_values` delivers their values."""
    directory_shards = shard.of(shard["ids"])
    vertex_columns = {
        f"{name}s": shard.answers(name, directory_shards)
        for name in ("owner", "slot", "degree")
    }
    vertex_columns |= {name: shard[name] for name in ("ids", "is_hub")}
    order = np.argsort(shard.distance(vertex_columns["owners"]), kind="stable")
    vertex_columns, new_idx = {
        name: values[order] for name, values in vertex_columns.items()
    }, np.argsort(order)
    ends, nbrs, _ = count_distinct_pairs(new_idx[shard["ends"]], new_idx[shard["nbrs"]])
    readers, read_slots, _ = count_distinct_pairs(shard["reader"], shard["read_slot"])
    _store_graph(
        shard, ends, nbrs, **vertex_columns, readers=readers, read_slots=read_slots
    )


def _store_graph(
    shard: Shard, ends: np.ndarray, nbrs: np.ndarray, **columns: np.ndarray
) -> None:
    """Store the resident columns and report the metrics that `ShardedGraph` reads."""
    is_forward = _is_forward_edge(
        columns["ids"], columns["degrees"], columns["is_hub"], ends, nbrs
    )
    shard.keep(**columns, ends=ends, nbrs=nbrs, rises=is_forward)
    forward_degrees = np.bincount(ends[is_forward])
    stored_degrees = np.bincount(ends)
    shard.report(
        vertices=(columns["owners"] == shard.number).sum(),
        edges=forward_degrees.sum(),
        hubs=columns["is_hub"].sum(),
    )
    shard.report(
        rising_wedges=forward_degrees @ (forward_degrees - 1) // 2,
        wedges=stored_degrees @ (stored_degrees - 1) // 2,
    )


def _mark_retained_edges(stays: Callable[[Shard], np.ndarray], shard: Shard) -> None:
    """Mark the adjacency entries that satisfy `stays`, and send the new partial degrees to the vertex owners."""
    is_retained = stays(shard)
    local_degrees = _count_local_degrees(
        shard["is_hub"],
        shard["ends"].compress(is_retained),
        shard["nbrs"].compress(is_retained),
    )
    nonzero_idx = np.flatnonzero(local_degrees)
    shard.send(
        shard["owners"][nonzero_idx],
        slot=shard["slots"][nonzero_idx],
        links=local_degrees[nonzero_idx],
    )
    shard.keep(is_kept=is_retained)


def _publish_degrees(shard: Shard) -> None:
    publish_vertex_values(
        shard, degree=sums(shard["slot"], shard["links"], count_owned_vertices(shard))
    )
    shard.keep(is_kept=shard["is_kept"])


def _build_subgraph(shard: Shard) -> None:
    ends, nbrs = (shard[side].compress(shard["is_kept"]) for side in ("ends", "nbrs"))
    unchanged_columns = {
        name: shard[name] for name in ("ids", "is_hub", "slots", *ROUTING_COLUMNS)
    }
    _store_graph(shard, ends, nbrs, degrees=shard["degree"], **unchanged_columns)
