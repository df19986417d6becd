"""Edges between the candidates of a pivot (see `cohesion`), computed on a `ShardedGraph`.

The shard that owns a pivot scans the forward edges of its candidates. Most of those edges are local. The rest are
requested once per candidate, no matter how many of the shard's pivots share that candidate.
"""

import numpy as np
from pyspark.sql import DataFrame

from kinfold.functions.arrays import (
    count_distinct_pairs,
    pack_pairs,
    find_indices,
    find_indices_sorted,
    expand_ranges,
)
from kinfold.operators.sharded_graph import (
    HUB_DEGREE,
    MAX_PAIRS_PER_SHARD,
    ShardedGraph,
    count_owned_vertices,
    publish_vertex_values,
)
from kinfold.plans.shards import Shard, filter_blocks_by_columns


def find_oversized_pivots(graph: ShardedGraph, candidate_pairs: DataFrame) -> DataFrame:
    """Return each `pivot_id` that is too large for one shard: hubs, and pivots with over `HUB_DEGREE` candidates."""

    def get_owned_hubs(shard: Shard) -> dict[str, np.ndarray]:
        return {
            "pivot_id": shard["ids"][
                np.flatnonzero(shard["is_hub"][: count_owned_vertices(shard)])
            ]
        }

    hubs = graph.shards.reading("ids", "is_hub", "owners").rows(
        get_owned_hubs, "pivot_id bigint"
    )
    return hubs.union(
        candidate_pairs.groupBy("pivot_id")
        .count()
        .filter(f"count > {HUB_DEGREE}")
        .drop("count")
    )


def compute_sharded_support(
    graph: ShardedGraph, candidate_pairs: DataFrame
) -> DataFrame | None:
    """Return (pivot_id, id, links, candidates) rows. The input must exclude self-pairs and oversized pivots.

    Returns None if a pair is duplicated, references a vertex unknown to the pivot's shard, or overloads that shard.
    """
    shards = graph.shards
    routed_pairs = graph.to_owners(
        candidate_pairs.selectExpr("pivot_id AS id", "id AS candidate")
    )
    requests = shards.save(
        shards.apply(_load_claims, routed_pairs, shards.apply(tell_n_above)),
        "irregular",
    )
    if any(requests.measures["irregular"]):
        requests.discard()
        return None
    responses = shards.apply(
        answer_for_bonds, filter_blocks_by_columns(requests.df, "asked")
    )
    schema = "pivot_id bigint, id bigint, links bigint, candidates bigint"
    return shards.rows(
        _compute_support,
        schema,
        responses,
        filter_blocks_by_columns(requests.df, "pivots", "candidates"),
    )


def tell_n_above(shard: Shard) -> None:
    """Publish each vertex's forward degree, which is the cost of processing it as a candidate."""
    publish_vertex_values(
        shard,
        n_above=np.bincount(
            shard["ends"].compress(shard["rises"]),
            minlength=count_owned_vertices(shard),
        ),
    )


def request_candidate_edges(shard: Shard, candidates: np.ndarray) -> None:
    """Request the forward edges of the candidates owned by other shards."""
    remote_vertices = _get_remote_vertices(shard, candidates)
    shard.send(shard["owners"][remote_vertices], asked=shard["slots"][remote_vertices])


def answer_for_bonds(shard: Shard, is_live: np.ndarray | None = None) -> None:
    """Reply with the requested forward edges, limited to those that point to active vertices if `is_live` is given."""
    if not len(requested := shard["asked"]):
        return
    requesters, (lengths, neighbors) = shard.senders("asked"), _get_forward_neighbors(
        shard, requested, is_live
    )
    request_idx, edge_idx = expand_ranges(
        (np.cumsum(lengths) - lengths)[requested], lengths[requested]
    )
    shard.send(requesters, n_answers=lengths[requested])
    shard.send(
        requesters[request_idx],
        above_owner=shard["owners"][neighbors[edge_idx]],
        above_slot=shard["slots"][neighbors[edge_idx]],
    )


def find_candidate_edges(
    shard: Shard,
    pivots: np.ndarray,
    candidates: np.ndarray,
    is_live: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the two (pivot, candidate) pairs joined by each edge between a pivot's candidates.

    The responses from other shards must have arrived, and the pairs must be sorted in ascending order.
    """
    lengths, local_neighbors = _get_forward_neighbors(shard, candidates, is_live)
    lengths[_get_remote_vertices(shard, candidates)] = shard["n_answers"]
    vertex_keys = pack_pairs(shard.distance(shard["owners"]), shard["slots"])
    fetched_neighbors = find_indices_sorted(
        vertex_keys,
        pack_pairs(shard.distance(shard["above_owner"]), shard["above_slot"]),
    )
    src_idx, edge_idx = expand_ranges(
        (np.cumsum(lengths) - lengths)[candidates], lengths[candidates]
    )
    dst_idx = find_indices_sorted(
        pack_pairs(pivots, candidates),
        pack_pairs(
            pivots[src_idx], np.append(local_neighbors, fetched_neighbors)[edge_idx]
        ),
    )
    return src_idx[dst_idx >= 0], dst_idx[dst_idx >= 0]


def _get_remote_vertices(shard: Shard, vertices: np.ndarray) -> np.ndarray:
    """Return the distinct `vertices` owned by other shards, in the order in which responses arrive."""
    n_owned = count_owned_vertices(shard)
    return np.flatnonzero(np.bincount(vertices)[n_owned:]) + n_owned


def _get_forward_neighbors(
    shard: Shard, vertices: np.ndarray, is_live: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the locally stored forward edges of `vertices` as a count per known vertex and an array of neighbours."""
    is_requested = np.zeros(len(shard["owners"]), bool)
    is_requested[vertices] = True
    forward_idx = np.flatnonzero(is_requested[shard["ends"]] & shard["rises"])
    if is_live is not None:
        forward_idx = forward_idx.compress(is_live[shard["nbrs"][forward_idx]])
    return (
        np.bincount(shard["ends"][forward_idx], minlength=len(is_requested)),
        shard["nbrs"][forward_idx],
    )


def _load_claims(shard: Shard) -> None:
    pivots, candidates, counts = count_distinct_pairs(
        shard["slot"], find_indices(shard["ids"], shard["candidate"])
    )
    # A -1 (not found) on either side of a pair makes the unpacked pivot negative, so one check covers both.
    if (
        (pivots < 0).any()
        or (counts > 1).any()
        or shard["n_above"][candidates].sum() > MAX_PAIRS_PER_SHARD
    ):
        shard.report(irregular=1)
    else:
        request_candidate_edges(shard, candidates)
        shard.keep(pivots=pivots, candidates=candidates)


def _compute_support(shard: Shard) -> dict[str, np.ndarray]:
    pivots = shard["pivots"]
    candidates = shard["candidates"]
    ids = shard["ids"]
    links = np.bincount(
        np.concatenate(find_candidate_edges(shard, pivots, candidates)),
        minlength=len(pivots),
    )
    return {
        "pivot_id": ids[pivots],
        "id": ids[candidates],
        "links": links,
        "candidates": np.bincount(pivots)[pivots],
    }
