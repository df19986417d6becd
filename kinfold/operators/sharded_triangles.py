"""Triangle counting and open wedge detection on a sparse `ShardedGraph`.

A *wedge* is a pair of edges that share a centre vertex. Each shard deduplicates its wedges' outer endpoint pairs and
sends one edge lookup per pair, to the shard that would store that edge in its low-to-high (`rises`) orientation.
"""

import numpy as np
from pyspark.sql import DataFrame

from kinfold.functions.arrays import (
    pack_pairs,
    find_indices,
    expand_ranges,
    sums,
    unpack_pairs,
)
from kinfold.operators.sharded_graph import ShardedGraph, edge_columns, rises
from kinfold.plans.shards import Shard


def count_common_neighbors(graph: ShardedGraph) -> DataFrame:
    """Return (src, dst, src_degree, dst_degree, common) per edge, where `common` counts the shared neighbours."""
    responses_df = graph.shards.apply(
        _answer_edge_requests,
        graph.shards.apply(lambda shard: _request_closing_edges(shard, shard["rises"])),
    )
    schema = (
        "src bigint, dst bigint, src_degree bigint, dst_degree bigint, common bigint"
    )
    return graph.shards.rows(_emit_common_neighbor_counts, schema, responses_df)


def find_open_wedges(graph: ShardedGraph) -> DataFrame:
    """Return (center, src, dst) for each wedge whose outer endpoints are not adjacent. Requires `graph.is_narrow`."""
    responses_df = graph.shards.apply(
        _answer_edge_requests,
        graph.shards.apply(lambda shard: _request_closing_edges(shard, slice(None))),
    )
    return graph.shards.rows(
        _emit_open_wedges, "center bigint, src bigint, dst bigint", responses_df
    )


def _enumerate_wedges(
    shard: Shard, edge_selector: np.ndarray | slice
) -> tuple[np.ndarray, ...]:
    """Enumerate the wedges formed by the selected adjacency entries.

    Returns each wedge's two indices into the selection and the index of its outer endpoint pair, followed by the low
    and high endpoint of each distinct pair.
    """
    ends = shard["ends"][edge_selector]
    nbrs = shard["nbrs"][edge_selector]
    next_idx = np.arange(len(ends)) + 1
    left_idx, right_idx = expand_ranges(
        next_idx, np.cumsum(np.bincount(ends))[ends] - next_idx
    )
    unique_pairs, pair_idx = np.unique(
        pack_pairs(nbrs[left_idx], nbrs[right_idx]), return_inverse=True
    )
    first, second = unpack_pairs(unique_pairs)
    low = np.where(rises(shard, first, second), first, second)
    return left_idx, right_idx, pair_idx, low, first + second - low


def _request_closing_edges(shard: Shard, edge_selector: np.ndarray | slice) -> None:
    *_, pair_idx, low, high = _enumerate_wedges(shard, edge_selector)
    shard.send(
        shard["owners"][low],
        low=shard["slots"][low],
        high=shard["ids"][high],
        times=np.bincount(pair_idx),
    )


def _answer_edge_requests(shard: Shard) -> None:
    edge_keys = pack_pairs(shard["ends"], shard["nbrs"])[shard["rises"]]
    match_idx = find_indices(
        edge_keys, pack_pairs(shard["low"], find_indices(shard["ids"], shard["high"]))
    )
    shard.send(shard.senders("low"), is_linked=match_idx >= 0)
    shard.keep(
        closed=sums(
            match_idx[match_idx >= 0], shard["times"][match_idx >= 0], len(edge_keys)
        )
    )


def _emit_common_neighbor_counts(shard: Shard) -> dict[str, np.ndarray]:
    left_idx, right_idx, pair_idx, low, _ = _enumerate_wedges(shard, shard["rises"])
    closed_idx = np.flatnonzero(
        shard.answers("is_linked", shard["owners"][low])[pair_idx]
    )
    closed_wedge_counts = np.bincount(
        np.concatenate([left_idx[closed_idx], right_idx[closed_idx]]),
        minlength=len(shard["closed"]),
    )
    return edge_columns(shard, degree="degrees") | {
        "common": shard["closed"] + closed_wedge_counts
    }


def _emit_open_wedges(shard: Shard) -> dict[str, np.ndarray]:
    left_idx, right_idx, pair_idx, low, _ = _enumerate_wedges(shard, slice(None))
    is_open = ~shard.answers("is_linked", shard["owners"][low]).astype(bool)[pair_idx]
    ids = shard["ids"]
    left_idx = left_idx[is_open]
    right_idx = right_idx[is_open]
    return {
        "center": ids[shard["ends"][left_idx]],
        "src": ids[shard["nbrs"][left_idx]],
        "dst": ids[shard["nbrs"][right_idx]],
    }
