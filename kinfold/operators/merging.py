"""Run the sequentially dependent steps of `merge_fragments` within a single task."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from math import inf

from kinfold.plans.pages import RowLookup

# A merge candidate is a (cost delta, partner) tuple. Any candidate that lowers the cost sorts before this sentinel.
_NO_CANDIDATE = (0, -inf)


class IncrementalMerger:
    """Track cluster merges, re-evaluating in each step only the just-merged clusters and their neighbours.

    `link_lookup` returns a cluster's initial rows of (partner, link count, own size, partner size). They are
    loaded into memory only when the cluster merges, and parallel links are then summed into one. So a highly
    fragmented community needs memory for its clusters, but never for all the links between them.
    """

    def __init__(self, link_lookup: RowLookup):
        self._links_of = link_lookup
        self._sizes: dict[int, int] = {}
        self._absorbed_by: dict[int, int] = {}
        # The loaded clusters and all their links, indexed by both endpoints.
        self._loaded: set[int] = set()
        self._links: dict[int, dict[int, int]] = defaultdict(dict)
        # Cache of each unloaded cluster's best candidate among the partners that were unloaded at the last lookup.
        self._outside_offers: dict[int, tuple] = {}
        self._n_held = self._n_read = 0

    def run(
        self,
        active_clusters: Iterable[int],
        max_held: float = inf,
        max_read: float = inf,
    ) -> None:
        """Run complete merge steps until no merge lowers the cost or a limit is reached.

        `active_clusters` must include one cluster from each pair that merges in the first step.
        """
        while self._n_read <= max_read and (
            merge_pairs := self._couples(active_clusters)
        ):
            if not all(
                self._load(cluster, max_held)
                for pair in merge_pairs
                for cluster in pair
            ):
                return
            for lower, higher in merge_pairs:
                self._merge(lower, higher)
            active_clusters = {
                cluster
                for lower, _ in merge_pairs
                for cluster in (lower, *self._links[lower])
            }

    def outcome(self) -> Iterator[tuple[int, int, int]]:
        """Return (old label, new label, new size) for each merged cluster."""
        roots: dict[int, int] = {}
        for higher, lower in reversed(self._absorbed_by.items()):
            roots[higher] = roots.setdefault(lower, lower)
        return ((cluster, root, self._sizes[root]) for cluster, root in roots.items())

    def _couples(self, active_clusters: Iterable[int]) -> set[tuple[int, int]]:
        get_best_partner = cache(self._pick)
        pairs = ((cluster, get_best_partner(cluster)) for cluster in active_clusters)
        return {
            (min(pair), max(pair))
            for pair in pairs
            if pair[1] is not None and get_best_partner(pair[1]) == pair[0]
        }

    def _pick(self, cluster: int) -> int | None:
        sizes = self._sizes
        loaded_links = self._links.get(cluster, {})
        best = min(
            [
                _NO_CANDIDATE,
                *(
                    (sizes[cluster] * sizes[other] - 2 * n_links, other)
                    for other, n_links in loaded_links.items()
                ),
            ]
        )
        if cluster not in self._loaded:
            best_unloaded = self._outside_offers.get(cluster)
            # A cached candidate is stale once its partner is loaded, but is still a lower bound for the remaining ones.
            if best_unloaded is None or (
                best_unloaded < best and best_unloaded[1] in self._loaded
            ):
                candidates = (
                    (size * other_size - 2 * n_links, other)
                    for other, n_links, size, other_size in self._outside_links(cluster)
                )
                best_unloaded = self._outside_offers[cluster] = min(
                    candidates, default=_NO_CANDIDATE
                )
            best = min(best, best_unloaded)
        return None if best == _NO_CANDIDATE else best[1]

    def _outside_links(self, cluster: int) -> Iterator[list[int]]:
        for row in self._links_of(cluster):
            self._n_read += 1
            if row[0] not in self._loaded:
                yield row

    def _load(self, cluster: int, max_held: float) -> bool:
        """Load a cluster's links into memory. Return False if `max_held` is exceeded, in which case merging must stop."""
        if cluster not in self._loaded:
            for other, n_links, size, other_size in self._outside_links(cluster):
                self._links[cluster][other] = self._links[other][cluster] = n_links
                self._sizes[cluster], self._sizes[other] = size, other_size
                self._n_held += 1
                if self._n_held + len(self._loaded) > max_held:
                    return False
            self._loaded.add(cluster)
        return True

    def _merge(self, lower: int, higher: int) -> None:
        self._absorbed_by[higher] = lower
        self._sizes[lower] += self._sizes.pop(higher)
        merged_links = self._links[lower]
        for other, n_links in self._links.pop(higher).items():
            del self._links[other][higher]
            self._n_held -= other == lower or other in merged_links
            if other != lower:
                merged_links[other] = self._links[other][lower] = (
                    merged_links.get(other, 0) + n_links
                )
