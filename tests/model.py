"""Brute-force reference implementations of the algorithms in plain Python, used as test oracles.

A graph is a dict from each vertex to the set of its neighbours, and a clustering is a dict from each
vertex to its label.
"""

import hashlib
import math
import re
import sys
from collections import Counter, defaultdict
from itertools import combinations

INTEGER = re.compile(r"[+-]?[0-9]+")


def parse_pair(line, sep=","):
    fields = [field.strip(" \t\n\v\f\r") for field in line.split(sep)[:2]]
    if len(fields) < 2 or not all(INTEGER.fullmatch(field) for field in fields):
        return None
    pair = tuple(int(field) for field in fields)
    return pair if all(-(2**63) <= number < 2**63 for number in pair) else None


def build_graph(pairs, vertices=()):
    graph = {v: set() for v in vertices}
    for a, b in pairs:
        if a is not None and b is not None:
            graph.setdefault(a, set()).update({b} - {a})
            graph.setdefault(b, set()).update({a} - {b})
    return graph


def restricted(graph, vertices):
    vertices = set(vertices)
    return {v: graph.get(v, set()) & vertices for v in vertices}


def list_edges(graph):
    return [(a, b) for a, neighbors in graph.items() for b in neighbors if a < b]


def seeded_order(seed=42):
    return lambda v: (int(hashlib.md5(f"{seed}:{v}".encode()).hexdigest()[:15], 16), v)


def priority_order(priorities):
    valid_priorities = {
        v: p for v, p in priorities if p is not None and not math.isnan(p)
    }
    return lambda v: (valid_priorities.get(v, sys.float_info.max), v)


def prune_candidates(graph, candidates, threshold, passes):
    completed_passes = 0
    while completed_passes < passes:
        cutoff = threshold * (len(candidates) - 1)
        retained = {v for v in candidates if 100 * len(graph[v] & candidates) >= cutoff}
        if retained == candidates:
            break
        candidates, completed_passes = retained, completed_passes + 1
    return candidates


def pivot_rounds(graph, order=None, passes=0, threshold=50, max_rounds=math.inf):
    """Map each vertex to (pivot, round); `threshold` is a number or a function of the round."""
    rank = {v: (order or seeded_order())(v) for v in graph}
    unassigned, result, round_no = set(graph), {}, 0
    while unassigned and round_no < max_rounds:
        round_no += 1
        round_threshold = threshold(round_no) if callable(threshold) else threshold
        pivots = [
            v
            for v in unassigned
            if all(rank[v] < rank[u] for u in graph[v] & unassigned)
        ]
        for pivot in sorted(pivots, key=rank.get):
            for v in {pivot} | prune_candidates(
                graph, graph[pivot] & unassigned, round_threshold, passes
            ):
                result.setdefault(v, (pivot, round_no))
        unassigned -= result.keys()
    return result | {v: (v, None) for v in unassigned}


def pivot_labels(graph, **options):
    return {v: pivot for v, (pivot, _) in pivot_rounds(graph, **options).items()}


def sequential_pivot_labels(graph, order=None):
    labels = {}
    for pivot in sorted(graph, key=order or seeded_order()):
        if pivot not in labels:
            for v in {pivot} | graph[pivot]:
                labels.setdefault(v, pivot)
    return labels


def count_cut_and_missing_edges(graph, labels):
    edges = list_edges(graph)
    intra_edges = sum(labels[a] == labels[b] for a, b in edges)
    intra_pairs = sum(math.comb(size, 2) for size in Counter(labels.values()).values())
    return len(edges) - intra_edges, intra_pairs - intra_edges


def cost(graph, labels):
    return sum(count_cut_and_missing_edges(graph, labels))


def brute_force_cost(graph, labels):
    return sum(
        (labels[a] == labels[b]) != (b in graph[a]) for a, b in combinations(graph, 2)
    )


def cluster_scores(graph, labels):
    """Return (label, size, intra-cluster edges, missing edges, cut edges) for each cluster."""
    intra_edges, cut_edges = Counter(), Counter()
    for a, b in list_edges(graph):
        if labels[a] == labels[b]:
            intra_edges[labels[a]] += 1
        else:
            cut_edges.update([labels[a], labels[b]])
    sizes = Counter(labels.values())
    return [
        (c, n, intra_edges[c], math.comb(n, 2) - intra_edges[c], cut_edges[c])
        for c, n in sizes.items()
    ]


def best_moves(graph, labels):
    """Map each vertex with a cost-reducing move to its best (cost delta, target cluster)."""
    sizes, moves = Counter(labels.values()), {}
    for v, current_label in labels.items():
        edge_counts = Counter(labels[u] for u in graph[v])
        current_cost = sizes[current_label] - 1 - 2 * edge_counts[current_label]
        best = min(
            (
                (sizes[c] - 2 * n - current_cost, c)
                for c, n in edge_counts.items()
                if c != current_label
            ),
            default=(0, current_label),
        )
        if best[0] < 0:
            moves[v] = best
    return moves


def independent_moves(moves, labels):
    moves_by_cluster = defaultdict(list)
    for v, (delta, target) in moves.items():
        moves_by_cluster[labels[v]].append((delta, v))
        moves_by_cluster[target].append((delta, v))
    best_vertex = {
        cluster: min(candidates)[1] for cluster, candidates in moves_by_cluster.items()
    }
    return {
        v: move
        for v, move in moves.items()
        if best_vertex[labels[v]] == best_vertex[move[1]] == v
    }


def local_search(graph, labels, steps=10, monotone=False):
    """Return (number of vertices moved, clustering) for each step, starting with the input clustering."""
    trace = [(0, labels)]
    for _ in range(steps):
        moves = best_moves(graph, labels)
        if monotone:
            moves = independent_moves(moves, labels)
        if not moves:
            break
        labels = labels | {v: target for v, (_, target) in moves.items()}
        trace.append((len(moves), labels))
    return trace


def refined(graph, labels, **options):
    return local_search(graph, labels, **options)[-1][1]


def merged_fragments(graph, labels):
    while True:
        sizes = Counter(labels.values())
        edge_counts = Counter(
            (labels[a], labels[b])
            for a in graph
            for b in graph[a]
            if labels[a] != labels[b]
        )
        merge_candidates = defaultdict(list)
        for (a, b), n in edge_counts.items():
            if 2 * n > sizes[a] * sizes[b]:
                merge_candidates[a].append((sizes[a] * sizes[b] - 2 * n, b))
        if not merge_candidates:
            return labels
        best_match = {a: min(options)[1] for a, options in merge_candidates.items()}
        label_mapping = {
            a: b for a, b in best_match.items() if best_match[b] == a and b < a
        }
        labels = {v: label_mapping.get(c, c) for v, c in labels.items()}


def find_evictions(graph, labels):
    for label in set(labels.values()):
        members = {v for v in labels if labels[v] == label}
        remaining = set(members)
        while (
            2
            * (
                min_degree_entry := min(
                    (len(graph[v] & remaining), v) for v in remaining
                )
            )[0]
            < len(remaining) - 1
        ):
            remaining.remove(min_degree_entry[1])
        yield from (
            (v, label, v not in remaining, min(remaining) if v in remaining else v)
            for v in members
        )


def components(graph):
    labels = {}
    for start in sorted(graph):
        stack = [start]
        while stack:
            v = stack.pop()
            if v not in labels:
                labels[v] = start
                stack.extend(graph[v])
    return labels


def fused(graph, solutions):
    """Fuse (solution, vertex, label) rows into one clustering, keeping the lower-cost labels in each region."""
    current = {v: v for v in graph}
    for name in sorted({row[0] for row in solutions}, key=str.encode):
        vertex_labels, min_vertex_by_label = defaultdict(set), {}
        for _, v, label in (row for row in solutions if row[0] == name):
            vertex_labels[v].add(label)
        candidate = {
            v: (
                min_vertex_by_label.setdefault(*vertex_labels[v], v)
                if len(vertex_labels[v]) == 1
                else v
            )
            for v in sorted(graph)
        }
        regions = defaultdict(list)
        for v, region in components(
            build_graph([*current.items(), *candidate.items()])
        ).items():
            regions[region].append(v)
        for members in regions.values():
            before, after = (
                {v: labels[v] for v in members} for labels in (current, candidate)
            )
            if cost(restricted(graph, members), after) < cost(
                restricted(graph, members), before
            ):
                current |= after
    return current


def latest_changes(changes):
    """Map each edge to its latest (is present, change id), from rows of (change_id, changed_at, kind, src, dst)."""
    latest = {}
    for change_id, _, kind, a, b in sorted(changes, key=lambda row: (row[1], row[0])):
        if kind in ("add", "remove") and None not in (a, b) and a != b:
            latest[min(a, b), max(a, b)] = (kind == "add", change_id)
    return latest
