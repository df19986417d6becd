"""Count and pack bad triangles, which consist of a centre vertex and two non-adjacent neighbours.

Every clustering has a disagreement on at least one of a bad triangle's three vertex pairs.
"""

import logging
import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, row_number

from kinfold.functions.counting import pair_count, sum_columns
from kinfold.operators.edges import adjacency, attach_to_ends, canonical_edges
from kinfold.operators.graph import Graph
from kinfold.operators.sharded_triangles import find_open_wedges
from kinfold.plans.joins import broadcast_if_small, join_skewed, union_by_name
from kinfold.plans.snapshots import Snapshot, snapshot, temporary_snapshots

log = logging.getLogger(__name__)

# Approximate number of a centre's edges that are paired within one window partition.
_BUCKET_EDGES = 1024
# Random pairing continues while the wedges per edge exceed this limit or the maximum degree exceeds
# _BUCKET_EDGES, provided the last pass reduced that metric to at most _USEFUL_SHRINKAGE times its previous value.
_FEW_WEDGES_PER_EDGE = 8
_USEFUL_SHRINKAGE = 0.8

# SQL expressions for the three vertex pairs of a (center, src, dst) row with src < dst, smaller endpoint first.
_SIDES = (
    ("src", "dst"),
    ("least(center, src)", "greatest(center, src)"),
    ("least(center, dst)", "greatest(center, dst)"),
)


def triangles(edges: DataFrame | Graph) -> DataFrame:
    """List each triangle once in (src, dst, tips) rows: its two lowest-degree vertices, with the third in `tips`."""
    adjacency_df = snapshot(_uphill_lists(Graph.of(edges))).df
    base_edges_df = adjacency_df.filter("size(above) > 1").selectExpr(
        "src", "explode(above) AS dst", "above"
    )
    joined_df = join_skewed(base_edges_df, adjacency_df.toDF("dst", "above_dst"), "dst")
    return joined_df.selectExpr(
        "src", "dst", "array_intersect(above, above_dst) AS tips"
    )


def bad_triangle_counts(edges: DataFrame | Graph) -> DataFrame:
    """Return each vertex's `degree` and its counts of adjacent (`triangles`) and non-adjacent neighbour pairs.

    Only triangles are enumerated. A hub can have billions of `bad_triangles`, so those are derived by subtraction.
    """
    graph = Graph.of(edges).saved(with_degrees=True)
    exploded_df = triangles(graph).selectExpr(
        "size(tips) AS fan", "posexplode(concat(array(src, dst), tips)) AS (place, id)"
    )
    partial_counts_df = exploded_df.selectExpr(
        "id", "if(place < 2, fan, 1) AS triangles"
    ).filter("triangles > 0")
    degree_dfs = (
        [graph.vertices, graph.degrees()]
        if graph.saved_degrees is None
        else [graph.saved_degrees]
    )
    counts_df = (
        union_by_name([*degree_dfs, partial_counts_df])
        .groupBy("id")
        .agg(*sum_columns("degree", "triangles"))
    )
    return counts_df.withColumn(
        "bad_triangles", pair_count("degree") - col("triangles")
    )


def bad_triangle_packing(edges: DataFrame | Graph) -> DataFrame:
    """Return a maximal set of bad triangles that share no vertex pair, as (center, end_a, end_b) rows.

    Every clustering has at least one disagreement in each, so the row count is a lower bound on its disagreements.

    Enumerating all wedges (two edges sharing a centre) would be quadratic in a hub's degree. Instead, the edges
    at each centre are first paired at random, at linear cost, which consumes nearly all of a hub's edges.
    The bad triangles among the remaining edges are then enumerated to make the set maximal.
    """
    with temporary_snapshots() as keep:
        graph = Graph.of(edges).partitioned().saved()
        paired_batches, unused_edges_df = _pack_by_random_pairing(graph)
        residual_graph = (
            Graph.of(unused_edges_df).partitioned()
            if paired_batches and graph.sharded is not None
            else graph
        )
        if residual_graph.sharded is not None and residual_graph.sharded.is_narrow:
            # Every edge outside the residual graph belongs to a triangle that has already been selected.
            candidates, blocked_dfs = canonical_edges(
                find_open_wedges(residual_graph.sharded)
            ), [_explode_wedge_pairs(batch.df) for batch in paired_batches]
        else:
            candidates, blocked_dfs = _find_bad_triangles(unused_edges_df, graph), [
                batch.df for batch in paired_batches
            ]
        if blocked_dfs:
            candidates = _exclude_blocked_wedges(candidates, union_by_name(blocked_dfs))
        batches = [
            keep(batch)
            for batch in paired_batches + _select_disjoint_triangles(candidates)
        ]
    log.info(
        "no clustering has fewer than %d disagreements",
        sum(batch.rows for batch in batches),
    )
    return union_by_name(batch.df for batch in batches).selectExpr(
        "center", "src AS end_a", "dst AS end_b"
    )


def _uphill_lists(graph: Graph) -> DataFrame:
    """Return degree-oriented adjacency lists as (src, above) rows.

    With m edges, a list has at most sqrt(2m) entries, and a hub's list is nearly empty.
    """
    return graph.uphill().edges.groupBy("src").agg(expr("collect_list(dst) AS above"))


def _pack_by_random_pairing(graph: Graph) -> tuple[list[Snapshot], DataFrame]:
    """Find disjoint bad triangles by repeated random pairing, and return them with the unused edges.

    A centre with degree above 4 sqrt(m) has far more neighbour pairs than can be adjacent or already used. It
    loses most of its edges in every pass, so no vertex of such high degree remains.
    """
    blocked = unused_edges_df = canonical_edges(graph.edges)
    limits = {"wedges": _FEW_WEDGES_PER_EDGE * graph.n_edges, "widest": _BUCKET_EDGES}
    batches, previous_metrics = [], dict.fromkeys(limits, math.inf)
    while True:
        degrees = snapshot(
            (Graph(unused_edges_df, graph.vertices) if batches else graph).degrees(),
            graph.size,
            wedges=expr("coalesce(sum(degree / 2 * (degree - 1)), 0)"),
            widest=expr("coalesce(max(degree), 0)"),
        )
        if not any(
            limits[name]
            < degrees.measures[name]
            <= _USEFUL_SHRINKAGE * previous_metrics[name]
            for name in limits
        ):
            return batches, unused_edges_df
        if batches or graph.sharded is None:
            edge_degrees_df = attach_to_ends(
                unused_edges_df,
                broadcast_if_small(degrees.df, degrees.rows),
                degree="degree",
            )
        else:
            edge_degrees_df = graph.with_degrees()
        proposals_df = _flag_accepted_proposals(
            _sample_random_wedges(edge_degrees_df, seed=len(batches)), blocked
        )
        flagged = snapshot(proposals_df, graph.size, found=expr("count_if(holds)"))
        batches.append(
            replace(
                flagged,
                df=flagged.df.filter("holds").drop("holds"),
                rows=flagged.measures["found"],
            )
        )
        rejected_edges_df = flagged.df.filter("NOT holds").selectExpr(
            "center", "explode(array_distinct(array(src, dst)))"
        )
        unused_edges_df = canonical_edges(rejected_edges_df.toDF("src", "dst"))
        blocked, previous_metrics = (
            union_by_name([blocked, batches[-1].df]),
            degrees.measures,
        )


def _flag_accepted_proposals(proposals_df: DataFrame, blocked: DataFrame) -> DataFrame:
    """Flag the accepted proposals in a `holds` column.

    Each edge appears in only one proposal, so proposals can conflict only on their non-adjacent pair.
    """
    ranked_df = proposals_df.withColumn(
        "first_center", F.min("center").over(Window.partitionBy("src", "dst"))
    )
    joined_df = ranked_df.join(
        blocked.selectExpr("src", "dst", "true AS is_blocked"), ["src", "dst"], "left"
    )
    is_accepted_expr = (
        "src <> dst AND center = first_center AND is_blocked IS NULL AS holds"
    )
    return joined_df.selectExpr("center", "src", "dst", is_accepted_expr)


def _find_bad_triangles(unused_edges_df: DataFrame, graph: Graph) -> DataFrame:
    """Return (center, src, dst) for each wedge of unused edges whose outer endpoints are not adjacent.

    A centre's neighbours are sorted by degree, and each is paired with the later ones that are not in its own
    oriented adjacency list. Adjacent pairs, nearly all that remain in a dense community, are never materialized.
    """
    degrees_df = broadcast_if_small(graph.degrees(), graph.n_vertices)
    nbr_degrees_df = join_skewed(
        adjacency(unused_edges_df), degrees_df, {"nbr": "id"}, "left"
    )
    sorted_nbrs_df = nbr_degrees_df.groupBy("id").agg(
        expr("sort_array(collect_list(struct(degree, nbr))).nbr AS spokes")
    )
    exploded_df = sorted_nbrs_df.selectExpr(
        "*", "posexplode(slice(spokes, 1, size(spokes) - 1)) AS (place, src)"
    )
    later_nbrs_df = exploded_df.selectExpr(
        "id AS center", "src", "slice(spokes, place + 2, size(spokes)) AS later"
    )
    joined_df = join_skewed(later_nbrs_df, _uphill_lists(graph), "src", "left")
    return canonical_edges(
        joined_df.selectExpr(
            "center", "src", "explode(array_except(later, nvl(above, array()))) AS dst"
        )
    )


def _sample_random_wedges(edge_degrees_df: DataFrame, seed: int) -> DataFrame:
    """Assign each edge to its higher-degree endpoint and pair each centre's edges at random.

    A leftover edge is paired with itself.
    """
    dst_is_center = "src_degree <= dst_degree"
    center_edges_df = edge_degrees_df.selectExpr(
        f"if({dst_is_center}, dst, src) AS center",
        f"if({dst_is_center}, src, dst) AS src",
        f"pmod(xxhash64(src, dst, {seed}), ceil(greatest(src_degree, dst_degree) / {_BUCKET_EDGES})) AS bucket",
    )
    # The hash does not compress, so recompute it after the shuffle.
    sort_key = expr(f"xxhash64(least(center, src), greatest(center, src), {seed})")
    center_edges_df = center_edges_df.repartition("center", "bucket").withColumn(
        "draw", sort_key
    )
    window = Window.partitionBy("center", "bucket").orderBy("draw", "src")
    numbered_df = center_edges_df.withColumns(
        {"dst": lead("src").over(window), "place": row_number().over(window)}
    )
    # Pair each odd-numbered row with the next row.
    return canonical_edges(
        numbered_df.filter("bit_get(place, 0) = 1").selectExpr(
            "center", "src", "nvl(dst, src) AS dst"
        )
    )


def _select_disjoint_triangles(candidates: DataFrame) -> list[Snapshot]:
    """Build a maximal disjoint subset by repeatedly selecting triangles ranked first on all three pairs (Luby, 1986)."""
    remaining = snapshot(candidates)
    batches = []
    while remaining.rows:
        priority_expr = f"struct(xxhash64(center, src, dst, {len(batches)}), center, src, dst) AS bid"
        min_priority_df = (
            _explode_wedge_pairs(remaining.df, priority_expr)
            .groupBy("src", "dst")
            .agg(expr("min(bid) AS bid"))
        )
        selected_df = (
            min_priority_df.groupBy("bid.center", "bid.src", "bid.dst")
            .count()
            .filter("count = 3")
            .drop("count")
        )
        batches.append(snapshot(selected_df, remaining.rows))
        remaining_df = remaining.df
        used_pairs_df = _explode_wedge_pairs(batches[-1].df)
        for low, high in _SIDES:
            remaining_df = remaining_df.selectExpr(
                "center", "src", "dst", f"{low} AS low", f"{high} AS high"
            )
            remaining_df = join_skewed(
                remaining_df, used_pairs_df, {"low": "src", "high": "dst"}, "left_anti"
            )
        remaining = remaining.replaced_by(remaining_df.drop("low", "high"))
    return batches or [remaining]


def _explode_wedge_pairs(wedges: DataFrame, *keep: str) -> DataFrame:
    stack_args = ", ".join(endpoint for side in _SIDES for endpoint in side)
    return wedges.selectExpr(*keep, f"stack(3, {stack_args}) AS (src, dst)")


def _exclude_blocked_wedges(wedges: DataFrame, blocked: DataFrame) -> DataFrame:
    return join_skewed(
        wedges, blocked.select("src", "dst"), ["src", "dst"], "left_anti"
    )
