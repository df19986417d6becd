"""Clustering items that occur together, such as the parts of an order, from rows of (basket, id).

Two items are linked if they share a basket. That graph is never built for the clustering, because one
large basket alone would give it more edges than any cluster could hold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from kinfold.errors import RoundLimitError
from kinfold.functions import bitmaps
from kinfold.functions.priority import DEFAULT_SEED, seeded_priority
from kinfold.operators.clustering import (
    CLUSTERED_SCHEMA,
    COUNT_PIVOTS,
    DEFAULT_MAX_ROUNDS,
    with_round_number,
    log_round,
    run_unfiltered_round,
)
from kinfold.operators.edges import attach_to_ends
from kinfold.operators.pivots import VertexOrder
from kinfold.operators.scoring import (
    compute_edge_contributions,
    aggregate_cluster_scores,
)
from kinfold.plans.joins import (
    broadcast_if_small,
    join_many_to_many,
    join_skewed,
    pairs_within,
    union_by_name,
)
from kinfold.plans.literals import create_literal_table
from kinfold.plans.positions import with_position
from kinfold.plans.snapshots import snapshot

# The links of a basket with this many items or more are counted in bulk.
MIN_BULK_SIZE = 64

# Kinds share a row of a bitmap only if they have equally many items, so that all its bits weigh the same.
_BLOCK_KEY = ["items", "block"]


def basket_cluster(
    baskets: DataFrame, seed: int = DEFAULT_SEED, max_rounds: int = DEFAULT_MAX_ROUNDS
) -> DataFrame:
    """What `pivot_cluster` gives on the graph of items that share a basket, at a cost linear in the rows.

    Only a basket's earliest item can be a pivot, and it then claims all the others. So each round runs
    on one star per basket, which has the same pivots and claims as the basket's clique.
    """
    order = VertexOrder(seed)
    members = snapshot(
        _distinct_memberships(baskets)
        .toDF("basket", "dst")
        .withColumn("priority", seeded_priority("dst", seed))
    )
    remaining = members.df.select("dst").distinct().count()
    stars, waiting, rounds = members, members.df, []
    while remaining:
        if len(rounds) == max_rounds:
            raise RoundLimitError(
                f"{remaining} items are still unclustered after {max_rounds} rounds"
            )
        stars = stars.replaced_by(_build_star_edges(waiting, stars.rows))
        assigned = snapshot(
            run_unfiltered_round(stars.df, remaining, order),
            stars.rows,
            pivots=expr(COUNT_PIVOTS),
        )
        rounds.append(with_round_number(assigned.df, len(rounds) + 1))
        log_round(len(rounds), remaining, assigned.measures["pivots"], assigned.rows)
        remaining -= assigned.rows
        leaving = broadcast_if_small(assigned.df, assigned.rows)
        waiting = join_skewed(stars.df.drop("src"), leaving, {"dst": "id"}, "left_anti")
    stars.discard()
    return (
        union_by_name(rounds)
        if rounds
        else create_literal_table(baskets.sparkSession, [], CLUSTERED_SCHEMA)
    )


def basket_cluster_scores(
    baskets: DataFrame, assignment: DataFrame, min_bulk_size: int = MIN_BULK_SIZE
) -> DataFrame:
    """What `cluster_scores` gives on the graph of items that share a basket. Every item must be assigned.

    A pair that shares several baskets is one edge, so the links of ordinary baskets have to be listed
    and deduplicated. Those of large baskets, however many, are not: items that lie in the same large baskets
    are of one *kind*, and their links follow from how many there are. Where large baskets overlap, a kind's
    neighbours are the union of their bitmaps. Heavy overlap makes that quadratic, as any exact count is, but
    a row then stands for up to 512 pairs, and the rows are spread evenly.
    """
    members = snapshot(_distinct_memberships(baskets))
    sizes = members.df.groupBy("basket").agg(expr("count(*) AS size"))
    large = snapshot(sizes.filter(col("size") >= min_bulk_size), members.rows)
    labels = assignment.select("id", "cluster_id")
    if not large.rows:
        return aggregate_cluster_scores(
            _tally_explicit_pairs(_distinct_item_pairs(members.df), labels), assignment
        )

    sized = join_skewed(
        members.df, broadcast_if_small(large.df, large.rows), "basket", "left"
    )
    in_bulk = snapshot(sized.filter("size IS NOT NULL")).df
    items = snapshot(_group_by_basket_set(in_bulk)).df
    holdings = snapshot(
        join_skewed(in_bulk, items.filter("id = kind"), "id").select(
            "kind", "home", "basket"
        )
    ).df
    listed = _drop_large_basket_pairs(
        snapshot(_distinct_item_pairs(sized.filter("size IS NULL"))).df, items, holdings
    )
    tallies = [
        _tally_explicit_pairs(listed, labels),
        _tally_large_basket_edges(items.join(labels, "id"), holdings),
    ]
    return aggregate_cluster_scores(union_by_name(tallies), assignment)


def _distinct_memberships(baskets: DataFrame) -> DataFrame:
    return (
        baskets.select("basket", "id")
        .filter("basket IS NOT NULL AND id IS NOT NULL")
        .distinct()
    )


def _build_star_edges(members: DataFrame, max_rows: int) -> DataFrame:
    """Add `src` to rows of (basket, dst, priority): the basket's earliest item."""
    earliest = members.groupBy("basket").agg(
        expr("min(struct(priority, dst)).dst AS src")
    )
    return join_skewed(
        members, broadcast_if_small(earliest, max_rows), "basket", "left"
    )


def _distinct_item_pairs(members: DataFrame) -> DataFrame:
    return pairs_within(members, "basket", "id").select("src", "dst").distinct()


def _tally_explicit_pairs(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    return compute_edge_contributions(
        attach_to_ends(pairs, labels, cluster="cluster_id")
    )


def _group_by_basket_set(in_bulk: DataFrame) -> DataFrame:
    """Rows of (id, home, n_baskets, kind): an item's largest basket, and the least item in the same baskets.

    Sets of baskets are compared by two sums of 64-bit hashes, since a popular item's list has no bound.
    """
    sums = ", ".join(
        f"sum(cast(xxhash64(basket, {salt}) AS decimal(38, 0)))" for salt in (1, 2)
    )
    items = in_bulk.groupBy("id").agg(
        expr("max(struct(size, basket)).basket AS home"),
        expr("count(*) AS n_baskets"),
        expr(f"concat_ws(':', {sums}) AS baskets"),
    )
    kinds = items.groupBy("baskets").agg(expr("min(id) AS kind"))
    return join_skewed(items, kinds, "baskets").drop("baskets")


def _drop_large_basket_pairs(
    pairs: DataFrame, items: DataFrame, holdings: DataFrame
) -> DataFrame:
    """The pairs that share no large basket. The end that is in fewer of them has each looked up at the other."""
    ends = attach_to_ends(pairs, items, end="struct(n_baskets, kind)")
    kinds = ends.selectExpr(
        "*",
        "least(src_end, dst_end).kind AS rare",
        "greatest(src_end, dst_end).kind AS common",
    )
    tried = join_skewed(
        kinds.select("rare", "common").distinct(),
        holdings.drop("home"),
        {"rare": "kind"},
    )
    linked = join_skewed(
        tried, holdings, {"basket": "basket", "common": "kind"}, "left_semi"
    )
    return pairs.join(
        join_skewed(kinds, linked, ["rare", "common"], "left_semi"),
        ["src", "dst"],
        "left_anti",
    )


def _tally_large_basket_edges(items: DataFrame, holdings: DataFrame) -> DataFrame:
    """Rows of (cluster_id, inside, cut) for the edges between items that share a large basket."""
    weights = snapshot(
        items.groupBy("cluster_id", "kind").agg(expr("count(*) AS items"))
    ).df
    within = _count_reachable_items(
        weights, holdings, ["cluster_id"]
    ).withColumnRenamed("reach", "reach_within")
    reached = join_skewed(
        weights.join(within, ["cluster_id", "kind"]),
        _count_reachable_items(weights, holdings, []),
        "kind",
    )
    return reached.groupBy("cluster_id").agg(
        expr("sum(items * (reach_within - 1)) div 2 AS inside"),
        expr("sum(items * (reach - reach_within)) AS cut"),
    )


def _count_reachable_items(
    weights: DataFrame, holdings: DataFrame, by: Sequence[str]
) -> DataFrame:
    """For each kind, how many items of the same `by` group share a large basket with it, itself included.

    That is everything in its home basket, which needs no pairs, and the strangers to that home in its others.
    """
    kinds = weights.groupBy(*by, "kind").agg(expr("sum(items) AS items"))
    held = snapshot(
        join_skewed(kinds, holdings, "kind"), visits=expr("count_if(basket <> home)")
    )
    sizes = held.df.groupBy(*by, "basket").agg(expr("sum(items) AS reach"))
    at_home = join_skewed(
        held.df.filter("basket = home"), sizes, "basket", by=by
    ).select(*by, "kind", "reach")
    if not held.measures["visits"]:
        return at_home

    visits = held.df.filter("basket <> home").select(*by, "kind", "home", "basket")
    hosts = snapshot(_build_item_class_bitmaps(held.df, by)).df
    met = join_many_to_many(visits.drop("kind").distinct(), hosts, [*by, "basket"])
    residents = hosts.select(
        *by,
        col("basket").alias("home"),
        *_BLOCK_KEY,
        struct(*bitmaps.WORD_COLUMNS).alias("known"),
    )
    compared = join_skewed(
        met, residents, ["home", *_BLOCK_KEY], "left", by
    ).withColumns(bitmaps.bitmap_difference("known"))
    strangers = snapshot(compared.filter(bitmaps.size() > 0).drop("known")).df
    away = join_many_to_many(visits, strangers, [*by, "home", "basket"]).groupBy(
        *by, "kind", *_BLOCK_KEY
    )
    away = away.agg(*bitmaps.bitmap_union_aggregates()).select(
        *by, "kind", (col("items") * bitmaps.size()).alias("reach")
    )
    return (
        union_by_name([at_home, away])
        .groupBy(*by, "kind")
        .agg(expr("sum(reach) AS reach"))
    )


def _build_item_class_bitmaps(held: DataFrame, by: Sequence[str]) -> DataFrame:
    """The kinds in each basket and `by` group. Those of one home are numbered together, which keeps blocks full."""
    kinds = held.filter("basket = home").select(*by, "items", "home", "kind")
    numbered = with_position(kinds, kinds.columns).select(*by, "kind", "position")
    placed = join_skewed(held, numbered, "kind", by=by).withColumn(
        "block", bitmaps.block_index("position")
    )
    return placed.groupBy(*by, "basket", *_BLOCK_KEY).agg(
        *bitmaps.bitmap_aggregates("position")
    )
