"""Cluster-level repairs: merging fragments and splitting disconnected clusters."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, least

from kinfold.operators.edges import adjacency, attach_to_ends, simple_edges, vertices
from kinfold.operators.graph import Graph
from kinfold.operators.labels import apply_label_mappings, label_by_smallest_member
from kinfold.operators.merging import IncrementalMerger
from kinfold.operators.scoring import cluster_links, inside_edges
from kinfold.plans.joins import broadcast_if_small, join_skewed
from kinfold.plans.pages import open_pages, save_pages
from kinfold.plans.snapshots import Snapshot, snapshot, temporary_snapshots

# The cost reduction from merging the two clusters in a row of `cluster_links`.
_GAIN = "2 * links - src_size * dst_size"
_COUNT_GAINS = f"count_if({_GAIN} > 0)"

# Most merges finish within this many steps. The remaining work is then split into independent groups, and split
# again at the same interval. A single task fully merges a group of up to `MAX_LINKS_IN_TASK` links, which use up
# to 500 MB. For a larger group, the task stops before it holds that many links in memory, or once it has read
# `_READS_PER_HELD_LINK` times that many.
STEPS_BEFORE_SPLIT = 4
MAX_LINKS_IN_TASK = 1_000_000
_READS_PER_HELD_LINK = 32

_RENAMING_SCHEMA = "cluster_id bigint, new_label bigint, new_size bigint"
_FROM_BOTH_ENDS = """stack(2, src, dst, links, src_size, dst_size, dst, src, links, dst_size, src_size)
    AS (id, nbr, links, size, nbr_size)"""


def merge_fragments(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Merge clusters until no merge lowers disagreements, and return rows of (id, cluster_id).

    In each step every cluster selects the partner with the highest positive gain, with ties going to the
    lowest label. Clusters that select each other merge under the lower label.

    The loop runs on the cluster graph rather than the vertex graph. The gain with a merged cluster is the sum of
    the gains with its parts. A cluster with no positive gain therefore never gets one and can be dropped, and no
    merge spans two groups (connected components of the positive-gain links). A heavily fragmented community
    takes one step per fragment, but needs no Spark job per step once its group is isolated. If a group is too
    large to load, its task reads links on demand from the shared directory through PyArrow (see `plans.pages`).
    """
    links = snapshot(cluster_links(edges, assignment), gains=expr(_COUNT_GAINS))
    mappings, next_split = [], STEPS_BEFORE_SPLIT
    while links.measures["gains"]:
        if len(mappings) == next_split:
            mapping, links = _advance_group_merges(links)
            next_split += 1 + max(STEPS_BEFORE_SPLIT, 1)
        else:
            mapping = snapshot(_merge_mutual_best_pairs(links.df), links.rows)
            contracted = _contract_merged_clusters(
                links.df, broadcast_if_small(mapping.df, mapping.rows)
            )
            links = links.replaced_by(contracted, gains=expr(_COUNT_GAINS))
        mappings.append(mapping)
    links.discard()
    return apply_label_mappings(assignment.select("id", "cluster_id"), mappings)


def _advance_group_merges(links: Snapshot) -> tuple[Snapshot, Snapshot]:
    """Merge each group as far as one task can. Return the label mapping and the large groups' remaining links."""
    with temporary_snapshots() as keep:
        positive_links = links.df.filter(f"{_GAIN} > 0").select("src", "dst")
        groups = snapshot(
            connected_components(
                Graph(positive_links, vertices(positive_links)),
                vertices(positive_links),
            ),
            links.rows,
        )
        labeled = attach_to_ends(
            links.df, broadcast_if_small(groups.df, groups.rows), group="cluster_id"
        )
        intra_group = labeled.filter("src_group = dst_group")
        is_small = col("count") <= MAX_LINKS_IN_TASK
        sized_links = join_skewed(
            intra_group, intra_group.groupBy("src_group").count(), "src_group"
        )
        sized_links = snapshot(sized_links, links.rows, small=count_if(is_small))

        small_mapping = _merge_groups_in_tasks(sized_links.df.filter(is_small))
        large_links = sized_links.df.filter(~is_small).select(*links.df.columns)
        if sized_links.measures["small"] == sized_links.rows:
            return keep(snapshot(small_mapping, sized_links.rows)), keep(
                links.replaced_by(large_links, gains=expr(_COUNT_GAINS))
            )
        large_mapping = snapshot(
            _merge_paged_groups(large_links, groups.df), sized_links.rows
        ).df
        identity_mapping = (
            large_links.selectExpr(_FROM_BOTH_ENDS)
            .selectExpr("id AS cluster_id", "id", "size")
            .distinct()
        )
        mapping = keep(
            snapshot(
                small_mapping.union(large_mapping).union(
                    identity_mapping.join(large_mapping, "cluster_id", "left_anti")
                )
            )
        )
        remaining = _contract_merged_clusters(
            large_links, broadcast_if_small(mapping.df, mapping.rows)
        )
        return mapping, keep(links.replaced_by(remaining, gains=expr(_COUNT_GAINS)))


def _merge_groups_in_tasks(grouped_links: DataFrame) -> DataFrame:
    """Run all remaining steps for each `src_group` in one task, and return the merged clusters' label mapping."""

    def merge_group(group: pa.Table) -> pa.Table:
        ids, *value_columns = (
            column.to_numpy()
            for column in group.drop_columns("src_group").sort_by("id").columns
        )
        rows = np.column_stack(value_columns)

        def get_links(cluster: int) -> Iterator[list[int]]:
            return iter(
                rows[
                    ids.searchsorted(cluster) : ids.searchsorted(cluster, "right")
                ].tolist()
            )

        merger = IncrementalMerger(get_links)
        merger.run(np.unique(ids).tolist())
        return _build_label_mapping(merger)

    neighbors = grouped_links.selectExpr("src_group", _FROM_BOTH_ENDS)
    return neighbors.groupBy("src_group").applyInArrow(merge_group, _RENAMING_SCHEMA)


def _merge_paged_groups(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Run the next steps for each group using paged links, and return the merged clusters' label mapping.

    Each task receives only its group's mutual best pairs. A group with more simultaneous merges than a task can
    hold does not advance, as distributed steps suit it better.
    """
    max_held = MAX_LINKS_IN_TASK
    max_read = MAX_LINKS_IN_TASK * _READS_PER_HELD_LINK
    pages = save_pages(links.selectExpr(_FROM_BOTH_ENDS))

    def merge_group(mutual_pairs: pa.Table) -> pa.Table:
        merger = IncrementalMerger(open_pages(pages))
        merger.run(mutual_pairs["id"].to_pylist(), max_held, max_read)
        return _build_label_mapping(merger)

    relabeled_ids = (
        _merge_mutual_best_pairs(links)
        .filter("cluster_id <> new_label")
        .selectExpr("cluster_id AS id")
    )
    mutual_pairs = groups.join(relabeled_ids, "id", "left_semi")
    eligible_groups = (
        mutual_pairs.groupBy("cluster_id").count().filter(col("count") <= max_held)
    )
    eligible_pairs = join_skewed(
        mutual_pairs, eligible_groups, "cluster_id", "left_semi"
    )
    return eligible_pairs.groupBy("cluster_id").applyInArrow(
        merge_group, _RENAMING_SCHEMA
    )


def _build_label_mapping(merger: IncrementalMerger) -> pa.Table:
    return pa.table(
        list(np.fromiter(merger.outcome(), (np.int64, 3)).T),
        ["cluster_id", "new_label", "new_size"],
    )


def _merge_mutual_best_pairs(links: DataFrame) -> DataFrame:
    """Run one merge step and return (cluster_id, new_label, new_size) for each cluster with a positive gain."""
    candidates = links.selectExpr(
        f"{_GAIN} AS gain",
        "stack(2, src, src_size, dst, dst, dst_size, src) AS (cluster_id, size, partner)",
    )
    best_partners = (
        candidates.filter("gain > 0")
        .groupBy("cluster_id", "size")
        .agg(expr("min(struct(-gain, partner)).partner AS partner"))
    )
    pair_window = Window.partitionBy(
        least("cluster_id", "partner"), greatest("cluster_id", "partner")
    )
    return best_partners.select(
        "cluster_id",
        F.min("cluster_id").over(pair_window).alias("new_label"),
        F.sum("size").over(pair_window).alias("new_size"),
    )


def _contract_merged_clusters(links: DataFrame, mapping: DataFrame) -> DataFrame:
    labeled = attach_to_ends(
        links,
        mapping.withColumnRenamed("cluster_id", "id"),
        end="struct(new_label, new_size)",
    )
    low = "least(src_end, dst_end)"
    high = "greatest(src_end, dst_end)"
    relabeled = labeled.filter("src_end <> dst_end").selectExpr(
        f"{low}.new_label AS src",
        f"{high}.new_label AS dst",
        f"{low}.new_size AS src_size",
        f"{high}.new_size AS dst_size",
        "links",
    )
    return relabeled.groupBy("src", "dst", "src_size", "dst_size").agg(
        expr("sum(links) AS links")
    )


def connected_components(edges: DataFrame | Graph, vertices: DataFrame) -> DataFrame:
    """Add `cluster_id` to `vertices`: the smallest id in `vertices` that is in the same connected component.

    Uses randomised contraction: each vertex merges into the minimum of itself and its neighbours under a new
    random order, until no edge is left (Bögeholz, Brand and Todor, 2020). The graph shrinks by a constant
    factor in each step, so even a long chain takes only a logarithmic number of steps.
    """
    remaining = snapshot(Graph.of(edges).edges)
    mappings = []
    while remaining.rows:
        step = len(mappings)
        min_hash_id = f"if(xxhash64(id, {step}) < xxhash64(nbr, {step}), id, nbr)"
        representatives = (
            adjacency(remaining.df)
            .groupBy(expr("id AS cluster_id"))
            .agg(
                expr(
                    f"min_by({min_hash_id}, xxhash64({min_hash_id}, {step})) AS new_label"
                )
            )
        )
        mappings.append(snapshot(representatives, remaining.rows))
        lookup = broadcast_if_small(
            mappings[-1].df.toDF("id", "leader"), mappings[-1].rows
        )
        labeled = attach_to_ends(remaining.df, lookup, leader="leader")
        remaining = remaining.replaced_by(
            simple_edges(labeled.selectExpr("src_leader AS src", "dst_leader AS dst"))
        )
    remaining.discard()
    return label_by_smallest_member(
        apply_label_mappings(vertices.withColumn("cluster_id", col("id")), mappings)
    )


def split_disconnected_clusters(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Split each cluster into its connected components, as rows of (id, old_cluster, cluster_id).

    Each component is labeled with its smallest id. No additional edge is cut, so disagreements never increase.
    """
    members = assignment.selectExpr("id", "cluster_id AS old_cluster")
    intra_edges = inside_edges(simple_edges(edges), assignment).select("src", "dst")
    return connected_components(Graph(intra_edges, members.select("id")), members)
