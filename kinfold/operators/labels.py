"""Operations that need only the cluster assignment: cluster sizes and relabeling."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr

from kinfold.plans.joins import join_skewed, union_by_name
from kinfold.plans.positions import with_position
from kinfold.plans.snapshots import Snapshot, snapshot

# Number of mappings that `apply_label_mappings` chains into one query plan before materializing the result.
_MAX_MAPPINGS_PER_PLAN = 6


def cluster_sizes(assignment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the members of each cluster, returning rows of (cluster_id, cluster_size)."""
    return assignment.groupBy(*by, "cluster_id").agg(expr("count(*) AS cluster_size"))


def with_cluster_size(assignment: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `cluster_size`. Uses a join because a window would send a very large cluster to a single task."""
    return join_skewed(
        assignment, cluster_sizes(assignment, by), "cluster_id", "left", by
    )


def number_clusters(
    assignment: DataFrame, order_by: Sequence[Column] = ()
) -> DataFrame:
    """Relabel the clusters with consecutive integers starting at 1, returning rows of (id, cluster_id).

    Clusters are sorted by the `order_by` expressions, which must be constant within a cluster, then by old label.
    """
    sort_keys = {f"_key_{index}": key for index, key in enumerate(order_by)}
    clusters = (
        assignment.withColumns(sort_keys).select(*sort_keys, "cluster_id").distinct()
    )
    positions = with_position(clusters, [*sort_keys, "cluster_id"]).select(
        "cluster_id", "position"
    )
    numbered = join_skewed(
        assignment.select("id", "cluster_id"), positions, "cluster_id", "left"
    )
    return numbered.selectExpr("id", "position + 1 AS cluster_id")


def label_by_smallest_member(assignment: DataFrame) -> DataFrame:
    """Relabel each cluster with its smallest id, so that equal clusterings get equal labels."""
    min_ids = assignment.groupBy("cluster_id").agg(expr("min(id) AS _smallest"))
    joined = join_skewed(assignment, min_ids, "cluster_id", "left")
    return joined.withColumn("cluster_id", col("_smallest")).drop("_smallest")


def allocate_unused_labels(requested: DataFrame, assignment: DataFrame) -> DataFrame:
    """Allocate a unique `new_label`, unused in `assignment`, for each `cluster_id` in `requested`.

    An unused label is kept as is. On a collision, the label is rehashed until an unused value is found.
    Incrementing the largest existing label is not an option, because it could overflow.
    """
    pending = snapshot(requested.select("cluster_id").distinct())
    used_labels = assignment.selectExpr("cluster_id AS new_label").distinct()
    allocated = []
    for attempt in count():
        label_expr = f"xxhash64(cluster_id, {attempt})" if attempt else "cluster_id"
        candidates = pending.df.groupBy(expr(label_expr).alias("new_label")).agg(
            expr("min(cluster_id) AS cluster_id")
        )
        accepted = snapshot(
            candidates.join(
                union_by_name([used_labels, *allocated]), "new_label", "left_anti"
            )
        )
        allocated.append(accepted.df)
        if accepted.rows == pending.rows:
            break
        pending = pending.replaced_by(
            pending.df.join(accepted.df, "cluster_id", "left_anti")
        )
    pending.discard()
    return union_by_name(allocated).select("cluster_id", "new_label")


def rename_clusters(
    assignment: DataFrame, mapping: DataFrame, label_col: str = "cluster_id"
) -> DataFrame:
    """Replace the labels in `label_col` using a (cluster_id, new_label) mapping. Unmapped labels are unchanged."""
    lookup = mapping.selectExpr("cluster_id", "new_label AS _renamed")
    joined = join_skewed(assignment, lookup, {label_col: "cluster_id"}, "left")
    return joined.withColumn(label_col, coalesce("_renamed", label_col)).drop(
        "_renamed"
    )


def apply_label_mappings(
    assignment: DataFrame, mappings: Sequence[Snapshot]
) -> DataFrame:
    """Apply label mappings in sequence. Each mapping may only list labels produced by the previous one.

    The mappings are composed from the last (smallest) to the first, so the assignment is joined only once.
    """
    composed = None
    for depth, mapping in enumerate(reversed(mappings), start=1):
        composed = (
            mapping.df
            if composed is None
            else rename_clusters(mapping.df, composed, "new_label")
        )
        if depth % _MAX_MAPPINGS_PER_PLAN == 0:
            composed = snapshot(composed, mapping.rows).df
    return assignment if composed is None else rename_clusters(assignment, composed)
