"""Compare clusterings of the same vertices."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kinfold.functions.counting import pair_count, total
from kinfold.plans.snapshots import snapshot

# Target rows per task. Spark sizes partitions by compressed bytes, but hash tables grow with the row count.
ROWS_PER_TASK = 500_000


def compare_solutions(solutions: DataFrame) -> DataFrame:
    """Compare each pair of clusterings, given as rows of (file_name, id, cluster_id), on their common vertices.

    Of the pairs among those `n_common` vertices, `together_both` share a cluster in both files, and
    `only_a` and `only_b` in just one. `similarity` is the Jaccard index of the two sets of pairs. Rows
    with a null are ignored, and a vertex that is duplicated within a file is excluded from that file.

    Vertex pairs are never materialized: the counts are derived from the contingency table of the clusters.
    """
    grouped = solutions.filter("id IS NOT NULL AND cluster_id IS NOT NULL").groupBy(
        "file_name", "id"
    )
    assignments = grouped.agg(
        expr("min(cluster_id) AS cluster_id"), expr("count(*) AS times")
    ).filter("times = 1")
    assignments = snapshot(assignments.drop("times"))
    n_pairs = (
        assignments.df.groupBy("id").count().agg(total(pair_count("count"))).first()[0]
    )
    n_tasks = max(math.ceil((assignments.rows + n_pairs) / ROWS_PER_TASK), 1)
    # The join key is not skewed, as each vertex has at most one row per file.
    partitioned = assignments.df.repartition(n_tasks, "id")
    joined = partitioned.toDF("file_a", "id", "label_a").join(
        partitioned.toDF("file_b", "id", "label_b"), "id"
    )

    file_cols = ["file_a", "file_b"]
    contingency = (
        joined.filter("file_a < file_b")
        .groupBy(*file_cols, "label_a", "label_b")
        .count()
    )
    contingency = contingency.repartition(n_tasks, "label_a", "label_b", *file_cols)
    marginals = contingency.groupingSets(
        [[*file_cols, "label_a"], [*file_cols, "label_b"]],
        *file_cols,
        "label_a",
        "label_b",
    ).agg(expr("sum(count) AS size"), F.sum(pair_count("count")).alias("in_cells"))
    totals = (
        marginals.withColumn("pairs", pair_count("size"))
        .groupBy(*file_cols)
        .agg(
            expr("sum(size) FILTER (WHERE label_b IS NULL) AS n_common"),
            expr("sum(in_cells) FILTER (WHERE label_b IS NULL) AS together_both"),
            expr("sum(pairs) FILTER (WHERE label_b IS NULL) AS in_a"),
            expr("sum(pairs) FILTER (WHERE label_a IS NULL) AS in_b"),
        )
    )
    return totals.selectExpr(
        *file_cols,
        "n_common",
        "together_both",
        "in_a - together_both AS only_a",
        "in_b - together_both AS only_b",
        "coalesce(try_divide(together_both, in_a + in_b - together_both), 1D) AS similarity",
    )


def cluster_lineage(new: DataFrame, old: DataFrame) -> DataFrame:
    """Match each new cluster to the old cluster it overlaps most, so that labels can be reused.

    Returns rows of (cluster_id, cluster_size, old_cluster, overlap, keeps_label). If several new clusters match
    the same old cluster, the one with the largest overlap keeps its label. Ties are broken by the lowest label.
    """
    joined = new.select("id", "cluster_id").join(
        old.selectExpr("id", "cluster_id AS old_cluster"), "id", "left"
    )
    overlaps = joined.groupBy("cluster_id", "old_cluster").agg(
        expr("count(*) AS members"), expr("count(old_cluster) AS overlap")
    )
    matches = overlaps.groupBy("cluster_id").agg(
        expr("sum(members) AS cluster_size"),
        expr("min(struct(-overlap, old_cluster)).old_cluster AS old_cluster"),
        expr("max(overlap) AS overlap"),
    )
    matches = snapshot(matches).df
    successors = (
        matches.filter("old_cluster IS NOT NULL")
        .groupBy("old_cluster")
        .agg(expr("min(struct(-overlap, cluster_id)).cluster_id AS cluster_id"))
    )
    flagged = matches.join(
        successors.selectExpr("cluster_id", "true AS keeps_label"), "cluster_id", "left"
    )
    return flagged.fillna({"keeps_label": False})
