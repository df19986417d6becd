"""Distributed ranking that never shuffles a whole table or a whole group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, spark_partition_id, struct

from kinfold.plans.snapshots import snapshot


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    weight: int | Column = 1,
) -> DataFrame:
    """Add `position`: the total `weight` of the preceding rows in the row's `by` group.

    The `by` and `order_by` columns together must form a unique key. Rows are range-partitioned, and each
    partition computes its own running sum, offset by the total weight of the preceding partitions.
    """
    weight = lit(weight)
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries come from a sample, so materialize the partitioning before anything depends on it.
    partitioned = snapshot(partitioned).df

    offset_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*by, "_slice")
        .agg(F.sum(weight).alias("_weight"))
        .select(*by, "_slice", F.sum("_weight").over(offset_window).alias("_offset"))
        .filter("_offset IS NOT NULL")
    )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = coalesce("_offset", lit(0)) + F.sum(weight).over(running_window) - weight
    # Only a partition's first group can start in an earlier one, so there is at most one offset per partition.
    with_offsets = partitioned.join(broadcast(offsets), [*by, "_slice"], "left")
    return with_offsets.select(*df.columns, position.alias("position"))


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key. Unlike a window, this aggregates map-side, so hot keys cause no skew."""
    other_columns = [column for column in df.columns if column not in (*key, *order_by)]
    return (
        df.groupBy(*key)
        .agg(F.max(struct(*order_by, *other_columns)).alias("last"))
        .select(*key, "last.*")
    )
