"""Joins for skewed data, where one key, such as a hub or a catch-all cluster, may hold a large share of the rows."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, ceil, col, expr, pmod, xxhash64
from pyspark.sql.types import StringType

from kinfold.plans.salting import (
    MAX_BROADCAST_ROWS,
    get_broadcast_threshold,
    salt_hot_keys,
    is_skew_join_effective,
)
from kinfold.plans.snapshots import snapshot

# Target rows per stripe (a salted slice of one side of a key) and output pairs per task in `join_many_to_many`.
STRIPE_WIDTH = 256
PAIRS_PER_TASK = 4_000_000


def join_skewed(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
    by: Sequence[str] = (),
    spread_by: Sequence[str] = (),
    may_repeat: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, splitting the hot keys of `rows` across tasks.

    `on` names integer or string join keys, or maps keys of `rows` to keys of `other`. The columns in `by`
    are additional join keys. The result keeps only the key columns of `rows`.

    If the session allows it, skew is handled by adaptive query execution, which needs no extra pass.
    Otherwise hot keys are salted using the `spread_by` columns, or all columns of `rows` by default. Set
    `may_repeat` for raw input, where a hot key may consist of duplicates of a single row.
    """
    if not isinstance(on, Mapping):
        on = {name: name for name in ([on] if isinstance(on, str) else on)}
    join_keys = {name: name for name in by} | dict(on)
    if not is_skew_join_effective(rows.sparkSession):
        if salted_dfs := salt_hot_keys(
            rows, other, join_keys, spread_by or rows.columns, may_repeat
        ):
            return _join_on_fresh_shuffles(
                *salted_dfs, join_keys | {"_salt": "_salt"}, how
            ).drop("_salt")
    return _join_on_fresh_shuffles(rows, other, join_keys, how)


def _join_on_fresh_shuffles(
    rows: DataFrame, other: DataFrame, join_keys: Mapping[str, str], how: str
) -> DataFrame:
    """Join using a partitioning that no other operator shares.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle and no
    downstream operator relies on the join's partitioning. Joining rows to their own per-key counts breaks the
    first condition, and grouping by the join key afterwards breaks the second. Applying a one-to-one
    transform to the last key gives the same matches and meets both. A small side is still broadcast.
    """
    aliases = {right_key: f"_other_{right_key}" for right_key in join_keys.values()}
    *leading_keys, last_key = join_keys
    transform = (
        "reverse" if isinstance(rows.schema[last_key].dataType, StringType) else "~"
    )
    conditions = [
        f"`{left_key}` = `{aliases[join_keys[left_key]]}`" for left_key in leading_keys
    ]
    conditions.append(
        f"{transform}(`{last_key}`) = {transform}(`{aliases[join_keys[last_key]]}`)"
    )
    joined_df = rows.join(
        other.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(*aliases.values())
    )


def broadcast_if_small(table: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint to a narrow table if `max_rows`, a known upper bound on its row count, is small enough.

    Spark's size estimate after a join or an aggregation is so high that it would otherwise shuffle the edges first.
    No hint is added if the session has disabled broadcast joins.
    """
    if (
        max_rows is None
        or max_rows > MAX_BROADCAST_ROWS
        or get_broadcast_threshold(table.sparkSession) < 0
    ):
        return table
    return broadcast(table)


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join two deduplicated tables, sizing tasks by the output row count.

    Spark sizes tasks by their input, which does not reflect how many pairs a key produces, so the pairs are
    counted first. Each hot key is split into tiles (one stripe from each side), which are spread over enough tasks.
    """
    keys_df = union_by_name(
        [
            left.selectExpr(*on, "true AS _is_left"),
            right.selectExpr(*on, "false AS _is_left"),
        ]
    )
    key_counts_df = keys_df.groupBy(*on).agg(
        expr("count_if(_is_left) AS _left"), expr("count_if(NOT _is_left) AS _right")
    )
    hot_keys = snapshot(
        key_counts_df.filter(f"_left * _right > {STRIPE_WIDTH**2}"),
        pairs=expr("sum(double(_left) * _right)"),
    )
    if not hot_keys.rows:
        hot_keys.discard()
        return left.join(right, list(on))

    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(n_partitions, math.ceil(hot_keys.measures["pairs"] / PAIRS_PER_TASK))
    tile_keys = [*on, "_left", "_right"]

    def assign_tiles(df: DataFrame, own_col: str, other_col: str) -> DataFrame:
        with_counts_df = join_skewed(
            df, broadcast_if_small(hot_keys.df, hot_keys.rows), on, "left"
        ).fillna(1, [own_col, other_col])
        stripe = pmod(xxhash64(*df.columns), ceil(col(own_col) / STRIPE_WIDTH))
        all_stripes = expr(
            f"explode(sequence(0L, ceil({other_col} / {STRIPE_WIDTH}) - 1))"
        )
        return with_counts_df.select(
            *df.columns, stripe.alias(own_col), all_stripes.alias(other_col)
        ).repartition(n_tasks, *tile_keys)

    return (
        assign_tiles(left, "_left", "_right")
        .join(assign_tiles(right, "_right", "_left"), tile_keys)
        .drop("_left", "_right")
    )


def pairs_within(members: DataFrame, group: str, member: str) -> DataFrame:
    """Return (`group`, src, dst) rows with src < dst for all pairs of distinct members within each group.

    Callers should first filter out the groups whose pairs can be handled in bulk.
    """
    left, right = (
        members.selectExpr(group, f"{member} AS {endpoint}")
        for endpoint in ("src", "dst")
    )
    return join_many_to_many(left, right, [group]).filter("src < dst")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by a group-by does the work of a full outer join with map-side aggregation, which makes
    it immune to hot keys.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
