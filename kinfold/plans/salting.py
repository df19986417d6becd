"""Manual salting of hot join keys, for sessions in which Spark does not handle skewed joins itself."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from kinfold.plans.snapshots import estimate_size_in_bytes, snapshot

# A key gets one salt per this many rows, estimated from a sample of one row in `SAMPLED_ONE_IN`.
ROWS_PER_SALT = 4_000_000
SAMPLED_ONE_IN = 1000
# A table whose estimated size is below this cannot overload a task, however skewed its keys are.
MIN_SKEWED_BYTES = 64 * 2**20
# Two million rows of a few integers make a hash table of roughly 100 MB.
MAX_BROADCAST_ROWS = 2_000_000


def is_skew_join_effective(spark: SparkSession) -> bool:
    """Return whether adaptive query execution will detect and split skewed join partitions in this session.

    With more than 2,000 shuffle partitions, map tasks report only their average block size, which hides
    all hot keys, unless `spark.shuffle.accurateBlockSkewedFactor` was set when the application started.
    """
    get_conf = spark.conf.get
    flags = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    if any(get_conf(flag).lower() == "false" for flag in flags):
        return False
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = int(initial_partitions or get_conf("spark.sql.shuffle.partitions"))
    return (
        n_partitions
        <= int(get_conf("spark.shuffle.minNumPartitionsToHighlyCompress", "2000"))
        or float(get_conf("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if auto-broadcast is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def salt_hot_keys(
    rows: DataFrame,
    other: DataFrame,
    join_keys: Mapping[str, str],
    spread_by: Sequence[str],
    may_repeat: bool = False,
) -> tuple[DataFrame, DataFrame] | None:
    """Return both sides of a join with an extra join key, `_salt`, or None if there is no hot key to shuffle.

    The rows of a hot key are distributed over several salts by a hash of the `spread_by` columns, so task
    retries are deterministic, and the rows of `other` for that key are replicated once per salt. Sampling
    is hash-based too, which lets Spark push it below the shuffles that produce `rows`.

    Duplicate rows have the same hash. So if `may_repeat` is set, rows are sampled at random, and if the duplicates
    of one row would overload a task, rows are salted by position and materialized to keep retries deterministic.
    """
    if estimate_size_in_bytes(rows) < MIN_SKEWED_BYTES or estimate_size_in_bytes(
        other
    ) <= get_broadcast_threshold(rows.sparkSession):
        return None
    row_hash = xxhash64(*spread_by)
    key_aliases = [f"_hot_{index}" for index in range(len(join_keys))]
    if may_repeat:
        sampled = (
            rows.sample(1 / SAMPLED_ONE_IN, seed=0)
            .groupBy(*join_keys, row_hash)
            .agg(expr("count(*) AS _copies"))
        )
    else:
        sampled = rows.filter(pmod(row_hash, lit(SAMPLED_ONE_IN)) == 0).withColumn(
            "_copies", lit(1)
        )
    salt_aggs = (
        ceil(count * (SAMPLED_ONE_IN / ROWS_PER_SALT))
        for count in (F.sum("_copies"), F.max("_copies"))
    )
    salt_counts = (
        sampled.groupBy(*join_keys)
        .agg(*salt_aggs)
        .toDF(*key_aliases, "_salts", "_salts_for_one_row")
    )
    hot_snapshot = snapshot(
        salt_counts.filter("_salts > 1"),
        has_hot_row=expr("bool_or(_salts_for_one_row > 1)"),
    )
    if not hot_snapshot.rows:
        hot_snapshot.discard()
        return None
    hot_keys = (
        broadcast(hot_snapshot.df)
        if hot_snapshot.rows <= MAX_BROADCAST_ROWS
        else hot_snapshot.df
    )

    def with_salt_count(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        condition = [
            col(key).eqNullSafe(col(alias))
            for key, alias in zip(key_columns, key_aliases, strict=True)
        ]
        return (
            df.join(hot_keys, condition, "left")
            .drop(*key_aliases, "_salts_for_one_row")
            .fillna({"_salts": 1})
        )

    salt_hash = (
        xxhash64(monotonically_increasing_id())
        if hot_snapshot.measures["has_hot_row"]
        else row_hash
    )
    salted = with_salt_count(rows, list(join_keys)).withColumn(
        "_salt", pmod(salt_hash, "_salts")
    )
    if hot_snapshot.measures["has_hot_row"]:
        salted = snapshot(salted).df
    replicated = with_salt_count(other, list(join_keys.values())).withColumn(
        "_salt", expr("explode(sequence(0L, _salts - 1))")
    )
    return salted.drop("_salts"), replicated.drop("_salts")
