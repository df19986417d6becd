"""Bucketed tables for repeated joins in iterative jobs, so that only the other side of the join is shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from kinfold.plans.joins import broadcast_if_small, join_skewed
from kinfold.plans.scratch import ScratchFolder
from kinfold.plans.snapshots import Snapshot, snapshot, create_snapshot_folder

# Approximate maximum rows per bucket. A key with more rows than this is salted.
ROWS_PER_BUCKET = 4_000_000
# Within a bucket, keys are hashed into zones of about this many rows, which is also the size of a Parquet page.
ROWS_PER_ZONE = 1024
# Maximum number of zones in a pushed-down predicate. Lookups that need more fall back to a full scan.
MAX_PUSHED_ZONES = 512


def save_bucketed(
    rows: DataFrame, key: Sequence[str], n_buckets: int, sort_by: str | None = None
) -> tuple[DataFrame, ScratchFolder]:
    """Write `rows` bucketed by `key`, and return the bucketed DataFrame with its scratch folder.

    Every task writes a file for each bucket that it has rows for. Spark reads bucketing metadata only from a catalog,
    so the folder is registered as an external table in the current database until it has been loaded.
    """
    spark = rows.sparkSession
    folder = create_snapshot_folder(rows.sparkSession)
    table_name = f"kinfold_{folder.name.replace('-', '_')}"
    writer = (
        rows.write.format("parquet")
        .option("path", folder.uri())
        .bucketBy(n_buckets, *key)
    )
    if sort_by is not None:
        writer = writer.sortBy(sort_by).option(
            "parquet.page.row.count.limit", ROWS_PER_ZONE
        )
    writer.saveAsTable(table_name)
    try:
        return spark.table(table_name), folder
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def choose_bucket_count(rows: DataFrame, min_buckets: int = 1) -> int:
    """Return the larger of the shuffle partition count and `min_buckets`, capped at the session's bucket limit."""
    get_conf = rows.sparkSession.conf.get
    target_buckets = max(int(get_conf("spark.sql.shuffle.partitions")), min_buckets)
    return min(target_buckets, int(get_conf("spark.sql.sources.bucketing.maxBuckets")))


class BucketedTable:
    """A bucketed copy of `table` for lookups on the `key` columns, which must not be null.

    Lookups never shuffle the table, and small lookups read only the matching zones. Hot keys are salted across
    buckets. `row_weight` is the maximum number of rows that one row can expand to, e.g. through an array column.
    """

    def __init__(self, table: Snapshot, key: Sequence[str], row_weight: int = 1):
        self._key = list(key)
        self._slot = [*key, "_part"]
        self._hot = None
        if table.rows * row_weight > ROWS_PER_BUCKET:
            salt_counts_df = table.df.groupBy(*key).agg(
                expr(f"ceil(count(*) * {row_weight} / {ROWS_PER_BUCKET}) AS _parts")
            )
            self._hot = snapshot(salt_counts_df.filter("_parts > 1"), table.rows)
        self._n_buckets = choose_bucket_count(
            table.df, math.ceil(table.rows / ROWS_PER_BUCKET)
        )
        self._zones_per_bucket = max(table.rows // (self._n_buckets * ROWS_PER_ZONE), 1)

        salt = pmod(xxhash64(*table.df.columns), "_parts")
        salted_df = (
            self._with_parts(table.df)
            .withColumn("_part", salt)
            .drop("_parts")
            .withColumn("_zone", self._zone())
        )
        partitioned_df = salted_df.repartition(self._n_buckets, *self._slot)
        self._rows, self._folder = save_bucketed(
            partitioned_df, self._slot, self._n_buckets, sort_by="_zone"
        )

    def join(
        self, probes: DataFrame, max_probes: int | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join the table to `probes` on the key, using an "inner" or a "left_semi" join.

        `max_probes` is a known upper bound on the probe count. If it is small, an extra job first collects the
        matching zones for predicate pushdown.
        """
        # Cast to the table's key types, because equal numbers of different types hash differently.
        dtypes = dict(self._rows.dtypes)
        probes = probes.withColumns(
            {name: col(name).try_cast(dtypes[name]) for name in self._key}
        )
        all_salts = expr("explode(sequence(0L, _parts - 1))")
        table_df = self._rows
        probes = self._with_parts(probes).withColumn("_part", all_salts).drop("_parts")
        if how == "left_semi":
            # Deduplicating reuses the join's shuffle and keeps a frequently probed key from skewing a task.
            probes = probes.select(*self._slot).distinct()
        max_zones = min(MAX_PUSHED_ZONES, self._n_buckets * self._zones_per_bucket // 4)
        if max_probes is not None and max_probes <= max_zones:
            zones = probes.select(self._zone()).distinct().take(max_zones + 1)
            if len(zones) <= max_zones:
                table_df = table_df.filter(
                    _build_zone_predicate([zone for (zone,) in zones])
                )
        return table_df.join(probes.hint("shuffle_hash"), self._slot, how).drop(
            "_part", "_zone"
        )

    def discard(self) -> None:
        """Release the table's storage. DataFrames returned by `join` must not be read afterwards."""
        self._folder.delete()
        if self._hot is not None:
            self._hot.discard()

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        if self._hot is None or not self._hot.rows:
            return rows.selectExpr("*", "1L AS _parts")
        hot_keys_df = broadcast_if_small(self._hot.df, self._hot.rows)
        return join_skewed(rows, hot_keys_df, self._key, "left").fillna(1, ["_parts"])

    def _zone(self) -> Column:
        """Return the zone id, numbered by bucket so that each zone lies in one file. Uses Spark's bucketing hash."""
        bucket = pmod(F.hash(*self._slot), lit(self._n_buckets)).cast("bigint")
        return bucket * self._zones_per_bucket + pmod(
            xxhash64(*self._slot), lit(self._zones_per_bucket)
        )


def _build_zone_predicate(zones: Sequence[int]) -> str:
    """Build a balanced OR tree of equalities. With an IN list, Parquet would skip only data outside its min/max range."""
    if len(zones) <= 1:
        return f"_zone = {zones[0]}" if zones else "false"
    middle = len(zones) // 2
    return f"({_build_zone_predicate(zones[:middle])} OR {_build_zone_predicate(zones[middle:])})"
