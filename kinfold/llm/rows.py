"""Helpers for joining per-row results back to their documents and for bounded sampling."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from kinfold.llm.columns import seeded_uniform
from kinfold.plans.joins import broadcast_if_small
from kinfold.plans.snapshots import snapshot

# Approximate size of a hash table entry with a row key, relative to an entry of a few integers.
_ENTRY_WEIGHT = 4


def row_key() -> Column:
    """Return a 16-byte key hashed from `doc_id` and `text`, which distinguishes rows with null or duplicate ids."""
    return struct(
        xxhash64("doc_id").alias("id_hash"), xxhash64("text").alias("text_hash")
    )


def broadcast_if_few_entries(entries: DataFrame, max_entries: int) -> DataFrame:
    """Add a broadcast hint to a table of row keys, digests or short strings if its row count is small enough."""
    return broadcast_if_small(entries, _ENTRY_WEIGHT * max_entries)


def unique_column_name(prefix: str) -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:12]}"


def join_by_row_key(
    docs: DataFrame, results: DataFrame, max_entries: int, how: str
) -> DataFrame:
    """Join documents to a narrow table on its `row_key` column, which is dropped from the output.

    A small `results` table is broadcast, so texts are not shuffled. Otherwise they are shuffled once, without a sort.
    """
    key = unique_column_name("row_key")
    build_side = broadcast_if_few_entries(
        results.withColumnRenamed("row_key", key).hint("shuffle_hash"), max_entries
    )
    return docs.join(build_side, row_key() == col(key), how).drop(key)


def drop_rejected_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in `rejected`, preserving all columns."""
    keys = snapshot(rejected.select("row_key").distinct())
    return join_by_row_key(docs, keys.df, keys.rows, "left_anti")


def bounded_sample(
    df: DataFrame, max_rows: int, key: str, seed: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most `max_rows` rows uniformly by a hash of `key`. `row_count` is a known upper bound for `df`."""
    total = df.count() if row_count is None else row_count
    if total <= max_rows:
        return df
    random_value = seeded_uniform(key, seed=seed)
    return (
        df.filter(random_value < max_rows / total).orderBy(random_value).limit(max_rows)
    )
