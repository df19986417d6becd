"""Key lookups in a large Parquet table without a full scan.

Parquet stores min/max statistics for every file, row group and page. In a table that is sorted by key, a filter
on known keys therefore reads about one page per key. However, a plan can inline only a few keys as literals,
and Spark still opens every file. So a table with many files also stores an index of their key ranges, and any
number of keys can be matched against that index with a sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from kinfold.folders import Folder
from kinfold.plans.joins import union_by_name
from kinfold.plans.positions import with_position
from kinfold.plans.snapshots import temporary_snapshots

# Parquet's default. Once there is a key for every page, page skipping saves nothing.
ROWS_PER_PAGE = 20_000
# Maximum number of keys pushed down as literals. Larger key sets are left to the caller's join.
MAX_PUSHED_KEYS = 512

# Readers of a directory ignore names that begin with an underscore.
_FILE_RANGES = "_index/file_ranges"


def range_partition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, so that each written file holds one sorted range of keys."""
    return rows.repartitionByRange(*key).sortWithinPartitions(*key)


def build_key_filter(
    column: str, keys_df: DataFrame, table_rows: int, n_values: int = 0
) -> Column:
    """Build a pushdown filter that matches every value of `column` in `keys_df`, to apply before joining to it.

    `keys_df` is not read if `n_values`, its estimated distinct count, is well over the pushdown limit.
    """
    max_keys = min(MAX_PUSHED_KEYS, table_rows // ROWS_PER_PAGE)
    if not max_keys or n_values > 2 * max_keys:
        return lit(True)
    values = [
        value for (value,) in keys_df.select(column).distinct().take(max_keys + 1)
    ]
    return (
        lit(True)
        if len(values) > max_keys
        else _build_equality_predicate(column, values)
    )


def save_file_ranges(table: DataFrame, column: str, path: str) -> None:
    """Write the min and max of `column` for each file of `table`, which is read from the directory `path`."""
    by_file = table.groupBy(col("_metadata.file_name").alias("file"))
    by_file.agg(F.min(column).alias("low"), F.max(column).alias("high")).write.parquet(
        f"{path}/{_FILE_RANGES}"
    )


def find_files_for_keys(column: str, keys_df: DataFrame, path: str) -> list[str] | None:
    """Return the names of the files in `path` whose indexed range includes a value of `column` in `keys_df`.

    Keys and range bounds are sorted together. A file matches if more keys precede its upper bound than its
    lower bound. No keys are collected to the driver. Returns None if the directory has no range index.
    """
    if not Folder(keys_df.sparkSession, path).holds(_FILE_RANGES):
        return None
    ranges = keys_df.sparkSession.read.parquet(f"{path}/{_FILE_RANGES}")
    bounds = ranges.selectExpr("stack(2, low, -1, high, 1) AS (key, side)", "file")
    lookup_keys = keys_df.select(
        col(column).try_cast(ranges.schema["low"].dataType).alias("key"),
        lit(0).alias("side"),
    )
    with temporary_snapshots():
        ranked = with_position(
            union_by_name([bounds, lookup_keys.distinct()]),
            bounds.columns,
            weight=expr("int(side = 0)"),
        )
        key_counts = (
            ranked.filter("side <> 0")
            .groupBy("file")
            .agg(expr("sum(side * position) AS n_keys"))
        )
        return sorted(row.file for row in key_counts.filter("n_keys > 0").collect())


def _build_equality_predicate(column: str, values: Sequence) -> Column:
    """Build a balanced OR tree of equalities. With an IN list, Parquet would prune only by its overall min and max."""
    if len(values) <= 1:
        return col(column) == values[0] if values else lit(False)
    middle = len(values) // 2
    return _build_equality_predicate(
        column, values[:middle]
    ) | _build_equality_predicate(column, values[middle:])
