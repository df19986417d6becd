"""Arithmetic helpers shared by the cost calculations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit


def pair_count(size_col: str) -> Column:
    """Compute the number of unordered pairs in a group from its size, without enumerating them."""
    return expr(f"{size_col} * ({size_col} - 1) div 2")


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return the `total` of each column, aliased to the original column name."""
    return [total(column).alias(column) for column in columns]
