"""Build small DataFrames from literal rows, such as the metrics collected by an iterative job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame like `createDataFrame`, but embed the rows in the query plan as literals.

    Spark then knows that the table is tiny, and needs no Python worker to read it.
    """
    structs = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(structs.cast(f"array<struct<{schema}>>"))
    )
