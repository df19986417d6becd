"""Streaming file sources and a foreachBatch query runner."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kinfold.operators.changes import CHANGE_SCHEMA, REQUEST_SCHEMA
from kinfold.plans.snapshots import temporary_snapshots
from kinfold.sources.keyed_table import expire_tables_under
from kinfold.sources.text import LINE_END, FILE_PARTS_SCHEMA, to_lines_with_file_name

# Versions to retain per state table, so that queries started before the latest micro-batches can still read them.
RETAINED_VERSIONS = 20


def change_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream edge changes from a directory of Parquet files. `options` are passed to Spark's file source."""
    return spark.readStream.schema(CHANGE_SCHEMA).options(**options).parquet(str(path))


def request_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream move requests from a directory of Parquet files."""
    return spark.readStream.schema(REQUEST_SCHEMA).options(**options).parquet(str(path))


def line_stream(
    spark: SparkSession, path: str, parted: bool = False, **options: str
) -> DataFrame:
    """Stream (file_name, line) rows from a directory of text files. Set `parted` if the files are split into parts."""
    reader = spark.readStream.schema(
        FILE_PARTS_SCHEMA if parted else "value string"
    ).options(**options)
    return to_lines_with_file_name(reader.text(str(path), lineSep=LINE_END))


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a foreachBatch query that triggers every `interval`, or processes the available data and stops if None."""

    def process_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_snapshots():
            process_batch(batch_df, batch_id)
        expire_tables_under(batch_df.sparkSession, state_path, RETAINED_VERSIONS)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = stream.writeStream.foreachBatch(process_and_clean_up).trigger(**trigger)
    return writer.option("checkpointLocation", f"{state_path}/checkpoint").start()
