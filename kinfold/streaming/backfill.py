"""Backfill a job's state by replaying a stored log in batches of bounded size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery


def split_log_into_batches(
    log_df: DataFrame, arrival_col: str | Column, n_batches: int
) -> list[DataFrame]:
    """Split a log into `n_batches` consecutive, roughly equal-sized ranges of `arrival_col` that cover every row."""
    arrival_col = col(arrival_col) if isinstance(arrival_col, str) else arrival_col
    quantiles = [index / n_batches for index in range(1, n_batches)]
    bounds = (
        log_df.select(percentile_approx(arrival_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    batches, remaining = [], log_df
    for bound in bounds or ():
        batches.append(remaining.filter(arrival_col <= bound))
        remaining = log_df.filter(arrival_col > bound)
    return [*batches, remaining]


def backfill(
    batches: list[DataFrame],
    deliver: Callable[[DataFrame], None],
    start: Callable[[], StreamingQuery],
) -> None:
    """Write each batch to the stream's source, then run the job from its checkpoint until it catches up and stops."""
    for batch in batches:
        deliver(batch)
        start().awaitTermination()
