"""Truncating lineage by materializing a DataFrame to shared storage.

A loop saves its state at every iteration. That keeps plans short, and losing an executor costs only its running
tasks, because later iterations do not depend on any executor-local data.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from kinfold.plans.one_task import to_single_task_session, rebind_to_session
from kinfold.plans.scratch import ScratchFolder, get_shared_root

# Up to this many rows, the fixed cost of writing and listing Parquet files outweighs their benefits.
SMALL_TABLE_ROWS = 200_000
SMALL_TABLE_ROWS_PER_TASK = 25_000

# A checkpoint inherits its plan's size estimate, which every join multiplies. Without a cap, the estimate
# grows until planning takes minutes. Writing to Parquet resets it to the actual file size.
_MAX_ESTIMATE = 2**1024

_temporary_folders: ContextVar[set[ScratchFolder] | None] = ContextVar(
    "temporary_folders", default=None
)


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame, with its row count and the other metrics observed while writing it."""

    df: DataFrame
    rows: int
    measures: dict[str, Any] = field(default_factory=dict)
    folder: ScratchFolder | None = None

    def discard(self) -> None:
        """Delete the files of a Parquet-backed snapshot. `df` must not be read afterwards."""
        if self.folder is not None:
            self.folder.delete()

    def replaced_by(self, df: DataFrame, **measures: Column) -> "Snapshot":
        """Save the next state of a loop, computed from tables no larger than this snapshot, and discard this one."""
        next_snapshot = snapshot(df, self.rows, **measures)
        self.discard()
        return next_snapshot


def snapshot(
    df: DataFrame, input_rows: int | None = None, **measures: Column
) -> Snapshot:
    """Materialize `df`, evaluating the aggregates in `measures` in the same pass.

    Rows are written to Parquet, which is compact and gives later plans accurate size statistics. If `input_rows`
    indicates that `df` reads only small tables, as in the last iterations of a loop, a few tasks write a reliable
    checkpoint instead.
    """
    if (
        input_rows is not None
        and input_rows <= SMALL_TABLE_ROWS
        and estimate_size_in_bytes(df) < _MAX_ESTIMATE
    ):
        get_shared_root(df.sparkSession)
        n_tasks = _choose_task_count(input_rows)
        observed, observation = _observe(
            (df if n_tasks > 1 else to_single_task_session(df)).coalesce(n_tasks),
            measures,
        )
        checkpointed = rebind_to_session(observed.checkpoint(), df.sparkSession)
        metrics = observation.get
        return Snapshot(
            checkpointed.coalesce(_choose_task_count(metrics["rows"])),
            metrics["rows"],
            metrics,
        )
    folder = create_snapshot_folder(df.sparkSession)
    written = save_parquet(df, folder.path, **measures)
    return Snapshot(written.df, written.rows, written.measures, folder)


def create_snapshot_folder(spark: SparkSession) -> ScratchFolder:
    """Create a scratch directory, registered for cleanup by the enclosing `temporary_snapshots` block, if any."""
    folder = ScratchFolder(spark, "snapshot")
    if (temp_folders := _temporary_folders.get()) is not None:
        temp_folders.add(folder)
    return folder


def save_parquet(
    df: DataFrame, path: str, rows_per_file: int | None = None, **measures: Column
) -> Snapshot:
    """Write `df` to a path that does not exist yet, and return a snapshot that reads from it."""
    observed, observation = _observe(df, measures)
    writer = (
        observed.write
        if rows_per_file is None
        else observed.write.option("maxRecordsPerFile", rows_per_file)
    )
    writer.parquet(path)
    metrics = observation.get
    return Snapshot(
        df.sparkSession.read.schema(df.schema).parquet(path), metrics["rows"], metrics
    )


@contextmanager
def temporary_snapshots() -> Iterator[Callable[[Snapshot], Snapshot]]:
    """Discard the snapshots taken in this block on exit, except those passed to the yielded function."""
    outer_folders = _temporary_folders.get()
    temp_folders = set()

    def retain(retained: Snapshot) -> Snapshot:
        if retained.folder in temp_folders:
            temp_folders.remove(retained.folder)
            if outer_folders is not None:
                outer_folders.add(retained.folder)
        return retained

    token = _temporary_folders.set(temp_folders)
    try:
        yield retain
    finally:
        _temporary_folders.reset(token)
        for folder in temp_folders:
            folder.delete()


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for `df`. It is far too high after a join."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def _observe(
    df: DataFrame, measures: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return df.observe(observation, expr("count(*) AS rows"), *aggregates), observation


def _choose_task_count(rows: int) -> int:
    return max(1, math.ceil(rows / SMALL_TABLE_ROWS_PER_TASK))
