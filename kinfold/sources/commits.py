"""Atomic commits of Parquet directories.

Data is always staged in a new directory and becomes visible only once a numbered commit record references it.
Output from failed attempts is never read, so recovery does not need to overwrite or delete anything.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from kinfold.folders import Folder, ManagedTempDir
from kinfold.plans.literals import create_literal_table
from kinfold.plans.snapshots import Snapshot, save_parquet

# Data directories written by this process, keyed by name. Directories from earlier runs are never deleted.
_staged: dict[str, ManagedTempDir] = {}


class CommitLog:
    """Stores commit records under `<path>/commits` and data under `<path>/data`. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._spark = spark
        self._data = f"{path}/data"
        self._records = Folder(spark, f"{path}/commits")
        self._length = self._count_records()

    def _count_records(self) -> int:
        """Count commits by exponential search. They are numbered consecutively, so no listing is needed."""

        def is_missing(commit_id: int) -> bool:
            return not self._records.holds(f"{commit_id:010d}.json")

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, index: int) -> dict[str, Any]:
        commit_id = range(self._length)[index]
        return json.loads(self._records.read_text(f"{commit_id:010d}.json"))

    def append(self, record: dict[str, Any]) -> None:
        """Atomically write the next commit record."""
        self._records.publish_text(
            f"{self._length:010d}.json", json.dumps(record), f"{uuid.uuid4().hex}.draft"
        )
        self._length += 1

    def stage(
        self, rows: DataFrame, rows_per_file: int | None = None, **measures: Column
    ) -> tuple[str, Snapshot]:
        """Write `rows` to a new directory. Return its name, for use in a commit record, and the snapshot."""
        staging_dir = ManagedTempDir(self._spark, self._data)
        _staged[staging_dir.name] = staging_dir
        return staging_dir.name, save_parquet(
            rows, staging_dir.path, rows_per_file, **measures
        )

    def path_of(self, name: str) -> str:
        """Return the path of the data staged under `name`."""
        return f"{self._data}/{name}"

    def abandon(self, name: str) -> None:
        """Delete staged data that is no longer needed, but only if this process wrote it."""
        if staging_dir := _staged.pop(name, None):
            staging_dir.delete()

    def read(self, names: str | Sequence[str], schema: str) -> DataFrame:
        """Read the data staged under a single name or a sequence of names."""
        paths = [
            self.path_of(name)
            for name in ([names] if isinstance(names, str) else names)
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_table(self._spark, [], schema)
        )
