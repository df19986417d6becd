"""Paged lookups for a task that runs a sequential algorithm over a table too large to load into it.

Spark sorts the table and writes it in small Parquet row groups (pages). The task then fetches the rows of one `id`
at a time from shared storage, which must be accessible through PyArrow: a shared mount, HDFS, S3 or GCS.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from kinfold.plans.lookups import range_partition_by_key
from kinfold.plans.snapshots import create_snapshot_folder

PAGE_BYTES = 64 * 2**10
_OPEN_FILES = 64
_CACHED_PAGES = 256

# Yields the non-id columns of each row with the given id.
RowLookup = Callable[[int], Iterator[list[int]]]


def save_pages(contacts: DataFrame) -> str:
    """Write a table of integers whose first columns are `id` and `nbr`, and return its URI."""
    folder = create_snapshot_folder(contacts.sparkSession)
    range_partition_by_key(contacts, ["id", "nbr"]).write.option(
        "parquet.block.size", PAGE_BYTES
    ).parquet(folder.path)
    return folder.uri()


def open_pages(uri: str) -> RowLookup:
    """Open the output of `save_pages` within a task. Pages are held in a fixed-size LRU cache."""
    filesystem, path = resolve_arrow_location(uri)
    file_paths = sorted(
        entry.path
        for entry in filesystem.get_file_info(fs.FileSelector(path))
        if entry.extension == "parquet"
    )

    @lru_cache(_OPEN_FILES)
    def open_file(file_path: str) -> tuple[pq.ParquetFile, list[int]]:
        """Return the opened file and the max id of each of its pages."""
        file = pq.ParquetFile(file_path, filesystem=filesystem)
        return file, [
            file.metadata.row_group(index).column(0).statistics.max
            for index in range(file.num_row_groups)
        ]

    @lru_cache(_CACHED_PAGES)
    def read_page(file_path: str, index: int) -> np.ndarray:
        return np.array(
            [
                column.to_numpy()
                for column in open_file(file_path)[0].read_row_group(
                    index, use_threads=False
                )
            ]
        )

    def lookup_rows(target_id: int) -> Iterator[list[int]]:
        for file_path in file_paths[
            bisect_left(file_paths, [target_id], key=lambda p: open_file(p)[1][-1:]) :
        ]:
            max_ids = open_file(file_path)[1]
            for index in range(bisect_left(max_ids, target_id), len(max_ids)):
                columns = read_page(file_path, index)
                start, end = (
                    columns[0].searchsorted(target_id, side)
                    for side in ("left", "right")
                )
                yield from columns[1:, start:end].T.tolist()
                if max_ids[index] > target_id:
                    return

    return lookup_rows


def resolve_arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop-style URI to a PyArrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
