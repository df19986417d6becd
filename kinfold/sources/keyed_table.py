"""A Parquet table with atomic upserts, for clusters that have no transactional table format installed."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, lit, struct

from kinfold.errors import KinfoldError
from kinfold.functions.counting import sum_columns
from kinfold.plans.joins import union_by_name
from kinfold.plans.literals import create_literal_table
from kinfold.plans.lookups import (
    find_files_for_keys,
    build_key_filter,
    save_file_ranges,
    range_partition_by_key,
)
from kinfold.plans.positions import get_latest_records
from kinfold.plans.salting import get_broadcast_threshold
from kinfold.plans.snapshots import estimate_size_in_bytes, snapshot
from kinfold.sources.commits import CommitLog

# An upsert writes only its own rows, as a patch layer. To keep reads fast, patches are compacted into one when
# there are more than MAX_PATCHES. The base is included once they reach MAX_PATCHED_SHARE of its row count.
MAX_PATCHES = 8
MAX_PATCHED_SHARE = 0.25
# Files hold at most ROWS_PER_FILE rows. A layer that fills MIN_INDEXED_FILES files gets an index of per-file
# key ranges, because at that size a full scan is slower than file pruning.
ROWS_PER_FILE = 1_000_000
MIN_INDEXED_FILES = 64

# Table path -> {layer superseded by this process: last version that referenced it}.
_superseded_by_table: dict[str, dict[str, int]] = defaultdict(dict)


class KeyedTable:
    """A table whose `key` columns form a unique, non-null primary key.

    Writes are atomic, and earlier versions remain available to their readers until `expire` is called.
    Rows are stored sorted by key, so a lookup opens only the files that may contain its keys.
    The key is saved in the table metadata, so it can be omitted when opening an existing table.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.path = str(path)
        self._spark = spark
        self._log = CommitLog(spark, self.path)
        self._head = (
            self._log[-1]
            if self._log
            else {"key": list(key), "layers": {}, "batch_id": None}
        )
        self.key = self._head["key"]
        if key and list(key) != self.key:
            raise KinfoldError(
                f"the table at {path} has the key {self.key}, not {list(key)}"
            )
        if not self.key:
            raise KinfoldError(
                f"there is no table at {path}, and no key to create one with"
            )

    @property
    def version(self) -> int:
        """The number of commits to the table, or 0 if it does not exist yet."""
        return len(self._log)

    @property
    def stored_rows(self) -> int:
        """An upper bound on the row count. Superseded rows are included until their layer is compacted."""
        return sum(self._head["layers"].values())

    @property
    def is_empty(self) -> bool:
        """Whether the table has no rows, or does not exist."""
        return not self.stored_rows

    def read(self, keys: DataFrame | None = None, n_values: int = 0) -> DataFrame:
        """Read the current rows, optionally only those whose key is in `keys`.

        `n_values` estimates the distinct count of the first key column in `keys`. It saves a pass when `keys` is large.
        """
        if not self.version:
            raise KinfoldError(f"there is no table at {self.path}")
        if self.is_empty:
            return create_literal_table(self._spark, [], self._head["schema"])
        if keys is None:
            return self._flatten(self._open(self._head["layers"]))
        candidates = self._nearby(keys, n_values)
        return self._newest(
            candidates.join(keys.select(*self.key), self.key, "left_semi").select(
                *candidates.columns
            )
        )

    def with_stored(self, rows: DataFrame, n_values: int = 0) -> DataFrame:
        """Left join `rows` to the table, adding each key's current values (or nulls) as the struct `_stored`.

        `rows` must be unique by key. See `read` for `n_values`. If the table does not exist yet, it is treated
        as empty, with the schema of `rows`.
        """
        if self.is_empty:
            return attach_stored_values(
                rows, self.read() if self.version else rows.limit(0), self.key
            )
        return self._newest(
            attach_stored_values(
                rows, self._to_match(rows, n_values), self.key, keep=["_layer"]
            )
        )

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read all current rows whose first key column is in `keys`, plus other rows that may be stale.

        This only prunes files. The caller must still join the result with `keys`.
        """
        if self.is_empty:
            return self.read()
        return self._flatten(
            [self._open_around(keys, name) for name in self._head["layers"]]
        )

    def declare(self, schema: str) -> None:
        """Create an empty table with `schema` if the table does not exist."""
        if not self.version:
            self._commit(schema=schema)

    def create_if_absent(self, rows: DataFrame) -> None:
        """Create the table from `rows` if it does not exist."""
        if not self.version:
            self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._commit(
            layers=self._write_layer(rows, is_large=True),
            schema=rows.schema.toNullable().toDDL(),
        )

    def upsert(self, rows: DataFrame) -> int:
        """Upsert `rows`, which must be unique by key, and return their count. Empty input changes no data."""
        return self._patch(rows)

    def insert_new(self, rows: DataFrame) -> int:
        """Deduplicate `rows` by key, insert those not already in the table, and return the number inserted."""
        rows = rows.dropDuplicates(self.key)
        return self._patch(
            rows
            if self.is_empty
            else rows.join(self._to_match(rows), self.key, "left_anti")
        )

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Increment each key's counters by `deltas`. A no-op if this or a later batch was already applied."""
        if self._head["batch_id"] is not None and batch_id <= self._head["batch_id"]:
            return
        sum_exprs = sum_columns(
            *(column for column in deltas.columns if column not in self.key)
        )
        deltas_by_key = deltas.groupBy(*self.key).agg(*sum_exprs)
        if self.is_empty:
            self._patch(deltas_by_key, batch_id=batch_id)
            return
        delta_snapshot = snapshot(
            deltas_by_key, n_values=approx_count_distinct(self.key[0])
        )
        stored = self.read(delta_snapshot.df, delta_snapshot.measures["n_values"])
        self._patch(
            union_by_name([stored, delta_snapshot.df])
            .groupBy(*self.key)
            .agg(*sum_exprs),
            batch_id=batch_id,
        )
        delta_snapshot.discard()

    def expire(self, keep_versions: int = 1) -> None:
        """Delete the data of all but the latest `keep_versions` versions. Expired versions must not be read again.

        Only directories written by this process are deleted, so a long-running job should call this periodically.
        """
        if keep_versions < 1:
            raise ValueError(f"keep_versions must be positive, got {keep_versions}")
        superseded = _superseded_by_table[self.path]
        for name in [
            name
            for name, last_used in list(superseded.items())
            if last_used <= self.version - keep_versions
        ]:
            self._log.abandon(name)
            del superseded[name]

    def _write_layer(self, rows: DataFrame, is_large: bool) -> dict[str, int]:
        """Write a layer and return {name: row count}, or {} if it is empty. Small patches skip the shuffle."""
        name, written = self._log.stage(
            (
                range_partition_by_key(rows, self.key)
                if is_large
                else rows.sortWithinPartitions(*self.key)
            ),
            ROWS_PER_FILE,
        )
        if is_large and written.rows >= MIN_INDEXED_FILES * ROWS_PER_FILE:
            save_file_ranges(written.df, self.key[0], self._log.path_of(name))
        if written.rows:
            return {name: written.rows}
        self._log.abandon(name)
        return {}

    def _patch(self, rows: DataFrame, **fields: Any) -> int:
        if self.version:
            expected = dict(
                create_literal_table(self._spark, [], self._head["schema"]).dtypes
            )
            if dict(rows.dtypes) != expected:
                raise KinfoldError(
                    f"the table at {self.path} has the columns {expected}, not {dict(rows.dtypes)}"
                )
        patch = self._write_layer(rows, is_large=self.is_empty)
        schema = self._head.get("schema") or rows.schema.toNullable().toDDL()
        if patch or not self.version:
            self._commit(
                layers=self._compacted(self._head["layers"] | patch),
                schema=schema,
                **fields,
            )
        for compacted_patch in patch.keys() - self._head["layers"].keys():
            self._log.abandon(compacted_patch)
        return sum(patch.values())

    def _compacted(self, layers: dict[str, int]) -> dict[str, int]:
        """Compact `layers` if needed. It maps directory names to row counts, from the base to the latest patch."""
        if len(layers) <= 1 + MAX_PATCHES:
            return layers
        base, *patches = layers
        keep_base = (
            sum(layers[patch] for patch in patches) < MAX_PATCHED_SHARE * layers[base]
        )
        merged = self._write_layer(
            self._flatten(self._open(patches if keep_base else layers)), is_large=True
        )
        return {base: layers[base]} | merged if keep_base else merged

    def _open(self, names: Iterable[str]) -> list[DataFrame]:
        return [self._log.read(name, self._head["schema"]) for name in names]

    def _open_around(self, keys: DataFrame, name: str) -> DataFrame:
        files = find_files_for_keys(self.key[0], keys, self._log.path_of(name))
        return self._log.read(
            name if files is None else [f"{name}/{file}" for file in files],
            self._head["schema"],
        )

    def _nearby(self, keys: DataFrame, n_values: int) -> DataFrame:
        """Read the candidate rows for `keys` from all layers, each tagged with its `_layer` index."""
        layers = [self._open_around(keys, name) for name in self._head["layers"]]
        return _union_numbered_layers(layers).filter(
            build_key_filter(self.key[0], keys, self.stored_rows, n_values)
        )

    def _to_match(self, rows: DataFrame, n_values: int = 0) -> DataFrame:
        """Return the `_nearby` candidates to use as the right side of a left or anti join from `rows`.

        Spark cannot broadcast the left side of those joins. If the keys are small enough to broadcast, a semi join
        prefilters the table to avoid shuffling it. With more keys, that would only duplicate the work of the join.
        """
        candidates = self._nearby(rows, n_values)
        keys = rows.select(*self.key)
        if estimate_size_in_bytes(keys) > get_broadcast_threshold(rows.sparkSession):
            return candidates
        return candidates.join(keys, self.key, "left_semi")

    def _newest(self, rows: DataFrame) -> DataFrame:
        """Keep the row with the highest `_layer` for each key, and drop that column."""
        latest = (
            get_latest_records(rows, self.key, ["_layer"])
            if len(self._head["layers"]) > 1
            else rows
        )
        return latest.select(*rows.drop("_layer").columns)

    def _flatten(self, layers: list[DataFrame]) -> DataFrame:
        """Merge layers into the latest row per key. The base layer, by far the largest, is only anti-joined."""
        base, *patches = layers
        if not patches:
            return base
        updates = (
            get_latest_records(_union_numbered_layers(patches), self.key, ["_layer"])
            if len(patches) > 1
            else patches[0]
        )
        return updates.select(*base.columns).unionByName(
            base.join(union_by_name(patches), self.key, "left_anti")
        )

    def _commit(self, **fields: Any) -> None:
        head = self._head | fields
        self._log.append(head)
        for name in self._head["layers"].keys() - head["layers"].keys():
            _superseded_by_table[self.path][name] = self.version - 1
        self._head = head


def expire_tables_under(spark: SparkSession, path: str, keep_versions: int) -> None:
    """Call `KeyedTable.expire` on each table under `path` that has layers superseded by this process."""
    for table_path, layers in list(_superseded_by_table.items()):
        if layers and table_path.startswith(f"{path}/"):
            KeyedTable(spark, table_path).expire(keep_versions)


def attach_stored_values(
    rows: DataFrame, stored: DataFrame, key: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Left join `rows` to `stored` on `key`, adding `keep` as columns and other values as the struct `_stored`."""
    # Build the struct after the join, because flat rows are cheaper to shuffle and sort.
    aliases = {name: f"_stored_{name}" for name in stored.drop(*key, *keep).columns}
    joined = rows.join(stored.withColumnsRenamed(aliases), list(key), "left")
    stored_struct = struct(
        *(col(column).alias(name) for name, column in aliases.items())
    )
    return joined.select(*rows.columns, *keep, stored_struct.alias("_stored"))


def _union_numbered_layers(layers: list[DataFrame]) -> DataFrame:
    return union_by_name(
        layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
    )
