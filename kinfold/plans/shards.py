"""Bulk exchange of narrow rows between shards, for loops that would otherwise shuffle a row per edge per iteration.

The data that one shard sends to another is packed into one row, a *block*, which holds compressed columns. Spark
cogroups the blocks by address with a bucketed table of static (resident) blocks, and a task processes each group.
"""

import gc
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kinfold.functions.arrays import splitmix64
from kinfold.functions.counting import total
from kinfold.plans.buckets import save_bucketed
from kinfold.plans.joins import union_by_name
from kinfold.plans.literals import create_literal_table
from kinfold.plans.runs import Runs
from kinfold.plans.snapshots import Snapshot, snapshot

# Batch sizes for encoding rows into blocks and for returning results as rows, respectively.
ROWS_PER_DEAL, ROWS_PER_BATCH = 1_000_000, 65_536

# A row with a non-null `figure` is a metric, named by `layout`. A block with a null `run` is shared by all runs.
_BLOCK_DDL = (
    "address int, run int, sender int, layout string, data binary, figure bigint"
)
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "address": "int32",
        "run": "int32",
        "sender": "int32",
        "layout": "string",
        "data": "binary",
        "figure": "int64",
    }
)


class Shard:
    """The task-side state of one shard in one run: its received columns, by name, and its outgoing blocks.

    A column's values are ordered by sender, starting with this shard and wrapping around.
    """

    def __init__(
        self,
        shard_id: int,
        addresses: Sequence[int],
        received: Sequence[tuple[int, str, bytes]] = (),
        run: int | None = None,
        shared: "Shard | None" = None,
    ):
        self.number = shard_id
        self.run = run
        self.sent = []
        self._addresses = addresses
        self._shared = shared
        self._columns = {}
        self._received = sorted(received, key=lambda block: self.distance(block[0]))

    def __getitem__(self, name: str) -> np.ndarray:
        return self._column(name)[0]

    def senders(self, name: str) -> np.ndarray:
        """Return the source shard of each value in a column."""
        return np.repeat(*self._column(name)[1:])

    def answers(self, name: str, request_shards: np.ndarray) -> np.ndarray:
        """Return a column of responses in request order, given the shard that each request was sent to."""
        responses = np.empty_like(self[name])
        responses[
            np.argsort(_downcast_integers(self.distance(request_shards)), kind="stable")
        ] = self[name]
        return responses

    def distance(self, shard_ids: np.ndarray) -> np.ndarray:
        """Return the offset of each given shard from this one, modulo the shard count."""
        return (shard_ids - self.number) % len(self._addresses)

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard that each key hashes to."""
        return splitmix64(keys) % len(self._addresses)

    def send(self, target_shards: np.ndarray, **columns: np.ndarray) -> None:
        """Send each row to its shard in `target_shards`, preserving row order within each shard."""
        order = np.argsort(_downcast_integers(target_shards), kind="stable")
        lengths = np.bincount(target_shards)
        layout, planes = _encode_byte_planes(
            {
                name: _downcast_integers(values)[order]
                for name, values in columns.items()
            }
        )
        ends = np.cumsum(lengths)
        for shard_id in np.flatnonzero(lengths):
            self._post(
                shard_id,
                layout,
                planes[:, ends[shard_id] - lengths[shard_id] : ends[shard_id]],
            )

    def keep(self, **columns: np.ndarray) -> None:
        """Send columns, which may differ in length, to this shard."""
        for name, values in columns.items():
            self._post(
                self.number, *_encode_byte_planes({name: _downcast_integers(values)})
            )

    def report(self, **metrics: int) -> None:
        """Emit metrics, which are summed when the blocks are next saved."""
        for name, value in metrics.items():
            self.sent.append(
                (
                    self._addresses[self.number],
                    self.run,
                    self.number,
                    name,
                    None,
                    int(value),
                )
            )

    def _post(self, shard_id: int, layout: str, planes: np.ndarray) -> None:
        data = planes.size.to_bytes(8) + pa.compress(
            planes.ravel(), "zstd", asbytes=True
        )
        self.sent.append(
            (self._addresses[shard_id], self.run, self.number, layout, data, None)
        )

    def _column(self, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a column's values, and the sender and length of each of its blocks. A missing column is empty."""
        if name not in self._columns:
            blocks = [block for block in self._received if f" {name}:" in block[1]]
            if not blocks:
                return (
                    self._shared._column(name)
                    if self._shared
                    else (np.empty(0, np.int64),) * 3
                )
            senders, layouts, payloads = zip(*blocks, strict=True)
            columns, lengths = _decode_blocks(layouts, payloads)
            self._columns |= {
                field: (values, np.array(senders), lengths)
                for field, values in columns.items()
            }
        return self._columns[name]


@dataclass(frozen=True)
class Shards:
    """A set of shards, with the `resident` blocks that every operation can read. With `runs`, operations apply per run.

    Addresses are chosen so that Spark's hash maps each shard to its own partition and bucket.
    """

    addresses: tuple[int, ...]
    resident: Snapshot
    runs: Runs | None = None

    @classmethod
    def empty(cls, spark: SparkSession, n_shards: int) -> "Shards":
        """Create `n_shards` empty shards."""
        candidates = spark.range(64 * n_shards, numPartitions=1).selectExpr(
            "int(id) AS address"
        )
        min_addresses = (
            candidates.groupBy(expr(f"pmod(hash(address), {n_shards})"))
            .min("address")
            .collect()
        )
        addresses = tuple(address for _, address in sorted(min_addresses))
        placeholder = create_literal_table(
            spark, [(0, None, 0, "", None, None)], _BLOCK_DDL
        )
        return cls(
            addresses,
            Snapshot(
                placeholder.withColumn("address", explode(lit(list(addresses)))),
                n_shards,
            ),
        )

    def reading(self, *names: str) -> "Shards":
        """Return a copy that reads only the resident blocks with the named columns, or no data if none are named."""
        table = self.resident.df
        empty_payload = {"layout": lit(""), "data": lit(None).cast("binary")}
        pruned = (
            filter_blocks_by_columns(table, *names)
            if names
            else table.withColumns(empty_payload)
        )
        return replace(self, resident=replace(self.resident, df=pruned))

    def deal(self, df: DataFrame, route: Callable[..., None]) -> DataFrame:
        """Encode `df` into blocks with `route(shard, **columns)`. It must have no nulls, and the run column, if any."""
        addresses = self.addresses
        if self.runs is not None:
            run = array_position(self.runs.array(), col(self.runs.name)) - 1
            df = df.withColumn("run", run).drop(self.runs.name).where("run >= 0")

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches):
                columns = {name: table[name].to_numpy() for name in table.column_names}
                runs = columns.pop("run", None)
                for run in (
                    [None]
                    if runs is None
                    else np.flatnonzero(np.bincount(runs)).tolist()
                ):
                    shard, run_mask = Shard(0, addresses, run=run), (
                        slice(None) if run is None else runs == run
                    )
                    route(
                        shard,
                        **{name: values[run_mask] for name, values in columns.items()},
                    )
                    yield from _blocks_to_table(shard.sent).to_batches()

        return df.mapInArrow(route_batches, _BLOCK_DDL)

    def apply(self, func: Callable[[Shard], None], *blocks: DataFrame) -> DataFrame:
        """Run `func` on each shard and return the blocks that it sends. Incoming metric rows are passed through."""
        load_shards = self._opener()

        def process_group(resident: pa.Table, received: pa.Table) -> pa.Table:
            tables = [
                received.filter(received["figure"].is_valid()).cast(_BLOCK_ARROW_SCHEMA)
            ]
            for shard in load_shards(resident, received):
                func(shard)
                tables.append(_blocks_to_table(shard.sent))
            return pa.concat_tables(tables)

        return self._grouped(blocks).applyInArrow(process_group, _BLOCK_DDL)

    def rows(
        self,
        func: Callable[[Shard], Mapping[str, np.ndarray]],
        schema: str,
        *blocks: DataFrame,
    ) -> DataFrame:
        """Run `func` on each shard and return its columns as a DataFrame, preceded by the run column, if any."""
        load_shards = self._opener()
        output_schema = StructType.fromDDL(f"{schema}, run int")
        arrow_schema = to_arrow_schema(output_schema)

        def process_group(resident: pa.Table, received: pa.Table) -> pa.Table:
            batches = []
            for shard in load_shards(resident, received):
                table = pa.table(func(shard))
                table = table.append_column(
                    "run", pa.array(np.full(len(table), shard.run or 0))
                )
                batches += table.cast(arrow_schema).to_batches(ROWS_PER_BATCH)
            return pa.Table.from_batches(batches, arrow_schema)

        result = self._grouped(blocks).applyInArrow(process_group, output_schema)
        run_columns = (
            []
            if self.runs is None
            else [self.runs.array()[col("run")].alias(self.runs.name)]
        )
        return result.select(*run_columns, *result.columns[:-1])

    def save(self, blocks: DataFrame, *metric_names: str) -> Snapshot:
        """Materialize blocks. The snapshot's measures map each of `metric_names` to a list of its per-run sums."""
        runs = range(len(self.runs or [None]))
        measures = {
            f"{name}_{run}": total(
                expr(f"if(layout = '{name}' AND nvl(run, {run}) = {run}, figure, NULL)")
            )
            for name in metric_names
            for run in runs
        }
        saved = snapshot(blocks, **measures)
        per_run = {
            name: [saved.measures[f"{name}_{run}"] for run in runs]
            for name in metric_names
        }
        return replace(saved, df=saved.df.where("figure IS NULL"), measures=per_run)

    def holding(self, blocks: DataFrame) -> "Shards":
        """Return a copy with `blocks` (from `Shard.keep`) as resident blocks, measuring each metric's sum and max."""
        table, folder = save_bucketed(blocks, ["address"], len(self.addresses))
        by_metric = table.where("figure IS NOT NULL").groupBy("layout")
        metrics = by_metric.agg(
            expr("sum(figure) AS total"), expr("max(figure) AS most")
        )
        measures = {row.layout: row for row in metrics.collect()}
        return replace(
            self, resident=Snapshot(table, len(self.addresses), measures, folder)
        )

    def _grouped(self, blocks: Sequence[DataFrame]):
        spark = self.resident.df.sparkSession
        received = union_by_name(
            blocks
            or [
                create_literal_table(
                    spark, [(self.addresses[0], None, 0, "", None, None)], _BLOCK_DDL
                )
            ]
        )
        partitioned = received.repartition(len(self.addresses), "address")
        return self.resident.df.groupBy("address").cogroup(
            partitioned.groupBy("address")
        )

    def _opener(self) -> Callable[[pa.Table, pa.Table], Iterator[Shard]]:
        addresses = self.addresses
        n_runs = len(self.runs or ())

        def load_shards(resident: pa.Table, received: pa.Table) -> Iterator[Shard]:
            _freeze_imports()
            shard_id = addresses.index(resident["address"][0].as_py())
            blocks_by_run = {}
            for table in (resident, received):
                for run, *block in zip(
                    *table.select(["run", "sender", "layout", "data"])
                    .to_pydict()
                    .values()
                ):
                    blocks_by_run.setdefault(run, []).append(block)
            shared = Shard(shard_id, addresses, blocks_by_run[None])
            if not n_runs:
                yield shared
            for run in range(n_runs):
                yield Shard(
                    shard_id, addresses, blocks_by_run.pop(run, ()), run, shared
                )

        return load_shards


def filter_blocks_by_columns(blocks: DataFrame, *names: str) -> DataFrame:
    """Keep only the blocks that contain any of the named columns, to avoid shuffling the others."""
    return blocks.where(" OR ".join(f"contains(layout, ' {name}:')" for name in names))


def choose_shard_count(spark: SparkSession, n_rows: int, rows_per_shard: int) -> int:
    """Return the shard count for `n_rows`, rounded up to use all cores unless that makes the shards very small."""
    min_shards = math.ceil(n_rows / rows_per_shard)
    n_cores = spark.sparkContext.defaultParallelism
    n_shards = min(math.ceil(min_shards / n_cores) * n_cores, 4 * min_shards)
    return max(
        1, min(n_shards, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
    )


def _freeze_imports() -> None:
    """Exclude this worker's loaded objects from garbage collection, unless most of them are already frozen.

    A worker runs GC after every task, and traversing its imported libraries takes as long as processing most shards.
    """
    if len(gc.get_objects()) > gc.get_freeze_count():
        gc.collect()
        gc.freeze()


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    if values.dtype.kind != "i":
        return values
    return values.astype(
        np.min_scalar_type(min(values.min(initial=0), ~values.max(initial=0))),
        copy=False,
    )


def _encode_byte_planes(columns: Mapping[str, np.ndarray]) -> tuple[str, np.ndarray]:
    """Return the layout and one row per byte of each column. Bytes of equal significance compress best together."""
    planes = [
        plane
        for values in columns.values()
        for plane in np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), values.itemsize)
        .T
    ]
    return "".join(
        f" {name}:{values.dtype.str}" for name, values in columns.items()
    ), np.stack(planes)


def _decode_blocks(
    layouts: Sequence[str], payloads: Sequence[bytes]
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the blocks' concatenated columns, with signed integers upcast to int64, and the length of each block."""
    chunks_by_column, lengths = {}, []
    for layout, payload in zip(layouts, payloads, strict=True):
        dtypes = {
            name: np.dtype(code)
            for name, code in (field.split(":") for field in layout.split())
        }
        raw_bytes = np.frombuffer(
            pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd"), np.uint8
        )
        planes = raw_bytes.reshape(sum(dtype.itemsize for dtype in dtypes.values()), -1)
        lengths.append(planes.shape[1])
        for name, dtype in dtypes.items():
            values = np.empty((lengths[-1], dtype.itemsize), np.uint8)
            for byte_index in range(dtype.itemsize):
                values[:, byte_index] = planes[byte_index]
            chunks_by_column.setdefault(name, []).append(values.ravel().view(dtype))
            planes = planes[dtype.itemsize :]
    output_dtypes = {
        name: np.int64 if chunks[0].dtype.kind == "i" else None
        for name, chunks in chunks_by_column.items()
    }
    return {
        name: np.concatenate(chunks, dtype=output_dtypes[name])
        for name, chunks in chunks_by_column.items()
    }, np.array(lengths)


def _blocks_to_table(blocks: Sequence[tuple]) -> pa.Table:
    return (
        pa.table(list(zip(*blocks, strict=True)), schema=_BLOCK_ARROW_SCHEMA)
        if blocks
        else _BLOCK_ARROW_SCHEMA.empty_table()
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        if (n_rows := n_rows + len(batch)) >= ROWS_PER_DEAL:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)
