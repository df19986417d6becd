"""Store token ids in compressed binary shards with random access to individual documents.

    manifest.json      the id type and the dictionary's SHA-256; written last as the commit marker
    dictionary.zstd    a Zstandard dictionary, trained on the serialized ids of short documents
    shards/*.tok       `MAGIC`, the dictionary's SHA-256, then one Zstandard frame per document
    index/*.parquet    doc_id, start, n_tokens, and the shard, offset and length of the document's frame

A frame holds a document's ids as little-endian unsigned integers. Short documents compress poorly on their own,
so all frames share a dictionary.

Every task attempt writes its shard under a unique name, and a shard belongs to the store only if the index
references it. Orphaned files from failed or duplicate attempts are therefore never read.
"""

import hashlib
import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    make_valid_utf8,
    xxhash64,
)
from tokenizers import Tokenizer

from kinfold.errors import KinfoldError
from kinfold.folders import Folder
from kinfold.functions.counting import total
from kinfold.llm.batches import (
    limit_arrow_batch_size,
    split_binary,
    to_numpy_id_arrays,
    compute_offsets,
    release_memory,
)
from kinfold.llm.columns import utf8_bytes
from kinfold.llm.rows import bounded_sample
from kinfold.llm.tokenizing import make_batch_encoder
from kinfold.plans.joins import broadcast_if_small
from kinfold.plans.pages import resolve_arrow_location
from kinfold.plans.snapshots import snapshot

MAGIC = b"KFTOKEN1"
INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard string, offset bigint, length bigint"

DICTIONARY_BYTES = 64 * 2**10
# Longer texts gain little from a dictionary, and are not used to train it.
SHORT_TEXT_BYTES = 8 * 2**10
# Adjacent frames are coalesced into one read until they contain this many ids.
IDS_PER_READ = 2**20

# Converts a flat array of token ids and its document offsets into one value per document.
_TokenFormatter = Callable[[np.ndarray, np.ndarray], pa.Array]


@dataclass(frozen=True)
class _Codec:
    """The settings a task needs to encode token ids as frames and decode them."""

    id_type: str
    end_id: int
    dictionary: bytes = b""

    def serialize(self, id_lists: pa.ListArray) -> list[bytes]:
        end_bytes = np.array([self.end_id], self.id_type).tobytes()
        return [
            ids.astype(self.id_type).tobytes() + end_bytes
            for ids in to_numpy_id_arrays(id_lists)
        ]

    def header(self) -> bytes:
        return MAGIC + hashlib.sha256(self.dictionary).digest()

    def shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    docs_per_shard: int = 50_000,
    max_training_docs: int = 1000,
    seed: int = 42,
    text_bytes_per_shard: int = 256 * 2**20,
) -> "TokenStore":
    """Tokenize every text, append `end_id`, and write the ids to a new store in ascending `doc_id` order.

    A null or empty text is stored as just `end_id`, and invalid UTF-8 as replacement characters. Null ids sort
    first. Rows with duplicate ids are all stored, ordered by text hash. Empty input produces an empty store.
    The dictionary is trained on at most `max_training_docs` short texts, and is empty if there are too few;
    it only affects file size. The shard count is chosen so that the average shard stays within both
    `docs_per_shard` and `text_bytes_per_shard`.

    `path` must be on storage that all executors can access through PyArrow: a shared mount, HDFS, S3 or GCS.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    folder = Folder(spark, path)
    if folder.count("*"):
        raise KinfoldError(f"{path} is not empty")
    uri = folder.uri()
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_id < 2**16 else "<u4"

    texts = docs.select(
        col("doc_id").cast("bigint"), utf8_bytes(make_valid_utf8("text")).alias("text")
    )
    is_short = length("text").between(1, SHORT_TEXT_BYTES)
    n_docs, n_short, n_bytes = texts.agg(
        count("*"), count_if(is_short), total(length("text"))
    ).first()
    sample_df = bounded_sample(
        texts.filter(is_short), max_training_docs, "doc_id", seed, n_short
    )
    sample_texts = sorted(row.text for row in sample_df.collect())
    examples = _Codec(id_type, end_id).serialize(
        make_batch_encoder(tokenizer_json)(pa.array(sample_texts, pa.binary()))
    )
    codec = _Codec(id_type, end_id, _train_dictionary(examples))
    with _open_output_stream(f"{uri}dictionary.zstd") as file:
        file.write(codec.dictionary)

    min_shards = math.ceil(max(n_docs / docs_per_shard, n_bytes / text_bytes_per_shard))
    n_shards = max(min_shards, min(n_docs, spark.sparkContext.defaultParallelism), 1)
    sort_keys = [col("doc_id"), xxhash64("text")]
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    entries = snapshot(
        texts.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: _write_shard(batches, uri, tokenizer.value, codec),
            INDEX_SCHEMA,
        )
    )
    _with_global_starts(entries.df, n_shards).write.parquet(f"{folder.path}/index")
    entries.discard()

    digest = hashlib.sha256(codec.dictionary).hexdigest()
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "dictionary_sha256": digest,
        "max_shards": n_shards,
    }
    folder.publish_text("manifest.json", json.dumps(manifest), "manifest.draft")
    return TokenStore(spark, path)


class TokenStore:
    """A reader for a committed token store. Opening it validates the dictionary checksum against the manifest."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        if not self._folder.count("manifest.json"):
            raise KinfoldError(f"there is no finished token store at {path}")
        self.manifest = json.loads(self._folder.read_text("manifest.json"))
        with _open(f"{self._folder.uri()}dictionary.zstd") as file:
            self._codec = _Codec(
                self.manifest["id_type"], self.manifest["end_id"], file.read()
            )
        if (
            hashlib.sha256(self._codec.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise KinfoldError(
                f"the dictionary at {path} is not the one that the store was written with"
            )

    def index(self) -> DataFrame:
        """Return one index row per document; `start` is the total token count of all preceding documents."""
        return self._spark.read.schema(INDEX_SCHEMA).parquet(
            f"{self._folder.path}/index"
        )

    def read(self, where: Column | str = "true") -> DataFrame:
        """Return (doc_id, start, token_ids) for the index entries matching `where`, reading only their frames."""
        return self._read(where, "array<int>", _to_list_array)

    def read_packed(
        self, where: Column | str = "true", id_type: str | None = None
    ) -> DataFrame:
        """Like `read`, but pack each document's ids into one binary value, which is far cheaper in Spark than an array.

        `id_type` is the NumPy integer dtype to pack them as, such as "<i8". It defaults to the store's id type.
        """
        dtype = np.dtype(id_type or self._codec.id_type)
        if dtype.kind not in "iu" or not np.can_cast(self._codec.id_type, dtype):
            raise ValueError(
                f"{id_type} cannot hold the store's ids, which are {self._codec.id_type}"
            )

        def to_binary_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
            return split_binary(
                ids.astype(dtype).tobytes(), offsets * dtype.itemsize
            ).cast(pa.binary())

        return self._read(where, "binary", to_binary_array)

    def _read(
        self, where: Column | str, column_type: str, formatter: _TokenFormatter
    ) -> DataFrame:
        limit_arrow_batch_size(self._spark)
        uri, codec = self._folder.uri(), self._codec
        entries = (
            self.index()
            .filter(where)
            .repartitionByRange(self.manifest["max_shards"], "start")
        )
        return entries.sortWithinPartitions("start").mapInArrow(
            lambda batches: (
                _read_run(run, uri, codec, formatter)
                for run in _group_contiguous_entries(batches)
            ),
            f"doc_id bigint, start bigint, token_ids {column_type}",
        )


def _train_dictionary(examples: list[bytes]) -> bytes:
    # Zstandard training fails if there are too few examples or the dictionary size is too small.
    size = min(DICTIONARY_BYTES, sum(map(len, examples)) // 10)
    if len(examples) < 16 or size < 1024:
        return b""
    return zstandard.train_dictionary(size, examples).as_bytes()


def _write_shard(
    batches: Iterator[pa.RecordBatch], uri: str, tokenizer: str, codec: _Codec
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to one shard file and yield their index entries, with shard-relative `start`."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.tok"
    encode = make_batch_encoder(tokenizer)
    compressor = zstandard.ZstdCompressor(dict_data=codec.shared(), write_checksum=True)
    with _open_output_stream(f"{uri}shards/{shard}") as file:
        offset, start = file.write(codec.header()), 0
        for batch in chain([first_batch], batches):
            payloads = codec.serialize(encode(batch["text"]))
            frames = [compressor.compress(payload) for payload in payloads]
            file.write(b"".join(frames))
            starts = (
                start + compute_offsets(payloads) // np.dtype(codec.id_type).itemsize
            )
            offsets = offset + compute_offsets(frames)
            start, offset = starts[-1], offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": starts[:-1],
                    "n_tokens": np.diff(starts),
                    "shard": pa.repeat(shard, len(frames)),
                    "offset": offsets[:-1],
                    "length": np.diff(offsets),
                }
            )
    del encode
    release_memory()


def _with_global_starts(entries: DataFrame, n_shards: int) -> DataFrame:
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_sizes = entries.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    base_offsets = shard_sizes.select(
        "shard", coalesce(F.sum("size").over(preceding_shards), lit(0)).alias("base")
    )
    joined = entries.join(broadcast_if_small(base_offsets, n_shards), "shard")
    return joined.withColumn("start", expr("base + start")).select(*entries.columns)


def _group_contiguous_entries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[dict]]:
    """Group index entries into runs of contiguous frames within a single shard."""
    run = []
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        if run and (
            (entry["shard"], entry["offset"])
            != (run[-1]["shard"], run[-1]["offset"] + run[-1]["length"])
            or entry["start"] - run[0]["start"] >= IDS_PER_READ
        ):
            yield run
            run = []
        run.append(entry)
    if run:
        yield run


def _read_run(
    run: list[dict], uri: str, codec: _Codec, formatter: _TokenFormatter
) -> pa.RecordBatch:
    shard, header = run[0]["shard"], codec.header()
    with _open(f"{uri}shards/{shard}") as file:
        if file.read(len(header)) != header:
            raise ValueError(
                f"shard {shard} was not written with the store's dictionary"
            )
        frames = pa.BufferReader(
            file.read_at(sum(entry["length"] for entry in run), run[0]["offset"])
        )
    decompressor = zstandard.ZstdDecompressor(dict_data=codec.shared())
    arrays = [
        np.frombuffer(
            decompressor.decompress(frames.read(entry["length"])), codec.id_type
        )
        for entry in run
    ]
    index_columns = {
        name: pa.array([entry[name] for entry in run], pa.int64())
        for name in ("doc_id", "start")
    }
    return pa.record_batch(
        index_columns
        | {"token_ids": formatter(np.concatenate(arrays), compute_offsets(arrays))}
    )


def _to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_arrow_location(uri)
    return filesystem.open_input_file(path)


def _open_output_stream(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_arrow_location(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None)
