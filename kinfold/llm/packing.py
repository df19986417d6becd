"""Pack tokenized documents into fixed-length sequences, splitting only documents longer than a sequence.

The packing plan is built from the length histogram (see `length_patterns`) and numbers the slots of each length.
Each piece is assigned the slot matching its rank among pieces of the same length. Tasks count their own pieces
while tokenizing, so ranking needs only a running total across tasks, not a sort that a common length could skew.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    make_valid_utf8,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from kinfold.llm.batches import limit_arrow_batch_size, split_binary, release_memory
from kinfold.llm.columns import utf8_bytes
from kinfold.llm.length_patterns import PackingPattern, plan_sequences
from kinfold.llm.tokenizing import make_worker_encoder
from kinfold.plans.joins import broadcast_if_small
from kinfold.plans.snapshots import snapshot

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    max_length: int = 2048,
    id_type: str = "<u4",
) -> DataFrame:
    """Pack documents, returning (doc_id, piece, start, length, token_ids, sequence_id, offset) for each piece.

    Each document is tokenized and terminated with `end_id`. Documents longer than `max_length` are split into
    pieces of that length, with the remainder first; `start` is the piece's token offset in the document.
    `token_ids` is serialized with the NumPy dtype `id_type`. Sequences are numbered from 0, and the pieces in
    each are contiguous from offset 0.

    A null or empty text yields one piece containing only `end_id`, and invalid UTF-8 is decoded with replacement
    characters. Null ids are preserved, duplicate rows are packed separately, other columns are ignored, and empty
    input gives empty output. The partitioning of `docs` affects only which slots pieces of equal length get.

    Texts are read once and never shuffled. Token ids are shuffled only if the per-task counts are too large to broadcast.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if max_length < 1:
        raise ValueError(f"max_length must be positive, got {max_length}")
    if (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        > np.iinfo(id_type).max
    ):
        raise ValueError(f"{id_type} cannot hold the ids of {tokenizer_file}")
    pieces = snapshot(
        _build_pieces(docs, tokenizer_json, end_id, max_length, np.dtype(id_type))
    ).df

    # Each window partition has at most one row per task.
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    task_counts = snapshot(
        pieces.groupBy("task", "length").count().withColumn("earlier", rank_offset)
    )
    histogram = dict(task_counts.df.groupBy("length").sum("count").collect())
    slot_ranges = docs.sparkSession.sparkContext.broadcast(
        _build_slot_ranges(plan_sequences(histogram, max_length))
    )

    @arrow_udf("sequence_id bigint, offset bigint")
    def lookup_slots(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        slots = _assign_slots(slot_ranges.value, lengths.to_numpy(), ranks.to_numpy())
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    ranked = pieces.join(
        broadcast_if_small(task_counts.df.hint("shuffle_hash"), task_counts.rows),
        ["task", "length"],
    )
    assigned = ranked.withColumn(
        "place", lookup_slots("length", expr("earlier + rank"))
    )
    return assigned.select("doc_id", "piece", "start", "length", "token_ids", "place.*")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Group the output of `pack_documents` into unpadded (sequence_id, token_ids, doc_ids, lengths) rows.

    `doc_ids` and `lengths` list the pieces in order, as needed to build an attention mask.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (so_far, ids) -> concat(so_far, ids)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _build_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    max_length: int,
    id_type: np.dtype,
) -> DataFrame:
    """Tokenize into `PIECE_SCHEMA` rows, adding the partition id (`task`) and the `rank` within (task, length)."""
    limit_arrow_batch_size(docs.sparkSession)
    get_encoder = make_worker_encoder(docs.sparkSession, tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = get_encoder()
        length_counts = np.zeros(max_length + 1, np.int64)
        for batch in batches:
            pieces = _split_into_pieces(
                batch["doc_id"], encode(batch["text"]), end_id, max_length, id_type
            )
            lengths = pieces["length"].to_numpy()
            ranks = length_counts[lengths] + _cumulative_count(lengths)
            np.add.at(length_counts, lengths, 1)
            partition_ids = pa.repeat(TaskContext.get().partitionId(), len(pieces))
            yield pieces.append_column("task", partition_ids).append_column(
                "rank", pa.array(ranks)
            )
        release_memory()

    texts = docs.select(
        col("doc_id").cast("bigint"), utf8_bytes(make_valid_utf8("text")).alias("text")
    )
    return texts.mapInArrow(tokenize, f"{PIECE_SCHEMA}, task bigint, rank bigint")


def _split_into_pieces(
    doc_ids: pa.Array,
    encoded: pa.ListArray,
    end_id: int,
    max_length: int,
    id_type: np.dtype,
) -> pa.RecordBatch:
    token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
    token_ids = np.insert(
        encoded.flatten().to_numpy().astype(id_type), np.cumsum(token_counts), end_id
    )
    doc_indices = np.repeat(np.arange(len(encoded)), token_counts // max_length + 1)
    piece_indices = _cumulative_count(doc_indices)
    ends = token_counts[doc_indices] % max_length + 1 + piece_indices * max_length
    lengths = np.minimum(ends, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": split_binary(
                token_ids.data, np.append(0, np.cumsum(lengths)) * id_type.itemsize
            ).cast(pa.binary()),
        }
    )


def _cumulative_count(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    counts = np.empty(len(values), np.int64)
    counts[order] = np.arange(len(values)) - np.searchsorted(
        values[order], values[order]
    )
    return counts


def _build_slot_ranges(patterns: Sequence[PackingPattern]) -> np.ndarray:
    """Number a plan's slots in order of length, and return an array with one column per (pattern, length) range.

    The rows are the piece length, the copies per sequence, and the first slot's sequence id, offset and number.
    """

    def iter_ranges() -> Iterator[tuple[int, ...]]:
        sequence_id = 0
        for pattern in patterns:
            offset = 0
            for length, copies in pattern.contents:
                yield length, copies, sequence_id, offset, copies * pattern.repeats
                offset += copies * length
            sequence_id += pattern.repeats

    ranges = np.fromiter(iter_ranges(), (np.int64, 5))
    *range_fields, sizes = ranges[np.argsort(ranges[:, 0], kind="stable")].T
    return np.array([*range_fields, np.cumsum(sizes) - sizes])


def _assign_slots(
    slot_ranges: np.ndarray, lengths: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence id and offset, given its length and its rank among pieces of that length."""
    slots = slot_ranges[-1, np.searchsorted(slot_ranges[0], lengths)] + ranks
    _, copies, sequence_ids, offsets, first_slots = slot_ranges[
        :, np.searchsorted(slot_ranges[-1], slots, side="right") - 1
    ]
    repeat_index, copy_index = np.divmod(slots - first_slots, copies)
    return sequence_ids + repeat_index, offsets + copy_index * lengths
