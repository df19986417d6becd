"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from kinfold.functions.counting import total
from kinfold.llm.batches import limit_arrow_batch_size, flatten_binary, compute_offsets
from kinfold.llm.bloom import find_candidate_duplicates
from kinfold.llm.columns import let, null_to_empty, utf8_bytes
from kinfold.llm.rows import (
    broadcast_if_few_entries,
    join_by_row_key,
    row_key,
    unique_column_name,
)
from kinfold.plans.buckets import choose_bucket_count, save_bucketed
from kinfold.plans.joins import join_skewed
from kinfold.plans.snapshots import snapshot, temporary_snapshots

# Each task splits its documents into parts of about this many lines. Bloom filter lookups are batched per part.
LINES_PER_PART = 2**19

_ROW_KEY = "row_key struct<id_hash: bigint, text_hash: bigint>"
_DIGEST_BYTES = 32
_BLANK = bytes(_DIGEST_BYTES)


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = 10,
    keep_first: bool = False,
    max_filter_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Remove lines shared across documents from `text`, and add `n_lines` (before removal) and `n_dropped`.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and ASCII letters
    lowercased. If a key occurs in at least `min_documents` rows, all its lines are removed. With `keep_first`, its
    first occurrence in the row or rows with the lowest non-null id is kept. Blank lines are always kept.

    A null text counts as one empty line and is returned as an empty string, as is a text whose lines are all
    removed. No rows are dropped, and duplicate rows count separately.

    Only lines that two Bloom filters flag as candidate duplicates are shuffled, as the SHA-256 of their key, and
    counted exactly. The filters scale with the number of lines, in shards of at most `max_filter_bytes`.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    limit_arrow_batch_size(docs.sparkSession)
    with temporary_snapshots() as keep:
        duplicates = _confirm_duplicate_lines(
            _find_candidate_lines(docs, max_filter_bytes), min_documents, keep_first
        )
        by_document = duplicates.groupBy("row_key").agg(
            flatten(collect_set("line_nos")).alias("line_nos")
        )
        lines_to_drop = keep(snapshot(by_document, lines=F.sum(size("line_nos"))))

    temp_col = unique_column_name("line_nos")
    # A line number takes about 1/16 of the space of a document entry.
    estimated_entries = (
        lines_to_drop.rows + (lines_to_drop.measures["lines"] or 0) // 16
    )
    joined = join_by_row_key(
        docs,
        lines_to_drop.df.withColumnRenamed("line_nos", temp_col),
        estimated_entries,
        "left",
    )
    text = null_to_empty("text")
    dropped_line_nos = col(temp_col)
    return joined.withColumns(
        {
            "text": when(dropped_line_nos.isNull(), text).otherwise(
                _remove_lines(text, dropped_line_nos)
            ),
            "n_lines": (
                octet_length(text) - octet_length(replace(text, lit("\n"))) + 1
            ).cast("bigint"),
            "n_dropped": coalesce(array_size(dropped_line_nos), lit(0)).cast("bigint"),
        }
    ).drop(temp_col)


def _find_candidate_lines(docs: DataFrame, max_filter_bytes: int) -> DataFrame:
    """Return (doc_id, row_key, digest, line_nos) for each document and each of its candidate duplicate keys.

    Each part comes from a single task, so neither writing the digests bucketed by part nor reading them shuffles.
    """
    texts = docs.select(
        "doc_id", row_key().alias("row_key"), utf8_bytes("text").alias("text")
    )
    id_schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_ROW_KEY}"
    line_digests = texts.mapInArrow(
        _digest_lines, f"{id_schema}, part bigint, n_lines bigint, digests binary"
    )
    bucketed, folder = save_bucketed(line_digests, ["part"], choose_bucket_count(docs))

    def extract_hashes(part: pa.Table) -> np.ndarray:
        hashes, has_key = _digests_to_hashes(
            flatten_binary(part["digests"].combine_chunks())[0]
        )
        return hashes[has_key]

    (n_lines,) = bucketed.agg(total("n_lines")).first()
    bloom_hits = snapshot(
        find_candidate_duplicates(
            bucketed.select("part", "digests"),
            extract_hashes,
            n_lines,
            max_filter_bytes,
        )
    )
    cogrouped = bucketed.groupBy("part").cogroup(bloom_hits.df.groupBy("part"))
    candidates = snapshot(
        cogrouped.applyInArrow(
            _select_candidate_keys, f"{id_schema}, digest binary, line_nos array<int>"
        )
    )
    bloom_hits.discard()
    folder.delete()
    return candidates.df


def _confirm_duplicate_lines(
    candidates: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return (row_key, line_nos) for the lines to remove. Counts use map-side partial aggregation."""
    counts = candidates.groupBy("digest").agg(
        count("*").alias("documents"), F.min("doc_id").alias("first_id")
    )
    duplicate_keys = snapshot(
        counts.filter(col("documents") >= min_documents).drop("documents")
    )
    # `join_skewed` requires its last join key to be an integer or a string.
    hashed, lookup = (
        df.withColumn("hash", xxhash64("digest"))
        for df in (candidates, duplicate_keys.df)
    )
    matched = join_skewed(
        hashed,
        broadcast_if_few_entries(lookup, duplicate_keys.rows),
        ["digest", "hash"],
        spread_by=["row_key"],
    )
    if not keep_first:
        return matched.select("row_key", "line_nos")
    all_but_first = "slice(line_nos, 2, size(line_nos))"
    return matched.selectExpr(
        "row_key", f"if(doc_id = first_id, {all_but_first}, line_nos) AS line_nos"
    )


def _digest_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text with the concatenated digests of its line keys, using an all-zero digest for blank lines."""

    def compute_digests(text: bytes) -> bytes:
        keys = map(bytes.strip, text.lower().split(b"\n"))
        return b"".join(sha256(key).digest() if key else _BLANK for key in keys)

    base_part_id = TaskContext.get().partitionId() << 32
    lines_seen = 0
    for batch in batches:
        digests = list(map(compute_digests, batch["text"].to_pylist()))
        line_offsets = lines_seen + compute_offsets(digests) // _DIGEST_BYTES
        lines_seen = line_offsets[-1]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "part": base_part_id + line_offsets[:-1] // LINES_PER_PART,
                "n_lines": np.diff(line_offsets),
                "digests": pa.array(digests, pa.binary()),
            }
        )


def _digests_to_hashes(digests: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the first 64 bits of each line's digest and a mask of the non-blank lines."""
    words = np.frombuffer(digests, "<u8").reshape(-1, _DIGEST_BYTES // 8)
    return words[:, 0], words.any(axis=1)


def _select_candidate_keys(part: pa.Table, answers: pa.Table) -> pa.Table:
    data, offsets = flatten_binary(part["digests"].combine_chunks())
    hashes, has_key = _digests_to_hashes(data)
    candidate_hashes = np.frombuffer(
        flatten_binary(answers["hashes"].combine_chunks())[0], "<u8"
    )
    positions = (
        np.flatnonzero(has_key & np.isin(hashes, candidate_hashes)) * _DIGEST_BYTES
    )
    row_indices = np.searchsorted(offsets, positions, side="right") - 1
    line_nos = (positions - offsets[row_indices]) // _DIGEST_BYTES
    line_nos_by_key = defaultdict(list)
    for position, row_index, line_no in zip(
        positions.tolist(), row_indices.tolist(), line_nos.tolist(), strict=True
    ):
        line_nos_by_key[row_index, data[position : position + _DIGEST_BYTES]].append(
            line_no
        )
    return (
        part.select(["doc_id", "row_key"])
        .take(pa.array([row_index for row_index, _ in line_nos_by_key], pa.int64()))
        .append_column(
            "digest", pa.array([digest for _, digest in line_nos_by_key], pa.binary())
        )
        .append_column(
            "line_nos", pa.array(line_nos_by_key.values(), pa.list_(pa.int32()))
        )
    )


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), line_nos)
        return array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return let(split(text, "\n"), join_retained_lines)
