"""Byte-level BPE as a tree reduction: encode each half of a piece, then re-encode around the split point.

Two tokens are *compatible* if encoding their concatenated bytes yields the same two tokens. A token sequence
is the encoding of its bytes if and only if all adjacent tokens are compatible: the first merge to cross a
token boundary would also be applied when those two tokens are encoded in isolation.

Two encodings can therefore be joined by re-encoding a window around the split point. Once the window's first
and last tokens are compatible with the adjacent tokens outside it, all pairs are, and the result is correct.
The join is associative with the empty sequence as its identity, so the tokens do not depend on the split points.
"""

import base64
import heapq
from array import array
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from kinfold.llm.batches import (
    limit_arrow_batch_size,
    concat_list_runs,
    split_binary,
    flatten_binary,
    to_numpy_id_arrays,
    to_id_list_array,
    slice_id_ranges,
    slice_batches,
    release_memory,
)
from kinfold.llm.characters import PinnedUnicodeTable
from kinfold.llm.columns import utf8_bytes
from kinfold.llm.rows import unique_column_name
from kinfold.llm.segments import WORD_PATTERN, SegmentCache

# Limits of the per-task window cache: the number of entries, and the size of the longest window to cache.
_REMEMBERED = 2**18
_MAX_REMEMBERED_BYTES = 16

# Encoding a slice of text uses about twenty times its size in memory.
_SLICE_BYTES = 3 * 2**20
# That slice size leaves room for a 32 MB word cache.
_SLOT_BITS = 20

_IDS_PER_LEAF = 1024


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary in tiktoken format, with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some single bytes have no rank"
        )
    return ranks


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = WORD_PATTERN
) -> DataFrame:
    """Add a `token_ids` column with the token ranks of `text`, encoding each match of `pattern` independently.

    Special tokens are not supported. Null or empty text yields an empty list. No shuffle is needed. The ids
    match tiktoken's, and the pattern uses Unicode 16.0 character properties regardless of the `regex` version.
    """
    vocabulary = _broadcast_ranks(docs, ranks)

    @arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, vocabulary.value, pattern)

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for each downstream Python UDF that reads the ids.
    return docs.withColumn(
        "token_ids", token_ids.asNondeterministic()(utf8_bytes("text"))
    )


def decode(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add a `decoded` column with the bytes decoded from `token_ids`.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """
    vocabulary = _broadcast_ranks(encoded, ranks)

    @arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_make_batch_decoder(vocabulary.value), batches)

    return encoded.withColumn("decoded", decoded("token_ids"))


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = WORD_PATTERN
) -> DataFrame:
    """Apply `encode` and then `decode` in a single UDF, using one Python worker per task instead of two."""
    vocabulary = _broadcast_ranks(docs, ranks)
    tmp = unique_column_name("round_trip")

    @arrow_udf("token_ids array<int>, decoded binary")
    def encode_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_batch = _make_batch_decoder(vocabulary.value)
        for ids in _encode_batches(batches, vocabulary.value, pattern):
            yield pa.StructArray.from_arrays(
                [ids, decode_batch(ids)], ["token_ids", "decoded"]
            )

    columns = {field: col(tmp)[field] for field in ("token_ids", "decoded")}
    return (
        docs.withColumn(tmp, encode_decode.asNondeterministic()(utf8_bytes("text")))
        .withColumns(columns)
        .drop(tmp)
    )


def _broadcast_ranks(rows: DataFrame, ranks: Mapping[bytes, int]) -> Broadcast:
    limit_arrow_batch_size(rows.sparkSession)
    return rows.sparkSession.sparkContext.broadcast(dict(ranks))


def _encode_batches(
    batches: Iterator[pa.Array], ranks: Mapping[bytes, int], pattern: str
) -> Iterator[pa.ListArray]:
    encoder = TreeEncoder(ranks, pattern)
    encode_slice = (
        SegmentCache(encoder.encode, _SLICE_BYTES, _SLOT_BITS)
        if pattern == WORD_PATTERN
        else encoder.encode
    )
    for texts in slice_batches(batches, _SLICE_BYTES):
        yield encode_slice(texts)
        release_memory()
    encoder.forget()
    release_memory()


def _make_batch_decoder(
    ranks: Mapping[bytes, int],
) -> Callable[[pa.ListArray], pa.Array]:
    id_to_token = {rank: token for token, rank in ranks.items()}

    def decode_or_null(ids: np.ndarray) -> bytes | None:
        try:
            return _concatenate_tokens(ids, id_to_token)
        except KeyError:
            return None

    return lambda id_lists: pa.array(
        map(decode_or_null, to_numpy_id_arrays(id_lists)), pa.binary()
    )


def _concatenate_tokens(ids: np.ndarray, id_to_token: Mapping[int, bytes]) -> bytes:
    if len(ids) <= _IDS_PER_LEAF:
        return b"".join(map(id_to_token.__getitem__, ids.tolist()))
    middle = len(ids) // 2
    return _concatenate_tokens(ids[:middle], id_to_token) + _concatenate_tokens(
        ids[middle:], id_to_token
    )


class _WindowMergeCache(dict):
    """Cache of short windows' token ids, packed as 32-bit integers. Cleared when it reaches `_REMEMBERED` entries."""

    def __init__(self, merge_fn: Callable[[bytes], list[int]]):
        self._merge = merge_fn

    def __missing__(self, window: bytes) -> bytes:
        if len(self) >= _REMEMBERED:
            self.clear()
        packed = array("i", self._merge(window)).tobytes()
        if len(window) <= _MAX_REMEMBERED_BYTES:
            self[window] = packed
        return packed


class TreeEncoder:
    """Per-task BPE encoder. Each level of the tree reduction is vectorized over a whole batch of pieces."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = WORD_PATTERN):
        self._ranks = ranks
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._matches = regex.compile(pattern).finditer
        self._pinned = PinnedUnicodeTable()
        self._windows = _WindowMergeCache(self.merge)

    def forget(self) -> None:
        """Clear the window cache."""
        self._windows.clear()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode binary texts. A match found in the vocabulary maps directly to its id, even if no merges reach it."""
        pieces, text_offsets = [], [0]
        for text in (
            data.decode(errors="surrogateescape") for data in texts.to_pylist()
        ):
            for match in self._matches(
                text if text.isascii() else text.translate(self._pinned)
            ):
                pieces.append(
                    text[match.start() : match.end()].encode(errors="surrogateescape")
                )
            text_offsets.append(len(pieces))
        pieces = pa.array(pieces, pa.large_binary())
        vocab_ids = pc.index_in(pieces, self._tokens)
        singletons = pa.ListArray.from_arrays(
            np.arange(len(pieces) + 1, dtype=np.int32), vocab_ids.fill_null(0)
        )
        return concat_list_runs(
            pc.if_else(vocab_ids.is_valid(), singletons, self.reduce(pieces)),
            np.array(text_offsets),
        )

    def reduce(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece by recursively encoding and joining its halves. Duplicate halves are encoded once."""
        data, offsets = flatten_binary(pieces)
        if np.diff(offsets).max(initial=0) <= 1:
            return to_id_list_array(map(self.merge, pieces.to_pylist()))
        repeated_offsets = np.repeat(offsets, 2)
        halves = split_binary(
            data, (repeated_offsets[:-1] + repeated_offsets[1:]) // 2
        ).dictionary_encode()
        return self.join(self.reduce(halves.dictionary).take(halves.indices))

    def join(self, halves: pa.ListArray) -> pa.ListArray:
        """Join consecutive pairs of encodings: the first with the second, the third with the fourth, and so on.

        The window `lows:highs` around each split point is re-encoded, and doubles on each side whose boundary
        tokens are still incompatible. The re-encoded ids are appended to `ids`, at `new_lows:new_highs`.
        """
        ids = halves.values.to_numpy()
        offsets = halves.offsets.to_numpy().astype(np.int64)
        starts = offsets[:-1:2]
        splits = offsets[1::2]
        ends = offsets[2::2]
        lows, highs, new_lows, new_highs = np.tile(splits, (4, 1))
        pending = np.flatnonzero((starts < splits) & (splits < ends))
        pending = pending[
            self._incompatible(ids[splits[pending] - 1], ids[splits[pending]])
        ]
        lows[pending] -= 1
        highs[pending] += 1
        while len(pending):
            windows = self._encode_again(
                slice_id_ranges(ids, lows[pending], highs[pending])
            )
            bounds = len(ids) + windows.offsets.to_numpy()
            ids = np.concatenate([ids, windows.values])
            new_lows[pending], new_highs[pending] = bounds[:-1], bounds[1:]

            left = pending[(starts < lows)[pending]]
            right = pending[(highs < ends)[pending]]
            left = left[self._incompatible(ids[lows[left] - 1], ids[new_lows[left]])]
            right = right[
                self._incompatible(ids[new_highs[right] - 1], ids[highs[right]])
            ]
            lows[left] = np.maximum(2 * lows[left] - splits[left], starts[left])
            highs[right] = np.minimum(2 * highs[right] - splits[right], ends[right])
            pending = np.union1d(left, right)
        parts = slice_id_ranges(
            ids,
            np.ravel([starts, new_lows, highs], "F"),
            np.ravel([lows, new_highs, ends], "F"),
        )
        return concat_list_runs(parts, np.arange(0, len(parts) + 1, 3))

    def _incompatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        offsets = 2 * np.arange(len(left) + 1, dtype=np.int32)
        reencoded = self._encode_again(
            pa.ListArray.from_arrays(offsets, np.ravel([left, right], "F"))
        )
        offsets = reencoded.offsets.to_numpy()
        return (np.diff(offsets) != 2) | (
            reencoded.values.to_numpy()[offsets[:-1]] != left
        )

    def _encode_again(self, windows: pa.ListArray) -> pa.ListArray:
        data, offsets = flatten_binary(self._tokens.take(windows.values))
        decoded = split_binary(
            data, offsets[windows.offsets.to_numpy()]
        ).dictionary_encode()
        data, offsets = flatten_binary(
            pa.array(map(self._windows.__getitem__, decoded.dictionary.to_pylist()))
        )
        merged = pa.ListArray.from_arrays(
            pa.array(offsets // 4, pa.int32()), np.frombuffer(data, np.int32)
        )
        return merged.take(decoded.indices)

    def merge(self, data: bytes) -> list[int]:
        """Encode a window by merging the lowest-ranked adjacent pair, leftmost first, until no merge applies."""
        size, get_rank = len(data), self._ranks.get
        # Tokens are indexed by start offset. An end offset of 0 marks a token that was merged into its left neighbour.
        token_end = [*range(1, size + 1), 0]
        prev_start = list(range(-1, size))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(data[pos : pos + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_end[start]
            if not middle or token_end[middle] != end:
                continue
            token_end[start], token_end[middle], prev_start[end] = end, 0, start
            if start and (rank := get_rank(data[prev_start[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(data[start : token_end[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, token_end[end]))
        return [
            self._ranks[data[start:end]] for start, end in enumerate(token_end) if end
        ]
