"""Cache tokenization so that each distinct word is encoded once per task rather than once per occurrence.

Byte-level tokenizers pre-tokenize text with `WORD_PATTERN`, and no token crosses a match boundary. Two kinds of
positions are always match boundaries, and splitting there does not affect the matches on either side:

- after an ASCII letter that is followed by an ASCII non-letter;
- before the last whitespace character preceding a non-whitespace character.

Both can be found with vectorized operations over a whole batch, without running the regex.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from kinfold.llm.batches import (
    concat_list_runs,
    split_binary,
    flatten_binary,
    slice_id_ranges,
    slice_batches,
)

# The pre-tokenization pattern used by GPT-2-style vocabularies.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The cache is cleared when its token ids exceed this size.
MAX_CACHED_BYTES = 24 * 2**20

# The cache is a fixed-size hash table. A key is three 64-bit words: up to 23 segment bytes, then the length.
_MAX_KEY_BYTES = 23
_KEY_MASKS = (np.tri(_MAX_KEY_BYTES + 2, _MAX_KEY_BYTES + 1, -1, np.uint8) * 0xFF).view(
    "<u8"
)
_MIXERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_LOOKUPS_AT_ONCE = 2**14

_LETTERS = frozenset(string.ascii_letters.encode())
_OTHER_ASCII = frozenset(range(128)) - _LETTERS
_SPACES = frozenset(string.whitespace.encode())
# In UTF-8, all non-ASCII whitespace starts with one of the four lead bytes excluded here.
_NEVER_BEGINS_A_SPACE = frozenset(range(33, 256)) - {0xC2, 0xE1, 0xE2, 0xE3}

EncodeTexts = Callable[[pa.Array], pa.ListArray]


class SegmentCache:
    """A wrapper around `encode_new` that returns the same token ids for binary texts but caches short segments.

    The cache is direct-mapped: each segment hashes to one slot and evicts any previous entry. Texts are processed
    in slices of about `slice_bytes`, each of which needs roughly 20 times its size in memory.
    """

    def __init__(
        self, encode_new: EncodeTexts, slice_bytes: int = 2**19, slot_bits: int = 21
    ):
        self._encode_new = encode_new
        self._slice_bytes = slice_bytes
        self._slot_bits = slot_bits
        # Each slot holds a key and its *span*: the start and end offsets of its ids in the pool, as two int32s.
        self._slots = np.zeros((2**slot_bits, 4), np.uint64)
        self._pool = np.empty(MAX_CACHED_BYTES // 4 + slice_bytes, np.int32)
        self._pooled = 0

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [self._encode(chunk) for chunk in slice_batches([texts], self._slice_bytes)]
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        if 4 * self._pooled > MAX_CACHED_BYTES:
            self._slots[:], self._pooled = 0, 0
        data, text_offsets = flatten_binary(texts)
        boundaries = _find_safe_boundaries(data, text_offsets)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        # A key-sized sliding window starting at each byte offset.
        windows = np.ndarray(
            len(data),
            f"V{_MAX_KEY_BYTES + 1}",
            data + bytes(_MAX_KEY_BYTES + 1),
            strides=(1,),
        )

        spans = np.empty(len(starts), np.uint64)
        for batch_start in range(0, len(starts), _LOOKUPS_AT_ONCE):
            batch = slice(batch_start, batch_start + _LOOKUPS_AT_ONCE)
            spans[batch] = self._look_up(
                _segment_keys(windows[starts[batch]], lengths[batch])
            )
        if len(misses := np.flatnonzero(spans == 0)):
            spans[misses] = self._add_to_pool(
                split_binary(data, boundaries).take(misses)
            )
            cacheable = misses[lengths[misses] <= _MAX_KEY_BYTES]
            self._remember(
                _segment_keys(windows[starts[cacheable]], lengths[cacheable]),
                spans[cacheable],
            )
        ids = slice_id_ranges(self._pool, *spans.view(np.int32).reshape(-1, 2).T)
        return concat_list_runs(ids, np.searchsorted(boundaries, text_offsets))

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the span for each key, or 0 on a cache miss."""
        entries = self._slots.take(_slot_indices(keys, self._slot_bits), axis=0)
        key_diff = (
            (entries[:, 0] ^ keys[:, 0])
            | (entries[:, 1] ^ keys[:, 1])
            | (entries[:, 2] ^ keys[:, 2])
        )
        return entries[:, 3] * (key_diff == 0)

    def _remember(self, keys: np.ndarray, spans: np.ndarray) -> None:
        slots, first_indices = np.unique(
            _slot_indices(keys, self._slot_bits), return_index=True
        )
        self._slots[slots] = np.column_stack(
            [keys[first_indices], spans[first_indices]]
        )

    def _add_to_pool(self, segments: pa.Array) -> np.ndarray:
        """Encode the distinct segments, append their ids to the pool, and return each input segment's span."""
        dict_array = segments.dictionary_encode()
        encoded = self._encode_new(dict_array.dictionary)
        offsets = self._pooled + np.append(
            0, np.cumsum(encoded.value_lengths().to_numpy())
        )
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._pooled : offsets[-1]], self._pooled = (
            encoded.flatten(),
            offsets[-1],
        )
        spans = (
            np.column_stack([offsets[:-1], offsets[1:]])
            .astype(np.int32)
            .view(np.uint64)
        )
        return spans[dict_array.indices.to_numpy(), 0]


def _segment_keys(windows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build one cache key per segment. Oversized segments get a key that cannot match any cacheable segment."""
    lengths = np.minimum(lengths, _MAX_KEY_BYTES + 1)
    keys = windows.view("<u8").reshape(-1, 3) & _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


def _slot_indices(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys @ _MIXERS) >> (64 - bits)).view(np.int64)


def _find_safe_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    def byte_mask(values: frozenset[int]) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in values for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    same_text = ~is_boundary[1:-1]
    is_boundary[:-2] |= (
        byte_mask(_SPACES)[:-1] & byte_mask(_NEVER_BEGINS_A_SPACE)[1:] & same_text
    )
    is_boundary[1:-1] |= byte_mask(_LETTERS)[:-1] & byte_mask(_OTHER_ASCII)[1:]
    return np.flatnonzero(is_boundary)
