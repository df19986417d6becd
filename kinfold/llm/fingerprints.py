"""Incrementally updatable fingerprints: a homomorphic hash of a text's multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a text's fingerprint is their lane-wise sum modulo 2^32 (based on
Bellare and Micciancio, 1997). The fingerprint therefore depends on paragraph counts but not on their order, and
an edit can be applied to it without reading the rest of the text.

Hash values use only half of a lane's bits. This leaves headroom for sums to grow without overflow, so a
fingerprint is also a random projection of the paragraph counts that approximately preserves cosine similarity.

A paragraph is a non-empty line, compared byte for byte. No function in this module triggers a shuffle.
"""

from hashlib import shake_128
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from kinfold.llm.batches import limit_arrow_batch_size
from kinfold.llm.columns import utf8_bytes

NUM_LANES = 128
_LANE = np.dtype("<i4")
_HASHED_VALUE = np.dtype("<i2")
_PARAGRAPH_BATCH_SIZE = 4096


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column containing the `multiset_hash` of `text`."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("fingerprint", multiset_hash("text"))


def multiset_hash(text: Column | str) -> Column:
    """Return a text's fingerprint as `NUM_LANES` little-endian 32-bit integers, all zero for null or empty text."""

    @arrow_udf("binary")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return _pack(_sums(texts))

    return fingerprint(utf8_bytes(text))


def update_fingerprint(
    fingerprint: Column | str, removed: Column | str, inserted: Column | str
) -> Column:
    """Update a fingerprint by subtracting the paragraphs of `removed` and adding those of `inserted`.

    Null is treated as empty in all three arguments. Updates are commutative: removing an absent paragraph
    gives it a negative count, which a later insertion cancels.
    """

    @arrow_udf("binary")
    def update(
        fingerprints: pa.Array, removed_texts: pa.Array, inserted_texts: pa.Array
    ) -> pa.Array:
        return _pack(
            _unpack(fingerprints) - _sums(removed_texts) + _sums(inserted_texts)
        )

    return update(fingerprint, utf8_bytes(removed), utf8_bytes(inserted))


def estimate_cosine_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts from their fingerprints, in the range 0 to 1.

    Equal fingerprints score exactly 1, and an empty or null one scores 0 against a non-empty one. The standard error
    is at most 0.09. The estimate is unreliable if a text contains the same paragraph more than 65,535 times.
    """

    @arrow_udf("double")
    def cosine(left_fingerprints: pa.Array, right_fingerprints: pa.Array) -> pa.Array:
        a = _unpack(left_fingerprints).astype(np.float64)
        b = _unpack(right_fingerprints).astype(np.float64)
        norm_product = np.maximum(
            np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1), 1
        )
        return pa.array(
            np.where(
                (a == b).all(axis=1),
                1.0,
                np.clip((a * b).sum(axis=1) / norm_product, 0, 1),
            )
        )

    return cosine(left, right)


def _sums(texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), NUM_LANES), _LANE)
    for total, text in zip(sums, texts.to_pylist(), strict=True):
        for paragraphs in batched(
            filter(None, text.split(b"\n")), _PARAGRAPH_BATCH_SIZE
        ):
            digests = b"".join(
                shake_128(paragraph).digest(NUM_LANES * _HASHED_VALUE.itemsize)
                for paragraph in paragraphs
            )
            total += (
                np.frombuffer(digests, _HASHED_VALUE)
                .reshape(-1, NUM_LANES)
                .sum(axis=0, dtype=_LANE)
            )
    return sums


def _pack(vectors: np.ndarray) -> pa.Array:
    return pa.array([vector.tobytes() for vector in vectors], pa.binary())


def _unpack(fingerprints: pa.Array) -> np.ndarray:
    zeros = bytes(NUM_LANES * _LANE.itemsize)
    return np.frombuffer(
        b"".join(value or zeros for value in fingerprints.to_pylist()), _LANE
    ).reshape(-1, NUM_LANES)
