"""Batch encoding of texts to token ids with the `tokenizers` library."""

import json
import os
from collections.abc import Callable
from itertools import batched
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from kinfold.llm.batches import to_id_list_array, compute_offsets
from kinfold.llm.segments import EncodeTexts, SegmentCache

_SEGMENTS_PER_CALL = 64


def make_batch_encoder(tokenizer_json: str) -> EncodeTexts:
    """Return a function that encodes valid UTF-8 texts to token ids, given a tokenizer's JSON definition.

    Texts are not truncated and no special tokens are added. A special token that appears literally in a text
    is encoded as ordinary text.
    """
    # Disable tokenizer parallelism, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    if _is_plain_byte_level_bpe(json.loads(tokenizer_json)):
        return SegmentCache(_make_segment_encoder(tokenizer))

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        return to_id_list_array(
            [
                tokenizer.encode(text.decode(), add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
        )

    return encode_texts


def make_worker_encoder(
    spark: SparkSession, tokenizer_json: str
) -> Callable[[], EncodeTexts]:
    """Return a getter for a per-worker batch encoder, so tasks on the same Python worker share its segment cache.

    The encoder is cached on a broadcast value, which a worker retains until it runs a task that does not use it.
    """
    broadcast_state = spark.sparkContext.broadcast(
        SimpleNamespace(definition=tokenizer_json, encode=None)
    )

    def get_encoder() -> EncodeTexts:
        if broadcast_state.value.encode is None:
            broadcast_state.value.encode = make_batch_encoder(
                broadcast_state.value.definition
            )
        return broadcast_state.value.encode

    return get_encoder


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for plain byte-level BPE, where the tokens of each pre-tokenizer regex match cover exactly its bytes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in config.get("added_tokens", ()))
    )


def _make_segment_encoder(tokenizer: Tokenizer) -> EncodeTexts:
    """Return an encoder that tokenizes segments in batches, then splits the ids per segment by byte offset."""
    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode_batch(segments: tuple[bytes, ...]) -> list[int]:
        # A word with a leading space always starts a new regex match, so it is safe to append to the previous chunk.
        chunks = [""]
        for word in map(bytes.decode, segments):
            if word[0] == " " and word[1:2].isalnum():
                chunks[-1] += word
            else:
                chunks.append(word)
        return tokenizer.encode_batch_fast(
            [chunks], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def encode(segments: pa.Array) -> pa.ListArray:
        segment_list = segments.to_pylist()
        ids = to_id_list_array(
            map(encode_batch, batched(segment_list, _SEGMENTS_PER_CALL))
        ).values
        token_end_offsets = np.cumsum(token_byte_lengths[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(
                token_end_offsets, compute_offsets(segment_list), side="right"
            ),
            ids,
        )

    return encode
