import random
from itertools import batched, product

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.llm import bpe, segments
from kinfold.llm.batches import to_id_list_array
from kinfold.llm.bpe import TreeEncoder, read_ranks
from kinfold.llm.dataset import vocabulary_file
from kinfold.llm.segments import WORD_PATTERN, SegmentCache
from tests.helpers import rows
from tests.llm import model
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    sort_rows,
    get_executed_plan,
    with_clashing_columns,
)

EDGE_CASE_TEXTS = st.text(
    "aAst' re\n\t\r.,1é漢😀\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000“", max_size=30
)
deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def encoder():
    return TreeEncoder(model.ranks())


def encode_text(encoder, text):
    return encoder.encode(pa.array([text.encode()]))[0].as_py()


@deterministic_settings
@given(EDGE_CASE_TEXTS | st.text(st.characters(exclude_categories=["Cs"])))
def test_token_ids_match_tiktoken(encoder, text):
    assert encode_text(encoder, text) == model.tiktoken_encoding().encode_ordinary(text)


def test_pretokenization_matches_tiktoken_for_every_code_point():
    # Every byte merges with a following apostrophe, letter or digit, so the token IDs reveal each split boundary.
    tokens = [
        bytes([byte]) + suffix
        for suffix in (b"", b"'", b"a", b"1")
        for byte in range(256)
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoder = TreeEncoder(ranks)
    reference = tiktoken.Encoding(
        "telling", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for chars in batched(map(chr, (*range(0xD800), *range(0xE000, 0x110000))), 20_000):
        text = "".join(f"{char}'s{char}a{char}1" for char in chars)
        assert encode_text(encoder, text) == reference.encode_ordinary(
            text
        ), f"from U+{ord(chars[0]):04X}"


@pytest.mark.parametrize("unit", ["a", "ab", "=", " ", "0", "漢", "thing"])
def test_long_periodic_text_matches_tiktoken_across_chunk_boundaries(encoder, unit):
    for text in (unit * 1001, "x" + unit * 3333):
        assert encode_text(encoder, text) == model.tiktoken_encoding().encode_ordinary(
            text
        )


@pytest.mark.parametrize("seed", range(5))
def test_join_is_exact_for_random_ranks_and_split_points(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [bytes([b]) for b in range(256)] + rng.sample(tokens, 35)
        )
    }
    encoder = TreeEncoder(ranks)
    reference = tiktoken.Encoding(
        "shuffled", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def join(lefts, rights):
        return encoder.join(
            to_id_list_array(ids for pair in zip(lefts, rights) for ids in pair)
        ).to_pylist()

    triples = [
        [bytes(rng.choices(b"ab", k=rng.randint(0, 15))) for _ in range(3)]
        for _ in range(200)
    ]
    a, b, c = (encoder.reduce(pa.array(parts)).to_pylist() for parts in zip(*triples))
    texts = [b"".join(parts) for parts in triples]
    assert (
        join(join(a, b), c)
        == join(a, join(b, c))
        == [encoder.merge(text) for text in texts]
    )
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        reference.encode_ordinary(text.decode()) for text in texts
    ]


def test_exact_vocabulary_match_needs_no_intermediate_merges():
    encoder = TreeEncoder({bytes([byte]): byte for byte in range(256)} | {b"abc": 300})
    assert encoder.encode(pa.array([b"abc", b"", b"abcd"])).to_pylist() == [
        [300],
        [],
        list(b"abcd"),
    ]
    assert encoder.encode(pa.array([], pa.binary())).to_pylist() == []


def test_multilingual_vocabulary_matches_tiktoken():
    ranks = read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    text = "Grüße, привет, こんにちは世界, مرحبا 😀"
    reference = tiktoken.Encoding(
        "multi", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert encode_text(TreeEncoder(ranks), text) == reference.encode_ordinary(text)


def encode_by_tiktoken(texts):
    return to_id_list_array(
        [
            model.tiktoken_encoding().encode_ordinary(text.decode())
            for text in texts.to_pylist()
        ]
    )


@deterministic_settings
@given(st.lists(st.lists(EDGE_CASE_TEXTS, max_size=4), max_size=3))
def test_segment_cache_matches_uncached_encoding(batches):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segments, "MAX_CACHED_BYTES", 150)
        cache = SegmentCache(encode_by_tiktoken, slice_bytes=40, slot_bits=3)
        for batch in batches:
            texts = pa.array([text.encode() for text in batch], pa.binary())
            assert cache(texts).to_pylist() == encode_by_tiktoken(texts).to_pylist()


def test_segment_cache_distinguishes_segments_by_length_and_trailing_bytes():
    words = [
        char * size + suffix
        for char in ("a", "\x00")
        for size in range(1, 30)
        for suffix in ("", "b", "c")
    ]
    texts = pa.array([word.encode() for word in words])
    cache = SegmentCache(encode_by_tiktoken)
    assert (
        cache(texts).to_pylist()
        == cache(texts).to_pylist()
        == encode_by_tiktoken(texts).to_pylist()
    )


@pytest.mark.parametrize("pattern", [WORD_PATTERN, r"\S+\s?|\s"])
def test_round_trip_preserves_edge_case_documents(spark, monkeypatch, pattern):
    monkeypatch.setattr(bpe, "_SLICE_BYTES", 100)
    docs = with_clashing_columns(documents(EDGE_CASE_DOCUMENTS), "token_ids", "decoded")
    result = bpe.decode(bpe.encode(docs, model.ranks(), pattern), model.ranks())
    encode = model.tiktoken_encoding(pattern).encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert rows(result.select("doc_id", "token_ids", "decoded")) == sort_rows(expected)
    single_pass_result = bpe.round_trip(docs, model.ranks(), pattern)
    assert rows(
        single_pass_result.select("doc_id", "token_ids", "decoded")
    ) == sort_rows(expected)
    assert single_pass_result.dtypes == result.dtypes
    assert_columns_preserved(result)
    assert (
        "Exchange" not in get_executed_plan(result)
        and get_executed_plan(result).count("token_ids(") == 1
    )


def test_round_trip_preserves_invalid_utf8(spark):
    # Deliberately invalid UTF-8: a lone continuation byte and a truncated multi-byte sequence.
    docs = spark.sql("SELECT CAST(X'6180206FE282' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(docs, model.ranks()), model.ranks()).first().decoded
        == b"a\x80 o\xe2\x82"
    )


def test_invalid_token_ids_decode_to_null(spark):
    df = spark.sql(
        "VALUES (1, array(64)), (2, NULL), (3, array(64, NULL)), (4, array(99999)) AS t(n, token_ids)"
    )
    assert rows(bpe.decode(df, model.ranks()).drop("token_ids")) == [
        (1, b"a"),
        (2, b""),
        (3, None),
        (4, None),
    ]


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(tmp_path / "ranks")
