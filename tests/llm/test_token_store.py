import hashlib
import shutil
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from kinfold.errors import KinfoldError
from kinfold.llm import token_store
from kinfold.llm.dataset import TOKENIZER_FILE, vocabulary_file
from kinfold.llm.token_store import MAGIC, TokenStore, write_token_store
from kinfold.llm.tokenizing import make_batch_encoder
from tests.helpers import rows
from tests.llm import model
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_bpe import EDGE_CASE_TEXTS, deterministic_settings

DOCS = EDGE_CASE_DOCUMENTS + [(1000 - n, random_text(n, 60)) for n in range(300)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store"
    docs_df = with_clashing_columns(documents(DOCS), "start", "shard")
    write_token_store(
        docs_df, str(path), vocabulary_file(TOKENIZER_FILE), end_id=0, docs_per_shard=30
    )
    return path


@pytest.fixture(scope="module")
def encode():
    return make_batch_encoder(vocabulary_file(TOKENIZER_FILE).read_text())


@deterministic_settings
@given(st.lists(EDGE_CASE_TEXTS, max_size=5))
def test_batch_encoder_matches_reference_tokenizer(encode, texts):
    batch = pa.array([text.encode() for text in texts], pa.binary())
    assert encode(batch).to_pylist() == [model.token_ids(text) for text in texts]


def test_documents_round_trip_in_id_order(spark, folder):
    stored = sorted(
        TokenStore(spark, str(folder)).read().collect(), key=lambda row: row.start
    )
    expected = sort_rows((doc_id, [*model.token_ids(text), 0]) for doc_id, text in DOCS)
    assert sort_rows((row.doc_id, row.token_ids) for row in stored) == expected
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in stored] == [
        0,
        *accumulate(len(row.token_ids) for row in stored[:-1]),
    ]


def test_document_decompresses_from_its_frame_and_dictionary_alone(spark, folder):
    entry = TokenStore(spark, str(folder)).index().filter("doc_id = 900").first()
    dictionary = (folder / "dictionary.zstd").read_bytes()
    shard = (folder / "shards" / entry.shard).read_bytes()
    assert shard.startswith(MAGIC + hashlib.sha256(dictionary).digest())
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    serialized = decompressor.decompress(
        shard[entry.offset : entry.offset + entry.length]
    )
    assert np.frombuffer(serialized, "<u2").tolist() == [
        *model.token_ids(random_text(100, 60)),
        0,
    ]
    assert entry.length < 0.9 * len(
        zstandard.ZstdCompressor(write_checksum=True).compress(serialized)
    )


def test_reads_non_contiguous_documents(spark, folder):
    filtered_df = (
        TokenStore(spark, str(folder))
        .read("doc_id IN (900, 901, 903, 4)")
        .select("doc_id", "token_ids")
    )
    assert rows(filtered_df) == [
        (n, [*model.token_ids(dict(DOCS)[n]), 0]) for n in (4, 900, 901, 903)
    ]


def test_detects_mismatched_shard_or_dictionary(spark, folder, tmp_path):
    # Deliberately corrupted copies of the store's files.
    store_copy = shutil.copytree(folder, tmp_path / "copy")
    shard = next((store_copy / "shards").iterdir())
    shard.write_bytes(MAGIC + bytes(32) + shard.read_bytes()[40:])
    with pytest.raises(PythonException, match="was not written with"):
        TokenStore(spark, str(store_copy)).read().collect()
    (store_copy / "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(KinfoldError, match="dictionary"):
        TokenStore(spark, str(store_copy))


def test_rejects_overwrite_and_incomplete_store(spark, folder, tmp_path):
    with pytest.raises(KinfoldError, match="not empty"):
        write_token_store(
            documents(DOCS), str(folder), vocabulary_file(TOKENIZER_FILE), end_id=0
        )
    with pytest.raises(KinfoldError, match="no finished"):
        TokenStore(spark, str(tmp_path))


def test_supports_alternative_tokenizer_and_ids_above_uint16(spark, tmp_path):
    tokenizer_file = "word_bpe_49k.json"
    text = "Lower  CASE, without\nspaces"
    store = write_token_store(
        documents({1: text}),
        str(tmp_path),
        vocabulary_file(tokenizer_file),
        end_id=70_000,
    )
    assert rows(store.read()) == [
        (1, 0, [*model.token_ids(text, tokenizer_file), 70_000])
    ]


def test_ignores_orphaned_shard_from_failed_task_attempt(spark, tmp_path, monkeypatch):
    write_shard = token_store._write_shard
    task_context = token_store.TaskContext

    def fail_once(*args):
        yield from write_shard(*args)
        if not task_context.get().attemptNumber():
            raise OSError("simulated loss")

    monkeypatch.setattr(token_store, "_write_shard", fail_once)
    store = write_token_store(
        documents({1: "a"}), str(tmp_path), vocabulary_file(TOKENIZER_FILE), end_id=0
    )
    assert len(list((tmp_path / "shards").iterdir())) == 2
    assert rows(store.read()) == [(1, 0, [64, 0])]


def test_read_packed_matches_read_and_validates_dtype(spark, tmp_path):
    store = write_token_store(
        documents(EDGE_CASE_DOCUMENTS),
        str(tmp_path / "packed"),
        vocabulary_file(TOKENIZER_FILE),
        0,
    )
    unpacked_rows = rows(store.read())
    for id_type in (None, "<u4", ">i8"):
        expected = [
            (doc_id, start, np.array(ids, id_type or "<u2").tobytes())
            for doc_id, start, ids in unpacked_rows
        ]
        assert rows(store.read_packed(id_type=id_type)) == expected
    assert store.read_packed("doc_id = 99").isEmpty()
    for invalid_type in ("u1", "<i2", "<f8"):
        with pytest.raises(ValueError, match="cannot hold"):
            store.read_packed(id_type=invalid_type)


def test_long_documents_do_not_skew_dictionary_training_or_shard_sizes(spark, tmp_path):
    long_docs_df = spark.range(100, 1100).selectExpr(
        "id AS doc_id", "repeat('long text ', 1000) AS text"
    )
    docs_df = documents([(n, random_text(n, 200)) for n in range(40)]).union(
        long_docs_df
    )
    limits = {"max_training_docs": 50, "text_bytes_per_shard": 10**6}
    store = write_token_store(
        docs_df, str(tmp_path), vocabulary_file(TOKENIZER_FILE), end_id=0, **limits
    )
    assert (tmp_path / "dictionary.zstd").stat().st_size > 1000 and store.manifest[
        "max_shards"
    ] >= 11
