"""End-to-end tests of the built-in text queries and the pipeline against SQL and brute-force references."""

import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kinfold.llm import queries
from kinfold.llm.dataset import SCHEMAS
from tests.datasets import get_dataset_folder
from tests.helpers import rows
from tests.llm import model
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    count_sequences,
    documents,
    sort_rows,
    with_clashing_columns,
)

QUERIES = [
    corpus_pipeline.run,
    queries.simhash_groups,
    queries.stored_tokens,
    queries.deduplicated_lines,
    queries.bpe_round_trip,
    queries.secret_findings,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.quality_verdicts,
    queries.embedding_clusters,
    queries.packed_pieces,
]


@pytest.fixture(scope="module", params=["sf0.001", "empty"])
def folder(request, tmp_path_factory):
    if request.param != "empty":
        return get_dataset_folder(request.param)
    empty_dir = tmp_path_factory.mktemp("empty")
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "string": pa.string(),
        "boolean": pa.bool_(),
    }
    arrow_types["array<float>"] = pa.list_(pa.float32())
    for name, schema in SCHEMAS.items():
        fields = [
            (column, arrow_types[dtype])
            for column, dtype in map(str.split, schema.split(", "))
        ]
        pq.write_table(pa.schema(fields).empty_table(), empty_dir / f"{name}.parquet")
    return empty_dir


@pytest.fixture(scope="module")
def sql(folder):
    connection = duckdb.connect()
    for name in SCHEMAS.keys() - {"url_labels"}:
        connection.register(name, pq.read_table(folder / f"{name}.parquet"))
    return lambda statement: sort_rows(connection.sql(statement).fetchall())


@pytest.fixture(scope="module")
def docs(sql):
    return sql("SELECT doc_id, coalesce(text, '') FROM documents")


@pytest.fixture(scope="module")
def result(spark, folder):
    """Run all queries concurrently, since a single query on small data leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: rows(query_fn(spark, str(folder))), query
            )
            for query in QUERIES
        }
        yield lambda query: futures[query].result()


def test_simhash_groups(result, docs):
    expected = [
        (doc_id, f"{simhash:016x}", canonical_id)
        for doc_id, simhash, canonical_id in model.simhash_groups(docs)
    ]
    assert result(queries.simhash_groups) == sorted(expected)


def test_stored_tokens(result, docs):
    token_arrays = [np.array([*model.token_ids(text), 0], "<u4") for _, text in docs]
    entries = zip(docs, accumulate(map(len, token_arrays), initial=0), token_arrays)
    assert result(queries.stored_tokens) == [
        (n, offset, len(ids), zlib.crc32(ids)) for (n, _), offset, ids in entries
    ]


def test_deduplicated_lines(result, sql):
    assert result(queries.deduplicated_lines) == sql(queries.DEDUPLICATED_LINES_SQL)


def test_bpe_round_trip(result, docs):
    encoded = [
        (doc_id, model.tiktoken_encoding().encode_ordinary(text), text)
        for doc_id, text in docs
    ]
    expected = [
        (n, len(ids), model.sha256(" ".join(map(str, ids))), model.sha256(text))
        for n, ids, text in encoded
    ]
    assert result(queries.bpe_round_trip) == expected


def test_secret_findings(result, docs):
    for (*actual, spans), (doc_id, text) in zip(
        result(queries.secret_findings), docs, strict=True
    ):
        base_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in model.find_base_secrets(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in base_spans)
            for kind in ("assign", "access", "hex")
        ]
        assert actual == [doc_id, *counts, model.sha256(",".join(base_spans))] and set(
            base_spans
        ) <= set(spans.split(","))


def test_benchmark_contamination(result, sql):
    assert result(queries.benchmark_contamination) == sql(
        queries.BENCHMARK_CONTAMINATION_SQL
    )


def test_url_verdicts(result, sql):
    actual = result(queries.url_verdicts)
    assert [(*row[:4], row[3] and row[4]) for row in actual] == sql(
        queries.RULE_VERDICTS_SQL
    )
    assert all(
        (verdict == "block") == (score > 0.5)
        for _, _, _, rule, verdict, score, *_ in actual
        if rule is None
    )


def test_quality_verdicts(result, sql, docs):
    predictions = {doc_id: keep for doc_id, _, keep in result(queries.quality_verdicts)}
    labels = sql("SELECT doc_id, quality = 1 FROM labels")
    assert list(predictions) == [doc_id for doc_id, _ in docs]
    assert sum(predictions[doc_id] == label for doc_id, label in labels) >= 0.97 * len(
        labels
    )


def test_embedding_clusters(result, sql):
    assert result(queries.embedding_clusters) == sql(queries.EMBEDDING_CLUSTERS_SQL)


def test_packed_pieces(result, docs):
    actual = result(queries.packed_pieces)
    assert [row[:5] for row in actual] == [
        (*piece, zlib.crc32(ids)) for *piece, ids in model.pieces(docs, 2048)
    ]
    n_tokens = sum(row[3] for row in actual)
    assert (
        count_sequences([(row[3], *row[5:]) for row in actual], 2048)
        < n_tokens / 2048 + 2
    )


def test_pipeline_matches_stages_applied_in_order(result, sql, docs):
    high_quality_ids = {
        doc_id for doc_id, _, keep in result(queries.quality_verdicts) if keep
    }
    cleaned = [
        row[:2]
        for row in model.without_repeated_lines(
            [doc for doc in docs if doc[0] in high_quality_ids], 10
        )
    ]
    canonical_ids = {
        canonical_id for _, _, canonical_id in model.simhash_groups(cleaned)
    }
    contaminated_ids = {
        doc_id
        for doc_id, _, _ in model.find_contaminating_items(
            cleaned, sql("SELECT item_id, text FROM benchmark")
        )
    }
    encode = model.tiktoken_encoding().encode_ordinary
    assert result(corpus_pipeline.run) == [
        (n, encode(text), len(encode(text)), model.sha256(text))
        for n, text in cleaned
        if n in canonical_ids - contaminated_ids
    ]


def test_stages_handle_edge_case_rows_and_preserve_columns(spark):
    docs_df = with_clashing_columns(
        documents(EDGE_CASE_DOCUMENTS).selectExpr("*", "0L AS n_chars"),
        "n_lines",
        "keep",
    )
    data_dir = str(get_dataset_folder("sf0.001"))
    with ThreadPoolExecutor(max_workers=5) as pool:
        *cleaned_dfs, encoded_df = pool.map(
            lambda stage: stage[1](spark, docs_df, data_dir), corpus_pipeline.STAGES
        )
    for df in cleaned_dfs:
        assert df.dtypes == docs_df.dtypes
        assert_columns_preserved(df)
    assert all(row.n_chars == len(row.text) for row in cleaned_dfs[1].collect())

    high_quality, line_deduped, doc_deduped, decontaminated = (
        rows(df.select("doc_id", "text")) for df in cleaned_dfs
    )
    assert set(high_quality) <= set(EDGE_CASE_DOCUMENTS) and all(
        text and text.strip() for _, text in high_quality
    )
    assert high_quality.count(EDGE_CASE_DOCUMENTS[5]) in (0, 2)
    assert line_deduped == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    # Texts with no words form a single duplicate group, and identical rows are deduplicated to one.
    assert doc_deduped == sort_rows(
        set(EDGE_CASE_DOCUMENTS) - {*EDGE_CASE_DOCUMENTS[1:3], (None, None)}
    )
    assert decontaminated == sort_rows(EDGE_CASE_DOCUMENTS)
    digests = [
        (doc_id, model.sha256(text or "")) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert rows(encoded_df.select("doc_id", "decoded_sha256")) == sort_rows(digests)
