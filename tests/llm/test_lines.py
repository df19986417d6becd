import numpy as np
import pytest

from kinfold.llm import lines
from kinfold.llm.bloom import HASHES_PER_WORD, DuplicateBloomFilters, may_be_duplicate
from kinfold.llm.lines import remove_repeated_lines
from tests.helpers import measured, rows
from tests.llm import model
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)

DOCS_WITH_SHARED_LINES = [
    (10, "Menu\nown words\n\nMENU\nTwice"),
    (11, " \tmenu\r\n\nÉ\ntwice\ntwice\ntwice"),
    (12, "menu"),
    (13, "\u00a0menu\né\n"),
    (14, "é\n" + random_text(6, 40)),
    (None, "first\nMenu"),
    (None, "Menu\nsecond"),
]


@pytest.mark.parametrize(
    ("max_filter_bytes", "broadcast_bytes"), [(2**20, "10m"), (8, "-1")]
)
def test_line_deduplication_matches_brute_force_across_shard_counts(
    spark, configure, monkeypatch, max_filter_bytes, broadcast_bytes
):
    monkeypatch.setattr(lines, "LINES_PER_PART", 4)
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    docs_df = with_clashing_columns(
        documents(EDGE_CASE_DOCUMENTS + DOCS_WITH_SHARED_LINES), "n_lines"
    )
    result_df = remove_repeated_lines(docs_df, 3, max_filter_bytes=max_filter_bytes)
    expected = model.without_repeated_lines(
        EDGE_CASE_DOCUMENTS + DOCS_WITH_SHARED_LINES, 3
    )
    assert (
        (10, "own words\n\nTwice", 5, 2) in expected
        and (12, "", 1, 1) in expected
        and (1, "", 1, 0) in expected
    )
    assert rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped")
    ) == sort_rows(expected)
    assert_columns_preserved(result_df)


def test_keep_first_retains_first_occurrence(spark):
    docs_df = documents([(7, "a\nb"), (3, "x\nA\na\nB"), (5, "a"), (None, "b")])
    result_df = remove_repeated_lines(docs_df, 2, keep_first=True)
    assert rows(result_df) == [
        (None, "", 1, 1),
        (3, "x\nA\nB", 4, 1),
        (5, "", 1, 1),
        (7, "", 2, 2),
    ]


def test_candidate_lines_have_few_false_positives(spark):
    docs_df = spark.range(20_000, numPartitions=4).selectExpr(
        "id AS doc_id", "concat('line ', id) AS text"
    )
    duplicates_df = spark.range(100).selectExpr(
        "-id AS doc_id", "concat('LINE ', id) AS text"
    )
    assert (
        200
        <= lines._find_candidate_lines(docs_df.union(duplicates_df), 2**20).count()
        < 200 + 400
    )


def test_bloom_filters_scale_with_line_count(spark):
    filter_bytes = 4096
    n_lines = 32 * HASHES_PER_WORD * filter_bytes // 8
    text_expr = (
        "array_join(transform(sequence(1, 64), n -> concat(id, ' ', n)), '\\n') AS text"
    )
    docs_df = spark.range(n_lines // 64, numPartitions=4).selectExpr(
        "id AS doc_id", text_expr
    )
    with measured(spark) as metrics:
        candidates_df = lines._find_candidate_lines(docs_df, filter_bytes)
    assert candidates_df.count() < 0.02 * n_lines
    # Each partition shuffles one record to each shard and receives at most one back.
    assert 4 * 32 <= metrics["shuffled"] < 2 * 4 * 33 + 20


def test_merged_bloom_filters_match_filters_built_from_all_hashes():
    hashes = np.random.default_rng(1).integers(2**64, size=9000, dtype=np.uint64)
    partitions = [np.concatenate([hashes[:5000], hashes[:50]]), hashes[4900:]]
    expected, first, second = (
        DuplicateBloomFilters(len(hashes) // HASHES_PER_WORD) for _ in range(3)
    )
    expected.add(np.concatenate(partitions))
    first.add(partitions[0])
    second.add(partitions[1])
    second.merge(np.arange(len(first.once)), first.once, first.twice)
    assert np.array_equal(second.once, expected.once) and np.array_equal(
        second.twice, expected.twice
    )
    assert (
        may_be_duplicate(expected.twice, hashes[:50]).all()
        and may_be_duplicate(expected.twice, hashes[4900:5000]).all()
    )


def test_rejects_min_documents_that_would_drop_every_line(spark):
    with pytest.raises(ValueError, match="min_documents"):
        remove_repeated_lines(documents([]), 1)
