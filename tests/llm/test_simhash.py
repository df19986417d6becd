import random

import numpy as np
import pytest

from kinfold.llm import pivot_tables
from kinfold.llm.pivot_tables import find_near_duplicate_edges, reference_fingerprints
from kinfold.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.helpers import rows, table
from tests.llm import model
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)

NEAR_DUPLICATES = [
    (100 + n, f"{random_text(1, 400)} {random_text(n, n % 9)}") for n in range(40)
]


def fingerprint_table(fingerprints):
    return table(
        [(model.to_signed_int64(fingerprint),) for fingerprint in fingerprints],
        "fingerprint bigint",
    )


def random_fingerprints(seed):
    """Generate fingerprint chains, a dense cluster and 64-bit boundary values.

    Hamming distances between consecutive chain members fall on both sides of the distance limit.
    """
    rng = random.Random(seed)
    fingerprints = {0, 7, 2**64 - 1, 2**63}
    for _ in range(25):
        fingerprint = rng.getrandbits(64)
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 22)
    return fingerprints | {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(5, 8)))
        for _ in range(150)
    }


def connected_components(edges, fingerprints):
    component_of = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for src, dst in edges:
        merged = component_of[src % 2**64] | component_of[dst % 2**64]
        component_of |= dict.fromkeys(merged, merged)
    return set(map(frozenset, component_of.values()))


def test_groups_match_brute_force(spark):
    docs = EDGE_CASE_DOCUMENTS + NEAR_DUPLICATES
    expected = [
        (doc_id, model.to_signed_int64(fingerprint), group_id)
        for doc_id, fingerprint, group_id in model.simhash_groups(docs)
    ]
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 100})
        > 5
    )
    assert rows(
        near_duplicate_groups(with_clashing_columns(documents(docs), "fingerprint"))
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("max_distance", "cell_size", "tables"),
    [(3, 1024, 4), (3, 12, 2), (0, 12, 2), (5, 16, 1)],
)
def test_splitting_and_tiling_cells_preserves_components(
    spark, configure, monkeypatch, max_distance, cell_size, tables
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(pivot_tables, "MAX_CELL_SIZE", cell_size)
    monkeypatch.setattr(pivot_tables, "MAX_TABLES", tables)
    fingerprints = random_fingerprints(max_distance)
    edges = find_near_duplicate_edges(
        fingerprint_table(fingerprints), max_distance
    ).df.collect()
    expected = model.hamming_groups(fingerprints, max_distance)
    assert connected_components(edges, fingerprints) == set(map(frozenset, expected))


def test_dense_group_has_bounded_cell_size_and_edge_count(spark):
    # All 8,192 13-bit patterns, which form over 1.5 million near-duplicate pairs.
    dense_df = spark.range(2**13).toDF("fingerprint")
    largest_cell_size = (
        pivot_tables._partition_into_cells(dense_df, 3)
        .groupBy("cell")
        .count()
        .agg({"count": "max"})
        .first()[0]
    )
    assert largest_cell_size <= pivot_tables.MAX_CELL_SIZE
    assert 2**13 - 1 <= find_near_duplicate_edges(dense_df, 3).rows < 16 * 2**13


def test_pivot_table_prunes_nearly_all_distant_pairs():
    rng = np.random.default_rng(1)
    left = rng.integers(2**64, size=2000, dtype=np.uint64)
    right = left ^ np.array(
        [sum(1 << int(bit) for bit in rng.choice(64, 8, replace=False)) for _ in left],
        np.uint64,
    )
    left_distances, right_distances = (
        np.bitwise_count(side[:, None] ^ reference_fingerprints(0)).astype(int)
        for side in (left, right)
    )
    assert (np.abs(left_distances - right_distances).max(axis=1) <= 3).mean() < 0.01


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    docs_df = with_clashing_columns(
        documents(
            EDGE_CASE_DOCUMENTS
            + NEAR_DUPLICATES
            + [(100, NEAR_DUPLICATES[0][1].upper())]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    texts = [text for _, text in docs_df.select("doc_id", "text").collect()]
    groups = model.hamming_groups(map(model.simhash, texts))
    retained = [
        (doc_id, model.simhash(text))
        for doc_id, text in deduplicated_df.select("doc_id", "text").collect()
    ]
    assert [
        sum(fingerprint in group for _, fingerprint in retained) for group in groups
    ] == [1] * len(groups)
    assert (1, 0) in retained and deduplicated_df.columns == docs_df.columns
    assert_columns_preserved(deduplicated_df)


def test_rejects_out_of_range_max_distance(spark):
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicate_edges(fingerprint_table([1]), 32)
