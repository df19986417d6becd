import hashlib
import struct

import pytest
from pyspark.sql.functions import lit

from kinfold.llm.fingerprints import (
    NUM_LANES,
    estimate_cosine_similarity,
    multiset_hash,
    update_fingerprint,
    with_fingerprint,
)
from tests.helpers import rows, table
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)


def expected_checksum(text):
    lanes = [0] * NUM_LANES
    for paragraph in filter(None, (text or "").split("\n")):
        values = struct.unpack(
            f"<{NUM_LANES}h",
            hashlib.shake_128(paragraph.encode()).digest(2 * NUM_LANES),
        )
        lanes = [(lane + value) % 2**32 for lane, value in zip(lanes, values)]
    return struct.pack(f"<{NUM_LANES}I", *lanes)


def paragraphs(seeds):
    return "\n".join(random_text(seed, 8) for seed in seeds)


def test_fingerprint_is_sum_of_paragraph_hashes(spark):
    result_df = with_fingerprint(
        with_clashing_columns(documents(EDGE_CASE_DOCUMENTS), "fingerprint")
    )
    assert rows(result_df.select("doc_id", "fingerprint")) == sort_rows(
        (n, expected_checksum(text)) for n, text in EDGE_CASE_DOCUMENTS
    )
    assert_columns_preserved(result_df)


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    texts = ["a\nb", "b\n\na\n", "a\nb\nb", "a\nB", "ab", "a\n" * 2**16 + "a\nb"]
    fingerprints = [
        value
        for _, value in rows(
            with_fingerprint(documents(list(enumerate(texts)))).drop("text")
        )
    ]
    assert (
        fingerprints[0] == fingerprints[1]
        and len(set(map(bytes, fingerprints))) == len(texts) - 1
    )


def test_incremental_update_matches_full_recompute(spark):
    # The last edit removes enough duplicate paragraphs to exercise wraparound in the lane sums.
    edits = [
        ("a\nb\nc", "b", "x\ny", "a\nx\ny\nc"),
        ("a\na", "a", None, "a"),
        (None, None, "a", "a"),
        ("a", "a", "", None),
        ("a\n" * 200_000 + "b", "a\n" * 199_999, None, "a\nb"),
    ]
    edits_df = table(
        edits, "before string, removed string, inserted string, after string"
    )
    update_matches = update_fingerprint(
        multiset_hash("before"), "removed", "inserted"
    ) == multiset_hash("after")
    delta = update_fingerprint(lit(None).cast("binary"), "removed", "inserted")
    delta_matches = update_fingerprint(delta, lit(""), "before") == multiset_hash(
        "after"
    )
    assert rows(edits_df.select(update_matches, delta_matches)) == [(True, True)] * len(
        edits
    )


def test_cosine_similarity_approximates_fraction_of_shared_paragraphs(spark):
    pairs = [
        (
            shared / 20,
            paragraphs(range(20)),
            paragraphs(range(20 - shared, 40 - shared)),
        )
        for shared in range(20)
    ]
    exact_pairs = [(1.0, "a\nb", "b\na"), (1.0, None, ""), (0.0, "a", None)]
    pairs_df = table(pairs + exact_pairs, "share double, a string, b string")
    results = pairs_df.select(
        "share", estimate_cosine_similarity(multiset_hash("a"), multiset_hash("b"))
    ).collect()
    assert all(
        0 <= estimate < 1 and estimate == pytest.approx(expected, abs=0.25)
        for expected, estimate in results[:20]
    )
    assert all(estimate == expected for expected, estimate in results[20:])
