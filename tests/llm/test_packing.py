import math
import random
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kinfold.llm.dataset import TOKENIZER_FILE, vocabulary_file
from kinfold.llm.length_patterns import (
    best_fit_decreasing,
    fit_repeats,
    enumerate_full_patterns,
    count_slots_by_length,
    plan_sequences,
)
from kinfold.llm.packing import assemble_sequences, pack_documents
from tests.helpers import rows
from tests.llm import model
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    count_sequences,
    documents,
    sort_rows,
    random_text,
    with_clashing_columns,
)


def count_planned_sequences(histogram, max_length):
    """Assert that the packing plan's slots exactly match the histogram, and return its sequence count."""
    plan = plan_sequences(histogram, max_length)
    slot_counts = Counter()
    for contents, repeats, padding in plan:
        assert (
            contents
            and repeats > 0
            and 0 <= padding == max_length - sum(map(math.prod, contents))
        )
        for length, copies in contents:
            slot_counts[length] += copies * repeats
    assert slot_counts == Counter(histogram)
    return sum(pattern.repeats for pattern in plan)


@settings(deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 24), st.one_of(st.integers(1, 5), st.integers(1, 10**12))
    )
)
def test_plan_allocates_exactly_one_slot_per_piece(histogram):
    count_planned_sequences(histogram, 24)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (capacity for capacity in capacities if capacity >= length), default=None
        )
        if best_fit:
            capacities.remove(best_fit)
        capacities.append((best_fit or 20) - length)
    plan = best_fit_decreasing(np.bincount(np.array(lengths, np.int64), minlength=21))
    assert [pattern.room for pattern in plan for _ in range(pattern.repeats)] == sorted(
        capacities
    )


def test_fit_repeats_reaches_least_squares_optimum_over_all_full_patterns():
    counts = np.array([0, 90, 4, 0, 31, 50, 7, 12, 0, 40, 3, 25, 6])
    patterns = enumerate_full_patterns(counts)
    lengths = [*np.flatnonzero(counts)[::-1], 0]
    triples = combinations_with_replacement(lengths, 3)
    assert list(map(tuple, patterns.T)) == [
        triple for triple in triples if sum(triple) == 12
    ]
    repeats = fit_repeats(patterns, counts, iterations=20_000)
    residuals = (count_slots_by_length(patterns, repeats, 13) - counts) / np.maximum(
        counts, 1
    )
    gradients = residuals[patterns].sum(axis=0)
    # KKT conditions: neither increasing a repeat count nor decreasing a positive one reduces the error.
    assert (
        (repeats >= 0).all()
        and (gradients > -1e-3).all()
        and np.abs(repeats * gradients).max() < 1e-3
    )


def test_pattern_packing_is_optimal_where_best_fit_is_not():
    histogram = {44: 6000, 28: 12_000}
    greedy_plan = best_fit_decreasing(
        np.bincount(list(histogram), list(histogram.values()), 101).astype(np.int64)
    )
    assert (
        count_planned_sequences(histogram, 100),
        sum(pattern.repeats for pattern in greedy_plan),
    ) == (6000, 7000)


@pytest.mark.parametrize(("shortest", "longest"), [(1, 2048), (300, 1499)])
def test_mixed_long_and_short_pieces_pack_near_optimally(shortest, longest):
    lengths = np.random.default_rng(0).integers(shortest, longest + 1, 5_000_000)
    histogram = {
        length: count
        for length, count in enumerate(np.bincount(lengths).tolist())
        if count
    }
    assert count_planned_sequences(histogram, 2048) < 1.002 * lengths.sum() / 2048


def test_long_context_with_billions_of_pieces_packs_near_optimally():
    lengths = np.random.default_rng(0).lognormal(7, 1.2, 50_000).astype(int) % 8192 + 1
    histogram = {
        length: count * 10**6 for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        count_planned_sequences(histogram, 8192) < 1.001 * 10**6 * lengths.sum() / 8192
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_packing_and_assembly_preserve_document_tokens(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(0)
    docs = [
        *EDGE_CASE_DOCUMENTS,
        *((100 + n, random_text(n, rng.randint(1, 40))) for n in range(400)),
        *((1000 + n, "one length for a third of the rows") for n in range(200)),
        *((2000 + n, " a" * n) for n in (62, 63, 64, 127, 128)),
    ]
    docs_df = with_clashing_columns(
        documents(docs).repartition(3), "length", "task", "rank", "piece", "offset"
    )
    packed_df = pack_documents(
        docs_df, vocabulary_file(TOKENIZER_FILE), end_id=7, max_length=64
    )
    actual = rows(packed_df)
    assert [row[:5] for row in actual] == sort_rows(model.pieces(docs, 64, end_id=7))
    assert (
        count_sequences([(row[3], *row[5:]) for row in actual], 64)
        < 1.005 * sum(row[3] for row in actual) / 64
    )

    sequences = {}
    for doc_id, _, _, length, ids, sequence_id, _ in sorted(
        actual, key=lambda row: row[5:]
    ):
        acc = sequences.get(sequence_id, (sequence_id, b"", [], []))
        sequences[sequence_id] = (
            sequence_id,
            acc[1] + ids,
            [*acc[2], doc_id],
            [*acc[3], length],
        )
    assert rows(assemble_sequences(packed_df)) == list(sequences.values())


def test_narrow_id_type_is_accepted_unless_token_ids_overflow(spark):
    docs_df = documents({1: "two words"})
    tokenizer = vocabulary_file(TOKENIZER_FILE)
    packed_ids = (
        pack_documents(docs_df, tokenizer, end_id=50_256, id_type="<u2")
        .first()
        .token_ids
    )
    assert np.frombuffer(packed_ids, "<u2").tolist() == [
        *model.token_ids("two words"),
        50_256,
    ]
    with pytest.raises(ValueError, match="cannot hold"):
        pack_documents(docs_df, tokenizer, end_id=0, id_type="<i2")
