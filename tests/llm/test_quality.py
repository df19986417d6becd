import math
import random
import re
from collections import Counter
from statistics import mean

import pytest
import xxhash

from kinfold.llm import quality
from kinfold.llm.quality import (
    classify_quality,
    drop_low_quality,
    fit_log_ratios,
    gumbel_top_k,
    log_weight,
)
from tests.helpers import rows, table
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)


def corrupted_text(seed):
    """Return deliberately corrupted text: all uppercase, symbol-heavy, or a single repeated word."""
    words = random_text(seed, 80).split()
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join([random.Random(seed).choice(words)] * 80),
    ][seed % 3]


def label_table(labels):
    return table(labels, "doc_id bigint, quality bigint")


IS_GOOD = {n: n % 5 > 0 for n in range(2000, 2400)}
CORPUS = [
    (n, random_text(n, 80) if good else corrupted_text(n))
    for n, good in IS_GOOD.items()
]
LABELS = [(n, int(good)) for n, good in IS_GOOD.items() if n < 2150]


def test_classifies_unlabeled_documents_and_handles_edge_cases(spark):
    docs_df = with_clashing_columns(
        documents(CORPUS + EDGE_CASE_DOCUMENTS), "keep", "log_weight", "good"
    )
    labels_df = with_clashing_columns(
        label_table([*LABELS, (None, 1), (2001, None), (2000, 1), (-5, 1)]), "text"
    )
    filtered_df = drop_low_quality(docs_df, labels_df, max_examples=100)
    counts = Counter(rows(filtered_df.select("doc_id", "text")))
    assert {n for n, _ in counts if n in IS_GOOD} == {
        n for n, good in IS_GOOD.items() if good
    }
    assert not any(counts[row] for row in EDGE_CASE_DOCUMENTS[:3])
    assert [counts[row] for row in EDGE_CASE_DOCUMENTS[6:10]] == [
        2,
        1,
        1,
        0,
    ] and counts[EDGE_CASE_DOCUMENTS[-1]] == 1
    assert filtered_df.columns == docs_df.columns
    assert_columns_preserved(filtered_df)


def test_log_weight_is_length_normalized_log_likelihood_ratio(spark):
    target = ["a b, a c"] * 30
    raw = ["a b, a c"] * 30 + ["c! b! d"] * 20

    def extract_ngrams(text):
        tokens = re.findall(r"\w|[,!]", text)
        return tokens + list(zip(tokens, tokens[1:]))

    target_counts, raw_counts = (
        Counter(ngram for text in texts for ngram in extract_ngrams(text))
        for texts in (target, raw)
    )
    scale = target_counts.total() / raw_counts.total()
    prior = quality.PRIOR_COUNT
    log_ratios = fit_log_ratios(
        documents(list(enumerate(target))), documents(list(enumerate(raw)))
    )
    for text, weight in rows(
        documents({1: "a b", 2: "d! a c", 3: "z"}).select(
            "text", log_weight("text", log_ratios)
        )
    ):
        ngram_log_ratios = [
            math.log(
                (target_counts[ngram] + prior) / (raw_counts[ngram] * scale + prior)
            )
            for ngram in extract_ngrams(text)
        ]
        assert weight == pytest.approx(
            quality.NOMINAL_LENGTH * sum(ngram_log_ratios) / len(ngram_log_ratios)
        )


def test_gumbel_top_k_samples_exactly_k_rows_proportionally_to_weight(spark):
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, ln(3), 0) AS log_weight"
    )
    sampled = rows(gumbel_top_k(weighted_df, 1000).filter("keep").select("doc_id"))
    assert len(sampled) == 1000 and 700 < sum(n % 2 == 0 for (n,) in sampled) < 800
    assert (
        rows(
            gumbel_top_k(weighted_df.repartition(3), 1000)
            .filter("keep")
            .select("doc_id")
        )
        == sampled
    )
    assert not gumbel_top_k(weighted_df, 0).filter("keep").count()


def expected_selected_ids(docs, labels, k=None, seed=42):
    """Return the selected document IDs, computing hashed n-gram weights and Gumbel top-k sampling in plain Python."""

    def hash_ngrams(text):
        tokens = re.findall(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+", text.encode())
        unigrams = [
            xxhash.xxh3_64_intdigest(b"" if token == prev else token)
            for prev, token in zip([None, *tokens], tokens)
        ]
        bigrams = [
            (first * 0x9E3779B97F4A7C15 + second) % 2**64
            for first, second in zip(unigrams, unigrams[1:])
        ]
        return [
            (n, value >> 64 - quality.BUCKET_BITS)
            for n, values in enumerate([unigrams, bigrams])
            for value in values
        ]

    def gumbel_noise(doc_id):
        id_hash = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        bits = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), id_hash)
        return -math.log(-math.log(((bits >> 12) + 0.5) / 2**52))

    raw_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for n, text in docs if (n, 1) in labels for bucket in hash_ngrams(text)
    )
    scale = target_counts.total() / raw_counts.total()
    prior = quality.PRIOR_COUNT
    log_ratios = {
        bucket: math.log(
            (target_counts[bucket] + prior) / (raw_counts[bucket] * scale + prior)
        )
        for bucket in raw_counts
    }
    weights = {
        n: quality.NOMINAL_LENGTH * mean(map(log_ratios.get, hash_ngrams(text)))
        for n, text in docs
    }
    midpoint = mean(
        mean(weights[n] for n, label in labels if label == class_label)
        for class_label in (0, 1)
    )
    keys = sorted((weights[n] + gumbel_noise(n) for n, _ in docs), reverse=True)
    cutoff = keys[(k or sum(weights[n] >= midpoint for n, _ in docs)) - 1]
    return sorted(n for n, _ in docs if weights[n] + gumbel_noise(n) >= cutoff)


@pytest.mark.parametrize("k", [None, 101])
def test_selection_matches_brute_force_and_keeps_ties_at_cutoff(spark, k):
    duplicated_corpus = CORPUS * 2
    selected_df = classify_quality(
        documents(duplicated_corpus), label_table(LABELS), k
    ).filter("keep")
    assert [n for n, _, _ in rows(selected_df)] == expected_selected_ids(
        duplicated_corpus, LABELS, k
    )
    if k:
        assert selected_df.count() == k + 1
        assert expected_selected_ids(
            duplicated_corpus, LABELS, k, seed=1
        ) != expected_selected_ids(duplicated_corpus, LABELS, k)


def test_keeps_all_documents_with_tokens_when_labels_are_empty(spark):
    result_df = classify_quality(documents({1: "a", 2: " ", 3: "b c"}), label_table([]))
    assert rows(result_df) == [(1, 0.0, True), (2, None, False), (3, 0.0, True)]
