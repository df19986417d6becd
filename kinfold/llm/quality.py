"""Select documents that resemble high-quality examples, using importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted, one to target text and one to the raw corpus. A document's importance
weight is its likelihood ratio under the two models (target over raw). Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, bool_and, coalesce, col, lit, log
from xxhash import xxh3_64_intdigest

from kinfold.llm.batches import limit_arrow_batch_size
from kinfold.llm.columns import seeded_uniform, utf8_bytes
from kinfold.llm.rows import bounded_sample, row_key, drop_rejected_rows
from kinfold.plans.joins import broadcast_if_small
from kinfold.plans.positions import with_position
from kinfold.plans.snapshots import snapshot, temporary_snapshots

# Unigrams and bigrams are hashed into separate ranges of 2 ** BUCKET_BITS buckets each.
BUCKET_BITS = 15
N_BUCKETS = 2 * 2**BUCKET_BITS

# Additive smoothing: a pseudocount per bucket in both models, so that rare n-grams have little effect.
PRIOR_COUNT = 8
# Log weights are normalized to this many n-grams. Otherwise document length would dominate them.
NOMINAL_LENGTH = 256

# Matches a run of word characters or a run of punctuation. All non-ASCII bytes count as word characters.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\x80-\xff\s]+")
# Sentinel for a token equal to the previous one, so that consecutive repeats of any word map to one feature.
_REPEAT_TOKEN_HASH = xxh3_64_intdigest(b"")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_examples: int = 500_000,
    seed: int = 42,
) -> DataFrame:
    """Return (doc_id, log_weight, keep) for each row of `docs`.

    `labels` (doc_id, quality) marks some documents as good (1) or bad (0); at most `max_examples` of them are
    used. The good ones are the target, and all of `docs` is the raw corpus. Null labels are ignored, and a
    document with conflicting labels is treated as bad.

    `k` documents are kept. It defaults to the number whose log weight is closer to the mean of the good examples
    than to the mean of the bad ones, or to all if either class is missing. A null or blank text has a null
    weight and is never kept. Duplicate rows are kept or rejected together, so more than `k` rows may be kept.
    """
    return _score_and_select(docs, labels, k, max_examples, seed).drop("row_key")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_examples: int = 500_000,
    seed: int = 42,
) -> DataFrame:
    """Filter `docs` to the rows that `classify_quality` keeps, preserving all columns."""
    return drop_rejected_rows(
        docs, _score_and_select(docs, labels, k, max_examples, seed).filter("NOT keep")
    )


def fit_log_ratios(target: DataFrame, raw: DataFrame) -> np.ndarray:
    """Return the smoothed log ratio of each bucket's probability in `target` to its probability in `raw`.

    All log ratios are zero if there is no target text.
    """
    target_counts = _count_ngrams(target)
    raw_counts = _count_ngrams(raw)
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT))


def log_weight(text: Column | str, log_ratios: np.ndarray) -> Column:
    """Return a text's log importance weight normalized to `NOMINAL_LENGTH`, or null if it has no tokens."""

    @arrow_udf("double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        buckets_per_text = map(_ngram_buckets, texts.to_pylist())
        weights = [
            NOMINAL_LENGTH * log_ratios[buckets].mean() if len(buckets) else None
            for buckets in buckets_per_text
        ]
        return pa.array(weights, pa.float64())

    return compute_log_weights(utf8_bytes(text))


def gumbel_top_k(scored: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """Add a `keep` flag to (doc_id, log_weight) rows, marking a weighted sample of `k` rows without replacement.

    The noise is derived from a hash of the id, so sampling is deterministic. Rows tied at the threshold are kept.
    """
    key = col("log_weight") - log(-log(seeded_uniform("doc_id", seed=seed)))
    with temporary_snapshots():
        key_counts = (
            scored.filter(key.isNotNull()).groupBy((-key).alias("negated")).count()
        )
        top_keys = with_position(key_counts, ["negated"], weight=col("count")).filter(
            col("position") < k
        )
        threshold = top_keys.agg(-F.max("negated")).first()[0]
    return scored.withColumn("keep", coalesce(key >= lit(threshold), lit(False)))


def _score_and_select(
    docs: DataFrame, labels: DataFrame, k: int | None, max_examples: int, seed: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", col("quality").cast("boolean").alias("good")
    ).dropna()
    deduplicated_labels = valid_labels.groupBy("doc_id").agg(
        bool_and("good").alias("good")
    )
    sample = snapshot(
        bounded_sample(deduplicated_labels, max_examples, "doc_id", seed + 1)
    )
    examples = broadcast_if_small(sample.df, sample.rows)

    texts = docs.select("doc_id", "text")
    log_ratios = fit_log_ratios(
        texts.join(examples.filter("good"), "doc_id", "left_semi"), texts
    )
    scored = snapshot(
        texts.select(
            "doc_id",
            row_key().alias("row_key"),
            log_weight("text", log_ratios).alias("log_weight"),
        )
    ).df
    if k is None:
        k = _count_predicted_good(scored, examples)
    sample.discard()
    return gumbel_top_k(scored, k, seed)


def _count_predicted_good(scored: DataFrame, examples: DataFrame) -> int:
    mean_by_label = (
        scored.join(examples, "doc_id")
        .groupBy("good")
        .agg(avg(col("log_weight").cast("decimal(20, 6)")))
    )
    class_means = [
        float(mean) for _, mean in mean_by_label.collect() if mean is not None
    ]
    return scored.filter(
        col("log_weight")
        >= (sum(class_means) / 2 if len(class_means) == 2 else -np.inf)
    ).count()


def _count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count n-grams per bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                np.add.at(counts, _ngram_buckets(text), 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "times": counts[nonzero_buckets]}
        )

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(utf8_bytes("text").alias("text")).mapInArrow(
        count_partition, "bucket bigint, times bigint"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("times").alias("times")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["times"].to_numpy(), N_BUCKETS
    )


def _ngram_buckets(text: bytes) -> np.ndarray:
    unigrams = np.fromiter(map(xxh3_64_intdigest, _TOKEN.findall(text)), np.uint64)
    unigrams[1:][unigrams[1:] == unigrams[:-1]] = _REPEAT_TOKEN_HASH
    bigrams = unigrams[:-1] * _GOLDEN_RATIO + unigrams[1:]
    buckets = (np.concatenate([unigrams, bigrams]) >> np.uint64(64 - BUCKET_BITS)).view(
        np.int64
    )
    buckets[len(unigrams) :] += 2**BUCKET_BITS
    return buckets
