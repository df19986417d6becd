"""Weak labelling for the URL model, and holdout evaluation on unseen hosts."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from kinfold.llm.columns import seeded_uniform
from kinfold.llm.urls import fit_url_model, classify_urls, url_host
from kinfold.plans.snapshots import temporary_snapshots

# Keywords that gambling, drug, adult and advertising sites use to describe themselves.
UNWANTED_TOPICS = ("ads", "adult", "bets", "casino", "pills", "poker", "porn", "spam")

# An unclosed element matches to the end of the input, which avoids rescanning from every opening tag.
_TITLE_OR_FOOTER = r"(?is)<(title|footer)\b[^<>]*+>(.*?)(?:</\1|\z)"


@dataclass(frozen=True)
class HoldoutMetrics:
    """Model metrics on the labelled URLs of held-out hosts. A metric is None if its denominator is zero."""

    n_urls: int
    precision: float | None
    recall: float | None


def derive_weak_labels(
    pages: DataFrame, topics: Sequence[str] = UNWANTED_TOPICS
) -> DataFrame:
    """Return a weak label (url, blocked) for each row of (url, html), for crawls without reviewed labels.

    A page is blocked if its title or footer, where sites usually describe themselves, contains one of `topics`
    as a whole word. A page with null HTML gets a null label, which `fit_url_model` ignores.
    """
    title_and_footer = array_join(
        regexp_extract_all("html", lit(_TITLE_OR_FOOTER), 2), " "
    )
    topic_pattern = rf"(?i)\b(?:{'|'.join(map(re.escape, topics)) or '(?!)'})\b"
    return pages.select(
        "url",
        regexp_replace(title_and_footer, "<[^<>]*+>", " ")
        .rlike(topic_pattern)
        .alias("blocked"),
    )


def evaluate_holdout(
    labelled: DataFrame, holdout_fraction: float = 0.25, seed: int = 42, **options: Any
) -> HoldoutMetrics:
    """Split rows of (url, blocked) by host, fit a model with `options`, and evaluate it on the holdout set.

    Splitting by host prevents leakage: URLs on one host are so similar that a model could just memorize them.
    Rows containing a null are ignored, and duplicate rows each count towards the metrics.
    """
    is_held_out = seeded_uniform(url_host("url"), seed=seed) < holdout_fraction
    valid_rows = labelled.select("url", col("blocked").cast("boolean")).dropna()
    with temporary_snapshots():
        predictions = classify_urls(
            valid_rows.filter(is_held_out),
            fit_url_model(valid_rows.filter(~is_held_out), seed=seed, **options),
        )
        true_positives = "count_if(blocked AND verdict = 'block')"
        metric_exprs = (
            f"try_divide({true_positives}, count_if({condition}))"
            for condition in ("verdict = 'block'", "blocked")
        )
        return HoldoutMetrics(
            *predictions.selectExpr("count(*)", *metric_exprs).first()
        )
