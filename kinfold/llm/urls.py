"""URL filtering: hand-written allow/block rules first, then gradient-boosted trees on lexical features.

The trees are trained on a bounded sample of labelled URLs and compiled to CASE expressions, so
inference uses only built-in Spark functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exp,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from kinfold.llm.columns import ascii_lower, let, null_to_empty
from kinfold.llm.rows import (
    bounded_sample,
    broadcast_if_few_entries,
    unique_column_name,
)
from kinfold.plans.joins import join_skewed
from kinfold.plans.snapshots import snapshot

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
PRIOR_URLS = 20
# A hostname word is suspicious if it occurs in at least this many labelled URLs, with at least this block rate.
MIN_URLS_PER_WORD = 10
MIN_BLOCKED_SHARE = 0.9


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty for null or no `://`."""
    return ascii_lower(regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty for null or no `://`."""
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, 2)


def lexical_features(url: Column | str) -> dict[str, Column]:
    """Return the numeric lexical features of a URL, keyed by name. All are zero for a null or empty URL."""
    text = null_to_empty(url)
    host = url_host(url)
    path = url_path(url)
    query = regexp_extract(text, _URL_PARTS_PATTERN, 3)

    def count_matches(part: Column, pattern: str) -> Column:
        return regexp_count(part, lit(pattern))

    def match_ratio(part: Column, pattern: str) -> Column:
        return count_matches(part, pattern) / greatest(length(part), lit(1))

    return {
        "length": length(text),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "parameters": count_matches(query, r"[^&]+"),
        "escapes": count_matches(text, "%[0-9A-Fa-f]{2}"),
        "digit_ratio": match_ratio(text, "[0-9]"),
        "host_digit_ratio": match_ratio(host, "[0-9]"),
        "entropy": entropy(text),
        "host_entropy": entropy(host),
        "suffix_length": length(_top_level_domain(url)),
    }


def entropy(text: Column) -> Column:
    """Compute the Shannon entropy of a string in bits, using the run lengths of its sorted characters as counts."""

    def run_lengths(ends: Column) -> Column:
        return transform(ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(0)))

    def entropy_from_sorted(chars: Column) -> Column:
        size = F.size(chars)
        run_ends = F.filter(
            sequence(lit(1), size),
            lambda end: ~chars[end - 1].eqNullSafe(get(chars, end)),
        )
        return aggregate(
            let(run_ends, run_lengths),
            lit(0.0),
            lambda acc, n: acc + n / size * log2(size / n),
        )

    return let(sort_array(F.split(text, "")), entropy_from_sorted)


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks a host and all its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        rule_host = ascii_lower(lit(self.host))
        return (
            (host == rule_host) | host.endswith(concat(lit("."), rule_host))
        ) & path.startswith(self.path)


@dataclass(frozen=True)
class _Split:
    feature: str
    at_most: float
    below: "_Split | float"
    above: "_Split | float"


@dataclass(frozen=True)
class SuffixStatistics:
    """Relative frequency and smoothed block rate of each suffix (top-level domain) in the labelled URLs."""

    table: DataFrame
    overall_rate: float

    @classmethod
    def of(cls, labelled: DataFrame) -> "SuffixStatistics":
        by_suffix = labelled.groupBy(_top_level_domain("url").alias("suffix"))
        counts = snapshot(
            by_suffix.agg(
                count("*").alias("urls"), count_if("blocked").alias("blocked")
            ),
            urls=F.sum("urls"),
            blocked=F.sum("blocked"),
        )
        n_urls = counts.measures["urls"] or 1
        overall_rate = (counts.measures["blocked"] or 0) / n_urls
        smoothed_rate = (col("blocked") + PRIOR_URLS * overall_rate) / (
            col("urls") + PRIOR_URLS
        )
        table = counts.df.select(
            "suffix",
            struct((col("urls") / n_urls).alias("share"), smoothed_rate.alias("rate")),
        )
        return cls(broadcast_if_few_entries(table, counts.rows), overall_rate)

    def with_features(
        self, df: DataFrame, output_col: str, suspect_words: Sequence[str] = ()
    ) -> DataFrame:
        """Add a struct column of all `url` features. An unseen suffix gets a zero share and the overall block rate."""
        suffix_col = unique_column_name("suffix")
        stats_col = unique_column_name("statistics")
        joined = join_skewed(
            df.withColumn(suffix_col, _top_level_domain("url")),
            self.table.toDF(suffix_col, stats_col),
            suffix_col,
            "left",
            spread_by=["url"],
        )
        features = {
            "suspect_words": F.size(
                F.filter(_host_words("url"), lambda word: word.isin(*suspect_words))
            ),
            **lexical_features("url"),
            "suffix_share": coalesce(col(stats_col).share, lit(0.0)),
            "suffix_block_rate": coalesce(col(stats_col).rate, lit(self.overall_rate)),
        }
        feature_struct = struct(
            *(
                value.cast("double").alias(feature)
                for feature, value in features.items()
            )
        )
        return joined.withColumn(output_col, feature_struct).drop(suffix_col, stats_col)


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble whose leaf values sum to the log odds that a URL should be blocked."""

    trees: Sequence[_Split | float]
    suffixes: SuffixStatistics
    suspect_words: Sequence[str] = ()

    def with_score(self, pages: DataFrame) -> DataFrame:
        """Add `block_score`, the probability that `url` should be blocked."""
        features_col = unique_column_name("features")
        log_odds = let(
            col(features_col),
            lambda features: sum(
                (_predict_tree(tree, features) for tree in self.trees), lit(0.0)
            ),
        )
        featurized = self.suffixes.with_features(
            pages, features_col, self.suspect_words
        )
        return featurized.withColumn("block_score", 1 / (1 + exp(-log_odds))).drop(
            features_col
        )


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 100_000,
    n_trees: int = 12,
    max_depth: int = 4,
    seed: int = 42,
    max_words: int = 1000,
) -> UrlModel:
    """Fit gradient-boosted trees to rows of (url, blocked).

    Rows containing a null are ignored. URLs are deduplicated, and count as blocked if any duplicate is blocked.
    Suffix statistics cover all labelled URLs, while the trees train on at most `max_examples`. The model also
    stores up to `max_words` suspicious hostname words, in descending order of blocked count. A model trained on
    a single class always predicts that class, and one trained on empty input allows everything.
    """
    valid_rows = labelled.select("url", col("blocked").cast("boolean")).dropna()
    urls = snapshot(valid_rows.groupBy("url").agg(bool_or("blocked").alias("blocked")))
    suffix_stats = SuffixStatistics.of(urls.df)
    if suffix_stats.overall_rate in (0, 1):
        urls.discard()
        return UrlModel(
            [math.inf if suffix_stats.overall_rate else -math.inf], suffix_stats
        )

    suspect_words = _find_suspicious_words(urls.df, max_words)
    sample = suffix_stats.with_features(
        bounded_sample(urls.df, max_examples, "url", seed, urls.rows),
        "features",
        suspect_words,
    )
    # The trainer samples split thresholds by row position, so sort the bounded sample to make training deterministic.
    sorted_sample = sample.repartition(1).sortWithinPartitions("url")
    examples = snapshot(
        sorted_sample.selectExpr("features.*", "double(blocked) AS label")
    )
    feature_names = examples.df.columns[:-1]
    trainer = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=2,
        seed=seed,
    )
    gbt_model = trainer.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            examples.df.coalesce(1)
        )
    )
    examples.discard()
    urls.discard()
    # GBTClassifier margins are half the log odds, so double the tree weights.
    weighted_trees = zip(gbt_model.trees, gbt_model.treeWeights, strict=True)
    trees = [
        _export_tree(tree._java_obj.rootNode(), feature_names, 2 * weight)
        for tree, weight in weighted_trees
    ]
    return UrlModel(trees, suffix_stats, suspect_words)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `block_score`, `rule` and `verdict` (allow or block) to rows that have a `url`.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches, `rule` is
    null and the URL is blocked if its score exceeds `threshold`. A null or malformed URL has an empty host and
    path, and falls back to the model. Rows are not partitioned by host, so skewed hosts are not a problem.

    Every rule is evaluated against every row, which scales to hundreds of rules but not a blocklist of millions.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_conditions = [
        (rule, rule.fits(col("host"), col("path"))) for rule in sorted_rules
    ]
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    return model.with_score(parsed).withColumns(
        {
            "rule": coalesce(
                *(when(matches, rule.name) for rule, matches in rule_conditions),
                lit(None).cast("string"),
            ),
            "verdict": coalesce(
                *(when(matches, rule.verdict) for rule, matches in rule_conditions),
                model_verdict,
            ),
        }
    )


def _top_level_domain(url: Column | str) -> Column:
    """Extract the host's last label, without the port. Empty if there is no such label of 1 to 63 characters."""
    return regexp_extract(url_host(url), r"(?:^|\.)([^.:]{1,63})(?::[0-9]*+)?\z", 1)


def _host_words(url: Column | str) -> Column:
    """Extract the distinct sequences of three or more letters in the host, excluding the top-level domain."""
    before_suffix = regexp_extract(url_host(url), r"(?s)^(.*)\.", 1)
    return array_distinct(regexp_extract_all(before_suffix, lit(r"\p{L}{3,63}"), 0))


def _find_suspicious_words(labelled: DataFrame, max_words: int) -> list[str]:
    by_word = labelled.select(
        explode(_host_words("url")).alias("word"), "blocked"
    ).groupBy("word")
    counts = by_word.agg(count("*").alias("urls"), count_if("blocked").alias("blocked"))
    suspicious = counts.filter(
        f"urls >= {MIN_URLS_PER_WORD} AND blocked >= {MIN_BLOCKED_SHARE} * urls"
    )
    return [
        row.word for row in suspicious.orderBy(desc("blocked"), "word").take(max_words)
    ]


def _export_tree(node, feature_names: Sequence[str], scale: float) -> _Split | float:
    if not node.numDescendants():
        return scale * node.prediction()
    split = node.split()
    left, right = (
        _export_tree(child, feature_names, scale)
        for child in (node.leftChild(), node.rightChild())
    )
    return _Split(feature_names[split.featureIndex()], split.threshold(), left, right)


def _predict_tree(tree: _Split | float, features: Column) -> Column:
    if not isinstance(tree, _Split):
        return lit(tree)
    is_below = features[tree.feature] <= tree.at_most
    return when(is_below, _predict_tree(tree.below, features)).otherwise(
        _predict_tree(tree.above, features)
    )
