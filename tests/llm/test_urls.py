"""All URLs in this file are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import col, struct

from kinfold.llm.dataset import SCHEMAS
from kinfold.llm.queries import url_verdicts
from kinfold.llm.url_labels import derive_weak_labels
from kinfold.llm.urls import (
    UrlRule,
    entropy,
    fit_url_model,
    classify_urls,
    lexical_features,
)
from tests.helpers import rows, table
from tests.llm.helpers import (
    assert_columns_preserved,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)


def labelled_url_table(pairs):
    return table(pairs, "url string, blocked boolean")


def made_up_url(seed):
    rng, (site, *words) = random.Random(seed), random_text(seed, 9).split()
    benign_url = f"https://{site}.{rng.choice(['example', 'test'])}/{'/'.join(words[: rng.randint(0, 3)])}"
    suspicious_urls = [
        f"https://{rng.getrandbits(60):x}.example/{words[0]}",
        f"https://{site}.invalid/{words[0]}",
        f"{benign_url}?{'&'.join(f'{word}=1' for word in words[:6])}",
    ]
    return (
        (rng.choice(suspicious_urls), True)
        if seed % 3 == 0
        else (benign_url + rng.choice(["", "?page=2"]), False)
    )


def test_classifies_held_out_urls_accurately_without_udfs_or_shuffles(spark):
    training_rows = [made_up_url(seed) for seed in range(1500)] + [
        (None, True),
        ("https://a.test/", None),
    ]
    model = fit_url_model(
        with_clashing_columns(labelled_url_table(training_rows), "features", "label"),
        max_examples=1000,
    )
    held_out_df = with_clashing_columns(
        labelled_url_table([made_up_url(seed) for seed in range(2000, 2600)]),
        "host",
        "suffix",
    )
    classified_df = classify_urls(held_out_df, model)
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 0.97 * 600
    assert_columns_preserved(classified_df)
    assert not any(
        operator in get_executed_plan(classified_df)
        for operator in ("Python", "UDF", "Exchange hashpartitioning")
    )


def test_exported_trees_match_fitted_model_probabilities(spark, monkeypatch):
    original_fit = GBTClassifier.fit
    fitted_models = []
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *args: fitted_models.append(original_fit(*args)) or fitted_models[0],
    )
    # Flip one label in seven so that the trees differ and the scores are not all near 0 or 1.
    noisy_rows = [
        (url, blocked != (seed % 7 == 0))
        for seed in range(600)
        for url, blocked in [made_up_url(seed)]
    ]
    model = fit_url_model(labelled_url_table(noisy_rows), n_trees=5)
    scored_df = model.with_score(
        labelled_url_table(
            [made_up_url(seed) for seed in range(400, 900)] + [(None, None)]
        )
    )
    features_df = model.suffixes.with_features(
        scored_df, "all", model.suspect_words
    ).select("all.*", "block_score")
    vectors_df = VectorAssembler(
        inputCols=features_df.columns[:-1], outputCol="features"
    ).transform(features_df)
    predictions = fitted_models[0].transform(vectors_df).collect()
    assert len({row.block_score for row in predictions}) > 20
    assert [row.block_score for row in predictions] == pytest.approx(
        [row.probability[1] for row in predictions], abs=1e-12
    )


def test_query_trains_on_reviewed_labels_and_reports_held_out_metrics(spark, tmp_path):
    def make_hyphenated_url(seed):
        first, second, page = random_text(seed, 3).split()
        return (
            f"https://{'casino' if seed % 4 == 0 else first}-{second}.example/{page}",
            seed % 4 == 0,
        )

    labelled_url_table(
        [
            make_url(seed)
            for make_url in (made_up_url, make_hyphenated_url)
            for seed in range(800)
        ]
    ).write.parquet(f"{tmp_path}/url_labels.parquet")
    urls = [
        "https://www.city-library.example/hours",
        "https://casino.example/",
        "https://9f3a61c07d25e48.example/a",
    ]
    table(
        [(n, url, None) for n, url in enumerate(urls)], SCHEMAS["pages"]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    actual = sorted(url_verdicts(spark, str(tmp_path)).collect())
    assert [row.verdict for row in actual] == ["allow", "block", "block"]
    assert actual[0].held_out_precision > 0.95 and actual[0].held_out_recall > 0.95


def test_derives_weak_labels_from_title_and_footer_text(spark):
    expected = {
        "<TITLE>Online Casino</TITLE>": True,
        "<footer class=x>\n<a href='/'>cheap-<b>pills</b></a></footer>": True,
        "<title>Roads</title><p>a casino</p><footer><a class='ads'>home</a></footer>": False,
        "<title>" * 20_000 + "poker": True,
        "": False,
        None: None,
    }
    pages_df = with_clashing_columns(
        table([(html, html) for html in expected], "url string, html string"), "blocked"
    )
    assert dict(derive_weak_labels(pages_df).collect()) == expected


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule("block", "test"),
        UrlRule("allow", "Site.test", "/en/"),
        UrlRule("allow", "b.example", "/x"),
        UrlRule("block", "example", "/xyz"),
    ]
    expected = {
        "http://WWW.Site.test/en/A?b#c": (
            "www.site.test",
            "/en/A",
            "Site.test/en/",
            "allow",
        ),
        "http://site.test/EN/": ("site.test", "/EN/", "test/", "block"),
        "http://offsite.test/en/": ("offsite.test", "/en/", "test/", "block"),
        "http://test/": ("test", "/", "test/", "block"),
        "http://b.example/xyz": ("b.example", "/xyz", "example/xyz", "block"),
        "http://a.test?to=http://b.test/": ("a.test", "", None, "allow"),
        "http://É.test:80/\n"
        + "a/" * 50_000: ("É.test:80", "/\n" + "a/" * 50_000, None, "allow"),
        "site.test/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        labelled_url_table([(url, None) for url in [*expected, None]]),
        fit_url_model(labelled_url_table([])),
        rules,
    )
    actual = classified_df.select(
        "url", struct("host", "path", "rule", "verdict")
    ).collect()
    assert len(actual) == len(expected) + 1 and dict(actual) == expected


def test_single_class_model_always_predicts_that_class(spark):
    model = fit_url_model(
        labelled_url_table([("http://a.test/", True), ("http://a.test/", False)])
    )
    assert rows(
        classify_urls(labelled_url_table([(None, None)]), model).select(
            "block_score", "verdict"
        )
    ) == [(1.0, "block")]


def test_lexical_features_match_hand_computed_values(spark):
    features = struct(
        *(value.alias(name) for name, value in lexical_features("url").items())
    )
    url = "http://a-1.b.test/x/y%20/?p=1&q=2#r&s"
    null_url_features, url_features = (
        row[1].asDict()
        for row in rows(
            labelled_url_table([(url, True), (None, True)]).select("url", features)
        )
    )
    assert not any(null_url_features.values())
    assert url_features | {"entropy": None, "host_entropy": None} == {
        "length": 37,
        "host_length": 10,
        "path_length": 8,
        "query_length": 7,
        "host_depth": 3,
        "path_depth": 2,
        "parameters": 2,
        "escapes": 1,
        "digit_ratio": 5 / 37,
        "host_digit_ratio": 0.1,
        "entropy": None,
        "host_entropy": None,
        "suffix_length": 4,
    }


def test_entropy_counts_code_points(spark):
    texts_df = labelled_url_table(
        [(text, None) for text in ("", "a", "abab", "😀😁😀é", random_text(1, 500))]
    )
    for text, actual in texts_df.select("url", entropy(col("url"))).collect():
        assert actual == pytest.approx(
            -sum(
                n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
            )
        )


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "test")
