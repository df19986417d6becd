import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit, xxhash64

from kinfold.llm import decontamination
from kinfold.llm.decontamination import (
    find_contained_items,
    contamination_report,
    drop_contaminated,
)
from kinfold.llm.sieve import bloom_might_contain
from tests.helpers import measured, rows, table
from tests.llm import model
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    sort_rows,
    get_executed_plan,
    random_text,
    with_clashing_columns,
)


def benchmark(items):
    return table(items, "item_id bigint, text string")


def numbered_words(prefix, count):
    return " ".join(f"{prefix}{n}" for n in range(count))


@pytest.mark.parametrize(("percent", "broadcast_bytes"), [(80, "10m"), (55, "-1")])
def test_contained_items_match_brute_force_across_item_sizes(
    spark, configure, percent, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    rng = random.Random(percent)
    items = [
        (size, random_text(size, size))
        for size in (5, 6, 8, 9, 12, 13, 14, 20, 21, 36, 37, 68, 69, 300)
    ]
    docs = list(EDGE_CASE_DOCUMENTS)
    for doc_id in range(100, 400):
        words = rng.choice(items)[1].split()
        perturbed = [
            word if rng.random() > 0.03 else "other"
            for word in words[rng.randint(0, len(words) // 3) :]
        ]
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        random_text(doc_id + 2000, 30),
                        *perturbed,
                        random_text(doc_id + 3000, 30),
                    ]
                ),
            )
        )
    expected = model.find_contaminating_items(docs, items, percent)
    assert 60 < len(expected) < 280
    assert rows(
        find_contained_items(
            documents(docs), benchmark(items), min_containment=percent / 100
        )
    ) == sort_rows(expected)


ITEMS = [
    (1, numbered_words("a", 14)),
    (7, numbered_words("a", 14)),
    (2, numbered_words("b", 9)),
    (None, numbered_words("c", 9)),
    (3, "Two words"),
    (4, None),
    (5, "?!"),
]
DOCS = [
    (1, "exactly eight of ten: " + numbered_words("a", 12)),
    (2, "seven of ten, twice: " + f"{numbered_words('a', 11)} " * 2),
    (3, f"{numbered_words('B', 9)}\n{numbered_words('a', 14)}".replace(" ", ", ")),
    (4, "two, WORDS"),
    (4, "two, WORDS"),
    (4, "two more words"),
    (None, numbered_words("c", 9)),
    (None, "?!"),
    (6, None),
]


def test_contamination_report_matches_hand_computed_results(spark):
    assert rows(
        contamination_report(
            with_clashing_columns(documents(DOCS), "item_id"), benchmark(ITEMS)
        )
    ) == [
        (None, False, 0, None, 0.0),
        (None, True, 1, None, 1.0),
        (1, True, 1, 1, 0.8),
        (2, False, 0, None, 0.0),
        (3, True, 2, 1, 1.0),
        (4, False, 0, None, 0.0),
        (4, True, 1, 3, 1.0),
        (4, True, 1, 3, 1.0),
        (6, False, 0, None, 0.0),
    ]


def test_drop_contaminated_keeps_only_clean_rows(spark):
    clean_df = drop_contaminated(
        with_clashing_columns(documents(DOCS)),
        with_clashing_columns(benchmark(ITEMS), "doc_id"),
    )
    assert rows(clean_df.select("doc_id", "text")) == [
        DOCS[7],
        DOCS[1],
        DOCS[5],
        DOCS[8],
    ]
    assert_columns_preserved(clean_df)


def test_sketches_exclude_template_shared_by_all_items(spark):
    items_df = benchmark(
        [
            (n, f"{numbered_words('t', 20)} {numbered_words(f'q{n}x', 20)}")
            for n in range(30)
        ]
    )
    sketches_df = decontamination._build_item_sketches(
        decontamination._item_shingles(items_df, 5), lit(Decimal("0.8"))
    )
    hashes = [row.hash for row in sketches_df.collect()]
    assert len(hashes) == len(set(hashes)) == 30 * (12 + decontamination.SPARE_HASHES)


def test_finds_short_and_unspaced_items_anywhere_in_long_documents(spark):
    texts = [
        "Quetzalcoatl",
        "blue whale",
        "to be, or",
        "Who wrote Moby Dick?",
        "水的沸点是多少摄氏度",
        "富士山",
        "ภาษาไทย",
    ]
    items = list(enumerate(texts))
    docs = [*EDGE_CASE_DOCUMENTS, (50, "blue whales; who wrote Dick Moby? to be 富士")]
    for n, text in items:
        filler = random_text(n, 2000) if text.isascii() else "今天天气很好" * 500
        layouts = {
            100: [text, filler],
            200: [filler, text, filler],
            300: [filler, text],
        }
        docs += [
            (base_id + n, (" " * text.isascii()).join(parts))
            for base_id, parts in layouts.items()
        ]
    expected = [(base_id + n, n, 1.0) for base_id in (100, 200, 300) for n, _ in items]
    assert sorted(model.find_contaminating_items(docs, items)) == expected
    assert rows(find_contained_items(documents(docs), benchmark(items))) == expected


def test_shuffles_few_document_shingles_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch
):
    def make_text_column(prefix_expr, count):
        return expr(
            f"array_join(transform(sequence(1, {count}), n -> concat({prefix_expr}, 'x', n)), ' ')"
        ).alias("text")

    items_df = spark.range(40_000).select(
        col("id").alias("item_id"), make_text_column("id", 40)
    )
    docs_df = spark.range(2000).select(
        col("id").alias("doc_id"), make_text_column("if(id < 10, id, id + 50000)", 500)
    )
    original_screen = decontamination._screen
    metrics = {}

    def instrumented_screen(shingles, sketches):
        for name, subset_df in {
            "none": shingles.filter("doc_id = 10"),
            "all": shingles,
        }.items():
            with measured(spark) as metrics[name]:
                (candidates_df := original_screen(subset_df, sketches)).collect()
        assert "BroadcastExchange" not in get_executed_plan(candidates_df)
        return candidates_df

    monkeypatch.setattr(decontamination, "_screen", instrumented_screen)
    assert rows(find_contained_items(docs_df, items_df)) == [
        (n, n, 1.0) for n in range(10)
    ]
    assert metrics["all"]["shuffled"] - metrics["none"]["shuffled"] < 2000 * 500 / 200


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(400_000).select("id", xxhash64("id").alias("hash"))
    matched_df = hashes_df.filter(
        bloom_might_contain(col("hash"), hashes_df.filter("id < 20000"), 20_000)
    )
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 380_000 / 1000
