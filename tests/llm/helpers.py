"""Helpers for building small document DataFrames, and edge-case rows that every operator must handle."""

import random
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.helpers import table


def random_text(seed: int, n_words: int) -> str:
    """Generate synthetic text that is determined by the seed."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "bel",
        "cor",
        "da",
        "en",
        "fi",
        "gu",
        "he",
        "is",
        "lo",
        "mé",
        "nu",
        "or",
        "ra",
        "th",
        "ül",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def documents(rows) -> DataFrame:
    """Build a (doc_id, text) DataFrame from pairs or a dict."""
    return table(
        rows.items() if isinstance(rows, dict) else rows, "doc_id bigint, text string"
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "Two\u00a0WORDS\x1c É"),
    (6, random_text(6, 40)),
    (6, random_text(6, 40)),
    (6, random_text(7, 40)),
    (None, random_text(8, 40)),
    (None, None),
    (-(2**63), "\ufeff😀 \x00 漢字\n\n  it's 12,345.6 <|endoftext|>\n"),
    (2**63 - 1, "\n".join(random_text(line, 50) for line in range(100, 1100))),
]

INTERNAL_COLUMN_NAMES = [
    "row_key",
    "row",
    "id",
    "group",
    "hash",
    "digest",
    "line_nos",
    "words",
    "size",
    "a.b",
    "_salt",
    "item",
]


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a map column, which Spark cannot compare, and string columns for `names` and likely internal column names."""
    extra_columns = {name: lit(name) for name in (*INTERNAL_COLUMN_NAMES, *names)}
    return df.withColumns(extra_columns | {"tags": create_map(lit("key"), lit(1))})


def assert_columns_preserved(result: DataFrame) -> None:
    row = result.first().asDict()
    assert [
        row[name] for name in INTERNAL_COLUMN_NAMES
    ] == INTERNAL_COLUMN_NAMES and row["tags"] == {"key": 1}


def sort_rows(rows) -> list[tuple]:
    """Sort rows ascending with nulls first, matching `tests.helpers.rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_sequences(placements, max_length: int) -> int:
    """Assert that (length, sequence_id, offset) rows fill sequences 0..n-1 without gaps, and return n."""
    sequence_lengths = Counter()
    for length, sequence_id, offset in sorted(placements, key=lambda row: row[2]):
        assert (
            offset == sequence_lengths[sequence_id]
            and 0 < length <= max_length - offset
        )
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)
