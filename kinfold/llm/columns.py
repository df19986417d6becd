"""Column expressions shared by the text operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    shiftrightunsigned,
    transform,
    translate,
    xxhash64,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def utf8_bytes(text: Column | str) -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def seeded_uniform(*key: Column | str, seed: int) -> Column:
    """Return a uniform value in (0, 1) derived from the key and seed, so it is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*key, lit(seed)), 12) + 0.5) / 2.0**52
