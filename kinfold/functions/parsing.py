"""Parsing for the `number,number` line format used by edge lists and clusterings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, rlike, substring_index, when

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def parse_integer_pair(line: str | Column, sep: str = ",") -> tuple[Column, Column]:
    """Parse the first two fields of a line as 64-bit integers. The line is valid if neither result is null.

    A field is an optional sign followed by ASCII digits, optionally padded with ASCII whitespace. Extra fields
    are ignored. Decimals, exponents, quotes, empty fields and out-of-range values are invalid.
    """
    if len(sep) != 1 or sep in "+-0123456789\n":
        raise ValueError(
            f"sep must be one character that is not part of a number or line end, got {sep!r}"
        )
    padding_regex = f"[{ASCII_WHITE_SPACE.replace(sep, '')}]*"
    field_regex = f"{padding_regex}[+-]?[0-9]+{padding_regex}"
    is_pair = rlike(
        line,
        lit(rf"\A{field_regex}{re.escape(sep)}{field_regex}(?:{re.escape(sep)}|\z)"),
    )
    # A single regex match validates both fields. The cast trims whitespace but is too permissive on its own.
    first = substring_index(line, sep, 1)
    second = substring_index(substring_index(line, sep, 2), sep, -1)
    return when(is_pair, first.try_cast("bigint")), when(
        is_pair, second.try_cast("bigint")
    )


def is_integer_pair(line: str | Column, sep: str = ",") -> Column:
    """Return whether `parse_integer_pair` accepts the line."""
    first, second = parse_integer_pair(line, sep)
    return first.isNotNull() & second.isNotNull()


def is_blank(line: str | Column) -> Column:
    """Return whether the line is empty or contains only ASCII whitespace."""
    return rlike(line, lit(rf"\A[{ASCII_WHITE_SPACE}]*+\z"))
