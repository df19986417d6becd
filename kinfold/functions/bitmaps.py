"""Sparse bitmaps for sets of positions, so that unions and differences process hundreds of members per row.

A set has one row per non-empty *block* of positions, with the block's bits stored in `WORD_COLUMNS`, so it
never has more rows than members. Spark's built-in bitmaps take 4 KB each, which is too large for sparse sets.
"""

from pyspark.sql import Column
from pyspark.sql.functions import bit_or, expr

WORD_COLUMNS = [f"word_{i}" for i in range(8)]
BLOCK_BITS = 64 * len(WORD_COLUMNS)


def block_index(position_col: str) -> Column:
    """Return the index of the block containing a position. Positions must be non-negative."""
    return expr(f"{position_col} div {BLOCK_BITS}")


def bitmap_aggregates(position_col: str) -> list[Column]:
    """Return aggregate expressions that build a block's bitmap words from its positions."""
    bit_mask = f"shiftleft(1L, int({position_col} % 64))"
    word_index = f"{position_col} % {BLOCK_BITS} div 64"
    return [
        expr(f"bit_or(if({word_index} = {i}, {bit_mask}, 0L)) AS {word}")
        for i, word in enumerate(WORD_COLUMNS)
    ]


def bitmap_union_aggregates() -> list[Column]:
    """Return aggregate expressions that compute the union of the bitmaps in a block."""
    return [bit_or(word).alias(word) for word in WORD_COLUMNS]


def bitmap_difference(other_col: str) -> dict[str, Column]:
    """Return the word columns with the bits set in `other_col` cleared.

    `other_col` is a struct of bitmap words for the same block. A null struct is treated as the empty set.
    """
    return {
        word: expr(f"{word} & ~coalesce({other_col}.{word}, 0L)")
        for word in WORD_COLUMNS
    }


def size() -> Column:
    """Return the number of set bits in a row's block."""
    return expr(" + ".join(f"bit_count({word})" for word in WORD_COLUMNS))
