"""A Bloom filter built and applied using only built-in Spark functions.

Use it to pre-filter a very large table before a join whose other side is too large for a broadcast hash join.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, expr, get, shiftrightunsigned

# Each hash sets this many bits in one 64-bit word. At this load, the false positive rate is about 1 in 2,000.
BITS_PER_HASH = 4
HASHES_PER_WORD = 2
# The filter is sent to every task, so its size is capped. The rate above holds for up to eight million hashes.
MAX_BYTES = 32 * 2**20

_WORDS_PER_PAGE = 4096


def bloom_might_contain(
    hash_col: Column, known_hashes: DataFrame, max_hashes: int
) -> Column:
    """Return a predicate for whether `hash_col` is in the `hash` column of `known_hashes`, with rare false positives."""
    n_words = min(max_hashes // HASHES_PER_WORD + 1, MAX_BYTES // 8)

    def word_index(value: Column) -> Column:
        return shiftrightunsigned(value, 6 * BITS_PER_HASH) % n_words

    def bit_mask(value: Column) -> Column:
        shifts = (
            shiftrightunsigned(value, 6 * index).bitwiseAND(63).cast("int")
            for index in range(BITS_PER_HASH)
        )
        return reduce(
            Column.bitwiseOR,
            (call_function("shiftleft", expr("1L"), shift) for shift in shifts),
        )

    zero_words = known_hashes.sparkSession.range(n_words).selectExpr(
        "id AS word_no", "0L AS bits"
    )
    words = zero_words.union(
        known_hashes.select(word_index(col("hash")), bit_mask(col("hash")))
    )
    words = words.groupBy("word_no").agg(expr("bit_or(bits) AS bits"))
    pages = words.groupBy(expr(f"word_no div {_WORDS_PER_PAGE} AS page_no")).agg(
        expr("sort_array(collect_list(struct(word_no, bits))).bits AS page")
    )
    bitset = pages.agg(
        expr("flatten(sort_array(collect_list(struct(page_no, page))).page)")
    ).scalar()
    return get(bitset, word_index(hash_col).cast("int")).bitwiseAND(
        bit_mask(hash_col)
    ) == bit_mask(hash_col)
