"""Detect short benchmark items inside long documents, using only built-in Spark functions.

An item's *containment* in a document is the fraction of its distinct word shingles that the document also has.
Jaccard similarity is unsuitable because it tends to zero as the document grows. Instead, only items are sketched,
and every shingle of every document is checked against the sketches (Koslicki and Zabeti, 2019).

Items are partitioned by size, in powers of two, and each partition has its own MinHash sketch length (based on
Zhu et al., 2016). The length exceeds the number of shingles that may be missing for the partition's largest item,
so a containing document must hit the sketch a known number of times and there are no false negatives. Candidate
pairs that reach that number are verified against the actual shingles.

Document shingles are prefiltered with a Bloom filter before each join, so almost no unmatched shingles are
shuffled, even if the benchmark is too large to broadcast.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    row_number,
    when,
    xxhash64,
)

from kinfold.llm.columns import null_to_empty
from kinfold.llm.rows import (
    broadcast_if_few_entries,
    join_by_row_key,
    row_key,
    drop_rejected_rows,
)
from kinfold.llm.sieve import bloom_might_contain
from kinfold.plans.joins import join_skewed
from kinfold.plans.snapshots import Snapshot, snapshot, temporary_snapshots

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"
# Unicode blocks of scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han.
UNSPACED = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
WORD = f"[a-z[{WORD_CHARACTERS}&&[^{UNSPACED}]]]+|[{WORD_CHARACTERS}]"

# Extra hashes added to each sketch, so that a common phrase alone does not produce a candidate pair.
SPARE_HASHES = 4


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return (doc_id, item_id, containment) for each item of `benchmark` (item_id, text) that a document contains.

    Words are lowercased runs of letters and digits, or single characters in scripts written without spaces.
    An item shorter than one shingle matches wherever its words appear consecutively, so exclude very common items
    such as "yes". Null texts and texts without words match nothing. Items with identical text are deduplicated to
    their lowest id, and duplicate rows of `docs` are reported once.
    """
    return _matches(docs, benchmark, shingle_words, min_containment).df.drop("row_key")


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return (doc_id, contaminated, n_items, item_id, containment) per row of `docs`. See `find_contained_items`.

    Reports the item with the highest containment, then the lowest id. Clean documents get null and a containment of 0.
    """
    matches = _matches(docs, benchmark, shingle_words, min_containment)
    match_summary = matches.df.groupBy("row_key").agg(
        F.count("*").alias("n_items"),
        expr("min(struct(-containment, item_id)).item_id AS item_id"),
        F.max("containment").alias("containment"),
    )
    keyed = docs.select("doc_id", row_key().alias("row_key"))
    report = keyed.join(
        broadcast_if_few_entries(match_summary, matches.rows), "row_key", "left"
    ).fillna(0, ["n_items", "containment"])
    return report.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "containment"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Return the rows of `docs` that have no match in `find_contained_items`, keeping all columns."""
    return drop_rejected_rows(
        docs, _matches(docs, benchmark, shingle_words, min_containment).df
    )


def _matches(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, min_containment: float
) -> Snapshot:
    if shingle_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "a shingle needs at least one word, and min_containment must be above 0 and at most 1"
        )
    # Use decimal arithmetic so that an item exactly at the threshold is not lost to rounding.
    threshold = lit(Decimal(str(min_containment)))
    texts = docs.select("doc_id", "text")
    with temporary_snapshots() as keep:
        width_flags = {
            f"width_{width}": expr(f"bool_or(width = {width})")
            for width in range(1, shingle_words)
        }
        items = snapshot(_item_shingles(benchmark, shingle_words), **width_flags)
        widths = [
            *(
                width
                for width, name in enumerate(width_flags, start=1)
                if items.measures[name]
            ),
            shingle_words,
        ]
        sketches = snapshot(_build_item_sketches(items.df, threshold), items.rows)
        candidates = snapshot(_screen(_doc_shingles(texts, widths), sketches))

        candidate_docs = join_by_row_key(
            texts, candidates.df.select("row_key"), candidates.rows, "left_semi"
        )
        shared_counts = _count_shared_shingles(
            _doc_shingles(candidate_docs, widths), candidates.df, items
        )
        contained = shared_counts.filter(col("shared") >= threshold * col("size"))
        return keep(
            snapshot(
                contained.selectExpr(
                    "row_key", "doc_id", "item_id", "shared / size AS containment"
                )
            )
        )


def _split_words(text: str) -> Column:
    return regexp_extract_all(lower(null_to_empty(text)), lit(WORD), 0).alias("words")


def _windows(
    tokenized: DataFrame, width: int, count: Column
) -> tuple[DataFrame, list[str]]:
    """Explode `words` into its first `count` sliding windows of `width` words. Return the rows and word column names.

    Positions past the end are null, which hashing and concatenation both skip. The full `words` array is dropped.
    """
    word_cols = [f"word_{position}" for position in range(1, width + 1)]
    shifted = arrays_zip(
        *(
            F.slice("words", start, count).alias(name)
            for start, name in enumerate(word_cols, 1)
        )
    )
    return (
        tokenized.select(
            *(name for name in tokenized.columns if name != "words"), inline(shifted)
        ),
        word_cols,
    )


def _doc_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return (row_key, doc_id, hash, shingle) for the document shingles of each width in `widths`."""
    tokenized = texts.select("doc_id", row_key().alias("row_key"), _split_words("text"))
    windows, word_cols = _windows(
        tokenized, max(widths), greatest(F.size("words") - min(widths) + 1, lit(0))
    )
    # Emit hashes from a generator so that each is computed once, however often a downstream filter references it.
    hashed = windows.select(
        "*", posexplode(array(*(xxhash64(*word_cols[:width]) for width in widths)))
    )
    shingle_exprs = (
        when(col("pos") == pos, concat_ws(" ", *word_cols[:width]))
        for pos, width in enumerate(widths)
    )
    return hashed.select(
        "row_key",
        "doc_id",
        col("col").alias("hash"),
        coalesce(*shingle_exprs).alias("shingle"),
    )


def _item_shingles(benchmark: DataFrame, width: int) -> DataFrame:
    """Return (item_id, item, width, hash, shingle, size), where `size` is the item's distinct shingle count."""
    items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    tokenized = items.select(
        "item_id", md5("text").alias("item"), _split_words("text")
    ).filter("size(words) > 0")
    with_width = tokenized.withColumn("width", least(F.size("words"), lit(width)))
    windows, word_cols = _windows(with_width, width, expr("size(words) - width + 1"))
    shingles = windows.withColumns(
        {"hash": xxhash64(*word_cols), "shingle": concat_ws(" ", *word_cols)}
    ).drop(*word_cols)
    return (
        shingles.repartition("item")
        .distinct()
        .withColumn("size", F.count("*").over(Window.partitionBy("item")))
    )


def _join_on_hash(
    shingles: DataFrame, item_hashes: DataFrame, max_rows: int, how: str
) -> DataFrame:
    """Join document shingles to a table of item hashes.

    Spark estimates the shingles to be no larger than their source texts, so without a hint it might broadcast them.
    """
    prefiltered = shingles.filter(
        bloom_might_contain(col("hash"), item_hashes, max_rows)
    )
    return join_skewed(
        prefiltered,
        broadcast_if_few_entries(item_hashes.hint("shuffle_hash"), max_rows),
        "hash",
        how,
    )


def _build_item_sketches(items: DataFrame, threshold: Column) -> DataFrame:
    """Return (hash, item, rank, min_hits): each item's lowest hashes and how many a containing document must match.

    Shingles shared by several items, such as a question template, are ranked last. Otherwise every document
    containing the template would join to every item.
    """
    item_counts = items.groupBy("hash").agg(F.count("*").alias("owners"))
    rank = row_number().over(Window.partitionBy("item").orderBy("owners", "hash"))
    ranked = join_skewed(
        items.select("item", "hash", "size"), item_counts, "hash"
    ).withColumn("rank", rank)

    def max_missing_shingles(size: Column) -> Column:
        return size - ceil(threshold * size).cast("bigint")

    size_upper_bound = expr("shiftleft(1L, length(bin(size - 1)))")
    sketch_length = least(max_missing_shingles(size_upper_bound) + SPARE_HASHES, "size")
    min_hits = sketch_length - max_missing_shingles(col("size"))
    return ranked.filter(col("rank") <= sketch_length).select(
        "hash", "item", "rank", min_hits.alias("min_hits")
    )


def _screen(shingles: DataFrame, sketches: Snapshot) -> DataFrame:
    """Return candidate (row_key, item) pairs where the document matches at least `min_hits` of the item's sketch."""
    hits = _join_on_hash(
        shingles.select("row_key", "hash"), sketches.df, sketches.rows, "inner"
    )
    hit_counts = hits.groupBy("row_key", "item", "min_hits").agg(
        count_distinct("rank").alias("hits")
    )
    return hit_counts.filter("hits >= min_hits").select("row_key", "item")


def _count_shared_shingles(
    shingles: DataFrame, candidates: DataFrame, items: Snapshot
) -> DataFrame:
    """Count the shingles shared by the document and item in each candidate pair."""
    hash_matches = _join_on_hash(
        shingles, items.df.select("hash").distinct(), items.rows, "left_semi"
    )
    doc_shingles = hash_matches.select("row_key", "doc_id", "shingle").distinct()
    item_shingles = join_skewed(
        candidates, broadcast_if_few_entries(items.df, items.rows), "item"
    )
    shared = item_shingles.join(doc_shingles, ["row_key", "shingle"])
    return shared.groupBy("row_key", "doc_id", "item", "item_id", "size").agg(
        F.count("*").alias("shared")
    )
