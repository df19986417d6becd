"""Near-duplicate detection with SimHash (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, count_if, struct
from xxhash import xxh64_intdigest

from kinfold.llm.batches import limit_arrow_batch_size
from kinfold.llm.columns import utf8_bytes
from kinfold.llm.pivot_tables import find_near_duplicate_edges
from kinfold.llm.rows import (
    join_by_row_key,
    row_key,
    unique_column_name,
    drop_rejected_rows,
)
from kinfold.operators.graph import Graph
from kinfold.operators.repair import connected_components
from kinfold.plans.joins import broadcast_if_small, join_skewed
from kinfold.plans.snapshots import snapshot, temporary_snapshots

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: each bit is set if it is set in the XXH64 of more than half of the shingles.

    Words are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count once per occurrence.
    A text shorter than one shingle is treated as a single shingle. Null texts and texts with no words hash to zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return fingerprints(utf8_bytes(text))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False,
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near duplicates and return one (doc_id, fingerprint, component_id) row per row of `docs`.

    Documents are connected if their fingerprints are within Hamming distance `max_distance`, and `component_id` is
    the smallest id in the connected component. Null texts and texts with no words share fingerprint zero and are
    matched normally. Rows with null ids also form edges; a component with only null ids gets a null `component_id`.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the search.
    """
    return _assign_groups(docs, shingle_words, max_distance).drop("group")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns.

    Ties on id are broken by text hash, and only one of several identical rows is kept.
    """
    groups = _assign_groups(
        docs, shingle_words, max_distance, row_key().alias("row_key")
    )
    candidates = (
        groups.filter("doc_id <=> component_id")
        .groupBy("group", "row_key")
        .agg(count("*").alias("copies"))
    )
    survivors = snapshot(
        candidates.groupBy("group")
        .agg(F.min(struct("row_key", "copies")).alias("winner"))
        .select("winner.*"),
        repeated=count_if(col("copies") > 1),
    )
    unique_docs = drop_rejected_rows(
        docs, groups.join(survivors.df.filter("copies = 1"), "row_key", "left_anti")
    )
    if not survivors.measures["repeated"]:
        return unique_docs
    key = unique_column_name("row_key")
    duplicates = join_by_row_key(
        docs,
        survivors.df.filter("copies > 1"),
        survivors.measures["repeated"],
        "left_semi",
    )
    return unique_docs.union(
        duplicates.withColumn(key, row_key()).dropDuplicates([key]).drop(key)
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, *extra_cols: Column
) -> DataFrame:
    """Return (doc_id, fingerprint, `extra_cols`, group, component_id); `group` is a fingerprint in the component."""
    limit_arrow_batch_size(docs.sparkSession)
    with temporary_snapshots() as keep:
        fingerprints = snapshot(
            docs.select(
                "doc_id",
                simhash("text", shingle_words).alias("fingerprint"),
                *extra_cols,
            )
        )
        edges = find_near_duplicate_edges(
            snapshot(fingerprints.df.select("fingerprint").distinct()).df, max_distance
        )
        vertices = edges.df.selectExpr("explode(array(src, dst)) AS id").distinct()
        components = connected_components(Graph(edges.df, vertices), vertices)

        labeled = join_skewed(
            fingerprints.df,
            broadcast_if_small(components, 2 * edges.rows),
            {"fingerprint": "id"},
            "left",
        )
        members = snapshot(
            labeled.withColumn("group", coalesce("cluster_id", "fingerprint")).drop(
                "cluster_id"
            )
        ).df
        component_ids = members.groupBy("group").agg(
            F.min("doc_id").alias("component_id")
        )
        return keep(snapshot(join_skewed(members, component_ids, "group"))).df
