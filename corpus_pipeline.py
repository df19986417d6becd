"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the dataset directory containing the `labels` and
`benchmark` tables. All stages except the last preserve the schema of `docs`. Nulls, duplicates and empty tables
are handled as documented by the operators in `kinfold.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from kinfold.llm import bpe
from kinfold.llm.dataset import RANKS_FILE, load, vocabulary_file
from kinfold.llm.decontamination import drop_contaminated
from kinfold.llm.lines import remove_repeated_lines
from kinfold.llm.quality import drop_low_quality
from kinfold.llm.simhash import drop_near_duplicates
from kinfold.plans.snapshots import snapshot, temporary_snapshots


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as high quality. Rows with null or blank text are dropped."""
    return drop_low_quality(docs, load(spark, sf_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`. No rows are dropped."""
    # Nest the input columns in a struct to avoid name collisions with the count columns the operator adds.
    cleaned_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("row")), min_documents=10
    )
    row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    return cleaned_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash group. Documents emptied by line deduplication form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item's 5-word shingles, or all of a shorter item.

    Rows whose text is null or has no words are kept. Rows with a null id are evaluated like any other, and
    duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs, load(spark, sf_dir, "benchmark"), shingle_words=5, min_containment=0.8
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return (doc_id, token_ids, n_tokens, decoded_sha256).

    `decoded_sha256` is the hash of the decoded tokens. Each input row produces one output row, including
    duplicates and rows with a null id. Null or empty text produces no tokens.
    """
    ranks = bpe.read_ranks(vocabulary_file(RANKS_FILE))
    return bpe.round_trip(docs, ranks).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    previous_snapshot = None
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        with temporary_snapshots() as keep:
            stage_snapshot = keep(snapshot(stage(spark, docs, sf_dir)))
        if previous_snapshot is not None:
            previous_snapshot.discard()
        docs = stage_snapshot.df
        previous_snapshot = stage_snapshot
    return final_stage(spark, docs, sf_dir)
