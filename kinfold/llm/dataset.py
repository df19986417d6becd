"""Schemas and loaders for a dataset folder's text tables, and the vocabulary files used by the built-in queries."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from kinfold.errors import KinfoldError
from kinfold.folders import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "url_labels": "url string, blocked boolean",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# The same byte-level vocabulary in two formats: a tokenizer definition and tiktoken ranks.
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether an optional table, such as `url_labels`, exists in `data_dir`."""
    return Folder(spark, data_dir).holds(f"{table}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return the path of `name` in `folder`, which defaults to $TOKENIZER_DIR. Executors do not need access to it."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise KinfoldError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder) / name
