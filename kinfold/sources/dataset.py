"""Schemas and loaders for the directory of Parquet graph tables that the built-in queries read."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators.changes import CHANGE_SCHEMA, REQUEST_SCHEMA

SCHEMAS = {
    "social_edges": "src bigint, dst bigint",
    "stored_clusters": "id bigint, cluster_id bigint",
    "vertex_draws": "id bigint, priority double",
    "retired_vertices": "id bigint, retired_at timestamp",
    "edge_changes": CHANGE_SCHEMA,
    "move_requests": REQUEST_SCHEMA,
    "pair_labels": "label_id bigint, src bigint, dst bigint, same_group boolean, held_out boolean",
    "suite_edges": "graph_id bigint, src bigint, dst bigint",
    "suite_solutions": "graph_id bigint, id bigint, cluster_id bigint",
    "edge_lines": "file_name string, line_no bigint, line string",
    "solution_lines": "file_name string, line_no bigint, line string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def load_clustered_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the social graph's edges and its stored clustering."""
    return load(spark, data_dir, "social_edges"), load(
        spark, data_dir, "stored_clusters"
    )
