"""Queries that run the text-file jobs on the files archived in `edge_lines` and `solution_lines`."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kinfold.jobs import fusion
from kinfold.jobs.files import RESULT_KEY, ClusteringJob, verify_files
from kinfold.plans.scratch import new_scratch_path
from kinfold.queries.sql_parts import (
    GRAPH_CTES,
    PARSED_EDGES_CTES,
    PARSED_SOLUTIONS_CTE,
    PIVOT_ROUNDS_CTES,
    SEEDED_ORDER_CTE,
    field,
)
from kinfold.sources import text
from kinfold.sources.dataset import load


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges from all edge files, quarantining invalid lines."""
    return text.read_edges(
        spark,
        _unpack_table_to_files(spark, data_dir, "edge_lines"),
        quarantine_path=_new_quarantine_path(spark),
    )


def read_edges_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the edges from the files that contain no invalid lines."""
    return text.read_edges_strict(
        spark,
        _unpack_table_to_files(spark, data_dir, "edge_lines"),
        quarantine_path=_new_quarantine_path(spark),
    )


def read_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cluster assignments from the solution files that contain no invalid lines."""
    return text.read_assignment(
        spark,
        _unpack_table_to_files(spark, data_dir, "solution_lines"),
        quarantine_path=_new_quarantine_path(spark),
    )


def write_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored clustering as part files, overwrite them with a single file, and return its lines."""
    assignment = load(spark, data_dir, "stored_clusters")
    export_path = new_scratch_path(spark, "export")
    text.write_assignment(assignment, export_path)
    text.write_assignment(assignment, export_path, single_file=True)
    return text.read_lines(spark, export_path).select("line")


def edge_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each edge file that a load would accept, skip or reject."""
    return text.edge_file_audit(load(spark, data_dir, "edge_lines"))


def pivot_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run plain pivot clustering on the edge files and return the exported result."""
    return _build_job(spark, data_dir, method="pivot").run(spark)


def cohesive_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster with one cohesion filter pass and return the export, with clusters numbered from 1 in creation order."""
    return _build_job(spark, data_dir, method="cohesive", numbered=True).run(spark)


def core_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster with the cohesion filter iterated to convergence and return the exported result."""
    return _build_job(spark, data_dir, method="core").run(spark)


def refined_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cohesion-filtered clustering followed by local search and return the exported result."""
    return _build_job(spark, data_dir, method="refined").run(spark)


def verifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each solution file's validation status and, if it is valid, its cost."""
    graph_path = _unpack_table_to_files(spark, data_dir, "edge_lines")
    solutions_path = _unpack_table_to_files(spark, data_dir, "solution_lines")
    return verify_files(
        spark,
        graph_path,
        solutions_path,
        quarantine_path=_new_quarantine_path(spark),
        per_file=True,
        must_be_valid=False,
    )


def cluster_and_verify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the edge files, verify the export, and return the result row."""
    return (
        _build_job(spark, data_dir)
        .run_and_verify(spark, new_scratch_path(spark, "results"))
        .drop(*RESULT_KEY)
    )


def fuse_solutions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse the solution files region by region and return the export, which costs no more than any input."""
    graph_path = _unpack_table_to_files(spark, data_dir, "edge_lines")
    solutions_path = _unpack_table_to_files(spark, data_dir, "solution_lines")
    return fusion.fuse_solutions_job(
        spark,
        graph_path,
        [solutions_path],
        new_scratch_path(spark, "export"),
        per_file=True,
    )


def _unpack_table_to_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    output_dir = new_scratch_path(spark, "text-files")
    text.unpack_lines(load(spark, data_dir, table_name), output_dir)
    return output_dir


def _new_quarantine_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "quarantine")


def _build_job(spark: SparkSession, data_dir: str, **job_options: Any) -> ClusteringJob:
    return ClusteringJob(
        _unpack_table_to_files(spark, data_dir, "edge_lines"),
        new_scratch_path(spark, "export"),
        **job_options,
    )


READ_EDGES_SQL = f"WITH {PARSED_EDGES_CTES} SELECT * FROM listed"

READ_EDGES_STRICT_SQL = f"""
    WITH {PARSED_EDGES_CTES}
    SELECT file_name, least(p.src, p.dst) AS src, greatest(p.src, p.dst) AS dst FROM parsed p
    QUALIFY bool_and(p.src IS NOT NULL AND p.dst IS NOT NULL) OVER (PARTITION BY file_name)"""

READ_ASSIGNMENT_SQL = f"""
    WITH {PARSED_SOLUTIONS_CTE}
    SELECT * FROM solutions QUALIFY bool_and(id IS NOT NULL AND cluster_id IS NOT NULL) OVER (PARTITION BY file_name)"""

EDGE_FILE_AUDIT_SQL = rf"""
    WITH {PARSED_EDGES_CTES},
    classified AS (
        SELECT file_name, line_no, replace(line, chr(9), ',') AS untabbed, CASE
            WHEN src IS NOT NULL AND dst IS NOT NULL THEN 'valid'
            WHEN contains(line, ',') THEN 'malformed'
            WHEN regexp_full_match(line, '[ \t\n\v\f\r]*') THEN 'blank'
            WHEN {field("untabbed", 1)} IS NOT NULL AND {field("untabbed", 2)} IS NOT NULL THEN 'tabbed'
            ELSE 'other' END AS kind
        FROM parsed)
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (kind = 'valid') AS n_valid,
           count(*) FILTER (kind = 'malformed') AS n_malformed, count(*) FILTER (kind = 'blank') AS n_blank,
           count(*) FILTER (kind = 'tabbed') AS n_tabbed, count(*) FILTER (kind = 'other') AS n_other,
           min(line_no) FILTER (kind = 'malformed') AS first_malformed
    FROM classified GROUP BY file_name"""

PIVOT_CLUSTERING_JOB_SQL = f"""
    WITH RECURSIVE {PARSED_EDGES_CTES}, {GRAPH_CTES}, {SEEDED_ORDER_CTE}, {PIVOT_ROUNDS_CTES} SELECT id, cluster_id FROM clustered"""

VERIFIER_JOB_SQL = f"""
    WITH {PARSED_EDGES_CTES}, {GRAPH_CTES}, {PARSED_SOLUTIONS_CTE},
    statuses AS (
        SELECT file_name, CASE
            WHEN bool_or(id IS NULL OR cluster_id IS NULL) THEN 'malformed'
            WHEN count(*) > count(DISTINCT id) THEN 'duplicate_vertex'
            WHEN bool_or(id NOT IN (SELECT id FROM nodes)) OR count(*) <> (SELECT count(*) FROM nodes)
                THEN 'vertex_mismatch'
            ELSE 'ok' END AS status
        FROM solutions GROUP BY file_name),
    at_src AS MATERIALIZED (
        SELECT * FROM (SELECT *, 1 AS clean, 0 AS raw FROM edges UNION ALL SELECT *, 0, 1 FROM listed)
        JOIN solutions ON id = src),
    terms AS (
        SELECT file_name, count(*) * (count(*) - 1) // 2 AS term, term AS raw_term
        FROM solutions GROUP BY file_name, cluster_id
        UNION ALL
        SELECT a.file_name, if(a.cluster_id = b.cluster_id, -clean, clean), if(a.cluster_id = b.cluster_id, -raw, raw)
        FROM at_src a JOIN solutions b ON b.id = dst AND b.file_name = a.file_name)
    SELECT file_name, status, if(status = 'ok', sum(term)::BIGINT, NULL) AS disagreements,
           if(status = 'ok', sum(raw_term)::BIGINT, NULL) AS raw_disagreements
    FROM statuses JOIN terms USING (file_name) GROUP BY file_name, status"""
