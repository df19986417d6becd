"""Queries that validate and compare externally supplied clusterings."""

from pyspark.sql import DataFrame, SparkSession

from kinfold.operators import comparison, validation
from kinfold.queries.sql_parts import PARSED_SOLUTIONS_CTE
from kinfold.sources.dataset import load
from kinfold.sources.text import parse_lines


def duplicate_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that appear more than once in a suite solution."""
    return validation.duplicate_vertices(
        load(spark, data_dir, "suite_solutions"), by=["graph_id"]
    )


def coverage_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices that appear in a suite graph or in its solution, but not in both."""
    edges = load(spark, data_dir, "suite_edges")
    solutions = load(spark, data_dir, "suite_solutions")
    return validation.coverage_diff(edges, solutions, by=["graph_id"])


def verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each suite solution, and the cost of the valid ones."""
    edges = load(spark, data_dir, "suite_edges")
    solutions = load(spark, data_dir, "suite_solutions")
    return validation.verify(edges, solutions, by=["graph_id"])


def compare_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the similarity of each pair of solution files."""
    return comparison.compare_solutions(
        parse_lines(load(spark, data_dir, "solution_lines"), "id", "cluster_id")
    )


_SUITE_CTES = """
    listed AS (SELECT * FROM suite_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
    nodes AS (SELECT graph_id, src AS id FROM listed UNION SELECT graph_id, dst FROM listed),
    named AS (SELECT graph_id, id FROM suite_solutions WHERE id IS NOT NULL)"""

DUPLICATE_VERTICES_SQL = """
    SELECT graph_id, id, count(*) AS occurrences, count(DISTINCT cluster_id) AS n_clusters
    FROM suite_solutions WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

COVERAGE_DIFF_SQL = f"""
    WITH {_SUITE_CTES}
    SELECT *, 'missing' AS problem FROM (FROM nodes EXCEPT FROM named)
    UNION ALL SELECT *, 'unknown' FROM (FROM named EXCEPT FROM nodes)"""

VERIFY_SQL = f"""
    WITH {_SUITE_CTES},
    statuses AS (
        SELECT graph_id, CASE
            WHEN graph_id IN (SELECT graph_id FROM suite_solutions WHERE id IS NULL OR cluster_id IS NULL)
                THEN 'malformed'
            WHEN graph_id IN (SELECT graph_id FROM ({DUPLICATE_VERTICES_SQL})) THEN 'duplicate_vertex'
            WHEN graph_id IN (SELECT graph_id FROM ({COVERAGE_DIFF_SQL})) THEN 'vertex_mismatch'
            ELSE 'ok' END AS status
        FROM (SELECT graph_id FROM suite_edges UNION SELECT graph_id FROM suite_solutions)),
    edges AS (
        SELECT DISTINCT graph_id, least(src, dst) AS src, greatest(src, dst) AS dst FROM listed WHERE src <> dst),
    terms AS (
        SELECT graph_id, count(*) * (count(*) - 1) // 2 AS term FROM suite_solutions GROUP BY graph_id, cluster_id
        UNION ALL
        SELECT e.graph_id, if(a.cluster_id = b.cluster_id, -1, 1) FROM edges e
        JOIN suite_solutions a ON a.graph_id = e.graph_id AND a.id = src
        JOIN suite_solutions b ON b.graph_id = e.graph_id AND b.id = dst)
    SELECT graph_id, status, if(status = 'ok', coalesce(sum(term), 0)::BIGINT, NULL) AS disagreements
    FROM statuses LEFT JOIN terms USING (graph_id) GROUP BY graph_id, status"""

COMPARE_SOLUTIONS_SQL = f"""
    WITH {PARSED_SOLUTIONS_CTE},
    once AS (
        SELECT * FROM solutions WHERE id IS NOT NULL AND cluster_id IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY file_name, id) = 1),
    mates AS (
        SELECT a.file_name AS file_a, b.file_name AS file_b,
               count(*) OVER (PARTITION BY file_a, file_b, a.cluster_id, b.cluster_id) - 1 AS in_both,
               count(*) OVER (PARTITION BY file_a, file_b, a.cluster_id) - 1 AS in_a,
               count(*) OVER (PARTITION BY file_a, file_b, b.cluster_id) - 1 AS in_b
        FROM once a JOIN once b ON a.id = b.id AND a.file_name < b.file_name)
    SELECT file_a, file_b, count(*) AS n_common, (sum(in_both) // 2)::BIGINT AS together_both,
           (sum(in_a - in_both) // 2)::BIGINT AS only_a, (sum(in_b - in_both) // 2)::BIGINT AS only_b,
           coalesce(together_both / nullif(together_both + only_a + only_b, 0), 1) AS similarity
    FROM mates GROUP BY file_a, file_b"""
