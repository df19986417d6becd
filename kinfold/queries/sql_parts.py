"""Common table expressions (CTEs) shared by the queries' SQL statements."""

SOCIAL_ROWS_CTE = "listed AS (SELECT src, dst FROM social_edges WHERE src IS NOT NULL AND dst IS NOT NULL)"

# The simple graph's vertices, deduplicated edges and adjacency rows. Requires `listed`.
GRAPH_CTES = """
    nodes AS (SELECT src AS id FROM listed UNION SELECT dst FROM listed),
    edges AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM listed WHERE src <> dst),
    contacts AS (SELECT src AS id, dst AS nbr FROM edges UNION ALL SELECT dst, src FROM edges)"""

SOCIAL_GRAPH_CTES = f"{SOCIAL_ROWS_CTE}, {GRAPH_CTES}"

# The social graph restricted to vertices in `stored_clusters`, with their cluster IDs and the cluster sizes.
STORED_GRAPH_CTES = f"""{SOCIAL_GRAPH_CTES},
    sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM stored_clusters GROUP BY ALL),
    labeled AS (
        SELECT c.id, c.nbr, a.cluster_id AS own, b.cluster_id AS other
        FROM contacts c JOIN stored_clusters a ON a.id = c.id JOIN stored_clusters b ON b.id = c.nbr)"""


def build_seeded_priority_sql(id_col: str, seed: int = 42) -> str:
    """Build a SQL expression that hashes the seed and vertex ID into a priority."""
    return f"CAST('0x' || substr(md5('{seed}:' || {id_col}), 1, 15) AS BIGINT)"


def field(line_col: str, position: int) -> str:
    """Build a SQL expression that parses the comma-separated field at 1-based `position` as BIGINT, or NULL if invalid."""
    pattern = r"^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$"
    return f"TRY_CAST(regexp_extract(split_part({line_col}, ',', {position}), '{pattern}', 1) AS BIGINT)"


PARSED_EDGES_CTES = f"""
    parsed AS (SELECT *, {field("line", 1)} AS src, {field("line", 2)} AS dst FROM edge_lines),
    listed AS (SELECT src, dst FROM parsed WHERE src IS NOT NULL AND dst IS NOT NULL)"""

PARSED_SOLUTIONS_CTE = f"""
    solutions AS (SELECT file_name, {field("line", 1)} AS id, {field("line", 2)} AS cluster_id FROM solution_lines)"""

# The latest valid change for each vertex pair.
LATEST_CHANGES_CTES = """
    counting AS (
        SELECT DISTINCT change_id, changed_at, kind, least(src, dst) AS src, greatest(src, dst) AS dst
        FROM edge_changes WHERE kind IN ('add', 'remove') AND src <> dst),
    decided AS (
        SELECT * FROM counting
        QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)"""

# The edges after applying the latest changes. Requires `edges` and `decided`.
CHANGED_EDGES_CTE = """
    changed AS (
        SELECT src, dst, change_id AS last_change_id FROM edges FULL JOIN decided USING (src, dst)
        WHERE kind IS DISTINCT FROM 'remove')"""

# Each vertex in `stored_clusters` with its cluster ID before and after applying its latest move request.
MOVE_REQUEST_CTES = """
    wishes AS (
        SELECT id, to_cluster FROM move_requests WHERE to_cluster IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, request_id DESC) = 1),
    requested AS (
        SELECT id, cluster_id AS old_label, coalesce(to_cluster, cluster_id) AS new_label
        FROM stored_clusters LEFT JOIN wishes USING (id))"""

# Vertices ranked by their hashed priority for seed 42. Requires `nodes`.
SEEDED_ORDER_CTE = f"ranked AS (SELECT id, row_number() OVER (ORDER BY {build_seeded_priority_sql('id')}, id) AS place FROM nodes)"

# Vertices ranked by the priorities in `vertex_draws`. Requires `nodes`.
SUPPLIED_ORDER_CTES = """
    drawn AS (
        SELECT id, coalesce(d.priority, 1.7976931348623157e308) AS priority, d.priority IS NULL AS defaulted
        FROM nodes LEFT JOIN (SELECT * FROM vertex_draws WHERE NOT isnan(priority)) d USING (id)),
    ranked AS (SELECT id, row_number() OVER (ORDER BY priority, id) AS place FROM drawn)"""

# Plain pivot clustering. Requires `ranked` and `contacts`, and must be used in a WITH RECURSIVE clause.
PIVOT_ROUNDS_CTES = """
    rounds AS (
        SELECT id, place, NULL::BIGINT AS cluster_id, 0::BIGINT AS round_no FROM ranked
        UNION ALL (
            WITH live AS (SELECT * FROM rounds WHERE cluster_id IS NULL),
            earlier AS (
                SELECT a.id, b.id AS nbr, b.place
                FROM contacts c JOIN live a ON a.id = c.id JOIN live b ON b.id = c.nbr WHERE b.place < a.place),
            taken AS (
                SELECT id, arg_min(nbr, place) FILTER (nbr NOT IN (SELECT id FROM earlier)) AS taker
                FROM earlier GROUP BY id)
            SELECT live.id, place, if(taken.id IS NULL, live.id, taker), round_no + 1
            FROM live LEFT JOIN taken ON taken.id = live.id)),
    clustered AS (SELECT id, cluster_id, round_no FROM rounds WHERE cluster_id IS NOT NULL)"""
