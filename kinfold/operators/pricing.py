"""Compute the cost change of moving each vertex, either for the whole graph or incrementally after a few moves.

The `strain` of a vertex in a cluster is the number of other members minus twice its neighbours among them. It
differs from the vertex's disagreements there only by its degree, so the `delta` of moving just that vertex is its
strain in the target cluster minus its strain in its current cluster (`is_home`). A vertex's candidate clusters
(`options`) are its current cluster and the clusters of its neighbours.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from kinfold.operators.edges import adjacency
from kinfold.plans.buckets import BucketedTable
from kinfold.plans.joins import broadcast_if_small, join_skewed, union_by_name
from kinfold.plans.snapshots import Snapshot, snapshot

# Up to this many adjacency rows, scheduling overhead outweighs the compute time of a step.
SMALL_GRAPH_CONTACTS = 500_000
# In larger graphs, adjacency lists are split into chunks of at most about this length, so a hub spans many rows.
NEIGHBORS_PER_ROW = 1024
# A single task counts the links to a cluster whose members have up to this many adjacency rows in total.
MAX_CONTACTS_IN_TASK = 4_000_000


def build_adjacency_with_self_loops(
    edges: DataFrame, assignment: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return rows of (id, nbr) for both directions of each edge, plus a self-loop for each vertex's membership."""
    return adjacency(edges, by).union(assignment.selectExpr(*by, "id", "id AS nbr"))


def aggregate_candidate_clusters(
    contacts: DataFrame, by: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate adjacency rows into rows of (id, cluster_id, links, is_home, strain).

    `contacts` must include the `cluster_id` and `cluster_size` of `nbr`. A vertex's `passthrough_cols` are kept
    on the row for its current cluster.
    """
    return contacts.groupBy(*by, "id", "cluster_id").agg(
        expr("count_if(id <> nbr) AS links"),
        expr("bool_or(id = nbr) AS is_home"),
        expr(
            "max(cluster_size) - int(bool_or(id = nbr)) - 2 * count_if(id <> nbr) AS strain"
        ),
        *(
            expr(f"max(if(id = nbr, {name}, NULL)) AS {name}")
            for name in passthrough_cols
        ),
    )


def compute_vertex_costs(
    options: DataFrame, by: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each assigned vertex's best cluster and current disagreements. Ties go to its current cluster."""
    vertex_costs = options.groupBy(*by, "id").agg(
        expr("max(if(is_home, cluster_id, NULL)) AS from_cluster"),
        expr("max(if(is_home, strain, NULL)) AS at_home"),
        expr("min(struct(strain, NOT is_home, cluster_id)) AS best"),
        expr("sum(links) AS degree"),
        *(expr(f"max({name}) AS {name}") for name in passthrough_cols),
    )
    return vertex_costs.filter("at_home IS NOT NULL").selectExpr(
        *by,
        "id",
        "from_cluster",
        "best.cluster_id AS to_cluster",
        "best.strain AS least_strain",
        "best.strain - at_home AS delta",
        "at_home + degree AS disagreements",
        *passthrough_cols,
    )


class LabelSubscribers:
    """Adjacency lists of the vertices that need each vertex's label: the vertex itself and its neighbours.

    With these lists, a pass over the graph shuffles one row per vertex and per candidate cluster, but none per edge.
    """

    def __init__(
        self, edges: DataFrame, n_edges: int, assignment: Snapshot, by: Sequence[str]
    ):
        self.by = tuple(by)
        self.n_contacts = 2 * n_edges + assignment.rows
        self.is_small = self.n_contacts <= SMALL_GRAPH_CONTACTS
        contacts = build_adjacency_with_self_loops(edges, assignment.df, by)
        salt = lit(0)
        if not self.is_small:
            chunk_counts = contacts.groupBy(*by, "nbr").agg(
                expr(f"ceil(count(*) / {NEIGHBORS_PER_ROW}) AS parts")
            )
            if (hubs := snapshot(chunk_counts.filter("parts > 1"))).rows:
                contacts = join_skewed(
                    contacts, broadcast_if_small(hubs.df, hubs.rows), "nbr", "left", by
                )
                salt = expr("pmod(xxhash64(id), coalesce(parts, 1))")
        adjacency_lists = contacts.groupBy(*by, "nbr", salt.alias("part")).agg(
            expr("collect_list(id) AS ids"),
            expr("count(*) AS length"),
            expr("count_if(id = nbr) AS members"),
        )
        self._lists = snapshot(adjacency_lists.drop("part"), self.n_contacts)
        if not self.is_small:
            self._bucketed = BucketedTable(
                self._lists, [*by, "nbr"], row_weight=NEIGHBORS_PER_ROW
            )
            self._lists.discard()

    def of(self, vertices: DataFrame, max_rows: int | None = None) -> DataFrame:
        """Join each row of `vertices` to that vertex's subscriber lists (`ids`), renaming `id` to `nbr`."""
        vertices = vertices.withColumnRenamed("id", "nbr")
        if self.is_small:
            return vertices.join(
                broadcast_if_small(self._lists.df, self.n_contacts), [*self.by, "nbr"]
            )
        return self._bucketed.join(vertices, max_rows)

    def options(
        self, assignment: DataFrame, passthrough_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Compute `aggregate_candidate_clusters` for all vertices.

        The lists of a typical cluster are shuffled to one task, which counts its members and each vertex's links
        to it. Those of a skewed cluster (very large, or containing a hub) are partially aggregated in place.
        """
        cluster_keys = [*self.by, "cluster_id"]
        labeled = self.of(assignment)
        skewed_lists = []
        if self.n_contacts > MAX_CONTACTS_IN_TASK:
            cluster_loads = labeled.groupBy(*cluster_keys).agg(
                expr("sum(members) AS cluster_size"), expr("sum(length) AS load")
            )
            if (
                skewed_clusters := snapshot(
                    cluster_loads.filter(f"load > {MAX_CONTACTS_IN_TASK}")
                )
            ).rows:
                sizes = broadcast_if_small(skewed_clusters.df, skewed_clusters.rows)
                skewed_lists.append(
                    join_skewed(labeled, sizes, cluster_keys, spread_by=["nbr", "ids"])
                )
                labeled = join_skewed(
                    labeled, sizes, cluster_keys, "left_anti", spread_by=["nbr", "ids"]
                )
        regular_lists = labeled.selectExpr(
            "*",
            f"sum(members) OVER (PARTITION BY {', '.join(cluster_keys)}) AS cluster_size",
        )
        exploded_dfs = (
            df.selectExpr("*", "explode(ids) AS id")
            for df in (regular_lists, *skewed_lists)
        )
        return union_by_name(
            aggregate_candidate_clusters(contacts, self.by, passthrough_cols)
            for contacts in exploded_dfs
        )


class LinkCounts:
    """Materialized candidate clusters of all vertices under one clustering, for scoring similar ones incrementally.

    `wishes` holds the `compute_vertex_costs` rows of the vertices with an improving move, and `measures` holds the
    given aggregates over all vertices.
    """

    def __init__(
        self, subscribers: LabelSubscribers, assignment: DataFrame, **measures: Column
    ):
        self._audiences, by = subscribers, subscribers.by
        options = snapshot(subscribers.options(assignment))
        costs = snapshot(compute_vertex_costs(options.df, by), **measures)
        self.measures = costs.measures
        self.wishes = snapshot(costs.df.filter("delta < 0"), costs.rows)
        min_costs = broadcast_if_small(
            costs.df.select(*by, "id", "least_strain"), costs.rows
        )
        with_min_cost = replace(
            options, df=join_skewed(options.df, min_costs, "id", by=by)
        )
        self._by_vertex = BucketedTable(options, [*by, "id"])
        self._by_cluster = BucketedTable(with_min_cost, [*by, "cluster_id"])
        options.discard()
        costs.discard()

    def reprice(self, moved: DataFrame, n_moved: int) -> DataFrame:
        """Recompute the costs of the vertices that may be affected by the moves in rows of (id, old_label, cluster_id).

        These are the moved vertices, their neighbours, the members of resized clusters, and any vertex with a
        resized cluster among its best candidates before or after the moves. The result has the columns of
        `compute_vertex_costs` plus `rise`, the change in a vertex's disagreements.
        """
        by = self._audiences.by
        membership_deltas = moved.selectExpr(
            *by, "id", "stack(2, old_label, -1L, cluster_id, 1L) AS (cluster_id, sign)"
        )
        link_deltas = self._audiences.of(membership_deltas, n_moved).selectExpr(
            "*", "explode(ids) AS id"
        )
        link_deltas = link_deltas.groupBy(*by, "id", "cluster_id").agg(
            expr("sum(if(id = nbr, 0, sign)) AS links"),
            expr("sum(if(id = nbr, sign, 0)) AS homes"),
        )
        size_deltas = membership_deltas.groupBy(*by, "cluster_id").agg(
            expr("sum(sign) AS growth")
        )
        is_affected = "is_home OR (growth <> 0 AND least(strain, strain + growth) <= least_strain)"
        resized = self._by_cluster.join(size_deltas, 2 * n_moved).filter(is_affected)
        resized = resized.selectExpr(
            *by,
            "id",
            "cluster_id",
            "strain + int(is_home) + 2 * links + growth AS new_size",
        )
        updates = snapshot(union_by_name([link_deltas, resized]))

        stored_counts = self._by_vertex.join(
            updates.df.select(*by, "id"), updates.rows, "left_semi"
        ).selectExpr(
            *by,
            "id",
            "cluster_id",
            "links",
            "bigint(is_home) AS homes",
            "strain + int(is_home) + 2 * links AS size",
            "if(is_home, strain, NULL) AS strain_before",
        )
        counts = (
            union_by_name([stored_counts, updates.df.filter("new_size IS NULL")])
            .groupBy(*by, "id", "cluster_id")
            .agg(
                expr("sum(links) AS links"),
                expr("sum(homes) > 0 AS is_home"),
                expr("max(size) AS size"),
                expr("max(strain_before) AS strain_before"),
            )
        )
        new_sizes = (
            updates.df.filter("new_size IS NOT NULL")
            .select(*by, "cluster_id", "new_size")
            .distinct()
        )
        with_sizes = join_skewed(
            counts, broadcast_if_small(new_sizes, 2 * n_moved), "cluster_id", "left", by
        )
        # A cluster that no longer contains the vertex or a neighbour is not a candidate, so it must never rank best.
        strain_expr = f"if(is_home OR links > 0, coalesce(new_size, size) - int(is_home) - 2 * links, {2**63 - 1})"
        costs = compute_vertex_costs(
            with_sizes.withColumn("strain", expr(strain_expr)), by, ["strain_before"]
        )
        return costs.withColumn("rise", expr("least_strain - delta - strain_before"))

    def discard(self) -> None:
        """Release the storage used by the materialized tables."""
        for table in (self.wishes, self._by_vertex, self._by_cluster):
            table.discard()
