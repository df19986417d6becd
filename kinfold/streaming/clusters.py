"""Streaming jobs that monitor the cost, staleness and cluster sizes of a stored clustering.

On its first run, each job copies the clustering to the table `<state_path>/watched`, which its micro-batches
use for vertex lookups. Use a different state path to monitor a different clustering.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr
from pyspark.sql.streaming import StreamingQuery

from kinfold.jobs.maintenance import ClusterStore, EdgeStore
from kinfold.operators.changes import filter_valid_changes
from kinfold.operators.edges import labeled_edges, vertices
from kinfold.operators.labels import cluster_sizes
from kinfold.operators.scoring import cluster_scores, compute_edge_contributions
from kinfold.plans.snapshots import snapshot
from kinfold.sources.keyed_table import KeyedTable
from kinfold.streaming.runner import start_foreach_batch

_SECONDS_PER_DAY = 24 * 60 * 60
_DAILY_COUNTS_SCHEMA = (
    "change_date date, kind string, n_inside bigint, n_cut bigint, n_unassigned bigint"
)


def stream_disagreements(
    changes: DataFrame,
    edges: DataFrame,
    assignment: DataFrame,
    state_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the table `<state_path>/scores` of (cluster_id, inside, missing, cut) as `edges` change.

    The full graph is scored once. Each batch then updates only the clusters of the edges it adds or removes.
    """
    spark = changes.sparkSession
    tracked_assignment = _init_tracked_assignment(assignment, state_path)
    store = EdgeStore(spark, state_path)
    store.start_from(edges)
    initial_scores = cluster_scores(store.graph(), tracked_assignment.read()).drop(
        "cluster_size"
    )
    KeyedTable(spark, f"{state_path}/scores", ["cluster_id"]).create_if_absent(
        initial_scores
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def update_scores(edge_updates: DataFrame) -> None:
            changed_edges = snapshot(
                edge_updates.filter("gain <> 0"), sources=approx_count_distinct("src")
            )
            labels = _read_tracked_assignment(
                vertices(changed_edges.df),
                state_path,
                changed_edges.measures["sources"],
            )
            contributions = compute_edge_contributions(
                labeled_edges(changed_edges.df, labels, "inner"), weight="gain"
            )
            deltas = contributions.selectExpr(
                "cluster_id", "inside", "-inside AS missing", "cut"
            )
            KeyedTable(batch.sparkSession, f"{state_path}/scores").add(deltas, batch_id)

        EdgeStore(batch.sparkSession, state_path).merge(batch, update_scores)

    return start_foreach_batch(changes, process_batch, state_path, every)


def stream_daily_cut_share(
    changes: DataFrame, assignment: DataFrame, state_path: str, every: str | None = None
) -> StreamingQuery:
    """Count intra-cluster, inter-cluster and unassigned changes per UTC day and kind; see `daily_cut_share`.

    Redelivered changes are deduplicated, and a late change updates the counts for its event date.
    """
    _init_tracked_assignment(assignment, state_path)
    KeyedTable(
        changes.sparkSession, f"{state_path}/days", ["change_date", "kind"]
    ).declare(_DAILY_COUNTS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        seen_ids = KeyedTable(batch.sparkSession, f"{state_path}/seen", ["change_id"])
        new_changes = snapshot(
            filter_valid_changes(batch).distinct(), first_id=F.min("change_id")
        )
        if new_changes.rows and not seen_ids.is_empty:
            # Ids increase in arrival order, so this filter lets the scan skip nearly all of the history.
            recent_ids = seen_ids.read(new_changes.df).filter(
                col("change_id") >= new_changes.measures["first_id"]
            )
            new_changes = snapshot(
                new_changes.df.join(recent_ids, "change_id", "left_anti")
            )
        counts = labeled_edges(
            new_changes.df,
            _read_tracked_assignment(vertices(new_changes.df), state_path),
        ).selectExpr(
            f"date_from_unix_date(int(floor(unix_seconds(changed_at) / {_SECONDS_PER_DAY}))) AS change_date",
            "kind",
            "bigint(src_cluster = dst_cluster) AS n_inside",
            "bigint(src_cluster <> dst_cluster) AS n_cut",
            "bigint(src_cluster IS NULL OR dst_cluster IS NULL) AS n_unassigned",
        )
        KeyedTable(batch.sparkSession, f"{state_path}/days").add(counts, batch_id)
        seen_ids.upsert(new_changes.df.select("change_id"))

    return start_foreach_batch(changes, process_batch, state_path, every)


def daily_cut_share(spark: SparkSession, state_path: str) -> DataFrame:
    """Read the counts from `stream_daily_cut_share`. A rising `cut_share` means the clustering is going stale."""
    daily_counts = KeyedTable(spark, f"{state_path}/days").read()
    return daily_counts.withColumn(
        "cut_share", expr("try_divide(n_cut, n_inside + n_cut)")
    )


def stream_cluster_sizes(
    requests: DataFrame,
    assignment: DataFrame,
    state_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Apply move requests to a copy of `assignment`, stored as a `ClusterStore` at `state_path`.

    The table `<state_path>/sizes` holds each `cluster_size` and the number of members `gained` and `lost`
    relative to `assignment`. Read it with `current_cluster_sizes`.
    """
    spark = requests.sparkSession
    _init_tracked_assignment(assignment, state_path)
    ClusterStore(spark, state_path).start_from(assignment)
    initial_sizes = cluster_sizes(assignment).selectExpr(
        "*", "0L AS gained", "0L AS lost"
    )
    KeyedTable(spark, f"{state_path}/sizes", ["cluster_id"]).create_if_absent(
        initial_sizes
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def update_sizes(moves: DataFrame) -> None:
            size_changes = moves.join(
                _read_tracked_assignment(moves, state_path).selectExpr(
                    "id", "cluster_id AS origin"
                ),
                "id",
            ).selectExpr(
                "origin",
                "stack(2, from_cluster, -1L, to_cluster, 1L) AS (cluster_id, change)",
            )
            deltas = size_changes.selectExpr(
                "cluster_id",
                "change AS cluster_size",
                "if(cluster_id = origin, 0L, change) AS gained",
                "if(cluster_id = origin, -change, 0L) AS lost",
            )
            KeyedTable(batch.sparkSession, f"{state_path}/sizes").add(deltas, batch_id)

        ClusterStore(batch.sparkSession, state_path).apply_requests(batch, update_sizes)

    return start_foreach_batch(requests, process_batch, state_path, every)


def current_cluster_sizes(spark: SparkSession, state_path: str) -> DataFrame:
    """Read the sizes from `stream_cluster_sizes`, excluding empty clusters that had no original members."""
    return (
        KeyedTable(spark, f"{state_path}/sizes")
        .read()
        .filter("cluster_size > 0 OR lost > 0")
    )


def _init_tracked_assignment(assignment: DataFrame, state_path: str) -> KeyedTable:
    tracked_assignment = KeyedTable(
        assignment.sparkSession, f"{state_path}/watched", ["id"]
    )
    tracked_assignment.create_if_absent(assignment.select("id", "cluster_id"))
    return tracked_assignment


def _read_tracked_assignment(
    ids: DataFrame, state_path: str, n_ids: int = 0
) -> DataFrame:
    return snapshot(
        KeyedTable(ids.sparkSession, f"{state_path}/watched").read(ids, n_ids)
    ).df
