"""Select the best conversations from reply trees using only built-in Spark functions.

A messages table has the columns tree_id, message_id, parent_id, role, text and score. Message ids are
integers or strings, scoped to their tree. A *branch* is the path from a root to a leaf (a message with no replies).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    length,
    lit,
    row_number,
    xxhash64,
)

from kinfold.llm.columns import null_to_empty
from kinfold.plans.joins import broadcast_if_small, join_skewed, union_by_name
from kinfold.plans.positions import with_position
from kinfold.plans.snapshots import Snapshot, snapshot, temporary_snapshots

# Trees up to this size have all their texts shuffled directly to the task that assembles their branches.
MAX_GATHERED_BYTES = 16 * 2**20
# Shuffle overhead per message in bytes, excluding its role and text.
_ROW_BYTES = 80

_MESSAGE = ["tree_id", "message_id"]
_CONTENT = ["tree_id", "content"]
_SCORE = "nanvl(coalesce(double(score), 0), 0)"
_ARRIVED = "above IS NULL AND NOT carried"


def select_best_branches(messages: DataFrame, max_branches: int = 1) -> DataFrame:
    """Return the messages on each tree's best branches as (tree_id, rank, leaf_id, score, position, role, text).

    Branches are ranked from 1 by mean message `score`, then by length, then by lowest leaf id.
    Positions start at 0 at the root.

    Null or NaN scores are treated as 0, and null roles or texts as empty. Messages with a null tree or message id
    are ignored. A message with a null or missing parent is a root. Messages on or below a cycle have no root and
    are dropped. Duplicate rows for a message are resolved by taking the minimum by parent, score and content hash.

    The search uses only ids and scores, and needs O(log depth) self-joins. Texts are then looked up by hash in a
    single shuffle that leaves the result partitioned by tree. Trees larger than `MAX_GATHERED_BYTES` are first
    filtered to their selected messages, with that work distributed across all tasks.
    """
    if max_branches < 1:
        raise ValueError("max_branches must be at least 1")
    valid_df = (
        _with_content_hash(messages)
        .withColumn("score", expr(_SCORE))
        .dropna(subset=_MESSAGE)
    )
    deduped = valid_df.groupBy(*_MESSAGE).agg(
        expr("min(struct(parent_id, score, content)) AS one"),
        expr("sum(n_bytes) AS n_bytes"),
    )
    return _search_branches(
        snapshot(deduped.select(*_MESSAGE, "one.*", "n_bytes")), valid_df, max_branches
    )


def build_linear_branches(turns: DataFrame) -> DataFrame:
    """Build one branch per conversation from (conv_id, turn, role, text), as `select_best_branches` would.

    Each turn replies to the previous one. Every row with a `conv_id` is a turn, including duplicates. Null turn
    numbers sort last, and ties are broken by role and text hash. A turn's message id is its global position,
    which is computed without shuffling any text or collecting a conversation into a single task.
    """
    valid_df = _with_content_hash(
        turns.selectExpr("conv_id AS tree_id", "turn", "role", "text")
    ).filter("tree_id IS NOT NULL")
    sort_exprs = [
        "tree_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "role",
        "unhex(md5(text)) AS text_md5",
    ]
    with temporary_snapshots() as keep:
        keys = snapshot(
            valid_df.selectExpr(
                *sort_exprs,
                "content",
                "n_bytes",
                "monotonically_increasing_id() AS row_no",
            )
        ).df
        # The row before a conversation's first turn is in another tree, so that turn has no parent and is the root.
        link_exprs = [
            "position AS message_id",
            "position - 1 AS parent_id",
            "0D AS score",
        ]
        links = keep(
            snapshot(
                with_position(keys, keys.columns).selectExpr(
                    "tree_id", *link_exprs, "content", "n_bytes"
                )
            )
        )
    return _search_branches(links, valid_df, max_branches=1)


def _with_content_hash(messages: DataFrame) -> DataFrame:
    """Replace null roles and texts with empty strings, and add their hash (`content`) and row size (`n_bytes`)."""
    filled = messages.withColumns(
        {name: null_to_empty(name) for name in ("role", "text")}
    )
    n_bytes = expr(f"{_ROW_BYTES}L + octet_length(role) + octet_length(text)")
    return filled.withColumns(
        {"content": xxhash64(length("role"), "role", "text"), "n_bytes": n_bytes}
    )


def _search_branches(
    links: Snapshot, hashed: DataFrame, max_branches: int
) -> DataFrame:
    """Find the best branches in `links`, one (parent_id, score, content, n_bytes) per message, then discard `links`."""
    with temporary_snapshots() as keep:
        ancestor_tables = _build_ancestor_tables(links)
        paths = _expand_ancestors(
            _select_best_leaves(ancestor_tables, max_branches), ancestor_tables
        )
        paths = keep(
            snapshot(
                paths.join(links.df.select(*_MESSAGE, "content"), _MESSAGE).drop(
                    "message_id"
                )
            )
        ).df
        tree_sizes = links.df.groupBy("tree_id").agg(expr("sum(n_bytes) AS n_bytes"))
        large_trees = keep(
            snapshot(tree_sizes.filter(col("n_bytes") > MAX_GATHERED_BYTES), links.rows)
        )
    links.discard()
    return _with_texts(paths, hashed.select(*_CONTENT, "role", "text"), large_trees)


def _with_texts(
    paths: DataFrame, contents: DataFrame, large_trees: Snapshot
) -> DataFrame:
    """Add role and text to `paths` by sorting each text before the rows that use it. A join would add a shuffle."""
    if large_trees.rows:
        trees = broadcast_if_small(large_trees.df, large_trees.rows)
        large_contents = join_skewed(
            contents, trees, "tree_id", "left_semi"
        ).dropDuplicates(_CONTENT)
        selected = large_contents.join(
            paths.select(*_CONTENT).distinct(), _CONTENT, "left_semi"
        )
        contents = join_skewed(contents, trees, "tree_id", "left_anti").unionByName(
            selected
        )
    fill_window = (
        Window.partitionBy(*_CONTENT)
        .orderBy("rank")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    combined = union_by_name([paths, contents]).repartition("tree_id")
    filled = combined.withColumns(
        {name: first(name).over(fill_window) for name in ("role", "text")}
    )
    return filled.filter("rank IS NOT NULL").select(
        "tree_id", "rank", "leaf_id", "score", "position", "role", "text"
    )


def _build_ancestor_tables(links: Snapshot) -> list[Snapshot]:
    """Build tables of (tree_id, message_id, above, length, total, carried) by pointer doubling.

    In table k, each row aggregates 2^k messages from itself toward the root, and `above` is the next ancestor.
    `above` is null once the root is reached. The row is then `carried` forward only while its tree has active rows.
    """

    def materialize(df: DataFrame, input_rows: int) -> Snapshot:
        return snapshot(
            df, input_rows, climbing=count("above"), arrived=count_if(expr(_ARRIVED))
        )

    parents = links.df.selectExpr(*_MESSAGE, "message_id AS above")
    with_parent = join_skewed(
        links.df, parents, {"parent_id": "message_id"}, "left", by=["tree_id"]
    )
    initial = with_parent.selectExpr(
        *_MESSAGE, "above", "1L AS length", "score AS total", "false AS carried"
    )
    tables = [materialize(initial, links.rows)]
    # In a forest, at least one message reaches its root in every iteration. If none does, only cycles remain.
    while (last := tables[-1]).measures["climbing"] and last.measures["arrived"]:
        active = last.df.filter("above IS NOT NULL")
        n_active = last.measures["climbing"]
        lookup = last.df.selectExpr(*_MESSAGE, "struct(above, length, total) AS next")
        joined = join_skewed(
            broadcast_if_small(active, n_active),
            lookup,
            {"above": "message_id"},
            by=["tree_id"],
        )
        sum_exprs = [
            "length + next.length AS length",
            "total + next.total AS total",
            "false AS carried",
        ]
        active_trees = broadcast_if_small(active.select("tree_id").distinct(), n_active)
        carried = join_skewed(
            last.df.filter("above IS NULL"), active_trees, "tree_id", "left_semi"
        )
        parts = [
            joined.selectExpr(*_MESSAGE, "next.above", *sum_exprs),
            carried.withColumn("carried", lit(True)),
        ]
        tables.append(materialize(union_by_name(parts), last.rows))
    return tables


def _select_best_leaves(
    ancestor_tables: list[Snapshot], max_branches: int
) -> DataFrame:
    """Return each tree's top leaves. Spark applies the rank limit map-side, so any number of leaves is safe."""
    parents = (
        ancestor_tables[0].df.selectExpr("tree_id", "above AS message_id").distinct()
    )
    rooted = union_by_name(table.df for table in ancestor_tables).filter(_ARRIVED)
    leaves = rooted.join(parents, _MESSAGE, "left_anti").withColumn(
        "score", expr("total / length")
    )
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc("score"), desc("length"), "message_id"
    )
    ranked = leaves.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= max_branches
    )
    return ranked.selectExpr(
        *_MESSAGE, "rank", "message_id AS leaf_id", "score", "length - 1 AS position"
    )


def _expand_ancestors(paths: DataFrame, ancestor_tables: list[Snapshot]) -> DataFrame:
    """Add a row for every ancestor of each leaf. Binary lifting reaches each ancestor exactly once."""
    for level, table in reversed(list(enumerate(ancestor_tables[:-1]))):
        jumps = table.df.filter("above IS NOT NULL").select(*_MESSAGE, "above")
        joined = paths.join(
            broadcast_if_small(jumps, table.measures["climbing"]), _MESSAGE, "left"
        )
        stack_expr = f"stack(2, message_id, position, above, position - {2**level}) AS (message_id, position)"
        paths = joined.selectExpr(
            "tree_id", "rank", "leaf_id", "score", stack_expr
        ).filter("message_id IS NOT NULL")
    return paths
