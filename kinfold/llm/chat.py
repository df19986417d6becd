r"""Format conversations as ChatML training text, using only built-in Spark functions.

A turn is `<|im_start|>`, the role, a newline, the text, `<|im_end|>` and a newline. To prevent a message from
injecting a turn, a backslash is inserted after each `<` that is followed by `|` or by a backslash, and a newline
in a role is escaped as `<\n`. Nothing else is modified, and the escaping is reversible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    decode,
    encode,
    expr,
    length,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from kinfold.llm.columns import let
from kinfold.llm.reply_trees import select_best_branches, build_linear_branches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_BRANCH_COLUMNS = ["tree_id", "rank", "leaf_id", "score"]
_UTF32_BOM = "\ufeff".encode("utf-32-be")


def format_reply_trees(
    messages: DataFrame,
    max_branches: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Return one conversation per selected branch, as rows of (tree_id, rank, leaf_id, score, text, loss_spans).

    `loss_spans` lists the (start, end) offsets of messages from `loss_roles`, in code points with an exclusive
    end. An empty message has an empty span. See `select_best_branches` for branch selection and the handling of
    nulls, duplicates and broken links. Other columns are ignored, and empty input returns no rows.
    """
    return _format_branches(select_best_branches(messages, max_branches), loss_roles)


def format_conversations(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) like `format_reply_trees`, ordered by `build_linear_branches`."""
    return _format_branches(build_linear_branches(turns), loss_roles)


def escape(text: Column) -> Column:
    """Escape the text so that it contains no `<|`, the prefix of all special tokens."""
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", r"<\|")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return _replace(text, "<\\", "<")


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the original (role, text) of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, "\n", 1)
        body = substr(
            turn, length(header) + 2, length(turn) - length(header) - 1 - len(TURN_END)
        )
        return struct(
            unescape(_replace(header, r"<\n", "\n")).alias("role"),
            unescape(body).alias("text"),
        )

    return transform(
        array_remove(split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def extract_loss_texts(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_span(utf32: Column, span: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        with_bom = concat(
            lit(_UTF32_BOM),
            substr(utf32, 4 * span.start + 1, 4 * (span.end - span.start)),
        )
        return unescape(decode(with_bom, "UTF-32"))

    # UTF-32 is fixed-width, so a span can be sliced without scanning the preceding text.
    return let(
        encode(formatted, "UTF-32"),
        lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
    )


def _format_branches(branches: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    header = concat(
        lit(TURN_START), _replace(escape(col("role")), "\n", r"<\n"), lit("\n")
    )
    turns = branches.withColumns({"head": header, "body": escape(col("text"))})
    running_window = Window.partitionBy("tree_id", "rank").orderBy("position")
    turn_end = F.sum(length("head") + length("body") + len(TURN_END)).over(
        running_window
    )
    with_offsets = turns.withColumn("end", turn_end - len(TURN_END))

    span = when(
        col("role").isin(*loss_roles), expr("struct(end - length(body) AS start, end)")
    )
    turn = struct("position", concat("head", "body", lit(TURN_END)).alias("text"))
    return with_offsets.groupBy(*_BRANCH_COLUMNS).agg(
        array_join(sort_array(collect_list(turn)).text, "").alias("text"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))
