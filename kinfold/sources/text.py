"""Read and write edge lists and clusterings as text files with one `number,number` line per row.

A path may be a file, a directory or a glob. A large file may also be stored as part files in a partition
directory named `file_name=<name>`, for parallel reads and writes; `unpack_lines` produces that layout.
Readers strip a byte order mark (BOM) at the start of a file, and any line may be the first in its part file.
In that layout, a line that starts with zero or more spaces and a BOM is therefore escaped with one extra space.
"""

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    expr,
    regexp_replace,
    translate,
    url_encode,
    when,
)

from kinfold.errors import BadLineError
from kinfold.folders import Folder
from kinfold.functions.parsing import parse_integer_pair, is_blank, is_integer_pair
from kinfold.operators.edges import canonical_edges
from kinfold.plans.joins import join_skewed
from kinfold.plans.snapshots import Snapshot, snapshot
from kinfold.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

# Only a line feed terminates a line. A preceding carriage return is treated as ordinary whitespace.
LINE_END = "\n"
FILE_PARTS_SCHEMA = "value string, file_name string"
QUARANTINE_KEY = ("file_name", "line")
BAD_LINE_ACTIONS = ("quarantine", "fail")

# Size of the line number range that `unpack_lines` assigns to one task.
_LINES_PER_PART = 1_000_000
# Maximum number of rejected files to log. The quarantine table has the full list.
_MAX_LOGGED_REJECTIONS = 100


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of (file_name, line)."""
    text_df = spark.read.text(str(path), lineSep=LINE_END)
    if dict(text_df.dtypes).get("file_name", "string") != "string":
        # Partition type inference reads the file name 007 as the number 7. An explicit schema costs a second listing.
        text_df = spark.read.schema(FILE_PARTS_SCHEMA).text(str(path), lineSep=LINE_END)
    return to_lines_with_file_name(text_df)


def to_lines_with_file_name(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming scan of text files to rows of (file_name, line)."""
    if "file_name" in text_df.columns:
        encoded_name = "coalesce(file_name, '')"
        line = _replace_line_prefix("value", " ", "")
    else:
        encoded_name = "replace(_metadata.file_name, '+', '%2B')"
        line = col("value")
    return text_df.select(
        expr(f"url_decode({encoded_name}) AS file_name"), line.alias("line")
    )


def unpack_lines(lines: DataFrame, path: str) -> None:
    """Append rows of (file_name, line_no, line) to `path` as text files partitioned by file name."""
    escaped_line = _replace_line_prefix("line", "", " ")
    partitioned = (
        lines.select(
            escaped_line.alias("value"),
            url_encode("file_name").alias("file_name"),
            "line_no",
        )
        .repartition("file_name", expr(f"line_no div {_LINES_PER_PART}"))
        .sortWithinPartitions("file_name", "line_no")
        .drop("line_no")
    )
    partitioned.write.mode("append").partitionBy("file_name").text(
        str(path), lineSep=LINE_END
    )


def parse_lines(
    lines: DataFrame, first_col: str, second_col: str, sep: str = ","
) -> DataFrame:
    """Parse each line into the integer columns `first_col` and `second_col`, and add an `is_valid` flag."""
    parsed = lines.withColumns(
        dict(zip((first_col, second_col), parse_integer_pair("line", sep), strict=True))
    )
    return parsed.withColumn(
        "is_valid", expr(f"{first_col} IS NOT NULL AND {second_col} IS NOT NULL")
    )


def classify_edge_lines(
    lines: DataFrame, sep: str = ",", skip_unseparated: bool = True
) -> Snapshot:
    """Parse edge lines into a snapshot with (src, dst) for valid lines and (file_name, line) for bad ones.

    Lines without the separator, such as blank lines and most comments, are skipped rather than treated as bad,
    unless `skip_unseparated` is false. The measure "bad" holds the number of bad lines.
    """
    if skip_unseparated:
        lines = lines.filter(col("line").contains(sep))
    parsed = parse_lines(lines, "src", "dst", sep).selectExpr(
        "src",
        "dst",
        "if(is_valid, NULL, file_name) AS file_name",
        "if(is_valid, NULL, line) AS line",
    )
    return snapshot(parsed, bad=count("line"))


def get_valid_edges(classified: Snapshot) -> DataFrame:
    """Return the valid edges from the result of `classify_edge_lines`."""
    return classified.df.filter("line IS NULL").select("src", "dst")


def bad_lines(classified: Snapshot) -> DataFrame:
    """Return the bad lines from the result of `classify_edge_lines` as rows of (file_name, line, occurrences)."""
    invalid_df = classified.df.filter("line IS NOT NULL")
    return invalid_df.groupBy(*QUARANTINE_KEY).agg(expr("count(*) AS occurrences"))


def default_quarantine_path(spark: SparkSession, path: str, purpose: str) -> str:
    """Return a persistent location in the session's warehouse, derived deterministically from `path` and `purpose`."""
    path_hash = hashlib.sha256(Folder(spark, path).uri().encode()).hexdigest()[:16]
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/kinfold-quarantine/{purpose}-{path_hash}"


def read_edges(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    on_bad_line: str = "quarantine",
    quarantine_path: str | None = None,
    skip_unseparated: bool = True,
) -> DataFrame:
    """Load edge-list files as rows of (src, dst), without canonicalizing or deduplicating them.

    Lines without the separator are skipped by default. Other bad lines are written, with their file name, to
    the table at `quarantine_path` (by default `default_quarantine_path`), whose location is logged. With
    `on_bad_line="fail"`, a bad line raises `BadLineError` instead.
    """
    _validate_bad_line_action(on_bad_line)
    classified = classify_edge_lines(read_lines(spark, path), sep, skip_unseparated)
    if classified.measures["bad"]:
        if on_bad_line == "fail":
            raise _build_bad_line_error(classified)
        quarantine_path = quarantine_path or default_quarantine_path(
            spark, path, "bad-lines"
        )
        quarantine = KeyedTable(spark, quarantine_path, QUARANTINE_KEY)
        quarantine.upsert(bad_lines(classified))
        log.warning(
            "%d bad lines were quarantined in %s",
            classified.measures["bad"],
            quarantine.path,
        )
    return get_valid_edges(classified)


def read_edges_strict(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    on_bad_line: str = "quarantine",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Load the edge-list files that have no bad lines, as rows of (file_name, src, dst) with src <= dst.

    Blank lines, comments and headers all count as bad. A file with any bad line is rejected entirely and reported,
    with a sample line, in the log and in the table at `quarantine_path`, which always reflects the latest load.
    With `on_bad_line="fail"`, a bad line raises `BadLineError` instead.
    """
    parsed = parse_lines(read_lines(spark, path), "src", "dst", sep)
    return canonical_edges(
        _exclude_rejected_files(parsed, path, on_bad_line, quarantine_path)
    )


def read_assignment(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    on_bad_line: str = "quarantine",
    quarantine_path: str | None = None,
) -> DataFrame:
    """Load `vertex,cluster` files as rows of (file_name, id, cluster_id), keeping duplicate vertices.

    Files with a bad line are handled as in `read_edges_strict`.
    """
    parsed = parse_lines(read_lines(spark, path), "id", "cluster_id", sep)
    return _exclude_rejected_files(parsed, path, on_bad_line, quarantine_path)


def write_assignment(
    assignment: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite"
) -> None:
    """Export a clustering as headerless `id,cluster_id` CSV, overwriting any previous export by default.

    Use `single_file` for tools that cannot read a directory of part files. The write then runs in a single task.
    """
    output_df = assignment.select("id", "cluster_id")
    (output_df.repartition(1) if single_file else output_df).write.mode(mode).csv(
        str(path)
    )


def edge_file_audit(lines: DataFrame, sep: str = ",") -> DataFrame:
    """Count the lines per file that a load would accept, skip or reject, given rows of (file_name, line_no, line).

    Each line gets the first matching category: valid, malformed (contains the separator), blank, tabbed
    (valid if its tabs were separators), or other. A tab-delimited file would silently load as empty.
    """
    category = (
        when(is_integer_pair("line", sep), "valid")
        .when(col("line").contains(sep), "malformed")
        .when(is_blank("line"), "blank")
        .when(is_integer_pair(translate("line", "\t", sep), sep), "tabbed")
        .otherwise("other")
    )
    categories = ("valid", "malformed", "blank", "tabbed", "other")
    return (
        lines.withColumn("kind", category)
        .groupBy("file_name")
        .agg(
            expr("count(*) AS n_lines"),
            *(expr(f"count_if(kind = '{name}') AS n_{name}") for name in categories),
            expr("min(if(kind = 'malformed', line_no, NULL)) AS first_malformed"),
        )
    )


def _replace_line_prefix(line_col: str, old_prefix: str, new_prefix: str) -> Column:
    """Replace `old_prefix` with `new_prefix` in lines that have only spaces before a byte order mark."""
    replaced = regexp_replace(
        line_col, f"^{old_prefix}( *\N{BYTE ORDER MARK})", f"{new_prefix}$1"
    )
    # Very few lines contain a BOM, and a substring check is much cheaper than a regex that does not match.
    return when(col(line_col).contains("\N{BYTE ORDER MARK}"), replaced).otherwise(
        col(line_col)
    )


def _exclude_rejected_files(
    parsed: DataFrame, path: str, on_bad_line: str, quarantine_path: str | None
) -> DataFrame:
    _validate_bad_line_action(on_bad_line)
    spark = parsed.sparkSession
    classified_df = parsed.withColumn("line", expr("if(is_valid, NULL, line)")).drop(
        "is_valid"
    )
    classified = snapshot(classified_df, bad=count("line"))
    if classified.measures["bad"] and on_bad_line == "fail":
        raise _build_bad_line_error(classified)

    rejected = KeyedTable(
        spark,
        quarantine_path or default_quarantine_path(spark, path, "bad-files"),
        ["file_name"],
    )
    if classified.measures["bad"] or not rejected.is_empty:
        by_file = classified.df.filter("line IS NOT NULL").groupBy("file_name")
        rejected.replace(
            by_file.agg(expr("min(line) AS line"), expr("count(*) AS bad_lines"))
        )
    if rejected.is_empty:
        return classified.df.drop("line")
    for row in rejected.read().take(_MAX_LOGGED_REJECTIONS):
        log.warning(
            "rejected %s: %d bad lines, such as %.200r",
            row.file_name,
            row.bad_lines,
            row.line,
        )
    log.warning("the rejected files are listed in %s", rejected.path)
    return join_skewed(
        classified.df.drop("line"), rejected.read(), "file_name", "left_anti"
    )


def _validate_bad_line_action(on_bad_line: str) -> None:
    if on_bad_line not in BAD_LINE_ACTIONS:
        raise ValueError(
            f"on_bad_line must be one of {BAD_LINE_ACTIONS}, got {on_bad_line!r}"
        )


def _build_bad_line_error(lines: Snapshot) -> BadLineError:
    example = lines.df.filter("line IS NOT NULL").first()
    lines.discard()
    return BadLineError(
        f"{lines.measures['bad']} bad lines, such as {example.line[:200]!r} in {example.file_name}"
    )
