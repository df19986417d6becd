"""Incrementally scan every version of every file for credentials, without rescanning identical content.

Uses only built-in Spark functions.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    flatten,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_like,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from kinfold.llm.columns import null_to_empty
from kinfold.llm.rows import broadcast_if_few_entries
from kinfold.plans.joins import join_skewed
from kinfold.plans.snapshots import Snapshot, snapshot
from kinfold.sources.commits import CommitLog

_SCHEMAS = {
    "scanned": "blob string, rule_versions array<string>",
    "findings": "blob string, rule_version string, start bigint, end bigint",
}


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of a Java regex.

    The pattern must never produce an empty match. A match is dropped if its capture `group` has fewer than
    `min_length` characters. The reported span covers the whole match.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever any field of the rule changes."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with documented formats that can be detected regardless of context.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
)


class SecretLedger:
    """A directory that tracks which blobs were scanned with which rule versions, along with the findings.

    A blob is a text, content-addressed by its SHA-256. The ledger stores only hashes and spans, never secrets.
    Each scan is committed atomically. Only one job may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(spark, path)

    def scanned(self) -> DataFrame:
        """Return one (blob, rule_versions) row for each time a blob was scanned."""
        return self._table("scanned")

    def scan(
        self,
        versions: DataFrame,
        rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    ) -> DataFrame:
        """Scan `versions` for secrets and return its rows with `text` replaced by `blob` and `findings`.

        The other columns, such as path and commit, identify where the text occurs. `findings` is an array of
        (kind, start, end), sorted by start and then by the order of `rules`. Offsets are in code points and
        end-exclusive. A null text is treated as the empty blob, which has no findings. Duplicate rows are preserved.

        Only (blob, rule version) pairs missing from the ledger are scanned. A new commit therefore scans only its
        new blobs, and a changed rule triggers one pass of that rule alone.
        """
        rules = list(dict.fromkeys(rules))
        if not rules:
            raise ValueError("at least one rule is needed")
        hashed = versions.drop("findings").withColumn(
            "blob", sha2(null_to_empty("text"), 256)
        )
        occurrences = snapshot(hashed.drop("text")).df

        scanned_segment, pending = self._log.stage(self._unseen(occurrences, rules))
        if pending.rows:
            findings_segment, _ = self._log.stage(
                _find_secrets(_select_pending_texts(hashed, pending), rules)
            )
            self._log.append(
                {
                    "scanned": [*self._segments("scanned"), scanned_segment],
                    "findings": [*self._segments("findings"), findings_segment],
                }
            )
        else:
            self._log.abandon(scanned_segment)

        joined = join_skewed(occurrences, self._findings_by_blob(rules), "blob", "left")
        return joined.withColumn("findings", coalesce("findings", array()))

    def _segments(self, table: str) -> list[str]:
        return self._log[-1][table] if self._log else []

    def _table(self, table: str) -> DataFrame:
        return self._log.read(self._segments(table), _SCHEMAS[table])

    def _unseen(self, occurrences: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        scanned = (
            self.scanned()
            .groupBy("blob")
            .agg(flatten(collect_list("rule_versions")).alias("done"))
        )
        missing_versions = array_except(
            lit([rule.version for rule in rules]), coalesce("done", array())
        )
        blobs = occurrences.select("blob").distinct().join(scanned, "blob", "left")
        return blobs.select("blob", missing_versions.alias("rule_versions")).filter(
            "size(rule_versions) > 0"
        )

    def _findings_by_blob(self, rules: Sequence[SecretRule]) -> DataFrame:
        rule_no = array_position(
            lit([rule.version for rule in rules]), col("rule_version")
        ).cast("int")
        current_findings = (
            self._table("findings").withColumn("rule_no", rule_no).filter("rule_no > 0")
        )
        kinds = lit([rule.kind for rule in rules])

        def to_finding(span: Column) -> Column:
            kind = element_at(kinds, span.rule_no)
            return struct(
                kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
            )

        sorted_spans = sort_array(collect_list(struct("start", "rule_no", "end")))
        return current_findings.groupBy("blob").agg(
            transform(sorted_spans, to_finding).alias("findings")
        )


def _select_pending_texts(hashed: DataFrame, pending: Snapshot) -> DataFrame:
    """Return one text per pending blob. Duplicates are dropped pre-shuffle, as are scanned blobs if few are new."""
    texts = hashed.select("blob", "text")
    pending_blobs = pending.df.select("blob")
    if (
        broadcast_blobs := broadcast_if_few_entries(pending_blobs, pending.rows)
    ) is not pending_blobs:
        texts = texts.join(broadcast_blobs, "blob", "left_semi")
    return texts.dropDuplicates(["blob"]).join(pending.df, "blob")


def _find_secrets(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan (blob, text, rule_versions) rows and return one (blob, rule_version, start, end) row per finding.

    Spark has no function that returns the offsets of all regex matches, so they are computed as a running sum
    of the lengths of the matches and the gaps between them.
    """
    hits = blobs.select(
        "blob", inline(array_compact(array(*map(_match_lengths, rules))))
    )
    matches = hits.select(
        "blob",
        "rule_version",
        "min_length",
        posexplode("lengths").alias("match_no", "length"),
    )
    running_window = Window.partitionBy("blob", "rule_version").orderBy("match_no")
    with_offsets = matches.withColumn(
        "end", expr("sum(length.gap + length.match)").over(running_window)
    )
    valid_matches = with_offsets.filter("length.secret >= min_length")
    return valid_matches.selectExpr(
        "blob", "rule_version", "end - length.match AS start", "end"
    )


def _match_lengths(rule: SecretRule) -> Column:
    """Return a rule's match lengths in `text`, or null if there are none or the rule is not pending for the blob."""
    pattern = lit(rule.pattern)
    parts = {
        "gap": split("text", pattern),
        "match": regexp_extract_all("text", pattern, 0),
        "secret": regexp_extract_all("text", pattern, rule.group),
    }
    lengths = arrays_zip(
        *(transform(texts, length).alias(name) for name, texts in parts.items())
    )
    result = struct(
        lit(rule.version).alias("rule_version"),
        lit(rule.min_length).alias("min_length"),
        lengths.alias("lengths"),
    )
    return when(
        array_contains("rule_versions", rule.version) & regexp_like("text", pattern),
        result,
    )
