"""All credentials in this file are fake."""

import random
from dataclasses import replace

import pytest

from kinfold.llm.secrets import BASE_RULES, SecretLedger, SecretRule
from tests.helpers import rows, table
from tests.llm import model
from tests.llm.helpers import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    documents,
    sort_rows,
    get_executed_plan,
    with_clashing_columns,
)

HEX = "0123456789abcdef01234567"
AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


def file_history_table(*versions):
    return table(versions, "path string, commit string, text string")


def test_base_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        *'=: "😀\n',
        "abc",
        "AKIA",
        HEX,
        HEX[1:],
        AWS_ACCESS_KEY,
    ]
    docs = [
        *EDGE_CASE_DOCUMENTS,
        (20, "token=token: abcdefgh"),
        (21, "to\u212aen=abcdefgh ſecret=abcdefgh"),
        (22, f"😀 secret = '{HEX}' {AWS_ACCESS_KEY[:-1]}"),
        (23, f"{HEX} " * 20_000),
        *((100 + n, "".join(rng.choices(fragments, k=25))) for n in range(300)),
    ]
    findings_df = SecretLedger(spark, tmp_path).scan(
        with_clashing_columns(documents(docs), "blob", "findings"), BASE_RULES
    )
    assert rows(findings_df.select("doc_id", "findings")) == sort_rows(
        (n, model.find_base_secrets(text)) for n, text in docs
    )
    assert_columns_preserved(findings_df)
    assert "Python" not in get_executed_plan(findings_df)


def test_detects_well_known_secret_formats(spark, tmp_path):
    texts = {
        "private_key": "-----BEGIN EXAMPLE PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "url_login": "://someone:madeup@",
    }
    findings_df = SecretLedger(spark, tmp_path).scan(
        file_history_table(
            *((kind, "c", f"é {text} é") for kind, text in texts.items())
        )
    )
    assert dict(rows(findings_df.select("path", "findings"))) == {
        k: [(k, 2, 2 + len(text))] for k, text in texts.items()
    }


def test_incremental_scan_processes_only_new_blob_rule_pairs(
    spark, tmp_path, configure
):
    old_text = f"token = {HEX}"
    new_text = f"x {AWS_ACCESS_KEY}"
    first_batch = [("a.cfg", "c1", old_text), ("copy.cfg", "c1", old_text)]
    second_batch = [
        *first_batch,
        ("moved.cfg", "c2", old_text),
        ("a.cfg", "c2", new_text),
    ]
    rule_versions = [rule.version for rule in BASE_RULES]

    def run_scan(files, rules):
        ledger = SecretLedger(spark, tmp_path)
        already_scanned = rows(ledger.scanned())
        findings = rows(ledger.scan(file_history_table(*files), rules).drop("blob"))
        return findings, [
            row for row in rows(ledger.scanned()) if row not in already_scanned
        ]

    assert run_scan(first_batch, BASE_RULES)[1] == [
        (model.sha256(old_text), rule_versions)
    ]
    expected = sorted(
        (path, commit, model.find_base_secrets(text))
        for path, commit, text in second_batch
    )
    assert run_scan(second_batch, BASE_RULES) == (
        expected,
        [(model.sha256(new_text), rule_versions)],
    )
    n_data_dirs = len(list((tmp_path / "data").iterdir()))
    assert run_scan(second_batch, BASE_RULES) == (expected, [])
    assert len(list((tmp_path / "data").iterdir())) == n_data_dirs

    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    stricter_rule = replace(BASE_RULES[2], min_length=32)
    findings, newly_scanned = run_scan(second_batch, [*BASE_RULES[:2], stricter_rule])
    assert newly_scanned == sorted(
        (model.sha256(text), [stricter_rule.version]) for text in (old_text, new_text)
    )
    assert {span.kind for _, _, spans in findings for span in spans} == {
        "assign",
        "access",
    }


def test_crashed_scan_is_not_committed(spark, tmp_path, crash_before_every_commit):
    files_df = file_history_table(("a", "c", HEX))
    findings_df = crash_before_every_commit(
        lambda: SecretLedger(spark, tmp_path).scan(files_df, [SecretRule("digit", "0")])
    )
    assert findings_df.first().findings == [("digit", 0, 1), ("digit", 16, 17)]


def test_rejects_empty_rule_list(spark, tmp_path):
    with pytest.raises(ValueError, match="rule"):
        SecretLedger(spark, tmp_path).scan(file_history_table(), [])
