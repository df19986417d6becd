import gzip
import logging
import random

import pytest

from kinfold import (
    BadLineError,
    KeyedTable,
    read_assignment,
    read_edges,
    read_edges_strict,
    write_assignment,
)
from kinfold.sources.text import (
    default_quarantine_path,
    parse_lines,
    read_lines,
    unpack_lines,
)
from tests import model
from tests.datasets import HIGHEST, LOWEST
from tests.helpers import assignment_table, measured, rows, table

# All input lines in this module, including the malformed ones, are synthetic test data.
VALID_LINES = {
    "2,1": (2, 1),
    "5,5": (5, 5),
    "6,7,0.9": (6, 7),
    "-1,+3": (-1, 3),
    " 008,\t9 ": (8, 9),
}
SKIPPED_LINES = ["", "# comment", "3\t4"]
MALFORMED_LINES = ["src,dst", "10,", "1.5,2", "9223372036854775808,1"]


@pytest.mark.parametrize("sep", [",", "\t", " ", "|", ";", "."])
def test_parsing_matches_reference_model_on_fuzzed_lines(spark, sep):
    rng = random.Random(0)
    tokens = [
        "7",
        "007",
        "-",
        "+",
        " ",
        "\t",
        "\r",
        "\v",
        "\x1f",
        "\x85",
        "\xa0",
        ".",
        "e1",
        "٣",
        "0" * 30,
    ]
    numbers = [str(n) for n in (1, -1, HIGHEST, HIGHEST + 1, LOWEST, LOWEST - 1)]

    def generate_field():
        prefix, suffix = (rng.choice(["", rng.choice(tokens)]) for _ in range(2))
        return prefix + rng.choice(numbers) + suffix

    lines = [
        sep.join(generate_field() for _ in range(rng.randrange(4))) for _ in range(4000)
    ]
    parsed = parse_lines(
        table([(line,) for line in lines], "line string"), "src", "dst", sep
    ).collect()
    assert sum(row.is_valid for row in parsed) > 50
    actual = [(row.src, row.dst) if row.is_valid else None for row in parsed]
    assert actual == [model.parse_pair(line, sep) for line in lines]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_bad_lines_are_quarantined_once_with_file_name(spark, tmp_path, ending):
    source_path = tmp_path / "my edges+1%.csv"
    quarantine_path = str(tmp_path / "quarantine")
    source_path.write_bytes(
        "".join(
            line + ending
            for line in [
                *SKIPPED_LINES,
                *VALID_LINES,
                *MALFORMED_LINES,
                MALFORMED_LINES[0],
            ]
        ).encode()
    )
    for _ in range(2):
        assert rows(
            read_edges(spark, source_path, quarantine_path=quarantine_path)
        ) == sorted(VALID_LINES.values())
    assert rows(KeyedTable(spark, quarantine_path).read()) == sorted(
        (source_path.name, line + ending[:-1], 2 if line == MALFORMED_LINES[0] else 1)
        for line in MALFORMED_LINES
    )


@pytest.mark.parametrize("read", [read_edges, read_edges_strict, read_assignment])
def test_fail_mode_reports_line_and_file_name(spark, tmp_path, read):
    (tmp_path / "a.csv").write_text("1,2\nsrc,dst\n")
    with pytest.raises(BadLineError, match="'src,dst' in a.csv"):
        read(spark, tmp_path, on_bad_line="fail")


def test_custom_separator_and_compressed_files(spark, tmp_path):
    (tmp_path / "a.tsv.gz").write_bytes(gzip.compress(b"# from to\n3\t4\n5,6\n7\t8"))
    assert rows(read_edges(spark, tmp_path, sep="\t", on_bad_line="fail")) == [
        (3, 4),
        (7, 8),
    ]


def test_strict_read_rejects_file_with_blank_line(spark, tmp_path, caplog):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/clean.csv").write_text("2,1\r\n2,1\r\n")
    (tmp_path / "in/gap.csv").write_text("3,4\n\n5,6\n")
    with caplog.at_level(logging.WARNING, "kinfold"):
        edges = read_edges_strict(
            spark, tmp_path / "in", quarantine_path=tmp_path / "rejected"
        )
    assert rows(edges) == [("clean.csv", 1, 2)] * 2
    assert rows(KeyedTable(spark, tmp_path / "rejected").read()) == [("gap.csv", "", 1)]
    assert "rejected gap.csv" in caplog.text


def test_corrected_file_is_removed_from_quarantine(spark, tmp_path):
    for content, expected in [("1,2\nx\n", [("a.csv", "x", 1)]), ("1,2\n", [])]:
        (tmp_path / "a.csv").write_text(content)
        read_assignment(
            spark, tmp_path / "a.csv", quarantine_path=tmp_path / "rejected"
        )
        assert rows(KeyedTable(spark, tmp_path / "rejected").read()) == expected


def test_default_quarantine_path_is_under_warehouse_dir(spark, tmp_path):
    (tmp_path / "a.csv").write_text("src,dst\n1,2\n")
    read_edges(spark, tmp_path / "*.csv")
    quarantine_path = default_quarantine_path(spark, tmp_path / "*.csv", "bad-lines")
    assert quarantine_path.startswith(spark.conf.get("spark.sql.warehouse.dir"))
    assert rows(KeyedTable(spark, quarantine_path).read()) == [("a.csv", "src,dst", 1)]


def test_archived_files_round_trip(spark, tmp_path):
    archived = [
        ("007", 1, "1\r,2"),
        ("007", 2, ""),
        ("a/b=c %2F+é", 1, " x "),
        ("", 5, "3,4\r"),
        ("_hidden", 1, "y"),
    ]
    archived += [("marked", n, " " * n + "\N{BYTE ORDER MARK}3,4") for n in range(3)]
    unpack_lines(
        table(archived, "file_name string, line_no bigint, line string"), tmp_path
    )
    assert rows(read_lines(spark, tmp_path)) == sorted(
        (name, line) for name, _, line in archived
    )


def test_partitioned_files_are_listed_once_and_preserve_names(
    spark, tmp_path, configure
):
    # With this threshold, each listing of multiple directories runs as a Spark job.
    configure({"spark.sql.sources.parallelPartitionDiscovery.threshold": "1"})
    names = ["a.csv", "007", "1e3", "1.50", "2020-01-01", "%41"]
    unpack_lines(
        table(
            [(name, 1, "1,2") for name in names],
            "file_name string, line_no bigint, line string",
        ),
        tmp_path,
    )
    with measured(spark) as metrics:
        lines = read_lines(spark, tmp_path)
    assert metrics["jobs"] == 1
    assert rows(lines) == sorted((name, "1,2") for name in names)


@pytest.mark.parametrize(
    "names", [["007", "08"], ["007", "2020-01-01"], ["1e3", "0" + "9" * 18], [""]]
)
def test_file_names_are_unaffected_by_partition_type_inference(spark, tmp_path, names):
    unpack_lines(
        table(
            [(name, 1, "1,2") for name in names],
            "file_name string, line_no bigint, line string",
        ),
        tmp_path,
    )
    assert rows(read_lines(spark, tmp_path)) == sorted((name, "1,2") for name in names)


def test_regex_is_evaluated_once_for_both_fields(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(" 1,+2\r\n")
    parsed = parse_lines(read_lines(spark, tmp_path), "src", "dst").select(
        "src", "dst", "is_valid"
    )
    assert rows(parsed) == [(1, 2, True)]
    parsed.explain("codegen")
    assert capsys.readouterr().out.count(".matcher(") == 1


def test_export_overwrites_previous_output(spark, tmp_path):
    export_dir = tmp_path / "export"
    write_assignment(
        assignment_table({v: 0 for v in range(50)}).repartition(4), export_dir
    )
    assert len(list(export_dir.glob("part-*"))) == 4
    write_assignment(
        assignment_table({LOWEST: HIGHEST, 0: -1}), export_dir, single_file=True
    )
    [part_file] = export_dir.glob("part-*")
    assert sorted(part_file.read_text().splitlines()) == [f"{LOWEST},{HIGHEST}", "0,-1"]
    assert rows(read_assignment(spark, export_dir).drop("file_name")) == [
        (LOWEST, HIGHEST),
        (0, -1),
    ]
