"""Locate and generate datasets for the query tests, and load their tables as plain Python rows."""

import math
import os
import random
from datetime import UTC, datetime, timedelta
from functools import cached_property
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kinfold.sources.dataset import SCHEMAS
from tests import model

LOWEST, HIGHEST = -(2**63), 2**63 - 1

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_dataset_folder(name: str) -> Path:
    """Return the path of the named dataset under the TEST_DATA_DIR directory."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


def build_arrow_table(rows, schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def at(hours: float) -> datetime:
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


class Dataset:
    def __init__(self, folder: Path):
        self.folder = folder

    @classmethod
    def write(cls, folder: Path, tables: dict[str, list]) -> "Dataset":
        for name, schema in SCHEMAS.items():
            pq.write_table(
                build_arrow_table(tables.get(name, []), schema),
                folder / f"{name}.parquet",
            )
        return cls(folder)

    def rows(self, table: str) -> list[tuple]:
        columns = [column.split()[0] for column in SCHEMAS[table].split(", ")]
        return list(
            zip(
                *pq.read_table(self.folder / f"{table}.parquet", columns=columns)
                .to_pydict()
                .values()
            )
        )

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect(
            config={"memory_limit": "4GB", "temp_directory": ""}
        ) as connection:
            for table in SCHEMAS:
                connection.read_parquet(
                    str(self.folder / f"{table}.parquet")
                ).create_view(table)
            return connection.sql(statement).to_arrow_table()

    @cached_property
    def social(self):
        return model.build_graph(self.rows("social_edges"))

    @cached_property
    def stored(self):
        return dict(self.rows("stored_clusters"))

    @cached_property
    def stored_graph(self):
        return model.restricted(self.social, self.stored)

    @cached_property
    def file_graph(self):
        return model.build_graph(
            filter(
                None, (model.parse_pair(line) for _, _, line in self.rows("edge_lines"))
            )
        )

    @cached_property
    def suite(self):
        edges = {}
        for graph_id, src, dst in self.rows("suite_edges"):
            edges.setdefault(graph_id, []).append((src, dst))
        return {
            graph_id: graph
            for graph_id in edges
            if (graph := model.build_graph(edges[graph_id]))
        }


def edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate small synthetic tables with nulls, duplicates, ties, malformed lines and IDs at the int64 limits."""
    rng = random.Random(seed)
    ids = [LOWEST, HIGHEST, 0, -1, 2**53, 2**53 + 1, *rng.sample(range(2, 400), 54)]
    rng.shuffle(ids)
    community = {v: index // 6 for index, v in enumerate(ids)}
    hub, unknown_ids = ids[0], [1000, 1001, 1002]

    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if rng.random() < (0.8 if community[a] == community[b] else 0.015)
    ]
    edges += [(v, hub) for v in ids[::2]] + [(900, 900), (900, 900)]
    edges += [(b, a) for a, b in rng.choices(edges, k=40)] + [(ids[1], ids[2])] * 30
    null_edges = [(None, None), (ids[3], None), (None, 901)]

    def random_id():
        return rng.choice([*ids[:14], *unknown_ids, None])

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 3)

    labels = [LOWEST, HIGHEST, 0, -1, *ids[:10]]
    stored_clusters = [
        (v, labels[community[v]] if rng.random() < 0.7 else rng.choice(labels))
        for v in ids[:-4]
    ]
    stored_clusters += [(1000, 900), (1003, 0)]
    priorities = [None, math.nan, math.inf, -0.0, 0.0, 0.25, 0.25, 0.5, 0.75]
    change_types = ["add"] * 6 + ["remove"] * 3 + ["ADD", "remove ", None]

    malformed_lines = [
        "",
        "\r",
        "# a, b",
        "src,dst",
        "7\t8",
        "1.5,2",
        "3,",
        f"{HIGHEST + 1},1",
        "١,٢",
        "\ufeff5,6",
        "5\xa0,6",
    ]
    padded_lines = [" +0000000000000000000007\r,\v8\f,extra", "7,8\r"]
    edge_lines = [f"{a},{b}" for a, b in edges]
    edge_files = {
        "007": edge_lines[:90],
        "é +%=/.csv": edge_lines[90:] + padded_lines,
        "": malformed_lines[::-1],
        "mark.csv": ["\ufeff5,6"],
    }
    file_vertices = sorted(model.build_graph([*edges, (7, 8)]))
    valid_lines = [f"{v},{community.get(v, -5)}" for v in file_vertices]
    solution_files = {
        "a": valid_lines,
        "B": [f" {v} ,{LOWEST}\r" for v in file_vertices],
        "repeat": [*valid_lines, valid_lines[0]],
        "short": valid_lines[1:],
        "swap": [*valid_lines[1:], "1000,1"],
        "é": [*valid_lines, ""],
    }

    def to_line_rows(files):
        return [
            (name, 2 * line_no, line)
            for name in files
            for line_no, line in enumerate(files[name], 1)
        ]

    pairs = rng.choices(edges, k=300) + [
        (rng.choice(ids), rng.choice(ids + unknown_ids)) for _ in range(100)
    ]
    path = [(1, 2), (2, 1), (2, 3), (4, 4), (None, 5)]
    path_solution = [(1, 1), (2, 1), (3, 1), (4, 0)]
    suite = {
        0: edges + null_edges,
        1: path,
        2: path,
        3: path,
        4: path,
        5: null_edges,
        6: [(9, 9)],
        LOWEST: path,
    }
    solutions = {
        0: [(v, community.get(v, -5)) for v in model.build_graph(edges)],
        1: path_solution,
        2: [*path_solution, (4, 0)],
        3: [*path_solution[1:], (5, 1)],
        4: [*path_solution, (None, 1), (1, None)],
        7: path_solution,
    }
    return {
        "social_edges": edges + null_edges,
        "stored_clusters": stored_clusters,
        "vertex_draws": [(v, rng.choice(priorities)) for v in ids[5:] + unknown_ids],
        "retired_vertices": with_duplicates(
            [(random_id(), at(1)) for _ in range(6)] + [(None, None)]
        ),
        "edge_changes": with_duplicates(
            [
                (
                    n,
                    at(rng.randrange(6) * 11.9),
                    rng.choice(change_types),
                    random_id(),
                    random_id(),
                )
                for n in range(-5, 145)
            ]
        ),
        "move_requests": with_duplicates(
            [
                (
                    n,
                    at(rng.randrange(4)),
                    random_id(),
                    rng.choice([*labels, 77, 78, None]),
                )
                for n in range(60)
            ]
        ),
        "pair_labels": [
            (
                n,
                a,
                b,
                None if n % 20 == 0 else community.get(a) == community.get(b),
                n % 4 == 0,
            )
            for n, (a, b) in enumerate(pairs)
        ],
        "suite_edges": [
            (graph_id, *row) for graph_id in suite for row in suite[graph_id]
        ],
        "suite_solutions": [
            (graph_id, *row) for graph_id in solutions for row in solutions[graph_id]
        ],
        "edge_lines": to_line_rows(edge_files),
        "solution_lines": to_line_rows(solution_files),
        "lineitem": [
            (rng.randrange(90), rng.choice([*range(250), None])) for _ in range(300)
        ]
        + [(-1, part) for part in range(80)]
        + [(HIGHEST, part) for part in range(60, 130)],
    }
