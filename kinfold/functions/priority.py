"""Vertex priorities. Lower values come first in the vertex order."""

import sys
from hashlib import md5

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, conv, expr, lit, substring

DEFAULT_SEED = 42

# Defaults for vertices that have no value in a floating-point or integer priority table.
MAX_PRIORITY = sys.float_info.max
MAX_INTEGER_PRIORITY = 2**63 - 1


def seeded_digest(vertex_col: str, seed: int | Column = DEFAULT_SEED) -> Column:
    """Return the first 15 hex digits of the MD5 hash of `<seed>:<vertex id>`.

    Unlike `rand`, the result is deterministic across partitioning changes and task retries, and any task can
    compute it from the id without a join.
    """
    hash_input = concat(lit(seed).cast("string"), expr(f"':' || string({vertex_col})"))
    return substring(F.md5(hash_input), 1, 15)


def seeded_priority(vertex_col: str, seed: int | Column = DEFAULT_SEED) -> Column:
    """Return `seeded_digest` as an integer, which has the same sort order and is smaller but slower to compute."""
    return conv(seeded_digest(vertex_col, seed), 16, 10).cast("bigint")


def seeded_priorities(ids: np.ndarray, seed: str) -> np.ndarray:
    """Compute `seeded_priority` for a NumPy array of ids within a single task."""
    prefix = f"{seed}:".encode()
    digests = b"".join(
        [
            md5(b"%b%d" % (prefix, vertex), usedforsecurity=False).digest()
            for vertex in ids.tolist()
        ]
    )
    return (np.frombuffer(digests, ">u8")[::2] >> 4).astype(np.int64)
