"""Storage of a Merkle subtree as a flat array of digests in van Emde Boas layout (Prokop, 1999).

The subtree is split at half its height. The top tree is stored first, followed by each bottom tree, all laid
out recursively. Node addresses are computed, so no pointers are needed. The layout is cache-oblivious: a
leaf-to-root path and its siblings occupy a few short contiguous ranges, whatever the cache line or page size.
"""

from collections.abc import Sequence
from hashlib import sha256

import numpy as np

FAN_OUT = 16
DIGEST_BYTES = 32

_HEX_CHARS = 2 * DIGEST_BYTES


def tree_size(levels: int) -> int:
    """Return the number of nodes in a complete tree."""
    return (FAN_OUT**levels - 1) // (FAN_OUT - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Map left-to-right node indexes at `depth` below the root to array offsets, in a tree with `levels` levels."""
    if levels == 1:
        return np.zeros_like(index)
    top_levels = levels // 2
    bottom_levels = levels - levels // 2
    if depth < top_levels:
        return address(top_levels, depth, index)
    subtree, local_index = np.divmod(index, FAN_OUT ** (depth - top_levels))
    return (
        tree_size(top_levels)
        + subtree * tree_size(bottom_levels)
        + address(bottom_levels, depth - top_levels, local_index)
    )


class Block:
    """A subtree with `width` leaves at level 0 and its root at level `height`. The root is the first of `nodes`.

    The array ends at the last existing node. Earlier slots for missing nodes are zero-filled.
    """

    def __init__(self, nodes: bytes | bytearray, height: int, width: int):
        self.nodes = np.frombuffer(nodes, f"V{DIGEST_BYTES}")
        self._height, self._width = height, width
        self._runs: dict[tuple[int, int], str] = {}

    @classmethod
    def over(cls, digests: Sequence[bytes], height: int) -> "Block":
        """Build `height` levels above `digests`. A parent is the SHA-256 of its children in hex, even a single child."""
        leaf_offsets = address(height + 1, height, np.arange(len(digests)))
        block = cls(
            bytearray(DIGEST_BYTES * (leaf_offsets[-1] + 1)), height, len(digests)
        )
        block.nodes[leaf_offsets] = np.frombuffer(b"".join(digests), block.nodes.dtype)
        for level in range(1, height + 1):
            for index, offset in enumerate(block._addresses(level, 0, len(digests))):
                block.nodes[offset] = sha256(
                    block._run(level - 1, index).encode()
                ).digest()
        return block

    def siblings(self, index: int) -> list[tuple[str, str]]:
        """Return a leaf's Merkle proof: the left and right sibling digests, in hex, at each level up to the root."""
        proof = []
        for level in range(self._height):
            index, position = divmod(index, FAN_OUT)
            children_hex = self._run(level, index)
            proof.append(
                (
                    children_hex[: position * _HEX_CHARS],
                    children_hex[(position + 1) * _HEX_CHARS :],
                )
            )
        return proof

    def _run(self, level: int, parent: int) -> str:
        """Return the concatenated hex digests of the nodes at `level` that are children of `parent`."""
        if (level, parent) not in self._runs:
            offsets = self._addresses(level, parent * FAN_OUT, (parent + 1) * FAN_OUT)
            self._runs[level, parent] = self.nodes[offsets].tobytes().hex()
        return self._runs[level, parent]

    def _addresses(self, level: int, start: int, end: int) -> np.ndarray:
        """Return the array offsets of the existing nodes at `level` with indexes in [start, end)."""
        last_index = (self._width - 1) // FAN_OUT**level
        return address(
            self._height + 1,
            self._height - level,
            np.arange(start, min(end, last_index + 1)),
        )
