"""Brute-force reference implementations of the text operators in plain Python."""

import hashlib
import math
import re
import string
import unicodedata
from collections import Counter, defaultdict
from functools import cache, reduce
from itertools import batched, groupby

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from kinfold.llm.bpe import read_ranks
from kinfold.llm.dataset import RANKS_FILE, TOKENIZER_FILE, vocabulary_file
from kinfold.llm.segments import WORD_PATTERN

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def to_signed_int64(bits: int) -> int:
    return bits - 2**64 if bits >= 2**63 else bits


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_groups(fingerprints, max_distance: int = 3) -> list[set[int]]:
    unvisited, groups = set(fingerprints), []
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbors
            group += neighbors
        groups.append(set(group))
    return groups


def simhash_groups(docs) -> list[tuple]:
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    result = []
    for group in hamming_groups(bits for _, bits in fingerprints):
        members = [(doc_id, bits) for doc_id, bits in fingerprints if bits in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        result += [(doc_id, bits, min_doc_id) for doc_id, bits in members]
    return result


def without_repeated_lines(docs, min_documents: int) -> list[tuple]:
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(_LOWER)

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in docs]
    doc_counts = Counter(
        key for _, lines in doc_lines for key in set(map(normalize, lines)) if key
    )
    result = []
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if doc_counts[normalize(line)] < min_documents
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@cache
def ranks() -> dict[bytes, int]:
    return read_ranks(vocabulary_file(RANKS_FILE))


@cache
def tiktoken_encoding(pattern: str = WORD_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "model", pat_str=pattern, mergeable_ranks=ranks(), special_tokens={}
    )


@cache
def tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    hf_tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def token_ids(text: str | None, name: str = TOKENIZER_FILE) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def split_words(text: str | None) -> list[str]:
    def is_unspaced(char):
        return unicodedata.name(char, "").startswith(
            ("THAI", "LAO", "MYANMAR", "KHMER", "HIRAGANA", "KATAKANA", "CJK")
        )

    return re.findall(
        r"[^\W_]+",
        "".join(
            f" {char} " if is_unspaced(char) else char for char in (text or "").lower()
        ),
    )


def shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return {
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    }


def find_contaminating_items(docs, items, min_percent: int = 80) -> list[tuple]:
    item_shingles = [
        (item_id, shingles(words, min(len(words), 5)))
        for item_id, text in items
        if (words := split_words(text))
    ]
    result = []
    for doc_id, text in set(docs):
        words = split_words(text)
        doc_shingles = set().union(*(shingles(words, width) for width in range(1, 6)))
        overlaps = [
            (item_id, len(doc_shingles & item), len(item))
            for item_id, item in item_shingles
        ]
        result += [
            (doc_id, item_id, n / size)
            for item_id, n, size in overlaps
            if 100 * n >= min_percent * size
        ]
    return result


def k_means(
    vectors, k: int, dimensions: int, rounds: int, scale: int = 256, seed: int = 42
) -> tuple[list, list]:
    """Run k-means on quantized vectors and return the (vec_id, cluster, squared distance) rows and the centroids."""
    points = [
        (vec_id, [math.floor(scale * x) for x in vector])
        for vec_id, vector in vectors
        if vector is not None
        and len(vector) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    shuffled_points = sorted(
        points, key=lambda row: (row[0] is None, sha256(f"{seed}:{row[0]}"))
    )
    centroids = [point for _, point in shuffled_points[:k]]

    def find_nearest_centroid(point):
        return min(
            (sum((x - y) ** 2 for x, y in zip(point, centroid)), n)
            for n, centroid in enumerate(centroids)
        )

    for _ in range(rounds):
        clusters = defaultdict(list)
        for _, point in points:
            clusters[find_nearest_centroid(point)[1]].append(point)
        for n, members in clusters.items():
            centroids[n] = [sum(values) // len(members) for values in zip(*members)]
    return [
        (vec_id, *reversed(find_nearest_centroid(point))) for vec_id, point in points
    ], centroids


def pieces(docs, max_length: int, end_id: int = 0) -> list[tuple]:
    """Split tokenized documents into chunks and return (doc_id, piece, start, length, packed token IDs) rows."""
    result = []
    for doc_id, text in docs:
        ids = np.array([*token_ids(text), end_id], "<u4")
        for piece, end in enumerate(reversed(range(len(ids), 0, -max_length))):
            start = max(end - max_length, 0)
            result.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
    return result


def merkle_leaf(row) -> str:
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def merkle_tree(nodes: list[str]) -> tuple[str | None, list[list]]:
    """Return the Merkle root and each node's inclusion proof: its left and right sibling hashes at every level."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        groups = list(batched(nodes, 16))
        for position, proof in enumerate(proofs):
            group_index, offset = divmod(position // 16**level, 16)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, level = [sha256("".join(group)) for group in groups], level + 1
    return nodes[0] if nodes else None, proofs


def merkle_manifest(docs) -> tuple[str | None, list[tuple]]:
    """Return the Merkle root and a (row, leaf, subroot, proof) entry per row. Rows must start with (doc_id, source)."""

    def sort_key(row):
        doc_id, source = row[:2]
        return (
            source is not None,
            (source or "").encode(),
            doc_id is not None,
            doc_id,
            merkle_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(docs, key=sort_key), key=lambda row: row[1])
    ]
    subtrees = [
        merkle_tree([merkle_leaf(row) for row in group]) for group in source_groups
    ]
    root, subroot_proofs = merkle_tree([subroot for subroot, _ in subtrees])
    return root, [
        (row, merkle_leaf(row), subroot, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def root_from_proof(leaf: str, proof) -> str:
    return reduce(
        lambda node, siblings: sha256(siblings[0] + node + siblings[1]), proof, leaf
    )
