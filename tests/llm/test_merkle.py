import random

import numpy as np
import pytest

from kinfold.errors import KinfoldError
from kinfold.llm.merkle import MerkleManifest, write_manifest
from kinfold.llm.reports import integrity_report
from kinfold.llm.veb_blocks import FAN_OUT, Block, address
from tests.helpers import rows, table
from tests.llm import model
from tests.llm.helpers import EDGE_CASE_DOCUMENTS, sort_rows, with_clashing_columns

# The last two keys sort in opposite orders in UTF-8 and UTF-16.
SOURCE_SIZES = {
    None: 2,
    "": 1,
    "-": 16,
    "a": 17,
    "B": 256,
    "hot": 257,
    "～": 3,
    "😀": 1,
}


def make_corpus(sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    ids = random.Random(0).sample(range(-50_000, 50_000), len(sources))
    return [
        (n, source, "en", n % 7, f"Text {n}")
        for n, source in zip(ids, sources, strict=True)
    ]


def documents(records):
    df = table(
        records,
        "doc_id bigint, source string, lang string, n_chars bigint, text string",
    )
    return with_clashing_columns(df, "leaf", "tree", "position", "proof", "actual")


def expected_node_positions(levels, depth=0, index=0):
    """Return each node's (depth, index) in van Emde Boas order, using the layout's recursive definition."""
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    subtree_roots = range(
        index * FAN_OUT**top_levels, (index + 1) * FAN_OUT**top_levels
    )
    bottom_nodes = [
        node
        for root in subtree_roots
        for node in expected_node_positions(
            levels - top_levels, depth + top_levels, root
        )
    ]
    return expected_node_positions(top_levels, depth, index) + bottom_nodes


@pytest.mark.parametrize("levels", range(1, 6))
def test_addresses_match_van_emde_boas_layout(levels):
    depths, indexes = np.array(expected_node_positions(levels)).T
    for depth in range(levels):
        assert np.array_equal(
            address(levels, depth, indexes[depths == depth]),
            np.flatnonzero(depths == depth),
        )


@pytest.mark.parametrize(
    ("width", "height"), [(1, 0), (2, 1), (16, 1), (17, 2), (257, 3), (4096, 3)]
)
def test_block_root_and_siblings_match_reference_merkle_tree(width, height):
    digests = [model.sha256(str(n)) for n in range(width)]
    serialized = Block.over(
        [bytes.fromhex(digest) for digest in digests], height
    ).nodes.tobytes()
    block = Block(serialized, height, width)
    assert (
        serialized[:32].hex(),
        [block.siblings(n) for n in range(width)],
    ) == model.merkle_tree(digests)


@pytest.mark.parametrize(("block_height", "largest"), [(1, 300), (3, 4097)])
def test_multi_tier_manifest_matches_brute_force(
    spark, configure, tmp_path, block_height, largest
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    records = make_corpus(
        SOURCE_SIZES | {f"small{n}": 1 + n % 2 for n in range(9)} | {"largest": largest}
    )
    records += [
        (doc_id, "odd", None, None, text) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    write_manifest(documents(records), str(tmp_path), block_height=block_height)

    manifest, (root, entries) = MerkleManifest(
        spark, str(tmp_path)
    ), model.merkle_manifest(records)
    expected = sort_rows((row[0], *entry) for row, *entry in entries)
    assert manifest.root == root
    assert rows(manifest.proofs()) == expected
    assert rows(manifest.proofs("doc_id = 6")) == [
        entry for entry in expected if entry[0] == 6
    ]
    assert {row[::2] for row in rows(manifest.subroots())} == {
        (row[1], subroot) for row, _, subroot, _ in entries
    }


def test_verify_detects_modified_and_unknown_rows(spark, tmp_path):
    intact = [
        (1, "a", "en", 3, "one"),
        (1, "b", None, None, None),
        (None, None, None, None, ""),
        (2, "a", "1", 1, ""),
    ]
    manifest = write_manifest(documents([*intact, intact[0]]), str(tmp_path))
    # Deliberately corrupted: changed text, changed source, null instead of empty, and a shifted field boundary.
    modified = [
        (1, "a", "en", 3, "One"),
        (2, "c", "1", 1, ""),
        (2, "a", "1", 1, None),
        (2, "a1", "", 1, ""),
    ]
    unknown = [(3, "a", "en", 3, "one"), (None, None, None, None, "new")]
    result_df = manifest.verify(documents([*intact, intact[0], *modified, *unknown]))
    assert rows(
        result_df.selectExpr("verified", "leaf IS NOT NULL", "doc_id", "copies")
    ) == [
        (False, False, None, 1),
        (False, False, 3, 1),
        (False, True, 1, 1),
        *[(False, True, 2, 1)] * 3,
        (True, True, None, 1),
        (True, True, 1, 1),
        (True, True, 1, 2),
        (True, True, 2, 1),
    ]
    with pytest.raises(KinfoldError, match="not empty"):
        write_manifest(documents(intact), str(tmp_path))


@pytest.mark.parametrize(
    "sizes",
    [SOURCE_SIZES, {"lone": 1}, {}],
    ids=["several sources", "one row", "empty"],
)
def test_integrity_report_matches_reference(spark, sizes):
    root, entries = model.merkle_manifest(make_corpus(sizes))
    # Deliberately corrupted: the text is lowercased when doc_id is a multiple of 3.
    received = {
        row: (*row[:4], row[4] if row[0] % 3 else row[4].lower())
        for row in make_corpus(sizes)
    }
    assert rows(
        integrity_report(documents(received), documents(received.values()))
    ) == sorted(
        (
            row[0],
            leaf,
            subroot,
            root,
            model.sha256("".join(left + right for left, right in proof)),
            model.root_from_proof(model.merkle_leaf(received[row]), proof),
            received[row] == row,
        )
        for row, leaf, subroot, proof in entries
    )


def test_opening_incomplete_manifest_raises(spark, tmp_path):
    with pytest.raises(KinfoldError, match="no finished manifest"):
        MerkleManifest(spark, str(tmp_path))
