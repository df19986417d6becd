"""A Merkle manifest: a root hash for a whole table, and a short inclusion proof for each row.

Each row is a leaf. The leaves of a source, sorted by id, form a tree whose root is that source's *subroot*.
The subroots, sorted by source, form the top-level tree (stored under `crown/`), whose root is the manifest root.

Trees are stored as aligned blocks of 4,096 nodes and the three levels above them (see `veb_blocks`). The block
roots of one tier are the input nodes of the next, so no task holds more than a block, however large a source is.

    manifest.json      the root and the hashed columns; written last, so it acts as the commit marker
    leaves/            doc_id, leaf, and the leaf's tree and position in it
    sources/           source, tree, size and subroot
    trees/N, crown/N   the blocks of tier N
    paths/             for each block of trees/0, its subroot and the inclusion proof of the block root

Proofs are larger than most documents, so they are never stored or shuffled per row. They are generated in the
partition that holds the block.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    unhex,
)

from kinfold.errors import KinfoldError
from kinfold.folders import Folder
from kinfold.llm.batches import limit_arrow_batch_size
from kinfold.llm.rows import broadcast_if_few_entries
from kinfold.llm.veb_blocks import DIGEST_BYTES, FAN_OUT, Block
from kinfold.plans.joins import join_skewed, union_by_name
from kinfold.plans.positions import with_position
from kinfold.plans.snapshots import save_parquet, snapshot, temporary_snapshots

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# One entry per level from a node up to the root: its left and right siblings, as concatenated hex digests.
PROOF_TYPE = "array<struct<left: string, right: string>>"

_BLOCK_KEY = ["tree", "block_no"]
_PROOFS_PER_BATCH = 512


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> Column:
    """Return the hex SHA-256 of a row's fields, each encoded as `<byte length>:<value>`, or as `-` if null."""
    values = (col(field).cast("string") for field in fields)
    encoded = (
        coalesce(concat(octet_length(value).cast("string"), lit(":"), value), lit("-"))
        for value in values
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. To verify a row, compare the result with a trusted root."""
    return aggregate(
        proof, leaf, lambda node, step: sha2(concat(step.left, node, step.right), 256)
    )


def write_manifest(
    docs: DataFrame,
    path: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    block_height: int = 3,
) -> "MerkleManifest":
    """Hash the `fields` of each row of `docs`, which must have `doc_id` and `source`, into a new manifest at `path`.

    Nodes are hashed in groups of 16 (the last group may be smaller) until one remains. A single leaf is its own
    subroot. Null sources and null ids sort first, sources sort by their bytes, and rows with the same id sort by
    leaf hash. Duplicate rows each get a leaf. Null and empty fields hash differently, other columns are ignored,
    and the root of an empty table is None. `block_height` affects the storage layout but not the digests.

    Texts are read once and never shuffled.
    """
    if block_height < 1:
        raise ValueError(f"block_height must be positive, got {block_height}")
    folder = Folder(docs.sparkSession, path)
    if folder.count("*"):
        raise KinfoldError(f"{path} is not empty")
    limit_arrow_batch_size(docs.sparkSession)
    with temporary_snapshots():
        leaves, sources, max_tree_size = _index_leaves(docs, fields)
        leaves = save_parquet(leaves, f"{folder.path}/leaves").df
        source_tiers = _write_tiers(
            leaves.withColumnRenamed("leaf", "node"),
            max_tree_size,
            block_height,
            f"{folder.path}/trees",
        )

        subroots = sources.join(
            _block_roots(source_tiers[-1]).selectExpr("tree", "node AS subroot"), "tree"
        )
        ranked = save_parquet(
            with_position(subroots, ["tree"]), f"{folder.path}/sources"
        )
        top_nodes = ranked.df.selectExpr(
            "0L AS tree", "position", f"{ranked.rows}L AS size", "subroot AS node"
        )
        top_tiers = _write_tiers(
            top_nodes, ranked.rows, block_height, f"{folder.path}/crown"
        )

        root_proof = top_tiers[-1].select(
            *_BLOCK_KEY, array().cast(PROOF_TYPE).alias("proof")
        )
        requests = ranked.df.selectExpr("0L AS tree", "position", "tree AS source_tree")
        subroot_proofs = _attach_proofs(
            requests,
            top_tiers[0].join(
                _propagate_proofs(top_tiers, root_proof, block_height), _BLOCK_KEY
            ),
            block_height,
        )
        block_proofs = _propagate_proofs(
            source_tiers,
            subroot_proofs.selectExpr("source_tree AS tree", "0L AS block_no", "proof"),
            block_height,
        )
        join_skewed(
            block_proofs, ranked.df.select("tree", "subroot"), "tree"
        ).write.parquet(f"{folder.path}/paths")

    root = _block_roots(top_tiers[-1]).first()
    metadata = {
        "root": root and root.node.hex(),
        "fields": list(fields),
        "block_height": block_height,
    }
    folder.publish_text("manifest.json", json.dumps(metadata), "manifest.draft")
    return MerkleManifest(docs.sparkSession, path)


class MerkleManifest:
    """Reader for a committed manifest. `root` and all returned digests are lowercase hex."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        if not self._folder.holds("manifest.json"):
            raise KinfoldError(f"there is no finished manifest at {path}")
        metadata = json.loads(self._folder.read_text("manifest.json"))
        self.root: str | None = metadata["root"]
        self._fields = metadata["fields"]
        self._block_height = metadata["block_height"]

    def subroots(self) -> DataFrame:
        """Return (source, n_rows, subroot) rows. Compare them across manifests to find the sources that differ."""
        return self._read("sources").selectExpr(
            "source", "size AS n_rows", "lower(hex(subroot)) AS subroot"
        )

    def proofs(self, where: Column | str = "true") -> DataFrame:
        """Return (doc_id, leaf, subroot, proof) for the leaves whose `doc_id` satisfies the `where` predicate."""
        return self._with_proofs(
            self._read("leaves")
            .filter(where)
            .select("doc_id", "leaf", "tree", "position")
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify rows against the manifest, returning (doc_id, copies, leaf, subroot, proof, folded_root, verified).

        Each row is matched by leaf hash, falling back to the first leaf with the same id; `leaf`, `subroot` and
        `proof` come from the matched entry. `folded_root` is recomputed from the row's current content and that
        proof, and `verified` is true if it equals the root. Unmatched rows get nulls and fail verification.
        Duplicate rows are checked once and counted in `copies`. Leaves missing from `docs` are not reported.
        """
        actual = unhex(leaf_digest(self._fields)).alias("actual")
        row_hashes = docs.groupBy(
            col("doc_id").cast("bigint").alias("doc_id"), actual
        ).agg(expr("count(*) AS copies"))
        located = snapshot(self._locate(row_hashes)).df
        with_proofs = union_by_name(
            [
                self._with_proofs(located.filter("leaf IS NOT NULL")),
                located.filter("leaf IS NULL").select(*row_hashes.columns),
            ]
        )
        with_roots = with_proofs.withColumn(
            "folded_root", compute_root_from_proof(F.lower(F.hex("actual")), "proof")
        ).drop("actual")
        return with_roots.withColumn(
            "verified", coalesce(col("folded_root") == lit(self.root), lit(False))
        )

    def _locate(self, row_hashes: DataFrame) -> DataFrame:
        """Add the `leaf`, `tree` and `position` of each row's manifest entry, matching by hash and then by id."""
        entries = self._read("leaves")
        first_entry = "min(struct(tree, position, leaf))"
        by_leaf = entries.groupBy(expr("leaf AS actual")).agg(
            expr(f"{first_entry} AS own")
        )
        by_id = entries.groupBy("doc_id").agg(expr(f"{first_entry} AS namesake"))
        joined = join_skewed(
            row_hashes.join(by_leaf, "actual", "left"), by_id, "doc_id", "left"
        )
        resolved = joined.withColumn("entry", coalesce("own", "namesake"))
        return resolved.select(
            *row_hashes.columns, "entry.leaf", "entry.tree", "entry.position"
        )

    def _with_proofs(self, entries: DataFrame) -> DataFrame:
        limit_arrow_batch_size(self._spark)
        block_keys = entries.select("tree", _block_no(self._block_height)).distinct()
        block_proofs = self._read("paths").join(block_keys, _BLOCK_KEY, "left_semi")
        leaf_proofs = _attach_proofs(
            entries,
            self._read("trees/0").join(block_proofs, _BLOCK_KEY),
            self._block_height,
            ["subroot"],
        )
        hex_columns = {name: F.lower(F.hex(name)) for name in ("leaf", "subroot")}
        return leaf_proofs.withColumns(hex_columns).drop("tree", "position")

    def _read(self, table: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder.path}/{table}")


def _index_leaves(
    docs: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Return the leaves (doc_id, leaf, tree, position, size), the sources (source, tree, size) and the maximum size.

    A source's tree id is the total row count of the sources that sort before it.
    """
    hashed = docs.select(
        # A non-null join key that preserves the sort order of the sources.
        expr("coalesce('+' || source, '') AS source_key"),
        col("doc_id").cast("bigint"),
        unhex(leaf_digest(fields)).alias("leaf"),
        monotonically_increasing_id().alias("row_no"),
    )
    hashed = snapshot(hashed).df
    sizes = hashed.groupBy("source_key").agg(expr("count(*) AS size"))
    trees = with_position(sizes, ["source_key"], weight=col("size")).withColumnRenamed(
        "position", "tree"
    )
    trees = snapshot(trees, largest=F.max("size"))
    indexed = join_skewed(
        with_position(hashed, hashed.columns),
        broadcast_if_few_entries(trees.df, trees.rows),
        "source_key",
    )
    leaves = indexed.selectExpr(
        "doc_id", "leaf", "tree", "position - tree AS position", "size"
    )
    sources = trees.df.selectExpr(
        "substr(nullif(source_key, ''), 2) AS source", "tree", "size"
    )
    return leaves, sources, trees.measures["largest"] or 0


def _write_tiers(
    nodes: DataFrame, max_tree_size: int, block_height: int, path: str
) -> list[DataFrame]:
    """Write tiers of blocks from (tree, position, size, node) rows until the last tier has one block per tree."""
    tiers = [save_parquet(_build_blocks(nodes, block_height), f"{path}/0").df]
    while FAN_OUT ** (block_height * len(tiers)) < max_tree_size:
        tiers.append(
            save_parquet(
                _build_blocks(_block_roots(tiers[-1]), block_height),
                f"{path}/{len(tiers)}",
            ).df
        )
    return tiers


def _block_no(block_height: int) -> Column:
    return expr(f"position div {FAN_OUT**block_height} AS block_no")


def _build_blocks(nodes: DataFrame, block_height: int) -> DataFrame:
    """Return (tree, block_no, n_blocks, height, width, nodes) rows. A tree's top block has the minimum height needed."""

    @arrow_udf("binary")
    def serialize_blocks(node_lists: pa.Array, heights: pa.Array) -> pa.Array:
        blocks = (
            Block.over(node_list.as_py(), height.as_py())
            for node_list, height in zip(node_lists, heights, strict=True)
        )
        return pa.array([block.nodes.tobytes() for block in blocks], pa.binary())

    height = sum(
        (col("size") > FAN_OUT**level).cast("int") for level in range(block_height)
    )
    # Repartition before aggregating, since a map-side collect_list would not reduce the shuffle size.
    partitioned = nodes.select(
        "tree", _block_no(block_height), "size", "position", "node"
    ).repartition(*_BLOCK_KEY)
    sorted_nodes = expr("sort_array(collect_list(struct(position, node))).node AS run")
    grouped = partitioned.groupBy(*_BLOCK_KEY, "size").agg(sorted_nodes)
    return grouped.select(
        *_BLOCK_KEY,
        expr(f"(size - 1) div {FAN_OUT**block_height} + 1 AS n_blocks"),
        height.alias("height"),
        size("run").alias("width"),
        serialize_blocks("run", height).alias("nodes"),
    )


def _block_roots(blocks: DataFrame) -> DataFrame:
    """Return the roots of a tier's blocks as input nodes for the next tier."""
    root = f"substr(nodes, 1, {DIGEST_BYTES})"
    return blocks.selectExpr(
        "tree", "block_no AS position", "n_blocks AS size", f"{root} AS node"
    )


def _propagate_proofs(
    tiers: Sequence[DataFrame], proofs: DataFrame, block_height: int
) -> DataFrame:
    """Propagate (tree, block_no, proof) rows from the blocks of the top tier down to the blocks of tier 0."""
    for upper, lower in pairwise(reversed(tiers)):
        lower_proofs = _attach_proofs(
            _block_roots(lower).select("tree", "position"),
            upper.join(proofs, _BLOCK_KEY),
            block_height,
        )
        proofs = lower_proofs.withColumnRenamed("position", "block_no")
    return proofs


def _attach_proofs(
    requests: DataFrame,
    blocks: DataFrame,
    block_height: int,
    block_columns: Sequence[str] = (),
) -> DataFrame:
    """Add a `proof` and the block's `block_columns` to rows that identify a node by `tree` and `position`.

    The proof is the node's siblings within its block, followed by the block's own `proof`. Each block is sorted
    ahead of its requests, so it is shuffled only once and the requests are processed in a single streaming pass.
    """
    request_columns = requests.columns
    width = FAN_OUT**block_height
    proof_type = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))

    def generate_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_starts = (
                batch["nodes"]
                .is_valid()
                .to_numpy(zero_copy_only=False)
                .nonzero()[0]
                .tolist()
            )
            for start, end in pairwise([-1, *block_starts, len(batch)]):
                if start >= 0:
                    (block_row,) = batch.slice(start, 1).to_pylist()
                    block = Block(
                        block_row["nodes"], block_row["height"], block_row["width"]
                    )
                    block_proof = [
                        (step["left"], step["right"]) for step in block_row["proof"]
                    ]
                for chunk_start in range(start + 1, end, _PROOFS_PER_BATCH):
                    rows = batch[
                        chunk_start : min(chunk_start + _PROOFS_PER_BATCH, end)
                    ].select(request_columns)
                    for name in block_columns:
                        rows = rows.append_column(
                            name, pa.repeat(block_row[name], len(rows))
                        )
                    proofs = [
                        block.siblings(position % width) + block_proof
                        for position in rows["position"].to_pylist()
                    ]
                    yield rows.append_column("proof", pa.array(proofs, proof_type))

    combined = union_by_name([requests.select("*", _block_no(block_height)), blocks])
    sorted_rows = combined.repartition(*_BLOCK_KEY).sortWithinPartitions(
        *_BLOCK_KEY, asc_nulls_first("position")
    )
    return sorted_rows.mapInArrow(
        generate_proofs,
        combined.select(*request_columns, *block_columns, "proof").schema.toNullable(),
    )
