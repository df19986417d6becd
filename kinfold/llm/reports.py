"""Reports on caller-supplied tables, with large results summarized as digests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    length,
    lit,
    lower,
    sha2,
    size,
    substring_index,
    transform,
)

from kinfold.llm.chat import format_conversations, parse_turns, extract_loss_texts
from kinfold.llm.columns import null_to_empty
from kinfold.llm.fingerprints import (
    estimate_cosine_similarity,
    multiset_hash,
    update_fingerprint,
    with_fingerprint,
)
from kinfold.llm.merkle import write_manifest
from kinfold.plans.scratch import new_scratch_path


def revision_report(revisions: DataFrame) -> DataFrame:
    """Measure how much a new ending changes each text, given (doc_id, text, kept_chars, new_ending, other_text).

    The edited text is the first `kept_chars` code points followed by `new_ending`. Its fingerprint is updated
    incrementally from the original by replacing the paragraphs from the truncation point onward. `other_text` is
    an additional text to compare against. Null texts are treated as empty, and a null `kept_chars` keeps the
    whole text. Returns one row per input row:
    (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_other).
    """
    text_cols = (
        null_to_empty(name).alias(name) for name in ("text", "new_ending", "other_text")
    )
    df = revisions.select("doc_id", "kept_chars", *text_cols)
    df = df.withColumn("head", expr("left(text, least(kept_chars, length(text)))"))
    last_paragraph = substring_index("head", "\n", -1)
    old_ending = expr("substr(text, length(head) + 1)")
    edited = update_fingerprint(
        "fingerprint",
        concat(last_paragraph, old_ending),
        concat(last_paragraph, "new_ending"),
    )
    return (
        with_fingerprint(df)
        .withColumn("edited", edited)
        .select(
            "doc_id",
            length("text").cast("bigint").alias("n_chars"),
            sha2(concat("head", "new_ending"), 256).alias("edited_sha256"),
            lower(F.hex("fingerprint")).alias("fingerprint"),
            lower(F.hex("edited")).alias("edited_fingerprint"),
            estimate_cosine_similarity("fingerprint", "edited").alias("near_edited"),
            estimate_cosine_similarity(
                "fingerprint", multiset_hash("other_text")
            ).alias("near_other"),
        )
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Format (conv_id, turn, role, text) rows with `format_conversations`, parse them back and summarize the result.

    Returns rows of (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars). `turns_sha256` covers
    each turn's role and text, each followed by a newline. `loss_sha256` covers all text under the loss mask.
    Turns without a `conv_id` are ignored.
    """
    parsed = format_conversations(turns).withColumns(
        {
            "turns": parse_turns("text"),
            "loss": array_join(extract_loss_texts("text", "loss_spans"), ""),
        }
    )
    transcript = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        col("tree_id").alias("conv_id"),
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(transcript, ""), 256).alias("turns_sha256"),
        length("loss").cast("bigint").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        length("text").cast("bigint").alias("formatted_chars"),
    )


def integrity_report(originals: DataFrame, received: DataFrame) -> DataFrame:
    """Verify each `received` document against a new manifest of `originals`, using `MerkleManifest.verify`.

    Returns rows of (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified). `proof_sha256` covers
    all sibling hashes in the proof, level by level and from left to right.
    """
    manifest = write_manifest(
        originals, new_scratch_path(originals.sparkSession, "manifest")
    )
    siblings = array_join(
        transform("proof", lambda step: concat(step.left, step.right)), ""
    )
    return manifest.verify(received).select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )
