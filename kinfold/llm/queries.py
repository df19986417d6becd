"""Predefined queries that run the text operators on a dataset directory. Each takes `(spark, data_dir)`.

They return one row per document, with digests in place of large values, so that two runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from kinfold.llm import bpe
from kinfold.llm.centroids import cluster_embeddings
from kinfold.llm.dataset import (
    RANKS_FILE,
    TOKENIZER_FILE,
    has_table,
    load,
    vocabulary_file,
)
from kinfold.llm.decontamination import UNSPACED, WORD_CHARACTERS, contamination_report
from kinfold.llm.lines import remove_repeated_lines
from kinfold.llm.packing import pack_documents
from kinfold.llm.quality import classify_quality
from kinfold.llm.secrets import BASE_RULES, SecretLedger
from kinfold.llm.simhash import near_duplicate_groups
from kinfold.llm.token_store import write_token_store
from kinfold.llm.url_labels import evaluate_holdout, derive_weak_labels
from kinfold.llm.urls import UrlRule, fit_url_model, classify_urls
from kinfold.plans.scratch import new_scratch_path
from kinfold.plans.snapshots import snapshot

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the smallest id in its connected component.

    Documents are linked when their fingerprints are within Hamming distance 3.
    """
    groups = near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store with end id 0, then read back their offsets, token counts and checksums."""
    docs = load(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    stored = write_token_store(
        docs, path, vocabulary_file(TOKENIZER_FILE), end_id=0
    ).read_packed(id_type="<u4")
    return stored.selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, returning line counts and a digest of the remaining text."""
    cleaned = remove_repeated_lines(
        load(spark, data_dir, "documents"), min_documents=10
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = """
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS shared FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (shared) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT shared), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded bytes."""
    ranks = bpe.read_ranks(vocabulary_file(RANKS_FILE))
    return bpe.round_trip(load(spark, data_dir, "documents"), ranks).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets using a new ledger. Counts and the digest cover the base rules; `spans` covers all."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = SecretLedger(spark, new_scratch_path(spark, "ledger"))
    return ledger.scan(
        load(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of the 5-word shingles of any benchmark item."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return contamination_report(docs, benchmark, shingle_words=5, min_containment=0.8)


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT true AS is_item, min(item_id) AS id, text FROM benchmark GROUP BY text
    UNION ALL SELECT false, doc_id, text FROM documents),
worded AS (
    SELECT is_item, id,
           regexp_extract_all(regexp_replace(lower(text), '[{UNSPACED}]', ' \0 ', 'g'), '[{WORD_CHARACTERS}]+') AS words
    FROM texts),
widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND len(words) > 0),
shingles AS (
    SELECT DISTINCT is_item, id,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM worded, widths WHERE NOT is_item OR width = least(len(words), 5)),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
contained AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING 5 * count(*) >= 4 * size)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       first(item_id ORDER BY containment DESC, item_id) AS item_id, coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id) GROUP BY doc_id
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by `URL_RULES`, falling back to a tree-based model.

    The model is trained on the `url_labels` table if it exists, and otherwise on weak labels derived from page
    content. The output includes its precision and recall on held-out hosts.
    """
    pages = load(spark, data_dir, "pages")
    has_labels = has_table(spark, data_dir, "url_labels")
    labels = snapshot(
        load(spark, data_dir, "url_labels") if has_labels else derive_weak_labels(pages)
    )
    metrics = evaluate_holdout(labels.df)
    model = fit_url_model(labels.df)
    labels.discard()
    return classify_urls(pages.select("page_id", "url"), model, URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_score",
        lit(metrics.precision).cast("double").alias("held_out_precision"),
        lit(metrics.recall).cast("double").alias("held_out_recall"),
    )


RULE_VERDICTS_SQL = """
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight relative to the good examples, and whether resampling keeps it."""
    return classify_quality(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five k-means iterations (k=40) on 64-dimensional embeddings, returning cluster assignments and inertia."""
    result = cluster_embeddings(
        load(spark, data_dir, "embeddings"),
        k=40,
        dimensions=64,
        rounds=5,
        scale=256,
        seed=2,
    )
    # There is only one row per cluster, so the unpartitioned window and the broadcast are cheap.
    clusters = result.clusters.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        "if(every(inertia IS NOT NULL) OVER (), try_sum(inertia) OVER (), NULL) AS inertia",
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    joined = result.assignments.join(broadcast(clusters), "cluster")
    return joined.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


_ASSIGNED_SQL = """
assigned_{0} AS MATERIALIZED (
    SELECT vec_id, point, cluster, centroid,
           list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)])::BIGINT AS distance
    FROM points, centroids_{0} QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""

_MOVED_SQL = """
means_{1} AS (
    SELECT cluster, axis, floor(sum(point[axis]) / count(*))::BIGINT AS mean
    FROM assigned_{0}, range(1, 65) axes (axis) GROUP BY ALL),
centroids_{1} AS (
    SELECT cluster, if(count(mean) > 0, list(mean ORDER BY axis), centroid) AS centroid
    FROM centroids_{0} LEFT JOIN means_{1} USING (cluster) GROUP BY cluster, centroid)"""

EMBEDDING_CLUSTERS_SQL = f"""
WITH points AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster, point AS centroid
    FROM points QUALIFY cluster < 40),
{"".join(f"{_ASSIGNED_SQL},{_MOVED_SQL},".format(iteration, iteration + 1) for iteration in range(5))}{_ASSIGNED_SQL.format(5)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_5
"""


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences with end id 0, returning each piece's sequence id and offset."""
    docs = load(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, vocabulary_file(TOKENIZER_FILE), end_id=0, max_length=2048, id_type="<u4"
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )
