"""Low-cost estimates from sketches and samples, for profiling a graph and tuning runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, inline, lit, percentile_approx

from kinfold.functions.counting import pair_count, total
from kinfold.operators.edges import (
    adjacency,
    canonical_edges,
    degrees,
    edge_endpoints,
    labeled_edges,
    simple_edges,
)
from kinfold.operators.graph import Graph
from kinfold.operators.labels import cluster_sizes
from kinfold.operators.sharded_triangles import count_common_neighbors
from kinfold.plans.joins import join_skewed
from kinfold.plans.snapshots import snapshot

# HyperLogLog with 2^14 registers, for a standard error of about 0.8%.
_HLL_BITS = 14
# A frequent-items sketch that tracks k items has an error of at most about 2.7 / k of the row count.
_TRACKED_PER_REPORTED = 10


def approx_graph_size(edges: DataFrame) -> DataFrame:
    """Return one row with the exact `n_rows` and estimates of `n_vertices` and `n_edges`, using a single scan."""
    vertex_sketch = (
        f"hll_union(hll_sketch_agg(src, {_HLL_BITS}), hll_sketch_agg(dst, {_HLL_BITS}))"
    )
    edge_sketch = (
        f"hll_sketch_agg(if(src <> dst, xxhash64(src, dst), NULL), {_HLL_BITS})"
    )
    return canonical_edges(edges).selectExpr(
        "count(*) AS n_rows",
        f"hll_sketch_estimate({vertex_sketch}) AS n_vertices",
        f"hll_sketch_estimate({edge_sketch}) AS n_edges",
    )


def approx_degree_quantiles(
    edges: DataFrame,
    per_mille: Sequence[int] = (250, 500, 750, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return (per_mille, degree) quantiles of the distinct neighbour count, with rank error at most 1 / `accuracy`."""
    probabilities = [rank / 1000 for rank in per_mille]
    quantiles = degrees(edges).agg(
        percentile_approx("n_neighbors", probabilities, accuracy).alias("degree")
    )
    labeled = quantiles.withColumn(
        "per_mille", lit(list(per_mille)).cast("array<bigint>")
    )
    return labeled.select(inline(arrays_zip("per_mille", "degree")))


def approx_hubs(edges: DataFrame, share: float = 0.002) -> DataFrame:
    """Return the vertices that account for at least `share` of all raw edge endpoints, with a `degree_estimate`.

    A vertex with less than half that share is never reported, and the estimation error is below a quarter of
    it. Each task keeps only a fixed-size sketch, so no vertex ids are shuffled.
    """
    top_k = round(2 / share)
    sketch = edge_endpoints(edges).selectExpr(
        "count(*) AS ends",
        f"approx_top_k(id, {top_k}, {top_k * _TRACKED_PER_REPORTED}) AS top",
    )
    hubs = sketch.selectExpr("ends", "inline(top) AS (id, degree_estimate)")
    return hubs.filter(col("degree_estimate") >= 0.75 * share * col("ends")).drop(
        "ends"
    )


def approx_disagreements(
    edges: DataFrame, assignment: DataFrame, sample_edges: int = 62_500
) -> DataFrame:
    """Return one row with the exact `same_cluster_pairs` and estimates of `inside`, `cut` and `disagreements`.

    Edges are sampled by hash, so duplicates are kept or dropped together and only the sample is joined.
    The sampling rate is raised until the sample has `sample_edges` edges or covers the whole graph. The
    standard error is at most 1 / sqrt(`sample_edges`) of the number of edges: 0.4% by default.
    """
    rate = min(1.0, 1.5 * sample_edges / max(1, edges.count()))
    while True:
        sample = simple_edges(edges).filter(f"{_uniform_sql('src, dst')} < {rate}")
        counts = (
            labeled_edges(sample, assignment, "inner")
            .selectExpr(
                "count(*) AS edges", "count_if(src_cluster = dst_cluster) AS inside"
            )
            .first()
        )
        if rate == 1.0 or counts.edges >= sample_edges:
            break
        rate = min(1.0, rate * 1.5 * sample_edges / max(1, counts.edges))

    n_inside = round(counts.inside / rate)
    n_cut = round((counts.edges - counts.inside) / rate)
    same_cluster_pairs = cluster_sizes(assignment).agg(
        total(pair_count("cluster_size")).alias("same_cluster_pairs")
    )
    estimates = same_cluster_pairs.selectExpr(
        "*", f"{n_inside}L AS inside", f"{n_cut}L AS cut"
    )
    return estimates.withColumn(
        "disagreements", expr("same_cluster_pairs - inside + cut")
    )


def approx_neighborhood_cohesion(
    edges: DataFrame, probes: int = 300, pool_size: int = 4096
) -> DataFrame:
    """Return rows of (id, degree, cohesion) for the vertices with at least two neighbours.

    Cohesion is the local clustering coefficient: the fraction of neighbour pairs that are adjacent. It is exact
    for a vertex with at most `probes` such pairs. Otherwise `probes` random pairs are tested (Seshadhri, Pinar
    and Kolda, 2013), sampled from a random pool of about `pool_size` neighbours. The cost is therefore linear
    in the number of edges, and the standard error is at most about 0.5 / sqrt(`probes`).
    """
    graph = Graph.of(edges).partitioned()
    if graph.sharded is None or not graph.sharded.is_sparse:
        graph_edges = snapshot(graph.edges).df
        neighbors = adjacency(graph_edges)
        hub_degrees = neighbors.groupBy("id").count().filter(col("count") > pool_size)
        return _estimate_cohesion(
            join_skewed(neighbors, hub_degrees, "id", "left"),
            graph_edges,
            probes,
            pool_size,
        )

    # Testing all neighbour pairs is triangle counting, which the shards can do without shuffling a row per pair.
    is_exact = (col("count") <= pool_size) & (pair_count("count") <= probes)
    adjacency_sql = (
        "stack(2, src, dst, src_degree, dst, src, dst_degree) AS (id, nbr, count)"
    )
    common_counts = (
        count_common_neighbors(graph.sharded)
        .selectExpr(adjacency_sql, "common")
        .filter(is_exact)
        .filter("count > 1")
    )
    exact = common_counts.groupBy("id", col("count").alias("degree")).agg(
        expr("sum(common) div 2 AS triangles")
    )
    exact = exact.select(
        "id", "degree", (col("triangles") / pair_count("degree")).alias("cohesion")
    )
    neighbors = graph.with_degrees().selectExpr(adjacency_sql).filter(~is_exact)
    return exact.union(_estimate_cohesion(neighbors, graph.edges, probes, pool_size))


def _estimate_cohesion(
    neighbors: DataFrame, edges: DataFrame, probes: int, pool_size: int
) -> DataFrame:
    """Estimate cohesion from rows of (id, nbr, count). `count` is the degree, and may be null if at most `pool_size`."""
    in_pool = f"count IS NULL OR count <= {pool_size} OR {_uniform_sql('id, nbr')} * count < {pool_size}"
    pools = neighbors.groupBy("id").agg(
        expr("count(*) AS degree"),
        expr(f"sort_array(collect_list(if({in_pool}, nbr, NULL))) AS pool"),
    )

    sampled_pairs = _sample_pairs_from_pools(pools.filter("degree > 1"), probes)
    joined = join_skewed(
        sampled_pairs, edges.selectExpr("*", "true AS hit"), ["src", "dst"], "left"
    )
    return joined.groupBy("id", "degree").agg(expr("count(hit) / count(*) AS cohesion"))


def _sample_pairs_from_pools(pools: DataFrame, probes: int) -> DataFrame:
    """Sample `probes` pairs per pool as (id, degree, src, dst), or return every pair if there are at most that many."""
    with_counts = pools.selectExpr("*", "bigint(size(pool)) AS n").withColumn(
        "pairs", pair_count("n")
    )
    exploded = with_counts.selectExpr(
        "*", f"explode(sequence(0L, least(pairs, {probes}) - 1)) AS probe"
    )
    indexed = exploded.selectExpr(
        "*", f"if(pairs <= {probes}, probe, pmod(xxhash64(id, probe), pairs)) AS k"
    )
    # Treating the pool as a circular array, pair k is entry k mod n and the entry (k div n) + 1 positions after it.
    endpoint_exprs = (
        "pool[int(k % n)] AS src",
        "pool[int((k + k div n + 1) % n)] AS dst",
    )
    return canonical_edges(indexed.selectExpr("id", "degree", *endpoint_exprs))


def _uniform_sql(columns: str) -> str:
    """Return SQL for a deterministic pseudo-random number in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({columns}), 11) / {2**53}D)"
