"""Approximate maximum inner product search over multiple shifted Hilbert curves.

Spark sorts all vectors along each curve and splits each ordering into equal-sized blocks. On every
curve, a query is scored against windows of blocks: one around its own key, and others around the
keys of its nearest reflections. Candidates are merged by exact score. The number and width of the
windows are calibrated against brute-force search, so the recall target holds for any dataset and
only the cost depends on how well the curves preserve locality.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.kernels.arrays import from_list_array, to_list_array
from salesmart.llm.kernels.hilbert import Curves
from salesmart.llm.kernels.inner_products import (
    top_k_indices,
    to_matrix,
    search_block,
    search_windows,
)
from salesmart.llm.runtime import (
    Batches,
    bounded_sample,
    map_batches,
    add_exclusive_prefix_sum,
)
from salesmart.operators.joins import lookup_join
from salesmart.operators.relational import keep_first
from salesmart.session import materialize

MAX_EXACT_QUERIES = 10_000
_MAX_PROBES = 32
_KEY_BATCH_SIZE = 1_024
_HITS_SCHEMA = "query_id long, ids array<long>, scores array<double>"


@dataclass(frozen=True)
class CurveIndex:
    """Materialized `vectors` (id, vector) and `positions` (curve, key, id, block, opens_block)."""

    curves: Curves
    vectors: DataFrame
    positions: DataFrame
    block_rows: int


class SearchWindows(NamedTuple):
    """Per-curve search range of a query: `radius` blocks on either side of each of `probes` keys."""

    probes: int
    radius: int

    @property
    def blocks(self) -> int:
        return self.probes * (2 * self.radius + 1)


def clean_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return (id, vector), dropping null ids and null, zero, partly null or non-finite vectors.

    Deduplicates by id, keeping the smallest vector. Missing trailing components are treated as zero.
    """
    vector = F.col("vector")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    renamed = df.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    valid = renamed.where(
        F.col("id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return materialize(keep_first(valid, ["id"], ["vector"]), "vectors")


def build_index(
    vectors: DataFrame,
    curves: int = 8,
    block_rows: int = 64,
    sample_size: int = 4_096,
    seed: int = 0,
) -> CurveIndex:
    """Index every row of the `clean_vectors` output. The sample only determines the grid scale.

    Key ties are broken by id, so heavily duplicated vectors are spread across blocks.
    """
    dimension = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = to_matrix(
        bounded_sample(vectors, sample_size).toArrow()["vector"], dimension
    )
    fitted_curves = Curves.fit(sample, curves, seed)
    keys = _compute_curve_keys(vectors, fitted_curves, probes=1).drop("probe")
    ordered = add_exclusive_prefix_sum(
        keys, F.lit(1), ["key", "id"], "place", ["curve"]
    )
    block_exprs = (
        f"place DIV {block_rows} AS block",
        f"place % {block_rows} = 0 AS opens_block",
    )
    positions = ordered.selectExpr("curve", "key", "id", *block_exprs)
    return CurveIndex(
        fitted_curves, vectors, materialize(positions, "curve-positions"), block_rows
    )


def nearest_neighbors(
    index: CurveIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    trials: int = 256,
    tile_blocks: int = 256,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate top `k` inner products.

    `queries` must come from `clean_vectors`. Self-matches are excluded and ties go to the smaller
    id. Uses the smallest windows that reach the target `recall` on up to `trials` sampled queries.
    Each task loads one tile of `tile_blocks` consecutive blocks and at most roughly as many queries
    as a tile has rows.
    """
    windows = calibrate_windows(index, bounded_sample(queries, trials), k, recall)
    query_tiles = materialize(
        _assign_query_tiles(index, queries, windows, tile_blocks), "visits"
    )
    # Salt hot tiles to mitigate skew; the `lane` column is the salt.
    num_salts = F.ceil(F.count("*") / (tile_blocks * index.block_rows))
    salt_counts = materialize(
        query_tiles.groupBy("curve", "tile").agg(num_salts.alias("lanes")), "lanes"
    )
    salted_queries = (
        lookup_join(query_tiles, salt_counts, ["curve", "tile"])
        .join(queries, "id")
        .withColumn("lane", F.pmod(F.xxhash64("id"), "lanes"))
    )
    vector_tiles = index.positions.selectExpr(
        "curve", f"block DIV {tile_blocks} AS tile", "id", "block"
    )
    replicated_vectors = (
        lookup_join(vector_tiles, salt_counts, ["curve", "tile"])
        .join(index.vectors, "id")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
    )
    combined = salted_queries.unionByName(
        replicated_vectors, allowMissingColumns=True
    ).drop("lanes")
    radius = windows.radius
    dimension = index.curves.dimension

    def search_tile(table: pa.Table) -> pa.Table:
        is_query = pc.field("block").is_null()
        return search_windows(
            table.filter(is_query), table.filter(~is_query), radius, dimension, k
        )

    return _merge_top_k(
        combined.groupBy("curve", "tile", "lane").applyInArrow(
            search_tile, _HITS_SCHEMA
        ),
        k,
    )


def exact_neighbors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Compute `nearest_neighbors` by brute force, broadcasting up to `MAX_EXACT_QUERIES` queries."""
    query_table = queries.limit(MAX_EXACT_QUERIES + 1).toArrow()
    if len(query_table) > MAX_EXACT_QUERIES:
        raise ValueError(f"brute force takes at most {MAX_EXACT_QUERIES} queries")
    dimension = pc.max(pc.list_value_length(query_table["vector"])).as_py()
    queries_bc = vectors.sparkSession.sparkContext.broadcast(query_table)

    def search_batches(batches: Batches) -> Batches:
        for batch in batches:
            if len(batch) and len(queries_bc.value):
                yield from search_block(
                    queries_bc.value, pa.table(batch), dimension, k
                ).to_batches()

    return _merge_top_k(map_batches(vectors, search_batches, _HITS_SCHEMA), k)


def calibrate_windows(
    index: CurveIndex, trials: DataFrame, k: int, recall: float
) -> SearchWindows:
    """Return the windows with the fewest blocks that reach `recall` on the trial queries."""
    trials = materialize(trials, "trials")
    ground_truth = exact_neighbors(index.vectors, trials, k).selectExpr(
        "query_id", "vec_id AS id"
    )
    # Both broadcasts are bounded: at most one row per (trial, neighbor) or (trial, curve, probe).
    start_blocks = _find_start_blocks(index, trials, _MAX_PROBES).withColumnRenamed(
        "id", "query_id"
    )
    cumulative_window = Window.partitionBy("query_id", "id").orderBy("probe")
    radii = (
        index.positions.join(F.broadcast(ground_truth), "id")
        .join(F.broadcast(start_blocks), ["query_id", "curve"])
        .groupBy("query_id", "id", "probe")
        .agg(F.min(F.abs(F.col("block") - F.col("home"))).alias("blocks"))
        .withColumn("blocks", F.min("blocks").over(cumulative_window))
        .groupBy("probe")
        .agg(F.ceil(F.percentile("blocks", recall)))
    )
    # Even at the end of a curve, a window must contain `k` rows besides the query itself.
    min_radius = k // index.block_rows + 1
    candidates = sorted(
        SearchWindows(probe + 1, max(radius, min_radius))
        for probe, radius in radii.collect()
    )
    return min(
        candidates,
        key=lambda windows: windows.blocks,
        default=SearchWindows(1, min_radius),
    )


def _compute_curve_keys(vectors: DataFrame, curves: Curves, probes: int) -> DataFrame:
    """Compute the Hilbert keys of each vector as (id, curve, probe, key) rows."""

    def compute_keys(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_KEY_BATCH_SIZE):
                keys = curves.keys(to_matrix(chunk["vector"], curves.dimension), probes)
                key_lists = to_list_array(
                    keys.ravel(), np.arange(len(keys) + 1) * keys[0].size
                )
                yield pa.record_batch({"id": chunk["id"], "keys": key_lists})

    keys = materialize(
        map_batches(vectors, compute_keys, "id long, keys array<long>"), "curve-keys"
    )
    exploded = keys.select("id", F.posexplode("keys").alias("n", "key"))
    return exploded.selectExpr(
        "id", f"n DIV {probes} AS curve", f"n % {probes} AS probe", "key"
    )


def _find_start_blocks(index: CurveIndex, queries: DataFrame, probes: int) -> DataFrame:
    """Return (id, curve, probe, home); `home` is the block where rows with the probe's key start."""
    boundaries = index.positions.where("opens_block").selectExpr(
        "id", "curve", "0", "key", "1"
    )
    all_keys = (
        _compute_curve_keys(queries, index.curves, probes)
        .withColumn("is_border", F.lit(0))
        .union(boundaries)
    )
    order_by = ["key", "is_border", "id", "probe"]
    boundary_counts = add_exclusive_prefix_sum(
        all_keys, F.col("is_border"), order_by, "passed", ["curve"]
    )
    start_block_expr = "greatest(passed - 1, 0) AS home"
    return boundary_counts.where("is_border = 0").selectExpr(
        "id", "curve", "probe", start_block_expr
    )


def _assign_query_tiles(
    index: CurveIndex, queries: DataFrame, windows: SearchWindows, tile_blocks: int
) -> DataFrame:
    """Return (id, curve, tile, homes) for each tile that overlaps a query's search windows."""
    last_block = index.positions.agg(F.max("block")).first()[0] or 0
    first_tile = f"greatest(home - {windows.radius}, 0) DIV {tile_blocks}"
    last_tile = f"least(home + {windows.radius}, {last_block}) DIV {tile_blocks}"
    return (
        _find_start_blocks(index, queries, windows.probes)
        .withColumn("tile", F.explode(F.expr(f"sequence({first_tile}, {last_tile})")))
        .groupBy("id", "curve", "tile")
        .agg(F.collect_set("home").alias("homes"))
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge hits from all tiles into the top `k` per query, pruning each batch to bound memory."""

    def prune_batches(batches: Batches) -> Batches:
        for batch in batches:
            (ids, offsets), (scores, _) = from_list_array(
                batch["ids"]
            ), from_list_array(batch["scores"])
            query_ids = np.repeat(batch["query_id"].to_numpy(), np.diff(offsets))
            top_indices = top_k_indices(query_ids, ids, scores, k)
            yield pa.record_batch(
                {"query_id": query_ids, "vec_id": ids, "score": scores}
            ).take(top_indices)

    hits_by_query = hits.repartition("query_id").sortWithinPartitions("query_id")
    candidates = map_batches(
        hits_by_query, prune_batches, "query_id long, vec_id long, score double"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.dense_rank().over(rank_window).alias("rank")
    ranked = candidates.select("query_id", rank, "vec_id", "score")
    return ranked.where(F.col("rank") <= k).distinct()
