"""Exact Jaccard similarity self-join on word shingles, for clustering near-duplicate documents.

1. Deduplicate identical shingle sets, identifying each set by its smallest document id.
2. Apply a prefix filter in hash order to prune sets that overlap too little with all other sets
   combined. This prunes most of a typical corpus and shuffles under a third of the shingles.
3. Reduce the remaining sets to their shared shingles, sorted by ascending frequency. Deduplicate
   again to merge sets that differ only in unique shingles, such as pages from one template.
4. Partition the sets into tiles of bounded size, co-locating likely matches. A set probes only
   the tiles that index one of its prefix shingles.
5. Join each tile to a bounded share of its probe sets per task (`kernels.skip_join`). Tasks return
   link counts and a spanning forest, so a component is never expanded into all of its pairs.

Counting links requires a comparison for every similar pair. If only components are needed, steps
4 and 5 run twice instead, and the second pass skips tiles that a set is already connected to.

Shingles are compared by 64-bit hashes and full sets by 128-bit hashes.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.kernels.shingles import ShingleSets
from salesmart.llm.kernels.skip_join import join_tile
from salesmart.llm.runtime import (
    Batches,
    Materializer,
    filter_by_ids,
    map_batches,
    temporary_steps,
    slice_text_batches,
    add_exclusive_prefix_sum,
    sanitized_text,
)
from salesmart.operators.joins import lookup_join
from salesmart.operators.relational import keep_first
from salesmart.session import materialize

_SET_KEY_COLUMNS = ["digest", "check", "size"]
# Matching sets must share one prefix shingle per this many shingles, rather than one in total.
_SHINGLES_PER_WITNESS = 12
# Fixed weight added to each set's shingle count, which also caps the number of tiny sets per tile.
_SET_OVERHEAD = 64
_PROBES_PER_INDEXED_SET = 2


def jaccard_components(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    tile_shingles: int = 2**19,
    count_links: bool = True,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) for every document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingle set holds its
    distinct `width`-word n-grams, or its whole text if that is shorter. Two documents are linked if
    their Jaccard similarity is at least `threshold`. `component_id` is the smallest id in the
    connected component, and `n_links` counts direct matches. Disabling `count_links` omits that
    column and computes the same components at far lower cost when they are large.

    Null or blank text has an empty set and matches nothing. Rows with a null id are dropped.
    Duplicate ids count once, using one of their texts chosen deterministically.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the width positive"
        )
    ratio = Fraction(threshold).limit_denominator(10_000)
    texts = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), sanitized_text()
    )
    with temporary_steps(documents.sparkSession) as store:
        prefixes = store(_build_shingle_sets(texts, width, ratio), "prefixes")
        members = materialize(
            keep_first(prefixes, ["doc_id"], _SET_KEY_COLUMNS), "set-members"
        )
        sets = members.where("size > 0").groupBy(*_SET_KEY_COLUMNS)
        sets = store(
            sets.agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "sets"
        )

        candidates = store(_find_candidate_sets(sets, prefixes, ratio), "suspects")
        full_sets = store(_build_full_sets(texts, candidates, width), "whole-sets")
        sorted_sets = store(
            _sort_shingles_by_frequency(full_sets, ratio, store), "ordered-sets"
        )
        equivalent_sets = store(
            _group_equivalent_sets(sorted_sets, ratio, store), "twins"
        )
        tiles = store(
            _assign_tiles(sorted_sets, equivalent_sets, tile_shingles), "tiles"
        )
        find_edges = _find_all_edges if count_links else _find_connecting_edges
        edges = find_edges(tiles, ratio, tile_shingles, store)
        set_components = materialize(
            _assign_components(sets, equivalent_sets, edges), "groups"
        )
    components = lookup_join(members, set_components, _SET_KEY_COLUMNS, "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    return components if count_links else components.drop("n_links")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the rows with the smallest `doc_id` in each component, dropping null ids.

    Rows with the same id and text are deduplicated deterministically.
    """
    components = jaccard_components(documents, count_links=False, **options)
    duplicates = components.where("doc_id != component_id")
    return filter_by_ids(
        _deduplicate_documents(documents.where("doc_id IS NOT NULL")),
        duplicates,
        "left_anti",
    )


def _deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Return one row per id and text. Only rows with duplicate ids are grouped by text."""
    duplicate_ids = materialize(
        documents.groupBy("doc_id").count().where("count > 1"), "repeated-ids"
    )
    if duplicate_ids.isEmpty():
        return documents
    duplicates = filter_by_ids(documents, duplicate_ids, "left_semi")
    rows = duplicates.select(
        "doc_id", F.sha2("text", 256).alias("digest"), F.struct("*").alias("row")
    )
    first_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    deduplicated = rows.groupBy("doc_id", "digest").agg(first_row).select("row.*")
    return filter_by_ids(documents, duplicate_ids, "left_anti").unionByName(
        deduplicated
    )


def _build_shingle_sets(
    texts: DataFrame, width: int, ratio: Fraction = Fraction(0)
) -> DataFrame:
    """Build each text's shingle set, truncated to the filter prefix if `ratio` is given."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            sets = ShingleSets.of(batch["text"], width)
            max_missing = sets.sizes * (1 - ratio).numerator // (1 - ratio).denominator
            min_shared = -(-sets.sizes // _SHINGLES_PER_WITNESS)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": sets.digest(seed=1),
                    "check": sets.digest(seed=2),
                    "size": sets.sizes,
                    "shingles": sets.smallest(
                        np.minimum(max_missing + min_shared, sets.sizes)
                    ),
                }
            )

    schema = "doc_id long, digest long, check long, size long, shingles array<long>"
    return map_batches(texts, shingle_batches, schema)


def _ceil_multiply(count: Column, fraction: Fraction) -> Column:
    """Compute ceil(count * fraction) using integer arithmetic."""
    numerator, denominator = fraction.as_integer_ratio()
    return F.call_function(
        "div", count * numerator + (denominator - 1), F.lit(denominator)
    )


def _find_candidate_sets(
    sets: DataFrame, prefixes: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the sets whose prefixes overlap enough with other prefixes to allow a match.

    A match lacks at most m of a set's shingles, so their first c common shingles lie among the
    set's first m + c. That is the prefix length, with c growing with the set size. Matching
    prefixes therefore share at least c shingles, where c is taken at the smallest match size.
    """
    unshared_counts = (
        prefixes.select("digest", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("digest").alias("digest"), F.max("digest").alias("other"))
        .where("digest = other")
        .groupBy("digest")
        .agg(F.count("*").alias("unshared"))
    )
    size = F.col("size")
    overlap_rate = Fraction(1, _SHINGLES_PER_WITNESS)
    min_match_size = _ceil_multiply(size, ratio)
    prefix_length = F.least(
        size - min_match_size + _ceil_multiply(size, overlap_rate), size
    )
    shared_count = prefix_length - F.coalesce("unshared", F.lit(0))
    sets_with_counts = sets.join(unshared_counts, "digest", "left")
    return sets_with_counts.where(
        shared_count >= _ceil_multiply(min_match_size, overlap_rate)
    )


def _build_full_sets(texts: DataFrame, sets: DataFrame, width: int) -> DataFrame:
    """Build (id, size, copies, shingles) for `sets` from their representative documents."""
    representatives = sets.withColumn("doc_id", F.col("id"))
    full_sets = _build_shingle_sets(
        filter_by_ids(texts, representatives, "left_semi"), width
    )
    deduplicated = full_sets.join(
        representatives, ["doc_id", *_SET_KEY_COLUMNS]
    ).dropDuplicates(["doc_id", *_SET_KEY_COLUMNS])
    return deduplicated.select("id", "size", "copies", "shingles")


def _sort_shingles_by_frequency(
    sets: DataFrame, ratio: Fraction, store: Materializer
) -> DataFrame:
    """Keep each set's shared shingles, rarest first, and drop sets with too few to match."""
    entries = sets.select("id", F.explode("shingles").alias("shingle"))
    counts = store(
        entries.groupBy("shingle").count().where("count > 1"), "shingle-counts"
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "shingle")))
    shared_entries = lookup_join(entries, counts, "shingle")
    sorted_shingles = shared_entries.groupBy("id").agg(
        by_frequency["shingle"].alias("shingles")
    )
    sorted_sets = sorted_shingles.join(sets.drop("shingles"), "id")
    return sorted_sets.where(F.size("shingles") >= _ceil_multiply(F.col("size"), ratio))


def _group_equivalent_sets(
    sets: DataFrame, ratio: Fraction, store: Materializer
) -> DataFrame:
    """Assign each set a `leader`: the smallest id with the same size and shared shingles.

    Equivalent sets are equally similar to any other set, so only the leader is joined, weighted by
    `all_copies`. They overlap each other in just the shared shingles, which determines
    `twin_links`, a document's link count to the other equivalent sets.
    """
    meets_threshold = F.size("shingles") >= _min_overlap(2 * F.col("size"), ratio)
    fingerprints = sets.withColumns(
        {
            "digest": F.xxhash64("shingles"),
            "check": F.xxhash64(F.reverse("shingles")),
            "are_linked": meets_threshold,
            "weight": F.size("shingles") + _SET_OVERHEAD,
            # Bottom-k sketch: similar sets are likely to share their smallest hashes.
            "smallest": F.slice(F.sort_array("shingles"), 1, 4),
        }
    )
    fingerprints = store(fingerprints.drop("shingles"), "shared-digests")
    leaders = fingerprints.groupBy(*_SET_KEY_COLUMNS).agg(
        F.min("id").alias("leader"), F.sum("copies").alias("all_copies")
    )
    equivalent_sets = lookup_join(
        fingerprints, store(leaders, "leaders"), _SET_KEY_COLUMNS
    ).drop(*_SET_KEY_COLUMNS)
    return equivalent_sets.withColumn(
        "twin_links", F.expr("if(are_linked, all_copies - copies, 0)")
    )


def _assign_tiles(
    sets: DataFrame, equivalent_sets: DataFrame, tile_shingles: int
) -> DataFrame:
    """Assign each leader set a `tile` from its offset (`place`) in bottom-k sketch order."""
    leaders = equivalent_sets.where("id = leader").selectExpr(
        "id", "all_copies copies", "weight", "smallest"
    )
    offsets = add_exclusive_prefix_sum(
        leaders, F.col("weight"), ["smallest", "id"], "place"
    ).drop("smallest")
    tile_assignments = offsets.withColumn("tile", F.expr(f"place DIV {tile_shingles}"))
    return sets.drop("copies").join(tile_assignments, "id")


def _find_all_edges(
    sets: DataFrame, ratio: Fraction, tile_shingles: int, store: Materializer
) -> DataFrame:
    """Return (node, peer, links) edges with complete link counts."""
    entries = _explode_prefixes(sets, ratio)
    tile_index = store(_build_tile_index(entries, ratio), "tile-directory")
    probes = store(_find_candidate_tiles(entries, tile_index, ratio), "visits")
    return store(_join_tiles(sets, probes, ratio, tile_shingles), "tile-links")


def _find_connecting_edges(
    sets: DataFrame, ratio: Fraction, tile_shingles: int, store: Materializer
) -> DataFrame:
    """Return enough edges to produce the same components as `_find_all_edges`.

    The first pass probes one tile per prefix shingle, which connects most of even a very large
    component. The second runs only the remaining probes that could reach another component.
    """
    entries = _explode_prefixes(sets, ratio)
    first_tile = F.min(F.struct("least_size", "tile", "most_left")).alias("first")
    first_tiles = (
        _build_tile_index(entries, ratio)
        .groupBy("shingle")
        .agg(first_tile, F.count("*").alias("tiles"))
    )
    first_tiles = store(
        first_tiles.select("shingle", "first.*", "tiles"), "first-tiles"
    )
    probes = store(_find_candidate_tiles(entries, first_tiles, ratio), "visits")
    edges = store(_join_tiles(sets, probes, ratio, tile_shingles), "tile-links")
    multi_tile_shingles = first_tiles.where("tiles > 1").select("shingle")
    if multi_tile_shingles.isEmpty():
        return edges

    components = connected_components(edges)
    pending_entries = lookup_join(entries, multi_tile_shingles, "shingle", "left_semi")
    grouped = pending_entries.join(components, F.col("id") == F.col("node"), "left")
    grouped = grouped.select(
        *entries.columns, F.coalesce("component", "id").alias("group")
    )
    grouped = store(grouped, "grouped-entries")
    cross_group_index = store(
        _build_cross_group_index(grouped, ratio, store), "foreign-tiles"
    )
    remaining_probes = store(
        _find_candidate_tiles(grouped, cross_group_index, ratio, "group").subtract(
            probes
        ),
        "visits",
    )
    cross_group_edges = store(
        _join_tiles(sets, remaining_probes, ratio, tile_shingles), "tile-links"
    )
    # Replace the first pass's edges with a star graph per component, which has already converged.
    star_edges = components.selectExpr(
        "explode(array(node, component)) node", "component peer", "1 links"
    )
    return star_edges.unionByName(cross_group_edges)


def _min_overlap(size_sum: Column, ratio: Fraction) -> Column:
    return _ceil_multiply(size_sum, ratio / (1 + ratio))


def _explode_prefixes(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return a row per set and prefix shingle. `left` counts the shingles from that position on."""
    prefix_length = F.greatest(
        F.size("shingles") - _ceil_multiply(F.col("size"), ratio) + 1, F.lit(0)
    )
    prefix = F.slice("shingles", 1, prefix_length.cast("int"))
    entries = sets.select("*", F.posexplode(prefix).alias("position", "shingle"))
    suffix_length = F.col("weight") - _SET_OVERHEAD - F.col("position")
    return entries.select(
        "id", "size", "weight", "tile", "shingle", suffix_length.alias("left")
    )


def _build_tile_index(
    entries: DataFrame, ratio: Fraction, *extra_aggs: Column
) -> DataFrame:
    """Build the shingle-to-tile inverted index: (shingle, tile, least_size, most_left)."""
    indexed = entries.where(F.col("left") >= _min_overlap(2 * F.col("size"), ratio))
    return indexed.groupBy("shingle", "tile").agg(
        F.min("size").alias("least_size"), F.max("left").alias("most_left"), *extra_aggs
    )


def _passes_positional_filter(ratio: Fraction) -> Column:
    """Check whether a prefix entry and an index row have enough remaining shingles to match."""
    required_overlap = _min_overlap(F.col("size") + F.col("least_size"), ratio)
    return F.least("left", "most_left") >= required_overlap


def _build_cross_group_index(
    entries: DataFrame, ratio: Fraction, store: Materializer
) -> DataFrame:
    """Build a tile index per `group`, excluding rows that cover only that group's own sets."""
    only_group = F.when(F.min("group") == F.max("group"), F.min("group")).alias(
        "only_group"
    )
    tile_index = store(_build_tile_index(entries, ratio, only_group), "tile-directory")
    group_bounds = entries.groupBy("shingle", "group").agg(
        F.min("size").alias("size"),
        F.max("size").alias("largest"),
        F.max("left").alias("left"),
    )
    join_condition = F.expr(
        "NOT group <=> only_group AND least_size <= largest"
    ) & _passes_positional_filter(ratio)
    matches = lookup_join(
        store(group_bounds, "askers"), tile_index, "shingle", where=join_condition
    )
    return matches.select("shingle", "group", "tile", "least_size", "most_left")


def _find_candidate_tiles(
    entries: DataFrame, tile_index: DataFrame, ratio: Fraction, *join_keys: str
) -> DataFrame:
    """Return (id, weight, tile) for each indexed tile that may hold a match preceding the set."""
    precedes = F.expr("least_size < size OR least_size = size AND tile <= home")
    probe_entries = entries.withColumnRenamed("tile", "home")
    matches = lookup_join(
        probe_entries,
        tile_index,
        ["shingle", *join_keys],
        where=precedes & _passes_positional_filter(ratio),
    )
    return matches.select("id", "weight", "tile").distinct()


def _join_tiles(
    sets: DataFrame, probes: DataFrame, ratio: Fraction, tile_shingles: int
) -> DataFrame:
    """Return (node, peer, links) for all tiles. Hot tiles are salted by `lane` to limit skew."""
    num_salts = F.ceil(F.sum("weight") / (_PROBES_PER_INDEXED_SET * tile_shingles))
    salt_counts = materialize(
        probes.groupBy("tile").agg(num_salts.alias("lanes")), "lanes"
    )
    columns = ["tile", "lane", "id", "size", "copies", "place", "shingles"]
    build_side = lookup_join(sets, salt_counts, "tile").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    probe_side = (
        lookup_join(probes, salt_counts, "tile")
        .withColumn("lane", F.pmod(F.xxhash64("id"), "lanes"))
        .join(sets.drop("tile", "weight"), "id")
    )
    combined = build_side.select(*columns, F.lit(False).alias("visiting")).union(
        probe_side.select(*columns, F.lit(True))
    )

    def join_group(table: pa.Table) -> pa.Table:
        is_probe = pc.field("visiting")
        return join_tile(
            table.filter(~is_probe), table.filter(is_probe).sort_by("place"), ratio
        )

    return combined.groupBy("tile", "lane").applyInArrow(
        join_group, "node long, peer long, links long"
    )


def _assign_components(
    sets: DataFrame, equivalent_sets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return `component_id` and `n_links` for every set whose documents have at least one link."""
    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    leaders = link_counts.join(connected_components(edges), "node", "left")
    set_links = equivalent_sets.join(
        leaders, F.col("leader") == F.col("node"), "left"
    ).selectExpr(
        "id",
        "coalesce(component, leader) AS component",
        "coalesce(links, 0) + twin_links AS links",
    )
    components = sets.join(set_links.where("links > 0"), "id", "left").select(
        *_SET_KEY_COLUMNS,
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return components.where("n_links > 0")
