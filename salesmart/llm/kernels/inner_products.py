"""Exact top-k inner product search of a set of queries against a block of vectors."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from salesmart.llm.kernels.arrays import (
    from_list_array,
    lengths_to_offsets,
    ranges,
    to_list_array,
)

_PRODUCT_BATCH_SIZE = 2**20
_PAIR_BATCH_SIZE = 2**12


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, truncated or zero-padded to `dimension`."""
    values, offsets = from_list_array(vectors)
    lengths = np.minimum(np.diff(offsets), dimension)
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = values[
        ranges(offsets[:-1], lengths)
    ]
    return matrix


def top_k_indices(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top `k` distinct hits, sorted by query, descending score and id."""
    order = np.lexsort((ids, -scores, queries))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(queries[order]) != 0) | (np.diff(ids[order]) != 0)
    order = order[is_first]
    return order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
    ]


def search_block(
    queries: pa.Table, block: pa.Table, dimension: int, k: int
) -> pa.Table:
    """Return (query_id, ids, scores) with each query's top `k` rows in the block, excluding self-matches."""
    ids = block["id"].to_numpy()
    block_matrix = to_matrix(block["vector"], dimension)
    max_abs_value = np.abs(block_matrix).max()
    results = []
    for batch in queries.to_batches(max(_PRODUCT_BATCH_SIZE // len(ids), 1)):
        query_matrix = to_matrix(batch["vector"], dimension)
        query_idx, row_idx = _select_candidates(
            query_matrix @ block_matrix.T, query_matrix, max_abs_value, k + 1
        )
        results.append(
            _rerank(
                batch["id"].to_numpy(),
                query_matrix,
                query_idx,
                ids,
                block_matrix,
                row_idx,
                k,
            )
        )
    return pa.concat_tables(results)


def search_windows(
    queries: pa.Table, tile: pa.Table, radius: int, dimension: int, k: int
) -> pa.Table:
    """Search like `search_block`, but only rows whose `block` is within `radius` of one of a query's `homes`."""
    tile = tile.sort_by("block")
    ids = tile["id"].to_numpy()
    tile_matrix = to_matrix(tile["vector"], dimension)
    blocks, block_sizes = np.unique(tile["block"].to_numpy(), return_counts=True)
    max_abs_value = np.abs(tile_matrix).max()
    results = []
    for batch in queries.combine_chunks().to_batches(
        max(_PRODUCT_BATCH_SIZE // len(ids), 1)
    ):
        query_matrix, (query_blocks, offsets) = to_matrix(
            batch["vector"], dimension
        ), from_list_array(batch["homes"])
        in_window = np.logical_or.reduceat(
            np.abs(query_blocks[:, None] - blocks) <= radius, offsets[:-1]
        )
        # Pack each query's blocks contiguously so that skipped blocks cost nothing.
        slots = np.cumsum(in_window, axis=1) - 1
        shape = len(query_matrix), slots.max() + 1, block_sizes.max()
        products = np.full(shape, -np.inf)
        row_lookup = np.full(shape, -1, np.int32)
        for block_idx, (start, stop) in enumerate(
            pairwise(lengths_to_offsets(block_sizes).tolist())
        ):
            active_idx = np.flatnonzero(in_window[:, block_idx])
            cells = active_idx, slots[active_idx, block_idx], slice(stop - start)
            products[cells], row_lookup[cells] = query_matrix[active_idx] @ tile_matrix[
                start:stop
            ].T, np.arange(start, stop)
        query_idx, cell_idx = _select_candidates(
            products.reshape(len(query_matrix), -1), query_matrix, max_abs_value, k + 1
        )
        row_idx = row_lookup.reshape(len(query_matrix), -1)[query_idx, cell_idx]
        query_idx = query_idx[row_idx >= 0]
        row_idx = row_idx[row_idx >= 0]
        results.append(
            _rerank(
                batch["id"].to_numpy(),
                query_matrix,
                query_idx,
                ids,
                tile_matrix,
                row_idx,
                k,
            )
        )
    return pa.concat_tables(results)


def _select_candidates(
    products: np.ndarray, query_matrix: np.ndarray, max_abs_value: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of products in each query's top `k` or within rounding error of the cutoff."""
    cutoff_idx = max(products.shape[1] - k, 0)
    error_bound = (
        np.abs(query_matrix).sum(axis=1)
        * max_abs_value
        * query_matrix.shape[1]
        * 2.0**-50
    )
    return np.nonzero(
        ~(
            products
            < (np.partition(products, cutoff_idx)[:, cutoff_idx] - error_bound)[:, None]
        )
    )


def _rerank(
    query_ids: np.ndarray,
    query_matrix: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    corpus_matrix: np.ndarray,
    row_idx: np.ndarray,
    k: int,
) -> pa.Table:
    """Rerank the (`query_idx`, `row_idx`) pairs by exact inner product and return each query's top `k`."""
    query_idx, row_idx = (
        indices[query_ids[query_idx] != ids[row_idx]]
        for indices in (query_idx, row_idx)
    )
    scores = _exact_products(query_matrix, query_idx, corpus_matrix, row_idx)
    top_idx = top_k_indices(query_idx, ids[row_idx], scores, k)
    offsets = lengths_to_offsets(
        np.bincount(query_idx[top_idx], minlength=len(query_matrix))
    )
    hits = {
        "ids": to_list_array(ids[row_idx[top_idx]], offsets),
        "scores": to_list_array(scores[top_idx], offsets),
    }
    return pa.table({"query_id": query_ids, **hits})


def _exact_products(
    query_matrix: np.ndarray,
    query_idx: np.ndarray,
    corpus_matrix: np.ndarray,
    row_idx: np.ndarray,
) -> np.ndarray:
    """Sum each inner product in component order, since matmul can round identical pairs differently."""
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        scores[batch] = np.cumsum(
            query_matrix[query_idx[batch]] * corpus_matrix[row_idx[batch]], axis=1
        )[:, -1]
    return scores + 0.0
