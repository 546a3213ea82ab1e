from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm.kernels.hilbert import Curves, hilbert_keys
from salesmart.llm.kernels.inner_products import search_windows
from salesmart.llm.neighbors import (
    build_index,
    calibrate_windows,
    exact_neighbors,
    nearest_neighbors,
    clean_vectors,
)
from salesmart.llm.queries import similar_embeddings
from tests.llm.support import add_conflicting_columns
from tests.support import create_df, read_rows, collect_tuples


def create_vectors_df(spark, rows):
    embeddings_df = add_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", list(rows))
    )
    return clean_vectors(embeddings_df, "vec_id", "embedding")


def brute_force_neighbors(vectors: dict, query_ids, k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    rows = []
    for query in query_ids:
        scores = np.cumsum(matrix * vectors[query], axis=1)[:, -1]
        top_k = [n for n in np.lexsort((ids, -scores)) if ids[n] != query][:k]
        rows += [(query, rank, ids[n], scores[n]) for rank, n in enumerate(top_k, 1)]
    return rows


def assert_high_recall(actual: list[tuple], vectors: dict, query_ids, k: int) -> None:
    expected = brute_force_neighbors(vectors, query_ids, k)
    actual = sorted(actual)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    for query, _, neighbor, score in actual:
        assert query != neighbor and score == pytest.approx(
            np.dot(vectors[query], vectors[neighbor])
        )
    pairs = [
        {(query, neighbor) for query, _, neighbor, _ in rows}
        for rows in (actual, expected)
    ]
    assert len(pairs[0]) == len(actual) and len(pairs[0] & pairs[1]) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_probe_keys_are_distinct_and_start_with_vector_key():
    vectors = np.random.default_rng(2).standard_normal((50, 24))
    curves = Curves.fit(vectors, 3, seed=0)
    keys = curves.keys(vectors, probes=9)
    assert keys.shape == (50, 3, 9) and (keys[:, :, :1] == curves.keys(vectors)).all()
    assert (np.diff(np.sort(keys)) > 0).all()


def test_tile_search_matches_brute_force_within_query_windows():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-2, 3, (95, 4)).astype(float)
    ids = rng.permutation(95)
    tile = pa.table(
        {"id": ids, "vector": vectors[ids].tolist(), "block": 10 + ids // 10}
    )
    centers = {0: [9], 41: [14, 15, 11], 94: [20], 7: [10, 19]}
    queries = {
        "id": list(centers),
        "vector": vectors[list(centers)].tolist(),
        "homes": [*centers.values()],
    }
    hits = search_windows(
        pa.table(queries), tile, radius=1, dimension=4, k=6
    ).to_pylist()
    assert [hit["query_id"] for hit in hits] == list(centers)
    for hit in hits:
        query = hit["query_id"]
        candidates = [
            n
            for n in range(95)
            if any(abs(10 + n // 10 - c) <= 1 for c in centers[query])
        ]
        expected = brute_force_neighbors(
            {n: vectors[n] for n in {query, *candidates}}, [query], 6
        )
        assert list(zip(hit["ids"], hit["scores"])) == [row[2:] for row in expected]


def test_calibrated_windows_scan_under_half_of_unclustered_data(spark):
    matrix = np.random.default_rng(4).standard_normal((20_000, 24))
    vectors_df = create_vectors_df(spark, enumerate(matrix.tolist()))
    index = build_index(vectors_df, curves=8, block_rows=16)
    windows = calibrate_windows(
        index, vectors_df.where("id % 200 = 0"), k=10, recall=0.9
    )
    assert windows.probes > 1 and 8 * 16 * windows.blocks < len(matrix) / 2


@pytest.mark.parametrize("tile_blocks", [4, 256])
@pytest.mark.parametrize("kind", ["clustered", "uneven lengths", "a third are copies"])
def test_recall_with_many_small_blocks(spark, kind, tile_blocks):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3_000, 24))
    if kind == "clustered":
        matrix += 4 * rng.standard_normal((60, 24))[rng.integers(60, size=3_000)]
    elif kind == "uneven lengths":
        matrix *= rng.lognormal(0, 0.5, (3_000, 1))
    else:
        matrix[::3] = matrix[0]
    vectors_by_id = dict(enumerate(matrix.tolist()))
    vectors_df = create_vectors_df(spark, vectors_by_id.items())
    index = build_index(vectors_df, block_rows=40)
    queries_df = vectors_df.where("id % 10 = 0")
    neighbors_df = nearest_neighbors(
        index, queries_df, k=10, trials=100, tile_blocks=tile_blocks
    )
    assert_high_recall(
        collect_tuples(neighbors_df), vectors_by_id, range(0, 3_000, 10), 10
    )


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    valid = {-20: [1, 0], 0: [1, 0], 3: [1, 0], 4: [-2, 1]}
    valid |= {5: [1e150, 0], 6: [0, 1e-200], 7: [3, 0]}
    invalid = [None, [], [0, 0], [1, None], [float("nan"), 1], [1, float("-inf")]]
    rows = [
        *{**valid, 7: [3]}.items(),
        (3, [1, 0]),
        (None, [1, 1]),
        *enumerate(invalid, 20),
    ]
    vectors_df = create_vectors_df(spark, rows)
    expected = brute_force_neighbors(valid, valid, 20)
    assert (
        sorted(
            collect_tuples(nearest_neighbors(build_index(vectors_df), vectors_df, 20))
        )
        == expected
    )
    assert sorted(
        collect_tuples(exact_neighbors(vectors_df, vectors_df, 2))
    ) == brute_force_neighbors(valid, valid, 2)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbors_without_candidates(spark, rows):
    vectors_df = create_vectors_df(spark, rows)
    assert nearest_neighbors(build_index(vectors_df), vectors_df, 3).isEmpty()


def test_recall_on_sample(spark, sample_dir):
    vectors_by_id = {
        row["vec_id"]: row["embedding"] for row in read_rows(sample_dir, "embeddings")
    }
    query_ids = sorted(vec_id for vec_id in vectors_by_id if vec_id % 20 == 0)
    assert_high_recall(
        collect_tuples(similar_embeddings(spark, sample_dir)),
        vectors_by_id,
        query_ids,
        20,
    )
