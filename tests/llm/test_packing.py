import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from salesmart.llm.packing_plan import plan_packing
from salesmart.llm.queries import default_tokenizer, packed_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    pack_token_ids,
    generate_text,
    token_ids,
    add_conflicting_columns,
)
from tests.support import collect_multiset, create_df, read_rows, collect_tuples


def count_packed_sequences(counts: dict, capacity: int) -> int:
    """Count planned sequences, asserting that each piece is packed once and within capacity."""
    patterns = plan_packing(counts, capacity)
    packed = Counter()
    for pattern in patterns:
        assert 0 < pattern.tokens <= capacity and pattern.sequences > 0
        packed.update(
            {size: count * pattern.sequences for size, count in pattern.pieces.items()}
        )
    assert packed == counts
    return sum(pattern.sequences for pattern in patterns)


def expected_pieces(rows, capacity: int) -> Counter:
    return Counter(
        (doc_id, start // capacity, start, len(piece), pack_token_ids(piece))
        for doc_id, text in rows
        for ids in [[*token_ids(text), 0]]
        for start in range(0, len(ids), capacity)
        for piece in [ids[start : start + capacity]]
    )


def get_sequence_lengths(packed_df, capacity: int) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == lengths[sequence_id] and offset + length <= capacity
        lengths[sequence_id] += length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_packing_plan_is_complete_and_at_least_half_full(counts):
    total_tokens = sum(length * count for length, count in counts.items())
    assert count_packed_sequences(counts, 40) <= 2 * total_tokens // 40 + 1


@pytest.mark.parametrize(
    "lengths, capacity, fewest",
    [
        ([5, 4, 4, 3, 2, 2], 10, 2),
        ([44, 24, 24, 22, 21, 17, 8, 8, 6, 6], 60, 3),
        ([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, 100, 9),
        ([1_100] * 100 + [512] * 100, 2_048, 100),
        ([4, 3], 10, 1),
    ],
)
def test_known_cases_are_packed_optimally(lengths, capacity, fewest):
    assert count_packed_sequences(Counter(lengths), capacity) == fewest


@pytest.mark.parametrize("scale", [1, 10**7])
def test_lognormal_lengths_pack_near_lower_bound_at_any_scale(scale):
    lengths = np.random.default_rng(0).lognormal(6.4, 1, 5_000).astype(int) % 2_048 + 1
    counts = {
        length: count * scale for length, count in Counter(lengths.tolist()).items()
    }
    assert (
        count_packed_sequences(counts, 2_048)
        <= 1.001 * scale * lengths.sum() / 2_048 + 1
    )


def test_chunks_packs_and_assembles_edge_case_documents(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(50, generate_text(9, 1))] * 30,
    ]
    rows += [(60 + extra, "a " * (62 + extra)) for extra in range(3)]
    packed_df = pack_pieces(
        chunk_documents(documents(spark, rows), default_tokenizer(), 64, 0), 64
    )
    assert collect_multiset(packed_df.drop("sequence_id", "offset")) == expected_pieces(
        rows, 64
    )
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert [len(sequences[n]) // 4 for n in sorted(sequences)] == get_sequence_lengths(
        packed_df, 64
    )
    for sequence_id, offset, ids in collect_tuples(
        packed_df["sequence_id", "offset", "ids"]
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_invalid_lengths_get_null_offsets_and_columns_are_preserved(spark):
    pieces_df = add_conflicting_columns(
        create_df(spark, "length int", [(None,), (0,), (-1,), (11,), (10,)])
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert sorted(packed_df.columns) == sorted(pieces_df.columns)
    offsets = dict(collect_tuples(packed_df["length", "offset"]))
    assert offsets == {None: None, 0: None, -1: None, 11: None, 10: 0}


def test_supports_map_columns_and_dotted_column_names(spark):
    pieces_df = spark.range(2).selectExpr(
        "5 AS length", "map('id', id) AS row", "id AS `meta.id`"
    )
    packed = pack_pieces(pieces_df, 10).orderBy("`meta.id`").collect()
    assert [piece[:4] for piece in packed] == [
        (5, {"id": 0}, 0, 0),
        (5, {"id": 1}, 1, 0),
    ]
    assert {piece.offset for piece in packed} == {0, 5}


def test_empty_input_produces_no_sequences(spark):
    pieces_df = chunk_documents(documents(spark, []), default_tokenizer(), 64, 0)
    assert pack_pieces(pieces_df, 64).isEmpty()


def test_sample_packing_is_near_optimal(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 2_048)
    ]
    packed_df = packed_documents(spark, sample_dir)
    assert collect_multiset(packed_df.drop("sequence_id", "offset")) == Counter(
        expected
    )
    sequence_lengths = get_sequence_lengths(packed_df, 2_048)
    assert len(sequence_lengths) <= sum(sequence_lengths) // 2_048 + 2
