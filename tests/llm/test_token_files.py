import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.kernels.grammar import Grammar
from salesmart.llm.queries import default_tokenizer, stored_token_ids
from salesmart.llm.token_files import read_documents, read_range, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    pack_token_ids,
    generate_text,
    token_ids,
)
from tests.support import read_rows, collect_tuples

PHRASES = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 40))
)


def round_trip_grammar(ids) -> Grammar:
    return Grammar.from_bytes(**Grammar.compress(np.array(ids, np.uint32)).to_bytes())


def expected_documents(rows) -> list[tuple]:
    ids = [[*token_ids(text), 2] for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (row[0], start, len(tokens), pack_token_ids(tokens))
        for row, start, tokens in zip(rows, starts, ids)
    ]


@settings(deadline=None, database=None)
@given(PHRASES, st.integers(0, 300), st.integers(0, 300))
def test_any_range_decodes_to_original_ids(phrases, start, stop):
    ids = [token for phrase, repeats in phrases for token in phrase * repeats]
    grammar = round_trip_grammar(ids)
    assert grammar.decode().tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("distinct", [1, 300, 30_000, 70_000])
def test_repeats_compress_to_nested_rules_for_any_vocabulary_size(distinct):
    ids = np.resize(np.random.default_rng(0).permutation(distinct) * 3, 500_000)
    grammar = round_trip_grammar(ids)
    assert len(grammar.symbols) < 0.05 * len(ids) and grammar.expansions.max() > 20
    assert np.array_equal(grammar.decode(), ids)


def test_shard_decodes_when_symbol_space_is_exhausted():
    ids = np.tile(np.random.default_rng(0).integers(32_000, size=90_000), 6)
    grammar = round_trip_grammar(ids)
    assert len(grammar.alphabet) + len(grammar.rules) > 65_000
    assert np.array_equal(grammar.decode(), ids)


def test_edge_case_documents_and_ranges_round_trip(spark, tmp_path):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS, -5), *[(50, "twice")] * 2]
    rows += [(10**15 + seed, generate_text(40, seed)) for seed in range(60)]
    output_dir = f"{tmp_path}/tokens"
    write_token_files(
        documents(spark, rows[::-1]),
        output_dir,
        default_tokenizer(),
        2,
        shard_bytes=900,
    )
    expected = expected_documents(rows)
    assert (
        collect_tuples(read_documents(spark, output_dir).orderBy("start")) == expected
    )
    stream = b"".join(row[-1] for row in expected)
    for start, stop in [(0, 1), (17, 9_000), (8_000, 10**9), (5, 5)]:
        parts = sorted(collect_tuples(read_range(spark, output_dir, start, stop)))
        assert b"".join(ids for _, ids in parts) == stream[4 * start : 4 * stop]


def test_empty_input_writes_empty_output_and_overwrite_fails(spark, tmp_path):
    args = documents(spark, []), f"{tmp_path}/tokens", default_tokenizer(), 2
    write_token_files(*args)
    assert read_documents(spark, f"{tmp_path}/tokens").isEmpty()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(*args)


def test_sample_token_ids_round_trip(spark, sample_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
    )
    expected = [(*row, zlib.crc32(ids)) for *row, ids in expected_documents(rows)]
    assert sorted(collect_tuples(stored_token_ids(spark, sample_dir))) == expected
