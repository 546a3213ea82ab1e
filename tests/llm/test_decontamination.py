import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.decontamination import decontaminate, find_benchmark_items
from salesmart.llm.kernels.arrays import mix64, lengths_to_offsets
from salesmart.llm.kernels.edit_index import (
    ItemIndex,
    find_best_alignment,
    apply_random_edits,
)
from salesmart.llm.queries import benchmark_leaks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)
from tests.support import collect_multiset, create_df, read_rows, collect_tuples


def benchmark(spark, rows):
    return add_conflicting_columns(
        create_df(spark, "item_id long, text string", list(rows))
    )


def reference_alignment(item: list, text: list) -> tuple[int, int]:
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, item_word in enumerate(item):
            substitution_cost = prev_column[i] + (item_word != word)
            column.append(
                min(substitution_cost, prev_column[i + 1] + 1, column[-1] + 1)
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
def test_bit_parallel_alignment_matches_dynamic_programming(item, text):
    assert find_best_alignment(item, text) == reference_alignment(item, text)


@pytest.mark.parametrize("shortest, longest", [(1, 12), (15, 60), (61, 400)])
def test_meets_target_recall_with_max_allowed_edits(shortest, longest):
    rng = np.random.default_rng(5)

    def generate_word_hashes(length: int) -> np.ndarray:
        return mix64(rng.zipf(1.2, length).astype(np.uint64))

    items = [
        generate_word_hashes(rng.integers(shortest, longest + 1)) for _ in range(120)
    ]
    variants = [apply_random_edits(item, len(item) // 5, rng) for item in items]
    texts = [
        np.concatenate(
            [generate_word_hashes(n % 31), variant, generate_word_hashes(n % 3)]
        )
        for n, variant in enumerate(variants)
    ]
    index = ItemIndex(items, edit_share=0.2, recall=0.95, seed=0)
    matches = index.search(
        np.concatenate(texts), lengths_to_offsets(list(map(len, texts)))
    )
    assert sum(
        text_idx == item_idx for text_idx, item_idx, _, _ in matches
    ) >= 0.95 * len(items)
    for text_idx, item_idx, distance, _ in matches[:40]:
        assert distance <= len(items[item_idx]) // 5
        assert (
            distance
            == reference_alignment(items[item_idx].tolist(), texts[text_idx].tolist())[
                0
            ]
        )


@pytest.mark.parametrize("block_bytes", [2**22, 500])
def test_matches_equal_brute_force(spark, block_bytes):
    items = [words(length, seed) for seed, length in enumerate((12, 20, 33, 70, 130))]
    texts = [words(60, 100)]
    for item in items:
        half = len(item) // 2
        variants = (
            item,
            item[1:],
            [*item[:half], "new", *item[half:]],
            item[:half],
            item[::-1],
        )
        texts += [
            words(n * 9, n + 50) + variant + words(n % 2, 7)
            for n, variant in enumerate(variants)
        ]
    expected = [
        (doc_id, item_id, len(item), *alignment)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (alignment := reference_alignment(item, text))[0] <= len(item) // 5
    ]
    matches = find_benchmark_items(
        documents(spark, enumerate(",\n".join(text).upper() for text in texts)),
        benchmark(spark, enumerate(map(" ".join, items))),
        block_bytes=block_bytes,
    )
    assert len(expected) == 15 and sorted(collect_tuples(matches)) == expected


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_text(25, 1)
    items = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!")]
    )
    leaks = [
        (50, f"{generate_text(300_000, 2)} {item}"),
        (51, f"{item} {item}"),
        (51, item),
        (None, item),
    ]
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), *leaks])
    matches = collect_multiset(
        find_benchmark_items(docs, items).select("doc_id", "item_id", "end_word")
    )
    expected_counts = {(50, 300_025): 1, (51, 25): 2, (None, 25): 1}
    assert matches == {
        (doc_id, item_id, end): count
        for (doc_id, end), count in expected_counts.items()
        for item_id in (1, None)
    }
    assert collect_multiset(decontaminate(docs, items)) == collect_multiset(
        docs.where("doc_id < 50")
    )


def test_matches_do_not_span_document_boundaries(spark):
    item = words(30, 1)
    halves = documents(spark, enumerate([" ".join(item[:15]), " ".join(item[15:])]))
    sorted_docs = halves.coalesce(1).sortWithinPartitions("doc_id")
    assert find_benchmark_items(
        sorted_docs, benchmark(spark, [(1, " ".join(item))])
    ).isEmpty()


def test_empty_inputs_return_no_matches(spark):
    rows = [(1, generate_text(20, 1))]
    assert find_benchmark_items(documents(spark, []), benchmark(spark, rows)).isEmpty()
    assert find_benchmark_items(documents(spark, rows), benchmark(spark, [])).isEmpty()


def test_finds_all_exact_matches_in_sample_data(spark, sample_dir):
    def read_normalized_texts(table: str, key: str) -> dict:
        rows = read_rows(sample_dir, table)
        return {
            row[key]: re.sub(r"[\W_]+", " ", f" {row['text'].lower()} ") for row in rows
        }

    texts = read_normalized_texts("documents", "doc_id")
    items = read_normalized_texts("benchmark", "item_id")
    expected = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if items[item_id] in texts[doc_id]
    }
    exact_matches = benchmark_leaks(spark, sample_dir).where("edit_distance = 0")
    assert (
        expected
        and set(collect_tuples(exact_matches.select("doc_id", "item_id"))) == expected
    )
