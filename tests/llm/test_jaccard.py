import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salesmart.llm.components import connected_components
from salesmart.llm.jaccard import drop_near_duplicates, jaccard_components
from salesmart.llm.kernels.skip_join import (
    BlockIndex,
    OverlapCounter,
    IndexedSets,
    join_tile,
)
from salesmart.llm.queries import near_duplicate_groups, read_table
from salesmart.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql_on,
    words,
)
from tests.support import (
    assert_same_table,
    create_df,
    collect_tuples,
    without_broadcasts,
)


def brute_force_clusters(sets: list[set], threshold: Fraction) -> list[tuple]:
    def is_similar(i: int, j: int) -> bool:
        return i != j and 0 < len(sets[i] & sets[j]) >= threshold * len(
            sets[i] | sets[j]
        )

    adjacency = [
        [j for j in range(len(sets)) if is_similar(i, j)] for i in range(len(sets))
    ]
    labels, previous = list(range(len(sets))), None
    while labels != previous:
        previous = labels
        labels = [
            min(previous[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return [
        (i, len(shingles), labels[i], len(adjacency[i]))
        for i, shingles in enumerate(sets)
    ]


def tile(sets: list) -> pa.Table:
    rows = [
        dict(id=n, size=len(s), copies=1, shingles=sorted(s))
        for n, s in enumerate(sets)
    ]
    return pa.Table.from_pylist(rows).append_column(
        "place", pa.array(range(len(sets), 0, -1))
    )


def generate_near_duplicates(seed: int) -> list[list[str]]:
    """Generate clusters of edited copies near the similarity threshold, many sharing a passage."""
    rng, texts = random.Random(seed), []
    for cluster_id, length in enumerate((3, 6, 9, 14, 30, 60, 60, 200)):
        members = [words(length, cluster_id) + words(cluster_id % 2 * 12, 99)]
        for _ in range(25):
            variant = list(rng.choice(members))
            pos = rng.choice([0, len(variant), rng.randrange(len(variant) + 1)])
            variant[pos : pos + rng.randrange(3)] = words(
                rng.randrange(3), rng.random()
            )
            members.append(variant)
        # Add variants that each substitute a unique word at one of a few fixed positions.
        for i, pos in enumerate([0, 1, length // 2] * 3):
            members.append(
                [*members[0][:pos], f"own{cluster_id}-{i}", *members[0][pos + 1 :]]
            )
        texts += members
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("count_links", [True, False])
@pytest.mark.parametrize(
    "threshold, width, tile_shingles",
    [("4/5", 5, 2**19), ("4/5", 5, 700), ("1/2", 2, 1_500)],
)
def test_links_and_components_match_brute_force(
    spark, threshold, width, tile_shingles, count_links
):
    texts = generate_near_duplicates(tile_shingles)
    ratio = Fraction(threshold)
    starts = [range(max(len(text) - width, 0) + bool(text)) for text in texts]
    sets = [
        {tuple(text[i : i + width]) for i in offsets}
        for text, offsets in zip(texts, starts)
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    with without_broadcasts(spark):
        result_df = jaccard_components(
            docs_df, float(ratio), width, tile_shingles, count_links
        )
        expected = [
            row if count_links else row[:-1]
            for row in brute_force_clusters(sets, ratio)
        ]
        assert sorted(collect_tuples(result_df)) == expected


def test_components_include_links_missed_by_initial_tiles(spark):
    # The vocabulary is so small that every tile indexes most of it, yet similar pairs are rare.
    rng = random.Random(4)
    sets = [set(rng.sample(range(30), rng.randint(8, 10))) for _ in range(260)]
    docs_df = documents(
        spark, enumerate(" ".join(map(str, shingles)) for shingles in sets)
    )
    result_df = jaccard_components(
        docs_df, 0.6, width=1, tile_shingles=800, count_links=False
    )
    expected = [row[:-1] for row in brute_force_clusters(sets, Fraction(3, 5))]
    assert sum(doc_id != label for doc_id, _, label in expected) > 10
    assert sorted(collect_tuples(result_df)) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=30),
    st.sampled_from([Fraction(1, 3), Fraction(2, 3), Fraction(4, 5), Fraction(1)]),
)
def test_single_tile_join_matches_brute_force(sets, threshold):
    expected = [
        (n, label, links)
        for n, _, label, links in brute_force_clusters(sets, threshold)
        if links
    ]
    assert (
        sorted(collect_tuples(join_tile(tile(sets), tile(sets), threshold))) == expected
    )


def test_positional_filter_skips_rest_of_block():
    # Both prefixes contain shingle 1, but only the first set has enough shingles left after it.
    indexed_sets = IndexedSets(tile([[1, *range(20, 29)], [0, 1, *range(30, 38)]]))
    terms, remaining = indexed_sets.terms_of(np.array([1, *range(40, 51)]))
    assert BlockIndex(indexed_sets, Fraction(4, 5)).probe(
        terms, remaining, 12
    ).tolist() == [0]


def test_overlaps_update_incrementally_for_near_duplicate_sets():
    indexed_sets = IndexedSets(tile([range(n, 50 + n) for n in range(4)]))
    overlaps = OverlapCounter(indexed_sets)
    candidates = np.arange(4)
    for terms, expected, is_incremental in [
        (np.arange(50), [50, 49, 48, 47], False),
        (np.arange(2, 53), [48, 49, 50, 50], True),
        (np.arange(3), [3, 2, 1, 0], False),
    ]:
        overlaps.move_to(terms)
        assert overlaps.is_known.tolist() == [is_incremental] * 4
        assert overlaps.of(candidates).tolist() == expected


def test_edge_case_texts_and_threshold_boundary_match_sql(spark):
    tokens = [f"w{n}" for n in range(14)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  B",
        "a\tb",
        "É b",
        "é b",
        "again " * 5,
    ]
    texts += [
        *[" ".join(tokens[:n]) for n in (14, 12, 10)],
        generate_text(5_000, 1),
        generate_text(4_500, 1),
    ]
    docs_df = documents(spark, enumerate(texts, -3))
    expected = run_sql_on(
        NEAR_DUPLICATE_GROUPS, documents=docs_df.select("doc_id", "text")
    )
    assert_same_table(jaccard_components(docs_df).toArrow(), expected)


def test_variants_link_directly_transitively_or_not_at_all(spark):
    def make_variants(length: int) -> list[str]:
        return [
            f"{generate_text(length, length)} own{n} {generate_text(length, -1)}"
            for n in (1, 1, 2)
        ]

    # Changing a middle word alters five shingles, so only the longest variants meet the threshold.
    texts = [
        *make_variants(10),
        *make_variants(30),
        *[f"{generate_text(20, 5)} {n} {n} {n}" for n in "ab"],
        generate_text(20, 5),
    ]
    docs_df = documents(spark, enumerate(texts))
    result_df = jaccard_components(docs_df).orderBy("doc_id")
    assert collect_tuples(result_df.select("component_id", "n_links")) == [
        *[(0, 1), (0, 1), (2, 0)],
        *[(3, 2), (3, 2), (3, 2)],
        *[(6, 1), (6, 1), (6, 2)],
    ]
    no_counts_df = jaccard_components(
        docs_df, tile_shingles=1, count_links=False
    ).orderBy("doc_id")
    assert collect_tuples(no_counts_df) == collect_tuples(result_df.drop("n_links"))


def test_sample_groups_match_sql(spark, sample_dir):
    sample_df = read_table(spark, sample_dir, "documents")
    expected = run_sql_on(NEAR_DUPLICATE_GROUPS, documents=sample_df)
    assert_same_table(near_duplicate_groups(spark, sample_dir).toArrow(), expected)


def test_keeps_one_document_per_group_with_duplicate_and_null_ids(spark):
    text = generate_text(80, 1)
    rows = zip(
        [1, 1, 2, 3, None, 4, 5], [text, text, text, f"{text} more", text, None, None]
    )
    docs_df = documents(
        spark, [*rows, (5, None, "en"), (6, "one text"), (6, "and another")]
    )
    docs_df = docs_df.selectExpr("*", "map('a', 1) AS row")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 4, 5, 6, 6]


def test_empty_input_has_no_groups(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


def test_connected_components_handles_path_star_self_loop_and_null_node(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(200, n) for n in range(100, 150)] * 2,
        (300, 300),
        (None, 1),
    ]
    result_df = connected_components(create_df(spark, "node long, peer long", edges))
    star_labels = dict.fromkeys([*range(101, 150), 200], 100)
    assert (
        dict(collect_tuples(result_df)) == dict.fromkeys(range(1, 40), 0) | star_labels
    )
