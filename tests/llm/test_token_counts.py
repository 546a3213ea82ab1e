import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from salesmart.llm.queries import default_tokenizer
from salesmart.llm.token_counts import (
    TokenTotals,
    count_tokens,
    to_deletes,
    to_inserts,
    to_updates,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, token_ids
from tests.support import (
    collect_multiset,
    crash_when_publishing,
    create_df,
    collect_tuples,
)

CHANGES_SCHEMA = (
    "change string, source string, lang string, tokenizer string, n_tokens long,"
    " previous_tokens long"
)


@pytest.fixture
def totals(spark, tmp_path) -> TokenTotals:
    return TokenTotals(spark, f"{tmp_path}/totals")


def expected_token_counts(
    rows: list[tuple], tokenizer_path: str, version: str
) -> Counter:
    groups = {(source, lang): [] for _, _, lang, source in rows}
    for _, text, lang, source in rows:
        groups[source, lang].append(len(token_ids(text, tokenizer_path)))
    return Counter(
        (*key, version, len(counts), sum(counts)) for key, counts in groups.items()
    )


def test_incremental_totals_match_full_recount(spark, totals):
    word_bpe = default_tokenizer()
    byte_bpe = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = [*EDGE_CASE_TEXTS, *[generate_text(20, seed) for seed in range(10)]]
    rows = [
        (n, text, ["en", None][n % 2], ["a", "b", None][n % 3])
        for n, text in enumerate(texts)
    ]
    rows += [rows[-1], (None, "no id", "en", "a")]
    counts_df = count_tokens(documents(spark, rows), word_bpe)
    assert totals.read().isEmpty()
    totals.commit(to_inserts(counts_df.withColumn("n_tokens", F.lit(100))), 1)
    totals.commit(to_updates(counts_df, F.lit(100)), 2)
    totals.commit(to_deletes(counts_df.where("source = 'b'")), 3)
    remaining = [row for row in rows if row[3] != "b"]
    totals.commit(
        to_inserts(count_tokens(documents(spark, remaining), byte_bpe, "v2")), 4
    )
    totals.commit(to_inserts(count_tokens(documents(spark, []), word_bpe)), 5)
    assert collect_multiset(totals.read()) == expected_token_counts(
        remaining, word_bpe, "word_bpe_49k"
    ) + expected_token_counts(remaining, byte_bpe, "v2")


def test_batch_commits_are_idempotent_in_any_order(spark, totals):
    batch_df = create_df(spark, CHANGES_SCHEMA, [("insert", "a", "en", "v", 5)])
    applied = [totals.commit(batch_df, batch_id) for batch_id in (3, 1, 3, 2, 1, 2, 7)]
    assert applied == [True, True, False, True, False, False, True]
    assert collect_tuples(totals.read()) == [("a", "en", "v", 4, 20)]


@pytest.mark.parametrize("after", [False, True])
def test_batch_retried_after_crash_is_applied_exactly_once(
    spark, tmp_path, totals, after
):
    batch_df = create_df(spark, CHANGES_SCHEMA, [("insert", "a", "en", "v", 5)])
    with crash_when_publishing("totals", after):
        totals.commit(batch_df, 1)
    restarted = TokenTotals(spark, f"{tmp_path}/totals")
    assert restarted.commit(batch_df, 1) != after
    assert collect_tuples(restarted.read()) == [("a", "en", "v", 1, 5)]


def test_nulls_count_as_zero_and_unknown_change_type_aborts_commit(spark, totals):
    rows_with_nulls = [
        ("insert",),
        ("revise", None, None, None, 4),
        (None, None, None, None, 9),
    ]
    totals.commit(create_df(spark, CHANGES_SCHEMA, rows_with_nulls), 1)
    with pytest.raises(Exception, match="unknown kind of change"):
        totals.commit(
            create_df(spark, CHANGES_SCHEMA, [*rows_with_nulls, ("upsert",)]), 2
        )
    assert collect_tuples(totals.read()) == [(None, None, None, 1, 4)]
