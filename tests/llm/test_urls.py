"""Tests for URL classification. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from salesmart.llm.queries import URL_RULES, read_table, url_verdicts
from salesmart.llm.queries_sql import RULED_URLS
from salesmart.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    train_url_model,
    assign_weak_labels,
)
from tests.llm.support import run_sql_on, add_conflicting_columns, words
from tests.support import assert_same_table, create_df, collect_tuples

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http://org",
    "http://org/",
    "HTTP://WWW.Example.ORG/es/1?x=/en/#y",
    "http://example.org/ES/1",
    "http://example.org/en/123",
    "http://notexample.org/es/1",
    "http://example.org:80/es/1",
    "http://user@a.com/de/",
    "http://a.com?next=http://b.org/",
    "http://a.com#/de/",
    "http://telecom/de/x",
    "http://É.COM/fr/a\nb",
    "http://a.com/de",
    "http://a.com/de/" + "x%20" * 20_000,
]


def pages(spark, rows):
    return add_conflicting_columns(
        create_df(spark, "page_id long, url string", list(rows))
    )


def collect_verdicts(classified_df):
    verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    return classified_df.select("page_id", "host", "path", "rule", verdict).toArrow()


def generate_labelled_urls(seed: int) -> list[tuple[str, bool]]:
    """Generate (url, blocked) pairs. Each blocked URL differs by its TLD, host or query string."""
    rng, rows = random.Random(seed), []
    for _ in range(150):
        name, *path = words(rng.randint(2, 4), rng.random())
        page = "/".join(path)
        hex_host = f"{rng.getrandbits(64):x}"
        tracking = "&".join(f"{word}=1" for word in words(5, rng.random()))
        blocked = [
            f"{name}.top/{page}",
            f"{hex_host}.com/{page}",
            f"{name}.org/{page}?{tracking}",
        ]
        allowed = [
            f"{name}.com/{page}",
            f"{name}.org/{page}?page=2",
            f"www.{name}.net/{page}/2024",
        ]
        rows += [
            (f"https://{rng.choice(blocked)}", True),
            (f"https://{rng.choice(allowed)}", False),
        ]
    return rows


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, True), ("http://a.com", None), ("", False)]
    return train_url_model(
        create_df(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(1) + edge_cases)
    )


def test_held_out_accuracy(spark, model):
    urls, labels = zip(*generate_labelled_urls(2))
    verdicts = dict(
        collect_tuples(
            classify_urls(pages(spark, enumerate(urls)), model)["page_id", "verdict"]
        )
    )
    assert sum(
        (verdicts[i] == BLOCK) == blocked for i, blocked in enumerate(labels)
    ) >= 0.97 * len(urls)


def test_edge_case_urls_match_sql_and_all_get_a_verdict(spark, model):
    pages_df = pages(spark, enumerate(EDGE_CASE_URLS))
    classified_df = classify_urls(pages_df, model, URL_RULES)
    assert_same_table(
        collect_verdicts(classified_df),
        run_sql_on(RULED_URLS, pages=pages_df.select("page_id", "url")),
    )
    assert all(
        v in (ALLOW, BLOCK) and 0 < p < 1 for *_, v, p in collect_tuples(classified_df)
    )


def test_block_rule_wins_length_tie_and_duplicates_are_preserved(spark, model):
    rules = [Rule(ALLOW, "a.com", "/"), Rule(BLOCK, "com", "/xy")]
    classified_df = classify_urls(
        pages(spark, [(None, "http://a.com/xy")] * 2), model, rules
    )
    assert (
        collect_tuples(classified_df.select("page_id", "rule", "verdict"))
        == [(None, "com/xy", BLOCK)] * 2
    )


def test_handles_empty_input_and_single_class_labels(spark, model):
    assert classify_urls(pages(spark, []), model).isEmpty()
    page_df = pages(spark, [(1, "http://a.com/")])
    untrained_model = train_url_model(assign_weak_labels(pages(spark, []), URL_RULES))
    assert classify_urls(page_df, untrained_model).first().verdict == ALLOW
    block_only_model = train_url_model(
        create_df(spark, LABELLED_URLS_SCHEMA, [("http://b.net/", True)])
    )
    assert classify_urls(page_df, block_only_model).first().verdict == BLOCK


def test_sample_verdicts_match_sql(spark, sample_dir):
    expected = run_sql_on(RULED_URLS, pages=read_table(spark, sample_dir, "pages"))
    assert_same_table(collect_verdicts(url_verdicts(spark, sample_dir)), expected)
