"""Allow or block URLs using only built-in Spark functions.

Explicit rules take precedence. Other URLs are scored by gradient-boosted trees on lexical features.
Classification is one projection plus a small broadcast join, so frequent hosts do not cause skew.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.runtime import bounded_sample
from salesmart.llm.trees import fit_boosted_trees
from salesmart.session import materialize

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate advertising, gambling, drugs, pornography or spam.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# Pseudo-count for smoothing each suffix's block rate towards the overall rate.
_SMOOTHING = 20


class Rule(NamedTuple):
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A SQL expression for the block probability, plus suffix statistics from the training sample."""

    probability: str
    suffixes: DataFrame
    base_rate: float


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if absent."""
    return F.translate(
        _url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, up to `?` or `#`; empty if the URL is null or has no `://`."""
    return _url_part(url, 2)


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return (rule, verdict) for the longest matching rule, or null. Block rules win ties."""
    sorted_rules = sorted(rules, key=lambda r: (-len(r.name), r.verdict != BLOCK, r))
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def assign_weak_labels(
    pages: DataFrame, rules: Sequence[Rule], abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Return (url, blocked) for an unlabelled crawl, using rules and then hostname keywords."""
    parsed_urls = _add_url_parts(pages.select("url"))
    host_words = F.split("host", "[^a-z]+")
    has_abuse_word = F.arrays_overlap(
        host_words, F.lit(list(abuse_words)).cast("array<string>")
    )
    blocked_by_rule = (
        match_rule(F.col("host"), F.col("path"), rules)["verdict"] == BLOCK
    )
    return parsed_urls.select(
        "url", F.coalesce(blocked_by_rule, has_abuse_word).alias("blocked")
    )


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Fit boosted trees to at most `max_examples` distinct (url, blocked) rows.

    Rows containing nulls are ignored. With no training examples, the model blocks nothing.
    """
    examples = labelled_urls.select(
        "url", F.col("blocked").cast("int").alias("label")
    ).dropna()
    sample = materialize(
        _add_url_parts(bounded_sample(examples.distinct(), max_examples)), "urls"
    )
    sample_size, base_rate = sample.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
    ).first()
    smoothed_rate = (F.sum("label") + _SMOOTHING * base_rate) / (
        F.count("*") + _SMOOTHING
    )
    suffix_stats = sample.groupBy("suffix").agg(
        smoothed_rate.alias("suffix_rate"),
        (F.count("*") / max(sample_size, 1)).alias("suffix_share"),
    )
    features = _build_features(base_rate)
    train_df = sample.join(F.broadcast(suffix_stats), "suffix").withColumns(features)
    train_df = materialize(train_df.select("label", *features), "url-features")
    return UrlModel(
        fit_boosted_trees(train_df, list(features), num_trees, max_depth),
        suffix_stats,
        base_rate,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, block_probability) for each page.

    If no rule matches, `rule` is null and the URL is blocked when its probability is at least
    `threshold`. A null URL is treated as an empty string.
    """
    # Safe to broadcast: the number of suffixes is bounded by the training sample size.
    scored = (
        _add_url_parts(pages.select("page_id", "url"))
        .join(F.broadcast(model.suffixes), "suffix", "left")
        .withColumns(_build_features(model.base_rate))
        .withColumn("block_probability", F.expr(model.probability))
        .withColumn("fit", match_rule(F.col("host"), F.col("path"), rules))
    )
    model_verdict = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(
        ALLOW
    )
    verdict = F.coalesce("fit.verdict", model_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "block_probability"
    )


def _url_part(url: Column, group_index: int) -> Column:
    """Extract the host (group 1), path (group 2) or query (group 3)."""
    pattern = r"://([^/?#]*)([^?#]*)\??([^#]*)"
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, group_index)


def _add_url_parts(df: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = {
        "url": url,
        "host": url_host(url),
        "path": url_path(url),
        "query": _url_part(url, 3),
    }
    return df.withColumns(parts).withColumn(
        "suffix", F.substring_index("host", ".", -1)
    )


def _build_features(base_rate: float) -> dict[str, Column]:
    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    return {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "path_depth": count_matches("path", "[^/]+"),
        "host_depth": count_matches("host", r"[^.]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": count_matches("url", "[0-9]")
        / F.greatest(F.length("url"), F.lit(1)),
        "url_entropy": _entropy(F.col("url")),
        "host_entropy": _entropy(F.col("host")),
        "parameters": count_matches("query", "[^&]+"),
        "suffix_rate": F.coalesce("suffix_rate", F.lit(base_rate)),
        "suffix_share": F.coalesce("suffix_share", F.lit(0.0)),
    }


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""

    def char_frequency(character: Column) -> Column:
        return 1 - F.length(F.replace(text, character)) / F.length(text)

    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.aggregate(
        F.transform(characters, char_frequency),
        F.lit(0.0),
        lambda acc, p: acc - p * F.log2(p),
    )
