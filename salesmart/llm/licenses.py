"""Detect licenses by the Dice coefficient of word bigrams, using only Spark's built-in functions.

A license may be a whole file, a paragraph, a line or a sentence, so all four kinds of passage
are compared. It may also be embedded in other text, so each template is compared with every sliding
window of the same word count. Texts are never shuffled: only matches leave the scan task.
"""

import json
import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.license_templates import TEMPLATES, Template

# A copyright statement up to the end of its sentence or line. Stripped because it varies by holder.
_COPYRIGHT = r"copyright +(?:\(c\)|©|\d{4})[^.\n]*"
_WORD = r"\p{L}+|\p{N}+(?:\.\p{N}+)?"
_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END = r"[.!?]\s"
_TEMPLATES_SCHEMA = "array<struct<license: string, text: string>>"
_PROFILES_SCHEMA = (
    "array<struct<license: string, bigrams: array<long>, width: int, needed: int>>"
)
_WINDOWS_SCHEMA = "array<struct<loss: double, shortness: int, license: string, start: int, stop: int>>"


def find_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return (doc_id, license, dice) for each license that best matches a passage and meets `threshold`.

    A sliding window counts as a passage unless it is mostly covered by a selected window that scores
    higher, or scores the same and is longer. This avoids also reporting a license's close variants.

    Case, punctuation, line wrapping, copyright statements and the spelling "licence" are ignored.
    Ties are broken by license name. Null texts and texts under two words never match. Rows with
    the same `doc_id`, including null, are treated as one document.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    template_bigrams = _build_template_bigrams(documents.sparkSession, templates)
    template_rows = template_bigrams.collect()
    max_size_ratio = (2 - threshold) / threshold
    is_template_bigram = _is_one_of(
        {f"{bigram}L" for row in template_rows for bigram in row.bigrams}
    )
    anchors = {
        word
        for row in template_rows
        for word in _select_anchor_words(row.words, max_size_ratio)
    }
    is_anchor = _is_one_of({f"'{word}'" for word in anchors})

    def build_profile(bigrams: Column, passage_idx: Column) -> Column:
        shared = F.call_function("filter", bigrams, is_template_bigram).alias("shared")
        return F.struct(
            passage_idx.alias("passage"), F.size(bigrams).alias("n"), shared
        )

    def has_anchor(words: Column) -> Column:
        return F.call_function("exists", words, is_anchor)

    def locate_hits(bigrams: Column) -> Column:
        flags = F.call_function("transform", bigrams, is_template_bigram)
        positions = F.array_compact(
            F.transform(flags, lambda flag, position: F.when(flag, position))
        )
        shared = F.array_distinct(
            F.call_function("filter", bigrams, is_template_bigram)
        )
        return F.struct(
            bigrams.alias("pairs"), positions.alias("places"), shared.alias("shared")
        )

    texts = documents.select("doc_id", _normalize(F.col("text")).alias("text"))
    text_has_anchor = has_anchor(_extract_words(F.col("text")))
    profiles = F.transform(
        F.transform(F.transform(_split_passages("text"), _extract_words), _bigrams),
        build_profile,
    )
    passages = texts.select("doc_id", F.inline(F.when(text_has_anchor, profiles)))

    # Dice reaches t only if the two sizes are within a factor of (2 - t) / t. Explode each template
    # across the size buckets in that range and use the bucket as the join key.
    template_size = F.size("bigrams")
    buckets = F.sequence(
        _size_bucket(F.floor(template_size / max_size_ratio)),
        _size_bucket(F.ceil(template_size * max_size_ratio)),
    )
    templates_by_size = F.broadcast(
        template_bigrams.drop("words").withColumn("size_class", F.explode(buckets))
    )

    def compute_dice(overlap: Column) -> Column:
        return 2 * overlap / (F.col("n") + template_size)

    can_match = compute_dice(F.least(F.size("shared"), template_size)) >= threshold
    candidates = passages.join(
        templates_by_size, (_size_bucket(F.col("n")) == F.col("size_class")) & can_match
    )
    passage_matches = (
        candidates.withColumn(
            "dice", compute_dice(F.size(F.array_intersect("shared", "bigrams")))
        )
        .where(F.col("dice") >= threshold)
        .groupBy("doc_id", "passage")
        .agg(*_best_match())
    )

    # A notice may share a sentence with a copyright statement, so also scan the unstripped text.
    text_variants = F.array_distinct(
        F.array(_normalize(F.col("text")), _normalize_spelling(F.col("text")))
    )
    tokenized = F.filter(F.transform(text_variants, _extract_words), has_anchor)
    bigram_hits = documents.select(
        "doc_id",
        F.inline(F.transform(F.transform(tokenized, _hash_bigrams), locate_hits)),
    )
    windows = _suppress_overlapping_windows(
        _find_matching_windows(
            _build_template_profiles(template_rows, max_size_ratio), threshold
        )
    )
    window_matches = bigram_hits.select("doc_id", F.inline(windows))
    return (
        passage_matches.select("doc_id", "license", "dice")
        .union(window_matches.select("doc_id", "license", -F.col("loss")))
        .groupBy("doc_id", "license")
        .agg(F.max("dice").alias("dice"))
    )


def label_licenses(documents: DataFrame, **options) -> DataFrame:
    """Return each row's `doc_id`, best `license` and `dice` (null if unmatched) and all matched `licenses`."""
    matches = (
        find_licenses(documents, **options)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(*_best_match(), F.sort_array(F.collect_list("license")).alias("licenses"))
    )
    return (
        documents.select("doc_id")
        .join(matches, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
        .select(
            "doc_id",
            "license",
            "dice",
            F.coalesce("licenses", F.array()).alias("licenses"),
        )
    )


def _best_match() -> list[Column]:
    best_license = F.min_by("license", F.struct(-F.col("dice"), "license"))
    return [best_license.alias("license"), F.max("dice").alias("dice")]


def _build_template_profiles(
    template_rows: Sequence[Row], max_size_ratio: float
) -> Column:
    """Build an array of templates, each with its `width` in bigrams and the overlap `needed` to match."""
    profiles = [
        {
            "license": row.license,
            "bigrams": row.bigrams,
            "width": len(row.words) - 1,
            "needed": max(math.ceil(len(row.bigrams) / max_size_ratio - 1e-9), 1),
        }
        for row in template_rows
    ]
    return F.from_json(F.lit(json.dumps(profiles)), _PROFILES_SCHEMA)


def _find_matching_windows(profiles: Column, threshold: float) -> Column:
    """Return the sliding windows over a text's bigrams (`pairs`) that meet `threshold`, best first.

    The `shared` column holds the bigrams found in any template, and `places` holds their positions.
    Only windows with enough of a template's bigrams are scored. A text shorter than the template
    is treated as a single window.
    """
    text_bigrams = F.col("pairs")

    def can_match(profile: Column) -> Column:
        overlap = F.size(F.array_intersect("shared", profile["bigrams"]))
        return (F.size("shared") >= profile["needed"]) & (overlap >= profile["needed"])

    def match_template(profile: Column) -> Column:
        template_bigrams = profile["bigrams"]
        width = F.least(profile["width"], F.size(text_bigrams))

        def find_window_starts(hits: Column) -> Column:
            def find_starts_for_first_hit(hit: Column, hit_idx: Column) -> Column:
                min_start = F.get(hits, hit_idx + profile["needed"] - 1) - width + 1
                first = F.greatest(min_start, F.get(hits, hit_idx - 1) + 1, F.lit(0))
                last = F.least(hit, F.size(text_bigrams) - width)
                return F.when(
                    min_start.isNotNull() & (first <= last), F.sequence(first, last)
                )

            return F.flatten(
                F.array_compact(F.transform(hits, find_starts_for_first_hit))
            )

        def score_window(start: Column) -> Column:
            window_bigrams = F.slice(text_bigrams, start + 1, width)
            size_sum = F.size(F.array_distinct(window_bigrams)) + F.size(
                template_bigrams
            )
            return F.struct(
                (
                    -2
                    * F.size(F.array_intersect(window_bigrams, template_bigrams))
                    / size_sum
                ).alias("loss"),
                (-width).alias("shortness"),
                profile["license"].alias("license"),
                start.alias("start"),
                (start + width).alias("stop"),
            )

        hits = F.filter(
            "places",
            lambda position: F.array_contains(template_bigrams, text_bigrams[position]),
        )
        # Bind `hits` to a lambda argument so that Spark evaluates it only once.
        scored_windows = F.transform(
            F.flatten(F.transform(F.array(hits), find_window_starts)), score_window
        )
        return F.filter(scored_windows, lambda window: -window["loss"] >= threshold)

    return F.sort_array(
        F.flatten(F.transform(F.filter(profiles, can_match), match_template))
    )


def _suppress_overlapping_windows(windows: Column) -> Column:
    """Greedily select `windows` in order, dropping any more than half covered by a selected window."""

    def append_unless_covered(selected: Column, window: Column) -> Column:
        start, stop = window["start"], window["stop"]

        def covers_window(other: Column) -> Column:
            overlap = F.least(stop, other["stop"]) - F.greatest(start, other["start"])
            return 2 * overlap > stop - start

        return F.when(F.exists(selected, covers_window), selected).otherwise(
            F.concat(selected, F.array(window))
        )

    return F.aggregate(windows, F.array().cast(_WINDOWS_SCHEMA), append_unless_covered)


def _normalize_spelling(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))


def _normalize(text: Column) -> Column:
    return F.regexp_replace(_normalize_spelling(text), _COPYRIGHT, " ")


def _split_passages(text: str) -> Column:
    parts = [F.split(text, boundary) for boundary in (_BLANK_LINE, "\n", _SENTENCE_END)]
    return F.array_distinct(F.concat(F.array(text), *parts))


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _hash_bigrams(words: Column) -> Column:
    """Hash each pair of adjacent words, preserving order."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    left_words = F.slice(words, 1, count)
    right_words = F.slice(words, 2, count)
    return F.zip_with(left_words, right_words, lambda a, b: F.xxhash64(a, b))


def _bigrams(words: Column) -> Column:
    """Return the distinct bigram hashes of `words`."""
    return F.array_distinct(_hash_bigrams(words))


def _select_anchor_words(words: list[str], max_size_ratio: float) -> Iterator[str]:
    """Yield a template's longest words until the bigrams containing none of them are too few to match.

    A text with none of these anchor words cannot match, so its bigrams need not be computed.
    """
    uncovered_bigrams = set(pairwise(words))
    min_overlap = len(uncovered_bigrams) / max_size_ratio - 1e-9
    for word in sorted(set(words), key=lambda word: (-len(word), word)):
        if len(uncovered_bigrams) < min_overlap:
            return
        uncovered_bigrams = {
            bigram for bigram in uncovered_bigrams if word not in bigram
        }
        yield word


def _is_one_of(literals: set[str]) -> Column:
    """Build a SQL lambda that tests membership in `literals` with a single hash lookup."""
    return F.expr(f"value -> value IN ({', '.join(sorted(literals)) or 'NULL'})")


def _size_bucket(size: Column) -> Column:
    """Return the log-scale bucket for `size`, with four buckets per doubling."""
    return F.floor(4 * F.log2(size + 1))


def _build_template_bigrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Return (license, words, bigrams). Safe to collect: there is at most one row per template."""
    templates_json = F.lit(json.dumps([template._asdict() for template in templates]))
    parsed = spark.range(1).select(
        F.inline(F.from_json(templates_json, _TEMPLATES_SCHEMA))
    )
    tokenized = parsed.select(
        "license", _extract_words(_normalize(F.col("text"))).alias("words")
    )
    return tokenized.where(F.size("words") > 1).withColumn(
        "bigrams", _bigrams(F.col("words"))
    )
