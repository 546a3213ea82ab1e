import re
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from salesmart.llm.kernels.language_filter import LanguageFilter, build_bloom_filter
from salesmart.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_filter,
)
from salesmart.llm.queries import document_languages
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_multiset, read_rows, collect_tuples

# Synthetic languages. There are more than eight so that the language bitmask needs two bytes.
SYLLABLES = {
    f"l{n}": " ".join(consonant + vowel for consonant in consonants for vowel in vowels)
    for n, (consonants, vowels) in enumerate(
        product(["bdg", "gkl", "lmß"], ["ae", "ei", "юя"])
    )
}


def grams(text: str) -> list[int]:
    normalized = re.sub("[^a-z]+", " ", f" {text.lower()}").encode()
    padded = normalized + b"    "
    return [
        int.from_bytes(padded[i : i + n], "little")
        for i in range(len(normalized))
        for n in (3, 4)
    ]


@pytest.fixture(scope="module")
def model(spark) -> LanguageFilter:
    rows = [
        (1, generate_text(900, 0, syllables=syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    mislabelled = [(2, generate_text(20, 1, syllables=SYLLABLES["l8"]), "l0")]
    edge_cases = [(3, None, "l0"), (4, "123", "digits"), (5, "unlabelled words", None)]
    return train_language_filter(documents(spark, rows + mislabelled + edge_cases))


def test_bloom_filter_hit_rates_match_exact_sets():
    ngram_sets = [set(grams(generate_text(15, seed))) for seed in range(11)]
    filters = [build_bloom_filter(np.array(list(ngrams)), 20) for ngrams in ngram_sets]
    texts = [
        "",
        "Ka, LO!  mi",
        "...",
        *[generate_text(seed * 7, seed) for seed in range(9)],
        "k",
    ]
    expected = [
        [np.isin(grams(text), list(ngrams)).mean() for ngrams in ngram_sets]
        for text in texts
    ]
    hit_rates = LanguageFilter(list("abcdefghijk"), filters, 20).shares(pa.array(texts))
    assert hit_rates == pytest.approx(np.array(expected), abs=1e-6)


def test_saturated_bloom_filter_does_not_outscore_correct_language():
    text = generate_text(400, 1)
    matching = np.unique(grams(text))[::3]
    unrelated = np.random.default_rng(0).integers(2**32, size=12_000)
    saturated = LanguageFilter(
        ["other", "own"], [build_bloom_filter(g, 14) for g in (unrelated, matching)], 14
    )
    [(other_score, correct_score)] = saturated.shares(pa.array([text]))
    assert other_score < 0.2 < correct_score < saturated.false_positive_rates[0]


def test_identifies_unseen_documents_using_full_text(spark, model):
    assert model.languages == sorted(SYLLABLES)
    unseen = product(SYLLABLES, range(50, 55))
    texts = [
        (lang, generate_text(12, seed, syllables=SYLLABLES[lang]))
        for lang, seed in unseen
    ]
    long_text_parts = generate_text(2_000, 1, syllables=SYLLABLES["l0"]), generate_text(
        300_000, 1, syllables=SYLLABLES["l4"]
    )
    texts.append(("l4", " ".join(long_text_parts)))
    docs_df = documents(
        spark, [(n, text, "wrong") for n, (_, text) in enumerate(texts)]
    )
    predictions = sorted(collect_tuples(identify_languages(docs_df, model)))
    assert [row[1] for row in predictions] == [lang for lang, _ in texts]
    assert all(0.8 < score <= 1 for _, _, score in predictions)


def test_texts_without_letters_are_undetermined_and_unknown_languages_rejected(
    spark, model
):
    clean_text = generate_text(30, 9, syllables=SYLLABLES["l2"])
    docs_df = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (50, clean_text),
            (50, clean_text),
            (None, clean_text),
        ],
    )
    predictions = collect_tuples(identify_languages(docs_df, model))
    assert len(predictions) == docs_df.count() and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    undetermined = {
        doc_id: score for doc_id, lang, score in predictions if lang == "und"
    }
    assert undetermined == dict.fromkeys([0, 1, 2, 4, 5], 0)
    assert collect_multiset(
        filter_by_language_score(docs_df, model)
    ) == collect_multiset(docs_df.where(docs_df.text == clean_text))


def test_model_trained_without_labels_only_drops_texts_without_letters(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "123")])
    empty_model = train_language_filter(docs_df)
    assert sorted(collect_tuples(identify_languages(docs_df, empty_model))) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, empty_model).collect()
    ] == [1]
    empty_df = documents(spark, [])
    assert identify_languages(empty_df, train_language_filter(empty_df)).isEmpty()


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    predictions = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
