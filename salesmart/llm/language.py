"""Identify the language of whole texts with bit-sliced Bloom filters of n-grams.

Spark counts the n-grams of all labelled texts and builds one filter per language. A single lookup
then returns every language containing an n-gram, and each text is assigned the language that
matches the most of its n-grams.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.kernels.language_filter import (
    ORDER_MASKS,
    LanguageFilter,
    build_bloom_filter,
    extract_four_grams,
)
from salesmart.llm.runtime import (
    SLICE_BYTES,
    Batches,
    map_batches,
    ship_library,
    slice_bounds,
    slice_text_batches,
    sanitized_text,
)
from salesmart.session import materialize

UNDETERMINED = "und"
# Together with the slot count, this caps the model size (128 kB per language by default).
MAX_LANGUAGES = 512


def train_language_filter(
    documents: DataFrame,
    min_rate: float = 1e-5,
    min_rate_ratio: float = 0.25,
    slot_bits: int = 20,
) -> LanguageFilter:
    """Train on all rows that have a non-null `lang` and at least one letter in `text`.

    An n-gram is added to a language's filter if its relative frequency in that language is at least
    `min_rate`, and at least `min_rate_ratio` times its frequency in any other language. The first
    rule prevents filter saturation as the corpus grows; the second excludes n-grams that come from
    quotations and mislabelled rows.
    """
    labelled = documents.select(F.col("lang").cast("string"), sanitized_text())
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang string, gram long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams"
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    if totals.count() > MAX_LANGUAGES:
        raise ValueError(f"the documents name more than {MAX_LANGUAGES} languages")
    ngrams_by_order = F.array(*[F.col("gram").bitwiseAND(mask) for mask in ORDER_MASKS])
    rates = (
        counts.select("lang", F.explode(ngrams_by_order).alias("gram"), "n")
        .join(F.broadcast(totals), "lang")
        .groupBy("lang", "gram")
        .agg((F.sum("n") / F.max("total")).alias("rate"))
        .where(F.col("rate") >= min_rate)
        .withColumn(
            "lead", F.col("rate") / F.max("rate").over(Window.partitionBy("gram"))
        )
    )

    def build_filter_row(ngrams: pa.Table) -> pa.Table:
        bits = build_bloom_filter(ngrams["gram"].to_numpy(), slot_bits)
        return pa.table({"lang": ngrams["lang"][:1], "bits": [bits]})

    # A language has at most 1 / min_rate n-grams of each order, so each group is small.
    ngrams_by_lang = (
        rates.where(F.col("lead") >= min_rate_ratio)
        .select("lang", "gram")
        .groupBy("lang")
    )
    filters = sorted(
        ngrams_by_lang.applyInArrow(
            build_filter_row, "lang string, bits binary"
        ).collect()
    )
    return LanguageFilter(
        [row.lang for row in filters], [row.bits for row in filters], slot_bits
    )


def identify_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """Predict each row's language from its text alone and return (doc_id, lang_pred, score).

    `score` is the fraction of the text's n-grams found in the predicted language. Ties are broken
    by language name. Null texts and texts without letters get `und` with score 0, as do all texts
    if the model has no languages.
    """
    predictions = documents.select(
        "doc_id", _predict_language(documents, model).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageFilter, min_score: float = 0.3
) -> DataFrame:
    """Keep rows that contain a letter and, if the model has any languages, score at least `min_score`."""
    docs_with_letters = documents.where(F.col("text").rlike(r"\p{L}"))
    if not model.languages:
        return docs_with_letters
    return docs_with_letters.where(
        _predict_language(documents, model)["score"] >= min_score
    )


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in slice_text_batches([language_batch], 4 * SLICE_BYTES):
                ngrams, counts = np.unique(
                    extract_four_grams(chunk["text"])[0], return_counts=True
                )
                labels = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": labels, "gram": ngrams.astype(np.int64), "n": counts}
                )


def _predict_language(documents: DataFrame, model: LanguageFilter) -> Column:
    sc = documents.sparkSession.sparkContext
    ship_library(sc)
    broadcast_model = sc.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        labels = pa.array([*broadcast_model.value.languages, UNDETERMINED])
        scores = np.zeros((len(texts), len(labels)))
        for start, stop in slice_bounds(texts):
            scores[start:stop, :-1] = broadcast_model.value.shares(texts[start:stop])
        scores[
            ~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False), :-1
        ] = -1
        prediction_fields = [
            labels.take(scores.argmax(axis=1)),
            pa.array(scores.max(axis=1)),
        ]
        return pa.StructArray.from_arrays(prediction_fields, ["lang_pred", "score"])

    return predict(sanitized_text())
