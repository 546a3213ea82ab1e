"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the source table directory. Its output is
materialized as Parquet and read back as the next stage's `docs`, so no stage is recomputed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.decontamination import decontaminate
from salesmart.llm.jaccard import drop_near_duplicates
from salesmart.llm.language import filter_by_language_score, train_language_filter
from salesmart.llm.packing import pack_pieces
from salesmart.llm.queries import SEQUENCE_TOKENS, document_pieces, read_table
from salesmart.llm.secret_examples import generate_synthetic_findings
from salesmart.llm.secret_scan import masked, train_secret_model
from salesmart.session import build_session, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages."""
    return filter_by_language_score(docs, train_language_filter(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per group."""
    return drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark")).select(
        docs.columns
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars`. No documents are dropped."""
    model = train_secret_model(generate_synthetic_findings(spark))
    redacted = docs.withColumn("text", masked(F.col("text"), F.col("source"), model))
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting pieces into training sequences."""
    return pack_pieces(document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)
