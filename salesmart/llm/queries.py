"""Corpus queries with production settings, exposed as functions of (spark, data_dir)."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import language, neighbors, packing, secret_scan, token_files, urls
from salesmart.llm.decontamination import find_benchmark_items
from salesmart.llm.jaccard import jaccard_components
from salesmart.llm.licenses import label_licenses
from salesmart.llm.secret_examples import generate_synthetic_findings
from salesmart.session import new_scratch_path

SEQUENCE_TOKENS = 2_048
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the production tokenizer path under `TOKENIZER_DIR`, which must exist on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return label_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing verbatim or edited benchmark items, with each matched item."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_benchmark_items(read_table(spark, data_dir, "documents"), benchmark)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% `held_out` split from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language.train_language_filter(documents.where(~is_held_out))
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and kind of each credential found in the documents."""
    model = secret_scan.train_secret_model(generate_synthetic_findings(spark))
    return secret_scan.find_secrets(read_table(spark, data_dir, "documents"), model)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to a URL model."""
    pages = read_table(spark, data_dir, "pages")
    model = urls.train_url_model(urls.assign_weak_labels(pages, URL_RULES))
    return urls.classify_urls(pages, model, URL_RULES)


def document_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, each with a checksum."""
    pieces = packing.chunk_documents(
        documents, default_tokenizer(), SEQUENCE_TOKENS, end_id=0
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document pieces to positions in as few 2,048-token sequences as possible."""
    pieces = document_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = neighbors.clean_vectors(embeddings, "vec_id", "embedding")
    index = neighbors.build_index(vectors)
    return neighbors.nearest_neighbors(index, vectors.where("id % 20 = 0"), k=20)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files, read them back and summarize each document."""
    output_dir = new_scratch_path(spark, "token-files")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(documents, output_dir, default_tokenizer(), end_id=2)
    reloaded = token_files.read_documents(spark, output_dir)
    return reloaded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
