"""Ready-to-run corpus jobs: each takes a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import (
    block_labeller,
    decontamination,
    exact_dedup,
    line_dedup,
    mixing,
    ngram_join,
    personal_data,
    ranked_search,
    token_alignment,
    token_counts,
    token_ids,
    toxicity,
    vector_search,
)
from cartlens.plans.workspace import run_folder


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document, at five-word shingles and a similarity of 0.75."""
    return ngram_join.near_duplicates(_table(spark, root, "documents"), width=5, percent=75)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    return token_counts.token_counts(_table(spark, root, "documents"), limit=512)


def document_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as binary token ids and summarise each from the files."""
    folder = run_folder(spark, "token-ids")
    token_ids.write_token_ids(_table(spark, root, "documents"), folder)
    return token_ids.read_token_ids(spark, folder)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """What a mix of all sources takes of every document."""
    return mixing.mix_sources(_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.contained_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the highest inner product."""
    return vector_search.top_products(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, and the words that would reveal it."""
    return personal_data.span_digest(personal_data.find_personal_data(_table(spark, root, "documents")))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that earlier documents have."""
    return line_dedup.without_repeated_lines(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return block_labeller.main_text(_table(spark, root, "pages"))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which of the equal texts stays."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.ranked_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    return token_alignment.aligned_tokens(_table(spark, root, "documents")).select(
        "doc_id", "n_a", "n_b",
        "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
