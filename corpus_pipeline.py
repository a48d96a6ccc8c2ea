"""Prepare a text corpus for training, stage by stage.

Toxic documents go, one document of each group of near duplicates stays,
documents that contain benchmark items go, the sources are mixed to their
target weights, and the mix is written as token ids. Every stage gets the table
that the one before it has written, so a failure costs one stage.

Documents are judged row by row: rows may repeat a doc_id or have none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import decontamination, mixing, ngram_join, token_ids, toxicity
from cartlens.plans.workspace import materialize, passing_tables, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that are scored as toxic; null and empty texts stay."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, or any if none has an id.

    Null, empty and blank texts are no duplicates of each other and stay.
    """
    # Rows get a key of their own; it is written, so that a row read again has the same.
    keyed = materialize(
        docs.withColumn("__key", F.monotonically_increasing_id()), f"{run_folder(spark, 'distinct')}/keyed")
    groups = ngram_join.near_duplicates(keyed.select(F.col("__key").alias("doc_id"), "text"))
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", "__key")
    kept = (
        groups.select(F.col("doc_id").alias("__key"), "component_id").join(keyed.select("__key", "doc_id"), "__key")
        .groupBy("component_id").agg(F.min_by("__key", by_id).alias("__key")))
    return keyed.join(kept.select("__key"), "__key", "left_semi").drop("__key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that contain a benchmark item; null and empty texts stay."""
    return decontamination.without_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents so that the sources meet their target weights.

    Null and blank texts have no words; they are repeated and left out like others, which changes no weight.
    """
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the mix as token ids, and list what the files hold; null and empty texts are an end id alone."""
    folder = run_folder(spark, "corpus-tokens")
    token_ids.write_token_ids(docs, folder)
    return token_ids.read_token_ids(spark, folder)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token ids", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages on the documents table under ``root``."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[:-1], 1):
        with passing_tables(spark):  # what a stage writes on its way goes when its result is there
            docs = materialize(stage(spark, docs, root), f"{folder}/stage-{number}")
    return materialize(STAGES[-1][1](spark, docs, root), f"{folder}/stage-{len(STAGES)}")
