"""The corpus pipeline on a small table set."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    ids = {row.doc_id for row in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, docs, sf001)
        assert left.columns == docs.columns
        kept = {row.doc_id for row in left.select("doc_id").collect()}
        assert kept <= ids and len(kept) > 0.8 * len(ids), name
        assert name == "toxicity" or kept < ids
    mixed = corpus_pipeline.mix(spark, docs, sf001)
    assert mixed.columns == docs.columns
    assert mixed.count() > mixed.distinct().count()


def test_all_stages(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert found.count() > 0


def test_no_documents(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/no-documents"
    for name in ("documents", "labels", "benchmark"):
        table = spark.read.parquet(f"{sf0001}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(f"{root}/{name}.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0


def test_rows_are_judged_one_by_one(spark, scratch_dir):
    """Repeated rows, missing ids and ids that two texts share; all texts and labels are made up for the test."""
    rng, root = random.Random(9), f"{scratch_dir}/judged"

    def words(n: int) -> str:
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))

    def left(stage, rows: list[tuple]) -> list[tuple]:
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
        return sorted(map(tuple, stage(spark, docs, root).collect()), key=str)

    item = words(20)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.range(600).selectExpr("id as doc_id", "int(id % 4 = 0) as toxic").write.parquet(f"{root}/labels.parquet")

    copied, clean = words(40), [(None, words(40), "s"), (7, words(40), "s"), (None, None, "s")]
    copies = [(5, copied, "s"), (5, copied, "s"), (None, copied, "s"), (7, copied, "s")]
    assert left(corpus_pipeline.drop_near_duplicates, copies + clean) == sorted([(5, copied, "s"), *clean], key=str)
    no_ids = [(None, copied, "s")] * 3
    assert left(corpus_pipeline.drop_near_duplicates, no_ids + clean) == sorted([no_ids[0], *clean], key=str)

    leaks = [(None, f"{words(9)} {item}", "s"), (7, f"{item} {words(9)}", "s")]
    assert left(corpus_pipeline.drop_benchmark_leaks, leaks + clean) == sorted(clean, key=str)

    kind = [(k, words(30) + " you kind soul", "s") for k in range(600) if k % 4]
    toxic = [(k, words(30) + " you grobble fool", "s") for k in range(0, 600, 4)]
    more = [(None, words(30) + " you grobble fool", "s"), (1, words(30) + " you grobble fool", "s")]
    unnamed = [(None, words(30) + " you kind soul", "s")]
    assert left(corpus_pipeline.drop_toxic, kind + toxic + more + unnamed) == sorted(kind + unnamed, key=str)
