"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. All different blocks are sorted and
numbered, so that a block's number is its name. Then adjacent names form pairs,
the different pairs are numbered in turn, and so on until one name is left of
every text. Equal names of texts with equally many blocks mean equal texts: the
names are numbers of sorted values, not hashes, so they can't collide.

A text finds the names of its blocks by a 128-bit hash. Whether it tells all
blocks of the corpus apart is checked; if not, another one is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.plans.workspace import materialize, run_folder

#: What texts may differ in: space, and tab to carriage return.
IGNORED = " \t\n\x0b\x0c\r"
BLOCK_LENGTH = 4096


def _place(block: Column, attempt: int) -> Column:
    """The hash by which a block is found."""
    return F.struct(*(F.xxhash64(F.lit(2 * attempt + k), block).alias(f"place_{k}") for k in (0, 1)))


def _numbered(values: DataFrame, *keys: str) -> DataFrame:
    """The different values, sorted within their part of the table and numbered as ``name``."""
    return (
        values.select(*keys).distinct().sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id()))


def _named_blocks(blocks: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """(place, name) of every different block, and the attempt whose hash tells them all apart."""
    attempt = 0
    while True:
        names = materialize(
            _numbered(blocks, "block").select(_place(F.col("block"), attempt).alias("place"), "name"),
            f"{folder}/block-names-{attempt}")
        if names.groupBy("place").count().where("count > 1").isEmpty():
            return names, attempt
        attempt += 1


def text_names(rows: DataFrame, names: DataFrame, folder: str) -> DataFrame:
    """(row, level, name) of every text, from ``rows`` (row, places) and the names of its blocks.

    ``level`` tells how often names were paired; texts with equally many blocks
    have the same. Joins are never broadcast, since names grow with the corpus;
    Spark splits the rows of a very frequent block.
    """
    parts = materialize(
        rows.select("row", F.size("places").alias("n"), F.posexplode("places").alias("at", "place"))
        .join(names.hint("merge"), "place").select("row", "n", "at", "name"), f"{folder}/level-0")
    done, level = [], 0
    while True:
        done.append(parts.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
        if parts.where("n > 1").isEmpty():
            break
        level += 1
        left = F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left")
        right = F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")
        pairs = materialize(
            parts.where("n > 1").groupBy("row", F.expr("int((n + 1) / 2)").alias("n"), F.expr("int(at / 2)").alias("at"))
            .agg(left, right), f"{folder}/pairs-{level}")
        pair_names = materialize(_numbered(pairs, "left", "right"), f"{folder}/names-{level}")
        parts = materialize(
            pairs.join(pair_names.hint("merge"), ["left", "right"]).select("row", "n", "at", "name"),
            f"{folder}/level-{level}")
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def exact_duplicates(docs: DataFrame, block_length: int = BLOCK_LENGTH) -> DataFrame:
    """Which of equal texts stays: doc_id, keep_id, group_size, kept and text_sha256 of every row.

    Takes ``doc_id`` and ``text``; other columns are ignored. Texts are equal if
    they are without white space (``IGNORED``); null texts count as empty, and
    empty texts are equal. Of equal texts the one with the most code points
    stays, then the smallest doc_id; a row without doc_id stays only if none of
    the longest has one. Of rows that repeat both, one stays. ``text_sha256`` is
    that of the text without white space.
    """
    folder = run_folder(docs.sparkSession, "exact-duplicates")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("long"), F.char_length(text).alias("length"), F.translate(text, IGNORED, "").alias("bare"))
    # An empty text is one empty block.
    blocks = F.regexp_extract_all("bare", F.lit(rf"(?s)\A\z|.{{1,{block_length}}}"), F.lit(0))
    names, attempt = _named_blocks(texts.select(F.explode(blocks).alias("block")), folder)
    rows = materialize(
        texts.select("doc_id", "length", F.sha2("bare", 256).alias("text_sha256"),
                     F.transform(blocks, lambda block: _place(block, attempt)).alias("places"))
        .withColumn("row", F.monotonically_increasing_id()), f"{folder}/rows")
    named = materialize(
        rows.select("row", "doc_id", "length", "text_sha256")
        .join(text_names(rows, names, folder).hint("merge"), "row"), f"{folder}/named")
    best = F.min(F.struct((-F.col("length")).alias("length"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    # Written before the join, so that Spark can split the rows of a large group.
    groups = materialize(
        named.groupBy("level", "name").agg(F.count("*").alias("group_size"), best.alias("best")), f"{folder}/groups")
    return (
        named.join(groups.hint("merge"), ["level", "name"])
        .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256"))
