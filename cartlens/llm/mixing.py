"""Mix sources to target weights by capped water-filling.

Each source wants its share, by weight, of the mix. A source gives no text more
often than a maximum number of times; what it can't give is shared out again
among the others by weight, until every source can give its part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.plans.workspace import materialize, run_folder

#: Slices of the hash order in which a source's partly repeated documents are found.
SLICES = 4096


def _place(seed: int) -> Column:
    """A document's place in the seeded order."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) by water-filling.

    A source is full if the level at which it would be used up, ``most`` times
    its size over its weight, is not above the level of the water. Levels are
    tried in ascending order, so one running sum finds the last full source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(share)
    water = (total - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    everyone = Window.partitionBy()
    return (
        sizes.withColumn("weight", weight).withColumn("full", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", F.col("full") / F.col("weight")).withColumn("water", water)
        .withColumn("is_full", F.col("level") <= F.col("water"))
        .withColumn("water", F.min(F.when(~F.col("is_full"), F.struct("level", "water"))).over(everyone)["water"])
        .select("source", "source_size",
                F.when(F.col("is_full"), F.col("full")).otherwise(F.col("weight") * F.col("water")).alias("target")))


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``text`` and ``source``; other columns are ignored. A
    document's size is its number of words, 0 for null and blank texts.
    Sources, by code point and null last, get the ``weights`` in turn and
    together ``share`` times the size of all documents.

    Each document is taken as often as its source's target holds all of its
    documents; what remains of the target is filled with further copies in a
    seeded hash order, up to the document that comes nearest to it. Returns
    doc_id, source, size, source_size, target, copies and taken (words). Rows
    that repeat a doc_id share their place in the order and are taken by text.
    """
    folder = run_folder(docs.sparkSession, "mixing")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = materialize(
        docs.select("doc_id", F.col("source").cast("string"), _place(seed).alias("place"),
                    F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("size")), f"{folder}/sizes")
    slice_of = F.pmod("place", F.lit(SLICES))
    slices = materialize(
        sized.groupBy("source", slice_of.alias("slice")).agg(F.sum("size").alias("slice_size")), f"{folder}/slices")
    targets = materialize(
        _targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, most),
        f"{folder}/targets")
    whole = F.least(F.floor(F.try_divide("target", "source_size")), F.lit(most))
    running = Window.partitionBy("source").orderBy("slice")
    planned = materialize(
        slices.join(targets, slices.source.eqNullSafe(targets.source)).drop(targets.source)
        .withColumn("whole", F.coalesce(whole, F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("before", F.sum("slice_size").over(running) - F.col("slice_size")), f"{folder}/plan")
    by_place = Window.partitionBy("source", "slice").orderBy("place", "doc_id")
    rows = sized.withColumn("slice", slice_of)
    one_more = F.col("size") / 2 + F.col("before") <= F.col("rest")

    def in_plan(part: DataFrame) -> DataFrame:
        return (
            rows.join(part, rows.source.eqNullSafe(part.source) & (rows.slice == part.slice))
            .drop(part.source).drop(part.slice))

    inner = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("slice_size") > F.col("rest"))
    edge = in_plan(planned.where(inner)).withColumn(
        "before", F.col("before") + F.sum("size").over(by_place.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    others = in_plan(planned.where(~inner))
    return (
        others.withColumn("more", F.col("before") + F.col("slice_size") <= F.col("rest"))
        .unionByName(edge.withColumn("more", one_more))
        .withColumn("copies", (F.col("whole") + F.when((F.col("whole") < most) & F.col("more"), 1).otherwise(0)).cast("int"))
        .select("doc_id", "place", "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 17,
) -> DataFrame:
    """The mix itself: each row of ``docs``, with all its columns, as often as ``mix_sources`` takes it."""
    copies = (
        mix_sources(docs, weights, share, most, seed).groupBy("place").agg(F.max("copies").alias("copies"))
        .withColumnRenamed("place", "__place").withColumnRenamed("copies", "__copies"))
    return (
        docs.withColumn("__place", _place(seed)).join(copies, "__place")
        .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("__copies")))).select(docs.columns))
