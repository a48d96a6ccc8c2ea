"""Remove passages of three lines or more that occurred before, in any document."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.plans.workspace import materialize, run_folder

WINDOW = 3


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Documents without the lines of repeated three-line windows.

    Takes ``doc_id`` and ``text``; other columns are ignored. Every run of
    three consecutive lines is a window. Of equal windows, the first in order
    of doc_id and line stays; the lines that later ones cover go, overlapping
    windows being merged. A later window that overlaps the first one itself
    stays, as do windows without any text. Documents of fewer than three lines
    have no windows. Rows that repeat both doc_id and text count as one
    document and are all treated alike; a null doc_id comes first.

    Returns doc_id, text, n_lines and n_removed for every row; null texts stay
    null and have no lines. A text all of whose lines go becomes empty.
    """
    folder = run_folder(docs.sparkSession, "line-dedup")
    lines = F.split("text", "\n", -1)
    keyed = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("doc_id", "text").alias("row"))
    last = F.size("lines") - WINDOW
    window = F.transform(F.sequence(F.lit(0), last), lambda at: F.when(
        F.trim(F.array_join(F.slice("lines", at + 1, WINDOW), "")) != "",
        F.xxhash64(F.slice("lines", at + 1, WINDOW))))
    windows = (
        keyed.select("doc_id", "row", lines.alias("lines")).where(last >= 0)
        .select("doc_id", "row", F.posexplode(window).alias("at", "window")).where("window is not null"))
    repeated = materialize(
        windows.groupBy("window").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "row", "at")).alias("first"))
        .where("n > 1").select("window", F.col("first.row").alias("first_row"), F.col("first.at").alias("first_at")),
        f"{folder}/repeated")
    is_first = (F.col("row") == F.col("first_row")) & (F.col("at") < F.col("first_at") + WINDOW)
    covered = (
        windows.join(repeated, "window").where(~is_first)
        .groupBy("row").agg(F.collect_set("at").alias("starts"))
        .select("row", F.array_distinct(F.flatten(
            F.transform("starts", lambda at: F.sequence(at, at + WINDOW - 1)))).alias("covered")))
    covered = materialize(covered, f"{folder}/covered")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "covered")
    # What is covered grows with the corpus, so it is never broadcast, however small it looks.
    return (
        keyed.join(covered.hint("merge"), "row", "left").withColumn("lines", lines)
        .select("doc_id",
                F.when(F.col("covered").isNull(), F.col("text"))
                .otherwise(F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n")).alias("text"),
                F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
                F.coalesce(F.size(F.col("covered")), F.lit(0)).alias("n_removed")))
