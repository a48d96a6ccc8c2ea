"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.plans.workspace import materialize


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every node takes the smallest label around it, then the label of that
    label, until none changes; paths halve with each step. Nodes with very many
    links are no problem: their rows are reduced before each shuffle, and each
    step joins written tables, whose large keys Spark can split. Each step's
    labels are written under ``folder``.
    """
    both = materialize(
        links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), f"{folder}/links")
    labels = materialize(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
        f"{folder}/labels-0")
    step = 0
    while True:
        step += 1
        around = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("around")))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("above"))
        labels = materialize(
            labels.join(around, "node").join(above, "component")
            .select("node", F.least("component", "around", "above").alias("component"),
                    (F.least("around", "above") < F.col("component")).alias("changed")),
            f"{folder}/labels-{step}")
        if labels.where("changed").isEmpty():
            return labels.select("node", "component")
