"""Connected components of links between rows, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelstar.llm.storage import settled


def star_labels(links: DataFrame, steps: int = 2) -> DataFrame:
    """Labels (node, label) after passing the smallest label on ``steps`` times.

    Nodes with the same label are connected; connected nodes may still differ.
    """
    both = settled(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label"))
    for _ in range(steps - 1):
        labels = _passed_on(both, settled(labels))
    return labels


def _passed_on(both: DataFrame, labels: DataFrame) -> DataFrame:
    told = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
    return told.union(labels).groupBy("node").agg(F.min("label").alias("label"))


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that its links lead to: (node, label).

    Every round contracts the links: both ends are replaced by their labels and
    links inside a component vanish, so the number of rounds grows with the
    logarithm of the longest chain. ``links`` has columns ``a`` and ``b``.
    """
    links = settled(links.select("a", "b").where("a <> b").distinct())
    found = settled(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                    .withColumn("label", F.col("node")))
    while not links.isEmpty():
        step = settled(star_labels(links))
        renamed = step.select(F.col("node").alias("label"), F.col("label").alias("lower"))
        found = settled(found.join(renamed, "label", "left")
                        .select("node", F.coalesce("lower", "label").alias("label")))
        for end in ("a", "b"):
            names = step.select(F.col("node").alias(end), F.col("label").alias("lower"))
            links = links.join(names, end).drop(end).withColumnRenamed("lower", end)
        links = settled(links.select("a", "b").where("a <> b").distinct())
    return found
