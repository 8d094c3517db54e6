"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderlens.llm.tables import Workspace


def connected(links: DataFrame, space: Workspace) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); the component is the smallest id that links reach.

    Each round takes the smallest label among an id's neighbours, then the label of that
    label, so long chains shorten by more than one step a round.
    """
    both = space.save(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct())
    labels = space.save(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")))
    while True:
        near = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        step = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        jump = labels.select(F.col("id").alias("label"), F.col("component").alias("next"))
        step = step.join(jump, "label", "left").select("id", "old", F.least("label", "next").alias("component"))
        changes = Observation()
        new = space.save(step.observe(changes, F.count_if(F.col("component") != F.col("old")).alias("n")))
        space.drop(labels)
        labels = new
        if not changes.get["n"]:
            return new.select("id", "component")
