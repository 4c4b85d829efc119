"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links(a, b)``: the smallest node reachable from it.

    In each pass every node merges into its smallest neighbour, if that is
    smaller; links then join the merged nodes, and those within one are
    dropped.  So the table of links shrinks from pass to pass.  Minima are
    aggregated before each shuffle, and a node with very many links costs one
    row per partition.

    The joins are merge joins.  Stored ids are a fraction of their size in
    memory, so Spark would take tables of over a million nodes for small ones
    and build them whole in the driver to broadcast them.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    both = links.union(links.select("b", "a")).toDF("node", "other")
    labels = None
    while True:
        merged = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("into")), "merged")
        if labels is None:
            labels = merged.withColumnRenamed("into", "label")
        else:
            further = labels.join(merged.toDF("label", "into").hint("merge"), "label", "left")
            labels = stored(further.select("node", F.coalesce("into", "label").alias("label")), "labels")
        into_a, into_b = merged.toDF("a", "new_a").hint("merge"), merged.toDF("b", "new_b").hint("merge")
        renamed = links.join(into_a, "a").join(into_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        links = stored(renamed.filter("a <> b").distinct(), "links")
        if links.isEmpty():
            return labels
        both = links.union(links.select("b", "a")).toDF("node", "other")
