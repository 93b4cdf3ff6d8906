"""Connected components of a link table that may be of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featherlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in `links` (columns a, b of one orderable type); root is the component's least node.

    Each round points every node at its least neighbour and rewrites the links between the nodes pointed at, so links
    inside a component shrink to nothing in a few rounds. Links and roots stay in stored tables; only counts reach
    the driver. Nulls and links of a node to itself are ignored.
    """
    links = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    roots = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                   .withColumn("root", F.col("node")), "roots")
    while not links.isEmpty():
        least = stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")), "least")
        to_a = least.withColumnsRenamed({"node": "a", "least": "new_a"})
        to_b = least.withColumnsRenamed({"node": "b", "least": "new_b"})
        moved = (links.join(to_a, "a").join(to_b, "b", "left")
                 .select(F.col("new_a").alias("a"), F.coalesce("new_b", "b").alias("b")).filter("a <> b"))
        roots = stored(roots.join(least.withColumnRenamed("node", "root"), "root", "left")
                       .select("node", F.coalesce("least", "root").alias("root")), "roots")
        links = stored(moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    return roots
