"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected ``links (a, b)``; the root is the smallest node reachable.

    Each round offers every node, and the root it hangs from, the smallest root
    seen across a link, then shortens the path to the root. The links and roots
    stay in Spark tables; the driver only learns whether a root has changed.
    Offers are minima, so a node with very many links is combined before the shuffle.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        seen = (
            both.join(roots.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a")
            .join(roots.select(F.col("node").alias("b"), F.col("root").alias("root_b")), "b")
            .where("root_a < root_b")
            .select(F.explode(F.array("b", "root_b")).alias("node"), F.col("root_a").alias("offer"))
        )
        offers = stored(seen.groupBy("node").agg(F.min("offer").alias("offer")), "offers")
        if offers.isEmpty():
            return roots
        nearer = stored(roots.join(offers, "node", "left").select("node", F.least("root", F.coalesce("offer", "root")).alias("root")), "roots")
        above = nearer.select(F.col("node").alias("root"), F.col("root").alias("above"))
        roots = stored(nearer.join(above, "root").select("node", F.col("above").alias("root")), "roots")
