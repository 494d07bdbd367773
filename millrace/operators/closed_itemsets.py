"""Frequent itemsets in their shortest lossless form.

A closed itemset holds every item that all its baskets share. Mining grows a
closed set by one item and at once adds all items that the baskets left over
share, so two equal baskets of 200 items take one step, not 2^200. A set can be
reached by several such steps; only the one that adds no item before the new
one is followed, which gives every closed set exactly once.

Each level is a chain of Spark jobs over rows (closed set, basket, weight). The
counts of one level tell the closures, which of them are maximal, and which
items can extend them, so baskets are gone through once a level. Levels are
stored, so a lost executor repeats at most one of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.sinks import stored_once


def closed_itemsets(baskets: DataFrame, n_transactions: int, min_count: int) -> DataFrame:
    """Every closed set with support >= ``min_count``: ``items, support, is_maximal``.

    ``baskets`` has sorted arrays ``items`` of comparable codes, cut to the
    frequent ones, and a ``weight``; ``n_transactions`` also counts baskets
    without any frequent item. A set is maximal if no larger one is frequent.
    """
    m = F.lit(min_count)
    single = baskets.select("weight", F.explode("items").alias("item")).groupBy("item").agg(F.sum("weight").alias("support"))
    single = stored_once(single.where(F.col("support") >= m), "closed-items")
    everywhere = F.sort_array(F.collect_list(F.when(F.col("support") == n_transactions, F.col("item"))))
    shared = single.agg(everywhere.alias("items"), (F.count_if(F.col("support") < n_transactions) == 0).alias("is_maximal"))
    found = [shared.where(F.size("items") > 0).select("items", F.lit(n_transactions).cast("bigint").alias("support"), "is_maximal")]

    start = F.lit(shared.first()["items"]).cast(baskets.schema["items"].dataType)
    rows = baskets.select(start.alias("closed"), F.col("items").alias("basket"), "weight")
    steps = single.where(F.col("support") < n_transactions).select(start.alias("closed"), "item", "support")
    while not steps.isEmpty():
        # The baskets of every closed set and new item, and how often each item occurs in them.
        grown = rows.select("*", F.explode("basket").alias("item")).join(steps, ["closed", "item"])
        counts = grown.select("closed", "item", "support", "weight", F.explode("basket").alias("other"))
        counts = stored_once(counts.groupBy("closed", "item", "support", "other").agg(F.sum("weight").alias("n")), "closed-counts")
        closures = counts.groupBy("closed", "item", "support").agg(
            F.sort_array(F.collect_list(F.when(F.col("n") == F.col("support"), F.col("other")))).alias("closure"),
            F.coalesce(F.max(F.when(F.col("n") < F.col("support"), F.col("n"))) < m, F.lit(True)).alias("is_maximal"),
        )
        first_time = F.forall("closure", lambda other: (other >= F.col("item")) | F.array_contains("closed", other))
        closures = stored_once(closures.where(first_time), "closed-sets")
        found.append(closures.select(F.col("closure").alias("items"), "support", "is_maximal"))

        names = closures.select("closed", "item", "closure")
        later = counts.where((F.col("other") > F.col("item")) & (F.col("n") >= m) & (F.col("n") < F.col("support")))
        steps = stored_once(
            later.join(names, ["closed", "item"]).select(F.col("closure").alias("closed"), F.col("other").alias("item"), F.col("n").alias("support")),
            "closed-steps",
        )
        extended = steps.select(F.col("closed").alias("closure")).distinct()
        kept = grown.join(names.join(extended, "closure", "left_semi"), ["closed", "item"])
        rows = stored_once(kept.select(F.col("closure").alias("closed"), "basket", "weight"), "closed-baskets")
    return reduce(DataFrame.unionByName, found)
