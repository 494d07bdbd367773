"""Itemset operators: support counting, candidate generation, pruning and reports.

Itemsets are canonical arrays (distinct items sorted by code point), so array
equality is set equality and arrays serve directly as join and grouping keys.
``group_cols`` lets every operator work on many independent runs at once (one
per stored mining run, or one per store); groups never mix.

Scaling notes:

* A hot item's count is a sum of partial sums. Baskets are cut to their frequent
  items where they are read, then identical ones are merged into one weighted
  row, so a basket repeated a million times costs one row.
* Candidate generation joins frequent k-itemsets on their (k-1)-item prefix.
  A prefix shared by many itemsets (every itemset shares the empty prefix at
  k = 1) would put all its pairs in one task, so large prefix groups are split
  into salt buckets and each pair of buckets is joined by its own task.
* Joins against candidate or frequent sets broadcast them only when their
  counted size is below :data:`BROADCAST_ROWS`; otherwise they shuffle and
  adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.sources.sinks import BROADCAST_BYTES, stored_once

# Largest counted number of itemset rows broadcast to every task.
BROADCAST_ROWS = 200_000
# Largest number of frequent items whose ids every task looks up by itself.
CODED_ITEMS = 1_000_000
# Itemsets of one prefix group handled by one task when generating candidates.
PREFIX_ROWS_PER_TASK = 2_000
# Items of a basket that one task pairs with each other, or with as many others.
PAIR_BLOCK_ITEMS = 256


def maybe_broadcast(df: DataFrame, counted_rows: int | None) -> DataFrame:
    """Broadcast ``df`` only when its counted row number is known to be small."""
    if counted_rows is not None and counted_rows <= BROADCAST_ROWS:
        return F.broadcast(df)
    return df


def weighted_baskets(transactions: DataFrame, group_cols: Sequence[str] = (), items_col: str = "items") -> DataFrame:
    """Distinct baskets per group with their number of transactions as ``weight``."""
    return transactions.groupBy(*group_cols, F.col(items_col).alias("items")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def item_support(transactions: DataFrame, group_cols: Sequence[str] = (), items_col: str = "items") -> DataFrame:
    """Number of transactions containing each item (items are distinct per basket)."""
    exploded = transactions.select(*group_cols, F.explode(items_col).alias("item"))
    return exploded.groupBy(*group_cols, "item").agg(F.count(F.lit(1)).alias("support"))


def item_counts(transactions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Support of every item, and of a null item that stands for the transaction itself.

    One pass over the transactions thus counts both; only partial sums for each
    item are shuffled, never baskets.
    """
    return item_support(transactions.withColumn("items", F.array_append("items", F.lit(None))), group_cols)


def _baskets_joined_to_ids(transactions: DataFrame, dictionary: DataFrame, group_cols: list[str]) -> DataFrame:
    """Transactions as sorted arrays of item ids, for dictionaries too large to copy to every task."""
    numbered = transactions.select(*group_cols, "items", F.monotonically_increasing_id().alias("_row"))
    exploded = numbered.select(*group_cols, "_row", F.explode("items").alias("item"))
    coded = exploded.join(dictionary.select(*group_cols, "item", "id"), [*group_cols, "item"])
    return coded.groupBy(*group_cols, "_row").agg(F.sort_array(F.collect_list("id")).alias("items")).drop("_row")


def coded_baskets(
    transactions: DataFrame, dictionary: DataFrame, dictionary_rows: int, group_cols: Sequence[str] = (), min_items: int = 1
) -> DataFrame:
    """Transactions as sorted arrays of item ids with a ``weight``, keeping only items in ``dictionary``.

    Baskets are cut where they are read, and only the short arrays of ids are
    shuffled, to merge those that are now equal. Baskets with fewer than
    ``min_items`` left are dropped. ``dictionary`` maps an item, or an item of a
    group, to its ``id``; one of more than :data:`CODED_ITEMS` rows is joined
    instead of being copied to every task. Group columns are strings.
    """
    group_cols = list(group_cols)
    if dictionary_rows > CODED_ITEMS:
        coded = _baskets_joined_to_ids(transactions, dictionary, group_cols)
    else:
        known = dictionary.select(*group_cols, "item", "id").collect()
        names = ["\0".join([*(row[c] for c in group_cols), row["item"]]) for row in known if None not in row]
        numbers = np.array([row["id"] for row in known if None not in row], np.int64)

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                baskets = batch.column("items")
                held, parents = pc.list_flatten(baskets), pc.list_parent_indices(baskets)
                groups = [batch.column(c) for c in group_cols]
                if groups:
                    held = pc.binary_join_element_wise(*[group.take(parents) for group in groups], held, "\0")
                places = pc.index_in(held, value_set=pa.array(names, held.type))
                rows = parents.filter(places.is_valid()).to_numpy()
                ids = numbers[places.drop_null().to_numpy()]
                ids = ids[np.lexsort((ids, rows))]
                ends = np.cumsum(np.bincount(rows, minlength=len(baskets)))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*groups, lists], [*group_cols, "items"])

        schema = ", ".join([*(f"`{c}` string" for c in group_cols), "items array<bigint>"])
        coded = transactions.select(*group_cols, "items").mapInArrow(cut, schema)
    return coded.where(F.size("items") >= min_items).groupBy(*group_cols, "items").agg(F.count(F.lit(1)).alias("weight"))


def named_itemsets(
    coded: DataFrame, dictionary: DataFrame, dictionary_rows: int | None = None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace the id arrays in ``items``, which are distinct, by sorted arrays of item names."""
    group_cols = list(group_cols)
    others = [c for c in coded.columns if c not in group_cols and c != "items"]
    exploded = coded.select(*group_cols, F.col("items").alias("_ids"), *others, F.explode("items").alias("id"))
    named = exploded.join(maybe_broadcast(dictionary, dictionary_rows), [*group_cols, "id"])
    return named.groupBy(*group_cols, "_ids").agg(
        F.array_sort(F.collect_list("item")).alias("items"), *[F.first(c).alias(c) for c in others]
    ).select(*group_cols, "items", *others)


def _prefix_salted(frequent: DataFrame, group_cols: list[str]) -> DataFrame:
    """Frequent itemsets keyed by (prefix, last) with a salt count per prefix group."""
    keyed = frequent.select(
        *group_cols,
        F.size("items").alias("_k"),
        F.slice("items", 1, F.size("items") - 1).alias("_prefix"),
        F.element_at("items", -1).alias("_last"),
    )
    key = [*group_cols, "_k", "_prefix"]
    # Only prefixes of more than one bucket are looked up. They are few, so their rows are not gathered by prefix first.
    salts = F.ceil(F.col("_n") / F.lit(PREFIX_ROWS_PER_TASK)).cast("int").alias("_buckets")
    large = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > PREFIX_ROWS_PER_TASK).select(*key, salts)
    large = stored_once(large, "large-prefixes")
    size = large.agg(F.sum(F.octet_length(F.to_json(F.struct(*key))) + F.lit(32))).first()[0] or 0
    salted = keyed.join(F.broadcast(large) if size <= BROADCAST_BYTES else large, key, "left")
    return salted.withColumn("_salts", F.coalesce("_buckets", F.lit(1))).withColumn(
        "_bucket", F.pmod(F.xxhash64("_last"), F.col("_salts")).cast("int")
    ).drop("_buckets")


def join_on_prefix(
    frequent: DataFrame, group_cols: Sequence[str] = (), frequent_rows: int | None = None
) -> DataFrame:
    """Unpruned (k+1)-candidates: pairs of frequent k-itemsets sharing their first k-1 items.

    ``frequent`` holds distinct canonical ``items`` (any mix of sizes) per group.
    Two itemsets of one prefix group with last items a < b give prefix + [a, b].
    Every pair of salt buckets of a group meets in its own join key, so each
    pair of itemsets is produced exactly once and no task holds a whole hot group.
    When the counted number of itemsets is at most one bucket's worth, no group
    can be hot and the plain self-join is used.
    """
    group_cols = list(group_cols)
    if frequent_rows is not None and frequent_rows <= PREFIX_ROWS_PER_TASK:
        keyed = frequent.select(
            *group_cols,
            F.size("items").alias("_k"),
            F.slice("items", 1, F.size("items") - 1).alias("_prefix"),
            F.element_at("items", -1).alias("_last"),
        )
        left = keyed.withColumnRenamed("_last", "_a")
        right = keyed.withColumnRenamed("_last", "_b")
        pairs = left.join(right, [*group_cols, "_k", "_prefix"]).where(F.col("_a") < F.col("_b"))
        return pairs.select(*group_cols, F.concat("_prefix", F.array("_a", "_b")).alias("items"))
    salted = _prefix_salted(frequent, group_cols)
    left = salted.select(
        *group_cols, "_k", "_prefix", F.col("_last").alias("_a"),
        F.col("_bucket").alias("_i"), F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_j"),
    )
    right = salted.select(
        *group_cols, "_k", "_prefix", F.col("_last").alias("_b"),
        F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_i"), F.col("_bucket").alias("_j"),
    )
    pairs = left.join(right, [*group_cols, "_k", "_prefix", "_i", "_j"]).where(F.col("_a") < F.col("_b"))
    return pairs.select(
        *group_cols,
        F.concat("_prefix", F.array("_a", "_b")).alias("items"),
    )


def one_item_smaller_subsets(itemsets: DataFrame, group_cols: Sequence[str] = (), positions: str = "all") -> DataFrame:
    """Each itemset with every subset made by removing one item.

    ``positions='prefix'`` removes only items before the last two, which is
    enough for candidates whose two parents are known to be frequent.
    """
    n = F.size("items")
    last = n - 1 if positions == "all" else n - 3
    idx = F.explode(F.sequence(F.lit(0), last)).alias("_drop")
    exploded = itemsets.where(last >= 0).select(*group_cols, "items", idx)
    subset = F.concat(F.slice("items", 1, F.col("_drop")), F.slice("items", F.col("_drop") + 2, n))
    return exploded.select(*group_cols, "items", subset.alias("subset"))


def prune_candidates(
    candidates: DataFrame, frequent: DataFrame, group_cols: Sequence[str] = (), frequent_rows: int | None = None
) -> DataFrame:
    """Keep candidates all of whose one-item-smaller subsets are frequent (anti-joins)."""
    group_cols = list(group_cols)
    subsets = one_item_smaller_subsets(candidates, group_cols, positions="prefix")
    known = maybe_broadcast(frequent.select(*group_cols, F.col("items").alias("subset")), frequent_rows)
    missing = subsets.join(known, [*group_cols, "subset"], "left_anti").select(*group_cols, "items")
    return candidates.join(missing, [*group_cols, "items"], "left_anti")


def generate_candidates(
    frequent: DataFrame, group_cols: Sequence[str] = (), frequent_rows: int | None = None
) -> DataFrame:
    """Pruned (k+1)-candidates from distinct frequent k-itemsets, for every k present.

    For k = 1 these are all pairs of frequent items; for larger k the prefix
    join followed by the subset check, so 'a b' and 'a c' without 'b c' give no
    'a b c'. Columns: group columns, ``items``, ``size``.
    """
    raw = join_on_prefix(frequent, group_cols, frequent_rows)
    pruned = prune_candidates(raw, frequent, group_cols, frequent_rows)
    return pruned.select(*group_cols, "items", F.size("items").alias("size"))


def closure_violations(itemsets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Itemsets (size >= 2) with a one-item-smaller subset missing from their group."""
    group_cols = list(group_cols)
    distinct_sets = itemsets.select(*group_cols, "items").distinct()
    subsets = one_item_smaller_subsets(distinct_sets.where(F.size("items") >= 2), group_cols)
    known = distinct_sets.select(*group_cols, F.col("items").alias("subset"))
    missing = subsets.join(known, [*group_cols, "subset"], "left_anti")
    return missing.select(*group_cols, "items", F.col("subset").alias("missing"))


def _paired_blocks(transactions: DataFrame, block_items: int) -> DataFrame:
    """Every two blocks of every distinct basket, and each block with itself, spread over tasks."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("items") - 1) / block_items).cast("int")),
        lambda block: F.slice("items", block * block_items + 1, F.lit(block_items)),
    )
    cut = weighted_baskets(transactions).select("weight", blocks.alias("_blocks"))
    left = cut.select("weight", "_blocks", F.posexplode("_blocks").alias("_at", "_left"))
    right = F.explode(F.slice("_blocks", F.col("_at") + 1, F.size("_blocks")))
    return left.select("weight", "_left", right.alias("_right")).repartition("_left", "_right")


def item_pairs(transactions: DataFrame, block_items: int = PAIR_BLOCK_ITEMS) -> DataFrame:
    """Number of transactions that hold both items of each pair: ``item_a < item_b, support``.

    A basket of up to ``block_items`` items gives its pairs where it is read. The
    few wider ones are merged when equal and cut into blocks; every two blocks
    are paired by a task of their own, so no task forms all pairs of a huge basket.
    """
    width = F.size("items")
    narrow = transactions.where(width <= block_items).select(F.lit(1).alias("weight"), F.col("items").alias("_left"), F.col("items").alias("_right"))
    wide = _paired_blocks(transactions.where(width > block_items), block_items)
    firsts = narrow.unionByName(wide).select("weight", "_right", F.explode("_left").alias("item_a"))
    pairs = firsts.select("weight", "item_a", F.explode("_right").alias("item_b")).where(F.col("item_a") < F.col("item_b"))
    return pairs.groupBy("item_a", "item_b").agg(F.sum("weight").alias("support"))


def item_pair_lift(pairs: DataFrame, supports: DataFrame, n_transactions: int) -> DataFrame:
    """Confidence both ways and lift of every pair, from the supports of its items."""
    first = supports.select(F.col("item").alias("item_a"), F.col("support").cast("double").alias("_a"))
    second = supports.select(F.col("item").alias("item_b"), F.col("support").cast("double").alias("_b"))
    return pairs.join(first, "item_a").join(second, "item_b").select(
        "item_a",
        "item_b",
        "support",
        (F.col("support") / F.col("_a")).alias("confidence_ab"),
        (F.col("support") / F.col("_b")).alias("confidence_ba"),
        (F.col("support") * F.lit(float(n_transactions)) / (F.col("_a") * F.col("_b"))).alias("lift"),
    )


def level_summary(itemsets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group and size: number of itemset rows and their support range and mean."""
    return itemsets.groupBy(*group_cols, "size").agg(
        F.count(F.lit(1)).alias("n_itemsets"),
        F.min("support").alias("min_support"),
        F.max("support").alias("max_support"),
        F.avg("support").alias("avg_support"),
    )


def top_itemsets(itemsets: DataFrame, k: int = 5, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group and size, the ``k`` itemsets with the highest support.

    Ties are broken by the itemset, ascending. Spark plans a partial top-k
    before the shuffle for a ``row_number() <= k`` filter, so a large level
    never sorts in one task.
    """
    order = Window.partitionBy(*group_cols, "size").orderBy(F.desc("support"), F.asc("items"))
    ranked = itemsets.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(*group_cols, "size", F.col("rank").cast("int"), "items", "support")


def association_rules(
    itemsets: DataFrame, n_transactions: int, min_confidence: float = 0.8
) -> DataFrame:
    """Rules 'antecedent implies item' from a complete set of frequent itemsets.

    For each frequent S of size >= 2 and each y in S, A = S minus y:
    confidence = support(S) / support(A) and lift = confidence / (support({y}) / N).
    A and {y} are frequent whenever S is, so both lookups are equi-joins.
    """
    rules = itemsets.where(F.col("size") >= 2).select(
        "items", "support", F.explode("items").alias("consequent")
    ).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "support"
    )
    antecedents = itemsets.select(F.col("items").alias("antecedent"), F.col("support").alias("_a_support"))
    singles = itemsets.where(F.col("size") == 1).select(
        F.element_at("items", 1).alias("consequent"), F.col("support").alias("_y_support")
    )
    joined = rules.join(antecedents, "antecedent").join(singles, "consequent")
    confidence = F.col("support").cast("double") / F.col("_a_support").cast("double")
    lift = confidence / (F.col("_y_support").cast("double") / F.lit(float(n_transactions)))
    return (
        joined.select("antecedent", "consequent", "support", confidence.alias("confidence"), lift.alias("lift"))
        .where(F.col("confidence") >= F.lit(float(min_confidence)))
    )
