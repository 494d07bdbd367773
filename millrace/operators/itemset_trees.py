"""Matching many itemsets against every basket.

Supports are counted for whole batches of baskets, see :class:`ItemsetCounter`.
Where each basket's own matches matter, it walks a prefix tree. The itemsets are laid out as a tree whose paths are sorted items, so itemsets
that begin alike share their steps. A basket walks the tree once, along its own
sorted items, and meets exactly the itemsets it contains. Baskets are read where
they lie: they are neither copied nor shuffled, only counts and matches are.

Every task holds one tree. Itemsets beyond :data:`TREE_BYTES` are dealt into
several trees by their hash, and the baskets walk one tree after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.sources.sinks import stored_once

# Text size of the itemsets in one tree; in memory a tree takes about ten times as much.
TREE_BYTES = 8 << 20
# Text size of the itemsets counted in one pass over the baskets; a task holds about twice as much.
COUNTED_BYTES = 64 << 20
# Items of a basket that still walks the tree, and the number of wider ones whose bits are compared together.
NARROW_ITEMS = 16
WIDE_BASKETS = 1 << 13
# Itemsets whose bits are compared at once, and places in baskets that are looked up at once.
ITEMSETS_AT_ONCE = 1 << 9
ENTRIES_AT_ONCE = 1 << 17
# Counted itemsets that a task hands on at once.
FOUND_AT_ONCE = 1 << 16
# Key under which a node holds the number of the itemset that ends there.
ENDS = -1


class ItemsetTree:
    """Prefix tree of distinct sorted itemsets, numbered as given."""

    def __init__(self, itemsets: list[list[str]], more_items: list[str] = ()):
        self.items = sorted({item for itemset in itemsets for item in itemset}.union(more_items))
        self.codes = {item: code for code, item in enumerate(self.items)}
        self.root: dict = {}
        for number, itemset in enumerate(itemsets):
            node = self.root
            for item in itemset:
                node = node.setdefault(self.codes[item], {})
            node[ENDS] = number

    def baskets(self, items: pa.Array) -> Iterator[tuple[int, list[int]]]:
        """Row number and sorted codes of every basket that holds any of the tree's items."""
        held = pc.list_flatten(items)
        codes = pc.index_in(held, value_set=pa.array(self.items, held.type))
        rows, known = pc.list_parent_indices(items), codes.is_valid()
        rows, codes = rows.filter(known).to_numpy(), codes.filter(known).to_numpy()
        starts = np.flatnonzero(np.diff(rows, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(rows)]):
            yield int(rows[start]), codes[start:end].tolist()

    def contained(self, basket: list[int]) -> Iterator[int]:
        """Numbers of the itemsets whose items are all in ``basket``, each once."""
        walks = [(self.root, 0)]
        while walks:
            node, start = walks.pop()
            for at in range(start, len(basket)):
                child = node.get(basket[at])
                if child is None:
                    continue
                if ENDS in child:
                    yield child[ENDS]
                if len(child) > (ENDS in child):
                    walks.append((child, at + 1))


def _for_each_tree(itemsets: DataFrame, matches: Callable[[list], DataFrame], tree_bytes: int) -> DataFrame:
    """``matches`` of the rows of every tree, put together; ``items`` decides a row's tree."""
    more = F.size("offers") * 32 if "offers" in itemsets.columns else F.lit(0)
    size = itemsets.agg(F.sum(F.octet_length(F.array_join("items", " ")) + 16 + more)).first()[0] or 0
    trees = max(1, -(-size // tree_bytes))
    if trees == 1:
        return matches(itemsets.collect())
    dealt = F.pmod(F.xxhash64("items"), F.lit(trees))
    return reduce(
        DataFrame.unionByName,
        (stored_once(matches(itemsets.where(dealt == tree).collect()), "tree-matches") for tree in range(trees)),
    )


class ItemsetCounter:
    """Counts how many baskets contain each of many distinct sorted itemsets.

    The common baskets of few items walk a prefix tree of the itemsets, all of a
    batch one step at a time, which costs the same however many itemsets share
    the tree. Wide baskets contain too many of them for that. They are collected
    and turned into one row of bits for each item, a bit for each basket; the
    baskets that hold an itemset are the bits common to its items.
    """

    def __init__(self, itemsets: pa.Array):
        held, sizes = pc.list_flatten(itemsets), pc.list_value_length(itemsets).to_numpy()
        self.items = pc.unique(held)
        self.items = self.items.take(pc.sort_indices(self.items))
        codes, starts = pc.index_in(held, value_set=self.items).to_numpy().astype(np.int64), sizes.cumsum() - sizes
        self.counts = np.zeros(len(itemsets), np.int64)
        #: For each size, the numbers of its itemsets and their items.
        self.by_size = [(at := np.flatnonzero(sizes == size), codes[starts[at][:, None] + np.arange(size)]) for size in np.unique(sizes)]
        #: For each step of the tree, the sorted keys of its nodes, the number of the itemset that ends there, and whether others go on.
        self.steps = []
        nodes, going = codes[starts], np.arange(len(sizes))
        for depth in range(1, min(NARROW_ITEMS, max(sizes, default=0)) + 1):
            keys, own = (np.arange(len(self.items)), nodes) if depth == 1 else np.unique(nodes, return_inverse=True)
            ends, longer = np.full(len(keys), -1), np.zeros(len(keys), bool)
            more = sizes[going] > depth
            ends[own[~more]], longer[own[more]] = going[~more], True
            self.steps.append((keys, ends, longer))
            going = going[more]
            nodes = own[more] * len(self.items) + codes[starts[going] + depth]
        self.wide, self.n_wide = [], 0

    def add(self, baskets: pa.Array) -> None:
        codes = pc.index_in(pc.list_flatten(baskets), value_set=self.items)
        rows, codes = pc.list_parent_indices(baskets).filter(codes.is_valid()).to_numpy(), codes.drop_null().to_numpy()
        if not len(codes):
            return
        widths = np.bincount(rows, minlength=len(baskets))
        narrow = widths[rows] <= NARROW_ITEMS
        ends = widths.cumsum()[rows]
        entries = np.flatnonzero(narrow)
        self._walk(0, codes, ends, entries, codes[entries])
        if len(entries) < len(codes):
            wide, own = np.unique(rows[~narrow], return_inverse=True)
            self.wide.append((codes[~narrow], own + self.n_wide))
            self.n_wide += len(wide)
            if self.n_wide >= WIDE_BASKETS:
                self.count_wide()

    def _walk(self, depth: int, codes: np.ndarray, ends: np.ndarray, entries: np.ndarray, nodes: np.ndarray) -> None:
        """Counts the itemsets at ``nodes`` of a step and goes on with the items behind ``entries``, in bounded parts."""
        _, itemsets, longer = self.steps[depth]
        found = itemsets[nodes]
        np.add.at(self.counts, found[found >= 0], 1)
        if depth + 1 == len(self.steps):
            return
        on = longer[nodes] & (ends[entries] > entries + 1)
        entries, nodes = entries[on], nodes[on]
        keys = self.steps[depth + 1][0]
        for first in range(0, len(entries), ENTRIES_AT_ONCE):
            some, behind = entries[first : first + ENTRIES_AT_ONCE], nodes[first : first + ENTRIES_AT_ONCE]
            left = ends[some] - some - 1
            following = np.arange(left.sum()) + np.repeat(some + 1 - (left.cumsum() - left), left)
            wanted = np.repeat(behind * len(self.items), left) + codes[following]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            met = keys[at] == wanted
            self._walk(depth + 1, codes, ends, following[met], at[met])

    def count_wide(self) -> None:
        """Counts the wide baskets collected so far."""
        if not self.wide:
            return
        codes, rows = map(np.concatenate, zip(*self.wide))
        present, own = np.unique(codes, return_inverse=True)
        places = np.full(len(self.items), -1, np.int32)
        places[present] = np.arange(len(present))
        bits = _bit_rows(own, rows, len(present), self.n_wide)
        for numbers, itemsets in self.by_size:
            for first in range(0, len(numbers), ITEMSETS_AT_ONCE):
                wanted = places[itemsets[first : first + ITEMSETS_AT_ONCE]]
                found = np.flatnonzero((wanted >= 0).all(axis=1))
                self.counts[numbers[first + found]] += np.bitwise_count(_common(bits, wanted[found])).sum(axis=1, dtype=np.int64)
        self.wide, self.n_wide = [], 0


def _bit_rows(rows: np.ndarray, places: np.ndarray, n_rows: int, n_places: int) -> np.ndarray:
    """``n_rows`` rows of 64-bit words in which the bits at the given distinct places are set."""
    words = -(-n_places // 64)
    at = rows.astype(np.int64) * words + places // 64
    order = np.argsort(at, kind="stable")
    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
    bits = np.zeros(n_rows * words, np.uint64)
    bits[at[order][starts]] = np.bitwise_or.reduceat(np.uint64(1) << (places[order] % 64).astype(np.uint64), starts)
    return bits.reshape(n_rows, words)


def _common(bits: np.ndarray, itemsets: np.ndarray) -> np.ndarray:
    """For each row of item places, the bits that all its items have."""
    common = bits[itemsets[:, 0]]
    for place in range(1, itemsets.shape[1]):
        common &= bits[itemsets[:, place]]
    return common


def contained_support(transactions: DataFrame, itemsets: DataFrame, tree_bytes: int = COUNTED_BYTES) -> DataFrame:
    """Number of transactions that contain each itemset, of any mix of sizes.

    Both tables have canonical ``items``; those of ``itemsets`` are distinct.
    Itemsets of more than ``tree_bytes`` are counted in several passes over the
    baskets, which are then parsed only once.
    Returns ``items, size, support`` for the itemsets found in any transaction.
    """
    itemsets = stored_once(itemsets.select("items"), "counted-itemsets")
    size = itemsets.agg(F.sum(F.octet_length(F.array_join("items", " ")) + 16)).first()[0] or 0
    passes = max(1, -(-size // tree_bytes))
    baskets = transactions.select("items") if passes == 1 else stored_once(transactions.select("items"), "parsed-baskets")

    def counted(wanted: pa.Array) -> DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counter = ItemsetCounter(wanted)
            for batch in batches:
                counter.add(batch.column("items"))
            counter.count_wide()
            found = np.flatnonzero(counter.counts)
            for first in range(0, len(found), FOUND_AT_ONCE):
                some = found[first : first + FOUND_AT_ONCE]
                yield pa.RecordBatch.from_arrays([wanted.take(pa.array(some)), pa.array(counter.counts[some])], ["items", "n"])

        return baskets.mapInArrow(count, "items array<string>, n bigint")

    dealt = F.pmod(F.xxhash64("items"), F.lit(passes))
    parts = (itemsets.where(dealt == part).toArrow().column("items").combine_chunks() for part in range(passes))
    counts = reduce(DataFrame.unionByName, map(counted, parts))
    return counts.groupBy("items").agg(F.sum("n").alias("support")).select("items", F.size("items").alias("size"), "support")


def recommend(transactions: DataFrame, rules: DataFrame, k: int = 5, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """The ``k`` items each basket most likely lacks, by the rules that apply to it.

    ``rules`` has ``antecedent, consequent, confidence``. An item's confidence is
    the highest among the rules whose whole antecedent is in the basket; equal
    ones are ordered by item. Returns ``record_id, rank, item, confidence``, once
    for rows that repeat a ``record_id``.
    """
    index = rules.groupBy(F.col("antecedent").alias("items")).agg(F.collect_list(F.struct("consequent", "confidence")).alias("offers"))

    def suggested(rows: list) -> DataFrame:
        antecedents = [row["items"] for row in rows]
        offers = [[(offer["consequent"], offer["confidence"]) for offer in row["offers"]] for row in rows]

        def suggest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree = ItemsetTree(antecedents, [item for offered in offers for item, _ in offered])
            coded = [[(tree.codes[item], confidence) for item, confidence in offered] for offered in offers]
            for batch in batches:
                rows, items, confidences = [], [], []
                for row, basket in tree.baskets(batch.column("items")):
                    best: dict[int, float] = {}
                    for number in tree.contained(basket):
                        for item, confidence in coded[number]:
                            if confidence > best.get(item, -1.0):
                                best[item] = confidence
                    for item in basket:
                        best.pop(item, None)
                    first = sorted(best.items(), key=lambda offer: (-offer[1], offer[0]))[:k]
                    rows += [row] * len(first)
                    items += [tree.items[item] for item, _ in first]
                    confidences += [confidence for _, confidence in first]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("record_id").take(pa.array(rows, pa.int64())), pa.array(items, pa.string()),
                     pa.array(confidences, pa.float64())],
                    ["record_id", "item", "confidence"],
                )

        return transactions.select("record_id", "items").mapInArrow(suggest, "record_id bigint, item string, confidence double")

    # Copies of a basket, and the trees that offer it one item, are merged before the first k are kept.
    best = _for_each_tree(index, suggested, tree_bytes).groupBy("record_id", "item").agg(F.max("confidence").alias("confidence"))
    order = Window.partitionBy("record_id").orderBy(F.desc("confidence"), "item")
    ranked = best.select("record_id", F.row_number().over(order).alias("rank"), "item", "confidence")
    return ranked.where(F.col("rank") <= k)
