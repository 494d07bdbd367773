"""Closed itemsets, candidate files, recommendations, pairs and run totals on built baskets.

All baskets here are made up for the tests.
"""

import itertools
import math
import random
from collections import Counter

import pytest
from conftest import landing_files
from test_mining import brute_force

from millrace.operators import itemset_trees, itemsets
from millrace.plans import baskets


def _tables(spark, folder, basket_list, candidates=None):
    lines = [f"t{i}\t{' '.join(basket)}" for i, basket in enumerate(basket_list)]
    landing_files(spark, {"pos/s1/a.txt": lines}).write.parquet(f"{folder}/basket_lines.parquet")
    if candidates is not None:
        landing_files(spark, candidates).write.parquet(f"{folder}/candidate_lines.parquet")
    return folder


def _random_baskets(seed, n=40, alphabet="abcdefghé"):
    rng = random.Random(seed)
    drawn = [[rng.choice(alphabet) for _ in range(rng.choice([1, 2, 3, 5, 6]))] for _ in range(n)]
    return drawn + [drawn[0]] * 4


@pytest.mark.parametrize("seed,fraction", [(1, 0.05), (2, 0.1), (3, 0.3)])
def test_closed_itemsets_match_their_definition(spark, scratch_dir, seed, fraction):
    # 'x' and 'y' are in every basket, so they belong to every closed set.
    data = [[*basket, "x", "y"] for basket in _random_baskets(seed)]
    frequent = brute_force(data, math.floor(fraction * len(data)))
    expected = {}
    for items, support in frequent.items():
        larger = [n for other, n in frequent.items() if len(other) == len(items) + 1 and set(items) < set(other)]
        if support not in larger:
            expected[items] = (support, not larger)
    rows = baskets.closed_itemsets(spark, _tables(spark, scratch_dir, data), fraction).collect()
    assert {tuple(r["items"]): (r["support"], r["is_maximal"]) for r in rows} == expected
    assert len(rows) == len(expected) and all(r["size"] == len(r["items"]) for r in rows)


def test_two_equal_baskets_of_200_items_give_one_closed_set(spark, scratch_dir):
    wide = [f"item{i}" for i in range(200)]
    rows = baskets.closed_itemsets(spark, _tables(spark, scratch_dir, [wide, wide, ["other"], ["one"]]), 0.5).collect()
    assert [(r["size"], r["support"], r["is_maximal"]) for r in rows] == [(200, 2, True)]
    with pytest.raises(ValueError):
        baskets.closed_itemsets(spark, scratch_dir, 0.1)


def test_candidate_files_are_counted_each_by_itself(spark, scratch_dir):
    data = _random_baskets(4)
    listed = {"c/one.txt": ["a b", " b  a ", "c", "", "a b c d"], "c/two.txt": ["b a", "zz"], "c/three.txt": ["e"]}
    folder = _tables(spark, scratch_dir, data, listed)

    def expected(files, least):
        found = set()
        for file in files:
            for line in listed[file]:
                items = tuple(sorted(set(line.split())))
                n = sum(set(items) <= set(basket) for basket in data)
                if items and n >= least:
                    found.add((file, items, len(items), n))
        return found

    for files, least in [(None, 1), (["c/one.txt", "c/two.txt"], 5)]:
        rows = baskets.count_candidate_files(spark, folder, files, least).collect()
        assert {(r["file_path"], tuple(r["items"]), r["size"], r["support"]) for r in rows} == expected(files or listed, least)
        assert len(rows) == len(set(map(str, rows)))
    with pytest.raises(FileNotFoundError, match="c/four.txt"):
        baskets.count_candidate_files(spark, folder, ["c/one.txt", "c/four.txt"])
    with pytest.raises(ValueError):
        baskets.count_candidate_files(spark, folder, min_support=0)


def test_baskets_are_parsed_once_for_many_candidate_files(spark, scratch_dir, monkeypatch):
    stored, store = [], itemset_trees.stored_once
    monkeypatch.setattr(itemset_trees, "stored_once", lambda df, purpose: stored.append(purpose) or store(df, purpose))
    shared = [f"i{n:02}" for n in range(30)]
    data = [shared[:width] for width in (1, 5, 16, 17, 30) for _ in range(3)]
    listed = {"c/one.txt": [" ".join(shared[:n]) for n in (1, 5, 16, 17, 18)], "c/two.txt": ["i29 i00", "i04", "i04 other"]}
    folder = _tables(spark, scratch_dir, data, listed)
    counted = baskets.contained_support
    monkeypatch.setattr(baskets, "contained_support", lambda *tables: counted(*tables, tree_bytes=60))
    rows = {(r["file_path"][2:5], r["size"], r["items"][-1]): r["support"] for r in baskets.count_candidate_files(spark, folder).collect()}
    assert rows == {
        ("one", 1, "i00"): 15, ("one", 5, "i04"): 12, ("one", 16, "i15"): 9, ("one", 17, "i16"): 6, ("one", 18, "i17"): 3,
        ("two", 2, "i29"): 3, ("two", 1, "i04"): 12,
    }
    assert sorted(stored) == ["counted-itemsets", "parsed-baskets"]


def test_recommendations_match_the_rules(spark):
    data = [sorted(set(basket)) for basket in _random_baskets(5)]
    frequent = brute_force(data, 3)
    n = len(data)
    rows = [(list(items), len(items), support) for items, support in frequent.items()]
    rules = itemsets.association_rules(spark.createDataFrame(rows, "items ARRAY<STRING>, size INT, support BIGINT"), n, 0.0)
    expected = {}
    for number, basket in enumerate(data):
        offers = {}
        for items, support in frequent.items():
            for item in items if len(items) > 1 else ():
                rest = tuple(other for other in items if other != item)
                if item not in basket and set(rest) <= set(basket):
                    offers[item] = max(offers.get(item, 0.0), support / frequent[rest])
        first = sorted(offers.items(), key=lambda offer: (-offer[1], offer[0]))[:2]
        expected |= {(number, rank): offer for rank, offer in enumerate(first, 1)}
    # The first basket's row is there twice, as after landing a file again.
    tx = spark.createDataFrame([(0, data[0]), *enumerate(data)], "record_id BIGINT, items ARRAY<STRING>")
    for tree_bytes in (1 << 20, 500):
        got = itemset_trees.recommend(tx, rules, 2, tree_bytes).collect()
        assert {(r["record_id"], r["rank"]): (r["item"], r["confidence"]) for r in got} == expected
        assert len(got) == len(expected)


def test_pairs_of_any_basket_width(spark):
    data = [sorted(set(basket)) for basket in _random_baskets(6)] + [[f"w{i:03d}" for i in range(130)]] * 2
    tx = spark.createDataFrame([(basket,) for basket in data], "items ARRAY<STRING>")
    expected = Counter(pair for basket in data for pair in itertools.combinations(basket, 2))
    for width in (3, 40, 256):
        rows = itemsets.item_pairs(tx, width).collect()
        assert {(r["item_a"], r["item_b"]): r["support"] for r in rows} == expected and len(rows) == len(expected)
    rows = itemsets.item_pair_lift(itemsets.item_pairs(tx), itemsets.item_support(tx), len(data)).collect()
    held = Counter(item for basket in data for item in basket)
    for r in rows:
        a, b = held[r["item_a"]], held[r["item_b"]]
        assert (r["confidence_ab"], r["confidence_ba"]) == (r["support"] / a, r["support"] / b)
        assert math.isclose(r["lift"], r["support"] * len(data) / (a * b))


def test_one_huge_basket_is_paired_by_several_tasks(spark):
    from pyspark.sql import functions as F

    tx = spark.createDataFrame([([f"w{i:04d}" for i in range(5000)],)], "items ARRAY<STRING>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        blocks = itemsets._paired_blocks(tx, itemsets.PAIR_BLOCK_ITEMS)
        per_task = [r["count"] for r in blocks.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(per_task) == 20 * 21 // 2 and len(per_task) == 8 and max(per_task) < 60
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_totals_equal_those_of_separate_runs(spark, scratch_dir):
    folder = _tables(spark, scratch_dir, _random_baskets(7))
    fractions = (0.9, 0.05, 0.2, 0.05, 0.1)
    rows = {r["fraction"]: r for r in baskets.mining_totals(spark, folder, fractions).collect()}
    assert set(rows) == set(fractions)
    for fraction in rows:
        levels = baskets.mining_report(spark, folder, fraction).collect()
        assert rows[fraction]["n_levels"] == len(levels)
        assert rows[fraction]["n_candidates"] == sum(r["n_candidates"] for r in levels if r["size"] > 1)
        assert rows[fraction]["n_itemsets"] == sum(r["n_frequent"] for r in levels)
    with pytest.raises(ValueError):
        baskets.mining_totals(spark, folder, (0.5, 0.001))
