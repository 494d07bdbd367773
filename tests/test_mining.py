"""Frequent-itemset mining checked against brute force on small built baskets.

All baskets here are made up for the tests.
"""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millrace.operators import itemset_trees
from millrace.operators import itemsets as ops
from millrace.operators.itemset_trees import contained_support
from millrace.plans import baskets, mining
from millrace.sources.sinks import list_folder


def _tx(spark, baskets_list):
    rows = [(sorted(set(b)),) for b in baskets_list]
    return spark.createDataFrame(rows, "items ARRAY<STRING>")


def brute_force(baskets_list, min_count, max_size=100):
    counts = Counter()
    for b in baskets_list:
        items = sorted(set(b))
        for k in range(1, min(len(items), max_size) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {c: n for c, n in counts.items() if n >= min_count}


def _mined(spark, baskets_list, **kwargs):
    run, _ = baskets.mine_transactions(spark, _tx(spark, baskets_list), **kwargs)
    rows = run.frequent_itemsets().collect()
    for r in rows:
        assert r["size"] == len(r["items"])
    return {tuple(r["items"]): r["support"] for r in rows}


def _random_baskets(seed, n=60, alphabet="abcdefgh"):
    rng = random.Random(seed)
    result = []
    for _ in range(n):
        width = rng.choice([1, 2, 3, 4, 5, 7])
        result.append([rng.choice(alphabet[: rng.randint(3, len(alphabet))]) for _ in range(width)])
    result += [result[0]] * 5  # a repeated basket
    return result


def test_single_basket_all_subsets(spark):
    assert len(_mined(spark, [list("abcde")], min_count=1)) == 31
    assert len(_mined(spark, [list("abcde")], min_count=1, max_size=2)) == 15


@pytest.mark.parametrize("seed,min_count", [(1, 1), (2, 2), (3, 4), (4, 8)])
def test_matches_brute_force(spark, seed, min_count):
    data = _random_baskets(seed)
    assert _mined(spark, data, min_count=min_count) == brute_force(data, min_count)


def test_no_basket_is_stored_once_for_each_itemset_it_contains(spark, scratch_dir):
    shared = [f"i{n:02}" for n in range(12)]
    run, _ = baskets.mine_transactions(spark, _tx(spark, [[*shared, f"own{n}"] for n in range(40)]), min_count=30, output_root=scratch_dir)
    assert [level.n_frequent for level in run.levels] == [math.comb(12, size) for size in range(1, 14)]
    assert run.frequent_itemsets().where("support = 40").count() == 2**12 - 1
    assert not [name for name in list_folder(spark, run.run_dir) if name.startswith(mining.EXPANSION_PREFIX)]


def test_size_cap_matches_brute_force(spark):
    data = _random_baskets(5)
    assert _mined(spark, data, min_count=2, max_size=3) == brute_force(data, 2, max_size=3)


def test_salted_candidate_generation(spark, monkeypatch):
    monkeypatch.setattr(ops, "PREFIX_ROWS_PER_TASK", 2)
    data = _random_baskets(6)
    assert _mined(spark, data, min_count=2) == brute_force(data, 2)


def test_fraction_threshold_rounds_down(spark):
    assert mining.min_count_for(0.29, 100) == 28
    assert mining.min_count_for(0.25, 67) == 16
    data = [list("ab")] * 16 + [list("c")] * 51  # N = 67, a and b in 16 baskets
    assert _mined(spark, data, fraction=0.25) == {("a",): 16, ("b",): 16, ("a", "b"): 16, ("c",): 51}


def test_threshold_errors(spark):
    tx = _tx(spark, [list("ab")])
    with pytest.raises(ValueError):
        baskets.mine_transactions(spark, tx, fraction=0.0)
    with pytest.raises(ValueError):
        baskets.mine_transactions(spark, tx, fraction=1.5)
    with pytest.raises(ValueError):
        baskets.mine_transactions(spark, tx, fraction=0.5, min_count=1)
    with pytest.raises(ValueError):
        baskets.mine_transactions(spark, tx, min_count=0)
    with pytest.raises(ValueError):
        baskets.mine_transactions(spark, tx, fraction=0.4)  # floor(0.4 * 1) = 0
    with pytest.raises(ValueError):
        baskets.mine_transactions(spark, tx, min_count=1, max_size=0)


def test_support_threshold_row(spark):
    rows = mining.support_threshold(_tx(spark, [["a"]] * 100), 0.29).collect()
    assert [(r["n_transactions"], r["min_count"]) for r in rows] == [(100, 28)]


def test_grouped_mining_matches_per_group_brute_force(spark):
    groups = {"s1": _random_baskets(7, n=30), "s2": _random_baskets(8, n=40)}
    rows = [(g, sorted(set(b))) for g, bs in groups.items() for b in bs]
    tx = spark.createDataFrame(rows, "store STRING, items ARRAY<STRING>")
    thresholds = spark.createDataFrame([("s1", 3), ("s2", 5)], "store STRING, min_count BIGINT")
    import tempfile

    run = mining.mine(spark, tx, tempfile.mkdtemp(prefix="mine-"), thresholds=thresholds, group_cols=["store"])
    got = {(r["store"], tuple(r["items"])): r["support"] for r in run.frequent_itemsets().collect()}
    expected = {("s1", c): n for c, n in brute_force(groups["s1"], 3).items()}
    expected.update({("s2", c): n for c, n in brute_force(groups["s2"], 5).items()})
    assert got == expected


def test_resume_reuses_levels_and_ignores_other_runs(spark, scratch_dir):
    data = _random_baskets(9)
    tx = _tx(spark, data)
    first, _ = baskets.mine_transactions(spark, tx, min_count=2, max_size=2, output_root=scratch_dir, resume=True)
    baskets.mine_transactions(spark, tx, min_count=3, output_root=scratch_dir, resume=True)
    resumed, _ = baskets.mine_transactions(spark, tx, min_count=2, output_root=scratch_dir, resume=True)
    assert resumed.run_dir == first.run_dir
    assert resumed.level_folders[1] == first.level_folders[1]
    assert resumed.level_folders[2] == first.level_folders[2]
    got = {tuple(r["items"]): r["support"] for r in resumed.frequent_itemsets().collect()}
    assert got == brute_force(data, 2)


def test_mining_report_and_candidates(spark):
    # a, b, c frequent; ab and ac frequent, bc not: abc is no candidate.
    data = [list("ab")] * 3 + [list("ac")] * 3 + [list("bc")] + [list("d")]
    run, _ = baskets.mine_transactions(spark, _tx(spark, data), min_count=2, keep_candidates=True)
    report = {lv.size: (lv.n_candidates, lv.n_frequent) for lv in run.levels}
    assert report == {1: (4, 3), 2: (3, 2)}
    candidates = {tuple(r["items"]): (r["support"], r["is_frequent"]) for r in run.candidates().collect()}
    assert candidates == {("a", "b"): (3, True), ("a", "c"): (3, True), ("b", "c"): (1, False)}
    totals = mining.run_totals(spark, run).first()
    assert (totals["n_levels"], totals["n_itemsets"], totals["n_candidates"]) == (2, 5, 7)


def test_generate_candidates_prunes(spark):
    def cands(frequent):
        df = spark.createDataFrame([(list(f),) for f in frequent], "items ARRAY<STRING>")
        return sorted(tuple(r["items"]) for r in ops.generate_candidates(df).collect())

    assert cands(["ab", "ac"]) == []
    assert cands(["ab", "ac", "bc"]) == [("a", "b", "c")]
    assert cands(["a", "b", "c"]) == [("a", "b"), ("a", "c"), ("b", "c")]
    four = ["abc", "abd", "acd", "bcd", "abe"]
    assert cands(four) == [("a", "b", "c", "d")]


def test_closure_violations(spark):
    df = spark.createDataFrame(
        [("r1", ["a"]), ("r1", ["b"]), ("r1", ["a", "b"]), ("r1", ["a", "c"]), ("r2", ["c"]), ("r2", ["a", "c"])],
        "run STRING, items ARRAY<STRING>",
    )
    rows = sorted((r["run"], tuple(r["items"]), tuple(r["missing"])) for r in ops.closure_violations(df, ["run"]).collect())
    assert rows == [("r1", ("a", "c"), ("c",)), ("r2", ("a", "c"), ("a",))]


def test_contained_support_matches_brute_force(spark):
    data = _random_baskets(10)
    tx = _tx(spark, data)
    cands = [("a",), ("a", "b"), ("b", "c", "d"), ("a", "h"), ("z",), ("a", "b", "c", "d", "e")]
    cdf = spark.createDataFrame([(list(c),) for c in cands], "items ARRAY<STRING>")
    # Small trees make the baskets walk several of them.
    got = {tuple(r["items"]): r["support"] for size in (1 << 20, 40) for r in contained_support(tx, cdf, tree_bytes=size).collect()}
    expected = {}
    for c in cands:
        n = sum(1 for b in data if set(c) <= set(b))
        if n:
            expected[c] = n
    assert got == expected


@pytest.mark.parametrize("narrow_items", [1, 3, 16])
def test_itemsets_are_counted_alike_in_narrow_and_wide_baskets(monkeypatch, narrow_items):
    for name, value in {"NARROW_ITEMS": narrow_items, "WIDE_BASKETS": 70, "ITEMSETS_AT_ONCE": 5, "ENTRIES_AT_ONCE": 4}.items():
        monkeypatch.setattr(itemset_trees, name, value)
    data = [sorted(set(basket)) for basket in _random_baskets(14, n=300)]
    wanted = [*map(list, brute_force(data, 1)), ["a", "z"], ["z"]]
    random.Random(1).shuffle(wanted)
    counter = itemset_trees.ItemsetCounter(pa.array(wanted))
    for first in range(0, len(data), 90):
        counter.add(pa.array(data[first : first + 90]))
    counter.count_wide()
    assert {tuple(items): n for items, n in zip(wanted, counter.counts.tolist()) if n} == brute_force(data, 1)


def test_support_without_any_candidate_is_empty(spark):
    tx = _tx(spark, [list("ab")])
    assert contained_support(tx, tx.where("size(items) > 5")).collect() == []


def test_association_rules_against_definition(spark):
    data = _random_baskets(11)
    frequent = brute_force(data, 6)
    df = spark.createDataFrame([(list(k), len(k), v) for k, v in frequent.items()], "items ARRAY<STRING>, size INT, support BIGINT")
    n = len(data)
    got = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["lift"]) for r in ops.association_rules(df, n, 0.5).collect()}
    expected = {}
    for s, sup in frequent.items():
        if len(s) < 2:
            continue
        for y in s:
            a = tuple(x for x in s if x != y)
            conf = sup / frequent[a]
            if conf >= 0.5:
                expected[(a, y)] = (conf, conf / (frequent[(y,)] / n))
    assert got.keys() == expected.keys()
    for k, (conf, lift) in expected.items():
        assert math.isclose(got[k][0], conf) and math.isclose(got[k][1], lift)


def test_top_itemsets_order_and_ties(spark):
    df = spark.createDataFrame(
        [(["b"], 1, 5), (["a"], 1, 5), (["c"], 1, 9), (["d"], 1, 1), (["a", "b"], 2, 3)],
        "items ARRAY<STRING>, size INT, support BIGINT",
    )
    rows = [(r["size"], r["rank"], tuple(r["items"])) for r in ops.top_itemsets(df, 3).orderBy("size", "rank").collect()]
    assert rows == [(1, 1, ("c",)), (1, 2, ("a",)), (1, 3, ("b",)), (2, 1, ("a", "b"))]


def test_a_prefix_of_300_000_itemsets_is_spread_evenly(spark):
    from pyspark.sql import functions as F

    frequent = spark.range(300_000).select(F.array(F.lit("a"), F.concat(F.lit("i"), F.col("id").cast("string"))).alias("items"))
    salted = ops._prefix_salted(frequent.unionByName(spark.createDataFrame([(["b", "c"],)], "items ARRAY<STRING>")), [])
    buckets = {(r["_prefix"][0], r["_bucket"]): r["count"] for r in salted.groupBy("_prefix", "_bucket").count().collect()}
    assert len(buckets) == 151 and sum(buckets.values()) == 300_001
    assert max(buckets.values()) < 1.2 * ops.PREFIX_ROWS_PER_TASK
    plan = salted._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan


def test_baskets_are_cut_before_they_are_shuffled(spark):
    tx = _tx(spark, [["a", "b", "rare1"], ["a", "b", "rare2"], ["a", "c"], ["rare3"]])
    ids = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3)], "item STRING, id BIGINT")
    cut = ops.coded_baskets(tx, ids, 3, min_items=2)
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index("MapInArrow")
    assert {(tuple(r["items"]), r["weight"]) for r in cut.collect()} == {((1, 2), 2), ((2, 3), 1)}


@pytest.mark.parametrize("copied_items", [0, 1000])
def test_large_dictionaries_give_the_same_itemsets(spark, monkeypatch, copied_items):
    monkeypatch.setattr(ops, "CODED_ITEMS", copied_items)
    data = _random_baskets(12)
    assert _mined(spark, data, min_count=3) == brute_force(data, 3)


def test_items_of_a_group_are_only_cut_by_its_own_dictionary(spark, monkeypatch):
    tx = spark.createDataFrame([("s", ["a", "b"]), ("t", ["a", "b"]), (None, ["a"]), ("u", ["a"])], "store STRING, items ARRAY<STRING>")
    ids = spark.createDataFrame([("s", "a", 1), ("s", "b", 2), ("t", "b", 3)], "store STRING, item STRING, id BIGINT")
    for copied_items in (0, 1000):
        monkeypatch.setattr(ops, "CODED_ITEMS", copied_items)
        rows = ops.coded_baskets(tx, ids, 3, ["store"]).collect()
        assert {(r["store"], tuple(r["items"]), r["weight"]) for r in rows} == {("s", (1, 2), 1), ("t", (3,), 1)}
