"""Heavy-hitter guarantees, and streams that stop and restart.

All rows here are made up for the tests.
"""

import datetime as dt
import os
import random

from millrace.operators.sketches import capacity_for, misra_gries
from millrace.sources.landing import LANDING_SCHEMA
from millrace.streaming import jobs


def test_misra_gries_bounds(spark):
    rng = random.Random(3)
    values = ["hot"] * 3000 + [f"w{rng.randint(0, 40)}" for _ in range(3000)] + [f"c{i}" for i in range(4000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "v STRING").repartition(4)
    error = 0.01
    n = len(values)
    exact = {}
    for v in values:
        exact[v] = exact.get(v, 0) + 1
    estimates = {r["value"]: r["count"] for r in misra_gries(df, "v", capacity_for(error, n, n)).collect()}
    for value, count in estimates.items():
        assert exact[value] - error * n <= count <= exact[value]
    for value, count in exact.items():
        if count > error * n:
            assert value in estimates


def _land(spark, folder, name, lines, landed_at):
    stamp = dt.datetime.fromisoformat(landed_at)
    rows = [(i + 1000 * len(name), f"pos/store1/{name}", i + 1, line, stamp) for i, line in enumerate(lines)]
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.parquet(path)
    return path


def test_streams_survive_a_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    out_items, ck_items = os.path.join(scratch_dir, "items"), os.path.join(scratch_dir, "ck_items")
    out_join, ck_join = os.path.join(scratch_dir, "join"), os.path.join(scratch_dir, "ck_join")
    _land(spark, landing, "a", ["t1\tmilk bread", "t2\tmilk", "bad line"], "2025-06-01 00:00:00")
    first = {r["item"]: r["support"] for r in jobs.stream_item_support(spark, f"{landing}/*", out_items, ck_items).collect()}
    assert first == {"milk": 2, "bread": 1}
    _land(spark, landing, "b", ["t1\tbread eggs"], "2025-06-02 00:00:00")
    second = {r["item"]: r["support"] for r in jobs.stream_item_support(spark, f"{landing}/*", out_items, ck_items).collect()}
    assert second == {"milk": 2, "bread": 2, "eggs": 1}
    # A restart with nothing new keeps the result unchanged.
    again = {r["item"]: r["support"] for r in jobs.stream_item_support(spark, f"{landing}/*", out_items, ck_items).collect()}
    assert again == second
    # A restored file keeps its old time and still counts, once.
    _land(spark, landing, "c", ["t1\teggs"], "2025-04-25 00:00:00")
    for _ in range(2):
        late = {r["item"]: r["support"] for r in jobs.stream_item_support(spark, f"{landing}/*", out_items, ck_items).collect()}
        assert late == {"milk": 2, "bread": 2, "eggs": 2}

    food = os.path.join(scratch_dir, "food")
    _land(spark, food, "a", ["FoodPrice Lentil_Stew 31", "FoodPrice Soup 3"], "2025-06-01 00:00:00")
    shown = {r["item"]: (r["price"], r["quantity"]) for r in jobs.stream_price_quantity_join(spark, f"{food}/*", out_join, ck_join).collect()}
    assert shown == {"Lentil_Stew": (31, None), "Soup": (3, None)}
    _land(spark, food, "b", ["FoodQuantity Lentil_Stew 64", "FoodPrice Soup 4"], "2025-06-02 00:00:00")
    shown = {r["item"]: (r["price"], r["quantity"]) for r in jobs.stream_price_quantity_join(spark, f"{food}/*", out_join, ck_join).collect()}
    assert shown == {"Lentil_Stew": (31, 64)}


def test_compacted_deltas_read_the_same(spark, scratch_dir):
    from millrace.streaming.landing_stream import compact_deltas, read_latest

    landing = os.path.join(scratch_dir, "landing")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _land(spark, landing, "a", ["t1\tmilk bread"], "2025-06-01 00:00:00")
    jobs.stream_item_support(spark, f"{landing}/*", out, ck)
    _land(spark, landing, "b", ["t1\tmilk eggs"], "2025-06-02 00:00:00")
    before = {r["item"]: r["support"] for r in jobs.stream_item_support(spark, f"{landing}/*", out, ck).collect()}
    assert compact_deltas(spark, out, ["item"], min_deltas=1) is not None
    after = {r["item"]: r["support"] for r in read_latest(spark, out, ["item"], "item STRING, support BIGINT").collect()}
    assert after == before == {"milk": 2, "bread": 1, "eggs": 1}
    _land(spark, landing, "c", ["t1\teggs"], "2025-06-03 00:00:00")
    final = {r["item"]: r["support"] for r in jobs.stream_item_support(spark, f"{landing}/*", out, ck).collect()}
    assert final == {"milk": 2, "bread": 1, "eggs": 2}
