"""Line parsers: which lines are accepted and what they turn into.

All lines here are made up for the tests, including the malformed ones.
"""

import datetime as dt

from conftest import landing_rows

from millrace.sources import baskets, calls, food, itemset_files, pixels


def test_call_lines_accept_and_reject(spark):
    lines = [
        "5550001|5550002|2025-06-17 18:24:00|2025-06-17 19:51:40|1",  # valid, STD
        " 5550001 | 5550002 |2025-6-5 9:3:7|2025-06-05  10:03:07| 01 ",  # padding, unpadded, 01
        "5550001|5550002|2025-06-17 18:24:00|2025-06-17 19:51:40|1|",  # trailing empty field
        "5550001||5550002|2025-06-17 18:24:00|2025-06-17 19:51:40|2",  # inner empty, flag 2
        "5550001|5550002|2025-06-17 18:24:00|2025-06-17 19:51:40|00",  # flag 00 is local
        "5550001|5550002|2025-06-17 18:24:00|2025-06-17 19:51:40|-1",  # flag -1 is local
        "+15550001|5550002|2025-06-17 18:24:00|2025-06-17 19:51:40|1",  # caller kept as written
        "from|to|start|end|flag",  # header
        "5550001|5550002|2025-06-17 18:24:00|2025-06-17 19:51:40",  # four fields
        "5550001|5550002|x|2025-06-31 18:24:00|2025-06-31 19:51:00|1",  # six fields
        "5550001|5550002|2025-06-31 18:24:00|2025-06-31 19:51:00|1",  # June 31
        "5550001|5550002|2025-06-17|2025-06-17 19:51:40|1",  # date without time
        "5550001|5550002|2025-06-17T18:24:00|2025-06-17 19:51:40|1",  # ISO T
        "5550001|5550002|2025-06-17 18:24:00.5|2025-06-17 19:51:40|1",  # fraction
        "5550001|5550002|2025-06-17 18:24:00|2025-06-17 19:51:40|yes",  # flag yes
        "5550001|5550002|2025-06-17 18:24:60|2025-06-17 19:51:40|1",  # second 60
        "5550001|5550002|2025-06-17 18:24:00|2025-06-17 19:51:40|99999999999999999999",
        "",
        "   ",
        None,
    ]
    df = landing_rows(spark, lines)
    ok = {r["line_no"]: r for r in calls.ingest_calls(df).collect()}
    rejected = {r["line_no"] for r in calls.reject_call_lines(df).collect()}
    assert sorted(ok) == [1, 2, 3, 4, 5, 6, 7]
    assert rejected == set(range(8, len(lines) + 1))
    assert ok[1]["is_std"] and ok[2]["is_std"] and ok[3]["is_std"]
    assert not ok[4]["is_std"] and not ok[5]["is_std"] and not ok[6]["is_std"]
    assert ok[2]["start_ts"] == dt.datetime(2025, 6, 5, 9, 3, 7)
    assert ok[2]["caller"] == "5550001"
    assert ok[4]["callee"] == "5550002"
    assert ok[7]["caller"] == "+15550001"


def test_basket_lines(spark):
    lines = [
        "t1\tmilk bread eggs",
        "t1\tb  a a ",  # doubled space, repeated item
        "t2\tB a\r",  # case matters, trailing CR
        "t3\ta,b c:d",  # punctuation kept
        "t4 milk",  # no tab
        "t5\ta\tb",  # third field
        "t6\t",  # empty basket
        "\tmilk",  # empty id strips to one field
        "",
        None,
    ]
    df = landing_rows(spark, lines)
    ok = {r["line_no"]: r["items"] for r in baskets.ingest_transactions(df).collect()}
    assert ok == {
        1: ["bread", "eggs", "milk"],
        2: ["a", "b"],
        3: ["B", "a"],
        4: ["a,b", "c:d"],
    }
    assert {r["line_no"] for r in baskets.reject_basket_lines(df).collect()} == set(range(5, 11))


def test_all_kinds_of_padding_are_stripped_from_baskets_and_their_items(spark):
    lines = [" \x0b\f\r\nt1\t\x0bb\f \r a\nc \r\n", "t2\t \f \x0b", "t3\t\xa0a\u2028"]
    ok = {r["line_no"]: (r["txn_id"], r["items"]) for r in baskets.ingest_transactions(landing_rows(spark, lines)).collect()}
    assert ok == {1: ("t1", ["a\nc", "b"]), 3: ("t3", ["\xa0a\u2028"])}


def test_pixel_tokens(spark):
    lines = ["3 x 1.5 3", "1\t2", "-2 +5 007", "NaN 0x1F 12, 1_000 ٣ 99999999999999999999", "", None]
    df = landing_rows(spark, lines)
    good = [(r["line_no"], r["token_no"], r["value"]) for r in pixels.ingest_pixels(df).collect()]
    assert sorted(good) == [(1, 1, 3), (1, 4, 3), (2, 1, 1), (2, 2, 2), (3, 1, -2), (3, 2, 5), (3, 3, 7)]
    bad = sorted((r["line_no"], r["token_no"], r["token"]) for r in pixels.reject_pixel_tokens(df).collect())
    assert bad == [
        (1, 2, "x"), (1, 3, "1.5"),
        (4, 1, "NaN"), (4, 2, "0x1F"), (4, 3, "12,"), (4, 4, "1_000"), (4, 5, "٣"),
        (4, 6, "99999999999999999999"),
    ]


def test_tagged_lines(spark):
    lines = [
        "FoodPrice Lentil_Stew 31",
        "FoodQuantity  Lentil_Stew   64 ",
        "FoodPrice Rye_Roll -1",
        "foodprice Plum_Tart 3",  # tag case matters
        "FoodCost Plum_Tart 3",  # unknown tag
        "FoodPrice Ice Cream 3",  # four tokens
        "FoodPrice\tLentil_Stew 31",  # tab is no separator
        "FoodPrice Lentil_Stew 31.5",
        "FoodPrice Lentil_Stew 99999999999999999999",
        "FoodPrice Lentil_Stew",
        "",
        None,
    ]
    df = landing_rows(spark, lines)
    ok = sorted((r["tag"], r["item"], r["value"]) for r in food.ingest_tagged(df).collect())
    assert ok == [("FoodPrice", "Lentil_Stew", 31), ("FoodPrice", "Rye_Roll", -1), ("FoodQuantity", "Lentil_Stew", 64)]
    assert len(food.reject_tagged_lines(df).collect()) == len(lines) - 3


def test_itemset_lines(spark):
    lines = ["b a\t12", "a b a\t 7 ", "a\t12a", "a\t4.0", "a\t+7", "a\tn/a", "a\t", "a", "  ", None, "c\t3\t4"]
    df = landing_rows(spark, lines, file_path="mined/run7/frequent_itemsets_2/part-00000")
    rows = sorted((r["line_no"], r["run"], r["level"], r["items"], r["size"], r["support"])
                  for r in itemset_files.ingest_itemsets(df).collect())
    assert rows == [(1, "run7", 2, ["a", "b"], 2, 12), (2, "run7", 2, ["a", "b"], 2, 7)]


def test_candidate_lines_are_deduplicated(spark):
    df = landing_rows(spark, ["b a", " a  b ", "c", "", None, "d d"])
    rows = sorted((r["items"], r["size"]) for r in itemset_files.ingest_candidates(df).collect())
    assert rows == [(["a", "b"], 2), (["c"], 1), (["d"], 1)]
