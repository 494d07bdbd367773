"""Call durations, the long-call rules and the price/quantity joins on built rows.

All records are made up for the tests.
"""

from conftest import landing_rows

from millrace.operators import calls as call_ops
from millrace.operators import joins
from millrace.sources import calls, food


def _calls(spark, lines):
    return call_ops.call_durations(calls.ingest_calls(landing_rows(spark, lines)))


def test_duration_boundaries(spark):
    lines = [
        "a|x|2025-06-01 10:00:00|2025-06-01 11:00:00|1",  # exactly 3600 s: excluded
        "b|x|2025-06-01 10:00:00|2025-06-01 11:00:01|1",  # 3601 s: 60 minutes
        "c|x|2025-06-01 10:00:00|2025-06-01 11:00:59|1",  # 3659 s: 60 minutes
        "c|x|2025-06-01 10:00:00|2025-06-01 11:01:30|0",  # local, longer: ignored
        "d|x|2025-06-01 10:00:00|2025-06-01 10:40:00|1",  # two 40-minute calls
        "d|x|2025-06-01 12:00:00|2025-06-01 12:40:00|1",
        "e|x|2025-06-01 10:01:30|2025-06-01 10:00:00|1",  # negative, -1 minute
        "f|x|2025-03-09 01:30:00|2025-03-09 03:30:00|1",  # across a DST change
        "F|x|2025-06-30 23:30:00|2025-07-01 01:00:00|1",  # crossing the month end
    ]
    durations = {r["caller"]: (r["seconds"], r["minutes"]) for r in _calls(spark, lines).where("caller <> 'd'").collect()}
    assert durations["b"] == (3601, 60)
    assert durations["e"] == (-90, -1)
    assert durations["f"] == (7200, 120)
    longest = {r["caller"]: r["minutes"] for r in call_ops.longest_long_call_per_caller(_calls(spark, lines)).collect()}
    assert longest == {"b": 60, "c": 60, "f": 120, "F": 90}
    totals = {r["caller"]: r["minutes"] for r in call_ops.total_std_minutes_per_caller(_calls(spark, lines)).collect()}
    assert totals == {"b": 60, "c": 60, "d": 80, "f": 120, "F": 90}


def test_repeated_rows_count_in_totals_only(spark):
    line = "a|x|2025-06-01 10:00:00|2025-06-01 10:31:00|1"
    df = _calls(spark, [line, line])
    assert call_ops.longest_long_call_per_caller(df).count() == 0
    assert [r["minutes"] for r in call_ops.total_std_minutes_per_caller(df).collect()] == [62]


def _tagged(spark, lines):
    return food.ingest_tagged(landing_rows(spark, lines))


def test_unique_key_join(spark):
    lines = [
        "FoodQuantity Oat_Bar 46",  # quantity before price: no swap
        "FoodPrice Oat_Bar 11",
        "FoodPrice Rye_Roll 37",
        "FoodQuantity Plum_Tart 52",
        "FoodPrice Soup -1",  # -1 is a value
        "FoodQuantity Soup 4",
        "FoodPrice Pie 5",  # two prices: dropped
        "FoodPrice Pie 5",
        "FoodQuantity Pie 1",
        "FoodPrice pie 2",  # case matters
    ]
    tagged = _tagged(spark, lines)
    rows = {r["item"]: (r["price"], r["quantity"]) for r in joins.unique_key_join(tagged).collect()}
    assert rows == {"Oat_Bar": (11, 46), "Rye_Roll": (37, None), "Plum_Tart": (None, 52), "Soup": (-1, 4), "pie": (2, None)}
    dups = [(r["item"], r["n_price"], r["n_quantity"]) for r in joins.duplicate_keys(tagged).collect()]
    assert dups == [("Pie", 2, 1)]


def test_full_outer_join_multiplicities_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_BLOCK", 2)
    lines = ["FoodPrice Hot %d" % i for i in range(7)] + ["FoodQuantity Hot %d" % i for i in range(3)]
    lines += ["FoodPrice Lone 1", "FoodQuantity Other 2", "FoodPrice Pair 3", "FoodQuantity Pair 4"]
    rows = sorted(
        (r["item"], r["price"] if r["price"] is not None else -99, r["quantity"] if r["quantity"] is not None else -99)
        for r in joins.full_outer_join(_tagged(spark, lines)).collect()
    )
    expected = sorted(
        [("Hot", p, q) for p in range(7) for q in range(3)]
        + [("Lone", 1, -99), ("Other", -99, 2), ("Pair", 3, 4)]
    )
    assert rows == expected


def test_full_outer_join_spreads_an_item_with_one_price(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(joins, "ROWS_PER_SLOT", 4096)
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        lines = ["FoodPrice Hot 5"] + [f"FoodQuantity Hot {i}" for i in range(20000)]
        joined = joins.full_outer_join(_tagged(spark, lines))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 20000
    assert len(sizes) > 3 and max(sizes) < 10000


def test_merging_batches_is_idempotent_and_order_free(spark, scratch_dir):
    import os

    from conftest import landing_files

    from millrace.plans import calls as call_jobs

    day1 = landing_files(spark, {"cdr/d1/a.txt": ["a|x|2025-06-01 10:00:00|2025-06-01 11:30:00|1", "junk"]},
                         landed_at="2025-06-01 12:00:00")
    day2 = landing_files(spark, {"cdr/d2/b.txt": ["b|x|2025-06-02 10:00:00|2025-06-02 10:30:00|0"]},
                         landed_at="2025-06-02 12:00:00")
    # The second batch also carries a copy of the first file, loaded twice.
    day2 = day2.withColumn("record_id", day2.record_id + 100).unionByName(day1)
    first, second = os.path.join(scratch_dir, "t1"), os.path.join(scratch_dir, "t2")
    for batch in (day1, day2, day2):
        call_jobs.merge_call_batch(spark, batch, first)
    for batch in (day2, day1):
        call_jobs.merge_call_batch(spark, batch, second)

    def rows(path):
        return sorted((r["record_id"], r["caller"]) for r in spark.read.parquet(path).collect())

    assert rows(first) == rows(second)
    assert len(rows(first)) == len({r for r, _ in rows(first)})


def test_durations_ignore_the_session_time_zone(spark):
    lines = [
        "f|x|2025-03-09 01:30:00|2025-03-09 03:30:00|1",  # clocks go forward in New York
        "g|x|2025-11-02 00:30:00|2025-11-02 02:30:00|1",  # clocks go back in New York
    ]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        seconds = {r["caller"]: r["seconds"] for r in _calls(spark, lines).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert seconds == {"f": 7200, "g": 7200}


def test_durations_in_an_hour_that_the_session_zone_skips(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = ["a|x|2025-03-09 02:30:00|2025-03-09 03:45:00|1", "b|x|2025-03-09 01:15:00|2025-03-09 02:30:00|1"]
        rows = _calls(spark, lines).collect()
        assert {r["caller"]: r["seconds"] for r in rows} == {"a": 4500, "b": 4500}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_curated_table_without_a_valid_call_is_empty_and_can_grow(spark, scratch_dir):
    table = f"{scratch_dir}/curated"
    from millrace.plans import calls as call_jobs

    call_jobs.merge_call_batch(spark, landing_rows(spark, ["junk"]), table)
    call_jobs.merge_call_batch(spark, landing_rows(spark, ["a|x|2025-06-03 11:00:00|2025-06-03 11:20:00|0"]), table)
    assert [r["caller"] for r in spark.read.parquet(table).collect()] == ["a"]
