"""Call peaks and stock values on small built rows; all names and numbers are made up for the tests."""

import datetime as dt
from decimal import Decimal

from conftest import landing_files, landing_rows

from millrace.plans import calls, food


def test_peaks_count_half_open_calls_on_every_day_they_touch(spark):
    lines = [
        "a|x|2025-06-03 09:00:00|2025-06-03 09:10:00|1",
        "b|x|2025-06-03 09:05:00|2025-06-03 09:20:00|0",
        "c|x|2025-06-03 09:10:00|2025-06-03 09:15:00|0",  # starts as the first one ends
        "d|x|2025-06-03 23:30:00|2025-06-04 00:20:00|0",
        "e|x|2025-06-04 22:00:00|2025-06-05 00:00:00|0",  # ends at midnight
        "f|x|2025-06-06 10:00:00|2025-06-06 10:00:00|0",  # takes no time
        "broken",
    ]
    rows = landing_rows(spark, lines, "cdr/d/sw7-01.txt")
    found = {(r.switch, str(r.day)): (r.peak, r.peak_at) for r in calls.concurrent_peaks(rows.unionByName(rows)).collect()}
    assert found == {("sw7", "2025-06-03"): (2, dt.datetime(2025, 6, 3, 9, 5)), ("sw7", "2025-06-04"): (1, dt.datetime(2025, 6, 4))}


def test_calls_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(calls, "CALLS_PER_TASK", 10)
    lines = [f"a{n}|x|2025-06-03 09:00:{n:02}|2025-06-03 10:00:00|1" for n in range(60)]
    rows = landing_rows(spark, lines, "cdr/d/sw7-01.txt")
    for copies, tasks in ((rows, 6), (rows.unionByName(rows), 12)):
        peaks = calls.concurrent_peaks(copies)
        assert f"hashpartitioning(record_id#{{}}, {tasks})".split("{}")[1] in peaks._jdf.queryExecution().executedPlan().toString()
        assert [(r.peak, r.peak_at) for r in peaks.collect()] == [(60, dt.datetime(2025, 6, 3, 9, 0, 59))]


def test_stock_takes_the_latest_price_landed_by_then(spark):
    early = landing_files(spark, {"menu/a.txt": ["FoodQuantity Plum_Tart 4", "FoodPrice Plum_Tart 10", "FoodPrice Plum_Tart -1", "FoodQuantity plum_tart 2"]}, "2025-06-01 08:00:00")
    late = landing_files(spark, {"menu/b.txt": ["FoodPrice Plum_Tart 30", "FoodPrice plum_tart 9223372036854775807"]}, "2025-06-02 08:00:00")
    last = landing_files(spark, {"menu/c.txt": ["FoodQuantity Plum_Tart 5", "FoodQuantity plum_tart 9223372036854775807"]}, "2025-06-03 08:00:00")
    lines = early.unionByName(late.withColumn("record_id", late.record_id + 10)).unionByName(last.withColumn("record_id", last.record_id + 20))
    found = {r.record_id: (r.quantity, r.price, r.amount) for r in food.value_stock(lines.unionByName(early)).collect()}
    most = 2**63 - 1
    assert found == {1: (4, -1, Decimal(-4)), 4: (2, None, None), 21: (5, 30, Decimal(150)), 22: (most, most, Decimal(most * most))}
