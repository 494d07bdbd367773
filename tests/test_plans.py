"""Physical plans: column pruning at the scan, map-side aggregation, no Python rows."""

import os

from conftest import tables_root

from millrace.operators import calls as call_ops
from millrace.operators import itemset_trees, joins
from millrace.plans import baskets, calls, food, pixels, stored_runs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables():
    return os.path.join(tables_root(), "sf0.001")


def test_parsers_read_only_the_columns_they_use(spark):
    plan = _plan(call_ops.longest_long_call_per_caller(calls.call_durations(spark, _tables())))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("line" in line and "record_id" not in line and "landed_at" not in line for line in scan)


def test_per_key_results_aggregate_before_the_shuffle(spark):
    for df in [
        call_ops.longest_long_call_per_caller(calls.call_durations(spark, _tables())),
        call_ops.total_std_minutes_per_caller(calls.call_durations(spark, _tables())),
        baskets.item_support(spark, _tables()),
        joins.unique_key_join(food.ingest_tagged(spark, _tables())),
        pixels.sparse_histogram(spark, _tables()),
    ]:
        plan = _plan(df)
        assert "partial_" in plan, plan


def test_no_python_evaluation_in_batch_jobs(spark):
    for df in [
        calls.call_file_quality(spark, _tables()),
        pixels.per_frame_histogram(spark, _tables()),
        food.price_quantity_full_join(spark, _tables()),
        stored_runs.generate_candidates(spark, _tables()),
        stored_runs.compact_parts(spark, _tables()),
        baskets.item_support(spark, _tables()),
    ]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dense_histograms_scan_their_source_once(spark, scratch_dir):
    for job in (pixels.dense_histogram, pixels.per_frame_histogram, baskets.basket_size_histogram, calls.call_minutes_histogram):
        plan = _plan(job(spark, _tables()))
        assert plan.count("pixel_lines") <= (job is pixels.per_frame_histogram) and "basket_lines" not in plan and "call_lines" not in plan


def test_baskets_are_not_shuffled_to_be_matched_with_candidates(spark):
    counted = itemset_trees.contained_support(baskets.ingest_transactions(spark, _tables()), baskets.ingest_candidates(spark, _tables()))
    before_python = _plan(counted).split("MapInArrow")[-1]
    assert "Exchange" not in before_python and "Generate" not in before_python


def test_every_basket_is_split_into_items_once_and_without_regular_expressions(spark):
    plan = _plan(baskets.ingest_transactions(spark, _tables()).select("items")).split("FileScan")[0]
    assert plan.count("array_distinct") == 1 and "regexp_replace" not in plan, plan


def test_top_itemsets_limits_each_size_before_the_shuffle(spark):
    df = spark.createDataFrame(
        [([str(i)], 1, i) for i in range(50)], "items ARRAY<STRING>, size INT, support BIGINT"
    )
    from millrace.operators.itemsets import top_itemsets

    plan = top_itemsets(df, 5)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
