"""Every job with reference SQL gives the same rows as DuckDB over the same tables."""

import os

import pytest
from conftest import tables_root
from oracle import assert_same_rows

from millrace.plans import baskets, calls, food, pixels, stored_runs
from millrace.sources import baskets as basket_lines
from millrace.sources import calls as call_lines
from millrace.sources import food as food_lines
from millrace.sources import pixels as pixel_lines

CASES = [
    (calls.ingest_calls, call_lines.INGEST_CALLS_SQL),
    (calls.reject_call_lines, call_lines.REJECT_CALL_LINES_SQL),
    (calls.call_durations, calls.CALL_DURATIONS_SQL),
    (calls.long_std_calls, calls.LONG_STD_CALLS_SQL),
    (calls.long_std_callers, calls.LONG_STD_CALLERS_SQL),
    (calls.total_std_callers, calls.TOTAL_STD_CALLERS_SQL),
    (calls.upsert_call_records, calls.UPSERT_CALL_RECORDS_SQL),
    (calls.call_minutes_histogram, calls.CALL_MINUTES_HISTOGRAM_SQL),
    (calls.call_file_quality, calls.CALL_FILE_QUALITY_SQL),
    (calls.late_call_arrivals, calls.LATE_CALL_ARRIVALS_SQL),
    (calls.call_centre_load, calls.CALL_CENTRE_LOAD_SQL),
    (stored_runs.ingest_itemsets, stored_runs.INGEST_ITEMSETS_SQL),
    (stored_runs.support_conflicts, stored_runs.SUPPORT_CONFLICTS_SQL),
    (stored_runs.union_levels, stored_runs.UNION_LEVELS_SQL),
    (stored_runs.level_summary, stored_runs.LEVEL_SUMMARY_SQL),
    (stored_runs.generate_candidates, stored_runs.GENERATE_CANDIDATES_SQL),
    (stored_runs.closure_violations, stored_runs.CLOSURE_VIOLATIONS_SQL),
    (stored_runs.compact_parts, stored_runs.COMPACT_PARTS_SQL),
    (stored_runs.profile_files, stored_runs.PROFILE_FILES_SQL),
    (baskets.ingest_transactions, basket_lines.INGEST_TRANSACTIONS_SQL),
    (baskets.reject_basket_lines, basket_lines.REJECT_BASKET_LINES_SQL),
    (baskets.support_threshold, baskets.SUPPORT_THRESHOLD_SQL),
    (baskets.item_support, baskets.ITEM_SUPPORT_SQL),
    (baskets.frequent_itemsets, baskets.FREQUENT_ITEMSETS_SQL),
    (baskets.frequent_itemsets_by_count, baskets.FREQUENT_ITEMSETS_BY_COUNT_SQL),
    (baskets.frequent_itemsets_per_store, baskets.FREQUENT_ITEMSETS_PER_STORE_SQL),
    (baskets.mining_report, baskets.MINING_REPORT_SQL),
    (baskets.mining_candidates, baskets.MINING_CANDIDATES_SQL),
    (baskets.top_itemsets, baskets.TOP_ITEMSETS_SQL),
    (baskets.association_rules, baskets.ASSOCIATION_RULES_SQL),
    (baskets.basket_size_histogram, baskets.BASKET_SIZE_HISTOGRAM_SQL),
    (baskets.ingest_candidates, baskets.INGEST_CANDIDATES_SQL),
    (baskets.candidate_support, baskets.CANDIDATE_SUPPORT_SQL),
    (baskets.count_candidate_files, baskets.COUNT_CANDIDATE_FILES_SQL),
    (baskets.closed_itemsets, baskets.CLOSED_ITEMSETS_SQL),
    (baskets.basket_recommendations, baskets.BASKET_RECOMMENDATIONS_SQL),
    (baskets.basket_item_pairs_lift, baskets.BASKET_ITEM_PAIRS_LIFT_SQL),
    (baskets.mining_totals, baskets.MINING_TOTALS_SQL),
    (pixels.equalize_frames, pixels.EQUALIZE_FRAMES_SQL),
    (pixels.dense_histogram, pixels.DENSE_HISTOGRAM_SQL),
    (pixels.ingest_pixels, pixel_lines.INGEST_PIXELS_SQL),
    (pixels.reject_pixel_tokens, pixel_lines.REJECT_PIXEL_TOKENS_SQL),
    (pixels.sparse_histogram, pixels.SPARSE_HISTOGRAM_SQL),
    (pixels.per_frame_histogram, pixels.PER_FRAME_HISTOGRAM_SQL),
    (food.ingest_tagged, food_lines.INGEST_TAGGED_SQL),
    (food.reject_tagged_lines, food_lines.REJECT_TAGGED_LINES_SQL),
    (food.price_quantity_join, food.PRICE_QUANTITY_JOIN_SQL),
    (food.price_quantity_full_join, food.PRICE_QUANTITY_FULL_JOIN_SQL),
    (food.duplicate_food_keys, food.DUPLICATE_FOOD_KEYS_SQL),
]


def _folders():
    root = tables_root()
    folders = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        folders.append(odd)
    return folders


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__module__.split(".")[-1] + "." + job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, job, sql):
    for folder in _folders():
        assert_same_rows(job(spark, folder), sql, folder)


def test_reject_and_ingest_account_for_every_line(spark):
    from millrace.sources.landing import read_table

    folder = _folders()[-1]
    for table, ok, bad in [
        ("call_lines", call_lines.ingest_calls, call_lines.reject_call_lines),
        ("basket_lines", basket_lines.ingest_transactions, basket_lines.reject_basket_lines),
        ("food_lines", food_lines.ingest_tagged, food_lines.reject_tagged_lines),
    ]:
        lines = read_table(spark, folder, table)
        assert ok(lines).count() + bad(lines).count() == lines.count()


@pytest.mark.parametrize("fraction", [0.05, 0.02])
def test_mining_at_lower_thresholds(spark, fraction):
    folder = os.path.join(tables_root(), "sf0.001")
    assert_same_rows(baskets.frequent_itemsets(spark, folder, fraction=fraction),
                     baskets.frequent_itemsets_sql(fraction), folder)
    assert_same_rows(baskets.mining_report(spark, folder, fraction=fraction),
                     baskets.mining_report_sql(fraction), folder)
    assert_same_rows(baskets.mining_candidates(spark, folder, fraction=fraction),
                     baskets.mining_candidates_sql(fraction), folder)
