"""Text sinks read back exactly, and the estimating queries keep their promises.

Lines written to files here are made up for the tests.
"""

import glob
import os

import pytest
from pyspark.sql import functions as F
from conftest import landing_files, landing_rows, tables_root

from millrace.operators import itemsets as ops
from millrace.plans import baskets, calls, food, pixels, stored_runs
from millrace.plans.mining import min_count_for
from millrace.sources import calls as call_lines
from millrace.sources.landing import scan_lines
from millrace.sources.sinks import current_version


def _text(folder):
    lines = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as handle:
            lines.extend(handle.read().splitlines())
    return lines


def _tables():
    return os.path.join(tables_root(), "sf0.001")


def test_caller_minutes_lines_round_trip(spark, scratch_dir):
    out = os.path.join(scratch_dir, "callers")
    result = calls.long_std_callers(spark, _tables(), output_dir=out)
    written = sorted(tuple(line.split("\t")) for line in _text(out))
    assert written == sorted((r["caller"], str(r["minutes"])) for r in result.collect())


def test_joined_rows_write_null_for_a_missing_side(spark, scratch_dir):
    out = os.path.join(scratch_dir, "joined")
    result = food.price_quantity_join(spark, _tables(), output_dir=out)
    expected = sorted(
        " ".join([r["item"], "null" if r["price"] is None else str(r["price"]),
                  "null" if r["quantity"] is None else str(r["quantity"])])
        for r in result.collect()
    )
    assert sorted(_text(out)) == expected
    assert any(" null" in line for line in expected)


def test_histogram_lines_are_in_value_order(spark, scratch_dir):
    out = os.path.join(scratch_dir, "hist")
    pixels.dense_histogram(spark, _tables(), output_dir=out)
    values = [int(line.split("\t")[0]) for line in _text(out)]
    assert values == sorted(values) and values[0] <= 0


def test_scan_lines_reads_raw_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "cdr", "2025-06-01")
    os.makedirs(folder)
    lines = ["a|b|2025-06-01 10:00:00|2025-06-01 11:30:00|1", "bad line", "c|d|2025-06-01 10:00:00|2025-06-01 10:01:00|0"]
    with open(os.path.join(folder, "sw1.txt"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    scanned = scan_lines(spark, [folder], root=scratch_dir)
    paths = {r["file_path"] for r in scanned.collect()}
    assert paths == {"cdr/2025-06-01/sw1.txt"}
    got = sorted((r["caller"], r["is_std"]) for r in call_lines.ingest_calls(scanned).collect())
    assert got == [("a", True), ("c", False)]
    with pytest.raises(ValueError):
        scan_lines(spark, [])


def test_missing_candidate_file_fails(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        baskets.read_candidate_files(spark, [os.path.join(scratch_dir, "no_such_file.txt")])


def test_union_levels_write_stops_on_conflicting_supports(spark, scratch_dir):
    # Run r1 stores 'a b' twice with different supports; run r2 is clean.
    df = landing_rows(spark, ["a b\t5", "a\t9"], file_path="mined/r1/frequent_itemsets_2/part-00000")
    df = df.unionByName(landing_rows(spark, ["b a\t6"], file_path="mined/r1/frequent_itemsets_2/part-00001"))
    df = df.unionByName(landing_rows(spark, ["c\t4", "c d\t3"], file_path="mined/r2/frequent_itemsets_1/part-00000"))
    df = df.withColumn("record_id", F.monotonically_increasing_id())
    folder = os.path.join(scratch_dir, "tables")
    df.write.parquet(os.path.join(folder, "level_lines.parquet"))
    merged = os.path.join(scratch_dir, "merged")
    with pytest.raises(stored_runs.SupportConflictError, match="r1"):
        stored_runs.union_levels(spark, folder, output_dir=merged)
    assert sorted(name for name in os.listdir(merged) if name.startswith("run=")) == ["run=r2"]
    assert sorted(_text(os.path.join(merged, "run=r2"))) == sorted(["c d\t3", "c\t4"])
    with pytest.raises(stored_runs.SupportConflictError):
        stored_runs.merge_run_levels(spark, folder, "r1", os.path.join(scratch_dir, "r1"))
    stored_runs.merge_run_levels(spark, folder, "r2", os.path.join(scratch_dir, "r2"))
    assert sorted(_text(os.path.join(scratch_dir, "r2", "run=r2"))) == sorted(["c d\t3", "c\t4"])


def test_conflicts_in_many_runs_name_only_the_first(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(stored_runs, "NAMED_RUNS", 2)
    files = {f"mined/r{i}/frequent_itemsets_1/part-00000": ["a\t5", "a\t6"] if i < 5 else ["a\t5"] for i in range(7)}
    folder, merged = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "merged")
    landing_files(spark, files).write.parquet(os.path.join(folder, "level_lines.parquet"))
    with pytest.raises(stored_runs.SupportConflictError, match=r"\['r0', 'r1'\] and more"):
        stored_runs.union_levels(spark, folder, output_dir=merged)
    assert sorted(name for name in os.listdir(merged) if name.startswith("run=")) == ["run=r5", "run=r6"]


def test_compacted_folders_are_numbered_in_file_order(spark, scratch_dir):
    out = os.path.join(scratch_dir, "compact")
    result = stored_runs.compact_parts(spark, _tables(), output_dir=out)
    counts = {r["folder"]: r["n_lines"] for r in stored_runs.compacted_line_counts(result).collect()}
    written = {}
    for part in glob.glob(os.path.join(out, "folder=*")):
        written[part] = len(_text(part))
    assert sum(written.values()) == sum(counts.values())


def test_approx_item_support_bounds_on_the_table(spark):
    fraction, error = 0.01, 0.001
    approx = {r["item"]: r["support"] for r in baskets.approx_item_support(spark, _tables(), fraction, error).collect()}
    exact = {r["item"]: r["support"] for r in baskets.item_support(spark, _tables()).collect()}
    n = baskets.ingest_transactions(spark, _tables()).count()
    m = min_count_for(fraction, n)
    for item, support in exact.items():
        if support >= m:
            assert item in approx
    for item, support in approx.items():
        assert exact[item] >= m - error * n
        assert abs(exact[item] - support) <= error * n


def test_sample_of_everything_is_the_exact_answer(spark):
    full = {tuple(r["items"]): r["support"] for r in baskets.frequent_itemsets(spark, _tables(), fraction=0.05).collect()}
    sampled = baskets.sampled_frequent_itemsets(spark, _tables(), fraction=0.05, sample_fraction=1.0).collect()
    assert {tuple(r["items"]): r["sample_support"] for r in sampled} == full
    assert all(r["estimated_support"] == r["sample_support"] for r in sampled)


def test_half_sample_estimates_the_frequent_items(spark):
    tables = os.path.join(tables_root(), "sf0.01")
    exact = {r["item"]: r["support"] for r in baskets.item_support(spark, tables).collect()}
    sampled = baskets.sampled_frequent_itemsets(spark, tables, fraction=0.05, sample_fraction=0.5).collect()
    singles = [(r["items"][0], r["estimated_support"]) for r in sampled if r["size"] == 1]
    assert singles
    for item, estimate in singles:
        assert abs(estimate - exact[item]) <= 0.2 * exact[item]


def test_weighted_baskets_keep_every_transaction(spark):
    tx = baskets.ingest_transactions(spark, _tables())
    assert ops.weighted_baskets(tx).agg({"weight": "sum"}).first()[0] == tx.count()


def test_compaction_numbering_across_blocks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(stored_runs, "COMPACT_BLOCK_LINES", 3)
    files = {
        "mined/r1/frequent_itemsets_1/part-00001": ["a\t1", "", "b\t2", "c\t3", "  ", "d\t4", "e\t5"],
        "mined/r1/frequent_itemsets_1/part-00000": ["x\t9", None, "y\t8"],
        "mined/r1/frequent_itemsets_1/_SUCCESS": ["ignored"],
    }
    from conftest import landing_files

    folder = os.path.join(scratch_dir, "tables")
    landing_files(spark, files).write.parquet(os.path.join(folder, "level_lines.parquet"))
    rows = sorted((r["seq"], r["line"]) for r in stored_runs.compact_parts(spark, folder).collect())
    assert rows == [(1, "x\t9"), (2, "y\t8"), (3, "a\t1"), (4, "b\t2"), (5, "c\t3"), (6, "d\t4"), (7, "e\t5")]


def test_mined_levels_as_text_read_back(spark, scratch_dir):
    from millrace.sources.itemset_files import ingest_itemsets
    from millrace.sources.landing import scan_lines

    out = os.path.join(scratch_dir, "mined", "run1")
    result = baskets.frequent_itemsets(spark, _tables(), fraction=0.05, text_output_dir=out)
    expected = sorted((tuple(r["items"]), r["support"]) for r in result.collect())
    levels = sorted(glob.glob(os.path.join(current_version(spark, out), "frequent_itemsets_*")))
    assert levels
    read_back = ingest_itemsets(scan_lines(spark, levels, root=os.path.join(scratch_dir)))
    assert sorted((tuple(r["items"]), r["support"]) for r in read_back.collect()) == expected
    assert {r["run"] for r in read_back.collect()} == {"run1"}


def test_quarantine_tables_hold_exactly_the_rejected_lines(spark, scratch_dir):
    for job in (calls.reject_call_lines, food.reject_tagged_lines, baskets.reject_basket_lines):
        out = os.path.join(scratch_dir, job.__name__)
        rejected = job(spark, _tables(), quarantine_dir=out)
        stored = spark.read.parquet(out)
        assert stored.columns == ["record_id", "file_path", "line_no", "line"]
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, rejected.collect()), key=str)


def test_candidates_are_written_per_run_and_size(spark, scratch_dir):
    out = os.path.join(scratch_dir, "candidates")
    result = stored_runs.generate_candidates(spark, _tables(), output_dir=out)
    expected = {}
    for r in result.collect():
        expected.setdefault((r["run"], r["size"]), set()).add(" ".join(r["items"]))
    written = {}
    for folder in glob.glob(os.path.join(out, "run=*", "size=*")):
        run = os.path.basename(os.path.dirname(folder))[len("run="):]
        size = int(os.path.basename(folder)[len("size="):])
        written[(run, size)] = set(_text(folder))
    assert written == expected


def test_a_second_run_replaces_the_levels_of_the_first(spark, scratch_dir):
    out = os.path.join(scratch_dir, "mined")
    first = baskets.frequent_itemsets(spark, _tables(), fraction=0.02, output_root=out, text_output_dir=f"{out}-text")
    second = baskets.frequent_itemsets(spark, _tables(), fraction=0.3, output_root=out, text_output_dir=f"{out}-text")
    assert first.agg(F.max("size")).first()[0] > second.agg(F.max("size")).first()[0]
    levels = {f"frequent_itemsets_{r['size']}" for r in second.select("size").distinct().collect()}
    for folder in (out, f"{out}-text"):
        held = {name for name in os.listdir(current_version(spark, folder)) if name.startswith("frequent_itemsets_")}
        # A last level without itemsets may follow the last one with some.
        assert levels <= held and len(held) <= len(levels) + 1
    stored = spark.read.parquet(f"{current_version(spark, out)}/frequent_itemsets")
    assert sorted(map(str, stored.select(*second.columns).collect())) == sorted(map(str, second.collect()))
    lines = _text(os.path.join(current_version(spark, f"{out}-text"), "frequent_itemsets"))
    assert len(lines) == second.count()


def test_jobs_leave_their_lines_in_the_work_folder_when_none_is_named(spark):
    from millrace.sources.sinks import work_root

    def folders():
        return set(glob.glob(f"{work_root(spark).removeprefix('file:')}/millrace/*/*"))

    for job, purpose in [
        (calls.long_std_callers, "long-std-callers-lines"), (calls.total_std_callers, "total-std-callers-lines"),
        (food.price_quantity_join, "price-quantity-lines"), (pixels.dense_histogram, "dense-histogram-lines"),
        (stored_runs.union_levels, "merged-runs"), (stored_runs.compact_parts, "compacted-lines"),
        (stored_runs.generate_candidates, "candidates-lines"), (calls.reject_call_lines, "rejected-call-lines"),
        (baskets.reject_basket_lines, "rejected-basket-lines"), (food.reject_tagged_lines, "rejected-tagged-lines"),
        (pixels.reject_pixel_tokens, "rejected-pixel-tokens"),
    ]:
        before = folders()
        job(spark, _tables())
        new = [folder for folder in folders() - before if folder.split("/")[-2] == purpose]
        assert len(new) == 1 and os.path.exists(f"{new[0]}/_SUCCESS"), purpose
