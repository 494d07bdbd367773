"""Raw text files become landing rows that every job can start from. Files here are made up for the tests."""

import os

import pytest

from millrace.operators import histogram
from millrace.plans import calls, pixels
from millrace.plans.landing import land_text_files
from conftest import landing_files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_lines_of_a_split_file_are_numbered_without_gaps(spark, scratch_dir):
    lines = [f"line {i}\r" if i % 7 else "" for i in range(3000)] + ["\t padded ", "x" * 9000, "last"]
    _write(f"{scratch_dir}/a b+/é%41/f#1.txt", "\n".join(lines))
    _write(f"{scratch_dir}/b.txt", "one\n\n\ntwo\n")
    _write(f"{scratch_dir}/empty.txt", "")
    sizes = {"spark.sql.files.maxPartitionBytes": "4000", "spark.sql.files.openCostInBytes": "10"}
    for name, value in sizes.items():
        spark.conf.set(name, value)
    try:
        rows = land_text_files(spark, [scratch_dir], scratch_dir).collect()
        again = land_text_files(spark, [f"{scratch_dir}/b.txt", f"{scratch_dir}/a b+"], scratch_dir).collect()
    finally:
        for name in sizes:
            spark.conf.unset(name)
    split = sorted((r["line_no"], r["line"]) for r in rows if r["file_path"] == "a b+/é%41/f#1.txt")
    assert split == list(enumerate(lines, 1))
    assert sorted((r["line_no"], r["line"]) for r in rows if r["file_path"] == "b.txt") == [(1, "one"), (2, ""), (3, ""), (4, "two")]
    assert len({r["record_id"] for r in rows}) == len(rows) == len(lines) + 4
    assert set(again) == set(rows)


def test_paths_must_be_named_and_exist(spark, scratch_dir):
    with pytest.raises(ValueError):
        land_text_files(spark, [])
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        land_text_files(spark, [f"{scratch_dir}/missing.txt"])


def test_jobs_start_from_landed_files(spark, scratch_dir):
    _write(f"{scratch_dir}/in/sw1.txt", "a|b|2025-06-01 10:00:00|2025-06-01 11:30:00|1\nbad\n")
    _write(f"{scratch_dir}/in/sw2.txt", "c|b|2025-06-01 10:00:00|2025-06-01 12:30:00|1\n")
    for file in ("sw1", "sw2"):
        land_text_files(spark, [f"{scratch_dir}/in/{file}.txt"], f"{scratch_dir}/in", f"{scratch_dir}/tables/call_lines.parquet")
    callers = calls.long_std_callers(spark, f"{scratch_dir}/tables")
    assert sorted(map(tuple, callers.collect())) == [("a", 90), ("c", 150)]
    curated = calls.upsert_call_records(spark, f"{scratch_dir}/tables")
    assert sorted(r["caller"] for r in curated.collect()) == ["a", "c"]


def test_frames_are_equalized_exactly(spark, scratch_dir):
    files = {
        # Three pixels 0, 5, 5 and 9: levels 0, 2/3 and 3/3 of 255; bad tokens stay null.
        "cam/f1": ["5 x 0", "9\t5", "  ", "1.5"],
        # 255 * 1 / 2 = 127.5 rounds up to 128.
        "cam/f2": ["7 -3 70000"],
        "cam/f3": ["4 4 4"],
        "cam/f4": ["nothing"],
        "cam/f5": [None, str(2**63 - 1) + " " + str(-(2**63))],
    }
    landing_files(spark, files).write.parquet(f"{scratch_dir}/pixel_lines.parquet")
    got = {(r["file_path"], r["line_no"]): r["pixels"] for r in pixels.equalize_frames(spark, scratch_dir).collect()}
    assert got == {
        ("cam/f1", 1): [170, None, 0], ("cam/f1", 2): [255, 170], ("cam/f1", 3): [], ("cam/f1", 4): [None],
        ("cam/f2", 1): [128, 0, 255], ("cam/f3", 1): [0, 0, 0], ("cam/f4", 1): [None], ("cam/f5", 2): [255, 0],
    }


def test_a_large_group_is_dealt_over_tasks(spark):
    rows = spark.createDataFrame([("f", i, [i % 5, None, 3]) for i in range(50)], "g STRING, n INT, values ARRAY<BIGINT>")
    levels = spark.createDataFrame([("f", v, 10 * v) for v in range(5)], "g STRING, value BIGINT, level INT")
    sizes = spark.createDataFrame([("f", 100)], "g STRING, frequency BIGINT")
    got = histogram.replace_values(rows, levels, "g", sizes, per_task=7).collect()
    assert sorted((r["n"], r["values"]) for r in got) == [(i, [10 * (i % 5), None, 30]) for i in range(50)]
