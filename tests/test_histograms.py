"""Dense and sparse histograms, including negative values and empty input."""

from conftest import landing_files, landing_rows

from millrace.operators import histogram
from millrace.sources import pixels


def _dense(spark, lines, block=histogram.BIN_BLOCK):
    values = pixels.ingest_pixels(landing_rows(spark, lines))
    return sorted((r["value"], r["frequency"]) for r in histogram.dense_histogram(values, block=block).collect())


def test_dense_histogram_edges(spark):
    assert _dense(spark, ["3 x 1.5 3"]) == [(0, 0), (1, 0), (2, 0), (3, 2)]
    assert _dense(spark, ["1\t2"]) == [(0, 0), (1, 1), (2, 1)]
    assert _dense(spark, ["-2 1"]) == [(-2, 1), (0, 0), (1, 1)]
    assert _dense(spark, ["x y"]) == [(0, 0)]
    assert _dense(spark, [None, ""]) == [(0, 0)]


def test_dense_histogram_blocks_cover_the_range(spark):
    rows = _dense(spark, ["0 5 17 17 33"], block=4)
    assert [v for v, _ in rows] == list(range(34))
    assert sum(f for _, f in rows) == 5
    assert dict(rows)[17] == 2


def test_per_frame_histograms(spark):
    df = landing_files(spark, {"frames/a/f1.txt": ["0 2", "2"], "frames/a/f2.txt": ["bad"], "frames/a/f3.txt": ["-1 1"]})
    values = pixels.ingest_pixels(df)
    rows = sorted(
        (r["file_path"], r["value"], r["frequency"])
        for r in histogram.dense_histogram(values, group_cols=["file_path"], groups=df.select("file_path")).collect()
    )
    assert rows == [
        ("frames/a/f1.txt", 0, 1), ("frames/a/f1.txt", 1, 0), ("frames/a/f1.txt", 2, 2),
        ("frames/a/f2.txt", 0, 0),
        ("frames/a/f3.txt", -1, 1), ("frames/a/f3.txt", 0, 0), ("frames/a/f3.txt", 1, 1),
    ]
