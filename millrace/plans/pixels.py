"""Histogram jobs over the ``pixel_lines`` landing table (one file per frame)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import histogram as hist
from millrace.operators.histogram import dense_histogram_sql
from millrace.sources import pixels as src
from millrace.sources.landing import PIXEL_LINES, read_table
from millrace.sources.sinks import delivered, quarantined, stored_once, write_sorted_key_values


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PIXEL_LINES)


def ingest_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid integer pixels of every frame row, with their token positions."""
    return src.ingest_pixels(_lines(spark, tables_dir))


def reject_pixel_tokens(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Tokens that are not valid integers, with their position, for quarantine."""
    rejected = src.reject_pixel_tokens(_lines(spark, tables_dir))
    return quarantined(rejected, quarantine_dir, "rejected-pixel-tokens")


def sparse_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of each pixel value that occurs."""
    return hist.value_counts(ingest_pixels(spark, tables_dir))


def dense_histogram(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Count of every pixel value from 0 to the largest seen, sorted by value.

    The histogram is also written as ``value<TAB>frequency`` lines in value order.
    """
    result = hist.dense_histogram(ingest_pixels(spark, tables_dir))
    return delivered(
        result, lambda rows, folder: write_sorted_key_values(rows, "value", "frequency", folder), output_dir, "dense-histogram"
    ).orderBy("value")


def per_frame_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A dense histogram for every frame file; a frame with no valid pixel gets (0, 0)."""
    lines = _lines(spark, tables_dir)
    frames = lines.select("file_path")
    return hist.dense_histogram(src.ingest_pixels(lines), group_cols=["file_path"], groups=frames).select(
        "file_path", "value", "frequency"
    )


def equalize_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every image row with its frame's contrast evened out: ``pixels`` from 0 to 255 in token order.

    A bad token is null and a blank line an empty array; repeated rows count and stay.
    """
    rows = src.pixel_rows(_lines(spark, tables_dir))
    pixels = rows.select("file_path", F.explode("values").alias("value")).where(F.col("value").isNotNull())
    counts = stored_once(hist.value_counts(pixels, group_cols=["file_path"]), "frame-histograms")
    sizes = counts.groupBy("file_path").agg(F.sum("frequency").alias("frequency"))
    levels = hist.equalized_levels(counts, ["file_path"])
    return hist.replace_values(rows, levels, "file_path", sizes).withColumnRenamed("values", "pixels")


# Reference queries in DuckDB SQL over ``pixel_lines``.
_PIXELS_SQL = src.PIXEL_TOKENS_SQL + ", pixels AS (SELECT * FROM typed WHERE value IS NOT NULL)\n"

SPARSE_HISTOGRAM_SQL = _PIXELS_SQL + "SELECT value, count(*) AS frequency FROM pixels GROUP BY value"

DENSE_HISTOGRAM_SQL = _PIXELS_SQL.rstrip() + dense_histogram_sql("SELECT value FROM pixels").replace(
    "WITH vals AS", ", vals AS", 1
)

PER_FRAME_HISTOGRAM_SQL = (
    _PIXELS_SQL
    + """, frames AS (
    SELECT f.file_path, greatest(coalesce(max(p.value), 0), 0) AS m
    FROM (SELECT DISTINCT file_path FROM pixel_lines) f LEFT JOIN pixels p ON p.file_path = f.file_path
    GROUP BY f.file_path
), counts AS (
    SELECT file_path, value, count(*) AS frequency FROM pixels GROUP BY file_path, value
), bins AS (
    SELECT file_path, unnest(generate_series(0, m)) AS value FROM frames
)
SELECT b.file_path, CAST(b.value AS BIGINT) AS value, CAST(coalesce(c.frequency, 0) AS BIGINT) AS frequency
FROM bins b LEFT JOIN counts c ON b.file_path = c.file_path AND b.value = c.value
UNION ALL
SELECT file_path, value, frequency FROM counts WHERE value < 0
"""
)

EQUALIZE_FRAMES_SQL = (
    src.PIXEL_TOKENS_SQL
    + """, counts AS (
    SELECT file_path, value, count(*) AS n FROM typed WHERE value IS NOT NULL GROUP BY file_path, value
), summed AS (
    SELECT file_path, value, sum(n) OVER (PARTITION BY file_path ORDER BY value) AS c, sum(n) OVER (PARTITION BY file_path) AS total
    FROM counts
), bounds AS (
    SELECT file_path, min(c) AS c0 FROM summed GROUP BY file_path
), levels AS (
    SELECT file_path, value,
           CASE WHEN total = c0 THEN 0 ELSE (510 * (c - c0) + total - c0) // (2 * (total - c0)) END AS level
    FROM summed JOIN bounds USING (file_path)
), split AS (
    SELECT row_number() OVER () AS id, record_id, file_path, line_no,
           CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '[ \\t\\n\\r\\f\\x0B]+') END AS tokens
    FROM stripped
), placed AS (
    SELECT id, file_path, unnest(tokens) AS token, unnest(range(len(tokens))) AS place FROM split
), lookups AS (
    SELECT id, list(CAST(level AS INTEGER) ORDER BY place) AS pixels
    FROM (SELECT *, CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN try_cast(token AS BIGINT) END AS value FROM placed)
    LEFT JOIN levels USING (file_path, value) GROUP BY id
)
SELECT record_id, file_path, line_no, coalesce(pixels, []) AS pixels FROM split LEFT JOIN lookups USING (id)
"""
)
