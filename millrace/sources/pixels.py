"""Image rows: whitespace-separated integer pixel values, one file per frame.

A line is stripped and split on runs of whitespace (spaces, tabs and CR all
separate). Every token gets a 1-based position; tokens that are not an
optionally signed run of ASCII digits within 64-bit range are rejected one by
one, and the rest of their line is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import split_whitespace, strict_bigint

PIXEL_COLUMNS = ["record_id", "file_path", "line_no", "token_no", "value"]
REJECTED_TOKEN_COLUMNS = ["record_id", "file_path", "line_no", "token_no", "token"]


def pixel_rows(lines: DataFrame) -> DataFrame:
    """One row per non-null line with the value of every token in ``values``, null for a bad one."""
    values = F.transform(split_whitespace("line"), strict_bigint)
    return lines.where(F.col("line").isNotNull()).select("record_id", "file_path", "line_no", values.alias("values"))


def pixel_tokens(lines: DataFrame) -> DataFrame:
    """One row per token of every non-null line, with its position and parsed value."""
    tokens = lines.where(F.col("line").isNotNull()).select(
        "record_id",
        "file_path",
        "line_no",
        F.posexplode(split_whitespace("line")).alias("_pos", "token"),
    )
    return tokens.select(
        "record_id",
        "file_path",
        "line_no",
        (F.col("_pos") + 1).cast("int").alias("token_no"),
        "token",
        strict_bigint("token").alias("value"),
    )


def ingest_pixels(lines: DataFrame) -> DataFrame:
    """Valid pixel values; a bad token is skipped and the rest of its line kept."""
    return pixel_tokens(lines).where(F.col("value").isNotNull()).select(*PIXEL_COLUMNS)


def reject_pixel_tokens(lines: DataFrame) -> DataFrame:
    """Tokens that are not valid integers, with their position, for quarantine."""
    return pixel_tokens(lines).where(F.col("value").isNull()).select(*REJECTED_TOKEN_COLUMNS)


# Reference queries in DuckDB SQL over the landing table ``pixel_lines``.
PIXEL_TOKENS_SQL = r"""
WITH stripped AS (
    SELECT record_id, file_path, line_no,
           regexp_replace(line, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS s
    FROM pixel_lines WHERE line IS NOT NULL
), tokens AS (
    SELECT record_id, file_path, line_no,
           unnest(CASE WHEN s = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(s, '[ \t\n\r\f\x0B]+') END) AS token,
           unnest(generate_series(1, CASE WHEN s = '' THEN 0 ELSE len(regexp_split_to_array(s, '[ \t\n\r\f\x0B]+')) END)) AS token_no
    FROM stripped
), typed AS (
    SELECT record_id, file_path, line_no, CAST(token_no AS INTEGER) AS token_no, token,
           CASE WHEN regexp_full_match(token, '[+-]?[0-9]+') THEN try_cast(token AS BIGINT) END AS value
    FROM tokens
)
"""

INGEST_PIXELS_SQL = (
    PIXEL_TOKENS_SQL
    + """
SELECT record_id, file_path, line_no, token_no, value FROM typed WHERE value IS NOT NULL
"""
)

REJECT_PIXEL_TOKENS_SQL = (
    PIXEL_TOKENS_SQL
    + """
SELECT record_id, file_path, line_no, token_no, token FROM typed WHERE value IS NULL
"""
)
