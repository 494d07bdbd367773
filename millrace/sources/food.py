"""Tagged food records: ``FoodPrice ITEM VALUE`` or ``FoodQuantity ITEM VALUE``.

Both tables arrive interleaved in the same files. A line is stripped, split on
the single space character, pieces stripped and empty pieces dropped; exactly
three must remain (a tab is not a separator). The tag must match exactly and
the value must be an optionally signed integer within 64-bit range. -1 is an
ordinary value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import split_nonempty, strict_bigint, strip

PRICE_TAG = "FoodPrice"
QUANTITY_TAG = "FoodQuantity"

TAGGED_COLUMNS = ["record_id", "file_path", "line_no", "tag", "item", "value"]
QUARANTINE_COLUMNS = ["record_id", "file_path", "line_no", "line"]


def parse_food_lines(lines: DataFrame) -> DataFrame:
    """Landing rows plus ``tag``, ``item``, ``value`` and a non-null ``valid`` flag."""
    tokens = split_nonempty(strip("line"), " ")
    staged = lines.select(*lines.columns, tokens.alias("_tokens"))
    parsed = staged.select(
        *lines.columns,
        F.get("_tokens", 0).alias("tag"),
        F.get("_tokens", 1).alias("item"),
        strict_bigint(F.get("_tokens", 2)).alias("value"),
        F.size("_tokens").alias("_n_tokens"),
    )
    valid = (
        F.col("line").isNotNull()
        & (F.col("_n_tokens") == 3)
        & F.col("value").isNotNull()
        & F.col("tag").isin(PRICE_TAG, QUANTITY_TAG)
    )
    return parsed.select(
        *lines.columns, "tag", "item", "value", F.coalesce(valid, F.lit(False)).alias("valid")
    )


def ingest_tagged(lines: DataFrame) -> DataFrame:
    """One (tag, item, value) row per valid line; repeats kept."""
    return parse_food_lines(lines).where("valid").select(*TAGGED_COLUMNS)


def reject_tagged_lines(lines: DataFrame) -> DataFrame:
    """Food lines :func:`ingest_tagged` does not accept, unchanged, for quarantine."""
    return parse_food_lines(lines).where(~F.col("valid")).select(*QUARANTINE_COLUMNS)


# Reference queries in DuckDB SQL over the landing table ``food_lines``.
FOOD_FIELDS_SQL = r"""
WITH tokens AS (
    SELECT record_id, file_path, line_no, line,
           list_filter(list_transform(
               string_split(regexp_replace(line, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), ' '),
               lambda x: regexp_replace(x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')),
               lambda x: x <> '') AS t
    FROM food_lines
), parsed AS (
    SELECT record_id, file_path, line_no, line, t[1] AS tag, t[2] AS item,
           CASE WHEN regexp_full_match(t[3], '[+-]?[0-9]+') THEN try_cast(t[3] AS BIGINT) END AS value,
           len(t) AS n
    FROM tokens
), checked AS (
    SELECT *, coalesce(line IS NOT NULL AND n = 3 AND value IS NOT NULL
                       AND tag IN ('FoodPrice', 'FoodQuantity'), false) AS valid
    FROM parsed
)
"""

INGEST_TAGGED_SQL = (
    FOOD_FIELDS_SQL
    + """
SELECT record_id, file_path, line_no, tag, item, value FROM checked WHERE valid
"""
)

REJECT_TAGGED_LINES_SQL = (
    FOOD_FIELDS_SQL
    + """
SELECT record_id, file_path, line_no, line FROM checked WHERE NOT valid
"""
)
