"""Stored itemset files from earlier mining runs.

Two shapes:

* frequent-itemset level files, ``item item ...<TAB>support``, stored as
  ``mined/RUN/frequent_itemsets_K/part-NNNNN``;
* candidate files, ``item item ...``, one itemset per line.

Itemsets are normalised to their canonical form (stripped, distinct, sorted by
code point), so the same set always has the same array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import canonical_itemset, path_segment, strict_unsigned_bigint, strip

ITEMSET_ROW_COLUMNS = ["record_id", "file_path", "line_no", "run", "level", "items", "size", "support"]


def run_of(file_path_col: str = "file_path"):
    """The mining run a stored file belongs to: the second '/' segment of its path."""
    return path_segment(file_path_col, 1)


def level_of(file_path_col: str = "file_path"):
    """The level K of a ``frequent_itemsets_K`` folder in the path, or NULL."""
    digits = F.regexp_extract(F.col(file_path_col), r"(^|/)frequent_itemsets_([0-9]+)(/|$)", 2)
    return F.when(digits != "", digits.try_cast("int"))


def ingest_itemsets(lines: DataFrame) -> DataFrame:
    """Read ``itemset<TAB>support`` lines back, skipping malformed ones.

    A line is valid when it is not blank, splits on TAB into exactly two fields,
    its stripped second field is a run of ASCII digits within 64-bit range, and
    its itemset is non-empty. ``size`` is the canonical itemset's length, which
    may differ from the folder's level when an item was written twice.
    """
    fields = F.split("line", "\t", -1)
    staged = lines.where(F.col("line").isNotNull() & (strip("line") != "")).select(
        "record_id", "file_path", "line_no", fields.alias("_fields")
    )
    parsed = staged.where(F.size("_fields") == 2).select(
        "record_id",
        "file_path",
        "line_no",
        run_of().alias("run"),
        level_of().alias("level"),
        canonical_itemset(F.get("_fields", 0)).alias("items"),
        strict_unsigned_bigint(strip(F.get("_fields", 1))).alias("support"),
    )
    return parsed.where(F.col("support").isNotNull() & (F.size("items") > 0)).select(
        "record_id", "file_path", "line_no", "run", "level", "items", F.size("items").alias("size"), "support"
    )


def _candidates(lines: DataFrame) -> DataFrame:
    parsed = lines.where(F.col("line").isNotNull()).select("file_path", canonical_itemset("line").alias("items"))
    return parsed.where(F.size("items") > 0)


def file_candidates(lines: DataFrame) -> DataFrame:
    """The distinct canonical candidates of every candidate file: ``file_path, items``."""
    return _candidates(lines).distinct()


def ingest_candidates(lines: DataFrame) -> DataFrame:
    """One row per distinct canonical candidate itemset over all candidate files.

    A candidate listed twice, in one file or several, appears once. Sizes may
    be mixed.
    """
    return _candidates(lines).select("items").distinct().select("items", F.size("items").alias("size"))


# Reference queries in DuckDB SQL over ``level_lines`` and ``candidate_lines``.
INGEST_ITEMSETS_SQL = r"""
WITH fields AS (
    SELECT record_id, file_path, line_no, string_split(line, chr(9)) AS f
    FROM level_lines
    WHERE line IS NOT NULL
      AND regexp_replace(line, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') <> ''
), parsed AS (
    SELECT record_id, file_path, line_no,
           string_split(file_path, '/')[2] AS run,
           try_cast(nullif(regexp_extract(file_path, '(^|/)frequent_itemsets_([0-9]+)(/|$)', 2), '') AS INTEGER) AS level,
           list_sort(list_distinct(list_filter(
               list_transform(string_split(f[1], ' '),
                   lambda x: regexp_replace(x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')),
               lambda x: x <> ''))) AS items,
           regexp_replace(f[2], '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS s
    FROM fields WHERE len(f) = 2
)
SELECT record_id, file_path, line_no, run, level, items, CAST(len(items) AS INTEGER) AS size,
       CAST(s AS BIGINT) AS support
FROM parsed
WHERE regexp_full_match(s, '[0-9]+') AND try_cast(s AS BIGINT) IS NOT NULL AND len(items) > 0
"""

INGEST_CANDIDATES_SQL = r"""
SELECT DISTINCT items, CAST(len(items) AS INTEGER) AS size
FROM (
    SELECT list_sort(list_distinct(list_filter(
               list_transform(string_split(line, ' '),
                   lambda x: regexp_replace(x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')),
               lambda x: x <> ''))) AS items
    FROM candidate_lines WHERE line IS NOT NULL
)
WHERE len(items) > 0
"""
