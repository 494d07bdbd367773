"""Point-of-sale baskets: ``txn_id<TAB>item item ...`` lines.

One valid line is one transaction. The id is not a key (it restarts in every
file) and identical lines are separate transactions. Items are split on single
spaces, stripped, deduplicated and sorted by code point; case, Unicode form and
punctuation inside an item are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import canonical_itemset, path_segment, strip

TRANSACTION_COLUMNS = ["record_id", "file_path", "line_no", "txn_id", "items"]
QUARANTINE_COLUMNS = ["record_id", "file_path", "line_no", "line"]


def parse_basket_lines(lines: DataFrame) -> DataFrame:
    """Landing rows plus ``txn_id``, ``items`` and a non-null ``valid`` flag.

    The flag asks for the text of the items, not for the items themselves, so a
    filter on it does not split and sort every basket a second time.
    """
    fields = F.split(strip("line"), "\t", -1)
    staged = lines.select(*lines.columns, fields.alias("_fields"))
    items = canonical_itemset(F.get("_fields", 1))
    valid = (F.size("_fields") == 2) & (strip(F.get("_fields", 1)) != "")
    return staged.select(
        *lines.columns,
        F.get("_fields", 0).alias("txn_id"),
        F.when(F.size("_fields") == 2, items).alias("items"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def ingest_transactions(lines: DataFrame) -> DataFrame:
    """One transaction per valid basket line, with its canonical item set."""
    return parse_basket_lines(lines).where("valid").select(*TRANSACTION_COLUMNS)


def reject_basket_lines(lines: DataFrame) -> DataFrame:
    """Basket lines that give no transaction, unchanged, for quarantine."""
    return parse_basket_lines(lines).where(~F.col("valid")).select(*QUARANTINE_COLUMNS)


def store_of(file_path_col: str = "file_path"):
    """The store a basket file belongs to: the second '/' segment of its path."""
    return path_segment(file_path_col, 1)


# Reference queries in DuckDB SQL over the landing table ``basket_lines``.
BASKET_FIELDS_SQL = r"""
WITH fields AS (
    SELECT record_id, file_path, line_no, line,
           string_split(regexp_replace(line, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), chr(9)) AS f
    FROM basket_lines
), parsed AS (
    SELECT record_id, file_path, line_no, line, f[1] AS txn_id,
           CASE WHEN len(f) = 2 THEN list_sort(list_distinct(list_filter(
                list_transform(string_split(f[2], ' '),
                    lambda x: regexp_replace(x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')),
                lambda x: x <> ''))) END AS items
    FROM fields
), checked AS (
    SELECT *, coalesce(line IS NOT NULL AND len(items) > 0, false) AS valid FROM parsed
)
"""

INGEST_TRANSACTIONS_SQL = (
    BASKET_FIELDS_SQL
    + """
SELECT record_id, file_path, line_no, txn_id, items FROM checked WHERE valid
"""
)

REJECT_BASKET_LINES_SQL = (
    BASKET_FIELDS_SQL
    + """
SELECT record_id, file_path, line_no, line FROM checked WHERE NOT valid
"""
)
