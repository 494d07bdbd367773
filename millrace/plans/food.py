"""Price and quantity jobs over the ``food_lines`` landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators import joins as ops
from millrace.sources import food as src
from millrace.sources.landing import FOOD_LINES, read_table
from millrace.sources.sinks import delivered, quarantined, stored_once, write_joined_rows


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FOOD_LINES)


def ingest_tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (tag, item, value) row per valid food record line."""
    return src.ingest_tagged(_lines(spark, tables_dir))


def reject_tagged_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Food record lines that fail the record rules, for quarantine."""
    rejected = src.reject_tagged_lines(_lines(spark, tables_dir))
    return quarantined(rejected, quarantine_dir, "rejected-tagged-lines")


def price_quantity_join(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per item with its price and quantity; items with duplicate records dropped.

    The rows are also written as ``item price quantity`` lines, with ``null`` for a
    missing side.
    """
    return delivered(ops.unique_key_join(ingest_tagged(spark, tables_dir)), write_joined_rows, output_dir, "price-quantity")


def price_quantity_full_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer join of price and quantity records on item, every combination kept."""
    return ops.full_outer_join(ingest_tagged(spark, tables_dir))


def duplicate_food_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items dropped by the one-to-one join, with their record counts per tag."""
    return ops.duplicate_keys(ingest_tagged(spark, tables_dir))


def stock_valuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stock record valued at the item's price in force when it landed."""
    return value_stock(_lines(spark, tables_dir))


def value_stock(lines: DataFrame) -> DataFrame:
    """``record_id, item, landed_at, quantity, price, amount`` for each quantity record of ``lines``.

    The price in force is the latest one landed by then, the greatest record id
    deciding within a landing time; without one, price and amount are null. Only
    an item's landing times are put in order, not its records, so an item with
    very many records is no burden to one task.
    """
    valid = src.parse_food_lines(lines).where("valid").dropDuplicates(["record_id"])
    records = stored_once(valid.select("record_id", "item", "landed_at", "tag", "value"), "food-records")
    newest = F.max(F.when(F.col("tag") == src.PRICE_TAG, F.struct("record_id", "value")))
    until_then = Window.partitionBy("item").orderBy("landed_at")
    prices = (
        records.groupBy("item", "landed_at").agg(newest.alias("newest"))
        .select("item", "landed_at", F.last("newest", ignorenulls=True).over(until_then)["value"].alias("price"))
    )
    stock = records.where(F.col("tag") == src.QUANTITY_TAG).withColumnRenamed("value", "quantity")
    amount = F.col("price").cast("decimal(19,0)") * F.col("quantity").cast("decimal(19,0)")
    return stock.join(prices, ["item", "landed_at"]).select("record_id", "item", "landed_at", "quantity", "price", amount.cast("decimal(38,0)").alias("amount"))


# Reference queries in DuckDB SQL over ``food_lines``.
_TAGGED_SQL = src.FOOD_FIELDS_SQL + ", tagged AS (SELECT * FROM checked WHERE valid)\n"

_STATS_SQL = (
    _TAGGED_SQL
    + """, stats AS (
    SELECT item,
           count(*) FILTER (WHERE tag = 'FoodPrice') AS n_price,
           count(*) FILTER (WHERE tag = 'FoodQuantity') AS n_quantity,
           max(value) FILTER (WHERE tag = 'FoodPrice') AS price,
           max(value) FILTER (WHERE tag = 'FoodQuantity') AS quantity
    FROM tagged GROUP BY item
)
"""
)

PRICE_QUANTITY_JOIN_SQL = _STATS_SQL + "SELECT item, price, quantity FROM stats WHERE n_price <= 1 AND n_quantity <= 1"

DUPLICATE_FOOD_KEYS_SQL = _STATS_SQL + "SELECT item, n_price, n_quantity FROM stats WHERE n_price > 1 OR n_quantity > 1"

PRICE_QUANTITY_FULL_JOIN_SQL = (
    _TAGGED_SQL
    + """SELECT coalesce(p.item, q.item) AS item, p.value AS price, q.value AS quantity
FROM (SELECT item, value FROM tagged WHERE tag = 'FoodPrice') p
FULL OUTER JOIN (SELECT item, value FROM tagged WHERE tag = 'FoodQuantity') q ON p.item = q.item
"""
)
