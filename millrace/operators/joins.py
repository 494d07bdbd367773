"""Joins of the price and quantity tables that arrive interleaved as tagged rows.

* :func:`unique_key_join` is the one-to-one rule: an item with two or more
  records of either tag gives no row. It needs one shuffle: per item, a count
  and a value for each tag, combined map-side so a hot item costs nothing extra.
* :func:`full_outer_join` is the SQL full outer equi-join. Its matched part
  grows as p*q for an item with p prices and q quantities, so both sides of an
  item are cut into blocks, and each pair of blocks is joined on its own. The
  number of blocks grows with the item, and no task holds a whole hot item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.sources.food import PRICE_TAG, QUANTITY_TAG
from millrace.sources.sinks import stored_once

# Rows of one side of an item in one block of the full join.
ROWS_PER_BLOCK = 1024
# Records for each slot that an item's rows are spread over while they are counted.
ROWS_PER_SLOT = 1 << 20


def item_tag_stats(tagged: DataFrame) -> DataFrame:
    """Per item: number of price rows, number of quantity rows and one value of each."""
    is_price = F.col("tag") == PRICE_TAG
    is_quantity = F.col("tag") == QUANTITY_TAG
    return tagged.groupBy("item").agg(
        F.count_if(is_price).alias("n_price"),
        F.count_if(is_quantity).alias("n_quantity"),
        F.max(F.when(is_price, F.col("value"))).alias("price"),
        F.max(F.when(is_quantity, F.col("value"))).alias("quantity"),
    )


def unique_key_join(tagged: DataFrame) -> DataFrame:
    """One row per item with at most one price and one quantity record.

    Price is always the FoodPrice value, whatever the line order; a missing side
    is NULL, and -1 is ordinary data.
    """
    stats = item_tag_stats(tagged)
    return stats.where((F.col("n_price") <= 1) & (F.col("n_quantity") <= 1)).select("item", "price", "quantity")


def duplicate_keys(tagged: DataFrame) -> DataFrame:
    """Items the one-to-one join drops: more than one price or quantity record."""
    stats = item_tag_stats(tagged)
    return stats.where((F.col("n_price") > 1) | (F.col("n_quantity") > 1)).select(
        "item", "n_price", "n_quantity"
    )


def full_outer_join(tagged: DataFrame) -> DataFrame:
    """SQL full outer join of prices and quantities on item, multiplicities kept."""
    # The place comes from the record, so a recomputed task puts every row in the same slot and block.
    place = F.xxhash64("record_id", "file_path", "line_no").alias("place")
    rows = stored_once(tagged.select("item", (F.col("tag") == PRICE_TAG).alias("is_price"), "value", place), "tagged-records")
    slot = F.pmod("place", F.lit(max(1, -(-rows.count() // ROWS_PER_SLOT)))).alias("slot")
    counts = rows.groupBy("item", slot).agg(F.count_if("is_price").alias("p"), F.count_if(~F.col("is_price")).alias("q"))

    def blocks(side: str):
        return F.ceil(F.sum(side).over(Window.partitionBy("item")) / F.lit(ROWS_PER_BLOCK))

    sized = counts.select("item", "slot", blocks("p").alias("price_blocks"), blocks("q").alias("quantity_blocks"))
    keyed = stored_once(rows.select("*", slot).join(sized, ["item", "slot"]).drop("slot"), "counted-records")

    prices = keyed.where("is_price").withColumnRenamed("value", "price")
    quantities = keyed.where("not is_price").withColumnRenamed("value", "quantity")
    price_only = prices.where("quantity_blocks = 0").select("item", "price", F.lit(None).cast("bigint").alias("quantity"))
    quantity_only = quantities.where("price_blocks = 0").select("item", F.lit(None).cast("bigint").alias("price"), "quantity")

    own_price_block = F.pmod("place", "price_blocks").alias("i")
    own_quantity_block = F.pmod("place", "quantity_blocks").alias("j")
    left = prices.where("quantity_blocks > 0").select("item", "price", own_price_block, F.explode(F.expr("sequence(0L, quantity_blocks - 1)")).alias("j"))
    right = quantities.where("price_blocks > 0").select("item", "quantity", own_quantity_block, F.explode(F.expr("sequence(0L, price_blocks - 1)")).alias("i"))
    matched = left.join(right, ["item", "i", "j"]).select("item", "price", "quantity")
    return matched.unionByName(price_only).unionByName(quantity_only)
