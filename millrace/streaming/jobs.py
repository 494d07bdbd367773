"""Streaming versions of the batch jobs, kept current while files keep landing.

Every job takes the folder files land in, a result folder and a checkpoint
folder, processes everything landed so far (``files_per_batch`` files per
micro-batch), and returns the current result.
Calling it again later (after a stop, or when new files have landed) resumes
from the checkpoint. No lateness cutoff applies: the aggregates have no event
time window, so a call landing days after it ended counts like any other, and
the final result equals the batch job over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import calls as call_ops
from millrace.operators.histogram import fill_bins
from millrace.plans.mining import min_count_for, validate_fraction
from millrace.sources import baskets, calls, food, pixels
from millrace.streaming.landing_stream import FILES_PER_BATCH, read_landed, read_latest, run_append, run_updates

ITEM_SUPPORT = "item STRING, support BIGINT"


def stream_ingest_calls(
    spark: SparkSession,
    landing_path: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append the valid call records of newly landed files to a call table."""
    run_append(calls.ingest_calls(read_landed(spark, landing_path, files_per_batch)), output_dir, checkpoint_dir)
    return spark.read.parquet(output_dir)


def stream_long_std_callers(
    spark: SparkSession,
    landing_path: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Per caller, the longest long-distance call over one hour, kept current."""
    durations = call_ops.call_durations(calls.ingest_calls(read_landed(spark, landing_path, files_per_batch)))
    longest = call_ops.long_std_calls(durations).groupBy("caller").agg(F.max("seconds").alias("seconds"))
    run_updates(longest, output_dir, checkpoint_dir, ["caller"])
    latest = read_latest(spark, output_dir, ["caller"], "caller STRING, seconds BIGINT")
    return latest.select("caller", call_ops.whole_minutes("seconds").alias("minutes"))


def stream_total_std_callers(
    spark: SparkSession,
    landing_path: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Per caller, total long-distance minutes, reporting callers above one hour.

    Totals are kept for every caller, since a later negative duration can take
    a caller back under the hour; the threshold applies when reading.
    """
    durations = call_ops.call_durations(calls.ingest_calls(read_landed(spark, landing_path, files_per_batch)))
    totals = call_ops.std_calls(durations).groupBy("caller").agg(F.sum("seconds").alias("seconds"))
    run_updates(totals, output_dir, checkpoint_dir, ["caller"])
    latest = read_latest(spark, output_dir, ["caller"], "caller STRING, seconds BIGINT")
    return latest.where(F.col("seconds") > call_ops.LONG_CALL_SECONDS).select(
        "caller", call_ops.whole_minutes("seconds").alias("minutes")
    )


def stream_item_support(
    spark: SparkSession,
    landing_path: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Number of transactions containing each item, kept current."""
    transactions = baskets.ingest_transactions(read_landed(spark, landing_path, files_per_batch))
    supports = transactions.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("support")
    )
    run_updates(supports, output_dir, checkpoint_dir, ["item"])
    return read_latest(spark, output_dir, ["item"], ITEM_SUPPORT)


def stream_frequent_items(
    spark: SparkSession,
    landing_path: str,
    output_dir: str,
    checkpoint_dir: str,
    fraction: float = 0.05,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Items whose support reaches floor(fraction * N) of all transactions seen so far.

    One aggregation keeps both numbers: every transaction adds one to each of its
    items and one to a NULL item, whose count is therefore N. Items that
    qualified earlier drop out when N grows past them.
    """
    f = validate_fraction(fraction)
    transactions = baskets.ingest_transactions(read_landed(spark, landing_path, files_per_batch))
    keyed = transactions.select(
        F.explode(F.concat("items", F.array(F.lit(None).cast("string")))).alias("item")
    )
    counts = keyed.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
    run_updates(counts, output_dir, checkpoint_dir, ["item"])
    latest = read_latest(spark, output_dir, ["item"], ITEM_SUPPORT)
    total = latest.where(F.col("item").isNull()).select("support").first()
    threshold = min_count_for(f, int(total["support"]) if total is not None else 0)
    return latest.where(F.col("item").isNotNull() & (F.col("support") >= F.lit(threshold)))


def stream_dense_histogram(
    spark: SparkSession,
    landing_path: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """The dense pixel histogram, empty bins up to the largest value seen so far."""
    values = pixels.ingest_pixels(read_landed(spark, landing_path, files_per_batch))
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("frequency"))
    run_updates(counts, output_dir, checkpoint_dir, ["value"])
    return fill_bins(read_latest(spark, output_dir, ["value"], "value BIGINT, frequency BIGINT"))


def stream_price_quantity_join(
    spark: SparkSession,
    landing_path: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """The one-to-one price and quantity join, kept current.

    An item shown earlier disappears once a second record of either tag lands,
    and a missing side is filled when its record arrives.
    """
    tagged = food.ingest_tagged(read_landed(spark, landing_path, files_per_batch))
    is_price = F.col("tag") == food.PRICE_TAG
    is_quantity = F.col("tag") == food.QUANTITY_TAG
    stats = tagged.groupBy("item").agg(
        F.count_if(is_price).alias("n_price"),
        F.count_if(is_quantity).alias("n_quantity"),
        F.max(F.when(is_price, F.col("value"))).alias("price"),
        F.max(F.when(is_quantity, F.col("value"))).alias("quantity"),
    )
    run_updates(stats, output_dir, checkpoint_dir, ["item"])
    latest = read_latest(
        spark, output_dir, ["item"], "item STRING, n_price BIGINT, n_quantity BIGINT, price BIGINT, quantity BIGINT"
    )
    return latest.where((F.col("n_price") <= 1) & (F.col("n_quantity") <= 1)).select("item", "price", "quantity")
