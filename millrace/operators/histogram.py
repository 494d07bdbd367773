"""Histograms of integer values: sparse counts and dense bins with gaps filled.

The dense form has one bin for every integer from 0 to the largest value seen
(never below 0), plus one bin for each negative value that occurs; negative
ranges are not gap-filled. Counting is a partial-plus-final aggregate, so a hot
value (a background pixel) is combined on the map side before the shuffle.

The empty bins are generated after aggregating, in blocks: the upper bound
becomes a handful of block rows, the blocks are spread over tasks, and each
task expands its own block. One outlier value therefore never makes a single
huge array in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.sources.sinks import stored_once

# Number of consecutive bins one generated block expands to.
BIN_BLOCK = 1 << 16
# Values whose levels one task replaces at once.
VALUES_PER_TASK = 4_000_000

HISTOGRAM_COLUMNS = ["value", "frequency"]


def value_counts(values: DataFrame, value_col: str = "value", group_cols: Sequence[str] = ()) -> DataFrame:
    """Number of rows for each distinct value (per group): the sparse histogram."""
    return values.groupBy(*group_cols, F.col(value_col).alias("value")).agg(
        F.count(F.lit(1)).alias("frequency")
    )


def dense_histogram(
    values: DataFrame,
    value_col: str = "value",
    group_cols: Sequence[str] = (),
    groups: DataFrame | None = None,
    block: int = BIN_BLOCK,
) -> DataFrame:
    """Dense histogram of ``value_col``, empty bins from 0 to the maximum included.

    With ``group_cols`` one histogram is built per group. ``groups`` lists the
    groups that must get bins even without any value (they get the single bin
    (0, 0)); without it, the ungrouped form always yields at least (0, 0) and the
    grouped form covers the groups present in ``values``. The counts are stored
    once, so the values are gone through once.
    """
    counts = stored_once(value_counts(values, value_col, group_cols), "value-counts")
    return fill_bins(counts, group_cols, groups, block)


def fill_bins(
    counts: DataFrame,
    group_cols: Sequence[str] = (),
    groups: DataFrame | None = None,
    block: int = BIN_BLOCK,
) -> DataFrame:
    """Dense bins from sparse ``(value, frequency)`` counts (per group)."""
    group_cols = list(group_cols)
    upper = F.greatest(F.max("value"), F.lit(0)).cast("bigint").alias("_upper")
    if group_cols:
        bounds = counts.groupBy(*group_cols).agg(upper)
        if groups is not None:
            bounds = (
                groups.select(*group_cols)
                .distinct()
                .join(bounds, group_cols, "left")
                .select(*group_cols, F.coalesce("_upper", F.lit(0)).cast("bigint").alias("_upper"))
            )
    else:
        bounds = counts.agg(upper)

    blk = F.col("_block")
    blocks = bounds.select(
        *group_cols,
        "_upper",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("_upper") / F.lit(block)).cast("bigint"))).alias(
            "_block"
        ),
    ).repartition(*[F.col(c) for c in group_cols], blk)
    first = blk * F.lit(block)
    bins = blocks.select(
        *group_cols,
        F.explode(F.sequence(first, F.least(first + F.lit(block - 1), F.col("_upper")))).alias("value"),
    )
    filled = bins.join(counts.where(F.col("value") >= 0), [*group_cols, "value"], "left").select(
        *group_cols, "value", F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency")
    )
    negatives = counts.where(F.col("value") < 0).select(
        *group_cols, "value", F.col("frequency").cast("bigint").alias("frequency")
    )
    return filled.unionByName(negatives)


def equalized_levels(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """For every value of a group's histogram, its level from 0 to 255 after equalizing.

    With n pixels, c of them at most as large and c0 equal to the smallest, the
    level is 255 * (c - c0) / (n - c0), rounded half up in whole numbers.
    """
    group = Window.partitionBy(*group_cols)
    so_far = group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = counts.select(
        *group_cols, "value", F.sum("frequency").over(so_far).alias("_c"), F.sum("frequency").over(group).alias("_n"),
    ).withColumn("_c0", F.min("_c").over(group))
    level = F.expr("CASE WHEN _n = _c0 THEN 0 ELSE (510 * (_c - _c0) + _n - _c0) DIV (2 * (_n - _c0)) END")
    return summed.select(*group_cols, "value", level.cast("int").alias("level"))


def replace_values(rows: DataFrame, levels: DataFrame, group_col: str, sizes: DataFrame, per_task: int = VALUES_PER_TASK) -> DataFrame:
    """``rows`` whose array ``values`` is replaced by the group's ``level`` of each value, in order.

    A null in the array stays null. Rows meet their group's levels in one task;
    a group of more than ``per_task`` values (by ``frequency`` in ``sizes``) is
    dealt over several, each with its own copy of the levels.
    """
    slots = F.ceil(F.col("frequency") / per_task).cast("int")
    large = sizes.where(F.col("frequency") > per_task).select(group_col, slots.alias("_slots"))
    dealt = rows.join(large, group_col, "left").withColumn(
        "_slot", F.pmod(F.monotonically_increasing_id(), F.coalesce("_slots", F.lit(1))).cast("int")
    )
    copies = levels.join(large, group_col, "left").withColumn("_slot", F.explode(F.sequence(F.lit(0), F.coalesce("_slots", F.lit(1)) - 1)))

    def replaced(rows: pa.Table, levels: pa.Table) -> pa.Table:
        order = np.argsort(levels["value"].to_numpy())
        values = levels["value"].to_numpy()[order]
        new = np.append(levels["level"].to_numpy()[order], 0)
        lists = rows["values"].combine_chunks()
        old = pc.list_flatten(lists)
        found = new[np.searchsorted(values, old.fill_null(0).to_numpy(zero_copy_only=False))].astype(np.int32)
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
        levelled = pa.ListArray.from_arrays(offsets, pa.array(found, mask=old.is_null().to_numpy(zero_copy_only=False)))
        return rows.select(kept).append_column("values", levelled)

    kept = [name for name in rows.columns if name != "values"]
    schema = ", ".join(f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in kept)
    grouped = dealt.select(*rows.columns, "_slot").groupBy(group_col, "_slot")
    return grouped.cogroup(copies.select(group_col, "_slot", "value", "level").groupBy(group_col, "_slot")).applyInArrow(
        replaced, f"{schema}, values array<int>"
    )


# Reference SQL shape for a dense histogram over a relation ``vals(value)``.
def dense_histogram_sql(values_sql: str) -> str:
    """DuckDB SQL for the dense histogram of the ``value`` column of ``values_sql``."""
    return f"""
WITH vals AS ({values_sql}),
counts AS (SELECT value, count(*) AS frequency FROM vals GROUP BY value),
bound AS (SELECT greatest(coalesce(max(value), 0), 0) AS m FROM vals),
bins AS (SELECT unnest(generate_series(0, (SELECT m FROM bound))) AS value)
SELECT CAST(b.value AS BIGINT) AS value, CAST(coalesce(c.frequency, 0) AS BIGINT) AS frequency
FROM bins b LEFT JOIN counts c ON b.value = c.value
UNION ALL
SELECT CAST(value AS BIGINT), CAST(frequency AS BIGINT) FROM counts WHERE value < 0
"""
