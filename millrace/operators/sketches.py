"""Heavy hitters in bounded memory: mergeable Misra-Gries summaries.

Every task keeps at most ``capacity`` counters for the values it reads. When a
batch pushes it over, the (capacity+1)-th largest counter is subtracted from
all of them and the non-positive ones dropped (the merge step of Agarwal et
al., "Mergeable summaries", PODS 2012). A value's counter then undercounts it
by at most n_task / (capacity + 1). The per-task summaries are summed with an
ordinary aggregate, so the total undercount stays below N / (capacity + 1) and
no task or driver ever holds more than ``capacity`` counters per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _summaries(capacity: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            counts = batch["value"].value_counts()
            summary = _reduce(summary.add(counts, fill_value=0).astype("int64"), capacity)
        if seen:
            yield pd.DataFrame({"value": summary.index.astype(object), "count": summary.to_numpy(dtype="int64")})

    return summarize


def misra_gries(values: DataFrame, value_col: str, capacity: int) -> DataFrame:
    """Approximate counts of the frequent values of ``value_col``.

    Returns (value, count) with at most ``capacity`` counters per task. Each
    reported count is never above the exact count and at most
    n / (capacity + 1) below it, n being the number of values; every value
    occurring more than n / (capacity + 1) times is reported.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, got {capacity!r}")
    column = values.select(F.col(value_col).cast("string").alias("value")).where(F.col("value").isNotNull())
    partial = column.mapInPandas(_summaries(int(capacity)), "value STRING, count BIGINT")
    return partial.groupBy("value").agg(F.sum("count").cast("bigint").alias("count"))


def capacity_for(error: float, n_values: int, n_units: int) -> int:
    """Counters per task so that the undercount stays within ``error * n_units``.

    The summary's undercount is bounded by the number of values it reads, so
    when each unit (a transaction) holds several values (items), the counters
    grow with the values per unit.
    """
    if not (0.0 < error < 1.0):
        raise ValueError(f"error must be in (0, 1), got {error!r}")
    if n_units <= 0 or n_values <= 0:
        return 1
    return max(1, int(math.ceil(n_values / (error * n_units))))
