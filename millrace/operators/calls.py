"""Call duration analysis over typed call records.

Durations are exact zone-less differences in seconds, so no daylight-saving
shift applies; whole minutes truncate toward zero. The long-call rule keeps
calls strictly over one hour, tested before truncation (3,601 s qualifies and
reports 60 minutes; exactly 3,600 s does not).

Per-caller results are partial-plus-final aggregates: a call centre placing a
tenth of all calls is combined map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A long call lasts strictly more than this many seconds.
LONG_CALL_SECONDS = 3600

DURATION_COLUMNS = ["record_id", "caller", "callee", "start_ts", "is_std", "seconds", "minutes"]


def whole_minutes(seconds_col: str):
    """Seconds to whole minutes, truncated toward zero (-90 s gives -1)."""
    return F.expr(f"CAST({seconds_col} div 60 AS BIGINT)")


def seconds_between(start: str, end: str):
    """Whole seconds from one zone-less time to another, whatever the session's time zone."""
    return F.expr(f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS BIGINT)")


def call_durations(calls: DataFrame) -> DataFrame:
    """Every call with its duration in seconds and whole minutes (may be <= 0)."""
    seconds = seconds_between("start_ts", "end_ts")
    return calls.select("record_id", "caller", "callee", "start_ts", "is_std", seconds.alias("seconds")).withColumn(
        "minutes", whole_minutes("seconds")
    )


def std_calls(durations: DataFrame) -> DataFrame:
    """Long-distance calls only."""
    return durations.where(F.col("is_std"))


def long_std_calls(durations: DataFrame, min_seconds: int = LONG_CALL_SECONDS) -> DataFrame:
    """Long-distance calls lasting strictly more than ``min_seconds``."""
    return std_calls(durations).where(F.col("seconds") > min_seconds).drop("is_std")


def longest_long_call_per_caller(durations: DataFrame, min_seconds: int = LONG_CALL_SECONDS) -> DataFrame:
    """For each caller, the longest qualifying long-distance call in whole minutes."""
    longest = (
        long_std_calls(durations, min_seconds)
        .groupBy("caller")
        .agg(F.max("seconds").alias("_seconds"))
    )
    return longest.select("caller", whole_minutes("_seconds").alias("minutes"))


def total_std_minutes_per_caller(durations: DataFrame, min_seconds: int = LONG_CALL_SECONDS) -> DataFrame:
    """Callers whose summed long-distance seconds exceed ``min_seconds``, in whole minutes.

    Every long-distance row counts, including repeats and zero or negative
    durations.
    """
    totals = std_calls(durations).groupBy("caller").agg(F.sum("seconds").alias("_seconds"))
    return totals.where(F.col("_seconds") > min_seconds).select("caller", whole_minutes("_seconds").alias("minutes"))
