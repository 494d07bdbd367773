"""Call jobs over the ``call_lines`` landing table.

Each job takes the session and the folder holding the landing tables and
returns a DataFrame; jobs with a text output or a quarantine table write it
first, to a named folder or the shared work folder, and return what they stored. Parsing, filtering and aggregation are one Catalyst plan: the
scan reads only ``line`` and the columns a job keeps, and per-caller results
are partial-plus-final aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators import calls as ops
from millrace.operators.histogram import dense_histogram, dense_histogram_sql
from millrace.sources import calls as src
from millrace.sources.landing import CALL_LINES, read_table
from millrace.sources.sinks import delivered, is_committed, new_work_folder, quarantined, write_key_values, write_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CALL_LINES)


def ingest_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed call records for every valid landed line."""
    return src.ingest_calls(_lines(spark, tables_dir))


def reject_call_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Landed call lines that fail the record rules, kept in a quarantine table."""
    rejected = src.reject_call_lines(_lines(spark, tables_dir))
    return quarantined(rejected, quarantine_dir, "rejected-call-lines")


def call_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duration of every valid call in seconds and whole minutes."""
    return ops.call_durations(ingest_calls(spark, tables_dir))


def long_std_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-distance calls lasting strictly more than one hour."""
    return ops.long_std_calls(call_durations(spark, tables_dir))


def _write_minutes(rows: DataFrame, folder: str) -> None:
    write_key_values(rows, "caller", "minutes", folder)


def long_std_callers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per caller, the longest long-distance call over one hour, in whole minutes, also written as ``caller<TAB>minutes`` lines."""
    return delivered(ops.longest_long_call_per_caller(call_durations(spark, tables_dir)), _write_minutes, output_dir, "long-std-callers")


def total_std_callers(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Callers whose total long-distance time exceeds one hour, in whole minutes, also written as ``caller<TAB>minutes`` lines."""
    return delivered(ops.total_std_minutes_per_caller(call_durations(spark, tables_dir)), _write_minutes, output_dir, "total-std-callers")


def call_minutes_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense histogram of long-distance call lengths in whole minutes."""
    minutes = ops.std_calls(call_durations(spark, tables_dir)).select(F.col("minutes").alias("value"))
    return dense_histogram(minutes)


def call_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed call file: lines, valid lines and rejected lines."""
    parsed = src.parse_call_lines(_lines(spark, tables_dir))
    per_file = parsed.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("valid").alias("n_valid"),
    )
    return per_file.select(
        "file_path", "landed_at", "n_lines", "n_valid", (F.col("n_lines") - F.col("n_valid")).alias("n_rejected")
    )


def call_centre_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per caller and the hour its calls started: calls placed, long-distance calls,
    and their summed long-distance time in whole minutes, to spot overloaded lines
    such as a call centre.

    Every valid row counts, repeats included. The hot caller's rows are
    combined map-side before the shuffle.
    """
    durations = ops.call_durations(ingest_calls(spark, tables_dir))
    hour = F.expr("start_ts - make_dt_interval(0, 0, minute(start_ts), second(start_ts))").alias("hour")
    per_hour = durations.groupBy("caller", hour).agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if("is_std").alias("n_std_calls"),
        F.coalesce(F.sum(F.when(F.col("is_std"), F.col("seconds"))), F.lit(0)).alias("_std_seconds"),
    )
    return per_hour.select(
        "caller", "hour", "n_calls", "n_std_calls", ops.whole_minutes("_std_seconds").alias("std_minutes")
    )


# A call is late when its file landed more than this many seconds after it ended.
LATE_ARRIVAL_SECONDS = 2 * 3600


def late_call_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed call file: valid calls, calls that ended long before the file landed,
    and the largest lag in whole hours, to measure how late each feed delivers.

    A call is late when its file landed more than two hours after the call
    ended. Calls ending after their file landed count with a negative lag.
    """
    parsed = src.parse_call_lines(_lines(spark, tables_dir)).where("valid")
    lag = ops.seconds_between("end_ts", "landed_at")
    per_file = parsed.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(lag > LATE_ARRIVAL_SECONDS).alias("n_late"),
        F.max(lag).alias("_max_lag"),
    )
    return per_file.select(
        "file_path", "landed_at", "n_calls", "n_late", F.expr("CAST(_max_lag div 3600 AS BIGINT)").alias("max_lag_hours")
    )


# Columns of the curated call table. Naming them lets a table without any record be read.
CALL_TABLE_SCHEMA = (
    "record_id BIGINT, file_path STRING, line_no INT, caller STRING, callee STRING, "
    "start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ, is_std BOOLEAN, landed_date DATE"
)


# Call lines that one task checks for copies and turns into starts and ends.
CALLS_PER_TASK = 250_000


def peak_concurrent_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per switch and day, the most calls in progress at once and when that was first reached."""
    return concurrent_peaks(_lines(spark, tables_dir))


def concurrent_peaks(lines: DataFrame) -> DataFrame:
    """``switch, day, peak, peak_at`` from call lines; the switch is the file name up to its first ``-``.

    A call counts from its start up to, but not including, its end, on every day
    it touches. Starts and ends are summed per second first, so a day of a
    switch has at most 86,400 steps to put in order, however many calls it has.
    """
    switch = F.substring_index(F.substring_index("file_path", "/", -1), "-", 1)
    timed = src.parse_call_lines(lines).where("valid").where("end_ts > start_ts").select("record_id", switch.alias("switch"), "start_ts", "end_ts")
    # Dealt out before copies are dropped, so that no task sorts or sums more than its share of calls.
    calls = timed.repartition(max(1, -(-lines.count() // CALLS_PER_TASK)), "record_id").dropDuplicates(["record_id"])
    last_day = F.to_date(F.expr("end_ts - INTERVAL 1 SECOND"))
    days = calls.select("switch", "start_ts", "end_ts", F.explode(F.sequence(F.to_date("start_ts"), last_day)).alias("day"))

    def second(ts: str):
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)

    begins = F.struct(F.when(F.to_date("start_ts") == F.col("day"), second("start_ts")).otherwise(0).alias("second"), F.lit(1).alias("change"))
    ends = F.struct(F.when(F.to_date("end_ts") == F.col("day"), second("end_ts")).otherwise(86400).alias("second"), F.lit(-1).alias("change"))
    steps = days.select("switch", "day", F.explode(F.array(begins, ends)).alias("step")).groupBy("switch", "day", "step.second").agg(F.sum("step.change").alias("change"))
    so_far = Window.partitionBy("switch", "day").orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = steps.withColumn("running", F.sum("change").over(so_far))
    top = running.groupBy("switch", "day").agg(F.max(F.struct("running", (-F.col("second")).alias("before"))).alias("top"))
    peak_at = F.col("day").cast("timestamp_ntz") + F.expr("make_dt_interval(0, 0, 0, -top.before)")
    return top.select("switch", "day", F.col("top.running").alias("peak"), peak_at.alias("peak_at"))


def merge_call_batch(spark: SparkSession, batch_lines: DataFrame, table_dir: str) -> None:
    """Merge the valid records of one landed batch into a curated table keyed by record_id.

    Only records whose id the table does not hold yet are appended, so merging
    a batch twice, or batches in any order, leaves the same table. Rows sharing
    a record id are identical copies of one landed line, landing time included,
    so the table is partitioned by landing date and the merge key includes the
    date: the anti-join reads only the partitions of the dates the batch
    touches (a batch spans a few days), not the whole table. Rejected lines
    never enter it.
    """
    parsed = src.parse_call_lines(batch_lines).where("valid")
    records = parsed.select(*src.CALL_RECORD_COLUMNS, F.to_date("landed_at").alias("landed_date")).dropDuplicates(
        ["landed_date", "record_id"]
    )
    if is_committed(spark, table_dir):
        dates = [r["d"] for r in batch_lines.select(F.to_date("landed_at").alias("d")).distinct().collect()]
        held = (
            spark.read.schema(CALL_TABLE_SCHEMA)
            .parquet(table_dir)
            .where(F.col("landed_date").isin(dates))
            .select("landed_date", "record_id")
        )
        records = records.join(held, ["landed_date", "record_id"], "left_anti")
    records.write.mode("append").partitionBy("landed_date").parquet(table_dir)


def upsert_call_records(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Merge all landed call lines into the curated call table, in one pass.

    ``table_dir`` is a fresh folder under the work root by default. Files that
    land later are merged with :func:`merge_call_batch`. Returns the table.
    """
    target = table_dir or new_work_folder(spark, "curated_calls")
    merge_call_batch(spark, _lines(spark, tables_dir), target)
    if not is_committed(spark, target):
        return spark.createDataFrame([], CALL_TABLE_SCHEMA).select(*src.CALL_RECORD_COLUMNS)
    return spark.read.schema(CALL_TABLE_SCHEMA).parquet(target).select(*src.CALL_RECORD_COLUMNS)


# Reference queries in DuckDB SQL over ``call_lines``.
_DURATIONS_SQL = (
    src.CALL_FIELDS_SQL
    + """, calls AS (
    SELECT record_id, f[1] AS caller, f[2] AS callee, start_ts, flag = 1 AS is_std,
           CAST(epoch(end_ts) - epoch(start_ts) AS BIGINT) AS seconds
    FROM checked WHERE valid
), durations AS (
    SELECT record_id, caller, callee, start_ts, is_std, seconds, CAST(seconds // 60 AS BIGINT) AS minutes
    FROM calls
)
"""
)

CALL_DURATIONS_SQL = _DURATIONS_SQL + "SELECT * FROM durations"

LONG_STD_CALLS_SQL = (
    _DURATIONS_SQL
    + "SELECT record_id, caller, callee, start_ts, seconds, minutes FROM durations WHERE is_std AND seconds > 3600"
)

LONG_STD_CALLERS_SQL = (
    _DURATIONS_SQL
    + """SELECT caller, CAST(max(seconds) // 60 AS BIGINT) AS minutes
FROM durations WHERE is_std AND seconds > 3600 GROUP BY caller"""
)

TOTAL_STD_CALLERS_SQL = (
    _DURATIONS_SQL
    + """SELECT caller, CAST(sum(seconds) // 60 AS BIGINT) AS minutes
FROM durations WHERE is_std GROUP BY caller HAVING sum(seconds) > 3600"""
)

CALL_MINUTES_HISTOGRAM_SQL = _DURATIONS_SQL.rstrip() + dense_histogram_sql(
    "SELECT minutes AS value FROM durations WHERE is_std"
).replace("WITH vals AS", ", vals AS", 1)

CALL_FILE_QUALITY_SQL = (
    src.CALL_FIELDS_SQL
    + """
SELECT file_path, max(landed_at) AS landed_at, count(*) AS n_lines,
       count(*) FILTER (WHERE valid) AS n_valid,
       count(*) - count(*) FILTER (WHERE valid) AS n_rejected
FROM checked GROUP BY file_path
"""
)

UPSERT_CALL_RECORDS_SQL = (
    src.CALL_FIELDS_SQL
    + """
SELECT DISTINCT ON (record_id) record_id, file_path, line_no, f[1] AS caller, f[2] AS callee,
       start_ts, end_ts, flag = 1 AS is_std
FROM checked WHERE valid
"""
)

LATE_CALL_ARRIVALS_SQL = (
    src.CALL_FIELDS_SQL
    + """, lags AS (
    SELECT file_path, landed_at, CAST(epoch(landed_at) - epoch(end_ts) AS BIGINT) AS lag
    FROM checked WHERE valid
)
SELECT file_path, max(landed_at) AS landed_at, count(*) AS n_calls,
       count(*) FILTER (WHERE lag > 7200) AS n_late,
       CAST(max(lag) // 3600 AS BIGINT) AS max_lag_hours
FROM lags GROUP BY file_path
"""
)

CALL_CENTRE_LOAD_SQL = (
    _DURATIONS_SQL
    + """SELECT caller, date_trunc('hour', start_ts) AS hour, count(*) AS n_calls,
       count(*) FILTER (WHERE is_std) AS n_std_calls,
       CAST(coalesce(sum(seconds) FILTER (WHERE is_std), 0) // 60 AS BIGINT) AS std_minutes
FROM durations GROUP BY caller, date_trunc('hour', start_ts)"""
)
