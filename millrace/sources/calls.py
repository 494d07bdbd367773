"""Call detail records: ``caller|callee|start|end|flag`` lines.

A line is valid when, after splitting on '|', stripping every field and
dropping empty fields, exactly five fields remain; fields 3 and 4 are
``YYYY-M-D H:M:S`` timestamps naming a real moment, and field 5 is an
optionally signed integer within 64-bit range. The call is long-distance
("STD") exactly when that integer equals 1. Callers are kept exactly as
written, so '+1555…' and '0555…' stay distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import split_nonempty, strict_bigint, strict_timestamp_ntz

CALL_RECORD_COLUMNS = [
    "record_id",
    "file_path",
    "line_no",
    "caller",
    "callee",
    "start_ts",
    "end_ts",
    "is_std",
]

QUARANTINE_COLUMNS = ["record_id", "file_path", "line_no", "line"]


def parse_call_lines(lines: DataFrame) -> DataFrame:
    """Landing rows plus the parsed call columns and a non-null ``valid`` flag."""
    fields = split_nonempty("line", r"[|]")
    staged = lines.select(*lines.columns, fields.alias("_fields"))
    flag = strict_bigint(F.get("_fields", 4))
    parsed = staged.select(
        *lines.columns,
        F.get("_fields", 0).alias("caller"),
        F.get("_fields", 1).alias("callee"),
        strict_timestamp_ntz(F.get("_fields", 2)).alias("start_ts"),
        strict_timestamp_ntz(F.get("_fields", 3)).alias("end_ts"),
        flag.alias("_flag"),
        F.size("_fields").alias("_n_fields"),
    )
    valid = (
        F.col("line").isNotNull()
        & (F.col("_n_fields") == 5)
        & F.col("start_ts").isNotNull()
        & F.col("end_ts").isNotNull()
        & F.col("_flag").isNotNull()
    )
    return parsed.select(
        *lines.columns,
        "caller",
        "callee",
        "start_ts",
        "end_ts",
        (F.col("_flag") == 1).alias("is_std"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def ingest_calls(lines: DataFrame) -> DataFrame:
    """Typed call records for the valid lines; repeated landing rows stay repeated."""
    return parse_call_lines(lines).where("valid").select(*CALL_RECORD_COLUMNS)


def reject_call_lines(lines: DataFrame) -> DataFrame:
    """The landing rows :func:`ingest_calls` rejects, unchanged, for quarantine."""
    return parse_call_lines(lines).where(~F.col("valid")).select(*QUARANTINE_COLUMNS)


# Reference queries in DuckDB SQL over the landing table ``call_lines``.
CALL_FIELDS_SQL = r"""
WITH fields AS (
    SELECT record_id, file_path, line_no, line, landed_at,
           list_filter(
               list_transform(string_split(line, '|'),
                   lambda x: regexp_replace(x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')),
               lambda x: x <> '') AS f
    FROM call_lines
), typed AS (
    SELECT record_id, file_path, line_no, line, landed_at, f,
           CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ \t\n\r\f\x0B]+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(regexp_replace(f[3], '[ \t\n\r\f\x0B]+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') END AS start_ts,
           CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ \t\n\r\f\x0B]+[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(regexp_replace(f[4], '[ \t\n\r\f\x0B]+', ' ', 'g'), '%Y-%m-%d %H:%M:%S') END AS end_ts,
           CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS BIGINT) END AS flag
    FROM fields
), checked AS (
    SELECT *, coalesce(line IS NOT NULL AND len(f) = 5 AND start_ts IS NOT NULL
                       AND end_ts IS NOT NULL AND flag IS NOT NULL, false) AS valid
    FROM typed
)
"""

INGEST_CALLS_SQL = (
    CALL_FIELDS_SQL
    + """
SELECT record_id, file_path, line_no, f[1] AS caller, f[2] AS callee,
       start_ts, end_ts, flag = 1 AS is_std
FROM checked WHERE valid
"""
)

REJECT_CALL_LINES_SQL = (
    CALL_FIELDS_SQL
    + """
SELECT record_id, file_path, line_no, line FROM checked WHERE NOT valid
"""
)
