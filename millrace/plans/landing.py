"""Landing raw text files, so that every job can start from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.landing import scan_lines


def land_text_files(spark: SparkSession, paths: Sequence[str], root: str | None = None, table: str | None = None) -> DataFrame:
    """One landing row for every line of the named text files.

    With ``table`` the rows are added to that landing table, such as
    ``{tables_dir}/call_lines.parquet``, from which the jobs over ``tables_dir`` start.
    A file landed twice repeats its rows with their record ids.
    """
    rows = scan_lines(spark, paths, root)
    if table is not None:
        rows.write.mode("append").parquet(table)
    return rows
