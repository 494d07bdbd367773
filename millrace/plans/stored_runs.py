"""Jobs over stored outputs of earlier mining runs (``level_lines``) and over
the landing tables' files as a whole.

Stored level files are ``mined/RUN/frequent_itemsets_K/part-NNNNN``. Runs are
independent: every operator here keys on the run, so the same itemset in two
runs never interacts.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.functions.text import file_name, parent_folder, strip
from millrace.operators import itemsets as ops
from millrace.sources import itemset_files as src
from millrace.sources.landing import ALL_FEEDS, LEVEL_LINES, read_table
from millrace.sources.sinks import delivered, new_work_folder, stored_once

LOG = logging.getLogger(__name__)

RUN = ["run"]
# Runs with conflicts that an error message names.
NAMED_RUNS = 20


def _level_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LEVEL_LINES)


def ingest_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ``itemset<TAB>support`` lines as canonical itemsets with run and level."""
    return src.ingest_itemsets(_level_lines(spark, tables_dir))


def support_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets stored more than once in one run with different supports."""
    rows = ingest_itemsets(spark, tables_dir)
    per_set = rows.groupBy("run", "items").agg(
        F.min("support").alias("min_support"),
        F.max("support").alias("max_support"),
        F.count_distinct("support").alias("n_values"),
    )
    return per_set.where(F.col("n_values") >= 2)


class SupportConflictError(ValueError):
    """A stored run holds an itemset with two different supports."""


def _write_runs(merged: DataFrame, output_dir: str) -> None:
    lines = merged.select(
        "run", "size", "items", F.concat_ws("\t", F.array_join("items", " "), F.col("support").cast("string")).alias("value")
    )
    by_size = lines.repartition("run").sortWithinPartitions("run", "size", "items")
    by_size.select("run", "value").write.partitionBy("run").text(output_dir)


def _merged_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_itemsets(spark, tables_dir).select("run", "items", "size", "support").distinct()


def union_levels(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each run's final list of frequent itemsets: distinct (run, items, support).

    Every run without support conflicts is also written as one merged
    ``item item<TAB>support`` file (a folder per run), in the shared work folder
    if none is named. With a named folder the call then fails if any run has an
    itemset with two different supports, naming the first of those runs.
    """
    merged = stored_once(_merged_levels(spark, tables_dir), "merged-levels")
    conflicted = merged.groupBy("run", "items").count().where(F.col("count") > 1).select("run").distinct()
    _write_runs(merged.join(conflicted, "run", "left_anti"), output_dir or new_work_folder(spark, "merged-runs"))
    if output_dir is not None:
        named = [r["run"] for r in conflicted.orderBy("run").limit(NAMED_RUNS + 1).collect()]
        if named:
            more = " and more" if len(named) > NAMED_RUNS else ""
            raise SupportConflictError(f"conflicting supports in runs {named[:NAMED_RUNS]}{more}; their merge is not written")
    return merged


def merge_run_levels(spark: SparkSession, tables_dir: str, run: str, output_dir: str) -> DataFrame:
    """Merge the stored levels of one run into one file, failing first on a conflict."""
    rows = ingest_itemsets(spark, tables_dir).where(F.col("run") == run)
    merged = rows.select("run", "items", "size", "support").distinct()
    conflicts = merged.groupBy("items").agg(F.count_distinct("support").alias("n")).where(F.col("n") > 1)
    if conflicts.limit(1).count() > 0:
        raise SupportConflictError(f"conflicting supports in run {run}; its merge is not written")
    _write_runs(merged, output_dir)
    return merged


def level_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and itemset size: count, and minimum, maximum and mean support."""
    return ops.level_summary(_merged_levels(spark, tables_dir), RUN)


def generate_candidates(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """For each run and stored size k, the pruned (k+1)-candidates.

    The candidates are also written as ``item item ...`` lines under
    ``run=RUN/size=K``, and their number is logged.
    """
    frequent = ingest_itemsets(spark, tables_dir).select("run", "items").distinct()
    candidates = delivered(ops.generate_candidates(frequent, RUN), _write_candidates, output_dir, "candidates")
    LOG.info("generated %d candidates", candidates.count())
    return candidates


def _write_candidates(candidates: DataFrame, folder: str) -> None:
    lines = candidates.select("run", "size", F.array_join("items", " ").alias("value"))
    lines.write.partitionBy("run", "size").text(folder)


def closure_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored itemsets whose one-item-smaller subset is missing from their run."""
    return ops.closure_violations(ingest_itemsets(spark, tables_dir).select("run", "items"), RUN)


# Lines of one file numbered by one task when compacting part files.
COMPACT_BLOCK_LINES = 1 << 16


def compact_parts(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean lines of every stored level folder, numbered in file-name then line order.

    Files whose name starts with '.' or '_' are ignored; lines are stripped and
    blank ones dropped. ``seq`` numbers the kept lines of a folder from 1, so a
    folder's line count is its largest ``seq``. Lines are cut into blocks of
    consecutive line numbers; a small aggregate gives every block its offset in
    the folder, and each line's rank is taken inside its own block, so no task
    ever sorts more than one block, however large a file or folder is.
    """
    lines = _level_lines(spark, tables_dir)
    kept = lines.select(
        parent_folder("file_path").alias("folder"),
        file_name("file_path").alias("file"),
        "line_no",
        F.floor(F.col("line_no") / F.lit(COMPACT_BLOCK_LINES)).alias("_block"),
        strip("line").alias("line"),
    ).where(
        ~F.col("file").startswith(".")
        & ~F.col("file").startswith("_")
        & F.col("line").isNotNull()
        & (F.col("line") != "")
    )
    per_block = kept.groupBy("folder", "file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("folder").orderBy("file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "folder", "file", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    in_block = Window.partitionBy("folder", "file", "_block").orderBy("line_no")
    numbered = kept.withColumn("_rank", F.row_number().over(in_block)).join(offsets, ["folder", "file", "_block"])
    result = numbered.select(
        "folder", (F.col("_offset") + F.col("_rank")).cast("bigint").alias("seq"), "line"
    )
    return delivered(result, _write_folders, output_dir, "compacted")


def _write_folders(compacted: DataFrame, output_dir: str) -> None:
    """One ordered text file for every folder."""
    lines = compacted.repartition("folder").sortWithinPartitions("folder", "seq").select("folder", F.col("line").alias("value"))
    lines.write.partitionBy("folder").text(output_dir)


def compacted_line_counts(compacted: DataFrame) -> DataFrame:
    """Number of lines written per folder by :func:`compact_parts`."""
    return compacted.groupBy("folder").agg(F.max("seq").alias("n_lines"))


def profile_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size in bytes and line count of every landed file across all feeds.

    A file loaded twice is profiled once, from its distinct line numbers.
    """
    def profile(name: str) -> DataFrame:
        lines = read_table(spark, tables_dir, name).select(
            "file_path", "line_no", F.coalesce(F.octet_length("line"), F.lit(0)).alias("_bytes")
        )
        once = lines.groupBy("file_path", "line_no").agg(F.max("_bytes").alias("_bytes"))
        return once.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("n_lines"), F.sum(F.col("_bytes") + 1).cast("bigint").alias("n_bytes")
        ).select(F.lit(name).alias("table_name"), "file_path", "n_lines", "n_bytes")

    return reduce(DataFrame.unionByName, [profile(name) for name in ALL_FEEDS])


# Reference queries in DuckDB SQL over ``level_lines`` and the other landing tables.
_ROWS_SQL = "WITH rows AS (" + src.INGEST_ITEMSETS_SQL + ")\n"

INGEST_ITEMSETS_SQL = src.INGEST_ITEMSETS_SQL

SUPPORT_CONFLICTS_SQL = (
    _ROWS_SQL
    + """SELECT run, items, min(support) AS min_support, max(support) AS max_support,
       count(DISTINCT support) AS n_values
FROM rows GROUP BY run, items HAVING count(DISTINCT support) >= 2"""
)

UNION_LEVELS_SQL = _ROWS_SQL + "SELECT DISTINCT run, items, size, support FROM rows"

LEVEL_SUMMARY_SQL = (
    _ROWS_SQL
    + """SELECT run, size, count(*) AS n_itemsets, min(support) AS min_support, max(support) AS max_support,
       avg(support) AS avg_support
FROM (SELECT DISTINCT run, items, size, support FROM rows) GROUP BY run, size"""
)

CLOSURE_VIOLATIONS_SQL = (
    _ROWS_SQL
    + """, f AS (SELECT DISTINCT run, items FROM rows),
subsets AS (
    SELECT run, items, list_filter(items, lambda x, i: i <> d) AS missing
    FROM (SELECT run, items, unnest(generate_series(1, len(items))) AS d FROM f WHERE len(items) >= 2)
)
SELECT s.run, s.items, s.missing FROM subsets s
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.run = s.run AND f.items = s.missing)"""
)

GENERATE_CANDIDATES_SQL = (
    _ROWS_SQL
    + """, f AS (SELECT DISTINCT run, items, len(items) AS k FROM rows),
joined AS (
    SELECT a.run, list_append(a.items, b.items[b.k]) AS items, a.k + 1 AS size
    FROM f a JOIN f b ON a.run = b.run AND a.k = b.k
         AND a.items[1:a.k - 1] = b.items[1:b.k - 1] AND a.items[a.k] < b.items[b.k]
),
subsets AS (
    SELECT run, items, list_filter(items, lambda x, i: i <> d) AS sub
    FROM (SELECT run, items, unnest(generate_series(1, len(items))) AS d FROM joined)
)
SELECT j.run, j.items, CAST(j.size AS INTEGER) AS size FROM joined j
WHERE NOT EXISTS (
    SELECT 1 FROM subsets s WHERE s.run = j.run AND s.items = j.items
      AND NOT EXISTS (SELECT 1 FROM f WHERE f.run = s.run AND f.items = s.sub))"""
)

COMPACT_PARTS_SQL = r"""
WITH kept AS (
    SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
           regexp_extract(file_path, '([^/]*)$', 1) AS file, line_no,
           regexp_replace(line, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS line
    FROM level_lines
)
SELECT folder, row_number() OVER (PARTITION BY folder ORDER BY file, line_no) AS seq, line
FROM kept
WHERE NOT starts_with(file, '.') AND NOT starts_with(file, '_') AND line IS NOT NULL AND line <> ''
"""

PROFILE_FILES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, file_path, count(*) AS n_lines, CAST(sum(b + 1) AS BIGINT) AS n_bytes
FROM (SELECT file_path, line_no, max(coalesce(octet_length(encode(line)), 0)) AS b
      FROM {name} GROUP BY file_path, line_no) GROUP BY file_path"""
    for name in ALL_FEEDS
)
