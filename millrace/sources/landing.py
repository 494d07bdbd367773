"""Landing tables: raw text lines as they arrived, one row per line.

Every feed lands in the same five-column shape (``record_id``, ``file_path``,
``line_no``, ``line``, ``landed_at``). Parsers in this package turn those rows
into typed records and quarantine what they reject, so the same code runs on a
Parquet landing table or on raw text files read with :func:`scan_lines`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.sources.sinks import BROADCAST_BYTES, qualified_path, stored_once

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

LANDING_COLUMNS = [f.name for f in LANDING_SCHEMA.fields]

CALL_LINES = "call_lines"
BASKET_LINES = "basket_lines"
PIXEL_LINES = "pixel_lines"
FOOD_LINES = "food_lines"
LEVEL_LINES = "level_lines"
CANDIDATE_LINES = "candidate_lines"

# Record ids fall into stretches of 2**40; no file has as many lines.
ID_STRETCH_BITS = 40

ALL_FEEDS = (CALL_LINES, BASKET_LINES, PIXEL_LINES, FOOD_LINES, LEVEL_LINES, CANDIDATE_LINES)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing (or other) table stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_lines(spark: SparkSession, paths: Sequence[str], root: str | None = None) -> DataFrame:
    """Land raw text files: one landing row for every line of every file.

    ``paths`` are files, folders or patterns that name each file once; naming
    none, or one that does not exist, is an error. Only a line feed ends a line,
    so carriage returns, tabs, padding and blank lines stay as they are.
    ``file_path`` is relative to ``root`` where the file lies below it, and
    ``landed_at`` is the file's modification time.

    Many tasks read a large file in blocks. The rows are stored once in the shared
    work folder with their place in the read; a line's number is its place in its
    block plus the lines of the file's earlier blocks, so nothing is sorted.
    ``record_id`` counts up from a number drawn from ``file_path``: it is the same
    whenever the file is read, alone or with others.
    """
    if not paths:
        raise ValueError("name at least one text file to land")
    read = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(list(dict.fromkeys(paths)))
    placed = stored_once(
        read.select(
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_start"),
            F.monotonically_increasing_id().alias("_place"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        ),
        "landed-lines",
    )
    blocks = stored_once(_numbered_blocks(placed, _readable_path(spark, root)), "landed-blocks")
    _check_ids_apart(blocks)
    size = blocks.agg(F.sum(F.octet_length("_path") + F.octet_length("file_path") + F.lit(64))).first()[0] or 0
    lines = placed.join(F.broadcast(blocks) if size <= BROADCAST_BYTES else blocks, ["_path", "_start"])
    line_no = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return lines.select(
        (F.col("_base") + line_no).alias("record_id"), "file_path", line_no.cast("int").alias("line_no"), "line", "landed_at"
    )


def _readable_path(spark: SparkSession, root: str | None) -> Column:
    """The scanned file's path as it was written, without ``root`` in front."""
    path = F.url_decode(F.replace(F.col("_path"), F.lit("+"), F.lit("%2B")))
    if root is None:
        return path
    prefix = qualified_path(spark, root).rstrip("/") + "/"
    return F.when(F.startswith(path, F.lit(prefix)), F.substr(path, F.lit(len(prefix) + 1))).otherwise(path)


def _numbered_blocks(placed: DataFrame, file_path: Column) -> DataFrame:
    """For every block of a file: its first place, the lines before it, and where the file's record ids begin."""
    blocks = placed.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    of_file = Window.partitionBy("_path")
    earlier = of_file.orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select(
        "_path",
        "_start",
        "_first",
        file_path.alias("file_path"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(of_file).alias("_lines"),
    ).withColumn("_base", F.shiftrightunsigned(F.xxhash64("file_path"), 2))


def _check_ids_apart(blocks: DataFrame) -> None:
    """Fail if the record ids of two files overlap, which takes 62-bit hashes closer than a file's number of lines.

    Files whose ids fall into the same stretch are compared in order; one that
    crosses into the next stretch is compared in both.
    """
    first, last = F.col("_base"), F.col("_base") + F.col("_lines")
    stretches = F.sequence(F.shiftright(first, ID_STRETCH_BITS), F.shiftright(last, ID_STRETCH_BITS))
    files = blocks.where(F.col("_before") == 0).select("file_path", "_base", last.alias("_last"), F.explode(stretches).alias("_stretch"))
    following = F.lead("_base").over(Window.partitionBy("_stretch").orderBy("_base", "file_path"))
    clash = files.withColumn("_next", following).where(F.col("_next") <= F.col("_last")).select("file_path").first()
    if clash is not None:
        raise ValueError(f"record ids of {clash['file_path']} would run into another file's; land it under another name")
