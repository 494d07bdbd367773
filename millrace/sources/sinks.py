"""Text and table sinks, and the shared work folder jobs write into.

Sinks never replace an existing path: Spark's default ``errorifexists`` mode is
kept, and jobs that need fresh output take a new folder under the work root.
Writes go through Spark's commit protocol, so a folder with a ``_SUCCESS``
marker is complete and one without it is an abandoned attempt.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
# Markers that name the version of an output folder that readers find; the last one counts.
CURRENT_PREFIX = "_current-"
# Largest measured size in bytes of a table that jobs copy to every task.
BROADCAST_BYTES = 64 << 20


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Only a session with a local master and neither setting gets a
    fresh temporary folder; on a cluster a machine-local folder would not
    survive the loss of an executor, so the setting is required there.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-work-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/millrace/{purpose}/{uuid.uuid4().hex}"


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh work folder and read back, for results that several later steps use."""
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def delivered(df: DataFrame, write: Callable[[DataFrame, str], None], folder: str | None, purpose: str) -> DataFrame:
    """Compute ``df`` once, ``write`` its lines to ``folder``, and return the stored rows.

    Without a folder the lines go to a fresh one in the shared work folder.
    """
    rows = stored_once(df, purpose)
    write(rows, folder or new_work_folder(df.sparkSession, f"{purpose}-lines"))
    return rows


def quarantined(rejected: DataFrame, folder: str | None, purpose: str) -> DataFrame:
    """Write rejected rows to a quarantine table, a fresh one if no folder is named, and return its rows."""
    folder = folder or new_work_folder(rejected.sparkSession, purpose)
    write_table(rejected, folder)
    return rejected.sparkSession.read.schema(rejected.schema).parquet(folder)


def publish_version(spark: SparkSession, folder: str, version: str) -> None:
    """Make ``version``, a finished folder inside ``folder``, the one that readers find.

    Each publication adds an empty marker with the next number, so the switch is one
    file and nothing is overwritten or deleted.
    """
    taken = [name for name in list_folder(spark, folder) if name.startswith(CURRENT_PREFIX)]
    number = int(taken[-1][len(CURRENT_PREFIX) :].split("-", 1)[0]) + 1 if taken else 1
    fs, marker = _fs(spark, f"{folder.rstrip('/')}/{CURRENT_PREFIX}{number:010d}-{version}")
    fs.create(marker, False).close()


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the version published last in ``folder``, or None."""
    taken = [name for name in list_folder(spark, folder) if name.startswith(CURRENT_PREFIX)]
    return f"{folder.rstrip('/')}/{taken[-1][len(CURRENT_PREFIX) :].split('-', 1)[1]}" if taken else None


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system in front, as file scans report it."""
    fs, hpath = _fs(spark, path)
    return str(fs.makeQualified(hpath).toString())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a completed Spark write."""
    return path_exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it is absent)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def write_key_values(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` lines, without header or quoting."""
    df.select(F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))).write.text(path)


def write_sorted_key_values(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``key<TAB>value`` lines in key order across the part files."""
    df.orderBy(key).select(
        F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string"))
    ).write.text(path)


def write_joined_rows(df: DataFrame, path: str) -> None:
    """Write ``item price quantity`` lines, with the word ``null`` for a missing side."""
    def text(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    df.select(F.concat_ws(" ", text("item"), text("price"), text("quantity"))).write.text(path)


def write_itemsets(df: DataFrame, path: str, with_support: bool = True) -> None:
    """Write ``item item ...<TAB>support`` lines (or bare itemsets)."""
    line = F.array_join("items", " ")
    if with_support:
        line = F.concat_ws("\t", line, F.col("support").cast("string"))
    df.select(line).write.text(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table (quarantine tables, curated tables, level outputs)."""
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
