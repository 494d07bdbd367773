"""Reading inputs and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.sources.sinks import new_work_folder

#: A word is a maximal run of characters other than space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps start from the files, so a lost executor repeats none of the
    work behind them, and joins see the real size of the table.
    """
    folder = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_or_empty(column: str = "text"):
    return F.coalesce(F.col(column), F.lit(""))


def rows_by_key(docs: DataFrame, key: Column, wanted: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``key`` is in ``wanted (key, rows, copies)``, each as often as ``copies`` says.

    ``rows`` is how many rows of ``docs`` have the key. Where several share it,
    one of them stands for all. Texts are only shuffled to find that one; the
    columns of ``docs`` may have any names.
    """
    wanted = stored(wanted.where("copies > 0"), "wanted-rows")
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    found = keyed.join(wanted.where("rows = 1"), "key")
    shared = wanted.where("rows > 1")
    if not shared.isEmpty():
        found = found.unionByName(keyed.join(shared, "key").dropDuplicates(["key"]))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return found.select("row", copies).select("row.*")


def first_of_each(rows: DataFrame, keys: list[str], order: list[Column], n: int, shares: int = 64) -> DataFrame:
    """The first ``n`` rows of each key, found in shares of a key first, so that no task gets all rows of a frequent one."""
    share = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in keys]), F.lit(shares))
    for parts in ([*keys, "_share"], keys):
        place = F.row_number().over(Window.partitionBy(*parts).orderBy(*order))
        rows = (rows.withColumn("_share", share) if "_share" in parts else rows).withColumn("_place", place).where(F.col("_place") <= n).drop("_place")
    return rows.drop("_share")
