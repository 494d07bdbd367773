"""Exact duplicates by naming blocks: equal texts get one integer name, without hashing.

Every text is cut into blocks of a fixed number of characters. Blocks that occur
more than once are sorted and numbered; the number is the block's name. Adjacent
names are then paired and the repeated pairs numbered in the same way, until one
name is left for each document. Two documents of the same number of blocks are
equal exactly when their last names are equal: names stand for sorted contents,
so nothing can collide.

A block or pair that occurs only once needs no name. A document that holds one
has no copy and leaves the procedure at once, so each round handles only texts
that still agree with another text everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tables import read_documents, rows_by_key, stored, text_or_empty

BLOCK_CHARS = 4096


def _names(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Integer names for the key values that occur more than once.

    Values are dealt out by hash and sorted within each partition, so their
    numbers are the same on every run and no sample of blocks goes to the driver.
    """
    repeated = parts.groupBy(*keys).agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    in_order = repeated.sortWithinPartitions(*keys)
    return stored(in_order.select(*keys, F.monotonically_increasing_id().alias("name")), "block-names")


def _named_rows(parts: DataFrame, names: DataFrame, keys: list[str], carried: list[str]) -> DataFrame:
    """One row per document with the names of its parts in order; ``names`` is null if a part has none."""
    joined = parts.join(names, keys, "left")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("place", "name"))), lambda part: part["name"])
    return (
        joined.groupBy("row")
        .agg(*[F.first(c).alias(c) for c in carried], (F.count("name") == F.count(F.lit(1))).alias("whole"), in_order.alias("names"))
        .withColumn("names", F.when(F.col("whole"), F.col("names")))
        .drop("whole")
    )


def duplicate_report(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays (a null id is the
    smallest; among rows that also share the id, one stays). Null texts equal
    empty ones. ``keep_id`` is the id of the row that stays.
    """
    text = text_or_empty()
    blocks = F.when(text == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2(text, 256).alias("text_sha256"), blocks.alias("blocks"))
    parts = rows.select("row", "doc_id", "text_sha256", F.posexplode("blocks").alias("place", "block"))
    documents = stored(_named_rows(parts, _names(parts, ["block"]), ["block"], ["doc_id", "text_sha256"]), "named-documents")

    level, found = 0, []
    open_rows = documents.where("names is not null").select("row", "names")
    while True:
        found.append(open_rows.where("size(names) = 1").select("row", F.lit(level).alias("level"), F.col("names")[0].alias("name")))
        open_rows = open_rows.where("size(names) > 1")
        if open_rows.isEmpty():
            break
        pairs = open_rows.select(
            "row",
            F.posexplode(
                F.expr("transform(sequence(0, size(names) - 1, 2), i -> struct(names[i] as left, coalesce(get(names, i + 1), -1) as right))")
            ).alias("place", "pair"),
        ).select("row", "place", "pair.left", "pair.right")
        named = _named_rows(pairs, _names(pairs, ["left", "right"]), ["left", "right"], [])
        open_rows = stored(named.where("names is not null"), "named-pairs")
        level += 1

    identities = found[0]
    for more in found[1:]:
        identities = identities.unionByName(more)
    copies = stored(documents.select("row", "doc_id").join(identities, "row"), "document-identities")
    groups = stored(
        copies.groupBy("level", "name").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")), "duplicate-groups"
    )
    members = copies.select("row", "level", "name").join(groups, ["level", "name"])
    return documents.join(members, "row", "left").select(
        "doc_id",
        F.when(F.col("keep").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with one row of each distinct text, all columns unchanged."""
    def key(digest: Column) -> Column:
        return F.concat_ws(":", digest, F.col("doc_id").cast("string"))

    named = duplicate_report(docs, block_chars).groupBy(key(F.col("text_sha256")).alias("key"))
    wanted = named.agg(F.count(F.lit(1)).alias("rows"), F.max(F.col("kept").cast("int")).alias("copies"))
    return rows_by_key(docs, key(F.sha2(text_or_empty(), 256)), wanted)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for its text, over the whole ``documents`` table."""
    return duplicate_report(read_documents(spark, tables_dir))
