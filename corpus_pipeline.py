"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and all but the last
return the same columns. :func:`run` writes every stage's result to the shared
work folder, so a lost executor or a failed stage repeats none of the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.exact_dedup import drop_exact_duplicates
from millrace.llm.language_id import keep_identified
from millrace.llm.mixing import repeat_by_mix
from millrace.llm.packing import TOKENIZER, packed_sequences
from millrace.llm.simhash import drop_near_duplicates
from millrace.llm.tables import read_documents, stored
from millrace.llm.tokens import tokenizer_file


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that can be told; texts without letters go."""
    return keep_identified(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target weights."""
    return repeat_by_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids with their places in sequences of 2,048 tokens."""
    return packed_sequences(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("language", identify_language),
    ("exact copies", remove_copies),
    ("near copies", remove_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
