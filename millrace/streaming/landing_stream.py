"""Structured Streaming over landed files.

Landed files arrive in a folder as Parquet files in the landing-table shape
(one row per raw line). A stream reads them oldest first, a bounded number of
files per micro-batch, and keeps its progress (offsets, and the state of any
aggregation) in a checkpoint folder. Stopping and restarting with the same
checkpoint resumes after the last committed batch: no file is counted twice or
lost.

Two sinks are used:

* append-only results (typed records) go to Spark's file sink, which commits
  each batch exactly once;
* aggregated results run in ``update`` mode: every micro-batch writes only the
  keys whose aggregate changed, as a delta folder named after its batch id.
  The current result is, per key, the row of the highest batch. A batch
  replayed after a crash writes an identical delta into a new folder, so
  nothing is ever overwritten, and the write volume of a trigger follows the
  keys it touched, not the size of the result.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.landing import LANDING_SCHEMA
from millrace.sources.sinks import is_committed, list_folder

# Landed files read per micro-batch.
FILES_PER_BATCH = 200

# Restored and backfilled files keep old times; a stream must read them however
# far they lie behind the newest file it has seen.
NEVER_TOO_OLD = "36500d"

_DELTA = re.compile(r"^delta-(\d+)-[0-9a-f]+$")
_BASE = re.compile(r"^base-(\d+)-[0-9a-f]+$")


def read_landed(spark: SparkSession, landing_path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A streaming DataFrame of landed rows, oldest files first."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", NEVER_TOO_OLD)
        .parquet(landing_path)
    )


def run_append(records: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Append a stream's rows to a Parquet folder, processing everything landed so far."""
    query = (
        records.writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_updates(aggregated: DataFrame, output_dir: str, checkpoint_dir: str, key_cols: list[str]) -> None:
    """Keep an aggregated stream's changed keys as one delta folder per micro-batch.

    After the batches available now are processed, the deltas are folded into
    a new base once enough have piled up.
    """
    output_dir = output_dir.rstrip("/")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.parquet(
            f"{output_dir}/delta-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        )

    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    compact_deltas(aggregated.sparkSession, output_dir, key_cols)


def _committed(spark: SparkSession, output_dir: str, pattern: re.Pattern) -> list[tuple[int, str]]:
    found = []
    for name in list_folder(spark, output_dir):
        match = pattern.match(name)
        path = f"{output_dir.rstrip('/')}/{name}"
        if match and is_committed(spark, path):
            found.append((int(match.group(1)), path))
    return sorted(found)


def _live_parts(spark: SparkSession, output_dir: str) -> tuple[int, list[str]]:
    """The newest committed base (if any) and the deltas written after it."""
    bases = _committed(spark, output_dir, _BASE)
    since, parts = (bases[-1][0], [bases[-1][1]]) if bases else (-1, [])
    parts += [path for batch, path in _committed(spark, output_dir, _DELTA) if batch > since]
    return since, parts


def _latest(deltas: DataFrame, key_cols: list[str]) -> DataFrame:
    values = [c for c in deltas.columns if c not in key_cols and c != "_batch"]
    latest = deltas.groupBy(*key_cols).agg(
        F.max_by(F.struct(*values), "_batch").alias("_latest"), F.max("_batch").alias("_batch")
    )
    return latest.select(*key_cols, *[F.col(f"_latest.{c}").alias(c) for c in values], "_batch")


def read_latest(spark: SparkSession, output_dir: str, key_cols: list[str], empty_schema: str) -> DataFrame:
    """Per key, the aggregate of the highest batch that changed it."""
    _, parts = _live_parts(spark, output_dir)
    if not parts:
        return spark.createDataFrame([], empty_schema)
    return _latest(spark.read.parquet(*parts), key_cols).drop("_batch")


def compact_deltas(spark: SparkSession, output_dir: str, key_cols: list[str], min_deltas: int = 64) -> str | None:
    """Fold the deltas written since the newest base into a new base folder.

    Runs only when at least ``min_deltas`` deltas have piled up. Readers then
    start from the new base; older folders stay where they are.
    """
    since, parts = _live_parts(spark, output_dir)
    newer = len(parts) - (1 if since >= 0 else 0)
    if newer < min_deltas:
        return None
    folded = _latest(spark.read.parquet(*parts), key_cols)
    top = int(folded.agg(F.max("_batch")).first()[0])
    path = f"{output_dir.rstrip('/')}/base-{top:012d}-{uuid.uuid4().hex[:8]}"
    folded.write.parquet(path)
    return path
