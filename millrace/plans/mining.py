"""Level-wise frequent-itemset mining (Apriori) as a chain of Spark jobs.

The run keeps every level distributed; the driver only sees counts.

1. Item supports and the number of transactions are counted in one pass.
2. Baskets are cut down to their frequent items where they are read, and those
   that are then identical are merged into weighted rows.
3. Each basket is expanded into rows (frequent k-itemset it contains, the
   basket items after that itemset's last item, weight). Level k+1 extends
   every such row by one of the remaining items, keeps the extensions that are
   candidates, and sums weights per itemset, without carrying the remaining
   items. Only then are the rows of the itemsets found frequent expanded again
   with their remaining items and written to the run folder, so each level
   reads the previous one from storage, lineage stays short, and a lost
   executor never recomputes earlier levels.
4. Candidates come from :func:`millrace.operators.itemsets.generate_candidates`.

Steps 3 and 4 copy a basket once for each frequent itemset it contains. A run
that needs neither candidates nor a level to resume from takes ``at_once``
instead: :func:`millrace.operators.deep_itemsets.larger_itemsets` finds all
larger itemsets in one pass, and they are then stored level by level.

Every level is written to its own folder under the run folder
(``frequent_itemsets_K``), and the union of the levels to
``frequent_itemsets``. A run folder is keyed by the input's fingerprint and the
threshold, so a restarted run finds its completed levels and continues after
the last one, and folders of other inputs or thresholds are never read.

``group_cols`` mines many independent runs at once (one per store, say), each
with its own threshold.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import itemsets as ops
from millrace.operators.deep_itemsets import larger_itemsets
from millrace.sources.sinks import is_committed, list_folder, path_exists, publish_version, work_root, write_itemsets

# The largest itemset size mined unless the caller caps it lower.
DEFAULT_MAX_SIZE = 100

LEVEL_PREFIX = "frequent_itemsets_"
CANDIDATE_PREFIX = "candidate_itemsets_"
EXPANSION_PREFIX = "_expanded_"
IDS_PREFIX = "_frequent_ids_"
DICTIONARY_FOLDER = "_item_ids"
LARGER_FOLDER = "_larger_itemsets"
FINAL_FOLDER = "frequent_itemsets"


def validate_fraction(fraction: float) -> float:
    if fraction is None or not (0.0 < float(fraction) <= 1.0):
        raise ValueError(f"support fraction must be in (0, 1], got {fraction!r}")
    return float(fraction)


def min_count_for(fraction: float, n_transactions: int) -> int:
    """floor(fraction * N) in IEEE double arithmetic (0.29 of 100 is 28)."""
    return int(math.floor(float(fraction) * float(n_transactions)))


def support_threshold(transactions: DataFrame, fraction: float = 0.5) -> DataFrame:
    """One row: the number of transactions N and floor(fraction * N).

    Fails with an error when N is 0; the fraction must lie in (0, 1].
    """
    f = validate_fraction(fraction)
    n = F.count(F.lit(1)).alias("n_transactions")
    counted = transactions.agg(n)
    min_count = F.when(
        F.col("n_transactions") == 0, F.raise_error(F.lit("no valid transactions to take a support fraction of"))
    ).otherwise(F.floor(F.lit(f) * F.col("n_transactions").cast("double")))
    return counted.select("n_transactions", min_count.cast("bigint").alias("min_count"))


@dataclass
class LevelStats:
    size: int
    n_candidates: int | None  # counted only when candidates are kept
    n_frequent: int


@dataclass
class MiningRun:
    """Where a mining run stored its levels, and the counts it saw."""

    spark: SparkSession
    run_dir: str
    group_cols: list[str]
    levels: list[LevelStats] = field(default_factory=list)
    level_folders: dict[int, str] = field(default_factory=dict)
    candidate_folders: dict[int, str] = field(default_factory=dict)
    final_folder: str | None = None

    def frequent_itemsets(self) -> DataFrame:
        """Union of this run's levels: group columns, items, size, support."""
        if self.final_folder is not None:
            return self.spark.read.parquet(self.final_folder)
        return self._union(self.level_folders)

    def write_text(self, output_dir: str) -> str:
        """Write every level as ``item item<TAB>support`` lines in its own folder
        (``frequent_itemsets_K``), and the union in ``frequent_itemsets``.

        They go to a new version of ``output_dir``, which replaces an earlier
        run's as a whole once it is complete; returns its path, which
        :func:`millrace.sources.sinks.current_version` finds.
        """
        version = f"run-{uuid.uuid4().hex}"
        folder = f"{output_dir.rstrip('/')}/{version}"
        for size in sorted(self.level_folders):
            write_itemsets(self.spark.read.parquet(self.level_folders[size]), f"{folder}/{LEVEL_PREFIX}{size}")
        write_itemsets(self.frequent_itemsets(), f"{folder}/{FINAL_FOLDER}")
        publish_version(self.spark, output_dir, version)
        return folder

    def candidates(self) -> DataFrame:
        """Every candidate of the written levels k >= 2 with its support."""
        return self._union(self.candidate_folders)

    def _union(self, folders: dict[int, str]) -> DataFrame:
        frames = [self.spark.read.parquet(folders[k]) for k in sorted(folders)]
        if not frames:
            return self.spark.createDataFrame([], _itemset_schema(self.group_cols))
        result = frames[0]
        for frame in frames[1:]:
            result = result.unionByName(frame)
        return result


def _itemset_schema(group_cols: Sequence[str]) -> str:
    groups = "".join(f"{c} STRING, " for c in group_cols)
    return groups + "items ARRAY<STRING>, size INT, support BIGINT"


class _Folders:
    """Names of a run's folders; an abandoned attempt is never reused or deleted."""

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.entries = list_folder(spark, self.run_dir)

    def committed(self, base: str) -> str | None:
        for name in [base] + sorted(e for e in self.entries if e.startswith(base + ".retry-")):
            path = f"{self.run_dir}/{name}"
            if name in self.entries and is_committed(self.spark, path):
                return path
        return None

    def fresh(self, base: str) -> str:
        path = f"{self.run_dir}/{base}"
        if base not in self.entries and not path_exists(self.spark, path):
            return path
        return f"{path}.retry-{uuid.uuid4().hex[:12]}"


def transaction_fingerprint(transactions: DataFrame, group_cols: Sequence[str] = ()) -> tuple[int, str]:
    """The number of transactions and an order-independent digest of their content."""
    row = transactions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*group_cols, "items").cast("decimal(38,0)")).alias("h"),
    ).first()
    return int(row["n"]), str(row["h"])


def run_key(fingerprint: str, threshold_digest: str, group_cols: Sequence[str]) -> str:
    text = "|".join([fingerprint, threshold_digest, ",".join(group_cols)])
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def default_mining_root(spark: SparkSession) -> str:
    return f"{work_root(spark)}/millrace/mining"


ITEM_COUNTS_FOLDER = "_item_counts"


def write_item_counts(
    spark: SparkSession, transactions: DataFrame, run_dir: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Write a run's item supports, with the number of transactions under the null item; reuse them if present."""
    folders = _Folders(spark, run_dir)
    path = folders.committed(ITEM_COUNTS_FOLDER)
    if path is None:
        path = folders.fresh(ITEM_COUNTS_FOLDER)
        ops.item_counts(transactions, group_cols).write.parquet(path)
    return spark.read.parquet(path)


def mine(
    spark: SparkSession,
    transactions: DataFrame,
    run_dir: str,
    min_count: int | None = None,
    thresholds: DataFrame | None = None,
    group_cols: Sequence[str] = (),
    max_size: int = DEFAULT_MAX_SIZE,
    keep_candidates: bool = False,
    at_once: bool = False,
) -> MiningRun:
    """Mine every itemset of at most ``max_size`` items with support >= the threshold.

    ``transactions`` has a canonical ``items`` array (and the group columns).
    The threshold is ``min_count`` for an ungrouped run, or ``thresholds``
    (group columns plus ``min_count``) per group; groups absent from it are
    not mined. Completed levels already in ``run_dir`` are reused. ``at_once``
    finds all levels after the first together, in an ungrouped run that keeps no candidates.
    """
    group_cols = list(group_cols)
    if max_size is None or max_size < 1:
        raise ValueError(f"maximum itemset size must be at least 1, got {max_size!r}")
    if thresholds is None:
        if min_count is None or min_count < 1:
            raise ValueError(f"minimum support count must be at least 1, got {min_count!r}")
        if group_cols:
            raise ValueError("grouped mining takes a thresholds table")
    if at_once and (group_cols or keep_candidates):
        raise ValueError("grouped runs and runs that keep candidates are mined level by level")
    folders = _Folders(spark, run_dir)
    run = MiningRun(spark, folders.run_dir, group_cols)

    n_groups = thresholds.count() if thresholds is not None else 1

    def with_min(df: DataFrame) -> DataFrame:
        if thresholds is None:
            return df.withColumn("_min", F.lit(int(min_count)).cast("bigint"))
        per_group = thresholds.select(*group_cols, F.col("min_count").cast("bigint").alias("_min"))
        return df.join(ops.maybe_broadcast(per_group, n_groups), group_cols)

    # All items are the candidates of level 1.
    counted = write_item_counts(spark, transactions, run_dir, group_cols)
    supports = with_min(counted.where(F.col("item").isNotNull()))
    n_items = supports.count() if keep_candidates else None
    level1 = folders.committed(f"{LEVEL_PREFIX}1")
    if level1 is None:
        level1 = folders.fresh(f"{LEVEL_PREFIX}1")
        frequent1 = supports.where(F.col("support") >= F.col("_min"))
        frequent1.select(*group_cols, F.array("item").alias("items"), F.lit(1).alias("size"), "support").write.parquet(level1)
    run.level_folders[1] = level1
    n_frequent = spark.read.parquet(level1).count()
    run.levels.append(LevelStats(1, n_items, n_frequent))

    # Frequent items get integer ids, so the expansion rows, the counts and
    # the candidate joins of later levels hash and shuffle 8-byte ids instead
    # of item strings. Ids come from the stored level-1 files, so they are the
    # same on every read and after any task retry. Any total order serves the
    # prefix join; itemsets are turned back into sorted strings when written.
    dictionary = None
    if n_frequent > 0 and max_size > 1:
        dict_path = folders.committed(DICTIONARY_FOLDER)
        if dict_path is None:
            dict_path = folders.fresh(DICTIONARY_FOLDER)
            # Ids rise with the support, so that the items behind a common one are few.
            spark.read.parquet(level1).orderBy("support").select(
                *group_cols, F.element_at("items", 1).alias("item"), F.monotonically_increasing_id().alias("id")
            ).write.parquet(dict_path)
        dictionary = spark.read.parquet(dict_path)

    def decode(df: DataFrame) -> DataFrame:
        return ops.named_itemsets(df, dictionary, run.levels[0].n_frequent, group_cols)

    k = 1
    if at_once and dictionary is not None and n_frequent <= ops.CODED_ITEMS:
        cut = ops.coded_baskets(transactions, dictionary, n_frequent, min_items=2)
        larger = folders.fresh(LARGER_FOLDER)
        larger_itemsets(cut, dictionary, min_count, max_size).withColumn("level", F.col("size")).write.partitionBy("level").parquet(larger)
        stored = spark.read.schema(f"{_itemset_schema([])}, level INT").parquet(larger)
        while n_frequent > 0 and k < max_size:
            k += 1
            level_path = folders.fresh(f"{LEVEL_PREFIX}{k}")
            stored.where(F.col("level") == k).drop("level").write.parquet(level_path)
            n_frequent = spark.read.parquet(level_path).count()
            run.level_folders[k] = level_path
            run.levels.append(LevelStats(k, None, n_frequent))

    seeds_path = None
    ids_path = None
    while n_frequent > 0 and k < max_size:
        nxt = k + 1
        n_frequent_k = n_frequent
        if k == 1:
            frequent_k = dictionary.select(*group_cols, F.array("id").alias("items"))
        else:
            frequent_k = spark.read.parquet(ids_path).select(*group_cols, "items")

        # Rows (group, frequent k-itemset, basket items after its last item,
        # weight) for every basket containing the itemset.
        if k == 1:
            filtered_path = folders.committed("_filtered_baskets")
            if filtered_path is None:
                filtered_path = folders.fresh("_filtered_baskets")
                ops.coded_baskets(transactions, dictionary, n_frequent, group_cols, min_items=2).write.parquet(filtered_path)
            filtered = spark.read.parquet(filtered_path)
            seeds = filtered.select(
                *group_cols, "weight", F.posexplode("items").alias("_pos", "_item"), F.col("items").alias("_all")
            ).select(
                *group_cols,
                "weight",
                F.array("_item").alias("items"),
                F.slice("_all", F.col("_pos") + 2, F.size("_all")).alias("tail"),
            )
        else:
            seeds = spark.read.parquet(seeds_path)
        extended = seeds.where(F.size("tail") > 0).select(
            *group_cols, "weight", "items", F.posexplode("tail").alias("_pos", "_item"), F.col("tail").alias("_tail")
        )

        # Candidates of the next level. Pairs of frequent items need no
        # pruning: every pair inside a basket cut to frequent items is one.
        # Larger candidates are materialized only when they are reported;
        # otherwise they stay a lazy input of the counting join.
        n_candidates = None
        candidates = None
        if nxt == 2:
            if keep_candidates:
                per_group = frequent_k.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
                n_candidates = int(per_group.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0)
        else:
            candidates = ops.generate_candidates(frequent_k, group_cols, n_frequent).select(*group_cols, "items")
            if keep_candidates:
                cand_path = folders.committed(f"_{CANDIDATE_PREFIX}{nxt}")
                if cand_path is None:
                    cand_path = folders.fresh(f"_{CANDIDATE_PREFIX}{nxt}")
                    candidates.write.parquet(cand_path)
                candidates = spark.read.parquet(cand_path)
                n_candidates = candidates.count()
        if n_candidates == 0:
            break

        # Count the extensions that are candidates; tails are not carried.
        grown = extended.select(*group_cols, "weight", F.concat("items", F.array("_item")).alias("items"))
        if candidates is not None:
            grown = grown.join(ops.maybe_broadcast(candidates, n_candidates), [*group_cols, "items"], "left_semi")
        counts = grown.groupBy(*group_cols, "items").agg(F.sum("weight").cast("bigint").alias("support"))
        ids_path = folders.committed(f"{IDS_PREFIX}{nxt}")
        if ids_path is None:
            ids_path = folders.fresh(f"{IDS_PREFIX}{nxt}")
            with_min(counts).where(F.col("support") >= F.col("_min")).select(
                *group_cols, "items", "support"
            ).write.parquet(ids_path)
        n_frequent = spark.read.parquet(ids_path).count()
        level_path = folders.committed(f"{LEVEL_PREFIX}{nxt}")
        if level_path is None:
            level_path = folders.fresh(f"{LEVEL_PREFIX}{nxt}")
            decode(spark.read.parquet(ids_path)).select(
                *group_cols, "items", F.lit(nxt).alias("size"), "support"
            ).write.parquet(level_path)
        run.level_folders[nxt] = level_path
        run.levels.append(LevelStats(nxt, n_candidates, n_frequent))

        if keep_candidates:
            kept = folders.committed(f"{CANDIDATE_PREFIX}{nxt}")
            if kept is None:
                kept = folders.fresh(f"{CANDIDATE_PREFIX}{nxt}")
                all_candidates = ops.join_on_prefix(frequent_k, group_cols, n_frequent_k) if nxt == 2 else candidates
                scored = with_min(all_candidates.join(counts, [*group_cols, "items"], "left")).select(
                    *group_cols,
                    "items",
                    F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
                    (F.coalesce("support", F.lit(0)) >= F.col("_min")).alias("is_frequent"),
                )
                decode(scored).select(
                    *group_cols, "items", F.lit(nxt).alias("size"), "support", "is_frequent"
                ).write.parquet(kept)
            run.candidate_folders[nxt] = kept

        # Only baskets' frequent (k+1)-itemsets with items left to add are kept
        # for the next level; they are written so the next level reads them
        # from storage.
        if n_frequent > 0 and nxt < max_size:
            next_seeds = folders.committed(f"{EXPANSION_PREFIX}{nxt}")
            if next_seeds is None:
                next_seeds = folders.fresh(f"{EXPANSION_PREFIX}{nxt}")
                survivors = extended.select(
                    *group_cols,
                    "weight",
                    F.concat("items", F.array("_item")).alias("items"),
                    F.slice("_tail", F.col("_pos") + 2, F.size("_tail")).alias("tail"),
                ).where(F.size("tail") > 0)
                frequent_next = spark.read.parquet(ids_path).select(*group_cols, "items")
                survivors.join(
                    ops.maybe_broadcast(frequent_next, n_frequent), [*group_cols, "items"], "left_semi"
                ).write.parquet(next_seeds)
            seeds_path = next_seeds
        k = nxt

    # A run stopped by the size cap is complete only up to that size.
    capped = n_frequent > 0 and k >= max_size
    final_name = f"{FINAL_FOLDER}_upto_{max_size}" if capped else FINAL_FOLDER
    final = folders.committed(final_name)
    if final is None:
        final = folders.fresh(final_name)
        run._union(run.level_folders).write.parquet(final)
    run.final_folder = final
    return run


def levels_report(spark: SparkSession, run: MiningRun) -> DataFrame:
    """Per level: candidates counted, itemsets found, and their support range and mean."""
    counts = spark.createDataFrame(
        [(lv.size, lv.n_candidates, lv.n_frequent) for lv in run.levels],
        "size INT, n_candidates BIGINT, n_frequent BIGINT",
    )
    stats = ops.level_summary(run.frequent_itemsets(), run.group_cols).drop("n_itemsets")
    joined = counts.join(stats, "size", "left")
    return joined.select(
        "size",
        "n_candidates",
        "n_frequent",
        F.coalesce("min_support", F.lit(0)).cast("bigint").alias("min_support"),
        F.coalesce("max_support", F.lit(0)).cast("bigint").alias("max_support"),
        F.coalesce("avg_support", F.lit(0.0)).cast("double").alias("avg_support"),
    )


def run_totals(spark: SparkSession, run: MiningRun) -> DataFrame:
    """Totals of a run: levels processed (a final empty level counts), itemsets found,
    and candidates counted where they were kept."""
    counted = [lv.n_candidates for lv in run.levels if lv.n_candidates is not None]
    return spark.createDataFrame(
        [(len(run.levels), sum(lv.n_frequent for lv in run.levels), sum(counted) if counted else None)],
        "n_levels INT, n_itemsets BIGINT, n_candidates BIGINT",
    )


def totals_by_threshold(run: MiningRun, min_counts: Sequence[int]) -> dict[int, tuple[int, int, int]]:
    """Levels processed, candidates generated and itemsets found by the runs of higher thresholds.

    ``run`` kept its candidates and was mined at the lowest of ``min_counts``. A
    higher threshold generates just those of its candidates whose smaller subsets
    all reach it, so the lowest support among a candidate's subsets tells which
    runs would have counted it.
    """
    frequent = run.frequent_itemsets().select("items", "size", "support")
    subsets = ops.one_item_smaller_subsets(run.candidates().where(F.col("size") > 2).select("items")) if run.candidate_folders else None
    frames = [frequent.select("size", F.lit(None).cast("bigint").alias("_lowest"), "support")]
    if subsets is not None:
        known = frequent.select(F.col("items").alias("subset"), "support")
        lowest = subsets.join(known, "subset").groupBy("items").agg(F.min("support").alias("_lowest"))
        frames.append(lowest.select(F.size("items").alias("size"), "_lowest", F.lit(None).cast("bigint").alias("support")))
    counts = [F.count_if(F.col(name) >= m).alias(f"{name}_{m}") for m in min_counts for name in ("support", "_lowest")]
    by_size = {row["size"]: row for row in reduce(DataFrame.unionByName, frames).groupBy("size").agg(*counts).collect()}

    totals = {}
    for m in min_counts:
        found = [row[f"support_{m}"] for row in by_size.values()]
        items = by_size[1][f"support_{m}"] if 1 in by_size else 0
        # Any two frequent items are a candidate; all items are the candidates of the first level.
        candidates = [items * (items - 1) // 2, *(row[f"_lowest_{m}"] for size, row in by_size.items() if size > 2)]
        totals[m] = (1 + sum(n > 0 for n in candidates), sum(candidates), sum(found))
    return totals
