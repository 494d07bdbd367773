"""Basket jobs over ``basket_lines`` (and ``candidate_lines``): parsing, supports
and frequent-itemset mining.

Mining jobs write their levels under a run folder in the session's shared work
folder (``spark.checkpoint.dir``) unless given another root, and return the
stored result, so the returned DataFrame reads finished files instead of
replaying the level loop.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import itemsets as ops
from millrace.operators.closed_itemsets import closed_itemsets as find_closed_itemsets
from millrace.operators.histogram import dense_histogram, dense_histogram_sql
from millrace.operators.itemset_trees import contained_support, recommend
from millrace.operators.sketches import capacity_for, misra_gries
from millrace.plans import mining
from millrace.sources import baskets as src
from millrace.sources import itemset_files
from millrace.sources.landing import BASKET_LINES, CANDIDATE_LINES, read_table, scan_lines
from millrace.sources.sinks import path_exists, publish_version, quarantined, stored_once

LOG = logging.getLogger(__name__)

ITEMSET_COLUMNS = ["items", "size", "support"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BASKET_LINES)


def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One transaction per valid basket line, with its canonical item set."""
    return src.ingest_transactions(_lines(spark, tables_dir))


def reject_basket_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Basket lines that are not valid transactions, for quarantine."""
    rejected = src.reject_basket_lines(_lines(spark, tables_dir))
    return quarantined(rejected, quarantine_dir, "rejected-basket-lines")


def support_threshold(spark: SparkSession, tables_dir: str, fraction: float = 0.5) -> DataFrame:
    """Transaction count N and the minimum support count floor(fraction * N)."""
    return mining.support_threshold(ingest_transactions(spark, tables_dir), fraction)


def item_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of transactions containing each item."""
    return ops.item_support(ingest_transactions(spark, tables_dir))


def basket_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense histogram of the number of distinct items per transaction."""
    sizes = ingest_transactions(spark, tables_dir).select(F.size("items").cast("bigint").alias("value"))
    return dense_histogram(sizes)


def _threshold(n: int, fraction: float | None, min_count: int | None) -> int:
    """The integer threshold from a fraction of ``n`` transactions or a count."""
    if fraction is None:
        return int(min_count)
    if n == 0:
        raise ValueError("no valid transactions to take a support fraction of")
    m = mining.min_count_for(fraction, n)
    if m < 1:
        raise ValueError(f"support fraction {fraction} of {n} transactions gives a threshold below 1")
    return m


def mine_transactions(
    spark: SparkSession,
    transactions: DataFrame,
    fraction: float | None = None,
    min_count: int | None = None,
    max_size: int = mining.DEFAULT_MAX_SIZE,
    output_root: str | None = None,
    keep_candidates: bool = False,
    resume: bool = False,
) -> tuple[mining.MiningRun, int]:
    """Mine ``transactions`` with a fraction or a count; returns the run and N.

    With ``resume`` the run folder is named after the input and the threshold,
    so a second call continues (or reuses) an earlier run's levels; otherwise
    every call mines into a fresh folder, and N comes from the run's stored
    item counts, so no pass over the transactions is spent on it.
    """
    if fraction is not None and min_count is not None:
        raise ValueError("give a support fraction or a minimum count, not both")
    if fraction is None and min_count is None:
        fraction = 0.5
    if fraction is not None:
        mining.validate_fraction(fraction)
    elif min_count < 1:
        raise ValueError(f"minimum support count must be at least 1, got {min_count!r}")
    if max_size is None or max_size < 1:
        raise ValueError(f"maximum itemset size must be at least 1, got {max_size!r}")
    root = (output_root or mining.default_mining_root(spark)).rstrip("/")
    items = transactions.select("items")
    if resume:
        n, digest = mining.transaction_fingerprint(items)
        m = _threshold(n, fraction, min_count)
        run_dir = f"{root}/run-{mining.run_key(f'{digest}/{n}', f'min_count={m}', [])}"
    else:
        run_dir = f"{root}/run-{uuid.uuid4().hex}"
        total = mining.write_item_counts(spark, items, run_dir).where(F.col("item").isNull()).first()
        n = total["support"] if total else 0
        m = _threshold(n, fraction, min_count)
    run = mining.mine(spark, items, run_dir, min_count=m, max_size=max_size, keep_candidates=keep_candidates,
                      at_once=not (resume or keep_candidates))
    return run, n


def frequent_itemsets(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = 0.5,
    max_size: int = mining.DEFAULT_MAX_SIZE,
    output_root: str | None = None,
    text_output_dir: str | None = None,
) -> DataFrame:
    """Every itemset whose support reaches floor(fraction * N), with exact supports.

    Every level is stored in its own folder next to their union; the run becomes
    the current version of ``output_root``, in place of an earlier one. With
    ``text_output_dir`` the same is written there as ``item item<TAB>support`` lines.
    """
    run, _ = mine_transactions(spark, ingest_transactions(spark, tables_dir), fraction=fraction, max_size=max_size,
                               output_root=output_root)
    publish_version(spark, *run.run_dir.rsplit("/", 1))
    if text_output_dir is not None:
        run.write_text(text_output_dir)
    return run.frequent_itemsets().select(*ITEMSET_COLUMNS)


def frequent_itemsets_by_count(
    spark: SparkSession, tables_dir: str, min_count: int = 400, output_root: str | None = None
) -> DataFrame:
    """Every itemset contained in at least ``min_count`` transactions."""
    run, _ = mine_transactions(spark, ingest_transactions(spark, tables_dir), min_count=min_count,
                               output_root=output_root)
    return run.frequent_itemsets().select(*ITEMSET_COLUMNS)


def frequent_itemsets_capped(
    spark: SparkSession, tables_dir: str, fraction: float = 0.5, max_size: int = mining.DEFAULT_MAX_SIZE
) -> DataFrame:
    """Frequent itemsets of at most ``max_size`` items."""
    return frequent_itemsets(spark, tables_dir, fraction=fraction, max_size=max_size)


def resume_frequent_itemsets(
    spark: SparkSession,
    tables_dir: str,
    output_root: str,
    fraction: float = 0.5,
    max_size: int = mining.DEFAULT_MAX_SIZE,
) -> DataFrame:
    """Finish (or reuse) the run of this input and threshold stored under ``output_root``.

    Completed levels are reused, not recounted; runs of other inputs or
    thresholds under the same root live in other folders and are never read.
    """
    run, _ = mine_transactions(spark, ingest_transactions(spark, tables_dir), fraction=fraction, max_size=max_size,
                               output_root=output_root, resume=True)
    return run.frequent_itemsets().select(*ITEMSET_COLUMNS)


def mining_report(spark: SparkSession, tables_dir: str, fraction: float = 0.5) -> DataFrame:
    """Per level: candidates counted, itemsets found, and their support range and mean; totals are logged."""
    run, _ = mine_transactions(spark, ingest_transactions(spark, tables_dir), fraction=fraction, keep_candidates=True)
    LOG.info("mined %d levels and found %d itemsets", len(run.levels), sum(level.n_frequent for level in run.levels))
    return mining.levels_report(spark, run)


def mining_totals(spark: SparkSession, tables_dir: str, fractions: Sequence[float] = (0.05, 0.25, 0.5)) -> DataFrame:
    """What a mining run at each support fraction amounts to: levels, candidates and itemsets.

    Baskets are mined once, at the lowest fraction; the other runs are read off its
    candidates. A fraction that cannot be mined makes the whole job fail.
    """
    wanted = sorted({mining.validate_fraction(fraction) for fraction in fractions})
    if not wanted:
        raise ValueError("name at least one support fraction")
    run, n = mine_transactions(spark, ingest_transactions(spark, tables_dir), fraction=wanted[0], keep_candidates=True)
    min_counts = {fraction: _threshold(n, fraction, None) for fraction in wanted}
    totals = mining.totals_by_threshold(run, sorted(set(min_counts.values())))
    return spark.createDataFrame(
        [(fraction, m, *totals[m]) for fraction, m in min_counts.items()],
        "fraction DOUBLE, min_count BIGINT, n_levels INT, n_candidates BIGINT, n_itemsets BIGINT",
    )


def mining_candidates(spark: SparkSession, tables_dir: str, fraction: float = 0.5) -> DataFrame:
    """Every candidate of size >= 2 the level-wise run counted, with its support."""
    run, _ = mine_transactions(spark, ingest_transactions(spark, tables_dir), fraction=fraction, keep_candidates=True)
    candidates = run.candidates()
    if "is_frequent" not in candidates.columns:
        candidates = candidates.withColumn("is_frequent", F.lit(False))
    return candidates.select("items", "size", "support", "is_frequent")


def top_itemsets(spark: SparkSession, tables_dir: str, fraction: float = 0.5, k: int = 5) -> DataFrame:
    """For each size, the ``k`` frequent itemsets with the highest support."""
    return ops.top_itemsets(frequent_itemsets(spark, tables_dir, fraction=fraction), k)


def association_rules(
    spark: SparkSession, tables_dir: str, fraction: float = 0.5, min_confidence: float = 0.8
) -> DataFrame:
    """Rules 'antecedent implies item' with confidence >= ``min_confidence``, and their lift."""
    run, n = mine_transactions(spark, ingest_transactions(spark, tables_dir), fraction=fraction)
    return ops.association_rules(run.frequent_itemsets(), n, min_confidence)


def frequent_itemsets_per_store(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = 0.05,
    max_size: int = mining.DEFAULT_MAX_SIZE,
    output_root: str | None = None,
) -> DataFrame:
    """Independent mining runs, one per store, each with floor(fraction * N_store).

    Stores whose threshold is below 1 give no rows.
    """
    f = mining.validate_fraction(fraction)
    transactions = ingest_transactions(spark, tables_dir).select(src.store_of().alias("store"), "items")
    root = (output_root or mining.default_mining_root(spark)).rstrip("/")
    run_dir = f"{root}/stores-{uuid.uuid4().hex}"
    totals = mining.write_item_counts(spark, transactions, run_dir, ["store"]).where(F.col("item").isNull())
    min_count = F.floor(F.lit(f) * F.col("support").cast("double")).cast("bigint")
    thresholds = totals.select("store", min_count.alias("min_count")).where(F.col("min_count") >= 1)
    run = mining.mine(
        spark, transactions, run_dir, thresholds=thresholds, group_cols=["store"], max_size=max_size
    )
    return run.frequent_itemsets().select("store", *ITEMSET_COLUMNS)


def approx_item_support(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Heavy-hitter items with supports at most ``error * N`` below the exact ones.

    Every item with support >= floor(fraction * N) is reported, and none below
    floor(fraction * N) - error * N.
    """
    f = mining.validate_fraction(fraction)
    transactions = ingest_transactions(spark, tables_dir)
    sizes = transactions.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("items")).alias("values")).first()
    n, n_values = int(sizes["n"]), int(sizes["values"] or 0)
    items = transactions.select(F.explode("items").alias("item"))
    estimates = misra_gries(items, "item", capacity_for(error, n_values, n))
    lowest = mining.min_count_for(f, n) - error * n
    return estimates.where(F.col("count").cast("double") >= F.lit(float(lowest))).select(
        F.col("value").alias("item"), F.col("count").alias("support")
    )


def sampled_frequent_itemsets(
    spark: SparkSession,
    tables_dir: str,
    fraction: float = 0.05,
    sample_fraction: float = 0.2,
    seed: int = 17,
    max_size: int = mining.DEFAULT_MAX_SIZE,
) -> DataFrame:
    """Frequent itemsets estimated from a sample of the transactions.

    A transaction is kept when a seeded hash of its landing position falls below
    ``sample_fraction``, so the sample is the same on every run, after any task
    retry and under any partitioning. The sample is mined at
    floor(fraction * sample size); ``estimated_support`` scales the sample
    support back up by the sampling fraction.
    """
    if not (0.0 < sample_fraction <= 1.0):
        raise ValueError(f"sample fraction must be in (0, 1], got {sample_fraction!r}")
    transactions = ingest_transactions(spark, tables_dir)
    draw = F.pmod(F.xxhash64("record_id", "file_path", "line_no", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = transactions.where(draw < F.lit(float(sample_fraction)))
    run, _ = mine_transactions(spark, sample, fraction=fraction, max_size=max_size)
    return run.frequent_itemsets().select(
        "items",
        "size",
        F.col("support").alias("sample_support"),
        F.round(F.col("support") / F.lit(sample_fraction)).cast("bigint").alias("estimated_support"),
    )


def ingest_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct canonical candidate itemsets of all candidate files."""
    return itemset_files.ingest_candidates(read_table(spark, tables_dir, CANDIDATE_LINES))


def read_candidate_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Candidate itemsets from named text files; fails when a file does not exist."""
    for path in paths:
        if not path_exists(spark, path):
            raise FileNotFoundError(path)
    return itemset_files.ingest_candidates(scan_lines(spark, paths))


def candidate_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of transactions containing each supplied candidate (absent when none)."""
    return contained_support(ingest_transactions(spark, tables_dir), ingest_candidates(spark, tables_dir))


def count_candidate_files(
    spark: SparkSession, tables_dir: str, files: Sequence[str] | None = None, min_support: int = 1
) -> DataFrame:
    """For each named candidate file, its itemsets that at least ``min_support`` transactions contain.

    ``files`` are values of ``file_path`` in the landed candidate files; without
    it all are counted. Naming one that never landed, or a minimum below 1, is an
    error. An itemset that several files list is counted once and reported for each.
    """
    if min_support is None or min_support < 1:
        raise ValueError(f"minimum support must be at least 1, got {min_support!r}")
    lines = read_table(spark, tables_dir, CANDIDATE_LINES)
    if files is not None:
        lines = lines.where(F.col("file_path").isin(list(files)))
        landed = {row["file_path"] for row in lines.select("file_path").distinct().collect()}
        if missing := sorted(set(files) - landed):
            raise FileNotFoundError(f"candidate files that never landed: {missing}")
    listed = stored_once(itemset_files.file_candidates(lines), "file-candidates")
    counts = contained_support(ingest_transactions(spark, tables_dir), listed.select("items").distinct())
    return listed.join(counts.where(F.col("support") >= min_support), "items").select("file_path", *ITEMSET_COLUMNS)


def closed_itemsets(spark: SparkSession, tables_dir: str, fraction: float = 0.01) -> DataFrame:
    """The frequent itemsets that no larger itemset with the same support makes redundant.

    The support of any other frequent itemset is the largest among the rows that
    contain it. ``is_maximal`` marks those without any frequent superset.
    """
    mining.validate_fraction(fraction)
    transactions = ingest_transactions(spark, tables_dir)
    counted = stored_once(ops.item_counts(transactions), "item-supports")
    total = counted.where(F.col("item").isNull()).first()
    n = total["support"] if total else 0
    m = _threshold(n, fraction, None)
    frequent = counted.where((F.col("support") >= m) & F.col("item").isNotNull())
    dictionary = stored_once(frequent.select("item", F.monotonically_increasing_id().alias("id")), "frequent-items")
    n_items = dictionary.count()
    weighted = stored_once(ops.coded_baskets(transactions, dictionary, n_items), "coded-baskets")
    closed = ops.named_itemsets(find_closed_itemsets(weighted, n, m), dictionary, n_items)
    return closed.select("items", F.size("items").alias("size"), "support", "is_maximal")


def basket_recommendations(spark: SparkSession, tables_dir: str, fraction: float = 0.01, k: int = 5) -> DataFrame:
    """For every basket, the ``k`` items its shopper is most likely to add.

    The association rules of all baskets, of any confidence, are matched
    against each basket; an item counts with its most confident rule.
    """
    rules = association_rules(spark, tables_dir, fraction=fraction, min_confidence=0.0)
    return recommend(ingest_transactions(spark, tables_dir), rules, k)


def basket_item_pairs_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of items bought together, with its support, confidence both ways and lift."""
    transactions = ingest_transactions(spark, tables_dir)
    return ops.item_pair_lift(ops.item_pairs(transactions), ops.item_support(transactions), transactions.count())


# Reference queries in DuckDB SQL over ``basket_lines`` and ``candidate_lines``.
_TX_SQL = src.BASKET_FIELDS_SQL + ", tx AS (SELECT * FROM checked WHERE valid)\n"

SUPPORT_THRESHOLD_SQL = (
    _TX_SQL
    + """SELECT count(*) AS n_transactions, CAST(floor(CAST(0.5 AS DOUBLE) * count(*)) AS BIGINT) AS min_count FROM tx"""
)

ITEM_SUPPORT_SQL = _TX_SQL + "SELECT item, count(*) AS support FROM (SELECT unnest(items) AS item FROM tx) GROUP BY item"

BASKET_SIZE_HISTOGRAM_SQL = _TX_SQL.rstrip() + dense_histogram_sql(
    "SELECT CAST(len(items) AS BIGINT) AS value FROM tx"
).replace("WITH vals AS", ", vals AS", 1)

INGEST_CANDIDATES_SQL = itemset_files.INGEST_CANDIDATES_SQL

CANDIDATE_SUPPORT_SQL = (
    _TX_SQL
    + """, cands AS (
    SELECT DISTINCT list_sort(list_distinct(list_filter(
               list_transform(string_split(line, ' '),
                   lambda x: regexp_replace(x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')),
               lambda x: x <> ''))) AS items
    FROM candidate_lines WHERE line IS NOT NULL
)
SELECT c.items, CAST(len(c.items) AS INTEGER) AS size, count(*) AS support
FROM cands c JOIN tx t ON list_has_all(t.items, c.items)
WHERE len(c.items) > 0
GROUP BY c.items
"""
)


COUNT_CANDIDATE_FILES_SQL = (
    _TX_SQL
    + """, cands AS (
    SELECT DISTINCT file_path, list_sort(list_distinct(list_filter(
               list_transform(string_split(line, ' '),
                   lambda x: regexp_replace(x, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g')),
               lambda x: x <> ''))) AS items
    FROM candidate_lines WHERE line IS NOT NULL
)
SELECT c.file_path, c.items, CAST(len(c.items) AS INTEGER) AS size, count(*) AS support
FROM cands c JOIN tx t ON list_has_all(t.items, c.items)
WHERE len(c.items) > 0
GROUP BY c.file_path, c.items
"""
)

BASKET_ITEM_PAIRS_LIFT_SQL = (
    _TX_SQL
    + """, numbered AS (SELECT row_number() OVER () AS id, items FROM tx),
held AS (SELECT id, unnest(items) AS item FROM numbered),
singles AS (SELECT item, count(*) AS n FROM held GROUP BY item),
pairs AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS support
    FROM held a JOIN held b ON a.id = b.id AND a.item < b.item GROUP BY a.item, b.item
)
SELECT item_a, item_b, support, support / a.n AS confidence_ab, support / b.n AS confidence_ba,
       support * CAST((SELECT count(*) FROM tx) AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN singles a ON a.item = item_a JOIN singles b ON b.item = item_b
"""
)


def _level_wise_ctes(fraction: float | None, max_size: int, by_store: bool, min_count: int | None,
                     with_candidates: bool) -> str:
    """DuckDB CTEs of a level-wise run: thresholds, levels l1..lK and, on request,
    Apriori candidates c1..cK with their supports (cs1..csK)."""
    group = "store" if by_store else "'all'"
    threshold = (
        f"CAST({int(min_count)} AS BIGINT)" if min_count is not None
        else f"CAST(floor(CAST({float(fraction)!r} AS DOUBLE) * count(*)) AS BIGINT)"
    )
    parts = [
        _TX_SQL.replace("WITH fields AS", "WITH RECURSIVE fields AS", 1)
        + f""", t AS MATERIALIZED (
    SELECT row_number() OVER () AS tid, {group} AS grp, items FROM (
        SELECT string_split(file_path, '/')[2] AS store, items FROM tx)
), th AS MATERIALIZED (
    SELECT grp, {threshold} AS m FROM t GROUP BY grp
), cs1 AS MATERIALIZED (
    SELECT x.grp, [x.item] AS s, count(*) AS support
    FROM (SELECT grp, unnest(items) AS item FROM t) x GROUP BY x.grp, x.item
), l1 AS MATERIALIZED (
    SELECT cs1.grp, cs1.s, cs1.support FROM cs1 JOIN th USING (grp) WHERE cs1.support >= th.m AND th.m >= 1
), cut AS MATERIALIZED (
    SELECT tid, grp, list_sort(list(item)) AS items FROM (
        SELECT t.tid, t.grp, unnest(t.items) AS item FROM t) x
    WHERE EXISTS (SELECT 1 FROM l1 WHERE l1.grp = x.grp AND l1.s[1] = x.item)
    GROUP BY tid, grp
), e1 AS MATERIALIZED (
    SELECT tid, grp, items, [items[i]] AS s, i AS last
    FROM (SELECT tid, grp, items, generate_subscripts(items, 1) AS i FROM cut)
)"""
    ]
    for k in range(2, max_size + 1):
        parts.append(
            f""", e{k} AS MATERIALIZED (
    SELECT tid, grp, items, list_append(s, items[j]) AS s, j AS last FROM (
        SELECT tid, grp, items, s, unnest(generate_series(last + 1, len(items))) AS j
        FROM e{k - 1}
        WHERE last < len(items) AND EXISTS (
            SELECT 1 FROM l{k - 1} WHERE l{k - 1}.grp = e{k - 1}.grp AND l{k - 1}.s = e{k - 1}.s))
), n{k} AS MATERIALIZED (
    SELECT grp, s, count(*) AS support FROM e{k} GROUP BY grp, s
), l{k} AS MATERIALIZED (
    SELECT n{k}.grp, n{k}.s, n{k}.support FROM n{k} JOIN th USING (grp) WHERE n{k}.support >= th.m
)"""
        )
        if with_candidates:
            parts.append(
                f""", j{k} AS MATERIALIZED (
    SELECT DISTINCT a.grp, list_append(a.s, b.s[{k - 1}]) AS s
    FROM l{k - 1} a JOIN l{k - 1} b ON a.grp = b.grp
         AND a.s[1:{k - 2}] = b.s[1:{k - 2}] AND a.s[{k - 1}] < b.s[{k - 1}]
), c{k} AS MATERIALIZED (
    SELECT j.grp, j.s FROM j{k} j
    WHERE NOT EXISTS (
        SELECT 1 FROM (SELECT grp, s, list_filter(s, lambda x, i: i <> d) AS sub
                       FROM (SELECT grp, s, unnest(generate_series(1, {k})) AS d FROM j{k} WHERE grp = j.grp AND s = j.s)) q
        WHERE NOT EXISTS (SELECT 1 FROM l{k - 1} f WHERE f.grp = q.grp AND f.s = q.sub))
), cs{k} AS MATERIALIZED (
    SELECT c.grp, c.s, coalesce(n.support, 0) AS support FROM c{k} c LEFT JOIN n{k} n ON n.grp = c.grp AND n.s = c.s
)"""
            )
    return "".join(parts)


def frequent_itemsets_sql(fraction: float = 0.5, max_size: int = 12, by_store: bool = False,
                          min_count: int | None = None) -> str:
    """Level-wise DuckDB reference for mining, unrolled to ``max_size`` levels.

    Baskets are cut to their frequent items; level k+1 extends each basket's
    frequent k-itemsets by a later item of the same basket and keeps the
    extensions contained in at least m baskets.
    """
    union = " UNION ALL ".join(f"SELECT * FROM l{k}" for k in range(1, max_size + 1))
    return _level_wise_ctes(fraction, max_size, by_store, min_count, False) + f"""
SELECT {"grp AS store, " if by_store else ""}s AS items, CAST(len(s) AS INTEGER) AS size, CAST(support AS BIGINT) AS support
FROM ({union})
"""


def _listed_levels_sql(max_size: int) -> str:
    stats = " UNION ALL ".join(
        f"""SELECT {k} AS size, (SELECT count(*) FROM cs{k}) AS n_candidates, count(*) AS n_frequent,
       coalesce(min(support), 0) AS min_support, coalesce(max(support), 0) AS max_support,
       coalesce(avg(support), 0.0) AS avg_support FROM l{k}"""
        for k in range(1, max_size + 1)
    )
    return f""", lv AS ({stats}),
listed AS (
    SELECT * FROM lv
    WHERE n_candidates > 0
      AND size <= coalesce((SELECT min(size) FROM lv WHERE n_frequent = 0), {max_size})
)"""


def mining_report_sql(fraction: float = 0.5, max_size: int = 12) -> str:
    """DuckDB reference for the per-level statistics of a level-wise run."""
    return _level_wise_ctes(fraction, max_size, False, None, True) + _listed_levels_sql(max_size) + """
SELECT CAST(size AS INTEGER) AS size, CAST(n_candidates AS BIGINT) AS n_candidates,
       CAST(n_frequent AS BIGINT) AS n_frequent, CAST(min_support AS BIGINT) AS min_support,
       CAST(max_support AS BIGINT) AS max_support, CAST(avg_support AS DOUBLE) AS avg_support
FROM listed
"""


def mining_candidates_sql(fraction: float = 0.5, max_size: int = 12) -> str:
    """DuckDB reference for every candidate a level-wise run counts, from size 2 on."""
    union = " UNION ALL ".join(f"SELECT {k} AS k, s, support FROM cs{k}" for k in range(2, max_size + 1))
    return _level_wise_ctes(fraction, max_size, False, None, True) + _listed_levels_sql(max_size) + f""", th1 AS (SELECT m FROM th)
SELECT s AS items, CAST(k AS INTEGER) AS size, CAST(support AS BIGINT) AS support,
       support >= (SELECT m FROM th1) AS is_frequent
FROM ({union}) WHERE k IN (SELECT size FROM listed)
"""


FREQUENT_ITEMSETS_SQL = frequent_itemsets_sql(0.5)
FREQUENT_ITEMSETS_PER_STORE_SQL = frequent_itemsets_sql(0.05, by_store=True)

FREQUENT_ITEMSETS_CAPPED_SQL = frequent_itemsets_sql(0.5)
FREQUENT_ITEMSETS_BY_COUNT_SQL = frequent_itemsets_sql(min_count=400)


def top_itemsets_sql(fraction: float = 0.5, k: int = 5) -> str:
    """DuckDB reference for the per-size top-k of the mined itemsets."""
    return f"""
SELECT size, CAST(rank AS INTEGER) AS rank, items, support FROM (
    SELECT size, items, support,
           row_number() OVER (PARTITION BY size ORDER BY support DESC, items ASC) AS rank
    FROM ({frequent_itemsets_sql(fraction)})
) WHERE rank <= {int(k)}
"""


def association_rules_sql(fraction: float = 0.5, min_confidence: float = 0.8) -> str:
    """DuckDB reference for rules 'antecedent implies item' over the mined itemsets."""
    return f"""
WITH fi AS ({frequent_itemsets_sql(fraction)}),
n AS ({_TX_SQL} SELECT count(*) AS n FROM tx),
rules AS (
    SELECT list_filter(items, lambda x: x <> y) AS antecedent, y AS consequent, support
    FROM (SELECT items, support, unnest(items) AS y FROM fi WHERE size >= 2)
)
SELECT r.antecedent, r.consequent, r.support,
       CAST(r.support AS DOUBLE) / CAST(a.support AS DOUBLE) AS confidence,
       (CAST(r.support AS DOUBLE) / CAST(a.support AS DOUBLE)) / (CAST(s.support AS DOUBLE) / CAST((SELECT n FROM n) AS DOUBLE)) AS lift
FROM rules r JOIN fi a ON a.items = r.antecedent JOIN fi s ON s.items = [r.consequent]
WHERE CAST(r.support AS DOUBLE) / CAST(a.support AS DOUBLE) >= {float(min_confidence)!r}
"""


TOP_ITEMSETS_SQL = top_itemsets_sql()
ASSOCIATION_RULES_SQL = association_rules_sql()
MINING_REPORT_SQL = mining_report_sql()
MINING_CANDIDATES_SQL = mining_candidates_sql()


def closed_itemsets_sql(fraction: float = 0.01) -> str:
    """DuckDB reference for closed itemsets: all mined itemsets without an equally frequent superset of one item more."""
    return f"""
WITH fi AS MATERIALIZED ({frequent_itemsets_sql(fraction)}),
smaller AS (
    SELECT list_filter(items, lambda x: x <> y) AS items, max(support) AS largest
    FROM (SELECT items, support, unnest(items) AS y FROM fi) GROUP BY ALL
)
SELECT fi.items, fi.size, fi.support, largest IS NULL AS is_maximal
FROM fi LEFT JOIN smaller ON smaller.items = fi.items
WHERE largest IS NULL OR largest < fi.support
"""


def basket_recommendations_sql(fraction: float = 0.01, k: int = 5) -> str:
    """DuckDB reference for the first ``k`` items that the rules offer each basket."""
    return f"""
WITH rules AS MATERIALIZED ({association_rules_sql(fraction, 0.0)}),
baskets AS MATERIALIZED ({src.INGEST_TRANSACTIONS_SQL}),
offers AS (
    SELECT record_id, consequent AS item, max(confidence) AS confidence
    FROM (SELECT DISTINCT record_id, items FROM baskets) JOIN rules
      ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
    GROUP BY record_id, consequent
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY confidence DESC, item) AS rank FROM offers
)
SELECT record_id, CAST(rank AS INTEGER) AS rank, item, confidence FROM ranked WHERE rank <= {int(k)}
"""


def mining_totals_sql(fractions: Sequence[float] = (0.05, 0.25, 0.5)) -> str:
    """DuckDB reference for the totals of separate mining runs, one for each fraction."""
    return " UNION ALL ".join(
        f"""SELECT CAST({fraction!r} AS DOUBLE) AS fraction,
       (SELECT CAST(floor({fraction!r}::DOUBLE * count(*)) AS BIGINT) FROM ({src.INGEST_TRANSACTIONS_SQL})) AS min_count,
       CAST(count(*) AS INTEGER) AS n_levels,
       CAST(coalesce(sum(n_candidates) FILTER (WHERE size > 1), 0) AS BIGINT) AS n_candidates,
       CAST(sum(n_frequent) AS BIGINT) AS n_itemsets
FROM ({mining_report_sql(fraction)})"""
        for fraction in fractions
    )


CLOSED_ITEMSETS_SQL = closed_itemsets_sql()
BASKET_RECOMMENDATIONS_SQL = basket_recommendations_sql()
MINING_TOTALS_SQL = mining_totals_sql()
