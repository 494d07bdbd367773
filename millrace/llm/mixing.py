"""Mixing sources to target weights by Pareto order sampling.

Each document has an expected number of copies. Its whole part is certain: those
copies are always taken. The fraction left over is an inclusion probability, and
documents are ranked by random odds divided by inclusion odds, ``u / (1 - u)``
over ``p / (1 - p)``. The documents ranked first are taken until the group's
sample has its size, which is fixed in words, so a mix meets its target and each
document still comes in with almost exactly its own probability.

The random number of a document is a hash of its id, text and source and a seed, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import WORD, first_of_each, read_documents, rows_by_key, stored, text_or_empty

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
SEED = 7
#: Documents of a group that are offered a gap in one pass.
OFFERED_AT_ONCE = 1000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from ``sizes (source, size)``.

    Sources in code point order, null last, take the ``weights`` in turn, again
    and again. Together they get ``total_share`` of all words, in proportion to
    weight, but none more than ``most_copies`` times its own size; what a full
    source cannot take goes to the others by weight. The level at which sources
    fill up is found from running sums over the sources, one row each.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(in_order) - 1) % len(weights)]
    weighted = sums.withColumn("weight", weight).withColumn("most", most_copies * F.col("source_size"))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onward))
    fits = F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))
    return levels.withColumn("level", F.max(fits).over(everything)).select(
        "source", "source_size", F.least(F.coalesce(F.col("weight") * F.col("level"), "most"), "most").cast("double").alias("target")
    )


def _unit_random(seed: int) -> Column:
    """A number above 0 and below 1 from the document's id."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5) / F.lit(float(1 << 52))


def _fill_gaps(ranked: DataFrame, ends: DataFrame) -> DataFrame:
    """``row`` of the documents that fill what the sample still lacks.

    ``ends (group, gap, after)`` holds the missing words of each group and the
    place of the first document that was too long for them. The documents behind
    it are offered the gap in rank order, ``OFFERED_AT_ONCE`` at a time, until
    none is left that fits. Then the first one left out is taken after all if the
    sample ends nearer its size with it than without it.
    """
    same_group = F.col("group").eqNullSafe(F.col("_group"))
    gaps = stored(ends.select(F.col("group").alias("_group"), "gap", "after", F.col("after").alias("first"), F.array().cast("array<long>").alias("taken"), F.lit(True).alias("more")), "mix-gaps")
    while not gaps.where("more").isEmpty():
        fitting = ranked.join(gaps.where("more"), same_group).where((F.col("place") > F.col("after")) & F.col("size").between(1, F.col("gap")))
        offered = first_of_each(fitting.select("_group", "place"), ["_group"], [F.col("place")], OFFERED_AT_ONCE)
        offers = offered.groupBy(F.col("_group").alias("group")).agg(F.sort_array(F.collect_list("place")).alias("offers"))
        filled = F.expr("""
            aggregate(coalesce(offers, array()), struct(gap, taken), (so_far, next) ->
                if(next.size <= so_far.gap, struct(so_far.gap - next.size as gap, array_append(so_far.taken, next.row) as taken), so_far))""")
        offered_all = F.coalesce(F.size("offers"), F.lit(0)) < OFFERED_AT_ONCE
        after = F.coalesce(F.element_at("offers", -1), "after").alias("after")
        rest = gaps.join(offers, same_group, "left").withColumn("filled", filled)
        gaps = stored(rest.select("_group", "filled.gap", after, "first", "filled.taken", (F.col("more") & ~offered_all).alias("more")), "mix-gaps")
    taken = gaps.select(F.explode("taken").alias("row"))
    near = ranked.join(gaps.where("gap > 0").drop("taken"), same_group).where((F.col("place") >= F.col("first")) & (F.col("size") > F.col("gap")) & (F.col("size") < 2 * F.col("gap")))
    nearest = near.join(taken, "row", "left_anti").groupBy("_group").agg(F.min("place").alias("place")).select("place.row")
    return stored(taken.unionByName(nearest), "mix-fillers")


def pareto_copies(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """Whole numbers of copies for ``rows (doc_id, group, size, expected)``: adds ``copies``.

    ``expected`` is the mean number of copies wanted of a document, 0 or more.
    Every document gets its whole part; of each group, documents are added in
    Pareto order until the words of the fractional parts are used up. A document
    too long for what is left is passed over for later ones that fit. Ranks are
    counted in bins first, so only the one bin of a group in which its sample
    ends is sorted. Groups may be null.
    """
    odds = F.col("u") / (1 - F.col("u")) * (1 - F.col("p")) / F.col("p")
    drawn = (
        rows.withColumn("certain", F.floor("expected"))
        .withColumn("p", F.col("expected") - F.col("certain"))
        .withColumn("u", _unit_random(seed))
        .withColumn("rank", F.when(F.col("p") > 0, odds / (1 + odds)))
        .drop("u")
    )
    groups = drawn.groupBy("group").agg(
        F.greatest(F.ceil(F.sqrt(F.count("rank")) / 16), F.lit(1)).alias("bins"), F.sum(F.col("p") * F.col("size")).alias("sample_words")
    )
    groups = stored(groups, "mix-groups")
    same_group = F.col("group").eqNullSafe(F.col("_group"))
    binned = drawn.join(groups.withColumnRenamed("group", "_group"), same_group).drop("_group").withColumn("bin", F.floor(F.col("rank") * F.col("bins")))
    binned = stored(binned.withColumn("row", F.monotonically_increasing_id()), "mix-ranks").withColumn("place", F.struct("rank", "doc_id", "size", "row"))

    by_bin = binned.where("rank is not null").groupBy("group", "bin", "sample_words").agg(F.sum("size").alias("bin_words"))
    earlier = Window.partitionBy("group").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("sample_words") - F.coalesce(F.sum("bin_words").over(earlier), F.lit(0))
    bins = stored(by_bin.select(F.col("group").alias("_group"), F.col("bin").alias("_bin"), "bin_words", room.alias("room")), "mix-bins")

    placed = binned.join(bins, same_group & (F.col("bin") == F.col("_bin")), "left").drop("_group", "_bin", "bins", "sample_words")
    ends_here = F.coalesce((F.col("room") > 0) & (F.col("room") < F.col("bin_words")), F.lit(False))
    inside = placed.where(~ends_here).withColumn("sampled", F.coalesce(F.col("room") > 0, F.lit(False)))
    running = F.sum("size").over(Window.partitionBy("group").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = placed.where(ends_here).withColumn("sampled", running <= F.col("room"))
    left_out = F.min(F.when(~F.col("sampled"), F.col("place")))
    ends = last.groupBy("group").agg((F.first("room") - F.sum(F.when(F.col("sampled"), F.col("size")).otherwise(0))).alias("gap"), left_out.alias("after"))
    fillers = _fill_gaps(binned.where("rank is not null").select("group", "size", "row", "place"), ends)

    sampled = inside.unionByName(last).join(fillers.withColumn("fills", F.lit(True)), "row", "left")
    copies = F.col("certain") + (F.col("sampled") | F.col("fills").isNotNull()).cast("long")
    return sampled.select(*rows.columns, copies.alias("copies"))


def _document_key() -> Column:
    """Names a document by text, id and source; rows equal in all three are one document, repeated."""
    return F.concat_ws(":", F.md5(text_or_empty().cast("binary")), F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "source")


def _mixed(docs: DataFrame, weights: tuple[float, ...], total_share: float, most_copies: float, seed: int) -> DataFrame:
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    sized = stored(docs.select(_document_key().alias("key"), "doc_id", "source", size.alias("size")), "document-sizes")
    targets = stored(source_targets(sized, weights, total_share, most_copies), "source-targets")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = targets.select(F.col("source").alias("_source"), "source_size", "target", expected.alias("expected"))
    rows = sized.join(shares, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    drawn = pareto_copies(rows.withColumnsRenamed({"source": "group", "doc_id": "id", "key": "doc_id"}), seed)
    return drawn.select(F.col("doc_id").alias("key"), F.col("id").alias("doc_id"), F.col("group").alias("source"), "size", "source_size", "target", "copies")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``docs``.

    Sizes are words. All documents of a source have the same expected copies,
    its target over its size. A document without words takes its certain copies
    and joins the sample free of charge. Ids may be null or repeated.
    """
    return _mixed(docs, weights, total_share, most_copies, seed).drop("key")


def repeat_by_mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_copies: float = MOST_COPIES, seed: int = SEED
) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; rows not taken are left out.

    Of rows with the same id, text and source, one is repeated for all of them.
    """
    drawn = _mixed(docs, weights, total_share, most_copies, seed).groupBy("key")
    return rows_by_key(docs, _document_key(), drawn.agg(F.count(F.lit(1)).alias("rows"), F.sum("copies").alias("copies")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes from each, for sources weighing 5, 2, 1 in turn and 150 % of all words."""
    mixed = mix(read_documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
