"""Near-duplicate documents by 64-bit SimHash fingerprints, linked through shared bytes.

A fingerprint has eight byte positions. Two fingerprints that differ in at most
``max_bits`` bits share the bytes of at least ``8 - max_bits`` positions, and of at
least ``4 - max_bits`` of the four pairs of neighbouring positions. The inverted
index therefore lists fingerprints under their bytes at each choice of that many
pairs. For any two of a list the shared bytes are tallied; those that reach the
guaranteed minimum are verified by their bit distance.

A crowded list would have too many pairs to tally. Its fingerprints are listed
again under every choice of ``8 - max_bits`` positions, where the minimum is met by
all of a list and a list holds at most ``256 ** max_bits`` of them, and there every
value within ``max_bits`` bits is looked up. Either way, only links that join two
groups leave a list, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.tables import read_documents, rows_by_key, stored, text_or_empty

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints of a list whose shared bytes are tallied pair by pair.
TALLIED_AT_ONCE = 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles, as a signed 64-bit integer; 0 without a word.

    ASCII letters are lower-cased. A bit is set when it is set in more than half
    of the shingle hashes, repeated shingles counting each time. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, last, SHINGLES_AT_ONCE):
        stop = min(last, start + SHINGLES_AT_ONCE)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(start, stop)), np.dtype("<u8"), stop - start
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprint_column(shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of the column ``text``, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return of_texts("text")


def _joining(members: np.ndarray, a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """The fewest links that connect what the links between places ``a`` and ``b`` of ``members`` connect."""
    root = np.arange(len(members))
    while len(a) and (root[a] != root[b]).any():
        lower = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], lower)
        np.minimum.at(root, root[b], lower)
        root = root[root]
    hung = np.flatnonzero(root != np.arange(len(members)))
    return pd.DataFrame({"a": members[root[hung]], "b": members[hung]})


def _tallied_links(max_bits: int):
    """Links the fingerprints of index lists that share enough bytes and lie within ``max_bits`` bits."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["members"].map(len).to_numpy(np.int64)
            members = np.concatenate([*batch["members"], np.empty(0, np.int64)]).astype(np.int64)
            end = np.repeat(np.cumsum(sizes), sizes)
            place, step, near = np.arange(len(members)), 1, []
            while len(place := place[place + step < end[place]]):
                difference = members[place] ^ members[place + step]
                shared_bytes = (difference.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
                enough = np.flatnonzero(shared_bytes >= 8 - max_bits)
                bits = np.unpackbits(difference[enough].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=1)
                first = place[enough[bits <= max_bits]]
                near.append((first, first + step))
                step += 1
            a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*near) if near else ((), ())))
            yield _joining(members, a, b)

    return links


def _looked_up_links(max_bits: int):
    """Links the fingerprints of lists that share all but ``max_bits`` bytes by looking up near values."""
    width = 8 * max_bits
    near = [sum(1 << bit for bit in bits) for n in range(1, max_bits + 1) for bits in combinations(range(width), n)]

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["members"].map(len).to_numpy()
            members = np.concatenate([*batch["members"], np.empty(0, np.int64)]).astype(np.int64)
            free = [[position for position in range(8) if position not in listed] for listed in batch["positions"]]
            value = np.repeat(np.arange(len(batch)), sizes)
            for position in np.repeat(np.array(free, np.int64).reshape(-1, max_bits), sizes, axis=0).T:
                value = (value << 8) | ((members >> (8 * position)) & 255)
            order = np.argsort(value)
            value, members = value[order], members[order]
            ends = []
            for mask in near:
                at = np.searchsorted(value, value ^ mask)
                at[at == len(value)] = 0
                i = np.flatnonzero((value[at] == value ^ mask) & (value < value ^ mask))
                ends.append((i, at[i]))
            yield _joining(members, *(np.concatenate(side) for side in zip(*ends)))

    return links


def _index(values: DataFrame, choices: list[tuple[int, ...]]) -> DataFrame:
    """``fingerprint, positions, bytes``: every fingerprint under its bytes at each choice of positions."""
    lists = []
    for positions in choices:
        kept = sum(255 << (8 * position) for position in positions)
        signed = kept - (1 << 64) if kept >> 63 else kept
        lists.append(F.struct(F.array(*map(F.lit, positions)).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("bytes")))
    return values.select("fingerprint", F.explode(F.array(*lists)).alias("at")).select("fingerprint", "at.*")


def fingerprint_links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect all pairs within ``max_bits`` bits (1 to 3)."""
    listed, members = ["positions", "bytes"], F.collect_list("fingerprint").alias("members")
    pairs = combinations([(0, 1), (2, 3), (4, 5), (6, 7)], 4 - max_bits)
    index = _index(values, [sum(chosen, ()) for chosen in pairs])
    sizes = stored(index.groupBy(*listed).agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "fingerprint-lists")
    tallied = index.join(sizes.where(F.col("size") <= TALLIED_AT_ONCE), listed).groupBy(*listed).agg(members)
    links = tallied.select("members").mapInPandas(_tallied_links(max_bits), "a long, b long")
    crowded = sizes.where(F.col("size") > TALLIED_AT_ONCE)
    if crowded.isEmpty():
        return links
    again = _index(index.join(crowded, listed).select("fingerprint").distinct(), list(combinations(range(8), 8 - max_bits)))
    shared = again.groupBy(*listed).agg(members).where("size(members) > 1")
    return links.unionByName(shared.select("positions", "members").mapInPandas(_looked_up_links(max_bits), "a long, b long"))


def fingerprint_components(hashed: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fingerprint, component_id`` for ``hashed (doc_id, fingerprint)``: the smallest id reachable over near fingerprints.

    Equal fingerprints are handled as one, so a large group of copies costs one
    entry in the index. The id is null only if no document reached has one.
    """
    classes = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    roots = connected_components(fingerprint_links(classes, max_bits))
    rooted = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return stored(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "fingerprint-components")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    a component is named by the smallest id in it.
    """
    hashed = stored(docs.select("doc_id", fingerprint_column(shingle_words).alias("fingerprint")), "fingerprints")
    return hashed.join(fingerprint_components(hashed, max_bits), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id, null ids last.

    Of rows that share that id, one stays.
    """
    key = F.concat_ws(":", F.sha2(text_or_empty(), 256), F.col("doc_id").cast("string"))
    hashed = stored(docs.select("doc_id", fingerprint_column(shingle_words).alias("fingerprint"), key.alias("key")), "fingerprints")
    placed = hashed.join(fingerprint_components(hashed, max_bits), "fingerprint")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))
    kept = placed.groupBy("root").agg(first.alias("first")).select("first.key", F.lit(1).alias("copies"))
    return rows_by_key(docs, key, hashed.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).join(kept, "key"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
