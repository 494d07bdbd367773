"""Ranked search over an inverted index, by block-max MaxScore.

The index is built in shards of bounded size. A posting list holds a term's
documents in blocks, each with its last document and its largest score, next to
the packed postings. Documents are gone through in stretches. With k hits at hand,
the terms with the smallest largest scores together cannot lift a document above the
worst of them, so only the other, essential lists name candidates. A candidate
is looked up in the remaining lists while their largest scores leave it a chance, and
a block is unpacked only if its own largest score still does. Each shard gives its best k
documents for a query; Spark merges those of all shards.

Scores are whole numbers: for each query term in the document, the term's weight
times a share that grows with its occurrences and falls with the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import read_documents
from millrace.sources.sinks import new_work_folder

#: A term is a run of characters other than ASCII ones that are neither letter nor digit; only A to Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The same on UTF-8 bytes: everything that ends a term becomes a space.
TERM_BYTES = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).lower()

SHARD_BYTES = 1 << 24
BLOCK_POSTINGS = 128
ROWS_PER_BATCH = 1 << 16
#: Documents gone through at once, and queries answered by one task.
STRETCH = 2048
QUERIES_PER_TASK = 256
TOP = 50

POSTINGS = "shard long, term string, most long, n long, blocks array<struct<last: int, most: int, payload: binary>>, doc_ids array<long>"


def _widths(largest: np.ndarray) -> np.ndarray:
    """Bytes that hold each block's largest value."""
    return sum((largest >> 8 * place > 0).astype(np.int64) for place in range(4))


def _packed_blocks(docs: np.ndarray, shares: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Blocks of postings beginning at ``starts``: last document, largest share, and both packed below these.

    A payload holds one byte with both widths, then the lowest byte of every
    distance to the last document, the next byte of every one, and the same for shares.
    A block of one posting needs none.
    """
    sizes = np.diff(starts, append=len(docs))
    last, most = docs[starts + sizes - 1], np.maximum.reduceat(shares, starts)
    block = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(len(docs)) - starts[block]
    back, below = last[block] - docs, most[block] - shares
    back_width, below_width = _widths(back[starts]), _widths(np.maximum.reduceat(below, starts))
    lengths = np.where(sizes > 1, 1 + sizes * (back_width + below_width), 0)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = np.zeros(offsets[-1], np.uint8)
    several = sizes > 1
    data[offsets[:-1][several]] = (back_width << 4 | below_width)[several]
    first = offsets[block] + 1 + place
    for values, width, before in ((back, back_width, 0), (below, below_width, back_width)):
        for plane in range(width.max()):
            held = np.flatnonzero((width > plane)[block] & several[block])
            at = first[held] + ((before + plane) * sizes)[block[held]]
            data[at] = values[held] >> 8 * plane & 255
    payload = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
    return pa.StructArray.from_arrays([pa.array(last, pa.int32()), pa.array(most, pa.int32()), payload], ["last", "most", "payload"])


def _unpacked(last: int, most: int, payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Documents and shares of a block."""
    if not payload:
        return np.array([last]), np.array([most])
    back_width, below_width = payload[0] >> 4, payload[0] & 15
    planes = np.frombuffer(payload, np.uint8, offset=1).reshape(back_width + below_width, -1).astype(np.int64)
    weights = 1 << 8 * np.arange(4)
    return last - weights[:back_width] @ planes[:back_width], most - weights[:below_width] @ planes[back_width:]


class _Codes(dict):
    """Numbers terms as they come."""

    def __missing__(self, term: bytes) -> int:
        self[term] = code = len(self)
        return code


def _shard(doc_ids: list[int | None], texts: list[bytes], n_docs: int, n_terms: int) -> pa.Table:
    """Posting lists of a few documents, numbered by ascending id (null last), and a row with those ids."""
    order = sorted(range(len(doc_ids)), key=lambda row: (doc_ids[row] is None, doc_ids[row] or 0))
    codes, found = _Codes(), []
    for row in order:
        found.append(np.fromiter(map(codes.__getitem__, texts[row].translate(TERM_BYTES).split()), np.int64))
    lengths = np.array([len(terms) for terms in found], np.int64)
    keys, times = np.unique(np.concatenate(found) * len(order) + np.repeat(np.arange(len(order)), lengths), return_counts=True)
    code, docs = np.divmod(keys, len(order))
    norm = 50 + 50 * lengths * n_docs // max(1, n_terms)
    shares = 1_000_000_000 * times // (1000 * times + 20 * norm[docs])

    lists = np.flatnonzero(np.diff(code, prepend=-1))
    place = np.arange(len(code)) - np.repeat(lists, np.diff(lists, append=len(code)))
    starts = np.flatnonzero(place % BLOCK_POSTINGS == 0)
    rows = len(codes)
    ids = pa.array([[doc_ids[row] for row in order]], pa.list_(pa.int64()))
    if not rows:
        blocks = most = n = term = None
    else:
        packed = _packed_blocks(docs, shares, starts)
        ends = np.append(np.searchsorted(starts, lists), len(starts))
        blocks = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), packed)
        most, n = pa.array(np.maximum.reduceat(shares, lists)), pa.array(np.diff(lists, append=len(code)))
        term = pa.array(list(codes), pa.binary()).cast(pa.string())
    listed = {"term": term, "most": most, "n": n, "blocks": blocks, "doc_ids": pa.nulls(rows, ids.type)}
    own = pa.table({"doc_ids": ids})
    return pa.concat_tables([pa.table(listed), own], promote_options="default") if rows else own


def build_index(docs: DataFrame, folder: str) -> None:
    """Write an index of the whole ``text`` of every document to ``folder``.

    Null and empty texts have no term. Repeated rows are separate documents; a null
    ``doc_id`` stays null and comes last among equals. Other columns are ignored.
    """
    counted = F.regexp_count("text", F.lit(TERM))
    n_docs, n_terms = docs.select(counted.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    schema = pa.schema(
        [("shard", pa.int64()), ("term", pa.string()), ("most", pa.int64()), ("n", pa.int64()),
         ("blocks", pa.list_(pa.struct([("last", pa.int32()), ("most", pa.int32()), ("payload", pa.binary())]))),
         ("doc_ids", pa.list_(pa.int64()))]
    )

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, doc_ids, texts, size = TaskContext.get().partitionId() << 32, [], [], 0

        def shard() -> Iterator[pa.RecordBatch]:
            table = _shard(doc_ids, texts, n_docs, n_terms)
            columns = {name: table[name] if name in table.column_names else pa.nulls(len(table), schema.field(name).type) for name in schema.names}
            columns["shard"] = pa.array(np.full(len(table), number))
            yield from pa.table(columns, schema).to_batches(ROWS_PER_BATCH)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                doc_ids.append(doc_id)
                texts.append(text or b"")
                size += len(texts[-1]) + 64
                if size >= SHARD_BYTES:
                    yield from shard()
                    number, doc_ids, texts, size = number + 1, [], [], 0
        if doc_ids:
            yield from shard()

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(shards, POSTINGS).write.parquet(f"{folder}/postings")
    docs.sparkSession.createDataFrame([(n_docs, n_terms)], "n_docs long, n_terms long").write.parquet(f"{folder}/totals")


class _PostingList:
    """A term's documents in a shard, with the term's weight in every score."""

    def __init__(self, weight: int, most: int, blocks: list[dict]):
        self.weight, self.most, self.blocks = weight, weight * most, blocks
        self.last = np.array([block["last"] for block in blocks])
        self.peaks = weight * np.array([block["most"] for block in blocks])
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        if number not in self.read:
            docs, shares = _unpacked(**self.blocks[number])
            self.read[number] = docs, shares * self.weight
        return self.read[number]

    def add_all(self, scores: np.ndarray, start: int) -> None:
        """Add the scores of all documents of the stretch that begins at ``start``."""
        stop = start + len(scores)
        for number in range(*np.searchsorted(self.last, [start, stop]).tolist()):
            self._add(number, scores, start, stop)
        if (number := int(np.searchsorted(self.last, stop))) < len(self.last):
            self._add(number, scores, start, stop)

    def _add(self, number: int, scores: np.ndarray, start: int, stop: int) -> None:
        docs, own = self.block(number)
        low, high = np.searchsorted(docs, [start, stop])
        scores[docs[low:high] - start] += own[low:high]

    def add_to(self, docs: np.ndarray, scores: np.ndarray, rest: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Look candidates up; those that this list and others worth ``rest`` can't lift above ``least`` are dropped."""
        number = np.searchsorted(self.last, docs)
        peak = np.append(self.peaks, 0)[number]
        chance = scores + peak + rest > least
        docs, scores, number = docs[chance], scores[chance], number[chance]
        for block in np.unique(number[number < len(self.last)]).tolist():
            held, own = self.block(block)
            low, high = np.searchsorted(number, [block, block + 1])
            at = np.minimum(np.searchsorted(held, docs[low:high]), len(held) - 1)
            scores[low:high] += np.where(held[at] == docs[low:high], own[at], 0)
        return docs, scores


def best_documents(lists: list[_PostingList], k: int, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest scores above 0, lower numbers first among equals, and the scores."""
    lists = sorted((found for found in lists if found.most), key=lambda found: found.most)
    reach = np.cumsum([found.most for found in lists])
    top, top_scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    for start in range(0, max((int(found.last[-1]) + 1 for found in lists), default=0), stretch):
        # Lists before this one can't lift a document above the worst hit, even together.
        essential = int(np.searchsorted(reach, least, side="right"))
        sums = np.zeros(stretch, np.int64)
        for found in lists[essential:]:
            found.add_all(sums, start)
        docs = np.flatnonzero(sums)
        scores = sums[docs]
        docs += start
        for number in range(essential - 1, -1, -1):
            docs, scores = lists[number].add_to(docs, scores, int(reach[number - 1]) if number else 0, least)
        better = scores > least
        top, top_scores = np.append(top, docs[better]), np.append(top_scores, scores[better])
        order = np.lexsort((top, -top_scores))[:k]
        top, top_scores = top[order], top_scores[order]
        least = int(top_scores[-1]) if len(top) == k else 0
    return top, top_scores


def search(spark: SparkSession, folder: str, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best documents of the index in ``folder`` for each query: ``item_id, rank, doc_id, score``.

    ``queries`` has ``item_id`` and ``text``. Rows with one id, or without any, are one
    query; a query without a term that the index holds has no row. Equal scores
    are ranked by ascending ``doc_id``.
    """
    postings = spark.read.schema(POSTINGS).parquet(f"{folder}/postings")
    n_docs = spark.read.parquet(f"{folder}/totals").first()["n_docs"]
    terms = F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(TERM), F.lit(0)))
    asked = queries.select("item_id", terms.alias("term")).distinct()
    groups = max(1, -(-queries.count() // QUERIES_PER_TASK))
    asked = asked.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(groups)).alias("group"), "term").agg(F.collect_list(F.struct("item_id")).alias("items"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.sum("n") + 1)))
    weights = postings.join(asked.select("term").distinct(), "term").groupBy("term").agg(weight.alias("weight"))
    lists = postings.select("shard", "term", "most", "blocks").join(asked.join(weights, "term"), "term")

    def hits(shard: pa.Table) -> pa.Table:
        wanted: dict[int | None, list[_PostingList]] = {}
        for row in shard.to_pylist():
            found = _PostingList(row["weight"], row["most"], row["blocks"])
            for item in row["items"]:
                wanted.setdefault(item["item_id"], []).append(found)
        items, docs, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for item, found in wanted.items():
            best, best_scores = best_documents(found, k)
            items += [item] * len(best)
            docs.append(best)
            scores.append(best_scores)
        number = pa.array([shard["shard"][0].as_py()] * len(items), pa.int64())
        columns = [pa.array(items, pa.int64()), number, pa.array(np.concatenate(docs)), pa.array(np.concatenate(scores))]
        return pa.table(columns, ["item_id", "shard", "place", "score"])

    found = lists.groupBy("shard", "group").applyInArrow(hits, "item_id long, shard long, place long, score long")
    documents = postings.where(F.col("term").isNull()).select("shard", F.posexplode("doc_ids").alias("place", "doc_id"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.join(documents, ["shard", "place"]).select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score")
    return ranked.where(F.col("rank") <= k)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the whole ``documents`` table and return the 50 best documents for each ``benchmark`` item."""
    folder = new_work_folder(spark, "search-index")
    build_index(read_documents(spark, tables_dir), folder)
    return search(spark, folder, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))
