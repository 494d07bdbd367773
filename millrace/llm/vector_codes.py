"""Vectors compressed to one small number for each part, in whole numbers throughout.

Vectors are scaled to integers and cut into equal parts. Every part position has
a codebook; a part is replaced by the number of its nearest entry. Nearness is
measured after an integer Walsh-Hadamard transform, which multiplies all squared
distances by its size and gathers most of a difference in the first, slowly
changing coefficients. Squared differences are summed in that order, and an entry
is given up once its sum passes the whole distance to a better one, so most
entries are dropped early and the result is exact.

Codebooks are learned from all vectors: each round, tasks send one sum for each
entry and place, whatever the number of their vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tables import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
#: Largest scaled component; squared distances of parts of up to 256 numbers stay within 64 bits.
LARGEST = 1 << 22


@lru_cache
def _by_sign_changes(size: int) -> list[int]:
    """Rows of the Hadamard matrix from the fewest sign changes to the most."""
    bits = size.bit_length() - 1
    return [int(f"{row ^ row >> 1:0{bits}b}"[::-1], 2) if bits else 0 for row in range(size)]


def walsh(vectors: np.ndarray) -> np.ndarray:
    """Integer Walsh-Hadamard coefficients of each row, padded with zeros, in sequency order."""
    rows, length = vectors.shape
    size = 1 << (length - 1).bit_length()
    out = np.zeros((rows, size), np.int64)
    out[:, :length] = vectors
    step = 1
    while step < size:
        halves = out.reshape(rows, -1, 2, step)
        out = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(rows, size)
        step *= 2
    return out[:, _by_sign_changes(size)]


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of its nearest entry, the lower one of equals, and their squared distance."""
    ours, theirs = walsh(vectors), walsh(entries)
    size = ours.shape[1]
    row, entry = np.divmod(np.arange(len(ours) * len(theirs)), len(theirs))
    sums, done = np.zeros(len(row), np.int64), 0
    while True:
        upto = min(size, max(1, 2 * done))
        for place in range(done, upto):
            sums += (ours[row, place] - theirs[entry, place]) ** 2
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        least = np.minimum.reduceat(sums, starts)
        # The first of a row's open entries with the least sum so far.
        leads = np.flatnonzero(sums == least[row])
        leads = leads[np.diff(row[leads], prepend=-1) > 0]
        if upto == size:
            return entry[leads], least // size
        whole = ((ours - theirs[entry[leads]]) ** 2).sum(axis=1)
        open_ = sums <= whole[row]
        row, entry, sums, done = row[open_], entry[open_], sums[open_], upto


def whole_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """The rows whose vector is not null and holds only finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return table.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)


def _scaled(vectors: pa.Array, length: int, parts: int) -> np.ndarray:
    """Vectors as integers, one row each, cut into ``parts`` along the second axis."""
    if not pc.all(pc.equal(pc.list_value_length(vectors), length)).as_py():
        raise ValueError(f"all vectors must have {length} components")
    numbers = np.floor(pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(numbers) and np.abs(numbers).max() > LARGEST:
        raise ValueError(f"components beyond {LARGEST // SCALE} cannot be compressed; scale the vectors first")
    return numbers.astype(np.int64).reshape(len(vectors), parts, length // parts)


def learn_codebooks(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, column: str = "embedding", key: str = "vec_id"
) -> np.ndarray:
    """Codebooks by part, entry and place, learned from all rows of :func:`whole_vectors`.

    They start as the parts of the vectors with the smallest ``key`` (null last;
    fewer vectors give fewer entries). Each round gives every part to its nearest
    entry and moves the entries to the mean of their parts, rounded down. Vectors of
    unequal lengths, or of one that ``parts`` doesn't divide, are an error.
    """
    first = [row[0] for row in vectors.orderBy(F.col(key).asc_nulls_last(), column).select(column).limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    length = len(first[0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    books = _scaled(pa.array(first, pa.list_(pa.float64())), length, parts).transpose(1, 0, 2)
    for _ in range(rounds):
        sums = _entry_sums(vectors.select(column), books, length)
        books = books.copy()
        for part, entry, place, total, n in sums.collect():
            books[part, entry, place] = total // n
    return books


def _entry_sums(vectors: DataFrame, books: np.ndarray, length: int) -> DataFrame:
    """For every entry that is nearest to any part, the number of those parts and their sum at each place."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            scaled = _scaled(batch.column(0), length, len(books))
            for part, book in enumerate(books):
                chosen = nearest(scaled[:, part], book)[0][:, None] == np.arange(len(book))
                totals[part] += chosen.T.astype(np.int64) @ scaled[:, part]
                counts[part] += chosen.sum(axis=0)
        part, entry, place = np.nonzero(np.broadcast_to(counts[:, :, None], books.shape))
        columns = [part.astype(np.int32), entry.astype(np.int32), place.astype(np.int32), totals[part, entry, place], counts[part, entry]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["part", "entry", "place", "total", "n"])

    found = vectors.mapInArrow(sums, "part int, entry int, place int, total long, n long")
    return found.groupBy("part", "entry", "place").agg(F.sum("total"), F.sum("n"))


def encode_vectors(vectors: DataFrame, books: np.ndarray, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``code``, one byte for each part, and ``error``, the squared distance to the entries, for the vector.

    Columns that already have these names are replaced; the others are kept.
    """
    others = [name for name in vectors.columns if name not in (column, "code", "error")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            scaled = _scaled(batch.column(column), books.shape[0] * books.shape[2], len(books))
            found = [nearest(scaled[:, part], book) for part, book in enumerate(books)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            code = pa.array([row.tobytes() for row in codes], pa.binary())
            error = pa.array(sum(distance for _, distance in found))
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), code, error], [*others, "code", "error"])

    kept = "".join(f"`{name}` {vectors.schema[name].dataType.simpleString()}, " for name in others)
    return vectors.select(*others, column).mapInArrow(encode, f"{kept}code binary, error long")


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all whole vectors of ``embeddings`` with their errors, each label's error and the codebooks' digest."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")).select("vec_id", "label", "embedding")
    books = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = stored(encode_vectors(vectors, books), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["_label"])).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
