"""Best-fit decreasing packing into windows of a fixed length, without padding.

Documents longer than a window are first cut into full windows. The rest goes,
longest first, to the open window with the least room that is enough, which a
segment tree over the rooms finds. A few windows keep a gap: the emptiest of
them are cut up to fill the others, and the last one left is parted into
sequences of a power of two, which need no padding either.

Documents are dealt evenly to shards of bounded size; each shard is packed on
its own with its ids at hand, so only as many documents are cut as windows stay open.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tables import read_documents, text_or_empty
from millrace.llm.tokens import document_ids, id_type, tokenizer_file

WINDOW_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
#: Bytes of text in a shard, each document counted with some more; ids take at most four times as much.
SHARD_BYTES = 1 << 24
DOCUMENT_BYTES = 64


class OpenWindows:
    """Windows by the room left in them, in a segment tree that counts those below each node."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``, and that room."""
        node = self.leaves + length
        if not self.counts[node]:
            # Up to the first subtree on the right that holds a window, then down to its leftmost one.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room


def pack(lengths: list[int], window: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of ``(document, start, length)`` that hold every token of the given documents once.

    Each sequence is full or as long as a power of two.
    """
    full = [[(document, start, window)] for document, length in enumerate(lengths) for start in range(0, length - window + 1, window)]
    rests = [(document, length - length % window, length % window) for document, length in enumerate(lengths) if length % window]
    sequences, open_ = [], OpenWindows(window)
    for rest in sorted(rests, key=lambda piece: -piece[2]):
        found = open_.take(rest[2])
        if found is None:
            found = len(sequences), window
            sequences.append([])
        number, room = found
        sequences[number].append(rest)
        if room > rest[2]:
            open_.add(number, room - rest[2])
    return full + _without_gaps(sequences, window)


def _without_gaps(sequences: list[list[tuple[int, int, int]]], window: int) -> list[list[tuple[int, int, int]]]:
    """Fill gaps with the documents of the emptiest sequences, cut where needed."""

    def size(sequence: list[tuple[int, int, int]]) -> int:
        return sum(length for _, _, length in sequence)

    def cut(sequence: list[tuple[int, int, int]], tokens: int) -> list[tuple[int, int, int]]:
        """Take ``tokens`` off the end of ``sequence``."""
        taken = []
        while tokens:
            document, start, length = sequence.pop()
            part = min(length, tokens)
            if part < length:
                sequence.append((document, start, length - part))
            taken.append((document, start + length - part, part))
            tokens -= part
        return taken

    done = [sequence for sequence in sequences if size(sequence) == window or size(sequence).bit_count() == 1]
    loose = sorted((sequence for sequence in sequences if size(sequence) != window and size(sequence).bit_count() > 1), key=size)
    while len(loose) > 1:
        fullest, gap = loose[-1], window - size(loose[-1])
        while gap and len(loose) > 1:
            part = min(gap, size(loose[0]))
            fullest += cut(loose[0], part)
            gap -= part
            if not loose[0]:
                loose.pop(0)
        if not gap:
            done.append(loose.pop())
    for sequence in loose:
        left = size(sequence)
        while left:
            part = 1 << left.bit_length() - 1
            done.append(cut(sequence, part))
            left -= part
    return done


def window_sequences(docs: DataFrame, tokenizer: str, window: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Every piece of every document with its ids and its place in a sequence.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``: the
    document's ids before the piece, its number of ids, the ids as little-endian
    unsigned 32-bit integers, and the ids of the whole document, closed by ``end_id``.
    A null text is empty, repeated rows are separate documents, a null ``doc_id``
    stays null, and other columns are ignored. ``tokenizer`` must be readable on every worker.
    """
    held = id_type(tokenizer)

    def packed(key: tuple, shard: pa.Table) -> pa.Table:
        doc_ids, documents = shard["doc_id"].combine_chunks(), [np.frombuffer(ids, held) for ids in shard["ids"].to_pylist()]
        rows, starts, parts, numbers, offsets = [], [], [], [], []
        for number, sequence in enumerate(pack(list(map(len, documents)), window)):
            at = 0
            for row, start, length in sequence:
                rows.append(row)
                starts.append(start)
                parts.append(documents[row][start : start + length].astype("<u4").tobytes())
                numbers.append((key[0].as_py() << 32) + number)
                offsets.append(at)
                at += length
        columns = {
            "doc_id": doc_ids.take(pa.array(rows, pa.int64())),
            "start": pa.array(starts, pa.int64()),
            "length": pa.array([len(part) // 4 for part in parts], pa.int64()),
            "ids": pa.array(parts, pa.binary()),
            "doc_tokens": pa.array([len(documents[row]) for row in rows], pa.int64()),
            "sequence_id": pa.array(numbers, pa.int64()),
            "offset": pa.array(offsets, pa.int64()),
        }
        return pa.table(columns)

    size = docs.agg(F.sum(F.octet_length(text_or_empty()) + DOCUMENT_BYTES)).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    dealt = document_ids(docs, tokenizer, end_id).withColumn("shard", F.monotonically_increasing_id() % shards)
    return dealt.groupBy("shard").applyInArrow(
        packed, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def document_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token of the whole ``documents`` table goes in windows of 4,096 tokens, with a checksum of each piece."""
    pieces = window_sequences(read_documents(spark, tables_dir), tokenizer_file(TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
