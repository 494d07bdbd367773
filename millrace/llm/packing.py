"""Best-two-fit packing of token pieces into training sequences of a fixed length.

A sequence is filled greedily: the longest unpacked piece that fits, again and
again, until nothing fits the gap. If a gap is left, the sequence's smallest
piece is then taken out, and two unpacked pieces take its place if together they
fill the wider gap more tightly.

Pieces are dealt out evenly to shards of a fixed number of rows and each shard
is packed on its own, so memory is bounded and the work spreads over the
cluster. A shard wastes at most its last sequence, a small part of its thousands.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tables import read_documents, stored, text_or_empty
from millrace.llm.tokens import END_ID, token_pieces, tokenizer_file

SEQUENCE_TOKENS = 2048
SHARD_ROWS = 16384
TOKENIZER = "word_bpe_49k.json"


class _Unpacked:
    """Row numbers of unpacked pieces by length."""

    def __init__(self, lengths: np.ndarray):
        self.rows: dict[int, list[int]] = defaultdict(list)
        for row, length in enumerate(lengths.tolist()):
            self.rows[length].append(row)
        self.lengths = sorted(self.rows)

    def take(self, length: int) -> int:
        row = self.rows[length].pop()
        if not self.rows[length]:
            self.lengths.remove(length)
        return row

    def put_back(self, length: int, row: int) -> None:
        if not self.rows[length]:
            insort(self.lengths, length)
        self.rows[length].append(row)

    def longest(self, room: int) -> int | None:
        at = bisect_right(self.lengths, room)
        return self.lengths[at - 1] if at else None

    def best_two(self, room: int, more_than: int) -> tuple[int, int] | None:
        """Lengths of the two pieces that fill ``room`` most, if they fill more than ``more_than``."""
        best, lengths = None, self.lengths
        low, high = 0, bisect_right(lengths, room) - 1
        while low <= high:
            total = lengths[low] + lengths[high]
            if total > room or low == high and len(self.rows[lengths[low]]) < 2:
                high -= 1
                continue
            if total > more_than:
                best, more_than = (lengths[low], lengths[high]), total
                if total == room:
                    break
            low += 1
        return best


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for pieces of the given lengths (1 to ``capacity``)."""
    unpacked = _Unpacked(lengths)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0
    while unpacked.lengths:
        room, packed = capacity, []
        while room and (length := unpacked.longest(room)) is not None:
            packed.append((length, unpacked.take(length)))
            room -= length
        if room and len(packed) > 1:
            smallest, row = packed[-1]
            if two := unpacked.best_two(room + smallest, smallest):
                packed[-1:] = [(length, unpacked.take(length)) for length in two]
                unpacked.put_back(smallest, row)
        at = 0
        for length, row in packed:
            sequence[row], offset[row] = number, at
            at += length
        number += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, shards: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every row is placed once.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns are
    carried along. Equal rows are separate pieces.
    """
    dealt = pieces.withColumn("shard", F.monotonically_increasing_id() % shards)

    def packed(shard: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(shard["length"].to_numpy(), capacity)
        return shard.drop(columns="shard").assign(sequence_id=(int(shard["shard"].iloc[0]) << 32) + sequence, offset=offset)

    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return dealt.groupBy("shard").applyInPandas(packed, f"{columns}, sequence_id long, offset long")


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Training sequences with their ids: ``doc_id, piece, start, length, ids, sequence_id, offset`` for each piece.

    Null texts are empty and give only the end id. Only documents longer than a
    sequence are cut. A token is at least a byte, so the texts' sizes tell how
    many pieces there can be, and the ids go to their shards without being stored first.
    """
    most = F.sum(F.ceil((F.octet_length(text_or_empty()) + 1) / capacity))
    shards = -(-(docs.agg(most).first()[0] or 1) // (SHARD_ROWS // 4))
    return pack_pieces(token_pieces(docs, tokenizer, capacity, end_id), shards, capacity)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of the whole ``documents`` table goes in sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = token_pieces(read_documents(spark, tables_dir), tokenizer_file(TOKENIZER), SEQUENCE_TOKENS)
    summed = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces")
    return pack_pieces(summed, max(1, -(-summed.count() // SHARD_ROWS)))
