"""Token ids in fixed-width bit packing, with random access.

Every id takes the same number of bits, the fewest that hold the vocabulary, so
token ``i`` of a block starts at bit ``i * width``. A file is a Parquet file of
blocks. A block holds whole documents: ``segment``, the file's place in document
order; ``first``, the number of ids before the block in its segment; the ids of
its documents packed in ``payload``; and the documents' ids and lengths. A small
table of segments tells how many ids lie before each. Readers find a token's
block by comparing offsets, which Parquet's column statistics answer without
reading other blocks, and unpack it as one array.

Writing through Spark commits whole files only, on any file system of the cluster.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import read_documents, stored
from millrace.llm.tokens import END_ID, document_ids, id_type, tokenizer_file, vocabulary_size
from millrace.sources.sinks import new_work_folder

TOKENIZER = "byte_bpe_50k.json"
BLOCK_TOKENS = 1 << 16
#: Bytes of ids, before packing, that a file holds about.
SEGMENT_BYTES = 1 << 25
BLOCKS = "segment int, first long, n_tokens long, width int, doc_ids array<long>, lengths array<long>, payload binary"
BLOCK_COLUMNS = ["first", "n_tokens", "width", "doc_ids", "lengths", "payload"]
BLOCK_TYPES = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]


def bit_width(vocabulary: int) -> int:
    """Fewest bits that hold the ids 0 to ``vocabulary - 1``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """``ids`` with ``width`` bits each, lowest bit first.

    Eight ids fill ``width`` bytes, so the ids at one place of all eights are shifted at once.
    """
    eights = np.zeros((-(-len(ids) // 8), 8), "<u8")
    eights.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(eights), width + 8), np.uint8)
    for place in range(8):
        byte, shift = divmod(place * width, 8)
        packed[:, byte : byte + 8] |= (eights[:, place] << shift).view(np.uint8).reshape(-1, 8)
    return packed[:, :width].tobytes()[: -(-len(ids) * width // 8)]


def unpack_bits(payload: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop - 1`` of a block, reading only the eights that hold them."""
    first, last = start // 8, -(-stop // 8)
    held = payload[first * width : last * width].ljust((last - first) * width, b"\0")
    packed = np.pad(np.frombuffer(held, np.uint8).reshape(-1, width), ((0, 0), (0, 8)))
    ids = np.empty((last - first, 8), "<u4")
    for place in range(8):
        byte, shift = divmod(place * width, 8)
        ids[:, place] = np.ascontiguousarray(packed[:, byte : byte + 8]).view("<u8")[:, 0] >> shift & (1 << width) - 1
    return ids.reshape(-1)[start - 8 * first : stop - 8 * first]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write the ids of every document, in ascending ``doc_id`` order, to ``folder``.

    Each document is closed by ``end_id``; a null text is empty, and null ids come first.
    Texts are encoded where they are read and stored, and only their ids are sorted.
    """
    spark, width, held = docs.sparkSession, bit_width(vocabulary_size(tokenizer)), id_type(tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size, doc_ids, ids = 0, 0, [], []

        def block() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(ids), held)
            lengths = [len(own) // tokens.itemsize for own in ids]
            columns = [[first], [size], [width], [doc_ids], [lengths], [pack_bits(tokens, width)]]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, BLOCK_TYPES)], BLOCK_COLUMNS)

        for batch in batches:
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), batch.column("ids").to_pylist()):
                doc_ids.append(doc_id)
                ids.append(own)
                size += len(own) // np.dtype(held).itemsize
                if size >= block_tokens:
                    yield block()
                    first, size, doc_ids, ids = first + size, 0, [], []
        if ids:
            yield block()

    encoded = stored(document_ids(docs, tokenizer, end_id), "document-ids", compression="zstd")
    size = encoded.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    ordered = encoded.repartitionByRange(max(1, -(-size // SEGMENT_BYTES)), "doc_id").sortWithinPartitions("doc_id")
    packed = ordered.mapInArrow(blocks, BLOCKS.removeprefix("segment int, "))
    packed.select(F.spark_partition_id().alias("segment"), "*").write.parquet(f"{folder}/blocks", compression="zstd")
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    sizes = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks").groupBy("segment").agg(F.sum("n_tokens").alias("n_tokens"))
    sizes.select("segment", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base")).write.parquet(f"{folder}/segments")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks written by :func:`write_token_files`, with ``base``: the ids in all files before the block's own."""
    segments = spark.read.schema("segment int, base long").parquet(f"{folder}/segments")
    return spark.read.schema(BLOCKS).parquet(f"{folder}/blocks").join(segments, "segment")


def document_tokens(blocks: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, unpacked from the stored blocks."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False):
                lengths = np.array(block.lengths, np.int64)
                ends = lengths.cumsum()
                data = memoryview(unpack_bits(block.payload, block.width, 0, int(block.n_tokens)).tobytes())
                sums = [zlib.crc32(data[4 * (end - length) : 4 * end]) for end, length in zip(ends.tolist(), lengths.tolist())]
                found = {"doc_id": pd.array(block.doc_ids, "Int64"), "start": block.base + block.first + ends - lengths, "n_tokens": lengths, "ids_crc32": sums}
                yield pd.DataFrame(found)

    return blocks.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as packed token files and return what they hold of each document."""
    folder = new_work_folder(spark, "token-files")
    write_token_files(read_documents(spark, tables_dir), folder, tokenizer_file(TOKENIZER))
    return document_tokens(read_token_files(spark, folder))
