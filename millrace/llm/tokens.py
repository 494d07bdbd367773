"""Token ids of whole texts, computed in bounded pieces."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END_ID = 0
PIECE_CHARS = 1 << 16
SPACE_AFTER_SPACE = re.compile(r"\s ")
#: Latin letters whose form never depends on their neighbours, and the marks after them; an apostrophe may belong to the word.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: Words whose ids a worker remembers, with their marks and without, and their greatest length; about 70 MB each.
WORDS_KEPT = 350_000
WORD_CHARS_KEPT = 64
MARKS_KEPT = 10_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task on each core
    return Tokenizer.from_file(path)


class _WordIds(dict[str, bytes]):
    """Ids of single words, each with the space before it; remembers those a worker met first.

    A word of plain letters goes straight to the tokenizer's model, in the form
    that the tokenizer itself gives to its letters; the marks or the line break
    after it are encoded on their own. This takes a third of the time of a whole encoding.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()

        def prepared(text: str) -> str:
            normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
            return "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal))

        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = {ord(letter): prepared(letter) for letter in map(chr, range(256)) if PLAIN_WORD.fullmatch(letter)}
        self.space = prepared(" a").removesuffix(prepared("a"))
        self.forms: dict[str, bytes] = {}
        self.marks = {"": b"", "\n": self.encoded("\n")}

    def __missing__(self, word: str) -> bytes:
        before, line_break, after = word.partition("\n")
        ids = self.plain(before, self.space)
        if ids and line_break:
            next_line = self.plain(after, "")
            ids = next_line and ids + self.marks["\n"] + next_line
        if ids is None:
            ids = self.encoded(" " + word)
        if len(self) < WORDS_KEPT and len(word) <= WORD_CHARS_KEPT:
            self[word] = ids
        return ids

    def plain(self, word: str, space: str) -> bytes | None:
        """Ids of a word of plain letters after ``space``; None for any other word."""
        parts = PLAIN_WORD.fullmatch(word)
        if parts is None:
            return None
        letters, mark = parts.groups()
        form = space + letters.translate(self.letters)
        ids = self.forms.get(form)
        if ids is None:
            ids = array("I", [token.id for token in self.model.tokenize(form)]).tobytes()
            if len(self.forms) < WORDS_KEPT and len(form) <= WORD_CHARS_KEPT:
                self.forms[form] = ids
        after = self.marks.get(mark)
        if after is None:
            after = self.encoded(mark)
            if len(self.marks) < MARKS_KEPT and len(mark) <= WORD_CHARS_KEPT:
                self.marks[mark] = after
        return ids + after

    def encoded(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=2)
def _word_ids(path: str) -> _WordIds:
    return _WordIds(_tokenizer(path))


def _encode_words(path: str, text: str) -> bytes:
    """Ids of a text whose words can be encoded apart."""
    known = _word_ids(path)
    first, *words = text.split(" ")
    return known.encoded(first) + b"".join(map(known.__getitem__, words))


def vocabulary_size(path: str) -> int:
    return _tokenizer(path).get_vocab_size(with_added_tokens=True)


def text_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut before single spaces that follow a visible character.

    Tokenizers that split at white space never join characters across such a
    place, so the pieces' ids put together are the ids of the whole text.
    """
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def encode(path: str, text: str | None, end_id: int = END_ID) -> np.ndarray:
    """Ids of a text (null: empty) as unsigned 32-bit integers, closed by ``end_id``.

    Where each space follows a visible character, words are encoded apart from
    each other, and those already met are looked up.
    """
    ids = []
    for piece in text_pieces(text or ""):
        if SPACE_AFTER_SPACE.search(piece):
            ids.append(np.array(_tokenizer(path).encode(piece, add_special_tokens=False).ids, np.uint32))
        else:
            ids.append(np.frombuffer(_encode_words(path, piece), np.uint32))
    return np.concatenate([*ids, np.array([end_id], np.uint32)])


def id_type(path: str) -> str:
    """The smaller of two unsigned integer types that hold every id of the vocabulary."""
    return "<u2" if vocabulary_size(path) <= 1 << 16 else "<u4"


def document_ids(docs: DataFrame, path: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and all ``ids`` of every document, in the form of :func:`id_type`, encoded where the text is read."""
    held = id_type(path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                rows = batch.slice(first, 512)
                ids = [encode(path, text, end_id).astype(held).tobytes() for text in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(encoded, "doc_id long, ids binary")


def token_pieces(docs: DataFrame, path: str, piece_tokens: int, end_id: int = END_ID) -> DataFrame:
    """Ids of every document, cut only where it is longer than ``piece_tokens``.

    Returns ``doc_id, piece, start, length, ids``: the piece's number from 0, the
    document's ids before it, its number of ids, and the ids as little-endian
    unsigned 32-bit integers. ``path`` must be readable on every worker.
    """

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                rows = []
                for doc_id, text in batch.iloc[first : first + 512].itertuples(index=False):
                    ids = encode(path, text, end_id)
                    for piece, start in enumerate(range(0, len(ids), piece_tokens)):
                        part = ids[start : start + piece_tokens]
                        rows.append((doc_id, piece, start, len(part), part.astype("<u4").tobytes()))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(pieces, "doc_id long, piece int, start long, length long, ids binary")
