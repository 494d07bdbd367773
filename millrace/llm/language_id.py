"""Language identification with a string kernel.

The kernel of two texts is the number of letter sequences of one to four
characters that occur in both, each counted once, over the root of the product
of their own numbers. A bounded sample of labelled texts is compared to a smaller
set of them, the landmarks, which stand for the whole kernel matrix (Nyström's
method), and a ridge regression for each language tells it from the rest.

A score is linear in the sequences that a text holds, so the landmarks' weights
are folded into one weight for each sequence and language, and many texts are
scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tables import first_of_each, read_documents

LONGEST_GRAM = 4
#: Sequences are told apart by a hash of this many bits.
GRAM_BITS = 16
CHARACTERS_AT_ONCE = 1 << 18
TEXTS_AT_ONCE = 64
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 256
RIDGE = 1e-3
SEED = 11
UNDETERMINED = "und"
LEAST_SCORE = 0.2


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(0x110000)), bool, 0x110000)


def grams(text: str | None) -> np.ndarray | None:
    """Which hashed sequences a text holds, as booleans; None if it has no letter.

    Case is ignored and any run of other characters counts as one space. Long
    texts are read in overlapping parts, so memory does not depend on length.
    """
    held = np.zeros(1 << GRAM_BITS, bool)
    found, text = False, text or ""
    for start in range(0, len(text), CHARACTERS_AT_ONCE):
        part = text[max(0, start - LONGEST_GRAM) : start + CHARACTERS_AT_ONCE].lower()
        points = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4")
        letter = _letters()[points]
        found |= bool(letter.any())
        points = np.where(letter, points, 32)
        points = points[letter | np.append(True, letter[:-1])]
        code = np.zeros(len(points), np.uint32)
        for length in range(1, min(LONGEST_GRAM, len(points)) + 1):
            code = (code[: len(points) - length + 1] + points[length - 1 :]) * np.uint32(2654435761)
            code ^= code >> np.uint32(15)
            held[(code * np.uint32(2246822519)) >> np.uint32(32 - GRAM_BITS)] = True
    return held if found else None


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` of each sequence for each language, and an ``offset`` for each language."""

    languages: list[str]
    weights: np.ndarray
    offset: np.ndarray

    def scores(self, held: np.ndarray) -> np.ndarray:
        """One row for each text: near 1 for its language, near 0 for others."""
        held = held.astype(np.float32)
        return held @ self.weights / np.sqrt(held.sum(axis=1, keepdims=True)) + self.offset


def fit(held: np.ndarray, languages: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Kernel ridge regression of each language against the rest, on the sequences ``held`` by labelled texts."""
    names = sorted(set(languages))
    chosen = np.random.default_rng(SEED).permutation(len(held))[:landmarks]
    unit = held[chosen].astype(np.float32)
    unit /= np.sqrt(unit.sum(axis=1, keepdims=True))
    values, vectors = np.linalg.eigh((unit @ unit.T).astype(np.float64))
    strong = values > 1e-6 * values[-1]
    to_features = vectors[:, strong] / np.sqrt(values[strong])
    similar = [rows @ unit.T / np.sqrt(rows.sum(axis=1, keepdims=True)) for at in range(0, len(held), TEXTS_AT_ONCE) for rows in [held[at : at + TEXTS_AT_ONCE].astype(np.float32)]]
    features = np.concatenate(similar).astype(np.float64) @ to_features
    truth = (np.array(languages)[:, None] == np.array(names)).astype(np.float64)
    share = np.array([1 / (len(names) * max(1, languages.count(x))) for x in languages])[:, None]
    middle, level = (share * features).sum(axis=0), (share * truth).sum(axis=0)
    centred = features - middle
    solved = np.linalg.solve(centred.T @ (share * centred) + ridge * np.eye(centred.shape[1]), centred.T @ (share * (truth - level)))
    return LanguageModel(names, (unit.T @ (to_features @ solved)).astype(np.float32), (level - middle @ solved).astype(np.float32))


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """A model from ``labelled (doc_id, text, lang)``.

    Learns from at most ``per_language`` texts of each language, drawn by a hash
    of the id. Workers reduce each to a fixed 8 KB of sequence bits, so the
    driver gets no texts. Rows without an id, a language or a letter teach nothing; with
    none left the model knows no language.
    """
    ids = labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    drawn = first_of_each(ids, ["lang"], [F.xxhash64("doc_id", F.lit(SEED)), F.col("doc_id")], per_language)
    sample = labelled.join(F.broadcast(drawn.distinct()), ["doc_id", "lang"], "left_semi").select("lang", "text")

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [(lang, grams(text)) for lang, text in batch.itertuples(index=False)]
            yield pd.DataFrame([(lang, np.packbits(x).tobytes()) for lang, x in held if x is not None], columns=["lang", "bits"])

    rows = sorted((row.lang, bytes(row.bits)) for row in sample.mapInPandas(bits, "lang string, bits binary").toLocalIterator())
    if not rows:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0), np.float32), np.zeros(0, np.float32))
    held = np.unpackbits(np.frombuffer(b"".join(x for _, x in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return fit(held, [lang for lang, _ in rows])


def _language_column(spark: SparkSession, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of the column ``text``, as one struct."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        for start in range(0, len(texts) if model.languages else 0, TEXTS_AT_ONCE):
            held = {start + i: x for i, text in enumerate(texts.iloc[start : start + TEXTS_AT_ONCE]) if (x := grams(text)) is not None}
            if held:
                found, rows = model.scores(np.stack([*held.values()])), [*held]
                names[rows] = np.array(model.languages, object)[found.argmax(axis=1)]
                scores[rows] = found.max(axis=1).clip(0, 1)
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return language("text")


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` (0 to 1) for every row of ``docs``, from the text alone.

    A text that is null or has no letter is ``und`` with score 0.
    """
    found = docs.select("doc_id", _language_column(docs.sparkSession, model).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")


def is_held_out(folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(True))


def keep_identified(docs: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """``docs`` without the rows whose language cannot be told: no letter, or a score below ``least_score``.

    The model learns from the labelled rows of ``docs``. If there are none, only letters are asked for.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("row"), _language_column(docs.sparkSession, model).alias("language"))
    told = (F.col("language.lang_pred") != UNDETERMINED) & (F.col("language.score") >= least_score)
    return found.where(told).select("row.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the ``documents`` table is held out of training."""
    docs = read_documents(spark, tables_dir)
    model = train(docs.where(~is_held_out()))
    return predict(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
