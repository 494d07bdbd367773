"""Document quality from two views that teach each other.

One classifier sees only the text, as the mix of its character pairs. The other
sees only what is known about the page: its source, language and size, and how
many lines it has of what length. Both start from the labelled documents. In each
round, either view labels those of all unlabelled documents that it is surest
of, and the other view learns from them. At the end each view's score is
calibrated on labelled documents that neither has learned from, and the two are
combined into one probability for every document.

The driver learns from bounded numbers of documents, which workers reduce to short
vectors first.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tables import first_of_each, read_documents

PAIR_BUCKETS = 256
SOURCE_BUCKETS = 32
LANGUAGE_BUCKETS = 8
LAYOUT = 3
CHARACTERS_AT_ONCE = 1 << 20
#: Labelled documents of each kind, good and bad, that are learned from.
LABELLED_OF_A_KIND = 2000
ROUNDS = 5
#: Documents of each kind that a view labels in a round.
TAUGHT_OF_A_KIND = 100
SURE = 0.95
SEED = 5


def text_view(text: str | None) -> np.ndarray:
    """Root shares of hashed pairs of neighbouring bytes; zeros for a text without a pair."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.zeros(PAIR_BUCKETS)
    for start in range(0, len(data), CHARACTERS_AT_ONCE):
        part = data[start : start + CHARACTERS_AT_ONCE + 1].astype(np.uint32)
        pairs = (part[:-1] << 8 | part[1:]) * np.uint32(2654435761)
        counts += np.bincount(pairs >> np.uint32(24), minlength=PAIR_BUCKETS)
    return np.sqrt(counts / max(1, counts.sum()))


def page_view(text: str | None, source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    """Source and language as hashed flags, then sizes and layout; a null is a value of its own."""
    view = np.zeros(SOURCE_BUCKETS + LANGUAGE_BUCKETS + LAYOUT)
    view[zlib.crc32(repr(source).encode()) % SOURCE_BUCKETS] = 1
    view[SOURCE_BUCKETS + zlib.crc32(repr(lang).encode()) % LANGUAGE_BUCKETS] = 1
    text = text or ""
    lines = text.count("\n") + 1
    size = len(text) if n_chars is None or n_chars != n_chars else max(0, n_chars)
    view[-LAYOUT:] = np.log1p([size, lines, len(text) / lines])
    return view


def _views(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    texts = np.array([text_view(text) for text in rows["text"]]).reshape(len(rows), -1)
    pages = np.array([page_view(*row) for row in rows[["text", "source", "lang", "n_chars"]].itertuples(index=False)]).reshape(len(rows), -1)
    return texts, pages


@dataclass
class Logistic:
    """Logistic regression on standardised columns."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray, ridge: float = 1.0, steps: int = 8) -> Logistic:
        """Newton's method; both classes count the same in total."""
        middle, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        inputs = np.column_stack([(rows - middle) / spread, np.ones(len(rows))])
        share = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum())) * len(rows)
        weights, penalty = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], ridge)
        for _ in range(steps):
            chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope = inputs.T @ (share * (chance - good)) + penalty * weights
            curve = (inputs * (share * chance * (1 - chance))[:, None]).T @ inputs + np.diag(penalty)
            weights = weights - np.linalg.solve(curve, slope)
        return cls(middle, spread, weights)

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of good quality."""
        return np.clip((rows - self.middle) / self.spread @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass
class QualityModel:
    """A classifier for each view, a calibration for each, and their combination."""

    views: list[Logistic]
    calibrations: list[Logistic]
    combined: Logistic

    def scores(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Columns: probability by text, by page, and by both."""
        calibrated = [c.odds(v.odds(rows)[:, None]) for v, c, rows in zip(self.views, self.calibrations, views)]
        both = self.combined.odds(np.column_stack(calibrated))
        return 1 / (1 + np.exp(-np.column_stack([*calibrated, both])))


Views = tuple[np.ndarray, np.ndarray]


def cotrain(labelled: Views, good: np.ndarray, surest: Callable[[list[Logistic]], list[tuple[Views, np.ndarray]]], rounds: int = ROUNDS) -> QualityModel:
    """Learn from labelled documents, given as the pair of their views, and from unlabelled ones.

    ``surest`` gets both classifiers and returns, for each, the unlabelled
    documents it is surest of and whether it holds them to be good.
    """
    held = np.zeros(len(good), bool)
    for kind in (good, ~good):
        held[np.flatnonzero(kind)[::4]] = True
    taught = [(rows[~held], good[~held]) for rows in labelled]
    views = [Logistic.fit(*known) for known in taught]
    for _ in range(rounds):
        for teacher, (found, judged) in enumerate(surest(views)):
            rows, known = taught[1 - teacher]
            taught[1 - teacher] = np.concatenate([rows, found[1 - teacher]]), np.concatenate([known, judged])
        views = [Logistic.fit(*known) for known in taught]
    odds = [view.odds(rows[held])[:, None] for view, rows in zip(views, labelled)]
    calibrations = [Logistic.fit(x, good[held]) for x in odds]
    both = np.column_stack([c.odds(x) for c, x in zip(calibrations, odds)])
    return QualityModel(views, calibrations, Logistic.fit(both, good[held]))


def _views_of(docs: DataFrame, ids: list[int]) -> tuple[Views, np.ndarray]:
    """Views and ids of the documents with the given ids, in order of id."""

    def views(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = np.column_stack(_views(batch)).astype("<f4")
            yield pd.DataFrame({"doc_id": batch["doc_id"], "views": [row.tobytes() for row in both]})

    wanted = docs.sparkSession.createDataFrame([(i,) for i in ids], "doc_id long")
    rows = docs.join(F.broadcast(wanted), "doc_id", "left_semi").select("doc_id", "text", "source", "lang", F.col("n_chars").cast("double"))
    found = sorted((row.doc_id, bytes(row.views)) for row in rows.mapInPandas(views, "doc_id long, views binary").toLocalIterator())
    width = PAIR_BUCKETS + SOURCE_BUCKETS + LANGUAGE_BUCKETS + LAYOUT
    both = np.frombuffer(b"".join(x for _, x in found), "<f4").reshape(len(found), width).astype(np.float64)
    return (both[:, :PAIR_BUCKETS], both[:, PAIR_BUCKETS:]), np.array([i for i, _ in found], np.int64)


def _surest(docs: DataFrame, known: DataFrame, views: list[Logistic], taught: set[int]) -> list[tuple[Views, np.ndarray]]:
    """For each view, the documents outside ``known`` and ``taught`` that it is surest of, and its verdicts.

    Every document is scored; only the ids of the surest reach the driver. Adds them to ``taught``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(views)

    @F.pandas_udf("array<double>")
    def odds(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        rows = _views(pd.DataFrame({"text": text, "source": source, "lang": lang, "n_chars": n_chars}))
        return pd.Series(list(np.column_stack([view.odds(x) for view, x in zip(shared.value, rows)])))

    scored = docs.where("doc_id is not null").select("doc_id", odds("text", "source", "lang", F.col("n_chars").cast("double")).alias("odds"))
    judged = scored.join(known, "doc_id", "left_anti").select("doc_id", F.posexplode("odds").alias("view", "odds")).where(F.abs("odds") >= float(np.log(SURE / (1 - SURE))))
    fresh = judged.where(~F.col("doc_id").isin(sorted(taught))).withColumn("good", F.col("odds") > 0)
    surest = first_of_each(fresh, ["view", "good"], [F.abs("odds").desc(), F.col("doc_id")], TAUGHT_OF_A_KIND)
    chosen = surest.select("view", "doc_id", "good").collect()
    taught.update(row.doc_id for row in chosen)
    found, ids = _views_of(docs, sorted({row.doc_id for row in chosen}))
    verdicts = [{row.doc_id: row.good for row in chosen if row["view"] == view} for view in range(len(views))]
    chosen_rows = [np.array([i in verdict for i in ids], bool) for verdict in verdicts]
    return [((found[0][rows], found[1][rows]), np.array([verdict[i] for i in ids[rows]], bool)) for rows, verdict in zip(chosen_rows, verdicts)]


def train(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from ``docs`` and ``labels (doc_id, quality)``, 1 good and 0 bad.

    At most ``LABELLED_OF_A_KIND`` labelled documents of each kind are used,
    drawn by a hash of the id, and all others are scored in every round.
    Without eight labelled documents of each kind there is no model.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    present = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    drawn = [present.where(F.col("good") == kind).orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id").limit(LABELLED_OF_A_KIND).collect() for kind in (True, False)]
    if min(map(len, drawn)) < 8:
        return None
    quality = {row.doc_id: row.good for rows in drawn for row in rows}
    columns = docs.select("doc_id", "text", "source", "lang", "n_chars")
    labelled, ids = _views_of(columns, sorted(quality))
    taught: set[int] = set()
    return cotrain(labelled, np.array([quality[i] for i in ids], bool), lambda views: _surest(columns, known, views, taught))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id, text_score, page_score, quality_score, kept`` for every row of ``docs (doc_id, text, source, lang, n_chars)``.

    Scores are probabilities of good quality; ``kept`` asks for at least one half.
    Without a model all scores are null and every document is kept.
    """
    if model is None:
        nothing = [F.lit(None).cast("double").alias(name) for name in ("text_score", "page_score", "quality_score")]
        return docs.select("doc_id", *nothing, F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("text_score double, page_score double, quality_score double")
    def scored(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.DataFrame:
        rows = pd.DataFrame({"text": text, "source": source, "lang": lang, "n_chars": n_chars})
        return pd.DataFrame(shared.value.scores(_views(rows)), columns=["text_score", "page_score", "quality_score"])

    found = docs.select("doc_id", scored("text", "source", "lang", F.col("n_chars").cast("double")).alias("found"))
    return found.select("doc_id", "found.*", (F.col("found.quality_score") >= 0.5).alias("kept"))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document of the whole ``documents`` table, learned from ``labels``."""
    docs = read_documents(spark, tables_dir)
    return score_quality(docs, train(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")))
